"""Conversations of several layouts as canonical turns, and as one marked text.

``LAYOUTS`` says which fields hold roles and texts; a layout is selected by the
fingerprint of its field paths. For tables with one row per turn that is taken
from the schema; for records (prompt and response, instruction, list of
messages) from the fields that are filled in each row, so files of several
layouts may be read together.

A formatted conversation marks where turns and texts begin and end. Control
strings inside texts are escaped, so any text reads back exactly. The loss mask
is kept as run lengths: of each turn, the characters before the learned text,
and the learned ones.

Defined cases: a null text is empty, a null role is an empty role; turns with
equal numbers are ordered by role and text, null numbers first; repeated rows
are repeated turns; rows without a known layout have no turns and a null
layout; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: a row for each, a list with role and text fields, or single fields by role."""

    name: str
    conversation: str | None = None
    turn: str | None = None
    messages: str | None = None
    role: str | None = None
    text: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        if self.turn:
            return (self.conversation, self.turn, self.role, self.text)
        if self.messages:
            return (self.messages, f"{self.messages}.{self.role}", f"{self.messages}.{self.text}")
        return tuple(p for _, p in self.fields if p not in self.optional)


LAYOUTS = (
    Layout("turns", conversation="conv_id", turn="turn", role="role", text="text"),
    Layout("messages", messages="messages", role="role", text="content"),
    Layout(
        "exchange",
        messages="conversations",
        role="from",
        text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout("prompt", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(
        "instruction",
        fields=(("system", "input"), ("user", "instruction"), ("assistant", "output")),
        optional=("input",),
    ),
)


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all fields; the elements of a list count as its fields."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix)
    if not isinstance(kind, T.StructType):
        return set()
    found = set()
    for f in kind.fields:
        found |= {f"{prefix}{f.name}"} | field_paths(f.dataType, f"{prefix}{f.name}.")
    return found


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return md5("\n".join(sorted(paths)).encode()).hexdigest()


def row_fingerprint(paths: list[Column]) -> Column:
    """The same hash of the paths that a row fills; others are null."""
    return F.md5(F.array_join(F.array_sort(F.array_compact(F.array(*paths))), "\n"))


def layout_of_rows(present: set[str]) -> Layout | None:
    """The layout of a table with one row per turn; paths that no such layout has make no difference."""
    layouts = {fingerprint(x.paths): x for x in LAYOUTS if x.turn}
    return layouts.get(fingerprint(present & {p for x in layouts.values() for p in x.paths}))


def _turns_of(layout: Layout, present: set[str]) -> Column:
    if layout.messages:

        def turn(m: Column) -> Column:
            role = m[layout.role]
            for old, new in layout.roles.items():
                role = F.when(m[layout.role] == old, F.lit(new)).otherwise(role)
            return F.struct(role.cast("string").alias("role"), m[layout.text].cast("string").alias("text"))

        return F.transform(F.col(layout.messages), turn)
    turns = [
        F.when(
            F.lit(path not in layout.optional) | F.col(path).isNotNull(),
            F.struct(F.lit(role).alias("role"), F.col(path).cast("string").alias("text")),
        )
        for role, path in layout.fields
        if path in present
    ]
    return F.array_compact(F.array(*turns))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Conversations as (conv_id, layout, turns), whatever their layout."""
    present = field_paths(records.schema)
    if rows := layout_of_rows(present):
        turns = F.sort_array(F.collect_list(F.struct(rows.turn, rows.role, rows.text)))
        return records.groupBy(F.col(rows.conversation).alias("conv_id")).agg(
            F.lit(rows.name).alias("layout"),
            F.transform(turns, lambda t: F.struct(t[rows.role].alias("role"), t[rows.text].alias("text"))).alias("turns"),
        )
    usable = [x for x in LAYOUTS if not x.turn and present >= set(x.paths)]
    known = sorted({p for x in usable for p in x.paths})
    filled = [F.when(F.col(p.split(".")[0]).isNotNull(), F.lit(p)) for p in known]
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for x in usable:
        fits = F.col("_fingerprint") == fingerprint(x.paths)
        layout = F.when(fits, F.lit(x.name)).otherwise(layout)
        turns = F.when(fits, _turns_of(x, present)).otherwise(turns)
    key = F.col("conv_id") if "conv_id" in records.columns else F.lit(None).cast("long")
    return records.withColumn("_fingerprint", row_fingerprint(filled) if filled else F.lit(None).cast("string")).select(
        key.alias("conv_id"), layout.alias("layout"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns")
    )


def escape(text: Column) -> Column:
    """The text without any control string: backslashes are doubled, ``<|`` is split by one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chat(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_runs`` to conversations in canonical turns."""

    def marked(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.struct(
            F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
            escape(text).alias("text"),
            (role == learn).alias("learned"),
        )

    def run(t: Column) -> Column:
        return F.struct(
            F.length(t["head"]).alias("before"), F.when(t["learned"], F.length(t["text"])).otherwise(0).alias("learned")
        )

    return (
        conversations.withColumn("_marked", F.transform("turns", marked))
        .withColumn(
            "formatted",
            F.array_join(F.transform("_marked", lambda t: F.concat(t["head"], t["text"], F.lit(END))), ""),
        )
        .withColumn("loss_runs", F.transform("_marked", run))
        .drop("_marked")
    )


def _pieces(formatted: Column) -> Column:
    """The marked turns of a formatted conversation, each with its marks."""
    return F.filter(F.split(formatted, r"(?=<\|turn\|>)"), lambda p: p != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with their texts as they were."""

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(TURN) + 1), F.length(piece) - len(TURN) - len(END))
        return F.struct(
            unescape(F.substring_index(body, TEXT, 1)).alias("role"),
            unescape(F.substring_index(body, TEXT, -1)).alias("text"),
        )

    return F.transform(_pieces(formatted), turn)


def read_learned(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    learned = F.zip_with(
        _pieces(formatted), loss_runs, lambda p, r: unescape(F.substring(p, r["before"] + 1, r["learned"]))
    )
    return F.array_join(learned, "")
