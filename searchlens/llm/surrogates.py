"""Personal data and secrets replaced by surrogates of the same kind.

Each distinct entity gets one surrogate, drawn with a secret key, so all its
mentions stay recognisably the same person, phone or account. Surrogates keep
the script, case, length and punctuation of what they replace; given names keep
their gender, card and account numbers their check digits. A surrogate that equals another
one, or any entity that really occurs, is drawn again, so different entities
stay different over the whole corpus.

Defined cases: null and blank texts stay as they are; repeated rows are
replaced alike; an empty table gives no rows; input columns named like a result
are replaced.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.llm.arrow import pieces, with_columns
from searchlens.llm.tables import written

#: Forms of address, by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "г-жа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "г-н"],
    "": ["Dr", "Prof"],
}
#: Given names to choose from, by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Anna Clara Elena Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera".split(),
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Leon Martin Oscar Paul Simon Victor".split(),
    ("latin", ""): "Alex Andrea Chris Dominique Kim Luca Nicola Robin Sacha Toni".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Сергей".split(),
    ("cyrillic", ""): "Саша Женя Валя Слава".split(),
}
#: Syllables that surnames are built from, by script.
SYLLABLES = {
    "latin": "bel cor dan fer gal hol kan lin mar nor pel ros sten tor val wen".split(),
    "cyrillic": "бел вол гор дан кор лин мар нов пет рос сол тар".split(),
}

#: Words after which people say their own name.
INTRODUCTIONS = ["my name is", "mein Name ist", "ich heiße", "je m'appelle", "mon nom est", "me llamo", "mi nombre es", "меня зовут"]
#: Words that start a sentence and are not names: a title may end the sentence before.
SENTENCE_STARTS = set(
    "he she it they we you the this that these those there then but and so when if as in on at his her their my our "
    "what who how why where after before also however yes no not er sie es wir ihr ich der die das dann aber und wenn "
    "il elle ils elles nous vous je un une mais et quand él ella ellos ellas nosotros yo pero cuando "
    "он она они мы вы но когда это".split()
)

_TITLE = "|".join(t for group in TITLES.values() for t in group)
_INTRODUCTION = "|".join(INTRODUCTIONS)
#: What stands before a secret, in any case.
_SECRET = r"(?i:token|secret|password|passwd|api[_-]?key|key)[\"']?\s*[=:]"

#: A quick sign that a text may hold an entity; texts without it are not searched.
CLUE = rf"[0-9@]|(?<!\w)(?:{_TITLE})(?!\w)|{_SECRET}|(?iu:{_INTRODUCTION})"

#: Phone numbers in short groups, with a country code, or with a leading zero. Other
#: digits in one piece may be any number, unless a word before them tells.
_PHONE = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,3}"
    r"|\+\d{9,15}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?|\d{1,5}[ ./-])?\d{5,11}"
    r"|(?<![.,])(?:0\d{1,5}[ /-]?|\(0\d{1,5}\)[ /-]?)\d{4,9}"
)
_ENTITY = re.compile(
    r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    rf"|{_SECRET}\s*[\"']?(?P<secret>[\w+/.=-]{{8,}})"
    r"|(?<!\w)(?P<hex>[0-9a-fA-F]{32,128})(?!\w)"
    r"|(?<![\w.])(?P<ip>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3})(?![\w]|\.\d)"
    r"|(?<!\w)(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<!\w)(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"
    rf"|(?<!\w)(?P<phone>{_PHONE})(?!\w)"
    r"|\b(?i:tel|telefon|phone|call|mobile|fax)\b\W{1,3}(?P<line>\d{9,12})(?!\w)"
    rf"|\b(?:(?P<title>{_TITLE})\b\.?|(?i:{_INTRODUCTION}))\s+(?P<name>[^\W\d_a-z]\w+(?:[ -][^\W\d_a-z]\w+){{0,2}})"
)


def _phone_like(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15 and (text[0] in "+(0" or len(re.findall(r"\d+", text)) >= 3)


def find_entities(text: str) -> list[tuple[int, int, str, str, str]]:
    """(start, end, kind, entity, gender) in order; equal entities are equal whatever their spelling.

    Names are told by a form of address or an introduction; all other mentions of them in the text count too.
    """
    found = list(_marked_entities(text))
    names: dict[str, tuple[str, str, str]] = {}
    for start, end, kind, entity, gender in found:
        if kind in ("given", "surname"):
            for spelling in (text[start:end], text[start:end].title(), entity.upper()):
                names.setdefault(spelling, (kind, entity, gender))
    if not names:
        return found
    longest_first = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    starts = [e[0] for e in found]
    further = []
    # The s of a genitive may follow.
    for m in re.finditer(rf"(?<!\w)(?:{longest_first})(?=s?(?!\w))", text):
        i = bisect_right(starts, m.start())
        if (i == 0 or found[i - 1][1] <= m.start()) and (i == len(found) or m.end() <= starts[i]):
            further.append((m.start(), m.end(), *names[m[0]]))
    return sorted(found + further)


def _marked_entities(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Entities that their form or the words before them tell."""
    for m in _ENTITY.finditer(text):
        if m["name"]:
            gender = next((g for g, titles in TITLES.items() if m["title"] in titles), "")
            words = list(re.finditer(r"[^\s-]+", m["name"]))
            words = words[: next((i for i, w in enumerate(words) if w[0].lower() in SENTENCE_STARTS), None)]
            for i, word in enumerate(words):
                kind = "surname" if i == len(words) - 1 and (i or m["title"]) else "given"
                at = m.start("name") + word.start()
                yield at, at + len(word[0]), kind, word[0].lower(), gender if kind == "given" else ""
            continue
        kind = m.lastgroup
        start, end, value = m.start(kind), m.end(kind), m[kind]
        if kind in ("phone", "line"):
            if kind == "phone" and not _phone_like(value):
                continue
            kind, value = "phone", re.sub(r"\D", "", value)[-10:]
        elif kind == "card":
            value = re.sub(r"\D", "", value)
        elif kind == "account":
            value = value.replace(" ", "")
            if _account_check(value[:2], value[4:]) != value[2:4]:
                continue
        elif kind == "email":
            value = value.lower()
        elif kind == "hex":
            kind = "secret"
        yield start, end, kind, value, ""


class Draw:
    """Numbers that follow from the key and the entity alone."""

    def __init__(self, key: bytes, *parts: str) -> None:
        self.key, self.parts, self.block, self.left = key, "\0".join(parts), 0, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 32:
            digest = hmac.digest(self.key, f"{self.parts}\0{self.block}".encode(), hashlib.sha256)
            self.left, self.value, self.block = 1 << 256, int.from_bytes(digest), self.block + 1
        self.left //= n
        self.value, found = divmod(self.value, n)
        return found


def _same_shape(text: str, draw: Draw) -> str:
    """Digits for digits and letters for letters of the same case; hexadecimal stays so."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", text) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(draw.below(10)))
        elif c.isalpha():
            new = letters[draw.below(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _check_digit(digits: str) -> str:
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _account_check(country: str, number: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{number}{country}00')) % 97:02d}"


def surrogate(key: bytes, kind: str, entity: str, gender: str, attempt: int) -> str:
    """The replacement that the key gives an entity; further attempts give others."""
    draw = Draw(key, kind, entity, str(attempt))
    script = "cyrillic" if re.search(r"[Ѐ-ӿ]", entity) else "latin"
    if kind == "given":
        names = GIVEN_NAMES[script, gender]
        return "-".join(names[draw.below(len(names))] for _ in range(attempt // 4 + 1)).lower()
    if kind == "surname":
        return "".join(SYLLABLES[script][draw.below(len(SYLLABLES[script]))] for _ in range(3 + attempt // 2))
    if kind == "email":
        name, _, host = entity.partition("@")
        return f"{_same_shape(name, draw)}@{_same_shape(host.partition('.')[0], draw)}.example.org"
    if kind == "ip":  # from the block that no network uses
        return ".".join(str(x) for x in (240 + draw.below(15), draw.below(256), draw.below(256), draw.below(256)))
    if kind == "card":
        digits = entity[0] + _same_shape(entity[1:-1], draw)
        return digits + (_check_digit(digits) if _check_digit(entity[:-1]) == entity[-1] else str(draw.below(10)))
    if kind == "account":
        number = _same_shape(entity[4:], draw)
        return entity[:2] + _account_check(entity[:2], number) + number
    if kind == "phone" and entity[0] == "0":
        return "0" + _same_shape(entity[1:], draw)
    return _same_shape(entity, draw)


def _fit(kind: str, original: str, new: str) -> str:
    """The surrogate in the spelling of the mention."""
    if kind in ("phone", "card"):
        digits, out = list(new), []
        for c in reversed(original):
            out.append(digits.pop() if c.isdigit() and digits else c)
        return "".join(reversed(out))
    if kind == "account":
        signs = iter(new)
        return "".join(c if c == " " else next(signs) for c in original)
    if kind in ("given", "surname"):
        return new.upper() if original.isupper() and len(original) > 1 else new.title()
    return new


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """One surrogate per (kind, entity), all different and none an entity itself.

    In each round the smallest entity of those that drew a surrogate keeps it;
    the others draw again.
    """
    schema = "kind string, entity string, gender string, surrogate string"
    settled, waiting, attempt = None, entities, 0
    while True:

        def draw(frames: Iterator[pd.DataFrame], attempt: int = attempt) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = zip(frame["kind"], frame["entity"], frame["gender"], strict=True)
                yield frame.assign(surrogate=[surrogate(key, *row, attempt) for row in rows])

        drawn = written(waiting.select("kind", "entity", "gender").mapInPandas(draw, schema), "drawn")
        taken = entities.select("kind", F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti")
        winners = free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        winners = written(winners if settled is None else winners.unionByName(settled), "surrogates")
        waiting = written(drawn.join(winners, ["kind", "entity"], "left_anti"), "waiting")
        settled, attempt = winners, attempt + 1
        if waiting.isEmpty():
            return settled


def replace_entities(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with surrogates in their texts, and ``n_replaced``.

    Only documents that hold an entity are joined with their surrogates; all
    others pass through.
    """
    docs = docs.drop("n_replaced")
    columns = docs.columns
    clue = F.coalesce(F.col(text).rlike(CLUE), F.lit(False))
    kind = "array<struct<start:int,end:int,kind:string,entity:string,gender:string>>"
    arrow_kind = pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32())] + [(c, pa.string()) for c in ("kind", "entity", "gender")])
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            found = [
                [dict(zip(("start", "end", "kind", "entity", "gender"), e, strict=True)) for e in find_entities(t.decode())]
                for t in texts
            ]
            yield with_columns(batch, columns, {"_found": pa.array(found, arrow_kind)})

    found_schema = T.StructType([*docs.schema.fields, T.StructField("_found", T._parse_datatype_string(kind))])
    searched = docs.where(clue).mapInArrow(find, found_schema).withColumn("_row", F.monotonically_increasing_id())
    searched = written(searched, "searched")
    mentions = searched.select("_row", F.explode("_found").alias("e")).select("_row", "e.kind", "e.entity", "e.gender")
    entities = mentions.groupBy("kind", "entity").agg(F.max("gender").alias("gender"))
    named = assign_surrogates(written(entities, "entities"), key)
    chosen = (
        mentions.select("_row", "kind", "entity")
        .distinct()
        .join(named, ["kind", "entity"])
        .groupBy("_row")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "entity"), "surrogate"))).alias("_new"))
    )

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, text):
            extra = batch.select(["_found", "_new"]).to_pydict()
            done = []
            for body, found, new in zip(texts, extra["_found"], extra["_new"], strict=True):
                body, new, parts, at = body.decode(), dict(new), [], 0
                for e in found:
                    parts += [body[at : e["start"]]]
                    parts += [_fit(e["kind"], body[e["start"] : e["end"]], new[f"{e['kind']} {e['entity']}"])]
                    at = e["end"]
                done.append("".join([*parts, body[at:]]))
            columns_now = {c: batch.column(batch.schema.get_field_index(c)) for c in columns}
            columns_now[text] = pa.array(done, pa.string())
            yield with_columns(batch, [], columns_now | {"n_replaced": pa.array([len(x) for x in extra["_found"]], pa.int64())})

    schema = T.StructType([*docs.schema.fields, T.StructField("n_replaced", T.LongType())])
    replaced = searched.join(chosen, "_row").mapInArrow(replace, schema)
    untouched = searched.where(F.size("_found") == 0).select(*columns).union(docs.where(~clue))
    return replaced.union(untouched.withColumn("n_replaced", F.lit(0).cast("long")))
