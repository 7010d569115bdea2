"""Quality rules, source mixing and sharding."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlens.llm import mixing, quality, sharding
from searchlens.llm.words import count_words

PROSE = " ".join(f"the word{i} of a story{i}" for i in range(20))


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def test_measures_equal_a_plain_count(documents):
    texts = [None, "", " \t\n", "a", "a a a a a", "x y z x y z q", "l1\nl1\n\n\nl1 \nl2", "é#%é\x0b& b", PROSE, PROSE * 9]
    rows = quality.judge(documents(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated_words(text)


def test_prose_is_kept_and_junk_is_not(documents):
    junk = {2: "buy## now%% " * 40, 3: "short text", 4: " ".join(f"w{i}|$$" for i in range(99)), 5: None}
    kept = quality.judge(documents([(1, PROSE), *junk.items()])).where("kept").select("doc_id").collect()
    assert [r.doc_id for r in kept] == [1]


def mix(docs):
    draw = mixing.draw_order(1, F.col("doc_id"), F.col("text"))
    sized = docs.select("source", count_words(F.col("text")).alias("size"), draw.alias("draw"))
    return mixing.repetitions(docs, mixing.plan_mix(sized, (3, 1, 2)), draw).collect()


def test_mix_fills_targets_and_caps_small_sources(documents):
    rows = [(i, "w " * (i % 13 + 1), None, "abc"[min(i % 10, 2)]) for i in range(600)]
    rows += [(1000 + i, "w w w", None, None) for i in range(50)] + [(2000, None, None, "a")]
    found = mix(documents(rows))
    assert len(found) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        n = len((r.text or "").split())
        assert r.repeats in (0, 1, 2)
        size[r.source] += n
        taken[r.source] += n * r.repeats
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    level = {s: target[s] / w for s, w in (("a", 3), ("b", 1), ("c", 2), (None, 3)) if target[s] < 2 * size[s] - 1e-6}
    assert level and max(level.values()) - min(level.values()) < 1e-6
    for s in size:
        assert target[s] <= 2 * size[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 13
    assert sorted(map(str, found)) == sorted(map(str, mix(documents(rows))))


def test_sources_of_few_documents_come_near_their_targets(documents):
    sizes = {"a": [700, 650, 400, 190, 90, 60, 30, 8], "b": [600, 500, 260, 130, 60, 33, 16, 8, 4, 2], "c": [3000, 10, 9]}
    rows = [(100 * k + i, "w " * n, None, source) for k, (source, ns) in enumerate(sizes.items()) for i, n in enumerate(ns)]
    found = mix(documents(rows + rows[2:3]))
    for source in "ab":
        mine = [r for r in found if r.source == source]
        taken = sum(r.repeats * len(r.text.split()) for r in mine)
        assert taken == pytest.approx(mine[0].target, rel=0.03)
        assert max(r.repeats for r in mine) <= 2


def test_mix_of_nothing_is_empty(documents):
    assert mix(documents([])) == []


def test_new_shard_only_takes_rows_and_slots_have_no_gaps(documents):
    docs = documents([(i // 2 * 2, "t", None, "s") for i in range(900)] + [(None, "a"), (None, None)])
    rows = sharding.assign_shards(docs, "doc_id", [1.0, 1.0, 2.0], spread=["n_chars"]).collect()
    assert len(rows) == 902
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(3)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert 1.5 < len(by_shard[2]) / len(by_shard[0]) < 2.7
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {3}
    assert 0.1 < len(moved) / len(rows) < 0.3
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert sharding.assign_shards(documents([]), "doc_id", [1.0]).count() == 0


def test_one_long_document_does_not_end_the_draw(spark):
    step = 2**63 // 1201
    docs = spark.range(1201).select(
        F.lit("web").alias("source"),
        F.when(F.col("id") == 600, 12000).otherwise(10).cast("long").alias("size"),
        (F.col("id") * step).alias("draw"),
    )
    plan = mixing.plan_mix(docs, [1.0])
    mixed = mixing.repetitions(docs, plan, F.col("draw")).selectExpr("sum(size * repeats) AS taken", "max(target) AS target")
    assert mixed.first().asDict() == {"taken": 36000, "target": 36000.0}
