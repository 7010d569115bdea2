"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random

import xxhash

from searchlens.llm import chunks, contamination, simhash


def words(n, seed):
    return [f"w{random.Random(f'{seed}/{i}').randrange(5000)}" for i in range(n)]


def fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies():
    """Made-up texts: a base with single words changed, copies, unrelated and empty ones."""
    base, rows = words(400, "base"), [(7, None), (3, " "), (900, ""), (None, "alone"), (50, "One Two"), (51, "one two")]
    for i in range(60):
        changed = list(base)
        changed[i * 5] = "changed"
        rows.append((100 + i, " ".join(changed)))
    return rows + [(300 + i, " ".join(words(80, i))) for i in range(30)] + [(300, " ".join(words(80, 0)))]


def test_groups_are_the_components_of_all_links(documents):
    rows = near_copies()
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for k, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[k]:
                old, new = group[i], group[k]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None), default=None) for g in group}
    expected = sorted((str(r[0]), p, str(least[g])) for r, p, g in zip(rows, prints, group, strict=True))
    found = simhash.near_duplicates(simhash.add_fingerprints(documents(rows))).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == expected
    kept = simhash.keep_first(documents(rows))
    assert kept.count() == len(set(group))
    assert kept.columns == documents(rows).columns


def test_ring_keys_catch_every_pair_within_the_budget():
    rng = random.Random(5)
    masks = [m % 2**64 for m, _ in simhash.ring_masks()]
    for _ in range(3000):
        differ = sum(1 << b for b in rng.sample(range(64), rng.randint(0, simhash.MAX_BITS)))
        assert any(differ & m == 0 for m in masks)


def test_no_documents_have_no_groups(documents):
    assert simhash.near_duplicates(simhash.add_fingerprints(documents([]))).count() == 0
    assert chunks.remove_repeats(documents([])).count() == 0


def test_long_passages_stay_only_where_they_stand_first(documents):
    passage = words(60, "passage")
    own = {i: words(150, i) for i in range(8)}
    rows = [(i, " ".join(own[i][: i * 9] + passage + own[i][i * 9 :])) for i in range(4)]
    rows += [(i, "\n".join(own[i])) for i in range(4, 8)]
    rows += [(20, " ".join(own[7][:25])), (21, None), (22, " "), (None, rows[0][1]), (7, rows[7][1])]
    rows += [(30, " ".join(words(90, "twice") * 2))]
    found = chunks.remove_repeats(documents(rows)).collect()
    assert len(found) == len(rows)
    changed = {r.doc_id: r for r in found if r.n_removed}
    assert set(changed) == {1, 2, 3}
    for i, r in changed.items():
        assert r.repeats_of == [0]
        assert 32 <= r.n_removed <= 60
        assert set(own[i]) <= set(r.text.split())
    texts = dict(rows)
    assert all(r.text == texts[r.doc_id] for r in found if not r.n_removed)


def test_text_stays_whose_short_runs_stand_in_different_documents(documents):
    text = words(200, "own")
    rows = [(i, " ".join(text[i * 6 : i * 6 + 28])) for i in range(33)] + [(90, " ".join(text))]
    assert all(r.n_removed == 0 for r in chunks.remove_repeats(documents(rows)).collect())


def test_passages_cover_all_chunks_of_a_repeated_run():
    passage = words(300, "passage")
    other = " ".join(passage).encode()
    known = set(chunks._digests(other, chunks.cut(other)[0]).tolist())
    for i in range(40):
        text = " ".join(words(40, i) + passage[i * 6 : i * 6 + 60] + words(40, -i - 1)).encode()
        stops, sizes = chunks.cut(text)
        shared = [k for k, d in enumerate(chunks._digests(text, stops).tolist()) if d in known]
        assert sizes[shared].sum() >= chunks.MIN_WORDS
        digests = set(chunks.passages(other)[0].tolist())
        found = [range(a, b) for d, a, b in zip(*(x.tolist() for x in chunks.passages(text)), strict=True) if d in digests]
        assert sorted({k for run in found for k in run}) == shared


def test_benchmark_hits_equal_a_plain_search(documents, spark):
    items = [(1, "Alpha, beta! gamma"), (2, " ".join(words(30, "item"))), (3, None), (4, "..."), (2, " ".join(words(30, "item")))]
    long = words(30, "item")
    texts = [
        "say ALPHA beta-gamma alpha beta gamma now",
        " ".join(words(40, "x") + long[3:20] + words(40, "y")),
        " ".join(long[:12]),
        None,
        "!!",
        " ".join([*long, *long]),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_matches(documents(enumerate(texts)), bench).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(6)] == [
        (8, 6, ["1"]),
        (97, 17, ["2"]),
        (12, 0, []),
        (0, 0, []),
        (0, 0, []),
        (60, 60, ["2"]),
    ]
    assert [found[i].contaminated for i in range(6)] == [True, True, False, False, False, True]
    assert found[1].matches[0].asDict() == {"start": 40, "words": 17}
    nothing = contamination.find_matches(documents([(1, "a")]), bench.where("item_id > 9")).collect()
    assert [(r.n_words, r.n_hit) for r in nothing] == [(1, 0)]


def test_benchmark_blocks_are_searched_one_after_another(documents, spark):
    items = [(i, " ".join(f"b{i}x{k}" for k in range(20))) for i in range(4)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([(1, f"{items[0][1]} between {items[3][1]}"), (2, items[2][1]), (3, "clean"), (4, None)])
    one, many = (
        {r.doc_id: (r.n_hit, r.items, r.contaminated) for r in contamination.find_matches(docs, bench, block_bytes=n).collect()}
        for n in (contamination.BLOCK_BYTES, 1)
    )
    assert one == many == {1: (40, ["0", "3"], True), 2: (20, ["2"], True), 3: (0, [], False), 4: (0, [], False)}
