"""Groups of similar documents against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logwarden.llm import set_similarity


def _texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    shared = [rng.choice(words) for _ in range(60)]
    texts: list[str | None] = []
    for size in (30, 80, 200):
        base = [rng.choice(words) for _ in range(size)]
        # chains of edits: neighbours are similar, the ends need not be
        for _ in range(40):
            texts.append(" ".join(base))
            if rng.random() < 0.5:
                base = list(base)
            for _ in range(rng.randrange(1, 4)):
                base[rng.randrange(size)] = rng.choice(words)
    texts += [" ".join([*shared, *(rng.choice(words) for _ in range(rng.randrange(5, 40)))]) for _ in range(60)]
    texts += [texts[0].upper(), texts[1] + " more", None, "", " \n", "one two", "One\ttwo", "two one", "a b c d e", "é É", "é É"]
    texts.append("a b " * 400)
    return texts


def _shingles(text: str | None, size: int) -> frozenset:
    words = [bytes(w).lower() for w in (text or "").encode().split()]
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("seed, block_sets, leaders, percent", [(1, 512, 16, 80), (2, 4, 1, 80), (3, 16, 2, 60)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, block_sets, leaders, percent):
    monkeypatch.setattr(set_similarity, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(set_similarity, "LEADERS", leaders)
    rows = [(3 * i, t, 1, "mine") for i, t in enumerate(_texts(seed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, component_id string")
    sets = {i: _shingles(t, 5) for i, t, *_ in rows}
    group = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and (common := len(sets[a] & sets[b])) and 100 * common >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = set_similarity.similar_documents(docs, percent=percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_rows_missing_ids_and_no_documents(spark):
    text = "the same words stand in all of these rows"
    rows = [(4, text), (4, text), (None, text), (9, text + " too"), (None, "other words that stand alone here"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in set_similarity.similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted([(4, 4), (4, 4), (None, 4), (9, 4), (None, None), (5, 5)], key=str)
    assert set_similarity.similar_documents(docs.limit(0)).count() == 0


def test_index_lists_are_found_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "GROUP_ENTRIES", 50)
    rng = random.Random(5)
    sets = {(i % 3 << 33) + i: sorted(rng.sample(range(1 << 47, (1 << 47) + 900), rng.randrange(1, 12))) for i in range(200)}
    rows = [(i, 5 * len(tokens), tokens) for i, tokens in sets.items()]
    lists = set_similarity._lists(spark.createDataFrame(rows, "id long, n long, tokens array<long>").repartition(3))
    holders = {}
    for i, tokens in sets.items():
        for position, token in enumerate(tokens):
            holders.setdefault(token, []).append((i, 5 * len(tokens), position))
    expected = {(t, min(held)[0], *one) for t, held in holders.items() if len(held) > 1 for one in held}
    got = [(r["token"], r["leader"], r["id"], r["n"], r["position"]) for r in lists.collect()]
    assert len(got) == len(expected) and set(got) == expected
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("FlatMapGroupsInPandas") == 1


def test_sketches_never_rule_out_a_linked_pair():
    rng = np.random.default_rng(3)
    for size in (1, 2, 30, 500, 4000):
        for replaced in {0, 1, size // 9, size // 3, size}:
            held = np.unique(rng.integers(0, 1 << 48, size + replaced, dtype=np.uint64))
            one, two = held[:size], held[replaced:]
            common = len(np.intersect1d(one, two))
            most = set_similarity.most_in_common(len(one), set_similarity.sketch(one), len(two), set_similarity.sketch(two))
            assert common <= most <= size
            # sketches of dissimilar sets must be of use, or all of them would be compared whole
            assert size < 500 or replaced < size // 3 or 100 * most < 80 * (2 * size - most)


def test_only_pairs_left_open_by_their_sketches_are_compared_whole(spark, monkeypatch):
    whole = []
    side_by_side = set_similarity._side_by_side

    def watched(pairs, shingled, column, keep):
        if column == "shingles":
            whole.extend((r["a"], r["b"]) for r in pairs.collect())
        return side_by_side(pairs, shingled, column, keep)

    monkeypatch.setattr(set_similarity, "_side_by_side", watched)
    words = [f"w{i}" for i in range(900)]
    # made-up texts: the second is a near copy of the first, the third shares a third of it
    texts = [words[:300], words[:290] + words[600:610], words[200:500]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    shingled = set_similarity._shingled(docs.coalesce(1), 5)
    rows = {r["doc_id"]: r["row"] for r in shingled.collect()}
    pairs = spark.createDataFrame([(rows[0], rows[1]), (rows[0], rows[2])], "a long, b long")
    compared = {r["b"]: (r["least"], r["most"]) for r in set_similarity._compare(pairs, shingled, 80).collect()}
    assert whole == [(rows[0], rows[1])]
    assert compared[rows[1]] == (286, 286)
    assert compared[rows[2]][0] == 0 and 96 <= compared[rows[2]][1] < 264
