"""Shard balance and movement; source targets, repeats and training order."""

from collections import Counter

import pytest

from roadlake.llm.mixing import curriculum, mixed, source_targets
from roadlake.llm.sharding import assign_shards, fill_shards


def placed(df, shards=8):
    rows = assign_shards(df, shards=shards).collect()
    for shard in range(shards):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter(r["shard"] for r in rows)
    counts = [sizes[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    return rows


def test_counts_differ_by_one_at_most(rows):
    for n in (0, 1, 7, 8, 9, 1003):
        assert len(placed(rows([(i, "x") for i in range(n)], "doc_id long, text string"))) == n


def test_a_key_of_half_the_rows_is_spread(rows):
    data = [(None if i % 2 else i, i, "was here") for i in range(999)]
    got = placed(rows(data, "doc_id long, part int, shard string"))
    assert sorted(r["part"] for r in got) == list(range(999))


def test_one_more_shard_moves_few_rows(rows):
    docs = rows([(i,) for i in range(4000)], "doc_id long")
    before, after = ({r["doc_id"]: r["shard"] for r in placed(docs, n)} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_overflow_goes_on_clockwise():
    runs = fill_shards({10: 100, 500: 3}, 4)
    assert sum(end - first for _, first, end, _, _ in runs) == 103
    assert Counter({s: sum(e - f for _, f, e, x, _ in runs if x == s) for s in range(4)}) == Counter({0: 26, 1: 26, 2: 26, 3: 25})


def test_targets_share_the_excess_by_weight(rows):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, None: 300}
    got = {r["source"]: r for r in source_targets(rows(list(sizes.items()), "source string, size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    want, full = {}, set()
    while True:  # share, cut what is above, share again
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else left * w / sum(weights[o] for o in weights if o not in full) for s, w in weights.items()}
        over = {s for s in want if s not in full and want[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert {s: r["target"] for s, r in got.items()} == pytest.approx(want)
    assert sum(r["target"] * r["trend"] for r in got.values()) == pytest.approx(0)


def test_documents_are_taken_up_to_the_target(rows):
    data = [(i, ["a", "b", None][i * i % 3], 1 + i * 7 % 50, i * 2919 * 10**12, "mine") for i in range(3000)] + [(9000, "a", None, 5, "mine")]
    docs = rows(data, "doc_id long, source string, size long, draw long, target string")
    got = curriculum(docs).collect()
    assert len(got) == len(data)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        if own:
            assert abs(sum(len(r["positions"]) * (r["size"] or 0) for r in own) - own[0]["target"]) <= 25
    assert all(0 <= p <= 1 for r in got for p in r["positions"]) and all(len(r["positions"]) <= 2 for r in got)
    again = curriculum(docs.repartition(5)).collect()
    assert {r["doc_id"]: r["positions"] for r in got} == {r["doc_id"]: r["positions"] for r in again}


def test_a_fading_source_comes_early(rows):
    docs = rows([(i, "ab"[i % 2], 10, i * 10**15) for i in range(2000)], "doc_id long, source string, size long, draw long")
    got = curriculum(docs, weights=(1.0, 1.0), trends=(-0.9, 0.9), budget=1.0).collect()
    mean = {s: sum(p[0] for p in at) / len(at) for s in "ab" if (at := [r["positions"] for r in got if r["source"] == s and r["positions"]])}
    assert mean["a"] == pytest.approx(0.5 - 0.9 / 12, abs=0.01) and mean["b"] == pytest.approx(0.5 + 0.9 / 12, abs=0.01)


def test_mixed_keeps_columns_and_repeats_documents(rows):
    docs = rows([(1, "a b c", "s", "p"), (2, None, None, "q"), (3, "d e", "t", "r"), (None, "", "s", "r")],
                "doc_id long, text string, source string, position string")
    got = mixed(docs)
    assert got.columns == docs.columns and max(Counter(r["doc_id"] for r in got.collect()).values()) <= 2
    assert mixed(docs.limit(0)).count() == 0
