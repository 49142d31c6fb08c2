"""Nearest neighbours against a comparison of every query with all vectors."""

import numpy as np

from roadlake.llm.neighbours import nearest_neighbours

VECTORS = "vec_id long, embedding array<double>, score string"


def plain_answers(data, wanted):
    """The nearest others of every row whose id is a multiple of 20, best first."""
    width = max(len(v) for _, v in data)
    ids = np.array([i for i, _ in data])
    all_of_them = np.array([v + [0.0] * (width - len(v)) for _, v in data])
    out = {}
    for row in np.flatnonzero(ids % 20 == 0):
        scores = all_of_them @ all_of_them[row]
        order = [i for i in np.lexsort((ids, -scores)) if i != row][:wanted]
        out[int(ids[row])] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def found(table, **options):
    answers = {}
    for row in sorted(nearest_neighbours(table, "vec_id % 20 = 0", **options).collect()):
        answers.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(answers[row["query_id"]])
    return answers


def test_most_neighbours_are_found(rows):
    draw = np.random.default_rng(3)
    crowd = draw.normal(size=16) + draw.normal(scale=0.2, size=(1500, 16))  # a third of all in one place
    vectors = np.vstack([draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, size=(3000, 1)), crowd])
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    want, got = plain_answers(data, 20), found(rows([(i, v, "n") for i, v in data], VECTORS).repartition(8))
    assert got.keys() == want.keys() and all(len(a) == 20 for a in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert np.mean(hits) / 20 >= 0.95
    for query, answers in got.items():
        np.testing.assert_allclose([s for _, s in answers], vectors[[i for i, _ in answers]] @ vectors[query], rtol=1e-12)


def test_few_equal_and_odd_vectors(rows):
    data = [(i, [float(i % 7), 1.0, -2.0]) for i in range(200)] + [(300, [1e30, 1.0]), (320, [2.0])]
    odd = [(400, None), (420, []), (440, [0.0, 0.0]), (460, [None, 1.0]), (480, [float("nan"), 1.0]), (500, [float("inf")]), (None, [1.0, 2.0])]
    got = found(rows([(i, v, None) for i, v in data + odd], VECTORS), wanted=8)
    assert {q: [i for i, _ in a] for q, a in got.items()} == {q: [i for i, _ in a] for q, a in plain_answers(data, 8).items()}
    assert found(rows([(0, [1.0], None)], VECTORS)) == {} == found(rows([], VECTORS))
    assert found(rows([(0, [1.0], None), (1, [3.0], None)], VECTORS)) == {0: [(1, 3.0)]}
