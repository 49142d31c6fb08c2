"""Fingerprint groups, vector links and connected components against brute-force versions."""

import random

import numpy as np
import xxhash

from roadlake.operators.components import connected_components
from roadlake.llm.simhash import fingerprint, group_fingerprints, keep_one_of_each
from roadlake.llm.vectors import link_vectors

DOCS = "doc_id long, text string, fingerprint string, row int"


def smallest_reachable(nodes, linked):
    """Group `nodes` by the test `linked`, pair by pair."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_random_links(rows):
    draw = random.Random(3)
    for n in (2, 30, 200):
        links = [(draw.randrange(n), draw.randrange(n)) for _ in range(n * 2 // 3)] + [(5, 5), (None, 1), (0, 1), (1, 0)]
        known = {frozenset(x) for x in links if None not in x}
        want = smallest_reachable(range(n), lambda a, b: frozenset((a, b)) in known)
        got = {r["node"]: r["component"] for r in connected_components(rows(links, "a long, b long")).collect()}
        assert got == {k: v for k, v in want.items() if any(k in p and len(p) == 2 for p in known)}


def test_components_of_a_chain_and_of_nothing(rows):
    chain = connected_components(rows([(i, i + 1) for i in range(100)], "a long, b long")).collect()
    assert {r["component"] for r in chain} == {0} and len(chain) == 101
    assert connected_components(rows([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    for text in ("", " \n", "One", "one two", "One TWO three", "a b c d", "É x Y z ß q r", "x " * 500, "a\tb\x0bc\x0cd\re"):
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text), text
    assert fingerprint(None) == 0


def test_fingerprints_group_at_two_bits(rows):
    draw = random.Random(1)
    values = [0, -1, 1 << 62]
    for _ in range(60):
        values.append(draw.choice(values) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) if draw.random() < 0.7
                      else draw.getrandbits(63) - (1 << 62))
    docs = [(i, v) for i, v in enumerate(values + values[:5])]
    want = smallest_reachable(range(len(docs)), lambda a, b: ((docs[a][1] ^ docs[b][1]) % (1 << 64)).bit_count() <= 2)
    groups = {r["fingerprint"]: r["component_id"] for r in group_fingerprints(rows(docs, "doc_id long, fingerprint long")).collect()}
    assert {i: groups[v] for i, v in docs} == want


def test_one_row_stays_of_each_group(rows):
    long = " ".join(f"w{i}" for i in range(400))
    data = [(3, long, "x", 1), (1, long.upper(), "y", 2), (1, long, "z", 3), (None, long, None, None), (7, None, "n", 4),
            (8, "", "e", 5), (None, "alone in here today", "a", 6), (9, "another text of its own", None, 7)]
    kept = keep_one_of_each(rows(data, DOCS))
    assert kept.columns == ["doc_id", "text", "fingerprint", "row"]
    got = kept.collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "7", "9", "None"]
    assert keep_one_of_each(rows([], DOCS)).count() == 0


def test_vector_links_equal_all_pairs(rows):
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(12, 8))
    vectors = np.vstack([centers[i % 12] + draw.normal(scale=0.35, size=8) for i in range(300)] + [draw.normal(size=(100, 8))])
    vectors = np.vstack([vectors, vectors[:20], vectors[:20] * 3])
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [float("inf")] * 8), (904, []), (905, [1.0, 2.0]),
           (906, [2.0, 4.0]), (907, [None] + [1.0] * 7)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    want = smallest_reachable(range(len(data)), lambda a, b: close[a, b])
    for block in (37, 5000):  # many small blocks, and one for all
        got = {r["vec_id"]: r for r in link_vectors(rows(data + odd, "vec_id long, embedding array<double>"), block_rows=block).collect()}
        assert len(got) == len(data) + len(odd)
        assert {i: got[i]["n_links"] for i, _ in data} == {i: int(close[i].sum()) - 1 for i, _ in data}
        assert {i: got[i]["component_id"] for i, _ in data} == want
        assert [got[i]["n_links"] for i, _ in odd] == [0, 0, 0, 0, 0, 1, 1, 0]
        assert got[906]["component_id"] == 905 and got[905]["kept"] and not got[906]["kept"] and got[900]["kept"]
    assert link_vectors(rows([], "vec_id long, embedding array<double>")).count() == 0
