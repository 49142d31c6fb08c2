"""Periodic runs: stretches of a text that go on repeating, found by block convolution at doubling scales."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# 15 * 2**27 + 1 is prime, so transforms of every length up to 2**27 exist; 31 generates its multiplicative group.
PRIME, GENERATOR = 2_013_265_921, 31
# Numbers that one transform works on at a time, which bounds its memory.
CELLS_AT_ONCE = 1 << 22


@lru_cache(maxsize=64)
def roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of the root of unity of order 2 * half, as a column."""
    base = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    base = pow(base, -1, PRIME) if inverse else base
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(base, len(powers), PRIME) % PRIME])
    return powers[:, None]


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every column. Forwards it leaves the rows in bit-reversed order, and backwards it
    takes them in that order, so a product of two transforms needs no reordering."""
    size, columns = values.shape
    halves = [1 << i for i in range(size.bit_length() - 1)]
    for half in halves if inverse else halves[::-1]:
        pairs = values.reshape(-1, 2, half, columns)
        one, other, turn = pairs[:, 0], pairs[:, 1], roots(half, inverse)
        values = np.empty_like(pairs)
        if inverse:
            other = other * turn % PRIME
            values[:, 0], values[:, 1] = (one + other) % PRIME, (one - other) % PRIME
        else:
            values[:, 0], values[:, 1] = (one + other) % PRIME, (one - other) % PRIME * turn % PRIME
        values = values.reshape(size, columns)
    return values * pow(size, -1, PRIME) % PRIME if inverse else values


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the `block` words from each start on occur again `nearest` to `farthest` words later: starts and distances.

    The sum of squared differences between a block and what follows at each distance is zero exactly where they are
    equal. Word numbers are reduced so far that this sum stays below the prime, which makes it exact; two words may
    then share a value, so callers compare the words themselves.
    """
    values = words % math.isqrt((PRIME - 1) // block)
    squares = np.concatenate([[0], np.cumsum(values * values)])
    size = 1 << (farthest - nearest + block - 1).bit_length()
    steps, distances, last = np.arange(size)[:, None], np.arange(nearest, farthest + 1)[:, None], len(words) - 1
    found = []
    for i in range(0, len(starts), max(1, CELLS_AT_ONCE // size)):
        part = starts[i:i + max(1, CELLS_AT_ONCE // size)]
        blocks = np.zeros((size, len(part)), np.int64)
        blocks[-np.arange(block)] = values[part + steps[:block]]  # backwards, which turns the product into a correlation
        following = values[np.minimum(part + nearest + steps, last)]
        products = transform(transform(blocks) * transform(following) % PRIME, inverse=True)[:len(distances)]
        ends = np.minimum(part + distances + block, last + 1)
        differences = squares[part + block] - squares[part] + squares[ends] - squares[ends - block] - 2 * products
        distance, column = np.nonzero((differences == 0) & (part + distances + block <= last + 1))
        found.append((part[column], distance + nearest))
    return tuple(np.concatenate(f) for f in zip(*found)) if found else (starts, starts)


def equal_words(words: np.ndarray, one: int, other: int) -> int:
    """How many words from `one` on equal those from the later place `other` on."""
    count, size = 0, 16
    while other + count < len(words):
        later = words[other + count:other + count + size]
        differ = words[one + count:one + count + len(later)] != later
        if differ.any():
            return count + int(differ.argmax())
        count, size = count + len(later), size * 2
    return count


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows of start, length and smallest period, by start and period.

    A run is a stretch of at least `min_words` words and two periods, in which words one period apart are equal and
    which no neighbouring word extends. The scale with blocks of b words looks for periods from 2b - 1 to 4b - 2: the
    part of such a run that repeats holds a whole block, which occurs again one period later. Each such distance is
    a seed, and comparing words from there on both ways gives the run. Blocks with a word that does not return soon
    enough are left out, and so are those deep inside a run of a shorter period, where only that run can be found.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    returns = np.full(count, count)  # distance to the next place of the same word
    same = words[order[1:]] == words[order[:-1]]
    returns[order[:-1][same]] = np.diff(order)[same]
    backwards, found, inside = words[::-1], {}, np.zeros(count, np.int64)
    block, marked = 2, set()
    while block < 4 or 2 * (2 * block - 1) <= count:
        nearest, farthest = 1 if block == 2 else 2 * block - 1, 4 * block - 2
        starts = np.arange(count // block) * block
        for (start, end), period in found.items():
            if period <= block and (start, end) not in marked:
                marked.add((start, end))
                inside[start:end] = np.maximum(inside[start:end], end - period)
        hopeful = returns[:len(starts) * block].reshape(-1, block).max(axis=1) <= farthest
        starts = starts[hopeful & (inside[starts] < starts + farthest)]
        places, periods = occurrences(words, starts, block, nearest, farthest)
        new = inside[places] < places + periods
        places, periods = places[new], periods[new]
        order = np.lexsort((places, periods))
        places, periods = places[order], periods[order]
        first = np.ones(len(places), bool)  # neighbouring blocks with one distance belong to one stretch
        first[1:] = (np.diff(places) != block) | (np.diff(periods) != 0)
        for place, period in zip(places[first].tolist(), periods[first].tolist()):
            after = equal_words(words, place, place + period)
            start = place - equal_words(backwards, count - place - period, count - place)
            end = place + after + period
            if after and end - start >= max(min_words, 2 * period):
                found.setdefault((start, end), period)
        block *= 2
    runs = sorted((start, period, end - start) for (start, end), period in found.items())
    return np.array(runs, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def runs_of_texts(texts: pd.Series, min_words: int) -> pd.DataFrame:
    """Runs and remaining words of some texts. They are searched as one sequence with a word of its own after each
    text, so that no run reaches from one into the next."""
    split = [text.encode().split() if text else [] for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    total = int(lengths.sum())
    sequence = np.arange(total, total + total + len(split))
    places = np.arange(total) + np.repeat(np.arange(len(split)), lengths)
    every = np.empty(total, object)
    every[:] = [word for words in split for word in words]
    sequence[places] = pd.factorize(every)[0]
    runs = find_runs(sequence, min_words)
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    out = []
    for i, (words, begin, length) in enumerate(zip(split, begins, lengths)):
        own, drop = runs[np.searchsorted(owner, i):np.searchsorted(owner, i, side="right")], repeated[begin:begin + length]
        kept = [word for word, gone in zip(words, drop) if not gone] if drop.any() else words
        out.append((own[:, 0] - begin, own[:, 1], own[:, 2], b" ".join(kept).decode()))
    return pd.DataFrame(out, columns=["start", "length", "period", "collapsed"])


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Find the stretches of each text that repeat with one period, and leave one period of each.

    Returns one row per input row: `doc_id`, `runs` (an array of `start`, `length` and `period`, all counted in words
    from 0, by start and period) and `collapsed` (the words that remain, one space apart). A run has at least
    `min_words` words and two periods; a word goes if any run holds it after its first period. Words are separated by
    ASCII white space and compared as they are.

    NULL and empty texts have no runs and an empty `collapsed`. Repeated rows and ids are kept, and other columns are
    not looked at. Texts are handled whole, where they are read, so nothing is shuffled; the work for a text of n words
    grows with n log² n at most. An empty table gives an empty result.
    """
    find = F.pandas_udf(lambda texts: runs_of_texts(texts, min_words), "start array<long>, length array<long>, period array<long>, collapsed string")
    return docs.select(F.col(doc_id).alias("doc_id"), find(F.col(text)).alias("found")).select(
        "doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")


def digest_runs(found: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one (of equal ones the first, then that with the shortest period)
    and how often it repeats in thousandths, with SHA-256 digests of all runs, one `start,length,period` a line, and of
    the remaining text. Without runs, the figures of the longest are NULL."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    some = F.size("runs") > 0
    return found.withColumn("longest", F.when(some, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.when(some, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
