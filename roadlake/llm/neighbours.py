"""Approximate nearest neighbours: a neighbour graph grown by joins of neighbours of neighbours, and a greedy search in it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.common import table
from roadlake.sources.tables import stored

WANTED = 20
# Neighbours that the graph keeps for each vector, and the best ones that a search keeps and follows.
DEGREE, BEAM = 48, 80
# The graph starts from neighbours within cells of about this many vectors, in so many divisions of space.
CELL, DIVISIONS = 1024, 8
# Joins of neighbours of neighbours, at most, and the share of new neighbours at which they end.
JOINS, SETTLED = 3, 0.02
# Vectors that are compared with one another at a time.
BLOCK = 256

# Rows that are worked on at a time, and vectors that are kept at hand together while searches visit them.
ROWS, AT_HAND = 8192, 16384

LISTS = "id long, code binary, unit float, near array<long>, scores array<float>, fresh array<boolean>"
SEARCHES = "id long, code binary, unit float, best array<long>, scores array<float>, ask array<long>"
VISITS = "part int, id long, code binary, unit float, near array<long>, worst float"
ANSWERS = "id long, best array<long>, scores array<float>, links array<long>"


def coded(vectors: pd.Series, width: int) -> pd.DataFrame:
    """Vectors as one signed byte per number and the size of its steps: a quarter of the space, to choose candidates by."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    unit = np.abs(rows).max(axis=1) / 127
    return pd.DataFrame({"code": [r.tobytes() for r in np.rint(rows / unit[:, None]).astype(np.int8)], "unit": unit})


def decoded(codes: pd.Series, units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1) * units.to_numpy(np.float32)[:, None]


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows in larger batches that end where a group ends, with the places where groups begin and end. A group
    of more than ROWS rows comes in several parts."""
    held, count = [], 0
    for batch in batches:
        held, count = [*held, batch], count + len(batch)
        if count >= ROWS:
            rows = pd.concat(held, ignore_index=True)
            cuts = np.flatnonzero((rows[keys].to_numpy()[1:] != rows[keys].to_numpy()[:-1]).any(axis=1)) + 1
            end = cuts[-1] if len(cuts) else len(rows)
            yield rows.iloc[:end], np.concatenate([[0], cuts if len(cuts) else [end]])
            held, count = [rows.iloc[end:]], len(rows) - end
    if count:
        rows = pd.concat(held, ignore_index=True)
        cuts = np.flatnonzero((rows[keys].to_numpy()[1:] != rows[keys].to_numpy()[:-1]).any(axis=1)) + 1
        yield rows, np.concatenate([[0], cuts, [len(rows)]])


def best_of(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, fresh: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """For each owner the `keep` best of its candidates, each once, best first."""
    order = np.lexsort((fresh, ids, owners))
    owners, ids, scores, fresh = owners[order], ids[order], scores[order], fresh[order]
    once = np.ones(len(ids), bool)
    once[1:] = (owners[1:] != owners[:-1]) | (ids[1:] != ids[:-1])
    owners, ids, scores, fresh = owners[once], ids[once], scores[once], fresh[once]
    order = np.lexsort((ids, -scores, owners))
    owners, ids, scores, fresh = owners[order], ids[order], scores[order], fresh[order]
    top = np.arange(len(owners)) - np.searchsorted(owners, owners) < keep
    return owners[top], ids[top], scores[top], fresh[top]


def lists(owners: np.ndarray, values: np.ndarray, count: int) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(owners, np.arange(1, count)))


def compare_groups(batches: Iterator[pd.DataFrame], keys: list[str], size: int) -> Iterator[pd.DataFrame]:
    """Compare the vectors of each group, `size` at a time, and return for each those better than its worst neighbour.
    Of pairs that met before, neither of which is a fresh member, nothing new is to be learned."""
    for rows, edges in whole_groups(batches, keys):
        vectors, ids = decoded(rows["code"], rows["unit"]), rows["id"].to_numpy()
        worst, fresh = rows["worst"].to_numpy(np.float32), rows["fresh"].to_numpy(bool)
        found = []
        for begin, end in zip(edges[:-1], edges[1:]):
            for start in range(begin, end, size):
                here = slice(start, min(start + size, end))
                near = vectors[here] @ vectors[here].T
                better = (near > worst[here, None]) & (fresh[here, None] | fresh[None, here]) & (ids[here, None] != ids[None, here])
                if better.shape[0] > 4 * DEGREE:  # of a whole cell, only what a list can hold
                    cut = np.partition(np.where(better, near, -np.inf), -DEGREE, axis=1)[:, -DEGREE]
                    better &= near >= cut[:, None]
                row, column = np.nonzero(better)
                found.append((row + start, ids[column + start], near[row, column]))
        owners, near, scores = (np.concatenate(f) for f in zip(*found))
        some = np.unique(owners)
        cuts = np.searchsorted(owners, some)[1:]
        if len(some):
            yield pd.DataFrame({"id": ids[some], "near": np.split(near, cuts), "scores": np.split(scores, cuts)})


def merge_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One list of the best neighbours per vector from its old one, whose row has the vector, and what was found since."""
    for rows, edges in whole_groups(batches, ["id"]):
        first = rows.iloc[edges[:-1]]
        owners = np.repeat(np.arange(len(first)), np.diff(edges))
        sizes = rows["near"].map(len).to_numpy()
        flat = lambda name, kind: np.concatenate(rows[name].tolist()).astype(kind) if sizes.sum() else np.zeros(0, kind)
        owners, near, scores, fresh = best_of(np.repeat(owners, sizes), flat("near", np.int64), flat("scores", np.float32),
                                              np.repeat(rows["code"].isna().to_numpy(), sizes), DEGREE)
        yield pd.DataFrame({"id": first["id"].to_numpy(), "code": first["code"].to_numpy(), "unit": first["unit"].to_numpy(),
                            **{name: lists(owners, values, len(first)) for name, values in (("near", near), ("scores", scores), ("fresh", fresh))}})


def merged(old: DataFrame, found: DataFrame) -> DataFrame:
    rows = old.select("id", "code", "unit", "near", "scores").unionByName(found, allowMissingColumns=True)
    return stored(rows.repartition("id").sortWithinPartitions("id", F.col("code").isNull()).mapInPandas(merge_lists, LISTS), "neighbours")


def divide(points: DataFrame, width: int, count: int) -> DataFrame:
    """Put each vector into one cell in every division. Cells are cut by planes of random direction through the middle
    of a bounded sample, and crowded ones are dealt out into several."""
    levels = max(0, math.ceil(math.log2(max(1, count) / CELL)))
    planes = np.random.default_rng(7).normal(size=(width, DIVISIONS * levels)).astype(np.float32)
    sample = points.orderBy(F.xxhash64("id")).limit(ROWS).toPandas() if levels else None
    middle = np.median(decoded(sample["code"], sample["unit"]) @ planes, axis=0) if levels else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = (decoded(batch["code"], batch["unit"]) @ planes > middle) if levels else np.zeros((len(batch), 0), bool)
            for division in range(DIVISIONS if levels else 1):
                yield batch.assign(division=division, cell=sides[:, division * levels:(division + 1) * levels] @ (1 << np.arange(levels, dtype=np.int64)))

    placed = stored(points.mapInPandas(place, "id long, code binary, unit float, division int, cell long"), "cells")
    crowds = placed.groupBy("division", "cell").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    return placed.join(crowds, ["division", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))


def neighbour_graph(points: DataFrame, width: int, count: int) -> DataFrame:
    """The DEGREE nearest vectors of each one, as far as they are found (NN-descent).

    Neighbours within cells are the start. Then all vectors that list the same neighbour meet there and compare
    themselves, as a neighbour's neighbour is likely to be one too; this is repeated until few lists change. A vector
    is sent along its own list, so no table of vectors is joined. Neighbours that very many list are dealt out over several
    meetings; at most 10,000 can be over the limit, so these are broadcast.
    """
    meet = lambda members, keys, size: members.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        partial(compare_groups, keys=keys, size=size), "id long, near array<long>, scores array<float>")
    none = F.array().cast("array<long>")
    start = points.select("id", "code", "unit", none.alias("near"), F.array().cast("array<float>").alias("scores"))
    cells = divide(points, width, count).withColumns({"worst": F.lit(float("-inf")).cast("float"), "fresh": F.lit(True)})
    graph = merged(start, meet(cells, ["division", "cell", "part"], 2 * CELL))
    limit = max(4096, count * DEGREE // 10_000)
    for _ in range(JOINS):
        hubs = graph.select(F.explode("near").alias("at")).groupBy("at").count().where(F.col("count") > limit)
        worst = F.when(F.size("scores") < DEGREE, float("-inf")).otherwise(F.element_at("scores", -1)).cast("float")
        itself = F.array(F.struct(F.col("id").alias("near"), F.lit(False).alias("fresh")))
        listed = F.concat(F.arrays_zip("near", "fresh"), itself)
        members = graph.select("id", "code", "unit", worst.alias("worst"), F.explode(listed).alias("seen")).select(
            "id", "code", "unit", "worst", F.col("seen.near").alias("at"), F.col("seen.fresh").alias("fresh"))
        members = members.join(F.broadcast(hubs), "at", "left").withColumn(
            "part", F.pmod(F.xxhash64("id"), F.coalesce(F.ceil(F.col("count") / limit), F.lit(1))))
        graph = merged(graph, meet(members, ["at", "part"], BLOCK))
        changed = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f)))).first()[0] or 0
        if changed <= SETTLED * DEGREE * count:
            break
    return graph


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts


def ask_parts(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """The vectors that searches want to visit, by the part of the graph that has them."""
    for batch in batches:
        out = []
        for query in batch.itertuples():
            where = part_of(query.ask, parts)
            order = np.argsort(where, kind="stable")
            here, cuts = np.unique(where[order], return_index=True)
            worst = query.scores[-1] if len(query.scores) == BEAM else -np.inf
            out += [(part, query.id, query.code, query.unit, ids, worst) for part, ids in zip(here, np.split(query.ask[order], cuts[1:]))]
        yield pd.DataFrame(out, columns=["part", "id", "code", "unit", "near", "worst"])


def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Score the vectors that searches ask for. The vectors of a part come first and stay at hand for all its visits;
    what is good enough for a search is returned with its own neighbours."""
    part, held, known = None, [], None
    for batch in batches:
        out = []
        edges = np.flatnonzero(np.diff(batch["part"]) | np.diff(batch["worst"].isna())) + 1
        for rows in (batch.iloc[a:b] for a, b in zip([0, *edges], [*edges, len(batch)])):
            if rows["part"].iat[0] != part:
                part, held = rows["part"].iat[0], []
            if rows["worst"].isna().iat[0]:
                held.append(rows)
                known = None
                continue
            if known is None:
                nodes = pd.concat(held).sort_values("id")
                ids, known = nodes["id"].to_numpy(), decoded(nodes["code"], nodes["unit"])
                links = np.repeat(ids[:, None], DEGREE, axis=1)
                for row, near in zip(links, nodes["near"]):
                    row[:len(near)] = near
            asking = decoded(rows["code"], rows["unit"])
            for query, near, worst, vector in zip(rows["id"], rows["near"], rows["worst"], asking):
                places = np.searchsorted(ids, near)
                scores = known[places] @ vector
                good = np.flatnonzero(scores > worst)
                good = good[np.argsort(-scores[good], kind="stable")[:BEAM]]
                if len(good):
                    out.append((query, near[good], scores[good], links[places[good]].ravel()))
        if out:
            yield pd.DataFrame(out, columns=["id", "best", "scores", "links"])


def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put what a search found among its best ones, and go on to the neighbours of those that are new there."""
    for rows, edges in whole_groups(batches, ["id"]):
        out = []
        for begin, end in zip(edges[:-1], edges[1:]):
            old, new = rows.iloc[begin], rows.iloc[begin + 1:end]
            best, scores, ask = old["best"], old["scores"], np.zeros(0, np.int64)
            if len(new):
                ids, links = np.concatenate(new["best"].tolist()), np.concatenate(new["links"].tolist()).reshape(-1, DEGREE)
                every, points = np.concatenate([best, ids]), np.concatenate([scores, *new["scores"]])
                every, first = np.unique(every, return_index=True)
                order = np.lexsort((every, -points[first]))[:BEAM]
                entered = np.isin(ids, np.setdiff1d(every[order], best))
                best, scores = every[order], points[first][order]
                ask = np.setdiff1d(links[entered], np.append(best, old["id"]))
            out.append((old["id"], old["code"], old["unit"], best, scores, ask))
        yield pd.DataFrame(out, columns=["id", "code", "unit", "best", "scores", "ask"])


def search(graph: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The BEAM nearest vectors that a greedy search finds for each of the `queries`, which are rows of the graph.

    A search starts from the neighbours of its own vector. In each step it looks at the neighbours of those that have
    newly come among its best, and it ends when none has. All searches take a step at once: the graph is cut into parts,
    and a search sends its vector and the ids it asks for to those parts only.
    """
    parts = math.ceil(count / AT_HAND)
    place = F.pandas_udf(lambda ids: pd.Series(part_of(ids.to_numpy(), parts)), "int")
    nodes = stored(graph.select(place("id").alias("part"), "id", "code", "unit", "near", F.lit(None).cast("float").alias("worst")), "graph")
    empty = F.array()
    searches = queries.select("id", "code", "unit", empty.cast("array<long>").alias("best"), empty.cast("array<float>").alias("scores"), F.col("near").alias("ask"))
    while True:
        asking = searches.where(F.size("ask") > 0)
        if asking.isEmpty():
            return searches
        visits = nodes.unionByName(asking.mapInPandas(partial(ask_parts, parts=parts), VISITS))
        answers = visits.repartition("part").sortWithinPartitions("part", F.col("worst").isNotNull()).mapInPandas(visit, ANSWERS)
        both = searches.drop("ask").unionByName(answers, allowMissingColumns=True)
        searches = stored(both.repartition("id").sortWithinPartitions("id", F.col("code").isNull()).mapInPandas(advance, SEARCHES), "searches")


def nearest_neighbours(vectors: DataFrame, queries: str, vec_id: str = "vec_id", vector: str = "embedding", wanted: int = WANTED) -> DataFrame:
    """For each row that meets the condition `queries`, the `wanted` rows with the largest inner product among all others.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the inner product in double precision; equal scores go by
    smaller `vec_id`. Few near ones may be missed, as the search does not look at all rows; what it found is ranked exactly.
    `wanted` can be 40 at most.

    Vectors that are NULL, empty, zero or hold NULL or non-finite numbers take no part, nor do rows with a NULL id.
    A vector shorter than others counts as if zeros followed. Equal vectors are searched for once, and each of them can
    be an answer. With fewer other rows than `wanted`, there are fewer answers; an empty table gives an empty result.
    """
    value, ident = F.col(vector), F.col(vec_id)
    usable = (ident.isNotNull() & (F.size(value) > 0) & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.where(usable).select(ident.cast("long").alias("vec_id"), value.cast("array<double>").alias("vector"), F.expr(queries).alias("asks"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # Of equal vectors no more than these can be among the answers to one query.
    first = rows.withColumn("copy", copy).where(F.col("copy") <= wanted + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
    asked = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asked"))
    kinds = stored(first.join(asked, "vector", "left").select(F.get("copies", F.lit(0)).alias("id"), "vector", "copies", "asked"), "vectors")
    count, width = kinds.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    code = F.pandas_udf(lambda v: coded(v, width), "code binary, unit float")
    points = stored(kinds.select("id", "asked", code("vector").alias("c")).select("id", "asked", "c.code", "c.unit"), "points")
    graph = neighbour_graph(points.drop("asked"), width, count)
    found = search(graph, graph.join(points.where("asked").select("id"), "id", "left_semi"), count)
    pairs = found.select(F.col("id").alias("query"), F.explode(F.concat(F.slice("best", 1, 2 * wanted), F.array("id"))).alias("id"))
    product = F.aggregate(F.zip_with("vector", "asking", lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    asking = kinds.select(F.col("id").alias("query"), F.col("vector").alias("asking"))
    answers = (pairs.join(kinds.select("id", "vector", "copies"), "id").join(asking, "query")
               .select("query", "asking", product.alias("score"), F.explode("copies").alias("vec_id"))
               .groupBy("query", "asking").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("answers")))
    answers = answers.select(F.col("asking").alias("vector"), F.slice("answers", 1, wanted + 1).alias("answers"))
    others = F.filter("answers", lambda a: a["vec_id"] != F.col("query_id"))
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(answers, "vector")
            .select("query_id", F.posexplode(F.slice(others, 1, wanted)).alias("rank", "answer"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "answer.vec_id", "answer.score"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, by its id."""
    return nearest_neighbours(table(spark, tables, "embeddings"), "vec_id % 20 = 0")
