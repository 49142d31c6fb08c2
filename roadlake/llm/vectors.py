"""Near-duplicate embeddings: an exact range join by cosine over cells around pivot vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import table
from roadlake.operators.components import connected_components
from roadlake.sources.tables import stored

MIN_COSINE = 0.9
# Rows that meet in one task, on either side; a cell with more is compared block by block.
BLOCK_ROWS = 4096
MAX_PIVOTS = 1024
ROWS_AT_ONCE = 512


def directions(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def local_roots(linked: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Smallest id of each row's group, given each row's neighbours as row numbers."""
    root, seen = ids.copy(), np.zeros(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if seen[start]:
            continue
        seen[start], reached = True, [start]
        while reached:
            near = linked[reached.pop()]
            fresh = near[~seen[near]]
            seen[fresh] = True
            root[fresh] = ids[start]
            reached.extend(fresh)
    return root


def compare_blocks(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within one meeting of two blocks (or of a block with itself): per linked row how many vectors it links
    with, copies counted, and the smallest id of its group here."""
    left = np.flatnonzero(rows["side"].to_numpy() == 0)
    right = np.flatnonzero(rows["side"].to_numpy() == 1)
    alone = rows["kind"].iat[0] == "home" and rows["a"].iat[0] == rows["b"].iat[0]
    unit, copies, ids = directions(rows["vector"]), rows["copies"].to_numpy(), rows["id"].to_numpy()
    right = left if alone else right
    links = np.zeros(len(rows), np.int64)
    near: list[list[np.ndarray]] = [[] for _ in range(len(rows))]
    for i in range(0, len(left), ROWS_AT_ONCE):
        part = left[i:i + ROWS_AT_ONCE]
        close = unit[part] @ unit[right].T >= min_cosine
        if alone:
            close[np.arange(len(part)), np.arange(i, i + len(part))] = False
        for row in np.flatnonzero(close.any(axis=1)):
            near[part[row]].append(right[close[row]])
            links[part[row]] += copies[right[close[row]]].sum()
        if not alone:
            for column in np.flatnonzero(close.any(axis=0)):
                near[right[column]].append(part[close[:, column]])
                links[right[column]] += copies[part[close[:, column]]].sum()
    none = np.zeros(0, np.int64)
    roots = local_roots([np.concatenate(n) if n else none for n in near], ids)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": roots[found]})


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all pairs of vectors whose cosine is at least `min_cosine` (above 0).

    Returns one row per input row: `vec_id`, `n_links` (other rows it links with), `component_id` (the smallest vec_id
    reachable by links, itself included) and `kept` (whether that is itself). Vectors that are NULL, zero or hold NULL
    or non-finite components link with nothing, and vectors link only with those of the same length. A NULL vec_id
    links with nothing. An empty table gives an empty result.

    Equal vectors are compared once and count as often as they occur. Each vector belongs to the cell of its nearest
    pivot. By the triangle inequality for angles it can only reach into another cell if its angle to the plane halfway
    between the two pivots is within the threshold, so it is copied to those cells and to no others. Within a cell,
    blocks of bounded size meet pair by pair, whatever the cell's size, and a meeting returns counts and one group
    link per row rather than pairs. Pivots are MAX_PIVOTS vectors at most; their choice affects the cost only.
    """
    value, ident = F.col(vector), F.col(vec_id)
    usable = (ident.isNotNull() & (F.size(value) > 0) & F.exists(value, lambda x: x != 0)
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(ident.alias("vec_id"), F.when(usable, value).alias("vector"))
    kinds = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    total = kinds.count()
    count = min(MAX_PIVOTS, math.ceil(total / block_rows))
    pivots = kinds.orderBy(F.xxhash64("id")).limit(count).select("vector").toPandas()["vector"]
    reach = math.sqrt(1 - min_cosine ** 2)
    schema = "id long, vector array<double>, copies long, cell int, visits boolean"

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_size = {n: np.flatnonzero(pivots.map(len) == n) for n in set(pivots.map(len))}
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                numbers = by_size.get(size, np.zeros(0, int))
                if len(numbers) == 0:  # no pivot of this length: one cell for all such vectors
                    yield part.assign(cell=-int(size), visits=False)
                    continue
                centers = directions(pivots.iloc[numbers])
                near = directions(part["vector"]) @ centers.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * (centers @ centers.T)[home], 0))  # between pivots
                across = near[np.arange(len(part)), home][:, None] - near <= reach * apart + 1e-6
                across &= np.arange(len(numbers))[None, :] < home[:, None]  # each pair of cells meets in the lower one
                yield part.assign(cell=numbers[home], visits=False)
                who, where = np.nonzero(across)
                yield part.iloc[who].assign(cell=numbers[where], visits=True)

    placed = stored(kinds.select("id", F.col("vector").cast("array<double>").alias("vector"), "copies").mapInPandas(to_cells, schema), "cells")
    sizes = placed.groupBy("cell").agg(*(F.ceil(F.count(F.when(c, 1)) / block_rows).cast("int").alias(n)
                                         for n, c in (("homes", ~F.col("visits")), ("guests", F.col("visits")))))
    block = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    own = placed.join(sizes, "cell").withColumn("block", F.when(F.col("visits"), block("guests")).otherwise(block("homes")))
    # A home block meets itself, the home blocks after it and every guest block; guests do not meet one another here.
    meeting = lambda kind, a, b, side: F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), F.lit(side).alias("side"))
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    here = F.col("block")
    as_home = F.concat(
        F.transform(F.filter(numbers("homes"), lambda o: o >= here), lambda o: meeting("home", here, o, 0)),
        F.transform(F.filter(numbers("homes"), lambda o: o < here), lambda o: meeting("home", o, here, 1)),
        F.transform(numbers("guests"), lambda o: meeting("guest", here, o, 0)))
    as_guest = F.transform(numbers("homes"), lambda o: meeting("guest", o, here, 1))
    met = own.withColumn("meeting", F.explode(F.when(F.col("visits"), as_guest).otherwise(as_home))).select(
        "cell", "meeting.kind", "meeting.a", "meeting.b", "meeting.side", "id", "vector", "copies")
    found = stored(met.groupBy("cell", "kind", "a", "b").applyInPandas(lambda g: compare_blocks(g, min_cosine), "id long, links long, root long"), "found")
    groups = connected_components(found, "id", "root")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    kinds = stored(kinds.join(counts, "id", "left").join(groups, groups.node == kinds.id, "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "kinds")
    return (rows.join(kinds, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its links at cosine 0.9 or more and the smallest vec_id of its group."""
    return link_vectors(table(spark, tables, "embeddings"))
