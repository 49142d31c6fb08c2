"""Mixing sources to target sizes along a training schedule whose emphasis changes with time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlake.llm.common import renamed, restored, table, word_count
from roadlake.sources.tables import stored

# Sources in code-point order take these weights in turn.
WEIGHTS = (3.0, 1.0, 2.0)
# How a source's weight changes over training: the change from start to end as a share of its mean. Sources take
# these in turn too: one steady, one fading out, one coming in.
TRENDS = (0.0, -0.8, 0.8)
BUDGET = 1.5
MAX_REPEATS = 2
ROWS_PER_CELL = 500


def _turns(values: tuple[float, ...], turn: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.pmod(turn, F.lit(len(values))))


def source_targets(sizes: DataFrame, budget: float = BUDGET, weights: tuple[float, ...] = WEIGHTS,
                   trends: tuple[float, ...] = TRENDS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Share `budget` times all sizes among sources by weight.

    `sizes` has one row per `source` with its `size`. No target exceeds `repeats` times its source's size; what is
    cut off is shared among the others by weight until none is above. Adds `target` and `trend`; trends are shifted
    so that they cancel out over all sources, which keeps the rate of words even over the whole training.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("turn", turn)
              .select("source", "size", _turns(weights, F.col("turn")).alias("weight"), _turns(trends, F.col("turn")).alias("trend"),
                      (F.lit(float(repeats)) * F.col("size")).alias("most"))
              .withColumn("total", F.lit(budget) * F.sum("size").over(every)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    others = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = ranked.withColumn("full", left * F.col("weight") >= F.col("most") * others)
    spare = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(every)
    shared = capped.withColumn("target", F.when(F.col("full"), F.col("most"))
                               .otherwise(F.try_divide(spare * F.col("weight"), open_weight)))
    tilt = F.try_divide(F.sum(F.col("target") * F.col("trend")).over(every), F.sum("target").over(every))
    return shared.select("source", "size", "target",
                         ((F.col("trend") - F.coalesce(tilt, F.lit(0.0))) / 2).alias("trend"))


def _time_of(share: Column, trend: Column) -> Column:
    """Training time, 0 to 1, by which a source has given this share of its words. Its rate is
    1 + trend * (2t - 1), which integrates to trend * t^2 + (1 - trend) * t; this inverts the integral."""
    rest = 1 - trend
    return 2 * share / F.greatest(rest + F.sqrt(F.greatest(rest * rest + 4 * trend * share, F.lit(0.0))), F.lit(1e-12))


def curriculum(docs: DataFrame, size: str = "size", order: str = "draw", source: str = "source",
               **shares) -> DataFrame:
    """Give every document its positions in training.

    `size` counts a document's words and `order` is a number that shuffles the documents of a source the same way on
    every run. Takes the documents of a source in that order, again from the first once all are used, until its
    target is met (see `source_targets`, which gets `shares`). A document is taken where its middle lies within the
    target, so a source misses its target by half a document at most. Adds `source_size`, `target` and `positions`,
    the training times (0 to 1) of each copy, empty if the document is left out; columns of these names in the input
    are replaced.

    NULL sources form one source, NULL sizes count as 0; rows that are equal in all of this may change places. An
    empty table gives an empty result. Sizes are summed in cells of about ROWS_PER_CELL rows, so no task holds a
    whole source.
    """
    cells = max(1, docs.count() // ROWS_PER_CELL)
    docs, names = renamed(docs)
    docs = docs.withColumns({"_size": F.coalesce(F.col(names[size]), F.lit(0)).cast("long"), "_source": F.col(names[source]),
                             "_order": F.col(names[order])})
    docs = docs.withColumn("_part", F.floor((F.col("_order") / F.lit(2.0 ** 64) + 0.5) * cells))
    docs = docs.withColumn("_cell", F.concat_ws(":", "_part", "_source"))  # skips a NULL source, unlike an empty one
    sums = stored(docs.groupBy("_cell", F.col("_part").alias("part"), F.col("_source").alias("source"))
                  .agg(F.sum("_size").alias("cell_size")), "cells")
    targets = source_targets(sums.groupBy("source").agg(F.sum("cell_size").alias("size")), **shares)
    before = F.sum("cell_size").over(Window.partitionBy("source").orderBy("part")) - F.col("cell_size")
    offsets = stored(sums.withColumn("before", before).join(targets, sums.source.eqNullSafe(targets.source)).select(
        "_cell", F.col("before").alias("_before"), F.col("size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("trend").alias("_trend")), "offsets")
    so_far = F.sum("_size").over(Window.partitionBy("_cell").orderBy("_order", "_size")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("_before") + so_far - F.col("_size") / 2
    repeats = shares.get("repeats", MAX_REPEATS)
    placed = docs.join(offsets, "_cell").withColumn("_middle", middle)
    rounds = F.array(*(F.col("_middle") + F.lit(i) * F.col("_source_size") for i in range(repeats)))
    taken = F.filter(rounds, lambda m: m < F.col("_target"))
    positions = F.transform(taken, lambda m: _time_of(m / F.col("_target"), F.col("_trend")))
    return restored(placed.withColumn("_positions", positions),
                    {**names, "source_size": "_source_size", "target": "_target", "positions": "_positions"})


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the words the mix takes of it, in the order in which training first meets them."""
    docs = stored(table(spark, tables, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    return (curriculum(docs).withColumn("position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions", "source")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The documents that the mix takes, one row per copy, sorted by training position. Columns stay as they are."""
    plain, names = renamed(docs)
    drawn = plain.withColumns({"size": word_count(F.col(names[text])), "draw": F.xxhash64(names[doc_id], names[text])})
    placed = curriculum(drawn, source=names[source], **shares).withColumn("position", F.explode("positions"))
    return restored(placed.orderBy("position", "draw"), names)
