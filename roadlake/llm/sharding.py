"""Shards of equal row counts from a consistent-hash ring with bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlake.llm.common import renamed, restored, table
from roadlake.sources.tables import stored

SHARDS = 8
RING_SLOTS = 1024
POINTS_PER_SHARD = 24


def ring_points(shards: int) -> list[tuple[int, int]]:
    """(ring slot, shard) of every virtual node, clockwise. A shard's points do not depend on the other shards."""
    def slot(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8]) % RING_SLOTS

    return sorted((slot(s, p), s) for s in range(shards) for p in range(POINTS_PER_SHARD))


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of each ring slot on shards, clockwise, none taking more than its share of all rows.

    `counts` maps ring slots to row counts. Returns (slot, first, end, shard, place): rows `first` to `end` - 1 of
    the slot go to `shard`, the first of them at `place`. Shares differ by one row at most and add up to all rows.
    """
    total, points = sum(counts.values()), ring_points(shards)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, runs = [0] * shards, []
    for slot in sorted(counts):
        done = 0
        start = next((i for i, (at, _) in enumerate(points) if at >= slot), 0)
        for _, shard in points[start:] + points[:start]:
            take = min(counts[slot] - done, room[shard] - used[shard])
            if take:
                runs.append((slot, done, done + take, shard, used[shard]))
                used[shard] += take
                done += take
            if done == counts[slot]:
                break
    return runs


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """`rows` with `shard` (0 to `shards` - 1) and `slot`, the row's place in its shard, counted from 0 without gaps.

    The hash of `key` puts a row on a ring, where the next of the shards' virtual nodes clockwise owns it. A shard
    takes no more than its share of the rows; what overflows goes on clockwise to the next shard with room. Counts
    differ by one at most, and a change of the shard count leaves most rows where they are. A key that many rows
    share, NULL included, is spread over shards once its own is full. An empty table gives an empty result; input
    columns named `shard` and `slot` are replaced.

    The plan is made from at most RING_SLOTS counts, whatever the input's size. Rows are counted off where they lie:
    their number in their file part, and how many of their ring slot lie in parts before it.
    """
    spark = rows.sparkSession
    plain, names = renamed(rows.drop("shard", "slot"))
    plain = plain.withColumn("ring", F.pmod(F.xxhash64(names[key]), F.lit(RING_SLOTS)).cast("int"))
    rows = stored(plain.sortWithinPartitions("ring").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq")), "ring")
    parts = stored(rows.groupBy("part", "ring").agg(F.min("seq").alias("first"), F.count("*").alias("n")), "parts")
    counts = {r["ring"]: r["n"] for r in parts.groupBy("ring").agg(F.sum("n").alias("n")).collect()}
    runs: dict[int, list] = {}
    for slot, *run in fill_shards(counts, shards):
        runs.setdefault(slot, []).append(run)
    plan = spark.createDataFrame(list(runs.items()), "ring int, runs array<struct<first:long,end:long,shard:int,place:long>>")
    before = F.sum("n").over(Window.partitionBy("ring").orderBy("part")) - F.col("n")
    parts = stored(parts.select("part", "ring", (before - F.col("first")).alias("before")), "parts")
    at = F.col("seq") + F.col("before")
    run = F.get(F.filter("runs", lambda r: (r["first"] <= at) & (at < r["end"])), F.lit(0))
    placed = (rows.join(parts, ["part", "ring"]).join(F.broadcast(plan), "ring").withColumn("run", run).withColumn("at", at)
              .withColumns({"shard": F.col("run.shard"), "slot": F.col("run.place") + F.col("at") - F.col("run.first")}))
    return restored(placed, {**names, "shard": "shard", "slot": "slot"})


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and place in it, with its size in bytes and a checksum of its text."""
    docs = table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
