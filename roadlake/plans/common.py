"""Shared inputs for the jobs: the broker log, decoded and deduplicated feeds, and size-checked broadcasts.

Every job takes the Spark session and the folder holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import Feed
from roadlake.operators.decode import decode_feed
from roadlake.operators.dedup import clean_feed, clean_feeds
from roadlake.session import configure
from roadlake.sources.tables import broker_log, read_table
from roadlake.sources.transport import read_log

# Broadcast a planning table only while it stays this small; above it the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 100_000

# A scan of fewer splits than this is small enough to deal out over the cluster before decoding.
SMALL_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has task slots (a small table, or one large
    row group) round-robin over all slots, so per-row work such as JSON decoding runs in parallel. A large
    input is never shuffled: one of more than SMALL_SPLITS splits is left as it is on a cluster of any size."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < min(slots, SMALL_SPLITS) else df


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The whole broker log as a batch."""
    configure(spark)
    return spread(read_log(spark, broker_log(tables)))


def landed(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    """The rows landing makes from the log for `feed`: one decoded row per message, repeats included."""
    return decode_feed(messages(spark, tables), feed)


def clean_many(spark: SparkSession, tables: str, feeds: list[Feed], fields: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Several deduplicated feeds from one read of the log (see `clean_feeds`)."""
    return clean_feeds(messages(spark, tables), feeds, fields)


def clean(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    """The feed with redelivered copies removed: one row per non-NULL id, first delivered copy."""
    return clean_feed(messages(spark, tables), feed)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, tables, name))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast only after counting it under `max_rows`; otherwise leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
