"""Repairing a landing that lacks records which devices sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS
from roadlake.operators.encode import route_topics
from roadlake.operators.reconcile import in_unequal_buckets, reconcile_records, sent_fingerprints, table_fingerprints
from roadlake.sources.tables import stored
from roadlake.sources.transport import Transport, publish
from roadlake.streaming.landing import ingest_feeds, read_landed


def missing_records(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """`topic` and message `key` of every record of `readings` that the landed tables under `root` do not hold."""
    landed = table_fingerprints({f: read_landed(spark, root, f) for f in FEEDS})
    return (reconcile_records(*in_unequal_buckets(sent_fingerprints(readings), landed)).where("status = 'missing'")
            .select("topic", F.encode("id", "UTF-8").alias("key")))


def repair_landing(spark: SparkSession, readings: DataFrame, transport: Transport, root: str) -> DataFrame:
    """Publish the missing records again, resume the landing under `root` and check that nothing is missing any more.

    Returns the messages that were sent again. Duplicated and changed records are left as they are; a run on a complete
    landing sends nothing.
    """
    again = stored(route_topics(readings).join(missing_records(spark, readings, root), ["topic", "key"], "left_semi")
                   .select("topic", "key", "value", "timestamp_ms"), "missing")
    publish(again, transport)
    ingest_feeds(spark, transport, root)
    left = missing_records(spark, readings, root).count()
    if left:
        raise RuntimeError(f"{left} records are still missing from the landed tables under {root}")
    return again
