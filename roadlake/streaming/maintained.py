"""Tables kept up with a stream of readings by making anew only the parts that new readings touch.

A reading may arrive days late and still has to count. No streaming state is kept for that: each batch appends its decoded
readings, by part, to a table of their own, and the results of the parts that got some are made again from all
readings of those parts. Readings, results and the number of the batch are published together as one version, so a batch
that is repeated after a failure is taken in once, and readers never see one without the other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.feeds import ENVELOPE, Feed
from roadlake.operators.decode import decode_feed
from roadlake.operators.dedup import DELIVERY_ORDER, first_delivered
from roadlake.sources.transport import Transport, read_topic
from roadlake.sources.versions import PART, Version, latest, publish, read_parts, write_parts


@dataclass(frozen=True)
class Maintained:
    """A table made from the readings of some feeds, each record once.

    `feeds` lists the fields kept of each feed beside id, device and time. `part` deals readings out, and `result_part` the
    rows that `make` returns; with days as parts, a reading may also add to results of `days_before` days before its own.
    """

    name: str
    feeds: dict[Feed, tuple[str, ...]]
    make: Callable[..., DataFrame]
    part: Callable[[], Column]
    result_part: Callable[[], Column]
    days_before: int = 0


def home(root: str, table: Maintained) -> str:
    """The folder under `root` with all that belongs to one maintained table."""
    return f"{root.rstrip('/')}/{table.name}"


def _days(parts: set[str], by: range) -> set[str]:
    return {str(date.fromisoformat(p) + timedelta(days=n)) for p in parts for n in by}


def take_in(spark: SparkSession, table: Maintained, root: str, messages: DataFrame, batch: int) -> Version:
    """Add a batch of broker messages to the readings and make anew the results they touch."""
    root = home(root, table)
    version = latest(spark, root)
    if version.number and batch <= version.batch:
        return version
    write = write_parts if batch >= 0 else lambda *_: {}  # before the first batch there are only columns
    touched: set[str] = set()
    for feed, fields in table.feeds.items():
        rows = decode_feed(messages, feed, keep=DELIVERY_ORDER).select("id", "device_id", "timestamp", *fields, *DELIVERY_ORDER)
        rows = rows.withColumn(PART, table.part()).filter(F.col("id").isNotNull() & F.col(PART).isNotNull())
        written = write(rows, root, feed.topic)
        version = version.having(feed.topic, written, rows.drop(PART).schema, add=True)
        touched |= written.keys()
    results, needed = touched, touched
    if table.days_before:
        results = _days(touched, range(-table.days_before, 1))
        needed = _days(results, range(table.days_before + 1))
    made = table.make(*(first_delivered(read_parts(spark, root, version, feed.topic, needed)) for feed in table.feeds))
    made = made.withColumn(PART, table.result_part())
    chosen = made.filter(F.col(PART).cast("string").isin(sorted(results))) if table.days_before else made
    # Rows of one part are brought together, so that a part is a few large files.
    written = write(chosen.hint("rebalance", PART), root, table.name)
    version = version.having(table.name, written, made.drop(PART).schema, parts=results)
    return publish(spark, root, replace(version, batch=batch))


def keep_up(spark: SparkSession, transport: Transport, table: Maintained, root: str, bounded: bool = True) -> StreamingQuery:
    """Start the stream that keeps `table` up under `root`. A bounded one ends when it has read what is there; started
    again with the same `root`, it goes on from its checkpoint."""
    if latest(spark, home(root, table)).number == 0:  # an empty log gives empty tables
        take_in(spark, table, root, spark.createDataFrame([], ENVELOPE), -1)
    messages = read_topic(spark, transport, [feed.topic for feed in table.feeds])
    writer = messages.writeStream.foreachBatch(lambda rows, batch: take_in(rows.sparkSession, table, root, rows, batch) and None)
    writer = writer.option("checkpointLocation", f"{home(root, table)}/checkpoint")
    return (writer.trigger(availableNow=True) if bounded else writer).start()


def result(spark: SparkSession, table: Maintained, root: str) -> DataFrame:
    """The current rows of a maintained table."""
    root = home(root, table)
    return read_parts(spark, root, latest(spark, root), table.name)
