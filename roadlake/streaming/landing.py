"""Landing feeds: broker topic → decode → event-time watermark → append-only Parquet, one checkpoint per feed.

The watermark only declares event time; nothing stateful follows it, so late, repeated and broken messages
all land. Landing is lossless and exactly-once through the file sink's commit log and the checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.feeds import FEEDS, Feed
from roadlake.operators.decode import decode_feed
from roadlake.sources.lake import LakeTarget, bind_checkpoint, lake_target, path_exists, read_text, write_text
from roadlake.sources.transport import KafkaTransport, Start, Transport, read_topic, start_offsets

WATERMARK_DELAY = "2 minutes"
Watch = Callable[[DataFrame, Feed], DataFrame]


def with_event_time(df: DataFrame, delay: str = WATERMARK_DELAY, column: str = "timestamp") -> DataFrame:
    """Declare the event-time column and how late rows may arrive for later stateful steps."""
    return df.withWatermark(column, delay)


def land_parquet(df: DataFrame, target: LakeTarget, partition_by: Sequence[str] = (), bounded: bool = True,
                 query_name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet under `target`, checkpointed.

    `bounded=True` processes everything available and stops (a catch-up or scheduled run); `False` keeps
    micro-batches running back to back.
    """
    bind_checkpoint(df.sparkSession, target.checkpoint, target.data)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", target.checkpoint).option("path", target.data))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if bounded else writer
    return writer.start()


def feed_stream(spark: SparkSession, transport: Transport, feed: Feed, keep: Sequence[str] = (), start: Start = "earliest") -> DataFrame:
    """The feed's topic as a stream of decoded rows with the event-time watermark declared."""
    return with_event_time(decode_feed(read_topic(spark, transport, feed.topic, start), feed, keep, filter_topic=False))


def settled_start(spark: SparkSession, transport: Transport, feed: Feed, root: str, start: Start) -> Start:
    """Where a landing from an offline log begins. It is found once and noted under `root`, so a restart goes on from the
    checkpoint whatever has been added to the log, and whatever start it is given."""
    note = f"{root.rstrip('/')}/starts/{feed.topic}.json"
    if path_exists(spark, note):
        return {topic: {int(p): o for p, o in parts.items()} for topic, parts in json.loads(read_text(spark, note)).items()}
    if isinstance(transport, KafkaTransport) or start == "earliest":
        return start
    offsets = start_offsets(spark, transport, feed.topic, start)
    write_text(spark, note, json.dumps(offsets))
    return offsets


def land_feed(spark: SparkSession, transport: Transport, feed: Feed, root: str, bounded: bool = True,
              partition_by: Sequence[str] = (), extra: dict[str, F.Column] | None = None, start: Start = "earliest",
              watch: Watch | None = None) -> StreamingQuery:
    """Land one feed's topic into `<root>/data/<topic>` with its checkpoint in `<root>/checkpoints/<topic>`. `start` says
    where a new landing begins; a restarted one goes on from its checkpoint. `watch` may add measures to the stream."""
    rows = feed_stream(spark, transport, feed, start=settled_start(spark, transport, feed, root, start))
    for name, col in (extra or {}).items():
        rows = rows.withColumn(name, col)
    rows = watch(rows, feed) if watch else rows
    return land_parquet(rows, lake_target(root, feed), partition_by, bounded, query_name=None)


def read_landed(spark: SparkSession, root: str, feed: Feed, extra_ddl: str = "") -> DataFrame:
    """A landed feed folder read as a table. Reading the folder (not a glob) honours the sink's commit log,
    so files of an unfinished batch are never seen."""
    ddl = ", ".join(x for x in (_ddl(feed), extra_ddl) if x)
    return spark.read.schema(ddl).parquet(lake_target(root, feed).data)


def _ddl(feed: Feed) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in feed.schema.fields)


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Block until every query ends. If one fails, stop the others and raise its error to the caller."""
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def ingest_feeds(spark: SparkSession, transport: Transport, root: str, feeds: Iterable[Feed] = FEEDS,
                 bounded: bool = True, block: bool = True, start: Start = "earliest",
                 watch: Watch | None = None) -> list[StreamingQuery]:
    """Run every feed's landing at once, one query and one checkpoint per feed.

    With `block`, waits until all end (bounded runs) or one fails; a failure stops the rest and is raised.
    """
    queries: list[StreamingQuery] = []
    try:
        for f in feeds:
            queries.append(land_feed(spark, transport, f, root, bounded=bounded, start=start, watch=watch))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    if block:
        await_all(queries)
    return queries


QUARANTINE = "quarantine"


def land_with_quarantine(spark: SparkSession, transport: Transport, root: str, feeds: Iterable[Feed] = FEEDS,
                         bounded: bool = True) -> list[StreamingQuery]:
    """Land good messages in their feed tables and divert broken ones, bytes unchanged, to a quarantine table.

    A message is quarantined when its payload is empty, malformed or has a mistyped schema field; messages
    that are fine or only lack a field land as usual. Six independent queries (five feeds and the
    quarantine), each exactly-once through its own checkpoint, so together they hold every message once.
    """
    from roadlake.operators.audit import QUARANTINED, classify_payloads, decoded_column

    feeds = list(feeds)
    queries: list[StreamingQuery] = []
    try:
        for f in feeds:
            judged = classify_payloads(read_topic(spark, transport, f.topic))
            good = judged.filter(~F.col("status").isin(*QUARANTINED))
            rows = with_event_time(good.select(*[F.col(decoded_column(f))[c].alias(c) for c in f.columns]))
            queries.append(land_parquet(rows, lake_target(root, f), bounded=bounded))
        judged = classify_payloads(read_topic(spark, transport, [f.topic for f in feeds]))
        bad = judged.filter(F.col("status").isin(*QUARANTINED)).select(
            "topic", "partition", "offset", "key", "value", F.col("status").alias("reason"))
        queries.append(land_parquet(bad, lake_target(root, QUARANTINE), bounded=bounded))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    if bounded:
        await_all(queries)
    return queries
