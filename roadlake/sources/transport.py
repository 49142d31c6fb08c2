"""Where feed messages travel: a Kafka cluster in production, or a Parquet log of Kafka-shaped records offline.

Both transports expose the same seven envelope columns (`key`, `value`, `topic`, `partition`, `offset`,
`timestamp`, `timestampType`), so decoding and landing code never knows which one it reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.feeds import ENVELOPE
from roadlake.sources.lake import is_folder, path_exists


# Where a stream begins: "earliest", "latest", a time (UTC if it has no zone), or offsets as {topic: {partition: offset}}.
Start = str | datetime | dict[str, dict[int, int]]


@dataclass(frozen=True)
class KafkaTransport:
    """A Kafka cluster. Needs the `spark-sql-kafka-0-10` package on the classpath."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)
    min_partitions: int | None = None

    def reader_options(self, topic: str | list[str] | None, starting: Start = "earliest") -> dict[str, str]:
        """Reader options for some topics (all topics when None); `min_partitions` splits large offset ranges
        into more tasks than topic partitions, so per-message decoding uses every core without a shuffle."""
        chosen = ({"subscribePattern": ".*"} if topic is None
                  else {"subscribe": topic if isinstance(topic, str) else ",".join(topic)})
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, **chosen, "failOnDataLoss": "true"}
        if isinstance(starting, datetime):  # partitions without a message since then begin with their next one
            opts |= {"startingTimestamp": str(int(starting.replace(tzinfo=starting.tzinfo or timezone.utc).timestamp() * 1000)),
                     "startingOffsetsByTimestampStrategy": "latest"}
        else:
            opts["startingOffsets"] = starting if isinstance(starting, str) else json.dumps(starting)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        return {**opts, **self.options}


@dataclass(frozen=True)
class ParquetLog:
    """A folder of Parquet files in the Kafka record shape; new files are new messages.

    `glob` picks the log's files when the folder holds other tables too (a file stream cannot point at a
    single file). `max_files_per_trigger` bounds how much one micro-batch reads.
    """

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def options(self) -> dict[str, str]:
        opts: dict[str, str] = {}
        if self.glob:
            opts["pathGlobFilter"] = self.glob
        return opts


Transport = KafkaTransport | ParquetLog


def log_in_folder(folder: str, table: str = "feed_messages") -> ParquetLog:
    """The broker log kept as `<folder>/<table>.parquet` next to other tables."""
    return ParquetLog(folder, glob=f"{table}.parquet")


def found_log(spark: SparkSession, log: ParquetLog) -> ParquetLog:
    """The log as it lies on disk: what `glob` names may be a single file, or a folder whose files have any names."""
    folder = f"{log.path.rstrip('/')}/{log.glob}"
    return replace(log, path=folder, glob=None) if log.glob and is_folder(spark, folder) else log


def read_log(spark: SparkSession, transport: Transport, topics: str | list[str] | None = None) -> DataFrame:
    """Every message the transport holds, as a bounded batch, optionally limited to some topics."""
    if isinstance(transport, KafkaTransport):
        df = (spark.read.format("kafka")
              .options(**transport.reader_options(topics, "earliest"))
              .option("endingOffsets", "latest").load())
        return df.select(*ENVELOPE.fieldNames())
    log = found_log(spark, transport)
    df = spark.read.schema(ENVELOPE).options(**log.options()).parquet(log.path)
    return _only_topics(df.select(*ENVELOPE.fieldNames()), topics)


def start_offsets(spark: SparkSession, log: ParquetLog, topics: str | list[str], start: Start) -> dict[str, dict[int, int]]:
    """The offset at which each partition of an offline log begins: that of its first message at or after a time, or the
    next one to come where there is none, or for "latest"."""
    if start == "earliest" or isinstance(start, dict):
        return {} if start == "earliest" else start
    late = F.lit(False)
    if isinstance(start, datetime):
        utc = start.astimezone(timezone.utc).replace(tzinfo=None) if start.tzinfo else start
        late = F.col("timestamp") >= F.lit(utc.isoformat(sep=" ")).cast("timestamp")
    elif start != "latest":
        raise ValueError(f"a stream starts at earliest, latest, a time or offsets, not at {start}")
    first = F.coalesce(F.min(F.when(late, F.col("offset"))), F.max("offset") + 1)
    found: dict[str, dict[int, int]] = {}
    for topic, partition, offset in read_log(spark, log, topics).groupBy("topic", "partition").agg(first).collect():
        found.setdefault(topic, {})[partition] = offset
    return found


def read_topic(spark: SparkSession, transport: Transport, topics: str | list[str], start: Start = "earliest") -> DataFrame:
    """The messages of one or more topics as a stream, starting from the earliest message by default.

    Kafka's start counts for a new stream only. An offline log has no such memory: a stream that is to be restarted has to
    be given the same offsets each time (see `start_offsets`), as `land_feed` does."""
    if isinstance(transport, KafkaTransport):
        df = spark.readStream.format("kafka").options(**transport.reader_options(topics, start)).load()
        return df.select(*ENVELOPE.fieldNames())
    log = found_log(spark, transport)
    reader = spark.readStream.schema(ENVELOPE).options(**log.options())
    if log.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(log.max_files_per_trigger))
    messages = _only_topics(reader.parquet(log.path), topics)
    begins = [F.lit(x) for topic, parts in start_offsets(spark, transport, topics, start).items()
              for partition, offset in parts.items() for x in (f"{partition} {topic}", int(offset))]
    if not begins:
        return messages
    begin = F.try_element_at(F.create_map(*begins), F.concat_ws(" ", "partition", "topic"))
    return messages.filter(F.col("offset") >= F.coalesce(begin, F.lit(0)))


def replay_topic(spark: SparkSession, transport: Transport, topic: str, start_offset: int | dict[int, int] = 0,
                 end_offset: dict[int, int] | None = None) -> DataFrame:
    """One topic read back as a bounded batch, from `start_offset` (inclusive) to `end_offset` (exclusive) or the
    latest message. Offsets are one number for every partition or a {partition: offset} map."""
    if isinstance(transport, KafkaTransport):
        everywhere = isinstance(start_offset, int)  # Kafka takes offsets by partition only
        df = (spark.read.format("kafka")
              .options(**transport.reader_options(topic, offsets_spec(topic, None if everywhere else start_offset, "earliest")))
              .option("endingOffsets", offsets_spec(topic, end_offset, "latest")).load())
        return df.select(*ENVELOPE.fieldNames()).filter(_offset_at_least(start_offset if everywhere else 0))
    df = read_log(spark, transport, topic)
    df = df.filter(_offset_at_least(start_offset))
    if end_offset is not None:
        df = df.filter(~_offset_at_least(end_offset))
    return df


def offsets_spec(topic: str, offsets: int | dict[int, int] | None, default: str) -> str:
    """Kafka's per-partition offset JSON for one topic, or `default` (earliest/latest) when none are given."""
    if offsets is None:
        return default
    if isinstance(offsets, int):
        raise ValueError("Kafka replay needs a {partition: offset} map for explicit offsets")
    return json.dumps({topic: {str(p): o for p, o in offsets.items()}})


def _offset_at_least(offsets: int | dict[int, int]):
    if isinstance(offsets, int):
        return F.col("offset") >= F.lit(offsets)
    cond = F.lit(False)
    for part, off in offsets.items():
        cond = cond | ((F.col("partition") == part) & (F.col("offset") >= off))
    return cond


def _only_topics(df: DataFrame, topics: str | list[str] | None) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        return df.filter(F.col("topic") == topics)
    return df.filter(F.col("topic").isin(list(topics)))


# Messages in one partition of a topic that one `publish` call adds to an offline log.
LOG_PARTITION_ROWS = 1_000_000


def publish(messages: DataFrame, transport: Transport, partitions: int | None = None) -> None:
    """Send outgoing messages (`topic`, `key`, `value`, `timestamp_ms`) to their topics, routed by the `topic` column.

    Kafka: one batch write; a failed send fails the job. Offline: Parquet in the broker's message shape, appended under
    the log folder, one sub-folder per topic. A key always goes to the same one of `partitions` partitions (by default
    as many as keep them at LOG_PARTITION_ROWS), and offsets go on from the last one there without gaps. One job at a
    time may publish to an offline log. Records keep their stable keys, so a retried job sends the same keys again.
    """
    if isinstance(transport, KafkaTransport):
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", transport.bootstrap_servers)
         .options(**transport.options).save())
        return
    spark = messages.sparkSession
    count = partitions or 1 + messages.count() // LOG_PARTITION_ROWS
    rows = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(count)).cast("int"))
    place = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("timestamp_ms", "key")) - 1
    if path_exists(spark, transport.path):
        held = read_log(spark, transport).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
        rows = rows.join(held, ["topic", "partition"], "left")
    else:
        rows = rows.withColumn("_next", F.lit(0))
    out = rows.select("key", "value", "topic", "partition", (place + F.coalesce("_next", F.lit(0))).cast("long").alias("offset"),
                      F.timestamp_millis("timestamp_ms").alias("timestamp"), F.lit(0).alias("timestampType"))
    out.write.mode("append").partitionBy("topic").parquet(transport.path)
