"""What running landings have done so far, batch by batch, without reading the landed rows again.

Each landing counts its rows while it writes them. After every batch, Spark reports the counts to a listener, which stores
them as one small file, named after the batch, under `<root>/progress/<topic>`. Anyone may read them meanwhile.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from roadlake.feeds import FEEDS, Feed
from roadlake.sources.lake import SINK_LOG, lake_target, path_exists, write_text
from roadlake.sources.transport import Start, Transport
from roadlake.streaming.landing import await_all, ingest_feeds, read_landed

RECORD = "topic string, batch_id long, landed_rows long, null_rows long, newest_micros long"
# How long a finished landing waits for Spark's last reports.
LAST_REPORTS_SECONDS = 60


def progress_folder(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/progress/{feed.topic}"


def _counts(feed: Feed) -> list[Column]:
    empty = F.lit(True)
    for column in feed.columns:
        empty = empty & F.col(column).isNull()
    return [F.count(F.lit(1)).alias("landed_rows"), F.count_if(empty).alias("null_rows"),
            F.max(F.unix_micros("timestamp")).alias("newest_micros")]


class ProgressRecorder(StreamingQueryListener):
    """Stores the counts of each batch of the landings under `root`. A batch that was run again has the same name."""

    def __init__(self, spark: SparkSession, root: str, feeds: Iterable[Feed]):
        self.spark = spark
        self.folders = {progress_folder(root, f): f.topic for f in feeds}
        self.ended: set[str] = set()
        self.change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for folder, counts in event.progress.observedMetrics.items():
            if folder in self.folders and counts["landed_rows"]:
                record = {"topic": self.folders[folder], "batch_id": event.progress.batchId, **counts.asDict()}
                write_text(self.spark, f"{folder}/{event.progress.batchId}.json", json.dumps(record))

    def onQueryTerminated(self, event) -> None:
        with self.change:
            self.ended.add(str(event.runId))
            self.change.notify_all()

    def wait_for(self, queries: Iterable[StreamingQuery]) -> None:
        """Wait until the last reports of ended queries have been stored."""
        runs = {str(q.runId) for q in queries}
        with self.change:
            if not self.change.wait_for(lambda: runs <= self.ended, LAST_REPORTS_SECONDS):
                raise TimeoutError("Spark did not report the end of all landings")


def read_progress(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic and batch: `topic`, `batch_id`, `landed_rows`, `null_rows` (NULL in every column) and
    `newest_event_time`. A row with a NULL `batch_id` makes up for batches whose reports were lost (see `make_up`)."""
    folder = f"{root.rstrip('/')}/progress"
    records = (spark.read.schema(RECORD).option("recursiveFileLookup", True).json(folder) if path_exists(spark, folder)
               else spark.createDataFrame([], RECORD))
    # A record that is just being written has no topic yet.
    return records.where("topic IS NOT NULL").select("topic", "batch_id", "landed_rows", "null_rows", F.timestamp_micros("newest_micros").alias("newest_event_time"))


def make_up(spark: SparkSession, root: str, feeds: Iterable[Feed] = FEEDS) -> None:
    """Record what landed without a report, because the process ended between a batch and its report.

    Run before landings go on. The row counts are compared first, which Parquet answers without reading rows.
    """
    noted = {r["topic"]: r for r in read_progress(spark, root).groupBy("topic").agg(F.sum("landed_rows").alias("landed"), F.sum("null_rows").alias("empty"), F.count("*").alias("records")).collect()}
    for feed in feeds:
        if not path_exists(spark, f"{lake_target(root, feed).data}/{SINK_LOG}"):
            continue
        landed, old = read_landed(spark, root, feed), noted.get(feed.topic)
        known = old["landed"] if old else 0
        if landed.count() > known:
            counts = landed.agg(*_counts(feed)).first().asDict()
            record = {"topic": feed.topic, "batch_id": None, "landed_rows": counts["landed_rows"] - known,
                      "null_rows": counts["null_rows"] - (old["empty"] if old else 0), "newest_micros": counts["newest_micros"]}
            write_text(spark, f"{progress_folder(root, feed)}/after-{old['records'] if old else 0}-records.json", json.dumps(record))


def watch_landings(spark: SparkSession, transport: Transport, root: str, feeds: Iterable[Feed] = FEEDS, bounded: bool = True,
                   start: Start = "earliest") -> list[StreamingQuery]:
    """Run the landings as `ingest_feeds` does and record their progress (see `read_progress`).

    Waits until bounded landings end; others go on, and so does their record. A landing that was not watched before is
    recorded from its beginning.
    """
    feeds = list(feeds)
    make_up(spark, root, feeds)
    recorder = ProgressRecorder(spark, root, feeds)
    spark.streams.addListener(recorder)
    try:
        queries = ingest_feeds(spark, transport, root, feeds, bounded, block=False, start=start,
                               watch=lambda rows, feed: rows.observe(progress_folder(root, feed), *_counts(feed)))
    except BaseException:
        spark.streams.removeListener(recorder)
        raise
    if bounded:
        try:
            await_all(queries)
        finally:
            recorder.wait_for(queries)
            spark.streams.removeListener(recorder)
    return queries
