"""The record of what landings have done, and the arrangement of landed rows by place and time."""

from pyspark.sql import functions as F

from roadlake.feeds import FEEDS
from roadlake.plans import lake
from roadlake.plans.common import landed, messages
from roadlake.sources.transport import ParquetLog
from roadlake.streaming.landing import ingest_feeds
from roadlake.streaming.progress import read_progress, watch_landings


def summed(spark, tables):
    """Rows, rows without any value and newest time of each feed, counted from the log."""
    out = {}
    for f in FEEDS:
        rows = landed(spark, tables, f).collect()
        times = [r["timestamp"] for r in rows if r["timestamp"]]
        out[f.topic] = (len(rows), sum(all(v is None for v in r) for r in rows), max(times, default=None))
    return out


def test_progress_sums_up_to_what_landed(spark, odd):
    assert {r[0]: tuple(r)[1:] for r in lake.watch_landings(spark, odd).collect()} == summed(spark, odd)


def test_progress_counts_each_batch_once_over_restarts(spark, odd, scratch):
    sent, log = messages(spark, odd), ParquetLog(f"{scratch}/log", max_files_per_trigger=1)
    records = []
    for part, run in enumerate((watch_landings, ingest_feeds, watch_landings, watch_landings)):
        if part < 3:  # the second run is not watched, as if its reports had been lost; the last finds nothing new
            for half in range(2):
                sent.where((F.col("offset") % 3 == part) & (F.col("partition") % 2 == half)).coalesce(1).write.mode("append").parquet(log.path)
        run(spark, log, scratch)
        records.append(read_progress(spark, scratch).collect())
    assert len(records[0]) == len(records[1]) == 2 * len(FEEDS) and sorted(records[2], key=str) == sorted(records[3], key=str)
    want = summed(spark, odd)
    for topic, (rows, empty, newest) in want.items():
        own = [r for r in records[3] if r["topic"] == topic]
        assert sum(r["landed_rows"] for r in own) == rows and sum(r["null_rows"] for r in own) == empty
        assert max(r["newest_event_time"] for r in own) == newest
        assert len({r["batch_id"] for r in own}) == len(own) == 5
