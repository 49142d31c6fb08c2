"""Landings that begin at a chosen point of the log and go on from there."""

from collections import Counter
from datetime import datetime

import pytest

from roadlake.feeds import FEEDS, GPS
from roadlake.operators.decode import decode_feed
from roadlake.plans import lake
from roadlake.plans.common import messages
from roadlake.sources.transport import ParquetLog
from roadlake.streaming.landing import land_feed, read_landed

START = datetime(2026, 3, 2, 16, 30)


def test_every_message_from_the_first_late_enough_one_lands(spark, odd):
    log, want = messages(spark, odd), Counter()
    for feed in FEEDS:
        rows = decode_feed(log, feed, keep=("partition", "offset")).collect()
        sent = {(r["partition"], r["offset"]): r["timestamp"] for r in log.where(f"topic = '{feed.topic}'").select("partition", "offset", "timestamp").collect()}
        begins = {}
        for (partition, offset), time in sent.items():
            if time >= START:
                begins[partition] = min(begins.get(partition, offset), offset)
        want.update((feed.topic, r["id"], r["device_id"], r["timestamp"]) for r in rows if r["offset"] >= begins.get(r["partition"], 1 << 60))
    assert Counter(tuple(r) for r in lake.land_from_time(spark, odd, START).collect()) == want and want


@pytest.mark.parametrize("start", ["latest", {GPS.topic: {0: 3}}])
def test_a_restart_keeps_its_first_start(spark, odd, scratch, start):
    sent, log = messages(spark, odd).where(f"topic = '{GPS.topic}'"), ParquetLog(f"{scratch}/log")
    early, later = "offset < 5", "offset >= 5"
    for part, given in ((early, start), (later, "latest")):
        sent.where(part).coalesce(1).write.mode("append").parquet(log.path)
        land_feed(spark, log, GPS, scratch, start=given).awaitTermination()
    want = sent.where(later if start == "latest" else "partition != 0 OR offset >= 3").count()
    assert read_landed(spark, scratch, GPS).count() == want
