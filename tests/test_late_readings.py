"""The reading streams count every reading, whatever its lateness and however the input is split into runs."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlake.feeds import ENVELOPE, VEHICLE, WEATHER
from roadlake.plans.common import clean, messages
from roadlake.plans.streams import HOURLY_SPEED, SPEED_WINDOWS, VEHICLE_WEATHER, maintain
from roadlake.sources.transport import ParquetLog
from roadlake.streaming.aggregations import sliding_speed


def test_a_partition_that_arrives_last_still_counts(spark, data_dir, scratch):
    tables, log = str(data_dir / "sf0.01"), f"{scratch}/log"
    sent = messages(spark, tables)
    for part in (F.col("partition") != 0, F.col("partition") == 0):  # the second run brings a whole week again
        sent.filter(part).coalesce(1).write.mode("append").parquet(log)
        hourly, sliding, pairs = (maintain(spark, ParquetLog(log), t, scratch) for t in (HOURLY_SPEED, SPEED_WINDOWS, VEHICLE_WEATHER))
    keyed = [clean(spark, tables, f).filter("device_id IS NOT NULL AND timestamp IS NOT NULL") for f in (VEHICLE, WEATHER)]
    want = {(r["device_id"], r["hour"]): (r["readings"], r["avg_speed"], r["max_speed"]) for r in keyed[0]
            .groupBy("device_id", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed")).collect()}
    got = {(r["device_id"], r["hour"]): (r["readings"], r["avg_speed"], r["max_speed"]) for r in hourly.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
    assert sliding.agg(F.sum("readings")).first()[0] == 2 * keyed[0].count()
    rounded = lambda rows: sorted((r["device_id"], r["window_start"], r["readings"], r["avg_speed"] and round(r["avg_speed"], 6)) for r in rows.collect())
    assert rounded(sliding) == rounded(sliding_speed(keyed[0]))
    assert pairs.count() == keyed[0].join(keyed[1], ["device_id", "timestamp"]).count()


def message(ident, speed, offset, at="2026-03-02T10:20:00"):
    """A made-up vehicle message."""
    value = json.dumps({"id": ident, "device_id": "V", "timestamp": at, "speed": speed}).encode()
    return ident and ident.encode(), value, "vehicle_data", 0, offset, datetime(2026, 3, 2), 0


def test_the_first_delivered_copy_counts(spark, scratch):
    log = f"{scratch}/log"
    for run in ([message("a", 99.0, 5), message(None, 1.0, 6)], [message("a", 10.0, 2), message("b", 30.0, 7)]):
        spark.createDataFrame(run, ENVELOPE).coalesce(1).write.mode("append").parquet(log)
        row = maintain(spark, ParquetLog(log), HOURLY_SPEED, scratch).first()
    assert (row["readings"], row["avg_speed"], row["max_speed"]) == (2, 20.0, 30.0)
