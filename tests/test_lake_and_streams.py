"""Landing, catalog, warehouse and stream behaviour: exactly-once landing, restarts, commit-log reads, schema
evolution, views, idempotent loads, order-independent merges, and streaming tracks equal to the batch rebuild."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, ENVELOPE, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.plans import lake, streams, tracks
from roadlake.sources.lake import CheckpointMismatch, bind_checkpoint, lake_target
from roadlake.sources.transport import ParquetLog, read_log
from roadlake.sources.tables import broker_log
from roadlake.streaming.landing import land_feed, read_landed
from roadlake.streaming.tracks import ARRIVED, advance_journey
from tests import brute


def _multiset(rows, cols):
    return Counter(tuple(repr(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("job,feed", [
    (lake.land_vehicle_feed, VEHICLE), (lake.land_gps_feed, GPS), (lake.land_traffic_feed, TRAFFIC),
    (lake.land_weather_feed, WEATHER), (lake.land_emergency_feed, EMERGENCY)], ids=lambda x: getattr(x, "name", ""))
def test_landing_lands_every_message_once(spark, tables, job, feed):
    got = _multiset([r.asDict() for r in job(spark, tables).collect()], feed.columns)
    assert got == _multiset(brute.landed(tables, feed.topic), feed.columns)


def test_catalog_tables_and_views_have_the_feeds_columns(spark, odd):
    want = {(f.topic, i, x.name, x.dataType.simpleString()) for f in FEEDS for i, x in enumerate(f.schema.fields, 1)}
    assert {tuple(r) for r in lake.catalog_landed_tables(spark, odd).collect()} == want
    assert {tuple(r) for r in lake.external_views(spark, odd).collect()} == want


def test_ingest_five_feeds_counts(spark, tables):
    sizes = Counter(m["topic"] for m in brute.load(tables, "feed_messages"))
    got = {r["topic"]: r["landed_rows"] for r in lake.ingest_five_feeds(spark, tables).collect()}
    assert got == {f.topic: sizes.get(f.topic, 0) for f in FEEDS}


def test_land_by_event_date_prunes_to_one_date(spark, odd):
    landed = lake.land_by_event_date(spark, odd)
    rows = landed.collect()
    assert len(rows) == len(brute.landed(odd, WEATHER.topic))
    day = next(r["event_date"] for r in rows if r["event_date"] is not None)
    one = landed.filter(F.col("event_date") == F.lit(day))
    assert one.count() == sum(r["event_date"] == day for r in rows)
    assert "PartitionFilters: [isnotnull(event_date" in one._jdf.queryExecution().executedPlan().toString()


def _stage(spark, folder, rows_df):
    rows_df.coalesce(1).write.mode("append").parquet(folder)


def test_a_log_in_one_file_or_a_folder_of_files_holds_the_same_messages(spark, odd, scratch):
    one = read_log(spark, broker_log(odd))
    one.repartition(3).write.parquet(f"{scratch}/feed_messages.parquet")
    assert _multiset(read_log(spark, broker_log(scratch)).collect(), one.columns) == _multiset(one.collect(), one.columns)


def test_restart_resumes_without_loss_or_repeats(spark, odd, scratch):
    log = read_log(spark, broker_log(odd), VEHICLE.topic)
    staged = ParquetLog(f"{scratch}/log")
    _stage(spark, staged.path, log.filter(F.col("offset") % 2 == 0))
    land_feed(spark, staged, VEHICLE, scratch).awaitTermination()
    _stage(spark, staged.path, log.filter(F.col("offset") % 2 == 1))
    land_feed(spark, staged, VEHICLE, scratch).awaitTermination()
    land_feed(spark, staged, VEHICLE, scratch).awaitTermination()
    got = _multiset([r.asDict() for r in read_landed(spark, scratch, VEHICLE).collect()], VEHICLE.columns)
    assert got == _multiset(brute.landed(odd, VEHICLE.topic), VEHICLE.columns)


def test_checkpoint_must_belong_to_its_folder(spark, odd, scratch):
    land_feed(spark, broker_log(odd), VEHICLE, scratch).awaitTermination()
    target = lake_target(scratch, VEHICLE)
    with pytest.raises(CheckpointMismatch):
        bind_checkpoint(spark, target.checkpoint, f"{scratch}/elsewhere")
    with pytest.raises(CheckpointMismatch):
        bind_checkpoint(spark, f"{scratch}/fresh-checkpoint", target.data)


def test_track_stream_equals_batch_rebuild_in_any_batching(spark, tables, scratch):
    steps = spark.read.parquet(f"{tables}/step_reports.parquet").withColumn("_r", F.rand(5)).cache()
    staged = ParquetLog(f"{scratch}/steps", max_files_per_trigger=1)
    for lo in (0.0, 0.3, 0.55, 0.9):
        part = steps.filter((F.col("_r") >= lo) & (F.col("_r") < {0.0: 0.3, 0.3: 0.55, 0.55: 0.9, 0.9: 1.01}[lo]))
        part.drop("_r").orderBy(F.rand(7)).coalesce(1).write.mode("append").parquet(staged.path)
    got = sorted(tuple(r) for r in streams.track_stream(spark, tables, staged).collect())
    want = sorted(tuple(r) for r in tracks.rebuild_tracks(spark, tables).collect())
    assert got == want


def test_step_reports_may_lie_in_a_folder_of_files(spark, odd, scratch):
    steps = spark.read.parquet(f"{odd}/step_reports.parquet")
    steps.repartition(3).write.parquet(f"{scratch}/step_reports.parquet")
    got = streams.track_stream(spark, odd, ParquetLog(scratch, glob="step_reports.parquet"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, streams.track_stream(spark, odd).collect())) != []


def test_a_journey_goes_on_after_any_silence_and_leaves_a_small_mark():
    class Kept:
        exists, get = False, None

        def update(self, values):
            self.exists, self.get = True, values

    def report(*steps):
        rows = [(seq, 60, 10, 0, "V", pd.Timestamp("2026-03-02"), 0, 0, 100, 0) for seq in steps]
        out = advance_journey((7,), iter([pd.DataFrame(rows, columns=["seq", "gap_s", "dlat_u", "dlon_u", "device_id", "started_at", "o_lat", "o_lon", "d_lat", "d_lon"])]), state)
        return [seq for part in out for seq in part["seq"]]

    state = Kept()
    assert report(2, 1, 4) == [1, 2]
    assert report(3, 1) == [3, 4]  # whenever these come: nothing in the state depends on the clock
    assert report(*range(5, 12)) == [5, 6, 7, 8, 9]  # the tenth step arrives
    assert report(1, 2, 3, 10, 11, 12) == [] and state.get == ARRIVED


def test_streaming_dedup_and_join(spark, tables):
    dedup = streams.stream_dedup_within_watermark(spark, tables).collect()
    assert Counter(r["id"] for r in dedup) == Counter(r["id"] for r in brute.clean(tables, VEHICLE.topic))
    pairs = Counter((r["vehicle_id"], r["weather_id"]) for r in streams.stream_feed_join(spark, tables).collect())
    weather = {}
    for w in brute.clean(tables, WEATHER.topic):
        if w["device_id"] is not None and w["timestamp"] is not None:
            weather.setdefault((w["device_id"], w["timestamp"]), []).append(w["id"])
    want = Counter((v["id"], w) for v in brute.clean(tables, VEHICLE.topic)
                   if v["device_id"] is not None and v["timestamp"] is not None
                   for w in weather.get((v["device_id"], v["timestamp"]), []))
    assert pairs == want


def test_envelope_schema_is_kafka_shaped():
    assert [f.name for f in ENVELOPE.fields] == ["key", "value", "topic", "partition", "offset", "timestamp",
                                                 "timestampType"]
