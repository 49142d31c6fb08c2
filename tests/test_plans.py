"""Plan shape and failure handling: work stays in the JVM, fan-out and track windows shuffle as little as
possible, and a failing stream stops its siblings and reaches the caller."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.operators.decode import decode_feed
from roadlake.operators.encode import route_topics
from roadlake.operators.tracks import dead_reckon_positions, planned_routes
from roadlake.plans.common import messages, table
from roadlake.streaming.landing import await_all


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_schemas():
    ddl = {f.topic: ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in f.schema.fields) for f in FEEDS}
    assert ddl == {
        VEHICLE.topic: "id string, device_id string, timestamp timestamp, location string, speed double, direction string, brand string, model string",
        GPS.topic: "id string, device_id string, timestamp timestamp, speed double, direction string, vehicle_type string",
        TRAFFIC.topic: "id string, device_id string, camera_id string, timestamp timestamp, location string, snapshot string",
        WEATHER.topic: "id string, device_id string, timestamp timestamp, location string, temperature double, weather_condition string, precipitation double, wind_speed double, humidity int, air_quality_index double",
        EMERGENCY.topic: "id string, device_id string, timestamp timestamp, location string, incident_id string, type string, snapshot string, status string, description string",
    }
    assert all(x.nullable for f in FEEDS for x in f.schema.fields)


def test_decoding_stays_in_the_jvm_and_prunes_the_scan(spark, odd):
    plan = _plan(decode_feed(messages(spark, odd), VEHICLE))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle_data)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_producer_fan_out_is_one_scan_without_shuffle(spark, odd):
    plan = _plan(route_topics(spark.read.parquet(f"{odd}/sensor_readings.parquet")))
    assert plan.count("Scan parquet") == 1 and "Exchange" not in plan and "Generate inline" in plan


def test_track_windows_share_one_exchange(spark, odd):
    positions = dead_reckon_positions(table(spark, odd, "step_reports"), table(spark, odd, "journeys"),
                                      F.broadcast(planned_routes(table(spark, odd, "routes"))))
    plan = _plan(positions)
    assert plan.count("Exchange hashpartitioning(journey_id") == 1


def test_a_failing_stream_stops_the_others_and_raises(spark, scratch):
    healthy = (spark.readStream.format("rate").option("rowsPerSecond", 5).load()
               .writeStream.format("noop").option("checkpointLocation", f"{scratch}/ok").start())
    failing = (spark.readStream.format("rate").option("rowsPerSecond", 5).load()
               .select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
               .writeStream.format("noop").option("checkpointLocation", f"{scratch}/bad").start())
    with pytest.raises(StreamingQueryException):
        await_all([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_reading_join_reads_the_log_once_and_shuffles_twice(spark, odd):
    from roadlake.operators.analytics import join_feeds_by_reading
    plan = _plan(join_feeds_by_reading(messages(spark, odd)))
    assert plan.count("Scan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_trips_read_the_readings_once(spark, odd):
    from roadlake.operators.tracks import device_trips
    plan = _plan(device_trips(table(spark, odd, "sensor_readings")))
    assert plan.count("Scan parquet") == 1 and "Join" not in plan
