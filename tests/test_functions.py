"""Column functions, the encoder/decoder round trip, and the arrival cut on hand-built tracks."""

import hashlib
import json
import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, GPS, VEHICLE
from roadlake.functions.geo import grid_cell, has_arrived, haversine_km, pack_location
from roadlake.functions.payload import epoch_millis, iso_format, iso_parse, record_id
from roadlake.operators.decode import decode_messages, vehicle_feed
from roadlake.operators.encode import encode_messages, split_feeds
from roadlake.operators.tracks import cut_at_arrival, dead_reckon_positions, planned_routes


def test_time_and_id_functions(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 8, 0, 0, 120000), "7")], "ts timestamp, rid string")
    row = df.select(iso_format(F.col("ts")).alias("iso"), epoch_millis(F.col("ts")).alias("ms"),
                    record_id(F.lit("vehicle_data"), F.col("rid")).alias("id"),
                    iso_parse(F.lit("soon")).alias("bad"), iso_parse(F.lit("2026-03-02T08:00:00")).alias("good")).first()
    assert row["iso"] == "2026-03-02T08:00:00.120000"
    assert row["ms"] == 1772438400120
    assert row["id"] == hashlib.md5(b"vehicle_data:7").hexdigest()
    assert row["bad"] is None and row["good"] == datetime(2026, 3, 2, 8, 0)


def test_geo_functions(spark):
    df = spark.createDataFrame([(-0.05, 13.7367, 100.5232, 12.9276, 100.8771)], "neg double, a double, b double, c double, d double")
    row = df.select(grid_cell(F.col("neg")).alias("cell"),
                    haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"),
                    pack_location(F.col("a"), F.lit(None).cast("double")).alias("none")).first()
    assert row["cell"] == -1 and row["none"] is None
    assert 95 < row["km"] < 100
    arrived = spark.createDataFrame([(0, 10), (1, 10), (0, 9), (None, None)], "lat int, lon int").select(
        has_arrived(F.col("lat"), F.col("lon"), F.lit(3), F.lit(7), F.lit(0), F.lit(10)).alias("a"))
    assert [r["a"] for r in arrived.collect()] == [True, False, False, False]


texts = st.one_of(st.none(), st.text(max_size=12))
numbers = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
stamps = st.one_of(st.none(), st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2100, 1, 1)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**9), texts, stamps, numbers, numbers, numbers, texts, texts, texts, texts),
                min_size=1, max_size=30, unique_by=lambda r: r[0]))
def test_encoded_records_decode_back(spark, rows):
    # Made-up readings: decoding what the encoder writes returns each field, NULLs, Unicode and microseconds included.
    readings = spark.createDataFrame(
        rows, "reading_id long, device_id string, timestamp timestamp, latitude double, longitude double, "
              "speed double, direction string, brand string, model string, vehicle_type string")
    records = split_feeds(readings.withColumn("gps_speed", F.col("speed")).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in [("camera_id", "string"), ("snapshot", "string"),
               ("temperature", "double"), ("weather_condition", "string"), ("precipitation", "double"),
               ("wind_speed", "double"), ("humidity", "int"), ("air_quality_index", "double"),
               ("incident_id", "string"), ("incident_type", "string"), ("incident_status", "string"),
               ("description", "string")]]))
    assert set(records) == {f.topic for f in FEEDS}
    for feed in (VEHICLE, GPS):
        sent = records[feed.topic]
        decoded = decode_messages(encode_messages(sent, feed.topic), feed.schema)
        got = sorted(decoded.collect(), key=lambda r: r["id"])
        want = sorted(sent.collect(), key=lambda r: r["id"])
        for g, w in zip(got, want):
            for col in feed.columns:
                a, b = g[col], w[col]
                if col == "location":
                    a = None if a is None else json.loads(a)
                    b = None if b is None else list(b)
                assert _same(a, b), (feed.topic, col, a, b)


def _same(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_vehicle_feed_is_aliased(spark):
    msgs = spark.createDataFrame([(b'{"id": "v1"}', "vehicle_data")], "value binary, topic string")
    assert vehicle_feed(msgs).select("vehicle.id").first()[0] == "v1"


def test_arrival_cut_on_hand_built_tracks(spark):
    # Made-up routes and steps: x reaches the destination on its third step and leaves again; y never
    # arrives; z arrives on its first step. Positions in millionths of a degree from origin (3, 7).
    routes = spark.createDataFrame([(1, 3.0, 7.0, 0.0, 10.0)], "route_id int, origin_lat double, origin_lon double, dest_lat double, dest_lon double")
    journeys = spark.createDataFrame([(1, "x", 1, datetime(2026, 3, 2)), (2, "y", 1, datetime(2026, 3, 2)),
                                      (3, "z", 1, None)], "journey_id long, device_id string, route_id int, started_at timestamp")
    m = 1_000_000
    steps = spark.createDataFrame(
        [(1, 1, 30, -1 * m, 1 * m), (1, 2, 30, -2 * m, 1 * m), (1, 3, 30, 0, 1 * m), (1, 4, 30, 1 * m, -1 * m),
         (1, 2, 30, -2 * m, 1 * m), (2, 1, None, 0, -6 * m), (2, 2, 40, -1 * m, 1 * m), (3, 1, 30, -4 * m, 4 * m)],
        "journey_id long, seq int, gap_s int, dlat_u int, dlon_u int")
    positions = dead_reckon_positions(steps, journeys, F.broadcast(planned_routes(routes)))
    kept = sorted((r["device_id"], r["seq"], r["latitude"], r["longitude"], r["event_time"])
                  for r in cut_at_arrival(positions).collect())
    assert kept == [("x", 1, 2.0, 8.0, datetime(2026, 3, 2, 0, 0, 30)), ("x", 2, 0.0, 9.0, datetime(2026, 3, 2, 0, 1)),
                    ("y", 1, 3.0, 1.0, datetime(2026, 3, 2)), ("y", 2, 2.0, 2.0, datetime(2026, 3, 2, 0, 0, 40))]
    flags = {(r["device_id"], r["seq"]): r["arrived"] for r in positions.collect()}
    assert flags[("x", 3)] and flags[("x", 4)] and flags[("z", 1)]
