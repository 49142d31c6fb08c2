"""Decoding: Spark's decoder against a message-by-message brute force, and hand-made edge cases."""

import math
from datetime import datetime

import pytest

from roadlake.feeds import ENVELOPE, FEEDS, VEHICLE, WEATHER
from roadlake.functions.geo import unpack_location
from roadlake.operators.decode import decode_feed
from roadlake.plans.common import messages
from tests import brute


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return brute.same_float(a, b)
    return a == b


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.topic)
def test_decoder_matches_brute_force(spark, tables, feed):
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in decode_feed(messages(spark, tables), feed, keep=("partition", "offset")).collect()}
    want = {(r["partition"], r["offset"]): r for r in brute.landed(tables, feed.topic)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        for col in feed.columns:
            assert _same(got[key][col], row[col]), (feed.topic, key, col, got[key][col], row[col])


def _messages(spark, values, topic="vehicle_data"):
    rows = [(None, v, topic, 0, i, datetime(2026, 3, 2), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_decoder_edge_cases(spark):
    # Made-up payloads covering each decoding rule.
    values = [
        b'{"id": "a", "timestamp": "2026-03-02T08:00:00.123456", "speed": 4, "location": [1.50, 2.25]}',
        b'{"id": "b", "timestamp": "2026-03-02T08:00:00+07:00", "speed": "4.5"}',
        b'{"id": "c", "timestamp": 1772438400, "Speed": 3, "speed": 7.25}',
        b'{"id": "d", "timestamp": "soon", "device_id": " veh-000-000001 "}',
        b'[{"id": "e"}]', b'null', b'{}', b'', None, b'{"id": "f", "spe', b'plain text',
        b'{"id": "g"}\xff', b'{"id": "h", "model": "K\xff2"}', b'{"id": "i"} trailing',
    ]
    rows = decode_feed(_messages(spark, values), VEHICLE, keep=("offset",)).orderBy("offset").collect()
    by = {r["offset"]: r for r in rows}
    assert by[0]["timestamp"] == datetime(2026, 3, 2, 8, 0, 0, 123456) and by[0]["speed"] == 4.0
    assert by[0]["location"] == "[1.5,2.25]"
    assert by[1]["timestamp"] == datetime(2026, 3, 2, 1, 0) and by[1]["speed"] is None and by[1]["id"] == "b"
    assert by[2]["timestamp"] == datetime(2026, 3, 2, 8, 0) and by[2]["speed"] == 7.25
    assert by[3]["timestamp"] is None and by[3]["device_id"] == " veh-000-000001 "
    for broken in (4, 5, 6, 7, 8, 9, 10, 11, 13):
        assert all(by[broken][c] is None for c in VEHICLE.columns), broken
    assert by[12]["model"] == "K�2"


def test_weather_types(spark):
    # Made-up weather payloads: NaN kept, a fractional humidity and a numeric string rejected.
    values = [b'{"id": "w1", "temperature": NaN, "humidity": 55, "air_quality_index": 12}',
              b'{"id": "w2", "temperature": "30.5", "humidity": 55.5}']
    rows = {r["id"]: r for r in decode_feed(_messages(spark, values, "weather_data"), WEATHER).collect()}
    assert math.isnan(rows["w1"]["temperature"]) and rows["w1"]["humidity"] == 55
    assert rows["w1"]["air_quality_index"] == 12.0
    assert rows["w2"]["temperature"] is None and rows["w2"]["humidity"] is None


def test_unpack_location(spark):
    df = spark.createDataFrame([("[13.5,100.25]",), ("[1,2,3]",), ('["a",2]',), ("13.1,100.2",), (None,),
                                ("[12.373767]",), ("[]",)], "location string")
    lat, lon = unpack_location(df["location"])
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(13.5, 100.25), (1.0, 2.0), (None, 2.0), (None, None), (None, None), (12.373767, None),
                   (None, None)]


def test_source_zone_applies_to_times_without_zone(spark):
    # Made-up payloads from a device whose clock runs on local time (UTC+7).
    values = [b'{"id": "t1", "timestamp": "2026-03-02T08:00:00"}', b'{"id": "t2", "timestamp": "2026-03-02T08:00:00Z"}']
    rows = {r["id"]: r["timestamp"] for r in
            decode_feed(_messages(spark, values), VEHICLE, source_zone="Asia/Bangkok").collect()}
    assert rows == {"t1": datetime(2026, 3, 2, 1, 0), "t2": datetime(2026, 3, 2, 8, 0)}
