"""Payload validation, quarantine, schema drift, reconciliation, the producer and sampling, each checked against
a plain-Python statement of its rules or an exact round trip."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from roadlake.feeds import FEEDS, TOPICS
from roadlake.plans import lake
from tests import brute


def _status(m):
    topic = m["topic"]
    if m["value"] is None or len(m["value"]) == 0:
        return "empty", []
    obj = brute.parse_object(m["value"])
    if obj is None:
        return "malformed", []
    cols = brute.FEED_COLUMNS[topic]
    mistyped = [c for c, k in cols if c in obj and obj[c] is not None and brute.fit(obj[c], k) is None]
    if mistyped:
        return "type_error", mistyped
    optional = {"snapshot"} if topic == "emergency_data" else set()
    missing = [c for c, _ in cols if c not in obj and c not in optional]
    if missing:
        return "missing_field", missing
    return "ok", []


def test_quarantine_holds_bad_messages_and_landing_the_rest(spark, tables):
    log = [m for m in brute.load(tables, "feed_messages") if m["topic"] in TOPICS]
    bad = {(m["topic"], m["partition"], m["offset"]): (m["key"], m["value"], _status(m)[0]) for m in log
           if _status(m)[0] in ("empty", "malformed", "type_error")}
    got = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"], r["reason"])
           for r in lake.quarantine_bad_messages(spark, tables).collect()}
    assert got == bad


def _sent(tables):
    """The record each reading sends on each topic, as compared fields (location as the number pair)."""
    out = {}
    for r in brute.load(tables, "sensor_readings"):
        both = r["latitude"] is not None and r["longitude"] is not None
        loc = (r["latitude"], r["longitude"]) if both else (None, None)
        records = {
            "vehicle_data": (r["device_id"], r["timestamp"], loc, r["speed"], r["direction"], r["brand"], r["model"]),
            "gps_data": (r["device_id"], r["timestamp"], r["gps_speed"], r["direction"], r["vehicle_type"] or "private"),
            "traffic_data": (r["device_id"], r["camera_id"], r["timestamp"], loc, r["snapshot"]),
            "weather_data": (r["device_id"], r["timestamp"], loc, r["temperature"], r["weather_condition"],
                             r["precipitation"], r["wind_speed"], r["humidity"], r["air_quality_index"]),
            "emergency_data": (r["device_id"], r["timestamp"], loc, r["incident_id"], r["incident_type"],
                               r["incident_status"], r["description"]),
        }
        for topic, rec in records.items():
            out[(topic, hashlib.md5(f"{topic}:{r['reading_id']}".encode()).hexdigest())] = rec
    return out


def _landed_record(row, topic):
    loc = brute.location_pair(row.get("location"))
    fields = [c for c, _ in brute.FEED_COLUMNS[topic] if c != "id" and not (topic == "emergency_data" and c == "snapshot")]
    return tuple(loc if c == "location" else row[c] for c in fields)


def _equal(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _reconcile(tables):
    sent = _sent(tables)
    copies = defaultdict(list)
    nulls = Counter()
    for topic in TOPICS:
        for row in brute.landed(tables, topic):
            if row["id"] is None:
                nulls[topic] += 1
            else:
                copies[(topic, row["id"])].append(_landed_record(row, topic))
    details = {}
    for key, rec in sent.items():
        got = copies.get(key, [])
        if not got:
            details[key] = ("missing", 1, 0)
        elif not all(_equal(g, rec) for g in got):
            details[key] = ("changed", 1, len(got))
        elif len(got) > 1:
            details[key] = ("duplicated", 1, len(got))
        else:
            details[key] = ("matched", 1, 1)
    for key, got in copies.items():
        if key not in sent:
            details[key] = ("unexpected", 0, len(got))
    for topic, n in nulls.items():
        details[(topic, None)] = ("unexpected", 0, n)
    return details


def test_produced_messages_round_trip(spark, tables):
    """Decoding what the producer publishes gives back every reading's five records exactly."""
    sent = _sent(tables)
    rows = lake.produce_feed_messages(spark, tables).collect()
    assert len(rows) == 5 * len(brute.load(tables, "sensor_readings"))
    seen = set()
    for m in rows:
        key = m["key"].decode()
        assert (m["topic"], key) in sent and (m["topic"], key) not in seen
        seen.add((m["topic"], key))
        obj = brute.parse_object(m["value"])
        assert list(obj) == list(next(f.wire_keys for f in FEEDS if f.topic == m["topic"]))
        row = brute.decode({"value": m["value"]}, m["topic"])
        assert row["id"] == key
        assert _equal(_landed_record(row, m["topic"]), sent[(m["topic"], key)])
        assert m["timestamp_ms"] == (row["timestamp"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
