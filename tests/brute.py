"""Brute-force statements of the decoding and summary rules in plain Python, used to check the Spark jobs.

Messages are decoded one by one with the standard `json` module: bytes as UTF-8 with invalid bytes replaced,
one JSON object, keys matched exactly, and each value kept only when it fits its column type.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pyarrow.parquet as pq

FEED_COLUMNS = {
    "vehicle_data": [("id", "s"), ("device_id", "s"), ("timestamp", "t"), ("location", "s"), ("speed", "d"),
                     ("direction", "s"), ("brand", "s"), ("model", "s")],
    "gps_data": [("id", "s"), ("device_id", "s"), ("timestamp", "t"), ("speed", "d"), ("direction", "s"),
                 ("vehicle_type", "s")],
    "traffic_data": [("id", "s"), ("device_id", "s"), ("camera_id", "s"), ("timestamp", "t"), ("location", "s"),
                     ("snapshot", "s")],
    "weather_data": [("id", "s"), ("device_id", "s"), ("timestamp", "t"), ("location", "s"), ("temperature", "d"),
                     ("weather_condition", "s"), ("precipitation", "d"), ("wind_speed", "d"), ("humidity", "i"),
                     ("air_quality_index", "d")],
    "emergency_data": [("id", "s"), ("device_id", "s"), ("timestamp", "t"), ("location", "s"), ("incident_id", "s"),
                       ("type", "s"), ("snapshot", "s"), ("status", "s"), ("description", "s")],
}


def load(tables: str, name: str) -> list[dict]:
    """A table's rows as dicts, times as naive UTC datetimes."""
    rows = pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    for row in rows:
        for k, v in row.items():
            if isinstance(v, datetime) and v.tzinfo is not None:
                row[k] = _utc(v)
    return rows


def parse_object(value: bytes | None) -> dict | None:
    """The payload as a dict when it is exactly one JSON object, else None."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _utc(dt: datetime) -> datetime:
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt


def fit(value, kind: str):
    """The value as its column type, or None when it does not fit."""
    if value is None:
        return None
    if kind == "s":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if kind == "d":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind == "i":
        ok = isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
        return value if ok else None
    if kind == "t":
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return datetime.fromtimestamp(value, tz=timezone.utc).replace(tzinfo=None)
        if isinstance(value, str):
            try:
                return _utc(datetime.fromisoformat(value))
            except ValueError:
                return None
        return None
    raise ValueError(kind)


def decode(message: dict, topic: str) -> dict:
    obj = parse_object(message["value"])
    return {c: (fit(obj.get(c), k) if obj is not None else None) for c, k in FEED_COLUMNS[topic]}


def landed(tables: str, topic: str, keep=("partition", "offset")) -> list[dict]:
    return [{**decode(m, topic), **{k: m[k] for k in keep}} for m in load(tables, "feed_messages") if m["topic"] == topic]


def clean(tables: str, topic: str) -> list[dict]:
    best: dict[str, dict] = {}
    for row in landed(tables, topic):
        if row["id"] is None:
            continue
        cur = best.get(row["id"])
        if cur is None or (row["partition"], row["offset"]) < (cur["partition"], cur["offset"]):
            best[row["id"]] = row
    return list(best.values())


def location_pair(text: str | None) -> tuple[float | None, float | None]:
    if text is None:
        return None, None
    try:
        items = json.loads(text)
    except ValueError:
        return None, None
    if not isinstance(items, list):
        return None, None

    def num(i):
        if i < len(items) and isinstance(items[i], (int, float)) and not isinstance(items[i], bool):
            return float(items[i])
        return None
    return num(0), num(1)


def same_float(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
