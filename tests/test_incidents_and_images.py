"""Merged emergency reports, archived images, repaired landings and device positions kept over runs."""

import base64
import binascii
import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from roadlake.feeds import FEEDS
from roadlake.operators.components import connected_components
from roadlake.operators.encode import route_topics
from roadlake.operators.reconcile import reconcile_records, sent_fingerprints, table_fingerprints
from roadlake.plans import feeds, lake
from roadlake.plans.common import messages, table
from roadlake.sources.transport import ParquetLog
from roadlake.streaming.landing import ingest_feeds, read_landed
from roadlake.streaming.repair import repair_landing

from tests import brute


def apart_km(a, b):
    (la, lo), (lb, lp) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(h)))


def merged(rows, radius=1.0, minutes=10):
    """All reports compared with all others of their type; `rows` are dicts like decoded emergency reports."""
    parent = {r["incident_id"]: r["incident_id"] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_type = defaultdict(list)
    for r in rows:
        at = brute.location_pair(r["location"])
        if r["type"] is not None and r["timestamp"] and None not in at and abs(at[0]) <= 90 and abs(at[1]) <= 180:
            by_type[r["type"]].append((r["timestamp"], at, r["incident_id"]))
    for same in by_type.values():
        same.sort()
        for i, (t, at, a) in enumerate(same):
            for u, other, b in same[i + 1:]:
                if u - t > timedelta(minutes=minutes):
                    break
                if root(a) != root(b) and apart_km(at, other) <= radius:
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    events = defaultdict(list)
    for r in rows:
        events[root(r["incident_id"])].append(r)
    return {e: (len(g), len({r["incident_id"] for r in g}), len({r["device_id"] for r in g} - {None}),
                min((r["timestamp"] for r in g if r["timestamp"]), default=None),
                max((r["timestamp"] for r in g if r["timestamp"]), default=None)) for e, g in events.items()}


def as_events(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_incident_reports_merge_as_in_all_pairs(spark, tables):
    rows = [r for r in brute.clean(tables, "emergency_data") if r["incident_id"] is not None]
    assert as_events(feeds.merge_incident_reports(spark, tables)) == merged(rows)


def test_components_link_texts(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "é"), ("é", "x"), ("z", "z"), (None, "a")], "a string, b string")
    assert {tuple(r) for r in connected_components(links).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("é", "x")}


def test_images_are_archived_once(spark, tables, scratch):
    sent = [r for r in brute.clean(tables, "traffic_data") if r["snapshot"] is not None]
    images, rejected = defaultdict(list), set()
    for r in sent:
        try:
            assert re.fullmatch(r"[A-Za-z0-9+/]+={0,2}", r["snapshot"])
            images[base64.b64decode(r["snapshot"], validate=True)].append(r)
        except (AssertionError, binascii.Error):
            rejected.add((r["id"], r["snapshot"]))
    want = {(hashlib.sha256(b).hexdigest(), b, len(g), len({r["camera_id"] for r in g} - {None}),
             min((r["timestamp"] for r in g if r["timestamp"]), default=None)) for b, g in images.items()}
    for _ in range(2):
        got = [(r[0], bytes(r[1]), *tuple(r)[2:]) for r in lake.archive_snapshots(spark, tables, scratch).collect()]
        assert len(got) == len(want) and set(got) == want
        assert spark.read.parquet(f"{scratch}/images").count() == len(want)
        assert {tuple(r) for r in spark.read.parquet(f"{scratch}/rejected").collect()} == rejected


def test_repair_sends_only_what_is_missing(spark, tables, scratch):
    log, readings = ParquetLog(f"{scratch}/log"), table(spark, tables, "sensor_readings")
    messages(spark, tables).write.partitionBy("topic").parquet(log.path)
    ingest_feeds(spark, log, scratch)

    def statuses():
        landed = table_fingerprints({f: read_landed(spark, scratch, f) for f in FEEDS})
        return defaultdict(int, {r["status"]: r["n"] for r in reconcile_records(sent_fingerprints(readings), landed).groupBy("status")
                                 .agg(F.sum(F.greatest("sent_copies", "landed_copies")).alias("n")).collect()})
    before = statuses()
    again = repair_landing(spark, readings, log, scratch)
    held = {i for f in FEEDS for i in (r["id"] for r in brute.landed(tables, f.topic)) if i}
    sent = {(r["topic"], bytes(r["key"])): bytes(r["value"]) for r in route_topics(readings).collect()}
    assert {(r["topic"], bytes(r["key"])): bytes(r["value"]) for r in again.collect()} == {k: v for k, v in sent.items() if k[1].decode() not in held}
    after = statuses()
    assert before["missing"] == again.count() > 0 and after["missing"] == 0
    assert after["matched"] == before["matched"] + before["missing"]
    assert all(after[s] == before[s] for s in ("duplicated", "changed", "unexpected"))
    assert repair_landing(spark, readings, log, scratch).count() == 0


def test_positions_are_kept_up_over_runs(spark, odd, scratch):
    want = {tuple(r) for r in lake.upsert_device_last_position(spark, odd).collect()}
    messages(spark, odd).filter("offset < 2").write.parquet(f"{scratch}/other-log")
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1):
        messages(spark, odd).filter(part).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        got = lake.maintain_positions(spark, ParquetLog(f"{scratch}/log"), f"{scratch}/positions")
        # Another lake takes turns in the same catalog; neither loses a device.
        other = lake.maintain_positions(spark, ParquetLog(f"{scratch}/other-log"), f"{scratch}/other")
        assert 0 < other.count() < got.count()
    got = lake.maintain_positions(spark, ParquetLog(f"{scratch}/log"), f"{scratch}/positions")
    assert {tuple(r) for r in got.collect()} == want and want
