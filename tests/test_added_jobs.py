"""Feed freshness and incident exposure against plain-Python statements of their rules."""

import math
from datetime import timedelta

from roadlake.plans import feeds
from tests import brute


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def test_incident_exposure_equals_all_pairs_check(spark, tables):
    reports = []
    for r in brute.clean(tables, "emergency_data"):
        lat, lon = brute.location_pair(r["location"])
        if r["status"] == "Active" and r["incident_id"] is not None and r["timestamp"] is not None and None not in (lat, lon):
            reports.append((r["incident_id"], r["timestamp"], lat, lon))
    readings = []
    for v in brute.clean(tables, "vehicle_data"):
        lat, lon = brute.location_pair(v["location"])
        if v["device_id"] is not None and v["timestamp"] is not None and None not in (lat, lon):
            readings.append((v["id"], v["device_id"], v["timestamp"], lat, lon))
    want = {}
    for inc, t, lat, lon in reports:
        entry = want.setdefault(inc, [0, set(), set()])
        entry[0] += 1
        for rid, dev, vt, vlat, vlon in readings:
            if abs((vt - t) / timedelta(minutes=1)) <= 10 and _haversine(lat, lon, vlat, vlon) <= 2.0:
                entry[1].add(dev)
                entry[2].add(rid)
    got = {r["incident_id"]: (r["active_reports"], r["nearby_devices"], r["nearby_readings"])
           for r in feeds.incident_exposure(spark, tables).collect()}
    assert got == {k: (n, len(d), len(i)) for k, (n, d, i) in want.items()}
