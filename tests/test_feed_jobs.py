"""Summary jobs over decoded feeds, each checked against a plain-Python statement of its rules."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from roadlake.plans import feeds, lake
from tests import brute


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return brute.same_float(a, b)
    return a == b


def assert_rows(got: list[dict], want: list[dict], key: tuple[str, ...]):
    g = {tuple(r[k] for k in key): r for r in got}
    w = {tuple(r[k] for k in key): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    assert g.keys() == w.keys(), (sorted(set(g) ^ set(w), key=repr)[:5])
    for k, row in w.items():
        for col, val in row.items():
            assert _close(g[k][col], val), (k, col, g[k][col], val)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_dedup_landed_feed(spark, tables):
    got = _rows(feeds.dedup_landed_feed(spark, tables))
    want = [{k: v for k, v in r.items() if k not in ("partition", "offset")} for r in brute.clean(tables, "vehicle_data")]
    assert_rows(got, want, ("id",))


def test_device_summary(spark, tables):
    groups = defaultdict(list)
    for r in brute.landed(tables, "vehicle_data"):
        groups[r["device_id"]].append(r)
    want = []
    for dev, rows in groups.items():
        timed = [r for r in rows if r["timestamp"] is not None]
        speeds = [r["speed"] for r in rows if r["speed"] is not None]
        last = max(((r["timestamp"], r["location"] is not None, r["location"] or "") for r in timed), default=None)
        want.append({"device_id": dev, "readings": len(rows),
                     "first_seen": min((r["timestamp"] for r in timed), default=None),
                     "last_seen": max((r["timestamp"] for r in timed), default=None),
                     "max_speed": (float("nan") if any(math.isnan(s) for s in speeds) else max(speeds)) if speeds else None,
                     "last_location": (last[2] if last[1] else None) if last else None})
    assert_rows(_rows(lake.device_summary(spark, tables)), want, ("device_id",))


def _one_per_key(rows, cols):
    best = {}
    for r in rows:
        if r["device_id"] is None or r["timestamp"] is None:
            continue
        k = (r["device_id"], r["timestamp"])
        if k not in best or r["id"] < best[k]["id"]:
            best[k] = r
    return {k: {c: v[c] for c in cols} for k, v in best.items()}


def test_join_feeds_by_reading(spark, tables):
    v = _one_per_key(brute.clean(tables, "vehicle_data"), ["location", "speed"])
    g = _one_per_key(brute.clean(tables, "gps_data"), ["speed", "vehicle_type"])
    t = _one_per_key(brute.clean(tables, "traffic_data"), ["camera_id"])
    w = _one_per_key(brute.clean(tables, "weather_data"), ["temperature", "weather_condition", "air_quality_index"])
    e = _one_per_key(brute.clean(tables, "emergency_data"), ["incident_id", "type", "status"])
    want = []
    for (dev, ts), row in v.items():
        gg, tt, ww, ee = g.get((dev, ts), {}), t.get((dev, ts), {}), w.get((dev, ts), {}), e.get((dev, ts), {})
        want.append({"device_id": dev, "timestamp": ts, **row, "gps_speed": gg.get("speed"),
                     "vehicle_type": gg.get("vehicle_type"), "camera_id": tt.get("camera_id"),
                     "temperature": ww.get("temperature"), "weather_condition": ww.get("weather_condition"),
                     "air_quality_index": ww.get("air_quality_index"), "incident_id": ee.get("incident_id"),
                     "incident_type": ee.get("type"), "incident_status": ee.get("status")})
    assert_rows(_rows(feeds.join_feeds_by_reading(spark, tables)), want, ("device_id", "timestamp"))


def _aqi_rows(tables):
    out = []
    for r in brute.clean(tables, "weather_data"):
        lat, lon = brute.location_pair(r["location"])
        aqi = r["air_quality_index"]
        if lat is None or lon is None or r["timestamp"] is None or aqi is None or math.isnan(aqi):
            continue
        out.append({**r, "cell_lat": math.floor(lat * 10), "cell_lon": math.floor(lon * 10)})
    return out


def test_hourly_air_quality_by_cell(spark, tables):
    groups = defaultdict(list)
    for r in _aqi_rows(tables):
        groups[(r["cell_lat"], r["cell_lon"], _hour(r["timestamp"]))].append(r["air_quality_index"])
    want = [{"cell_lat": a, "cell_lon": b, "hour": h, "readings": len(x), "avg_aqi": sum(x) / len(x), "max_aqi": max(x)}
            for (a, b, h), x in groups.items()]
    assert_rows(_rows(feeds.hourly_air_quality_by_cell(spark, tables)), want, ("cell_lat", "cell_lon", "hour"))


def test_top_polluted_cells(spark, tables):
    groups = defaultdict(list)
    for r in _aqi_rows(tables):
        groups[(r["cell_lat"], r["cell_lon"])].append(r["air_quality_index"])
    cells = sorted(((-(sum(x) / len(x)), a, b, len(x)) for (a, b), x in groups.items() if len(x) >= 5))[:20]
    want = [{"rank": i + 1, "cell_lat": a, "cell_lon": b, "readings": n, "avg_aqi": -m} for i, (m, a, b, n) in enumerate(cells)]
    assert_rows(_rows(feeds.top_polluted_cells(spark, tables)), want, ("rank",))


def test_pollution_exposure(spark, tables):
    groups = defaultdict(list)
    for r in brute.clean(tables, "weather_data"):
        aqi = r["air_quality_index"]
        if r["device_id"] is None or r["timestamp"] is None or aqi is None or math.isnan(aqi):
            continue
        groups[(r["device_id"], r["timestamp"].date())].append(aqi)
    want = [{"device_id": d, "date": day, "readings": len(x), "avg_aqi": sum(x) / len(x), "max_aqi": max(x)}
            for (d, day), x in groups.items()]
    assert_rows(_rows(feeds.pollution_exposure(spark, tables)), want, ("device_id", "date"))


def _pairs(left, right):
    index = defaultdict(list)
    for r in right:
        if r["device_id"] is not None and r["timestamp"] is not None:
            index[(r["device_id"], r["timestamp"])].append(r)
    for a in left:
        if a["device_id"] is None or a["timestamp"] is None:
            continue
        for b in index.get((a["device_id"], a["timestamp"]), []):
            yield a, b


def test_speed_by_weather(spark, tables):
    groups = defaultdict(list)
    for v, w in _pairs(brute.clean(tables, "vehicle_data"), brute.clean(tables, "weather_data")):
        cond = w["weather_condition"].strip().lower() if w["weather_condition"] is not None else None
        groups[cond or None].append(v["speed"])
    want = []
    for cond, speeds in groups.items():
        known = [s for s in speeds if s is not None]
        want.append({"condition": cond, "pairs": len(speeds), "avg_speed": sum(known) / len(known) if known else None})
    assert_rows(_rows(feeds.speed_by_weather(spark, tables)), want, ("condition",))


def test_speed_sensor_disagreement(spark, tables):
    groups = defaultdict(list)
    for v, g in _pairs(brute.clean(tables, "vehicle_data"), brute.clean(tables, "gps_data")):
        if v["speed"] is not None and g["speed"] is not None:
            groups[v["device_id"]].append(abs(v["speed"] - g["speed"]))
    want = [{"device_id": d, "pairs": len(x), "mean_abs_diff": sum(x) / len(x), "max_abs_diff": max(x)}
            for d, x in groups.items()]
    assert_rows(_rows(feeds.speed_sensor_disagreement(spark, tables)), want, ("device_id",))


def test_incident_jobs(spark, tables):
    reports = [r for r in brute.clean(tables, "emergency_data")]
    daily = defaultdict(list)
    for r in reports:
        if r["timestamp"] is not None:
            daily[(r["timestamp"].date(), r["type"])].append(r)
    want = [{"date": d, "type": t, "reports": len(x), "incidents": len({r["incident_id"] for r in x} - {None}),
             "active_reports": sum(r["status"] == "Active" for r in x)} for (d, t), x in daily.items()]
    assert_rows(_rows(feeds.incident_daily_counts(spark, tables)), want, ("date", "type"))

    per = defaultdict(list)
    for r in reports:
        if r["incident_id"] is not None and r["timestamp"] is not None:
            per[r["incident_id"]].append(r)
    want = []
    for inc, x in per.items():
        resolved = [r["timestamp"] for r in x if r["status"] == "Resolved"]
        if not resolved:
            continue
        active = min((r["timestamp"] for r in x if r["status"] == "Active"), default=None)
        first = min(resolved)
        minutes = (first - active) / timedelta(minutes=1) if active is not None and active <= first else None
        want.append({"incident_id": inc, "first_active": active, "first_resolved": first, "minutes_to_resolve": minutes})
    assert_rows(_rows(feeds.incident_resolution_times(spark, tables)), want, ("incident_id",))

    def key(r):
        return (r["timestamp"], r["status"] is not None, r["status"] or "", r["type"] is not None, r["type"] or "")
    want = []
    for inc, x in per.items():
        top = max(x, key=key)
        want.append({"incident_id": inc, "status": top["status"], "type": top["type"], "last_update": top["timestamp"],
                     "first_reported": min(r["timestamp"] for r in x), "reports": len(x)})
    assert_rows(_rows(lake.latest_incident_status(spark, tables)), want, ("incident_id",))


def test_upsert_device_last_position(spark, tables):
    best = {}
    for r in brute.landed(tables, "vehicle_data"):
        if r["device_id"] is None or r["timestamp"] is None:
            continue
        k = (r["timestamp"], r["id"] is not None, r["id"] or "")
        if r["device_id"] not in best or k > best[r["device_id"]][0]:
            best[r["device_id"]] = (k, r)
    want = [{"device_id": d, "last_time": r["timestamp"], "location": r["location"], "speed": r["speed"], "id": r["id"]}
            for d, (_, r) in best.items()]
    assert_rows(_rows(lake.upsert_device_last_position(spark, tables)), want, ("device_id",))


def test_camera_and_vehicle_mix(spark, tables):
    cams = defaultdict(list)
    for r in brute.clean(tables, "traffic_data"):
        if r["camera_id"] is not None and r["timestamp"] is not None:
            cams[(r["camera_id"], _hour(r["timestamp"]))].append(r["device_id"])
    want = [{"camera_id": c, "hour": h, "sightings": len(x), "devices": len(set(x) - {None})} for (c, h), x in cams.items()]
    assert_rows(_rows(feeds.camera_hourly_traffic(spark, tables)), want, ("camera_id", "hour"))

    mix = defaultdict(list)
    for r in brute.clean(tables, "gps_data"):
        if r["device_id"] is not None and r["timestamp"] is not None:
            mix[(_hour(r["timestamp"]), r["vehicle_type"])].append(r["device_id"])
    want = [{"hour": h, "vehicle_type": t, "devices": len(set(x)), "readings": len(x)} for (h, t), x in mix.items()]
    assert_rows(_rows(feeds.vehicle_type_mix_hourly(spark, tables)), want, ("hour", "vehicle_type"))


def _sending_devices(tables):
    for m in brute.load(tables, "feed_messages"):
        obj = brute.parse_object(m["value"])
        if obj is not None and isinstance(obj.get("device_id"), str):
            yield m, obj["device_id"]


def test_approx_speed_percentiles(spark, tables):
    groups = defaultdict(list)
    for r in brute.clean(tables, "gps_data"):
        if r["speed"] is not None and not math.isnan(r["speed"]):
            groups[r["vehicle_type"]].append(r["speed"])
    got = {r["vehicle_type"]: r for r in _rows(feeds.approx_speed_percentiles(spark, tables))}
    assert got.keys() == groups.keys()
    for t, speeds in groups.items():
        speeds.sort()
        n = len(speeds)
        assert got[t]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[t][col]
            assert value in speeds
            ranks = [i + 1 for i, s in enumerate(speeds) if s == value]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (t, col)


def test_registry_jobs(spark, tables):
    registry = {d["device_id"]: d for d in brute.load(tables, "devices")}
    vehicle = brute.landed(tables, "vehicle_data")
    got = Counter(tuple(sorted((k, repr(v)) for k, v in r.items())) for r in _rows(feeds.enrich_vehicle_with_registry(spark, tables)))
    want = Counter()
    for r in vehicle:
        d = registry.get(r["device_id"], {})
        row = {k: v for k, v in r.items() if k not in ("partition", "offset")}
        row.update(vehicle_type=d.get("vehicle_type"), firmware=d.get("firmware"), home_route_id=d.get("home_route_id"))
        want[tuple(sorted((k, repr(v)) for k, v in row.items()))] += 1
    assert got == want

    seen = defaultdict(list)
    for r in vehicle:
        if r["device_id"] is not None and r["device_id"] not in registry:
            seen[r["device_id"]].append(r["timestamp"])
    want = [{"device_id": d, "messages": len(x), "first_seen": min((t for t in x if t), default=None),
             "last_seen": max((t for t in x if t), default=None)} for d, x in seen.items()]
    assert_rows(_rows(feeds.unregistered_devices(spark, tables)), want, ("device_id",))

    end = max(m["timestamp"] for m in brute.load(tables, "feed_messages"))
    want = []
    for d in registry:
        times = [r["timestamp"] for r in vehicle if r["device_id"] == d and r["timestamp"] is not None]
        last = max(times, default=None)
        if last is None or last < end - timedelta(minutes=60):
            want.append({"device_id": d, "last_seen": last,
                         "silent_minutes": (end - last) / timedelta(minutes=1) if last else None})
    assert_rows(_rows(feeds.silent_devices(spark, tables)), want, ("device_id",))


def test_out_of_range_readings(spark, tables):
    ranges = [("vehicle_data", "speed", 0, 250), ("vehicle_data", "latitude", -90, 90),
              ("vehicle_data", "longitude", -180, 180), ("gps_data", "speed", 0, 250),
              ("weather_data", "temperature", -60, 60), ("weather_data", "precipitation", 0, None),
              ("weather_data", "wind_speed", 0, None), ("weather_data", "humidity", 0, 100),
              ("weather_data", "air_quality_index", 0, 500)]
    want = []
    for topic, field, lo, hi in ranges:
        values = []
        for r in brute.clean(tables, topic):
            if field in ("latitude", "longitude"):
                lat, lon = brute.location_pair(r["location"])
                values.append(lat if field == "latitude" else lon)
            else:
                values.append(r[field])
        checked = [v for v in values if v is not None]
        out = [v for v in checked if (isinstance(v, float) and math.isnan(v)) or v < lo or (hi is not None and v > hi)]
        want.append({"topic": topic, "field": field, "checked": len(checked), "out_of_range": len(out)})
    assert_rows(_rows(feeds.out_of_range_readings(spark, tables)), want, ("topic", "field"))


def test_unpack_location_job(spark, tables):
    got = Counter((r["id"], r["location"], r["latitude"], r["longitude"]) for r in _rows(feeds.unpack_location(spark, tables)))
    want = Counter((r["id"], r["location"], *brute.location_pair(r["location"])) for r in brute.landed(tables, "vehicle_data"))
    assert got == want


def _by_partition(log):
    groups = defaultdict(list)
    for m in sorted(log, key=lambda m: (m["topic"], m["partition"], m["offset"])):
        groups[(m["topic"], m["partition"])].append(m)
    return groups
