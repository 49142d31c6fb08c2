"""Analytics over decoded feeds: per-device, per-cell, per-camera and per-incident summaries and cross-feed joins.

Inputs are decoded (usually deduplicated) feed DataFrames; outputs are small summary tables. Every grouping
uses Spark's partial aggregation, so the shuttle device that sends a tenth of all messages is combined on the
map side before the shuffle rather than landing whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from roadlake.feeds import BY_TOPIC, EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, unpack_location
from roadlake.functions.payload import computed_once, hour_of, parse_payload, payload_text
from roadlake.operators.decode import feed_topics
from roadlake.operators.dedup import first_delivered

READING_KEY = ("device_id", "timestamp")

# The flagship lake query over the landed vehicle table.
DEVICE_SUMMARY_SQL = """
SELECT device_id,
       count(*) AS readings,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       max(speed) AS max_speed,
       max(CASE WHEN timestamp IS NOT NULL THEN named_struct('t', timestamp, 'loc', location) END).loc
         AS last_location
FROM {table}
GROUP BY device_id
"""


def keyed(rows: DataFrame) -> DataFrame:
    """Rows that carry the cross-feed reading key: non-NULL device_id and timestamp."""
    return rows.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())


# Fields each feed contributes to the wide reading row, as (source field, output column).
READING_FIELDS = {
    VEHICLE.topic: [("location", "location"), ("speed", "speed")],
    GPS.topic: [("speed", "gps_speed"), ("vehicle_type", "vehicle_type")],
    TRAFFIC.topic: [("camera_id", "camera_id")],
    WEATHER.topic: [("temperature", "temperature"), ("weather_condition", "weather_condition"),
                    ("air_quality_index", "air_quality_index")],
    EMERGENCY.topic: [("incident_id", "incident_id"), ("type", "incident_type"), ("status", "incident_status")],
}


def join_feeds_by_reading(log: DataFrame) -> DataFrame:
    """One wide row per distinct vehicle reading key (device_id, timestamp), with each other feed's row of
    that key attached (its smallest id after deduplication), NULL when absent.

    One scan of the log: every message is decoded against its own feed's schema, copies are removed per
    (topic, id), and a single grouping by the reading key picks each feed's smallest-id row with conditional
    minimums, a pivot instead of four joins. The log is read once however its topics are stored.
    """
    text = F.col("_text")
    rows = feed_topics(log).select("topic", "partition", "offset", payload_text(F.col("value")).alias("_text"))
    decoded = {}
    for f in FEEDS:
        wanted = T.StructType([x for x in f.schema.fields
                               if x.name in {"id", "device_id", "timestamp", *(src for src, _ in READING_FIELDS[f.topic])}])
        decoded[f.topic] = F.when(F.col("topic") == f.topic, parse_payload(text, wanted))
    rows = rows.withColumn("_d", computed_once(F.coalesce(*[
        F.when(F.col("topic") == topic, F.struct(
            d["id"].alias("id"), d["device_id"].alias("device_id"), d["timestamp"].alias("timestamp"),
            *[(d[src] if t == topic else F.lit(None).cast(_field_type(t, src))).alias(f"{t}.{src}")
              for t, fields in READING_FIELDS.items() for src, _ in fields]))
        for topic, d in decoded.items()])))
    flat = rows.select("topic", "partition", "offset", F.col("_d.*"))
    unique = first_delivered(flat, key="id", partition_by=("topic",))
    picks = []
    for topic, fields in READING_FIELDS.items():
        pick = F.min(F.when(F.col("topic") == topic,
                            F.struct(F.col("id"), *[F.col(f"`{topic}.{src}`").alias(out) for src, out in fields])))
        picks.append(pick.alias(f"_{topic}"))
    per_key = keyed(unique).groupBy(*READING_KEY).agg(*picks).filter(F.col(f"_{VEHICLE.topic}").isNotNull())
    return per_key.select(*READING_KEY, *[F.col(f"_{topic}.{out}").alias(out)
                                          for topic, fields in READING_FIELDS.items() for _, out in fields])


def _field_type(topic: str, name: str):
    return next(x.dataType for x in BY_TOPIC[topic].schema.fields if x.name == name)


def pair_by_reading(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows from two feeds with equal non-NULL device_id and timestamp."""
    return keyed(left).join(keyed(right), list(READING_KEY), "inner")


def with_position(rows: DataFrame, location: str = "location") -> DataFrame:
    lat, lon = unpack_location(F.col(location))
    return rows.withColumn("latitude", lat).withColumn("longitude", lon)


def aqi_rows(weather: DataFrame) -> DataFrame:
    """Weather rows usable for air-quality maps: position, time and a real (non-NaN) index."""
    aqi = F.col("air_quality_index")
    return (with_position(weather)
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull()
                    & aqi.isNotNull() & ~F.isnan(aqi))
            .withColumn("cell_lat", grid_cell(F.col("latitude")))
            .withColumn("cell_lon", grid_cell(F.col("longitude"))))


def hourly_air_quality_by_cell(weather: DataFrame) -> DataFrame:
    aqi = F.col("air_quality_index")
    return (aqi_rows(weather).groupBy("cell_lat", "cell_lon", hour_of(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(aqi).alias("avg_aqi"), F.max(aqi).alias("max_aqi")))


def air_quality_by_traffic(weather: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Mean air quality of cells and hours by how many vehicles were seen in them, none included."""
    cell = ["cell_lat", "cell_lon", "hour"]
    placed = keyed(with_position(vehicle)).select("device_id", grid_cell(F.col("latitude")).alias("cell_lat"),
                                                  grid_cell(F.col("longitude")).alias("cell_lon"), hour_of(F.col("timestamp")).alias("hour"))
    traffic = placed.groupBy(*cell).agg(F.count_distinct("device_id").alias("vehicles"))
    return (hourly_air_quality_by_cell(weather).join(traffic, cell, "left")
            .groupBy(F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"))
            .agg(F.count("*").alias("cell_hours"), F.avg("avg_aqi").alias("avg_aqi")))


def route_congestion(vehicle: DataFrame, devices: DataFrame, routes: DataFrame, within_degrees: float = 0.01) -> DataFrame:
    """Per route and hour: vehicles, readings and mean speed of vehicles driving on their home route.

    A reading is on the route if it lies within `within_degrees` of the straight line from origin to destination, in
    the plane of latitude and longitude."""
    homes = devices.select("device_id", F.col("home_route_id").alias("route_id")).join(
        routes.select("route_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon"), "route_id")
    rows = keyed(with_position(vehicle)).select("device_id", "timestamp", "speed", "latitude", "longitude").join(homes, "device_id")
    d_lat, d_lon = F.col("dest_lat") - F.col("origin_lat"), F.col("dest_lon") - F.col("origin_lon")
    p_lat, p_lon = F.col("latitude") - F.col("origin_lat"), F.col("longitude") - F.col("origin_lon")
    along = F.coalesce(F.try_divide(p_lat * d_lat + p_lon * d_lon, d_lat * d_lat + d_lon * d_lon), F.lit(0.0))
    nearest = F.greatest(F.least(along, F.lit(1.0)), F.lit(0.0))
    return (rows.filter(F.hypot(p_lat - nearest * d_lat, p_lon - nearest * d_lon) <= within_degrees)
            .groupBy("route_id", hour_of(F.col("timestamp")).alias("hour"))
            .agg(F.count_distinct("device_id").alias("vehicles"), F.count("*").alias("readings"),
                 F.avg(F.when(~F.isnan("speed"), F.col("speed"))).alias("avg_speed")))


def top_polluted_cells(weather: DataFrame, top: int = 20, min_readings: int = 5) -> DataFrame:
    """The `top` cells with the highest mean air quality index over the whole period."""
    cells = (aqi_rows(weather).groupBy("cell_lat", "cell_lon")
             .agg(F.count(F.lit(1)).alias("readings"), F.avg("air_quality_index").alias("avg_aqi"))
             .filter(F.col("readings") >= min_readings))
    return ranked(cells, [F.col("avg_aqi").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()], top,
                  ["cell_lat", "cell_lon", "readings", "avg_aqi"])


def ranked(df: DataFrame, order: list[Column], top: int, columns: list[str]) -> DataFrame:
    """Top-`top` rows by `order` with a 1-based rank. Spark keeps only `top` rows per partition before merging."""
    from pyspark.sql import Window
    best = df.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def pollution_exposure(weather: DataFrame) -> DataFrame:
    aqi = F.col("air_quality_index")
    usable = weather.filter(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & aqi.isNotNull()
                            & ~F.isnan(aqi))
    return (usable.groupBy("device_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(aqi).alias("avg_aqi"), F.max(aqi).alias("max_aqi")))


_SPACE_EDGES = r"^\s+|\s+$"


def normalized_condition(col: Column) -> Column:
    """Weather condition compared without case or surrounding white space; empty text counts as unknown."""
    text = F.lower(F.regexp_replace(col, _SPACE_EDGES, ""))
    return F.when(text != "", text)


def speed_by_weather(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    pairs = pair_by_reading(vehicle.select("device_id", "timestamp", "speed"),
                            weather.select("device_id", "timestamp", "weather_condition"))
    return (pairs.groupBy(normalized_condition(F.col("weather_condition")).alias("condition"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("speed").alias("avg_speed")))


def speed_sensor_disagreement(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    v = vehicle.select("device_id", "timestamp", "speed").filter(F.col("speed").isNotNull())
    g = gps.select("device_id", "timestamp", F.col("speed").alias("gps_speed")).filter(F.col("gps_speed").isNotNull())
    diff = F.abs(F.col("speed") - F.col("gps_speed"))
    return (pair_by_reading(v, g).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff")))


def incident_daily_counts(emergency: DataFrame) -> DataFrame:
    timed = emergency.filter(F.col("timestamp").isNotNull())
    return (timed.groupBy(F.to_date("timestamp").alias("date"), "type")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("incident_id").alias("incidents"),
                 F.count_if(F.col("status") == "Active").alias("active_reports")))


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def incident_resolution_times(emergency: DataFrame) -> DataFrame:
    reports = emergency.filter(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    per = (reports.groupBy("incident_id")
           .agg(F.min(F.when(F.col("status") == "Active", ts)).alias("first_active"),
                F.min(F.when(F.col("status") == "Resolved", ts)).alias("first_resolved"))
           .filter(F.col("first_resolved").isNotNull()))
    a, r = F.col("first_active"), F.col("first_resolved")
    return per.withColumn("minutes_to_resolve", F.when(a.isNotNull() & (a <= r), minutes_between(a, r)))


def camera_hourly_traffic(traffic: DataFrame) -> DataFrame:
    seen = traffic.filter(F.col("camera_id").isNotNull() & F.col("timestamp").isNotNull())
    return (seen.groupBy("camera_id", hour_of(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("device_id").alias("devices")))


def vehicle_type_mix_hourly(gps: DataFrame) -> DataFrame:
    return (keyed(gps).groupBy(hour_of(F.col("timestamp")).alias("hour"), "vehicle_type")
            .agg(F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("readings")))


def approx_speed_percentiles(gps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of GPS speed per vehicle type from a mergeable quantile sketch.

    `percentile_approx` keeps a bounded sketch per group and merges partial sketches, so a hot group costs
    no more memory than any other; relative rank error is at most 1/accuracy.
    """
    speed = F.col("speed")
    usable = gps.filter(speed.isNotNull() & ~F.isnan(speed))
    q = F.percentile_approx(speed, [0.5, 0.9, 0.99], accuracy)
    return (usable.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("vehicle_type", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def enrich_with_registry(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach registry attributes; device ids are unique in the registry, so rows never multiply.

    Spark broadcasts the registry only when its measured size is under the broadcast threshold; otherwise
    it is a sort-merge join, where adaptive execution splits the shuttle's hot partition.
    """
    registry = devices.select("device_id", "vehicle_type", "firmware", "home_route_id")
    return vehicle.join(registry, "device_id", "left").select(*vehicle.columns, "vehicle_type", "firmware",
                                                              "home_route_id")


def device_sightings(vehicle: DataFrame) -> DataFrame:
    """Per landed device_id: rows, first and last non-NULL timestamp. Aggregated before any join."""
    return (vehicle.filter(F.col("device_id").isNotNull()).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def unregistered_devices(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    return device_sightings(vehicle).join(devices.select("device_id"), "device_id", "left_anti")


def silent_devices(vehicle: DataFrame, devices: DataFrame, log_end, quiet_minutes: int = 60) -> DataFrame:
    """Registered devices with no vehicle message within `quiet_minutes` of `log_end`, or none at all."""
    last = device_sightings(vehicle).select("device_id", "last_seen")
    end = F.lit(log_end).cast("timestamp")
    out = devices.select("device_id").join(last, "device_id", "left")
    silent = F.col("last_seen").isNull() | (F.col("last_seen") < end - F.expr(f"INTERVAL {quiet_minutes} MINUTES"))
    return out.filter(silent).select("device_id", "last_seen",
                                     F.when(F.col("last_seen").isNotNull(),
                                            minutes_between(F.col("last_seen"), end)).alias("silent_minutes"))


def _around(lat: Column, lon: Column, radius_km: float, reach: int) -> Column:
    """Cells (band, cell) around a position: its own for `reach` 0, all that a circle of `radius_km` can touch for 1.

    The earth is cut into bands of latitude as high as the radius, and each band into cells at least as wide as the
    radius anywhere in it, counted around the full circle, so that cells meet across 180 degrees of longitude and a
    band at a pole is one cell.
    """
    angle = radius_km / EARTH_RADIUS_KM
    height = math.degrees(angle)

    def cells(band: Column) -> Column:
        edge = F.greatest(F.abs(band), F.abs(band + 1)) * height
        width = F.degrees(F.asin(F.least(F.lit(math.sin(angle)) / F.cos(F.radians(edge)), F.lit(1.0))))
        count = F.when(edge >= 90 - height, F.lit(1)).otherwise(F.greatest(F.floor(360 / width), F.lit(1))).cast("long")
        own = F.floor(F.pmod(lon + 180, F.lit(360.0)) / 360 * count)
        return F.array_distinct(F.array(*(F.struct(band.alias("band"), F.pmod(own + step, count).alias("cell"))
                                          for step in range(-reach, reach + 1))))

    own = F.floor(F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)) / height)
    return F.flatten(F.array(*(cells(own + step) for step in range(-reach, reach + 1))))


def incident_exposure(emergency: DataFrame, vehicle: DataFrame, radius_km: float = 2.0,
                      window_minutes: int = 10) -> DataFrame:
    """Per incident with located Active reports: vehicles seen within `radius_km` and `window_minutes` of any
    of those reports.

    A range join done as an equi-join: both sides get a cell about as large as the radius (see `_around`) and a
    time bucket of `window_minutes`; each report is copied to the neighbouring cells and buckets, joined on
    (cell, bucket), and the exact distance and time test is applied to the few candidates. No pair outside
    neighbouring cells and buckets is ever formed. Positions that are not on earth are left out.
    """
    def placed(rows: DataFrame) -> DataFrame:  # the tests below read a position many times; unpack it once
        return with_position(rows).withColumns({c: computed_once(F.col(c)) for c in ("latitude", "longitude")})

    bucket_s = window_minutes * 60
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("timestamp").isNotNull()
    reports = (placed(emergency.filter((F.col("status") == "Active") & F.col("incident_id").isNotNull())).filter(on_earth)
               .select("incident_id", F.col("id").alias("report_id"), F.col("timestamp").alias("report_time"),
                       F.col("latitude").alias("report_lat"), F.col("longitude").alias("report_lon")))
    bucket = F.floor(F.unix_seconds("report_time") / bucket_s)
    spread_out = (reports
                  .withColumn("at", F.explode(_around(F.col("report_lat"), F.col("report_lon"), radius_km, 1)))
                  .withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))))
    seen = (placed(vehicle.filter(F.col("device_id").isNotNull())).filter(on_earth)
            .select(F.col("id").alias("reading_id"), "device_id", "timestamp", "latitude", "longitude",
                    F.get(_around(F.col("latitude"), F.col("longitude"), radius_km, 0), F.lit(0)).alias("at"),
                    F.floor(F.unix_seconds("timestamp") / bucket_s).alias("bucket")))
    close = (haversine_km(F.col("report_lat"), F.col("report_lon"), F.col("latitude"), F.col("longitude")) <= radius_km) \
        & (F.abs(F.unix_micros("timestamp") - F.unix_micros("report_time")) <= window_minutes * 60_000_000)
    pairs = spread_out.join(seen, ["at", "bucket"]).filter(close)
    per = (pairs.groupBy("incident_id")
           .agg(F.count_distinct("device_id").alias("nearby_devices"), F.count_distinct("reading_id").alias("nearby_readings")))
    active = reports.groupBy("incident_id").agg(F.count(F.lit(1)).alias("active_reports"))
    return (active.join(per, "incident_id", "left")
            .select("incident_id", "active_reports", F.coalesce("nearby_devices", F.lit(0)).alias("nearby_devices"),
                    F.coalesce("nearby_readings", F.lit(0)).alias("nearby_readings")))
