"""Tracks: rebuilding timed positions from relative step reports, cutting them at arrival, and summarising
journeys, routes, trips and distances.

Running sums use one window specification (partition by journey, order by seq), so Spark plans one exchange
and one sort for all of them. A journey is at most a few hundred steps, so no window partition is large.
Per-device sequences (trips, daily distance) can be very long for a busy device, so those are cut into
time buckets and stitched with a small per-bucket summary instead of one window over the whole device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.geo import grid_cell, MICRO, has_arrived, haversine_km, route_step, to_micro

STEP_KEY = ("journey_id", "seq")


def unique_steps(steps: DataFrame) -> DataFrame:
    """Step reports with repeats removed: rows equal in (journey_id, seq) are copies of one report.

    Partitioned by journey alone, which also serves the journey join and every running window, so the
    rebuild shuffles the step reports once.
    """
    return steps.repartition("journey_id").dropDuplicates(list(STEP_KEY))


def route_steps(routes: DataFrame) -> DataFrame:
    lat, lon = route_step(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"),
                          F.col("n_steps"))
    return routes.select("route_id", lat.alias("step_lat"), lon.alias("step_lon"))


def planned_routes(routes: DataFrame) -> DataFrame:
    """Route ends in integer millionths of a degree."""
    return routes.select("route_id", to_micro(F.col("origin_lat")).alias("o_lat"),
                         to_micro(F.col("origin_lon")).alias("o_lon"), to_micro(F.col("dest_lat")).alias("d_lat"),
                         to_micro(F.col("dest_lon")).alias("d_lon"))


def _journey_window() -> Window:
    return Window.partitionBy("journey_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rebuild_event_time(start: Column, gap_s: Column, w: Window) -> Column:
    """Start plus all gaps so far, this step's included; a missing gap adds nothing."""
    return F.timestamp_add("SECOND", F.sum(F.coalesce(gap_s, F.lit(0))).over(w), start)


def dead_reckon(origin: Column, delta: Column, w: Window) -> Column:
    """Origin plus all displacements so far, exact in integer units; a missing displacement adds nothing."""
    return origin + F.sum(F.coalesce(delta, F.lit(0)).cast("long")).over(w)


def reached_so_far(arrived: Column, w: Window) -> Column:
    """True from the first arrived step onwards, even if the track later leaves the destination area."""
    return F.max(arrived.cast("int")).over(w) == 1


def dead_reckon_positions(steps: DataFrame, journeys: DataFrame, routes: DataFrame) -> DataFrame:
    """Every unique step of a known journey with absolute time, position and the running arrival flag.

    `routes` is a small planning table (one row per route); it is joined by broadcast after a size check in
    the caller. Steps of journeys absent from `journeys` are dropped by the inner join.
    """
    w = _journey_window()
    legs = (unique_steps(steps)
            .join(journeys.select("journey_id", "device_id", "route_id", "started_at"), "journey_id", "inner")
            .join(routes, "route_id", "inner"))
    lat_u = dead_reckon(F.col("o_lat"), F.col("dlat_u"), w)
    lon_u = dead_reckon(F.col("o_lon"), F.col("dlon_u"), w)
    placed = legs.select("journey_id", "device_id", "route_id", "seq", "started_at",
                         rebuild_event_time(F.col("started_at"), F.col("gap_s"), w).alias("event_time"),
                         lat_u.alias("lat_u"), lon_u.alias("lon_u"), "o_lat", "o_lon", "d_lat", "d_lon")
    at_dest = has_arrived(F.col("lat_u"), F.col("lon_u"), F.col("o_lat"), F.col("o_lon"), F.col("d_lat"),
                          F.col("d_lon"))
    return (placed.withColumn("arrived_here", at_dest)
            .withColumn("arrived", reached_so_far(F.col("arrived_here"), w))
            .withColumn("latitude", F.col("lat_u") / F.lit(float(MICRO)))
            .withColumn("longitude", F.col("lon_u") / F.lit(float(MICRO))))


POSITION_COLUMNS = ("journey_id", "device_id", "seq", "event_time", "latitude", "longitude")


def cut_at_arrival(positions: DataFrame) -> DataFrame:
    """Steps before the journey's first arrival; the arrival step and everything after are dropped."""
    return positions.filter(~F.col("arrived"))


def journey_arrivals(positions: DataFrame, journeys: DataFrame) -> DataFrame:
    """Per journey: steps reported, whether and when it first reached its destination, and how long it took."""
    first_arrival = F.min(F.when(F.col("arrived_here"), F.struct("seq", "event_time")))
    per = (positions.groupBy("journey_id")
           .agg(F.count_distinct("seq").alias("steps"), first_arrival.alias("_first")))
    out = journeys.select("journey_id", "device_id", "route_id", "started_at").join(per, "journey_id", "left")
    arrival_time = F.col("_first.event_time")
    return out.select(
        "journey_id", "device_id", "route_id", F.coalesce(F.col("steps"), F.lit(0)).alias("steps"),
        F.col("_first").isNotNull().alias("arrived"), F.col("_first.seq").alias("arrival_seq"),
        arrival_time.alias("arrival_time"),
        ((F.unix_micros(arrival_time) - F.unix_micros(F.col("started_at"))) / F.lit(60_000_000.0))
        .alias("minutes_to_arrival"))


def route_travel_times(arrivals: DataFrame, routes: DataFrame) -> DataFrame:
    m = F.col("minutes_to_arrival")
    per = (arrivals.groupBy("route_id")
           .agg(F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("arrived")).alias("arrived"),
                F.avg(m).alias("avg_minutes"), F.min(m).alias("min_minutes"), F.max(m).alias("max_minutes")))
    return (routes.select("route_id").join(per, "route_id", "left")
            .select("route_id", F.coalesce("journeys", F.lit(0)).alias("journeys"),
                    F.coalesce("arrived", F.lit(0)).alias("arrived"), "avg_minutes", "min_minutes", "max_minutes"))


def journey_distance(kept: DataFrame) -> DataFrame:
    """Distance along each cut track, starting from the route origin, summed over consecutive points."""
    w = Window.partitionBy("journey_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("latitude").over(w), F.col("o_lat") / F.lit(float(MICRO)))
    prev_lon = F.coalesce(F.lag("longitude").over(w), F.col("o_lon") / F.lit(float(MICRO)))
    legs = kept.withColumn("_km", haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude")))
    return legs.groupBy("journey_id").agg(F.count(F.lit(1)).alias("kept_steps"), F.sum("_km").alias("distance_km"))


def time_bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def with_previous(rows: DataFrame, by: str, order: list[str], carry: list[str], gap_seconds: int) -> DataFrame:
    """Adds `prev_<c>` for each ordering and carried column: the previous row of the same `by` in `order`,
    looked up only within `gap_seconds` before the row (an older predecessor gives NULL).

    Rows are cut into buckets `gap_seconds` wide, so a predecessor within the gap lies in the row's own bucket
    or the one just before it. Each bucket is ordered on its own (a busy device is spread over many small
    tasks); each bucket's last row, taken from the same windowed pass without another shuffle, is handed to
    the next bucket's first row through a small equi-join.
    """
    cols = [*order, *carry]
    bucketed = rows.withColumn("_bucket", time_bucket(F.col(order[0]), gap_seconds))
    w = Window.partitionBy(by, "_bucket").orderBy(*order)
    within = bucketed.select("*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
                             F.row_number().over(w).alias("_pos"), F.lead(F.lit(1)).over(w).isNull().alias("_is_last"))
    last = (within.filter(F.col("_is_last"))
            .select(by, (F.col("_bucket") + 1).alias("_bucket"), *[F.col(c).alias(f"_carry_{c}") for c in cols]))
    first = F.col("_pos") == 1
    return (within.join(last, [by, "_bucket"], "left")
            .select(*rows.columns, *[F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
                                     for c in cols]))


def trips_of(readings: DataFrame, gap_minutes: int, /, **summaries: tuple) -> DataFrame:
    """One row per trip (`device_id`, `trip_no`): each device's readings, split wherever it was silent for more than
    `gap_minutes`. `summaries` names what to keep of a trip as (column, aggregate), where the aggregate (such as F.min)
    gives the same result over parts of a trip as over the whole.

    Buckets are `gap_minutes` wide, so two readings in one bucket are never more than the gap apart and a
    trip can only start at a bucket's first reading: a bucket starts a trip unless the bucket just before it
    has a reading at most the gap earlier. Trips are therefore runs of buckets, found from a per-(device,
    bucket) summary built with partial aggregation; no task ever holds all of one device's readings.
    """
    gap = gap_minutes * 60
    buckets = (readings.withColumn("_bucket", time_bucket(F.col("timestamp"), gap)).groupBy("device_id", "_bucket")
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                    *[combine(column).alias(name) for name, (column, combine) in summaries.items()]))
    order = Window.partitionBy("device_id").orderBy("_bucket")
    prev_bucket, prev_last = F.lag("_bucket").over(order), F.lag("_last").over(order)
    joined_on = ((prev_bucket == F.col("_bucket") - 1)
                 & ((F.unix_micros("_first") - F.unix_micros(prev_last)) <= gap * 1_000_000))
    starts = buckets.withColumn("_start", (~F.coalesce(joined_on, F.lit(False))).cast("int"))
    numbered = starts.withColumn("trip_no", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("device_id", F.col("trip_no").cast("int").alias("trip_no"))
            .agg(*[combine(name).alias(name) for name, (_, combine) in summaries.items()]))


def device_trips(readings: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Each device's trips (see `trips_of`) with their times, readings and readings that have a position."""
    fix = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return trips_of(readings, gap_minutes, start_time=(F.col("timestamp"), F.min), end_time=(F.col("timestamp"), F.max),
                    readings=(F.lit(1), F.sum), with_fix=(fix.cast("int"), F.sum))


def trip_flows(readings: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """How many trips lead from each 0.1-degree cell to each other, by how many devices, and their mean minutes.

    A trip runs from its first to its last reading with a position on earth; trips without any are left out."""
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    place = F.when(on_earth, F.struct("timestamp", "reading_id", "latitude", "longitude"))
    trips = trips_of(readings, gap_minutes, a=(place, F.min), b=(place, F.max)).where("a IS NOT NULL")
    cells = [grid_cell(F.col(end)[axis]).alias(f"{name}_cell_{axis[:3]}")
             for end, name in (("a", "origin"), ("b", "dest")) for axis in ("latitude", "longitude")]
    minutes = (F.unix_micros("b.timestamp") - F.unix_micros("a.timestamp")) / 60_000_000
    return (trips.groupBy(*cells).agg(F.count("*").alias("trips"), F.count_distinct("device_id").alias("devices"),
                                      F.avg(minutes).alias("avg_minutes")))


def device_daily_distance(readings: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Per device and UTC day: km between consecutive positioned readings at most `gap_minutes` apart."""
    gap = gap_minutes * 60
    fixed = readings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "device_id", "timestamp", "reading_id", "latitude", "longitude")
    linked = with_previous(fixed, "device_id", ["timestamp", "reading_id"], ["latitude", "longitude"], gap)
    close = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) <= gap * 1_000_000
    pairs = linked.filter(F.col("prev_timestamp").isNotNull() & close)
    km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return (pairs.groupBy("device_id", F.to_date("timestamp").alias("date"))
            .agg(F.sum(km).alias("km"), F.count(F.lit(1)).alias("pairs")))
