"""Jobs over journeys and readings: dead reckoning, arrival cut, journey and route summaries, trips and
distances, and the learned arrival-time estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import learn as L
from roadlake.operators import tracks as TR
from roadlake.plans.common import bounded_broadcast, table


# Reference SQL (DuckDB, input tables registered as views under their names) stating what the jobs below
# return; the tests compare each job with its statement.
ROUTE_STEP_SQL = """
SELECT route_id, (dest_lat - origin_lat) / n_steps AS step_lat, (dest_lon - origin_lon) / n_steps AS step_lon
FROM routes
"""

# Unique steps of known journeys placed by running sums from the route origin, with the per-step arrival
# test (`here`) and the running arrival flag.
_PLACED = """
WITH steps AS (
  SELECT DISTINCT journey_id, seq, gap_s, dlat_u, dlon_u FROM step_reports
), legs AS (
  SELECT s.journey_id, j.device_id, j.route_id, s.seq, j.started_at,
         CAST(round(r.origin_lat * 1000000) AS BIGINT) AS o_lat, CAST(round(r.origin_lon * 1000000) AS BIGINT) AS o_lon,
         CAST(round(r.dest_lat * 1000000) AS BIGINT) AS d_lat, CAST(round(r.dest_lon * 1000000) AS BIGINT) AS d_lon,
         CAST(sum(coalesce(s.gap_s, 0)) OVER w AS BIGINT) AS gap_sum,
         CAST(sum(coalesce(s.dlat_u, 0)) OVER w AS BIGINT) AS dlat_sum,
         CAST(sum(coalesce(s.dlon_u, 0)) OVER w AS BIGINT) AS dlon_sum
  FROM steps s JOIN journeys j ON s.journey_id = j.journey_id JOIN routes r ON j.route_id = r.route_id
  WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), placed AS (
  SELECT *, o_lat + dlat_sum AS lat_u, o_lon + dlon_sum AS lon_u,
         started_at + to_seconds(gap_sum) AS event_time
  FROM legs
), flagged AS (
  SELECT *, ((lat_u - d_lat) * sign(d_lat - o_lat) >= 0 AND (lon_u - d_lon) * sign(d_lon - o_lon) >= 0) AS here
  FROM placed
), tracked AS (
  SELECT *, bool_or(here) OVER (PARTITION BY journey_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS arrived
  FROM flagged
)
"""

DEAD_RECKON_POSITIONS_SQL = _PLACED + """
SELECT journey_id, device_id, seq, event_time, lat_u / 1000000.0 AS latitude, lon_u / 1000000.0 AS longitude, arrived
FROM tracked
"""

REBUILD_TRACKS_SQL = _PLACED + """
SELECT journey_id, device_id, seq, event_time, lat_u / 1000000.0 AS latitude, lon_u / 1000000.0 AS longitude
FROM tracked
WHERE NOT arrived
"""

JOURNEY_ARRIVALS_SQL = _PLACED + """
, per AS (
  SELECT journey_id, count(DISTINCT seq) AS steps, min(seq) FILTER (WHERE here) AS arrival_seq
  FROM tracked GROUP BY journey_id
)
SELECT j.journey_id, j.device_id, j.route_id, coalesce(p.steps, 0) AS steps,
       p.arrival_seq IS NOT NULL AS arrived, p.arrival_seq, t.event_time AS arrival_time,
       (epoch_us(t.event_time) - epoch_us(j.started_at)) / 60000000.0 AS minutes_to_arrival
FROM journeys j
LEFT JOIN per p ON p.journey_id = j.journey_id
LEFT JOIN tracked t ON t.journey_id = p.journey_id AND t.seq = p.arrival_seq
"""

ROUTE_TRAVEL_TIMES_SQL = JOURNEY_ARRIVALS_SQL.replace("SELECT j.journey_id, j.device_id, j.route_id,", """, arrivals AS (
SELECT j.journey_id, j.device_id, j.route_id,""", 1) + """)
SELECT r.route_id, count(a.journey_id) AS journeys, count(*) FILTER (WHERE a.arrived) AS arrived,
       avg(a.minutes_to_arrival) AS avg_minutes, min(a.minutes_to_arrival) AS min_minutes,
       max(a.minutes_to_arrival) AS max_minutes
FROM routes r LEFT JOIN arrivals a ON a.route_id = r.route_id
GROUP BY r.route_id
"""

_HAVERSINE = """2 * 6371.0 * asin(sqrt(least(1.0,
    pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"""

JOURNEY_DISTANCE_SQL = _PLACED + """
, kept AS (
  SELECT journey_id, seq, lat_u / 1000000.0 AS lat, lon_u / 1000000.0 AS lon,
         coalesce(lag(lat_u / 1000000.0) OVER k, o_lat / 1000000.0) AS plat,
         coalesce(lag(lon_u / 1000000.0) OVER k, o_lon / 1000000.0) AS plon
  FROM tracked WHERE NOT arrived
  WINDOW k AS (PARTITION BY journey_id ORDER BY seq)
)
SELECT journey_id, count(*) AS kept_steps, sum(""" + _HAVERSINE.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon") + """) AS distance_km
FROM kept GROUP BY journey_id
"""

DEVICE_TRIPS_SQL = """
WITH r AS (
  SELECT device_id, "timestamp", latitude, longitude,
         lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS prev
  FROM sensor_readings
), s AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END AS start
  FROM r
), t AS (
  SELECT *, sum(start) OVER (PARTITION BY device_id ORDER BY "timestamp"
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
  FROM s
)
SELECT device_id, CAST(trip_no AS INTEGER) AS trip_no, min("timestamp") AS start_time, max("timestamp") AS end_time,
       count(*) AS readings, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_fix
FROM t GROUP BY device_id, trip_no
"""

DEVICE_DAILY_DISTANCE_SQL = """
WITH f AS (
  SELECT device_id, "timestamp", latitude, longitude,
         lag("timestamp") OVER w AS pt, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM sensor_readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", reading_id)
)
SELECT device_id, CAST("timestamp" AS DATE) AS date,
       sum(""" + _HAVERSINE.format(lat1="plat", lon1="plon", lat2="latitude", lon2="longitude") + """) AS km,
       count(*) AS pairs
FROM f
WHERE pt IS NOT NULL AND epoch_us("timestamp") - epoch_us(pt) <= 300000000
GROUP BY device_id, CAST("timestamp" AS DATE)
"""


def _positions(spark: SparkSession, tables: str) -> DataFrame:
    routes = bounded_broadcast(TR.planned_routes(table(spark, tables, "routes")))
    return TR.dead_reckon_positions(table(spark, tables, "step_reports"), table(spark, tables, "journeys"), routes)


def dead_reckon_positions(spark: SparkSession, tables: str) -> DataFrame:
    return _positions(spark, tables).select(*TR.POSITION_COLUMNS, "arrived")


def rebuild_tracks(spark: SparkSession, tables: str) -> DataFrame:
    return TR.cut_at_arrival(_positions(spark, tables)).select(*TR.POSITION_COLUMNS)


def journey_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return TR.journey_arrivals(_positions(spark, tables), table(spark, tables, "journeys"))


def route_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    arrivals = TR.journey_arrivals(_positions(spark, tables), table(spark, tables, "journeys"))
    return TR.route_travel_times(arrivals, table(spark, tables, "routes"))


def journey_distance(spark: SparkSession, tables: str) -> DataFrame:
    return TR.journey_distance(TR.cut_at_arrival(_positions(spark, tables)))


def route_step(spark: SparkSession, tables: str) -> DataFrame:
    return TR.route_steps(table(spark, tables, "routes"))


def device_trips(spark: SparkSession, tables: str) -> DataFrame:
    return TR.device_trips(table(spark, tables, "sensor_readings"))


def trip_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Trips from each grid cell to each other, for transport planning."""
    return TR.trip_flows(table(spark, tables, "sensor_readings"))


def device_daily_distance(spark: SparkSession, tables: str) -> DataFrame:
    return TR.device_daily_distance(table(spark, tables, "sensor_readings"))


def eta_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Minutes to arrival for journeys under way, learned from the journeys that arrived.

    The positions feed several passes (arrivals, training, scoring), so they are written once to the
    session's checkpoint folder instead of being rebuilt from the step reports for each pass.
    """
    positions = _positions(spark, tables).checkpoint()
    return L.eta_prediction(positions, TR.journey_arrivals(positions, table(spark, tables, "journeys")))
