"""Jobs over decoded feeds: cross-feed joins, air quality, incidents, cameras, vehicles and registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from roadlake.operators import analytics as A
from roadlake.operators.audit import out_of_range_readings as _out_of_range
from roadlake.operators.happenings import merge_reports
from roadlake.functions.geo import unpack_location as location_pair
from roadlake.plans.common import clean, clean_many, landed, messages, table


def join_feeds_by_reading(spark: SparkSession, tables: str) -> DataFrame:
    """All five feeds joined back into one wide row per vehicle reading on (device_id, timestamp), from one
    scan of the log."""
    return A.join_feeds_by_reading(messages(spark, tables))


def hourly_air_quality_by_cell(spark: SparkSession, tables: str) -> DataFrame:
    return A.hourly_air_quality_by_cell(clean(spark, tables, WEATHER))


def top_polluted_cells(spark: SparkSession, tables: str) -> DataFrame:
    return A.top_polluted_cells(clean(spark, tables, WEATHER))


def pollution_exposure(spark: SparkSession, tables: str) -> DataFrame:
    return A.pollution_exposure(clean(spark, tables, WEATHER))


def speed_by_weather(spark: SparkSession, tables: str) -> DataFrame:
    feeds = clean_many(spark, tables, [VEHICLE, WEATHER], ("device_id", "timestamp", "speed", "weather_condition"))
    return A.speed_by_weather(feeds[VEHICLE.topic], feeds[WEATHER.topic])


def speed_sensor_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    feeds = clean_many(spark, tables, [VEHICLE, GPS], ("device_id", "timestamp", "speed"))
    return A.speed_sensor_disagreement(feeds[VEHICLE.topic], feeds[GPS.topic])


def incident_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    return A.incident_daily_counts(clean(spark, tables, EMERGENCY))


def incident_resolution_times(spark: SparkSession, tables: str) -> DataFrame:
    return A.incident_resolution_times(clean(spark, tables, EMERGENCY))


def camera_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return A.camera_hourly_traffic(clean(spark, tables, TRAFFIC))


def vehicle_type_mix_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return A.vehicle_type_mix_hourly(clean(spark, tables, GPS))


def approx_speed_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_speed_percentiles(clean(spark, tables, GPS))


def dedup_landed_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The vehicle feed with redelivered copies removed."""
    return clean(spark, tables, VEHICLE)


def unpack_location(spark: SparkSession, tables: str) -> DataFrame:
    """Landed vehicle rows with the location text unpacked into numeric latitude and longitude."""
    rows = landed(spark, tables, VEHICLE)
    lat, lon = location_pair(F.col("location"))
    return rows.select("id", "location", lat.alias("latitude"), lon.alias("longitude"))


def enrich_vehicle_with_registry(spark: SparkSession, tables: str) -> DataFrame:
    return A.enrich_with_registry(landed(spark, tables, VEHICLE), table(spark, tables, "devices"))


def unregistered_devices(spark: SparkSession, tables: str) -> DataFrame:
    return A.unregistered_devices(landed(spark, tables, VEHICLE), table(spark, tables, "devices"))


def silent_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Registered devices with no vehicle message in the last hour of the log (or never)."""
    log_end = messages(spark, tables).agg(F.max("timestamp")).first()[0]
    return A.silent_devices(landed(spark, tables, VEHICLE), table(spark, tables, "devices"), log_end)


def out_of_range_readings(spark: SparkSession, tables: str) -> DataFrame:
    return _out_of_range(clean_many(spark, tables, [VEHICLE, GPS, WEATHER]))


def incident_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicles seen within 2 km and 10 minutes of each incident's Active reports."""
    return A.incident_exposure(clean(spark, tables, EMERGENCY), clean(spark, tables, VEHICLE))


def air_quality_by_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Air quality of grid cells by the number of vehicles in them that hour."""
    feeds = clean_many(spark, tables, [WEATHER, VEHICLE], ("device_id", "timestamp", "location", "air_quality_index"))
    return A.air_quality_by_traffic(feeds[WEATHER.topic], feeds[VEHICLE.topic])


def route_congestion(spark: SparkSession, tables: str) -> DataFrame:
    """Speed of vehicles on their home route, per route and hour."""
    return A.route_congestion(clean(spark, tables, VEHICLE), table(spark, tables, "devices"), table(spark, tables, "routes"))


def merge_incident_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Emergency reports of the same happening merged into one event each, for dispatchers."""
    return merge_reports(clean(spark, tables, EMERGENCY))
