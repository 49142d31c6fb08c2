"""Deduplication within the watermark, and what the reading streams serve: speed windows and vehicle-weather pairs.

A window or a pair has to take in every reading, however late it arrives. Holding all of them open in a stream's state
would need state without bound, so the streams keep none: they decode readings once and append them (see
`roadlake.plans.streams`), and the functions here make the current result from what has been appended so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How long the deduplicating stream remembers a record id. Copies and originals further behind are dropped.
LATENESS = "8 days"


def dedup_within_watermark(rows: DataFrame, lateness: str = LATENESS, key: str = "id") -> DataFrame:
    """Drop redelivered copies of a record id while streaming; an id is remembered until the watermark
    passes its event time by `lateness`. Rows without an id are not records and are dropped first."""
    return (rows.filter(F.col(key).isNotNull()).withWatermark("timestamp", lateness)
            .dropDuplicatesWithinWatermark([key]))


def hourly_speed(readings: DataFrame) -> DataFrame:
    """Per device and UTC hour: readings, mean and top speed."""
    return (readings.groupBy("device_id", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"),
                 F.max("speed").alias("max_speed")))


def sliding_speed(readings: DataFrame, length: str = "10 minutes", every: str = "5 minutes") -> DataFrame:
    """Per device, windows of `length` starting every `every` since the epoch: readings and mean speed."""
    return (readings.groupBy("device_id", F.window("timestamp", length, every).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
            .select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_speed"))


def join_vehicle_weather(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Pairs of vehicle and weather readings with equal device_id and timestamp."""
    return (vehicle.withColumnRenamed("id", "vehicle_id")
            .join(weather.withColumnRenamed("id", "weather_id"), ["device_id", "timestamp"])
            .select("device_id", "timestamp", "vehicle_id", "weather_id", "speed", "temperature", "air_quality_index"))
