"""Learning jobs over the feeds: incident hotspots and the next-hour air-quality forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import EMERGENCY, WEATHER
from roadlake.operators import learn as L
from roadlake.plans.common import clean


def incident_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Incident report locations clustered into hotspots with k-means run until assignments settle."""
    return L.incident_hotspots(clean(spark, tables, EMERGENCY))


def aqi_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-hour mean air quality per grid cell, trained on the earlier part of the period."""
    return L.aqi_forecast(clean(spark, tables, WEATHER))
