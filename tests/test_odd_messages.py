"""Malformed payloads, impossible places, pairs near the poles and the date line, and forecasts of the next hour."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from roadlake.operators.analytics import incident_exposure
from roadlake.operators.learn import aqi_forecast

NOON = datetime(2026, 3, 2, 12)


def test_exposure_reaches_over_the_pole_and_the_date_line(spark):
    places = [(0.0, 179.995, 0.0, -179.995), (89.995, 10.0, 89.995, -170.0), (89.2, 0.0, 89.2, 1.0), (60.0, 5.0, 60.017, 5.0),
              (-45.0, 7.0, -45.0, 7.02), (10.0, 20.0, 10.1, 20.0)]
    reports = [(f"r{i}", f"i{i}", NOON, f"[{a},{b}]", "Active") for i, (a, b, _, _) in enumerate(places)]
    seen = [(f"v{i}", f"D{i}", NOON + timedelta(minutes=9), f"[{a},{b}]") for i, (_, _, a, b) in enumerate(places)]
    seen.append(("far", "D", NOON, "[1e300,1e300]"))
    emergency = spark.createDataFrame(reports, "id string, incident_id string, timestamp timestamp, location string, status string")
    vehicle = spark.createDataFrame(seen, "id string, device_id string, timestamp timestamp, location string")
    got = {r["incident_id"]: r["nearby_devices"] for r in incident_exposure(emergency, vehicle).collect()}
    assert got == {"i0": 1, "i1": 1, "i2": 1, "i3": 1, "i4": 1, "i5": 0}


def test_every_cell_gets_a_forecast_from_its_newest_hour(spark):
    rows = [(f"[{10 + cell}.05,20.05]", NOON + timedelta(hours=h), 50.0 * cell + 3.0 * h) for cell in range(4) for h in range(60)]
    weather = spark.createDataFrame(rows, "location string, timestamp timestamp, air_quality_index double").withColumn("id", F.expr("uuid()"))
    out = aqi_forecast(weather).collect()
    newest = [r for r in out if r["split"] == "forecast"]
    assert len(newest) == 4 and all(r["predicted_next_aqi"] == pytest.approx(r["aqi"] + 3, abs=10) for r in newest)
    held_out = [r for r in out if r["split"] == "test"]
    mean = sum(r["actual_next_aqi"] for r in out if r["split"] == "train") / sum(r["split"] == "train" for r in out)
    error = sum(abs(r["predicted_next_aqi"] - r["actual_next_aqi"]) for r in held_out)
    assert error < 0.3 * sum(abs(mean - r["actual_next_aqi"]) for r in held_out)
