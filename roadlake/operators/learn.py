"""Learning from the feeds with Spark ML: incident hotspots (k-means), next-hour air quality per grid cell, and
minutes to arrival for journeys under way. Training runs as distributed Spark jobs; only model coefficients
and cluster centres reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import MICRO, haversine_km
from roadlake.functions.payload import hour_of
from roadlake.operators.analytics import aqi_rows, with_position


HOTSPOTS = ("hotspot INT, center_lat DOUBLE, center_lon DOUBLE, reports BIGINT, incidents BIGINT, mean_km DOUBLE, "
            "iterations INT")


def incident_hotspots(emergency: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 10_000) -> DataFrame:
    """Cluster incident report locations into `k` hotspots with k-means, iterating until assignments settle
    (centres stop moving); `max_iter` only guards against an endless run. One row per hotspot: centre, reports, distinct incidents and
    the mean distance of its reports from the centre in km; no rows if no report has a location. The located reports are written to the
    checkpoint folder once, since every k-means round and the final scoring read them."""
    located = (with_position(emergency)
               .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & ~F.isnan("latitude") & ~F.isnan("longitude")))
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located).checkpoint()
    if features.isEmpty():
        return features.sparkSession.createDataFrame([], HOTSPOTS)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="hotspot").fit(features)
    centres = model.clusterCenters()
    centre_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    centre_df = features.sparkSession.createDataFrame(centre_rows, "hotspot INT, center_lat DOUBLE, center_lon DOUBLE")
    assigned = model.transform(features).join(F.broadcast(centre_df), "hotspot")
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("center_lat"), F.col("center_lon"))
    return (assigned.groupBy("hotspot", "center_lat", "center_lon")
            .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("incident_id").alias("incidents"),
                 F.avg(dist).alias("mean_km"))
            .withColumn("iterations", F.lit(model.summary.numIter)))


def cell_hours(weather: DataFrame) -> DataFrame:
    """Mean air quality per (cell, hour) with the previous two hours and the next hour of the same cell.

    Hours are matched by exact one-hour shifts with equi-joins, so a gap in the data never pairs the wrong
    hours.
    """
    base = (aqi_rows(weather).groupBy("cell_lat", "cell_lon", hour_of(F.col("timestamp")).alias("hour"))
            .agg(F.avg("air_quality_index").alias("aqi"), F.count(F.lit(1)).alias("readings")))
    key = ["cell_lat", "cell_lon", "hour"]

    def shifted(hours: int, name: str) -> DataFrame:
        return base.select("cell_lat", "cell_lon", (F.col("hour") + F.expr(f"INTERVAL {hours} HOURS")).alias("hour"),
                           F.col("aqi").alias(name))

    return (base.join(shifted(1, "aqi_lag1"), key, "left").join(shifted(2, "aqi_lag2"), key, "left")
            .join(shifted(-1, "next_aqi"), key, "left"))


AQI_FEATURES = ["aqi", "lag1", "lag2", "cell_mean", "cell_hours", "readings"]


def aqi_forecast(weather: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Forecast each cell's next-hour mean air quality index.

    Features use only the past and present of a cell: this hour's mean, the two previous hours (this hour's
    value when missing) and the cell's running mean over all hours so far. A ridge-regularised linear model is
    trained on the earlier `train_fraction` of the period and predicts every (cell, hour). `split` marks
    training and held-out rows, so the held-out error can be read off the result, and as `forecast` the hours
    whose next hour is not known, each cell's newest among them. When the readings carry little signal the model
    falls back towards the mean instead of fitting noise.
    """
    from pyspark.sql import Window

    so_far = Window.partitionBy("cell_lat", "cell_lon").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    rows = (cell_hours(weather)
            .withColumn("lag1", F.coalesce("aqi_lag1", "aqi")).withColumn("lag2", F.coalesce("aqi_lag2", "lag1"))
            .withColumn("cell_mean", F.avg("aqi").over(so_far))
            .withColumn("cell_hours", F.count(F.lit(1)).over(so_far).cast("double"))
            .withColumn("readings", F.col("readings").cast("double"))
            .checkpoint())
    span = rows.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if span is None or span["lo"] is None:
        return rows.select("cell_lat", "cell_lon", "hour", "aqi", F.col("next_aqi").alias("actual_next_aqi"),
                           F.lit(None).cast("double").alias("predicted_next_aqi"), F.lit("train").alias("split"))
    cut = span["lo"] + (span["hi"] - span["lo"]) * train_fraction
    rows = rows.withColumn("split", F.when(F.col("next_aqi").isNull(), "forecast").when(F.col("hour") <= F.lit(cut), "train")
                           .otherwise("test"))
    if not rows.filter("split = 'train'").limit(1).count():
        return rows.select("cell_lat", "cell_lon", "hour", "aqi", F.col("next_aqi").alias("actual_next_aqi"),
                           F.col("cell_mean").alias("predicted_next_aqi"), "split")
    features = VectorAssembler(inputCols=AQI_FEATURES, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="next_aqi", predictionCol="predicted_next_aqi",
                             regParam=1.0, elasticNetParam=0.0, standardization=True).fit(
        features.filter(F.col("split") == "train"))
    return model.transform(features).select("cell_lat", "cell_lon", "hour", "aqi",
                                            F.col("next_aqi").alias("actual_next_aqi"), "predicted_next_aqi", "split")


ETA_FEATURES = ["remaining_km", "naive_minutes", "elapsed_minutes", "progress"]


def eta_examples(positions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per step: distance left to the destination, pace so far and the naive time left at that pace.

    For journeys that arrived, `minutes_left` is the label: arrival time minus the step's time.
    """
    d_lat, d_lon = F.col("d_lat") / F.lit(float(MICRO)), F.col("d_lon") / F.lit(float(MICRO))
    o_lat, o_lon = F.col("o_lat") / F.lit(float(MICRO)), F.col("o_lon") / F.lit(float(MICRO))
    total = haversine_km(o_lat, o_lon, d_lat, d_lon)
    remaining = haversine_km(F.col("latitude"), F.col("longitude"), d_lat, d_lon)
    elapsed = (F.unix_micros("event_time") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    covered = F.greatest(total - remaining, F.lit(1e-3))
    pace = F.when(elapsed > 0, covered / elapsed)
    timed = positions.filter(F.col("event_time").isNotNull() & ~F.col("arrived"))
    ex = (timed.withColumn("remaining_km", remaining).withColumn("elapsed_minutes", elapsed)
          .withColumn("progress", F.when(total > 0, 1 - remaining / total).otherwise(F.lit(1.0)))
          .withColumn("naive_minutes", F.coalesce(F.col("remaining_km") / pace, F.lit(0.0))))
    arrived = arrivals.filter(F.col("arrived") & F.col("arrival_time").isNotNull()).select("journey_id", "arrival_time")
    return (ex.join(arrived, "journey_id", "left")
            .withColumn("minutes_left",
                        (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(60_000_000.0)))


def train_eta(examples: DataFrame):
    labelled = examples.filter(F.col("minutes_left").isNotNull())
    data = VectorAssembler(inputCols=ETA_FEATURES, outputCol="features").transform(labelled)
    return LinearRegression(featuresCol="features", labelCol="minutes_left", predictionCol="predicted_minutes",
                            regParam=0.01).fit(data)


def eta_prediction(positions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Minutes remaining to arrival for journeys still under way, from a model trained on completed journeys.

    One row per journey that has not arrived: its latest reported step, distance left, and the prediction.
    """
    examples = eta_examples(positions, arrivals)
    model = train_eta(examples)
    open_journeys = arrivals.filter(~F.col("arrived")).select("journey_id")
    latest = (examples.join(open_journeys, "journey_id", "left_semi")
              .groupBy("journey_id").agg(F.max(F.struct("seq", *ETA_FEATURES, "device_id", "route_id",
                                                           "event_time")).alias("_l"))
              .select("journey_id", "_l.*"))
    scored = model.transform(VectorAssembler(inputCols=ETA_FEATURES, outputCol="features").transform(latest))
    return scored.select("journey_id", "device_id", "route_id", F.col("seq").alias("last_seq"),
                         F.col("event_time").alias("last_event_time"), "remaining_km",
                         F.greatest(F.col("predicted_minutes"), F.lit(0.0)).alias("predicted_minutes"))
