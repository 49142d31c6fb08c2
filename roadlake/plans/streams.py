"""Streaming jobs over the broker log and the step reports: deduplication within the watermark, speed windows and
vehicle-weather pairs that take in late readings, and the streaming track rebuild. Each runs as a bounded, checkpointed stream
(`availableNow`) into Parquet and returns what it wrote; the same definitions run continuously in production.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.feeds import VEHICLE, WEATHER, Feed, schema
from roadlake.operators.decode import decode_feed
from roadlake.operators.tracks import planned_routes
from roadlake.plans.common import bounded_broadcast, table
from roadlake.session import configure, run_folder
from roadlake.sources.lake import lake_target
from roadlake.sources.tables import broker_log
from roadlake.sources.transport import ParquetLog, Transport, found_log, read_topic
from roadlake.streaming.aggregations import dedup_within_watermark, hourly_speed, join_vehicle_weather, sliding_speed
from roadlake.streaming.landing import land_parquet
from roadlake.streaming.maintained import Maintained, keep_up, result
from roadlake.streaming.tracks import TRACK_SCHEMA, track_positions

STEP_SCHEMA = schema("journey_id BIGINT, seq INT, gap_s INT, dlat_u INT, dlon_u INT")


def decoded_stream(spark: SparkSession, transport: Transport, feed: Feed) -> DataFrame:
    """A feed's topic as a stream of decoded rows, without a watermark (callers declare their own)."""
    return decode_feed(read_topic(spark, transport, feed.topic), feed, filter_topic=False)


def _run(df: DataFrame, root: str, name: str, schema: str | T.StructType) -> DataFrame:
    target = lake_target(root, name)
    land_parquet(df, target).awaitTermination()
    return df.sparkSession.read.schema(schema).parquet(target.data)


def stream_dedup_within_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicle rows with redelivered copies dropped while streaming, landed to Parquet."""
    configure(spark)
    rows = dedup_within_watermark(decoded_stream(spark, broker_log(tables), VEHICLE))
    return _run(rows, run_folder(spark, "stream-dedup"), "vehicle_dedup", VEHICLE.schema)


def _located(rows: DataFrame) -> DataFrame:
    """Readings that have a device; those without a time are in no day."""
    return rows.filter(F.col("device_id").isNotNull())


def _day(column: str) -> Callable[[], Column]:
    return lambda: F.to_date(column).cast("string")


HOURLY_SPEED = Maintained("hourly_speed", {VEHICLE: ("speed",)}, lambda rows: hourly_speed(_located(rows)), _day("timestamp"), _day("hour"))
SPEED_WINDOWS = Maintained("speed_windows", {VEHICLE: ("speed",)}, lambda rows: sliding_speed(_located(rows)), _day("timestamp"),
                           _day("window_start"), days_before=1)
VEHICLE_WEATHER = Maintained("vehicle_weather", {VEHICLE: ("speed",), WEATHER: ("temperature", "air_quality_index")},
                             lambda vehicle, weather: join_vehicle_weather(_located(vehicle), weather), _day("timestamp"), _day("timestamp"))


def maintain(spark: SparkSession, transport: Transport, table: Maintained, root: str) -> DataFrame:
    """Take in what is new in the log and return the table. With a `root` that stays, a run reads only new messages and
    makes anew only the days (or shares of the keys) they belong to, however late they are."""
    configure(spark)
    keep_up(spark, transport, table, root).awaitTermination()
    return result(spark, table, root)


def device_hourly_speed(spark: SparkSession, tables: str) -> DataFrame:
    """Speed per device and hour after one run over the whole log, late readings included."""
    return maintain(spark, broker_log(tables), HOURLY_SPEED, run_folder(spark, "hourly-speed"))


def stream_device_speed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Speed per device in ten-minute windows every five minutes, after one run over the whole log."""
    return maintain(spark, broker_log(tables), SPEED_WINDOWS, run_folder(spark, "speed-windows"))


def stream_feed_join(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicle and weather readings of the same device and time, whichever comes first, after one run over the whole log."""
    return maintain(spark, broker_log(tables), VEHICLE_WEATHER, run_folder(spark, "stream-join"))


def step_stream(spark: SparkSession, steps: ParquetLog) -> DataFrame:
    steps = found_log(spark, steps)
    reader = spark.readStream.schema(STEP_SCHEMA).options(**steps.options())
    if steps.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(steps.max_files_per_trigger))
    return reader.parquet(steps.path)


def track_stream(spark: SparkSession, tables: str, steps: ParquetLog | None = None) -> DataFrame:
    """Step reports streamed in stored order, rebuilt into timed positions with per-journey state."""
    configure(spark)
    source = steps or ParquetLog(tables, glob="step_reports.parquet")
    routes = bounded_broadcast(planned_routes(table(spark, tables, "routes")))
    positions = track_positions(step_stream(spark, source), table(spark, tables, "journeys"), routes)
    return _run(positions, run_folder(spark, "track-stream"), "tracks", TRACK_SCHEMA)
