"""Jobs that produce, land, catalogue and serve the lake: the producer, the five feed landings, the
quarantine, date-partitioned landing, catalog tables and views, the warehouse copy, exports and keyed
state tables. Each run writes under its own folder in the shared work folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, FEEDS, GPS, OUTGOING, TRAFFIC, VEHICLE, WEATHER, Feed, on_topics
from roadlake.functions.geo import unpack_location
from roadlake.operators import catalog as C
from roadlake.operators import upsert as U
from roadlake.operators.analytics import DEVICE_SUMMARY_SQL
from roadlake.operators.decode import decode_feed
from roadlake.operators.encode import route_topics
from roadlake.operators.snapshots import archive_images
from roadlake.plans.common import clean, table
from roadlake.session import configure, run_folder
from roadlake.sources.lake import lake_target
from roadlake.sources.tables import broker_log
from roadlake.sources.transport import ParquetLog, Start, Transport, publish, read_log, read_topic
from roadlake.sources.versions import latest, serve
from roadlake.sources.versions import publish as publish_version
from roadlake.streaming import progress
from roadlake.streaming.landing import (QUARANTINE, ingest_feeds, land_feed, land_with_quarantine,
                                        read_landed)
from roadlake.streaming.maintained import Maintained, home, keep_up

LAKE_DB = "lake"
VIEWS_DB = "lake_views"
WAREHOUSE_DB = "warehouse"


def _land_one(spark: SparkSession, tables: str, feed: Feed) -> DataFrame:
    configure(spark)
    root = run_folder(spark, f"land-{feed.topic}")
    land_feed(spark, broker_log(tables), feed, root).awaitTermination()
    return read_landed(spark, root, feed)


def land_vehicle_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Stream vehicle_data from the earliest offset into the landed vehicle table; returns what landed."""
    return _land_one(spark, tables, VEHICLE)


def land_gps_feed(spark: SparkSession, tables: str) -> DataFrame:
    return _land_one(spark, tables, GPS)


def land_traffic_feed(spark: SparkSession, tables: str) -> DataFrame:
    return _land_one(spark, tables, TRAFFIC)


def land_weather_feed(spark: SparkSession, tables: str) -> DataFrame:
    return _land_one(spark, tables, WEATHER)


def land_emergency_feed(spark: SparkSession, tables: str) -> DataFrame:
    return _land_one(spark, tables, EMERGENCY)


def _ingest(spark: SparkSession, tables: str, job: str) -> str:
    configure(spark)
    root = run_folder(spark, job)
    ingest_feeds(spark, broker_log(tables), root)
    return root


def landed_counts(spark: SparkSession, root: str, feeds=FEEDS) -> DataFrame:
    parts = [read_landed(spark, root, f).groupBy().count().select(F.lit(f.topic).alias("topic"),
                                                                  F.col("count").alias("landed_rows"))
             for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_five_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Run the five landings at once from the earliest offset; one row per topic with the rows landed."""
    return landed_counts(spark, _ingest(spark, tables, "ingest"))


def watch_landings(spark: SparkSession, tables: str) -> DataFrame:
    """Run the five landings and record their progress by batch; returns the record summed up per topic, with the rows
    landed, those without any value and the newest event time."""
    configure(spark)
    root = run_folder(spark, "watched")
    progress.watch_landings(spark, broker_log(tables), root)
    topics = spark.createDataFrame([(f.topic,) for f in FEEDS], "topic string")
    sums = progress.read_progress(spark, root).groupBy("topic").agg(
        F.sum("landed_rows").alias("landed_rows"), F.sum("null_rows").alias("null_rows"), F.max("newest_event_time").alias("newest_event_time"))
    return topics.join(sums, "topic", "left").fillna(0, ["landed_rows", "null_rows"])


def land_from_time(spark: SparkSession, tables: str, start: Start = datetime(2026, 3, 2, 16, 30)) -> DataFrame:
    """Land the five feeds anew from a point in the log, by default a time (UTC); returns topic, id, device and time of what landed."""
    configure(spark)
    root = run_folder(spark, "land-from-time")
    ingest_feeds(spark, broker_log(tables), root, start=start)
    landed = [read_landed(spark, root, f).select(F.lit(f.topic).alias("topic"), "id", "device_id", "timestamp") for f in FEEDS]
    return reduce(DataFrame.unionByName, landed)


def land_by_event_date(spark: SparkSession, tables: str) -> DataFrame:
    """Land the weather feed partitioned by UTC event date, so date filters prune to the dates they need."""
    configure(spark)
    root = run_folder(spark, "land-by-date")
    land_feed(spark, broker_log(tables), WEATHER, root, partition_by=["event_date"],
              extra={"event_date": F.to_date("timestamp")}).awaitTermination()
    return read_landed(spark, root, WEATHER, "event_date DATE")


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Land the five feeds with broken messages diverted; returns the quarantine table."""
    configure(spark)
    root = run_folder(spark, "quarantine")
    land_with_quarantine(spark, broker_log(tables), root)
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, reason STRING") \
        .parquet(lake_target(root, QUARANTINE).data)


def catalog_landed_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Land the five feeds and register each folder as a catalog table; returns the tables' columns."""
    root = _ingest(spark, tables, "catalog")
    names = C.register_tables(spark, root, LAKE_DB)
    return C.describe_columns(spark, names)


def external_views(spark: SparkSession, tables: str) -> DataFrame:
    """Expose the catalog tables as views in a second database; returns the views' columns."""
    root = _ingest(spark, tables, "views")
    C.register_tables(spark, root, LAKE_DB)
    views = C.external_schema(spark, LAKE_DB, VIEWS_DB, [f.topic for f in FEEDS], f"{root}/catalog/{VIEWS_DB}.db")
    return C.describe_columns(spark, views, label="view_name")


def _vehicle_table(spark: SparkSession, tables: str) -> str:
    configure(spark)
    root = run_folder(spark, "lake")
    land_feed(spark, broker_log(tables), VEHICLE, root).awaitTermination()
    return C.register_tables(spark, root, LAKE_DB, [VEHICLE])[0]


def device_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship lake query: land the vehicle feed, register it, and summarise each device with SQL."""
    name = _vehicle_table(spark, tables)
    return C.query_lake(spark, DEVICE_SUMMARY_SQL.format(table=name), [name])


# Latest position of every registered vehicle, and how far it is from its home route's destination.
FLEET_STATUS_SQL = """
WITH seen AS (
    SELECT device_id, max(struct(timestamp, id, location)) AS last
    FROM {vehicles}
    WHERE timestamp IS NOT NULL AND abs({db}.latitude(location)) <= 90 AND abs({db}.longitude(location)) <= 180
    GROUP BY device_id
), placed AS (
    SELECT d.device_id, s.last.timestamp AS last_time, {db}.latitude(s.last.location) AS latitude,
           {db}.longitude(s.last.location) AS longitude, r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon
    FROM {{devices}} d LEFT JOIN seen s ON s.device_id = d.device_id LEFT JOIN {{routes}} r ON r.route_id = d.home_route_id
)
SELECT device_id, last_time, latitude, longitude, {db}.km_between(latitude, longitude, dest_lat, dest_lon) AS km_to_destination,
       {db}.has_arrived(latitude, longitude, origin_lat, origin_lon, dest_lat, dest_lon) AS arrived
FROM placed
"""


def fleet_status(spark: SparkSession, tables: str) -> DataFrame:
    """Land and register the vehicle feed, then ask in SQL where each vehicle is and whether it has arrived."""
    name = _vehicle_table(spark, tables)
    C.register_functions(spark, LAKE_DB)
    return spark.sql(FLEET_STATUS_SQL.format(vehicles=name, db=LAKE_DB), devices=table(spark, tables, "devices"), routes=table(spark, tables, "routes"))


def export_query_result(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the device summary and store it as Parquet under `folder`, by default one of this run's own, in place of the
    result stored there before; returns what was stored."""
    summary = device_summary(spark, tables)
    return spark.read.parquet(C.export_result(summary, folder or f"{run_folder(spark, 'export')}/device_summary"))


def load_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Land the weather feed and load it into the managed table warehouse.weather_data, replacing it."""
    weather = land_weather_feed(spark, tables)
    location = f"{run_folder(spark, 'warehouse')}/{WAREHOUSE_DB}.db"
    return C.load_warehouse(weather, f"{WAREHOUSE_DB}.weather_data", location)


def produce_feed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Turn every sensor reading into five keyed JSON messages and publish them to the offline log
    (Parquet partitioned by topic); returns what was published."""
    readings = table(spark, tables, "sensor_readings")
    log = ParquetLog(f"{run_folder(spark, 'produce')}/log")
    publish(route_topics(readings), log)
    return read_log(spark, log).withColumn("timestamp_ms", F.unix_millis("timestamp")).select(*OUTGOING.fieldNames())


# Topics of a second site that shares its broker with the first.
SITE_TOPICS = {"vehicle_data": "site2_vehicle", "gps_data": "site2_gps", "traffic_data": "site2_traffic",
               "weather_data": "site2_weather", "emergency_data": "site2_emergency"}


def publish_and_land_readings(spark: SparkSession, tables: str, topics: dict[str, str] = SITE_TOPICS) -> DataFrame:
    """Publish every reading to a message log under the topic names in use and land the five feeds from that log.

    Returns one row per landed record id, over all feeds: the fields a feed lacks are NULL, and the location is split
    into latitude and longitude."""
    root = run_folder(spark, "publish-and-land")
    log, feeds = ParquetLog(f"{root}/log"), on_topics(topics)
    publish(route_topics(table(spark, tables, "sensor_readings"), topics), log)
    ingest_feeds(spark, log, root, feeds)
    landed = [read_landed(spark, root, f).dropDuplicates(["id"]).withColumn("topic", F.lit(f.topic)) for f in feeds]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed)
    latitude, longitude = unpack_location(F.col("location"))
    return rows.withColumns({"latitude": latitude, "longitude": longitude}).select(
        "topic", "id", "device_id", "timestamp", "latitude", "longitude", "speed", "direction", "brand", "model", "vehicle_type",
        "camera_id", "snapshot", "temperature", "weather_condition", "precipitation", "wind_speed", "humidity",
        "air_quality_index", "incident_id", "type", "status", "description")


INCIDENTS = Maintained("incidents", {EMERGENCY: ("incident_id", "type", "status")},
                       lambda reports: U.combine_incidents(U.incident_changes(reports)), U.share_of("incident_id"), U.share_of("incident_id"))


def maintain_incidents(spark: SparkSession, transport: Transport, root: str) -> DataFrame:
    """Bring the incidents table, one current row per incident, up to date with the emergency feed.

    Each run with the same `root` reads only new reports and makes anew only the shares of the incidents they belong to.
    A report counts once, however often and in whichever run it was delivered. Readers of the catalog view
    `lake.incidents` are switched to the new version in one step."""
    configure(spark)
    keep_up(spark, transport, INCIDENTS, root).awaitTermination()
    C.create_database(spark, LAKE_DB)
    folder = home(root, INCIDENTS)
    return serve(spark, folder, latest(spark, folder), INCIDENTS.name, f"{LAKE_DB}.{INCIDENTS.name}")


def latest_incident_status(spark: SparkSession, tables: str) -> DataFrame:
    """The incidents table after one run over the whole log."""
    return maintain_incidents(spark, broker_log(tables), run_folder(spark, "incidents"))


def maintain_positions(spark: SparkSession, transport: Transport, root: str) -> DataFrame:
    """Bring the device_positions table, one row per device, up to date with the vehicle feed.

    A stream merges each batch of new rows into the table under `root`, so every message is read once over all runs with
    the same `root`. A batch that is repeated after a failure changes nothing, as the newest row wins either way. The
    catalog view `lake.device_positions` shows the table of the root that was brought up to date last."""
    configure(spark)
    name = "device_positions"

    def merge(batch: DataFrame, _: int) -> None:
        U.merge_into(batch.sparkSession, root, name, U.position_changes(batch), "device_id", U.combine_positions)

    if latest(spark, root).number == 0:  # an empty log gives an empty table
        none = U.combine_positions(U.position_changes(spark.createDataFrame([], VEHICLE.schema)))
        publish_version(spark, root, latest(spark, root).having(name, {}, none.schema))
    rows = decode_feed(read_topic(spark, transport, VEHICLE.topic), VEHICLE, filter_topic=False)
    (rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoints/positions")
     .trigger(availableNow=True).start().awaitTermination())
    C.create_database(spark, LAKE_DB)
    return serve(spark, root, latest(spark, root), name, f"{LAKE_DB}.{name}")


def upsert_device_last_position(spark: SparkSession, tables: str) -> DataFrame:
    """The device_positions table after one run over the whole log."""
    return maintain_positions(spark, broker_log(tables), run_folder(spark, "positions"))


def archive_snapshots(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Store the traffic cameras' images, each once, in the archive under `root`, by default one of this run's own."""
    return archive_images(clean(spark, tables, TRAFFIC), root or run_folder(spark, "snapshots"))
