"""Publishing to an offline log, landing from it under other topic names, and an incidents table kept over two runs."""

from pyspark.sql import functions as F

from roadlake import land
from roadlake.feeds import BY_TOPIC, ENVELOPE, EMERGENCY, on_topics
from roadlake.operators.dedup import clean_feed
from roadlake.operators.encode import route_topics
from roadlake.plans import lake
from roadlake.plans.common import messages, table
from roadlake.sources.transport import ParquetLog, publish, read_log
from roadlake.streaming.landing import read_landed


def test_every_reading_lands_in_five_feeds(spark, tables):
    readings = table(spark, tables, "sensor_readings")
    rows = lake.publish_and_land_readings(spark, tables)
    assert {r["topic"]: r["count"] for r in rows.groupBy("topic").count().collect()} == dict.fromkeys(lake.SITE_TOPICS.values(), readings.count())
    vehicle = rows.filter("topic = 'site2_vehicle'").select("id", "device_id", "timestamp", "latitude", "speed", "brand")
    sent = readings.select(F.md5(F.concat(F.lit("vehicle_data:"), "reading_id")).alias("id"), "device_id", "timestamp",
                           F.when(F.col("longitude").isNotNull(), F.col("latitude")), "speed", "brand")
    assert sorted(map(str, vehicle.collect())) == sorted(map(str, sent.toDF(*vehicle.columns).collect()))


def test_log_has_the_brokers_shape_and_lands_once(spark, odd, scratch):
    log, topics = ParquetLog(f"{scratch}/log"), {"gps_data": "other_gps"}
    outgoing = route_topics(table(spark, odd, "sensor_readings"), topics)
    for _ in range(2):  # a retried job sends the same records again
        publish(outgoing, log, partitions=3)
        land.main(["--log", log.path, "--lake", scratch, "--topic", "gps_data=other_gps", "--once"])
    held = read_log(spark, log)
    assert held.schema.simpleString() == ENVELOPE.simpleString() and held.count() == 2 * outgoing.count()
    spans = held.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.count_distinct("offset").alias("n"))
    assert all(r["low"] == 0 and r["high"] == r["n"] - 1 for r in spans.collect())
    gps = on_topics(topics, (BY_TOPIC["gps_data"],))[0]
    landed = read_landed(spark, scratch, gps)
    assert landed.count() == held.filter("topic = 'other_gps'").count()
    assert clean_feed(held, gps).count() == landed.select("id").distinct().count()


def test_incidents_are_kept_up_over_runs(spark, odd, scratch):
    log, root = messages(spark, odd), f"{scratch}/incidents"
    want = {r["incident_id"]: tuple(r) for r in lake.latest_incident_status(spark, odd).collect()}
    for part in (F.col("offset") % 2 == 0, F.col("offset") >= 0):  # half of the reports come again in the second run
        log.filter(part).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        got = lake.maintain_incidents(spark, ParquetLog(f"{scratch}/log"), root)
    assert {r["incident_id"]: tuple(r) for r in got.collect()} == want
    assert sum(r[5] for r in want.values()) == clean_feed(log, EMERGENCY).filter("incident_id IS NOT NULL AND timestamp IS NOT NULL").count()
