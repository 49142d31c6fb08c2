"""Producer side: shape one wide reading row into the five feed records and encode them as keyed JSON messages.

A reading becomes five messages in one pass over the readings table (`route_topics`), with no shuffle.
Record ids are MD5 hashes of `<topic>:<reading_id>`, so a retried job produces the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, FEEDS, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from roadlake.functions.geo import pack_location
from roadlake.functions.payload import epoch_millis, json_payload, record_id

DEFAULT_VEHICLE_TYPE = "private"


def feed_record_id(feed: Feed, reading_id: Column) -> Column:
    return record_id(F.lit(feed.topic), reading_id.cast("string"))


def feed_fields(feed: Feed, reading_id: str = "reading_id") -> list[Column]:
    """The record of `feed` built from a wide reading row, as named columns in the order the producer sends."""
    location = pack_location(F.col("latitude"), F.col("longitude"))
    source: dict[str, Column] = {
        "id": feed_record_id(feed, F.col(reading_id)),
        "device_id": F.col("device_id"),
        "timestamp": F.col("timestamp"),
        "location": location,
        "speed": F.col("gps_speed") if feed is GPS else F.col("speed"),
        "vehicle_type": F.coalesce(F.col("vehicle_type"), F.lit(DEFAULT_VEHICLE_TYPE)),
        "type": F.col("incident_type"),
        "status": F.col("incident_status"),
    }
    return [source.get(k, F.col(k)).alias(k) for k in feed.wire_keys]


def split_feeds(readings: DataFrame, reading_id: str = "reading_id") -> dict[str, DataFrame]:
    """The five typed feed records of each reading, one DataFrame per topic (location kept as the pair)."""
    return {f.topic: readings.select(*feed_fields(f, reading_id)) for f in FEEDS}


def encode_messages(records: DataFrame, topic: str, key: str = "id") -> DataFrame:
    """Records of one feed as outgoing messages: key = the record id's UTF-8 bytes, value = JSON, event time in ms."""
    payload = F.struct(*[F.col(c) for c in records.columns])
    return records.select(F.lit(topic).alias("topic"), F.encode(F.col(key), "UTF-8").alias("key"),
                          json_payload(payload).alias("value"), epoch_millis(F.col("timestamp")).alias("timestamp_ms"))


def route_topics(readings: DataFrame, topics: dict[str, str] | None = None, reading_id: str = "reading_id",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Five outgoing messages per reading, one per feed, in a single scan.

    `topics` renames a feed's topic (feed topic → target topic). `carry` passes extra reading columns along
    outside the JSON payload.
    """
    topics = topics or {}
    messages = []
    for f in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY):
        fields = feed_fields(f, reading_id)
        messages.append(F.struct(
            F.lit(topics.get(f.topic, f.topic)).alias("topic"),
            F.encode(fields[0], "UTF-8").alias("key"),
            json_payload(F.struct(*fields)).alias("value"),
            epoch_millis(F.col("timestamp")).alias("timestamp_ms"),
            *[F.col(c).alias(c) for c in carry]))
    return readings.select(F.inline(F.array(*messages)))
