"""Decoding broker messages into typed feed rows. Works the same on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.feeds import EMERGENCY, GPS, TOPICS, TRAFFIC, VEHICLE, WEATHER, Feed
from roadlake.functions.payload import computed_once, parse_payload, payload_text

_PARSED = "_payload"


def decode_messages(messages: DataFrame, schema: T.StructType, keep: Sequence[str] = (),
                    source_zone: str | None = None) -> DataFrame:
    """One typed row per message: the `value` bytes parsed against `schema` and flattened.

    A NULL, empty, non-object or unparsable value gives a row of NULLs; a field whose JSON value does not fit
    its column is NULL while the rest of the row is kept. `keep` carries envelope columns (for example
    `partition` and `offset`) alongside the decoded fields. `source_zone` names the zone of event times sent
    without one, for devices whose clocks run on local time.
    """
    parsed = computed_once(parse_payload(F.col("_text"), schema, source_zone))
    return (messages.select(*keep, payload_text(F.col("value")).alias("_text")).select(*keep, parsed.alias(_PARSED))
            .select(*keep, *[F.col(f"{_PARSED}.{f.name}").alias(f.name) for f in schema.fields]))


def feed_topics(log: DataFrame) -> DataFrame:
    """Messages of the five feed topics only; other topics in the log are left out."""
    return log.filter(F.col("topic").isin(list(TOPICS)))


def decode_feed(messages: DataFrame, feed: Feed, keep: Sequence[str] = (), filter_topic: bool = True,
                source_zone: str | None = None) -> DataFrame:
    """The feed's rows from a message DataFrame that may hold other topics too."""
    if filter_topic:
        messages = messages.filter(F.col("topic") == feed.topic)
    return decode_messages(messages, feed.schema, keep, source_zone)


def vehicle_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decode_feed(messages, VEHICLE, keep).alias("vehicle")


def gps_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decode_feed(messages, GPS, keep).alias("gps")


def traffic_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Camera sightings; columns are matched by name, so `camera_id` lands third although it is sent fifth."""
    return decode_feed(messages, TRAFFIC, keep).alias("traffic")


def weather_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return decode_feed(messages, WEATHER, keep).alias("weather")


def emergency_feed(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Incident reports; `snapshot` is declared but not sent by the producer, so it is normally NULL."""
    return decode_feed(messages, EMERGENCY, keep).alias("emergency")
