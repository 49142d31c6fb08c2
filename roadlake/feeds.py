"""Feed definitions: one place that names each feed's topic, landed schema and event-time column.

Producer and consumer both read these, so a feed's wire keys and landed columns cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """A telemetry feed: a broker topic, its landed schema, and the keys its producer sends in order."""

    name: str
    topic: str
    schema: T.StructType
    wire_keys: tuple[str, ...]
    time_column: str = "timestamp"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {"STRING": T.StringType(), "TIMESTAMP": T.TimestampType(), "DOUBLE": T.DoubleType(),
          "INT": T.IntegerType(), "BIGINT": T.LongType(), "BINARY": T.BinaryType(), "DATE": T.DateType(),
          "BOOLEAN": T.BooleanType()}


def schema(columns: str) -> T.StructType:
    """A nullable struct from "name TYPE, name TYPE, ..." with the simple types above."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Landed schemas of the five feeds. Column names, order and types of the landed tables are fixed by these;
# every field is nullable.
VEHICLE = Feed(
    "vehicle",
    "vehicle_data",
    schema("id STRING, device_id STRING, timestamp TIMESTAMP, location STRING, speed DOUBLE, direction STRING, "
            "brand STRING, model STRING"),
    ("id", "device_id", "timestamp", "location", "speed", "direction", "brand", "model"),
)
GPS = Feed(
    "gps",
    "gps_data",
    schema("id STRING, device_id STRING, timestamp TIMESTAMP, speed DOUBLE, direction STRING, vehicle_type STRING"),
    ("id", "device_id", "timestamp", "speed", "direction", "vehicle_type"),
)
TRAFFIC = Feed(
    "traffic",
    "traffic_data",
    schema("id STRING, device_id STRING, camera_id STRING, timestamp TIMESTAMP, location STRING, snapshot STRING"),
    ("id", "device_id", "timestamp", "location", "camera_id", "snapshot"),
)
WEATHER = Feed(
    "weather",
    "weather_data",
    schema("id STRING, device_id STRING, timestamp TIMESTAMP, location STRING, temperature DOUBLE, "
            "weather_condition STRING, precipitation DOUBLE, wind_speed DOUBLE, humidity INT, "
            "air_quality_index DOUBLE"),
    ("id", "device_id", "timestamp", "location", "temperature", "weather_condition", "precipitation", "wind_speed",
     "humidity", "air_quality_index"),
)
EMERGENCY = Feed(
    "emergency",
    "emergency_data",
    schema("id STRING, device_id STRING, timestamp TIMESTAMP, location STRING, incident_id STRING, type STRING, "
            "snapshot STRING, status STRING, description STRING"),
    ("id", "device_id", "incident_id", "timestamp", "location", "type", "status", "description"),
)

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_TOPIC: dict[str, Feed] = {f.topic: f for f in FEEDS}
TOPICS: tuple[str, ...] = tuple(f.topic for f in FEEDS)

# Schema keys a payload may leave out without being reported missing: the emergency snapshot is declared but
# never sent by the producer.
OPTIONAL_KEYS: dict[str, frozenset[str]] = {"emergency_data": frozenset({"snapshot"})}

# The broker record as Spark's Kafka source exposes it; the offline log keeps the same columns in Parquet.
ENVELOPE = schema("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                   "timestampType INT")

# What a producer hands to the broker: the event time travels as epoch milliseconds.
OUTGOING = schema("topic STRING, key BINARY, value BINARY, timestamp_ms BIGINT")


def on_topics(topics: dict[str, str], feeds: tuple[Feed, ...] = FEEDS) -> list[Feed]:
    """The feeds with their topics renamed (usual topic → topic in use); topics not named stay as they are."""
    return [replace(f, topic=topics.get(f.topic, f.topic)) for f in feeds]


def feed(topic_or_name: str) -> Feed:
    """Look a feed up by topic (`vehicle_data`) or short name (`vehicle`)."""
    if topic_or_name in BY_TOPIC:
        return BY_TOPIC[topic_or_name]
    for f in FEEDS:
        if f.name == topic_or_name:
            return f
    raise KeyError(f"unknown feed {topic_or_name!r}; known topics: {', '.join(TOPICS)}")
