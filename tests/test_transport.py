"""Connector options: what the library asks of a Kafka cluster (no live broker is reachable in tests)."""

import json
from datetime import datetime

from roadlake.sources.lake import lake_target
from roadlake.sources.transport import KafkaTransport, ParquetLog, log_in_folder, offsets_spec


def test_kafka_reader_options_start_from_earliest():
    opts = KafkaTransport("broker:9092", min_partitions=64).reader_options("vehicle_data")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "vehicle_data",
                    "startingOffsets": "earliest", "failOnDataLoss": "true", "minPartitions": "64"}
    assert KafkaTransport("b:1").reader_options(None)["subscribePattern"] == ".*"
    assert KafkaTransport("b:1").reader_options(["a", "b"])["subscribe"] == "a,b"


def test_kafka_starts_at_a_time_or_at_offsets():
    opts = KafkaTransport("b:1").reader_options("a", datetime(2026, 3, 2, 16, 30))
    assert opts["startingTimestamp"] == "1772469000000" and "startingOffsets" not in opts
    assert json.loads(KafkaTransport("b:1").reader_options("a", {"a": {0: 7}})["startingOffsets"]) == {"a": {"0": 7}}


def test_replay_offsets_are_per_partition_json():
    assert json.loads(offsets_spec("weather_data", {0: 10, 1: 10}, "earliest")) == {"weather_data": {"0": 10, "1": 10}}
    assert offsets_spec("weather_data", None, "latest") == "latest"


def test_offline_log_and_lake_layout():
    assert log_in_folder("/t").options() == {"pathGlobFilter": "feed_messages.parquet"}
    assert ParquetLog("/x", max_files_per_trigger=2).options() == {}
    target = lake_target("s3a://bucket/lake/", "gps_data")
    assert (target.data, target.checkpoint) == ("s3a://bucket/lake/data/gps_data", "s3a://bucket/lake/checkpoints/gps_data")
