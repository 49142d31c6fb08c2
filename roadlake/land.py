"""Command that lands the five feeds continuously: `spark-submit roadlake/land.py` or `python -m roadlake.land`.

It runs until it is stopped or a feed fails, and goes on from its checkpoints when started again.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from roadlake.feeds import TOPICS, on_topics
from roadlake.session import build_session
from roadlake.sources.transport import KafkaTransport, ParquetLog
from roadlake.streaming.landing import ingest_feeds


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Land the five telemetry feeds from a broker or an offline log.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="addresses of the Kafka brokers, host:port separated by commas")
    source.add_argument("--log", help="folder of an offline message log")
    parser.add_argument("--lake", required=True, help="folder for landed tables and checkpoints")
    parser.add_argument("--topic", action="append", default=[], metavar="USUAL=NAME",
                        help=f"another name for one of {', '.join(TOPICS)}; may be repeated")
    parser.add_argument("--start", default="earliest", help="where new landings begin: earliest, latest or a time such as 2026-03-02T16:30 (UTC)")
    parser.add_argument("--once", action="store_true", help="stop when all messages sent so far have landed")
    chosen = parser.parse_args(arguments)
    topics = dict(pair.split("=", 1) for pair in chosen.topic)
    if unknown := set(topics) - set(TOPICS):
        parser.error(f"unknown topics: {', '.join(sorted(unknown))}")
    transport = KafkaTransport(chosen.brokers) if chosen.brokers else ParquetLog(chosen.log)
    start = chosen.start if chosen.start in ("earliest", "latest") else datetime.fromisoformat(chosen.start)
    ingest_feeds(build_session("roadlake-landing"), transport, chosen.lake, on_topics(topics), bounded=chosen.once, start=start)


if __name__ == "__main__":
    main()
