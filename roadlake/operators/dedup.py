"""Removing redelivered copies of a record: the broker delivers at least once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.feeds import Feed
from roadlake.operators.decode import decode_feed

DELIVERY_ORDER = ("partition", "offset")


def first_delivered(rows: DataFrame, key: str = "id", order: Sequence[str] = DELIVERY_ORDER,
                    drop_order: bool = True, partition_by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL `key` (within each `partition_by` group, such as the topic): the copy that comes
    first in `order`. Rows with a NULL key are dropped.

    One shuffle on the key. Record ids are nearly unique, so no key is hot; Spark turns the rank filter into a
    per-partition group limit before the shuffle.
    """
    ranked = (rows.filter(F.col(key).isNotNull())
              .withColumn("_copy", F.row_number().over(Window.partitionBy(*partition_by, key).orderBy(*order))))
    out = ranked.filter(F.col("_copy") == 1).drop("_copy")
    return out.drop(*order) if drop_order else out


def clean_feed(messages: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """A feed decoded from the broker log with redelivered copies removed (first delivered copy wins)."""
    decoded = decode_feed(messages, feed, keep=(*DELIVERY_ORDER, *keep))
    return first_delivered(decoded)


def clean_feeds(messages: DataFrame, feeds: Sequence[Feed], fields: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Several feeds decoded and deduplicated from one scan of the log, keyed by topic.

    Each message is decoded against its own feed's schema into a shared row of the feeds' columns (a name
    means the same type in every feed), copies are removed in one shuffle keyed by (topic, id), and the
    result is written once to the session's checkpoint folder, so each feed is then read from the narrow
    decoded rows rather than from the raw log again. `fields` names the columns to decode beside the id; without it
    all are decoded and stored.
    """
    from pyspark.sql import types as T

    from roadlake.functions.payload import computed_once, parse_payload, payload_text

    columns: dict[str, T.DataType] = {}
    for f in feeds:
        for field in f.schema.fields:
            if not fields or field.name in ("id", *fields):
                columns.setdefault(field.name, field.dataType)
    text = F.col("_text")
    rows = (messages.filter(F.col("topic").isin([f.topic for f in feeds]))
            .select("topic", *DELIVERY_ORDER, payload_text(F.col("value")).alias("_text")))
    shared = []
    for f in feeds:
        decoded = parse_payload(text, T.StructType([x for x in f.schema.fields if x.name in columns]))
        shared.append(F.when(F.col("topic") == f.topic, F.struct(*[
            (decoded[name] if name in f.columns else F.lit(None).cast(kind)).alias(name)
            for name, kind in columns.items()])))
    flat = rows.select("topic", *DELIVERY_ORDER, computed_once(F.coalesce(*shared)).alias("_row")).select(
        "topic", *DELIVERY_ORDER, "_row.*")
    unique = first_delivered(flat, partition_by=("topic",)).checkpoint()
    return {f.topic: unique.filter(F.col("topic") == f.topic).select(*[c for c in f.columns if c in columns]) for f in feeds}
