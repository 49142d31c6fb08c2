"""Reconciling what devices sent with what landed, record by record, paired only by record id.

Both sides are reduced to (topic, id, fingerprint): the record's fields normalised the same way (location
as the number pair, times to the microsecond, NULL equal to NULL, NaN equal to NaN) and written as JSON text.
One grouping of both sides by (topic, id) then classifies every sent id and every landed row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.feeds import EMERGENCY, FEEDS, TOPICS, Feed
from roadlake.functions.geo import unpack_location
from roadlake.functions.payload import computed_once, is_object_text, payload_text
from roadlake.operators.encode import feed_fields
from roadlake.sources.tables import stored

STATUSES = ("matched", "duplicated", "changed", "missing", "unexpected")

# Buckets of ids per topic that are compared by checksum.
BUCKETS = 1 << 16

# Fields compared per feed: every schema field except the emergency snapshot, which the producer never sends.
IGNORED = {EMERGENCY.topic: {"snapshot"}}


def compared_fields(feed: Feed) -> list[str]:
    return [c for c in feed.columns if c != "id" and c not in IGNORED.get(feed.topic, set())]


def _canonical(name: str, col: Column, kind: str) -> list[Column]:
    if name == "location":
        return [col["lat"].cast("string"), col["lon"].cast("string")]
    if kind == "timestamp":
        return [F.unix_micros(col).cast("string")]
    return [col.cast("string")]


def _fingerprint(feed: Feed, value_of) -> Column:
    kinds = {f.name: f.dataType.simpleString() for f in feed.schema.fields}
    parts: list[Column] = []
    for name in compared_fields(feed):
        parts += _canonical(name, value_of(name), kinds[name])
    return F.sha2(F.to_json(F.array(*parts)), 256)  # descriptions and images are long; only digests are shuffled


def _feed_case(per_feed) -> Column:
    expr = None
    for f in FEEDS:
        expr = (F.when(F.col("topic") == f.topic, per_feed(f)) if expr is None
                else expr.when(F.col("topic") == f.topic, per_feed(f)))
    return expr


def landed_fingerprints(log: DataFrame) -> DataFrame:
    """(topic, id, fp) for every landed row of the five feeds, decoded as landing decodes them.

    Each payload is parsed once, against its own feed's schema, into a struct column; fields are read from it.
    """
    text = F.col("_text")
    rows = (log.filter(F.col("topic").isin(list(TOPICS))).select("topic", payload_text(F.col("value")).alias("_text"))
            .withColumn("_object", is_object_text(text)))
    for f in FEEDS:
        rows = rows.withColumn(f"_decoded_{f.name}", F.when((F.col("topic") == f.topic) & F.col("_object"),
                                                            F.from_json(text, f.schema)))

    def per_feed(f: Feed) -> Column:
        decoded = F.col(f"_decoded_{f.name}")

        def value_of(name: str) -> Column:
            if name == "location":
                lat, lon = unpack_location(decoded["location"])
                return F.struct(lat.alias("lat"), lon.alias("lon"))
            return decoded[name]
        return F.struct(decoded["id"].alias("id"), _fingerprint(f, value_of).alias("fp"))

    out = rows.select("topic", computed_once(_feed_case(per_feed)).alias("_r"))
    return out.select("topic", F.col("_r.id").alias("id"), F.col("_r.fp").alias("fp"))


def table_fingerprints(landed: dict[Feed, DataFrame]) -> DataFrame:
    """(topic, id, fp) for every row of landed feed tables."""
    def rows_of(feed: Feed, rows: DataFrame) -> DataFrame:
        def value_of(name: str) -> Column:
            if name == "location":
                lat, lon = unpack_location(F.col(name))
                return F.struct(lat.alias("lat"), lon.alias("lon"))
            return F.col(name)
        return rows.select(F.lit(feed.topic).alias("topic"), "id", _fingerprint(feed, value_of).alias("fp"))

    return reduce(DataFrame.unionByName, (rows_of(feed, rows) for feed, rows in landed.items()))


def sent_fingerprints(readings: DataFrame, reading_id: str = "reading_id") -> DataFrame:
    """(topic, id, fp) for the five records of every reading, as the producer encodes them."""
    records = []
    for f in FEEDS:
        built = dict(zip(f.wire_keys, feed_fields(f, reading_id)))

        def value_of(name: str, built=built) -> Column:
            if name == "location":
                both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                return F.struct(F.when(both, F.col("latitude")).alias("lat"), F.when(both, F.col("longitude")).alias("lon"))
            return built[name]
        records.append(F.struct(F.lit(f.topic).alias("topic"), built["id"].alias("id"), _fingerprint(f, value_of).alias("fp")))
    return readings.select(F.inline(F.array(*records)))


def reconcile_records(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per (topic, id) seen on either side: sent_copies, landed_copies and status.

    Both sides are stacked and grouped once by (topic, id), with partial aggregation before the shuffle: a
    sent id's copies all equal its record exactly when the smallest and largest landed fingerprint both equal
    the sent one. Landed rows with a NULL id form one unexpected group per topic; only counts and min/max are
    kept for it, combined per partition before the shuffle, so its size never matters.
    """
    side = F.col("_sent")
    stacked = (sent.select("topic", "id", "fp", F.lit(1).alias("_sent"))
               .unionByName(landed.select("topic", "id", "fp", F.lit(0).alias("_sent"))))
    landed_fp = F.when(side == 0, F.col("fp"))
    per = (stacked.groupBy("topic", "id")
           .agg(F.max("_sent").cast("long").alias("sent_copies"), F.count_if(side == 0).alias("landed_copies"),
                F.max(F.when(side == 1, F.col("fp"))).alias("_sent_fp"),
                F.min(landed_fp).alias("_low"), F.max(landed_fp).alias("_high")))
    sent_c, landed_c = F.col("sent_copies"), F.col("landed_copies")
    same = (F.col("_low") == F.col("_sent_fp")) & (F.col("_high") == F.col("_sent_fp"))
    status = (F.when(sent_c == 0, "unexpected").when(landed_c == 0, "missing")
              .when(~F.coalesce(same, F.lit(False)), "changed").when(landed_c == 1, "matched").otherwise("duplicated"))
    return per.select("topic", "id", "sent_copies", "landed_copies", status.alias("status"))


def in_unequal_buckets(sent: DataFrame, landed: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The records of both sides that may differ: those in buckets of ids whose count or checksums are unequal.

    Only one row per topic and bucket is shuffled to find them, so a clean landing is confirmed without pairing records.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_bucket")
    record = F.xxhash64("id", "fp")

    def sums(side: DataFrame) -> DataFrame:
        return side.groupBy("topic", bucket).agg(F.struct(F.count(F.lit(1)), F.bit_xor(record), F.sum(F.pmod(record, F.lit(1 << 31)))).alias("_sums"))

    both = sums(sent).unionByName(sums(landed)).groupBy("topic", "_bucket").agg(F.count(F.lit(1)).alias("_sides"), F.min("_sums").alias("_low"), F.max("_sums").alias("_high"))
    unequal = stored(both.where("_sides = 1 OR _low != _high").select("topic", "_bucket"), "unequal-buckets")
    # At most `buckets` rows per topic.
    return tuple(side.withColumn("_bucket", bucket).join(F.broadcast(unequal), ["topic", "_bucket"], "left_semi").drop("_bucket") for side in (sent, landed))


def reconcile_landing(records: DataFrame, spark_topics: DataFrame) -> DataFrame:
    """Per topic: sent, landed, and the count of each status (unexpected counts landed rows)."""
    counts = (records.groupBy("topic")
              .agg(F.sum("sent_copies").alias("sent"), F.sum("landed_copies").alias("landed"),
                   *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES[:-1]],
                   F.sum(F.when(F.col("status") == "unexpected", F.col("landed_copies")).otherwise(0))
                   .alias("unexpected")))
    out = spark_topics.join(counts, "topic", "left")
    return out.select("topic", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("sent", "landed", *STATUSES)])


def reconcile_details(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status") != "matched").select("topic", "id", "status", "sent_copies", "landed_copies")
