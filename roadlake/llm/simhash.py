"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlake.llm.common import numbered, renamed, restored, table
from roadlake.operators.components import connected_components
from roadlake.sources.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed number: a bit is set if it is set in over half the shingle hashes.
    Letters A to Z are lower-cased; a text with fewer words than a shingle is one shingle, one without words gives 0."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with the column `fingerprint` (signed long), replacing a column of that name."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", hashed(F.col(text)))


def _ball(value: Column, radius: int) -> Column:
    """All 64-bit values within `radius` bits of `value`."""
    masks = {0}
    for _ in range(radius):
        masks |= {m ^ (1 << i) for m in masks for i in range(64)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in masks)
    return F.transform(F.array(*map(F.lit, signed)), lambda m: value.bitwiseXOR(m))


def group_fingerprints(docs: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Group the fingerprints of `docs` that are linked, directly or through others, by `max_bits` or fewer bits.

    Returns one row per distinct `fingerprint` with `component_id`, the smallest `doc_id` that carries a fingerprint
    of the group (NULL if all its ids are NULL). An empty table gives an empty result.

    Two fingerprints within an even distance 2r share a value within r bits of both. Each distinct fingerprint is
    therefore sent to every value in its ball of radius r (65 values for r = 1), and those that meet are linked. A
    meeting holds at most as many fingerprints as a ball, however many documents carry them. Linking each to the
    smallest one there keeps the group connected without listing all pairs; the links are then deduplicated and
    their distance verified.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: balls of half the distance have to meet")
    carried = stored(docs.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    at = Window.partitionBy("variant")
    links = (carried.select("fingerprint", F.explode(_ball(F.col("fingerprint"), max_bits // 2)).alias("variant"))
             .select("fingerprint", F.min("fingerprint").over(at).alias("smallest"))
             .where("fingerprint > smallest").distinct()
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("smallest"))) <= max_bits))
    groups = connected_components(links, "fingerprint", "smallest")
    rooted = stored(carried.join(groups, carried.fingerprint == groups.node, "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "roots")
    roots = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "roots")
    return rooted.join(roots, "root").select("fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and the smallest doc_id of its near-duplicate group."""
    docs = stored(with_fingerprint(table(spark, tables, "documents").select("doc_id", "text")).drop("text"), "simhash")
    groups = stored(group_fingerprints(docs), "groups")
    return docs.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row left of each near-duplicate group: that with the smallest id, NULL ids last; of equal ids,
    any one row. Columns stay as they are, whatever their names."""
    plain, names = renamed(docs)
    ident = names[doc_id]
    rows = numbered(with_fingerprint(plain, names[text], shingle), "row", "simhash")
    groups = stored(group_fingerprints(rows.select(F.col("row").alias("id"), "fingerprint"), "id", max_bits), "groups")
    first = (rows.select("row", ident, "fingerprint").join(groups, "fingerprint").groupBy("component_id")
             .agg(F.min(F.struct(F.col(ident).isNull().alias("unnamed"), F.col(ident), "row")).alias("first"))
             .select("first.row"))
    # The list of kept rows grows with the input, so it is merged with the texts and never broadcast.
    return restored(rows.join(stored(first, "kept").hint("merge"), "row", "left_semi"), names)
