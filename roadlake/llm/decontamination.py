"""Benchmark passages inside training documents, found also where words were replaced, dropped or inserted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import table
from roadlake.sources.tables import stored

# Shorter passages count only where they are the whole text.
SHORTEST = 8
# Longer passages are looked for in stretches of this many words, one beginning every STEP words and one at the end.
STRETCH, STEP = 20, 10
# A stretch is compared with as many words of the text, and this many more on either side.
MARGIN = 4
MIN_OVERLAP = 0.8
# Seeds that more stretches share are stock phrases; one more word of the stretch has to be near.
STOCK = 8
BLOCK_SEEDS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case words of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def allowed_losses(words: int, min_overlap: float) -> int:
    """How many of a stretch's `words` words may be replaced or dropped."""
    return next(k for k in range(words, -1, -1) if (words - k) / words >= min_overlap)


def part_size(words: int, min_overlap: float) -> int:
    """Length of the parts a stretch is cut into: two more parts than it may lose words, so two stay as they are."""
    return words // (allowed_losses(words, min_overlap) + 2)


def _heads(texts: DataFrame, words: str, sizes: list[int]) -> DataFrame:
    """One row per run of `sizes` words: all columns of `texts`, the run's first word number `at` and its hash `head`."""
    windows = F.greatest(F.size(words) - min(sizes) + 1, F.lit(0))
    zipped = F.arrays_zip(*(F.slice(words, i + 1, windows).alias(f"w{i}") for i in range(max(sizes))))
    rows = texts.select("*", F.posexplode(zipped).alias("at", "window"))
    hashes = (F.xxhash64(F.lit(size), *(F.col(f"window.w{i}") for i in range(size))) for size in sizes)
    return rows.select(*texts.columns, "at", F.explode(F.array(*hashes)).alias("head"))


def _seed(words: str, at: Column, gap: Column, size: Column) -> Column:
    """Hash of the second part that a mask keeps: `size` words after the first part at `at` and `gap` ignored words."""
    return F.xxhash64("head", F.slice(words, at + size + gap + 1, size))


def _stretches(benchmark: DataFrame) -> DataFrame:
    """The passages cut into stretches: `item_id`, the words `stretch`, their number `n` and a `stretch_key`."""
    passages = (benchmark.select(F.col("item_id"), tokens(F.col("text")).alias("passage")).where(F.size("passage") >= SHORTEST)
                .groupBy("passage").agg(F.min("item_id").alias("item_id")))
    last = F.greatest(F.size("passage") - STRETCH, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(STEP)), F.array(last)))
    return (passages.select("item_id", "passage", F.explode(starts).alias("start"))
            .select("item_id", F.slice("passage", F.col("start") + 1, STRETCH).alias("stretch"), F.xxhash64("passage", "start").alias("stretch_key"))
            .withColumn("n", F.size("stretch")))


def _known_seeds(stretches: DataFrame, sizes: dict[int, int], losses: dict[int, int]) -> DataFrame:
    """Every pair of parts of every stretch, as `head` (first part), `size`, `seed` (both), `stretch_key`, the first part's
    word number `offset`, whether the seed is `stock`, and the `link` to look up: the seed, or for stock phrases the seed
    with one of the stretch's rarest other words. There is one more such word than a stretch may lose."""
    size, lost = (F.element_at(F.create_map(*(F.lit(x) for pair in of.items() for x in pair)), F.col("n")) for of in (sizes, losses))
    cut = stretches.withColumn("size", size).withColumn("lost", lost)
    firsts = cut.select("*", F.explode(F.sequence(F.lit(0), F.col("lost"))).alias("part")).withColumn("offset", F.col("part") * F.col("size"))
    pairs = (firsts.withColumn("head", F.element_at(F.create_map(*(x for s in sorted(set(sizes.values())) for x in (
                F.lit(s), F.xxhash64(F.lit(s), *(F.get("stretch", F.col("offset") + i) for i in range(s)))))), F.col("size")))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("lost") - F.col("part"))).alias("between"))
             .withColumn("gap", F.col("between") * F.col("size")).withColumn("seed", _seed("stretch", F.col("offset"), F.col("gap"), F.col("size"))))
    seeds = stored(pairs.select("head", "size", "seed", "stretch_key", "offset", "gap", "lost", "stretch"), "passage_seeds")
    often = seeds.groupBy("seed").count().where(F.col("count") > STOCK).select("seed")
    columns = ["head", "size", "seed", "stretch_key", "offset"]
    rare = seeds.join(often, "seed", "left_anti").select(*columns, F.lit(False).alias("stock"), F.col("seed").alias("link"))
    uses = stretches.select(F.explode("stretch").alias("word")).groupBy("word").count()
    second = F.col("offset") + F.col("size") + F.col("gap")
    others = (seeds.join(often, "seed", "left_semi").select("*", F.posexplode("stretch").alias("at", "word"))
              .where(~F.col("at").between(F.col("offset"), F.col("offset") + F.col("size") - 1) & ~F.col("at").between(second, second + F.col("size") - 1))
              .join(uses, "word").groupBy(*columns, "gap", "lost").agg(F.array_sort(F.collect_list(F.struct("count", "at", "word"))).alias("others")))
    narrowed = others.select(*columns, F.lit(True).alias("stock"), F.explode(F.slice("others", F.lit(1), F.col("lost") + 1)).alias("other"))
    return stored(rare.union(narrowed.select(*columns, "stock", F.xxhash64("seed", "other.word"))).distinct(), "passage_links")


def _common_words(stretch: Column, n: Column, region: Column) -> Column:
    """Length of the longest common subsequence of `stretch` (`n` words, 62 at most) and `region`.

    The bits of a number stand for the words of the stretch, and those that are 0 in the end were matched; each word of
    the region updates all of them at once (Hyyrö's bit-parallel recurrence)."""
    full = F.call_function("shiftleft", F.lit(1).cast("long"), n) - 1
    places = F.transform(region, lambda word: F.aggregate(
        stretch, F.struct(F.lit(0).cast("long").alias("bits"), F.lit(1).cast("long").alias("bit")),
        lambda seen, own: F.struct(F.when(own == word, seen.bits.bitwiseOR(seen.bit)).otherwise(seen.bits).alias("bits"), (seen.bit * 2).alias("bit")),
        lambda seen: seen.bits))
    left = F.aggregate(places, full, lambda v, m: (v + v.bitwiseAND(m)).bitwiseOR(v.bitwiseAND(F.bitwise_not(m))).bitwiseAND(full))
    return n - F.bit_count(left)


def find_passages(texts: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Find the texts that hold a passage of `benchmark` (item_id, text), or a long part of one, words changed or not.

    A text holds a passage if at least `min_overlap` (0.5 or more) of the words of one of its stretches stand there in the
    same order, with at most a few others between them. Passages of up to STRETCH words are one stretch; of longer ones,
    STRETCH + STEP - 1 words in a row always hold a whole stretch. Returns `key`, `item_id` and `overlap`, the share for
    the best stretch, one row per key and passage; rows that share a key count as one text. Case, punctuation and white
    space do not count. Passages under SHORTEST words are found only where they are the whole text; NULL and empty texts
    hold none; equal passages count once, under their smallest item_id. Other columns of `texts` are not used.

    Texts and stretches are joined on spaced seeds: masks that keep two parts of a few words each and ignore the words
    between them. A stretch has two more parts than it may lose words, so some mask fits whichever words were replaced,
    dropped or inserted, up to that many in all. A hit fixes where the stretch would lie, and the text is compared there.
    Texts are read where they lie: the seeds come to them, broadcast in blocks of about BLOCK_SEEDS, with one pass each.
    """
    if min_overlap < 0.5:
        raise ValueError("min_overlap has to be 0.5 or more")
    stretches = stored(_stretches(benchmark), "stretches")
    losses = {n: allowed_losses(n, min_overlap) for n in range(SHORTEST, STRETCH + 1)}
    parts = {n: part_size(n, min_overlap) for n in losses}
    used = [r["n"] for r in stretches.select("n").distinct().collect()] or [STRETCH]
    sizes = sorted({parts[n] for n in used})
    widest = max(parts[n] * losses[n] for n in used) + MARGIN
    known = _known_seeds(stretches, parts, losses)
    blocks = 1 + known.count() // BLOCK_SEEDS

    split = texts.select(F.col(key).alias("key"), tokens(F.col(text)).alias("words"))
    runs = _heads(split, "words", sizes)
    masks = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(widest)), lambda gap: _seed("words", F.col("at"), gap, F.col("size"))))
    around = F.slice("words", F.greatest(F.col("at") - STRETCH - MARGIN, F.lit(0)) + 1, 2 * (STRETCH + MARGIN))
    links = F.when(F.col("stock"), F.transform(F.array_distinct(around), lambda word: F.xxhash64("seed", word))).otherwise(F.array("seed"))
    region = F.slice("words", F.greatest(F.col("at") - F.col("offset") - MARGIN, F.lit(0)) + 1, F.col("n") + 2 * MARGIN)
    # Few hits share enough different words to be worth the comparison in order.
    likely = F.size(F.array_intersect("stretch", region)) >= F.size(F.array_distinct("stretch")) - F.floor(F.col("n") * (1 - min_overlap) + 1e-9)
    overlap = F.when(likely, _common_words(F.col("stretch"), F.col("n"), region) / F.col("n"))
    found = []
    for block in range(blocks):
        in_block = F.pmod("stretch_key", F.lit(blocks)) == block
        some = known.where(in_block)
        hits = (runs.join(F.broadcast(some.select("head", "size").distinct()), "head")
                .select("key", "words", "at", F.explode(masks).alias("seed"))
                .join(F.broadcast(some.select("seed", "stock").distinct()), "seed")
                .select("key", "words", "at", F.explode(links).alias("link"))
                .join(F.broadcast(some.select("link", "stretch_key", "offset").distinct()), "link"))
        found.append(hits.join(F.broadcast(stretches.where(in_block)), "stretch_key")
                     .select("key", "item_id", overlap.alias("overlap")).where(F.col("overlap") >= min_overlap))
    short = (benchmark.select("item_id", tokens(F.col("text")).alias("words")).where(F.size("words").between(1, SHORTEST - 1))
             .groupBy("words").agg(F.min("item_id").alias("item_id")))
    found.append(split.where(F.size("words").between(1, SHORTEST - 1)).join(short, "words").select("key", "item_id", F.lit(1.0).alias("overlap")))
    return reduce(DataFrame.union, found).groupBy(F.col("key").alias(key), "item_id").agg(F.max("overlap").alias("overlap"))


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark passage: one row per document and passage, with the share of equal words."""
    return find_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """`docs` without the documents that hold a benchmark passage (see `find_passages`); NULL texts stay."""
    keyed = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    leaks = stored(find_passages(keyed, benchmark, "text_key", min_overlap=min_overlap).select("text_key").distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs[text]) == leaks.text_key, "left_anti")
