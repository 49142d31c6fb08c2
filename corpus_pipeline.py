"""From raw documents to training shards: quality filter, near-duplicates, benchmark leaks, source mix, shards.

Each stage takes (spark, docs, tables folder) and returns what it keeps, with the columns of `documents`; the last
adds the shard and the place in it. `run` writes every stage's result to the shared work folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm import quality
from roadlake.llm.common import table
from roadlake.llm.decontamination import without_leaks
from roadlake.llm.mixing import mixed
from roadlake.llm.sharding import assign_shards
from roadlake.llm.simhash import keep_one_of_each
from roadlake.sources.tables import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. It learns from the labelled ones among `docs`."""
    return quality.keep_good(docs, quality.fit_on_labels(docs, table(spark, tables, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_leaks(docs, table(spark, tables, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take of each source what its target asks for, in training order; a document taken twice has two rows."""
    return mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Spread the documents over shards of equal row counts."""
    return assign_shards(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_passages", without_benchmark_passages),
    ("source_mix", mixed_by_source),
    ("shards", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` of a tables folder."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
