"""Helpers the training-data operators share: session settings, row numbers, word arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.session import configure
from roadlake.sources.tables import read_table, stored

# Words are runs of anything but ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"

# Texts reach hundreds of kilobytes, so fewer rows than usual go to a Python worker at a time.
TEXT_ROWS_PER_BATCH = "500"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One input table, read with the settings the text jobs rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)
    return read_table(spark, tables, name)


def renamed(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """`df` with columns c0, c1, ..., so that none clashes with those a job adds, and the new name of each old one."""
    names = {name: f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def restored(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of `df` that `names` lists (see `renamed`), under their old names."""
    return df.select(*names.values()).toDF(*names)


def numbered(df: DataFrame, name: str, job: str) -> DataFrame:
    """`df` stored with a unique row number in the column `name`. The number is fixed by the write, so it names a
    row even where ids are NULL or repeat."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), job)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, WORD_BREAK))).otherwise(0).cast("long")
