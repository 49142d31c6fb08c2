"""Tables as Parquet: those a job is given, one file or folder each inside a folder, and those it keeps between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.session import run_folder
from roadlake.sources.transport import ParquetLog, log_in_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def broker_log(folder: str) -> ParquetLog:
    """The `feed_messages` broker log kept in the tables folder."""
    return log_in_folder(folder, "feed_messages")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared work folder and read it back. Later steps then start from
    these files, whatever executors are lost, and do not repeat the work before them."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
