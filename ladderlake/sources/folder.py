"""Reading the standard tables from one folder of Parquet files (``{folder}/{name}.parquet``).

The raw tables are read with their declared schemas, so a file written with
different physical types is cast (or fails) at the scan rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_matches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_MATCH_SCHEMA).parquet(table_path(folder, "raw_matches"))


def roster_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.ROSTER_SCHEMA).parquet(table_path(folder, "roster_snapshots"))


def ladder_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ladder_docs")


def identity_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "identity_docs")


def history_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_pages")


def match_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_docs")
