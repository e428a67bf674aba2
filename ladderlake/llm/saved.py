"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ladderlake.session import new_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and nothing before the write runs twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """Like ``saved``, but in buckets of ``column``: later joins on it do not shuffle these rows.

    ``df`` should come from a join or grouping on ``column``, so that each task
    writes few buckets. The catalog knows the table only until its plan is made.
    """
    spark = df.sparkSession
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", new_folder(spark, name)).bucketBy(buckets, column).sortBy(column).saveAsTable(table)
    out = spark.table(table)
    out.schema  # resolves the plan, which then reads the files without the catalog
    spark.sql(f"DROP TABLE {table}")  # of a table with a path of its own, the files stay
    return out


def slice_count(df: DataFrame, per_partition: int = 4) -> int:
    """How many slices to cut a space of hashes into: a multiple of the session's shuffle partitions,
    which operators of a cluster set by the size of their data."""
    return per_partition * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bound_batches(spark) -> None:
    """Hand rows to Python tasks a few megabytes at a time, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
