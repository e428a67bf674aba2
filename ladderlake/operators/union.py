"""Concatenation of load batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping every repeat (no distinct)."""
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b), batches)


def rank_batches(rows: DataFrame, batch_col: str, rank_col: str = "batch_rank") -> DataFrame:
    """Add the dense rank of each row's batch stamp (1 = earliest).

    The distinct stamps are ranked within their day, and each day starts from the
    number of stamps before it. So only one row per day meets in a single task,
    however many stamps there are. Rows without a stamp have no rank.
    """
    day = F.to_date(batch_col).alias("__day")
    stamps = rows.where(F.col(batch_col).isNotNull()).select(batch_col, day).distinct()
    earlier = F.sum("__n").over(Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1))
    days = stamps.groupBy("__day").agg(F.count(F.lit(1)).alias("__n")).select("__day", F.coalesce(earlier, F.lit(0)).alias("__before"))
    in_day = F.row_number().over(Window.partitionBy("__day").orderBy(batch_col))
    ranked = stamps.join(days, "__day").select(batch_col, (F.col("__before") + in_day).cast("bigint").alias(rank_col))
    return rows.join(ranked, batch_col, "left").select(*rows.columns, rank_col)
