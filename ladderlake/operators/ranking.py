"""Most-frequent value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, group: Sequence[str], value: str, count_col: str = "games_played") -> DataFrame:
    """From per-(group, value) counts, keep each group's value with the greatest count.

    Ties go to the smallest value in code-point order (Spark compares strings by
    their UTF-8 bytes, which orders code points), so upper case sorts before
    lower case and labels differing only in case stay distinct.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
