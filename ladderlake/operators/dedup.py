"""Latest-wins reduction operators.

``latest_per_key`` is a top-1-per-group window. Spark rewrites ``row_number() = 1``
into a ``WindowGroupLimit`` that also runs *before* the shuffle, so each map task
keeps only its best row per key; a key repeated in a large share of the input
(an identical load appended many times) therefore cannot pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def tie_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last ordering over the remaining columns in table order.

    Used to make a latest-wins choice deterministic when the time column ties:
    identical rows collapse to one and the winner never depends on partitioning.
    """
    return [_col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``time_col``.

    Ties on the time are broken by ``tie_breakers`` (default: every other column
    ascending, NULLs last), so the result is the same under any row order.
    """
    ties = list(tie_breakers) if tie_breakers is not None else tie_order(df, [*keys, time_col])
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(_col(time_col).desc_nulls_last(), *ties)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_rows(df: DataFrame, time_col: str) -> DataFrame:
    """All rows whose ``time_col`` equals the single greatest value of the whole table.

    The maximum is an uncorrelated scalar subquery (one partial aggregate per
    task); the filter then streams over the table with no shuffle.
    """
    latest = df.agg(F.max(_col(time_col))).scalar()
    return df.where(_col(time_col) == latest)


def latest_time(df: DataFrame, time_col: str, alias: str = "latest") -> DataFrame:
    """One row with the greatest ``time_col`` of the table."""
    return df.agg(F.max(_col(time_col)).alias(alias))
