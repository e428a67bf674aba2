"""Response-table operators: split accepted from rejected, expire old documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.time import ntz

OK = 200


def mark_accepted(responses: DataFrame, status_col: str = "status") -> DataFrame:
    """Add ``accepted``: true for status exactly 200, false for anything else (NULL included)."""
    return responses.withColumn("accepted", F.coalesce(F.col(status_col) == OK, F.lit(False)))


def split_responses(responses: DataFrame, status_col: str = "status") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a response table; every row lands in exactly one."""
    marked = mark_accepted(responses, status_col)
    return (
        marked.where(F.col("accepted")).drop("accepted"),
        marked.where(~F.col("accepted")).drop("accepted"),
    )


def successful(responses: DataFrame, status_col: str = "status") -> DataFrame:
    """Only the status-200 rows."""
    return responses.where(F.col(status_col) == OK)


def unexpired(docs: DataFrame, as_of: dt.datetime, lifetime: dt.timedelta, time_col: str = "fetched_at") -> DataFrame:
    """Documents still inside their lifetime at ``as_of``: fetched strictly after
    ``as_of - lifetime``. One exactly as old as the lifetime has expired."""
    return docs.where(F.col(time_col) > ntz(as_of - lifetime))
