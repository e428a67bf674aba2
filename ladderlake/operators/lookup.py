"""Keyed lookups: fallback identity resolution and stored/not-stored splits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.functions.time import ntz
from ladderlake.operators.dedup import latest_per_key
from ladderlake.operators.responses import successful


def newest_lookups(
    lookups: DataFrame,
    as_of: dt.datetime | None = None,
    by_col: str = "lookup_by",
    value_col: str = "lookup_value",
    time_col: str = "fetched_at",
    id_col: str = "lookup_id",
) -> DataFrame:
    """The newest status-200 answer per (lookup_by, lookup_value), optionally only
    those fetched not after ``as_of``; ties on time go to the smallest id."""
    ok = successful(lookups)
    if as_of is not None:
        ok = ok.where(F.col(time_col) <= ntz(as_of))
    return latest_per_key(ok, [by_col, value_col], time_col, [F.col(id_col).asc_nulls_last()])


def fallback_lookup(
    entries: DataFrame,
    name_col: str,
    id_col: str,
    answers: DataFrame,
    result: Column,
    by_col: str = "lookup_by",
    value_col: str = "lookup_value",
) -> DataFrame:
    """Attach ``identity`` (the whole ``result`` struct of the chosen answer) and
    ``matched_by`` to each entry: the answer looked up by name when one exists,
    else the one looked up by id, else NULL.

    ``answers`` must already hold one answer per (lookup_by, lookup_value), e.g.
    from ``newest_lookups``. The name answer wins with no check that its id
    agrees. Two equi-joins; the answers are never mixed field by field.
    """
    by_name = answers.where(F.col(by_col) == "name").select(
        F.col(value_col).alias("__name"), result.alias("__by_name")
    )
    by_id = answers.where(F.col(by_col) == "id").select(F.col(value_col).alias("__id"), result.alias("__by_id"))
    joined = entries.join(by_name, entries[name_col] == by_name["__name"], "left").join(
        by_id, entries[id_col] == by_id["__id"], "left"
    )
    return joined.select(
        *[entries[c] for c in entries.columns],
        F.when(F.col("__by_name").isNotNull(), F.lit("name"))
        .when(F.col("__by_id").isNotNull(), F.lit("id"))
        .alias("matched_by"),
        F.coalesce(F.col("__by_name"), F.col("__by_id")).alias("identity"),
    )


def fallback_lookup_as_of(
    entries: DataFrame,
    name_col: str,
    id_col: str,
    time_col: str,
    lookups: DataFrame,
    result: Column,
    by_col: str = "lookup_by",
    value_col: str = "lookup_value",
    lookup_time_col: str = "fetched_at",
    lookup_id_col: str = "lookup_id",
) -> DataFrame:
    """Like ``fallback_lookup``, but each entry sees only status-200 answers fetched
    not after its own ``time_col`` (an as-of lookup), newest first.

    Answers and askers of one name (or id) are sorted by time together, and each
    asker takes the last answer before it, so the work grows with their number
    however often a player is loaded or looked up.
    """
    ok = successful(lookups)

    def last_answer(kind: str, entry_col: str) -> DataFrame:
        found = F.struct(F.lit(kind).alias("matched_by"), result.alias("identity"))
        answers = ok.where(F.col(by_col) == kind).select(
            F.col(value_col).alias("__value"), F.col(lookup_time_col).alias("__at"), F.lit(False).alias("__asks"), F.col(lookup_id_col).alias("__id"), found.alias("__found")
        )
        askers = entries.select(F.col(entry_col).alias("__value"), F.col(time_col).alias("__at"), F.lit(True).alias("__asks")).distinct()
        # Of answers of one instant, the one with the smallest id comes last and so counts.
        so_far = Window.partitionBy("__value").orderBy("__at", "__asks", F.col("__id").desc_nulls_first())
        carried = answers.unionByName(askers, allowMissingColumns=True).where("__value IS NOT NULL AND __at IS NOT NULL")
        carried = carried.withColumn("__found", F.last("__found", ignorenulls=True).over(so_far)).where("__asks")
        return carried.select(F.col("__value").alias(f"__{kind}"), F.col("__at").alias(f"__{kind}_at"), F.col("__found").alias(f"__by_{kind}"))

    by_name, by_id = last_answer("name", name_col), last_answer("id", id_col)
    joined = entries.join(by_name, (entries[name_col] == by_name["__name"]) & (entries[time_col] == by_name["__name_at"]), "left")
    joined = joined.join(by_id, (entries[id_col] == by_id["__id"]) & (entries[time_col] == by_id["__id_at"]), "left")
    best = F.coalesce("__by_name", "__by_id")
    return joined.select(*[entries[c] for c in entries.columns], best["matched_by"].alias("matched_by"), best["identity"].alias("identity"))


def mark_stored(wanted: DataFrame, stored: DataFrame, keys: Sequence[str], flag: str = "stored") -> DataFrame:
    """Each wanted row with ``flag`` true when its key is in ``stored``.

    One left join against the distinct stored keys, so repeated stored copies do
    not multiply wanted rows.
    """
    present = stored.select(*keys).distinct().withColumn(flag, F.lit(True))
    return wanted.join(present, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def hits_and_misses(wanted: DataFrame, stored: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(already stored, still to fetch) halves of ``wanted``: a semi-join and an anti-join."""
    return wanted.join(stored, list(keys), "left_semi"), wanted.join(stored, list(keys), "left_anti")
