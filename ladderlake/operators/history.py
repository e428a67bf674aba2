"""Match-history paging: assemble page rows into complete id lists.

A history request is answered page by page at offsets 0, count, 2*count, ...
and ends at the first page shorter than ``count`` (an empty page included). A
request is complete only when every offset up to that page has a usable page;
a request that stopped on a failure yields no list at all, never a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.json import string_array
from ladderlake.operators.dedup import latest_per_key
from ladderlake.operators.responses import successful

REQUEST_KEY = ["puuid", "match_type", "start_time", "end_time", "count"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Status-200 page rows with ``match_ids`` decoded (NULL when the body is not an
    array of strings) and ``n_ids`` its length."""
    ok = successful(pages).withColumn("match_ids", string_array("payload"))
    return ok.withColumn("n_ids", F.when(F.col("match_ids").isNotNull(), F.size("match_ids")).cast("bigint"))


def newest_pages(pages: DataFrame) -> DataFrame:
    """Per (request, offset), the newest status-200 page; ties go to the smallest page_id."""
    return latest_per_key(parsed_pages(pages), [*REQUEST_KEY, "start"], "fetched_at", [F.col("page_id").asc()])


def assemble_histories(pages: DataFrame) -> DataFrame:
    """One row per request: ``complete``, ``pages`` used and the concatenated ``match_ids``."""
    return dated_histories(pages).drop("fetched_at")


def dated_histories(pages: DataFrame) -> DataFrame:
    """``assemble_histories`` with ``fetched_at``, when the last page used was fetched.

    Offsets that are not a multiple of ``count`` are not part of the paging and
    are ignored. The per-request grouping holds one small struct per page; the
    id lists themselves are only concatenated for the pages that count.
    """
    requests = pages.select(*REQUEST_KEY).distinct()
    page = newest_pages(pages).where((F.col("count") > 0) & (F.col("start") >= 0) & (F.col("start") % F.col("count") == 0))
    page = page.withColumn("idx", (F.col("start") / F.col("count")).cast("bigint"))
    grouped = page.groupBy(*REQUEST_KEY).agg(
        F.min(F.when(F.col("n_ids") < F.col("count"), F.col("idx"))).alias("last_idx"),
        F.collect_list(F.struct("idx", F.col("match_ids").alias("ids"), "fetched_at")).alias("parts"),
    )
    usable = F.filter("parts", lambda p: (p["idx"] <= F.col("last_idx")) & p["ids"].isNotNull())
    complete = F.col("last_idx").isNotNull() & (F.size(usable) == F.col("last_idx") + 1)
    ordered = F.transform(F.array_sort(usable), lambda p: p["ids"])
    assembled = grouped.select(
        *REQUEST_KEY,
        complete.alias("complete"),
        F.when(complete, F.col("last_idx") + 1).cast("bigint").alias("pages"),
        F.when(complete, F.flatten(ordered)).alias("match_ids"),
        F.when(complete, F.array_max(F.transform(usable, lambda p: p["fetched_at"]))).alias("fetched_at"),
    )
    out = requests.join(assembled, REQUEST_KEY, "left")
    return out.select(
        *REQUEST_KEY,
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        "pages",
        "match_ids",
        "fetched_at",
    )


def complete_histories(pages: DataFrame) -> DataFrame:
    return assemble_histories(pages).where(F.col("complete"))


def distinct_ids(lists: DataFrame, column: str = "match_ids", alias: str = "match_id") -> DataFrame:
    """Every id of every list, each once (an explode and a hash-aggregated distinct)."""
    return lists.select(F.explode(column).alias(alias)).distinct()
