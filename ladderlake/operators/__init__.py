"""Reusable DataFrame operators: latest-wins, most-frequent, lookups, responses, paging, unions."""

from ladderlake.operators.dedup import latest_per_key, latest_rows, latest_time, tie_order
from ladderlake.operators.history import assemble_histories, complete_histories, dated_histories, distinct_ids, newest_pages, parsed_pages
from ladderlake.operators.lookup import (
    fallback_lookup,
    fallback_lookup_as_of,
    hits_and_misses,
    mark_stored,
    newest_lookups,
)
from ladderlake.operators.ranking import most_frequent
from ladderlake.operators.responses import mark_accepted, split_responses, successful, unexpired
from ladderlake.operators.union import rank_batches, union_batches

__all__ = [
    "assemble_histories",
    "complete_histories",
    "dated_histories",
    "distinct_ids",
    "fallback_lookup",
    "fallback_lookup_as_of",
    "hits_and_misses",
    "latest_per_key",
    "latest_rows",
    "latest_time",
    "mark_accepted",
    "mark_stored",
    "most_frequent",
    "newest_lookups",
    "newest_pages",
    "parsed_pages",
    "rank_batches",
    "split_responses",
    "successful",
    "tie_order",
    "union_batches",
    "unexpired",
]
