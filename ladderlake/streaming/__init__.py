"""Structured Streaming versions of the loads and marts.

Each stream reads new files of a table folder, and a ``foreachBatch`` sink
applies the batch to a table with a newest-wins or once-per-load rule. Those
rules are idempotent, so a batch replayed after a failure leaves the same
table, and the checkpoint folder records which files were consumed, so a
restarted stream neither loses nor repeats input.
"""

from ladderlake.streaming.jobs import (
    stream_clean_matches,
    stream_hourly_statistics,
    stream_match_facts,
    stream_roster_snapshots,
)
from ladderlake.streaming.sinks import (
    clean_matches_stream,
    hourly_statistics_stream,
    match_facts_stream,
    roster_snapshots_stream,
)

__all__ = [
    "clean_matches_stream",
    "hourly_statistics_stream",
    "match_facts_stream",
    "roster_snapshots_stream",
    "stream_clean_matches",
    "stream_hourly_statistics",
    "stream_match_facts",
    "stream_roster_snapshots",
]
