"""Document, history and load queries agree with their reference SQL on the standard tables."""

import pytest

from frames import assert_same, duck
from ladderlake import runs
from ladderlake.plans import ingest_sql as q

CASES = [
    (runs.ladder_scan, q.LADDER_ENTRIES_SQL),
    (runs.enrich_identity, q.ENRICHED_ENTRIES_SQL),
    (runs.roster_transform, q.ROSTER_ROWS_SQL),
    (runs.identity_fallback, q.IDENTITY_CHOICE_SQL),
    (runs.successful_responses, q.ACCEPTED_RESPONSES_SQL),
    (runs.unexpired_documents, q.UNEXPIRED_DOCUMENTS_SQL),
    (runs.history_requests, q.HISTORY_REQUESTS_SQL),
    (runs.lake_scan, q.PAGE_ID_LISTS_SQL),
    (runs.distinct_match_ids, q.HISTORY_IDS_SQL),
    (runs.history_scan, q.ASSEMBLED_HISTORIES_SQL),
    (runs.lake_hits_misses, q.STORED_OR_MISSING_SQL),
    (runs.lake_latest_documents, q.NEWEST_GOOD_DOCUMENTS_SQL),
    (runs.history_window_gaps, q.WINDOW_GAPS_SQL),
    (runs.time_to_epoch_seconds, q.WINDOW_BOUNDS_SQL),
    (runs.lake_keys, q.STORE_KEYS_SQL),
    (runs.match_rejects, q.REJECTED_DOCUMENTS_SQL),
    (runs.flatten_participants, q.FLATTENED_PARTICIPANTS_SQL),
    (runs.participant_rows, q.PARTICIPANT_ROWS_SQL),
    (runs.epoch_millis_to_time, q.MATCH_TIMES_SQL),
    (runs.json_fields, q.NESTED_FIELDS_SQL),
    (runs.derived_measures, q.DERIVED_MEASURES_SQL),
    (runs.ingest_counts, q.LOAD_REPORT_SQL),
    (runs.schema_contract, q.TYPE_REPORT_SQL),
    (runs.per_minute_rates, q.PER_MINUTE_RATES_SQL),
    (runs.hour_of_day, q.HOUR_OF_DAY_SQL),
    (runs.union_batches, q.LOAD_RANKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, scale_dir, job, sql):
    assert_same(job(spark, scale_dir), duck(scale_dir), sql)


def test_roster_stream_matches_reference(spark, scale_dir):
    from ladderlake import streaming

    assert_same(streaming.stream_roster_snapshots(spark, scale_dir), duck(scale_dir), q.STREAMED_ROSTER_SQL)


def test_participant_stream_matches_reference(spark, scale_dir):
    from ladderlake import streaming

    assert_same(streaming.stream_match_facts(spark, scale_dir), duck(scale_dir), q.NEWEST_USABLE_FACTS_SQL)
