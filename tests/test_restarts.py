"""Loads that run twice, merges that empty an hour, and values of unexpected types. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ladderlake import runs, schemas
from ladderlake.operators.lookup import fallback_lookup_as_of
from ladderlake.operators.union import rank_batches
from ladderlake.plans import ingest, marts
from ladderlake.session import new_folder
from ladderlake.sources import folder as tables
from ladderlake.sources import tables as layout
from ladderlake.sources.documents import ladder_entries
from ladderlake.streaming.sinks import refresh_hourly_statistics

from frames import data_dir

T = dt.datetime(2026, 3, 5, 12, 0)


def _match_rows(spark, *rows):
    """Raw match rows from (player, match, start, lane, load time); other columns are NULL."""
    df = spark.createDataFrame(rows, "summoner_puuid string, match_id string, game_start_time timestamp_ntz, lane string, retrieve_time timestamp_ntz")
    return schemas.conform(df, schemas.RAW_MATCH_SCHEMA)


def test_merge_replaces_an_hour_that_lost_all_its_rows(spark):
    hour = dt.timedelta(hours=1)
    first = _match_rows(spark, ("p", "m", T, "TOP", T), ("q", "n", None, "TOP", T))
    second = _match_rows(spark, ("p", "m", T + 2 * hour, "TOP", T + hour), ("q", "n", T, "MIDDLE", T + hour))
    third = _match_rows(spark, ("q", "n", T + 2 * hour, "MIDDLE", T + 2 * hour))
    path, stats = new_folder(spark, "t-move"), new_folder(spark, "t-move-stats")
    for batch in (first, second, third):
        touched = layout.merge_clean_matches(spark, path, batch, new_folder(spark, "t-move-stage"))
        refresh_hourly_statistics(spark, path, touched, stats)
    merged = layout.read_clean_matches(spark, path).select(*schemas.RAW_MATCH_COLUMNS)
    full = marts.clean_matches(first.union(second).union(third), keep_stamp=True)
    assert sorted(merged.collect(), key=str) == sorted(full.collect(), key=str)
    assert [tuple(r) for r in spark.read.parquet(f"{stats}/statistics").select("game_start_hour", "lane", "games_played").collect()] == [
        (14, "MIDDLE", 2),
        (14, "TOP", 2),
    ]


def test_merge_reads_only_the_hours_of_its_matches(spark):
    """A match in two hours counts once, in the later; a merge touches its hours and no others."""
    hour = dt.timedelta(hours=1)
    path, stats = new_folder(spark, "t-hours"), new_folder(spark, "t-hours-stats")
    rows = [("p", "m", T, "TOP", T), ("q", "m", T + 3 * hour, "TOP", T), ("p", "n", T, "TOP", T), ("p", "o", T + 7 * hour, "TOP", T)]
    layout.overwrite_by_hour(_match_rows(spark, *rows), path)  # a table without an index yet
    changes = [("r", "n", T + hour, "TOP", T + hour)], [("r", "n", T, "TOP", T + 2 * hour)]
    want = [{T, T + hour}, {T, T + hour}]
    for new, hours in zip(changes, want):
        batch = _match_rows(spark, *new)
        assert set(layout.merge_clean_matches(spark, path, batch, new_folder(spark, "t-hours-stage"))) == hours
        refresh_hourly_statistics(spark, path, sorted(hours | {T + 7 * hour, T + 3 * hour}) if new is changes[0] else sorted(hours), stats)
        rows += new
        clean = marts.clean_matches(_match_rows(spark, *rows))
        games = {r.game_start_hour: r.games_played for r in spark.read.parquet(f"{stats}/statistics").collect()}
        starts = {r.game_start_hour: r.games_played for r in marts.game_statistics(clean).collect()}
        assert games == starts
    plan = layout.hours_of_matches(spark, path, batch)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [(part" in plan or "PartitionFilters: [part" in plan, plan


def test_second_match_load_adds_nothing(spark):
    folder = data_dir("sf0.001")
    root = new_folder(spark, "t-twice")
    names = ["raw", "histories", "rejects"]

    def load():
        pages, docs = tables.history_pages(spark, folder), tables.match_docs(spark, folder)
        docs = docs.unionByName(docs.withColumn("status", F.lit(500).cast("long")))
        result = ingest.run_match_load(pages, docs, T, *[f"{root}/{n}" for n in names])
        return result, {n: sorted(map(str, spark.read.parquet(f"{root}/{n}").collect())) for n in names}

    first, stored = load()
    again, after = load()
    assert stored == after and all(stored.values())
    assert first.rows.count() == again.rows.count() == len(stored["raw"])
    total = first.report.first()["history_ids"]
    assert first.ids_per_player.agg(F.sum("history_ids")).first()[0] == total


def test_listed_id_without_document_is_rejected(spark):
    pages = spark.createDataFrame(
        [(1, "p", "ranked", 0, 9, 0, 100, 200, T, '["gone"]')],
        "page_id long, puuid string, match_type string, start_time long, end_time long, start long, count long, status long, fetched_at timestamp_ntz, payload string",
    )
    docs = spark.createDataFrame([], "doc_id long, match_id string, status long, fetched_at timestamp_ntz, payload string")
    root = new_folder(spark, "t-gone")
    result = ingest.run_match_load(pages, docs, T, f"{root}/raw", f"{root}/histories", f"{root}/rejects")
    assert result.rows.count() == 0
    assert [(r["match_id"], r["reason"]) for r in spark.read.parquet(f"{root}/rejects").collect()] == [("gone", "no_document")]


def _ladder(spark, *entries):
    rows = [(1, "L", "Q", 200, T, json.dumps({"entries": entries}))]
    return spark.createDataFrame(rows, "fetch_id long, league string, queue string, status long, fetched_at timestamp_ntz, payload string")


def test_ladder_text_of_another_json_type_is_null(spark):
    docs = _ladder(spark, {"summonerId": 7, "summonerName": {"a": 1}, "wins": 3}, {"summonerId": "7", "summonerName": 'a "b" ', "rank": None})
    got = [tuple(r) for r in ladder_entries(docs).select("summonerId", "summonerName", "wins", "rank").collect()]
    assert got == [(None, None, 3, None), ("7", 'a "b" ', None, None)]


def test_roster_load_without_a_ladder_is_empty(spark):
    identities = spark.createDataFrame([], "lookup_id long, lookup_by string, lookup_value string, status long, fetched_at timestamp_ntz, payload string")
    load = ingest.run_roster_load(_ladder(spark), identities, "other", "Q", T, new_folder(spark, "t-none"))
    assert load.rows.columns == schemas.ROSTER_COLUMNS and load.rows.count() == 0 and not load.appended


def test_lookup_as_of_resolves_entries_without_a_name_or_an_id(spark):
    entries = spark.createDataFrame([("n", None, T), (None, "i", T), ("x", "i", T), ("n", "i", T), (None, None, T)], "name string, id string, at timestamp_ntz")
    hour = dt.timedelta(hours=1)
    answers = [(1, "name", "n", 200, T - hour, "old"), (2, "name", "n", 200, T, "new"), (3, "name", "n", 200, T + hour, "late"),
               (4, "id", "i", 200, T, "by id"), (5, "id", "i", 200, T, "tie")]
    lookups = spark.createDataFrame(answers, "lookup_id long, lookup_by string, lookup_value string, status long, fetched_at timestamp_ntz, payload string")
    got = fallback_lookup_as_of(entries, "name", "id", "at", lookups, F.struct("payload"))
    found = {(r["name"], r["id"]): (r["matched_by"], r["identity"] and r["identity"]["payload"]) for r in got.collect()}
    assert found == {
        ("n", None): ("name", "new"), (None, "i"): ("id", "by id"), ("x", "i"): ("id", "by id"), ("n", "i"): ("name", "new"), (None, None): (None, None),
    }


def test_contract_report_fails_the_job(spark):
    good = spark.createDataFrame([("1",), (None,)], "n string")
    schemas.require_contract(schemas.type_violations(good, {"n": "bigint"}))
    for declared in ({"n": "bigint", "gone": "string"}, {"n": "boolean"}):
        bad = spark.createDataFrame([("7x",)], "n string")
        with pytest.raises(schemas.SchemaContractError):
            schemas.require_contract(schemas.type_violations(bad, declared))


def test_batch_ranks_run_on_over_days(spark):
    stamps = [T, T, T + dt.timedelta(hours=1), T + dt.timedelta(days=1), T + dt.timedelta(days=3), None]
    rows = spark.createDataFrame([(s,) for s in stamps], "at timestamp_ntz")
    assert [r["batch_rank"] for r in rank_batches(rows, "at").orderBy(F.col("at").asc_nulls_last()).collect()] == [1, 1, 2, 3, 4, None]


def test_profiles_read_only_the_rosters_matches(spark):
    folder = data_dir("sf0.001")
    roster, raw = tables.roster_snapshots(spark, folder), tables.raw_matches(spark, folder)
    whole = marts.player_profiles(roster, marts.clean_matches(raw))
    assert sorted(map(str, runs.mart_players(spark, folder).collect())) == sorted(map(str, whole.collect()))
