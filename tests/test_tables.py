"""Partitioned tables: round trips, once-only appends, merges, pruning, and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ladderlake import runs, schemas
from ladderlake.plans import marts
from ladderlake.session import new_folder
from ladderlake.sources import folder as tables
from ladderlake.sources import tables as layout


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_append_by_day_doubles_on_repeat(spark, small):
    roster = tables.roster_snapshots(spark, small)
    path = new_folder(spark, "t-day")
    layout.append_by_day(roster, path)
    layout.append_by_day(roster, path)
    back = layout.read_roster_table(spark, path)
    assert back.count() == 2 * roster.count()
    assert back.where(F.col("snapshot_day") != F.to_date("retriveTime")).count() == 0
    assert os.path.isdir(path.removeprefix("file:")) and any(
        d.startswith("snapshot_day=") for d in os.listdir(path.removeprefix("file:"))
    )


def test_hour_table_files_are_sorted_by_lane_and_champion(spark, small):
    path = new_folder(spark, "t-hour")
    layout.append_by_hour_clustered(tables.raw_matches(spark, small), path)
    back = layout.read_match_table(spark, path)
    assert back.where(F.col("start_hour") != F.date_trunc("hour", "game_start_time").cast("timestamp_ntz")).count() == 0
    files = back.select(F.input_file_name().alias("f"), "lane", "champion", F.monotonically_increasing_id().alias("i"))
    for f, rows in _group_by_file(files.collect()).items():
        keys = [((r.lane is not None, r.lane or ""), r.champion) for r in sorted(rows, key=lambda r: r.i)]
        assert keys == sorted(keys), f


def _group_by_file(rows):
    out = {}
    for r in rows:
        out.setdefault(r.f, []).append(r)
    return out


def test_overwrite_twice_leaves_one_copy(spark, small):
    path = new_folder(spark, "t-mart")
    clean = marts.clean_matches(tables.raw_matches(spark, small))
    layout.overwrite_by_hour(clean, path)
    layout.overwrite_by_hour(clean, path)
    assert spark.read.parquet(path).count() == clean.count()


def test_time_range_scan_prunes_partitions(spark, small):
    path = new_folder(spark, "t-scan")
    raw = tables.raw_matches(spark, small)
    layout.append_by_hour_clustered(raw, path)
    start, end = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 12)
    scan = layout.read_match_table(spark, path, start, end)
    plan = _plan(scan)
    assert "PartitionFilters: [isnotnull(start_hour" in plan
    want = raw.where((F.col("game_start_time") >= F.lit(start)) & (F.col("game_start_time") < F.lit(end)))
    assert sorted(scan.drop("start_hour").collect()) == sorted(want.collect())


def test_snapshot_appended_once(spark, small):
    roster = tables.roster_snapshots(spark, small)
    path = new_folder(spark, "t-once")
    assert layout.append_snapshot_once(spark, roster, path) > 0
    assert layout.append_snapshot_once(spark, marts.current_roster(roster), path) == 0
    assert layout.read_roster_table(spark, path).count() == roster.count()


def test_merge_equals_full_rebuild(spark, small):
    raw = tables.raw_matches(spark, small)
    split = F.lit(dt.datetime(2026, 3, 15)).cast("timestamp_ntz")
    path = new_folder(spark, "t-merge")
    layout.overwrite_by_hour(marts.clean_matches(raw.where(F.col("retrieve_time") < split), keep_stamp=True), path)
    layout.merge_clean_matches(spark, path, raw.where(F.col("retrieve_time") >= split), new_folder(spark, "t-stage"))
    merged = layout.read_clean_matches(spark, path).select(*schemas.RAW_MATCH_COLUMNS)
    full = marts.clean_matches(raw, keep_stamp=True)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_mart_plans_stay_in_the_jvm_and_limit_before_shuffle(spark, small):
    for job in (runs.mart_matches, runs.mart_players, runs.mart_game_statistics):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(runs.mart_matches(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(runs.hour_of_day(spark, small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("ReadSchema: struct<match_id:string,game_start_time:timestamp_ntz>" in line for line in read)


def test_lane_filter_reaches_the_scan(spark, small):
    plan = _plan(runs.mart_matches(spark, small))
    assert "PushedFilters: [IsNotNull(lane), Not(EqualTo(lane,))]" in plan
