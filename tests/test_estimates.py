"""Queries without reference SQL, checked against exact brute-force answers."""

from pyspark.sql import functions as F

from frames import data_dir
from ladderlake import runs
from ladderlake.sources import folder as tables


def test_approx_distinct_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r.game_start_hour: r for r in runs.approx_distinct_matches(spark, folder).collect()}
    raw = tables.raw_matches(spark, folder)
    exact = raw.groupBy(F.hour("game_start_time").alias("h")).agg(
        F.countDistinct("match_id").alias("m"), F.countDistinct("summoner_puuid").alias("p")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        for est, true in ((got[r.h].approx_matches, r.m), (got[r.h].approx_players, r.p)):
            limit = 5 if true < 100 else 0.05 * true
            assert abs(est - true) <= limit, (r.h, est, true)


def test_run_clock_is_one_day_before_each_load(spark):
    folder = data_dir("sf0.001")
    rows = runs.run_clock(spark, folder).collect()
    stamps = {r.retriveTime for r in tables.roster_snapshots(spark, folder).select("retriveTime").distinct().collect()}
    assert {r.run_time for r in rows} == stamps
    assert all((r.run_time - r.window_start).total_seconds() == 86400 for r in rows)
