"""A ten-row worked example of the three marts, checked by hand."""

import datetime as dt

import pytest

from ladderlake import schemas
from ladderlake.plans import marts

T1 = dt.datetime(2024, 2, 1)
T2 = dt.datetime(2024, 2, 2)


def _raw_row(puuid, match, start, minutes, lane, champ, kills, deaths, assists, cs, gold, dmg, stamp):
    return (
        puuid, "s" + puuid, "n" + puuid, match, start - dt.timedelta(seconds=30), start, float(minutes), champ,
        kills, deaths, assists, 1.0, lane, dmg, 0.0, 100, gold, 0.0, True, cs, 10, 0.0, False, stamp,
    )


@pytest.fixture
def raw(spark):
    d = dt.datetime
    rows = [
        _raw_row("A", "M1", d(2023, 3, 28, 2, 10), 20, "MID", "c1", 4, 2, 6, 160, 8000, 10000, T1),
        _raw_row("A", "M1", d(2023, 3, 28, 2, 10), 20, "MID", "c1", 5, 2, 6, 160, 8000, 10000, T2),
        _raw_row("B", "M1", d(2023, 3, 28, 2, 10), 20, "TOP", "c2", 1, 5, 2, 120, 6000, 8000, T1),
        _raw_row("B", "M1", d(2023, 3, 28, 2, 10), 20, "", "c2", 9, 5, 2, 120, 6000, 8000, T2),
        _raw_row("A", "M2", d(2023, 3, 29, 2, 50), 40, "MID", "c3", 9, 4, 10, 400, 20000, 40000, T2),
        _raw_row("D", "M2", d(2023, 3, 29, 2, 50), 40, "TOP", "c2", 3, 7, 4, 280, 14000, 24000, T2),
        _raw_row("A", "M3", d(2023, 3, 29, 14, 0), 30, "TOP", "c3", 2, 3, 1, 210, 9000, 15000, T2),
        _raw_row("B", "M3", d(2023, 3, 29, 14, 0), 30, "JG", "c1", 6, 1, 8, 150, 12000, 18000, T2),
        _raw_row("A", "M4", d(2023, 3, 29, 14, 40), 3, "", "c1", 0, 0, 0, 0, 500, 0, T2),
        _raw_row("C", "M4", d(2023, 3, 29, 14, 40), 3, None, "c2", 0, 0, 0, 0, 500, 0, T2),
    ]
    return spark.createDataFrame(rows, schemas.RAW_MATCH_SCHEMA)


@pytest.fixture
def roster(spark):
    def row(puuid, wins, losses, stamp):
        rate = wins / (wins + losses) if wins + losses else float("nan")
        return ("s" + puuid, "n" + puuid, 100, wins, losses, puuid, 30, rate, wins + losses, "L", "Q", stamp)

    rows = [row("A", 59, 40, T1), row("B", 29, 10, T1), row("D", 20, 20, T1),
            row("A", 60, 40, T2), row("B", 30, 10, T2), row("C", 0, 0, T2)]
    return spark.createDataFrame(rows, schemas.ROSTER_SCHEMA)


def test_clean_matches_keep_older_valid_copy(raw):
    got = {(r.summoner_puuid, r.match_id, r.kills) for r in marts.clean_matches(raw).collect()}
    assert got == {("A", "M1", 5), ("B", "M1", 1), ("A", "M2", 9), ("D", "M2", 3), ("A", "M3", 2), ("B", "M3", 6)}


def test_game_statistics(raw):
    rows = marts.game_statistics(marts.clean_matches(raw)).collect()
    got = [
        (r.game_start_hour, r.lane, r.avg_kills, r.avg_deaths, r.avg_assists, r.avg_game_length,
         r.avg_cs_min, r.avg_gold_min, r.avg_dmg_min, r.games_played)
        for r in rows
    ]
    assert got == [
        (2, "MID", 7.0, 3.0, 8.0, 30.0, 9.0, 450.0, 750.0, 2),
        (2, "TOP", 2.0, 6.0, 3.0, 30.0, 6.5, 325.0, 500.0, 2),
        (14, "JG", 6.0, 1.0, 8.0, 30.0, 5.0, 400.0, 600.0, 1),
        (14, "TOP", 2.0, 3.0, 1.0, 30.0, 7.0, 300.0, 500.0, 1),
    ]


def test_player_profiles(raw, roster):
    rows = marts.player_profiles(roster, marts.clean_matches(raw)).collect()
    got = sorted((r.puuid, r.lane, r.wins, r.losses, r.win_rate, r.champion, r.games_played_with_champion) for r in rows)
    assert got == [("A", "MID", 60, 40, 0.6, "c3", 2), ("B", "JG", 30, 10, 0.75, "c1", 1)]


def test_repeated_roster_row_doubles_counts(spark, raw, roster):
    doubled = roster.unionByName(roster.where("summonerPuuid = 'A' AND retriveTime = '2024-02-02'"))
    rows = marts.player_profiles(doubled, marts.clean_matches(raw)).where("puuid = 'A'").collect()
    assert [(r.champion, r.games_played_with_champion) for r in rows] == [("c3", 4), ("c3", 4)]


def test_newer_league_hides_older_one(spark, raw, roster):
    later = spark.createDataFrame(
        [("sD", "nD", 1, 20, 20, "D", 30, 0.5, 40, "OTHER", "Q", dt.datetime(2024, 2, 3))], schemas.ROSTER_SCHEMA
    )
    rows = marts.player_profiles(roster.unionByName(later), marts.clean_matches(raw)).collect()
    assert [r.puuid for r in rows] == ["D"]


def test_games_per_hour_sums_to_distinct_matches(raw):
    clean = marts.clean_matches(raw)
    total = sum(r.games_played for r in marts.games_per_hour(clean).collect())
    assert total == clean.select("match_id").distinct().count()


def test_zero_length_game_counts_only_outside_rates(spark, raw):
    extra = spark.createDataFrame(
        [_raw_row("E", "M9", dt.datetime(2023, 3, 28, 2, 30), 0, "MID", "c1", 1, 1, 1, 50, 100, 100, T1)],
        schemas.RAW_MATCH_SCHEMA,
    )
    stats = marts.hourly_lane_averages(marts.clean_matches(raw.unionByName(extra)))
    row = stats.where("game_start_hour = 2 AND lane = 'MID'").first()
    assert row.avg_cs_min == 9.0
    assert row.avg_kills == pytest.approx(5.0)


def test_result_does_not_depend_on_partitioning(raw):
    a = sorted(marts.clean_matches(raw).collect())
    b = sorted(marts.clean_matches(raw.repartition(7).orderBy("kills")).collect())
    assert a == b


def test_hour_of_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 1, 23, 59, 59, 999000),), (dt.datetime(2024, 1, 2, 0, 0, 0),)], "t timestamp_ntz"
        )
        from ladderlake.functions import hour_of_day

        assert [r.h for r in df.select(hour_of_day("t").alias("h")).collect()] == [23, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
