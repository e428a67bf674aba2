"""The marts against plain loops over the rows of the standard tables."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from ladderlake import runs, streaming
from ladderlake.sources import folder as tables


def plain(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def newest(rows):
    """The row of each player and match that was loaded last; ties go to the least other values, nulls last."""
    best = {}
    for r in rows:
        ties = [(v is None, v if v is not None else 0) for k, v in r.asDict().items() if k not in ("summoner_puuid", "match_id", "retrieve_time")]
        key = r.summoner_puuid, r.match_id
        if key not in best or r.retrieve_time > best[key][0] or (r.retrieve_time == best[key][0] and ties < best[key][1]):
            best[key] = r.retrieve_time, ties, r
    return [r for *_, r in best.values()]


@pytest.fixture
def clean(spark, scale_dir):
    return newest(r for r in tables.raw_matches(spark, scale_dir).collect() if r.lane)


def test_clean_matches(spark, scale_dir, clean):
    got = runs.mart_matches(spark, scale_dir)
    want = Counter(plain(r[c] for c in got.columns) for r in clean)
    assert Counter(map(plain, got.collect())) == want


def test_player_profiles(spark, scale_dir, clean):
    roster = tables.roster_snapshots(spark, scale_dir).collect()
    last = max(r.retriveTime for r in roster if r.retriveTime)
    roster = [r for r in roster if r.retriveTime == last]
    times = Counter(r.summonerPuuid for r in roster)
    played = defaultdict(lambda: (Counter(), Counter()))
    for r in clean:
        played[r.summoner_puuid][0][r.lane] += 1
        played[r.summoner_puuid][1][r.champion] += 1
    first = lambda counts: min(counts.items(), key=lambda x: (-x[1], x[0].encode()))
    want = Counter()
    for r in roster:
        if r.summonerPuuid in played:
            lanes, champions = played[r.summonerPuuid]
            champion, games = first(champions)
            want[r.summonerPuuid, r.summonerName, first(lanes)[0], r.leaguePoints, champion, games * times[r.summonerPuuid]] += 1
    got = runs.mart_players(spark, scale_dir).select("puuid", "summonername", "lane", "lp", "champion", "games_played_with_champion")
    assert Counter(map(tuple, got.collect())) == want


def test_hourly_statistics(spark, scale_dir, clean):
    start = {}
    groups = defaultdict(list)
    for r in clean:
        start[r.match_id] = max(start.get(r.match_id, r.game_start_time), r.game_start_time)
        groups[r.game_start_time.hour, r.lane].append(r)
    matches = Counter(t.hour for t in start.values())
    got = runs.mart_game_statistics(spark, scale_dir).collect()
    assert [(r.game_start_hour, r.lane) for r in got] == sorted(k for k in groups if k[0] in matches)
    for r in got:
        rows = groups[r.game_start_hour, r.lane]
        gold = [x.gold / x.duration_min for x in rows if x.duration_min and x.gold is not None]
        assert r.games_played == matches[r.game_start_hour]
        assert r.avg_kills == pytest.approx(fmean(x.kills for x in rows if x.kills is not None))
        assert r.avg_gold_min == pytest.approx(fmean(gold))


def test_stream_reads_a_table_of_part_files(spark, tmp_path):
    from frames import data_dir

    raw = tables.raw_matches(spark, data_dir("sf0.001"))
    raw.repartition(3).write.parquet(f"{tmp_path}/raw_matches.parquet")
    got, want = streaming.stream_clean_matches(spark, str(tmp_path)), runs.mart_matches(spark, data_dir("sf0.001"))
    assert got.count() == want.count() > 0
    assert got.select(want.columns).exceptAll(want).count() == 0
