"""The three marts: clean match facts, current player profiles, hourly lane statistics.

Each function is a lazy DataFrame transformation; ``build_marts`` writes them.

Shape of the work at scale:

* clean matches: one shuffle of the raw facts on (player, match), reduced map
  side by the top-1 window limit;
* profiles: partial aggregation of clean rows per (player, lane) and
  (player, champion) before any join, so the shuffle carries counts, not rows;
  the roster enters only as a per-player multiplicity;
* statistics: aggregation to at most 24 x lanes rows, and a per-match max
  start time; the hourly counts table holds at most 24 rows, so broadcasting
  it is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.functions.measures import per_minute
from ladderlake.functions.time import hour_of_day
from ladderlake.operators.dedup import latest_per_key, latest_rows, latest_time, tie_order
from ladderlake.operators.ranking import most_frequent


# --- clean matches -------------------------------------------------------------------------

def valid_lane(raw: DataFrame) -> DataFrame:
    """Rows whose lane is neither NULL nor exactly ''. Lanes of spaces or unknown labels stay."""
    return raw.where(F.col("lane") != "")


def drop_audit_columns(raw: DataFrame) -> DataFrame:
    """The match columns without the ingestion stamp, in table order."""
    return raw.select(*[c for c in raw.columns if c != "retrieve_time"])


def newest_load(raw: DataFrame) -> DataFrame:
    """Newest ingestion of each (player, match); ties on ``retrieve_time`` go to the
    row that sorts first by the other columns in table order, ascending, NULLs last."""
    ties = tie_order(raw, [*schemas.MATCH_KEY, "retrieve_time"])
    return latest_per_key(raw, schemas.MATCH_KEY, "retrieve_time", ties)


def clean_matches(raw: DataFrame, keep_stamp: bool = False) -> DataFrame:
    """Clean per-participant facts: drop blank lanes first, then keep the newest load.

    The filter runs before the choice on purpose: when the newest copy of a row
    has a blank lane, an older copy with a valid lane survives.
    """
    kept = newest_load(valid_lane(raw))
    return kept if keep_stamp else drop_audit_columns(kept)


# --- player profiles -----------------------------------------------------------------------

def current_roster(roster: DataFrame) -> DataFrame:
    """All rows of the newest roster load: one table-wide latest stamp, whatever the league."""
    return latest_rows(roster, "retriveTime")


def latest_snapshot_time(roster: DataFrame) -> DataFrame:
    return latest_time(roster, "retriveTime")


def of_players(raw: DataFrame, current: DataFrame) -> DataFrame:
    """The raw match rows of the players in ``current``.

    The player is part of the key that picks the newest load, so taking these
    rows first gives the same clean rows and shuffles only what profiles need.
    """
    return raw.join(current.select(F.col("summonerPuuid").alias("summoner_puuid")).distinct(), "summoner_puuid", "left_semi").select(raw.columns)


def roster_matches(current: DataFrame, clean: DataFrame) -> DataFrame:
    """Pairs of a current roster row and a clean match row of the same player.

    A player listed k times in the roster pairs with each of their rows k times.
    """
    r = current.select(F.col("summonerPuuid").alias("puuid"))
    m = clean.select("summoner_puuid", "match_id", "lane", "champion")
    return r.join(m, r["puuid"] == m["summoner_puuid"], "inner").select("puuid", "match_id", "lane", "champion")


def _roster_multiplicity(current: DataFrame) -> DataFrame:
    return current.groupBy(F.col("summonerPuuid").alias("puuid")).agg(F.count(F.lit(1)).alias("__k"))


def games_per(current: DataFrame, clean: DataFrame, column: str) -> DataFrame:
    """Roster-match pairs counted per (player, ``column``).

    Equivalent to counting the pairs of ``roster_matches``, computed as
    (clean rows per player and value) x (roster rows per player): the large side
    is aggregated before the join, so only counts cross the network.
    """
    per = clean.groupBy(F.col("summoner_puuid").alias("puuid"), F.col(column)).agg(F.count(F.lit(1)).alias("__n"))
    k = _roster_multiplicity(current)
    return per.join(k, "puuid", "inner").select(
        "puuid", column, (F.col("__n") * F.col("__k")).cast("bigint").alias("games_played")
    )


def games_per_lane(current: DataFrame, clean: DataFrame) -> DataFrame:
    return games_per(current, clean, "lane")


def games_per_champion(current: DataFrame, clean: DataFrame) -> DataFrame:
    return games_per(current, clean, "champion")


def top_lane(per_lane: DataFrame) -> DataFrame:
    """Each player's most-played lane; ties go to the smallest lane label."""
    return most_frequent(per_lane, ["puuid"], "lane").select("puuid", "lane")


def top_champion(per_champion: DataFrame) -> DataFrame:
    """Each player's most-played champion and its count; ties go to the smallest label."""
    return most_frequent(per_champion, ["puuid"], "champion").select("puuid", "champion", "games_played")


def profile_join(current: DataFrame, lanes: DataFrame, champions: DataFrame) -> DataFrame:
    """Roster rows with their top lane and top champion, renamed to the nine profile columns.

    Roster rows whose player has no clean match drop out; repeated roster rows repeat.
    """
    r = current.alias("r")
    joined = r.join(lanes.alias("l"), F.col("r.summonerPuuid") == F.col("l.puuid"), "inner").join(
        champions.alias("c"), F.col("r.summonerPuuid") == F.col("c.puuid"), "inner"
    )
    return joined.select(
        F.col("r.summonerPuuid").alias("puuid"),
        F.col("r.summonerName").alias("summonername"),
        F.col("l.lane").alias("lane"),
        F.col("r.leaguePoints").alias("lp"),
        F.col("r.wins").alias("wins"),
        F.col("r.losses").alias("losses"),
        F.col("r.winRate").alias("win_rate"),
        F.col("c.champion").alias("champion"),
        F.col("c.games_played").alias("games_played_with_champion"),
    )


def player_profiles(roster: DataFrame, clean: DataFrame) -> DataFrame:
    """Current player profiles: ladder standing from the newest roster load, with the
    most-played lane and champion over all clean matches, chosen independently."""
    current = current_roster(roster)
    return profile_join(current, top_lane(games_per_lane(current, clean)), top_champion(games_per_champion(current, clean)))


# --- hourly statistics ---------------------------------------------------------------------

def hourly_lane_averages(clean: DataFrame) -> DataFrame:
    """Seven means per (hour of day, lane).

    The per-minute means are means of per-row ratios (not ratios of sums); a row
    with zero length gives no ratio and is left out of those three means only.
    """
    return (
        clean.select(
            hour_of_day("game_start_time").alias("game_start_hour"),
            "lane",
            "kills",
            "deaths",
            "assits",
            "duration_min",
            per_minute("cs", "duration_min").alias("cs_min"),
            per_minute("gold", "duration_min").alias("gold_min"),
            per_minute("damage_dealt", "duration_min").alias("dmg_min"),
        )
        .groupBy("game_start_hour", "lane")
        .agg(
            F.avg("kills").alias("avg_kills"),
            F.avg("deaths").alias("avg_deaths"),
            F.avg("assits").alias("avg_assists"),
            F.avg("duration_min").alias("avg_game_length"),
            F.avg("cs_min").alias("avg_cs_min"),
            F.avg("gold_min").alias("avg_gold_min"),
            F.avg("dmg_min").alias("avg_dmg_min"),
        )
    )


def match_start_hours(clean: DataFrame) -> DataFrame:
    """One row per match with the hour of day of its latest start time."""
    return clean.groupBy("match_id").agg(hour_of_day(F.max("game_start_time")).alias("game_start_hour"))


def games_per_hour(clean: DataFrame) -> DataFrame:
    """Distinct clean matches per hour of day (each match counted at its latest start)."""
    return match_start_hours(clean).groupBy("game_start_hour").agg(F.count(F.lit(1)).cast("bigint").alias("games_played"))


def hourly_join(averages: DataFrame, per_hour: DataFrame) -> DataFrame:
    """Attach each hour's match count to every lane row of that hour.

    ``per_hour`` has at most 24 rows (one per hour of day), so it is broadcast.
    """
    return averages.join(F.broadcast(per_hour), "game_start_hour", "inner").select(*schemas.GAME_STATISTICS_COLUMNS)


def hourly_sorted(stats: DataFrame) -> DataFrame:
    return stats.orderBy(F.col("game_start_hour").asc(), F.col("lane").asc())


def game_statistics(clean: DataFrame) -> DataFrame:
    """Performance by hour of day and lane over clean matches, ordered by hour then lane.

    ``games_played`` counts matches per hour over all lanes and repeats on every
    lane row of the hour, so it must not be summed across lanes.
    """
    return hourly_sorted(hourly_join(hourly_lane_averages(clean), games_per_hour(clean)))


# --- rebuild -----------------------------------------------------------------------------------

def build_marts(raw: DataFrame, roster: DataFrame, root: str) -> dict[str, str]:
    """Rebuild the three marts under ``root`` in dependency order, each replaced whole.

    The clean match mart is written first (partitioned by hour of game start)
    and read back, so profiles and statistics start from the stored table
    instead of repeating the dedup shuffle of the raw facts.
    """
    from ladderlake.sources.tables import MART_MATCH_TABLE_SCHEMA, overwrite_by_hour

    spark = raw.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in ("matches", "players", "game_statistics")}
    overwrite_by_hour(clean_matches(raw), paths["matches"])
    clean = spark.read.schema(MART_MATCH_TABLE_SCHEMA).parquet(paths["matches"]).drop("start_hour")
    player_profiles(roster, clean).write.mode("overwrite").parquet(paths["players"])
    game_statistics(clean).coalesce(1).write.mode("overwrite").parquet(paths["game_statistics"])
    return paths
