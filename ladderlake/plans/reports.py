"""Reports over the raw tables: what was covered, how the ladder moved, and what wins.

Ladder reports compare each roster load with the one before it in the same league
and queue. Each load's rows are read once: a row counts for its own load and, as the
earlier side, for the next one, and one aggregation brings both sides together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.functions.json import checked_texts, is_json_object, parse, text_value
from ladderlake.operators.responses import successful
from ladderlake.plans.marts import clean_matches
from ladderlake.sources.documents import decode_matches, reject_reason

LADDER = ["leauge", "queue"]


def match_coverage(histories: DataFrame, match_docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Every match id that a complete history lists or that has a document or rows, and whether to fetch it again.

    The three tables are reduced to one row per match and player, tagged and
    aggregated together, so no join multiplies or loses ids.
    """
    listed = histories.where("complete").select("puuid", F.explode("match_ids").alias("match_id")).distinct()
    docs = decode_matches(match_docs).select("match_id", F.when(reject_reason().isNull(), 2).otherwise(1).alias("document"))
    players = raw.groupBy("match_id", "summoner_puuid").agg(F.max((F.coalesce("lane", F.lit("")) != "").cast("int")).alias("clean"))
    tagged = (
        listed.select("match_id", F.col("puuid").isNotNull().cast("int").alias("listed"))
        .unionByName(docs, allowMissingColumns=True)
        .unionByName(players.select("match_id", F.col("summoner_puuid").isNotNull().cast("int").alias("loaded"), "clean"), allowMissingColumns=True)
    )

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    found = tagged.where("match_id IS NOT NULL").groupBy("match_id").agg(
        total("listed").alias("listed_by"), F.max("document").alias("best"), total("loaded").alias("loaded_players"), total("clean").alias("clean_players")
    )
    document = F.when(F.col("best") == 2, "usable").when(F.col("best") == 1, "rejected").otherwise("none")
    return found.select(
        "match_id", "listed_by", document.alias("document"), "loaded_players", "clean_players", ((F.col("listed_by") > 0) & (document != "usable")).alias("fetch_again")
    )


def identity_renames(identity_docs: DataFrame) -> DataFrame:
    """Each change of a player's name from one successful lookup to the next, with the times of both."""
    schema = checked_texts(schemas.IDENTITY_PAYLOAD_SCHEMA)
    docs = successful(identity_docs).where(is_json_object("payload")).select("fetched_at", parse("payload", schema).alias("doc"))
    names = docs.select(text_value("doc.puuid").alias("puuid"), text_value("doc.name").alias("new_name"), F.col("fetched_at").alias("new_time"))
    names = names.where("puuid IS NOT NULL AND new_name IS NOT NULL")
    before = Window.partitionBy("puuid").orderBy("new_time", "new_name")
    pairs = names.withColumns({"old_name": F.lag("new_name").over(before), "old_time": F.lag("new_time").over(before)})
    return pairs.where("old_name != new_name").select("puuid", "old_name", "new_name", "old_time", "new_time")


def load_times(roster: DataFrame) -> DataFrame:
    """One row per roster load with the time of the load before it and after it in the same league and queue."""
    times = roster.select(*LADDER, "retriveTime").distinct()
    order = Window.partitionBy(*LADDER).orderBy("retriveTime")
    return times.withColumns({"previous_time": F.lag("retriveTime").over(order), "next_time": F.lead("retriveTime").over(order)})


def _sides(standings: DataFrame, roster: DataFrame) -> DataFrame:
    """``standings`` (one row per load and player) once for their own load and once, as ``earlier``, for the next."""
    same = [standings[c].eqNullSafe(F.col(f"__{c}")) for c in [*LADDER, "retriveTime"]]
    times = load_times(roster).withColumnsRenamed({c: f"__{c}" for c in [*LADDER, "retriveTime"]})
    dated = standings.join(times, same)
    own = F.struct(F.col("retriveTime").alias("load_time"), "previous_time", F.lit(False).alias("earlier"))
    following = F.struct(F.col("next_time").alias("load_time"), F.col("retriveTime").alias("previous_time"), F.lit(True).alias("earlier"))
    sides = dated.select(*standings.columns, F.inline(F.array(own, following)))
    return sides.where("load_time IS NOT NULL AND previous_time IS NOT NULL")


def roster_churn(roster: DataFrame) -> DataFrame:
    """Who joined, left or stayed between consecutive loads of a league, and how their rank changed.

    Players with equal points share a rank; one without points has none.
    """
    points = roster.groupBy(*LADDER, "retriveTime", "summonerPuuid").agg(F.max("leaguePoints").alias("points"))
    above = Window.partitionBy(*LADDER, "retriveTime").orderBy(F.col("points").desc_nulls_last())
    ranked = points.withColumn("rank", F.when(F.col("points").isNotNull(), F.rank().over(above)).cast("bigint")).drop("points")
    both = _sides(ranked, roster).groupBy(*LADDER, "load_time", F.col("summonerPuuid").alias("puuid"), "previous_time").agg(
        F.bool_or("earlier").alias("was"),
        F.bool_or(~F.col("earlier")).alias("is"),
        F.max(F.when(F.col("earlier"), F.col("rank"))).alias("previous_rank"),
        F.max(F.when(~F.col("earlier"), F.col("rank"))).alias("rank"),
    )
    change = F.when(F.col("was") & F.col("is"), "stayed").when(F.col("is"), "joined").otherwise("left")
    return both.select(
        *LADDER, "load_time", "puuid", "previous_time", change.alias("change"), "previous_rank", "rank", (F.col("previous_rank") - F.col("rank")).alias("rank_change")
    )


def ladder_progress(roster: DataFrame, raw: DataFrame) -> DataFrame:
    """What each player gained between consecutive loads, beside the games recorded in between.

    Games are matched to the days of each period first, so a player's games are
    compared only with the periods they can lie in.
    """
    figures = {"leaguePoints": "lp_change", "totalGames": "ladder_games", "wins": "ladder_wins"}
    best = roster.groupBy(*LADDER, "retriveTime", "summonerPuuid").agg(*[F.max(c).alias(c) for c in figures])
    both = _sides(best, roster).groupBy(*LADDER, "load_time", F.col("summonerPuuid").alias("puuid"), "previous_time").agg(
        F.count("*").alias("sides"),
        *[(F.max(F.when(~F.col("earlier"), F.col(c))) - F.max(F.when(F.col("earlier"), F.col(c)))).alias(name) for c, name in figures.items()],
    )
    periods = both.where("sides = 2").drop("sides")
    games = clean_matches(raw).select(
        F.col("summoner_puuid").alias("puuid"), F.to_date("game_start_time").alias("day"), "game_start_time", F.col("win").cast("int").alias("win")
    )
    days = periods.withColumn("day", F.explode(F.sequence(F.to_date("previous_time"), F.to_date("load_time"))))
    within = (F.col("game_start_time") >= F.col("previous_time")) & (F.col("game_start_time") < F.col("load_time"))
    counted = days.join(games, ["puuid", "day"], "left").groupBy(periods.columns).agg(
        F.count_if(within).alias("recorded_games"), F.coalesce(F.sum(F.when(within, F.col("win"))), F.lit(0)).cast("bigint").alias("recorded_wins")
    )
    return counted.select(*LADDER, "load_time", "puuid", "previous_time", *figures.values(), "recorded_games", "recorded_wins")


def early_game_trend(raw: DataFrame, until_hour: int = 8) -> DataFrame:
    """Surrender rates of games started before and after ``until_hour``, over all days up to each date.

    Matches are counted per day first; the running totals then read one row a day.
    """
    matches = clean_matches(raw).groupBy("match_id").agg(F.max("game_start_time").alias("start"), F.coalesce(F.bool_or("surrender"), F.lit(False)).alias("given_up"))
    early = F.hour("start") < until_hour
    daily = matches.where("start IS NOT NULL").groupBy(F.to_date("start").alias("game_date")).agg(
        F.count_if(early).alias("early"), F.count_if(~early).alias("later"), F.count_if(early & F.col("given_up")).alias("early_up"), F.count_if(~early & F.col("given_up")).alias("later_up")
    )
    so_far = Window.orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select("game_date", *[F.sum(c).over(so_far).alias(c) for c in ("early", "later", "early_up", "later_up")])
    rates = totals.select(
        "game_date",
        F.col("early").alias("early_games"),
        F.col("later").alias("later_games"),
        F.try_divide("early_up", "early").alias("early_surrender_rate"),
        F.try_divide("later_up", "later").alias("later_surrender_rate"),
    )
    return rates.withColumn("rate_gap", F.col("early_surrender_rate") - F.col("later_surrender_rate"))


def _win_rates(games: DataFrame, keys: list[str]) -> DataFrame:
    counted = games.groupBy(*keys).agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    return counted.withColumn("win_rate", F.col("wins") / F.col("games"))


def champion_lane_matrix(raw: DataFrame) -> DataFrame:
    """Clean games, wins and win rate of each champion in each lane."""
    return _win_rates(clean_matches(raw), ["champion", "lane"])


def champion_matchups(raw: DataFrame) -> DataFrame:
    """How often each champion beat each opponent in its lane; every meeting counts from both sides.

    A match has a handful of players a lane, so the two sides of a lane are brought together in one row.
    """
    sides = clean_matches(raw).groupBy("match_id", "lane").agg(
        F.collect_list(F.when(F.col("win"), F.struct("champion"))).alias("won"), F.collect_list(F.when(~F.col("win"), F.struct("champion"))).alias("lost")
    )
    met = sides.select("lane", F.explode("won").alias("winner"), "lost").select("lane", "winner", F.explode("lost").alias("loser"))

    def side(champion: str, opponent: str, win: bool) -> Column:
        return F.struct(F.col(f"{champion}.champion").alias("champion"), F.col(f"{opponent}.champion").alias("opponent"), F.lit(win).alias("win"))

    both = met.select("lane", F.inline(F.array(side("winner", "loser", True), side("loser", "winner", False))))
    return _win_rates(both, ["lane", "champion", "opponent"])
