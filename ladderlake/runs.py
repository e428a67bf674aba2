"""Jobs over a folder holding the standard tables, one function per job.

Each function takes a ``SparkSession`` and the folder (``{folder}/{table}.parquet``)
and returns a lazy DataFrame; nothing is collected. Jobs that write tables put
them in a fresh folder under the cluster's shared ``spark.checkpoint.dir`` and
return the written table read back.

Parameters of the daily runs (league, queue, run instant, windows) are the
module-level constants below; the library functions they call take them as
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake import functions as fn
from ladderlake import operators as ops
from ladderlake import schemas
from ladderlake.functions.measures import creep_score, duration_minutes
from ladderlake.plans import ingest, marts, reports
from ladderlake.session import configure, new_folder
from ladderlake.sources import lake as store
from ladderlake.sources import tables as layout
from ladderlake.sources import folder as tables
from ladderlake.sources.documents import decode_matches, flatten_participants as flatten, ladder_entries

# --- marts and their parts -------------------------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.raw_matches(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return marts.clean_matches(_raw(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return marts.current_roster(tables.roster_snapshots(spark, folder))


def _roster_clean(spark: SparkSession, folder: str) -> DataFrame:
    return marts.clean_matches(marts.of_players(_raw(spark, folder), _current(spark, folder)))


def mart_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Clean per-participant match facts (blank lanes dropped, newest load per player and match)."""
    return _clean(spark, folder)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Newest ingestion of each (player, match), all 24 columns, no lane filter."""
    return marts.newest_load(_raw(spark, folder))


def valid_lane_filter(spark: SparkSession, folder: str) -> DataFrame:
    return marts.valid_lane(_raw(spark, folder))


def drop_audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    return marts.drop_audit_columns(_raw(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def latest_snapshot_time(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return marts.latest_snapshot_time(tables.roster_snapshots(spark, folder))


def roster_matches_join(spark: SparkSession, folder: str) -> DataFrame:
    return marts.roster_matches(_current(spark, folder), _roster_clean(spark, folder))


def games_per_lane(spark: SparkSession, folder: str) -> DataFrame:
    return marts.games_per_lane(_current(spark, folder), _roster_clean(spark, folder))


def games_per_champion(spark: SparkSession, folder: str) -> DataFrame:
    return marts.games_per_champion(_current(spark, folder), _roster_clean(spark, folder))


def top_lane(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_lane(games_per_lane(spark, folder))


def top_champion(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_champion(games_per_champion(spark, folder))


def profile_join(spark: SparkSession, folder: str) -> DataFrame:
    return marts.profile_join(_current(spark, folder), top_lane(spark, folder), top_champion(spark, folder))


def mart_players(spark: SparkSession, folder: str) -> DataFrame:
    """Current player profiles with most-played lane and champion."""
    configure(spark)
    return marts.player_profiles(tables.roster_snapshots(spark, folder), _roster_clean(spark, folder))


def hourly_lane_averages(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hourly_lane_averages(_clean(spark, folder))


def match_start_hours(spark: SparkSession, folder: str) -> DataFrame:
    return marts.match_start_hours(_clean(spark, folder))


def games_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return marts.games_per_hour(_clean(spark, folder))


def hourly_join(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return marts.hourly_join(marts.hourly_lane_averages(clean), marts.games_per_hour(clean))


def mart_game_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Performance by hour of day and lane over clean matches, in hour then lane order."""
    return marts.game_statistics(_clean(spark, folder))


def hourly_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hourly_sorted(hourly_join(spark, folder))


# --- documents to rows -------------------------------------------------------------------------

# Run parameters of the daily load these jobs replay.
RUN_AS_OF = dt.datetime(2026, 3, 31, 0, 10, 0)
LEAGUE = "CHALLENGER"
QUEUE = "RANKED_SOLO_5x5"
# Stamp given to participant rows built from stored documents.
MATCH_LOAD_AS_OF = dt.datetime(2026, 4, 10, 0, 0, 0)
# Document store lifetime and the instant it is judged at.
STORE_AS_OF = dt.datetime(2026, 6, 15, 0, 0, 0)
STORE_LIFETIME = dt.timedelta(days=100)
# The day-21 backfill window, as epoch seconds.
BACKFILL_WINDOW = (1772755200, 1774051200)


def ladder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per entry of every status-200 ladder response."""
    configure(spark)
    return ladder_entries(tables.ladder_docs(spark, folder))


def _entries_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return ladder_scan(spark, folder).where(F.col("fetched_at") <= F.lit(RUN_AS_OF).cast("timestamp_ntz"))


def enrich_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Ladder entries up to the run instant with puuid and level attached."""
    return ingest.enrich_identity(_entries_as_of(spark, folder), tables.identity_docs(spark, folder), RUN_AS_OF)


def roster_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved entries shaped into raw roster rows stamped with the run instant."""
    return ingest.roster_transform(enrich_identity(spark, folder), RUN_AS_OF)


def identity_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct ladder (name, id): the identity found by name, else by id."""
    return ingest.identity_fallback(ladder_scan(spark, folder), tables.identity_docs(spark, folder))


def successful_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Match responses with ``accepted`` = status exactly 200."""
    configure(spark)
    return ops.mark_accepted(tables.match_docs(spark, folder))


def unexpired_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored match responses still inside the store's 100-day lifetime."""
    configure(spark)
    return ops.unexpired(tables.match_docs(spark, folder), STORE_AS_OF, STORE_LIFETIME)


def history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One history request per current roster puuid for the 24 hours before the run."""
    return ingest.history_requests(_current(spark, folder), end=RUN_AS_OF)


def flatten_participants(spark: SparkSession, folder: str) -> DataFrame:
    """One row per participant of every parsed status-200 match response."""
    configure(spark)
    decoded = decode_matches(ops.successful(tables.match_docs(spark, folder))).where(F.col("well_formed"))
    return flatten(decoded, keep=("doc_id",))


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Type-contract report of the raw match table, one row per declared column.

    Fails with ``SchemaContractError`` when a column is missing or a value does not cast.
    """
    configure(spark)
    raw = spark.read.parquet(tables.table_path(folder, "raw_matches"))
    report = store.materialize(spark, schemas.type_violations(raw, schemas.DECLARED_MATCH_TYPES), "type-report")
    schemas.require_contract(report)
    return report


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Nested fields read from status-200 match payloads, and a pair encoded back."""
    configure(spark)
    docs = ops.successful(tables.match_docs(spark, folder))
    decoded = docs.withColumn("parsed", fn.is_well_formed("payload")).withColumn(
        "doc", F.when(F.col("parsed"), F.from_json("payload", schemas.MATCH_PAYLOAD_SCHEMA))
    )
    parts = F.col("doc.info.participants")
    return decoded.select(
        "doc_id",
        "parsed",
        F.col("doc.metadata.matchId").alias("match_id_field"),
        F.when(parts.isNotNull(), F.size(parts)).cast("bigint").alias("participants"),
        F.get(parts, 0).getField("challenges").getField("kda").alias("first_kda"),
        F.when(
            F.col("parsed"),
            fn.encode(("matchId", F.col("doc.metadata.matchId")), ("gameDuration", F.col("doc.info.gameDuration"))),
        ).alias("reencoded"),
    )


def match_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Match responses that cannot become participant rows, with the reason, as written to a rejects table."""
    configure(spark)
    path = new_folder(spark, "match-rejects")
    judged = ingest.judge_documents(tables.match_docs(spark, folder))
    ingest.write_rejects(judged.where("reason IS NOT NULL"), path, MATCH_LOAD_AS_OF)
    return spark.read.schema(ingest.REJECTS_TABLE_SCHEMA).parquet(path).select(*ingest.REJECT_COLUMNS)


def participant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checked participant rows of each match's newest usable document; the others go to a rejects table."""
    configure(spark)
    return ingest.load_participants(tables.match_docs(spark, folder), MATCH_LOAD_AS_OF, new_folder(spark, "match-rejects"))


def epoch_millis_to_time(spark: SparkSession, folder: str) -> DataFrame:
    """Match creation and start instants as UTC wall times with milliseconds."""
    configure(spark)
    decoded = decode_matches(ops.successful(tables.match_docs(spark, folder))).where(F.col("well_formed"))
    return decoded.select(
        "doc_id",
        "match_id",
        fn.epoch_millis_to_time(F.col("doc.info.gameCreation")).alias("creation_time"),
        fn.epoch_millis_to_time(F.col("doc.info.gameStartTimestamp")).alias("game_start_time"),
    )


def derived_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Duration and creeps per participant, total games and win rate per roster row."""
    configure(spark)
    decoded = decode_matches(ops.successful(tables.match_docs(spark, folder))).where(F.col("well_formed"))
    parts = decoded.select("doc_id", "match_id", "doc", F.explode("doc.info.participants").alias("p"))
    match_rows = parts.select(
        F.lit("match").alias("kind"),
        F.col("doc_id"),
        F.concat(F.col("match_id"), F.lit(":"), F.col("p.puuid")).alias("id"),
        duration_minutes(F.col("doc.info.gameDuration")).alias("duration_min"),
        creep_score(F.col("p.totalMinionsKilled"), F.col("p.neutralMinionsKilled")).alias("cs"),
        F.lit(None).cast("bigint").alias("total_games"),
        F.lit(None).cast("double").alias("win_rate"),
    )
    roster = tables.roster_snapshots(spark, folder)
    roster_rows = roster.select(
        F.lit("roster").alias("kind"),
        F.lit(None).cast("bigint").alias("doc_id"),
        F.col("summonerPuuid").alias("id"),
        F.lit(None).cast("double").alias("duration_min"),
        F.lit(None).cast("bigint").alias("cs"),
        fn.total_games("wins", "losses").alias("total_games"),
        fn.win_rate("wins", "losses").alias("win_rate"),
    )
    return match_rows.unionByName(roster_rows)


def per_minute_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Creeps, gold and damage per minute of each raw row, from the raw totals."""
    raw = _raw(spark, folder)
    return raw.select(
        "summoner_puuid",
        "match_id",
        fn.per_minute("cs", "duration_min").alias("cs_min"),
        fn.per_minute("gold", "duration_min").alias("gold_min"),
        fn.per_minute("damage_dealt", "duration_min").alias("dmg_min"),
    )


def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day of every raw row's start time."""
    raw = _raw(spark, folder)
    return raw.select("match_id", "game_start_time", fn.hour_of_day("game_start_time").alias("game_start_hour"))


def run_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster load's run instant and the instant one day before it (its history window start)."""
    configure(spark)
    runs = tables.roster_snapshots(spark, folder).select(F.col("retriveTime").alias("run_time")).distinct()
    return runs.select("run_time", F.timestamp_add("DAY", F.lit(-1), F.col("run_time")).alias("window_start"))


def lake_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Document-store keys of every identity, match and history request in the tables."""
    configure(spark)
    players = ladder_scan(spark, folder).select(
        F.lit("player").alias("kind"), fn.player_key("summonerName", "summonerId").alias("key")
    )
    matches = tables.match_docs(spark, folder).select(F.lit("match").alias("kind"), fn.match_key("match_id").alias("key"))
    histories = tables.history_pages(spark, folder).select(
        F.lit("history").alias("kind"), fn.history_key("puuid", "match_type", "start_time", "end_time").alias("key")
    )
    return players.unionByName(matches).unionByName(histories).where(F.col("key").isNotNull()).distinct()


# --- histories and the store -------------------------------------------------------------------


def lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status-200 history pages decoded into typed id lists."""
    configure(spark)
    pages = ops.parsed_pages(tables.history_pages(spark, folder))
    return pages.select("page_id", "puuid", "start_time", "end_time", "start", "count", "match_ids", "n_ids")


def distinct_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every match id of every stored history page, once."""
    configure(spark)
    return ops.distinct_ids(ops.parsed_pages(tables.history_pages(spark, folder)).where(F.col("match_ids").isNotNull()))


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each history request's pages assembled into one complete id list, or marked incomplete."""
    configure(spark)
    return ops.assemble_histories(tables.history_pages(spark, folder))


def lake_hits_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted match ids (from stored histories) marked stored or still to fetch."""
    wanted = distinct_match_ids(spark, folder)
    stored = ops.successful(tables.match_docs(spark, folder)).select("match_id")
    return ops.mark_stored(wanted, stored, ["match_id"])


def lake_latest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The newest status-200 response per match (ties: smallest doc_id)."""
    configure(spark)
    docs = ops.successful(tables.match_docs(spark, folder))
    return ops.latest_per_key(docs, ["match_id"], "fetched_at", [F.col("doc_id").asc()]).select(*ingest.MATCH_RESPONSE_COLUMNS)


def history_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds that consecutive daily history windows leave uncovered or cover twice.

    The window over the distinct daily windows runs in one partition; it holds
    one row per daily run, not per page or player.
    """
    from pyspark.sql import Window

    configure(spark)
    windows = tables.history_pages(spark, folder).where(F.col("count") == 100).select("start_time", "end_time").distinct()
    prev = F.lag("end_time").over(Window.orderBy("start_time", "end_time"))
    out = windows.withColumn("prev_end", prev).where(F.col("prev_end").isNotNull())
    return out.select(
        "start_time",
        "end_time",
        F.greatest(F.col("start_time") - F.col("prev_end"), F.lit(0)).cast("bigint").alias("gap_seconds"),
        F.greatest(F.col("prev_end") - F.col("start_time"), F.lit(0)).cast("bigint").alias("overlap_seconds"),
    )


def time_to_epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """History window bounds as UTC wall times and back to whole epoch seconds."""
    configure(spark)
    windows = tables.history_pages(spark, folder).select("start_time", "end_time").distinct()
    shown = windows.select(
        "start_time",
        "end_time",
        fn.epoch_seconds_to_time("start_time").alias("window_start"),
        fn.epoch_seconds_to_time("end_time").alias("window_end"),
    )
    return shown.select("*", fn.time_to_epoch_seconds("window_start").alias("start_seconds"), fn.time_to_epoch_seconds("window_end").alias("end_seconds"))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One reporting row: ladder size, resolved players, history ids, distinct matches, requests."""
    return ingest.load_counts(ladder_scan(spark, folder), enrich_identity(spark, folder), history_scan(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw match rows of all loads concatenated, with each load's dense rank by stamp."""
    return ops.rank_batches(_raw(spark, folder), "retrieve_time")


def approx_distinct_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct matches and players per hour of day (HyperLogLog++, 1% target error)."""
    raw = _raw(spark, folder)
    return raw.groupBy(fn.hour_of_day("game_start_time").alias("game_start_hour")).agg(
        F.approx_count_distinct("match_id", 0.01).cast("bigint").alias("approx_matches"),
        F.approx_count_distinct("summoner_puuid", 0.01).cast("bigint").alias("approx_players"),
    )


# --- tables on shared storage ------------------------------------------------------------------



def append_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows appended to a fresh day-partitioned table, read back."""
    configure(spark)
    path = new_folder(spark, "roster-by-day")
    layout.append_by_day(tables.roster_snapshots(spark, folder), path)
    return layout.read_roster_table(spark, path)


def append_by_hour_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Raw match rows appended to a fresh hour-partitioned, lane/champion-clustered table, read back."""
    path = new_folder(spark, "matches-by-hour")
    layout.append_by_hour_clustered(_raw(spark, folder), path)
    return layout.read_match_table(spark, path)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean match mart rebuilt in full (overwrite, partitioned by hour), read back."""
    path = new_folder(spark, "mart-matches")
    layout.overwrite_by_hour(_clean(spark, folder), path)
    return spark.read.schema(layout.MART_MATCH_TABLE_SCHEMA).parquet(path).drop(layout.HOUR_COLUMN)


def lake_write(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 match payloads appended to a fresh document store, read back."""
    configure(spark)
    path = new_folder(spark, "match-store")
    docs = ops.successful(tables.match_docs(spark, folder))
    store.write_documents(docs.select(fn.match_key("match_id").alias("key"), "payload", "fetched_at"), path)
    return store.read_documents(spark, path)


def ingest_players(spark: SparkSession, folder: str) -> DataFrame:
    """The daily CHALLENGER roster load into a fresh roster table; the stored snapshot."""
    configure(spark)
    path = new_folder(spark, "raw-players")
    result = ingest.run_roster_load(
        tables.ladder_docs(spark, folder), tables.identity_docs(spark, folder), LEAGUE, QUEUE, RUN_AS_OF, path
    )
    return result.rows


def _match_load(spark: SparkSession, folder: str, window=None, page_size=None) -> DataFrame:
    configure(spark)
    root = new_folder(spark, "match-load")
    result = ingest.run_match_load(
        tables.history_pages(spark, folder),
        tables.match_docs(spark, folder),
        MATCH_LOAD_AS_OF,
        raw_table=f"{root}/raw_matches",
        history_store=f"{root}/history_store",
        rejects_table=f"{root}/match_rejects",
        window=window,
        page_size=page_size,
    )
    return result.rows


def ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match load over every stored history request; the appended participant rows."""
    return _match_load(spark, folder)


def backfill_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match load for the explicit day-21 backfill window; the appended participant rows."""
    return _match_load(spark, folder, window=BACKFILL_WINDOW)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three marts in a fresh folder; one row per mart with its stored row count."""
    configure(spark)
    root = new_folder(spark, "marts")
    paths = marts.build_marts(tables.raw_matches(spark, folder), tables.roster_snapshots(spark, folder), root)
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"))
        for name, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- reports -----------------------------------------------------------------------------------


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every known match id: who lists it, its document and its rows, and whether to fetch it again."""
    return reports.match_coverage(history_scan(spark, folder), tables.match_docs(spark, folder), tables.raw_matches(spark, folder))


def roster_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Players who joined, left or stayed between consecutive ladder loads, with their ranks."""
    configure(spark)
    return reports.roster_churn(tables.roster_snapshots(spark, folder))


def ladder_progress(spark: SparkSession, folder: str) -> DataFrame:
    """What players gained between consecutive ladder loads, beside their recorded games."""
    return reports.ladder_progress(tables.roster_snapshots(spark, folder), _raw(spark, folder))


def identity_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Name changes of players between identity lookups."""
    configure(spark)
    return reports.identity_renames(tables.identity_docs(spark, folder))


def early_game_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Surrender rates of early and later games over all days up to each date."""
    return reports.early_game_trend(_raw(spark, folder))


def champion_lane_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate per champion and lane."""
    return reports.champion_lane_matrix(_raw(spark, folder))


def champion_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate of each champion against each opponent in its lane."""
    return reports.champion_matchups(_raw(spark, folder))
