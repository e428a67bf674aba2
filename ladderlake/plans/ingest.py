"""The roster load and the match load as DataFrame jobs.

Roster load: newest ladder response -> entries -> identities (by name, else by
id) -> derived measures and stamps -> type contract -> append by day, once per
(league, queue, stamp).

Match load: history pages -> complete histories only -> distinct match ids ->
stored documents (fetching only what the store lacks) -> the newest usable
document per match -> participant rows -> type contract -> append by hour,
clustered on lane and champion. Documents that cannot become rows go whole to
a rejects table with the reason instead of failing the run (``strict`` fails).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.functions.measures import total_games, win_rate
from ladderlake.functions.time import ntz, time_to_epoch_seconds
from ladderlake.operators.dedup import latest_per_key
from ladderlake.operators.history import assemble_histories, distinct_ids
from ladderlake.operators.lookup import fallback_lookup, fallback_lookup_as_of, newest_lookups
from ladderlake.operators.responses import successful
from ladderlake.sources.store import DocumentStore
from ladderlake.sources.documents import (
    complete_document,
    decode_matches,
    flatten_participants,
    identity_answers,
    identity_result,
    ladder_entries,
    reject_reason,
)

RANKED = "ranked"
PAGE_SIZE = 100
DAY = dt.timedelta(days=1)


class RejectedDocuments(RuntimeError):
    """Raised in strict mode when some documents cannot become rows."""


# --- roster ------------------------------------------------------------------------------------

ENRICHED_COLUMNS = [
    "fetch_id",
    "league",
    "queue",
    "fetched_at",
    "summonerId",
    "summonerName",
    "leaguePoints",
    "wins",
    "losses",
    "summonerPuuid",
    "summonerLevel",
]


def newest_ladder(ladder_docs: DataFrame, league: str, queue: str, as_of: dt.datetime) -> DataFrame:
    """The status-200 ladder response for (league, queue) with the greatest
    ``fetched_at`` not after ``as_of``; non-200 responses are never used."""
    docs = successful(ladder_docs).where(
        (F.col("league") == league) & (F.col("queue") == queue) & (F.col("fetched_at") <= ntz(as_of))
    )
    return latest_per_key(docs, ["league", "queue"], "fetched_at", [F.col("fetch_id").asc()])


def enrich_identity(entries: DataFrame, identity_docs: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Ladder entries with ``summonerPuuid`` and ``summonerLevel`` from the newest
    status-200 identity found by exact name, else by id; entries with neither are
    dropped and repeated entries repeat. With ``as_of`` only identities fetched
    not after it count."""
    answers = newest_lookups(identity_answers(identity_docs), as_of)
    joined = fallback_lookup(entries, "summonerName", "summonerId", answers, identity_result())
    return _resolved(joined)


def enrich_identity_as_of_fetch(entries: DataFrame, identity_docs: DataFrame) -> DataFrame:
    """As ``enrich_identity``, but each entry sees identities fetched not after its
    own ladder response's ``fetched_at`` (used when loading many responses at once)."""
    joined = fallback_lookup_as_of(
        entries, "summonerName", "summonerId", "fetched_at", identity_answers(identity_docs), identity_result()
    )
    return _resolved(joined)


def _resolved(joined: DataFrame) -> DataFrame:
    base = [c for c in ENRICHED_COLUMNS if c not in ("summonerPuuid", "summonerLevel")]
    return joined.where(F.col("identity").isNotNull()).select(
        *base,
        F.col("identity.puuid").alias("summonerPuuid"),
        F.col("identity.summonerLevel").alias("summonerLevel"),
    ).select(*ENRICHED_COLUMNS)


def identity_fallback(entries: DataFrame, identity_docs: DataFrame) -> DataFrame:
    """Per distinct (name, id) entry: which lookup matched and the whole chosen identity."""
    pairs = entries.select("summonerName", "summonerId").distinct()
    answers = newest_lookups(identity_answers(identity_docs))
    joined = fallback_lookup(pairs, "summonerName", "summonerId", answers, identity_result())
    return joined.select(
        "summonerName",
        "summonerId",
        "matched_by",
        F.col("identity.puuid").alias("puuid"),
        F.col("identity.summonerLevel").alias("summonerLevel"),
        F.col("identity.identity_name").alias("identity_name"),
    )


def roster_transform(
    enriched: DataFrame,
    retrieve_time: dt.datetime | Column,
    league: str | Column | None = None,
    queue: str | Column | None = None,
) -> DataFrame:
    """Shape resolved entries into raw roster rows: flags and fetch columns dropped,
    ``totalGames`` and ``winRate`` derived, league, queue and load time stamped.

    League and queue default to each row's own; ``winRate`` is NULL when there
    are no games. Columns other than the known ones pass through unchanged.
    """
    lg = F.col("league") if league is None else (F.lit(league) if isinstance(league, str) else league)
    qu = F.col("queue") if queue is None else (F.lit(queue) if isinstance(queue, str) else queue)
    stamp = retrieve_time if isinstance(retrieve_time, Column) else ntz(retrieve_time)
    shaped = enriched.withColumns(
        {
            "winRate": win_rate("wins", "losses"),
            "totalGames": total_games("wins", "losses"),
            "leauge": lg,
            "queue_out": qu,
            "retriveTime": stamp.cast("timestamp_ntz"),
        }
    )
    dropped = [*schemas.LADDER_FLAG_FIELDS, "fetch_id", "fetched_at", "league", "queue"]
    shaped = shaped.drop(*[c for c in dropped if c in shaped.columns]).withColumnRenamed("queue_out", "queue")
    known = schemas.ROSTER_COLUMNS
    extra = [c for c in shaped.columns if c not in known]
    return shaped.select(*known, *extra)


def roster_load(ladder_docs: DataFrame, identity_docs: DataFrame, league: str, queue: str, as_of: dt.datetime) -> DataFrame:
    """The roster snapshot one run would append: newest ladder, resolved, shaped and type-checked."""
    entries = ladder_entries(newest_ladder(ladder_docs, league, queue, as_of))
    enriched = enrich_identity(entries, identity_docs, as_of)
    rows = roster_transform(enriched, as_of, league, queue).select(*schemas.ROSTER_COLUMNS)
    return schemas.enforce_declared_types(rows, schemas.DECLARED_ROSTER_TYPES)


def history_requests(
    roster: DataFrame,
    end: dt.datetime | None = None,
    start: dt.datetime | None = None,
    match_type: str = RANKED,
    count: int = PAGE_SIZE,
) -> DataFrame:
    """One history request per distinct roster puuid for the half-open window
    ``[start, end)``, bounds as whole epoch seconds. Either bound may be given
    alone: ``end`` defaults to now, ``start`` to 24 hours before the end. The ladder's queue is not passed on; only the match type is."""
    if end is None:
        end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if start is None:
        start = end - DAY
    return roster.select(F.col("summonerPuuid").alias("puuid")).distinct().select(
        "puuid",
        F.lit(match_type).alias("match_type"),
        time_to_epoch_seconds(ntz(start)).alias("start_time"),
        time_to_epoch_seconds(ntz(end)).alias("end_time"),
        F.lit(count).cast("bigint").alias("count"),
    )


# --- match documents ---------------------------------------------------------------------------

MATCH_RESPONSE_COLUMNS = ["doc_id", "match_id", "status", "fetched_at", "payload"]


def match_rejects(match_docs: DataFrame) -> DataFrame:
    """Responses that cannot become participant rows, whole, with the reason:
    'status' (not 200), 'malformed' (not a JSON object) or 'missing_field' (a field
    the rows need is missing or null anywhere). An empty participant list is not
    a reject."""
    decoded = decode_matches(match_docs).withColumn("reason", reject_reason())
    return decoded.where(F.col("reason").isNotNull()).select("doc_id", "match_id", "status", "reason", "payload")


def judge_documents(match_docs: DataFrame) -> DataFrame:
    """Every response decoded once, written and read back: ``doc`` if it can become
    participant rows, else the ``reason`` and the whole ``payload``. ``place`` numbers the responses."""
    from ladderlake.sources.lake import materialize

    decoded = decode_matches(match_docs).withColumn("reason", reject_reason())
    usable = F.col("reason").isNull()
    judged = decoded.select(
        "doc_id", "match_id", "status", "fetched_at", "reason", F.when(usable, F.col("doc")).alias("doc"), F.when(~usable, F.col("payload")).alias("payload"),
        F.monotonically_increasing_id().alias("place"),
    )
    return materialize(match_docs.sparkSession, judged, "judged-documents")


REJECT_COLUMNS = ["doc_id", "match_id", "status", "reason", "payload"]
REJECTS_TABLE_SCHEMA = "doc_id long, match_id string, status long, reason string, payload string, rejected_at timestamp_ntz"


def write_rejects(rejects: DataFrame, rejects_table: str, as_of: dt.datetime, strict: bool = False) -> None:
    """Append the rejects of the load of ``as_of`` that it has not written yet; ``strict`` raises if there are any."""
    from ladderlake.sources.tables import append_once

    if strict and not rejects.isEmpty():
        raise RejectedDocuments("some match documents cannot become participant rows")
    rows = rejects.select(*REJECT_COLUMNS, ntz(as_of).alias("rejected_at"))
    append_once(rows, rejects_table, REJECT_COLUMNS, among=F.col("rejected_at") == ntz(as_of), partition_by="rejected_at")


def load_participants(match_docs: DataFrame, as_of: dt.datetime, rejects_table: str, strict: bool = False) -> DataFrame:
    """Participant rows of each match's newest usable document, stamped ``as_of``.

    Responses that cannot become rows go whole to ``rejects_table`` with their reason;
    with ``strict`` they fail the load instead.
    """
    judged = judge_documents(match_docs)
    write_rejects(judged.where("reason IS NOT NULL"), rejects_table, as_of, strict)
    return typed_rows(judged, as_of)


def typed_rows(judged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-checked participant rows of each match's newest usable document among ``judged``."""
    from ladderlake.sources.lake import materialize

    # Ranked without the documents: those stay where they are if few are outdated.
    usable = judged.where("reason IS NULL")
    order = Window.partitionBy("match_id").orderBy(F.col("fetched_at").desc_nulls_last(), F.col("doc_id").asc_nulls_last(), "place")
    ranked = usable.select("match_id", "fetched_at", "doc_id", "place").withColumn("rank", F.row_number().over(order))
    outdated = materialize(judged.sparkSession, ranked.where("rank > 1").select("place"), "outdated-documents")
    newest = usable.join(outdated, "place", "left_anti")
    return schemas.enforce_declared_types(flatten_participants(newest, ntz(as_of)), schemas.DECLARED_MATCH_TYPES)


def append_load(rows: DataFrame, raw_table: str, as_of: dt.datetime) -> DataFrame:
    """Append the participant rows that the load of ``as_of`` has not stored yet; the load's rows as stored."""
    from ladderlake.sources.lake import materialize
    from ladderlake.sources.tables import MATCH_TABLE_SCHEMA, append_by_hour_clustered, in_range, stored_rows

    spark = rows.sparkSession
    rows = materialize(spark, rows, "match-rows")
    # This load's rows lie between its first and last game, so other hours' partitions are not read.
    first, last = rows.agg(F.min("game_start_time"), F.max("game_start_time")).first()

    def of_this_load() -> DataFrame:
        table = stored_rows(spark, raw_table, MATCH_TABLE_SCHEMA).where(F.col("retrieve_time") == ntz(as_of))
        return table.where(in_range(first, last + dt.timedelta(microseconds=1))) if first else table.limit(0)

    already = of_this_load().select(*schemas.MATCH_KEY)
    append_by_hour_clustered(rows if already.isEmpty() else rows.join(already, schemas.MATCH_KEY, "left_anti"), raw_table)
    return of_this_load()


def usable_documents(match_docs: DataFrame) -> DataFrame:
    """Per match id, the newest status-200 response that is a JSON object holding
    every needed field; ties on ``fetched_at`` go to the smallest ``doc_id``.

    The result keeps the decoded ``doc`` so the document is parsed only once.
    """
    decoded = decode_matches(successful(match_docs))
    usable = decoded.where(F.col("well_formed") & complete_document())
    return latest_per_key(usable, ["match_id"], "fetched_at", [F.col("doc_id").asc_nulls_last()])


def participant_rows(match_docs: DataFrame, retrieve_time: dt.datetime | Column | None = None) -> DataFrame:
    """Participant rows of each match's usable document, type-checked.

    ``retrieve_time`` stamps the rows (default: the document's ``fetched_at``).
    """
    stamp = None
    if retrieve_time is not None:
        stamp = retrieve_time if isinstance(retrieve_time, Column) else ntz(retrieve_time)
    rows = flatten_participants(usable_documents(match_docs), stamp)
    return schemas.enforce_declared_types(rows, schemas.DECLARED_MATCH_TYPES)


def requested_pages(history_pages: DataFrame, window: tuple[int, int] | None, page_size: int | None) -> DataFrame:
    """The pages of one (start_time, end_time) window and page size, where given."""
    if window is not None:
        history_pages = history_pages.where((F.col("start_time") == window[0]) & (F.col("end_time") == window[1]))
    if page_size is not None:
        history_pages = history_pages.where(F.col("count") == page_size)
    return history_pages


def load_counts(entries: DataFrame, enriched: DataFrame, histories: DataFrame) -> DataFrame:
    """One reporting row: ladder size, resolved players, ids over complete histories
    (repeats counted), their distinct count, and complete and incomplete requests.

    Each figure is one aggregate evaluated as a scalar subquery, so no input is
    brought to the driver and no frames are cross-joined.
    """
    complete = histories.where(F.col("complete"))
    figures = {
        "ladder_entries": entries.agg(F.count(F.lit(1))),
        "resolved_players": enriched.agg(F.count(F.lit(1))),
        "history_ids": complete.agg(F.coalesce(F.sum(F.size("match_ids")), F.lit(0))),
        "distinct_matches": distinct_ids(complete).agg(F.count(F.lit(1))),
        "complete_requests": histories.agg(F.count_if(F.col("complete"))),
        "incomplete_requests": histories.agg(F.count_if(~F.col("complete"))),
    }
    one = entries.sparkSession.range(1)
    return one.select(*[frame.scalar().cast("bigint").alias(name) for name, frame in figures.items()])


# --- jobs that write ---------------------------------------------------------------------------


@dataclass
class RosterLoadResult:
    rows: DataFrame
    report: DataFrame
    appended: bool


def run_roster_load(
    ladder_docs: DataFrame,
    identity_docs: DataFrame,
    league: str,
    queue: str,
    as_of: dt.datetime,
    roster_table: str,
) -> RosterLoadResult:
    """The daily roster load: append the stamped snapshot to ``roster_table``
    (partitioned by day) unless that (league, queue, stamp) is already there.

    Returns the snapshot's rows as stored, a one-row report of ladder size and
    resolved players, and whether anything was appended. Without a ladder
    response there are no rows and nothing is appended.
    """
    from ladderlake.sources.tables import ROSTER_TABLE_SCHEMA, append_snapshot_once, stored_rows

    spark = ladder_docs.sparkSession
    entries = ladder_entries(newest_ladder(ladder_docs, league, queue, as_of))
    enriched = enrich_identity(entries, identity_docs, as_of)
    batch = schemas.enforce_declared_types(
        roster_transform(enriched, as_of, league, queue).select(*schemas.ROSTER_COLUMNS), schemas.DECLARED_ROSTER_TYPES
    )
    appended = append_snapshot_once(spark, batch, roster_table) > 0
    stored = stored_rows(spark, roster_table, ROSTER_TABLE_SCHEMA).where(
        (F.col("leauge") == league) & (F.col("queue") == queue) & (F.col("retriveTime") == ntz(as_of))
    )
    report = spark.range(1).select(
        entries.agg(F.count(F.lit(1))).scalar().alias("ladder_entries"),
        enriched.agg(F.count(F.lit(1))).scalar().alias("resolved_players"),
    )
    return RosterLoadResult(stored.select(*schemas.ROSTER_COLUMNS), report, appended)


@dataclass
class MatchLoadResult:
    rows: DataFrame
    rejects: DataFrame
    report: DataFrame
    ids_per_player: DataFrame


def store_histories(histories: DataFrame, history_store: str, as_of: dt.datetime) -> None:
    """Store complete histories only, one document per request key (a JSON array of ids).

    What this load (``as_of``) has stored already is not stored again.
    """
    from ladderlake.functions.keys import history_key
    from ladderlake.sources.tables import append_once

    complete = histories.where(F.col("complete")).select(
        history_key("puuid", "match_type", "start_time", "end_time").alias("key"),
        F.to_json("match_ids").alias("payload"),
        ntz(as_of).alias("fetched_at"),
    )
    append_once(complete, history_store, ["key", "payload", "fetched_at"], among=F.col("fetched_at") == ntz(as_of))


def as_responses(fetched: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What ``read_through`` returned, in the columns of stored match responses."""
    return fetched.select(F.lit(None).cast("bigint").alias("doc_id"), "match_id", "status", ntz(as_of).alias("fetched_at"), "payload")


def run_match_load(
    history_pages: DataFrame,
    match_docs: DataFrame,
    as_of: dt.datetime,
    raw_table: str,
    history_store: str,
    rejects_table: str,
    window: tuple[int, int] | None = None,
    page_size: int | None = None,
    service=None,
    match_store: DocumentStore | None = None,
    strict: bool = False,
) -> MatchLoadResult:
    """The match load: complete histories stored, shared ids removed, documents
    looked up (and, with ``service`` and ``match_store``, only the missing ones
    fetched and stored), participant rows appended to ``raw_table`` by hour and
    clustered on lane and champion; rejected documents written whole to
    ``rejects_table``, and so are listed ids without any document (reason
    'no_document'). ``strict`` raises instead of writing rejects.

    Histories and rows already stored for this ``as_of``, and rejects already
    written, are not appended again, so re-running a stopped load converges to
    the state of one uninterrupted run.
    """
    from ladderlake.functions.keys import match_key
    from ladderlake.sources.lake import materialize, read_through, with_ids

    spark = history_pages.sparkSession
    histories = assemble_histories(requested_pages(history_pages, window, page_size))
    # The assembled histories feed the store, the id list and the report: write them once.
    histories = materialize(spark, histories, "histories")
    complete = histories.where(F.col("complete"))
    match_ids = distinct_ids(complete)
    store_histories(histories, history_store, as_of)
    match_ids = materialize(spark, match_ids, "match-ids")
    docs = with_ids(match_docs, match_ids, "match_id")
    if service is not None and match_store is not None:
        missing = match_ids.join(successful(docs).select("match_id"), "match_id", "left_anti")
        docs = docs.unionByName(as_responses(read_through(spark, missing, match_key("match_id"), match_store, service, as_of), as_of))
    judged = judge_documents(docs)
    absent = match_ids.join(judged.select("match_id"), "match_id", "left_anti").withColumn("reason", F.lit("no_document"))
    rejected = judged.where("reason IS NOT NULL").select(*REJECT_COLUMNS).unionByName(absent, allowMissingColumns=True)
    write_rejects(rejected, rejects_table, as_of, strict)
    stored = with_ids(append_load(typed_rows(judged, as_of), raw_table, as_of), match_ids, "match_id")
    report = spark.range(1).select(
        complete.agg(F.coalesce(F.sum(F.size("match_ids")), F.lit(0))).scalar().cast("bigint").alias("history_ids"),
        complete.agg(F.count(F.lit(1))).scalar().alias("players_with_history"),
        match_ids.agg(F.count(F.lit(1))).scalar().alias("distinct_matches"),
    )
    per_player = complete.groupBy("puuid").agg(F.sum(F.size("match_ids")).alias("history_ids"))
    return MatchLoadResult(stored.select(*schemas.RAW_MATCH_COLUMNS), rejected, report, per_player)
