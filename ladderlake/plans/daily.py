"""The whole ingestion as one job: the roster load, then every match its players started in a period.

All answers of the services go through stores under one root folder, so a job
that stopped can be started again with the same ``as_of`` and ends with the same
tables; it asks the services only for what it had not stored.

    {root}/raw_players       roster snapshots by day
    {root}/raw_matches       participant rows by hour of game start
    {root}/match_rejects     documents that cannot become rows, with the reason
    {root}/identities, {root}/histories, {root}/matches    stores
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.functions.keys import match_key
from ladderlake.functions.time import ntz, utc_now
from ladderlake.operators.history import distinct_ids
from ladderlake.plans import ingest
from ladderlake.sources.documents import ladder_entries
from ladderlake.sources.histories import history_read_through
from ladderlake.sources.lake import identity_read_through, materialize, read_through
from ladderlake.sources.store import DocumentStore
from ladderlake.sources.tables import ROSTER_TABLE_SCHEMA, append_snapshot_once, stored_rows


@dataclass(frozen=True)
class Services:
    """What answers requests for identities, histories and match documents; see ``ladderlake.sources``."""

    identities: Any
    histories: Any
    matches: Any


@dataclass
class Ingestion:
    """``roster`` and ``rows`` as stored; the requests that failed; listed ids without a usable document."""

    roster: DataFrame
    rows: DataFrame
    failed_histories: DataFrame
    unresolved: DataFrame


def load_roster(
    ladder_docs: DataFrame, identities, root: str, league: str, queue: str, as_of: dt.datetime
) -> DataFrame:
    """Append the newest ladder's snapshot to the raw players, once per league, queue and ``as_of``.

    Only players without a live stored identity are looked up, by name and then by id.
    Players that neither finds are left out.
    """
    spark = ladder_docs.sparkSession
    entries = ladder_entries(ingest.newest_ladder(ladder_docs, league, queue, as_of))
    pairs = entries.select("summonerName", "summonerId").distinct()
    found = identity_read_through(spark, pairs, f"{root}/identities", identities, as_of).where("source != 'failed'")
    known = found.select(
        F.col("summonerName").alias("__name"), F.col("summonerId").alias("__id"), F.from_json("payload", schemas.IDENTITY_PAYLOAD_SCHEMA).alias("__doc")
    )
    same = F.col("summonerName").eqNullSafe(F.col("__name")) & F.col("summonerId").eqNullSafe(F.col("__id"))
    enriched = entries.join(known, same).select(
        *entries.columns, F.col("__doc.puuid").alias("summonerPuuid"), F.col("__doc.summonerLevel").alias("summonerLevel")
    )
    rows = ingest.roster_transform(enriched, as_of, league, queue).select(*schemas.ROSTER_COLUMNS)
    append_snapshot_once(spark, schemas.enforce_declared_types(rows, schemas.DECLARED_ROSTER_TYPES), f"{root}/raw_players")
    stored = stored_rows(spark, f"{root}/raw_players", ROSTER_TABLE_SCHEMA).where(
        (F.col("snapshot_day") == F.lit(as_of.date())) & (F.col("retriveTime") == ntz(as_of)) & (F.col("leauge") == league) & (F.col("queue") == queue)
    )
    return stored.select(*schemas.ROSTER_COLUMNS)


def restore_matches(documents: DataFrame, root: str, as_of: dt.datetime, strict: bool = False) -> DataFrame:
    """Rebuild the raw matches under ``root`` from stored ``documents`` (``name``, ``payload``), without asking a service.

    Unusable documents go whole to the rejects under their name. Restoring twice with
    the same ``as_of`` leaves one copy. Returns the restored rows as stored.
    """
    named = documents.select(F.col("name").alias("match_id"), F.lit(200).cast("bigint").alias("status"), "payload")
    judged = ingest.judge_documents(ingest.as_responses(named, as_of))
    ingest.write_rejects(judged.where("reason IS NOT NULL"), f"{root}/match_rejects", as_of, strict)
    return ingest.append_load(ingest.typed_rows(judged, as_of), f"{root}/raw_matches", as_of).select(*schemas.RAW_MATCH_COLUMNS)


def load_matches(
    requests: DataFrame, services: Services, root: str, as_of: dt.datetime, strict: bool = False, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the participant rows of every match that the requested histories list, but those in ``known`` (``match_id``).

    One player's failed history does not stop the others. Returns the load's rows as
    stored, the failed requests, and the listed ids without a usable document.
    """
    spark = requests.sparkSession
    histories = history_read_through(spark, requests, DocumentStore(f"{root}/histories"), services.histories, as_of)
    ids = distinct_ids(histories.where("match_ids IS NOT NULL"))
    ids = materialize(spark, ids if known is None else ids.join(known, "match_id", "left_anti"), "match-ids")
    answers = read_through(spark, ids, match_key("match_id"), DocumentStore(f"{root}/matches"), services.matches, as_of)
    judged = ingest.judge_documents(ingest.as_responses(answers, as_of))
    ingest.write_rejects(judged.where("reason IS NOT NULL"), f"{root}/match_rejects", as_of, strict)
    rows = ingest.append_load(ingest.typed_rows(judged, as_of), f"{root}/raw_matches", as_of)
    unresolved = judged.where("reason IS NOT NULL").select("match_id", "reason")
    return rows.select(*schemas.RAW_MATCH_COLUMNS), histories.where("source = 'failed'").drop("match_ids"), unresolved


def ingest_period(
    ladder_docs: DataFrame,
    services: Services,
    root: str,
    league: str,
    queue: str,
    as_of: dt.datetime | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    strict: bool = False,
) -> Ingestion:
    """The roster load of ``as_of`` (default: now), then the matches its players started in ``[start, end)``.

    ``end`` defaults to ``as_of`` and ``start`` to a day before ``end``. Without a ladder
    response there are no players and so no matches. ``strict`` fails the job on a match
    document that cannot become rows; otherwise such documents go to the rejects.
    """
    as_of = as_of or utc_now()
    roster = load_roster(ladder_docs, services.identities, root, league, queue, as_of)
    requests = ingest.history_requests(roster.where("summonerPuuid IS NOT NULL"), end=end or as_of, start=start)
    return Ingestion(roster, *load_matches(requests, services, root, as_of, strict))
