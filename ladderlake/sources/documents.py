"""Raw API responses (as the document store keeps them) to typed rows.

Every payload is decoded once, with a declared schema, by ``from_json`` inside
the JVM. Fields that are not declared are skipped by the parser, so wide
documents cost no more than the fields the pipeline reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.functions.json import checked_texts, is_json_object, is_well_formed, parse, starts_object, text_value
from ladderlake.functions.measures import creep_score, duration_minutes
from ladderlake.functions.time import epoch_millis_to_time
from ladderlake.operators.responses import successful

LADDER_DOC_COLUMNS = ["fetch_id", "league", "queue", "fetched_at"]


def ladder_entries(ladder_docs: DataFrame) -> DataFrame:
    """One typed row per entry of every status-200 ladder document.

    Undeclared fields are ignored; a missing field, or one of the wrong JSON type
    (a quoted number, say), is NULL for that field only. A document that is not
    an object with ``entries`` yields no rows. Repeated entries stay repeated and
    names are kept exactly as sent.
    """
    docs = successful(ladder_docs).where(is_json_object("payload"))
    parsed = docs.select(*LADDER_DOC_COLUMNS, parse("payload", checked_texts(schemas.LADDER_PAYLOAD_SCHEMA)).alias("doc"))
    exploded = parsed.select(*LADDER_DOC_COLUMNS, F.explode("doc.entries").alias("e"))
    fields = [(f.name, F.col("e").getField(f.name), f.dataType) for f in schemas.LADDER_ENTRY_SCHEMA.fields]
    return exploded.select(
        *LADDER_DOC_COLUMNS, *[(text_value(c) if kind == schemas.STRING else c).alias(name) for name, c, kind in fields]
    )


def identity_answers(identity_docs: DataFrame) -> DataFrame:
    """Identity lookups with the payload decoded into ``puuid``, ``summonerLevel`` and ``name``."""
    doc = parse("payload", schemas.IDENTITY_PAYLOAD_SCHEMA)
    return identity_docs.withColumn("identity_doc", doc)


def identity_result() -> Column:
    """The identity fields the roster keeps, as one struct so they are chosen together."""
    return F.struct(
        F.col("identity_doc.puuid").alias("puuid"),
        F.col("identity_doc.summonerLevel").alias("summonerLevel"),
        F.col("identity_doc.name").alias("identity_name"),
    )


def decode_matches(match_docs: DataFrame) -> DataFrame:
    """Match responses with ``well_formed`` (the body is JSON) and ``doc``,
    the body decoded with the declared match schema (NULL when it is not an object)."""
    # A one-element generator makes a computed value a real column: filters and
    # projections that use it many times then read it instead of each re-parsing
    # the payload (the optimizer would otherwise inline the parse).
    checked = match_docs.select("*", F.inline(F.array(F.struct(is_well_formed("payload").alias("well_formed")))))
    doc = F.when(F.col("well_formed") & starts_object("payload"), parse("payload", schemas.MATCH_PAYLOAD_SCHEMA))
    return checked.select("*", F.inline(F.array(F.struct(doc.alias("doc")))))


def complete_document() -> Column:
    """True when every field the participant rows need is present and non-null,
    in the match header and in every participant (its challenges included)."""
    doc = F.col("doc")
    header = [doc.getField("metadata").getField("matchId").isNotNull()]
    header += [doc.getField("info").getField(f).isNotNull() for f in ("gameCreation", "gameStartTimestamp", "gameDuration")]
    parts = doc.getField("info").getField("participants")

    def participant_ok(p: Column) -> Column:
        checks = [p.getField(f).isNotNull() for f in schemas.PARTICIPANT_REQUIRED_FIELDS]
        checks += [p.getField("challenges").getField(f).isNotNull() for f in schemas.CHALLENGE_REQUIRED_FIELDS]
        out = p.isNotNull()
        for c in checks:
            out = out & c
        return out

    ok = parts.isNotNull() & F.forall(parts, participant_ok)
    for h in header:
        ok = ok & h
    return F.coalesce(ok, F.lit(False))


def reject_reason() -> Column:
    """Why a decoded match response cannot become participant rows, or NULL when it can."""
    return (
        F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), F.lit("status"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(~complete_document(), F.lit("missing_field"))
    )


def participant_columns(retrieve_time: Column) -> list[Column]:
    """The 24 raw match columns from a decoded document ``doc`` and one exploded participant ``p``."""
    info = F.col("doc.info")
    p = F.col("p")
    ch = p.getField("challenges")
    return [
        p.getField("puuid").alias("summoner_puuid"),
        p.getField("summonerId").alias("summoner_id"),
        p.getField("summonerName").alias("summoner_name"),
        F.col("doc.metadata.matchId").alias("match_id"),
        epoch_millis_to_time(info.getField("gameCreation")).alias("creation_time"),
        epoch_millis_to_time(info.getField("gameStartTimestamp")).alias("game_start_time"),
        duration_minutes(info.getField("gameDuration")).alias("duration_min"),
        p.getField("championName").alias("champion"),
        p.getField("kills").alias("kills"),
        p.getField("deaths").alias("deaths"),
        p.getField("assists").alias("assits"),
        ch.getField("kda").alias("kda"),
        p.getField("teamPosition").alias("lane"),
        p.getField("totalDamageDealtToChampions").alias("damage_dealt"),
        ch.getField("damagePerMinute").alias("damage_per_min"),
        p.getField("totalDamageTaken").alias("damage_taken"),
        p.getField("goldEarned").alias("gold"),
        ch.getField("goldPerMinute").alias("gold_per_min"),
        p.getField("win").alias("win"),
        creep_score(p.getField("totalMinionsKilled"), p.getField("neutralMinionsKilled")).alias("cs"),
        p.getField("visionScore").alias("vision_score"),
        ch.getField("visionScorePerMinute").alias("vision_score_per_min"),
        p.getField("gameEndedInSurrender").alias("surrender"),
        retrieve_time.cast("timestamp_ntz").alias("retrieve_time"),
    ]


def flatten_participants(decoded: DataFrame, retrieve_time: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw match row per participant of each decoded document (``decode_matches``).

    A missing field is NULL in its column (checking is the type contract's job);
    an empty participant list yields no rows. ``retrieve_time`` defaults to the
    response's ``fetched_at``; ``keep`` carries extra source columns through.
    """
    stamp = retrieve_time if retrieve_time is not None else F.col("fetched_at")
    exploded = decoded.select(*keep, "doc", stamp.alias("__stamp"), F.explode("doc.info.participants").alias("p"))
    return exploded.select(*keep, *participant_columns(F.col("__stamp")))
