"""Declared schemas of the documents, raw tables and marts, and the type contract check.

Tables keep the column names the ingestion has always written, including the
historic spellings ``leauge``, ``retriveTime`` and ``assits``; renaming them would
break every downstream reader of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOL = BooleanType()
TS = TimestampNTZType()

# Raw participant facts, one row per participant per load, in stored column order.
RAW_MATCH_SCHEMA = _struct(
    [
        ("summoner_puuid", STRING),
        ("summoner_id", STRING),
        ("summoner_name", STRING),
        ("match_id", STRING),
        ("creation_time", TS),
        ("game_start_time", TS),
        ("duration_min", DOUBLE),
        ("champion", STRING),
        ("kills", LONG),
        ("deaths", LONG),
        ("assits", LONG),
        ("kda", DOUBLE),
        ("lane", STRING),
        ("damage_dealt", LONG),
        ("damage_per_min", DOUBLE),
        ("damage_taken", LONG),
        ("gold", LONG),
        ("gold_per_min", DOUBLE),
        ("win", BOOL),
        ("cs", LONG),
        ("vision_score", LONG),
        ("vision_score_per_min", DOUBLE),
        ("surrender", BOOL),
        ("retrieve_time", TS),
    ]
)
RAW_MATCH_COLUMNS = RAW_MATCH_SCHEMA.fieldNames()
MATCH_KEY = ["summoner_puuid", "match_id"]
# The clean mart drops only the ingestion stamp.
MATCH_FACT_COLUMNS = [c for c in RAW_MATCH_COLUMNS if c != "retrieve_time"]

# Raw roster snapshots, one row per resolved ladder entry per load.
ROSTER_SCHEMA = _struct(
    [
        ("summonerId", STRING),
        ("summonerName", STRING),
        ("leaguePoints", LONG),
        ("wins", LONG),
        ("losses", LONG),
        ("summonerPuuid", STRING),
        ("summonerLevel", LONG),
        ("winRate", DOUBLE),
        ("totalGames", LONG),
        ("leauge", STRING),
        ("queue", STRING),
        ("retriveTime", TS),
    ]
)
ROSTER_COLUMNS = ROSTER_SCHEMA.fieldNames()
SNAPSHOT_KEY = ["leauge", "queue", "retriveTime"]

PLAYER_PROFILE_COLUMNS = [
    "puuid",
    "summonername",
    "lane",
    "lp",
    "wins",
    "losses",
    "win_rate",
    "champion",
    "games_played_with_champion",
]

GAME_STATISTICS_COLUMNS = [
    "game_start_hour",
    "lane",
    "avg_kills",
    "avg_deaths",
    "avg_assists",
    "avg_game_length",
    "avg_cs_min",
    "avg_gold_min",
    "avg_dmg_min",
    "games_played",
]

# Fields of one ladder entry that the roster load reads; anything else in the
# document is ignored at parse time.
LADDER_ENTRY_SCHEMA = _struct(
    [
        ("summonerId", STRING),
        ("summonerName", STRING),
        ("leaguePoints", LONG),
        ("wins", LONG),
        ("losses", LONG),
        ("rank", STRING),
        ("veteran", BOOL),
        ("inactive", BOOL),
        ("freshBlood", BOOL),
        ("hotStreak", BOOL),
    ]
)
LADDER_PAYLOAD_SCHEMA = _struct([("entries", ArrayType(LADDER_ENTRY_SCHEMA))])
LADDER_FLAG_FIELDS = ["rank", "veteran", "inactive", "freshBlood", "hotStreak"]

IDENTITY_PAYLOAD_SCHEMA = _struct(
    [
        ("id", STRING),
        ("puuid", STRING),
        ("name", STRING),
        ("summonerLevel", LONG),
    ]
)

HISTORY_PAYLOAD_SCHEMA = ArrayType(STRING)

CHALLENGES_SCHEMA = _struct(
    [
        ("kda", DOUBLE),
        ("damagePerMinute", DOUBLE),
        ("goldPerMinute", DOUBLE),
        ("visionScorePerMinute", DOUBLE),
    ]
)
PARTICIPANT_SCHEMA = _struct(
    [
        ("puuid", STRING),
        ("summonerId", STRING),
        ("summonerName", STRING),
        ("championName", STRING),
        ("teamPosition", STRING),
        ("kills", LONG),
        ("deaths", LONG),
        ("assists", LONG),
        ("totalDamageDealtToChampions", LONG),
        ("totalDamageTaken", LONG),
        ("goldEarned", LONG),
        ("totalMinionsKilled", LONG),
        ("neutralMinionsKilled", LONG),
        ("visionScore", LONG),
        ("win", BOOL),
        ("gameEndedInSurrender", BOOL),
        ("challenges", CHALLENGES_SCHEMA),
    ]
)
MATCH_PAYLOAD_SCHEMA = _struct(
    [
        ("metadata", _struct([("matchId", STRING)])),
        (
            "info",
            _struct(
                [
                    ("gameCreation", LONG),
                    ("gameStartTimestamp", LONG),
                    ("gameDuration", LONG),
                    ("participants", ArrayType(PARTICIPANT_SCHEMA)),
                ]
            ),
        ),
    ]
)
MATCH_REQUIRED_FIELDS = ["metadata.matchId", "info.gameCreation", "info.gameStartTimestamp", "info.gameDuration"]
PARTICIPANT_REQUIRED_FIELDS = [f.name for f in PARTICIPANT_SCHEMA.fields if f.name != "challenges"]
CHALLENGE_REQUIRED_FIELDS = CHALLENGES_SCHEMA.fieldNames()

# Document store rows: a key, the raw response body and when it was fetched.
DOCUMENT_STORE_SCHEMA = _struct([("key", STRING), ("payload", STRING), ("fetched_at", TS)])

# Declared column types of the raw match table (the ingestion's type contract).
DECLARED_MATCH_TYPES = {
    "summoner_puuid": "string",
    "summoner_id": "string",
    "summoner_name": "string",
    "match_id": "string",
    "duration_min": "double",
    "champion": "string",
    "kills": "bigint",
    "deaths": "bigint",
    "assits": "bigint",
    "kda": "double",
    "lane": "string",
    "damage_dealt": "bigint",
    "damage_per_min": "double",
    "damage_taken": "bigint",
    "gold": "bigint",
    "gold_per_min": "double",
    "win": "boolean",
    "cs": "bigint",
    "vision_score": "bigint",
    "vision_score_per_min": "double",
    "surrender": "boolean",
}

# Declared column types of the raw roster table.
DECLARED_ROSTER_TYPES = {
    "summonerId": "string",
    "summonerName": "string",
    "summonerPuuid": "string",
    "leaguePoints": "bigint",
    "wins": "bigint",
    "losses": "bigint",
    "totalGames": "bigint",
    "winRate": "double",
    "summonerLevel": "bigint",
}


class SchemaContractError(ValueError):
    """Raised when a table misses a declared column or holds values that do not cast."""


def type_violations(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """One row per declared column: whether it exists, how many non-null values fail to
    cast to the declared type, and how many values are NULL.

    All counts come from a single aggregation pass, so the check costs one scan
    with map-side partial aggregation however many columns are declared.
    """
    present = set(df.columns)
    aggs: list[Column] = []
    for name, dtype in declared.items():
        if name in present:
            c = F.col(f"`{name}`")
            aggs.append(F.count_if(c.isNotNull() & c.try_cast(dtype).isNull()).alias(f"f_{name}"))
            aggs.append(F.count_if(c.isNull()).alias(f"n_{name}"))
    wide = df.agg(*aggs) if aggs else df.sparkSession.range(1).drop("id")
    rows = []
    for name in declared:
        if name in present:
            rows.append(
                F.struct(
                    F.lit(name).alias("column"),
                    F.lit(True).alias("present"),
                    F.col(f"f_{name}").cast("bigint").alias("cast_failures"),
                    F.col(f"n_{name}").cast("bigint").alias("nulls"),
                )
            )
        else:
            rows.append(
                F.struct(
                    F.lit(name).alias("column"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("cast_failures"),
                    F.lit(None).cast("bigint").alias("nulls"),
                )
            )
    return wide.select(F.inline(F.array(*rows)))


def require_contract(report: DataFrame) -> None:
    """Raise ``SchemaContractError`` when a report of ``type_violations`` shows a missing column or a failed cast."""
    broken = [r["column"] for r in report.where(~F.col("present") | (F.col("cast_failures") > 0)).collect()]
    if broken:
        raise SchemaContractError(f"missing columns, or values that do not cast: {broken}")


def enforce_declared_types(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Fail when a declared column is missing or a value does not cast; otherwise
    return ``df`` with the declared columns cast to their types.

    Missing columns are found from the schema alone. Cast failures need one
    aggregation pass over the data, which runs only when some column's stored
    type differs from the declared one.
    """
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise SchemaContractError(f"missing declared columns: {missing}")
    current = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    to_check = {c: t for c, t in declared.items() if current[c] != t}
    if to_check:
        bad = [
            r["column"]
            for r in type_violations(df.select(*[f"`{c}`" for c in to_check]), to_check)
            .where(F.col("cast_failures") > 0)
            .collect()
        ]
        if bad:
            raise SchemaContractError(f"values do not cast to the declared type in columns: {bad}")
    return df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in to_check.items()})


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (NULL where absent)."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
