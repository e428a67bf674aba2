"""Reference SQL (DuckDB dialect) stating what the document and history queries return.

Written independently of the DataFrame code in ``ingest.py`` and the operators;
the tests run it over the same tables, registered as views under their names.
JSON is read field by field with the typing rules of the declared schemas: a
value of the wrong JSON type reads as NULL.
"""

from __future__ import annotations

RUN_AS_OF = "TIMESTAMP '2026-03-31 00:10:00'"
MATCH_LOAD_AS_OF = "TIMESTAMP '2026-04-10 00:00:00'"


def _long(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract({doc}, '{path}') AS BIGINT) END"


def _double(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
    )


def _bool(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN CAST(json_extract({doc}, '{path}') AS BOOLEAN) END"


def _str(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


LADDER_ENTRIES_SQL = f"""
WITH docs AS (
    SELECT fetch_id, league, queue, fetched_at, payload FROM ladder_docs
    WHERE status = 200 AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
),
e AS (
    SELECT fetch_id, league, queue, fetched_at, unnest(json_extract(payload, '$.entries[*]')) AS e FROM docs
    WHERE json_type(payload, '$.entries') = 'ARRAY'
)
SELECT fetch_id, league, queue, fetched_at,
       {_str('e', '$.summonerId')} AS summonerId,
       {_str('e', '$.summonerName')} AS summonerName,
       {_long('e', '$.leaguePoints')} AS leaguePoints,
       {_long('e', '$.wins')} AS wins,
       {_long('e', '$.losses')} AS losses,
       {_str('e', '$.rank')} AS rank,
       {_bool('e', '$.veteran')} AS veteran,
       {_bool('e', '$.inactive')} AS inactive,
       {_bool('e', '$.freshBlood')} AS freshBlood,
       {_bool('e', '$.hotStreak')} AS hotStreak
FROM e
"""


def _identities(as_of: str | None) -> str:
    when = f"AND fetched_at <= {as_of}" if as_of else ""
    return f"""
    SELECT lookup_by, lookup_value,
           {_str('payload', '$.puuid')} AS puuid,
           {_long('payload', '$.summonerLevel')} AS summonerLevel,
           {_str('payload', '$.name')} AS identity_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY lookup_by, lookup_value ORDER BY fetched_at DESC, lookup_id) AS rn
        FROM identity_docs WHERE status = 200 {when}
    ) WHERE rn = 1
    """


ENRICHED_ENTRIES_SQL = f"""
WITH entries AS ({LADDER_ENTRIES_SQL}),
ids AS ({_identities(RUN_AS_OF)})
SELECT e.fetch_id, e.league, e.queue, e.fetched_at, e.summonerId, e.summonerName, e.leaguePoints, e.wins, e.losses,
       CASE WHEN n.lookup_value IS NOT NULL THEN n.puuid ELSE i.puuid END AS summonerPuuid,
       CASE WHEN n.lookup_value IS NOT NULL THEN n.summonerLevel ELSE i.summonerLevel END AS summonerLevel
FROM entries e
LEFT JOIN ids n ON n.lookup_by = 'name' AND n.lookup_value = e.summonerName
LEFT JOIN ids i ON i.lookup_by = 'id' AND i.lookup_value = e.summonerId
WHERE e.fetched_at <= {RUN_AS_OF} AND (n.lookup_value IS NOT NULL OR i.lookup_value IS NOT NULL)
"""

ROSTER_ROWS_SQL = f"""
WITH enriched AS ({ENRICHED_ENTRIES_SQL})
SELECT summonerId, summonerName, leaguePoints, wins, losses, summonerPuuid, summonerLevel,
       CASE WHEN wins + losses <> 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END AS winRate,
       wins + losses AS totalGames, league AS leauge, queue, {RUN_AS_OF} AS retriveTime
FROM enriched
"""

INGESTED_ROSTER_SQL = f"""
WITH entries AS ({LADDER_ENTRIES_SQL}),
newest AS (
    SELECT fetch_id FROM ladder_docs
    WHERE status = 200 AND league = 'CHALLENGER' AND queue = 'RANKED_SOLO_5x5' AND fetched_at <= {RUN_AS_OF}
    ORDER BY fetched_at DESC, fetch_id LIMIT 1
),
ids AS ({_identities(RUN_AS_OF)}),
enriched AS (
    SELECT e.*,
           CASE WHEN n.lookup_value IS NOT NULL THEN n.puuid ELSE i.puuid END AS summonerPuuid,
           CASE WHEN n.lookup_value IS NOT NULL THEN n.summonerLevel ELSE i.summonerLevel END AS summonerLevel
    FROM entries e
    LEFT JOIN ids n ON n.lookup_by = 'name' AND n.lookup_value = e.summonerName
    LEFT JOIN ids i ON i.lookup_by = 'id' AND i.lookup_value = e.summonerId
    WHERE e.fetch_id IN (SELECT fetch_id FROM newest) AND (n.lookup_value IS NOT NULL OR i.lookup_value IS NOT NULL)
)
SELECT summonerId, summonerName, leaguePoints, wins, losses, summonerPuuid, summonerLevel,
       CASE WHEN wins + losses <> 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END AS winRate,
       wins + losses AS totalGames, 'CHALLENGER' AS leauge, 'RANKED_SOLO_5x5' AS queue, {RUN_AS_OF} AS retriveTime
FROM enriched
"""

IDENTITY_CHOICE_SQL = f"""
WITH entries AS (SELECT DISTINCT summonerName, summonerId FROM ({LADDER_ENTRIES_SQL})),
ids AS ({_identities(None)})
SELECT e.summonerName, e.summonerId,
       CASE WHEN n.lookup_value IS NOT NULL THEN 'name' WHEN i.lookup_value IS NOT NULL THEN 'id' END AS matched_by,
       CASE WHEN n.lookup_value IS NOT NULL THEN n.puuid ELSE i.puuid END AS puuid,
       CASE WHEN n.lookup_value IS NOT NULL THEN n.summonerLevel ELSE i.summonerLevel END AS summonerLevel,
       CASE WHEN n.lookup_value IS NOT NULL THEN n.identity_name ELSE i.identity_name END AS identity_name
FROM entries e
LEFT JOIN ids n ON n.lookup_by = 'name' AND n.lookup_value = e.summonerName
LEFT JOIN ids i ON i.lookup_by = 'id' AND i.lookup_value = e.summonerId
"""

ACCEPTED_RESPONSES_SQL = "SELECT *, coalesce(status = 200, false) AS accepted FROM match_docs"

UNEXPIRED_DOCUMENTS_SQL = "SELECT * FROM match_docs WHERE fetched_at > TIMESTAMP '2026-03-07 00:00:00'"

HISTORY_REQUESTS_SQL = """
SELECT DISTINCT summonerPuuid AS puuid, 'ranked' AS match_type, CAST(1774829400 AS BIGINT) AS start_time,
       CAST(1774915800 AS BIGINT) AS end_time, CAST(100 AS BIGINT) AS count
FROM roster_snapshots WHERE retriveTime = (SELECT max(retriveTime) FROM roster_snapshots)
"""

_SAFE = "CASE WHEN json_valid(payload) THEN payload END"
_PAGE_IDS = f"""CASE WHEN json_type({_SAFE}) = 'ARRAY'
         AND len(list_filter(json_extract({_SAFE}, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0
    THEN from_json({_SAFE}, '["VARCHAR"]') END"""

PAGE_ID_LISTS_SQL = f"""
SELECT page_id, puuid, start_time, end_time, start, count, ids AS match_ids, CAST(len(ids) AS BIGINT) AS n_ids
FROM (SELECT *, {_PAGE_IDS} AS ids FROM history_pages WHERE status = 200)
"""

HISTORY_IDS_SQL = f"""
SELECT DISTINCT unnest(ids) AS match_id
FROM (SELECT {_PAGE_IDS} AS ids FROM history_pages WHERE status = 200)
WHERE ids IS NOT NULL
"""

_K = "puuid, match_type, start_time, end_time, count"

ASSEMBLED_HISTORIES_SQL = f"""
WITH reqs AS (SELECT DISTINCT {_K} FROM history_pages),
newest AS (
    SELECT *, {_PAGE_IDS} AS ids,
           row_number() OVER (PARTITION BY {_K}, start ORDER BY fetched_at DESC, page_id) AS rn
    FROM history_pages WHERE status = 200
),
p AS (
    SELECT {_K}, start // count AS idx, ids FROM newest
    WHERE rn = 1 AND count > 0 AND start >= 0 AND start % count = 0
),
last AS (SELECT {_K}, min(CASE WHEN len(ids) < count THEN idx END) AS last_idx FROM p GROUP BY {_K}),
used AS (
    SELECT p.*, l.last_idx FROM p JOIN last l USING ({_K})
    WHERE p.idx <= l.last_idx AND p.ids IS NOT NULL
),
agg AS (
    SELECT {_K}, count(*) AS n, any_value(last_idx) AS last_idx, flatten(list(ids ORDER BY idx)) AS ids
    FROM used GROUP BY {_K}
)
SELECT r.puuid, r.match_type, r.start_time, r.end_time, r.count,
       coalesce(a.n = a.last_idx + 1, false) AS complete,
       CASE WHEN a.n = a.last_idx + 1 THEN CAST(a.n AS BIGINT) END AS pages,
       CASE WHEN a.n = a.last_idx + 1 THEN a.ids END AS match_ids
FROM reqs r LEFT JOIN agg a USING ({_K})
"""

STORED_OR_MISSING_SQL = f"""
WITH wanted AS ({HISTORY_IDS_SQL}),
stored AS (SELECT DISTINCT match_id FROM match_docs WHERE status = 200)
SELECT w.match_id, s.match_id IS NOT NULL AS stored FROM wanted w LEFT JOIN stored s USING (match_id)
"""

NEWEST_GOOD_DOCUMENTS_SQL = """
SELECT doc_id, match_id, status, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, doc_id) AS rn
    FROM match_docs WHERE status = 200
) WHERE rn = 1
"""

WINDOW_GAPS_SQL = """
SELECT start_time, end_time,
       CAST(greatest(start_time - prev_end, 0) AS BIGINT) AS gap_seconds,
       CAST(greatest(prev_end - start_time, 0) AS BIGINT) AS overlap_seconds
FROM (
    SELECT *, lag(end_time) OVER (ORDER BY start_time, end_time) AS prev_end
    FROM (SELECT DISTINCT start_time, end_time FROM history_pages WHERE count = 100)
) WHERE prev_end IS NOT NULL
"""

WINDOW_BOUNDS_SQL = """
SELECT start_time, end_time,
       make_timestamp(start_time * 1000000) AS window_start, make_timestamp(end_time * 1000000) AS window_end,
       start_time AS start_seconds, end_time AS end_seconds
FROM (SELECT DISTINCT start_time, end_time FROM history_pages)
"""

STORE_KEYS_SQL = f"""
SELECT DISTINCT kind, key FROM (
    SELECT 'player' AS kind, 'players/' || summonerName || '_' || summonerId || '.json' AS key FROM ({LADDER_ENTRIES_SQL})
    UNION ALL
    SELECT 'match', 'matches/' || match_id || '.json' FROM match_docs
    UNION ALL
    SELECT 'history', 'match-history/' || puuid || '-' || match_type || '-'
           || strftime(make_timestamp(start_time * 1000000), '%m-%d-%Y_%H:%M:%S') || '-'
           || strftime(make_timestamp(end_time * 1000000), '%m-%d-%Y_%H:%M:%S') || '.json'
    FROM history_pages
) WHERE key IS NOT NULL
"""

STORED_MATCH_PAYLOADS_SQL = "SELECT 'matches/' || match_id || '.json' AS key, payload, fetched_at FROM match_docs WHERE status = 200"

# --- match documents ---------------------------------------------------------------------------

_PART_FIELDS_OK = " AND ".join(
    [f"{_str('p', '$.' + f)} IS NOT NULL" for f in ("puuid", "summonerId", "summonerName", "championName", "teamPosition")]
    + [
        f"{_long('p', '$.' + f)} IS NOT NULL"
        for f in (
            "kills",
            "deaths",
            "assists",
            "totalDamageDealtToChampions",
            "totalDamageTaken",
            "goldEarned",
            "totalMinionsKilled",
            "neutralMinionsKilled",
            "visionScore",
        )
    ]
    + [f"{_bool('p', '$.' + f)} IS NOT NULL" for f in ("win", "gameEndedInSurrender")]
    + [
        f"{_double('p', '$.challenges.' + f)} IS NOT NULL"
        for f in ("kda", "damagePerMinute", "goldPerMinute", "visionScorePerMinute")
    ]
)

_HEADER_OK = (
    f"{_str('payload', '$.metadata.matchId')} IS NOT NULL AND {_long('payload', '$.info.gameCreation')} IS NOT NULL "
    f"AND {_long('payload', '$.info.gameStartTimestamp')} IS NOT NULL AND {_long('payload', '$.info.gameDuration')} IS NOT NULL "
    f"AND json_type(payload, '$.info.participants') = 'ARRAY'"
)

_DOC_CHECKS = f"""
checked AS (
    SELECT m.*, coalesce(json_type(CASE WHEN json_valid(m.payload) THEN m.payload END) = 'OBJECT', false) AS well_formed
    FROM match_docs m
),
good AS (SELECT doc_id, CASE WHEN well_formed THEN payload END AS payload FROM checked WHERE well_formed),
complete AS (
    SELECT c.doc_id,
           ({_HEADER_OK}) AND coalesce((
               SELECT bool_and(coalesce({_PART_FIELDS_OK}, false))
               FROM (SELECT unnest(json_extract(c.payload, '$.info.participants[*]')) AS p)
           ), true) AS complete
    FROM good c
)"""

REJECTED_DOCUMENTS_SQL = f"""
WITH {_DOC_CHECKS}
SELECT c.doc_id, c.match_id, c.status,
       CASE WHEN NOT coalesce(c.status = 200, false) THEN 'status'
            WHEN NOT c.well_formed THEN 'malformed'
            WHEN NOT k.complete THEN 'missing_field' END AS reason,
       c.payload
FROM checked c LEFT JOIN complete k USING (doc_id)
WHERE NOT coalesce(c.status = 200, false) OR NOT c.well_formed OR NOT k.complete
"""


def _participant_select(stamp: str, with_doc: bool) -> str:
    lead = "doc_id, " if with_doc else ""
    return f"""
SELECT {lead}{_str('p', '$.puuid')} AS summoner_puuid, {_str('p', '$.summonerId')} AS summoner_id,
       {_str('p', '$.summonerName')} AS summoner_name, {_str('payload', '$.metadata.matchId')} AS match_id,
       make_timestamp({_long('payload', '$.info.gameCreation')} * 1000) AS creation_time,
       make_timestamp({_long('payload', '$.info.gameStartTimestamp')} * 1000) AS game_start_time,
       {_long('payload', '$.info.gameDuration')} / 60.0 AS duration_min,
       {_str('p', '$.championName')} AS champion,
       {_long('p', '$.kills')} AS kills, {_long('p', '$.deaths')} AS deaths, {_long('p', '$.assists')} AS assits,
       {_double('p', '$.challenges.kda')} AS kda, {_str('p', '$.teamPosition')} AS lane,
       {_long('p', '$.totalDamageDealtToChampions')} AS damage_dealt,
       {_double('p', '$.challenges.damagePerMinute')} AS damage_per_min,
       {_long('p', '$.totalDamageTaken')} AS damage_taken, {_long('p', '$.goldEarned')} AS gold,
       {_double('p', '$.challenges.goldPerMinute')} AS gold_per_min, {_bool('p', '$.win')} AS win,
       {_long('p', '$.totalMinionsKilled')} + {_long('p', '$.neutralMinionsKilled')} AS cs,
       {_long('p', '$.visionScore')} AS vision_score,
       {_double('p', '$.challenges.visionScorePerMinute')} AS vision_score_per_min,
       {_bool('p', '$.gameEndedInSurrender')} AS surrender, {stamp} AS retrieve_time
"""


FLATTENED_PARTICIPANTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, fetched_at, payload, unnest(json_extract(payload, '$.info.participants[*]')) AS p
    FROM match_docs WHERE status = 200 AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
)
{_participant_select('fetched_at', True)} FROM docs
"""

_USABLE = f"""WITH {_DOC_CHECKS},
usable AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.match_id ORDER BY c.fetched_at DESC, c.doc_id) AS rn
        FROM checked c JOIN complete k USING (doc_id) WHERE c.status = 200 AND k.complete
    ) WHERE rn = 1
)"""

PARTICIPANT_ROWS_SQL = f"""{_USABLE},
docs AS (SELECT doc_id, payload, unnest(json_extract(CASE WHEN well_formed THEN payload END, '$.info.participants[*]')) AS p FROM usable)
{_participant_select(MATCH_LOAD_AS_OF, False)} FROM docs
"""

NEWEST_USABLE_FACTS_SQL = f"""{_USABLE},
docs AS (SELECT doc_id, fetched_at, payload, unnest(json_extract(CASE WHEN well_formed THEN payload END, '$.info.participants[*]')) AS p FROM usable)
{_participant_select('fetched_at', False)} FROM docs
"""


def _complete_ids(where: str) -> str:
    return f"""
    SELECT DISTINCT unnest(match_ids) AS match_id FROM ({ASSEMBLED_HISTORIES_SQL}) h
    WHERE complete {where}
    """


LISTED_PARTICIPANT_ROWS_SQL = f"""
SELECT * FROM ({PARTICIPANT_ROWS_SQL}) WHERE match_id IN ({_complete_ids('')})
"""

BACKFILL_PARTICIPANT_ROWS_SQL = f"""
SELECT * FROM ({PARTICIPANT_ROWS_SQL})
WHERE match_id IN ({_complete_ids('AND start_time = 1772755200 AND end_time = 1774051200')})
"""

MATCH_TIMES_SQL = f"""
SELECT doc_id, match_id,
       make_timestamp({_long('payload', '$.info.gameCreation')} * 1000) AS creation_time,
       make_timestamp({_long('payload', '$.info.gameStartTimestamp')} * 1000) AS game_start_time
FROM match_docs WHERE status = 200 AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
"""

NESTED_FIELDS_SQL = f"""
SELECT doc_id, ok AS parsed,
       CASE WHEN ok THEN {_str('payload', '$.metadata.matchId')} END AS match_id_field,
       CASE WHEN ok AND json_type(payload, '$.info.participants') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.info.participants') AS BIGINT) END AS participants,
       CASE WHEN ok THEN {_double('payload', '$.info.participants[0].challenges.kda')} END AS first_kda,
       CASE WHEN ok THEN json_object('matchId', {_str('payload', '$.metadata.matchId')},
                                     'gameDuration', {_long('payload', '$.info.gameDuration')})::VARCHAR END AS reencoded
FROM (SELECT *, json_valid(payload) AS ok FROM match_docs WHERE status = 200)
"""

DERIVED_MEASURES_SQL = f"""
WITH docs AS (
    SELECT doc_id, match_id, payload, unnest(json_extract(payload, '$.info.participants[*]')) AS p
    FROM match_docs WHERE status = 200 AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
)
SELECT 'match' AS kind, doc_id, match_id || ':' || {_str('p', '$.puuid')} AS id,
       {_long('payload', '$.info.gameDuration')} / 60.0 AS duration_min,
       {_long('p', '$.totalMinionsKilled')} + {_long('p', '$.neutralMinionsKilled')} AS cs,
       CAST(NULL AS BIGINT) AS total_games, CAST(NULL AS DOUBLE) AS win_rate
FROM docs
UNION ALL
SELECT 'roster', CAST(NULL AS BIGINT), summonerPuuid, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), wins + losses,
       CASE WHEN wins + losses <> 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END
FROM roster_snapshots
"""

LOAD_REPORT_SQL = f"""
WITH h AS ({ASSEMBLED_HISTORIES_SQL})
SELECT (SELECT count(*) FROM ({LADDER_ENTRIES_SQL})) AS ladder_entries,
       (SELECT count(*) FROM ({ENRICHED_ENTRIES_SQL})) AS resolved_players,
       (SELECT CAST(coalesce(sum(len(match_ids)), 0) AS BIGINT) FROM h WHERE complete) AS history_ids,
       (SELECT count(DISTINCT m) FROM (SELECT unnest(match_ids) AS m FROM h WHERE complete)) AS distinct_matches,
       (SELECT count(*) FROM h WHERE complete) AS complete_requests,
       (SELECT count(*) FROM h WHERE NOT complete) AS incomplete_requests
"""

_DECLARED = [
    ("summoner_puuid", "VARCHAR"),
    ("summoner_id", "VARCHAR"),
    ("summoner_name", "VARCHAR"),
    ("match_id", "VARCHAR"),
    ("duration_min", "DOUBLE"),
    ("champion", "VARCHAR"),
    ("kills", "BIGINT"),
    ("deaths", "BIGINT"),
    ("assits", "BIGINT"),
    ("kda", "DOUBLE"),
    ("lane", "VARCHAR"),
    ("damage_dealt", "BIGINT"),
    ("damage_per_min", "DOUBLE"),
    ("damage_taken", "BIGINT"),
    ("gold", "BIGINT"),
    ("gold_per_min", "DOUBLE"),
    ("win", "BOOLEAN"),
    ("cs", "BIGINT"),
    ("vision_score", "BIGINT"),
    ("vision_score_per_min", "DOUBLE"),
    ("surrender", "BOOLEAN"),
]

TYPE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", true AS present, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS {t}) IS NULL) AS cast_failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw_matches"
    for c, t in _DECLARED
)

STREAMED_ROSTER_SQL = f"""
WITH entries AS ({LADDER_ENTRIES_SQL}),
ids AS (
    SELECT lookup_by, lookup_value, fetched_at, lookup_id,
           {_str('payload', '$.puuid')} AS puuid,
           {_long('payload', '$.summonerLevel')} AS summonerLevel
    FROM identity_docs WHERE status = 200
),
triples AS (SELECT DISTINCT fetched_at, summonerName, summonerId FROM entries),
by_name AS (
    SELECT * FROM (
        SELECT t.*, i.puuid, i.summonerLevel,
               row_number() OVER (PARTITION BY t.fetched_at, t.summonerName, t.summonerId
                                  ORDER BY i.fetched_at DESC, i.lookup_id) AS rn
        FROM triples t JOIN ids i
          ON i.lookup_by = 'name' AND i.lookup_value = t.summonerName AND i.fetched_at <= t.fetched_at)
    WHERE rn = 1
),
by_id AS (
    SELECT * FROM (
        SELECT t.*, i.puuid, i.summonerLevel,
               row_number() OVER (PARTITION BY t.fetched_at, t.summonerName, t.summonerId
                                  ORDER BY i.fetched_at DESC, i.lookup_id) AS rn
        FROM triples t JOIN ids i
          ON i.lookup_by = 'id' AND i.lookup_value = t.summonerId AND i.fetched_at <= t.fetched_at)
    WHERE rn = 1
),
enriched AS (
    SELECT e.*,
           CASE WHEN n.rn IS NOT NULL THEN n.puuid ELSE d.puuid END AS summonerPuuid,
           CASE WHEN n.rn IS NOT NULL THEN n.summonerLevel ELSE d.summonerLevel END AS summonerLevel
    FROM entries e
    LEFT JOIN by_name n ON n.fetched_at = e.fetched_at AND n.summonerName = e.summonerName AND n.summonerId = e.summonerId
    LEFT JOIN by_id d ON d.fetched_at = e.fetched_at AND d.summonerName = e.summonerName AND d.summonerId = e.summonerId
    WHERE n.rn IS NOT NULL OR d.rn IS NOT NULL
)
SELECT summonerId, summonerName, leaguePoints, wins, losses, summonerPuuid, summonerLevel,
       CASE WHEN wins + losses <> 0 THEN CAST(wins AS DOUBLE) / (wins + losses) END AS winRate,
       wins + losses AS totalGames, league AS leauge, queue, fetched_at AS retriveTime
FROM enriched
"""

HOUR_OF_DAY_SQL = "SELECT match_id, game_start_time, CAST(hour(game_start_time) AS BIGINT) AS game_start_hour FROM raw_matches"

PER_MINUTE_RATES_SQL = """
SELECT summoner_puuid, match_id,
       CASE WHEN duration_min <> 0 THEN cs / duration_min END AS cs_min,
       CASE WHEN duration_min <> 0 THEN gold / duration_min END AS gold_min,
       CASE WHEN duration_min <> 0 THEN damage_dealt / duration_min END AS dmg_min
FROM raw_matches
"""

LOAD_RANKS_SQL = """
SELECT r.*, CAST(d.batch_rank AS BIGINT) AS batch_rank
FROM raw_matches r
JOIN (SELECT retrieve_time, dense_rank() OVER (ORDER BY retrieve_time) AS batch_rank
      FROM (SELECT DISTINCT retrieve_time FROM raw_matches)) d
  ON r.retrieve_time = d.retrieve_time
"""
