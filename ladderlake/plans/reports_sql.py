"""Reference SQL (DuckDB dialect) for the reports, to compare them with."""

from ladderlake import schemas
from ladderlake.plans.ingest_sql import ASSEMBLED_HISTORIES_SQL, REJECTED_DOCUMENTS_SQL

_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in schemas.MATCH_FACT_COLUMNS)
_CLEAN = f"""clean AS (
    SELECT * FROM raw_matches WHERE lane <> ''
    QUALIFY row_number() OVER (PARTITION BY summoner_puuid, match_id ORDER BY retrieve_time DESC NULLS LAST, {_TIES}) = 1)"""

CHAMPION_LANES_SQL = f"""WITH {_CLEAN}
SELECT champion, lane, count(*) AS games, count(*) FILTER (win) AS wins, count(*) FILTER (win) / count(*) AS win_rate
FROM clean GROUP BY ALL"""

CHAMPION_MATCHUPS_SQL = f"""WITH {_CLEAN}
SELECT a.lane, a.champion, b.champion AS opponent, count(*) AS games, count(*) FILTER (a.win) AS wins,
    count(*) FILTER (a.win) / count(*) AS win_rate
FROM clean a JOIN clean b ON a.match_id = b.match_id AND a.lane = b.lane AND a.win <> b.win
GROUP BY ALL"""

EARLY_GAMES_SQL = f"""WITH {_CLEAN}, matches AS (
    SELECT max(game_start_time) AS start, coalesce(bool_or(surrender), false) AS given_up FROM clean GROUP BY match_id),
days AS (SELECT DISTINCT start::DATE AS game_date FROM matches WHERE start IS NOT NULL),
counted AS (
    SELECT game_date, count(*) FILTER (hour(start) < 8) AS early_games, count(*) FILTER (hour(start) >= 8) AS later_games,
        avg(given_up::INT) FILTER (hour(start) < 8) AS early_surrender_rate, avg(given_up::INT) FILTER (hour(start) >= 8) AS later_surrender_rate
    FROM days JOIN matches ON start::DATE <= game_date GROUP BY game_date)
SELECT *, early_surrender_rate - later_surrender_rate AS rate_gap FROM counted"""

RENAMES_SQL = """WITH names AS (
    SELECT json_extract_string(payload, '$.puuid') AS puuid, json_extract_string(payload, '$.name') AS new_name, fetched_at AS new_time
    FROM identity_docs
    WHERE status = 200 AND json_valid(payload) AND json_type(payload, '$.puuid') = 'VARCHAR' AND json_type(payload, '$.name') = 'VARCHAR'),
pairs AS (
    SELECT puuid, lag(new_name) OVER w AS old_name, new_name, lag(new_time) OVER w AS old_time, new_time
    FROM names WINDOW w AS (PARTITION BY puuid ORDER BY new_time, new_name))
SELECT * FROM pairs WHERE old_name <> new_name"""

_LOADS = """loads AS (
    SELECT leauge, queue, retriveTime AS load_time, lag(retriveTime) OVER (PARTITION BY leauge, queue ORDER BY retriveTime) AS previous_time
    FROM (SELECT DISTINCT leauge, queue, retriveTime FROM roster_snapshots))"""

ROSTER_CHURN_SQL = f"""WITH {_LOADS}, points AS (
    SELECT leauge, queue, retriveTime AS t, summonerPuuid AS puuid, max(leaguePoints) AS lp FROM roster_snapshots GROUP BY ALL),
ranked AS (
    SELECT *, CASE WHEN lp IS NOT NULL THEN 1 + (SELECT count(*) FROM points b
        WHERE b.leauge = a.leauge AND b.queue = a.queue AND b.t = a.t AND b.lp > a.lp) END AS rank FROM points a),
later AS (SELECT l.*, puuid, rank FROM loads l JOIN ranked r ON l.leauge = r.leauge AND l.queue = r.queue AND load_time = t WHERE previous_time IS NOT NULL),
earlier AS (SELECT l.*, puuid, rank FROM loads l JOIN ranked r ON l.leauge = r.leauge AND l.queue = r.queue AND previous_time = t)
SELECT leauge, queue, load_time, puuid, previous_time,
    CASE WHEN earlier.load_time IS NULL THEN 'joined' WHEN later.load_time IS NULL THEN 'left' ELSE 'stayed' END AS change,
    earlier.rank AS previous_rank, later.rank AS rank, earlier.rank - later.rank AS rank_change
FROM later FULL JOIN earlier USING (leauge, queue, load_time, previous_time, puuid)"""

LADDER_PROGRESS_SQL = f"""WITH {_CLEAN}, {_LOADS}, best AS (
    SELECT leauge, queue, retriveTime AS t, summonerPuuid AS puuid, max(leaguePoints) AS lp, max(totalGames) AS games, max(wins) AS wins
    FROM roster_snapshots GROUP BY ALL)
SELECT l.leauge, l.queue, load_time, b.puuid, previous_time, b.lp - a.lp AS lp_change, b.games - a.games AS ladder_games, b.wins - a.wins AS ladder_wins,
    (SELECT count(*) FROM clean c WHERE c.summoner_puuid = b.puuid AND game_start_time >= previous_time AND game_start_time < load_time) AS recorded_games,
    (SELECT count(*) FROM clean c WHERE c.summoner_puuid = b.puuid AND game_start_time >= previous_time AND game_start_time < load_time AND win) AS recorded_wins
FROM loads l
JOIN best a ON a.leauge = l.leauge AND a.queue = l.queue AND a.t = previous_time
JOIN best b ON b.leauge = l.leauge AND b.queue = l.queue AND b.t = load_time AND b.puuid = a.puuid"""

MATCH_COVERAGE_SQL = f"""WITH {_CLEAN},
histories AS ({ASSEMBLED_HISTORIES_SQL}),
rejects AS ({REJECTED_DOCUMENTS_SQL}),
listed AS (SELECT match_id, count(DISTINCT puuid) AS n FROM (SELECT puuid, unnest(match_ids) AS match_id FROM histories WHERE complete) GROUP BY match_id),
docs AS (SELECT match_id, bool_or(doc_id NOT IN (SELECT doc_id FROM rejects)) AS usable FROM match_docs GROUP BY match_id),
loaded AS (SELECT match_id, count(DISTINCT summoner_puuid) AS n FROM raw_matches GROUP BY match_id),
cleaned AS (SELECT match_id, count(*) AS n FROM clean GROUP BY match_id),
ids AS (SELECT match_id FROM listed UNION SELECT match_id FROM docs UNION SELECT match_id FROM loaded)
SELECT match_id, coalesce(listed.n, 0) AS listed_by,
    CASE WHEN usable THEN 'usable' WHEN usable IS NOT NULL THEN 'rejected' ELSE 'none' END AS document,
    coalesce(loaded.n, 0) AS loaded_players, coalesce(cleaned.n, 0) AS clean_players,
    coalesce(listed.n, 0) > 0 AND NOT coalesce(usable, false) AS fetch_again
FROM ids LEFT JOIN listed USING (match_id) LEFT JOIN docs USING (match_id) LEFT JOIN loaded USING (match_id) LEFT JOIN cleaned USING (match_id)
WHERE match_id IS NOT NULL"""
