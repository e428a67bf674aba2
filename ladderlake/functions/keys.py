"""Document-store keys for identities, matches and history requests.

Key formats (they must stay stable so stored documents are found again):
    players/{summonerName}_{summonerId}.json
    matches/{matchId}.json
    match-history/{puuid}-{type}-{start}-{end}.json   with start and end as MM-dd-yyyy_HH:mm:ss
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlake.functions.columns import as_column
from ladderlake.functions.time import epoch_seconds_to_time

HISTORY_TIME_FORMAT = "MM-dd-yyyy_HH:mm:ss"


def player_key(summoner_name, summoner_id) -> Column:
    return F.concat(F.lit("players/"), as_column(summoner_name), F.lit("_"), as_column(summoner_id), F.lit(".json"))


def match_key(match_id) -> Column:
    return F.concat(F.lit("matches/"), as_column(match_id), F.lit(".json"))


def history_key(puuid, match_type, start_seconds, end_seconds) -> Column:
    """Key of one history request; the window bounds are epoch seconds shown as UTC wall time."""
    start = F.date_format(epoch_seconds_to_time(start_seconds), HISTORY_TIME_FORMAT)
    end = F.date_format(epoch_seconds_to_time(end_seconds), HISTORY_TIME_FORMAT)
    return F.concat(
        F.lit("match-history/"),
        as_column(puuid),
        F.lit("-"),
        as_column(match_type),
        F.lit("-"),
        start,
        F.lit("-"),
        end,
        F.lit(".json"),
    )
