"""Column expressions: time conversion, derived measures, store keys and JSON fields."""

from ladderlake.functions.json import encode, is_json_object, is_well_formed, parse, string_array
from ladderlake.functions.keys import history_key, match_key, player_key
from ladderlake.functions.measures import creep_score, duration_minutes, per_minute, total_games, win_rate
from ladderlake.functions.time import (
    day_bucket,
    epoch_millis_to_time,
    epoch_seconds_to_time,
    hour_bucket,
    hour_of_day,
    ntz,
    run_clock,
    time_to_epoch_seconds,
    utc_now,
)

__all__ = [
    "creep_score",
    "day_bucket",
    "duration_minutes",
    "encode",
    "epoch_millis_to_time",
    "epoch_seconds_to_time",
    "history_key",
    "hour_bucket",
    "hour_of_day",
    "is_json_object",
    "is_well_formed",
    "match_key",
    "ntz",
    "parse",
    "per_minute",
    "player_key",
    "run_clock",
    "string_array",
    "time_to_epoch_seconds",
    "total_games",
    "utc_now",
    "win_rate",
]
