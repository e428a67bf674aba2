"""Derived match and roster measures as column expressions.

Divisions use ``try_divide`` so a zero denominator yields NULL, which averages
skip, instead of failing the job under ANSI mode or producing infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlake.functions.columns import as_column


def duration_minutes(seconds) -> Column:
    """Game length in minutes, unrounded."""
    return as_column(seconds).cast("double") / F.lit(60.0)


def creep_score(lane_minions, neutral_minions) -> Column:
    """Total creeps: lane minions plus neutral monsters."""
    return as_column(lane_minions) + as_column(neutral_minions)


def total_games(wins, losses) -> Column:
    return as_column(wins) + as_column(losses)


def win_rate(wins, losses) -> Column:
    """Wins as a 0-1 fraction of all games; NULL when there are no games or a count is NULL."""
    w = as_column(wins)
    return F.try_divide(w.cast("double"), (w + as_column(losses)).cast("double"))


def per_minute(total, duration_min) -> Column:
    """A total divided by the game length; NULL when the length is 0 or NULL."""
    d = as_column(duration_min).cast("double")
    return F.when(d != 0, F.try_divide(as_column(total).cast("double"), d))
