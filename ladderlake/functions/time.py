"""Time conversions that do not depend on the session or host time zone.

Every timestamp in the tables is a UTC wall time stored as ``TIMESTAMP_NTZ``.
Converting through Spark's zoned ``TIMESTAMP`` would shift values by the session
zone, so all arithmetic here is done against the NTZ epoch instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladderlake.functions.columns import as_column

EPOCH = dt.datetime(1970, 1, 1)


def epoch_ntz() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def epoch_millis_to_time(millis) -> Column:
    """Epoch milliseconds to a UTC wall time, keeping the fraction; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", as_column(millis).cast("bigint"), epoch_ntz())


def epoch_seconds_to_time(seconds) -> Column:
    """Whole epoch seconds to a UTC wall time."""
    return F.timestamp_add("SECOND", as_column(seconds).cast("bigint"), epoch_ntz())


def time_to_epoch_seconds(ts) -> Column:
    """UTC wall time to whole epoch seconds (the fraction is dropped)."""
    t = as_column(ts).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), t)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a UTC wall time, pooling all dates."""
    return F.hour(as_column(ts)).cast("bigint")


def hour_bucket(ts) -> Column:
    """The wall time truncated to its hour (date and hour), as ``TIMESTAMP_NTZ``."""
    t = as_column(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_bucket(ts) -> Column:
    """The calendar date of a wall time."""
    return F.to_date(as_column(ts))


def utc_now() -> dt.datetime:
    """Current UTC wall time, taken once per run so every stamp of the run agrees."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_clock(as_of: dt.datetime | None = None, window=dt.timedelta(days=1)) -> tuple[dt.datetime, dt.datetime]:
    """The run's ``as_of`` instant (now in UTC unless given) and the instant ``window`` before it."""
    end = as_of if as_of is not None else utc_now()
    return end, end - window


def ntz(value: dt.datetime | str) -> Column:
    """A literal UTC wall time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")
