"""Raw and mart tables on shared storage: partitioned appends, pruned scans, full rebuilds.

Time partitioning follows the ingestion: roster snapshots by day of their stamp,
match facts by the hour bucket (date and hour) of the game start. Writers range
partition on the partition column plus the clustering columns, so one hot hour
is split across many tasks and each file comes out sorted for Parquet min/max
skipping on ``lane`` and ``champion``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from ladderlake import schemas
from ladderlake.functions.time import day_bucket, hour_bucket, ntz

DAY_COLUMN = "snapshot_day"
HOUR_COLUMN = "start_hour"

ROSTER_TABLE_SCHEMA = StructType([*schemas.ROSTER_SCHEMA.fields, StructField(DAY_COLUMN, DateType(), True)])
MATCH_TABLE_SCHEMA = StructType([*schemas.RAW_MATCH_SCHEMA.fields, StructField(HOUR_COLUMN, TimestampNTZType(), True)])
MART_MATCH_TABLE_SCHEMA = StructType(
    [f for f in schemas.RAW_MATCH_SCHEMA.fields if f.name != "retrieve_time"]
    + [StructField(HOUR_COLUMN, TimestampNTZType(), True)]
)


def stored_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of the Parquet table at ``path``; none when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df


def append_once(
    rows: DataFrame, path: str, keys: Sequence[str], among: Column | None = None, partition_by: str | None = None
) -> None:
    """Append the rows whose ``keys`` (NULLs are equal) the table at ``path`` does not hold yet.

    A load that is run again after it stopped then adds nothing twice. ``among``
    says which stored rows can match, so that the scan skips the others.
    """
    stored = stored_rows(rows.sparkSession, path, rows.schema)
    if among is not None:
        stored = stored.where(among)
    stored = stored.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    rows.join(stored, same, "left_anti").write.parquet(path, mode="append", partitionBy=partition_by)


def _write_clustered(
    df: DataFrame,
    path: str,
    mode: str,
    partition_col: str,
    cluster_cols: Sequence[str],
    spread_cols: Sequence[str],
    partitions: int | None,
) -> None:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [partition_col, *cluster_cols, *spread_cols]
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_by_day(roster: DataFrame, path: str, partitions: int | None = None) -> None:
    """Append roster rows under ``snapshot_day`` = the date of ``retriveTime``."""
    rows = roster.withColumn(DAY_COLUMN, day_bucket("retriveTime"))
    _write_clustered(rows, path, "append", DAY_COLUMN, ["summonerPuuid"], [], partitions)


def append_by_hour_clustered(
    matches: DataFrame, path: str, partitions: int | None = None, cluster_cols: Sequence[str] = ("lane", "champion")
) -> None:
    """Append match rows under ``start_hour`` (game start truncated to the hour),
    each file sorted by ``lane`` then ``champion``.

    The match and player ids extend the range-partitioning key only to split a
    single very large (hour, lane, champion) group over several files.
    """
    rows = matches.withColumn(HOUR_COLUMN, hour_bucket("game_start_time"))
    _write_clustered(rows, path, "append", HOUR_COLUMN, list(cluster_cols), ["match_id", "summoner_puuid"], partitions)


def overwrite_by_hour(matches: DataFrame, path: str, partitions: int | None = None) -> None:
    """Replace the whole table at ``path`` with ``matches``, partitioned by hour of game start."""
    rows = matches.withColumn(HOUR_COLUMN, hour_bucket("game_start_time"))
    _write_clustered(rows, path, "overwrite", HOUR_COLUMN, ["lane", "champion"], ["match_id", "summoner_puuid"], partitions)


def read_roster_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROSTER_TABLE_SCHEMA).parquet(path)


def in_range(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Whether a game starts in ``[start, end)``, said for the hour partitions as well as for the rows."""
    cond = F.lit(True)
    if start is not None:
        floor_hour = start.replace(minute=0, second=0, microsecond=0)
        cond = cond & (F.col(HOUR_COLUMN) >= ntz(floor_hour)) & (F.col("game_start_time") >= ntz(start))
    if end is not None:
        cond = cond & (F.col(HOUR_COLUMN) <= ntz(end)) & (F.col("game_start_time") < ntz(end))
    return cond


def read_match_table(
    spark: SparkSession,
    path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    schema: StructType = MATCH_TABLE_SCHEMA,
) -> DataFrame:
    """Scan an hour-partitioned match table with its declared schema over
    ``[start, end)`` of ``game_start_time``.

    The hour-bucket predicate is implied by the time range and added explicitly,
    so Spark prunes partitions outside the range before listing their files; the
    exact time predicate is then pushed into the Parquet reader.
    """
    return spark.read.schema(schema).parquet(path).where(in_range(start, end))


def read_raw_matches(spark: SparkSession, path: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Scan a raw match table with its declared schema, optionally over ``[start, end)``.

    For an unpartitioned file the range is pushed down to Parquet row-group
    statistics; use ``read_match_table`` for the hour-partitioned layout.
    """
    df = spark.read.schema(schemas.RAW_MATCH_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("game_start_time") >= ntz(start))
    if end is not None:
        df = df.where(F.col("game_start_time") < ntz(end))
    return df


def append_snapshot_once(spark: SparkSession, batch: DataFrame, path: str, partitions: int | None = None) -> int:
    """Append a roster batch unless rows for its (leauge, queue, retriveTime) are already stored.

    The check is per triple, so a batch is appended whole or not at all; a
    restarted load whose snapshot already landed appends nothing. Only the
    partitions of the batch's days are read for the check. Returns the number
    of triples appended.
    """
    keys = batch.select(*schemas.SNAPSHOT_KEY).distinct()
    days = keys.select(day_bucket("retriveTime").alias(DAY_COLUMN)).distinct()
    existing = stored_rows(spark, path, ROSTER_TABLE_SCHEMA)
    stored = existing.join(days, DAY_COLUMN, "left_semi").select(*schemas.SNAPSHOT_KEY).distinct()
    new_keys = keys.join(stored, schemas.SNAPSHOT_KEY, "left_anti")
    n_new = new_keys.count()
    if n_new:
        append_by_day(batch.join(new_keys, schemas.SNAPSHOT_KEY, "left_semi"), path, partitions)
    return n_new


def in_hours(hours: Sequence[dt.datetime | None]) -> Column:
    """Whether a row lies in one of these hour buckets; None is the bucket of rows without a start time."""
    known = F.col(HOUR_COLUMN).isin([h for h in hours if h is not None])
    return known | F.col(HOUR_COLUMN).isNull() if None in hours else known


def with_emptied_hours(rows: DataFrame, hours: Sequence[dt.datetime | None]) -> DataFrame:
    """``rows`` and, for each of ``hours`` that has none, one row that is NULL but for its hour.

    An overwrite by partition leaves a partition alone when no row goes there.
    The empty row makes it replace the partition of an hour that lost all its
    rows; readers leave such rows out.
    """
    bucket = StructType([StructField("__hour", TimestampNTZType(), True)])
    wanted = rows.sparkSession.createDataFrame([(h,) for h in hours], bucket)
    filled = rows.select(HOUR_COLUMN).distinct()
    emptied = wanted.join(filled, F.col("__hour").eqNullSafe(F.col(HOUR_COLUMN)), "left_anti")
    return rows.unionByName(emptied.withColumnRenamed("__hour", HOUR_COLUMN), allowMissingColumns=True)


def read_clean_matches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a clean match table kept by ``merge_clean_matches``; they always have a lane."""
    return stored_rows(spark, path, MATCH_TABLE_SCHEMA).where(F.col("lane").isNotNull())


HOUR_INDEX = "_match_hours"
INDEX_PARTS = 16
INDEX_SCHEMA = StructType(
    [StructField("match_id", StringType(), True), StructField(HOUR_COLUMN, TimestampNTZType(), True), StructField("part", IntegerType(), True)]
)


def _match_hours(rows: DataFrame) -> DataFrame:
    return rows.select("match_id", HOUR_COLUMN).distinct().withColumn("part", F.pmod(F.xxhash64("match_id"), F.lit(INDEX_PARTS)).cast("int"))


def hours_of_matches(spark: SparkSession, path: str, matches: DataFrame) -> DataFrame:
    """``(match_id, start_hour, part)``: the hours of the clean table at ``path`` that hold, or once held, these matches.

    Read from the table's index, and of that only the parts that the matches fall into.
    """
    wanted = _match_hours(matches.select("match_id", F.lit(None).cast("timestamp_ntz").alias(HOUR_COLUMN))).drop(HOUR_COLUMN)
    parts = [row[0] for row in wanted.select("part").distinct().collect()]  # at most INDEX_PARTS numbers
    index = stored_rows(spark, f"{path}/{HOUR_INDEX}", INDEX_SCHEMA).where(F.col("part").isin(parts))
    return index.join(wanted.select("match_id"), "match_id", "left_semi")


def _index_hours(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Add the hours of ``incoming`` to the index; a table without one is read once to make it."""
    index = f"{path}/{HOUR_INDEX}"
    entries = _match_hours(incoming)
    if stored_rows(spark, index, INDEX_SCHEMA).isEmpty():
        entries = _match_hours(read_clean_matches(spark, path)).union(entries).distinct()
    else:
        known = hours_of_matches(spark, path, incoming).select(F.col("match_id").alias("__match"), F.col(HOUR_COLUMN).alias("__hour"))
        same = (F.col("match_id") == F.col("__match")) & F.col(HOUR_COLUMN).eqNullSafe(F.col("__hour"))
        entries = entries.join(known, same, "left_anti")
    entries.hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(index)


def merge_clean_matches(
    spark: SparkSession, path: str, batch: DataFrame, scratch: str, partitions: int | None = None
) -> list[dt.datetime]:
    """Upsert newly loaded raw rows into the hour-partitioned clean match table at ``path``.

    The table holds the clean rows with their ``retrieve_time``. Per (player,
    match), the kept row is the one a full rebuild would keep: blank lanes are
    dropped from the batch first and the newest load wins, ties broken by the
    other columns. Only the hour partitions touched by the batch, or holding an
    older copy of one of its matches, are read and rewritten (dynamic partition
    overwrite), also those that lose all their rows; the rest of the table is left as it is.
    A small index of the hours of each match, below the table in a folder that
    its readers skip, says which those are. It is extended before the table, so
    a merge that stopped can run again, and a full rebuild removes it with the table.
    Read the table with ``read_clean_matches``. The merged partitions
    are staged in ``scratch`` first because a table cannot be overwritten while
    the same job reads it. Returns the hour buckets that were rewritten (one
    per hour the batch spans, so a short list).
    """
    from ladderlake.plans.marts import newest_load, valid_lane

    incoming = valid_lane(batch.select(*schemas.RAW_MATCH_COLUMNS)).withColumn(HOUR_COLUMN, hour_bucket("game_start_time"))
    _index_hours(spark, path, incoming)
    hours = hours_of_matches(spark, path, incoming).select(HOUR_COLUMN).distinct()
    touched = sorted((r[0] for r in hours.collect()), key=lambda hour: hour or dt.datetime.min)
    table = read_clean_matches(spark, path)
    current = table.where(in_hours(touched))
    merged = newest_load(current.drop(HOUR_COLUMN).unionByName(incoming.drop(HOUR_COLUMN)))
    merged.write.mode("overwrite").parquet(scratch)
    staged = spark.read.schema(schemas.RAW_MATCH_SCHEMA).parquet(scratch)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = with_emptied_hours(staged.withColumn(HOUR_COLUMN, hour_bucket("game_start_time")), touched)
        _write_clustered(rows, path, "overwrite", HOUR_COLUMN, ["lane", "champion"], ["match_id", "summoner_puuid"], partitions)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return touched
