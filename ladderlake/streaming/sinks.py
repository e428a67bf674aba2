"""Streaming queries that keep tables current as new input files arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ladderlake import schemas
from ladderlake.functions.time import day_bucket, hour_bucket
from ladderlake.operators.dedup import latest_per_key
from ladderlake.plans import ingest, marts
from ladderlake.session import new_folder
from ladderlake.sources import tables as layout
from ladderlake.sources.documents import decode_matches
from ladderlake.sources.lake import materialize

STREAMED_ROSTER_SCHEMA = StructType([*layout.ROSTER_TABLE_SCHEMA.fields, StructField("load_id", LongType(), True)])


def read_table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """New files of one table as a stream, whether ``{name}.parquet`` is a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads a single file only by a pattern; this one matches no other table's name.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_matches_stream(raw_stream: DataFrame, table: str, checkpoint: str, stats_root: str | None = None) -> StreamingQuery:
    """Merge each batch of raw match rows into the clean match table at ``table``.

    Late rows are never dropped; an older load never replaces a newer one,
    because each batch goes through the same newest-wins merge as a rebuild.
    With ``stats_root`` the hourly statistics are brought up to date after every
    batch from the hour partitions the merge rewrote (see ``refresh_hourly_statistics``).
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        touched = layout.merge_clean_matches(spark, table, batch, new_folder(spark, f"merge-{epoch}"))
        if stats_root is not None:
            refresh_hourly_statistics(spark, table, touched, stats_root)

    return (
        raw_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


HOUR_SUMS_SCHEMA = (
    "lane STRING, n_kills BIGINT, s_kills BIGINT, n_deaths BIGINT, s_deaths BIGINT, n_assists BIGINT, "
    "s_assists BIGINT, n_len BIGINT, s_len DOUBLE, n_cs BIGINT, s_cs DOUBLE, n_gold BIGINT, s_gold DOUBLE, "
    "n_dmg BIGINT, s_dmg DOUBLE, start_hour TIMESTAMP_NTZ"
)
HOUR_GAMES_SCHEMA = "games BIGINT, start_hour TIMESTAMP_NTZ"


def _games_by_last_start(spark: SparkSession, table: str, touched: list) -> DataFrame:
    """For each of ``touched`` hours, the number of matches whose latest start is in it.

    Nearly every match lies in one hour. Those that also have rows in other hours
    are looked up there, through the table's index of hours.
    """
    clean = layout.read_clean_matches(spark, table)
    starts = clean.where(layout.in_hours(touched)).select("match_id", "game_start_time")
    other = layout.hours_of_matches(spark, table, starts).where(~F.coalesce(layout.in_hours(touched), F.lit(False)))
    other_hours = [row[0] for row in other.select(layout.HOUR_COLUMN).distinct().collect()]
    if other_hours:
        elsewhere = clean.where(layout.in_hours(other_hours)).join(other.select("match_id"), "match_id", "left_semi")
        starts = starts.union(elsewhere.select("match_id", "game_start_time"))
    last = starts.groupBy("match_id").agg(hour_bucket(F.max("game_start_time")).alias(layout.HOUR_COLUMN))
    last = last.where(layout.in_hours(touched) & F.col(layout.HOUR_COLUMN).isNotNull())
    return last.groupBy(layout.HOUR_COLUMN).agg(F.count(F.lit(1)).alias("games")).select("games", layout.HOUR_COLUMN)


def refresh_hourly_statistics(spark: SparkSession, table: str, touched: list, stats_root: str) -> None:
    """Bring the hourly statistics up to date after a merge rewrote ``touched`` hour partitions.

    Two small tables partitioned by hour bucket hold sums and counts per lane
    and the number of matches that start last in the bucket. Only the
    touched buckets are re-aggregated from the clean table (a partition-pruned
    scan), so the cost of a batch follows the batch, not the table. Re-running
    a batch recomputes the same buckets, so a replay leaves the same result.
    The complete statistics table is then rebuilt from these tables, which have
    at most one row per hour bucket and lane.
    """
    from ladderlake.functions.measures import per_minute
    from ladderlake.functions.time import hour_of_day

    if touched:
        part = layout.read_clean_matches(spark, table).where(layout.in_hours(touched))
        rates = {
            "cs": per_minute("cs", "duration_min"),
            "gold": per_minute("gold", "duration_min"),
            "dmg": per_minute("damage_dealt", "duration_min"),
        }
        sums = part.groupBy(layout.HOUR_COLUMN, "lane").agg(
            F.count("kills").alias("n_kills"),
            F.sum("kills").alias("s_kills"),
            F.count("deaths").alias("n_deaths"),
            F.sum("deaths").alias("s_deaths"),
            F.count("assits").alias("n_assists"),
            F.sum("assits").alias("s_assists"),
            F.count("duration_min").alias("n_len"),
            F.sum("duration_min").alias("s_len"),
            *[agg for k, c in rates.items() for agg in (F.count(c).alias(f"n_{k}"), F.sum(c).alias(f"s_{k}"))],
        )
        sums = sums.select(*[f.split()[0] for f in HOUR_SUMS_SCHEMA.split(", ")])
        _overwrite_partitions(layout.with_emptied_hours(sums, touched), f"{stats_root}/hour_sums", layout.HOUR_COLUMN)
        games = _games_by_last_start(spark, table, touched)
        _overwrite_partitions(layout.with_emptied_hours(games, touched), f"{stats_root}/hour_games", layout.HOUR_COLUMN)
    sums = layout.stored_rows(spark, f"{stats_root}/hour_sums", HOUR_SUMS_SCHEMA).where("lane is not null")
    averages = sums.groupBy(hour_of_day(layout.HOUR_COLUMN).alias("game_start_hour"), "lane").agg(
        *[
            F.try_divide(F.sum(f"s_{k}").cast("double"), F.sum(f"n_{k}")).alias(name)
            for k, name in (
                ("kills", "avg_kills"),
                ("deaths", "avg_deaths"),
                ("assists", "avg_assists"),
                ("len", "avg_game_length"),
                ("cs", "avg_cs_min"),
                ("gold", "avg_gold_min"),
                ("dmg", "avg_dmg_min"),
            )
        ]
    )
    games = layout.stored_rows(spark, f"{stats_root}/hour_games", HOUR_GAMES_SCHEMA).where("games is not null")
    per_hour = games.groupBy(hour_of_day(layout.HOUR_COLUMN).alias("game_start_hour")).agg(F.sum("games").alias("games_played"))
    stats = marts.hourly_sorted(marts.hourly_join(averages, per_hour))
    stats.coalesce(1).write.mode("overwrite").parquet(f"{stats_root}/statistics")


def hourly_statistics_stream(raw_stream: DataFrame, table: str, stats_root: str, checkpoint: str) -> StreamingQuery:
    """Keep the clean table and, after every batch, the complete hourly statistics at
    ``{stats_root}/statistics``."""
    return clean_matches_stream(raw_stream, table, checkpoint, stats_root)


DOC_TABLE_SCHEMA = "doc_id BIGINT, match_id STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING, digest BIGINT, fetch_day DATE"
UNUSABLE_DOC_SCHEMA = f"{DOC_TABLE_SCHEMA}, reason STRING"
DOC_KEY = ["match_id", "fetched_at", "doc_id", "digest"]


def _append_documents(docs: DataFrame, path: str) -> None:
    """Append documents by the day they were fetched, each once; of what is stored, only the keys of those days are read."""
    rows = docs.withColumns({"digest": F.xxhash64("payload"), "fetch_day": day_bucket("fetched_at")}).dropDuplicates(DOC_KEY)
    days = [row[0] for row in rows.select("fetch_day").distinct().collect()]
    among = F.col("fetch_day").isin([day for day in days if day]) | F.col("fetch_day").isNull()
    layout.append_once(rows, path, DOC_KEY, among=among, partition_by="fetch_day")


def newest_documents(spark: SparkSession, docs_table: str) -> DataFrame:
    """The newest document of each match in a table that ``match_facts_stream`` keeps; ties go to the smallest doc_id.

    The choice is made among keys alone, so payloads of older documents are not shuffled.
    """
    docs = layout.stored_rows(spark, docs_table, DOC_TABLE_SCHEMA)
    newest = latest_per_key(docs.select(*DOC_KEY), ["match_id"], "fetched_at", [F.col("doc_id").asc_nulls_last(), F.col("digest")])
    newest = newest.select(*[F.col(k).alias(f"__{k}") for k in DOC_KEY])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in DOC_KEY])
    return docs.join(newest, same, "left_semi").select(*ingest.MATCH_RESPONSE_COLUMNS)


def match_facts_stream(docs_stream: DataFrame, docs_table: str, rejects_table: str, checkpoint: str) -> StreamingQuery:
    """Append every usable match document to ``docs_table``, and the others with their reason to ``rejects_table``.

    Both are partitioned by the day of the fetch, and a replayed batch adds
    nothing, so a batch costs what it holds. ``newest_documents`` reads the
    document that counts for each match.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        judged = decode_matches(batch).select(*ingest.MATCH_RESPONSE_COLUMNS, ingest.reject_reason().alias("reason"))
        judged = materialize(batch.sparkSession, judged, f"judged-{epoch}")
        _append_documents(judged.where("reason IS NULL").drop("reason"), docs_table)
        _append_documents(judged.where("reason IS NOT NULL"), rejects_table)

    return (
        docs_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def roster_snapshots_stream(ladder_stream: DataFrame, identity_docs: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Turn each status-200 ladder response into one stamped roster load appended by day.

    Identities are resolved as of each response's own fetch time. Rows keep the
    ``fetch_id`` of their response as ``load_id``: a response already stored is
    skipped, so a replayed batch adds nothing, and two responses of one instant
    are two loads however they fall into batches.
    """
    from ladderlake.sources.documents import ladder_entries

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        entries = ladder_entries(batch)
        enriched = ingest.enrich_identity_as_of_fetch(entries, identity_docs)
        rows = ingest.roster_transform(enriched.withColumn("load_id", F.col("fetch_id")), F.col("fetched_at"))
        rows = schemas.enforce_declared_types(rows, schemas.DECLARED_ROSTER_TYPES)
        days = rows.select(day_bucket("retriveTime").alias(layout.DAY_COLUMN)).distinct()
        stored = layout.stored_rows(spark, table, STREAMED_ROSTER_SCHEMA).join(days, layout.DAY_COLUMN, "left_semi")
        layout.append_by_day(rows.join(stored.select("load_id").distinct(), "load_id", "left_anti"), table)

    return (
        ladder_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
