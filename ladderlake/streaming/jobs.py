"""Streaming jobs over a folder of the standard tables, run until all input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake import schemas
from ladderlake.plans import ingest
from ladderlake.session import configure, new_folder
from ladderlake.sources import folder as tables
from ladderlake.sources import tables as layout
from ladderlake.sources.documents import decode_matches, flatten_participants
from ladderlake.streaming import sinks

MATCH_DOC_SCHEMA = "doc_id BIGINT, match_id STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"
LADDER_DOC_SCHEMA = "fetch_id BIGINT, league STRING, queue STRING, status BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"


def stream_clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """raw_matches read as a stream into the clean match table; the final table."""
    configure(spark)
    root = new_folder(spark, "stream-clean")
    raw = sinks.read_table_stream(spark, folder, "raw_matches", schemas.RAW_MATCH_SCHEMA)
    sinks._run(sinks.clean_matches_stream(raw, f"{root}/table", f"{root}/checkpoint"))
    return layout.read_clean_matches(spark, f"{root}/table").select(*schemas.MATCH_FACT_COLUMNS)


def stream_hourly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """raw_matches read as a stream; the hourly statistics table after the last batch."""
    configure(spark)
    root = new_folder(spark, "stream-hourly")
    raw = sinks.read_table_stream(spark, folder, "raw_matches", schemas.RAW_MATCH_SCHEMA)
    sinks._run(sinks.hourly_statistics_stream(raw, f"{root}/table", f"{root}/stats", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/stats/statistics").orderBy("game_start_hour", "lane")


def stream_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    """match_docs read as a stream; participant rows of each match's newest usable document."""
    configure(spark)
    root = new_folder(spark, "stream-facts")
    docs = sinks.read_table_stream(spark, folder, "match_docs", MATCH_DOC_SCHEMA)
    sinks._run(sinks.match_facts_stream(docs, f"{root}/docs", f"{root}/rejects", f"{root}/checkpoint"))
    return flatten_participants(decode_matches(sinks.newest_documents(spark, f"{root}/docs"))).select(*schemas.RAW_MATCH_COLUMNS)


def stream_roster_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """ladder_docs read as a stream; every load appended to the day-partitioned roster table."""
    configure(spark)
    root = new_folder(spark, "stream-roster")
    ladder = sinks.read_table_stream(spark, folder, "ladder_docs", LADDER_DOC_SCHEMA)
    identities = tables.identity_docs(spark, folder)
    sinks._run(sinks.roster_snapshots_stream(ladder, identities, f"{root}/table", f"{root}/checkpoint"))
    return layout.read_roster_table(spark, f"{root}/table").select(*schemas.ROSTER_COLUMNS)
