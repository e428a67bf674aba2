"""Streams give the batch answer under any batching, and a restart neither loses nor repeats input."""

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ladderlake import schemas
from ladderlake.plans import ingest, marts
from ladderlake.session import new_folder
from ladderlake.sources import folder as tables
from ladderlake.sources import tables as layout
from ladderlake.sources.documents import decode_matches, flatten_participants, ladder_entries
from ladderlake.streaming import sinks


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _split(df, folder, name, parts):
    """Write ``df`` as ``parts`` files named like the table, in a shuffled row order."""
    shuffled = df.withColumn("__k", F.rand(7)).orderBy("__k").drop("__k")
    for i in range(parts):
        piece = shuffled.where(F.pmod(F.crc32(F.concat_ws("|", *[F.col(c).cast("string") for c in df.columns])), F.lit(parts)) == i)
        piece.coalesce(1).write.parquet(f"{folder}/stage-{i}")
    return [f"{folder}/stage-{i}" for i in range(parts)]


def rows_of_row(r):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in r)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_in_batches_and_after_restart(spark, small):
    raw = tables.raw_matches(spark, small)
    root = new_folder(spark, "s-clean")
    stages = _split(raw, root, "raw_matches", 3)
    inbox = f"{root}/inbox"
    # First run sees two of the three files, one per micro-batch.
    for i, stage in enumerate(stages[:2]):
        spark.read.parquet(stage).write.parquet(f"{inbox}/part{i}")
    stream = spark.readStream.schema(schemas.RAW_MATCH_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(inbox)
    sinks._run(sinks.clean_matches_stream(stream, f"{root}/table", f"{root}/checkpoint"))
    first = raw.join(spark.read.parquet(*stages[:2]).select(*schemas.MATCH_KEY).distinct(), schemas.MATCH_KEY, "left_semi")
    # The restart picks up only the new file, from the same checkpoint.
    spark.read.parquet(stages[2]).write.parquet(f"{inbox}/part2")
    stream = spark.readStream.schema(schemas.RAW_MATCH_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(inbox)
    sinks._run(sinks.clean_matches_stream(stream, f"{root}/table", f"{root}/checkpoint"))
    got = layout.read_clean_matches(spark, f"{root}/table").select(*schemas.MATCH_FACT_COLUMNS)
    _same(got, marts.clean_matches(raw))
    assert first.count() > 0


def test_hourly_stream_matches_batch(spark, small):
    raw = tables.raw_matches(spark, small)
    root = new_folder(spark, "s-hourly")
    stages = _split(raw, root, "raw_matches", 2)
    stream = spark.readStream.schema(schemas.RAW_MATCH_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).option("pathGlobFilter", "*.parquet").parquet(f"{root}")
    sinks._run(sinks.hourly_statistics_stream(stream, f"{root}-t/table", f"{root}-t/stats", f"{root}-t/checkpoint"))
    got = spark.read.parquet(f"{root}-t/stats/statistics")
    want = marts.game_statistics(marts.clean_matches(raw))
    assert [rows_of_row(r) for r in sorted(got.collect())] == [rows_of_row(r) for r in sorted(want.collect())]
    assert len(stages) == 2


def test_match_facts_stream_keeps_newest_usable_document(spark, small):
    docs = tables.match_docs(spark, small)
    failed = docs.where("status = 200").limit(5).withColumns({"doc_id": -F.col("doc_id"), "status": F.lit(500).cast("long")})
    docs = docs.unionByName(failed)
    root = new_folder(spark, "s-facts")
    _split(docs, root, "match_docs", 2)
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(root)
    sinks._run(sinks.match_facts_stream(stream, f"{root}-t/docs", f"{root}-t/rejects", f"{root}-t/checkpoint"))
    stored = sinks.newest_documents(spark, f"{root}-t/docs")
    got = flatten_participants(decode_matches(stored)).select(*schemas.RAW_MATCH_COLUMNS)
    want = flatten_participants(ingest.usable_documents(docs)).select(*schemas.RAW_MATCH_COLUMNS)
    _same(got, want)
    rejects = spark.read.schema(sinks.UNUSABLE_DOC_SCHEMA).parquet(f"{root}-t/rejects")
    assert rejects.count() == ingest.match_rejects(docs).count() >= 5
    # The same input through a new checkpoint adds nothing.
    sinks._run(sinks.match_facts_stream(stream, f"{root}-t/docs", f"{root}-t/rejects", f"{root}-t/again"))
    assert rejects.count() == ingest.match_rejects(docs).count()
    assert spark.read.schema(sinks.DOC_TABLE_SCHEMA).parquet(f"{root}-t/docs").groupBy("doc_id").count().where("count > 1").count() == 0


def test_roster_stream_loads_each_document_once(spark, small):
    ladder = tables.ladder_docs(spark, small)
    identities = tables.identity_docs(spark, small)
    root = new_folder(spark, "s-roster")
    ladder.write.parquet(f"{root}/in")
    for _ in range(2):
        stream = spark.readStream.schema(ladder.schema).parquet(f"{root}/in")
        sinks._run(sinks.roster_snapshots_stream(stream, identities, f"{root}/table", f"{root}/checkpoint"))
    got = layout.read_roster_table(spark, f"{root}/table")
    entries = ingest.enrich_identity_as_of_fetch(ladder_entries(ladder), identities)
    loads = got.select("leauge", "queue", "retriveTime").distinct().count()
    assert loads == entries.select("league", "queue", "fetched_at").distinct().count()
    assert got.count() == entries.count()


def test_streams_read_only_their_own_table(spark):
    from ladderlake.streaming.sinks import read_table_stream

    folder = new_folder(spark, "t-similar-names")
    for name, n in (("games", 3), ("games_old", 5)):
        spark.range(n).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    out, at = new_folder(spark, "t-similar-out"), new_folder(spark, "t-similar-at")
    stream = read_table_stream(spark, folder, "games", "id long")
    stream.writeStream.format("parquet").option("checkpointLocation", at).trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_two_ladder_responses_of_one_instant_are_two_loads(spark):
    """The responses are made up for the test; each comes in a batch of its own, and one comes again."""
    import datetime as dt
    import json

    from ladderlake.streaming.sinks import STREAMED_ROSTER_SCHEMA, roster_snapshots_stream

    now = dt.datetime(2026, 3, 1)
    entry = {"summonerId": "1", "summonerName": "ann", "leaguePoints": 1, "wins": 1, "losses": 1}
    folder, table, at = (new_folder(spark, f"t-ladder-{name}") for name in ("in", "table", "at"))
    schema = "fetch_id long, league string, queue string, status long, fetched_at timestamp_ntz, payload string"
    identities = spark.createDataFrame(
        [(1, "name", "ann", 200, now, json.dumps({"puuid": "p", "name": "ann", "summonerLevel": 1}))],
        "lookup_id long, lookup_by string, lookup_value string, status long, fetched_at timestamp_ntz, payload string",
    )
    for fetch_id in (1, 2, 2):
        spark.createDataFrame([(fetch_id, "L", "Q", 200, now, json.dumps({"entries": [entry]}))], schema).write.mode("append").parquet(folder)
        roster_snapshots_stream(spark.readStream.schema(schema).parquet(folder), identities, table, at).awaitTermination()
    assert sorted(r.load_id for r in spark.read.schema(STREAMED_ROSTER_SCHEMA).parquet(table).collect()) == [1, 2]
