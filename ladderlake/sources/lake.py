"""The document store and read-through fetching.

The store is an append-only Parquet folder of ``(key, payload, fetched_at)``
rows: payloads are kept as the exact response text, never re-encoded. Delivery
into it is at-least-once, so readers take the newest row per key.

Read-through: wanted keys are split into stored and missing with one anti-join;
only the missing ones go to the service. Service answers are written once to a
run folder and read back before anything else uses them, so a retried task or
a second action never asks the service again within the run. Only status-200
answers are appended to the store, so a later run asks again only for earlier
failures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ladderlake import schemas
from ladderlake.functions.time import ntz
from ladderlake.operators.dedup import latest_per_key
from ladderlake.operators.responses import unexpired
from ladderlake.session import new_folder
from ladderlake.sources.store import DocumentStore
from ladderlake.sources.tables import stored_rows

ANSWER_FIELDS = [StructField("status", LongType(), True), StructField("payload", StringType(), True)]


def write_documents(docs: DataFrame, path: str) -> None:
    """Append ``(key, payload, fetched_at)`` rows to the store folder."""
    docs.select(*schemas.DOCUMENT_STORE_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def read_documents(spark: SparkSession, path: str, schema: StructType = schemas.DOCUMENT_STORE_SCHEMA) -> DataFrame:
    """All stored rows; an empty frame with the store schema when nothing was stored yet."""
    return stored_rows(spark, path, schema)


def read_json_folder(spark: SparkSession, path: str) -> DataFrame:
    """``name`` and ``payload`` of every file below ``path``, one document a file.

    ``name`` is the file's place below ``path``; a payload may span lines.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    below = F.element_at(F.split(F.col("_metadata.file_path"), f"/{path.rstrip('/').rsplit('/', 1)[-1]}/", 2), -1)
    documents = files.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("name"), F.col("value").alias("payload"))
    # Spark gives a task about 30 files, however small; a job over very many of them would then write as many small files.
    return documents.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


class RecordedService:
    """Answers requests from a table of recorded answers (one per request key).

    Stands in for the live API when re-running loads from captured responses;
    a request with no recorded answer gets status 404 and no body.
    """

    def __init__(self, answers: DataFrame, on: Sequence[str]):
        self.answers = answers.select(*on, "status", "payload")
        self.on = list(on)

    def answer(self, requests: DataFrame) -> DataFrame:
        got = requests.join(self.answers, self.on, "left")
        return got.withColumn("status", F.coalesce(F.col("status"), F.lit(404).cast("bigint")))


class FetchService:
    """Answers requests by calling ``fetch(kind, params) -> (status, body)`` on the
    executors, a batch of requests at a time through ``mapInPandas``.

    ``fetch`` must be picklable and importable on the workers. ``parallelism``
    caps the number of concurrent callers (the partitions the requests are
    spread over), which is how the service's rate limit is respected.
    """

    def __init__(self, fetch: Callable[[str, dict], tuple[int, str | None]], kind: str, parallelism: int = 8):
        self.fetch = fetch
        self.kind = kind
        self.parallelism = parallelism

    def answer(self, requests: DataFrame) -> DataFrame:
        fetch, kind = self.fetch, self.kind
        out_schema = StructType([*requests.schema.fields, *ANSWER_FIELDS])
        names = requests.columns

        def call(batches):
            for pdf in batches:
                statuses, bodies = [], []
                for rec in pdf[names].to_dict("records"):
                    status, body = fetch(kind, rec)
                    statuses.append(int(status))
                    bodies.append(body)
                yield pdf.assign(status=pd.Series(statuses, dtype="int64"), payload=pd.Series(bodies, dtype=object))

        return requests.repartition(self.parallelism).mapInPandas(call, out_schema)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder on shared storage and read it back.

    Cuts lineage: later actions, and retried tasks, read the written answers
    instead of re-running the plan that produced them (which may call a service).
    """
    path = new_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``ids``, a table with that column alone.

    Which ids of ``rows`` are wanted is found without their other columns. The rows then
    meet the shorter list, of the wanted ids or of the others, and stay where they are
    if that can be broadcast.
    """
    spark = rows.sparkSession
    present = rows.select(column).where(F.col(column).isNotNull()).distinct()
    wanted = ids.select(column, F.lit(True).alias("wanted")).distinct()
    marked = materialize(spark, present.join(wanted, column, "left").select(column, F.col("wanted").isNotNull().alias("wanted")), "marked-ids")
    n_wanted, n_other = marked.agg(F.count_if("wanted"), F.count_if(~F.col("wanted"))).first()
    if n_wanted <= n_other:
        return rows.join(materialize(spark, marked.where("wanted").select(column), "wanted-ids"), column, "left_semi")
    others = materialize(spark, marked.where("NOT wanted").select(column), "other-ids")
    return rows.where(F.col(column).isNotNull()).join(others, column, "left_anti")


def read_through(
    spark: SparkSession,
    wanted: DataFrame,
    key: Column,
    store: DocumentStore,
    service,
    as_of: dt.datetime,
) -> DataFrame:
    """Per wanted row: the newest live stored document ('stored'), or the service's
    answer ('fetched' for status 200, which is appended to the store; 'failed'
    otherwise, with the status and error body, and nothing stored).

    Returns the wanted columns plus ``key``, ``source``, ``status``, ``payload`` and
    ``fetched_at``, which is ``as_of`` for what was fetched now and NULL for failures.
    """
    wanted_k = wanted.withColumn("key", key)
    stored = store.live(wanted_k, as_of)
    hits = wanted_k.join(stored, "key", "inner").select(
        *wanted_k.columns, F.lit("stored").alias("source"), F.lit(200).cast("bigint").alias("status"), "payload", "fetched_at"
    )
    misses = wanted_k.join(store.live_keys(wanted_k, as_of), "key", "left_anti")
    answers = materialize(spark, service.answer(misses), "answers")
    answered = answers.select(
        *wanted_k.columns,
        F.when(F.col("status") == 200, F.lit("fetched")).otherwise(F.lit("failed")).alias("source"),
        "status",
        "payload",
        F.when(F.col("status") == 200, ntz(as_of)).alias("fetched_at"),
    )
    # What was found is written before the store grows, so it never sees its own appends; the answers are written already.
    result = materialize(spark, hits, "read-through").unionByName(answered)
    good = answers.where(F.col("status") == 200)
    store.add(good.select("key", "payload", ntz(as_of).alias("fetched_at")))
    return result


IDENTITY_STORE_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("lookup_by", StringType(), True),
        StructField("lookup_value", StringType(), True),
        StructField("payload", StringType(), True),
        StructField("fetched_at", schemas.TS, True),
    ]
)


def identity_read_through(
    spark: SparkSession,
    pairs: DataFrame,
    store_path: str,
    service,
    as_of: dt.datetime,
    lifetime: dt.timedelta = dt.timedelta(days=100),
) -> DataFrame:
    """Per (summonerName, summonerId): a live stored identity found by name, else by id
    ('stored'); otherwise the service is asked by name and, only if that fails,
    by id ('fetched', stored under the pair's key with the lookup that hit);
    'failed' when both fail, with nothing stored.

    Returns ``summonerName, summonerId, source, status, payload, fetched_at``. Each round of
    service answers is written once before it is used.
    """
    from ladderlake.functions.keys import player_key
    from ladderlake.operators.lookup import fallback_lookup

    # Only live answers to the wanted lookups are ranked.
    by_name_or_id = F.array(
        F.struct(F.lit("name").alias("lookup_by"), F.col("summonerName").alias("lookup_value")),
        F.struct(F.lit("id").alias("lookup_by"), F.col("summonerId").alias("lookup_value")),
    )
    sought = pairs.select(F.inline(by_name_or_id)).distinct()
    store = unexpired(read_documents(spark, store_path, IDENTITY_STORE_SCHEMA), as_of, lifetime)
    store = store.join(sought, ["lookup_by", "lookup_value"], "left_semi")
    newest = latest_per_key(store, ["lookup_by", "lookup_value"], "fetched_at", [F.col("payload").asc_nulls_last()])
    found = fallback_lookup(pairs, "summonerName", "summonerId", newest, F.struct("payload", "fetched_at"))
    hits = found.where(F.col("identity").isNotNull()).select(
        "summonerName",
        "summonerId",
        F.lit("stored").alias("source"),
        F.lit(200).cast("bigint").alias("status"),
        F.col("identity.payload").alias("payload"),
        F.col("identity.fetched_at").alias("fetched_at"),
    )
    misses = found.where(F.col("identity").isNull()).select("summonerName", "summonerId")
    by_name = materialize(
        spark,
        service.answer(misses.withColumns({"lookup_by": F.lit("name"), "lookup_value": F.col("summonerName")})),
        "identity-by-name",
    )
    retry = by_name.where(F.col("status") != 200).select("summonerName", "summonerId")
    by_id = materialize(
        spark,
        service.answer(retry.withColumns({"lookup_by": F.lit("id"), "lookup_value": F.col("summonerId")})),
        "identity-by-id",
    )
    answered = by_name.where(F.col("status") == 200).unionByName(by_id)
    result = materialize(
        spark,
        hits.unionByName(
            answered.select(
                "summonerName",
                "summonerId",
                F.when(F.col("status") == 200, F.lit("fetched")).otherwise(F.lit("failed")).alias("source"),
                "status",
                F.when(F.col("status") == 200, F.col("payload")).alias("payload"),
                F.when(F.col("status") == 200, ntz(as_of)).alias("fetched_at"),
            )
        ),
        "identity-read-through",
    )
    good = answered.where(F.col("status") == 200).select(
        player_key("summonerName", "summonerId").alias("key"),
        "lookup_by",
        "lookup_value",
        "payload",
        ntz(as_of).alias("fetched_at"),
    )
    good.write.mode("append").parquet(store_path)
    return result
