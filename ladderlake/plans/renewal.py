"""Renewing the document stores: live documents stay, expired ones go and are fetched again.

The stores are those of ``ladderlake.plans.daily``, under one root folder. A
renewal writes new stores under a new root. They hold every live document and
what was fetched again, but nothing expired; loads then go on with the new root.
The old folders are left as they are until the storage's lifecycle rules remove them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.functions.keys import match_key
from ladderlake.operators.responses import unexpired
from ladderlake.plans.daily import Services
from ladderlake.sources.lake import IDENTITY_STORE_SCHEMA, identity_read_through, read_documents, read_through
from ladderlake.sources.store import DocumentStore

LIFETIME = dt.timedelta(days=100)


def renew_stores(
    matches: DataFrame, players: DataFrame, services: Services, root: str, new_root: str, as_of: dt.datetime, lifetime: dt.timedelta = LIFETIME
) -> DataFrame:
    """Write the stores under ``root`` anew under ``new_root`` and fetch what the wanted rows lack there.

    ``matches`` has ``match_id``, ``players`` has ``summonerName`` and ``summonerId``;
    each row is wanted once. Returns one row for each: ``kind`` (match or player), ``name``,
    ``id``, ``source`` (stored, fetched or failed), ``fetched_at`` and ``payload``.
    Failures are not stored, so a renewal of the new stores asks only for them.
    """
    spark = matches.sparkSession
    for name in ("matches", "histories"):
        DocumentStore(f"{new_root}/{name}", lifetime).add_unexpired(spark, DocumentStore(f"{root}/{name}", lifetime), as_of)
    identities = read_documents(spark, f"{root}/identities", IDENTITY_STORE_SCHEMA)
    unexpired(identities, as_of, lifetime).write.mode("append").parquet(f"{new_root}/identities")

    got = read_through(spark, matches.select("match_id").distinct(), match_key("match_id"), DocumentStore(f"{new_root}/matches", lifetime), services.matches, as_of)
    documents = got.withColumns({"kind": F.lit("match"), "name": F.lit(None).cast("string"), "id": F.col("match_id")})
    pairs = players.select("summonerName", "summonerId").distinct()
    found = identity_read_through(spark, pairs, f"{new_root}/identities", services.identities, as_of, lifetime)
    people = found.withColumns({"kind": F.lit("player"), "name": F.col("summonerName"), "id": F.col("summonerId")})
    payload = F.when(F.col("source") != "failed", F.col("payload")).alias("payload")
    return documents.select("kind", "name", "id", "source", "fetched_at", payload).unionByName(people.select("kind", "name", "id", "source", "fetched_at", payload))
