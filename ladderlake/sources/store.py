"""A document store whose documents expire.

Documents are ``(key, payload, fetched_at)`` rows, partitioned by a hash of the
key and by the day they were fetched. A lookup reads only the days that can hold
live documents and the parts that its keys fall into. Expired documents are
never returned. ``ladderlake.plans.renewal`` moves the live ones to new stores;
removing old folders is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from ladderlake import schemas
from ladderlake.functions.time import day_bucket, ntz
from ladderlake.operators.dedup import latest_per_key
from ladderlake.operators.responses import unexpired
from ladderlake.sources.tables import stored_rows

COLUMNS = schemas.DOCUMENT_STORE_SCHEMA.fieldNames()
TABLE_SCHEMA = StructType(
    [*schemas.DOCUMENT_STORE_SCHEMA.fields, StructField("part", IntegerType(), True), StructField("fetch_day", DateType(), True)]
)


@dataclass(frozen=True)
class DocumentStore:
    """``parts`` must stay what it was when the store at ``path`` was first written."""

    path: str
    lifetime: dt.timedelta = dt.timedelta(days=100)
    parts: int = 16

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.parts)).cast("int")

    def add(self, docs: DataFrame) -> None:
        """Append documents; a key may be stored any number of times."""
        rows = docs.select(*COLUMNS).withColumns({"part": self._part(), "fetch_day": day_bucket("fetched_at")})
        # Rebalancing gives each folder few files, and a folder with much data several of them.
        self._append(rows.hint("rebalance", "part", "fetch_day"))

    def _append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("part", "fetch_day").parquet(self.path, compression="zstd")

    def add_unexpired(self, spark: SparkSession, old: DocumentStore, as_of: dt.datetime) -> None:
        """Append every live document of ``old``. Its files lie as they will here, so nothing is shuffled."""
        rows = old.unexpired(spark, as_of)
        if old.parts == self.parts:
            self._append(rows)
        else:
            self.add(rows)

    def unexpired(self, spark: SparkSession, as_of: dt.datetime) -> DataFrame:
        """Every live document, with its partition columns; only days that can hold one are read."""
        rows = stored_rows(spark, self.path, TABLE_SCHEMA).where(F.col("fetch_day") >= F.lit((as_of - self.lifetime).date()))
        return unexpired(rows, as_of, self.lifetime)

    def _found(self, wanted: DataFrame, as_of: dt.datetime) -> DataFrame:
        spark = wanted.sparkSession
        keys = wanted.select("key").distinct()
        touched = [row[0] for row in keys.select(self._part()).distinct().collect()]  # at most ``parts`` numbers
        return self.unexpired(spark, as_of).where(F.col("part").isin(touched)).select(*COLUMNS).join(keys, "key", "left_semi")

    def live_keys(self, wanted: DataFrame, as_of: dt.datetime) -> DataFrame:
        """Each ``key`` in ``wanted`` that has a live document; no payload is read."""
        return self._found(wanted, as_of).select("key").distinct()

    def live(self, wanted: DataFrame, as_of: dt.datetime) -> DataFrame:
        """The newest live document of each ``key`` in ``wanted``; ties go to the first payload in order.

        A document exactly as old as the lifetime has expired.
        """
        return latest_per_key(self._found(wanted, as_of), ["key"], "fetched_at", [F.col("payload").asc_nulls_last()])

    def documents(self, spark: SparkSession) -> DataFrame:
        """Every stored document, expired ones included."""
        return stored_rows(spark, self.path, TABLE_SCHEMA).select(*COLUMNS)
