"""The corpus pipeline: from raw documents to the token files that training reads.

``run`` applies the stages in order. Each stage takes ``(spark, docs, folder)``
and returns a DataFrame, which is written as Parquet to the cluster's shared
folder and read again as the next stage's documents. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlake.llm import jobs
from ladderlake.llm.saved import saved
from ladderlake.sources.folder import read_table

STAGES = [
    ("drop toxic documents", jobs.drop_toxic),
    ("drop near copies", jobs.drop_near_copies),
    ("drop benchmark leaks", jobs.drop_benchmark_leaks),
    ("repeat by source weight", jobs.repeat_by_source),
    ("write token files", jobs.write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token table of the documents in ``folder`` that pass all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
