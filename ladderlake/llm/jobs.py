"""The corpus operators over a folder of standard tables (``{folder}/{table}.parquet``), one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.fingerprints import fingerprint_documents
from ladderlake.llm.jaccard_join import one_of_each_group, similar_documents
from ladderlake.llm.leaks import find_leaks, without_leaks
from ladderlake.llm.licenses import find_licenses, known_licenses
from ladderlake.llm.lines import repeated_lines
from ladderlake.llm.mixing import mix_sources
from ladderlake.llm.repeats import remove_repeated_passages
from ladderlake.llm.saved import bound_batches
from ladderlake.llm.sentences import decode_texts, encode_texts
from ladderlake.llm.tokens import read_tokens, write_tokens
from ladderlake.llm.toxicity import score_documents, train, without_toxic
from ladderlake.session import new_folder
from ladderlake.sources.folder import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_documents(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the digest of what is left once repeated passages are removed."""
    kept = remove_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited text and to the next document."""
    return fingerprint_documents(_documents(spark, folder))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every known licence text or notice in a document."""
    return find_licenses(_documents(spark, folder), known_licenses(spark))


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its lines that repeat an earlier line of the corpus."""
    return repeated_lines(_documents(spark, folder))


TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read them back.

    The tokenizer file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_folder(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        write_tokens(docs, f.read(), path, END_ID)
    return read_tokens(spark, path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files of the whole table."""
    ids = encode_documents(spark, _documents(spark, folder))
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


SENTENCE_MODEL = "piece_bpe_32k.model"


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them.

    ``agrees`` says whether the sentencepiece library gives the same ids. The model file
    lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SENTENCE_MODEL), "rb") as f:
        model = f.read()
    encoded = encode_texts(_documents(spark, folder), model)
    counted = encoded.select(
        "doc_id", "agrees", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256")
    )
    return decode_texts(counted, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "agrees")


HELD_OUT = 2  # of four groups of documents, the one whose labels are not learned from


def _group():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def _toxicity_model(spark: SparkSession, folder: str):
    labels = read_table(spark, folder, "labels").where(_group() != HELD_OUT)
    return train(_documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a quarter of the labels is held out to judge it."""
    scores = score_documents(_documents(spark, folder), _toxicity_model(spark, folder))
    return scores.select("doc_id", F.coalesce(_group() == HELD_OUT, F.lit(False)).alias("held_out"), "score", "predicted", "passages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return find_leaks(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mixed = mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    bound_batches(spark)
    return without_toxic(docs, _toxicity_model(spark, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least doc_id."""
    bound_batches(spark)
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    bound_batches(spark)
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def repeat_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the training mix takes them."""
    bound_batches(spark)
    # Other columns are passed on under names that clash with nothing.
    names = [c if c in ("doc_id", "text", "source") else f"other_{i}" for i, c in enumerate(docs.columns)]
    mixed = mix_sources(docs.toDF(*names)).where("mix.copies > 0")
    return mixed.select(*names, F.explode(F.array_repeat(F.lit(True), F.col("mix.copies")))).select(*names).toDF(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, in their files' order."""
    bound_batches(spark)
    return encode_documents(spark, docs)
