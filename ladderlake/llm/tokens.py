"""Documents as token ids in compressed files that give quick access to single short documents.

A token folder holds three Parquet tables:

* ``blocks``: about a megabyte of consecutive documents a row. Each document is
  its own zstandard frame, compressed with one shared dictionary; ``offsets``
  says where each frame begins, so one document is read without the others.
* ``dictionary``: the dictionary's bytes and its SHA-256, which every block names.
* ``index``: the range of doc_ids of each part and the tokens before it.

Ids are little-endian unsigned integers, 16 bits wide where the vocabulary allows.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved
from ladderlake.llm.words import pieces, split_words

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 2000  # documents that the dictionary is trained on
SAMPLE_BYTES = 16 << 10  # of each of them at most
BLOCK_BYTES = 1 << 20
KNOWN_WORDS = 1_000_000  # kept encoded in each worker
AT_ONCE = 2000  # words handed to the tokenizer together

BLOCKS = "part int, block int, dictionary string, width int, doc_ids array<long>, counts array<long>, offsets array<long>, frames binary"

# Bytes between which the tokenizer always cuts: Latin letters, and signs other than those of contractions and special tokens.
_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("A") : ord("Z") + 1] = _KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = 2


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that lower-case, drop white space and never join a letter and
    a sign; so a text's ids are those of its words one after another.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.forget()

    def forget(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, names: np.ndarray, texts: list[str]) -> None:
        if len(self.names) > KNOWN_WORDS:
            self.forget()
        ids = []
        for at in range(0, len(texts), AT_ONCE):  # what the tokenizer says of a word is far larger than its ids
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + AT_ONCE], add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self.names, names)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.names = np.insert(self.names, at, names)
        self.ids = np.concatenate([self.ids, np.fromiter((i for own in ids for i in own), np.uint32, int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the number of ids of each."""
        words = split_words(texts, True, _KINDS)
        if b"<|" in words.data.tobytes():  # names of special tokens are told apart by case
            words = split_words(texts, False, _KINDS)
            words.hashes ^= np.uint64(0xA5A5A5A5A5A5A5A5)
        names, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.names) + len(names) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.names, names)
        new = np.ones(len(names), dtype=bool)
        inside = at < len(self.names)
        new[inside] = self.names[at[inside]] != names[inside]
        if new.any():
            data = words.data.tobytes()
            at = first[new]
            self.learn(names[new], [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        of = np.searchsorted(self.names, names)[of]
        lengths = self.lengths[of]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[of] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        sums = np.concatenate([[0], ends])
        return ids, np.diff(sums[words.first])


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def _encode(model, end_id: int):
    def run(batches):
        encoder = _encoder(model.value)
        kind = f"<u{encoder.width}"
        for batch in batches:
            for piece in pieces(batch):
                ids, counts = encoder.encode(piece["text"])
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(kind).tobytes()
                counts = counts + 1
                ends = np.cumsum(counts) * encoder.width
                frames = [ids[b - n * encoder.width : b] for b, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return run


def train_dictionary(encoded: DataFrame) -> bytes:
    """A zstandard dictionary from a sample of the id arrays: about ``SAMPLE_DOCUMENTS``, drawn by hash before any leaves its task."""
    part = min(1.0, SAMPLE_DOCUMENTS / max(encoded.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1 << 30)) < int(part * (1 << 30))
    sample = encoded.where(drawn).select(F.substring("ids", 1, SAMPLE_BYTES).alias("ids")).limit(2 * SAMPLE_DOCUMENTS)
    samples = [bytes(r.ids) for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples to train on: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _blocks(dictionary, name: str, width: int):
    names = [c.split()[0] for c in BLOCKS.split(", ")]

    def run(batches):
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary.value), write_content_size=True)
        doc_ids, counts, frames, size = [], [], [], 0

        def row():
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            values = [part, block, name, width, doc_ids, counts, offsets, b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, n, ids in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                counts.append(n)
                frames.append(packer.compress(ids.as_buffer()))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    doc_ids, counts, frames, size, block = [], [], [], 0, block + 1
        if frames:
            yield row()

    return run


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every document and write the token folder ``path`` in ascending order of doc_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the content of a tokenizer file (see ``WordEncoder``).
    ``end_id`` ends each document. A null text is an empty one; null doc_ids come
    first; rows that repeat a doc_id are all written, in the order of their ids.
    An empty table gives a folder without documents.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    width = WordEncoder(tokenizer).width
    encoded = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(share(tokenizer), end_id), "doc_id long, n_tokens long, ids binary"), "encoded")
    dictionary = train_dictionary(encoded)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_blocks(share(dictionary), name, width), BLOCKS).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.min(F.array_min("doc_ids")).alias("first_id"), F.max(F.array_max("doc_ids")).alias("last_id"), F.sum(total).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/index")


def _unpack(dictionary):
    def run(batches):
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        for batch in batches:
            for row in batch.to_pylist():
                data, kind = memoryview(row["frames"]), f"<u{row['width']}"
                starts = row["start"] + np.cumsum(row["counts"]) - row["counts"]
                ids = [np.frombuffer(opener.decompress(data[a:b]), kind).astype("<u4").tobytes() for a, b in zip(row["offsets"], row["offsets"][1:])]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["counts"], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return run


def read_tokens(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (32-bit little-endian).

    With ``doc_id``, only the blocks that may hold it are read and only its frames are unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").select("part", "first_id", "last_id", F.col("start").alias("part_start"))
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().bytes)
    tokens = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("part", "block", tokens.alias("tokens")).join(index, "part")
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", "first_id", "last_id", (F.col("part_start") + F.coalesce(F.sum("tokens").over(before), F.lit(0))).alias("start"))
    if doc_id is not None:
        starts = starts.where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
        blocks = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    rows = blocks.join(starts, ["part", "block"]).select("width", "doc_ids", "counts", "offsets", "frames", "start")
    out = rows.mapInArrow(_unpack(spark.sparkContext.broadcast(dictionary)), "doc_id long, start long, n_tokens long, ids binary")
    return out if doc_id is None else out.where(F.col("doc_id") == doc_id)
