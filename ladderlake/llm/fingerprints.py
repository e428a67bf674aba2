"""Fingerprints of texts from locally consistent parsing.

A text is cut into short phrases whose borders depend only on the few
characters around them, phrases are named, and the names are parsed again. So
a passage gets the same names inside wherever it stands. The least hashes of a
text's phrase names are its fingerprint.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.words import mix, powers

LEVELS = 2
NAMES = 32  # kept in a fingerprint, 8 hexadecimal digits each
PART_CHARS = 1 << 20  # parsed at a time
_BASE = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
_LEAST = -(1 << 63)


def _labels(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Deterministic coin tossing: small labels, different from the one before, that depend on a few names back."""
    for _ in range(3):
        before = np.concatenate([names[:1], names[:-1]])
        before = np.where(begins, ~names, before)
        differ = names ^ before
        lowest = differ & (~differ + np.uint64(1))
        place = np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64)
        names = place * np.uint64(2) + ((names >> (place & np.uint64(63))) & np.uint64(1))
    return names.astype(np.int8)


def _sequence_names(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each part of a sequence, from its content alone."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(names * powers(_BASE, len(names)))])
    ends = np.append(starts[1:], len(names))
    return mix((sums[ends] - sums[starts]) * powers(_BACK, len(names))[starts] + (ends - starts).astype(np.uint64))


def _phrases(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level and the text each belongs to."""
    new_text = np.concatenate([[True], text[1:] != text[:-1]])
    change = np.flatnonzero(new_text | np.concatenate([[True], names[1:] != names[:-1]]))
    names, text = _sequence_names(names, change), text[change]  # a run of one character is one symbol
    begins = np.concatenate([[True], text[1:] != text[:-1]])
    labels = _labels(names, begins)
    higher = np.concatenate([[False], labels[1:] > labels[:-1]]) & np.concatenate([labels[:-1] >= labels[1:], [False]])
    starts = np.flatnonzero(begins | higher)
    return _sequence_names(names, starts), text[starts]


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The least distinct phrase hashes of each text, ascending; none for an empty text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(codes):
        return [np.zeros(0, np.uint32)] * len(texts)
    names = mix(codes.astype(np.uint64) + np.uint64(1))
    for _ in range(LEVELS):
        names, text = _phrases(names, text)
    found = np.unique((text.astype(np.uint64) << np.uint64(32)) | (names >> np.uint64(32)))
    cuts = np.searchsorted(found >> np.uint64(32), np.arange(len(texts) + 1))
    return [found[a : min(b, a + NAMES)].astype(np.uint32) for a, b in zip(cuts, cuts[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common phrases, estimated from two fingerprints; 1 for two empty ones."""
    least = np.union1d(a, b)[:NAMES]
    return float((np.isin(least, a) & np.isin(least, b)).mean()) if len(least) else 1.0


def _written(print_: np.ndarray) -> str:
    return "".join(f"{v:08x}" for v in print_.tolist())


def _parts(rows: list, size):
    """Cut rows into parts of about ``PART_CHARS`` characters, each with the first row of the next."""
    at, n = 0, 0
    for i, row in enumerate(rows):
        n += size(row)
        if n >= PART_CHARS and i + 1 < len(rows):
            yield rows[at : i + 2]
            at, n = i + 1, 0
    if at < len(rows) - 1:
        yield rows[at:]


def _compare(batches):
    """Fingerprints of each row and of its edited text, from rows in order with their neighbours behind them."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held: list = []
    for batch in batches:
        rows = held + [(k, g, i, t or "") for k, g, i, t in zip(*(batch[c].to_pylist() for c in ("bucket", "guest", "doc_id", "text")))]
        held = rows[-1:]
        for part in _parts(rows, lambda r: len(r[3])):
            texts = [t for *_, t in part]
            edited = [t[: len(t) - len(t) // 2] + u[: len(t) // 2] for t, u in zip(texts, texts[1:])]
            own, changed = fingerprints(texts), fingerprints(edited)
            out = [
                (doc_id, len(t), hashlib.sha256(edited[i].encode()).hexdigest(), _written(own[i]), _written(changed[i]), likeness(own[i], changed[i]), likeness(own[i], own[i + 1]))
                for i, (_, guest, doc_id, t) in enumerate(part[:-1])
                if not guest
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) if k != "doc_id" else pa.array(c, pa.int64()) for k, c in zip(names, zip(*out))], names)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of a text edited from it and its neighbour.

    ``docs`` needs ``doc_id`` and ``text``. The neighbour is the next document in
    descending order of doc_id (the first, for the last); nulls come last, and
    rows with one doc_id are ordered by a hash of their texts. The edited text
    has its last half replaced by as much of the neighbour's beginning. Null
    texts are empty ones; two empty fingerprints are alike. An empty table gives
    an empty result.

    Rows are dealt out by ranges of doc_id; each range also gets the row that
    follows it, so no task sees more than its range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("at"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(np.array(docs.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n), dtype=np.int64))

    def tops(batches):
        for batch in batches:
            at = batch["at"].to_numpy()
            bucket = np.searchsorted(bounds, at)
            names = np.unique(bucket)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([int(at[bucket == b].max()) for b in names], pa.int64())], ["bucket", "top"])

    first = dict(map(tuple, docs.select("at").mapInArrow(tops, "bucket long, top long").groupBy("bucket").agg(F.max("top").alias("top")).collect()))
    full = sorted(first)
    after = {b: full[i + 1] if i + 1 < len(full) else full[0] for i, b in enumerate(full)}  # a row that leads a range also follows the range above

    def deal(batches):
        for batch in batches:
            at = batch["at"].to_numpy()
            bucket = np.searchsorted(bounds, at)
            yield batch.append_column("bucket", pa.array(bucket)).append_column("guest", pa.array(np.zeros(len(at), dtype=bool)))
            leads = np.flatnonzero(at == np.array([first[b] for b in bucket.tolist()]))
            if len(leads):
                guests = batch.take(pa.array(leads))
                yield guests.append_column("bucket", pa.array([after[b] for b in bucket[leads].tolist()], pa.int64())).append_column("guest", pa.array(np.ones(len(leads), dtype=bool)))

    dealt = docs.mapInArrow(deal, "doc_id long, text string, at long, bucket long, guest boolean").repartition(n, "bucket")
    ordered = dealt.sortWithinPartitions("bucket", "guest", F.desc("at"), F.xxhash64("text"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("bucket", "guest", "doc_id", "text").mapInArrow(_compare, schema)
