"""Finding the items of a benchmark inside documents.

Windows at every word of a text, three quarters as long as the shortest items
they are held against, get SimHash fingerprints of their words. A fingerprint within the radius of an item's
agrees with it, up to a bit or so, in one of four blocks; so four look-ups find
every fingerprint within the radius. The shingles of each place found are then
compared with the item's own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.words import mix, pieces, split_words

WORDS = 5
THRESHOLD = 0.75
RADIUS = 7  # bits of 64
BLOCKS = 4
ITEMS = 20_000  # compared at a time
PART = 1 << 13  # words fingerprinted at a time
LONGEST = 1 << 14  # words of an item that are compared by fingerprint
_ONES = np.uint64(0x0001000100010001)


def fingerprints(hashes: np.ndarray, windows: list[tuple[int, int]]) -> list[np.ndarray]:
    """SimHash values of windows of words: for each ``(length, stride)``, of those that start at every ``stride``-th word.

    Bit for bit, a value has what most words of its window have. Four 16-bit
    counters stand in one number, so a part must stay short enough not to fill them.
    """
    out = [[np.zeros(0, np.uint64)] for _ in windows]
    longest = max((length for length, _ in windows), default=0)
    for a in range(0, len(hashes), PART):
        own = hashes[a : a + PART + longest - 1]
        starts = [range(-a % stride, max(min(PART, len(own) - length + 1), -a % stride), stride) for length, stride in windows]
        values = [np.zeros(len(at), np.uint64) for at in starts]
        for k in map(np.uint64, range(16)):
            sums = np.zeros(len(own) + 1, np.uint64)
            np.cumsum((own >> k) & _ONES, out=sums[1:])
            for value, at, (length, _) in zip(values, starts, windows):
                most = sums[at.start + length : at.stop + length : at.step] - sums[at.start : at.stop : at.step] + _ONES * np.uint64(0x7FFF - length // 2)
                value |= ((most >> np.uint64(15)) & _ONES) << k
        for found, value in zip(out, values):
            found.append(value)
    return [np.concatenate(found) for found in out]


def _block(values: np.ndarray, k: int) -> np.ndarray:
    return ((values >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """The hash of the ``WORDS`` words that start at each word; those at the end run out of words."""
    padded = np.concatenate([hashes, np.zeros(WORDS - 1, np.uint64)])
    values = np.zeros(len(hashes), np.uint64)
    for k in range(WORDS):
        values = mix(values + padded[k : k + len(hashes)])
    return values


class ItemIndex:
    """Fingerprints of the items of one class of lengths, at every place, by the blocks near to theirs."""

    def __init__(self, items: list[tuple], shortest: int):
        self.window = min(max(1, int(shortest * THRESHOLD)), LONGEST)  # a cut copy within the threshold holds a whole window
        prints = [fingerprints(hashes, [(self.window, 1)])[0] for _, hashes in items]
        self.values = np.concatenate(prints)
        self.item = np.repeat(np.arange(len(items)), [len(p) for p in prints])
        self.place = np.concatenate([np.arange(len(p)) for p in prints])
        near = [0] + [1 << b for b in range(16)]  # radius // BLOCKS bits differ at most
        self.tables = []
        for k in range(BLOCKS):
            keys = np.concatenate([_block(self.values, k) ^ mask for mask in near])
            order = np.argsort(keys, kind="stable")
            self.tables.append((np.searchsorted(keys[order], np.arange((1 << 16) + 1)), order % len(self.values)))

    def within_radius(self, values: np.ndarray):
        """Pairs of a window and an indexed fingerprint that differ in at most ``RADIUS`` bits."""
        found = []
        for k, (starts, order) in enumerate(self.tables):
            block = _block(values, k)
            counts = starts[block + 1] - starts[block]
            window = np.repeat(np.arange(len(values)), counts)
            entry = order[np.repeat(starts[block] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            near = np.bitwise_count(values[window] ^ self.values[entry]) <= RADIUS
            found.append(window[near] * len(self.values) + entry[near])
        found = np.unique(np.concatenate(found))
        return found // len(self.values), found % len(self.values)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each as often as it occurs."""
    both = sum(min(n, b[k]) for k, n in a.items() if k in b)
    return both / max(a.total() + b.total() - both, 1)


def _bag(shingles: np.ndarray, n_words: int) -> Counter:
    """The shingles of so many words."""
    return Counter(shingles[: max(n_words - WORDS + 1, 0)].tolist())


class Finder:
    """Looks for a set of items, given as ``(item_id, word hashes)``, in pieces of a table."""

    def __init__(self, items: list[tuple]):
        self.items = sorted((i for i in items if len(i[1])), key=lambda i: len(i[1]))
        self.bags = [_bag(_shingles(hashes), len(hashes)) for _, hashes in self.items]
        self.classes = []
        first = 0
        while first < len(self.items):
            shortest, end = len(self.items[first][1]), first
            while end < len(self.items) and len(self.items[end][1]) <= shortest * 5 // 4:
                end += 1
            self.classes.append((first, ItemIndex(self.items[first:end], shortest)))
            first = end

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """``(text, item, first word, number of words, similarity)``, the best place for each text and item."""
        words = split_words(texts, True)
        best: dict[tuple[int, int], tuple] = {}
        of, seen, shingles = words.text_of_word(), set(), _shingles(words.hashes)
        prints = fingerprints(words.hashes, [(index.window, 1) for _, index in self.classes])
        for (first, index), values in zip(self.classes, prints):
            window, entry = index.within_radius(values)
            for w, e in zip(window.tolist(), entry.tolist()):
                item, text = first + int(index.item[e]), int(of[w])
                n = len(self.items[item][1])
                at = max(w - int(index.place[e]), int(words.first[text]))
                end = min(at + n, int(words.first[text + 1]))
                if (at, item) in seen:
                    continue
                seen.add((at, item))
                if n < WORDS:  # too short for shingles: the words themselves, in order
                    similarity = float(np.array_equal(self.items[item][1], words.hashes[at:end]))
                else:
                    shared = [k for k, s in enumerate(shingles[at : max(end - WORDS + 1, at)].tolist()) if s in self.bags[item]]
                    if not shared:
                        continue
                    at, end = at + shared[0], at + shared[-1] + WORDS  # a cut copy ends before the item would
                    similarity = weighted_similarity(self.bags[item], _bag(shingles[at:end], end - at))
                if similarity >= THRESHOLD and similarity > best.get((text, item), (0, 0, 0.0))[2]:
                    best[text, item] = (at - int(words.first[text]), end - at, similarity)
        return [(text, item, *rest) for (text, item), rest in sorted(best.items())]


def _finders(items: DataFrame):
    """A broadcast finder for each block of items; items with few words like any others, blank ones left out."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    spark, block = items.sparkSession, []

    def finder():
        hashes = split_words(pa.array([t for _, t in block], pa.string()), True)
        return spark.sparkContext.broadcast(Finder([(i, hashes.hashes[a:b]) for (i, _), a, b in zip(block, hashes.first, hashes.first[1:])]))

    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS:
            yield finder()
            block = []
    if block:
        yield finder()


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The places where ``docs(doc_id, text)`` hold an item of ``items(item_id, text)``.

    One row per document and item: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``similarity`` of the best place. A-Z count as a-z.
    Documents without any item, null and blank ones among them, have no row;
    repeated rows each have their own. Items go to the tasks in blocks of
    bounded number. Without documents or items the result is empty.
    """
    schema = "doc_id long, item_id string, first_word int, n_words int, similarity double"
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
    out = docs.sparkSession.createDataFrame([], schema)

    def scan(given):
        def run(batches):
            for batch in batches:
                for piece in pieces(batch):
                    ids = piece["doc_id"].to_pylist()
                    rows = [(ids[t], given.value.items[i][0], *rest) for t, i, *rest in given.value.find(piece["text"])]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return run

    for given in _finders(items):
        out = out.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan(given), schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, unchanged."""

    def scan(given):
        def run(batches):
            for batch in batches:
                for piece in pieces(batch):
                    keep = np.ones(len(piece), dtype=bool)
                    keep[[found[0] for found in given.value.find(piece["text"])]] = False
                    yield piece.filter(pa.array(keep))

        return run

    for given in _finders(items):
        docs = docs.mapInArrow(scan(given), docs.schema)
    return docs
