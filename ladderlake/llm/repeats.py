"""Removing passages that occur more than once in a corpus, whole or in part of a document.

A repeat is a run of at least ``length`` words that starts at two places. Any
such run covers a whole block of ``(length + 1) // 2`` words that stands at a
multiple of the block size in the other place, so:

1. Each text's non-overlapping blocks are the index, and every rolling window
   of that size probes it, slice by slice of the hash space.
2. Runs of ``length`` words around a hit are extended: their hashes are looked
   up exactly among all such runs, and every word that a repeated run covers
   belongs to a maximal repeat.

Hits travel between the two steps as a bit map of fixed size. Where it fills up,
more runs are looked up than need be, and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved, slice_count
from ladderlake.llm.words import pieces, runs, split_words

LENGTH = 35
HIT_BITS = 1 << 26  # a bit map of 8 MB, shared out among the slices
NOWHERE = np.uint32(0xFFFFFFFF)


def _places(words) -> np.ndarray:
    """Each word's place in its own text, from 0."""
    return np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)


def _slices_of(names: np.ndarray, slices: int):
    """The order that groups items by the slice that their names fall into, and where each slice begins in it."""
    to = (names % np.uint64(slices)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    return order, np.searchsorted(to[order], np.arange(slices + 1))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and those after it, ``width`` in all (fewer at the end)."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach, len(least))
        if not step:
            break
        least = np.minimum(least, np.concatenate([least[step:], np.repeat(least[-1:], step)]))
        reach += step
    return least


def _blocks(block: int, slices: int):
    """Per piece and slice: the values of all rolling windows, those that stand on a block boundary first."""
    schema = pa.schema([("slice", pa.int32()), ("indexed", pa.int32()), ("values", pa.binary())])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"])
                values, whole = runs(words, block)
                aligned = (_places(words) % block == 0)[whole]
                values = values[whole]
                if not len(values):
                    continue
                order = np.argsort(~aligned, kind="stable")
                order = order[np.argsort(values[order], kind="stable")]
                more = np.zeros(len(order), dtype=bool)  # two places of a value tell as much as a thousand
                more[2:] = values[order][2:] == values[order][:-2]
                order = order[~more]
                order = order[np.argsort(~aligned[order], kind="stable")]
                values, aligned = values[order], aligned[order]
                order, cuts = _slices_of(values, slices)
                kept, aligned = (values[order] // np.uint64(slices)).astype(np.uint32), aligned[order]
                sums = np.concatenate([[0], np.cumsum(aligned)])
                full = np.flatnonzero(np.diff(cuts))
                rows = [kept[cuts[k] : cuts[k + 1]].tobytes() for k in full]
                indexed = (sums[cuts[full + 1]] - sums[cuts[full]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(indexed), pa.array(rows, pa.binary())], schema=schema)

    return run


def _hit_blocks(bits: int):
    """The values of one slice that are in the index and occur at two places or more, as a bit map."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, np.uint32) for b in table.column("values").to_pylist()]
        index = np.concatenate([p[:n] for p, n in zip(parts, table.column("indexed").to_pylist())])
        probes = np.sort(np.concatenate(parts))
        hits = np.intersect1d(index, probes[1:][probes[1:] == probes[:-1]])
        found = np.zeros(bits, dtype=bool)
        found[hits % bits] = True
        return pa.table({"slice": table.column("slice").combine_chunks()[:1], "hits": pa.array([np.packbits(found).tobytes()], pa.binary())})

    return run


def _runs_to_look_up(length: int, block: int, slices: int, bits: int, hits):
    """Per piece and slice: the runs of words that hold a hit, with their rows and places.

    A run that one piece holds twice is a repeat already: its places are sent as
    found (without values), and its value only once, without a row. So a very
    common passage sends one value a piece for others to meet.

    A run goes to the slice of the least block hash in it. Equal runs still meet
    there, and neighbouring runs mostly share their slice, so that a passage is
    found in few slices however many there are.
    """
    schema = pa.schema([("slice", pa.int32()), ("rows", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("places", pa.binary()), ("values", pa.binary())])

    def grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        return names[begins], np.diff(np.append(begins, len(names))).astype(np.int32)

    def run(batches):
        found = hits.value
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"])
                values, whole = runs(words, block)
                at = (values % np.uint64(slices)).astype(np.int64)
                at = at * bits + ((values // np.uint64(slices)).astype(np.uint32) % np.uint32(bits)).astype(np.int64)
                hit = whole & ((found[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool)
                least = _least_ahead(values, length - block + 1)
                values, whole = runs(words, length)
                sums = np.concatenate([[0], np.cumsum(hit)])
                upto = np.minimum(np.arange(len(hit)) + length - block + 1, len(hit))
                near = np.flatnonzero(whole & (sums[upto] > sums[:-1]))
                if not len(near):
                    continue
                values, least, places = values[near], least[near], _places(words)[near].astype(np.uint32)
                names = piece["row"].to_numpy()[words.text_of_word()[near]]
                order = np.argsort(values, kind="stable")
                same = np.concatenate([[False], values[order][1:] == values[order][:-1], [False]])
                again = np.zeros(len(values), dtype=bool)
                again[order] = same[1:] | same[:-1]
                out = []
                if again.any():
                    own, counts = grouped(names[again])
                    out.append((int(own[0] % slices), own, counts, places[again].tobytes(), None))
                common = order[same[1:] & ~same[:-1]]
                values = np.concatenate([values[~again], values[common]])
                least = np.concatenate([least[~again], least[common]])
                places = np.concatenate([places[~again], np.full(len(common), NOWHERE)])
                names = np.concatenate([names[~again], np.zeros(len(common), np.int64)])
                order, cuts = _slices_of(least, slices)
                values, places, names = values[order], places[order], names[order]
                for k in np.flatnonzero(np.diff(cuts)):
                    part = slice(cuts[k], cuts[k + 1])
                    out.append((int(k), *grouped(names[part]), places[part].tobytes(), values[part].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*out), schema.types)], schema=schema)

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """Rows and places of the runs of one slice that occur at two places or more."""
    out_rows, out_places = [], []

    def give(names, places):
        if len(names):
            order = np.argsort(names, kind="stable")
            names, places = names[order], places[order]
            begins = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            out_rows.append(names[begins])
            out_places.extend(p.tobytes() for p in np.split(places, begins[1:]))

    def parts(table):
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return np.repeat(flat("rows"), flat("counts")), np.frombuffer(b"".join(table.column("places").to_pylist()), np.uint32)

    known = np.asarray(table.column("values").combine_chunks().is_null())
    give(*parts(table.filter(pa.array(known))))
    table = table.filter(pa.array(~known))
    names, places = parts(table)
    values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint64)
    order = np.argsort(values)
    same = np.concatenate([[False], values[order][1:] == values[order][:-1], [False]])
    again = order[same[1:] | same[:-1]] if len(order) else order
    again = again[places[again] != NOWHERE]
    give(names[again], places[again])
    rows = np.concatenate(out_rows) if out_rows else np.zeros(0, np.int64)
    return pa.table({"row": rows, "places": pa.array(out_places, pa.binary())})


def _without_repeats(length: int):
    """Each text without the words that its repeated runs cover."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"])
                data = np.append(words.data, np.uint8(32))
                removed, kept = [], []
                for i, found in enumerate(piece["places"].to_pylist()):
                    a, b = words.first[i], words.first[i + 1]
                    stay = np.ones(b - a, dtype=bool)
                    if found:
                        at = np.frombuffer(b"".join(found), np.uint32).astype(np.int64)
                        change = np.bincount(at, minlength=b - a + 1) - np.bincount(np.minimum(at + length, b - a), minlength=b - a + 1)
                        stay = np.cumsum(change)[:-1] == 0
                    removed.append(int(len(stay) - stay.sum()))
                    starts, ends = words.starts[a:b][stay], words.ends[a:b][stay]
                    if not len(starts):
                        kept.append("")
                        continue
                    low, high = starts[0], ends[-1] + 1
                    change = np.zeros(high - low + 1, np.int8)  # a word and one byte behind it, which becomes a space
                    change[starts - low] = 1
                    change[ends + 1 - low] -= 1
                    text = data[low:high].copy()
                    text[ends - low] = 32
                    kept.append(text[np.cumsum(change[:-1], dtype=np.int8) > 0][:-1].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"]
                )

    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the words that repeated runs of ``length`` words cover.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A run is
    repeated when its words, unchanged, also start at any other place of the
    corpus, the same document included; all copies go. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words
    joined by single spaces. A null or blank text has no words and gives an empty
    text, as does one that is removed whole. Rows that repeat one another are
    copies like any others. An empty table gives an empty result.
    """
    block = (length + 1) // 2
    slices = slice_count(docs)
    bits = HIT_BITS // slices // 8 * 8
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    sent = docs.select("text").mapInArrow(_blocks(block, slices), "slice int, indexed int, values binary")
    found = np.zeros((slices, bits // 8), dtype=np.uint8)
    for k, hits in sent.groupBy("slice").applyInArrow(_hit_blocks(bits), "slice int, hits binary").toLocalIterator():
        found[k] = np.frombuffer(hits, np.uint8)
    hits = docs.sparkSession.sparkContext.broadcast(found.reshape(-1))

    near = docs.select("row", "text").mapInArrow(_runs_to_look_up(length, block, slices, bits, hits), "slice int, rows array<long>, counts array<int>, places binary, values binary")
    places = near.groupBy("slice").applyInArrow(_repeated, "row long, places binary").groupBy("row").agg(F.collect_list("places").alias("places"))
    marked = docs.join(saved(places, "repeats"), "row", "left")
    return marked.select("doc_id", "text", "places").mapInArrow(_without_repeats(length), "doc_id long, n_words long, n_removed long, text string")
