"""Group the spelling variants of a corpus's words.

Two words are near if one letter inserted, deleted or replaced makes one into the
other. To find near words, letters are hashed to a few symbols. Near words then
have reduced words that are equal or one edit apart, so it is enough to join the
one-edit neighbourhood of every reduced word with the reduced vocabulary and to
compare the words themselves where both meet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved
from ladderlake.llm.words import mix, pieces

# Latin-1 bytes: A-Z become a-z, all but letters and U+00C0 to U+00FF become blanks.
LETTERS = bytes(byte if byte >= 0xC0 or chr(byte) in ascii_lowercase else ord(" ") for byte in range(256))
LETTERS = LETTERS[: ord("A")] + ascii_lowercase.encode() + LETTERS[ord("Z") + 1 :]
STEP = 0x9E3779B97F4A7C17  # odd, so that it has an inverse modulo 2**64
BACK = np.uint64(pow(STEP, -1, 2**64))
KEPT_WORDS = 300_000
LONG_WORD = 40


def words_of(text: str) -> list[bytes]:
    """The words of a text in Latin-1: maximal runs of a-z and U+00C0 to U+00FF, with A-Z as a-z."""
    return text.encode("latin-1", "replace").translate(LETTERS).split(b" ")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; see ``words_of``.

    Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def drain() -> pa.RecordBatch:
            counts.pop(b"", None)
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for part in pieces(batch):
                counts.update(words_of(" ".join(part.column("text").drop_null().to_pylist())))
                if len(counts) > KEPT_WORDS:
                    yield drain()
        yield drain()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _short_keys(words: list[str], symbols: int, around: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words, and for each the index of its word.

    The reduced word itself comes alone or with all ``around`` it that are one letter
    shorter, or as long and before it in order. Those after it need not be made: a
    pair of words is met from the side of its longer or later one.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), length)
    first = np.cumsum(length) - length
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    symbol = (mix(codes) % np.uint64(symbols)) + np.uint64(1)
    weights = np.full(LONG_WORD + 2, STEP, dtype=np.uint64)
    weights[0] = 1
    weights = np.multiply.accumulate(weights)
    weight = weights[np.arange(len(word)) - first[word]]
    term = symbol * weight
    sums = np.zeros(len(word) + 1, dtype=np.uint64)
    np.cumsum(term, out=sums[1:])
    whole = sums[first + length] - sums[first]
    keys, owners = [whole], [np.arange(len(words))]
    if around:
        before = sums[:-1] - sums[first][word]
        behind = whole[word] - before - term
        deleted = np.ones(len(word), dtype=bool)  # of equal symbols in a row, taking out the first is enough
        deleted[1:] = (symbol[1:] != symbol[:-1]) | (word[1:] != word[:-1])
        keys.append((before + behind * BACK)[deleted])
        owners.append(word[deleted])
        for smaller in range(1, symbols):
            later = symbol > smaller
            keys.append((whole[word] - term + np.uint64(smaller) * weight)[later])
            owners.append(word[later])
    return np.concatenate(keys), np.concatenate(owners)


def _end_keys(word: str, halves: set[int]) -> list[int]:
    """Hashes of a long word's beginnings and ends; one edit leaves a half as it was."""
    return [crc32(part.encode()) << 1 | side for half in halves for side, part in enumerate((word[:half], word[-half:]))]


def _keyed(words: DataFrame, symbols: int, around: bool) -> DataFrame:
    """Each word once for every key under which near words meet it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            short = [i for i, word in enumerate(words) if len(word) <= LONG_WORD + around]
            found, owners = _short_keys([words[i] for i in short], symbols, around)
            owners = np.array(short, dtype=np.int64)[owners]
            ends = [
                (key, i)
                for i, word in enumerate(words)
                if len(word) > LONG_WORD
                for key in _end_keys(word, {len(word) // 2, (len(word) - around) // 2})
            ]
            if ends:
                found = np.concatenate([found, np.array([key for key, _ in ends], dtype=np.uint64)])
                owners = np.concatenate([owners, [i for _, i in ends]])
            order = np.argsort(owners, kind="stable")
            upto = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(upto), pa.array(found[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["word", "n", "keys"])

    keyed = words.select("word", F.col("n").cast("long")).mapInArrow(keys, "word string, n long, keys array<long>")
    return keyed.select("word", "n", F.explode("keys").alias("key"))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``.

    ``levenshtein`` takes time with the square of the length, so long words are compared behind their common beginning.
    """
    shorter = F.least(F.length(a), F.length(b))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(30))])
    same = F.aggregate(
        steps,
        F.lit(0),
        lambda done, step: F.when((done + step <= shorter) & (F.left(a, done + step) == F.left(b, done + step)), done + step).otherwise(done),
    )

    def behind(word: Column, skipped: Column) -> Column:
        return F.substring(word, same + skipped + 1, F.length(word))

    edited = behind(a, (F.length(a) >= F.length(b)).cast("int")) == behind(b, (F.length(b) >= F.length(a)).cast("int"))
    return F.when(shorter < LONG_WORD, F.levenshtein(a, b, 1) == 1).otherwise(
        (a != b) & (F.abs(F.length(a) - F.length(b)) <= 1) & edited
    )


def near_words(vocabulary: DataFrame, symbols: int = 8) -> DataFrame:
    """Every pair of near words in ``vocabulary`` (``word``, ``n``; each word once), from both sides.

    Columns: ``word``, ``n``, ``near``, ``near_n``. ``symbols`` is the size of the
    reduced alphabet. More symbols make larger neighbourhoods, fewer let more unlike
    words meet: the power of ``symbols`` to the usual word length should exceed the
    number of words. Neighbourhoods of words over 40 letters would be large, so those
    are joined on their unchanged half instead.
    """
    words = vocabulary.where("word IS NOT NULL")
    near = _keyed(words, symbols, around=False).withColumnsRenamed({"word": "near", "n": "near_n"})
    met = _keyed(words, symbols, around=True).join(near, "key").where(_one_edit(F.col("word"), F.col("near")))
    first, second = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    pairs = met.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()
    sides = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("side"))
    return sides.select("side.a.word", "side.a.n", F.col("side.b.word").alias("near"), F.col("side.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until there is no further form; each step doubles the distance covered."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = saved(step, "spelling-roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, symbols: int = 8) -> DataFrame:
    """Every word of ``docs`` with the commoner word that it is probably a variant of.

    Words have at least ``min_length`` letters and ``min_count`` occurrences ``n``. A word's
    ``form`` is its near word with most occurrences (of equals, the first in code-point
    order), if it has at least ``ratio`` times those of the word; else it is null.
    ``root`` is where following forms ends: the word itself if it has none. ``n_near``
    counts its near words, and ``form_n`` is the form's ``n``.

    Only the column ``text`` is read; null and empty texts have no words.
    """
    counted = count_words(docs.select("text").where(F.length("text") >= min_length))
    words = saved(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, symbols).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    near = saved(
        near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(near.where("form IS NOT NULL"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
