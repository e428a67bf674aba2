"""Words of whole texts as arrays of 64-bit hashes, computed for a batch of texts at once.

A word is a run of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return). Words are hashed straight from the
UTF-8 bytes of an Arrow column with array operations, so no Python object is
made per word. Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"
_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)  # odd, so that it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(BLANKS)] = 0
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False
_powers = {}
KEPT_POWERS = 1 << 22  # numbers kept for each base; those of longer texts are made anew


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= KEPT_POWERS:
            _powers[int(base)] = have
    return have[:n]


@dataclass
class Words:
    """The words of a batch of texts, one after another.

    ``hashes`` has one value per word; the words of text ``i`` are
    ``first[i]:first[i + 1]``. ``starts`` and ``ends`` are byte offsets into ``data``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Hash every word of every text; ``lower`` treats A-Z as a-z.

    ``kinds``, a small number for each byte value, also cuts a word between two
    bytes of different kinds other than 0.
    """
    data, offsets = utf8_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[:-1]
    cuts = cuts[cuts < len(data)]
    if kinds is not None and len(data):
        of = kinds[data]
        change = np.flatnonzero((of[1:] != of[:-1]) & (of[1:] > 0) & (of[:-1] > 0)) + 1
        begins[change] = True
    begins[cuts] = inside[1:-1][cuts]  # a text's first word starts anew even when the text before ends in a word
    starts = np.flatnonzero(begins)
    stops = inside[1:-1] & ~inside[2:]
    last = offsets[1:] - 1
    last = last[last >= 0]
    stops[last] = inside[1:-1][last]
    if kinds is not None and len(data):
        stops[change - 1] = True
    ends = np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, ends, data)
    codes = _CODES[lower][data]
    codes *= powers(_STEP, len(data))
    hashes = np.add.reduceat(codes, starts)
    hashes *= powers(_BACK, len(data))[starts]
    return Words(mix(hashes), first, starts, ends, data)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words, and whether each run lies within one text.

    Both arrays have one value per word: the run that starts there. Runs that
    would pass the end of their text are marked False and their value means nothing.
    """
    n = len(words.hashes)
    ends = np.repeat(words.first[1:], words.counts)
    whole = np.arange(n) + length <= ends
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers(_STEP, n), out=sums[1:])
    values = np.zeros(n, dtype=np.uint64)
    if n >= length:
        values[: n - length + 1] = (sums[length:] - sums[: n - length + 1]) * powers(_BACK, n)[: n - length + 1]
    return mix(values), whole


PIECE_BYTES = 2 << 20
PIECE_ROWS = 4096


def pieces(batch: pa.RecordBatch, column: str = "text"):
    """Cut a batch into consecutive parts of about 2 MB of text (one row at least), to bound memory."""
    lengths = np.diff(utf8_bytes(batch.column(column))[1])
    ends = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        done = ends[at] - lengths[at]
        upto = int(np.searchsorted(ends, done + PIECE_BYTES, side="right"))
        upto = min(max(upto, at + 1), at + PIECE_ROWS)
        yield batch.slice(at, upto - at)
        at = upto
    pa.default_memory_pool().release_unused()


def shingles(texts: pa.Array, length: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``length`` words of each text, as 52-bit values.

    Returns the values, ascending within each text, and the number of values of
    each text. A text with fewer words has its whole sequence as its one value;
    a text without words has none. At most ``PIECE_ROWS`` texts fit in one call.
    """
    words = split_words(texts, lower)
    values, whole = runs(words, length)
    values, owner = values[whole], words.text_of_word()[whole]
    counts = words.counts
    for k in range(1, length):
        short = np.flatnonzero(counts == k)
        if len(short):
            values = np.concatenate([values, mix(runs(words, k)[0][words.first[short]] + np.uint64(k))])
            owner = np.concatenate([owner, short])
    packed = np.sort((owner.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    sizes = np.bincount((packed >> np.uint64(52)).astype(np.int64), minlength=len(texts))
    return (packed & np.uint64((1 << 52) - 1)).astype(np.int64), sizes


def stems(words: Words, length: int) -> np.ndarray:
    """Hashes of the first ``length`` bytes of every word (the whole word if it is shorter), A-Z as a-z."""
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[True][words.data] * powers(_STEP, len(words.data)), out=sums[1:])
    upto = np.minimum(words.starts + length, words.ends)
    return mix((sums[upto] - sums[words.starts]) * powers(_BACK, len(words.data))[words.starts] + np.uint64(length))
