"""Encode texts with a merge-type SentencePiece vocabulary, and decode ids back to texts.

Each text is cut at places that no piece of the vocabulary spans. Within such a
segment an agenda of adjacent symbol pairs, ordered by the score of the piece
they form and then by place, says which pair is joined next. Short segments are
rows of a matrix, and each step joins the first pair of every row's agenda.
Segments repeat often, so their ids are kept in a table of bounded size while a
task runs.

New segments of each batch are also encoded by the sentencepiece library, to
state for each text whether both agree.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ladderlake.llm.words import pieces

SPACE = "▁"  # how a vocabulary writes a blank
KEPT_SEGMENTS = 400_000
SHORT = 24  # characters of a segment whose pairs are joined together with those of others

# Ways to cut a text into segments, finest first. A vocabulary uses the first that cuts none of its pieces.
CUTS = (
    re.compile("▁*[A-Za-zÀ-ɏ]+|▁*[^▁A-Za-zÀ-ɏ]+|▁+"),
    re.compile("▁*[^▁]+|▁+"),
    re.compile("(?s:.+)"),
)


class Vocabulary:
    """The symbols of a merge-type vocabulary and the ids of the segments met so far.

    ``model`` is the content of a SentencePiece model file. Only merge-type models
    that leave texts unnormalised, write unknown characters as bytes and have no
    pieces of the user's own are supported; others raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        normal = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != spec.trainer_spec.BPE
            or not spec.trainer_spec.byte_fallback
            or spec.trainer_spec.treat_whitespace_as_suffix
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not normal.add_dummy_prefix
            or not normal.escape_whitespaces
            or {piece.type for piece in spec.pieces} & {kind.USER_DEFINED, kind.UNUSED}
        ):
            raise ValueError("the model is not a plain merge-type vocabulary with byte fallback")
        self.library = SentencePieceProcessor(model_proto=model)
        spec.normalizer_spec.add_dummy_prefix = False
        self.segment_library = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.ids = {piece.piece: i for i, piece in enumerate(spec.pieces) if piece.type == kind.NORMAL}
        self.order = {piece: -spec.pieces[i].score for piece, i in self.ids.items()}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        self.cut = next(cut for cut in CUTS if all(cut.match(piece).end() == len(piece) for piece in self.ids))
        self.surface = [b""] * len(spec.pieces)
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

        self.characters = np.full(0x110000, -1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        pairs = sorted(
            (self.ids[piece[:k]] * len(spec.pieces) + self.ids[piece[k:]], self.order[piece], i)
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in self.ids and piece[k:] in self.ids
        )
        self.pairs = np.array([pair for pair, _, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_order = np.array([order for _, order, _ in pairs] + [np.inf], dtype=np.float32)
        self.pair_id = np.array([i for _, _, i in pairs] + [-1], dtype=np.int32)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order and id of the piece that each pair of symbols forms; infinity where there is none."""
        wanted = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.surface) + right)
        at = np.searchsorted(self.pairs, wanted)
        at[self.pairs[at] != wanted] = -1
        return self.pair_order[at], self.pair_id[at]

    def _join_rows(self, symbols: np.ndarray) -> None:
        """Join pairs in every row of a matrix of symbols (-1 after a row's end), one pair of each row at a time."""
        order, joined = self._look_up(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(symbols))
        live, columns = symbols, np.arange(symbols.shape[1] - 1)
        while True:
            at = order.argmin(axis=1)
            more = order[np.arange(len(at)), at] < np.inf
            symbols[rows] = live
            if not more.any():
                return
            rows, at, live, order, joined = rows[more], at[more], live[more], order[more], joined[more]
            each = np.arange(len(rows))
            piece = joined[each, at]
            behind = columns > at[:, None]  # all that lies behind the joined pair moves up by one
            live[:, :-1] = np.where(behind, live[:, 1:], live[:, :-1])
            live[:, -1] = -1
            live[each, at] = piece
            order[:, :-1] = np.where(behind[:, :-1], order[:, 1:], order[:, :-1])
            joined[:, :-1] = np.where(behind[:, :-1], joined[:, 1:], joined[:, :-1])
            order[:, -1] = np.inf
            inner = at < len(columns)
            order[each[inner], at[inner]], joined[each[inner], at[inner]] = self._look_up(piece[inner], live[each[inner], at[inner] + 1])
            inner = at > 0
            order[each[inner], at[inner] - 1], joined[each[inner], at[inner] - 1] = self._look_up(live[each[inner], at[inner] - 1], piece[inner])

    def _join_long(self, segment: str) -> list[str]:
        """The symbols of one segment of any length, with its agenda in a heap."""
        symbols, order = list(segment), self.order
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = [(order[pair], at, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            right = after[at]
            if not symbols[at] or right == len(symbols) or symbols[at] + symbols[right] != pair:
                continue  # one of the two was joined to its other neighbour meanwhile
            symbols[at], symbols[right] = pair, ""
            right = after[at] = after[right]
            if right < len(symbols):
                before[right] = at
                if pair + symbols[right] in order:
                    heappush(agenda, (order[pair + symbols[right]], at, pair + symbols[right]))
            left = before[at]
            if left >= 0 and symbols[left] + pair in order:
                heappush(agenda, (order[symbols[left] + pair], left, symbols[left] + pair))
        return [symbol for symbol in symbols if symbol]

    def _check(self, segments: list[str]) -> None:
        """Note the segments to which the library gives other ids."""
        for segment, ids in zip(segments, self.segment_library.encode(segments, num_threads=1)):
            if array("i", ids).tobytes() != self.known[segment]:
                self.differing.add(segment)

    def _learn(self, segments: list[str]) -> None:
        """Add the ids of new segments to ``known``: short ones together, long ones and unknown characters singly."""
        for width, longer_than in ((SHORT // 2, 0), (SHORT, SHORT // 2)):
            short = [segment for segment in segments if longer_than < len(segment) <= width]
            text = "".join([segment.ljust(width, "\0") for segment in short])
            symbols = self.characters[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")].reshape(-1, width)
            plain = (symbols >= 0).sum(axis=1) == np.fromiter(map(len, short), np.int64, len(short))
            self._join_rows(symbols)
            lengths = (symbols >= 0).sum(axis=1) * 4
            packed = symbols.astype("<i4").tobytes()
            for i in np.flatnonzero(plain).tolist():
                self.known[short[i]] = packed[i * width * 4 : i * width * 4 + lengths[i]]
        for segment in segments:
            if segment not in self.known:
                ids = []
                for symbol in self._join_long(segment):
                    ids.extend([self.ids[symbol]] if symbol in self.ids else map(self.byte_ids.__getitem__, symbol.encode()))
                self.known[segment] = np.array(ids, dtype="<i4").tobytes()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of whole texts, and whether the library agrees with those of all their segments."""
        if len(self.known) > KEPT_SEGMENTS:
            self.known.clear()
        cut = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list(set().union(*cut).difference(self.known))
        self._learn(new)
        self._check(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, segments)), dtype="<i4") for segments in cut]
        return ids, [not self.differing or self.differing.isdisjoint(segments) for segments in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids that ``encode`` gave."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``agrees`` of every document.

    ``agrees`` says whether the sentencepiece library gives the same ids for every segment
    of the text. Null and empty texts have no ids. Repeated rows stay; other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for part in pieces(batch):
                ids, agrees = vocabulary.encode(part.column("text").fill_null("").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids) if ids else [], type=pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(agrees, pa.bool_())], names=["doc_id", "ids", "agrees"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, agrees boolean")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` with the column ``text`` that their ``ids`` stand for, in place of a column of that name.

    Null or no ids give an empty text.
    """
    others = [c for c in encoded.columns if c not in ("ids", "text")]
    rows = encoded.select("ids", *others)
    schema = StructType([*rows.schema.fields, StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            ids = batch.column("ids")
            texts = [vocabulary.decode(ids[i].values.to_numpy().tolist()) if ids[i].is_valid else "" for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(decode, schema)
