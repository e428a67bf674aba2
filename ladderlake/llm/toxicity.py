"""Toxic passages and a toxicity score for whole documents.

Every word carries a log-odds score between toxic and other documents, learned
with a Dirichlet prior from labelled documents. A linear scan finds all
maximal-scoring runs of words of a text, and extreme-value statistics say how
surprising each run is in a text of that length; the surprise of all
significant runs makes the document's score.

The model holds the words and word beginnings whose odds are certain, so its
size is bounded by the number of training documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved
from ladderlake.llm.words import pieces, shingles, split_words, stems

TRAINING_DOCUMENTS = 50_000  # labelled documents to learn from, at most
RARE = 4  # documents that a word must be in to be learned
STEMS = (4, 5, 6)  # bytes; besides the whole word
PRIOR = 0.001  # weight of the corpus-wide rate of a word in its prior
FLOOR = 0.25  # documents that the prior adds to either side at least
CERTAIN = 4.0  # standard errors from which a word's odds count: about one word in 30,000 reaches them by chance
STRONG = 1.0  # log-odds from which they count: in a large sample even faint ones are certain
DRIFT = -0.2  # the score of a word that says nothing
TOXIC = 0.3  # documents from this score on are predicted toxic


@dataclass
class Model:
    """Signs (hashed words and word beginnings, ascending) with their log-odds and certainty,
    and the slope and intercept that turn surprise into a probability."""

    signs: np.ndarray
    odds: np.ndarray
    certainty: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def __post_init__(self):
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[(self.signs >> np.uint64(44)).astype(np.int64)] = True


def _signs(words) -> list[np.ndarray]:
    return [words.hashes, *(stems(words, n) for n in STEMS)]


def _count(batches):
    """How many toxic and how many other documents have each sign, piece by piece."""
    for batch in batches:
        for piece in pieces(batch):
            words = split_words(piece["text"], True)
            of = words.text_of_word()
            toxic = piece["toxic"].to_numpy()
            for signs in _signs(words):
                names, sign = np.unique(signs, return_inverse=True)
                seen = np.unique(sign * len(piece) + of)
                counts = [np.bincount(seen[toxic[seen % len(piece)] == k] // len(piece), minlength=len(names)) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *(pa.array(c, pa.int64()) for c in counts)], ["sign", "toxic", "other"])


def _leads(batches):
    """The least and the greatest shingle of each text: near copies mostly agree in one of them."""
    for batch in batches:
        for piece in pieces(batch):
            values, sizes = shingles(piece["text"], 5)
            ends = np.cumsum(sizes)
            low = [int(values[e - n]) if n else -1 for e, n in zip(ends, sizes)]
            high = [int(values[e - 1]) if n else -1 for e, n in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(low, pa.int64()), pa.array(high, pa.int64())], [*piece.schema.names, "low", "high"])


def log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds ratios with an informative Dirichlet prior, and how many standard errors they lie from 0."""
    seen, total = toxic + other, max(n_toxic + n_other, 1)
    prior = PRIOR * seen + FLOOR
    odds = np.log((toxic + prior) / (n_toxic - toxic + 1)) - np.log((other + prior) / (n_other - other + 1))
    by_chance = seen * n_toxic / total, seen * n_other / total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = sum(np.where(n > 0, n * np.log(n / mean), 0.0) for n, mean in zip((toxic, other), by_chance))
    return odds, np.sign(toxic - by_chance[0]) * np.sqrt(2 * np.maximum(gain, 0.0))


def word_scores(words, model: Model) -> np.ndarray:
    """Each word's log-odds by its most certain sign; a word without one only adds the drift."""
    odds, certainty = np.zeros(len(words.hashes)), np.zeros(len(words.hashes))
    for sign in _signs(words):
        at = np.flatnonzero(model.likely[(sign >> np.uint64(44)).astype(np.int64)])
        entry = np.minimum(np.searchsorted(model.signs, sign[at]), max(len(model.signs) - 1, 0))
        found = model.signs[entry] == sign[at] if len(at) else np.zeros(0, dtype=bool)
        at, entry = at[found], entry[found]
        better = np.abs(model.certainty[entry]) > np.abs(certainty[at])
        odds[at[better]], certainty[at[better]] = model.odds[entry[better]], model.certainty[entry[better]]
    return odds + DRIFT


def best_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs ``(first, end, score)`` of a sequence, in one pass.

    Only words with a positive score can begin or end a run, so the scan steps
    from one to the next over the running total. Each run notes the last one
    before it that begins lower, so that no run is passed twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before it, total at its end, last run that begins lower
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
        found.append((first, i + 1, before, after, j))
    return [(a, b, float(y - x)) for a, b, x, y, _ in found]


def surprise(runs: list[tuple[int, int, float]], length: int) -> float:
    """Log of how much rarer than chance the significant runs of a text are.

    A run of score s is expected ``length * exp(-s)`` times by chance, as scores are log-odds.
    """
    return sum(max(0.0, score - np.log(length)) for _, _, score in runs)


def _texts(piece, model: Model):
    """Runs and surprise of each text; texts without a positive word have none."""
    words = split_words(piece["text"], True)
    scores = word_scores(words, model)
    out = [([], 0.0)] * len(words.counts)
    for i in np.unique(words.text_of_word()[scores > 0]):
        a, b = words.first[i], words.first[i + 1]
        runs = best_runs(scores[a:b])
        out[i] = ([r for r in runs if r[2] > np.log(b - a)], surprise(runs, b - a))
    return out


def _probability(model: Model, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30)))


def calibrate(model: Model, x: np.ndarray, toxic: np.ndarray) -> None:
    """Fit slope and intercept to labelled documents by logistic regression (Newton steps, lightly held to 0)."""
    x = np.minimum(x, 50.0)
    at = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ beta, -30, 30)))
        hessian = (at * (p * (1 - p))[:, None]).T @ at + np.eye(2) * 0.1
        step = np.linalg.solve(hessian, at.T @ (toxic - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.intercept = float(max(beta[0], 0.0)), float(beta[1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most ``TRAINING_DOCUMENTS`` rows of ``labels(doc_id, toxic)``, those with the least hashes of their ids.

    Rows without id or label are left out; a document labelled both ways counts
    as toxic. Of the labelled documents that share their least or their greatest
    shingle, which are mostly near copies, only the one with the least doc_id is
    learned from. Without labelled documents every text scores one half.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", "text", "toxic")
    # Of many copies one is learned from, or their every word would look certain.
    sample = sample.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(_leads, "doc_id long, text string, toxic int, low long, high long")
    for lead in ("low", "high"):
        sample = sample.groupBy(lead).agg(F.min(F.struct("doc_id", "text", "toxic", *{"high"} - {lead})).alias("row")).select("row.*")
    sample = saved(sample.select("text", "toxic"), "labelled")
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = sample.mapInArrow(_count, "sign long, toxic long, other long").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = counts.where(f"toxic + other >= {RARE}").toPandas()
    odds, certainty = log_odds(counts["toxic"].to_numpy(float), counts["other"].to_numpy(float), totals.get(1, 0), totals.get(0, 0))
    signs = counts["sign"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(signs)
    order = order[(np.abs(certainty[order]) >= CERTAIN) & (np.abs(odds[order]) >= STRONG)]
    model = Model(signs[order], odds[order], certainty[order])
    if not totals:
        return model
    given = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([pa.array([x for _, x in _texts(piece, given.value)], pa.float64()), piece["toxic"]], ["x", "toxic"])

    known = sample.mapInArrow(measure, "x double, toxic int").toPandas()
    calibrate(model, known["x"].to_numpy(), known["toxic"].to_numpy())
    return model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and the toxic ``passages`` of every document.

    ``docs`` needs ``doc_id`` and ``text``. A passage has its first word's place,
    its end and its score. A null or blank text has no passages and the score
    of a text without any sign. Repeated rows are scored each; an empty table
    gives an empty result.
    """
    given = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                found = _texts(piece, given.value)
                score = _probability(given.value, np.array([x for _, x in found]))
                passages = pa.array([[{"first": a, "end": b, "score": s} for a, b, s in runs] for runs, _ in found], kind)
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(score), pa.array((score >= TOXIC).astype(np.int32)), passages], ["doc_id", "score", "predicted", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int, passages array<struct<first: int, end: int, score: double>>")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, unchanged."""
    given = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                score = _probability(given.value, np.array([x for _, x in _texts(piece, given.value)]))
                yield piece.filter(pa.array(score < TOXIC))

    return docs.mapInArrow(run, docs.schema)
