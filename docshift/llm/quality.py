"""Document quality learned from preferences between pairs of documents (Bradley-Terry).

The chance that one document is preferred to another is the logistic function of the difference of their
scores, and a score is a weighted sum of measures of the text.  All labelled documents are dealt into blocks,
and every good document of a block is compared with every poor one to fit the weights, by Newton's method with
sums that Spark adds up.  Scores only have an order, so the border between good and poor is set where the share
of poor ones among all labelled documents puts it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.classify import held_out, known_labels
from docshift.llm.text import LOWER, chunks, column, window_hashes, word_hashes, word_spans
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

BLOCK = 1000  # documents that are compared with each other
LEAST = 20  # of each label in a block; rare ones are in several blocks
RIDGE = 1e-3
ROUNDS = 15
BORDER = 0.3  # the score at the border between good and poor

_KINDS = np.zeros((6, 256), bool)  # upper case, digits, sentence signs, other signs, exclamation marks, not ASCII
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("0") : ord("9") + 1] = True
_KINDS[2, [ord(c) for c in ".,;:?'\"-()"]] = True
_KINDS[3, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = True
_KINDS[4, ord("!")] = True
_KINDS[5, 128:] = True


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of measures for each text: shares of characters and of repeated words, lengths, and their logs."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    starts, ends, borders = word_spans(data, offsets)
    words = word_hashes(LOWER[data], starts, ends)
    n_words = np.diff(borders)
    of_text = np.repeat(np.arange(n), n_words)

    def total(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[limits[1:]] - sums[limits[:-1]]

    def repeats(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.array([b - a - len(np.unique(hashes[a:b])) for a, b in zip(limits, limits[1:])])

    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (of_text[1:] == of_text[:-1])
    triples, limits = window_hashes(words, borders, 3)
    some, some_words = np.maximum(sizes, 1), np.maximum(n_words, 1)
    shares = [total(kind[data], offsets) / some for kind in _KINDS]
    shares += [total(same, borders) / some_words, repeats(words, borders) / some_words, repeats(triples, limits) / some_words]
    shares += [total(data == 10, offsets) / some, total(ends - starts == 1, borders) / some_words]
    lengths = [np.log1p(n_words), total(ends - starts, borders) / some_words]
    return np.column_stack([*shares, *(np.log(s + 0.003) for s in shares), *lengths])


def _measure(batches):
    for batch in batches:
        rows = [measures(data, offsets) for _, _, data, offsets in chunks(column(batch, "text"))]
        found = [r.tobytes() for part in rows for r in part]
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(found, pa.binary())], ["doc_id", "measures"])


def _rows(packed: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(m.as_buffer(), np.float64) for m in packed])


@dataclass
class PairwiseModel:
    """Bradley-Terry scores that are linear in standardised measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -10, 10)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.standard(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, with ``BORDER`` at the score that parts good from poor."""
        return 1 / (1 + np.exp(np.clip(self.border - self.raw(rows) - np.log(BORDER / (1 - BORDER)), -50, 50)))


def _total(frame: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | float:
    """The sum of ``sums`` over all batches of ``frame``; one short row for each task leaves Spark."""

    def run(batches):
        found = sum(sums(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(found):
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

    return sum(np.frombuffer(r["sums"], np.float64) for r in frame.mapInArrow(run, "sums binary").collect())


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    rows, good = _rows(column(batch, "measures")), column(batch, "label").to_numpy().sum()
    return np.concatenate([[good, len(rows) - good], rows.sum(axis=0), (rows**2).sum(axis=0)])


def _preferences(model: PairwiseModel) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Number of pairs, gradient and second derivatives of their loss, for blocks of good and poor documents."""

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        width = len(model.weights)
        pairs, slope, curve = 0, np.zeros(width), np.zeros((width, width))
        for good, poor in zip(column(batch, "good"), column(batch, "poor")):
            if not len(good) or not len(poor):
                continue
            good, poor = model.standard(_rows(good.values)), model.standard(_rows(poor.values))
            lost = 1 / (1 + np.exp(np.clip(np.subtract.outer(good @ model.weights, poor @ model.weights), -50, 50)))
            pairs += lost.size
            slope += lost.sum(axis=0) @ poor - lost.sum(axis=1) @ good
            doubt = lost * (1 - lost)
            mixed = good.T @ doubt @ poor
            curve += (good.T * doubt.sum(axis=1)) @ good + (poor.T * doubt.sum(axis=0)) @ poor - mixed - mixed.T
        return np.concatenate([[pairs], slope, curve.ravel()])

    return sums


def _blocks(rows: DataFrame, n_good: int, n_poor: int) -> DataFrame:
    """Deal labelled measures into rows of ``good`` and ``poor`` ones, each document into one block or more."""
    blocks = -(-(n_good + n_poor) // BLOCK)
    good, poor = (min(blocks, -(-blocks * LEAST // n)) for n in (n_good, n_poor))
    copies = F.sequence(F.lit(1), F.when(F.col("label") == 1, good).otherwise(poor))
    dealt = rows.select("label", "measures", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("first"), F.explode(copies).alias("copy"))
    one = lambda label: F.collect_list(F.when(F.col("label") == label, F.col("measures")))
    return dealt.groupBy(((F.col("first") + F.col("copy")) % blocks).alias("block")).agg(one(1).alias("good"), one(0).alias("poor"))


def train_quality(docs: DataFrame, labels: DataFrame) -> PairwiseModel:
    """Fit a model on all labelled documents but those held out; only sums over them leave Spark."""
    measured = docs.where(~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = measured.mapInArrow(_measure, "doc_id long, measures binary")
    rows = materialize(measured.join(known_labels(labels, "quality"), "doc_id"), "quality_measures")
    found = _total(rows, _moments)
    if np.isscalar(found) or not found[0] or not found[1]:
        width = 1 if np.isscalar(found) else len(found) // 2 - 1
        only_poor = not np.isscalar(found) and found[1] > 0
        return PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if only_poor else -1.0)
    n_good, n_poor = int(found[0]), int(found[1])
    n = n_good + n_poor
    mean, squares = found[2:].reshape(2, -1) / n
    width = len(mean)
    model = PairwiseModel(mean, np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-6, np.zeros(width), 0.0)
    blocks = materialize(_blocks(rows, n_good, n_poor), "quality_blocks")
    for _ in range(ROUNDS):
        sums = _total(blocks, _preferences(model))
        slope, curve = sums[1 : width + 1] / sums[0], sums[width + 1 :].reshape(width, width) / sums[0]
        step = np.linalg.solve(curve + RIDGE * np.eye(width), slope + RIDGE * model.weights)
        model.weights = model.weights - step * min(1, 2 / max(np.linalg.norm(step), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    # between the last document that the share of poor ones takes in and the next
    places = F.percentile_approx("raw", [(n_poor - 0.5) / n, (n_poor + 0.5) / n], 100_000)
    model.border = float(np.mean(rows.mapInArrow(_raw(model), "raw double").agg(places).first()[0]))
    return model


def _raw(model: PairwiseModel):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.raw(_rows(column(batch, "measures"))))], ["raw"])

    return run


def _score(model: PairwiseModel):
    def run(batches):
        for batch in batches:
            parts = [model.score(measures(data, offsets)) for _, _, data, offsets in chunks(column(batch, "text"))]
            yield batch.append_column("quality_score", pa.array(np.concatenate([*parts, np.zeros(0)])))

    return run


def with_quality(docs: DataFrame, model: PairwiseModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` for each whole text; null texts count as empty."""
    docs = docs.drop("quality_score")
    return docs.mapInArrow(_score(model), docs.withColumn("quality_score", F.lit(0.0)).schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other columns are ignored.
    ``score`` is from 0 to 1, higher for likelier good; ``predicted`` is 1 from 0.3 on.  The model sees only texts
    and is not trained on ``held_out`` documents.  Null texts count as empty, and empty texts get a score too.
    With labels of one kind only, or none, all documents get the same score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = with_quality(docs, train_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= BORDER).cast("int").alias("predicted"),
    )
