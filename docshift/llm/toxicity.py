"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed to a fixed number of features, and of those that it has
more than once: some words are toxic by being repeated.  Features that toxic and other texts have about
equally often are left out.  The others count with the log ratio of how often either kind has them, and a
logistic regression on these scaled features learns how far to trust each ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.classify import held_out, training_texts
from docshift.llm.text import LOWER, chunks, column, distinct
from docshift.udf import ship_by_value

ship_by_value(__name__)

BITS = 18
FEATURES = 2 << BITS  # n-grams that occur, then those that occur twice or more
SIZES = (3, 4, 5)
TRAINING_ROWS = 1500  # of each label
RARE = 12  # n-grams in fewer training texts have no say
CLEAR = 4  # standard errors between the shares of toxic and other texts that have a feature, to count
SMOOTHING = 10  # texts added to the counts, in proportion to the labels


def ngrams(data: np.ndarray) -> np.ndarray:
    """The distinct feature numbers of a text's n-grams, A-Z in lower case, with a space at both ends.

    N-grams found twice or more have a second number, higher by ``1 << BITS``.
    """
    text = np.full(len(data) + 2, 32, np.uint64)
    text[1:-1] = LOWER[data]
    found, grams = [], text.copy()
    for size in range(2, max(SIZES) + 1):
        if len(text) < size:
            break
        grams = (grams[:-1] << np.uint64(8)) | text[size - 1 :]
        if size in SIZES:
            number = (grams + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
            found.append(number.astype(np.int32))
    if not found:
        return np.zeros(0, np.int32)
    numbers = np.sort(np.concatenate(found))
    again = numbers[1:][numbers[1:] == numbers[:-1]]
    return np.concatenate([distinct(numbers), distinct(again) + np.int32(1 << BITS)])


def _features(batches):
    for batch in batches:
        found = [ngrams(data[a:b]) for _, _, data, at in chunks(column(batch, "text")) for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays(
            [column(batch, "label"), pa.array([f.tobytes() for f in found], pa.binary())], ["label", "features"]
        )


def fit(features: list[np.ndarray], labels: np.ndarray, rounds: int = 60, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weight of each feature and the bias; both labels count the same in total, however rare one is."""
    if labels.min(initial=1) == labels.max(initial=0):
        return np.zeros(FEATURES, np.float32), float(4 * labels.mean() - 2)
    toxic = labels == 1
    counts = np.zeros((2, FEATURES))
    for found, mark in zip(features, toxic):
        counts[0 if mark else 1, found] += 1
    shares = [(n + SMOOTHING * of.mean()) / (of.sum() + SMOOTHING * of.mean()) for n, of in zip(counts, (toxic, ~toxic))]
    total = counts.sum(axis=0)
    spread = np.sqrt(total * (len(labels) - total) / len(labels) ** 2 * (1 / toxic.sum() + 1 / (~toxic).sum()))
    clear = np.abs(counts[0] / toxic.sum() - counts[1] / (~toxic).sum()) > CLEAR * spread
    ratio = np.where((total >= RARE) & clear, np.log(shares[0] / shares[1]), 0)
    features = [f[ratio[f] != 0] for f in features]
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights, bias = np.ones(FEATURES), 0.0
    seen, seen_bias = np.full(FEATURES, 1e-12), 1e-12
    roots = np.sqrt([max(1, len(f)) for f in features])
    for _ in range(rounds):
        # text by text, so that memory stays that of the features
        scaled = weights * ratio
        margin = np.array([scaled[f].sum() for f in features]) / roots + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) * share
        step = np.zeros(FEATURES)
        for found, pull in zip(features, error / roots):
            step[found] += pull
        step *= ratio
        seen, seen_bias = seen + step**2, seen_bias + error.sum() ** 2
        weights -= rate * step / np.sqrt(seen)
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    return (weights * ratio).astype(np.float32), float(bias)


def _score(weights: np.ndarray, bias: float):
    def run(batches):
        for batch in batches:
            margins = []
            for _, _, data, at in chunks(column(batch, "text")):
                for a, b in zip(at, at[1:]):
                    own = weights[ngrams(data[a:b])]
                    margins.append(float(own.sum()) / max(1, np.count_nonzero(own)) ** 0.5 + bias)
            score = 1 / (1 + np.exp(-np.array(margins, np.float64)))
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other columns are ignored.
    The model is trained on at most ``training_rows`` documents of each label, none of them ``held_out``, and
    sees only texts.  ``score`` is from 0 to 1, higher for likelier toxic; ``predicted`` is 1 from ``threshold`` on.
    Null texts count as empty, and empty texts get a score too.  With labels of one kind only, or none,
    all documents get the same score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = training_texts(docs, labels, "toxic", training_rows, per_class=True)
    table = chosen.select("label", "text").mapInArrow(_features, "label int, features binary").toArrow()
    features = [np.frombuffer(f.as_buffer(), np.int32) for f in table.column("features")]
    weights, bias = fit(features, table.column("label").to_numpy()) if features else (np.zeros(FEATURES, np.float32), -2.0)
    scored = docs.mapInArrow(_score(weights, bias), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
