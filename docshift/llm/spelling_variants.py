"""Grouping misspelt words with the frequent word that they differ from by one letter.

Every word is a vector of letter counts.  One replaced letter changes the squared distance of two such vectors
by two, one letter more or less by one, so products of blocks of vectors (Gram matrices) leave only pairs of the
same or the next length at a squared distance of at most two, and only those are compared letter by letter.

A block holds words that agree outside a window of letters: first one half of the word, and wherever too many
words agree, halves of that half.  A pair is looked at in the one window that holds its edit, so nothing is lost
or found twice, and no block grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import column
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

BLOCK_WORDS = 512
HELD_WORDS = 300_000  # distinct words counted in a task before they are handed on


def _count(min_letters: int):
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in column(batch, "text").drop_null():
                # bytes are lower-cased in A-Z alone
                counts.update(run.findall(text.as_py().encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return count


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """The words of all texts, A-Z in lower case, with ``n``, how often each occurs; rarer and shorter ones are left out.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF.  Null texts have none.
    """
    found = docs.select("text").mapInArrow(_count(min_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _windows(words: DataFrame, spans) -> DataFrame:
    """Each word with its ``spans`` (``short``, ``low``, ``high``) and a ``block`` of the letters outside.

    ``short`` is the length of the shorter word of a pair; in a word with one letter more, the window is one longer.
    """
    after = F.col("high") + F.length("word") - F.col("short") + 1
    outside = F.concat(F.substring("word", F.lit(1), F.col("low")), F.lit(" "), F.substring("word", after, F.length("word")))
    return words.select("word", "n", F.explode(spans).alias("span")).select("word", "n", "span.*").withColumn(
        "block", F.xxhash64("short", "low", "high", outside)
    )


def _span(short, low, high):
    return F.struct(short.cast("int").alias("short"), low.cast("int").alias("low"), high.cast("int").alias("high"))


def _halves(short, low, high):
    middle = F.floor((low + high) / 2)
    return [_span(short, low, middle), _span(short, middle, high)]


def _edit_place(short: str, other: str, start: int) -> int:
    """Where ``other`` has another letter, or one more, with all else equal; -1 if it has not. They agree before ``start``."""
    at = start
    while at < len(short) and short[at] == other[at]:
        at += 1
    return at if short[at + (len(short) == len(other)) :] == other[at + 1 :] else -1


def _near_in_blocks(words: list[str], block: np.ndarray, longer: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of row numbers of near words; rows are sorted by ``block``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) for w in words])
    used, letter = np.unique(letters, return_inverse=True)
    cells = np.repeat(np.arange(len(words)) * len(used), lengths) + letter
    # exact as long as the sums of squares fit the mantissa
    kind = np.float32 if lengths.max() < 2048 else np.float64
    counts = np.bincount(cells, minlength=len(words) * len(used)).reshape(len(words), -1).astype(kind)
    squares = (counts * counts).sum(axis=1)
    own, pairs = np.flatnonzero(~longer), []
    for at in range(0, len(own), BLOCK_WORDS):
        part = own[at : at + BLOCK_WORDS]
        first, end = np.searchsorted(block, block[part[0]]), np.searchsorted(block, block[part[-1]], side="right")
        distance = squares[part][:, None] + squares[first:end] - 2 * (counts[part] @ counts[first:end].T)
        close = (distance <= 2) & (block[part][:, None] == block[first:end])
        for i, j in zip(*(x.tolist() for x in np.nonzero(close))):
            i, j = int(part[i]), j + first
            if longer[j] or i < j:
                place = _edit_place(words[i], words[j], int(low[i]))
                # one letter more at the end of the word belongs to its last window
                if place >= 0 and (place < high[i] or place == len(words[i]) == high[i]):
                    pairs.append((i, j))
    return pairs


def _multiply(batches):
    held: pa.Table | None = None

    def near(rows: pa.Table):
        words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
        parts = (rows.column(c).to_numpy() for c in ("block", "longer", "low", "high"))
        pairs = np.array(_near_in_blocks(words, *parts), np.int64).reshape(-1, 2)
        one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
        word = rows.column("word").combine_chunks()
        yield pa.RecordBatch.from_arrays([word.take(pa.array(one)), word.take(pa.array(other)), pa.array(n[other])], ["word", "near", "near_n"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        block, start = held.column("block").to_numpy(), 0
        borders = np.flatnonzero(block[1:] != block[:-1]) + 1
        while len(ahead := borders[borders >= start + BLOCK_WORDS]):
            yield from near(held.slice(start, int(ahead[0]) - start))
            start = int(ahead[0])
        held = held.slice(start)
    if held is not None and held.num_rows:
        yield from near(held)


def near_words(words: DataFrame, min_letters: int = 7) -> DataFrame:
    """Both directions of every pair of ``words`` (``word, n``) that differ by one inserted, deleted or replaced letter.

    Columns: ``word, near, near_n``.  Words must be distinct and have ``min_letters`` letters or more.
    """
    length = F.length("word")
    spans = F.array(*_halves(length, F.lit(0), length), *_halves(length - 1, F.lit(0), length - 1))
    spans = F.filter(spans, lambda s: s["short"] >= min_letters)
    rows, small = materialize(_windows(words, spans), "windows"), []
    while True:
        own = F.count_if(F.length("word") == F.col("short"))
        sizes = rows.groupBy("block").agg(F.count("*").alias("size"), own.alias("own"), F.max(F.col("high") - F.col("low")).alias("width"))
        large = (F.col("size") > BLOCK_WORDS) & (F.col("width") > 1)
        sizes = materialize(sizes.where("size > 1 AND own > 0").select("block", large.alias("large")), "block_sizes")
        small.append(rows.join(sizes.where("NOT large"), "block").drop("large"))
        if sizes.where("large").isEmpty():
            break
        rest = rows.join(sizes.where("large"), "block").select("word", "n", F.array(*_halves(F.col("short"), F.col("low"), F.col("high"))).alias("spans"))
        rows = materialize(_windows(rest, F.col("spans")), "windows")
    blocks = small[0]
    for more in small[1:]:
        blocks = blocks.union(more)
    blocks = blocks.select("block", "word", "n", (F.length("word") > F.col("short")).alias("longer"), "low", "high")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_multiply, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that is reached over ``form``; each round doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(
            steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
    return steps.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The words of ``docs`` with the word that each is probably a misspelling of.

    ``docs`` needs ``text``; other columns are ignored.  Per word: ``word``; ``form``, the most frequent word that
    differs by one letter (of equally frequent ones the smallest), if it occurs ``times`` as often or more; ``root``,
    where the forms of forms end, or the word itself; ``n``, its occurrences; ``n_near``, how many words differ from
    it by one letter; ``form_n``, the occurrences of ``form``.  Repeated rows count as often as they are there.  Null
    and empty texts have no words, and an empty table gives an empty result.
    """
    words = materialize(count_words(docs, min_letters, min_count), "words")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words, min_letters).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = F.col("best.near_n") >= times * F.col("n")
    known = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
