"""Removing passages that repeat across documents, by hashing lines and the sentences in them.

Every line and every sentence of a line becomes a normalised digest with its place in the original text.
Digests are grouped over the whole corpus; the occurrence in the smallest document, then at the earliest
place, is kept and all others are removed.  Sentences find passages pasted into the middle of a line.
Unrelated texts share short lines and sentences, by chance or as boilerplate, so these can be asked to repeat with
their neighbours: then stretches of a fixed number of words that start or end where a sentence does take their place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.marks import with_mark
from docshift.llm.text import LOWER, chunks, column, mix, word_hashes, word_spans
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

PASSAGE_WORDS = 20  # in a row that unrelated texts don't share by chance

_PLACES = np.random.default_rng(11).integers(0, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKIPPED = np.zeros(256, bool)
_SKIPPED[[ord(c) for c in ".,;:!?\"'()"]] = True


def _digests(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``first`` to before its ``end``."""
    length = end - first
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    weighted = words[np.repeat(first, length) + place] * _PLACES[place & 0xFFF] + (place >> 12).astype(np.uint64)
    return mix(np.add.reduceat(weighted, at) + length.astype(np.uint64))


def text_units(data: np.ndarray, offsets: np.ndarray, min_words: int, passage_words: int = 0) -> tuple[np.ndarray, ...]:
    """Lines, and sentences shorter than their line, with ``min_words`` words or more.

    With ``passage_words``, they need that many, and stretches of as many words at their borders, which may go on in the
    next lines, are units too.  Texts that are shorter as a whole are units of their own.
    Returns the text number, first and last character place, number of words and digest of each unit.
    Digests ignore the case of A-Z, white space, and punctuation at the ends of words.
    """
    starts, ends, borders = word_spans(data, offsets)
    empty = np.zeros(0, np.int64)
    if not len(starts):
        return (empty,) * 4 + (empty.astype(np.uint64),)
    newlines = np.cumsum(data == 10)
    of_text = np.searchsorted(borders, np.arange(len(starts)), side="right") - 1
    line = newlines[starts]
    last = data[ends - 1]
    new_line = np.concatenate([[True], (line[1:] != line[:-1]) | (of_text[1:] != of_text[:-1])])
    ended = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
    new_sentence = new_line | np.concatenate([[True], ended[:-1]])

    core_start, core_end = starts.copy(), ends.copy()
    for _ in range(3):
        core_end -= (core_end - core_start > 1) & _SKIPPED[data[core_end - 1]]
        core_start += (core_end - core_start > 1) & _SKIPPED[data[core_start]]
    words = word_hashes(LOWER[data], core_start, core_end)
    letter = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    lines, sentences = np.flatnonzero(new_line), np.flatnonzero(new_sentence)
    line_ends, sentence_ends = np.append(lines[1:], len(starts)), np.append(sentences[1:], len(starts))
    whole = new_line[sentences] & np.append(new_line, True)[sentence_ends]
    first, end = np.concatenate([lines, sentences[~whole]]), np.concatenate([line_ends, sentence_ends[~whole]])
    long = end - first >= max(min_words, passage_words)
    first, end = first[long], end[long]
    if passage_words:
        own = of_text[sentences]
        after = sentences[sentences + passage_words <= borders[own + 1]]
        before = sentence_ends[sentence_ends - passage_words >= borders[own]] - passage_words
        stretch = np.union1d(after, before)
        short = np.flatnonzero((np.diff(borders) >= min_words) & (np.diff(borders) < passage_words))
        first = np.concatenate([first, stretch, borders[short]])
        end = np.concatenate([end, stretch + passage_words, borders[short + 1]])
        # a unit of just that length is a stretch as well
        first, end = np.unique(np.stack([first, end]), axis=1)
    if not len(first):
        return (empty,) * 4 + (empty.astype(np.uint64),)
    digest = _digests(words, first, end)
    text = of_text[first]
    base = letter[offsets[text]]
    return text, letter[starts[first]] - base, letter[ends[end - 1]] - base, end - first, digest


UNITS = "doc_id long, text_key long, start long, end long, n_words long, digest long"


def _units(min_words: int, passage_words: int):
    def run(batches):
        for batch in batches:
            texts, known = column(batch, "text"), [column(batch, c) for c in ("doc_id", "text_key")]
            for first, _, data, offsets in chunks(texts):
                text, start, end, words, digest = text_units(data, offsets, min_words, passage_words)
                of = pa.array(text + first)
                columns = [*(c.take(of) for c in known), *map(pa.array, (start, end, words, digest.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "end", "n_words", "digest"])

    return run


def repeated_passages(docs: DataFrame, min_words: int = 6, passage_words: int = 0) -> DataFrame:
    """Every later occurrence of a line or sentence that stands elsewhere too.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  Columns: ``doc_id``; ``text_key``,
    a hash of the text; ``start`` and ``end``, the characters of the original text that it takes up; ``n_words``;
    ``kept_doc_id`` and ``kept_start``, the occurrence that stays: the one with the smallest ``doc_id``, then the
    smallest start.  Units with fewer than ``min_words`` words are left alone, as ordinary prose repeats them.
    With ``passage_words``, text counts only where at least that many words in a row repeat, in one line or several;
    such passages are given in parts that may overlap.  Whole texts may be shorter.  Rows with null ids or texts have no passages; of rows that
    repeat a ``doc_id``, those with equal texts count as one document.

    Units are made twice, to find the digests that repeat and then their places, as writing them all would take more
    room than the texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    units = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_units(min_words, passage_words), UNITS)
    repeated = materialize(units.groupBy("digest").count().where("count > 1").select("digest"), "digests")
    likely = with_mark(units, F.col("digest"), repeated).where("__marked").drop("__marked")
    places = materialize(likely.join(repeated, "digest"), "places")
    # written, so that the join can split a passage with a large share of all places
    kept = materialize(places.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("kept")), "kept")
    return (
        places.join(kept, "digest")
        .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") != F.col("kept.start")))
        .select("doc_id", "text_key", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))
    )


def _cut(batches):
    for batch in batches:
        texts = column(batch, "text").to_pylist()
        for i, spans in enumerate(column(batch, "__spans").to_pylist()):
            if spans and texts[i]:
                at, out = 0, []
                for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                    if span["start"] > at:
                        out.append(texts[i][at : span["start"]])
                    at = max(at, span["end"])
                texts[i] = "".join(out) + texts[i][at:]
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type)).drop_columns(["__spans"])


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the characters of ``passages`` (``doc_id, text_key, start, end``) cut from ``text``; all rows and columns stay.

    ``docs`` is read twice: most texts without passages are passed on as they are, and only the others are shuffled.
    """
    spans = passages.groupBy(F.col("text_key").alias("__key"), F.col("doc_id").alias("__doc")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    spans = materialize(spans, "spans")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = with_mark(docs, F.xxhash64("text"), spans.select("__key"))
    same = (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__key"))
    cut = rows.where("__marked").join(spans, same, "left").select(*columns, "__spans").mapInArrow(_cut, docs.schema)
    return rows.where("NOT __marked").select(*columns).union(cut)
