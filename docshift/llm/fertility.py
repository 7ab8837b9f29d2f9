"""Quality rules from how a public tokenizer takes a text.

Ordinary prose of a language has a typical number of characters per token, hardly any letters that the
vocabulary must spell out in bytes, and a typical spread over tokens.  Symbol noise, repeated words and
shouting don't.  The bands that a text must lie in are those of its own language, measured on the corpus, or
those of the whole corpus if the language is rare: a few documents would only be compared with themselves.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import SEPARATOR, chunks, column, window_hashes, word_hashes, word_spans
from docshift.llm.tokens import read_vocabulary
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

MIN_WORDS = 50
BAND = 2.6  # distance from the median that is still ordinary, in widths of the narrower side up to a tenth's border
LEAST_WIDTH = {"chars_per_token": 0.02, "byte_share": 0.02, "token_entropy": 0.03}
KEPT_WORDS = 300_000
LEAST_DOCUMENTS = 100  # of 50 words or more, for a language to have bands of its own

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, characters in words, symbols, and words in repeated three-word windows, of each text."""
    starts, ends, borders = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    windows, limits = window_hashes(words, borders, 3)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    repeated = np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(limits, limits[1:])):
        if b > a:
            _, which, uses = np.unique(windows[a:b], return_inverse=True, return_counts=True)
            again = uses[which] > 1
            covered = np.zeros(b - a + 2, bool)
            for shift in range(3):
                covered[shift : shift + b - a] |= again
            repeated[i] = covered.sum()
    letters = ~SEPARATOR[data] & ((data & 0xC0) != 0x80)
    return [np.diff(borders), total(letters), total(_SYMBOLS[data]), repeated]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


def _measure(model: bytes):
    def run(batches):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            texts = column(batch, "text").fill_null("")
            for first, end, data, offsets in chunks(texts, 1 << 20):
                part = texts.slice(first, end - first).to_pylist()
                n_words, chars, symbols, repeats = base_counts(data, offsets)
                words = [_WORD.findall(t) for t in part]
                if len(known) > KEPT_WORDS:
                    known.clear()
                new = list(set().union(*words).difference(known))
                known.update(zip(new, map(tuple, pieces.encode(new, num_threads=1))))
                fertility = np.zeros((3, len(part)))
                for i, found in enumerate(words):
                    ids = np.fromiter(chain.from_iterable(map(known.__getitem__, found)), np.int32)
                    if len(ids):
                        uses = np.bincount(ids)
                        share = uses[uses > 0] / len(ids)
                        entropy = -(share * np.log(share)).sum() / np.log(max(2, len(ids)))
                        fertility[:, i] = chars[i] / len(ids), spelled[ids].mean(), entropy
                columns = [n_words, chars, symbols, np.array([repeated_lines(t) for t in part]), repeats, *fertility]
                names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *LEAST_WIDTH]
                own = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([column(own, "doc_id"), column(own, "lang"), *map(pa.array, columns)], ["doc_id", "lang", *names])

    return run


def fertility_rules(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` has ``doc_id`` (an integer), ``text`` and ``lang``; other columns are ignored.  ``vocabulary`` is the path
    of a ``.model`` file with byte fallback.  Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``; ``base_failed`` for texts under 50 words or with more than half their words in repeated
    three-word windows; ``kept``; and the measures ``chars_per_token``, ``byte_share`` and ``token_entropy`` (relative
    to a text of different tokens).  A text is kept if it passes the base rules and its measures lie in the
    bands of its language, which come from all documents of 50 words or more; a language with fewer than
    ``LEAST_DOCUMENTS`` of these is held to the bands of the whole corpus.  Null texts have no words and
    fail; documents without a language form one of their own.  Repeated rows are judged alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    kinds = ", ".join(f"{name} double" for name in LEAST_WIDTH)
    measured = materialize(docs.mapInArrow(_measure(read_vocabulary(vocabulary)), f"doc_id long, lang string, {counts}, {kinds}"), "fertility")
    borders = [F.percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(f"{name}_band") for name in LEAST_WIDTH]
    long_enough = measured.where(F.col("n_words") >= MIN_WORDS)
    # written first, so that the planner knows how small it is and need not gather a language in one task
    bands = materialize(long_enough.groupBy("lang").agg(F.count("*").alias("n"), *borders).where(F.col("n") >= LEAST_DOCUMENTS).drop("n"), "bands")
    whole = long_enough.agg(*borders).first()  # nine numbers, or nulls
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    inside = F.lit(True)
    for name, least in LEAST_WIDTH.items():
        low, middle, high = (F.coalesce(F.col(f"{name}_band")[i], F.lit((whole[f"{name}_band"] or [None] * 3)[i])) for i in range(3))
        room = BAND * F.greatest(F.least(high - middle, middle - low), F.lit(least))  # noise widens one side only
        inside &= F.col(name).between(middle - room, middle + room)
    return measured.join(bands, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"), *LEAST_WIDTH,
    )
