"""Counting the tokens of documents, to size a corpus and find what exceeds a context window.

Texts are encoded in Arrow batches and only counts go back to Spark.  The texts of a batch are worked
on in groups of about equal bytes, and a long text goes through the encoder in parts, cut where the
vocabulary can't join the two sides, so that the memory for ids doesn't follow the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import chunks, column
from docshift.llm.tokens import ByteVocabulary, read_vocabulary, token_encoder
from docshift.udf import ship_by_value

ship_by_value(__name__)

PART_CHARS = 1 << 16
BATCH_BYTES = 1 << 20

# One space between two plain letters: words are merged apart on its two sides.
SAFE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")


def parts(text: str, limit: int = PART_CHARS, drop_space: bool = False) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``limit`` characters."""
    start = 0
    while len(text) - start > limit and (cut := SAFE.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start() + drop_space
    yield text[start:]


def token_counter(content: bytes, kind: str) -> Callable[[list[str]], np.ndarray]:
    """A function from texts to their numbers of tokens, for a ``.json`` or ``.model`` vocabulary."""
    if kind == "model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        # a part of its own gets the word mark that the space before it stood for
        apart = pieces.encode("word word") == pieces.encode("word") * 2

        def encode(texts: list[str]) -> list[int]:
            return [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    else:
        try:
            ByteVocabulary(content)
            apart = True
        except ValueError:
            apart = False
        ids = token_encoder(content)

        def encode(texts: list[str]) -> list[int]:
            return [len(ids(text)) for text in texts]

    def count(texts: list[str]) -> np.ndarray:
        if not apart or max(map(len, texts), default=0) <= PART_CHARS:
            return np.array(encode(texts), np.int64)
        return np.array([sum(encode([p])[0] for p in parts(t, drop_space=kind == "model")) for t in texts], np.int64)

    return count


def _count(content: bytes, kind: str):
    def run(batches):
        count = token_counter(content, kind)
        for batch in batches:
            texts = column(batch, "text").fill_null("")
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, end, _, offsets in chunks(texts, BATCH_BYTES):
                n_bytes.append(np.diff(offsets))
                n_tokens.append(count(texts.slice(first, end - first).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(np.concatenate(n_bytes)), pa.array(np.concatenate(n_tokens))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  ``vocabulary`` is the path
    of a ``.json`` or ``.model`` file.  Counts are those of the whole text without begin, end or padding
    tokens; special strings inside texts count as that library's default has them.  Null texts count as
    empty.  Rows with a null or repeated ``doc_id`` are counted like any other.
    """
    kind = vocabulary.rpartition(".")[2]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.mapInArrow(_count(read_vocabulary(vocabulary), kind), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
