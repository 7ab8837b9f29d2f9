"""Packing documents into training sequences of a fixed number of tokens.

Shortest-pack-first over the histogram of lengths: only how many pieces there are of each length (at
most one number per length up to the sequence size) reaches the driver.  Lengths are placed longest
first, each into the emptiest packs that have room, and equal packs are handled as one pattern with a
count.  Documents then find their pack by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.text import column
from docshift.llm.tokens import read_vocabulary, token_encoder
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

RANKED_ROWS = 20_000  # pieces numbered by one sort, on average

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(content: bytes, size: int, end_id: int):
    def run(batches):
        encode = token_encoder(content)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids, out = column(batch, "doc_id").to_pylist(), []
            for doc_id, text in zip(ids, column(batch, "text")):
                text = text.as_py()
                tokens = np.concatenate([encode(text), end]) if text else end
                raw, n = memoryview(tokens.astype("<u4").tobytes()), len(tokens)
                out += [(doc_id, at, min(size, n - at), zlib.crc32(raw[4 * at : 4 * (at + size)]), n) for at in range(0, n, size)]
            columns = list(zip(*out)) or [()] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in a pack, longest first) and how many packs follow each of them.

    ``counts`` maps lengths from 1 to ``size`` to numbers of pieces; every piece is in one pack.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], n: int, room: int) -> None:
        if room not in open_packs:
            open_packs[room] = []
            insort(rooms, room)
        open_packs[room].append((pattern, n))

    for length in sorted(counts, reverse=True):
        left, placed = counts[length], []
        while left and rooms and rooms[-1] >= length:
            room = rooms[-1]
            pattern, n = open_packs[room].pop()
            if not open_packs[room]:
                del open_packs[room]
                rooms.pop()
            # as many of this length as fill the packs evenly, or one in as many packs as are needed
            each = max(1, min(room // length, left // n))
            used = min(n, left // each)
            placed.append((pattern + (length,) * each, used, room - each * length))
            left -= used * each
            if n > used:
                put(pattern, n - used, room)
        each = size // length
        if left >= each:
            placed.append(((length,) * each, left // each, size - each * length))
        if left % each:
            placed.append(((length,) * (left % each), 1, size - left % each * length))
        for item in placed:
            put(*item)
    return [pack for room in rooms[::-1] for pack in open_packs[room]]


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``size``; one row per piece of a document.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  A document's tokens are
    those of the ``.json`` file ``vocabulary``, then ``end_id``; null and empty texts have only that.  Longer
    documents are cut every ``size`` tokens.  Columns: ``doc_id``; ``start``, the tokens of the document before
    the piece; ``length``; ``ids_crc32`` of the piece's ids as little-endian 32-bit numbers; ``doc_tokens``;
    ``sequence_id``, counted from 0; and ``offset`` in that sequence, without gaps.  Rows with a null or
    repeated ``doc_id`` are packed like any other.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(docs.mapInArrow(_cut(read_vocabulary(vocabulary), size, end_id), PIECES), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, n in pack_histogram(counts, size):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + n, sequence - taken[length], offset))
            taken[length] += n
            offset += length
        sequence += n
    # at most a few patterns for each of the ``size`` lengths, whatever the number of documents
    slots = docs.sparkSession.createDataFrame(slots, "length long, first long, end long, shift long, offset long")

    deals = max(1, sum(counts.values()) // RANKED_ROWS)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(deals)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(firsts, ["length", "deal"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    return (
        ranked.join(F.broadcast(slots), "length")
        .where("rank >= first AND rank < end")
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")
    )
