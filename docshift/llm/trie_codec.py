"""Byte-level BPE over a trie of words: shared beginnings are encoded once.

The distinct words of a batch are put in sorted order, which is the depth-first order of their trie.
Every trie node keeps one state, the last token of the encoding of the bytes down to it.  A node's state
is the one token that ends there and stays apart from the state before it, so a word only needs states
for the bytes that it doesn't share with the word before, and its ids are read back along the states.
"""

from __future__ import annotations

import hashlib
import unicodedata
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.text import chunks, column
from docshift.llm.tokens import WORDS, ByteVocabulary, read_vocabulary
from docshift.udf import ship_by_value

ship_by_value(__name__)

BATCH_BYTES = 4 << 20
KEPT_WORDS = 500_000  # encoded words a task remembers before it starts anew


class TrieCodec:
    """Encodes texts to token ids and back, for one byte-level BPE vocabulary."""

    def __init__(self, content: bytes):
        import regex
        from tokenizers import Tokenizer

        own = ByteVocabulary(content)
        self.ids, self.bytes, self.special, self.merges = own.ids, own.bytes, own.special, own.merges
        self.halves = {new: pair for pair, new in own.merges.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in own.ids:
            lengths.setdefault(token[-3:], set()).update({1, 2, len(token)} if len(token) > 2 else {1, len(token)})
        self.lengths = {tail: sorted(found, reverse=True) for tail, found in lengths.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        # letters are by far the most frequent, and no other kind of word starts with one
        self.find = regex.compile(rf" ?\p{{L}}++|{WORDS}").findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, own.special)) + ")").split if own.special else None
        self.splitter = Tokenizer.from_buffer(content).pre_tokenizer
        self.known: set[str] = set()
        self.words: dict[str, tuple[int, ...]] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank ends in just these two tokens.

        A merge across their border joins a token on the right edge of ``left`` with one on the left edge
        of ``right``, and happens if it comes before either of them is merged on.  Merges of equal rank go
        from left to right.
        """
        end = len(self.bytes) + 1
        edge, use = [], end
        while True:
            edge.append((right, use))
            if right not in self.halves:
                break
            use, right = right, self.halves[right][0]
        use = end
        while True:
            for other, other_use in edge:
                new = self.merges.get((left, other))
                if new is not None and new < use and new <= other_use:
                    return False
            if left not in self.halves:
                return True
            use, left = left, self.halves[left][1]

    def encode_words(self, words: list[str]) -> None:
        """Add the encodings of new words to those known, in one walk through their trie."""
        ids, sizes, apart, lengths, short = self.ids, self.bytes, self.apart, self.lengths, (2, 1)
        path, states = b"", [-1]
        for raw in sorted(w.encode() for w in words):
            shared, most = 0, min(len(path), len(raw))
            while shared < most and path[shared] == raw[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(raw) + 1):
                for length in lengths.get(raw[end - 3 if end > 3 else 0 : end], short):
                    if length > end or (token := ids.get(raw[end - length : end])) is None:
                        continue
                    if length == end:
                        break
                    pair = (states[end - length], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stays_apart(*pair)
                    if fits:
                        break
                states.append(token)
            path, found, end = raw, [], len(raw)
            while end:
                token = states[end]
                found.append(token)
                end -= len(sizes[token])
            self.words[raw.decode()] = tuple(found[::-1])

    def split(self, text: str) -> list[str]:
        """The words of a text; special strings are words of their own."""
        if not self.known.issuperset(text):
            new = set(text) - self.known
            # letters younger than this table may be classed differently by the pattern library
            if any(unicodedata.category(c) == "Cn" for c in new):
                self.known |= {c for c in new if unicodedata.category(c) != "Cn"}
                find = lambda part: [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
                return self._split(text, find)
            self.known |= new
        return self._split(text, self.find)

    def _split(self, text: str, find) -> list[str]:
        if not self.cut or not any(s in text for s in self.special):
            return find(text)
        return [w for part in self.cut(text) if part for w in ([part] if part in self.special else find(part))]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
            self.apart.clear()
        for special, token in self.special.items():
            self.words[special] = (token,)
        split = [self.split(text) for text in texts]
        self.encode_words(list(set().union(*split).difference(self.words)))
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _round_trip(content: bytes, keep: bool):
    def run(batches):
        codec = TrieCodec(content)
        names = [str(i) for i in range(max(codec.bytes) + 1)].__getitem__
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for start, end, _, _ in chunks(column(batch, "text"), BATCH_BYTES):
                part = batch.slice(start, end - start)
                encoded = codec.encode_batch([t or "" for t in column(part, "text").to_pylist()])
                decoded = [codec.decode(ids) for ids in encoded]
                columns = [column(part, "doc_id"), pa.array([len(ids) for ids in encoded], pa.int64())]
                if keep:
                    columns += [pa.array([ids for ids in encoded], pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                else:
                    columns += [pa.array([sha(",".join(map(names, ids))) for ids in encoded]), pa.array([sha(t) for t in decoded])]
                added = ["ids", "decoded"] if keep else ["ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", *added])

    return run


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of each document and the text they decode to: ``doc_id, n_tokens, ids, decoded``.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  ``vocabulary`` is the path of
    a byte-level BPE ``.json`` file.  Null texts count as empty and have no ids.  Rows with a null or repeated
    ``doc_id`` are encoded like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_round_trip(read_vocabulary(vocabulary), True), "doc_id long, n_tokens long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Like :func:`encode_documents`, with SHA-256 digests of the comma-separated ids and of the decoded text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(
        _round_trip(read_vocabulary(vocabulary), False), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
