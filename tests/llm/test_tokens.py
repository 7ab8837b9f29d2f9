import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from docshift.llm.packing import pack_documents, pack_histogram
from docshift.llm.token_counts import count_tokens, parts, token_counter
from docshift.llm.tokens import read_vocabulary, token_encoder
from docshift.llm.trie_codec import TrieCodec, encode_documents, encoding_digests

from .conftest import table

PIECES = [" ", "  ", "\n", "\t", "'s", "'ll", "a", "B", "é", "ß", "1", "½", "!", "<|endoftext|>", "<|endoftext|", "́", "👍", "中", "aaa", "abab", "ing", "the", " ", "\U0002ebf0"]


@pytest.fixture(scope="module")
def byte_file(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json")


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 15))) for _ in range(n)]


def test_faster_encoders_give_the_ids_of_the_library(byte_file):
    content, plain = read_vocabulary(byte_file), Tokenizer.from_file(byte_file)
    encode, codec, texts = token_encoder(content), TrieCodec(content), random_texts(3000, 1)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encode(t).tolist() for t in texts] == expected
    assert codec.encode_batch(texts) == expected
    assert [codec.decode(ids) for ids in expected] == [plain.decode(ids, skip_special_tokens=False) for ids in expected]


@pytest.mark.parametrize("text", [" " * 2_000_000 + "a", "x\n" + "\n" * 2_000_000])
def test_more_white_space_than_the_faster_encoder_takes(byte_file, text):
    expected = Tokenizer.from_file(byte_file).encode(text, add_special_tokens=False).ids
    content = read_vocabulary(byte_file)
    assert token_encoder(content)(text).tolist() == expected
    assert token_counter(content, "json")([text]).tolist() == [len(expected)]


def test_digests_and_counts_of_odd_rows(spark, odd, byte_file):
    plain = Tokenizer.from_file(byte_file)
    expected = Counter()
    for row in odd.select("doc_id", "text").collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), row.text or "")]
        expected[(row.doc_id, len(ids), *sha)] += 1
    assert Counter(map(tuple, encoding_digests(odd, byte_file).collect())) == expected
    counts = count_tokens(odd, byte_file, 1024).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in counts) == Counter((k[0], k[1]) for k in expected.elements())
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counts)
    assert encode_documents(table(spark, ["ab"]), byte_file).first().decoded == "ab"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_long_texts_count_alike_in_parts(vocabularies, name):
    count = token_counter(read_vocabulary(os.path.join(vocabularies, name)), name.rpartition(".")[2])
    text = " ".join(random_texts(9000, 2)) + " plain words follow here" * 3000
    short = [t for t in text.split("\n") if t][:50]
    assert count([text, *short]).tolist()[1:] == count(short).tolist()
    if name.startswith("byte"):
        assert "".join(parts(text, 1000)) == text
        assert count([text])[0] == len(Tokenizer.from_file(os.path.join(vocabularies, name)).encode(text, add_special_tokens=False).ids)


def test_packed_sequences_hold_every_token_once(odd, byte_file):
    plain, size = Tokenizer.from_file(byte_file), 64
    packed = pack_documents(odd.where("length(text) < 1000 or text is null"), byte_file, size).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= size
    expected = Counter()
    for row in odd.where("length(text) < 1000 or text is null").collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), size):
            part = np.array(ids[at : at + size], "<u4")
            expected[(row.doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids))] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed) == expected


def test_patterns_use_the_histogram_exactly():
    rng = random.Random(3)
    for size in (8, 64, 1024):
        counts = {rng.randint(1, size): rng.randint(1, 5000) for _ in range(40)}
        used = Counter()
        for pattern, n in pack_histogram(counts, size):
            assert sum(pattern) <= size and n > 0
            for length in pattern:
                used[length] += n
        assert used == Counter(counts)
    assert pack_histogram({}, 8) == []


def test_empty_tables(spark, byte_file):
    none = table(spark, [])
    assert pack_documents(none, byte_file).count() == count_tokens(none, byte_file).count() == encoding_digests(none, byte_file).count() == 0
