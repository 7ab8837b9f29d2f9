"""Spelling variants against a comparison of all words with all."""

import random
import re
from collections import Counter

from docshift.llm import spelling_variants as V

from .conftest import table

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least=7, times=10):
    runs = (r for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if differ_by_one(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= times * n else None
        out[word] = [form, word, n, len(near), counts.get(form)]
    for word in out:
        while out[out[word][1]][0]:
            out[word][1] = out[out[word][1]][0]
    return sorted((w, *v) for w, v in out.items())


def found(texts_frame):
    return sorted(tuple(r[c] for c in COLUMNS) for r in V.spelling_variants(texts_frame).collect())


def misspelt_texts(rng, words):
    """Made-up words with letters dropped, added and replaced, some of them several times in a row."""
    texts = []
    for i in range(400):
        word = words[min(rng.randrange(len(words)), rng.randrange(len(words)))]
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randint(0, 1) :]
        texts.append(" ".join([word] * rng.choice([1, 2, 3, 25, 300])))
    return texts


def test_equal_to_comparing_all_words(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([7, 8, 8, 9, 15]))) for _ in range(60)]
    texts = misspelt_texts(rng, words)
    result = found(table(spark, texts))
    assert result == expected(texts)
    assert any(r[1] and r[2] != r[1] for r in result)  # a form of a form


def test_blocks_that_are_too_large_are_split(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_WORDS", 4)
    rng = random.Random(5)
    # all words agree in one half or the other
    words = ["aaaa" + "".join(rng.choice("ab") for _ in range(4)) for _ in range(12)]
    words += ["".join(rng.choice("ab") for _ in range(5)) + "bbbbb" for _ in range(12)]
    texts = misspelt_texts(rng, words)
    assert found(table(spark, texts)) == expected(texts)


def test_odd_rows(spark, odd):
    texts = [r.text for r in odd.collect()]
    assert found(odd) == expected(texts)
    assert found(odd.limit(0)) == []


def test_letters_outside_the_alphabet_end_a_word(spark):
    texts = ["Straßenbahn Straßenbahn Étoilesé étoilesé abcdefg-abcdefg Łabcdefg"] * 2
    assert found(table(spark, texts)) == expected(texts)
