"""Public tokenizer vocabularies inside Spark tasks.

Files are read once where the job is planned and travel with the task code, as they are small and of
fixed size.  A byte-level BPE vocabulary in a ``.json`` file is run by the faster of the two libraries
that read it, except for texts with more white space in a row than that one can cut; both give the same
ids (the tests compare them).  Other ``.json`` files keep the slower one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

from docshift.udf import ship_by_value

ship_by_value(__name__)

# How the byte-level vocabularies cut a text into words before merging: English clitics, letters,
# digits and other signs with the space before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters from code point 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """A byte-level BPE vocabulary: the bytes of each token, how it is merged, and special strings."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, cut = spec["model"], spec.get("pre_tokenizer") or {}
        plain = (
            model.get("type") == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
            and not model.get("ignore_merges") and not model.get("end_of_word_suffix") and not model.get("continuing_subword_prefix")
        )
        if not plain:
            raise ValueError("not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {
            (self.ids[a], self.ids[b]): self.ids[a + b]
            for a, b in ((bytes(letters[c] for c in x), bytes(letters[c] for c in y)) for x, y in pairs)
        }
        order = list(self.merges.values())
        if any(a >= b for a, b in zip(order, order[1:])):
            raise ValueError("token ids do not follow the order of merges")


def token_encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """The token ids of a text under a ``.json`` vocabulary, without added begin or end tokens."""
    plain = []  # loaded when it is needed

    def encode_plain(text: str) -> np.ndarray:
        if not plain:
            from tokenizers import Tokenizer

            plain.append(Tokenizer.from_buffer(content))
            plain[0].no_truncation()
            plain[0].no_padding()
        return np.array(plain[0].encode(text, add_special_tokens=False).ids, np.uint32)

    try:
        own = ByteVocabulary(content)
    except ValueError:
        return encode_plain
    import tiktoken

    fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=own.ids, special_tokens=own.special)
    known = set(own.special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=known)
        except ValueError:  # its search for words gives up on about a million white-space characters in a row
            return encode_plain(text)

    return encode
