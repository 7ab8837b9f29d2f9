import os

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LINES = ["alpha beta gamma delta epsilon zeta eta.", "one two three four five six seven eight!", "red green blue cyan magenta yellow black white."]


def table(spark, texts):
    """Documents numbered from 0; a pair gives its own id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids and texts, empty and blank texts, one very long one, repeated rows, and columns named like results."""
    whole = "\n".join(LINES)
    texts = [None, "", "  \n\t", "word", whole, whole, (4, whole), (None, whole), (None, None), "é😀 ñ <|endoftext|> x\n", "long words " * 60_000, "x" * 300_000]
    docs = table(spark, texts)
    extra = ["label", "keys", "count", "score", "spans", "cut", "rank", "length", "component_id", "n_tokens", "first", "n", "node", "key"]
    return docs.withColumns({name: F.lit(7) for name in extra})


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
