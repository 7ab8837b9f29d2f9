"""The corpus jobs over a store's tables; each takes ``(spark, store_folder)`` and returns its full result.

``vocabulary`` files are found in the folder that the environment variable TOKENIZER_DIR names, unless a
job is given another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.llm import fertility, jaccard_join, line_dedup, packing, passage_dedup, quality, token_counts, toxicity, trie_codec, vector_dedup
from docshift.llm.tokens import tokenizer_path
from docshift.session import spread

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Groups of near-identical embeddings with the same label."""
    return vector_dedup.near_vectors(_table(spark, store, "embeddings"), least=0.93)


def line_run_dedup(spark: SparkSession, store: str) -> DataFrame:
    """Documents without the runs of lines, 99 characters or longer, that an earlier document has."""
    return line_dedup.remove_repeated_lines(_table(spark, store, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Quality scores learned from preferences between labelled documents."""
    return quality.quality_scores(_table(spark, store, "documents"), _table(spark, store, "labels"))


def near_duplicate_documents(spark: SparkSession, store: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return jaccard_join.jaccard_components(spread(_table(spark, store, "documents")), words=5, percent=80)


def tokenizer_quality_rules(spark: SparkSession, store: str, vocabulary: str | None = None) -> DataFrame:
    """Documents judged by word counts, repetition and how well a public tokenizer fits them."""
    docs = spread(_table(spark, store, "documents"))
    return fertility.fertility_rules(docs, vocabulary or tokenizer_path(PIECE_VOCABULARY))


def encoding_round_trip(spark: SparkSession, store: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to, to compare two copies of a corpus."""
    docs = spread(_table(spark, store, "documents"))
    return trie_codec.encoding_digests(docs, vocabulary or tokenizer_path(BYTE_VOCABULARY))


def training_sequences(spark: SparkSession, store: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    docs = spread(_table(spark, store, "documents"))
    return packing.pack_documents(docs, vocabulary or tokenizer_path(BYTE_VOCABULARY), size=1024, end_id=0)


def document_token_counts(spark: SparkSession, store: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1024."""
    docs = spread(_table(spark, store, "documents"))
    return token_counts.count_tokens(docs, vocabulary or tokenizer_path(BYTE_VOCABULARY), limit=1024)


def repeated_passages(spark: SparkSession, store: str) -> DataFrame:
    """Every later copy of a line or a longer passage in one, with its place and that of the copy that stays."""
    return passage_dedup.repeated_passages(spread(_table(spark, store, "documents")), passage_words=passage_dedup.PASSAGE_WORDS)


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Toxicity scores from character n-grams of labelled documents."""
    return toxicity.toxicity_scores(_table(spark, store, "documents"), _table(spark, store, "labels"))
