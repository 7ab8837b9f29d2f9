"""From a document table to packed training sequences, in five stages.

Each stage takes what its predecessor kept, is written as Parquet and read again, so a lost executor costs at
most one stage.  A stopped run starts again.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm import jaccard_join, line_dedup, packing, passage_dedup, quality
from docshift.llm.marks import without
from docshift.llm.tokens import tokenizer_path
from docshift.session import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score reaches the border between good and poor."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model).where(F.col("quality_score") >= quality.BORDER).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; documents with nothing else go."""
    return line_dedup.remove_repeated_lines(docs).where(r"removed_lines = 0 OR text RLIKE '\\S'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles."""
    copies = jaccard_join.jaccard_components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return without(docs, "doc_id", materialize(copies, "copies"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines, and longer passages in them, that an earlier document has; documents with nothing else go, but not those that came blank."""
    docs = docs.withColumn("__blank", ~F.col("text").rlike(r"\S"))
    passages = passage_dedup.repeated_passages(docs, passage_words=passage_dedup.PASSAGE_WORDS)
    return passage_dedup.remove_passages(docs, passages).where(r"text IS NULL OR __blank OR text RLIKE '\\S'").drop("__blank")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a store."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
