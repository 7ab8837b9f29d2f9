import os
import random

from pyspark.sql import functions as F

from docshift.llm.classify import held_out
from docshift.llm.fertility import fertility_rules
from docshift.llm.quality import quality_scores, train_quality
from docshift.llm.toxicity import toxicity_scores

from .conftest import table

WORDS = "the of and river stone walks slowly under green hills where people build houses near water every summer".split()


def prose(rng, n=80):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def corpus(spark, label):
    """Made-up texts: every third is shouted, or has invented insults in it."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        text, marked = prose(rng), i % 3 == 0
        if marked:
            text = text.upper().replace(" ", "!! ") if label == "quality" else text.replace(" the ", " zorgblat ").replace(" of ", " snurfling ")
        rows.append(text)
        labels.append((i, int(marked != (label == "quality"))))
    return table(spark, rows), spark.createDataFrame(labels, f"doc_id long, {label} int")


def test_quality_on_held_out_documents(spark, odd):
    docs, labels = corpus(spark, "quality")
    found = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 60 and sum(r.predicted == r.quality for r in found) >= 0.97 * len(found)
    scored = quality_scores(odd, labels).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality_scores(table(spark, []), labels.limit(0)).count() == 0


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up texts of one word, whose average length is one of the measures."""
    docs = spark.range(60_000).selectExpr("id AS doc_id", "repeat('x', int(1 + id % 7)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    average = docs.where(~held_out()).agg(F.avg(F.length("text"))).first()[0]
    assert abs(train_quality(docs, labels).mean[-1] - average) < 1e-9


def test_toxicity_on_held_out_documents(spark, odd):
    docs, labels = corpus(spark, "toxic")
    found = toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 60 and sum(r.predicted == r.toxic for r in found) >= 0.97 * len(found)
    scored = toxicity_scores(odd, labels).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert toxicity_scores(table(spark, []), labels.limit(0)).count() == 0


def test_toxicity_by_repeated_words(spark):
    """Made-up texts: all have an invented word, and only every third has it more than once."""
    rng, rows = random.Random(10), []
    for i in range(600):
        words = prose(rng).split()
        for _ in range(1 if i % 3 else 3):
            words.insert(rng.randrange(len(words)), "of zorgblat the")
        rows.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = toxicity_scores(table(spark, rows), labels).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 60 and sum(r.predicted == r.toxic for r in found) >= 0.97 * len(found)


def test_fertility_rules(spark, odd, vocabularies):
    model, rng = os.path.join(vocabularies, "piece_bpe_32k.model"), random.Random(9)
    texts = [prose(rng) for _ in range(80)] + ["#$%& " * 80, "a b c\na b c\n\na b c d * é", prose(rng).replace("e", "ᚠ")]
    found = {r.doc_id: r for r in fertility_rules(table(spark, texts), model).collect()}
    assert sum(found[i].kept for i in range(80)) >= 76
    assert found[80].base_failed and not found[80].kept and not found[82].kept and found[82].byte_share > 0.1
    r = found[81]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (12, 12, 1, 1, 9)
    assert fertility_rules(odd, model).count() == odd.count()
    assert fertility_rules(table(spark, []), model).count() == 0


def test_rare_languages_are_held_to_the_whole_corpus(spark, vocabularies):
    """Made-up noise: runs of consonants that no language has."""
    rng = random.Random(11)
    noise = " ".join("".join(rng.choice("qxzjkvw") for _ in range(9)) for _ in range(90))
    docs = table(spark, [prose(rng) for _ in range(150)] + [noise, noise, prose(rng)])
    docs = docs.withColumn("lang", F.expr("if(doc_id > 150, 'xx', 'en')"))
    found = {r.doc_id: r for r in fertility_rules(docs, os.path.join(vocabularies, "piece_bpe_32k.model")).collect()}
    assert not found[150].base_failed and not found[151].base_failed
    assert [found[i].kept for i in (150, 151, 152)] == [False, False, True]
