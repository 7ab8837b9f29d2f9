"""Deleting runs of lines that repeat earlier ones, by a distributed suffix array over line ids.

Documents are sequences of line ids.  Prefix doubling ranks the suffixes that start at every line: first by
one line, then by two, four and so on, where the rank for twice the length comes from the pair of ranks at
a line and half-way on.  Suffixes of equal rank share a prefix of that length; those that are alone are done.

The way back from the longest length to one line finds the intervals of the suffix array and their exact
longest common prefix: the suffixes of an interval are split by the rank of the lines that follow what they
share, and each part of two or more is an interval that shares so many lines more.  Its earliest suffix also
stands for it in the interval around.  So each other suffix ends as a later copy in the deepest interval that
has an earlier one, and the common prefix there is the longest run from its line on that stands earlier.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.marks import with_mark
from docshift.session import materialize

_PLACE = ["doc", "line"]
MIN_CHARS = 99  # of a run, about 17 English words; 50 words never take up fewer than 99


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row and not anew for each element that needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes that share their keys with another, with ``rank``, in key order, instead of the keys."""
    shared = suffixes.groupBy(*keys).count().where("count > 1").drop("count")
    # rising with the keys: partitions hold ascending ranges, and rows are numbered in each
    ordered = shared.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("order", F.monotonically_increasing_id())
    ordered = materialize(ordered, "intervals")
    if len(keys) == 1:  # most lines stand nowhere else
        suffixes = with_mark(suffixes, F.col(keys[0]), ordered.select(*keys)).where("__marked")
    return suffixes.join(ordered, keys).drop(*keys).withColumnRenamed("order", "rank")


def _numbered(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """``suffixes`` with one number, ``doc``, for ``doc_id`` and ``text_key``, in their order; repeated rows of a document are one.

    Lines that stand among others of their own in less than ``min_chars`` repeated characters can't be in a run and go.
    """
    same = Window.partitionBy("doc_id", "text_key")
    # rising with the documents, of which each is in one partition
    rows = suffixes.repartitionByRange("doc_id", "text_key").distinct().sortWithinPartitions("doc_id", "text_key", "line")
    rows = rows.withColumn("doc", F.monotonically_increasing_id()).withColumn("doc", F.min("doc").over(same))
    rows = rows.withColumn("stretch", F.col("line") - F.row_number().over(same.orderBy("line")))
    together = F.sum("chars").over(Window.partitionBy("doc_id", "text_key", "stretch"))
    return rows.withColumn("together", together).where(F.col("together") >= min_chars).drop("stretch", "together")


def _doubled(docs: DataFrame, min_chars: int) -> tuple[list[DataFrame], DataFrame]:
    """Ranks of the repeated suffixes by their first 1, 2, 4, ... lines, as far as any two agree; and the numbers of the documents."""
    full = F.filter(F.transform(_lines("text"), lambda x: F.trim(x)), lambda x: x != "")
    ids = F.transform(full, lambda x: F.struct(F.xxhash64(x).alias("id"), F.length(x).cast("long").alias("chars")))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = known.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(ids).alias("line", "of")).select("doc_id", "text_key", "line", "of.*")
    first = materialize(_numbered(_ranked(materialize(lines, "lines"), ["id"]), min_chars), "suffixes")
    levels = [first.select(*_PLACE, "chars", "rank")]
    while not levels[-1].isEmpty():
        half = 2 ** (len(levels) - 1)
        ahead = levels[-1].select("doc", (F.col("line") - half).alias("line"), F.col("rank").alias("next"), F.col("chars").alias("more"))
        longer = levels[-1].join(ahead, _PLACE).select(*_PLACE, (F.col("chars") + F.col("more")).alias("chars"), "rank", "next")
        levels.append(materialize(_ranked(longer, ["rank", "next"]), "suffixes"))
    return levels[:-1] or levels, first.select("doc", "doc_id", "text_key").distinct()


def _runs(docs: DataFrame, min_chars: int) -> tuple[DataFrame, DataFrame]:
    """The runs of ``repeated_runs`` with numbers for documents, and the documents of these numbers."""
    levels, documents = _doubled(docs, min_chars)
    place = F.struct(*_PLACE)
    interval = ["interval", "shared", "chars", "first"]  # the last three are the same throughout an interval
    nowhere = F.lit(None).cast("struct<doc: bigint, line: int>")
    root = [F.lit(0).cast("long").alias("interval"), F.lit(0).alias("shared"), F.lit(0).cast("long").alias("chars"), nowhere.alias("first")]
    entries = None
    for power in reversed(range(len(levels))):
        # a suffix enters at the longest length that it shares; no step before could concern it
        new = levels[power] if entries is None else levels[power].join(levels[power + 1].select(*_PLACE), _PLACE, "left_anti")
        stepped = new.select(*_PLACE, *root, "rank", F.col("chars").alias("more"))
        if entries is not None:
            follows = levels[power].select("doc", F.col("line").alias("at"), "rank", F.col("chars").alias("more"))
            onward = entries.withColumn("at", F.col("line") + F.col("shared")).join(follows, ["doc", "at"], "left")
            stepped = stepped.unionByName(onward.drop("at"))
        stepped = materialize(stepped, "steps")
        ranked = stepped.where("rank IS NOT NULL")
        same = [F.first(c).alias(c) for c in interval[1:]]
        parts = materialize(ranked.groupBy("interval", "rank").agg(F.min(place).alias("earliest"), F.count("*").alias("n"), *same).where("n > 1"), "parts")
        inner = ranked.join(parts.select("interval", "rank", "earliest"), ["interval", "rank"], "left")
        split = F.col("earliest").isNotNull()
        inner = inner.select(
            *_PLACE,
            F.when(split, F.xxhash64("interval", "rank", F.lit(power))).otherwise(F.col("interval")).alias("interval"),
            F.when(split, F.col("shared") + 2**power).otherwise(F.col("shared")).alias("shared"),
            F.when(split, F.col("chars") + F.col("more")).otherwise(F.col("chars")).alias("chars"),
            F.coalesce("earliest", "first").alias("first"),
        )
        entries = inner.union(stepped.where("rank IS NULL").select(*_PLACE, *interval)).union(parts.select("earliest.*", *interval))
    copies = entries.where((F.col("shared") > 0) & (place != F.col("first")) & (F.col("chars") >= min_chars))
    before = F.lag(F.col("line") + F.col("shared")).over(Window.partitionBy("doc").orderBy("line"))
    # a run that ends where that of an earlier line ends is the rest of it
    runs = copies.withColumn("ended", before).where("ended IS NULL OR ended < line + shared")
    return runs.select(*_PLACE, F.col("shared").alias("run_lines"), "chars", "first"), documents


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Maximal runs of lines, of ``min_chars`` characters or more in all, that stand earlier in the corpus.

    Columns: ``doc_id, text_key`` (a hash of the text), ``line`` (counted without blank lines from 0), ``run_lines``,
    ``chars`` and ``first``, the earliest place of the same run.  Runs may overlap; none lies within another that
    starts before it.  Characters count alike in scripts with and without spaces.
    """
    runs, documents = _runs(docs, min_chars)
    earliest = documents.select(F.col("doc").alias("first_doc"), F.struct("doc_id", "text_key").alias("of"))
    placed = runs.withColumn("first_doc", F.col("first.doc")).join(earliest, "first_doc").join(documents, "doc")
    first = F.struct("of.doc_id", "of.text_key", "first.line").alias("first")
    return placed.select("doc_id", "text_key", "line", "run_lines", "chars", first)


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``removed_lines``, how many went.

    ``docs`` has ``doc_id`` and ``text``; all rows and all columns stay.  Lines are compared without spaces at their
    ends, and blank lines neither break a run nor count.  Runs under ``min_chars`` characters stay: brackets and
    short phrases recur in unrelated texts.  The copy in the smallest ``doc_id`` stays whole, then
    the earliest one in a document.  Null texts and rows without ``doc_id`` are left as they are; rows equal in
    both are one document and are treated alike.  An empty table gives an empty result.

    ``docs`` is read twice: most texts without repeated lines are passed on as they are, and only the others are shuffled.
    """
    runs, documents = _runs(docs.select("doc_id", "text"), min_chars)
    covered = F.explode(F.sequence("line", F.col("line") + F.col("run_lines") - 1)).alias("line")
    cut = runs.select("doc", covered).groupBy("doc").agg(F.collect_set("line").alias("__cut")).join(documents, "doc")
    cut = materialize(cut.select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), "__cut"), "cut")

    def without_cut(lines: Column, full: Column) -> Column:
        gone = F.transform("__cut", lambda n: F.get(full, n))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    def places(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda x, i: F.when(F.trim(x) != "", i)), lambda i: i.isNotNull())

    shorter = _once(_lines("text"), lambda lines: _once(places(lines), lambda full: without_cut(lines, full)))
    rows = with_mark(docs, F.xxhash64("text"), cut.select("__key"))
    joined = rows.where("__marked").join(cut, (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__key")), "left")
    others = [c for c in docs.columns if c != "removed_lines"]
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(shorter)
    removed = F.when(F.col("__cut").isNull(), 0).otherwise(F.size("__cut"))
    changed = joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in others), removed.alias("removed_lines"))
    return rows.where("NOT __marked").select(*(F.col(f"`{c}`") for c in others), F.lit(0).alias("removed_lines")).union(changed)
