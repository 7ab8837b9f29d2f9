"""Near-duplicate vectors by spherical-cap filters from random product codes.

A filter is a direction, and takes in all vectors in a cap around it.  Directions are sums of one code
from each of several random codebooks, one per slice of the rotated space, so the filters that a vector
exceeds are listed by extending partial sums, without trying every direction.  Vectors are joined on
their filters and compared exactly there.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import connected_components
from docshift.llm.jaccard_join import smallest_reached
from docshift.llm.text import column
from docshift.llm.units import map_groups
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

SLICES = 2
TURNS = 4  # independent codes; vectors that one of them serves badly are caught by the others
FILTERS = 24  # of each code that a vector exceeds, on average
BLOCK_ROWS = 1024


class ProductCode:
    """``codes ** SLICES`` filter directions for unit vectors, the same in every process for one ``seed``."""

    def __init__(self, width: int, codes: int, seed: int = 0):
        rng = np.random.default_rng(17 + seed)
        self.turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        self.slices = np.array_split(np.arange(width), min(SLICES, width))
        books = [rng.standard_normal((codes, len(s))) for s in self.slices]
        self.books = [b / np.linalg.norm(b, axis=1, keepdims=True) / len(books) ** 0.5 for b in books]
        tried = rng.standard_normal((2000, width))
        tried /= np.linalg.norm(tried, axis=1, keepdims=True)
        # the bar that random directions exceed FILTERS times, by halving
        low, high = 0.0, 1.0
        for _ in range(12):
            self.bar = (low + high) / 2
            if codes ** len(books) > FILTERS and len(self.exceeded(tried[:200])[0]) > FILTERS * 200:
                low = self.bar
            else:
                high = self.bar

    def exceeded(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filter numbers of all pairs of a unit vector and a filter that it exceeds."""
        turned = vectors @ self.turn
        scores = [turned[:, s] @ b.T for s, b in zip(self.slices, self.books)]
        to_come = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        rows, sums, filters = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
        for i, score in enumerate(scores):
            longer = sums[:, None] + score[rows]
            rest = to_come[i + 1][rows] if i + 1 < len(scores) else 0
            at, code = np.nonzero(longer >= self.bar - np.reshape(rest, (-1, 1)))
            filters = filters[at] * score.shape[1] + code
            rows, sums = rows[at], longer[at, code]
        return rows, filters


class ProductCodes:
    """``TURNS`` independent product codes, whose filters are numbered on."""

    def __init__(self, width: int, codes: int):
        self.parts = [ProductCode(width, codes, seed) for seed in range(TURNS)]

    def exceeded(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers in ascending order and filter numbers, as of one code."""
        found = [part.exceeded(vectors) for part in self.parts]
        rows = np.concatenate([at for at, _ in found])
        filters = np.concatenate([numbers * TURNS + i for i, (_, numbers) in enumerate(found)])
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that hold a usable vector, and these vectors scaled to length one in double precision."""
    found = [np.array(v, np.float64) if v else np.zeros(0) for v in column.to_pylist()]
    good = [i for i, v in enumerate(found) if len(v) and np.isfinite(v).all() and v.any()]
    vectors = [found[i] / np.abs(found[i]).max() for i in good]
    return np.array(good, np.int64), [v / np.linalg.norm(v) for v in vectors]


def _filter(codes: int):
    def run(batches):
        books: dict[int, ProductCodes] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                good, vectors = unit_vectors(column(part, "vector"))
                widths = np.array([len(v) for v in vectors])
                for width in np.unique(widths):
                    if width not in books:
                        books[width] = ProductCodes(int(width), codes)
                    own = np.flatnonzero(widths == width)
                    at, filters = books[width].exceeded(np.array([vectors[i] for i in own]))
                    lists = np.split(filters, np.searchsorted(at, np.arange(1, len(own))))
                    rows = part.take(pa.array(good[own]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            column(rows, "vec_id"), column(rows, "weight"), column(rows, "label"), pa.array([int(width)] * len(own), pa.int32()),
                            pa.array([vectors[i].tobytes() for i in own], pa.binary()), pa.array(lists, pa.list_(pa.int64())),
                        ],
                        ["vec_id", "weight", "label", "width", "vector", "filters"],
                    )

    return run


def _compare(least: float):
    """Links within one filter, or between two blocks of it, that no smaller shared filter has found already."""

    def run(table: pa.Table):
        ids, side = table.column("vec_id").to_numpy(), table.column("side").to_numpy()
        if len(ids) < 2:
            return
        vectors = np.array([np.frombuffer(v.as_buffer()) for v in table.column("vector")])
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            return
        some = np.flatnonzero(linked.any(axis=1))
        ids, linked = ids[some], linked[np.ix_(some, some)]
        weights = table.column("weight").to_numpy()[some]
        own = table.column("filter")[0].as_py()
        lists = [np.array(f) for f in table.column("filters").take(pa.array(some)).to_pylist()]
        lists = [f[f < own] for f in lists]
        _, which = np.unique(np.concatenate(lists), return_inverse=True)
        if len(which):
            shared = np.zeros((len(ids), which.max() + 1), np.float32)
            shared[np.repeat(np.arange(len(ids)), [len(f) for f in lists]), which] = 1
            new = linked & (shared @ shared.T == 0)
        else:
            new = linked
        root = smallest_reached(linked, ids)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(new @ weights), pa.array(root)], ["vec_id", "n_links", "root"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of the same label with a cosine of ``least`` or more: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` (an array of numbers) and ``label``; other columns are
    ignored.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, and ``kept`` marks one vector of each component.  Vectors without a label, null or
    zero vectors and those with null or non-finite components link with nothing, nor do vectors of unequal
    lengths.  Rows that repeat a ``vec_id`` count as one vector; one without ``vec_id`` is kept by itself.

    No pair below ``least`` is linked.  Fewer than one pair in a thousand at 0.93 shares no filter and is missed, and next to none above.
    Equal vectors of a label are compared as one, however many there are.  Filters with many vectors are compared in blocks, and pairs are counted where they are found, so the
    links of large groups are never written out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.col("label").cast("string").alias("label"))
    known = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    usable = known.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("of")).select("vec_id", "of.*")
    # two hashes of 64 bits name a vector; the smallest id of equal ones stands for all
    same = ["label", "low", "high"]
    named = usable.select("vec_id", "label", F.xxhash64("vector").alias("low"), F.xxhash64(F.reverse("vector")).alias("high"))
    named = materialize(named, "named")
    equal = materialize(named.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "equal")
    single = usable.join(equal.select(F.col("node").alias("vec_id"), "weight"), "vec_id")
    # many more filters than vectors, so that unrelated ones seldom meet
    codes = min(4096, max(64, 2 ** ceil(log2(max(1, equal.count()) * 4) / SLICES)))
    kind = "vec_id long, weight long, label string, width int, vector binary, filters array<long>"
    coded = materialize(single.mapInArrow(_filter(codes), kind), "filters")

    where = ["label", "width", "filter"]
    listed = coded.select("vec_id", "label", "width", F.explode("filters").alias("filter"))
    shared = listed.groupBy(*where).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int"))
    met = listed.join(materialize(shared, "shared"), where)
    block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    met = met.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    met = met.select(
        "vec_id", "filter", F.xxhash64(*where, low, high).alias("unit"), F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2).alias("side")
    )
    units = met.join(coded.select("vec_id", "weight", "vector", "filters"), "vec_id")
    found = materialize(map_groups(units, "unit", _compare(least), "vec_id long, n_links long, root long"), "found")

    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    reached = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    links = F.coalesce("others", F.lit(0)) + F.col("weight") - 1
    nodes = coded.select("vec_id", "weight").join(counts, "vec_id", "left").join(reached, "vec_id", "left").select(
        F.col("vec_id").alias("node"), links.alias("n_links"), F.coalesce("component", "vec_id").alias("component")
    )
    members = named.join(equal, same).select("vec_id", "node").join(materialize(nodes, "nodes"), "node").drop("node")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
