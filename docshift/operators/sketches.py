"""Approximate summaries sized to bound work, with the error they guarantee.

* distinct counts: the DataSketches HLL sketch (``hll_sketch_agg``), exact
  while a group is small (its sparse mode keeps the hashes) and within about
  1.04 / sqrt(2^lg_k) relative error beyond; sketches of groups merge,
* quantiles: Greenwald-Khanna (``percentile_approx``),
* heavy hitters: the DataSketches frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float, slack: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with an upper estimate of their count.

    Every key with count >= share * N is reported; none with count <
    (share - slack) * N is; each estimate ``est`` satisfies
    count <= est <= count + slack * N.  A sketch that tracks ``m`` keys
    over-estimates by at most 3.5 * N / m, here half of ``slack``.
    """
    tracked = ceil(7 / slack)
    most = ceil(1 / (share - slack)) + 1
    text = F.col(key).cast("string")
    summary = df.select(text.alias(key)).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("top")
    )
    found = summary.select("n", F.inline("top").alias(key, "est"))
    return found.where(F.col(key).isNotNull() & (F.col("est") >= F.lit(share) * F.col("n"))).select(key, "est")


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct count of ``col``; lg_k 14 has about 0.8 % standard error."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_quantiles(col, qs: list[float], accuracy: int = 10000):
    return F.percentile_approx(col, qs, accuracy)
