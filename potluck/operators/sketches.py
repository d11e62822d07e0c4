"""Approximate summaries of word sets: distinct words, size quantiles, top words.

Each is a single aggregation with map-side partial results (HyperLogLog++
registers, quantile summaries, partial counts), so a hot group never
gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.05
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000     # rank error about 1 / accuracy


def distinct_tokens(df: DataFrame, group_col: str, tokens_col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words per group (scope 'site') and overall (scope 'all').

    One aggregation over grouping sets (group) and (): ``grouping_id`` tells
    the overall row from the group whose key is null.
    """
    words = df.select(group_col, F.explode_outer(tokens_col).alias("token"))
    est = words.rollup(group_col).agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("est_tokens"),
        F.grouping_id().alias("_gid"))
    return est.select(
        F.when(F.col("_gid") == 0, F.lit("site")).otherwise(F.lit("all")).alias("scope"),
        F.col(group_col).alias("site"), "est_tokens")


def size_quantiles(df: DataFrame, tokens_col: str, quantiles: list[float] = QUANTILES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per q: an array size whose rank is within about N / accuracy of q * N."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = df.agg(F.percentile_approx(F.size(tokens_col), qs, accuracy).alias("v"))
    z = est.select(F.arrays_zip(qs.alias("q"), F.col("v").alias("n_tokens")).alias("z"))
    return z.select(F.explode("z").alias("e")).select(
        F.col("e.q").cast("double").alias("q"), F.col("e.n_tokens").cast("int").alias("n_tokens"))


def top_tokens(df: DataFrame, tokens_col: str, n: int = 20) -> DataFrame:
    """The `n` words in the most rows, with their row counts.

    Counts are exact (partial counts per task, one shuffle by word); the
    final ordering keeps only `n` rows per task before the single merge.
    """
    counts = df.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("token")).limit(n).select(
        "token", F.col("n").cast("double").alias("est_recipes"))
