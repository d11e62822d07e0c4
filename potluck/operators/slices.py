"""Nested training slices over files sorted by name.

With n files in name order (code-point order, so '_10' sorts before '_9'),
slice 0 holds the first max(1, n div 3), slice 1 the first
max(1, 2n div 3), and slice 2 all n.  File ranks come from a global sort,
which Spark runs as a range-partitioned shuffle; only the file count
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_FRACTIONS = [(1, 3), (2, 3), (1, 1)]


def name_ranks(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``name_rank``: 1-based place in `path_col` order (code-point order).

    The frame is sorted globally (a range-partitioned shuffle) and
    persisted; each row's place inside its sorted partition comes from
    ``monotonically_increasing_id`` and each partition's starting rank from
    a running sum over per-partition counts, a table with one row per
    partition.  No rows are gathered in one partition.
    """
    ordered = files.orderBy(F.col(path_col).cast("binary")).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).persist()
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return ordered.join(F.broadcast(starts), "_pid").select(
        *files.columns, (F.col("_start") + local + 1).alias("name_rank"))


def slice_sizes(n_files: int) -> list[int]:
    return [n_files if den == 1 else max(1, (num * n_files) // den) for num, den in SLICE_FRACTIONS]


def cumulative_slices(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """One row per (slice_idx, file) pair: slice_idx, file_path, file_rank."""
    ranked = name_ranks(files.select(path_col).distinct(), path_col)
    n = ranked.count()
    sizes = slice_sizes(n)
    cutoffs = F.array(*[F.lit(s) for s in sizes])
    members = F.filter(F.sequence(F.lit(0), F.lit(len(sizes) - 1)),
                       lambda i: F.col("name_rank") <= F.element_at(cutoffs, i + 1))
    exploded = ranked.select(F.explode(members).alias("slice_idx"), path_col, "name_rank")
    return exploded.select(F.col("slice_idx").cast("int").alias("slice_idx"),
                           F.col(path_col).alias("file_path"), F.col("name_rank").alias("file_rank"))
