"""Silhouette of a labelled set of dense vectors, overall and per cluster.

Squared Euclidean distance lets the mean distance from a row to a whole
cluster be computed from that cluster's count, vector sum and sum of
squared norms:  mean_d(x, C) = |x|^2 - 2 x.S_C / n_C + Q_C / n_C.  One
aggregation gathers these statistics, which are broadcast in blocks of
bounded size; each task scores its rows with one matrix product a block and
keeps each row's distance to its own cluster and to the nearest other one.
No pair of rows is ever formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from potluck.session import new_work_dir

# About clusters x width of the statistics (doubles) that are broadcast at once.
BLOCK_CELLS = 4_000_000


class SilhouetteError(ValueError):
    """Raised when a silhouette is undefined for the input."""


def cluster_stats(df: DataFrame, vec_col: str, cluster_col: str) -> DataFrame:
    v = array_to_vector(F.col(vec_col))
    sq = F.aggregate(F.col(vec_col), F.lit(0.0), lambda acc, x: acc + x * x)
    return df.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(sq).alias("q"),
        vector_to_array(Summarizer.sum(v)).alias("s"),
    )


def _nearest(data: DataFrame, stats: list[Row]) -> DataFrame:
    """Update each row's mean distance to its own cluster (`own`) and to the nearest other (`other`) from some clusters."""
    shared = data.sparkSession.sparkContext.broadcast(
        (np.array([r.cluster for r in stats]), *(np.array([r[name] for r in stats], np.float64) for name in ("n", "q", "s"))))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, n, q, sums = shared.value
        place = {label: i for i, label in enumerate(labels.tolist())}
        for frame in frames:
            if len(frame) == 0:
                continue
            x = np.stack(frame["vec"].to_numpy()).astype(np.float64)
            distance = np.maximum((x * x).sum(axis=1)[:, None] - 2.0 * (x @ sums.T) / n + q / n, 0.0)
            own = np.array([place.get(c, -1) for c in frame["cluster"].tolist()])
            here = np.flatnonzero(own >= 0)
            size = n[own[here]]
            # The row itself is no neighbour; one alone in its cluster has none, marked by -1.
            nearest = np.where(size > 1, distance[here, own[here]] * size / np.maximum(size - 1, 1), -1.0)
            distance[here, own[here]] = np.inf
            yield frame.assign(own=_replaced(frame["own"], here, nearest), other=np.minimum(frame["other"], distance.min(axis=1)))

    return data.mapInPandas(measure, data.schema)


def _replaced(values: pd.Series, places: np.ndarray, new: np.ndarray) -> np.ndarray:
    out = values.to_numpy(copy=True)
    out[places] = new
    return out


def per_row(df: DataFrame, vec_col: str, cluster_col: str, key_cols: list[str] | None = None, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """s(i) for every row: ``cluster``, optional keys and ``s``.

    `vec_col` is an array of numbers, all of one width; rows with a null
    cluster, vector or element must be removed beforehand.  Clusters whose
    statistics hold more than `block_cells` numbers are taken in blocks, with the
    rows written to the shared work folder in between.
    """
    key_cols = key_cols or []
    spark = df.sparkSession
    data = df.select(*key_cols, F.col(cluster_col).alias("cluster"), F.col(vec_col).cast("array<double>").alias("vec"),
                     F.lit(-1.0).alias("own"), F.lit(float("inf")).alias("other"))
    folder = new_work_dir(spark, "silhouette")
    cluster_stats(data, "vec", "cluster").write.parquet(f"{folder}/clusters")
    clusters = spark.read.parquet(f"{folder}/clusters")
    number, narrow, wide = clusters.agg(F.count("*"), F.min(F.size("s")), F.max(F.size("s"))).first()
    if number < 2:
        raise SilhouetteError("a silhouette needs at least two clusters")
    if narrow != wide:
        raise SilhouetteError("vectors differ in width")
    blocks = math.ceil(number * wide / block_cells)
    for block in range(blocks):
        stats = clusters.where(F.pmod(F.xxhash64("cluster"), F.lit(blocks)) == block).collect()
        if stats:
            data = _nearest(data, stats)
        if blocks > 1:
            data.write.parquet(f"{folder}/block-{block}")
            data = spark.read.schema(data.schema).parquet(f"{folder}/block-{block}")
    larger = F.greatest("own", "other")
    score = F.when((F.col("own") < 0) | (larger <= 0), 0.0).otherwise((F.col("other") - F.col("own")) / larger)
    return data.select(*key_cols, "cluster", score.alias("s"))


def by_cluster(df: DataFrame, vec_col: str, cluster_col: str) -> DataFrame:
    """One row per cluster: ``cluster``, ``n_rows`` and ``mean_silhouette``."""
    return per_row(df, vec_col, cluster_col).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("s").alias("mean_silhouette")
    )


def overall(df: DataFrame, vec_col: str, cluster_col: str) -> DataFrame:
    """One row: ``silhouette`` (the mean of s(i)) and ``n_rows``."""
    return per_row(df, vec_col, cluster_col).agg(
        F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_rows")
    )

