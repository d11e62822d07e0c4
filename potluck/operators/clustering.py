"""Clustering pipelines, model naming, saving and loading.

A model is an MLlib ``PipelineModel``: stop-word removal, then TF-IDF or
Word2Vec features, then k-means or bisecting k-means.  Its input is a
``tokens`` column (an array of cleaned words), so the same saved model
scores text, JSON arrays and streams alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.functions.text import tokenize_sql
from potluck.operators import features as feat

ALGOS = ("kmeans", "bkm")
FEATURE_METHODS = ("tfidf", "word2vec")
MODEL_PREFIX = "recipe_cluster_model_"
KMEANS_SEED = 1
MAX_ITER = 20
KMEANS_TOL = 1e-4
KMEANS_INIT_STEPS = 2
BKM_MIN_DIVISIBLE = 1.0
ROWS_PER_TRAINING_PARTITION = 20_000


class ModelNotFoundError(RuntimeError):
    """Raised when no saved model of a name exists."""


@dataclass(frozen=True)
class Variant:
    """One model to train: clusterer, feature method, cluster count and data slice."""

    variant_id: str
    algo: str
    feature_method: str
    k: int
    slice_idx: int = 2

    @property
    def suffix(self) -> str:
        return f"{self.variant_id}_{self.algo}_{self.feature_method}_k{self.k}"

    @property
    def model_name(self) -> str:
        return MODEL_PREFIX + self.suffix

    @property
    def supported(self) -> bool:
        return self.algo in ALGOS and self.feature_method in FEATURE_METHODS


def variant_suffix_col(variant_id, algo, feature_method, k):
    """Column expression ``<variant_id>_<algo>_<feature_method>_k<k>``."""
    return F.concat(variant_id, F.lit("_"), algo, F.lit("_"), feature_method, F.lit("_k"), k.cast("string"))


def clusterer(algo: str, k: int, features_col: str = "features", prediction_col: str = "prediction"):
    if algo == "kmeans":
        return KMeans(featuresCol=features_col, predictionCol=prediction_col, k=k, seed=KMEANS_SEED,
                      initMode="k-means||", initSteps=KMEANS_INIT_STEPS, maxIter=MAX_ITER, tol=KMEANS_TOL)
    if algo == "bkm":
        return BisectingKMeans(featuresCol=features_col, predictionCol=prediction_col, k=k,
                               seed=KMEANS_SEED, maxIter=MAX_ITER,
                               minDivisibleClusterSize=BKM_MIN_DIVISIBLE)
    raise ValueError(f"unsupported clustering algorithm {algo!r}")


def feature_stages(feature_method: str, n_rows: int | None = None) -> list:
    if feature_method == "tfidf":
        return [feat.hashing_tf("filtered", "raw_features"), feat.idf("raw_features", "features")]
    if feature_method == "word2vec":
        return [feat.word2vec("filtered", "features", n_rows=n_rows)]
    raise ValueError(f"unsupported feature method {feature_method!r}")


def pipeline(feature_method: str, algo: str, k: int, tokens_col: str = "tokens",
             n_rows: int | None = None) -> Pipeline:
    """Stop words → features → clusterer, reading `tokens_col`, writing ``prediction``."""
    stages = [feat.stop_words_remover(tokens_col, "filtered")]
    stages += feature_stages(feature_method, n_rows)
    stages.append(clusterer(algo, k))
    return Pipeline(stages=stages)


def training_partitions(n_rows: int, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> int:
    """Partitions for training input, by its size alone, so that every cluster lays it out alike."""
    return max(1, math.ceil(n_rows / rows_per_partition))


def stable_layout(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Fix the partitioning and row order of training input.

    Cluster results depend on the layout, so rows are range-partitioned on
    their identifying keys into a count of partitions derived from the row
    count, then sorted: refitting on the same data gives the same model.
    """
    parts = training_partitions(n_rows)
    return df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)


def training_input(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Persisted training input in its stable layout, and its row count.

    The input is computed once: it is persisted while it is counted, laid
    out, and the laid-out copy is materialized before the first is released.
    """
    df = df.persist()
    n = df.count()
    data = stable_layout(df, keys, n).persist()
    data.count()
    df.unpersist()
    return data, n


def fit(df: DataFrame, feature_method: str, algo: str, k: int, tokens_col: str = "tokens",
        n_rows: int | None = None) -> PipelineModel:
    return pipeline(feature_method, algo, k, tokens_col, n_rows).fit(df)


def silhouette(predictions: DataFrame, features_col: str = "features",
               prediction_col: str = "prediction") -> float:
    """Mean silhouette under squared Euclidean distance (MLlib's exact evaluator)."""
    ev = ClusteringEvaluator(featuresCol=features_col, predictionCol=prediction_col,
                             metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(predictions))


def save_model(model: PipelineModel, model_dir: str, name: str, overwrite: bool = False) -> str:
    """Save under ``<model_dir>/<name>``; replace an earlier model only if `overwrite`."""
    path = f"{model_dir.rstrip('/')}/{name}"
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(model_dir: str, name: str) -> PipelineModel:
    """Load a saved model by name, with a clear error if it is missing."""
    path = f"{model_dir.rstrip('/')}/{name}"
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise ModelNotFoundError(f"no saved model named {name!r} under {model_dir}") from exc


def with_text_stage(model: PipelineModel, text_col: str, tokens_col: str = "tokens") -> PipelineModel:
    """The model preceded by a stage that cleans `text_col` into `tokens_col`.

    The cleaning rule is stored as SQL inside the saved model, so a model
    saved this way scores raw comma-separated text on its own, in batch or
    streaming jobs, with no library code on the reading side.
    """
    stage = SQLTransformer(statement=f"SELECT *, {tokenize_sql(text_col)} AS `{tokens_col}` FROM __THIS__")
    return PipelineModel(stages=[stage, *model.stages])
