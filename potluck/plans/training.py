"""Train the configured model variants on nested slices of the batch files.

Steps: read the batch files (fail if none), check that records carry the
NER field, write the usable rows once, assign files to the three nested
slices, then train every variant on its slice.  A variant with fewer than
2k usable rows is skipped, an unsupported one is reported, and a failed
fit does not stop the others.  Each trained model is saved under its name,
replacing an earlier one, and its labels of the training rows are kept
for cluster reports.

Artifacts below the model folder:

- ``<model_name>/``: the saved ``PipelineModel``;
- ``_training/funnel``: records read, with an NER value and usable;
- ``_training/report``: one row per variant (status, rows, silhouette, and
  the reason if it was not trained);
- ``_training/sizes``: training rows per cluster of every trained model;
- ``_training/labels``: (model_name, file_path, position, cluster, filtered)
  for every trained model's slice rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from potluck.operators import clustering as C
from potluck.operators import slices
from potluck.operators.parallel import map_concurrently
from potluck.plans import batches, messages
from potluck.session import checkpoint_root, new_work_dir, read_table
from potluck.sources import batch_files as B

REPORT_SCHEMA = ("variant_id string, model_name string, n_files bigint, n_rows bigint, "
                 "status string, silhouette double, k int, reason string")
SIZES_SCHEMA = "model_name string, cluster int, n_rows bigint"
TOP_TOKENS_PER_CLUSTER = 10
EXTRA_CLUSTERS_SHOWN = 5


def read_variants(spark: SparkSession, tables_dir: str) -> list[C.Variant]:
    """The model variants to train (a small configuration table)."""
    rows = read_table(spark, tables_dir, "model_variants").orderBy("variant_id").collect()
    return [C.Variant(r.variant_id, r.algo, r.feature_method, int(r.k), int(r.data_fraction_idx))
            for r in rows]


def train_variants(spark: SparkSession, files: DataFrame, variants: list[C.Variant],
                   model_dir: str) -> DataFrame:
    """Train each variant on its slice; return the per-variant report DataFrame."""
    B.require_files(files)
    B.require_field(B.explode_records(files), "NER")
    work = f"{model_dir.rstrip('/')}/_training"
    usable = batches.persist_usable_rows(files, f"{work}/usable_rows", mode="overwrite")
    n_usable = usable.count()
    batches.record_counts(files).withColumn("rows_usable", F.lit(n_usable).cast("bigint")) \
        .write.mode("overwrite").parquet(f"{work}/funnel")
    if n_usable == 0:
        raise batches.NoUsableRowsError("no record yields ingredient words; nothing to train on")
    sl = slices.cumulative_slices(files.select("file_path"), "file_path").persist()
    files_per_slice = {r.slice_idx: r.n for r in sl.groupBy("slice_idx").agg(
        F.count(F.lit(1)).alias("n")).collect()}

    def train_one(v: C.Variant) -> tuple:
        in_slice = sl.where(F.col("slice_idx") == v.slice_idx).select("file_path")
        rows = usable.join(in_slice, "file_path", "left_semi")
        n_rows = rows.count()
        n_files = files_per_slice.get(v.slice_idx, 0)
        if n_rows < 2 * v.k:
            return (v.variant_id, v.model_name, n_files, n_rows, "too_few_rows", None, v.k,
                    f"{n_rows} usable rows; {v.k} clusters need at least {2 * v.k}")
        if not v.supported:
            return (v.variant_id, v.model_name, n_files, n_rows, "unsupported", None, v.k,
                    f"no such method: {v.algo} on {v.feature_method}")
        # The usable rows are a written table: counting and laying them out
        # read it twice rather than recompute it.
        data = C.stable_layout(rows, ["file_path", "position"], n_rows).persist()
        pred = None
        try:
            model = C.fit(data, v.feature_method, v.algo, v.k, n_rows=n_rows)
            pred = model.transform(data).persist()
            if pred.select("prediction").distinct().count() < 2:
                raise ValueError("the fit found fewer than two clusters; no silhouette")
            sil = C.silhouette(pred)
            C.save_model(model, model_dir, v.model_name, overwrite=True)
            (pred.select("file_path", "position", F.col("prediction").cast("int").alias("cluster"), "filtered")
             .write.mode("overwrite").parquet(f"{work}/labels/model_name={v.model_name}"))
            return (v.variant_id, v.model_name, n_files, n_rows, "trained", sil, v.k, None)
        except Exception as exc:
            # A failed fit is reported with its reason and does not stop the other variants.
            return (v.variant_id, v.model_name, n_files, n_rows, "failed", None, v.k, f"{type(exc).__name__}: {exc}")
        finally:
            if pred is not None:
                pred.unpersist()
            data.unpersist()

    # Variants are independent; their jobs run side by side.
    report = map_concurrently(train_one, variants)
    sl.unpersist()
    trained = [r[1] for r in report if r[4] == "trained"]
    if trained:
        (training_labels(spark, model_dir).where(F.col("model_name").isin(trained)).groupBy("model_name", "cluster")
         .agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(f"{work}/sizes"))
    out = spark.createDataFrame(report, REPORT_SCHEMA)
    out.coalesce(1).write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def model_dir_for(spark: SparkSession, tables_dir: str) -> str:
    """The model folder for one folder of input tables in this application.

    Jobs of one application share the models trained there; a new
    application trains afresh rather than trust models from another run.
    """
    key = f"{os.path.abspath(tables_dir)}|{spark.sparkContext.applicationId}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/models/{tag}"


def _report_path(model_dir: str) -> str:
    return f"{model_dir}/_training/report"


def _has_report(spark: SparkSession, model_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_report_path(model_dir) + "/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def ensure_trained(spark: SparkSession, tables_dir: str) -> str:
    """Train the variants for `tables_dir` unless a finished training run exists; return the model folder."""
    model_dir = model_dir_for(spark, tables_dir)
    if not _has_report(spark, model_dir):
        files = batches.batch_file_table(spark, tables_dir).select("file_path", "body")
        train_variants(spark, files, read_variants(spark, tables_dir), model_dir)
    return model_dir


def training_report(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(_report_path(model_dir))


def training_labels(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/_training/labels")


def train_cluster_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train every configured variant on its slice of the batch files and report on each."""
    files = batches.batch_file_table(spark, tables_dir).select("file_path", "body")
    model_dir = model_dir_for(spark, tables_dir)
    report = train_variants(spark, files, read_variants(spark, tables_dir), model_dir)
    return report.select("variant_id", "model_name", "n_files", "n_rows", "status", "silhouette")


def train_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the recipe topic into batch files, then train every variant on the files as written.

    Messages that are not JSON objects are set aside.  Files are taken in the
    order of their names, then of topic partitions.  Each variant's row says why
    it was not trained, or how many rows each of its clusters has, largest first.
    """
    folder = new_work_dir(spark, "topic_training")
    messages.quarantine_messages(messages.topic_log(spark, tables_dir), f"{folder}/quarantine")
    messages.json_batch_sink(spark, tables_dir, f"{folder}/files")
    path = r"msg_partition=(\d+)/([^/]+)$"
    in_order = F.concat_ws("/", F.regexp_extract("file_path", path, 2), F.lpad(F.regexp_extract("file_path", path, 1), 10, "0"))
    files = B.read_folder(spark, f"{folder}/files").select(in_order.alias("file_path"), "body")
    model_dir = f"{model_dir_for(spark, tables_dir)}-topic"
    report = train_variants(spark, files, read_variants(spark, tables_dir), model_dir)
    if report.where("status = 'trained'").isEmpty():
        sizes = spark.createDataFrame([], SIZES_SCHEMA)
    else:
        sizes = spark.read.schema(SIZES_SCHEMA).parquet(f"{model_dir}/_training/sizes")
    per_model = sizes.groupBy("model_name").agg(F.sort_array(F.collect_list("n_rows"), asc=False).alias("cluster_sizes"))
    return report.join(per_model, "model_name", "left").select(
        "variant_id", "model_name", "n_files", "n_rows", "status", "reason", "silhouette", "cluster_sizes")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per cluster of every variant that the last training run trained."""
    model_dir = ensure_trained(spark, tables_dir)
    if training_report(spark, model_dir).where("status = 'trained'").isEmpty():
        return spark.createDataFrame([], SIZES_SCHEMA)
    return spark.read.schema(SIZES_SCHEMA).parquet(f"{model_dir}/_training/sizes")


def top_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained model's clusters, largest first, up to k + 5 of them."""
    model_dir = ensure_trained(spark, tables_dir)
    sizes = cluster_sizes(spark, tables_dir)
    ks = training_report(spark, model_dir).select("model_name", "k")
    w = Window.partitionBy("model_name").orderBy(F.desc("n_rows"), "cluster")
    ranked = sizes.join(F.broadcast(ks), "model_name").withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= F.col("k") + EXTRA_CLUSTERS_SHOWN) \
        .orderBy("model_name", "_r").select("model_name", "cluster", "n_rows")


def cluster_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster's ten most common filtered words, by rows containing them."""
    labels = training_labels(spark, ensure_trained(spark, tables_dir))
    counts = labels.select("model_name", "cluster", F.explode("filtered").alias("token")) \
        .groupBy("model_name", "cluster", "token").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("model_name", "cluster").orderBy(F.desc("n_rows"), F.col("token").cast("binary"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= TOP_TOKENS_PER_CLUSTER) \
        .select("model_name", "cluster", "token", "rank", "n_rows")
