"""Streaming jobs run over a folder of tables, each table read as a stream.

Each job starts its query on a fresh checkpoint, runs it until it has
caught up, restarts it on the same checkpoint (which must neither drop nor
repeat output), and returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.operators import clustering as C
from potluck.plans import batches, messages, scoring, training
from potluck.session import new_work_dir, read_table
from potluck.streaming import jobs
from potluck.streaming.sources import table_stream

RUNS = 2


def _runs(start) -> None:
    for _ in range(RUNS):
        start()


def stream_batch_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of batch files as the files arrive; each file read once across restarts."""
    work = new_work_dir(spark, "stream_batch_scan")
    _runs(lambda: jobs.scan_batch_files(
        table_stream(spark, tables_dir, "batch_files").select("file_path", "body"),
        f"{work}/records", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/records")


def resumable_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message copied exactly once from the earliest offset, across a restart."""
    work = new_work_dir(spark, "resumable_ingest")
    _runs(lambda: jobs.resumable_ingest(table_stream(spark, tables_dir, "recipe_messages"),
                                        f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def ingest_recipe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages cut into count-or-age batches per partition, batch files written."""
    work = new_work_dir(spark, "ingest")
    _runs(lambda: jobs.ingest_batches(table_stream(spark, tables_dir, "recipe_messages"),
                                      f"{work}/out", f"{work}/checkpoint"))
    return jobs.batched_rows(spark, f"{work}/out")


def resume_from_commits(spark: SparkSession, tables_dir: str, progress: str | None = None) -> DataFrame:
    """Batch, for each consumer group, the messages past its latest committed offsets.

    Every group has its own stream, batch files and quarantine.  Its new
    positions are added to the commits kept in the folder `progress`; a later run
    with the same folder starts at the latest of these and the group's logged
    commits, so it reads only what has been added to the log since.  A group keeps
    its position in partitions without new messages.  The driver holds the names
    of the groups, not their messages.
    """
    work = new_work_dir(spark, "resume")
    progress = progress or f"{work}/progress"
    schema = "group_id string, msg_partition int, committed_offset bigint, committed_at timestamp"
    # Creates the folder on its first use.
    spark.createDataFrame([], schema).write.mode("append").parquet(progress)
    known = read_table(spark, tables_dir, "consumer_commits").select("group_id", "msg_partition", "committed_offset", "committed_at")
    # Positions reached by reading never fall behind: they come after all commits logged before them.
    reached = spark.read.schema(schema).parquet(progress)
    messages.latest_commits(known.unionByName(reached)).write.parquet(f"{work}/starts")
    starts = spark.read.parquet(f"{work}/starts")
    groups = [r.group_id for r in starts.select("group_id").distinct().orderBy("group_id").collect()]
    found = spark.createDataFrame([], "group_id string, msg_partition int, msg_offset bigint, batch_index bigint, closed boolean, n_records int")
    for number, group in enumerate(groups):
        out = f"{work}/group-{number}"
        start = starts.where(F.col("group_id").eqNullSafe(F.lit(group))).select("msg_partition", "committed_offset")

        def unread() -> DataFrame:
            log = table_stream(spark, tables_dir, "recipe_messages")
            return log.join(start, "msg_partition", "left").where(
                F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))).select(log.columns)

        _runs(lambda: jobs.ingest_batches(unread(), out, f"{out}-checkpoint"))
        read = jobs.positions(spark, out).join(start, "msg_partition", "full")
        (read.select(F.lit(group).cast("string").alias("group_id"), "msg_partition",
                     F.coalesce("next_offset", "committed_offset").alias("committed_offset"), F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(progress))
        found = found.unionByName(jobs.batched_rows(spark, out).withColumn("group_id", F.lit(group).cast("string")))
    return found


def stream_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets of messages as they arrive, text or array rule per message."""
    work = new_work_dir(spark, "stream_tokenize")
    _runs(lambda: jobs.tokenize_messages(table_stream(spark, tables_dir, "recipe_messages"),
                                         f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/tokens").drop("batch_id")


def stream_row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-partition message funnel counts, final values."""
    work = new_work_dir(spark, "stream_funnel")
    _runs(lambda: jobs.funnel_counts(table_stream(spark, tables_dir, "recipe_messages"),
                                     f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/counts")


def score_message_stream(spark: SparkSession, tables_dir: str,
                         model_name: str = scoring.DEFAULT_MODEL) -> DataFrame:
    """Cluster of every recipe message as it arrives, with one saved model."""
    model = C.load_model(training.ensure_trained(spark, tables_dir), model_name)
    work = new_work_dir(spark, "score_messages")
    _runs(lambda: jobs.score_messages(table_stream(spark, tables_dir, "recipe_messages"), model, model_name,
                                      f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def _models(spark: SparkSession, tables_dir: str) -> dict:
    model_dir = training.ensure_trained(spark, tables_dir)
    return scoring.load_models(model_dir, scoring.saved_models(spark, model_dir))


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored as they arrive by the models their routes name, errors included."""
    models = _models(spark, tables_dir)
    work = new_work_dir(spark, "score_requests")
    _runs(lambda: jobs.score_requests(table_stream(spark, tables_dir, "score_requests"), models,
                                      f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink").drop("batch_id")


def stream_cluster_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of scored requests per model and cluster, final values."""
    models = _models(spark, tables_dir)
    work = new_work_dir(spark, "cluster_counts")
    _runs(lambda: jobs.cluster_counts(table_stream(spark, tables_dir, "score_requests"), models,
                                      f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/counts").select(
        "model_used", F.col("predicted_cluster").cast("int").alias("predicted_cluster"), "n_requests")



# ---------------------------------------------------------------- SQL statements (DuckDB)
# A stream's final sink equals its table job over the whole table.

STREAM_BATCH_SCAN_SQL = batches.JSON_BATCH_SCAN_SQL

STREAM_TOKENIZE_SQL = messages.TOKENIZE_MIXED_NER_SQL

RESUMABLE_INGEST_SQL = f"""
select msg_partition, msg_offset, msg_ts, txt as record, not is_object as corrupt
from ({messages.DECODED_MESSAGES_SQL})
"""

STREAM_ROW_FUNNEL_SQL = f"""
select msg_partition, count(*) as n_read, count(*) filter (where is_object) as n_decoded,
       count(*) filter (where is_object and ner_kind not in ('missing', 'null')) as n_with_ner,
       count(*) filter (where is_object and len(tokens) > 0) as n_usable
from (select d.msg_partition, d.msg_offset, d.is_object, t.ner_kind, t.tokens
      from ({messages.DECODED_MESSAGES_SQL}) d
      left join ({messages.TOKENIZE_MIXED_NER_SQL}) t using (msg_partition, msg_offset))
group by msg_partition
"""

INGEST_RECIPE_STREAM_SQL = f"""
with b as ({messages.batches_sql(messages.DECODABLE_SQL)}),
per_batch as (select msg_partition, batch_index, bool_or(closes) as closed, cast(count(*) as integer) as n_records
              from b group by msg_partition, batch_index)
select b.msg_partition, b.msg_offset, b.batch_index, per_batch.closed, per_batch.n_records
from b join per_batch using (msg_partition, batch_index)
"""
