"""Structured Streaming jobs over recipe messages, batch files and scoring requests.

Every job writes through a checkpoint, so a stopped query resumes where it
left off.  Sinks are exactly-once: either Spark's file sink, or
``foreachBatch`` writing each micro-batch into its own ``batch_id=<n>``
folder with overwrite, so a replayed micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.operators.batching import CHUNK_ROWS, MAX_AGE_SECONDS, MAX_RECORDS, count_or_age_batches
from potluck.plans import scoring
from potluck.plans.messages import batch_files_of, write_batch_files
from potluck.sources import batch_files as B
from potluck.sources import messages as M


def run_available(writer, checkpoint: str, start_path: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a checkpointed stream.

    With no `trigger`, run until the stream has caught up with its source,
    then stop (and raise its error, if any).  With a trigger such as
    ``{"processingTime": "30 seconds"}``, return the running query.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    q = w.start(start_path) if start_path else w.start()
    if trigger is None:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent per-micro-batch write: a replay overwrites its own folder."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


# ---------------------------------------------------------------- raw ingest

def resumable_ingest(messages: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Copy each message to the sink exactly once, decoded as text with a corrupt flag."""
    d = M.with_decoded(messages).select("msg_partition", "msg_offset", "msg_ts", "record", "corrupt")
    return run_available(d.writeStream.format("parquet"), checkpoint, sink, trigger)


# ---------------------------------------------------------------- batching

_OPEN = "msg_partition int, msg_offset bigint, msg_ts timestamp, record string, batch_index bigint, leads boolean"
_POSITIONS = "msg_partition int, next_offset bigint"


class OutOfOrderError(RuntimeError):
    """Raised when a partition's records arrive out of offset order across micro-batches."""


def _carried(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batch before this one left in `folder`; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")


def ingest_batches(messages: DataFrame, out_dir: str, checkpoint: str,
                   max_records: int = MAX_RECORDS, max_age_seconds: float = MAX_AGE_SECONDS,
                   trigger: dict | None = None, chunk_rows: int = CHUNK_ROWS) -> StreamingQuery:
    """Decode messages, quarantine bad ones, cut each partition into count-or-age
    batches and write every closed batch as one JSON-array file.

    Folders below `out_dir`: ``rows`` (one row per decoded record with its batch
    and text, so the records of open batches can be read as well), ``files``
    (the batch files, see `write_batch_files`), ``closed`` (their offsets),
    ``quarantine``, ``positions`` (where each partition is read next) and
    ``open``.  Records must arrive in offset order within a partition, as a topic
    delivers them.

    Each micro-batch is batched like a table, in chunks of `chunk_rows` records,
    so a partition with most of the messages is shared by many tasks.  The records
    of open batches, and the record at which each partition's clock started, are
    kept in ``open`` and put before the next micro-batch.
    """
    decoded = M.with_decoded(messages).select(
        "msg_partition", "msg_offset", "msg_ts", F.to_json("parsed").alias("record"), "corrupt",
        "reason", F.octet_length("value").cast("int").alias("raw_bytes"), F.when(F.col("corrupt"), F.col("value")).alias("value"))

    def sink(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()
        read = df.groupBy("msg_partition").agg(F.min("msg_offset").alias("first"), (F.max("msg_offset") + 1).alias("end"))
        before = _carried(spark, f"{out_dir}/positions", batch_id, _POSITIONS)
        positions = before.join(read, "msg_partition", "full").persist()
        late = positions.where("first < next_offset").first()
        if late:
            raise OutOfOrderError(f"partition {late.msg_partition}: offset {late.first} arrived after offset {late.next_offset - 1}")
        _write_batch(positions.select("msg_partition", F.coalesce("end", "next_offset").alias("next_offset")), f"{out_dir}/positions", batch_id)
        _write_batch(df.where("corrupt").select("msg_partition", "msg_offset", "msg_ts", "reason", "raw_bytes", "value"), f"{out_dir}/quarantine", batch_id)

        kept = _carried(spark, f"{out_dir}/open", batch_id, _OPEN)
        new = df.where("not corrupt").select("msg_partition", "msg_offset", "msg_ts", "record", F.lit(None).cast("bigint").alias("batch_index"), F.lit(False).alias("leads"))
        records = new.unionByName(kept)
        to_label = records if max_records > 1 else records.where("not leads")
        labels = count_or_age_batches(to_label, "msg_partition", "msg_offset", "msg_ts", max_records, max_age_seconds, chunk_rows, "leads")
        done = kept.where("leads").select("msg_partition", F.col("batch_index").alias("done"))
        numbered = labels.join(done, "msg_partition", "left").select(
            "msg_partition", "msg_offset", (F.col("batch_index") + F.coalesce("done", F.lit(0))).alias("batch_index"), "closes").persist()
        batched = records.withColumnRenamed("batch_index", "earlier").join(numbered, ["msg_partition", "msg_offset"])

        # A record is listed when it is read, not again when its batch closes later.
        _write_batch(batched.where("earlier is null").select("msg_partition", "msg_offset", "msg_ts", "batch_index", "closes", "record"), f"{out_dir}/rows", batch_id)
        closed = batch_files_of(numbered, records.select("msg_partition", "msg_offset", "msg_ts", "record")).where("closed").persist()
        write_batch_files(closed, f"{out_dir}/files")
        _write_batch(closed.select("msg_partition", "batch_index", "n_records", "first_offset", "last_offset", "file_name"), f"{out_dir}/closed", batch_id)

        last = numbered.where("closes").groupBy("msg_partition").agg(F.max("msg_offset").alias("last_close"))
        leaders = batched.where("closes").select("msg_partition", "msg_offset", "msg_ts", F.lit(None).cast("string").alias("record"), "batch_index", F.lit(True).alias("leads"))
        state = (batched.select("msg_partition", "msg_offset", "msg_ts", "record", "batch_index", F.lit(False).alias("leads"))
                 .unionByName(leaders).unionByName(kept.where("leads")).join(last, "msg_partition", "left"))
        closing = F.col("msg_offset") == F.col("last_close")
        _write_batch(state.where(F.col("last_close").isNull() | (F.col("msg_offset") > F.col("last_close")) | (closing & F.col("leads"))).drop("last_close"),
                     f"{out_dir}/open", batch_id)
        for frame in (closed, numbered, positions, df):
            frame.unpersist()

    return run_available(decoded.writeStream.foreachBatch(sink), checkpoint, trigger=trigger)


def positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Where `ingest_batches` reads on in each partition: `msg_partition`, `next_offset`."""
    return spark.read.parquet(f"{out_dir}/positions").groupBy("msg_partition").agg(F.max("next_offset").alias("next_offset"))


def batched_rows(spark, out_dir: str) -> DataFrame:
    """Final view of `ingest_batches` output: each record with its batch, closed flag and size."""
    rows = spark.read.parquet(f"{out_dir}/rows").drop("batch_id")
    per_batch = rows.groupBy("msg_partition", "batch_index").agg(
        F.max("closes").alias("closed"), F.count(F.lit(1)).cast("int").alias("n_records"))
    return rows.join(per_batch, ["msg_partition", "batch_index"]).select(
        "msg_partition", "msg_offset", "batch_index", "closed", "n_records")


# ---------------------------------------------------------------- tokenizing

def tokenize_messages(messages: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Word sets of arriving messages (rule chosen per message); bad messages quarantined."""
    d = M.with_decoded(messages)

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        ok = df.where(~F.col("corrupt")).withColumn("ner", J.field_variant(F.col("parsed"), "NER"))
        _write_batch(ok.select("msg_partition", "msg_offset", T.json_kind(F.col("ner")).alias("ner_kind"),
                               T.tokenize_variant(F.col("ner"), J.element_texts(F.col("record"), "NER")).alias("tokens")), f"{out_dir}/tokens", batch_id)
        _write_batch(df.where(F.col("corrupt")).select(
            "msg_partition", "msg_offset", "msg_ts", "reason",
            F.octet_length("value").cast("int").alias("raw_bytes"), "value"), f"{out_dir}/quarantine", batch_id)
        df.unpersist()

    return run_available(d.writeStream.foreachBatch(sink), checkpoint, trigger=trigger)


def funnel_counts(messages: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Running per-partition counts: read, decoded, with an NER value, usable.

    A streaming aggregation keeps the counts in the checkpointed state
    store; each micro-batch rewrites the small result table.
    """
    d = M.with_decoded(messages)
    ner = J.field_variant(F.col("parsed"), "NER")
    flags = d.select(
        "msg_partition",
        (~F.col("corrupt")).alias("decoded"),
        ((~F.col("corrupt")) & ner.isNotNull() & (T.json_kind(ner) != "null")).alias("with_ner"),
        ((~F.col("corrupt")) & (F.size(T.tokenize_variant(ner, J.element_texts(F.col("record"), "NER"))) > 0)).alias("usable"))
    counts = flags.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("n_read"), F.count_if("decoded").alias("n_decoded"),
        F.count_if("with_ner").alias("n_with_ner"), F.count_if("usable").alias("n_usable"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return run_available(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger=trigger)


def scan_batch_files(files: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Records of batch files as they land: file_path, row_no, title, NER, site."""
    recs = B.record_columns(B.explode_records(files), ["row_no", "title", "NER", "site"]) \
        .select("file_path", "row_no", "title", "NER", "site")
    return run_available(recs.writeStream.format("parquet"), checkpoint, sink, trigger)


# ---------------------------------------------------------------- scoring

def score_messages(messages: DataFrame, model, model_name: str, sink: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Cluster of every arriving recipe message (the model is loaded once, by the caller)."""
    d = M.with_decoded(messages).where(~F.col("corrupt"))
    t = d.select("msg_partition", "msg_offset",
                 T.tokenize_variant(J.field_variant(F.col("parsed"), "NER"), J.element_texts(F.col("record"), "NER")).alias("tokens"))
    scored = scoring.predict(model, t).select(
        "msg_partition", "msg_offset", F.lit(model_name).alias("model_used"), "tokens", "predicted_cluster")
    return run_available(scored.writeStream.format("parquet"), checkpoint, sink, trigger)


def score_requests(requests: DataFrame, models: dict, sink: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Score arriving requests with the models their routes name; errors kept as rows."""
    labelled = scoring.label_requests(requests, list(models))

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _write_batch(scoring.score_requests(df, models), sink, batch_id)
        df.unpersist()

    return run_available(labelled.writeStream.foreachBatch(write), checkpoint, trigger=trigger)


def cluster_counts(requests: DataFrame, models: dict, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running counts of ok requests per (model, predicted cluster) while requests are scored."""
    labelled = scoring.label_requests(requests, list(models)).where("status = 'ok'")
    parts = [scoring.predict(m, labelled.where(F.col("model_name") == n)).select("model_name", "predicted_cluster")
             for n, m in models.items()]
    # With no saved model no request is ok, and the counts stay empty.
    scored = labelled.select("model_name", F.lit(None).cast("int").alias("predicted_cluster")).where(F.lit(False))
    for p in parts:
        scored = scored.unionByName(p)
    counts = scored.groupBy(F.col("model_name").alias("model_used"), "predicted_cluster").agg(
        F.count(F.lit(1)).alias("n_requests"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return run_available(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger=trigger)
