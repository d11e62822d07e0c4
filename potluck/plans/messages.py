"""Jobs over the recipe topic log: decoding, quarantine, ordering, batching, resume points.

The log has one row per message: ``msg_partition``, ``msg_offset``,
``topic``, ``msg_ts`` and the raw ``value`` bytes.  Every job is
partition-parallel and none gathers a whole topic partition in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.operators import batching, ordering
from potluck.plans.recipes import field_text_sql, ner_kind_sql, ner_tokens_sql
from potluck.session import new_work_dir, read_table
from potluck.sources import messages as M


def topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recipe_messages")


def json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message decoded into recipe fields, corrupt ones kept and flagged."""
    return M.decode_recipes(topic_log(spark, tables_dir))


def quarantine_messages(df: DataFrame, side_table: str | None = None) -> DataFrame:
    """Messages that are not one JSON object, with reason; optionally written aside."""
    q = M.quarantine(df)
    if side_table:
        q.write.mode("append").parquet(side_table)
    return q.drop("value")


def corrupt_messages_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside undecodable messages (value included) and list them with the reason."""
    side = new_work_dir(spark, "quarantine")
    quarantine_messages(topic_log(spark, tables_dir), side)
    return spark.read.parquet(side).drop("value")


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than some message before them in their partition."""
    log = topic_log(spark, tables_dir).select("msg_partition", "msg_offset", "msg_ts")
    m = ordering.prior_max(log, "msg_partition", "msg_offset", "msg_ts", "prior_max")
    late = m.where(F.col("msg_ts") < F.col("prior_max"))
    return late.select("msg_partition", "msg_offset", "msg_ts",
                       (F.unix_micros("prior_max") - F.unix_micros("msg_ts")).alias("lateness_us"))


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is one JSON object, with the NER field as VARIANT."""
    d = M.with_decoded(topic_log(spark, tables_dir)).where(~F.col("corrupt"))
    return d.withColumn("ner", J.field_variant(F.col("parsed"), "NER"))


def tokenize_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets of the messages whose NER is a JSON array, each element one phrase."""
    o = _objects(spark, tables_dir).where(T.json_kind(F.col("ner")) == "array")
    return o.select("msg_partition", "msg_offset",
                    T.tokenize_phrase_array(T.variant_phrase_array(F.col("ner"), J.element_texts(F.col("record"), "NER"))).alias("tokens"))


def tokenize_mixed_ner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets of every decodable message, the rule chosen by the NER field's JSON type."""
    o = _objects(spark, tables_dir)
    return o.select("msg_partition", "msg_offset", T.json_kind(F.col("ner")).alias("ner_kind"),
                    T.tokenize_variant(F.col("ner"), J.element_texts(F.col("record"), "NER")).alias("tokens"))


def count_or_age_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message numbered into count-or-age batches per partition (100 records, 30 s)."""
    log = topic_log(spark, tables_dir).select("msg_partition", "msg_offset", "msg_ts")
    b = batching.count_or_age_batches(log, "msg_partition", "msg_offset", "msg_ts")
    return b.select("msg_partition", "msg_offset", "batch_index", "close_reason")


def summarize_batches(labels: DataFrame, key: str = "msg_partition") -> DataFrame:
    """Per key: messages, batches, closes by count and by age, open records, largest batch."""
    per_batch = labels.groupBy(key, "batch_index").agg(
        F.count(F.lit(1)).alias("size"), F.max("closes").alias("closed"),
        F.first("close_reason", ignorenulls=True).alias("reason"))
    return per_batch.groupBy(key).agg(
        F.sum("size").alias("n_messages"),
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("closed") & (F.col("reason") == "count")).alias("by_count"),
        F.count_if(F.col("closed") & (F.col("reason") == "age")).alias("by_age"),
        F.coalesce(F.sum(F.when(~F.col("closed"), F.col("size"))), F.lit(0)).alias("open_records"),
        F.max("size").alias("max_batch"),
    )


def batch_close_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How count-or-age batching closed each partition's batches."""
    log = topic_log(spark, tables_dir).select("msg_partition", "msg_offset", "msg_ts")
    b = batching.count_or_age_batches(log, "msg_partition", "msg_offset", "msg_ts")
    return summarize_batches(b)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, partition): the offset of the latest commit by time, largest on ties."""
    latest = commits.groupBy("group_id", "msg_partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c"))
    return latest.select("group_id", "msg_partition", F.col("c.committed_offset").alias("committed_offset"))


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group resumes per partition, and how much it has left to read.

    The latest commits form a small table (groups x partitions).  Each message
    is counted once, under the last resume point of its partition that it has
    reached; a group's remaining messages are those counted at its own resume
    point or a later one.  So the log's size isn't multiplied by the groups.
    """
    latest = latest_commits(read_table(spark, tables_dir, "consumer_commits"))
    points = latest.groupBy("msg_partition").agg(F.collect_set("committed_offset").alias("points"))
    reached = F.array_max(F.filter("points", lambda p: p <= F.col("msg_offset"))).alias("reached")
    counts = (topic_log(spark, tables_dir).select("msg_partition", "msg_offset").join(points, "msg_partition")
              .groupBy("msg_partition", reached).agg(F.count(F.lit(1)).alias("n"), F.max("msg_offset").alias("last")))
    ahead = F.when(F.col("reached") >= F.col("committed_offset"), F.col("n")).otherwise(0)
    return latest.join(counts, "msg_partition", "left").groupBy("group_id", "msg_partition", "committed_offset").agg(
        F.max("last").alias("last_offset"), F.sum(ahead).alias("remaining"),
    ).select("group_id", "msg_partition", "committed_offset", "last_offset", "remaining")


def json_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Encode each recipe row as one JSON message (nulls kept) and publish it unkeyed.

    The messages are written to `target` (a fresh message folder by
    default) and read back, so the result is what a consumer receives.
    """
    rows = read_table(spark, tables_dir, "recipe_rows")
    target = target or new_work_dir(spark, "published")
    M.publish(M.encode_values(rows, J.RECIPE_FIELDS), target)
    back = spark.read.parquet(target)
    return back.select(F.get_json_object(F.col("value").cast("string"), "$.row_no").cast("bigint").alias("row_no"),
                       "value")


def batch_files_of(labels: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per batch with its JSON-array file body and name.

    A batch holds at most the count limit of records, so collecting one
    batch's records is bounded.  The name's stamp is the msg_ts of the
    batch's last record, in UTC, to the second.
    """
    j = labels.join(decoded, ["msg_partition", "msg_offset"])
    per_batch = j.groupBy("msg_partition", "batch_index").agg(
        F.max("closes").alias("closed"), F.count(F.lit(1)).cast("int").alias("n_records"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.max_by("msg_ts", "msg_offset").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("msg_offset", "record"))).alias("recs"))
    # Shift so that formatting in the session's zone shows the UTC wall clock.
    utc_wall = F.to_utc_timestamp(F.col("last_ts"), F.current_timezone())
    name = F.concat(F.lit("recipes_batch_"), F.date_format(utc_wall, "yyyyMMdd_HHmmss"),
                    F.lit("_"), F.col("batch_index").cast("string"), F.lit(".json"))
    body = F.concat(F.lit("["), F.array_join(F.transform("recs", lambda r: r.getField("record")), ","), F.lit("]"))
    return per_batch.select("msg_partition", "batch_index", "closed", "n_records", "first_offset",
                            "last_offset", name.alias("file_name"), body.alias("body"))


def write_batch_files(batches: DataFrame, out_dir: str) -> None:
    """One JSON-array file per batch: ``msg_partition=<partition>/<file_name>`` below `out_dir`.

    Spark writes the files to a hidden folder first; each then gets its name by
    a rename, so readers only ever see whole files.  A file that is there
    already stays as it is, so a batch may be written again after a failure.
    """
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    batches.select("msg_partition", "file_name", "body").write.partitionBy("msg_partition", "file_name").text(staging)
    context = batches.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(context._jsc.hadoopConfiguration())
    files = fs.listFiles(path(staging), True)
    folders = set()
    while files.hasNext():
        staged = files.next().getPath()
        batch = staged.getParent()
        if not batch.getName().startswith("file_name="):
            continue
        folder = path(out_dir, batch.getParent().getName())
        if folder.getName() not in folders:
            fs.mkdirs(folder)
            folders.add(folder.getName())
        target = path(folder, batch.getName().removeprefix("file_name="))
        if not fs.exists(target) and not fs.rename(staged, target):
            raise OSError(f"could not name batch file {target}")
    fs.delete(path(staging), True)


def json_batch_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded messages batched per partition and written as one JSON-array file per batch."""
    d = M.with_decoded(topic_log(spark, tables_dir)).where(~F.col("corrupt")) \
        .select("msg_partition", "msg_offset", "msg_ts", F.to_json("parsed").alias("record"))
    labels = batching.count_or_age_batches(d, "msg_partition", "msg_offset", "msg_ts")
    work = new_work_dir(spark, "batch_files")
    batch_files_of(labels, d).write.parquet(f"{work}/batches")
    b = spark.read.parquet(f"{work}/batches")
    write_batch_files(b, out_dir or f"{work}/files")
    return b.drop("body")


# ---------------------------------------------------------------- SQL statements (DuckDB)

DECODED_MESSAGES_SQL = """
select *, coalesce(json_type(js::json) = 'OBJECT', false) as is_object
from (select *, case when coalesce(json_valid(txt), false) then txt end as js
      from (select *, try(decode(value)) as txt from recipe_messages))
"""

JSON_INGEST_SQL = f"""
select msg_partition, msg_offset, not is_object as corrupt,
       {", ".join(f"case when is_object then {field_text_sql('js::json', f)} end as {f}" for f in J.RECIPE_FIELDS)}
from ({DECODED_MESSAGES_SQL})
"""

CORRUPT_MESSAGES_QUARANTINE_SQL = f"""
select msg_partition, msg_offset, msg_ts,
       case when value is null then 'null' when txt is null then 'not_utf8'
            when js is null then 'bad_json' else 'not_object' end as reason,
       cast(octet_length(value) as integer) as raw_bytes
from ({DECODED_MESSAGES_SQL}) where not is_object
"""

TOKENIZE_MIXED_NER_SQL = f"""
select msg_partition, msg_offset, {ner_kind_sql('js::json')} as ner_kind, {ner_tokens_sql('js::json')} as tokens
from ({DECODED_MESSAGES_SQL}) where is_object
"""

TOKENIZE_ARRAY_SQL = f"""
select msg_partition, msg_offset, tokens from ({TOKENIZE_MIXED_NER_SQL}) where ner_kind = 'array'
"""


def batches_sql(source: str) -> str:
    """Count-or-age batches (100 records, 30 s) of `source` rows, by a recursive walk per partition."""
    return f"""
with recursive m as (
  select msg_partition, msg_offset, msg_ts, epoch_us(msg_ts) as ts,
         row_number() over (partition by msg_partition order by msg_offset) as rn
  from ({source})),
walk as (
  select msg_partition, rn, msg_offset, ts, 1::bigint as batch_index, 1 as cnt, ts as clock,
         (1 >= 100 or ts - ts >= 30000000) as closes
  from m where rn = 1
  union all
  select msg_partition, rn, msg_offset, ts, batch_index, cnt, clock,
         (cnt >= 100 or ts - clock >= 30000000) as closes
  from (select m.msg_partition, m.rn, m.msg_offset, m.ts,
               case when w.closes then w.batch_index + 1 else w.batch_index end as batch_index,
               case when w.closes then 1 else w.cnt + 1 end as cnt,
               case when w.closes then w.ts else w.clock end as clock
        from walk w join m on m.msg_partition = w.msg_partition and m.rn = w.rn + 1)),
reasons as (select msg_partition, batch_index, case when cnt >= 100 then 'count' else 'age' end as close_reason
            from walk where closes)
select w.msg_partition, w.msg_offset, w.batch_index, r.close_reason, w.closes, w.ts
from walk w left join reasons r using (msg_partition, batch_index)
"""


COUNT_OR_AGE_BATCHES_SQL = f"""
select msg_partition, msg_offset, batch_index, close_reason
from ({batches_sql("select * from recipe_messages")})
"""

BATCH_CLOSE_SUMMARY_SQL = f"""
with b as ({batches_sql("select * from recipe_messages")}),
per_batch as (select msg_partition, batch_index, count(*) as size, bool_or(closes) as closed,
                     any_value(close_reason) as reason
              from b group by msg_partition, batch_index)
select msg_partition, sum(size)::bigint as n_messages, count(*) as n_batches,
       count(*) filter (where closed and reason = 'count') as by_count,
       count(*) filter (where closed and reason = 'age') as by_age,
       coalesce(sum(size) filter (where not closed), 0)::bigint as open_records,
       max(size) as max_batch
from per_batch group by msg_partition
"""

DECODABLE_SQL = f"select * from ({DECODED_MESSAGES_SQL}) where is_object"

JSON_BATCH_SINK_SQL = f"""
with b as ({batches_sql(DECODABLE_SQL)})
select msg_partition, batch_index, bool_or(closes) as closed, cast(count(*) as integer) as n_records,
       min(msg_offset) as first_offset, max(msg_offset) as last_offset,
       'recipes_batch_' || strftime(make_timestamp(arg_max(ts, msg_offset)), '%Y%m%d_%H%M%S') || '_'
         || batch_index || '.json' as file_name
from b group by msg_partition, batch_index
"""

OUT_OF_ORDER_MESSAGES_SQL = """
select msg_partition, msg_offset, msg_ts, epoch_us(prior_max) - epoch_us(msg_ts) as lateness_us
from (select msg_partition, msg_offset, msg_ts,
             max(msg_ts) over (partition by msg_partition order by msg_offset
                               rows between unbounded preceding and 1 preceding) as prior_max
      from recipe_messages)
where msg_ts < prior_max
"""

RESUME_POSITIONS_SQL = """
with c as (select distinct group_id, msg_partition, committed_offset, committed_at from consumer_commits),
ranked as (select *, row_number() over (partition by group_id, msg_partition
                                        order by committed_at desc, committed_offset desc) as rn from c),
latest as (select group_id, msg_partition, committed_offset from ranked where rn = 1),
last as (select msg_partition, max(msg_offset) as last_offset from recipe_messages group by msg_partition),
rem as (select l.group_id, l.msg_partition, count(m.msg_offset) as remaining
        from latest l left join recipe_messages m
          on m.msg_partition = l.msg_partition and m.msg_offset >= l.committed_offset
        group by l.group_id, l.msg_partition)
select l.group_id, l.msg_partition, l.committed_offset, last.last_offset, rem.remaining
from latest l left join last using (msg_partition)
join rem on rem.group_id = l.group_id and rem.msg_partition = l.msg_partition
"""
