"""Ingest the recipe CSV: read it whole-field, publish each row as one JSON message, trace it to the batch files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.plans import batches, messages
from potluck.session import read_table
from potluck.sources import csv as csv_source
from potluck.sources import messages as M


def csv_scan(spark: SparkSession, csv_path: str) -> DataFrame:
    """Every CSV row as string columns named by the header; empty fields are ''."""
    return csv_source.read_recipe_csv(spark, csv_path)


def publish_csv(spark: SparkSession, csv_path: str, target: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Publish each CSV row as one unkeyed JSON message of strings; return what was published.

    Every header column becomes a key and every value a string, empty
    fields as ''.  The write goes through Spark's commit protocol, so no
    message is lost or half-written when the job ends.
    """
    rows = csv_source.read_recipe_csv(spark, csv_path)
    M.publish(M.encode_values(rows, rows.columns), target, fmt, options)
    if fmt == "kafka":
        return M.encode_values(rows, rows.columns).select("value")
    back = spark.read.format(fmt).load(target)
    text = F.col("value").cast("string")
    return back.select(F.get_json_object(text, "$.row_no").cast("bigint").alias("row_no"), text.alias("value"))





def _content(fields: list[Column]) -> Column:
    """Digest of a recipe's fields; null if one of them is null."""
    return F.when(F.forall(F.array(*fields), lambda f: f.isNotNull()), F.sha2(F.to_json(F.array(*fields)), 256))


def reconcile(rows: DataFrame, objects: DataFrame, records: DataFrame) -> DataFrame:
    """Per recipe number: is it in the CSV, and how many messages and file records carry it, unaltered or not.

    `rows` are CSV rows; `objects` and `records` have a decoded message or file
    record as VARIANT `rec`.  A record is altered if a field is not a string equal
    to that of the CSV row.  Only recipe numbers and digests are shuffled, and
    equal ones are counted before that, so numbers repeated very often do no harm.
    """
    fields = [f for f in J.RECIPE_FIELDS if f != "row_no"]

    def carried(df: DataFrame, messages: int) -> DataFrame:
        texts = [F.when(T.json_kind(J.field_variant(F.col("rec"), f)) == "string", J.field_text(F.col("rec"), f)) for f in fields]
        return df.select(J.field_text(F.col("rec"), "row_no").alias("row_no"), _content(texts).alias("content"),
                         F.lit(0).alias("csv"), F.lit(messages).alias("message"), F.lit(1 - messages).alias("record"))

    csv = rows.select(F.col("row_no").cast("string").alias("row_no"), _content([F.coalesce(F.col(f), F.lit("")) for f in fields]).alias("content"),
                      F.lit(1).alias("csv"), F.lit(0).alias("message"), F.lit(0).alias("record"))
    versions = csv.unionByName(carried(objects, 1)).unionByName(carried(records, 0)).groupBy("row_no", "content").agg(
        F.sum("csv").alias("csv"), F.sum("message").alias("message"), F.sum("record").alias("record"))
    in_csv = F.sum("csv") > 0

    def altered(column: str) -> Column:
        return F.when(in_csv, F.sum(F.when(F.col("csv") == 0, F.col(column)).otherwise(0)))

    return versions.groupBy("row_no").agg(
        in_csv.alias("in_csv"), F.sum("message").alias("n_messages"), altered("message").alias("altered_messages"),
        F.sum("record").alias("n_file_records"), altered("record").alias("altered_file_records"))


def reconcile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every recipe of the CSV through the topic and the batch files: lost, repeated or altered."""
    decoded = M.with_decoded(messages.topic_log(spark, tables_dir)).where(~F.col("corrupt"))
    return reconcile(read_table(spark, tables_dir, "recipe_rows"), decoded.select(F.col("parsed").alias("rec")),
                     batches.records(spark, tables_dir))
