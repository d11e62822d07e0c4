"""Find documents whose texts are equal, with the state kept by a stream.

A stream reads a digest of every text and keeps, for each digest, the number
of rows and the identifier and locator of the row that stays.  The state lies
in RocksDB on the executors' disks, is saved below the checkpoint folder and
never expires during a run.  Each run starts afresh and compares the rows of one
table; to compare a later delivery with earlier ones, pass them together.

Wherever a digest is hit more than once, the full texts are compared.  Should
two different texts ever share a digest, they are told apart by their text.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from potluck.llm.state_store import state_on_disk
from potluck.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def comparable(text: str) -> Column:
    """The text as it is compared: A-Z lower-cased, everything else as it is, null as empty."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ascii_only = F.octet_length(value) == F.char_length(value)
    return F.when(ascii_only, F.lower(value)).otherwise(F.translate(value, UPPER, UPPER.lower()))


def remembered(keys: DataFrame, folder: str, files_per_batch: int) -> DataFrame:
    """Run the stored `keys` table through the keyed state; the last state of every digest.

    Counts only grow and the row that stays only moves up, so of a digest's
    updates the largest values are the last.
    """
    spark = keys.sparkSession
    stream = (spark.readStream.schema(keys.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/keys")
              .groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "locator")).alias("keep")))

    def store(updates: DataFrame, batch: int) -> None:
        updates.write.mode("overwrite").parquet(f"{folder}/updates/batch={batch}")

    with state_on_disk(spark):
        query = (stream.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
                 .trigger(availableNow=True).foreachBatch(store).start())
        query.awaitTermination()
    updates = spark.read.schema(f"text_sha256 string, group_size bigint, keep {keys.select(F.struct('id', 'locator').alias('k')).schema['k'].dataType.simpleString()}")
    return (updates.option("basePath", f"{folder}/updates").parquet(f"{folder}/updates").groupBy("text_sha256")
            .agg(F.max("group_size").alias("group_size"), F.max("keep").alias("keep")))


def equal_texts(df: DataFrame, key: str = "doc_id", text: str = "text", files_per_batch: int = 100_000) -> DataFrame:
    """One row per row of `df`: `key`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of a group the row with the largest `key` stays; if several rows share it,
    one of them does.  Null keys come before all others.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    digest = F.sha2(comparable(text), 256)
    df.select(F.col(key).alias("id"), digest.alias("text_sha256"), F.monotonically_increasing_id().alias("locator")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    state = remembered(keys, folder, files_per_batch)
    state.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    joined = keys.join(groups, "text_sha256").withColumn("kept", F.col("locator") == F.col("keep.locator"))
    result = joined.select(F.col("id").alias(key), F.col("keep.id").alias("keep_id"), "group_size", "kept", "text_sha256")

    # Full texts behind each digest that was hit: one row per different text.
    hits = groups.where("group_size > 1").select("text_sha256")
    texts = (df.select(digest.alias("text_sha256"), comparable(text).alias("full_text"), F.col(key).alias("id"))
             .join(hits, "text_sha256", "left_semi").groupBy("text_sha256", "full_text")
             .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    shared = texts.groupBy("text_sha256").agg(F.count("*").alias("texts")).where("texts > 1").select("text_sha256")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.schema("text_sha256 string").parquet(f"{folder}/shared")
    if shared.isEmpty():
        return result
    return result.join(shared, "text_sha256", "left_anti").select(result.columns).unionByName(_by_text(df, shared, key, text))


def _by_text(df: DataFrame, digests: DataFrame, key: str, text: str) -> DataFrame:
    """The same columns for rows whose digest stands for several texts, told apart by the texts."""
    rows = (df.select(F.col(key).alias("id"), comparable(text).alias("full_text"), F.monotonically_increasing_id().alias("locator"))
            .withColumn("text_sha256", F.sha2("full_text", 256)).join(digests, "text_sha256", "left_semi"))
    groups = rows.groupBy("full_text").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "locator")).alias("keep"))
    joined = rows.join(groups, "full_text")
    return joined.select(F.col("id").alias(key), F.col("keep.id").alias("keep_id"), "group_size",
                         (F.col("locator") == F.col("keep.locator")).alias("kept"), "text_sha256")
