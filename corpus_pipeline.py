"""Turn the documents table into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; the
result of a stage is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.llm import byte_bpe, exact_dedup, jobs, language_id, packing, simhash
from potluck.session import new_work_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told.

    These are texts that are null or have no letters, and texts for which no
    language known from the table is at least as likely as all others together.
    If the table names no language, all texts with letters stay.
    """
    model = language_id.train(docs)
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model, language="__language", score="__score")
    return found.where((F.col("__language") != language_id.UNDETERMINED) & (F.col("__score") >= 0.5)).select(docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, the one with the largest id.

    Of rows that repeat both the id and the text of that document, one stays.
    """
    groups = exact_dedup.equal_texts(docs)
    stays = groups.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("keep_id", "text_sha256").agg(F.count("*").alias("__rows"))
    rows = docs.withColumn("__sha256", F.sha2(exact_dedup.comparable("text"), 256))
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("__sha256") == F.col("text_sha256"))
    kept = rows.join(stays.where("__rows = 1"), same, "left_semi")
    repeated = stays.where("__rows > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "__sha256"]))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text, so ids may repeat or be null.  Of rows
    that repeat both, one stays.
    """
    rows = docs.withColumn("__row", F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")))
    kept = simhash.near_duplicates(rows, key="__row").where("__row = component_id").select("__row")
    found = rows.join(kept, "__row", "left_semi")
    repeated = rows.groupBy("__row").agg(F.count("*").alias("__rows")).where("__rows > 1").select("__row")
    if not repeated.isEmpty():
        once = found.join(repeated, "__row", "left_semi").dropDuplicates(["__row", "text"])
        found = found.join(repeated, "__row", "left_anti").unionByName(once)
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    tokenizer = byte_bpe.load_byte_bpe(jobs.tokenizer_path(jobs.BYTE_TOKENIZER))
    return packing.place(packing.token_pieces(docs.select("doc_id", "text"), tokenizer), ["doc_id", "start", F.crc32("token_ids")])


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the documents table to packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
