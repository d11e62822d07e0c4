"""The corpus operators applied to whole tables: job(spark, tables_dir) -> DataFrame.

Tokenizer files are read from the folder in the environment variable
TOKENIZER_DIR unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.llm import (
    bpe_automaton, byte_bpe, chat_format, exact_dedup, filter_audit, hamming_topk, language_id, license_scan, minhash, packing, simhash, spelling,
    token_counts, url_filter,
)
from potluck.session import read_table
from potluck.streaming.sources import table_stream

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Sites to leave out of or keep in a crawl.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again; check sums of ids and text."""
    automaton = bpe_automaton.load_automaton(tokenizer_path(WORD_TOKENIZER, tokenizers))
    encoded = bpe_automaton.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), automaton)
    decoded = bpe_automaton.decode(encoded.select("doc_id", "token_ids"), automaton)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest binary codes for every fiftieth embedding."""
    codes = hamming_topk.with_codes(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return hamming_topk.nearest_codes(codes.select("vec_id", "code"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    tokenizer = byte_bpe.load_byte_bpe(tokenizer_path(BYTE_TOKENIZER, tokenizers))
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    tokenizer = byte_bpe.load_byte_bpe(tokenizer_path(BYTE_TOKENIZER, tokenizers))
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    checked = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    placed = packing.place(checked, ["doc_id", "start", "ids_crc32"])
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.train(documents.where(~F.col("held_out")))
    return language_id.predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def formatted_conversations(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations for training; check sums read back from the tokens."""
    tokenizer = byte_bpe.load_byte_bpe(tokenizer_path(BYTE_TOKENIZER, tokenizers))
    return chat_format.describe(chat_format.format_conversations(conversations, tokenizer), tokenizer)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's site is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.equal_texts(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four in five of their shingles of four words."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def spelling_variants(texts: DataFrame) -> DataFrame:
    """The usual form of every word of at least five letters, for words misspelt in one of them."""
    return spelling.spelling_variants(spelling.word_counts(texts))


def filter_interactions(spark: SparkSession, tables_dir: str, files_per_batch: int = 10_000) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    documents = table_stream(spark, tables_dir, "documents", files_per_batch)
    slots = 1 + read_table(spark, tables_dir, "documents").count() // 1_000
    return filter_audit.audit(documents, read_table(spark, tables_dir, "labels"), slots=slots)
