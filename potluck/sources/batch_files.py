"""JSON batch files: each file holds one JSON array of records (or one object).

A folder of batch files is read as ``(file_path, body)`` rows, one per file,
and exploded into records identified by ``(file_path, position)``.  Bodies
that are empty or do not parse yield no records and are listed separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.operators.columns import add_once

# A batch file name: recipes_batch_<yyyyMMdd>_<HHmmss>_<index>.json
BATCH_FILE_NAME = r"^recipes_batch_(\d{8}_\d{6})_(\d+)\.json$"


class NoBatchFilesError(RuntimeError):
    """Raised when a folder holds no batch files."""


class MissingFieldError(RuntimeError):
    """Raised when no record carries a required field."""


def named_file(path) -> Column:
    """The path of a batch file; for a file written by Spark, that of the folder named after it."""
    return F.regexp_replace(path, r"/file_name=([^/]+)/part-[^/]*$", "/$1")


def read_folder(spark: SparkSession, folder: str, pattern: str = r"\.json$") -> DataFrame:
    """One row per batch file in `folder` or below: its full path and its whole text.

    Reads plain files and what ``write_batch_files`` writes.  `pattern` is a
    regular expression for the path.
    """
    df = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    return df.select(named_file(F.col("_metadata.file_path")).alias("file_path"), F.col("value").alias("body")) \
        .where(F.col("file_path").rlike(pattern))


def require_files(files: DataFrame) -> DataFrame:
    """Fail with a clear error when there are no batch files."""
    if files.limit(1).count() == 0:
        raise NoBatchFilesError("no batch files found")
    return files


def with_records(files: DataFrame) -> DataFrame:
    """Add ``records`` (array of VARIANT, or null) and ``readable`` (a JSON array or one object)."""
    return add_once(files, "records", J.parse_records(F.col("body"))).withColumn("readable", F.col("records").isNotNull())


def explode_records(files: DataFrame) -> DataFrame:
    """One row per record: ``file_path``, 1-based ``position`` and ``rec`` (VARIANT).

    Each element of an array body is a record; a body that is one object is
    the record at position 1.
    """
    return files.select("file_path", F.posexplode(J.parse_records(F.col("body"))).alias("pos0", "rec")).select(
        "file_path", (F.col("pos0") + 1).cast("int").alias("position"), "rec"
    )


def unreadable(files: DataFrame) -> DataFrame:
    """Files whose body is empty or is not a JSON array or object."""
    return with_records(files).where(~F.col("readable")).select("file_path")


def record_columns(records: DataFrame, fields: list[str]) -> DataFrame:
    """Add each field as text (exact key; null if missing or JSON null)."""
    return records.select(
        "*", *[J.field_text(F.col("rec"), f).alias(f) for f in fields]
    )


def compact(records: DataFrame) -> DataFrame:
    """Records as columns: descriptive fields, ``ner`` text and ``ner_kind``.

    ``ner`` keeps a string as is and an array as its JSON text; other JSON
    values give null.  ``ner_kind`` is 'string', 'array', 'null', 'missing' or 'other'.
    """
    ner = J.field_variant(F.col("rec"), "NER")
    kind = T.json_kind(ner)
    return records.select(
        "file_path", "position",
        *[J.field_text(F.col("rec"), f).alias(f) for f in ["title", "link", "source", "site"]],
        F.when(kind.isin("string", "array"), J.field_text(F.col("rec"), "NER")).alias("ner"),
        kind.alias("ner_kind"),
    )


def with_tokens(records: DataFrame) -> DataFrame:
    """Add ``tokens``: the word set of the NER field, chosen by its JSON type."""
    return add_once(records, "tokens", T.tokenize_variant(J.field_variant(F.col("rec"), "NER")))


def usable_records(records: DataFrame) -> DataFrame:
    """Records with a non-null NER whose word set is not empty (training rows)."""
    ner = J.field_variant(F.col("rec"), "NER")
    t = with_tokens(records)
    return t.where(ner.isNotNull() & (F.size("tokens") > 0)).select(
        "file_path", "position", J.field_text(F.col("rec"), "title").alias("title"), "tokens"
    )


def require_field(records: DataFrame, key: str = "NER") -> DataFrame:
    """Fail with a clear error when no record has the key `key`."""
    if records.where(J.has_key(F.col("rec"), key)).limit(1).count() == 0:
        raise MissingFieldError(f"no record carries the field {key!r}")
    return records


def name_parts(file_path) -> tuple:
    """(stamp timestamp, file_index bigint) parsed from a batch file name, or nulls."""
    name = F.regexp_extract(file_path, r"([^/]*)$", 1)
    ok = name.rlike(BATCH_FILE_NAME)
    text = F.regexp_extract(name, BATCH_FILE_NAME, 1)

    def part(start: int, length: int):
        return F.substring(text, start, length).cast("int")

    # The stamp is a UTC wall-clock time, whatever the session's time zone; an
    # impossible date and an index beyond 64 bits give null.
    utc = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                           part(14, 2).cast("decimal(8,6)"), F.lit("UTC"))
    stamp = F.when(ok, utc)
    index = F.when(ok, F.regexp_extract(name, BATCH_FILE_NAME, 2).try_cast("bigint"))
    return stamp, index
