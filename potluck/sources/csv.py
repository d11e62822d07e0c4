"""Recipe CSV files: fields may hold commas, doubled quotes and newlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reader and writer options for RFC-4180 style CSV: a quote inside a quoted
# field is doubled, a field may span lines, and white space is kept as is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_recipe_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a UTF-8 CSV with a header as string columns named by the header.

    Empty fields come back as empty strings.  ``multi_line`` keeps quoted
    newlines inside one field; it makes each file one split, so large inputs
    should be many files, or single-line files read with ``multi_line=False``.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def write_recipe_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, quoting where needed and keeping white space."""
    out = df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    out.write.options(**CSV_OPTIONS).option("quoteAll", "false").mode("errorifexists").csv(path)
