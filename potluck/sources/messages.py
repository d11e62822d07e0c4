"""Recipe messages: decode, quarantine and publish JSON message values.

A message row carries at least ``msg_partition``, ``msg_offset``,
``msg_ts`` and ``value`` (bytes), the shape of a topic log or of a Kafka
source after renaming ``partition``/``offset``/``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.operators.columns import add_once

KAFKA_COLUMNS = {"partition": "msg_partition", "offset": "msg_offset", "timestamp": "msg_ts"}


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of a Kafka source (batch or stream) to message columns."""
    for src, dst in KAFKA_COLUMNS.items():
        df = df.withColumnRenamed(src, dst)
    return df


def with_decoded(df: DataFrame) -> DataFrame:
    """Add ``record`` (UTF-8 text), ``parsed`` (VARIANT), ``reason`` and ``corrupt``.

    ``reason`` is null for a value that is one JSON object; otherwise the
    first of 'null', 'not_utf8', 'bad_json', 'not_object'.
    """
    d = add_once(df.withColumn("record", J.utf8_text(F.col("value"))), "parsed", J.parse_json(F.col("record")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("record").isNull(), F.lit("not_utf8"))
        .when(F.col("parsed").isNull(), F.lit("bad_json"))
        .when(~J.is_object(F.col("parsed")), F.lit("not_object"))
    )
    return d.withColumn("reason", reason).withColumn("corrupt", F.col("reason").isNotNull())


def decode_recipes(df: DataFrame, fields: list[str] = J.RECIPE_FIELDS) -> DataFrame:
    """One row per message with ``corrupt`` and each recipe field as text.

    Corrupt messages keep their row, with every field null, so ingestion
    never stops on them.
    """
    d = with_decoded(df)
    cols = [F.col("msg_partition"), F.col("msg_offset"), F.col("corrupt")]
    cols += [F.when(~F.col("corrupt"), J.field_text(F.col("parsed"), f)).alias(f) for f in fields]
    return d.select(*cols)


def quarantine(df: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason and byte length."""
    d = with_decoded(df).where(F.col("corrupt"))
    return d.select(
        "msg_partition", "msg_offset", "msg_ts", "reason",
        F.octet_length("value").cast("int").alias("raw_bytes"), "value",
    )


def encode_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``value``: one JSON object per row with `columns` as keys, nulls kept."""
    return df.withColumn("value", J.encode_json(columns))


def publish(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write unkeyed messages (a ``value`` column) to a topic or a message folder.

    With ``fmt='kafka'`` the ``options`` name the servers and the topic; any
    file format writes a message folder through Spark's commit protocol, so
    either all messages of the write land or none do.
    """
    out = df.select(F.col("value").cast("binary").alias("value"))
    writer = out.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target)
