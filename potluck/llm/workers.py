"""Objects that each Python worker builds once from broadcast data."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

# Whole texts are long, and a worker holds a batch of them with all that is made from it.
TEXTS_PER_BATCH = 1_000


def text_session(df: DataFrame) -> SparkSession:
    """The session of `df`, set to hand workers at most `TEXTS_PER_BATCH` rows at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return df.sparkSession


def built_once(shared: Broadcast, name: str, build: Callable[[dict], Any]) -> Any:
    """``build(shared.value)``, kept inside the worker's copy of the broadcast dict.

    A worker process unpacks a broadcast once and keeps it for later tasks, so
    tokenizers, tables and memos built from it are reused across batches and tasks.
    """
    data = shared.value
    if name not in data:
        data[name] = build(data)
    return data[name]


class Memo(dict):
    """Results of a function by argument; starts afresh after `limit` distinct arguments."""

    def __init__(self, compute: Callable[[str], Any], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def blocks(text: str, size: int = 1 << 20):
    """`text` in consecutive parts of about `size` characters, each cut before a single space.

    A cut is made only at a space with a visible character on both sides; a
    part without such a place stays whole.
    """
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut >= len(text) - 1:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]
