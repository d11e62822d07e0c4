"""Audit how quality filters work together: what each removes, in any order of them.

Five filters judge a text; the letters name the reasons to remove it:

- A: it has fewer than 50 words;
- B: fewer than 65 in 100 of its words are distinct;
- C: more than 5 in 100 of its characters are capitals A-Z;
- D: it holds one of the characters #$%&*|;
- E: a text with a smaller identifier is identical.

Texts arrive as a stream.  Its state keeps, for every different text, the smallest
identifier met and the rows that have it.  When a smaller one arrives, the rows
counted as the first of their kind are taken back and counted again as copies.
So the counters, one for each part of the corpus and combination of filters
that fail, are right after every micro-batch, in whatever order files arrive.
All orders of the filters are worked out from these counters alone.
"""

from __future__ import annotations

import hashlib
import json
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from potluck.llm.state_store import state_on_disk
from potluck.llm.workers import text_session
from potluck.session import new_work_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_COUNTER = "part string, failed int, good boolean, toxic boolean, n bigint"


def failed_alone(text: str) -> int:
    """The filters that a text fails by itself, A to D, as bits from the lowest."""
    encoded = text.encode()
    words = encoded.split()  # bytes: only ASCII white space separates
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * (len(encoded) - len(encoded.translate(None, CAPITALS))) > 5 * len(text)) << 2
            | (len(encoded.translate(None, MARKS)) < len(encoded)) << 3)


def _judged(df: DataFrame, text: str):
    text_session(df)

    @F.arrow_udf("struct<digest:binary,failed:int>")
    def of(texts: pa.Array) -> pa.Array:
        values = [value.as_py() or "" for value in texts]
        return pa.StructArray.from_arrays([pa.array([hashlib.sha256(v.encode()).digest() for v in values], pa.binary()),
                                           pa.array([failed_alone(v) for v in values], pa.int32())], ["digest", "failed"])

    return of(F.col(text))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch: its smallest identifier, who has it, and who comes later.

    A text that a third of all rows share thus reaches its state as one row a batch.
    """
    for batch in batches:
        texts: dict[bytes, dict] = {}
        for digest, failed, no_id, key, *who in zip(*(column.to_pylist() for column in batch.columns)):
            met = texts.setdefault(digest, {"failed": failed, "first": (no_id, key), "firsts": Counter(), "later": Counter()})
            if (no_id, key) < met["first"]:
                met["later"].update(met["firsts"])
                met["first"], met["firsts"] = (no_id, key), Counter()
            met["firsts" if (no_id, key) == met["first"] else "later"][tuple(who)] += 1
        rows = [(digest, t["failed"], *t["first"], *(json.dumps([[*who, n] for who, n in t[side].items()]) for side in ("firsts", "later")))
                for digest, t in texts.items()]
        columns = list(zip(*rows)) or [[]] * 6
        types = (pa.binary(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["digest", "failed", "no_id", "id", "firsts", "later"])


def _update(slot: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new rows; the state holds the first rows of every text in the slot."""
    texts = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        columns = (frame[name].tolist() for name in ("digest", "failed", "no_id", "id", "firsts", "later"))
        for digest, failed, no_id, number, new, later in zip(*columns):
            place, new = (no_id, number), json.loads(new)
            first, firsts = texts.get(digest, (None, []))
            if first is None or place < first:
                for *who, n in firsts:  # these have become copies
                    changes[failed, *who] -= n
                    changes[failed | COPY, *who] += n
                first, firsts = place, []
            for *who, n in new:
                changes[failed | COPY * (place != first), *who] += n
            for *who, n in json.loads(later):
                changes[failed | COPY, *who] += n
            texts[digest] = (first, firsts + new if place == first else firsts)
    state.update((pickle.dumps(texts),))
    rows = [(part, failed, good, toxic, n) for (failed, part, good, toxic), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "failed", "good", "toxic", "n"]).astype({"failed": "int32", "n": "int64"})


def counters(documents: DataFrame, labels: DataFrame, folder: str, key: str = "doc_id", text: str = "text", part: str = "source", slots: int = 64) -> DataFrame:
    """Read the stream `documents` to its present end; how many rows of each part fail which filters.

    Returns `part`, `failed` (bits from A, the lowest, to E), `good`, `toxic` and `n`.
    Progress, state and changes are kept in `folder`.  If it is given again, only
    documents that are new since then are read, and the counters include the old ones.
    Texts are dealt out to `slots` states, each read and written as a whole; about one
    for 1,000 different texts is a good number.  It can't change for a given folder.
    """
    spark = documents.sparkSession
    marks = labels.groupBy(F.col(key).alias("labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    labelled = new_work_dir(spark, "filter-audit-labels")
    marks.where("good or toxic").write.parquet(labelled)
    marks = spark.read.parquet(labelled)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), _judged(documents, text).alias("found"))
    known = rows.join(marks, F.col("id") == F.col("labelled"), "left").select(
        "found.digest", "found.failed", F.col("id").isNull().alias("no_id"), F.coalesce("id", F.lit(0)).alias("id"),
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    changes = (known.mapInArrow(_combined, "digest binary, failed int, no_id boolean, id bigint, firsts string, later string")
               .withColumn("slot", F.pmod(F.xxhash64("digest"), F.lit(slots))).groupBy("slot")
               .applyInPandasWithState(_update, _COUNTER, "texts binary", "append", GroupStateTimeout.NoTimeout))

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    with state_on_disk(spark):
        query = (changes.writeStream.outputMode("append").option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).foreachBatch(store).start())
        query.awaitTermination()
    stored = spark.read.schema(_COUNTER).option("basePath", f"{folder}/changes").parquet(f"{folder}/changes")
    return stored.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def by_order(counted: DataFrame) -> DataFrame:
    """What each filter removes in each order of all filters, from `counters`.

    One row per `part`, `filter_order` and `step`: rows `kept` after the step and
    `removed` by it, `redundant` (fail its filter, but were removed before),
    `unique_fails` (fail only its filter), `good_lost` and `toxic_lost` (labelled
    rows removed by it), and `shapley` (rows its filter removes at whatever step,
    summed over all orders).
    """
    steps = F.array(*[
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << FILTERS.index(order[i])).alias("own"),
                 F.lit(sum(1 << FILTERS.index(f) for f in order[:i])).alias("before"))
        for order in permutations(FILTERS) for i in range(len(order))])
    # A part has at most 32 combinations of failed filters with 4 of labels.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("counts"))
    rows = parts.select("part", "counts", F.explode(steps).alias("at")).select("part", "counts", "at.*")

    def total(where, weight=lambda c: c["n"]):
        return F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(where(c), weight(c)).otherwise(0))

    fails = lambda c: c["failed"].bitwiseAND(F.col("own")) != 0
    earlier = lambda c: c["failed"].bitwiseAND(F.col("before")) != 0
    removed = lambda c: fails(c) & ~earlier(c)
    # Among the filters that a row fails, each comes first in an equal share of the orders.
    orders = factorial(len(FILTERS))
    share = lambda c: (c["n"] * orders / F.bit_count(c["failed"])).cast("long")
    return rows.select(
        "part", "filter_order", "step", total(lambda c: ~fails(c) & ~earlier(c)).alias("kept"), total(removed).alias("removed"),
        total(lambda c: fails(c) & earlier(c)).alias("redundant"), total(lambda c: c["failed"] == F.col("own")).alias("unique_fails"),
        total(lambda c: removed(c) & c["good"]).alias("good_lost"), total(lambda c: removed(c) & c["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"))


def audit(documents: DataFrame, labels: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text", part: str = "source", slots: int = 64) -> DataFrame:
    """`by_order` for a stream of documents with their labels (`quality`, `toxic`).

    Null texts count as empty and null parts as ''.  Rows with a null key come
    after all others; neither they nor rows that share a key are copies of each
    other.  Labels repeated for a key count if one of them is 1.
    """
    return by_order(counters(documents, labels, folder or new_work_dir(documents.sparkSession, "filter-audit"), key, text, part, slots))
