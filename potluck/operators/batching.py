"""Count-or-age batching of ordered records, per key, on tables.

Records of one key (a topic partition) are numbered into consecutive
batches.  A batch closes at the record that makes it `max_records` long,
or at the first record whose timestamp is at least `max_age` after the
clock start; that record belongs to the batch it closes.  The clock starts
at the key's first record and restarts at each closing record's timestamp.
Idle time closes nothing by itself, and the key's last batch may stay open.

Where a batch starts depends on where the previous one closed, so the rule
is sequential within a key.  To keep one large key from landing in one
task, the key's records are cut into chunks of `chunk_rows` consecutive
records, each extended by the `max_records` records that follow it and the
one record before it.  A batch that starts inside chunk c ends at most
`max_records - 1` records later, so chunk c's first batch starts at one of
its first `max_records` records, its "entry" (which lies past the chunk's
end when chunks are shorter than a batch).  Work is done in three steps:

1. every chunk, alone, follows the batches from each possible entry and
   records where they leave the chunk (the next chunk's entry) and how many
   batches they start (a small transition table per chunk);
2. the transition tables are composed as a prefix scan over chunk number
   (Hillis-Steele doubling: log2(chunks) joins of the small table), which
   gives each chunk's true entry and the number of batches before it;
3. every chunk, alone, labels the records of the batches that start in it.

No step holds more than one chunk of one key in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_RECORDS = 100
MAX_AGE_SECONDS = 30
CHUNK_ROWS = 200_000
POSITION_BLOCK = 1 << 20      # offsets per block when numbering records densely


def dense_positions(df: DataFrame, key: str, order: str, block: int = POSITION_BLOCK) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each record within its key, by `order`.

    Ranks are built from per-block counts (a small table), a running sum over
    blocks, and a row number within each block, so no window spans a key.
    `order` must be an integer unique within the key.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    counts = b.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_blk_start"))
    within = Window.partitionBy(key, "_blk").orderBy(order)
    return (
        b.join(starts, [key, "_blk"])
        .withColumn("_pos", F.col("_blk_start") + F.row_number().over(within) - 1)
        .drop("_blk", "_blk_start")
    )


def _chunk_members(pos, chunk_rows: int, max_records: int):
    """Chunks a record belongs to: its own, the one it trails as a halo, the one it leads."""
    own = F.floor(pos / F.lit(chunk_rows)).cast("bigint")
    lo = F.greatest(F.lit(0).cast("bigint"), F.floor((pos - F.lit(max_records)) / F.lit(chunk_rows)).cast("bigint"))
    hi = own - 1
    trailing = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    leading = F.when(((pos + 1) % chunk_rows) == 0, F.array(own + 1)).otherwise(F.array().cast("array<bigint>"))
    return F.array_union(F.array(own), F.array_union(trailing, leading))


class _Chunk:
    """The records one chunk can see, with the closing rule."""

    def __init__(self, pdf: pd.DataFrame, chunk: int, chunk_rows: int, max_records: int, max_age_us: int):
        pdf = pdf.sort_values("_pos")
        self.pos = pdf["_pos"].to_numpy(np.int64)
        self.ts = pdf["_ts"].to_numpy(np.int64)
        self.order = pdf["_ord"].to_numpy(np.int64)
        self.first = int(self.pos[0])
        self.last = int(self.pos[-1])
        self.base = chunk * chunk_rows
        self.end = self.base + chunk_rows
        self.max_records = max_records
        self.max_age_us = max_age_us

    def close(self, s: int):
        """(closing position or None if the key ends first, reason)."""
        i = s - self.first
        t0 = self.ts[i - 1] if s > 0 else self.ts[i]
        stop = min(i + self.max_records, len(self.ts))
        hits = np.flatnonzero(self.ts[i:stop] - t0 >= self.max_age_us)
        age_j = s + int(hits[0]) if len(hits) else None
        count_j = s + self.max_records - 1
        if count_j > self.last:
            count_j = None
        if count_j is not None and (age_j is None or count_j <= age_j):
            return count_j, "count"
        if age_j is not None:
            return age_j, "age"
        return None, None


def _transitions(chunk_rows: int, max_records: int, max_age_us: int):
    def run(key, pdf):
        k, chunk = key
        ch = _Chunk(pdf, int(chunk), chunk_rows, max_records, max_age_us)
        known: dict[int, tuple[int, int]] = {}
        exits = np.full(max_records, -1, dtype=np.int64)
        counts = np.zeros(max_records, dtype=np.int64)
        for e in range(max_records):
            s0 = ch.base + e
            if s0 >= ch.end:
                # Chunks shorter than a batch: no batch starts here, pass the entry on.
                exits[e] = s0 - ch.end
                continue
            if s0 > ch.last:
                break
            path = []
            s = s0
            exit_entry, rem = -1, 0
            while True:
                if s >= ch.end:
                    exit_entry = s - ch.end
                    break
                if s > ch.last:
                    break
                if s in known:
                    exit_entry, rem = known[s]
                    break
                path.append(s)
                j, _ = ch.close(s)
                if j is None:
                    break
                s = j + 1
            for st in reversed(path):
                rem += 1
                known[st] = (exit_entry, rem)
            exits[e], counts[e] = known[s0]
        return pd.DataFrame({"_key": [k], "_chunk": [int(chunk)],
                             "_f": [exits.tolist()], "_g": [counts.tolist()]})
    return run


def _labels(chunk_rows: int, max_records: int, max_age_us: int):
    def run(key, pdf):
        k, chunk = key
        ch = _Chunk(pdf, int(chunk), chunk_rows, max_records, max_age_us)
        entry = int(pdf["_entry"].iloc[0])
        index = int(pdf["_before"].iloc[0])
        out_ord, out_idx, out_reason, out_closes = [], [], [], []
        s = ch.base + entry
        while s < ch.end and s <= ch.last:
            index += 1
            j, reason = ch.close(s)
            stop = ch.last if j is None else j
            i0, i1 = s - ch.first, stop - ch.first
            n = i1 - i0 + 1
            out_ord.extend(ch.order[i0:i1 + 1].tolist())
            out_idx.extend([index] * n)
            out_reason.extend([reason] * n)
            out_closes.extend([False] * (n - 1) + [j is not None])
            if j is None:
                break
            s = j + 1
        n_out = len(out_ord)
        return pd.DataFrame({
            "_key": pd.Series([k] * n_out, dtype="int64" if isinstance(k, (int, np.integer)) else "object"),
            "_ord": pd.Series(out_ord, dtype="int64"),
            "batch_index": pd.Series(out_idx, dtype="int64"),
            "close_reason": pd.Series(out_reason, dtype="object"),
            "closes": pd.Series(out_closes, dtype="bool"),
        })
    return run


def _prefix_compose(trans: DataFrame, max_chunks: int, led: DataFrame) -> DataFrame:
    """Compose chunk transitions from chunk 0: (key, chunk, entry, before) per chunk.

    Keys start at entry 0, those in `led` at entry 1.
    """
    cur = trans
    d = 1
    while d < max_chunks:
        prev = cur.select("_key", (F.col("_chunk") + d).alias("_chunk"),
                          F.col("_f").alias("_pf"), F.col("_g").alias("_pg"))
        nxt = cur.join(prev, ["_key", "_chunk"], "left").select(
            "_key", "_chunk",
            F.when(F.col("_pf").isNull(), F.col("_f")).otherwise(
                F.transform("_pf", lambda x: F.when(x < 0, F.lit(-1).cast("bigint"))
                            .otherwise(F.element_at(F.col("_f"), (x + 1).cast("int"))))).alias("_f"),
            F.when(F.col("_pf").isNull(), F.col("_g")).otherwise(
                F.transform("_pf", lambda x, i: F.element_at(F.col("_pg"), i + 1) + F.when(x < 0, F.lit(0))
                            .otherwise(F.element_at(F.col("_g"), (x + 1).cast("int"))))).alias("_g"),
        )
        # Each round reads the previous one twice; a checkpoint keeps the
        # lineage, and so the recomputation after a lost executor, linear.
        cur = nxt.checkpoint(eager=True)
        d *= 2
    start = F.coalesce("_led", F.lit(0))
    later = cur.join(led, "_key", "left").select(
        "_key", (F.col("_chunk") + 1).alias("_chunk"), F.element_at("_f", start + 1).alias("_entry"), F.element_at("_g", start + 1).alias("_before"))
    first = trans.where(F.col("_chunk") == 0).join(led, "_key", "left").select(
        "_key", "_chunk", start.cast("bigint").alias("_entry"), F.lit(0).cast("bigint").alias("_before"))
    return first.unionByName(later.where(F.col("_entry") >= 0))


def count_or_age_batches(df: DataFrame, key: str, order: str, ts: str,
                         max_records: int = MAX_RECORDS, max_age_seconds: float = MAX_AGE_SECONDS,
                         chunk_rows: int = CHUNK_ROWS, led: str | None = None) -> DataFrame:
    """Label each record with its batch: (key, order, batch_index, close_reason, closes).

    ``close_reason`` is 'count', 'age', or null for a key's open last batch;
    ``closes`` marks the record that closed its batch.  `order` must be an
    integer unique within the key; batches are numbered from 1 per key.

    To go on after earlier records, pass the record that closed a key's last
    batch as the key's first one, marked true in the boolean column `led`: the
    clock starts at its timestamp, and it gets no label itself.  If batches hold
    one record each, it isn't needed and not allowed.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    max_age_us = int(round(max_age_seconds * 1_000_000))
    base = df.select(F.col(key).alias("_key"), F.col(order).cast("bigint").alias("_ord"),
                     F.unix_micros(F.col(ts).cast("timestamp")).alias("_ts"), (F.col(led) if led else F.lit(False)).alias("_leads"))
    # Both passes read the numbered records; a checkpoint computes them once
    # and keeps them through the loss of an executor.
    pos = dense_positions(base, "_key", "_ord").checkpoint(eager=True)
    leaders = pos.where("_leads").select("_key", F.lit(1).alias("_led"))
    halo = pos.drop("_leads").select("*", F.explode(_chunk_members(F.col("_pos"), chunk_rows, max_records)).alias("_chunk"))
    key_type = df.schema[key].dataType.simpleString()
    trans = halo.groupBy("_key", "_chunk").applyInPandas(
        _transitions(chunk_rows, max_records, max_age_us),
        f"_key {key_type}, _chunk bigint, _f array<bigint>, _g array<bigint>")
    trans = trans.checkpoint(eager=True)
    max_chunks = trans.groupBy("_key").count().agg(F.max("count")).first()[0] or 0
    entries = _prefix_compose(trans, int(max_chunks), leaders)
    labelled = halo.join(entries, ["_key", "_chunk"]).groupBy("_key", "_chunk").applyInPandas(
        _labels(chunk_rows, max_records, max_age_us),
        f"_key {key_type}, _ord bigint, batch_index bigint, close_reason string, closes boolean")
    return labelled.select(F.col("_key").alias(key), F.col("_ord").alias(order),
                           "batch_index", "close_reason", "closes")
