"""Pack tokenized documents into fixed-length training sequences.

Shortest-pack-first packing works on the histogram of piece lengths, never on
the pieces: lengths are placed from the longest down, each into the pack with
the most room, and only counts of packing patterns are kept.  The patterns are
then joined back to the pieces by each piece's rank among those of its length.

A document longer than a sequence is cut into full sequences and a rest.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from potluck.llm.byte_bpe import text_encoder
from potluck.llm.workers import built_once, text_session
from potluck.session import new_work_dir

PIECE = "array<struct<start:bigint,length:bigint,doc_tokens:bigint,token_ids:binary>>"


def token_pieces(df: DataFrame, tokenizer: dict, text: str = "text", end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """One row per piece of at most `max_length` tokens of each text, `end_id` being added to every text.

    Keeps the other columns (not `text`) and adds `start`, `length`,
    `doc_tokens` and `token_ids`, consecutive little-endian 32-bit ids.  A null
    or empty text has one piece, the end id alone.
    """
    shared = text_session(df).sparkContext.broadcast(tokenizer)

    @F.arrow_udf(PIECE)
    def cut(texts: pa.Array) -> pa.Array:
        encode = built_once(shared, "text_encoder", text_encoder)
        starts, lengths, totals, ids, ends = [], [], [], [], [0]
        for text in texts:
            data = encode(text.as_py() or "") + end_id.to_bytes(4, "little")
            total = len(data) // 4
            for start in range(0, total, max_length):
                ids.append(data[4 * start : 4 * (start + max_length)])
                starts.append(start)
                lengths.append(len(ids[-1]) // 4)
                totals.append(total)
            ends.append(len(ids))
        long = pa.int64()
        fields = [pa.array(starts, long), pa.array(lengths, long), pa.array(totals, long), pa.array(ids, pa.binary())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "doc_tokens", "token_ids"]))

    names = ["start", "length", "doc_tokens", "token_ids"]
    kept = [c for c in df.columns if c not in [text, *names]]
    pieces = df.select(*kept, F.explode(cut(F.col(text))).alias("__piece"))
    return pieces.select(*kept, *[F.col(f"__piece.{n}").alias(n) for n in names])


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[tuple[int, dict[int, int]]]:
    """Packing patterns for a histogram of lengths: (number of packs, {length: pieces of it in each pack}).

    Every step either uses up a length or a pattern, so there are at most two
    patterns for each length, whatever the counts.  Packs that are not even half
    full in the end are put together.
    """
    packs: list[tuple[int, int, int, dict[int, int]]] = []  # minus the room left, serial number, packs, pattern
    serial = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            serial += 1
            if not packs or -packs[0][0] < length:
                heapq.heappush(packs, (length - max_length, serial, left, {length: 1}))
                break
            room, number, count, pattern = heapq.heappop(packs)
            if count > left:
                heapq.heappush(packs, (room, number, count - left, pattern))
            used = min(count, left)
            left -= used
            heapq.heappush(packs, (room + length, serial, used, pattern | {length: pattern.get(length, 0) + 1}))
    while packs and -packs[0][0] * 2 >= max_length:
        room, number, count, pattern = heapq.heappop(packs)
        fill = max_length + room
        copies = min(count, max_length // fill)
        if copies > 1:
            parts = [(count // copies, {n: c * copies for n, c in pattern.items()}), (1, {n: c * (count % copies) for n, c in pattern.items()})]
            rest = parts[: 1 + (count % copies > 0)]
        elif packs and -packs[0][0] >= fill:
            room, _, others, other = heapq.heappop(packs)
            rest = [(1, {n: pattern.get(n, 0) + other.get(n, 0) for n in pattern | other}), (others - 1, other)][: 1 + (others > 1)]
        else:
            heapq.heappush(packs, (room, number, count, pattern))
            break
        for number_of_packs, joined in rest:
            serial += 1
            heapq.heappush(packs, (sum(n * c for n, c in joined.items()) - max_length, serial, number_of_packs, joined))
    return [(count, pattern) for _, _, count, pattern in sorted(packs, key=lambda p: p[1])]


def slots(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by rank.

    Rows of (length, first rank, end rank, pieces of this length in a sequence,
    first sequence, offset in the sequence).
    """
    rows, ranks, sequence = [], {}, 0
    for count, pattern in patterns:
        offset = 0
        for length, copies in pattern.items():
            first = ranks.get(length, 0)
            ranks[length] = first + copies * count
            rows.append((length, first, ranks[length], copies, sequence, offset))
            offset += copies * length
        sequence += count
    return rows


def place(pieces: DataFrame, order: list[str | Column], max_length: int = 2048, bucket_rows: int = 100_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` of 1 to `max_length`.

    `order` makes the ranking repeatable; rows that tie in it are interchangeable.
    The pieces are first written to the shared work folder, then counted and
    ranked from there.  Ranks are counted in buckets of about `bucket_rows` rows,
    so a length that most pieces have is spread over many tasks.  The table of
    slots has at most two patterns for each length, each of at most
    sqrt(2 * max_length) different lengths, whatever the input, and is broadcast.
    """
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "packing")
    pieces.write.parquet(folder)
    stored = spark.read.schema(pieces.schema).parquet(folder)
    histogram = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    buckets = 1 + sum(histogram.values()) // bucket_rows
    table = spark.createDataFrame(
        slots(shortest_pack_first(histogram, max_length)),
        "slot_length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint",
    )
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("__bucket")
    counts = stored.groupBy("length", bucket).agg(F.count("*").alias("__rows"))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy(*order)
    ranked = (stored.select("*", bucket).withColumn("__rank", F.row_number().over(within) - 1)
              .join(counts, ["length", "__bucket"]).withColumn("__rank", F.col("__rank") + F.col("__before")))
    inside = F.col("__rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(table), (F.col("length") == F.col("slot_length")) & (inside >= 0) & (F.col("__rank") < F.col("end_rank")))
    return placed.select(
        *[F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("first_sequence") + F.floor(inside / F.col("copies"))).cast("bigint").alias("sequence_id"),
        (F.col("first_offset") + F.pmod(inside, F.col("copies")) * F.col("length")).cast("bigint").alias("offset"),
    )


def sequences(placed: DataFrame, key: str = "doc_id", max_length: int = 2048, pad_id: int = 0) -> DataFrame:
    """One row per packed sequence: `sequence_id`, `token_ids` padded to `max_length`, and its `pieces` (key, start, length, offset)."""
    shape = f"sequence_id bigint, token_ids array<int>, pieces array<struct<{key}:{placed.schema[key].dataType.simpleString()},start:bigint,length:bigint,offset:bigint>>"
    grouped = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", key, "start", "length", "token_ids"))).alias("parts"))

    @F.arrow_udf("array<int>")
    def joined(parts: pa.Array) -> pa.Array:
        rows = []
        for sequence in parts.to_pylist():
            ids = np.full(max_length, pad_id, "<i4")
            data = np.frombuffer(b"".join(p["token_ids"] for p in sequence), "<i4")
            ids[: len(data)] = data
            rows.append(ids)
        return pa.array(rows, pa.list_(pa.int32()))

    pieces = F.transform("parts", lambda p: F.struct(p[key].alias(key), p["start"].alias("start"), p["length"].alias("length"), p["offset"].alias("offset")))
    return grouped.select("sequence_id", joined("parts").alias("token_ids"), pieces.alias("pieces")).to(_schema(shape))


def _schema(ddl: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl)
