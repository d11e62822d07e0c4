"""Find near-duplicate texts by the Jaccard similarity of their word shingles.

Each text's set of shingles is described by the minima of many universal hash
functions; two sets agree in a minimum with a probability equal to their
similarity.  The minima are cut into bands, and texts with equal bands share a
bucket.  At a similarity of 0.8, a pair shares at least three of 48 bands of 5
minima, but for 1.5 pairs in a million.  Each text therefore leaves its two most
crowded buckets: of three that a pair shares, the least crowded remains to both.
So texts that only have a common passage don't meet in the buckets it fills.

Within a bucket, a few texts at a time are compared with all others, first by
their signatures and by small bitmaps of their sets, then by their whole sets.
Bits that differ stand for shingles that differ, so the bitmaps rule out most
pairs that are only a little too far apart, and never a similar one.  Texts that
are already connected aren't compared, so a large group of copies costs a few
comparisons a text.  A bucket is done once its remaining texts are connected.  No
pair is left out.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from potluck.llm.components import connected_components
from potluck.llm.workers import Memo, blocks, text_session
from potluck.session import new_work_dir

BANDS, ROWS = 48, 5
SPARE = 2  # buckets that each text leaves
SIGNED = 128  # minima in a signature
MAPPED = 1024  # bits in the bitmap of a set
SEED = 42
MIX = np.uint64(0x9E3779B97F4A7C15)
_word_hash = Memo(lambda word: xxhash.xxh64_intdigest(word, SEED), 100_000)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; of the whole sequence if it is shorter.

    Words are separated by ASCII white space, and only A-Z are lower-cased.
    """
    found, last, short = [], np.empty(0, np.uint64), True
    for part in blocks(text or ""):
        parts = part.encode().lower().split()
        hashes = np.concatenate([last, np.fromiter(map(_word_hash.__getitem__, parts), np.uint64, len(parts))])
        if len(hashes) >= words:
            short = False
            found.append(np.unique(_combined([hashes[i : len(hashes) - words + 1 + i] for i in range(words)])))
            last = hashes[len(hashes) - words + 1 :]
        else:
            last = hashes
    if short:
        return _combined([last[i : i + 1] for i in range(len(last))]) if len(last) else last
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def _combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for the words at the same place of all `parts`, in their order."""
    start = np.full(len(parts[0]), len(parts), np.uint64)
    mixed = reduce(lambda value, part: (value ^ (value >> np.uint64(29))) * MIX + part, parts, start)
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray, block: int = 256) -> np.ndarray:
    """The smallest value over all shingles of each universal hash function: factor (odd) times shingle plus offset."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), block):
        np.minimum(least, (shingles[at : at + block, None] * factors + offsets).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def with_signatures(df: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add `found`: number of shingles, digest of the whole set, band hashes, and the signature (two bits of each minimum)."""
    text_session(df)

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,bands:array<bigint>,signature:array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        factors, offsets = np.random.default_rng(SEED).integers(0, 1 << 64, (2, BANDS * ROWS), np.uint64)
        factors |= np.uint64(1)
        sizes, digests, bands, signatures = [], [], [], []
        for value in texts:
            shingles = shingle_set(value.as_py(), words)
            least = minima(shingles, factors, offsets)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            rows = least.reshape(BANDS, ROWS).astype(np.uint64).T
            bands.append((_combined([*rows, np.arange(BANDS, dtype=np.uint64)])).view(np.int64) if len(shingles) else None)
            signatures.append(((least[:SIGNED] & 3).astype(np.uint64).reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
            ["n_shingles", "digest", "bands", "signature"])

    return df.withColumn("found", of(F.col(text)))


def _differing(a: Column, b: Column, bits: int) -> Column:
    """In how many of their `bits` bits two arrays of integers differ."""
    return reduce(Column.__add__, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(bits // 64)])


def most_differing(percent: int, deviations: float = 5.5) -> int:
    """Bits in which signatures of sets at this similarity differ at most, but for one pair in ten million.

    Minima that differ do so in one of their two bits on average.
    """
    apart = 1 - percent / 100
    return int(SIGNED * apart + deviations * (SIGNED * (1.5 * apart - apart**2)) ** 0.5)


@F.arrow_udf(LongType())
def _in_both(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), assume_unique=True))
                     for x, y in zip(a, b)], pa.int64())


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """`MAPPED` bits, of which each shingle sets one; two bitmaps differ in no more bits than their sets in shingles."""
    bits = np.zeros(MAPPED, np.uint8)
    bits[shingles % np.uint64(MAPPED)] = 1
    return np.packbits(bits).view(np.int64)


def _shingle_sets(df: DataFrame, text: str, words: int) -> Column:
    @F.arrow_udf("struct<shingles:binary,bitmap:array<bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(value.as_py(), words) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([bitmap(s) for s in sets], pa.list_(pa.int64()))], ["shingles", "bitmap"])

    return of(F.col(text))


def _only(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of `df` whose `node` is in `nodes`.

    Texts and shingle sets are too large to shuffle for this, so `nodes` is
    broadcast as bitmaps, with about one bit for each text.
    """
    part, place = F.bitmap_bucket_number("node"), F.bitmap_bit_position("node")
    maps = nodes.select(part.alias("part"), place.alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(maps), part == F.col("part")).where(F.getbit(byte, (place % 8).cast("int")) == 1).select(df.columns)


def _least_crowded(placed: DataFrame) -> DataFrame:
    """Rows (`node`, `bucket`) without buckets of one text and without each text's `SPARE` most crowded ones.

    Equally crowded buckets are ordered by their hash, in the same way for all texts.
    """
    dealt = placed.select("node", "bucket").repartition("bucket")  # one shuffle for both the sizes and the join
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    ordered = dealt.join(sizes, "bucket").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "bucket"))).alias("buckets"))
    kept = F.slice("buckets", F.lit(1), F.greatest(F.size("buckets") - SPARE, F.lit(0)))
    return ordered.select("node", F.explode(kept.getField("bucket")).alias("bucket"))


def _merged(links: DataFrame) -> DataFrame:
    """New names (`merged`) of linked parts (`component`): those of their smallest neighbours' smallest neighbours.

    Parts with one name are connected, though connected parts may need more
    turns to get one name.
    """
    both = links.select("part_a", "part_b").unionByName(links.select(F.col("part_b").alias("part_a"), F.col("part_a").alias("part_b")))
    least = both.groupBy("part_a").agg(F.least(F.min("part_b"), F.col("part_a")).alias("next"))
    after = least.select(F.col("part_a").alias("next"), F.col("next").alias("after"))
    return least.join(after, "next").select(F.col("part_a").alias("component"), F.col("after").alias("merged"))


def _links(members: DataFrame, sets: DataFrame, percent: int, folder: str, first_turn: int) -> DataFrame:
    """Links (`a`, `b`) that connect all sets (`node`) that share a `bucket` and are similar enough.

    In the first turn up to `first_turn` members of every bucket are compared
    with the rest of it, in the next ones 16, then 64, then 256 times as many as in
    the one before, as most links are found early.  Only texts outside a bucket's
    largest component have a turn, and whoever has had one leaves the bucket.
    """
    spark = members.sparkSession
    members, links, turn, slots = members.withColumn("component", F.col("node")), None, 0, first_turn

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}-{turn}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}-{turn}")

    while True:
        sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        unsettled = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all"))
                     .where("all > most.n").select("bucket", F.col("most.component").alias("largest"), (F.col("all") - F.col("most.n")).alias("others")))
        members = stored(members.join(unsettled, "bucket"), "members")
        if members.isEmpty():
            return links
        slot = F.when(F.col("others") <= slots, F.col("node")).otherwise(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(slots))).alias("slot")
        asking = stored(members.where("component <> largest").groupBy("bucket", slot)
                        .agg(F.min(F.struct("node", "component")).alias("p")).select("bucket", "p.*"), "asking")
        sketches = _only(sets, members).select("node", "n_shingles", "signature", "bitmap")
        x, p = members.join(sketches, "node").alias("x"), asking.join(sketches, "node").alias("p")
        apart = _differing(F.col("x.bitmap"), F.col("p.bitmap"), MAPPED) * (100 + percent)
        alike = x.join(p, F.expr("x.bucket = p.bucket and x.component <> p.component")
                       & (_differing(F.col("x.signature"), F.col("p.signature"), 2 * SIGNED) <= most_differing(percent))
                       & (apart <= (F.col("x.n_shingles") + F.col("p.n_shingles")) * (100 - percent)))
        x, p = F.struct("x.node", "x.component"), F.struct("p.node", "p.component")
        pairs = stored(alike.select(F.least(x, p).alias("a"), F.greatest(x, p).alias("b")).distinct().select(
            F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.component").alias("part_a"), F.col("b.component").alias("part_b")), "pairs")
        in_a, in_b = (_only(sets, pairs.select(F.col(side).alias("node"))).select(F.col("node").alias(side), F.col("shingles").alias(f"in_{side}"))
                      for side in "ab")
        both = pairs.join(in_a, "a").join(in_b, "b").withColumn("shared", _in_both(F.col("in_a"), F.col("in_b")))
        total = (F.octet_length("in_a") + F.octet_length("in_b")) / 8 - F.col("shared")
        found = stored(both.where(F.col("shared") * 100 >= total * percent).select("a", "b", "part_a", "part_b"), "links")
        links = found.select("a", "b") if links is None else links.unionByName(found.select("a", "b"))
        left = members.join(asking.select("bucket", "node"), ["bucket", "node"], "left_anti").drop("largest", "others")
        members = left.join(_merged(found), "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")
        turn, slots = turn + 1, slots * 4 ** (turn + 2)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, first_turn: int = 1) -> DataFrame:
    """One row per row of `df`: `key`, `n_shingles`, `component_id` and `kept`.

    Texts are linked if at least `percent` of the distinct shingles in either
    are in both.  `component_id` is the smallest key that can be reached through
    links, the text's own included; rows with that key are kept.  A text with
    fewer than `words` words has one shingle, the whole sequence.  Texts that are
    null or have no words are linked with nothing.  A row with a null key gets
    its group's smallest key, or null if the group has none.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "minhash")
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).withColumn("row", F.monotonically_increasing_id())
    with_signatures(rows, "text", words).select("id", "row", "text", "found.*").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # Texts with equal sets are one node, named after one of their rows.
    texts.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"), F.min("row").alias("node")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    named = texts.withColumnRenamed("row", "node")
    placed = _only(named.select("node", "bands"), nodes).select("node", F.explode("bands").alias("bucket"))
    _least_crowded(placed).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    candidates = _only(named, members)
    candidates.select("node", "n_shingles", "signature", _shingle_sets(candidates, "text", words).alias("set")).select(
        "node", "n_shingles", "signature", "set.*").write.parquet(f"{folder}/sets")
    links = _links(members, spark.read.parquet(f"{folder}/sets"), percent, folder, first_turn)

    groups = nodes.withColumn("component", F.col("node")) if links is None else (
        nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    named = groups.join(smallest, "component").select("digest", "smallest")
    return texts.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
