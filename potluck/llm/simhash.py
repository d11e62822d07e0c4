"""Find near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the text's word shingles.  Texts are linked if their fingerprints
differ in at most `radius` bits.

Links are found from the middle: two fingerprints at most `radius` bits apart
have a common variant within half of that of both.  Every distinct fingerprint
therefore stands for all its variants within half the radius; equal variants
meet, and the pairs behind them are checked.  Variants are dealt out by their
first bits, so a fingerprint is shuffled once for each set of first bits that
its variants have, and the variants are written out only inside a task.  Where
many fingerprints lie close together, variants are dealt out by more bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.llm.components import connected_components
from potluck.llm.workers import blocks, text_session
from potluck.session import new_work_dir

BITS = 64
SEED = 42


def shingle_hashes(text: str, words: int, block: int = 1 << 16) -> Iterator[np.ndarray]:
    """XXH64 of all word shingles of a text, in blocks; of the whole sequence if it is shorter."""
    last: list[bytes] = []
    short = True
    for part in blocks(text):
        parts = last + part.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
        if len(parts) >= words:
            short = False
            shingles = map(b" ".join, zip(*(islice(parts, i, None) for i in range(words))))
            digests = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
            while len(found := np.fromiter(islice(digests, block), np.uint64)):
                yield found
            last = parts[len(parts) - words + 1 :]
        else:
            last = parts
    if short and last:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64)


def fingerprint(text: str, words: int) -> int:
    """The fingerprint of a text; 0 if it has no words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, words):
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add the fingerprint of each text as column `fingerprint` (a signed 64-bit number); null counts as empty."""
    text_session(df)

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    return df.withColumn("fingerprint", of(F.col(text)))


def flips(width: int, most: int) -> np.ndarray:
    """All numbers of `width` bits with at most `most` bits set, fewest first."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)], np.uint64)


def _deal(rows: DataFrame, bits: int, more: int, half: int) -> DataFrame:
    """Deal rows (`bucket`, `fingerprint`, `left`) whose buckets have `bits` first bits out by `more` bits further.

    `left` is the number of bits that variants may still flip in what follows.
    """
    masks = F.array(*[F.struct(F.lit(int(m)).alias("mask"), F.lit(int(m).bit_count()).alias("flipped")) for m in flips(more, half)])
    own = F.shiftrightunsigned("fingerprint", BITS - bits - more).bitwiseAND(F.lit((1 << more) - 1))
    usable = F.filter(masks, lambda m: m["flipped"] <= F.col("left"))
    dealt = rows.withColumn("own", own).withColumn("m", F.explode(usable))
    return dealt.select(
        (F.shiftleft("bucket", more)).bitwiseOR(F.col("own").bitwiseXOR(F.col("m.mask"))).alias("bucket"),
        "fingerprint", (F.col("left") - F.col("m.flipped")).alias("left"))


def _links_in_bucket(bits: int, radius: int):
    """Function from the rows of one bucket to checked links between their fingerprints."""
    half = (radius + 1) // 2

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["left", "fingerprint"])
        prints, left = rows["fingerprint"].to_numpy().view(np.uint64), rows["left"].to_numpy()
        low = np.uint64((1 << (BITS - bits)) - 1)
        variants, owners, flipped = [], [], []
        for n in range(half + 1):
            own = np.flatnonzero(left == n)
            if len(own):
                masks = flips(BITS - bits, n)
                variants.append(((prints[own] & low)[:, None] ^ masks).ravel())
                owners.append(np.repeat(own, len(masks)))
                if radius % 2:
                    flipped.append(np.tile((half - n + np.bitwise_count(masks)).astype(np.uint8), len(own)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.lexsort((np.concatenate(flipped), variants)) if radius % 2 else np.argsort(variants, kind="stable")
        variants, owners = variants[order], owners[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        if radius % 2:
            # Two that both flip (radius + 1) / 2 bits can be too far apart, but all are within the
            # radius of one that flips fewer.  So each is linked to the one that flips the fewest.
            first = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
            nearest = first[np.searchsorted(first, same + 1, side="right") - 1]
            close = np.concatenate(flipped)[order][nearest] < half
            a, b = owners[nearest[close]], owners[same[close] + 1]
        else:
            # Those behind one variant are all within the radius of each other, so a chain links them.
            a, b = owners[same], owners[same + 1]
        pairs = np.unique(np.minimum(a, b).astype(np.int64) * len(prints) + np.maximum(a, b))
        a, b = prints[pairs // len(prints)], prints[pairs % len(prints)]
        if bits:  # pairs with the same first bits meet in their own bucket; leave them out elsewhere
            first_a, first_b = a >> np.uint64(BITS - bits), b >> np.uint64(BITS - bits)
            elsewhere = (first_a == first_b) & (first_a != np.uint64(rows["bucket"].iloc[0] & ((1 << bits) - 1)))
            a, b = a[~elsewhere], b[~elsewhere]
        near = np.bitwise_count(a ^ b) <= radius
        return pd.DataFrame({"a": a[near].view(np.int64), "b": b[near].view(np.int64)})

    return links


def near_fingerprints(prints: DataFrame, radius: int = 4, bucket_prints: int = 2_000, bucket_variants: int = 20_000_000) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints at most `radius` bits apart.

    Not every pair is listed, but any two such fingerprints are connected.
    Buckets hold about `bucket_prints` fingerprints of their own; those with more
    than `bucket_variants` variants are dealt out by further bits, until a bucket
    is a single variant, around which only a fixed number of fingerprints exists.
    """
    half = (radius + 1) // 2
    number = prints.count()
    bits = min(24, max(4, math.ceil(math.log2(max(number, 1) / bucket_prints + 1))))
    rows = _deal(prints.select(F.lit(0).cast("long").alias("bucket"), "fingerprint", F.lit(half).alias("left")), 0, bits, half)
    found = None
    while True:
        more = min(12, BITS - bits)
        sizes = F.element_at(F.array(*[F.lit(len(flips(BITS - bits, n))) for n in range(half + 1)]), F.col("left") + 1)
        large = rows.groupBy("bucket").agg(F.sum(sizes).alias("variants")).where(F.col("variants") > bucket_variants).select("bucket")
        last = not more or large.isEmpty()
        here = rows if last else rows.join(large, "bucket", "left_anti")
        links = here.groupBy("bucket").applyInPandas(_links_in_bucket(bits, radius), "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        rows = _deal(rows.join(large, "bucket", "left_semi"), bits, more, half)
        bits += more


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of `df`: `key`, `fingerprint` and `component_id`.

    `component_id` is the smallest key among the texts that can be reached
    through links, the text itself included.  Texts without words share the
    fingerprint 0.  Rows with a null key get their group's smallest key, or null
    if it has none.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "simhash")
    with_fingerprints(df.select(key, text), text, words).select(key, "fingerprint").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    texts.groupBy("fingerprint").agg(F.min(key).alias("first")).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    nodes = connected_components(near_fingerprints(prints.select("fingerprint"), radius))
    linked = prints.join(nodes, F.col("fingerprint") == F.col("node"), "left")
    groups = linked.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return texts.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
