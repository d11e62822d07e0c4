"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of 64 bits is cut into segments, each with an index from its value to
the codes that have it.  A query looks up its own segment values, then all
values one bit away, then two, and so on, one segment after another.  Once
segments 0 to j have been searched up to radius r, and the others up to r - 1,
every code within ``segments * r + j`` bits has been met; the search stops when
k checked distances lie within that.

Codes are dealt out in shards and queries in blocks; a task searches one shard
for one block, and the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from potluck.llm.simhash import flips

BITS = 64
SEED = 42


def with_codes(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add a code of 64 signs for each vector as `code` (a signed 64-bit number).

    Up to 64 numbers give their own signs; missing, null and NaN numbers count as
    not positive.  Of a longer vector the signs of 64 fixed random projections are
    taken, to which all its numbers add; null and NaN numbers add nothing.  A null
    vector has a null code.
    """
    @F.arrow_udf("long")
    def codes(vectors: pa.Array) -> pa.Array:
        signs = np.zeros((len(vectors), BITS), bool)
        rows = vectors.to_pylist()
        widest = max((len(v) for v in rows if v), default=0)
        # Filled row by row, so a number's weights don't depend on the widest vector.
        weights = np.random.default_rng(SEED).standard_normal((widest, BITS)) if widest > BITS else None
        for i, v in enumerate(rows):
            if v and len(v) > BITS:
                signs[i] = np.nan_to_num(np.array(v, np.float64), posinf=1e300, neginf=-1e300) @ weights[: len(v)] > 0
                continue
            for j, x in enumerate(v or ()):
                signs[i, j] = x is not None and x > 0
        found = np.packbits(signs, axis=1, bitorder="little").view("<i8").ravel()
        return pa.array(found, mask=vectors.is_null().to_numpy(zero_copy_only=False))

    return df.withColumn("code", codes(F.col(vector)))


class SegmentIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray, segments: int):
        self.codes, self.segments, self.width = codes, segments, BITS // segments
        self.orders, self.starts = [], []
        for s in range(segments):
            values = self.values(codes, s)
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << self.width))]))

    def values(self, codes: np.ndarray, segment: int) -> np.ndarray:
        return ((codes >> np.uint64(segment * self.width)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes as near as the k-th nearest, or of all codes if there are fewer."""
        met = np.zeros(len(self.codes), bool)
        found, distances = [np.empty(0, np.int64)], [np.empty(0, np.uint8)]
        own = [int(self.values(np.array([query]), s)[0]) for s in range(self.segments)]
        for radius, flipped in enumerate(masks):
            for s in range(self.segments):
                looked_up = own[s] ^ flipped
                first, end = self.starts[s][looked_up], self.starts[s][looked_up + 1]
                sizes = end - first
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                new = self.orders[s][at]
                new = new[~met[new]]
                met[new] = True
                found.append(new)
                distances.append(np.bitwise_count(self.codes[new] ^ query))
                covered = self.segments * radius + s
                every = np.concatenate(distances)
                if np.count_nonzero(every <= covered) >= k:
                    kth = np.partition(every, k - 1)[k - 1]
                    return np.concatenate(found)[every <= kth], every[every <= kth]
        return np.concatenate(found), np.concatenate(distances)


def nearest_codes(codes: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", segments: int = 4, shard_rows: int = 500_000, block_rows: int = 5_000) -> DataFrame:
    """The `k` nearest other rows of each query row: `query_id`, `rank`, `neighbour_id`, `distance`.

    `codes` has a unique `key` and `code`; `queries` selects the query rows.
    Ties in distance go to the smaller key.  Rows with a null key or code take no
    part.  Of more than k + 1 rows with one code, only those with the smallest
    keys can be among the nearest, so only they are searched.
    """
    usable = codes.select(F.col(key).alias("id"), "code", queries.alias("asks")).where("id is not null and code is not null")
    same = Window.partitionBy("code").orderBy("id")
    rows = usable.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).select("id", "code")
    asking = usable.where("asks").select("id", "code")
    shards, blocks = 1 + rows.count() // shard_rows, 1 + asking.count() // block_rows
    deal = lambda df, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt_rows = rows.withColumns({"shard": deal(rows, shards)}).withColumn("block", every(blocks))
    dealt_queries = asking.withColumns({"block": deal(asking, blocks)}).withColumn("shard", every(shards))

    def search(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = index.sort_values("id")
        ids, searched = index["id"].to_numpy(), SegmentIndex(index["code"].to_numpy().view(np.uint64), segments)
        every = flips(BITS // segments, BITS // segments)
        masks = [every[np.bitwise_count(every) == n].astype(np.int64) for n in range(BITS // segments + 1)]
        found = []
        for query, code in zip(asked["id"], asked["code"].to_numpy().view(np.uint64)):
            at, distance = searched.nearest(code, k + 1, masks)
            others = ids[at] != query
            at, distance = at[others], distance[others].astype(np.int64)
            best = np.lexsort((ids[at], distance))[:k]
            found.append(pd.DataFrame({"query_id": query, "neighbour_id": ids[at][best], "distance": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}, dtype="int64")

    near = dealt_rows.groupBy("shard", "block").cogroup(dealt_queries.groupBy("shard", "block")).applyInPandas(
        search, "query_id bigint, neighbour_id bigint, distance bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
