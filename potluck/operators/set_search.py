"""Exact search for the most similar sets of words, for many queries at once.

The similarity of two sets is the share of their distinct words that both have.
Sets are dealt into blocks, and every group of queries meets every block in a
task of its own.  There, lists of the sets that hold each word are added up to
the number of words that a query shares with every set of the block.  The best
sets of all blocks are then compared.

The work is the number of different queries times that of different sets, at
about a nanosecond for each, and the memory of a task depends on neither.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from potluck.session import new_work_dir

SETS_PER_BLOCK = 1 << 17
QUERIES_PER_GROUP = 1 << 15
FEWEST_QUERIES = 1 << 9  # smaller groups aren't worth reading a block for
COMMON = 64  # words in one of so many sets are kept as a row of zeros and ones


def _sets(df: DataFrame, key: str, words: str) -> DataFrame:
    """Rows with words: `key` and `words`, sorted so that equal sets are equal."""
    return df.select(F.col(key).alias("key"), F.array_sort(F.array_distinct(F.array_compact(words))).alias("words")).where(F.size("words") > 0)


class _Block:
    """Sets of words, indexed by word, that tell how many words a query shares with each."""

    def __init__(self, words: pa.ListArray, most_asked: int, width: int):
        lengths = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        self.dictionary, codes = coded.dictionary, coded.indices.to_numpy()
        self.places = np.repeat(np.arange(len(words), dtype=np.int32), lengths)[np.argsort(codes, kind="stable")]
        self.ends = np.cumsum(np.bincount(codes, minlength=len(self.dictionary)))
        # Filled up to whole rows of `width` with sets that share nothing.
        self.sizes = np.ones(-(-len(words) // width) * width, np.float32)
        self.sizes[: len(words)] = lengths
        self.shared = np.zeros(len(self.sizes), np.min_scalar_type(most_asked))
        self.common = {}
        for word in np.flatnonzero(np.diff(self.ends, prepend=0) * COMMON > len(words)).tolist():
            self.common[word] = np.zeros_like(self.shared)
            self.common[word][self._holding(word)] = 1

    def _holding(self, word: int) -> np.ndarray:
        return self.places[self.ends[word - 1] if word else 0 : self.ends[word]]

    def count_shared(self, words: np.ndarray) -> np.ndarray:
        self.shared[:] = 0
        for word in words.tolist():
            if word in self.common:
                self.shared += self.common[word]
            else:
                self.shared[self._holding(word)] += 1
        return self.shared


def _best_of_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The `k` most similar `items` of each query that share a word with it: `query`, `item`, `similarity`."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(items):
        asked, width = pa.concat_arrays(queries["words"].chunks), 64 * k
        lengths = pc.list_value_length(asked).to_numpy()
        block = _Block(pa.concat_arrays(items["words"].chunks), int(lengths.max()), width)
        codes = pc.fill_null(pc.index_in(asked.flatten(), value_set=block.dictionary), -1).to_numpy()
        ids, total, likeness = items["item"].to_numpy(), np.empty_like(block.sizes), np.empty_like(block.sizes)
        for query, length, words in zip(queries["query"].to_numpy(), lengths, np.split(codes, np.cumsum(lengths)[:-1])):
            shared = block.count_shared(words[words >= 0])
            np.copyto(likeness, shared)
            np.subtract(block.sizes, likeness, out=total)
            total += length
            likeness /= total
            # At least k sets are as similar as the k-th of the columns' maxima; a little less allows for rounding.
            least = np.partition(likeness.reshape(-1, width).max(axis=0), -k)[-k] * (1 - 1e-6)
            near = np.flatnonzero(likeness >= least if least > 0 else likeness > 0)
            both = shared[near].astype(np.float64)
            similarity = both / (block.sizes[near] + float(length) - both)
            if len(near) > k:
                best = np.lexsort((ids[near], -similarity))[:k]
                near, similarity = near[best], similarity[best]
            found.append((np.full(len(near), query), ids[near], similarity))
    return pa.table(dict(zip(("query", "item", "similarity"), map(np.concatenate, zip(*found)))))


def most_similar(queries: DataFrame, items: DataFrame, query_key: str, item_key: str, words: str, k: int = 10) -> DataFrame:
    """For each query the `k` most similar items that share a word: `query_key`, `item_key`, `similarity`.

    Both tables have a unique key and an array of words.  Fewer items are returned
    if fewer share a word with the query.  Of equally similar items any may come
    first.  Queries and items without words take no part.
    """
    spark = queries.sparkSession
    folder = new_work_dir(spark, "set-search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    asked, kept = stored(_sets(queries, query_key, words), "queries"), stored(_sets(items, item_key, words), "items")
    # Equal sets are searched and found once.  Of items with one set, no more than k can be wanted.
    query_sets = stored(asked.select("words").distinct().withColumn("query", F.monotonically_increasing_id()), "query-sets")
    item_sets = stored(kept.select("words").distinct().withColumn("item", F.monotonically_increasing_id()), "item-sets")

    tasks, n = int(spark.conf.get("spark.sql.shuffle.partitions")), query_sets.count()
    blocks = max(1, math.ceil(item_sets.count() / SETS_PER_BLOCK))
    groups = max(1, math.ceil(n / QUERIES_PER_GROUP), min(math.ceil(tasks / blocks), n // FEWEST_QUERIES))

    def dealt(df: DataFrame, own: int, others: int, cell) -> DataFrame:
        """Each set in its own part, once for each part of the other table."""
        parts = df.withColumn("own", F.pmod(F.xxhash64("words"), F.lit(own))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return parts.withColumn("cell", cell).drop("own", "other").repartition(2 * blocks * groups, "cell").groupBy("cell")

    meeting = dealt(query_sets, groups, blocks, F.col("own") * blocks + F.col("other")).cogroup(
        dealt(item_sets, blocks, groups, F.col("other") * blocks + F.col("own")))
    pairs = meeting.applyInArrow(lambda asked, kept: _best_of_block(asked, kept, k), "query bigint, item bigint, similarity double")

    def first(df: DataFrame, by: str, *order) -> DataFrame:
        return df.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("place") <= k).drop("place")

    best = stored(first(pairs, "query", F.desc("similarity"), "item"), "best")
    # Files of word lists are small for what they hold, so none of them is broadcast.
    members = first(kept.join(item_sets.hint("merge"), "words").select("item", "key"), "item", "key")
    rows = first(best.join(members.hint("merge"), "item"), "query", F.desc("similarity"), "item", "key").select("query", F.col("key").alias(item_key), "similarity")
    named = asked.join(query_sets.hint("merge"), "words").select("query", F.col("key").alias(query_key))
    return named.join(rows.hint("merge"), "query").select(query_key, item_key, "similarity")
