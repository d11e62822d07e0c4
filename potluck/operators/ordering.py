"""Running statistics along an ordered key without a window over the whole key.

A window partitioned by a topic partition alone would put all of that
partition's records in one task.  These helpers cut the order column into
fixed blocks, summarise each block (a small table), carry the summary
across blocks with a window over that small table, and finish with a window
partitioned by (key, block), whose groups are bounded by the block width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20


def prior_max(df: DataFrame, key: str, order: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Add `out`: the largest `value` among rows of the same key with a smaller `order`.

    Null for a key's first row.  `order` must be an integer.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    per_block = b.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(key, "_blk", F.max("_bmax").over(before).alias("_carry"))
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    j = b.join(carried, [key, "_blk"]).withColumn("_inmax", F.max(value).over(within))
    best = F.when(F.col("_carry").isNull(), F.col("_inmax")).when(F.col("_inmax").isNull(), F.col("_carry")) \
        .otherwise(F.greatest("_carry", "_inmax"))
    return j.withColumn(out, best).drop("_blk", "_carry", "_inmax")
