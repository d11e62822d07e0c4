"""Order baskets as ingredient lists: cluster orders by the product names they hold.

A basket's text is its lines' product names joined with ', '.  Because
cleaning splits at commas first, the word set of that text is the union of
the word sets of the single names.  The job therefore tokenizes each part
name once, joins the words to the order lines, and builds each order's word
set with ``collect_set``, which dedups map-side: no order's text is ever
concatenated, and a very large order costs no more than its distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import text as T
from potluck.operators import clustering as C
from potluck.operators.columns import add_once
from potluck.session import read_table

K_BASKETS = 10


def basket_tokens(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One row per order with a matching part: ``l_orderkey`` and its word set."""
    names = add_once(part.select("p_partkey", "p_name"), "words", T.tokenize_text(F.col("p_name"))) \
        .where(F.size("words") > 0).select("p_partkey", "words")
    lines = lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    joined = lines.join(names, lines.l_partkey == names.p_partkey, "inner")
    words = joined.select("l_orderkey", F.explode("words").alias("w"))
    return words.groupBy("l_orderkey").agg(F.array_sort(F.collect_set("w")).alias("tokens"))


def cluster_baskets(baskets: DataFrame, k: int = K_BASKETS) -> DataFrame:
    """TF-IDF k-means over basket word sets; one row per non-empty cluster, largest first."""
    data, n = C.training_input(baskets, ["l_orderkey"])
    model = C.fit(data, "tfidf", "kmeans", k, n_rows=n)
    sizes = model.transform(data).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_baskets"))
    return sizes.orderBy(F.desc("n_baskets"), "cluster")


def order_basket_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of baskets are there, and how large is each group?"""
    lineitem = read_table(spark, tables_dir, "lineitem")
    part = read_table(spark, tables_dir, "part")
    return cluster_baskets(basket_tokens(lineitem, part))
