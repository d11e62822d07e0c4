import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from potluck.operators.ordering import prior_max
from potluck.plans import baskets, recipes, scoring
from potluck.session import read_table
from plain_rules import tokens_of_text


def test_basket_words_equal_joined_names(spark, sf0001):
    """A basket's word set equals the word set of its sorted, comma-joined product names."""
    li = pd.read_parquet(f"{sf0001}/lineitem.parquet")[["l_orderkey", "l_partkey"]]
    part = pd.read_parquet(f"{sf0001}/part.parquet")[["p_partkey", "p_name"]]
    j = li.merge(part, left_on="l_partkey", right_on="p_partkey")
    expected = {}
    for key, g in j.groupby("l_orderkey"):
        words = tokens_of_text(", ".join(sorted(g.p_name)))
        if words:
            expected[key] = sorted(words)
    got = baskets.basket_tokens(read_table(spark, sf0001, "lineitem"), read_table(spark, sf0001, "part"))
    assert {r.l_orderkey: sorted(r.tokens) for r in got.collect()} == expected


def test_order_basket_clusters_laws(spark, sf0001):
    out = baskets.order_basket_clusters(spark, sf0001).collect()
    n = baskets.basket_tokens(read_table(spark, sf0001, "lineitem"), read_table(spark, sf0001, "part")).count()
    assert len(out) <= 10 and sum(r.n_baskets for r in out) == n
    assert [r.n_baskets for r in out] == sorted((r.n_baskets for r in out), reverse=True)


def test_prior_max_across_blocks(spark):
    rnd = random.Random(7)
    rows = [(k, o, rnd.randint(0, 50)) for k in range(3) for o in rnd.sample(range(500), 60)]
    df = spark.createDataFrame(rows, "k int, o long, v long")
    got = {(r.k, r.o): r.pm for r in prior_max(df, "k", "o", "v", "pm", block=16).collect()}
    for k in range(3):
        best = None
        for o, v in sorted((o, v) for kk, o, v in rows if kk == k):
            assert got[(k, o)] == best
            best = v if best is None else max(best, v)


def test_fit_cluster_model_and_sweep_laws(spark, sf0001, tmp_path):
    folder = str(tmp_path / "fitted")
    fits = recipes.fit_cluster_model(spark, sf0001, folder).collect()
    corpus = recipes.filter_has_tokens(spark, sf0001).count()
    by_model = {}
    for r in fits:
        by_model.setdefault((r.feature_method, r.algo), []).append(r.cluster)
    assert set(by_model) == {(f, a) for f in ("tfidf", "word2vec") for a in ("kmeans", "bkm")}
    for labels in by_model.values():
        assert len(labels) == corpus and set(labels) <= set(range(10))
    from potluck.operators import clustering as C
    stored = C.load_model(folder, "tfidf_kmeans")
    again = {r.row_no: r.prediction for r in stored.transform(recipes.filter_has_tokens(spark, sf0001)).collect()}
    assert again == {r.row_no: r.cluster for r in fits if (r.feature_method, r.algo) == ("tfidf", "kmeans")}
    sweep = recipes.k_sweep_silhouette(spark, sf0001).collect()
    assert [r.k for r in sweep] == list(range(2, 21))
    for r in sweep:
        assert r.n_clusters <= r.k
        assert r.silhouette is None or -1.0 <= r.silhouette <= 1.0


def test_save_load_and_agreement_laws(spark, sf001):
    rows = scoring.model_save_load(spark, sf001)
    assert rows.where(F.col("cluster_before") != F.col("cluster_after")).count() == 0
    agree = scoring.variant_agreement(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/recipe_rows.parquet").count()
    assert sum(r.n_rows for r in agree) == n
    by_model = scoring.score_by_model(spark, sf001)
    statuses = by_model.groupBy("model_name").agg(F.countDistinct("status").alias("s")).collect()
    assert all(r.s == 1 for r in statuses)
    assert by_model.where("status = 'ok' and (predicted_cluster < 0 or predicted_cluster >= 40)").count() == 0


@pytest.mark.parametrize("n_parts", [1, 3])
def test_name_ranks_over_partitions(spark, n_parts):
    from potluck.operators.slices import name_ranks
    # Made-up paths; '_10' sorts before '_9' by code point.
    paths = [f"/b/recipes_batch_20260101_000000_{i}.json" for i in range(1, 13)] + ["/a/x.json", "/b/é.json"]
    df = spark.createDataFrame([(p,) for p in paths], "file_path string").repartition(n_parts)
    got = {r.file_path: r.name_rank for r in name_ranks(df).collect()}
    expected = {p: i for i, p in enumerate(sorted(paths, key=lambda s: s.encode()), start=1)}
    assert got == expected


def test_kmeans_rows_are_nearest_their_centre(spark, sf0001):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    model, out = recipes._fit_on_corpus(spark, sf0001, "tfidf", "kmeans", recipes.K_DEFAULT)
    centres = np.array(model.stages[-1].clusterCenters())
    rows = out.select(vector_to_array("features").alias("v"), "prediction").collect()
    x = np.array([r.v for r in rows])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(rows)), [r.prediction for r in rows]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    same = {}
    for r, v in zip(rows, x):
        same.setdefault(v.tobytes(), set()).add(r.prediction)
    assert all(len(s) == 1 for s in same.values())
