import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StopWordsRemover

from potluck.plans import recipes
from plain_rules import tokens_of_text


@pytest.fixture(scope="module")
def table(sf001):
    rows = pd.read_parquet(f"{sf001}/recipe_rows.parquet")
    rows["tokens"] = [tokens_of_text(t) for t in rows.NER]
    return rows


@pytest.fixture(scope="module")
def stop_words():
    return set(StopWordsRemover.loadDefaultStopWords("english"))


def test_word_statistics(spark, sf001, table):
    df = {r.token: r.n_recipes for r in recipes.token_document_frequency(spark, sf001).collect()}
    assert df == Counter(w for ts in table.tokens for w in ts)
    hist = {r.n_tokens: r.n_recipes for r in recipes.tokens_per_recipe_histogram(spark, sf001).collect()}
    assert hist == Counter(len(ts) for ts in table.tokens)
    by_site = {r.site: (r.n_rows, r.n_usable, r.n_tokens) for r in recipes.usable_rows_by_site(spark, sf001).collect()}
    for site, g in table.groupby(table.site.fillna("\0")):
        key = None if site == "\0" else site
        usable = sum(1 for n, ts in zip(g.NER, g.tokens) if n is not None and ts)
        assert by_site[key] == (len(g), usable, len({w for ts in g.tokens for w in ts}))


def test_filters(spark, sf001, table, stop_words):
    kept = {r.row_no for r in recipes.filter_has_tokens(spark, sf001).collect()}
    assert kept == {r for r, n, ts in zip(table.row_no, table.NER, table.tokens) if n is not None and ts}
    filtered = {r.row_no: r.filtered for r in recipes.remove_stop_words(spark, sf001).collect()}
    for r, ts in zip(table.row_no, table.tokens):
        assert sorted(filtered[r]) == sorted(w for w in ts if w not in stop_words)


def test_tf_idf_and_idf(spark, sf001, table, stop_words):
    corpus = [(r, [w for w in ts if w not in stop_words]) for r, n, ts in zip(table.row_no, table.NER, table.tokens)
              if n is not None and ts]
    n_docs = len(corpus)
    tf = pd.DataFrame([(r.row_no, r.bucket, r.tf) for r in recipes.hashing_tf(spark, sf001).collect()],
                      columns=["row_no", "bucket", "tf"])
    filtered = dict(corpus)
    for r, g in tf.groupby("row_no"):
        assert g.tf.sum() == len(filtered.get(r, [w for w in table.set_index("row_no").tokens[r]
                                                  if w not in stop_words]))
    in_corpus = tf[tf.row_no.isin(filtered)]
    df = in_corpus.groupby("bucket").size()
    idf = {r.bucket: (r.df, r.idf) for r in recipes.idf_by_bucket(spark, sf001).collect()}
    assert set(idf) == set(df.index)
    for b, d in df.items():
        want = math.log((n_docs + 1) / (d + 1)) if d >= 5 else 0.0
        assert idf[b][0] == d and idf[b][1] == pytest.approx(want, rel=1e-9)
    vals = {(r.row_no, r.bucket): r.value for r in recipes.tf_idf(spark, sf001).collect()}
    assert len(vals) == len(in_corpus)
    for r in in_corpus.itertuples():
        assert vals[(r.row_no, r.bucket)] == pytest.approx(r.tf * idf[r.bucket][1], rel=1e-9)


def test_sketches_within_bounds(spark, sf001, table):
    n = len(table)
    exact = Counter(w for ts in table.tokens for w in ts)
    top = recipes.approx_top_tokens(spark, sf001).collect()
    assert len(top) <= 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    names = {r.token for r in top}
    for r in top:
        assert abs(r.est_recipes - exact[r.token]) <= 0.001 * n
        assert exact[r.token] >= twentieth - 0.002 * n
    for w, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert w in names
    sizes = sorted(len(ts) for ts in table.tokens)
    for r in recipes.approx_token_count_quantiles(spark, sf001).collect():
        ranks = [i for i, s in enumerate(sizes, start=1) if s == r.n_tokens]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1
    est = {(r.scope, r.site): r.est_tokens for r in recipes.approx_distinct_tokens(spark, sf001).collect()}
    total = len({w for ts in table.tokens for w in ts})
    assert abs(est[("all", None)] - total) <= 0.15 * total
    for site, g in table.groupby(table.site.fillna("\0")):
        key = None if site == "\0" else site
        exact_site = len({w for ts in g.tokens for w in ts})
        assert abs(est[("site", key)] - exact_site) <= 0.15 * exact_site


def test_hash_bucket_collisions_partition_vocabulary(spark, sf001):
    rows = recipes.hash_bucket_collisions(spark, sf001).collect()
    seen = [w for r in rows for w in r.words]
    assert len(seen) == len(set(seen))
    assert all(r.n_words == len(r.words) >= 2 and r.words == sorted(r.words) for r in rows)


def test_word2vec_laws(spark, sf001):
    vocab = {r.word: r["count"] for r in recipes.word2vec_vocabulary(spark, sf001).collect()}
    assert vocab and min(vocab.values()) >= 5
    vecs = recipes.word2vec(spark, sf001).collect()
    assert vecs and all(len(r.vector) == 100 for r in vecs)


def test_kmeans_laws(spark, sf001):
    labels = recipes.kmeans(spark, sf001).collect()
    clusters = {r.cluster for r in labels}
    assert clusters <= set(range(10)) and len(labels) == len({r.row_no for r in labels})
    bkm = recipes.bisecting_kmeans(spark, sf001).collect()
    assert {r.cluster for r in bkm} <= set(range(10)) and len(bkm) == len(labels)


def test_cluster_representatives_recover_planted_groups(spark):
    # Made-up word groups: rows of one group share five words no other group uses.
    groups = [[f"word{g}{i}x" for i in "abcde"] for g in range(4)]
    rows = [(i, groups[i % 4]) for i in range(80)]
    df = spark.createDataFrame(rows, "row_no long, tokens array<string>")
    got = {r.row_no: r.group_rep for r in recipes.cluster_representatives(df, "row_no", k=4).collect()}
    assert got == {i: i % 4 for i in range(80)}
    np.testing.assert_equal(len(got), 80)


def test_stop_word_constant_is_the_library_list(stop_words):
    assert recipes.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
