import pytest
from pyspark.sql import functions as F

from potluck.operators import clustering as C
from potluck.plans import scoring, training


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return training.ensure_trained(spark, sf001)


def test_training_report(spark, sf001, trained):
    rep = {r.variant_id: r for r in training.training_report(spark, trained).collect()}
    variants = {v.variant_id: v for v in training.read_variants(spark, sf001)}
    assert set(rep) == set(variants)
    for vid, r in rep.items():
        v = variants[vid]
        assert r.model_name == v.model_name
        if r.n_rows < 2 * v.k:
            assert r.status == "too_few_rows"
        elif not v.supported:
            assert r.status == "unsupported"
        else:
            assert r.status in ("trained", "failed")
        if r.status == "trained":
            assert -1.0 <= r.silhouette <= 1.0
        else:
            assert r.silhouette is None


def test_cluster_reports(spark, sf001, trained):
    rep = {r.model_name: r for r in training.training_report(spark, trained).collect()}
    sizes = training.cluster_sizes(spark, sf001).collect()
    for name, r in rep.items():
        mine = [s for s in sizes if s.model_name == name]
        if r.status != "trained":
            assert not mine
            continue
        assert sum(s.n_rows for s in mine) == r.n_rows
        assert all(0 <= s.cluster < r.k for s in mine) and len(mine) <= r.k
    top = training.top_clusters(spark, sf001).collect()
    assert sorted((t.model_name, t.cluster, t.n_rows) for t in top) == sorted(
        (s.model_name, s.cluster, s.n_rows) for s in sizes)
    tokens = training.cluster_top_tokens(spark, sf001).collect()
    size_of = {(s.model_name, s.cluster): s.n_rows for s in sizes}
    for t in tokens:
        assert 1 <= t.rank <= 10 and t.n_rows <= size_of[(t.model_name, t.cluster)]


def test_score_table_laws(spark, sf001, trained):
    out = scoring.score_table(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/recipe_rows.parquet").count()
    assert len(out) == n
    assert all(0 <= r.predicted_cluster < 10 for r in out)
    trace = {r.row_no: r for r in scoring.score_trace(spark, sf001).collect()}
    by_tokens = {}
    for r in out:
        t = trace[r.row_no]
        assert t.predicted_cluster == r.predicted_cluster
        assert t.features_width == 8000 and len(t.buckets) <= len(t.filtered)
        by_tokens.setdefault(tuple(sorted(t.tokens)), set()).add(r.predicted_cluster)
    assert all(len(v) == 1 for v in by_tokens.values())


def test_saved_model_reproduces_labels(spark, sf001, trained):
    labels = training.training_labels(spark, trained)
    name = labels.select("model_name").first().model_name
    model = C.load_model(trained, name)
    rows = spark.read.parquet(f"{trained}/_training/usable_rows")
    again = scoring.predict(model, rows).select("file_path", "position", "predicted_cluster")
    joined = labels.where(F.col("model_name") == name).join(again, ["file_path", "position"])
    assert joined.where(F.col("cluster") != F.col("predicted_cluster")).count() == 0
    with pytest.raises(C.ModelNotFoundError):
        C.load_model(trained, "recipe_cluster_model_missing")


def test_request_statuses(spark, sf001, trained):
    # Made-up requests covering each validation outcome.
    reqs = spark.createDataFrame([
        (1, "/predict/v1_kmeans_tfidf_k10", '{"ingredients": "salt, pepper"}'),
        (2, "/predict/v1_kmeans_tfidf_k10", '{"bahan": "any, ingredients"}'),
        (3, "/predict/v1_kmeans_tfidf_k10", "{}"),
        (4, "/predict/v1_kmeans_tfidf_k10", '{"ingredients": null}'),
        (5, "/predict/v1_kmeans_tfidf_k10", '{"ingredients": ["Olive Oil", "salt"]}'),
        (6, "/predict/v1_kmeans_tfidf_k10", '{"ingredients": 5}'),
        (7, "/predict/V1_KMEANS_TFIDF_K10", '{"ingredients": "salt"}'),
        (8, "/predict/v1_kmeans_tfidf_k10", None),
        (9, "/predict/nope", None),
        (10, "/predict/v1_kmeans_tfidf_k10", '{"ingredients": "salt", '),
    ], "request_id long, route string, body string")
    names = scoring.saved_models(spark, trained)
    models = {n: C.load_model(trained, n) for n in names}
    out = {r.request_id: r for r in scoring.score_requests(scoring.label_requests(reqs, names), models).collect()}
    status = {k: v.status for k, v in out.items()}
    assert status == {1: "ok", 2: "bad_request", 3: "bad_request", 4: "ok", 5: "ok", 6: "bad_request",
                      7: "model_error", 8: "bad_request", 9: "model_error", 10: "bad_request"}
    assert out[4].input_ingredients_string is None and out[4].predicted_cluster is not None
    assert out[5].input_ingredients_string.startswith("[")
    for k in (2, 3, 6, 7, 8, 9, 10):
        assert out[k].model_used is None and out[k].predicted_cluster is None


def test_score_request_log_covers_every_row(spark, sf001, trained):
    out = scoring.score_request_log(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/score_requests.parquet").count()
    summary = scoring.request_outcome_summary(spark, sf001).collect()
    assert sum(r.n_requests for r in summary) == out.count()


def test_text_stage_model_saves_and_scores_raw_text(spark, sf001, trained, tmp_out):
    model = C.load_model(trained, scoring.DEFAULT_MODEL)
    rows = spark.read.parquet(f"{sf001}/recipe_rows.parquet").select("row_no", "NER")
    from potluck.functions import text as T
    direct = scoring.predict(model, rows.withColumn("tokens", T.tokenize_text(F.col("NER"))))
    text_model = C.with_text_stage(model, "NER")
    C.save_model(text_model, tmp_out, "with_text")
    reloaded = C.load_model(tmp_out, "with_text")
    via_text = scoring.predict(reloaded, rows)
    a = {r.row_no: r.predicted_cluster for r in direct.select("row_no", "predicted_cluster").collect()}
    b = {r.row_no: r.predicted_cluster for r in via_text.select("row_no", "predicted_cluster").collect()}
    assert a == b


@pytest.mark.parametrize("table_dir", ["sf001", "odd"])
def test_request_log_statuses_match_plain_rules(spark, request, table_dir):
    import json

    import pandas as pd

    from plain_rules import tokens_of_array, tokens_of_text

    folder = request.getfixturevalue(table_dir)
    model_dir = training.ensure_trained(spark, folder)
    saved = set(scoring.saved_models(spark, model_dir))
    req = pd.read_parquet(f"{folder}/score_requests.parquet")
    got = scoring.score_request_log(spark, folder).collect()
    assert len(got) == len(req)
    expected = []
    for r in req.itertuples():
        name = "recipe_cluster_model_" + r.route[len("/predict/"):] if r.route.startswith("/predict/") else None
        if name not in saved:
            expected.append((r.request_id, "model_error", None, None))
            continue
        try:
            obj = json.loads(r.body) if r.body is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or "ingredients" not in obj:
            expected.append((r.request_id, "bad_request", None, None))
            continue
        v = obj["ingredients"]
        if v is not None and not isinstance(v, (str, list)):
            expected.append((r.request_id, "bad_request", None, None))
            continue
        words = tokens_of_text(v) if isinstance(v, str) else tokens_of_array(v) if isinstance(v, list) else []
        expected.append((r.request_id, "ok", name, tuple(sorted(words))))
    got_rows = sorted((g.request_id, g.status, g.model_used) for g in got)
    assert got_rows == sorted((e[0], e[1], e[2]) for e in expected)
    assert all(g.predicted_cluster is not None for g in got if g.status == "ok")


def test_variant_statuses_are_independent(spark, sf001, tmp_out):
    files = spark.read.parquet(f"{sf001}/batch_files.parquet").select("file_path", "body")
    # Made-up variants: too many clusters for the first slice, an unsupported method, two supported fits.
    variants = [C.Variant("x1", "kmeans", "tfidf", 500, 0), C.Variant("x2", "gmm", "tfidf", 10, 0),
                C.Variant("x3", "kmeans", "tfidf", 5, 0), C.Variant("x4", "bkm", "word2vec", 5, 2)]
    report = {r.variant_id: r for r in training.train_variants(spark, files, variants, tmp_out).collect()}
    assert report["x1"].status == "too_few_rows" and report["x1"].silhouette is None
    assert report["x2"].status == "unsupported"
    assert report["x3"].status == "trained" and report["x4"].status == "trained"
    assert report["x4"].n_files >= report["x3"].n_files
    assert C.load_model(tmp_out, "recipe_cluster_model_x3_kmeans_tfidf_k5") is not None
    with pytest.raises(C.ModelNotFoundError):
        C.load_model(tmp_out, "recipe_cluster_model_x2_gmm_tfidf_k10")
