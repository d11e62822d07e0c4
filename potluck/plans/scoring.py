"""Score recipes and logged requests with saved cluster models.

Scoring is one pass over a table: words are computed with built-in
expressions, then each saved ``PipelineModel`` (loaded once per job)
transforms the rows that name it.  Models are looked up in the folder
written by `plans.training`; a missing model becomes a 'model_error'
status, checked before the request body is validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.functions.vectors import vector_parts
from potluck.operators import clustering as C
from potluck.operators.columns import add_once
from potluck.operators.parallel import map_concurrently
from potluck.plans import recipes as R
from potluck.plans import training
from potluck.session import new_work_dir, read_table

DEFAULT_MODEL = "recipe_cluster_model_v1_kmeans_tfidf_k10"
ROUTE_PREFIX = "/predict/"
AGREEMENT_VARIANTS = ("v1", "v2")


def predict(model, df: DataFrame) -> DataFrame:
    """Apply a model to rows with a ``tokens`` column; adds ``predicted_cluster``."""
    return model.transform(df).withColumn("predicted_cluster", F.col("prediction").cast("int"))


def load_models(model_dir: str, names: list[str]) -> dict:
    """Saved models by name, each loaded once (loads run side by side)."""
    return dict(zip(names, map_concurrently(lambda n: C.load_model(model_dir, n), names)))


def saved_models(spark: SparkSession, model_dir: str) -> list[str]:
    """Names of the models the training run saved."""
    rep = training.training_report(spark, model_dir)
    return [r.model_name for r in rep.where("status = 'trained'").select("model_name").collect()]


def score_texts(model, name: str, df: DataFrame, text_col: str) -> DataFrame:
    """Score a text column; every row gets a cluster, empty word sets included.

    The model is given a first stage that cleans the text, the same rule as
    `functions.text.tokenize_text`, so the scored pipeline is self-contained.
    """
    return predict(C.with_text_stage(model, text_col), df).withColumn("model_used", F.lit(name))


def score_table(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Every recipe row assigned to a cluster by one saved model (loaded once)."""
    model = C.load_model(training.ensure_trained(spark, tables_dir), model_name)
    rows = read_table(spark, tables_dir, "recipe_rows").select("row_no", "NER")
    out = score_texts(model, model_name, rows, "NER")
    return out.select("row_no", "model_used", F.col("NER").alias("input_ingredients_string"),
                      "predicted_cluster")


def _variant_names(spark: SparkSession, tables_dir: str) -> list[str]:
    return [v.model_name for v in training.read_variants(spark, tables_dir)]


def score_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe scored by every variant's saved model, or a model_error status."""
    model_dir = training.ensure_trained(spark, tables_dir)
    available = set(saved_models(spark, model_dir))
    rows = read_table(spark, tables_dir, "recipe_rows").select("row_no", "NER")
    tokens = rows.select("row_no", T.tokenize_text(F.col("NER")).alias("tokens")).persist()
    models = load_models(model_dir, [n for n in _variant_names(spark, tables_dir) if n in available])
    parts = []
    for name in _variant_names(spark, tables_dir):
        if name in models:
            p = predict(models[name], tokens).select(F.lit(name).alias("model_name"), "row_no",
                                              F.lit("ok").alias("status"), "predicted_cluster")
        else:
            p = tokens.select(F.lit(name).alias("model_name"), "row_no", F.lit("model_error").alias("status"),
                              F.lit(None).cast("int").alias("predicted_cluster"))
        parts.append(p)
    out = spark.createDataFrame([], "model_name string, row_no bigint, status string, predicted_cluster int")
    for p in parts:
        out = out.unionByName(p)
    return out


def score_trace(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Intermediate results of a TF-IDF model for every recipe: words, buckets, width, cluster."""
    model = C.load_model(training.ensure_trained(spark, tables_dir), model_name)
    rows = read_table(spark, tables_dir, "recipe_rows").select("row_no", "NER")
    out = score_texts(model, model_name, rows, "NER")
    cols = ["row_no", "tokens", "filtered"]
    buckets = F.array_sort(F.coalesce(vector_parts(F.col("raw_features")).getField("indices"),
                                      F.array().cast("array<int>")))
    width = vector_parts(F.col("features")).getField("size")
    return out.select(*cols, buckets.alias("buckets"), width.cast("int").alias("features_width"),
                      "predicted_cluster")


def variant_agreement(spark: SparkSession, tables_dir: str,
                      variant_a: str = AGREEMENT_VARIANTS[0], variant_b: str = AGREEMENT_VARIANTS[1]) -> DataFrame:
    """Cross-count of the clusters two saved models give the same recipes."""
    model_dir = training.ensure_trained(spark, tables_dir)
    names = {v.variant_id: v.model_name for v in training.read_variants(spark, tables_dir)}
    ma = C.load_model(model_dir, names[variant_a])
    mb = C.load_model(model_dir, names[variant_b])
    rows = read_table(spark, tables_dir, "recipe_rows").select("row_no", "NER")
    tokens = rows.select("row_no", T.tokenize_text(F.col("NER")).alias("tokens"))
    a = predict(ma, tokens).select("row_no", "tokens", F.col("predicted_cluster").alias("cluster_a"))
    both = predict(mb, a).select("cluster_a", F.col("predicted_cluster").alias("cluster_b"))
    return both.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n_rows"))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each supported variant on the recipe corpus, save it twice, load it, compare labels."""
    folder = new_work_dir(spark, "saved_models")
    corpus = R.corpus(read_table(spark, tables_dir, "recipe_rows").select("row_no", "NER")) \
        .select("row_no", "tokens")
    data, n = C.training_input(corpus, ["row_no"])
    def one_variant(v) -> DataFrame:
        model = C.fit(data, v.feature_method, v.algo, v.k, n_rows=n)
        C.save_model(model, folder, v.model_name)
        C.save_model(model, folder, v.model_name, overwrite=True)
        loaded = C.load_model(folder, v.model_name)
        before = predict(model, data).select("row_no", "tokens", F.col("predicted_cluster").alias("cluster_before"))
        return predict(loaded, before).select(F.lit(v.model_name).alias("model_name"), "row_no", "cluster_before",
                                              F.col("predicted_cluster").alias("cluster_after"))

    # Independent fits on one persisted corpus, submitted side by side.
    parts = map_concurrently(one_variant, [v for v in training.read_variants(spark, tables_dir) if v.supported])
    out = spark.createDataFrame([], "model_name string, row_no bigint, cluster_before int, cluster_after int")
    for p in parts:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- requests

def with_request_fields(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``status``, ``ingredients`` (text) and ``ingredients_value`` (VARIANT) of a raw body.

    'bad_request' when the body is null, blank, not JSON, not one JSON
    object, or lacks the key 'ingredients' (exact case); else 'ok'.  The
    body is parsed once per row, however the result is later filtered.
    """
    d = add_once(df, "_parsed", J.parse_json(F.col(body_col)))
    value = J.field_variant(F.col("_parsed"), "ingredients")
    ok = J.is_object(F.col("_parsed")) & value.isNotNull()
    return d.select(
        "*",
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_request")).alias("status"),
        F.when(ok, J.field_text(F.col("_parsed"), "ingredients")).alias("ingredients"),
        F.when(ok, value).alias("ingredients_value"),
    ).drop("_parsed")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request labelled ok or bad_request, with its ingredients value."""
    req = read_table(spark, tables_dir, "score_requests").select("request_id", "body")
    return with_request_fields(req).select("request_id", "status", "ingredients")


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per route and outcome, with whether the route names a configured variant."""
    req = with_request_fields(read_table(spark, tables_dir, "score_requests").select("request_id", "route", "body"))
    variants = read_table(spark, tables_dir, "model_variants")
    routes = variants.select(F.concat(F.lit(ROUTE_PREFIX), C.variant_suffix_col(
        F.col("variant_id"), F.col("algo"), F.col("feature_method"), F.col("k"))).alias("known")).distinct()
    counted = req.groupBy("route", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("request_id").alias("n_ids"))
    # The configured variants are a small, fixed table.
    out = counted.join(F.broadcast(routes), counted.route == routes.known, "left")
    return out.select("route", "status", F.col("known").isNotNull().alias("known_route"),
                      "n_requests", "n_ids")


def route_model(route) -> object:
    """Model name a route names: 'recipe_cluster_model_' + the part after '/predict/'."""
    return F.when(route.startswith(ROUTE_PREFIX),
                  F.concat(F.lit(C.MODEL_PREFIX), F.substring(route, len(ROUTE_PREFIX) + 1, 1 << 30)))


def request_tokens(value, body=None) -> object:
    """Words of the ingredients value of a request body: text or list rules by JSON type; none otherwise.

    Without `body`, fractions and very long numbers in lists are taken as the VARIANT holds them.
    """
    return T.tokenize_variant(value, None if body is None else J.element_texts(body, "ingredients"))


def label_requests(req: DataFrame, available: list[str]) -> DataFrame:
    """Add model_name, status (model_error, bad_request, ok), input text and tokens.

    A missing model is reported before the body is validated; a value that
    is not a string, null or a list is a bad request.
    """
    d = with_request_fields(req.select("request_id", "route", "body"))
    value = F.col("ingredients_value")
    kind = T.json_kind(value)
    model = route_model(F.col("route"))
    known = model.isin(available) if available else F.lit(False)
    st = (F.when(~F.coalesce(known, F.lit(False)), F.lit("model_error"))
          .when(F.col("status") != "ok", F.lit("bad_request"))
          .when(~kind.isin("string", "null", "array"), F.lit("bad_request"))
          .otherwise(F.lit("ok")))
    return d.select("request_id", "route", model.alias("model_name"), st.alias("status"),
                    F.col("ingredients").alias("input_ingredients_string"), request_tokens(value, F.col("body")).alias("tokens"))


def score_requests(labelled: DataFrame, models: dict) -> DataFrame:
    """Score the ok rows with the model each names; other rows keep null outputs."""
    ok = labelled.where(F.col("status") == "ok")
    parts = []
    for name, model in models.items():
        p = predict(model, ok.where(F.col("model_name") == name))
        parts.append(p.select("request_id", "route", "status", F.col("model_name").alias("model_used"),
                              "input_ingredients_string", "predicted_cluster"))
    rest = labelled.where(F.col("status") != "ok").select(
        "request_id", "route", "status", F.lit(None).cast("string").alias("model_used"),
        F.lit(None).cast("string").alias("input_ingredients_string"),
        F.lit(None).cast("int").alias("predicted_cluster"))
    out = rest
    for p in parts:
        out = out.unionByName(p)
    return out


def score_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every logged request with the model its route names; results and errors go to an output table."""
    model_dir = training.ensure_trained(spark, tables_dir)
    names = saved_models(spark, model_dir)
    models = load_models(model_dir, names)
    req = read_table(spark, tables_dir, "score_requests")
    labelled = label_requests(req, names).persist()
    out = new_work_dir(spark, "scored_requests")
    score_requests(labelled, models).write.parquet(out)
    labelled.unpersist()
    return spark.read.parquet(out)





# ---------------------------------------------------------------- SQL statements (DuckDB)

VALIDATE_REQUESTS_SQL = """
with j as (select request_id, case when coalesce(json_valid(body), false) then body end as body
           from score_requests),
r as (select request_id, body,
             coalesce(json_type(body::json) = 'OBJECT'
                      and json_exists(body::json, '$."ingredients"'), false) as ok
      from j)
select request_id, case when ok then 'ok' else 'bad_request' end as status,
       case when not ok then null
            when json_type(body::json, '$."ingredients"') = 'VARCHAR' then body::json ->> '$."ingredients"'
            when json_type(body::json, '$."ingredients"') = 'NULL' then null
            else cast(json_extract(body::json, '$."ingredients"') as varchar) end as ingredients
from r
"""

REQUEST_OUTCOME_SUMMARY_SQL = """
with j as (select request_id, route, case when coalesce(json_valid(body), false) then body end as body
           from score_requests),
r as (select request_id, route,
             case when coalesce(json_type(body::json) = 'OBJECT'
                                and json_exists(body::json, '$."ingredients"'), false)
                  then 'ok' else 'bad_request' end as status
      from j),
known as (select distinct '/predict/' || variant_id || '_' || algo || '_' || feature_method || '_k' || k as route
          from model_variants)
select r.route, r.status, bool_or(known.route is not null) as known_route,
       count(*) as n_requests, count(distinct request_id) as n_ids
from r left join known on known.route = r.route
group by r.route, r.status
"""
