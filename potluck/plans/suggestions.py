"""Jobs that answer ingredient lists with recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import text as T
from potluck.operators.set_search import most_similar
from potluck.plans import recipes, scoring
from potluck.session import read_table


def recipes_for_request(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each scoring request the recipes whose ingredient words match it best.

    Requests count once however often they were logged, and whatever model they
    name; those without a list or text of ingredients find nothing.
    """
    logged = read_table(spark, tables_dir, "score_requests").select("request_id", "body").dropDuplicates(["request_id"])
    asked = scoring.with_request_fields(logged).where(T.json_kind(F.col("ingredients_value")).isin("string", "array"))
    requests = asked.select("request_id", scoring.request_tokens(F.col("ingredients_value"), F.col("body")).alias("tokens"))
    known = recipes.corpus(recipes.recipes(spark, tables_dir).select("row_no", "NER"))
    return most_similar(requests, known.select("row_no", "tokens"), "request_id", "row_no", "tokens", k)
