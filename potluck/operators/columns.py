"""Adding an expensive column so that filters on it do not repeat its work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column `name` = `expr`, computed once per row even when later filtered on.

    Catalyst pushes a filter on a derived column below the projection that
    computes it by inlining the expression, so a regex chain or a JSON parse
    would run once in the filter and again in the projection.  Producing the
    column from a one-element generator keeps a single computation, with the
    filters above it, inside the same code-generated stage.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
