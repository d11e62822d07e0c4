"""Jobs over labelled embedding vectors: silhouette scores and fixed-centre assignment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.operators import silhouette as S
from potluck.session import read_table

N_CENTRES = 10


def complete_vectors(df: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Rows whose vector is present and has no null element."""
    return df.where(F.col(vec_col).isNotNull() & ~F.exists(vec_col, lambda x: x.isNull()))


def labelled_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = read_table(spark, tables_dir, "embeddings")
    return complete_vectors(e.where(F.col("label").isNotNull()))


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the embeddings under their labels."""
    return S.overall(labelled_embeddings(spark, tables_dir), "embedding", "label")


def silhouette_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean silhouette of every label's rows."""
    out = S.by_cluster(labelled_embeddings(spark, tables_dir), "embedding", "label")
    return out.select(F.col("cluster").alias("label"), "n_rows", "mean_silhouette")


def first_distinct(df: DataFrame, key: str, vec_col: str, n: int) -> DataFrame:
    """The `n` rows with the smallest `key` among rows with pairwise distinct vectors."""
    firsts = df.groupBy(vec_col).agg(F.min(key).alias(key))
    return firsts.orderBy(key).limit(n)


def assign_fixed_centres(spark: SparkSession, tables_dir: str, k: int = N_CENTRES) -> DataFrame:
    """Nearest of k fixed points for every vector, via a k-means model fitted on exactly those points.

    Started from k of k distinct points, each point becomes a centre.  Of equally
    near centres the one with the smallest key is taken, which the model's own
    prediction doesn't promise, so distances are compared here.
    """
    e = complete_vectors(read_table(spark, tables_dir, "embeddings")).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    centres = first_distinct(e, "vec_id", "v", k).select("vec_id", "v", array_to_vector("v").alias("features")).persist()
    points = centres.collect()
    if len(points) < k:
        raise ValueError(f"fewer than {k} distinct vectors")
    model = KMeans(k=k, initMode="random", seed=1, maxIter=20, tol=1e-4).fit(centres)
    centres.unpersist()
    if {tuple(c) for c in model.clusterCenters()} != {tuple(p.v) for p in points}:
        raise ValueError("k-means did not place one centre on each fixed point")

    def distance(point: list[float]) -> Column:
        differences = F.zip_with("v", F.array(*map(F.lit, point)), lambda x, c: (x - c) * (x - c))
        return F.aggregate(differences, F.lit(0.0), lambda total, d: total + d)

    nearest = F.least(*[F.struct(distance(p.v).alias("distance"), F.lit(p.vec_id).alias("vec_id")) for p in points])
    return e.select("vec_id", nearest["vec_id"].alias("centre_vec_id"))


# ---------------------------------------------------------------- SQL statements (DuckDB)

_COMPLETE_EMBEDDINGS_SQL = """
select vec_id, label, cast(embedding as double[]) as v from embeddings
where embedding is not null and len(list_filter(embedding, lambda x: x is null)) = 0
"""

SILHOUETTE_PER_CLUSTER_SQL = f"""
with e as (select * from ({_COMPLETE_EMBEDDINGS_SQL}) where label is not null),
d as (select a.vec_id as i, a.label as li, b.label as lj,
             list_sum(list_transform(list_zip(a.v, b.v), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) as dist
      from e a join e b on a.vec_id <> b.vec_id),
m as (select i, li, lj, avg(dist) as md from d group by i, li, lj),
own as (select i, md as a from m where lj = li),
oth as (select i, min(md) as b from m where lj <> li group by i),
s as (select e.vec_id, e.label,
             case when own.a is null then 0.0
                  when greatest(own.a, oth.b) = 0 then 0.0
                  else (oth.b - own.a) / greatest(own.a, oth.b) end as s
      from e left join own on own.i = e.vec_id left join oth on oth.i = e.vec_id)
select label, count(*) as n_rows, avg(s) as mean_silhouette from s group by label
"""

SILHOUETTE_SQL = f"""
select sum(n_rows * mean_silhouette) / sum(n_rows) as silhouette, sum(n_rows)::bigint as n_rows
from ({SILHOUETTE_PER_CLUSTER_SQL})
"""

ASSIGN_FIXED_CENTRES_SQL = f"""
with e as ({_COMPLETE_EMBEDDINGS_SQL}),
firsts as (select min(vec_id) as vec_id from e group by v order by 1 limit 10),
c as (select vec_id as cid, v as cv from e where vec_id in (select vec_id from firsts)),
d as (select e.vec_id, c.cid,
             list_sum(list_transform(list_zip(e.v, c.cv), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) as dist
      from e cross join c)
select vec_id, first(cid order by dist, cid) as centre_vec_id from d group by vec_id
"""
