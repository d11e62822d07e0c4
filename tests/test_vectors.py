import numpy as np
import pandas as pd
import pytest

from potluck.operators import silhouette as S
from potluck.plans import vectors


def _brute(X, L):
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(len(X)):
        own = L == L[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, L == c].mean() for c in set(L) if c != L[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return np.array(out)


def test_silhouette_matches_pairwise(spark, sf001):
    e = pd.read_parquet(f"{sf001}/embeddings.parquet")
    e = e[e.label.notna() & e.embedding.notna()]
    e = e[[not any(pd.isna(x)) for x in e.embedding]]
    X = np.stack(e.embedding.values).astype(float)
    L = e.label.values
    s = _brute(X, L)
    got = vectors.silhouette(spark, sf001).first()
    assert got.n_rows == len(X)
    assert got.silhouette == pytest.approx(s.mean(), rel=1e-6)
    per = {r.label: (r.n_rows, r.mean_silhouette) for r in vectors.silhouette_per_cluster(spark, sf001).collect()}
    for c in set(L):
        assert per[c][0] == (L == c).sum()
        assert per[c][1] == pytest.approx(s[L == c].mean(), rel=1e-6, abs=1e-12)


def test_silhouette_single_row_cluster_and_errors(spark):
    # Made-up points: cluster 2 has one row, so its silhouette is 0.
    df = spark.createDataFrame([(0, [0.0, 0.0]), (0, [0.0, 1.0]), (1, [5.0, 5.0]), (1, [5.0, 6.0]), (2, [9.0, 9.0])],
                               "c int, v array<double>")
    per = {r.cluster: r.mean_silhouette for r in S.by_cluster(df, "v", "c").collect()}
    assert per[2] == 0.0
    with pytest.raises(S.SilhouetteError):
        S.overall(df.where("c = 0"), "v", "c").collect()


def test_assign_fixed_centres(spark, sf001):
    e = pd.read_parquet(f"{sf001}/embeddings.parquet")
    e = e[e.embedding.notna()]
    e = e[[not any(pd.isna(x)) for x in e.embedding]].sort_values("vec_id")
    seen, centres = set(), []
    for vid, emb in zip(e.vec_id, e.embedding):
        key = tuple(emb)
        if key not in seen:
            seen.add(key)
            centres.append((vid, np.array(emb, dtype=float)))
        if len(centres) == 10:
            break
    got = {r.vec_id: r.centre_vec_id for r in vectors.assign_fixed_centres(spark, sf001).collect()}
    assert len(got) == len(e)
    for vid, emb in zip(e.vec_id, e.embedding):
        d = [((np.array(emb, dtype=float) - c) ** 2).sum() for _, c in centres]
        assert got[vid] == centres[int(np.argmin(d))][0]


def test_silhouette_in_blocks_of_clusters_matches_pairwise(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 23, 200)
    points = rng.normal(size=(200, 3)) + labels[:, None] % 5
    df = spark.createDataFrame([(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, points))], "i int, c int, v array<double>")
    got = {r.i: r.s for r in S.per_row(df, "v", "c", ["i"], block_cells=12).collect()}
    assert [got[i] for i in range(200)] == pytest.approx(_brute(points, labels), abs=1e-9)


def test_equally_near_centres_go_to_the_smaller_key(spark, tmp_path):
    # Made-up points on a line: the odd places lie halfway between two of the ten centres.
    rows = [(i, [float(2 * ((7 * i) % 10))]) for i in range(10)] + [(10 + i, [float(2 * i + 1)]) for i in range(9)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    centre = {v[0]: i for i, v in rows[:10]}
    got = {r.vec_id: r.centre_vec_id for r in vectors.assign_fixed_centres(spark, str(tmp_path)).collect()}
    assert got == {i: i if i < 10 else min(centre[v[0] - 1], centre[v[0] + 1]) for i, v in rows}
