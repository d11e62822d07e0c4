"""Recipes traced from the CSV to the batch files, and models trained on an ingested topic."""

import json

from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.plans import ingest, messages, training

FIELDS = J.RECIPE_FIELDS


def test_lost_repeated_and_altered_recipes_are_told_apart(spark):
    # Made-up recipes; some records are damaged on purpose.
    row = {f: f"{f} é" for f in FIELDS}
    rows = spark.createDataFrame([tuple([n, *[None if f == "link" else row[f] for f in FIELDS[1:]]]) for n in (1, 2, 3)],
                                 "row_no bigint, " + ", ".join(f"{f} string" for f in FIELDS[1:]))
    same = row | {"row_no": "1", "link": ""}
    sent = [same, same | {"extra": 1}, same | {"link": None}, same | {"row_no": 2, "NER": ["NER é"]}, same | {"row_no": "9"}]
    filed = [same | {"title": "Title é"}, {k: v for k, v in same.items() if k != "row_no"}, same | {"row_no": None}]

    def decoded(objects):
        return spark.createDataFrame([(json.dumps(o),) for o in objects], "t string").select(J.parse_json(F.col("t")).alias("rec"))

    got = {r.row_no: tuple(r)[1:] for r in ingest.reconcile(rows, decoded(sent), decoded(filed)).collect()}
    assert got == {
        "1": (True, 3, 1, 1, 1), "2": (True, 1, 1, 0, 0), "3": (True, 0, 0, 0, 0),
        "9": (False, 1, None, 0, None), None: (False, 0, None, 2, None),
    }


def test_models_are_trained_on_the_files_of_an_ingested_topic(spark, sf0001):
    report = training.train_from_topic(spark, sf0001).collect()
    files = messages.json_batch_sink(spark, sf0001).count()
    ks = {v.variant_id: v.k for v in training.read_variants(spark, sf0001)}
    assert {r.variant_id for r in report} == set(ks) and max(r.n_files for r in report) <= files
    assert any(r.status == "trained" for r in report)
    for r in report:
        if r.status == "trained":
            assert r.reason is None and sum(r.cluster_sizes) == r.n_rows and 2 <= len(r.cluster_sizes) <= ks[r.variant_id]
            assert r.cluster_sizes == sorted(r.cluster_sizes, reverse=True) and -1 <= r.silhouette <= 1
        else:
            assert r.reason and r.cluster_sizes is None and r.silhouette is None
