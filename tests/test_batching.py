import random

import pytest
from pyspark.sql import functions as F

from potluck.operators.batching import count_or_age_batches, dense_positions
from plain_rules import plain_batches

SEC = 1_000_000

# Arrival times (seconds) and expected batch sizes, the last possibly open.
DOCUMENTED = [
    ([0] * 250, [(100, "count"), (100, "count"), (50, None)]),
    ([0, 10, 29], [(3, None)]),
    ([0, 10, 30, 31], [(3, "age"), (1, None)]),
    ([0, 100, 200], [(2, "age"), (1, "age")]),
    ([0, 30, 55, 60], [(2, "age"), (2, "age")]),
]


def _frame(spark, keyed_rows):
    data = [(k, o, t) for k, rows in keyed_rows.items() for o, t in rows]
    df = spark.createDataFrame(data, "k int, o long, t long")
    return df.withColumn("ts", F.timestamp_micros("t"))


def _run(spark, keyed_rows, chunk_rows, max_records=100, max_age=30):
    df = _frame(spark, keyed_rows)
    out = count_or_age_batches(df, "k", "o", "ts", max_records=max_records,
                               max_age_seconds=max_age, chunk_rows=chunk_rows)
    got = {}
    for r in out.collect():
        got.setdefault(r.k, {})[r.o] = (r.batch_index, r.close_reason)
    return got


@pytest.mark.parametrize("chunk_rows", [1, 3, 7, 1000])
def test_documented_cases(spark, chunk_rows):
    keyed = {i: [(10 + 3 * j, t * SEC) for j, t in enumerate(times)] for i, (times, _) in enumerate(DOCUMENTED)}
    got = _run(spark, keyed, chunk_rows)
    for i, (times, expected) in enumerate(DOCUMENTED):
        labels = [got[i][10 + 3 * j] for j in range(len(times))]
        sizes = []
        for idx, reason in labels:
            if sizes and sizes[-1][0] == idx:
                sizes[-1][1] += 1
            else:
                sizes.append([idx, 1, reason])
        assert [(n, r) for _, n, r in sizes] == expected
        assert [idx for idx, _, _ in sizes] == list(range(1, len(sizes) + 1))


@pytest.mark.parametrize("seed,chunk_rows,max_records", [(1, 5, 4), (2, 13, 10), (3, 64, 7), (4, 2, 3)])
def test_matches_plain_rule_on_random_streams(spark, seed, chunk_rows, max_records):
    rnd = random.Random(seed)
    keyed = {}
    for k in range(4):
        t, rows, off = 0, [], rnd.randint(0, 50)
        for _ in range(rnd.randint(0, 120) if k else 150):
            off += rnd.choice([1, 1, 2, 7])
            t += rnd.choice([0, 1, 2, 5, 12, 40]) * SEC
            late = rnd.random() < 0.1
            rows.append((off, t - (rnd.randint(1, 60) * SEC if late else 0)))
        keyed[k] = rows
    got = _run(spark, keyed, chunk_rows, max_records=max_records, max_age=30)
    for k, rows in keyed.items():
        expected = plain_batches(rows, max_records, 30 * SEC)
        assert [got.get(k, {}).get(o) for o, _ in rows] == expected, k


def test_dense_positions_small_blocks(spark):
    df = spark.createDataFrame([(1, o) for o in [5, 9, 100, 101, 4000]] + [(2, 7)], "k int, o long")
    out = dense_positions(df, "k", "o", block=8).collect()
    assert sorted((r.k, r.o, r._pos) for r in out) == [
        (1, 5, 0), (1, 9, 1), (1, 100, 2), (1, 101, 3), (1, 4000, 4), (2, 7, 0)]


def test_events_by_type_with_long_age_limit(spark, sf001):
    import pandas as pd

    ev = pd.read_parquet(f"{sf001}/events.parquet")[["event_id", "ts", "event_type"]].dropna()
    ev = ev.drop_duplicates(["event_type", "event_id"])
    df = spark.createDataFrame(ev).withColumn("ts", F.col("ts").cast("timestamp"))
    out = count_or_age_batches(df, "event_type", "event_id", "ts", max_records=100,
                               max_age_seconds=36 * 3600, chunk_rows=500)
    got = {(r.event_type, r.event_id): (r.batch_index, r.close_reason) for r in out.collect()}
    reasons = set()
    for kind, g in ev.sort_values("event_id").groupby("event_type"):
        rows = [(int(i), int(pd.Timestamp(t).value // 1000)) for i, t in zip(g.event_id, g.ts)]
        expected = plain_batches(rows, 100, 36 * 3600 * SEC)
        assert [got[(kind, i)] for i, _ in rows] == expected
        reasons |= {r for _, r in expected}
    assert {"count", "age"} <= reasons
