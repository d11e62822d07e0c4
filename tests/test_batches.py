import json
import re

import pandas as pd
import pytest

from potluck.plans import batches
from potluck.sources.batch_files import MissingFieldError, NoBatchFilesError
from plain_rules import json_text_equal, tokens_of_json_field

NAME = re.compile(r"^recipes_batch_(\d{8}_\d{6})_(\d+)\.json$")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _records(folder):
    files = pd.read_parquet(f"{folder}/batch_files.parquet")
    out, bad = [], []
    for path, body in zip(files.file_path, files.body):
        try:
            v = json.loads(body)
        except ValueError:
            bad.append(path)
            continue
        if isinstance(v, dict):
            v = [v]
        elif not isinstance(v, list):
            bad.append(path)
            continue
        for i, rec in enumerate(v, start=1):
            out.append((path, i, rec if isinstance(rec, dict) else {}))
    return files, out, bad


def _text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    try:
        return json_text_equal(a, b)
    except ValueError:
        return a == b


def test_compact_and_scan(spark, folder):
    files, recs, bad = _records(folder)
    got = {(r.file_path, r.position): r for r in batches.compact_batch_files(spark, folder).collect()}
    assert len(got) == len(recs)
    for path, pos, rec in recs:
        g = got[(path, pos)]
        for f in ["title", "link", "source", "site"]:
            assert _same(g[f], _text(rec.get(f)))
        ner = rec.get("NER", "<missing>")
        kind = "missing" if ner == "<missing>" else tokens_of_json_field(rec)[0]
        assert g.ner_kind == kind
        assert _same(g.ner, _text(ner) if kind in ("string", "array") else None)
    scanned = batches.json_batch_scan(spark, folder).collect()
    assert len(scanned) == len(recs)


def test_prepare_training_rows_and_funnel(spark, folder):
    files, recs, bad = _records(folder)
    got = {(r.file_path, r.position): sorted(r.tokens) for r in batches.prepare_training_rows(spark, folder).collect()}
    expected = {}
    for path, pos, rec in recs:
        kind, tokens = tokens_of_json_field(rec)
        if kind not in ("missing", "null") and tokens:
            expected[(path, pos)] = sorted(tokens)
    assert got == expected
    f = batches.row_funnel(spark, folder).first()
    assert f.rows_read == len(recs)
    assert f.rows_usable == len(expected)
    assert f.rows_with_ner == sum(1 for _, _, r in recs if r.get("NER") is not None)
    assert f.files_unreadable == len(bad)
    assert f.files_read == len({p for p, _, _ in recs})


def test_filter_not_null(spark, folder):
    _, recs, _ = _records(folder)
    got = batches.filter_not_null(spark, folder).collect()
    assert len(got) == sum(1 for _, _, r in recs if r.get("NER") is not None)


def test_inventory_and_slices(spark, folder):
    files, recs, bad = _records(folder)
    paths = sorted(files.file_path, key=lambda p: p.encode("utf-8"))
    inv = {r.file_path: r for r in batches.batch_file_inventory(spark, folder).collect()}
    for rank, p in enumerate(paths, start=1):
        r = inv[p]
        assert r.name_rank == rank
        m = NAME.match(p.rsplit("/", 1)[-1])
        assert (r.file_index is None) == (m is None)
        if m:
            assert r.file_index == int(m.group(2))
            assert r.stamp.strftime("%Y%m%d_%H%M%S") == m.group(1)
        assert r.readable == (p not in bad)
    n = len(paths)
    sizes = [max(1, n // 3), max(1, 2 * n // 3), n]
    sl = batches.cumulative_slices(spark, folder).collect()
    for i, size in enumerate(sizes):
        members = sorted((r.file_rank, r.file_path) for r in sl if r.slice_idx == i)
        assert members == [(k + 1, paths[k]) for k in range(size)]


def test_preview_and_guard(spark, folder):
    prev = batches.preview_tokens(spark, folder).collect()
    usable = sorted(((r.file_path.encode(), r.position) for r in batches.prepare_training_rows(spark, folder).collect()))
    assert [(r.file_path.encode(), r.position) for r in prev] == usable[:3]
    for r in prev:
        assert len(r.ner_preview) <= 70
    for r in batches.min_rows_guard(spark, folder).collect():
        assert r.passes == (r.n_rows >= r.min_rows)


def test_fails_without_files_or_field(spark):
    empty = spark.createDataFrame([], "file_path string, body string")
    with pytest.raises(NoBatchFilesError):
        from potluck.sources import batch_files as B
        B.require_files(empty)
    # Made-up batch file whose records carry no ingredient field.
    files = spark.createDataFrame([("/x/recipes_batch_20260101_000000_1.json", '[{"title": "a"}]')],
                                  "file_path string, body string")
    from potluck.sources import batch_files as B
    with pytest.raises(MissingFieldError):
        B.require_field(B.explode_records(files), "NER")


def test_stamps_are_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F
    from potluck.plans.messages import batch_files_of
    from potluck.sources import batch_files as B
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("/x/recipes_batch_20260302_235959_7.json",)], "p string")
        stamp, index = B.name_parts(F.col("p"))
        r = df.select(F.unix_micros(stamp).alias("us"), index.alias("i")).first()
        assert r.us == 1772495999 * 1_000_000 and r.i == 7
        labels = spark.createDataFrame([(0, 5, 1, True, "count")],
                                       "msg_partition int, msg_offset long, batch_index long, closes boolean, "
                                       "close_reason string")
        decoded = spark.createDataFrame([(0, 5, 1772495999 * 1_000_000, "{}")],
                                        "msg_partition int, msg_offset long, us long, record string") \
            .select("msg_partition", "msg_offset", F.timestamp_micros("us").alias("msg_ts"), "record")
        name = batch_files_of(labels, decoded).first().file_name
        assert name == "recipes_batch_20260302_235959_1.json"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
