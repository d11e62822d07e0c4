import json

import pandas as pd
import pytest

from potluck.plans import messages
from plain_rules import json_text_equal, plain_batches, tokens_of_json_field

FIELDS = ["row_no", "title", "ingredients", "directions", "link", "source", "NER", "site"]


def _decode(value):
    """(reason, object) of one message value, by Python's own decoders."""
    if value is None:
        return "null", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(folder):
    return pd.read_parquet(f"{folder}/recipe_messages.parquet")


def test_json_ingest_and_quarantine(spark, folder, log):
    got = {(r.msg_partition, r.msg_offset): r for r in messages.json_ingest(spark, folder).collect()}
    quarantined = {(r.msg_partition, r.msg_offset): r.reason
                   for r in messages.quarantine_messages(messages.topic_log(spark, folder)).collect()}
    assert len(got) == len(log)
    for row in log.itertuples():
        key = (row.msg_partition, row.msg_offset)
        reason, obj = _decode(row.value)
        g = got[key]
        assert g.corrupt == (reason is not None)
        assert quarantined.get(key) == reason
        for f in FIELDS:
            expected = None if obj is None else _as_text(obj.get(f))
            actual = getattr(g, f)
            if expected is not None and not isinstance(obj.get(f), str):
                assert json_text_equal(actual, expected)
            else:
                assert actual == expected


def test_tokenize_mixed_ner(spark, folder, log):
    got = {(r.msg_partition, r.msg_offset): (r.ner_kind, sorted(r.tokens))
           for r in messages.tokenize_mixed_ner(spark, folder).collect()}
    arrays = {(r.msg_partition, r.msg_offset): sorted(r.tokens)
              for r in messages.tokenize_array(spark, folder).collect()}
    expected, expected_arrays = {}, {}
    for row in log.itertuples():
        reason, obj = _decode(row.value)
        if reason:
            continue
        kind, tokens = tokens_of_json_field(obj)
        expected[(row.msg_partition, row.msg_offset)] = (kind, sorted(tokens))
        if kind == "array":
            expected_arrays[(row.msg_partition, row.msg_offset)] = sorted(tokens)
    assert got == expected
    assert arrays == expected_arrays


def test_out_of_order(spark, folder, log):
    got = {(r.msg_partition, r.msg_offset): r.lateness_us
           for r in messages.out_of_order_messages(spark, folder).collect()}
    expected = {}
    for part, g in log.sort_values("msg_offset").groupby("msg_partition"):
        best = None
        for off, ts in zip(g.msg_offset, g.msg_ts):
            us = int(ts.value // 1000)
            if best is not None and us < best:
                expected[(part, off)] = best - us
            best = us if best is None else max(best, us)
    assert got == expected


def test_resume_positions(spark, folder, log):
    commits = pd.read_parquet(f"{folder}/consumer_commits.parquet").drop_duplicates()
    got = {(r.group_id, r.msg_partition): (r.committed_offset, r.last_offset, r.remaining)
           for r in messages.resume_positions(spark, folder).collect()}
    expected = {}
    for (g, p), c in commits.groupby(["group_id", "msg_partition"]):
        latest = c.sort_values(["committed_at", "committed_offset"]).iloc[-1].committed_offset
        offs = log[log.msg_partition == p].msg_offset
        expected[(g, p)] = (int(latest), int(offs.max()) if len(offs) else None, int((offs >= latest).sum()))
    assert got == expected


def test_count_or_age_batches_table(spark, folder, log):
    got = {(r.msg_partition, r.msg_offset): (r.batch_index, r.close_reason)
           for r in messages.count_or_age_batches(spark, folder).collect()}
    for part, g in log.sort_values("msg_offset").groupby("msg_partition"):
        rows = [(o, int(t.value // 1000)) for o, t in zip(g.msg_offset, g.msg_ts)]
        assert [got[(part, o)] for o, _ in rows] == plain_batches(rows)


def test_batch_close_summary_laws(spark, folder):
    for r in messages.batch_close_summary(spark, folder).collect():
        assert r.by_count + r.by_age in (r.n_batches, r.n_batches - 1)
        assert r.max_batch <= 100


def test_json_publish_round_trip(spark, folder):
    rows = pd.read_parquet(f"{folder}/recipe_rows.parquet")
    got = {r.row_no: json.loads(bytes(r.value).decode("utf-8")) for r in messages.json_publish(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows.itertuples():
        obj = got[r.row_no]
        assert set(obj) == set(FIELDS)
        for f in FIELDS:
            v = getattr(r, f)
            assert obj[f] == v


def test_json_batch_sink(spark, folder, log, tmp_out):
    out = messages.json_batch_sink(spark, folder, f"{tmp_out}/files").collect()
    decodable = sum(1 for v in log.value if _decode(v)[0] is None)
    assert sum(r.n_records for r in out) == decodable
    bodies = spark.read.text(f"{tmp_out}/files").collect()
    assert len(bodies) == len(out)
    for b in bodies:
        arr = json.loads(b.value)
        assert isinstance(arr, list) and 1 <= len(arr) <= 100
