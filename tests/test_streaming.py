
import pyarrow as pa
import pyarrow.parquet as pq

from potluck.operators.batching import count_or_age_batches
from potluck.streaming import jobs
from potluck.streaming.sources import folder_stream


def _split_log(src: str, folder: str, parts: int) -> list[str]:
    """Write the message log as several files, in offset order per partition."""
    t = pq.read_table(src).to_pandas().sort_values(["msg_offset", "msg_partition"])
    chunks = [t.iloc[len(t) * i // parts: len(t) * (i + 1) // parts] for i in range(parts)]
    paths = []
    for i, c in enumerate(chunks):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(c, preserve_index=False), p)
        paths.append(p)
    return paths



def test_resumable_ingest_exactly_once_across_restarts(spark, sf001, tmp_path):
    src = f"{sf001}/recipe_messages.parquet"
    parts = tmp_path / "parts"
    landing = tmp_path / "landing"
    parts.mkdir()
    landing.mkdir()
    staged = _split_log(src, str(parts), 4)
    schema = spark.read.parquet(src).schema
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    import shutil
    for i, p in enumerate(staged):
        shutil.copy(p, landing / f"{i:03d}.parquet")
        jobs.resumable_ingest(folder_stream(spark, str(landing), schema, max_files_per_trigger=1), sink, ck)
    jobs.resumable_ingest(folder_stream(spark, str(landing), schema, max_files_per_trigger=1), sink, ck)
    got = spark.read.parquet(sink)
    assert got.count() == spark.read.parquet(src).count()
    assert got.select("msg_partition", "msg_offset").distinct().count() == got.count()


def test_stream_batching_matches_table_batching(spark, sf001, tmp_path):
    src = f"{sf001}/recipe_messages.parquet"
    parts = tmp_path / "parts"
    landing = tmp_path / "landing"
    parts.mkdir()
    landing.mkdir()
    staged = _split_log(src, str(parts), 3)
    schema = spark.read.parquet(src).schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    import shutil
    for i, p in enumerate(staged):
        shutil.copy(p, landing / f"{i:03d}.parquet")
        jobs.ingest_batches(folder_stream(spark, str(landing), schema, max_files_per_trigger=1), out, ck,
                            max_records=7, max_age_seconds=30, chunk_rows=50)
    got = {(r.msg_partition, r.msg_offset): (r.batch_index, r.closed, r.n_records)
           for r in jobs.batched_rows(spark, out).collect()}
    from potluck.sources import messages as M
    good = M.with_decoded(spark.read.parquet(src)).where("not corrupt")
    table = count_or_age_batches(good, "msg_partition", "msg_offset", "msg_ts", max_records=7)
    tb = table.toPandas()
    sizes = tb.groupby(["msg_partition", "batch_index"]).size()
    closed = tb.groupby(["msg_partition", "batch_index"]).closes.max()
    assert len(got) == len(tb)
    for r in tb.itertuples():
        key = (r.msg_partition, r.batch_index)
        assert got[(r.msg_partition, r.msg_offset)] == (r.batch_index, bool(closed[key]), int(sizes[key]))
    files = spark.read.text(f"{out}/files").count()
    assert files == int(closed.sum())
    q = {(r.msg_partition, r.msg_offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    want = {(r.msg_partition, r.msg_offset, r.reason) for r in M.quarantine(spark.read.parquet(src)).collect()}
    assert q == want



def test_out_of_order_offsets_fail_loudly(spark, tmp_path):
    import datetime as dt

    from potluck.streaming.jobs import OutOfOrderError
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = "msg_partition int, msg_offset long, topic string, msg_ts timestamp, value binary"
    t0 = dt.datetime(2026, 3, 2)
    # Made-up messages: the second file holds an offset older than the first file's.
    first = spark.createDataFrame([(0, 10, "t", t0, b"{}")], schema)
    second = spark.createDataFrame([(0, 5, "t", t0, b"{}")], schema)
    first.coalesce(1).write.parquet(str(landing / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = lambda: folder_stream(spark, str(landing / "*"), first.schema, max_files_per_trigger=1)
    jobs.ingest_batches(src(), out, ck)
    second.coalesce(1).write.parquet(str(landing / "b"))
    import pytest
    with pytest.raises(Exception) as err:
        jobs.ingest_batches(src(), out, ck)
    assert "OutOfOrderError" in str(err.value) or isinstance(err.value, OutOfOrderError)


def test_running_trigger_returns_live_query(spark, sf001, tmp_path):
    src = f"{sf001}/recipe_messages.parquet"
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = _split_log(src, str(landing), 2)
    schema = spark.read.parquet(src).schema
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    q = jobs.resumable_ingest(folder_stream(spark, str(landing), schema), sink, ck,
                              trigger={"processingTime": "1 second"})
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(sink).count() == spark.read.parquet(src).count()
    assert len(staged) == 2


def test_cluster_counts_without_models(spark, sf001, tmp_path):
    requests = spark.readStream.schema(spark.read.parquet(f"{sf001}/score_requests.parquet").schema) \
        .option("pathGlobFilter", "score_requests.parquet").parquet(sf001)
    jobs.cluster_counts(requests, {}, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "out" / "counts")).count() == 0


def test_groups_resume_at_their_commits(spark, sf0001):
    import json

    from plain_rules import plain_batches
    from potluck.plans.streams import resume_from_commits

    log = spark.read.parquet(f"{sf0001}/recipe_messages.parquet").orderBy("msg_partition", "msg_offset").collect()
    latest = {}
    for c in sorted(spark.read.parquet(f"{sf0001}/consumer_commits.parquet").collect(), key=lambda c: (c.committed_at, c.committed_offset)):
        latest[c.group_id, c.msg_partition] = c.committed_offset

    def is_object(value):
        try:
            return isinstance(json.loads(bytes(value).decode()), dict)
        except (TypeError, ValueError):
            return False

    wanted = set()
    for group in {g for g, _ in latest}:
        for part in {m.msg_partition for m in log}:
            rows = [(m.msg_offset, int(m.msg_ts.timestamp() * 1_000_000 + 0.5)) for m in log
                    if m.msg_partition == part and m.msg_offset >= latest.get((group, part), 0) and is_object(m.value)]
            wanted |= {(group, part, offset, index) for (offset, _), (index, _) in zip(rows, plain_batches(rows))}
    got = resume_from_commits(spark, sf0001).collect()
    assert {(r.group_id, r.msg_partition, r.msg_offset, r.batch_index) for r in got} == wanted and len(got) == len(wanted)


def test_a_later_run_continues_at_the_saved_positions(spark, tmp_path):
    import datetime as dt

    from potluck.plans.streams import resume_from_commits

    # Made-up log: partition 1 gets no further messages, and the log grows between the runs.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = "msg_partition int, msg_offset long, topic string, msg_ts timestamp, value binary"
    log = str(tmp_path / "recipe_messages.parquet")
    spark.createDataFrame([("g", 0, 2, at), ("g", 1, 9, at), ("h", 0, 0, at)],
                          "group_id string, msg_partition int, committed_offset long, committed_at timestamp").write.parquet(str(tmp_path / "consumer_commits.parquet"))

    def run(rows):
        spark.createDataFrame([(p, o, "t", at, b"{}" if o != 4 else b"bad") for p, o in rows], schema).coalesce(1).write.mode("append").parquet(log)
        found = resume_from_commits(spark, str(tmp_path), str(tmp_path / "progress")).collect()
        return sorted((r.group_id, r.msg_partition, r.msg_offset) for r in found)

    assert run([(0, 1), (0, 2), (0, 4), (1, 7)]) == [("g", 0, 2), ("h", 0, 1), ("h", 0, 2), ("h", 1, 7)]
    assert run([(0, 5), (0, 6)]) == [("g", 0, 5), ("g", 0, 6), ("h", 0, 5), ("h", 0, 6)]
    assert run([(1, 8), (1, 9)]) == [("g", 1, 9), ("h", 1, 8), ("h", 1, 9)]
