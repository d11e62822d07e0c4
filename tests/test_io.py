import json

from pyspark.sql import functions as F

from potluck.plans import ingest
from potluck.sources.csv import write_recipe_csv

# Made-up recipe rows with the awkward cases of CSV: quotes, commas, newlines,
# padding, accents, empty and null fields.
ODD_ROWS = [
    (1, 'Mom\'s "Best" Pie', '["1 c. flour, sifted"]', "Mix.\nBake.\r\nServe", "a.example/1", "manual",
     'salt, "pepper", oil', "a.example"),
    (2, "  padded  ", "", None, "b.example/2", "scraped", "", "b.example"),
    (3, "jalapeño crème", "½ cup, ¼ tsp", "line1\n\nline3", "c.example/3", "partner", None, None),
    (4, ",,,", '""', '"', "d", "e", "f", "g"),
]
COLUMNS = "row_no long, title string, ingredients string, directions string, link string, source string, " \
          "NER string, site string"


def test_csv_round_trip(spark, tmp_out):
    df = spark.createDataFrame(ODD_ROWS, COLUMNS)
    path = f"{tmp_out}/recipes_csv"
    write_recipe_csv(df, path)
    back = ingest.csv_scan(spark, path)
    assert back.columns == ["row_no", "title", "ingredients", "directions", "link", "source", "NER", "site"]
    got = {r.row_no: r for r in back.collect()}
    assert len(got) == len(ODD_ROWS)
    for row in ODD_ROWS:
        g = got[str(row[0])]
        for i, name in enumerate(back.columns[1:], start=1):
            assert g[name] == ("" if row[i] is None else row[i]), name


def test_publish_csv(spark, tmp_out):
    df = spark.createDataFrame(ODD_ROWS, COLUMNS)
    path = f"{tmp_out}/recipes_csv"
    write_recipe_csv(df, path)
    out = ingest.publish_csv(spark, path, f"{tmp_out}/topic").collect()
    assert len(out) == len(ODD_ROWS)
    by_id = {r.row_no: json.loads(r.value) for r in out}
    for row in ODD_ROWS:
        obj = by_id[row[0]]
        assert obj["row_no"] == str(row[0])
        assert all(isinstance(v, str) for v in obj.values())
        assert obj["NER"] == ("" if row[6] is None else row[6])
    assert spark.read.parquet(f"{tmp_out}/topic").where(F.col("value").isNull()).count() == 0


def test_batch_folder_readers_table_and_stream(spark, tmp_path):
    from potluck.sources import batch_files as B
    from potluck.streaming import jobs
    from potluck.streaming.sources import batch_file_stream

    folder = tmp_path / "batch_output"
    folder.mkdir()
    # Made-up batch files: an indented array, a lone object, a truncated body and a stray file.
    (folder / "recipes_batch_20260304_132703_1.json").write_text(
        '[\n  {"row_no": "1", "NER": "salt, pepper"},\n  {"row_no": "2", "NER": ["Olive Oil"]}\n]', encoding="utf-8")
    (folder / "recipes_batch_20260304_132704_2.json").write_text('{"row_no": "3", "title": "Crème"}', encoding="utf-8")
    (folder / "recipes_batch_20260304_132705_3.json").write_text('[{"row_no": "4"', encoding="utf-8")
    (folder / "notes.txt").write_text("not a batch file", encoding="utf-8")

    files = B.read_folder(spark, str(folder))
    assert files.count() == 3
    recs = B.record_columns(B.explode_records(files), ["row_no", "title", "NER"]).collect()
    assert sorted(r.row_no for r in recs) == ["1", "2", "3"]
    assert {r.row_no: r.title for r in recs}["3"] == "Crème"
    assert [r.file_path for r in B.unreadable(files).collect()][0].endswith("_3.json")

    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for _ in range(2):
        jobs.scan_batch_files(batch_file_stream(spark, str(folder)), sink, ck)
    streamed = spark.read.parquet(sink).collect()
    assert sorted(r.row_no for r in streamed) == ["1", "2", "3"]
    assert {r.file_path for r in streamed} == {r.file_path for r in recs}


def test_written_batches_are_read_back_as_files_and_as_a_stream(spark, tmp_path):
    import datetime as dt

    from potluck.plans.messages import batch_files_of, write_batch_files
    from potluck.sources import batch_files as B
    from potluck.streaming.sources import batch_file_stream

    # Made-up messages: partition 0 has two batches, partition 1 one.
    at = dt.datetime(2026, 3, 4, 13, 27, 3)
    rows = [(0, 1, 1), (0, 2, 1), (0, 5, 2), (1, 1, 1)]
    labels = spark.createDataFrame([(p, o, b, True) for p, o, b in rows], "msg_partition int, msg_offset bigint, batch_index bigint, closes boolean")
    decoded = spark.createDataFrame([(p, o, at, f'{{"row_no":"{p}{o}"}}') for p, o, _ in rows],
                                    "msg_partition int, msg_offset bigint, msg_ts timestamp, record string")
    folder = str(tmp_path / "batches")
    for _ in range(2):  # the second time, the files are there already
        write_batch_files(batch_files_of(labels, decoded), folder)
    names = [f"recipes_batch_{at:%Y%m%d_%H%M%S}_{i}.json" for i in (1, 2)]
    assert sorted(str(p.relative_to(folder)) for p in (tmp_path / "batches").rglob("*.json")) == [
        f"msg_partition=0/{names[0]}", f"msg_partition=0/{names[1]}", f"msg_partition=1/{names[0]}"]
    assert not list((tmp_path / "batches").glob("_*"))

    def found(files):
        records = B.record_columns(B.explode_records(files), ["row_no"]).collect()
        return sorted((r.file_path.rsplit("/", 2)[1:], r.row_no) for r in records)

    first = found(B.read_folder(spark, folder))
    assert [n for _, n in first] == ["01", "02", "05", "11"]
    assert {name for (_, name), _ in first} == {f"recipes_batch_{at:%Y%m%d_%H%M%S}_{i}.json" for i in (1, 2)}
    query = batch_file_stream(spark, folder).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start(str(tmp_path / "streamed"))
    query.awaitTermination()
    assert found(spark.read.parquet(str(tmp_path / "streamed"))) == first


def test_streams_read_one_file_and_a_folder_of_parts(spark, sf0001, tmp_path):
    from potluck.streaming.sources import table_stream

    table = spark.read.parquet(f"{sf0001}/recipe_messages.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "recipe_messages.parquet"))
    for i, folder in enumerate([sf0001, str(tmp_path)]):
        query = table_stream(spark, folder, "recipe_messages", 1).writeStream.format("parquet") \
            .option("checkpointLocation", str(tmp_path / f"ck{i}")).trigger(availableNow=True).start(str(tmp_path / f"out{i}"))
        query.awaitTermination()
        assert spark.read.parquet(str(tmp_path / f"out{i}")).exceptAll(table).isEmpty()
        assert spark.read.parquet(str(tmp_path / f"out{i}")).count() == table.count()
