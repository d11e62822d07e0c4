import json

import pytest
from pyspark.sql import functions as F

from potluck.functions import json as J
from potluck.functions import text as T
from potluck.session import read_table
from plain_rules import cleaned, phrases_between_commas, tokens_of_array, tokens_of_text

# Inputs from the documented tokenizer cases, with their expected word sets.
TEXT_CASES = [
    (None, []),
    ("", []),
    (" , ,", []),
    ("ground, fresh", []),
    ("oil and some other brand", ["oil"]),
    ("egg, Egg, EGGS", ["egg", "eggs"]),
    ("salt,pepper", ["pepper", "salt"]),
    ("salt/pepper", ["saltpepper"]),
    ('["brown sugar", "milk"]', ["brown", "milk", "sugar"]),
    ("2 cups Fresh Basil (torn)", ["basil", "cups"]),
    ("100g flour, 250 g sugar", ["100g", "250", "flour", "sugar"]),
    ("1/2 oz rum", ["rum"]),
    ("butter (soft, unsalted)", ["butter", "soft", "unsalted"]),
    ("a (b (c) ddd) eee", ["ddd", "eee"]),
    ("rye(x)meal", ["ryemeal"]),
    ("salt to taste", ["salt"]),
    ("salt to  taste", ["salt", "taste"]),
    ("cu'p", ["cup"]),
    ("sun-dried tomatoes", ["sun-", "tomatoes"]),
    ("jalapeño, crème fraîche", ["crme", "frache", "jalapeo"]),
    ("maél", ["mal"]),
    ("½cup milk", ["cup", "milk"]),
    ("tab\there, nbsp word\x1cctl", ["ctl", "here", "nbsp", "tab", "word"]),
]

ARRAY_CASES = [
    ('["Olive Oil", null, " "]', ["oil", "olive"]),
    ('["salt,pepper"]', ["saltpepper"]),
    ('["butter (soft, unsalted)"]', ["butter"]),
    ("[250, 12]", ["250"]),
    ("[true, {\"a\": 1}, [\"nested\"], \"kept\"]", ["kept", "true"]),
    ("[]", []),
]


def test_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXT_CASES)], "i int, t string")
    got = {r.i: sorted(r.tokens) for r in df.select("i", T.tokenize_text(F.col("t")).alias("tokens")).collect()}
    for i, (text, expected) in enumerate(TEXT_CASES):
        assert got[i] == sorted(expected), text
        assert sorted(tokens_of_text(text)) == sorted(expected), text


def test_tokenize_sql_matches_column_expression(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXT_CASES)], "i int, t string")
    a = df.select("i", T.tokenize_text(F.col("t")).alias("x"))
    b = df.selectExpr("i", f"{T.tokenize_sql('t')} as x")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_array_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(ARRAY_CASES)], "i int, t string")
    v = F.parse_json(F.col("t"))
    got = {r.i: sorted(r.tokens) for r in df.select("i", T.tokenize_variant(v).alias("tokens")).collect()}
    for i, (raw, expected) in enumerate(ARRAY_CASES):
        assert got[i] == sorted(expected), raw
        assert sorted(tokens_of_array(json.loads(raw))) == sorted(expected), raw


# Expected results worked out by hand: (text, value as JSON or None).
JSON_CASES = [
    ('{"a": 1}', '{"a":1}'), (' {"a": 1} \n', '{"a":1}'), ('{"a": 1, "a": 2}', '{"a":2}'), ("[]", "[]"), ('"x"', '"x"'),
    ('{"row_no":"2"} xyz', None), ('{"a":1}{"b":2}', None), ('{"a":1},{"b":2}', None), ("[1,2]]", None), ('{"a":1},"end"]', None),
    ('{"a":1', None), ("", None), (" ", None), (None, None), ("{'a':1}", None), ('{"a":NaN}', None),
]


def test_only_one_whole_json_value_parses(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(JSON_CASES)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", F.to_json(J.parse_json(F.col("t"))).alias("v")).collect()}
    assert got == {i: v for i, (_, v) in enumerate(JSON_CASES)}


def test_records_of_batch_bodies(spark):
    bodies = ['[{"a":1}, {"a":2}]', ' [ ]', '{"a":3}', '[{"a":1}] x', "5", '[{"a":1}', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(bodies)], "i int, t string")
    got = [r.v for r in df.orderBy("i").select(F.to_json(J.parse_records(F.col("t"))).alias("v")).collect()]
    assert got == ['[{"a":1},{"a":2}]', "[]", '[{"a":3}]', None, None, None, None]


def test_no_record_of_a_huge_file_is_lost(spark):
    record = F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}'))
    body = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 140), ","), F.lit("]"))
    assert spark.range(1_000_000, 1_000_001).select(F.size(J.parse_records(body)).alias("n")).first().n == 140


def test_variant_kinds(spark):
    rows = ['{"NER": "salt"}', '{"NER": ["salt"]}', '{"NER": null}', "{}", '{"NER": 5}']
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    v = F.try_variant_get(F.parse_json("t"), "$.NER", "variant")
    kinds = [r.k for r in df.select(T.json_kind(v).alias("k")).collect()]
    assert kinds == ["string", "array", "null", "missing", "other"]


@pytest.mark.parametrize("table_dir", ["sf001", "odd"])
def test_tokenizer_matches_plain_rule_on_table(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    df = read_table(spark, folder, "recipe_rows").select("row_no", "NER")
    out = df.select(
        "row_no", "NER",
        T.tokenize_text(F.col("NER")).alias("tokens"),
        T.split_phrases(F.col("NER")).alias("phrases"),
        T.clean_phrases(F.col("NER")).alias("cleaned"),
    ).toPandas()
    for r in out.itertuples():
        assert sorted(r.tokens) == sorted(tokens_of_text(r.NER)), r.NER
        assert list(r.phrases) == phrases_between_commas(r.NER), r.NER
        assert list(r.cleaned) == [cleaned(p) for p in phrases_between_commas(r.NER)], r.NER


def test_numbers_in_lists_keep_their_text(spark):
    long = "1234567890" * 4 + "1234"
    rows = ['{"NER": [100.0, "a.b0c"]}', '{"NER": [%s]}' % long, '{"NER": [1, null, {"a": 2.50}, [3.5], 12.50, true]}', '{"NER": [5.0], "NER": [700.0]}', '{"NER": "salt 1.0"}']
    df = spark.createDataFrame(list(enumerate(rows)), "i int, t string")
    value = J.field_variant(J.parse_json(F.col("t")), "NER")
    got = {r.i: sorted(r.x) for r in df.select("i", T.tokenize_variant(value, J.element_texts(F.col("t"), "NER")).alias("x")).collect()}
    assert got == {0: ["1000", "ab0c"], 1: [long], 2: ["125", "true"], 3: ["7000"], 4: ["salt"]}
