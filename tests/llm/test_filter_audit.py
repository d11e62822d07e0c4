"""The filter audit against brute force, on made-up rows that arrive in several files."""

import random
import re
from itertools import permutations

from potluck.llm import filter_audit


def plain_fails(rows, i):
    key, text, _ = rows[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    place = lambda k: (k is None, k or 0)
    return {f for f, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text and place(k) < place(key) for k, t, _ in rows)}.items() if fails}


def plain_audit(rows, labels):
    good, toxic = ({k for k, *marks in labels if marks[i] == 1} for i in (0, 1))
    fails = [plain_fails(rows, i) for i in range(len(rows))]
    found = []
    for part in {p or "" for *_, p in rows}:
        own = [(rows[i][0], fails[i]) for i in range(len(rows)) if (rows[i][2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            for n, f in enumerate(order):
                before = set(order[:n])
                removed = [k for k, x in own if f in x and not x & before]
                shapley[f] += len(removed)
                steps.append((part, "".join(order), n + 1, sum(not x & (before | {f}) for _, x in own), len(removed), sum(f in x and bool(x & before) for _, x in own),
                              sum(x == {f} for _, x in own), sum(k in good for k in removed), sum(k in toxic for k in removed)))
        found += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(found)


def made_up_rows():
    rng = random.Random(2)
    texts = [None, "", "Ä" * 60, "few words | here", "A B C D " * 20, "\x1c a b " * 30]
    texts += [" ".join(rng.choices([f"w{i}" for i in range(rng.choice((30, 900)))] + ["X$", "BIG"], k=rng.randint(40, 70))) for _ in range(20)]
    rows = [(i, rng.choice(texts), rng.choice(["s1", "s2", None, ""])) for i in range(120)]
    rng.shuffle(rows)
    return rows + [(None, texts[3], "s1"), (None, texts[3], "s2"), (None, "only without a key", "s1"), (7, rows[0][1], "s1"), rows[5]]


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_audit_equals_brute_force_and_goes_on_with_new_files(spark, tmp_out):
    rows, schema = made_up_rows(), "doc_id bigint, text string, source string"
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 120, 2)] + [(4, None, 1), (None, 1, 1)]
    labels = [(k, None if g is None else int(g), int(t)) for k, g, t in labels]
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for start, end in ((0, 60), (60, len(rows))):
        spark.createDataFrame(rows[start:end], schema).repartition(3).write.mode("append").parquet(f"{tmp_out}/docs")
        got = filter_audit.audit(stream(spark, f"{tmp_out}/docs", schema), marks, f"{tmp_out}/audit").collect()
        assert sorted(map(tuple, got)) == plain_audit(rows[:end], [l for l in labels if l[0] is not None])


def test_no_documents_give_no_rows(spark, tmp_out):
    schema = "doc_id bigint, text string, source string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_out}/docs")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit(stream(spark, f"{tmp_out}/docs", schema), marks, f"{tmp_out}/audit").count() == 0
