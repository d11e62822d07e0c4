"""Search, language, URL, licence and pipeline checks on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from potluck.llm import hamming_topk, language_id, license_scan, license_texts, url_filter


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(-2**63, 2**63 - 1, 400)
    codes[100:160] = codes[0]  # many rows with one code
    codes[200:260] = codes[1] ^ (1 << rng.integers(0, 62, 60))
    rows = [(i, int(c)) for i, c in enumerate(codes)] + [(None, 5), (1000, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, code bigint")
    got = hamming_topk.nearest_codes(df, F.col("vec_id") % 50 == 0, k=7, shard_rows=90, block_rows=3).collect()
    wanted = set()
    for q in range(0, 400, 50):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        best = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:7]
        wanted |= {(q, rank + 1, int(i), int(distance[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, got)) == wanted and len(got) == len(wanted)
    assert hamming_topk.nearest_codes(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    vectors = spark.createDataFrame([([1.0, -1.0, None, float("nan"), 2.0],), (None,), ([],)], "embedding array<double>")
    assert [r.code for r in hamming_topk.with_codes(vectors).collect()] == [0b10001, None, 0]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("clash"))
    out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~out))
    found = language_id.predict(docs.where(out), model)
    assert found.count() > 100 and found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the that and",)], "text string")
    assert [r.lang_pred for r in language_id.predict(odd, model).collect()] == ["und", "und", "und", "en"]
    nothing = language_id.train(docs.limit(0))
    assert [r.lang_pred for r in language_id.predict(odd, nothing).collect()] == ["und"] * 4


def test_ngrams_do_not_depend_on_blocks(monkeypatch):
    texts = ["abcdefghij" * 5, "", "xyz"]
    count = lambda: sorted((int(o), int(b)) for owner, bucket in language_id.ngram_blocks(texts) for o, b in zip(owner, bucket))
    whole = count()
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert count() == whole
    assert len(whole) == sum(len(t) + 2 - n + 1 for t in texts for n in language_id.ORDERS if len(t) + 2 >= n)


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "a.b": "block"}
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://X.Example.NET/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "a://b://example.com/de/": ("b:", "//example.com/de/", None, "allow"),
        "x://c.a.b#f": ("c.a.b", "", "a.b", "block"), "x://example.com/de/?://": ("example.com", "/de/", "example.com/de/", "block"),
    }
    df = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, host string")
    got = url_filter.judge(df, rules).collect()
    assert len(got) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert url_filter.judge(df.limit(0), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many errors at each level
    keys = [f"k{i}" for i in range(6000)]
    table = spark.createDataFrame([(k,) for k in keys], "key string")
    levels = url_filter.build_cascade(table.limit(0).union(spark.createDataFrame([(k,) for k in keys[::10]], "key string")), table)
    assert len(levels) > 2
    assert url_filter.listed(keys, levels).tolist() == [i % 10 == 0 for i in range(6000)]


def test_license_notices_are_found_whole_and_nowhere_else(spark):
    words = [random.Random(i).choice(["the", "under", "version", "license", "lorem", "is", "apache"]) for i in range(300)]
    noise = " ".join(words)
    apache = license_scan.NOTICES["Apache-2.0"]
    texts = [None, "", noise, f"{noise}\n{apache}\n{noise}", f"{apache} {apache}", "# licensed under the\n# Apache License,\n# version 2.0", "Released under the MIT License."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.license, r.notice) for r in license_scan.scan_licenses(df).collect() if r.doc_id != 2)
    plain = apache.rstrip(".")
    assert [g for g in got if g[0] >= 4] == [(4, "Apache-2.0", plain)] * 2 + [(5, "Apache-2.0", texts[5][2:]), (6, "MIT", "Released under the MIT License")]
    assert (3, "Apache-2.0", plain) in got


def test_licence_texts_and_file_headers_are_found(spark):
    texts = license_texts.standard_texts()
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "Apache-2.0", "MPL-2.0"} <= {name for name, _ in texts}
    rows = [(i, f"Some words before it.\n{text}\nSome words after it.") for i, (_, text) in enumerate(texts)]
    several = ["MIT", "BSD-3-Clause", "ISC"]
    rows.append((len(texts), "\n".join(dict(reversed(texts))[name] for name in several)))
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(i, name) for i, (name, _) in enumerate(texts)] + [(len(texts), name) for name in several]
    assert all(r.coverage == 1 for r in got)


def test_similar_notices_are_not_taken_for_each_other(spark):
    cases = {
        "Released under the BSD License.": "LicenseRef-BSD",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under the Zlib License.": None,
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the Apache License, Version 3.0. See section 2.0.": None,
        "This work is licensed under the GNU General Public License v3": "GPL-3.0",
        "This work is licensed under the General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Free Documentation License, version 3.": None,
        license_texts.MIT.replace("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ""): None,
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(df).collect()}
    assert [got.get(i) for i in range(len(cases))] == list(cases.values())


def test_alignment_follows_the_longest_chain_of_anchors():
    assert license_scan.longest_rising([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])
    pairs = license_scan.align("x a the b y the c".split(), "a the b the c".split())
    assert pairs == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 4)]


def test_pipeline_keeps_clean_documents_once(spark):
    clean = [" ".join(random.Random(i).choices([f"word{j}" for j in range(900)], k=80)) for i in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [(50, clean[3].upper(), "en"), (60, None, None), (61, "12 34", "en"), (62, "", "en")]
    rows += [(7, clean[7], "en"), (7, clean[8] + " other words here now", "en"), (None, "a text without an id", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.count() == len(rows) - 3
    once = corpus_pipeline.drop_equal_texts(spark, known, "")
    assert once.columns == docs.columns
    assert sorted(str(r.doc_id) for r in once.collect()) == sorted([*(str(i) for i in range(30) if i != 3), "50", "7", "None"])
    assert corpus_pipeline.drop_near_duplicates(spark, once, "").where("doc_id is null").count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_texts_stay_where_no_language_is_named(spark):
    texts = ["plain words", "Été", "漢字", None, "", "12 34 !?"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1, 2]


def test_repeated_rows_stay_once_without_near_duplicates(spark):
    texts = [" ".join(random.Random(i).choices([f"word{j}" for j in range(900)], k=80)) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[5]], key=str)


def test_codes_of_wide_vectors_depend_on_all_numbers(spark):
    rng = np.random.default_rng(4)
    start, ends = rng.standard_normal(64), rng.standard_normal((2, 236))
    close = np.append(start, ends[0]) + 0.01 * rng.standard_normal(300)
    vectors = [np.append(start, ends[0]), close, np.append(start, ends[1]), -np.append(start, ends[0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4, [None, float("nan"), *[0.0] * 98])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    codes = np.array([r.code for r in hamming_topk.with_codes(df).orderBy("vec_id").collect()])
    near, far, opposite = np.bitwise_count((codes[1:4] ^ codes[0]).view(np.uint64))
    assert near <= 4 and far >= 12 and opposite == 64 and codes[4] == 0
