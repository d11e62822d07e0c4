"""Spelling variants against brute force, on made-up words."""

import random
import re
from collections import Counter

from potluck.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = [word, form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[2]][1]:
            row[2] = rows[row[2]][1]
    return sorted(map(tuple, rows.values()))


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    counts = {"aaaaa": 50, "aaaaaa": 20, "aaaaaaa": 9, "aaaab": 50, "éclair": 40, "eclair": 20, "clair": 10, "abcab": 3, "abcabc": 6}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randint(5, 9)))
        counts[word] = rng.randint(3, 9)
        for _ in range(4):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("" if kind == 0 and len(word) > 5 else rng.choice("abé")) + word[at + (kind < 2):]
            counts[word] = counts.get(word, 0) + rng.randint(3, 60)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = spelling.spelling_variants(words.unionByName(spark.createDataFrame([(None, 5)], words.schema)))
    assert sorted(tuple(r) for r in got.collect()) == plain_variants(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_small_files_of_words_are_not_broadcast(spark, tmp_out, capsys):
    words = spark.createDataFrame([("butter", 9), ("buter", 3)], "word string, n bigint")
    words.write.parquet(f"{tmp_out}/words")
    near = spelling.near_words(spark.read.parquet(f"{tmp_out}/words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {(r.word, r.near) for r in near.collect()} == {("butter", "buter"), ("buter", "butter")}


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "12 ??", "Crème-brûlée CRÈME crème", "Butter butter2butter", "butter " * 5000, "short word ÀÉÎÕÜ àéîõü×÷", "x" * 100_000] + ["Übermut"] * 3
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    wanted = Counter("".join(c.lower() if c < "a" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert got == {w: n for w, n in wanted.items() if len(w) >= 5 and n >= 3}
    assert spelling.word_counts(df.limit(0)).count() == 0
