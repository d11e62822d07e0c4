"""Near-duplicates by shared shingles against brute force, on made-up texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from potluck.llm import minhash

WORDS = [f"w{i}" for i in range(500)]


def plain_set(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


def plain_groups(rows, words, percent=80):
    """Number of shingles and smallest reachable id of every row."""
    sets = [plain_set(text, words) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and label[i] != label[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label = [label[j] if x == label[i] else x for x in label]
    ids = {x: min((rows[i][0] for i in range(len(rows)) if label[i] == x and rows[i][0] is not None), default=None) for x in label}
    return sorted((str(rows[i][0]), len(sets[i]), ids[label[i]]) for i in range(len(rows)))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("words", [4, 5])
def test_groups_equal_brute_force(spark, words):
    rng = random.Random(words)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(3, 150))) for _ in range(25)]
    # One base has many copies, of which a part are too far from each other to be linked directly.
    crowd = " ".join(rng.choices(WORDS, k=90))
    texts = base + [edited(rng, b, n) for b in base for n in (1, 2, 3)] + [edited(rng, crowd, rng.randint(0, 4)) for _ in range(80)]
    texts += ["one two three four", "ONE two\tthree  four", "one two three", "É a b c d", "é a b c d", "x " * 30, "x " * 50, base[0].upper(), base[0]]
    rows = list(enumerate(texts)) + [(3, texts[3]), (7, crowd), (None, base[5]), (None, "alone with no key at all")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string").repartition(3)
    got = minhash.near_duplicates(df, words=words, first_turn=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == plain_groups(rows, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_texts_without_words_stay_alone(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in minhash.near_duplicates(df).collect()) == [(i, 0, i, True) for i in (1, 2, 3, 4)]
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_long_texts_are_cut_without_losing_shingles(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=3000))
    whole = minhash.shingle_set(text, 5)
    assert len(whole) == len(plain_set(text, 5))
    monkeypatch.setattr(minhash, "blocks", lambda t: (" ".join(t.split()[i : i + 3]) for i in range(0, 3000, 3)))
    assert (minhash.shingle_set(text, 5) == whole).all()


def test_texts_with_one_common_passage_rarely_meet(spark):
    rng = random.Random(3)
    passage = " ".join(rng.choices(WORDS, k=40))
    texts = [passage + " " + " ".join(rng.choices(WORDS, k=25)) for _ in range(600)]
    rows = list(enumerate(texts + [edited(rng, text, 1) for text in texts[:40]]))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in minhash.near_duplicates(df).collect()) == plain_groups(rows, 5)
    signed = minhash.with_signatures(df).select(F.col("doc_id").alias("node"), "found.signature", F.explode("found.bands").alias("bucket"))
    crowd = minhash._least_crowded(signed).groupBy("bucket").count()
    assert crowd.agg(F.max("count")).first()[0] < signed.groupBy("bucket").count().agg(F.max("count")).first()[0] / 4


def test_bitmaps_differ_in_no_more_bits_than_their_sets():
    rng = random.Random(4)
    for changes in (0, 1, 5, 40):
        text = " ".join(rng.choices(WORDS, k=rng.randint(50, 900)))
        a, b = minhash.shingle_set(text, 4), minhash.shingle_set(edited(rng, text, changes), 4)
        bits = sum(int(x).bit_count() for x in (minhash.bitmap(a) ^ minhash.bitmap(b)).view("uint64"))
        assert bits <= len(set(a.tolist()) ^ set(b.tolist())) and (bits > 0) == (changes > 0)


def test_texts_a_little_too_far_apart_are_rarely_compared_whole(spark, monkeypatch):
    rng = random.Random(5)
    base = " ".join(rng.choices(WORDS, k=150))
    rows = list(enumerate(edited(rng, base, 4) for _ in range(250)))
    compared, count = spark.sparkContext.accumulator(0), minhash._in_both.func

    def counted(a: pa.Array, b: pa.Array) -> pa.Array:
        compared.add(len(a))
        return count(a, b)

    monkeypatch.setattr(minhash, "_in_both", F.arrow_udf(counted, "bigint"))
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == plain_groups(rows, 4)
    assert compared.value < 2_500  # of 31,125 pairs


def test_rows_are_picked_by_broadcast_bitmaps(spark):
    nodes = [0, 1, 7, 8, 32767, 32768, 32769, 65536, (3 << 33) + 5, (3 << 33) + 40000]
    near = sorted({n + d for n in nodes for d in (-1, 0, 1) if n + d >= 0})
    df = spark.createDataFrame([(n, "x") for n in near], "node bigint, other string")
    got = minhash._only(df, spark.createDataFrame([(n,) for n in nodes + nodes], "node bigint"))
    assert got.columns == ["node", "other"] and sorted(r.node for r in got.collect()) == nodes
