"""Exact and near-duplicate detection against brute force, on made-up rows."""

import hashlib
import random

import numpy as np
import xxhash

from potluck.llm import exact_dedup, simhash
from potluck.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def made_up_rows():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(60)]
    near = [b.replace(" w1", " v1", 1) for b in base] + [base[0] + f" end{i}" for i in range(40)]
    texts = [None, "", " \t", "One", "one", "ONE", "É", "é", *base, *base[:20], *near]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return rows + rows[8:11] + [(None, "one", "x"), (5, "other text", "x")]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_are_grouped_and_the_largest_id_stays(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string, keep string")
    got = exact_dedup.equal_texts(df.repartition(5), files_per_batch=2).collect()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(lower(text), []).append(i)
    wanted = sorted((str(i), max((k for k in groups[lower(t)] if k is not None)), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in got) == wanted
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.equal_texts(df.limit(0)).count() == 0


def test_texts_with_one_digest_are_told_apart(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id bigint, text string")
    digests = df.selectExpr("sha2(lower(text), 256) text_sha256").distinct()
    got = exact_dedup._by_text(df, digests, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    labels, codes = np.arange(len(prints)), np.array(prints, np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= radius
    while True:
        new = np.array([labels[row].min() for row in near])
        if (new == labels).all():
            return labels
        labels = new


def test_near_duplicates_equal_brute_force(spark):
    rows = [r for r in made_up_rows() if r[0] is not None]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = simhash.near_duplicates(df).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    labels = components(prints, 4)
    smallest = [min(rows[j][0] for j in np.flatnonzero(labels == label)) for label in labels]
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == sorted((r[0], p, s) for r, p, s in zip(rows, prints, smallest))
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_long_texts_are_hashed_in_blocks_without_losing_shingles(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS, k=5000))
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "blocks", lambda t: (t[i:i + 1] for i in range(0)) if not t else _by_words(t, 3))
    assert simhash.fingerprint(text, 4) == whole == plain_fingerprint(text)


def _by_words(text, n):
    words = text.split(" ")
    return (" ".join(words[i:i + n]) for i in range(0, len(words), n))


def test_links_survive_crowded_buckets(spark):
    # Fingerprints that differ from one centre in few bits, and so crowd the same buckets.
    rng = random.Random(5)
    prints = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(150)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(50)})
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint bigint")
    labels = components(prints, 4)
    for crowded in (10**9, 20_000):
        nodes = {r.node % 2**64: r.component for r in connected_components(simhash.near_fingerprints(df, 4, bucket_variants=crowded)).collect()}
        groups = {}
        for p, label in zip(prints, labels):
            groups.setdefault(label, set()).add(nodes.get(p, ("alone", p)))
        assert all(len(g) == 1 for g in groups.values())
        assert len(set.union(*groups.values())) == len(groups)


def test_links_of_odd_radii_equal_brute_force(spark):
    rng = random.Random(7)
    near = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for _ in range(60)}
    low = set(rng.sample(range(1 << 10), 60))
    for radius, prints, crowded in ((1, [3, 7, 10, 11], 10**9), (1, sorted(near | low), 10**9), (3, sorted(near | {p << 40 | p for p in low}), 20_000)):
        df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
        labels = components(prints, radius)
        nodes = {r.node: r.component for r in connected_components(simhash.near_fingerprints(df, radius, bucket_variants=crowded)).collect()}
        found = [nodes.get(p, p) for p in prints]
        assert len(set(zip(labels, found))) == len(set(labels)) == len(set(found))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}}
