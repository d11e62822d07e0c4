"""Tell the language of texts: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language on the executors; the matrix of log
probabilities (languages by `BUCKETS` numbers) is broadcast.  Texts are scored
in batches: the n-grams of a batch form a sparse matrix, whose product with the
log probabilities sums up each text's evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from potluck.llm.workers import text_session

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
BLOCK = 1 << 17


def ngram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every character n-gram of the texts, about `BLOCK` characters at a time.

    Texts are lower-cased and put between spaces.  A long text is spread over
    several blocks, which overlap so that no n-gram is lost or counted twice.
    """
    longest = max(ORDERS)
    parts, owners, size = [], [], 0
    for number, text in enumerate(texts):
        text = f" {text.lower()} "
        for at in range(0, len(text), BLOCK):
            parts.append((text[at : at + BLOCK + longest - 1], min(BLOCK, len(text) - at)))
            owners.append(number)
            size += len(parts[-1][0])
            if size >= BLOCK:
                yield _ngrams(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _ngrams(parts, owners)


def _ngrams(parts: list[tuple[str, int]], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that start in the first characters (as many as given) of each part and end inside it."""
    codes = np.frombuffer("".join(p for p, _ in parts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(p) for p, _ in parts])
    ends = np.cumsum(sizes)
    place = np.arange(len(codes))
    left = np.repeat(ends, sizes) - place
    starts = place - np.repeat(ends - sizes, sizes) < np.repeat([n for _, n in parts], sizes)
    text = np.repeat(owners, sizes)
    value, found_text, found = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, min(max(ORDERS), len(codes)) + 1):
        value[: len(codes) - n + 1] = value[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :] + np.uint64(1)
        if n in ORDERS:
            whole = starts & (left >= n)
            mixed = (value[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(48)).astype(np.int64))
            found_text.append(text[whole])
    return np.concatenate(found_text), np.concatenate(found)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> dict:
    """Languages and their log probabilities, from all rows with a text and a language.

    Each language's n-gram counts are summed on the executors, so the driver
    gets at most `BUCKETS` numbers for a language.  Rows with a null text or
    language are left out.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            labels = sorted(set(names))
            label = np.array([labels.index(n) for n in names])
            for owner, bucket in ngram_blocks(texts):
                found = np.bincount(label[owner] * BUCKETS + bucket, minlength=len(labels) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(labels, found):
                    totals[name] = totals.get(name, 0) + row
            for name in names:
                documents[name] = documents.get(name, 0) + 1
        for name, row in totals.items():
            used = np.flatnonzero(row)
            buckets, numbers = np.append(used, -1), np.append(row[used], documents[name])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(buckets)), pa.array(buckets, pa.int64()), pa.array(numbers, pa.int64())], ["lang", "bucket", "n"])

    text_session(labelled)
    rows = labelled.select(F.col(text), F.col(language).cast("string")).dropna()
    summed = rows.mapInArrow(counts, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(summed["lang"].to_pylist()))
    matrix, prior = np.full((BUCKETS, len(names)), smoothing), np.ones(len(names))
    column = np.array([names.index(n) for n in summed["lang"].to_pylist()], np.int64)
    bucket, n = summed["bucket"].to_numpy(), summed["n"].to_numpy()
    grams = bucket >= 0
    matrix[bucket[grams], column[grams]] += n[grams]
    prior[column[~grams]] = n[~grams]
    return {"languages": names, "log_prob": np.log(matrix / matrix.sum(axis=0)).astype(np.float32), "prior": np.log(prior / prior.sum())}


def predict(df: DataFrame, model: dict, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most likely language, and its probability among those learned, as columns `language` and `score`.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if no language was learned.  Columns that already have these names
    are replaced.
    """
    shared = text_session(df).sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def scored(column: pa.Array) -> pa.Array:
        model = shared.value
        names, table = model["languages"], model["log_prob"]
        texts = [t or "" for t in column.to_pylist()]
        evidence = np.tile(model["prior"], (len(texts), 1))
        for owner, bucket in ngram_blocks(texts) if names else ():
            for k in range(len(names)):
                evidence[:, k] += np.bincount(owner, weights=table[bucket, k], minlength=len(texts))
        best, share = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if names:
            odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
            for i, winner in enumerate(odds.argmax(axis=1)):
                if any(map(str.isalpha, texts[i])):
                    best[i], share[i] = names[winner], odds[i, winner] / odds[i].sum()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(share)], ["lang_pred", "score"])

    kept = [c for c in df.columns if c not in (language, score)]
    found = df.withColumn("__found", scored(F.col(text)))
    return found.select(*kept, F.col("__found.lang_pred").alias(language), F.col("__found.score").alias(score))


def held_out(key: Column, remainder: int = 2, folds: int = 4) -> Column:
    """True for the rows kept from training: those whose key, as text, has this CRC-32 remainder."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(folds)) == remainder, F.lit(False))
