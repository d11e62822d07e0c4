"""Feature stages: stop-word removal, hashed term counts, IDF and word vectors.

All stages are MLlib transformers or estimators, so they run in the JVM and
can be saved inside a ``PipelineModel``.  Helper jobs unpack their sparse
output into ``(row, bucket, value)`` rows with built-in expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Word2Vec
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.functions.vectors import sparse_entries

NUM_BUCKETS = 8000          # width of the hashed term-count vector
IDF_MIN_DOC_FREQ = 5        # buckets seen in fewer documents get IDF 0
W2V_VECTOR_SIZE = 100       # width of a learned word vector
W2V_MIN_COUNT = 5           # words seen fewer times get no vector
W2V_WINDOW = 5
W2V_SEED = 42
W2V_ROWS_PER_PARTITION = 100_000


def stop_words_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def hashing_tf(input_col: str = "filtered", output_col: str = "raw_features",
               num_features: int = NUM_BUCKETS) -> HashingTF:
    """Signed MurmurHash3 (x86, 32-bit, seed 42) of each term, non-negative modulo `num_features`."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "raw_features", output_col: str = "features",
        min_doc_freq: int = IDF_MIN_DOC_FREQ) -> IDF:
    """ln((N + 1) / (df + 1)) per bucket, and 0 where df < `min_doc_freq`."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def word2vec(input_col: str = "filtered", output_col: str = "features", n_rows: int | None = None,
             vector_size: int = W2V_VECTOR_SIZE, min_count: int = W2V_MIN_COUNT,
             window: int = W2V_WINDOW, seed: int = W2V_SEED,
             rows_per_partition: int = W2V_ROWS_PER_PARTITION) -> Word2Vec:
    """Skip-gram word vectors; a row's vector is the mean over its words, unknown
    words counting in the divisor.

    Training runs on one partition for each `rows_per_partition` rows, whose
    vectors are averaged.
    """
    parts = max(1, -(-(n_rows or 1) // rows_per_partition))
    return Word2Vec(inputCol=input_col, outputCol=output_col, vectorSize=vector_size,
                    minCount=min_count, windowSize=window, seed=seed, numPartitions=parts)


def remove_stop_words(df: DataFrame, input_col: str = "tokens", output_col: str = "filtered") -> DataFrame:
    return stop_words_remover(input_col, output_col).transform(df)


def explode_vector(df: DataFrame, vec_col: str, keys: list[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per stored entry of a vector column: keys, index and value."""
    e = df.select(*keys, F.explode(sparse_entries(F.col(vec_col))).alias("e"))
    return e.select(*keys, F.col("e.index").cast("int").alias(index_name),
                    F.col("e.value").cast("double").alias(value_name))


def word_buckets(words: DataFrame, word_col: str = "word", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add ``bucket``: the hashed bucket of each single word, via HashingTF."""
    one = words.withColumn("_one", F.array(F.col(word_col)))
    h = hashing_tf("_one", "_h", num_features).transform(one)
    return h.withColumn("bucket", F.element_at(sparse_entries(F.col("_h")), 1).getField("index").cast("int")) \
        .drop("_one", "_h")
