"""Group spelling variants: words that differ from a much more frequent word in one letter.

Two words one edit apart are found without comparing all words.  One word is
cut into two halves, its chunks.  An edit leaves one of them whole: the first
in its place, or the second, shifted by the difference in length, which is one
at most.  The other word contributes the positional grams that such a chunk of
a word of its own length, or of one letter more or less, can have become.
Halves of short words are too common to meet by alone, so the edited half is
cut in two again, and the quarter of it that is still whole must match too.
Words that meet are then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from potluck.session import new_work_dir

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(df: DataFrame, text: str = "text", letters: str = LETTERS, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """How often each word occurs in all texts: `word`, `n`.

    Words are the longest runs of `letters` with A-Z lower-cased; those of fewer
    than `shortest` letters or `fewest` occurrences are left out.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))
    # Counted as written first, so only different words are lower-cased.
    written = df.select(F.explode(found).alias("written")).groupBy("written").agg(F.count("*").alias("n"))
    words = written.groupBy(F.translate("written", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= fewest)


def _without(word: Column, start: Column, letters: Column) -> Column:
    """A word around a gap of so many letters, with the gap marked."""
    return F.concat(F.substring(word, F.lit(1), start), F.lit("|"), F.substring(word, start + letters + 1, F.length(word)))


def _keys(word: Column, longer: int) -> list[Column]:
    """What `word` has left if one quarter of a word was edited that has `longer` letters more than it.

    The uncut half comes whole, the edited half without the edited quarter.
    """
    cut = F.length(word) + longer
    half = F.floor(cut / 2).cast("int")
    first, second = F.floor(half / 2).cast("int"), half + F.floor((cut - half) / 2).cast("int")
    places = [F.lit(0), first, half, second, cut]
    return [F.struct(cut.alias("length"), F.lit(i).alias("quarter"), _without(word, places[i], places[i + 1] - places[i] - longer).alias("left")) for i in range(4)]


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of different `word`s one inserted, deleted or replaced letter apart: `word`, `n`, `near`, `near_n`."""
    chunks = words.select("word", "n", F.explode(F.array(*_keys(F.col("word"), 0))).alias("key"))
    grams = F.array(*[key for longer in (-1, 0, 1) for key in _keys(F.col("word"), longer)])
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(grams).alias("key"))
    # Twelve keys a word take far more memory than a small file of words suggests, so no side is broadcast.
    # Words that differ in one of several equal letters share more than one key.
    return chunks.join(others.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """For each `word` (unique, with its number `n`) the word it is a variant of, if any.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`.  `form` is the most
    frequent of the `n_near` words one letter away (the first in code-point order
    of several), if it occurs at least `times` as often; `root` is where the chain
    of forms ends, the word itself if it has none.  Null words are left out.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or chains of forms may run in circles")
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")
    words.select("word", "n").where("word is not null").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= F.col("n") * times
    found = words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n"))
    found.withColumn("root", F.coalesce("form", "word")).write.parquet(f"{folder}/0")
    found, step = spark.read.parquet(f"{folder}/0"), 0
    # Each step doubles the length of chain that a root has followed.
    while True:
        further = found.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        if found.join(further, "root", "left_semi").isEmpty():
            return found.select("word", "form", "root", "n", "n_near", "form_n")
        step += 1
        moved = found.join(further, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        moved.write.parquet(f"{folder}/{step}")
        found = spark.read.parquet(f"{folder}/{step}")
