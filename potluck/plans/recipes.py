"""Jobs over the recipe table: cleaning, word statistics, features and clusters.

Each job takes the session and the folder of input tables and returns a
DataFrame.  Word sets are computed with built-in expressions and features
and clusters with MLlib stages; no Python runs on executors here.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.functions import text as T
from potluck.operators import clustering as C
from potluck.operators import features as feat
from potluck.operators import sketches
from potluck.operators.columns import add_once
from potluck.operators.parallel import map_concurrently
from potluck.session import new_work_dir, read_table

K_DEFAULT = 10
K_SWEEP = range(2, 21)


def recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recipe_rows")


def with_tokens(df: DataFrame, text_col: str = "NER") -> DataFrame:
    """Add ``tokens``, the word set of `text_col`, computed once even if filtered on."""
    return add_once(df, "tokens", T.tokenize_text(F.col(text_col)))


def corpus(df: DataFrame) -> DataFrame:
    """Rows with non-null text whose word set is not empty, with ``tokens``."""
    t = with_tokens(df.where(F.col("NER").isNotNull()))
    return t.where(F.size("tokens") > 0)


# ---------------------------------------------------------------- text jobs

def split_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipe's ingredient text as trimmed, lower-case, non-empty phrases in order."""
    return recipes(spark, tables_dir).select("row_no", T.split_phrases(F.col("NER")).alias("phrases"))


def clean_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phrase with notes, noise words and punctuation removed, white space collapsed."""
    return recipes(spark, tables_dir).select("row_no", T.clean_phrases(F.col("NER")).alias("cleaned"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipe's set of cleaned ingredient words; null text gives []."""
    return recipes(spark, tables_dir).select("row_no", T.tokenize_text(F.col("NER")).alias("tokens"))


def filter_has_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes whose text is not null and yields at least one word, with the words."""
    return corpus(recipes(spark, tables_dir)).select("row_no", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recipe's word set without English stop words."""
    t = with_tokens(recipes(spark, tables_dir).select("row_no", "NER"))
    return feat.remove_stop_words(t, "tokens", "filtered").select("row_no", "filtered")


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of recipes whose word set contains each word (map-side partial counts)."""
    t = with_tokens(recipes(spark, tables_dir).select("NER"))
    return t.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n_recipes"))


def usable_rows_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: rows, rows that yield words, and distinct words used.

    One pass: each row's words are exploded with their position, and the
    row is counted once, at its first word (or at its empty set).  A first
    aggregation by (site, word) dedups words map-side, so a large site costs
    its distinct words, not its rows; a second sums per site.
    """
    t = with_tokens(recipes(spark, tables_dir).select("site", "NER"))
    usable = F.col("NER").isNotNull() & (F.size("tokens") > 0)
    e = t.select("site", usable.alias("usable"), F.posexplode_outer("tokens").alias("pos", "token"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    pairs = e.groupBy("site", "token").agg(
        F.count_if(first).alias("rows"), F.count_if(first & F.col("usable")).alias("usable_rows"))
    return pairs.groupBy("site").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.sum("usable_rows").cast("bigint").alias("n_usable"),
        F.count("token").alias("n_tokens"))


def tokens_per_recipe_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recipes have each number of distinct words, zero included."""
    t = with_tokens(recipes(spark, tables_dir).select("NER"))
    return t.groupBy(F.size("tokens").cast("int").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("n_recipes"))


def hash_bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct filtered words."""
    filtered = remove_stop_words(spark, tables_dir)
    vocab = filtered.select(F.explode("filtered").alias("word")).distinct()
    b = feat.word_buckets(vocab, "word")
    g = b.groupBy("bucket").agg(F.count(F.lit(1)).cast("int").alias("n_words"),
                                F.sort_array(F.collect_list("word")).alias("words"))
    return g.where("n_words >= 2")


# ---------------------------------------------------------------- sketches

def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct words, overall and per site (rsd 0.05)."""
    t = with_tokens(recipes(spark, tables_dir).select("site", "NER"))
    return sketches.distinct_tokens(t, "site", "tokens")


def approx_token_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of words per recipe (rank error 0.01)."""
    t = with_tokens(recipes(spark, tables_dir).select("NER"))
    return sketches.size_quantiles(t, "tokens")


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words found in the most recipes, with their recipe counts."""
    t = with_tokens(recipes(spark, tables_dir).select("NER"))
    return sketches.top_tokens(t, "tokens", 20)


# ---------------------------------------------------------------- features

def _filtered_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(recipes(spark, tables_dir).select("row_no", "NER")).select("row_no", "tokens")
    return feat.remove_stop_words(c, "tokens", "filtered")


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row, bucket, tf) of each recipe's filtered words hashed into 8000 buckets."""
    t = with_tokens(recipes(spark, tables_dir).select("row_no", "NER"))
    f = feat.remove_stop_words(t, "tokens", "filtered")
    h = feat.hashing_tf("filtered", "raw_features").transform(f)
    return feat.explode_vector(h, "raw_features", ["row_no"], "bucket", "tf")


def _tfidf(spark: SparkSession, tables_dir: str):
    f = _filtered_corpus(spark, tables_dir)
    h = feat.hashing_tf("filtered", "raw_features").transform(f).persist()
    model = feat.idf("raw_features", "features").fit(h)
    return model, model.transform(h)


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row, bucket, tf * idf) over the usable recipes; IDF learned on the same rows."""
    _, out = _tfidf(spark, tables_dir)
    return feat.explode_vector(out, "features", ["row_no"], "bucket", "value")


def idf_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket the usable recipes use."""
    f = _filtered_corpus(spark, tables_dir).persist()
    n_docs = f.count()
    h = feat.hashing_tf("filtered", "raw_features").transform(f)
    e = feat.explode_vector(h, "raw_features", ["row_no"], "bucket", "tf")
    dfreq = e.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = F.when(F.col("df") >= feat.IDF_MIN_DOC_FREQ,
                 F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0))
    return dfreq.select("bucket", "df", idf.alias("idf"))


# ---------------------------------------------------------------- word vectors

def word2vec_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered words seen at least five times in the usable recipes, with counts."""
    f = _filtered_corpus(spark, tables_dir)
    return f.select(F.explode("filtered").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")).where(F.col("count") >= feat.W2V_MIN_COUNT)


def word2vec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean learned word vector (100 wide) of each usable recipe."""
    f, n = C.training_input(_filtered_corpus(spark, tables_dir), ["row_no"])
    model = feat.word2vec("filtered", "vec", n_rows=n).fit(f)
    return model.transform(f).select("row_no", vector_to_array("vec").alias("vector"))


# ---------------------------------------------------------------- clustering

def _fit_on_corpus(spark: SparkSession, tables_dir: str, feature_method: str, algo: str, k: int):
    c, n = C.training_input(corpus(recipes(spark, tables_dir).select("row_no", "NER")).select("row_no", "tokens"),
                            ["row_no"])
    model = C.fit(c, feature_method, algo, k, n_rows=n)
    return model, model.transform(c)


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k = 10) cluster of each usable recipe's TF-IDF vector."""
    _, out = _fit_on_corpus(spark, tables_dir, "tfidf", "kmeans", K_DEFAULT)
    return out.select("row_no", F.col("prediction").cast("int").alias("cluster"))


def bisecting_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bisecting k-means (at most 10 leaves) cluster of each usable recipe."""
    _, out = _fit_on_corpus(spark, tables_dir, "tfidf", "bkm", K_DEFAULT)
    return out.select("row_no", F.col("prediction").cast("int").alias("cluster"))


def fit_cluster_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Labels of the usable recipes under all four feature/clusterer pairs (k = 10).

    Each fitted model is stored as ``<feature_method>_<algo>`` below
    `model_dir` (a fresh folder by default), so it can label rows again.
    """
    model_dir = model_dir or new_work_dir(spark, "fitted_models")
    c, n = C.training_input(corpus(recipes(spark, tables_dir).select("row_no", "NER")).select("row_no", "tokens"),
                            ["row_no"])

    def one_pair(pair: tuple[str, str]) -> DataFrame:
        fm, algo = pair
        model = C.fit(c, fm, algo, K_DEFAULT, n_rows=n)
        C.save_model(model, model_dir, f"{fm}_{algo}")
        return model.transform(c).select(F.lit(fm).alias("feature_method"), F.lit(algo).alias("algo"),
                                         "row_no", F.col("prediction").cast("int").alias("cluster"))

    # One corpus, four independent fits submitted side by side.
    parts = map_concurrently(one_pair, [(fm, algo) for fm in C.FEATURE_METHODS for algo in C.ALGOS])
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def k_sweep_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of TF-IDF k-means for each k from 2 to 20.

    Features are computed once and persisted; each k refits only k-means.
    """
    c, n = C.training_input(corpus(recipes(spark, tables_dir).select("row_no", "NER")).select("row_no", "tokens"),
                            ["row_no"])
    f = feat.remove_stop_words(c, "tokens", "filtered")
    h = feat.hashing_tf("filtered", "raw_features").transform(f)
    vecs = feat.idf("raw_features", "features").fit(h).transform(h).select("row_no", "features").persist()

    def one_k(k: int) -> tuple:
        pred = C.clusterer("kmeans", k).fit(vecs).transform(vecs).persist()
        n_clusters = pred.select("prediction").distinct().count()
        sil = C.silhouette(pred) if n_clusters >= 2 else None
        pred.unpersist()
        return (k, n_clusters, sil)

    # The fits share the persisted vectors and are independent of each other.
    rows = map_concurrently(one_k, K_SWEEP)
    vecs.unpersist()
    return spark.createDataFrame(rows, "k int, n_clusters int, silhouette double")


def cluster_representatives(tokens: DataFrame, key: str, feature_method: str = "tfidf",
                            algo: str = "kmeans", k: int = K_DEFAULT) -> DataFrame:
    """Cluster word sets and name each cluster by its smallest key: (key, group_rep).

    Cluster ids are arbitrary; the smallest member key is a stable name, so
    two runs (or a known grouping) can be compared row by row.
    """
    data, n = C.training_input(tokens.select(key, "tokens"), [key])
    model = C.fit(data, feature_method, algo, k, n_rows=n)
    pred = model.transform(data).select(key, "prediction").persist()
    reps = pred.groupBy("prediction").agg(F.min(key).alias("group_rep"))
    # At most k clusters: the representative table is bounded by k rows.
    return pred.join(F.broadcast(reps), "prediction").select(key, "group_rep")


# ---------------------------------------------------------------- SQL statements (DuckDB)
# DuckDB statements of the text jobs, over a view per table.  DuckDB regexes
# have no look-around and an ASCII-only word boundary, so non-ASCII letters
# and digits are first mapped to '_' (a word character that the punctuation
# step deletes anyway) and Unicode spaces to ' '.

_SPACES_SQL = r"[\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NOISE_SQL = ("oz|ounce|g|gram|kg|lb|pound|cup|tbsp|tsp|ml|l|to taste|as needed|chopped|sliced|diced|minced|"
              "peeled|fresh|dried|ground|optional")
_FILLERS_SQL = "'and','the','for','with','into','onto','from','or','some','other','type','brand'"


def _ascii_words_sql(expr: str) -> str:
    s = f"regexp_replace({expr}, '{_SPACES_SQL}', ' ', 'g')"
    s = f"regexp_replace({s}, '[^\\x00-\\x7F\\P{{L}}]', '_', 'g')"
    return f"regexp_replace({s}, '[^\\x00-\\x7F\\P{{N}}]', '_', 'g')"


def tokens_sql(col: str) -> str:
    """DuckDB expression: the word set of text column `col`."""
    return _tokens_sql(col)


def _tokens_sql(col: str) -> str:
    s = _ascii_words_sql(f"lower(coalesce({col}, ''))")
    s = f"regexp_replace({s}, '\\([^),]*\\)', '', 'g')"
    s = f"regexp_replace({s}, '\\b({_NOISE_SQL})\\b', '', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9\\s,-]', '', 'g')"
    return f"list_distinct(list_filter(regexp_extract_all({s}, '[a-z0-9-]{{3,}}'), lambda w: w not in ({_FILLERS_SQL})))"


TOKENS_OF_NER_SQL = _tokens_sql("NER")

TOKENIZE_TEXT_SQL = f"select row_no, {TOKENS_OF_NER_SQL} as tokens from recipe_rows"

FILTER_HAS_TOKENS_SQL = f"""
select row_no, tokens from (select row_no, NER, {TOKENS_OF_NER_SQL} as tokens from recipe_rows)
where NER is not null and len(tokens) > 0
"""

TOKEN_DOCUMENT_FREQUENCY_SQL = f"""
select token, count(*) as n_recipes
from (select unnest({TOKENS_OF_NER_SQL}) as token from recipe_rows)
group by token
"""

TOKENS_PER_RECIPE_HISTOGRAM_SQL = f"""
select cast(len({TOKENS_OF_NER_SQL}) as integer) as n_tokens, count(*) as n_recipes
from recipe_rows group by 1
"""

USABLE_ROWS_BY_SITE_SQL = f"""
with t as (select site, NER, {TOKENS_OF_NER_SQL} as tokens from recipe_rows),
rows as (select site, count(*) as n_rows,
                count(*) filter (where NER is not null and len(tokens) > 0) as n_usable
         from t group by site),
words as (select site, count(distinct token) as n_tokens
          from (select site, unnest(tokens) as token from t) group by site)
select rows.site, n_rows, n_usable, coalesce(n_tokens, 0) as n_tokens
from rows left join words on rows.site is not distinct from words.site
"""

_TRIM_SQL = f"'^(\\s|{_SPACES_SQL})+|(\\s|{_SPACES_SQL})+$'"

SPLIT_PHRASES_SQL = f"""
select row_no,
       list_filter(list_transform(string_split(lower(coalesce(NER, '')), ','),
                                  lambda p: regexp_replace(p, {_TRIM_SQL}, '', 'g')),
                   lambda p: p <> '') as phrases
from recipe_rows
"""


def _clean_phrase_sql(p: str) -> str:
    s = _ascii_words_sql(p)
    s = f"regexp_replace({s}, '\\([^)]*\\)', '', 'g')"
    s = f"regexp_replace({s}, '\\b({_NOISE_SQL})\\b', '', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9\\s-]', '', 'g')"
    return f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"


CLEAN_PHRASES_SQL = f"""
select row_no, list_transform(phrases, lambda p: {_clean_phrase_sql('p')}) as cleaned
from ({SPLIT_PHRASES_SQL})
"""


def array_tokens_sql(json_expr: str) -> str:
    """DuckDB expression: the word set of a JSON array, each string, number or boolean one phrase."""
    elements = f"json_extract({json_expr}, '$[*]')"
    as_text = ("list_transform(list_filter({e}, lambda x: json_type(x) in "
               "('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')), "
               "lambda x: case when json_type(x) = 'VARCHAR' then x ->> '$' "
               "when json_type(x) = 'DOUBLE' then cast(cast(x as double) as varchar) "
               "else cast(x as varchar) end)").format(e=elements)
    phrases = f"list_filter(list_transform({as_text}, lambda p: regexp_replace(lower(p), {_TRIM_SQL}, '', 'g')), " \
              f"lambda p: p <> '')"
    words = f"flatten(list_transform({phrases}, lambda p: regexp_extract_all({_clean_phrase_sql('p')}, " \
            f"'[a-z0-9-]{{3,}}')))"
    return f"list_distinct(list_filter({words}, lambda w: w not in ({_FILLERS_SQL})))"


def field_text_sql(obj: str, key: str) -> str:
    """DuckDB expression: a JSON field as text (string as is, null/missing null, else JSON text)."""
    path = f"'$.\"{key}\"'"
    return (f"case when json_type({obj}, {path}) = 'VARCHAR' then {obj} ->> {path} "
            f"when json_type({obj}, {path}) = 'NULL' then null "
            f"else cast(json_extract({obj}, {path}) as varchar) end")


def ner_kind_sql(obj: str) -> str:
    path = "'$.\"NER\"'"
    return (f"case when json_type({obj}, {path}) is null then 'missing' "
            f"when json_type({obj}, {path}) = 'NULL' then 'null' "
            f"when json_type({obj}, {path}) = 'VARCHAR' then 'string' "
            f"when json_type({obj}, {path}) = 'ARRAY' then 'array' else 'other' end")


def ner_tokens_sql(obj: str) -> str:
    """DuckDB expression: word set of a record's NER field, by its JSON type."""
    path = "'$.\"NER\"'"
    return (f"case when json_type({obj}, {path}) = 'VARCHAR' then {_tokens_sql(f'({obj} ->> {path})')} "
            f"when json_type({obj}, {path}) = 'ARRAY' then {array_tokens_sql(f'json_extract({obj}, {path})')} "
            f"else cast([] as varchar[]) end")


# MLlib's English stop-word list (181 words, in the library's order), for the SQL statements.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these",
    "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each",
    "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than",
    "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're",
    "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't",
    "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

_STOP_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


def filtered_sql(tokens_expr: str) -> str:
    """DuckDB expression: a word list without English stop words (words are lower case)."""
    return f"list_filter({tokens_expr}, lambda w: w not in ({_STOP_SQL}))"


# MurmurHash3 x86 32-bit (seed 42) of a word's bytes, non-negative modulo 8000, as
# HashingTF computes it.  Words here are ASCII, so a character is a byte.
_MASK = "4294967295"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) & {_MASK}) | (({x}) >> {32 - r}))"


def _mix_k(k: str) -> str:
    k1 = f"((({k}) * 3432918353) & {_MASK})"
    return f"((({_rotl(k1, 15)}) * 461845907) & {_MASK})"


def _mix_h(h: str, k: str) -> str:
    return f"((({_rotl(f'xor({h}, {_mix_k(k)})', 13)}) * 5 + 3864292196) & {_MASK})"


def _byte(w: str, i: str) -> str:
    return f"cast(ascii(substr({w}, {i}, 1)) as hugeint)"


def word_buckets_sql(words_sql: str) -> str:
    """DuckDB query: (word, bucket) for each row of `words_sql`, which has a column ``word``."""
    n = "length(word)"
    blocks = " | ".join(f"({_byte('word', f'b * 4 + {j + 1}')} << {8 * j})" for j in range(4))
    body = (f"list_reduce(list_transform(range({n} // 4), lambda b: {blocks}), "
            f"lambda h, k: {_mix_h('h', 'k')}, cast(42 as hugeint))")
    tail = " | ".join(f"(case when {n} % 4 >= {j + 1} then {_byte('word', f'{n} // 4 * 4 + {j + 1}')} << {8 * j} "
                      f"else 0 end)" for j in range(3))
    return f"""
with a as (select word, {body} as h, {tail} as tk, {n} as n from ({words_sql})),
b as (select word, xor(h, case when n % 4 > 0 then {_mix_k('tk')} else 0 end) as h, n from a),
c as (select word, xor(h, cast(n as hugeint)) as h from b),
d as (select word, (xor(h, h >> 16) * 2246822507) & {_MASK} as h from c),
e as (select word, (xor(h, h >> 13) * 3266489909) & {_MASK} as h from d),
f as (select word, xor(h, h >> 16) as h from e)
select word, cast(((case when h >= 2147483648 then h - 4294967296 else h end) % 8000 + 8000) % 8000
                  as integer) as bucket
from f
"""


REMOVE_STOP_WORDS_SQL = f"select row_no, {filtered_sql(TOKENS_OF_NER_SQL)} as filtered from recipe_rows"

_CORPUS_FILTERED_SQL = f"""
select row_no, {filtered_sql('tokens')} as filtered
from (select row_no, NER, {TOKENS_OF_NER_SQL} as tokens from recipe_rows)
where NER is not null and len(tokens) > 0
"""

WORD2VEC_VOCABULARY_SQL = f"""
select word, count(*) as count from (select unnest(filtered) as word from ({_CORPUS_FILTERED_SQL}))
group by word having count(*) >= 5
"""

_ROW_WORDS_SQL = f"select row_no, unnest(filtered) as word from ({REMOVE_STOP_WORDS_SQL})"

HASHING_TF_SQL = f"""
with w as ({_ROW_WORDS_SQL}),
b as ({word_buckets_sql('select distinct word from w')})
select row_no, bucket, cast(count(*) as double) as tf from w join b using (word) group by row_no, bucket
"""

IDF_BY_BUCKET_SQL = f"""
with c as ({_CORPUS_FILTERED_SQL}),
w as (select row_no, unnest(filtered) as word from c),
b as ({word_buckets_sql('select distinct word from w')}),
df as (select bucket, count(distinct row_no) as df from w join b using (word) group by bucket)
select bucket, df, case when df >= 5 then ln(((select count(*) from c) + 1.0) / (df + 1.0)) else 0.0 end as idf
from df
"""

TF_IDF_SQL = f"""
with c as ({_CORPUS_FILTERED_SQL}),
w as (select row_no, unnest(filtered) as word from c),
b as ({word_buckets_sql('select distinct word from w')}),
tf as (select row_no, bucket, count(*) as tf from w join b using (word) group by row_no, bucket),
df as (select bucket, count(*) as df from tf group by bucket)
select row_no, bucket,
       tf * case when df >= 5 then ln(((select count(*) from c) + 1.0) / (df + 1.0)) else 0.0 end as value
from tf join df using (bucket)
"""

HASH_BUCKET_COLLISIONS_SQL = f"""
with v as (select distinct word from ({_ROW_WORDS_SQL})),
b as ({word_buckets_sql('select word from v')})
select bucket, cast(count(*) as integer) as n_words, list(word order by word) as words
from b group by bucket having count(*) >= 2
"""
