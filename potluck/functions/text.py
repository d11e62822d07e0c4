"""Column expressions that turn ingredient text into cleaned word sets.

Everything here is a built-in Spark expression (regex, higher-order array
functions), so the cleaning stays inside whole-stage code generation and
never ships rows to Python.  The same expressions serve training, scoring
and streaming, and `tokenize_sql` renders the text rule as SQL so that a
saved model can carry its own cleaning step.

Cleaning rule for one phrase, in order:

1. lower-case, trim, drop blank phrases;
2. delete each '(' through the next ')', inserting nothing;
3. delete the noise terms below where they stand as whole words, a word
   character being any Unicode letter, digit or underscore;
4. delete every character other than a-z, 0-9, white space and '-';
5. split on white space and keep words of three or more characters that
   are not fillers; the word set is the distinct words in first-seen order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units, fixed phrases and preparation words deleted from every phrase.
NOISE_TERMS = [
    "oz", "ounce", "g", "gram", "kg", "lb", "pound", "cup", "tbsp", "tsp", "ml", "l",
    "to taste", "as needed",
    "chopped", "sliced", "diced", "minced", "peeled", "fresh", "dried", "ground", "optional",
]

# Short connecting words dropped after splitting into words.
FILLER_WORDS = ["and", "the", "for", "with", "into", "onto", "from", "or", "some", "other", "type", "brand"]

MIN_WORD_LENGTH = 3

# A word character: any Unicode letter, digit or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
# The lookahead on the terms' first letters is implied by the alternation;
# it lets most positions fail before the costlier look-behind is tried.
_NOISE_FIRST = "".join(sorted({t[0] for t in NOISE_TERMS}))
NOISE_PATTERN = (
    r"(?iu)(?=[" + _NOISE_FIRST + r"])(?<!" + _WORD_CHAR + r")(?:" + "|".join(NOISE_TERMS) + r")(?!"
    + _WORD_CHAR + r")"
)
# Parenthesised note inside one phrase; a comma ends a phrase, so a note
# never spans one when the whole comma-separated text is cleaned at once.
NOTE_IN_TEXT_PATTERN = r"\([^),]*\)"
NOTE_IN_PHRASE_PATTERN = r"\([^)]*\)"
# Characters deleted from a phrase.  White space is every Unicode space plus
# the four ASCII separator controls, which also count as white space when
# phrases are split into words.  Commas survive only in whole-text cleaning,
# where they separate phrases.
_SPACE = r"\s\x{1c}-\x{1f}"
PUNCT_IN_TEXT_PATTERN = r"(?U)[^a-z0-9" + _SPACE + r",-]"
PUNCT_IN_PHRASE_PATTERN = r"(?U)[^a-z0-9" + _SPACE + r"-]"
SPACE_RUN_PATTERN = r"(?U)[" + _SPACE + r"]+"
WORD_PATTERN = r"[a-z0-9-]{" + str(MIN_WORD_LENGTH) + r",}"


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def split_phrases(text: Column) -> Column:
    """Split text at commas into lower-case, trimmed, non-empty phrases, in order.

    Trimming removes white space of any kind at both ends; null text gives [].
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), ",", -1)
    trimmed = F.transform(
        pieces, lambda p: F.regexp_replace(p, r"^" + SPACE_RUN_PATTERN + r"|" + SPACE_RUN_PATTERN + r"$", "")
    )
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def clean_phrase(phrase: Column) -> Column:
    """Apply steps 2-4 and collapse white space for one lower-case phrase."""
    s = F.regexp_replace(phrase, NOTE_IN_PHRASE_PATTERN, "")
    s = F.regexp_replace(s, NOISE_PATTERN, "")
    s = F.regexp_replace(s, PUNCT_IN_PHRASE_PATTERN, "")
    s = F.regexp_replace(s, SPACE_RUN_PATTERN, " ")
    return F.regexp_replace(s, r"^ | $", "")


def clean_phrases(text: Column) -> Column:
    """The cleaned form of each phrase of `split_phrases`, same order and length."""
    return F.transform(split_phrases(text), clean_phrase)


def _words_to_set(words: Column) -> Column:
    # array_except removes the fillers and duplicates, keeping first-seen order.
    return F.array_except(words, _lit_array(FILLER_WORDS))


def tokenize_text(text: Column) -> Column:
    """Word set of comma-separated ingredient text; null or empty text gives [].

    The whole string is cleaned at once: commas are kept as separators while
    notes, noise terms and punctuation are deleted, which equals cleaning
    each phrase on its own.
    """
    s = F.lower(F.coalesce(text, F.lit("")))
    s = F.regexp_replace(s, NOTE_IN_TEXT_PATTERN, "")
    s = F.regexp_replace(s, NOISE_PATTERN, "")
    s = F.regexp_replace(s, PUNCT_IN_TEXT_PATTERN, "")
    return _words_to_set(F.regexp_extract_all(s, F.lit(WORD_PATTERN), 0))


def tokenize_phrase_array(phrases: Column) -> Column:
    """Word set of an array of phrases; each element is one phrase, nulls are dropped.

    Elements are not split at commas: a comma inside one is punctuation.
    A null array gives [].
    """
    cleaned = F.transform(
        F.filter(F.coalesce(phrases, F.array().cast("array<string>")), lambda p: p.isNotNull()),
        lambda p: clean_phrase(F.lower(p)),
    )
    joined = F.array_join(cleaned, " ")
    return _words_to_set(F.regexp_extract_all(joined, F.lit(WORD_PATTERN), 0))


def variant_phrase_array(value: Column, texts: Column | None = None) -> Column:
    """Phrases of a JSON array held in a VARIANT: strings as is, numbers and booleans as text.

    Nulls, objects and nested arrays are dropped.  A VARIANT holds 100.0 as 100
    and rounds very long numbers; `texts`, see `functions.json.element_texts`, has them whole.
    """
    elements = F.try_variant_get(value, "$", "array<variant>")
    whole = F.array().cast("array<string>") if texts is None else F.coalesce(texts, F.array().cast("array<string>"))

    def phrase(element: Column, text: Column) -> Column:
        kind = F.schema_of_variant(element)
        return (F.when(kind.rlike(r"^(STRING|BOOLEAN)$"), element.cast("string"))
                .when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"), F.coalesce(text, element.cast("string"))))

    return F.array_compact(F.zip_with(elements, whole, phrase))


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT field: 'string', 'array', 'null', 'missing' or 'other'."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def tokenize_variant(value: Column, texts: Column | None = None) -> Column:
    """Word set of an ingredient field held in a VARIANT, choosing the rule per row.

    A string follows `tokenize_text`, an array `tokenize_phrase_array`; any
    other value, JSON null or a missing field gives [].  `texts` are an array's
    elements as text, see `variant_phrase_array`.
    """
    kind = json_kind(value)
    empty = F.array().cast("array<string>")
    return (
        F.when(kind == "string", tokenize_text(F.try_variant_get(value, "$", "string")))
        .when(kind == "array", tokenize_phrase_array(variant_phrase_array(value, texts)))
        .otherwise(empty)
    )


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize_sql(text_col: str) -> str:
    """SQL text of `tokenize_text` over column `text_col`, for a SQLTransformer stage."""
    s = f"lower(coalesce(`{text_col}`, ''))"
    s = f"regexp_replace({s}, {_sql_string(NOTE_IN_TEXT_PATTERN)}, '')"
    s = f"regexp_replace({s}, {_sql_string(NOISE_PATTERN)}, '')"
    s = f"regexp_replace({s}, {_sql_string(PUNCT_IN_TEXT_PATTERN)}, '')"
    fillers = ", ".join(_sql_string(w) for w in FILLER_WORDS)
    return f"array_except(regexp_extract_all({s}, {_sql_string(WORD_PATTERN)}, 0), array({fillers}))"
