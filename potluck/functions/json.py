"""JSON decoding and encoding expressions for recipe records and messages.

Texts are parsed into Spark's VARIANT type, which keeps the JSON type of every
value; a bad input gives null and never fails a query.  Fields are then read by
exact key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The columns of the recipe CSV, in header order.
RECIPE_FIELDS = ["row_no", "title", "ingredients", "directions", "link", "source", "NER", "site"]


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8 text; null if null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _parsed(text: Column, records: bool) -> Column:
    """The one JSON value in `text` as VARIANT, or as an array of them if `records`; else null.

    The value is parsed as the first of two elements, the second being a hash
    of the text, which the text cannot hold itself.  Anything after the value,
    which a parser would otherwise skip, makes the array invalid or hides the hash.
    """
    session = SparkSession.getActiveSession()
    if session:  # of a repeated key the last value counts, as in other JSON readers
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.xxhash64(text)
    second = F.concat(F.lit("["), mark, F.lit("]")) if records else mark.cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), second, F.lit("]")), "array<array<variant>>" if records else "array<variant>", strict)

    def first(pair: Column) -> Column:
        last = F.get(pair, F.lit(1))
        found = F.try_variant_get(F.get(last, F.lit(0)) if records else last, "$", "bigint")
        return F.when((F.size(pair) == 2) & (found == mark), F.get(pair, F.lit(0)))

    # The records of a file can be too many to copy; they are rather parsed again for the check.
    return first(pair) if records else _once(pair, first)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with `value` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_json(text: Column) -> Column:
    """VARIANT of a JSON text, or null if the text is null or not exactly one JSON value."""
    return _parsed(text, records=False)


def parse_records(text: Column) -> Column:
    """The records of a batch-file body: the elements of a JSON array, or one object; else null.

    Each record is a VARIANT of its own, so the length of the whole text isn't
    limited by what one VARIANT can hold.
    """
    one = _once(parse_json(text), lambda value: F.when(is_object(value), F.array(value)))
    return F.when(text.rlike(r"^\s*\["), _parsed(text, records=True)).otherwise(one)


def is_object(parsed: Column) -> Column:
    """True if a parsed VARIANT is one JSON object; false if it is anything else or null."""
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def is_array(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False))


def field_variant(obj: Column, key: str) -> Column:
    """The value of `key` in a JSON object, matched exactly; null if absent."""
    return F.try_variant_get(obj, _path(key), "variant")


def field_text(obj: Column, key: str) -> Column:
    """The value of `key` as text: a string as is, JSON null or a missing key as
    null, and any other value as its JSON text."""
    return F.try_variant_get(obj, _path(key), "string")


def element_texts(text: Column, key: str) -> Column:
    """The elements of the array under `key` in a JSON object's text, as text; null if no number there needs it.

    Whole numbers keep all digits and fractions are as short as they can be with at
    least one decimal: 100.0 and 2.5, also for 2.50.  A VARIANT would change only
    fractions, exponents and very long numbers.
    """
    return F.when(text.rlike(r"\d[.eE]|\d{18}"), F.from_json(text, f"struct<`{key}`:array<string>>").getField(key))


def has_key(obj: Column, key: str) -> Column:
    return field_variant(obj, key).isNotNull()


def encode_json(columns: list[str]) -> Column:
    """One JSON object per row with the given columns as keys, nulls kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
