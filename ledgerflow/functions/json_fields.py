"""Field access on change records parsed once into Spark VARIANT values.

A payload is parsed a single time with ``try_parse_json``; every field is then
read from the binary variant without re-parsing the text. Variant keeps what a
typed ``from_json`` loses: whether a key is absent or JSON null, and whether a
value was sent as a string or a number (a base64 money string and a numeric
price decode differently).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import WIDE, money_from_base64, truncate_money
from ledgerflow.functions.once import computed_once

INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")
DIGITS = r"^[0-9]+$"
BASE64 = r"^[A-Za-z0-9+/]+={0,2}$"


def _elements(text: Column, mark: Column) -> Column:
    """The values in an array of the JSON text and a number."""
    array = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    return F.try_variant_get(F.try_parse_json(array), "$", "array<variant>")


def _only_value(parts: Column, mark: Column) -> Column:
    """The first of two elements if the second is the mark."""
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "long") == mark)
    return F.when(whole, F.get(parts, 0))


def parse(text: Column) -> Column:
    """JSON text as a variant, by the rules of ``with_parsed``, which parses only once when several fields are read."""
    mark = F.xxhash64(text)
    return _only_value(_elements(text, mark), mark)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the JSON text of column ``text`` as a variant; NULL when the text is not exactly one valid JSON value.

    The parser ignores what follows a complete value. The text is therefore
    read as the first of two array elements, the second being its own hash:
    text that goes on after its value cannot end in that.
    """
    mark = F.xxhash64(text)
    read = computed_once(df, {"_parts": _elements(F.col(text), mark), "_mark": mark})
    return read.select(*df.columns, _only_value(F.col("_parts"), F.col("_mark")).alias(name))


def node(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. STRING, BIGINT, DECIMAL(4,2))."""
    return F.schema_of_variant(node(v, path))


def text(v: Column, path: str) -> Column:
    """The value as text: a string as sent, a number as its decimal text."""
    return F.try_variant_get(v, path, "string")


def is_number_kind(k: Column) -> Column:
    """Whether a variant type name is a number."""
    return F.coalesce(F.startswith(k, F.lit("DECIMAL")) | k.isin(*NUMBER_PREFIXES), F.lit(False))


def integer_from(k: Column, t: Column) -> Column:
    """BIGINT from a value's kind and text; NULL unless an integer or digit string."""
    ok = F.coalesce(k.isin(INT_KINDS) | ((k == "STRING") & t.rlike(DIGITS)), F.lit(False))
    return F.when(ok, t.try_cast("long"))


def count_from(k: Column, t: Column) -> Column:
    """Non-negative integer from kind and text; anything else gives 0."""
    n = integer_from(k, t)
    return F.when(n >= 0, n).otherwise(F.lit(0).cast("long"))


def money_from(k: Column, t: Column, envelope: Column) -> Column:
    """Money from a value's kind and text (see ``money``)."""
    decoded = (
        F.when(is_number_kind(k), truncate_money(t.try_cast(WIDE)))
        .when((k == "STRING") & envelope & t.rlike(BASE64), money_from_base64(t))
        .when(k == "STRING", truncate_money(F.trim(t).try_cast(WIDE)))
    )
    return F.coalesce(decoded, F.lit(0).cast("decimal(15,2)"))


def record_map(text_col: Column) -> Column:
    """A whole JSON object as ``map<string,string>`` without a schema: nested
    values come back as their JSON text; NULL for text that is not an object."""
    return F.from_json(text_col, "map<string,string>")


def record_keys(text_col: Column) -> Column:
    """The keys of a JSON object, in order; NULL when it is not one."""
    return F.json_object_keys(text_col)
