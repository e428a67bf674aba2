"""JSON decoding and encoding as column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from ladderlake.functions.columns import as_column

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def is_well_formed(payload) -> Column:
    """True when the whole text is one well-formed JSON value of any kind (NULL text is False).

    The parser ignores what follows a complete value, so the text is checked
    inside an array and inside an object: nothing can close both early. The
    second check also refuses what Spark's parser is lenient about, such as
    single quotes. No value is decoded in either.
    """
    p = as_column(payload)
    alone = F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1
    inside = F.from_json(F.concat(F.lit('{"v":'), p, F.lit("}")), "other boolean, broken string", STRICT)
    return F.coalesce(alone & inside["broken"].isNull(), F.lit(False))


def is_json_object(payload) -> Column:
    """True when the whole text is one well-formed JSON object, False otherwise (NULL text is False)."""
    return starts_object(payload) & is_well_formed(payload)


def starts_object(payload) -> Column:
    """True when the text begins as a JSON object does."""
    return F.coalesce(F.ltrim(as_column(payload), F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def parse(payload, schema) -> Column:
    """Decode with a declared schema. A missing field or a value of the wrong JSON
    type gives NULL for that field only; the rest of the document is kept."""
    return F.from_json(as_column(payload), schema, {"mode": "PERMISSIVE"})


def checked_texts(schema: DataType) -> DataType:
    """``schema`` with its text fields left undecoded, for ``text_value`` to read.

    A declared text field would take a number or an object as its JSON text.
    """
    if isinstance(schema, StructType):
        return StructType([StructField(f.name, checked_texts(f.dataType), True) for f in schema.fields])
    if isinstance(schema, ArrayType):
        return ArrayType(checked_texts(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def text_value(value) -> Column:
    """The text of an undecoded JSON value; NULL when it is of another type."""
    v = as_column(value)
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def string_array(payload) -> Column:
    """Decode a bare JSON array of strings, order kept. Anything else (an object,
    an array holding numbers, objects or nulls, or broken text) gives NULL."""
    p = as_column(payload)
    shape = F.schema_of_variant(F.try_parse_json(p))
    arr = F.from_json(p, "array<string>")
    ok = is_well_formed(p) & shape.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, arr)


def encode(*fields: tuple[str, Column]) -> Column:
    """Compact JSON object of the given (name, value) pairs in order; NULL values are written as null."""
    return F.to_json(F.struct(*[v.alias(k) for k, v in fields]), {"ignoreNullFields": "false"})
