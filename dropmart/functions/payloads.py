"""Parsing and serialization of schemaless JSON payloads.

Payloads are parsed to Spark's ``variant`` type, which preserves the JSON type of every value. The
accessors below return null on a type mismatch instead of coercing the value.

Spark's parser has two limitations: numbers with an exponent or more than 38 digits are read as
doubles, and JSON nested 1,000 or more levels deep is treated as invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON), 1).eqNullSafe(
        sentinel
    )


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def get_json_field(value: ColumnOrName, name: str) -> Column:
    """Extract a JSON field as a variant; null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        F.when(variant_schema == "STRING", "string")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.isNotNull(), "number")
    )


def string_or_null(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_or_null(value: Column) -> Column:
    """Return a JSON number as a variant to preserve precision, or null for any other type."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value)


def int_or_null(value: Column) -> Column:
    """Cast an integral JSON number (including ``2.0``) to ``int`` if it fits; otherwise null."""
    schema = F.schema_of_variant(value)
    number = F.when(
        schema.isin("BIGINT", "DOUBLE") | schema.endswith(",0)"), value.cast("double")
    )
    return F.when(number % 1 == 0, value.try_cast("int"))


def order_items(payload: ColumnOrName) -> Column:
    """Extract a payload's top-level ``items`` array, or null if it has no such array."""
    return F.try_variant_get(F.try_parse_json(payload), "$.items", "array<variant>")
