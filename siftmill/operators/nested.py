"""Strict parsing of JSON string columns."""

import re
import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from siftmill.functions.base import any_of, evaluate_once, null_as_false

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}

# Key for the envelope's array and its sentinel. Randomized so that a payload cannot forge either.
_ENVELOPE_KEY = f"_envelope_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` using ``schema_ddl``. Invalid input becomes null.

    Valid input is exactly one JSON object whose non-null fields match the schema's types.
    Extra fields are ignored and missing ones are null. ``from_json`` alone is more permissive:
    it ignores trailing text, returns partial results and coerces any value to a string.
    """
    schema = StructType.fromDDL(schema_ddl)
    # Parse the document as the first element of a two-element array. Trailing content either
    # makes the array malformed or displaces the sentinel from the second position.
    element_schema = StructType([*schema, StructField(_ENVELOPE_KEY, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_ENVELOPE_KEY, ArrayType(element_schema))
        .add("_unreadable", "string")
    )
    envelope_json = concat(
        lit(f'{{"{_ENVELOPE_KEY}":['), json_col, lit(f',{{"{_ENVELOPE_KEY}":true}}]}}')
    )
    elements = col("_envelope")[_ENVELOPE_KEY]
    is_valid = (
        col("_envelope._unreadable").isNull()
        & (size(elements) == 2)
        & get(elements, 1)[_ENVELOPE_KEY]
        & ~_has_string_type_mismatch(col(json_col), schema)
    )
    parsed = evaluate_once(
        from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return (
        df.withColumn("_envelope", parsed)
        .withColumn(
            output_col,
            evaluate_once(when(is_valid, get(elements, 0).dropFields(_ENVELOPE_KEY))),
        )
        .drop("_envelope")
    )


def _has_string_type_mismatch(json_text: Column, schema: StructType) -> Column:
    """Return whether a field declared as a string holds a number, boolean, array or object.

    This requires a second parse, which is skipped if every such value follows a field name
    that is never declared as a string.
    """
    fields = set(_walk_fields(schema))
    non_string_names = {name for name, _ in fields} - {
        name for name, is_string in fields if is_string
    }
    prefilter_pattern = r':(?!\s*+["n])' + "".join(
        f'(?<!"{re.escape(n)}":)' for n in sorted(non_string_names)
    )
    parsed = from_json(json_text, _strings_to_variants(schema), _STRICT_JSON_OPTIONS)
    has_mismatch = exists(
        array(parsed), lambda document: _contains_non_string(document, schema)
    )
    return null_as_false(when(json_text.rlike(prefilter_pattern), has_mismatch))


def _walk_fields(data_type: DataType, name: str = "") -> Iterator[tuple[str, bool]]:
    """Recursively yield each field's name and whether it is a string or an array of strings."""
    if isinstance(data_type, ArrayType):
        yield from _walk_fields(data_type.elementType, name)
    elif name:
        yield name, isinstance(data_type, StringType)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_fields(field.dataType, field.name)


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strings_to_variants(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _contains_non_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return any_of(
            _contains_non_string(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: _contains_non_string(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return ~schema_of_variant(value).isin("STRING", "VOID")
    return lit(False)
