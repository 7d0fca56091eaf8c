"""Strict RFC 8259 JSON parsing with Spark's built-in ``from_json``.

By default, ``from_json`` accepts single quotes and NaN, and ignores trailing content after the first value.
Parser options disable the former. To detect trailing content, the text is wrapped in an array and followed by a
random sentinel that producers cannot guess. The sentinel is the second element only if the text is a single value.
"""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Strings without escapes, and integers too short to overflow. The record size cap is below all parser limits.
_PLAIN_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1F]*"',
    LongType(): "-?(?:0|[1-9][0-9]{0,17})",
}
_MAX_PLAIN_RECORD_BYTES = 16_384


def parse_object(text: Column, fields: StructType) -> Column:
    """Parse the top-level ``fields`` of ``text`` into a struct, or null unless it is exactly one JSON object.

    Duplicate keys use the last value. A non-string value in a string field is returned as JSON text.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_schema = StructType([*fields, StructField(_SENTINEL, BooleanType())])
    schema = (
        StructType().add("flaw", StringType()).add(_SENTINEL, ArrayType(element_schema))
    )
    parsed = F.from_json(
        wrapped, schema, {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "flaw"}
    )

    def unwrap(result: Column) -> Column:
        value = F.get(result[_SENTINEL], 0)
        sentinel = F.get(result[_SENTINEL], 1)
        # Spark continues after a value it cannot parse, so check whether the failure was a syntax error.
        return F.when(
            sentinel[_SENTINEL] & (result["flaw"].isNull() | is_json(text)), value
        )

    # Bind the result to a lambda variable so that repeated references do not parse the text again.
    return F.transform(F.array(parsed), unwrap)[0]


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    return F.get(F.from_json(wrapped, "array<string>", STRICT_OPTIONS), 1).eqNullSafe(
        _SENTINEL
    )


def is_plain_record(text: Column, schema: StructType) -> Column:
    """Return true only if ``text`` is a strict JSON object matching the required fields and types of ``schema``.

    This fast path is much cheaper than ``parse_object``, but only validates flat objects of unescaped strings and
    integers, in any key order. The schema may have string and bigint fields.
    """
    member_patterns = []
    required_fields = [field for field in schema if not field.nullable]
    for field in schema:
        value = _PLAIN_VALUE_PATTERNS[field.dataType]
        # Each required field sets an empty capture group, whose backreference fails if the field is missing.
        member_patterns.append(
            f'"{re.escape(field.name)}": ?'
            + (f"(?:{value}|null)" if field.nullable else f"{value}()")
        )
    names = "|".join(map(re.escape, schema.names))
    values = "|".join([*_PLAIN_VALUE_PATTERNS.values(), "null|true|false"])
    member_patterns.append(
        f'(?!"(?:{names})"){_PLAIN_VALUE_PATTERNS[StringType()]}: ?(?:{values})'
    )
    any_member = "|".join(member_patterns)
    backreferences = "".join(rf"\{i + 1}" for i in range(len(required_fields)))
    # Java's regex engine recurses on each group repetition, so cap the count to avoid a stack overflow.
    pattern = (
        rf'\A\{{(?:(?:{any_member})(?:, ?(?=")|(?=\}}))){{1,64}}\}}\z{backreferences}'
    )
    return (
        F.isnotnull(text)
        & (F.octet_length(text) <= _MAX_PLAIN_RECORD_BYTES)
        & text.rlike(pattern)
    )


def might_contain_string(text: Column, word: str) -> Column:
    """Return false only if no string in the JSON ``text`` can equal the plain ``word``. Much cheaper than parsing."""
    return text.contains(word) | text.contains("\\u")


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is a JSON boolean, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a 64-bit JSON number without a fraction or exponent, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_amount(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number or a decimal string such as "-12.50", otherwise return null."""
    return F.coalesce(
        as_number(value),
        F.when(as_string(value).rlike(DECIMAL_PATTERN), value.cast("double")),
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
