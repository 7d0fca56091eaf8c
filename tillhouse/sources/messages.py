"""Parse JSON messages into typed columns and convert malformed ones to dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tillhouse.functions import strict_json
from tillhouse.operators.frames import quoted
from tillhouse.schemas import MESSAGE

READABLE = "_readable"

# On these topics a null payload is a tombstone that deletes its key, not an error.
COMPACTED_TOPICS = ("orders",)

DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        *MESSAGE,
        StructField("cause", StringType()),
        StructField("error_message", StringType()),
        StructField("rejected_at", TimestampType()),
    ]
)

# Parse failure causes and their dead-letter error messages.
UNREADABLE_CAUSES = {
    "empty": "The message has no content.",
    "not_object": "The payload is JSON, but not an object.",
    "not_json": "The payload is not strict JSON.",
}


def with_json_struct(
    messages: DataFrame, schema: StructType, output_col: str, text: str = "payload"
) -> DataFrame:
    """Parse each payload into the struct column ``output_col``; null unless the payload is a strict JSON object."""
    # The generator blocks predicate pushdown, which would duplicate the parse in every filter condition.
    return messages.withColumn(
        output_col,
        F.explode_outer(F.array(strict_json.parse_object(F.col(text), schema))),
    )


def parse_messages(
    messages: DataFrame,
    schema: StructType,
    numeric_text: bool = True,
    text: str = "payload",
) -> DataFrame:
    """Add one column per field of ``schema``, plus the ``READABLE`` flag. No rows are dropped.

    Missing or wrongly typed fields become null without affecting other fields. Decimal strings are accepted
    for double fields unless ``numeric_text`` is false.
    """
    converters = {
        BooleanType(): strict_json.as_boolean,
        LongType(): strict_json.as_integer,
        DoubleType(): strict_json.as_amount if numeric_text else strict_json.as_number,
    }
    parse_schema = StructType(
        [
            (
                StructField(field.name, VariantType())
                if field.dataType in converters
                else field
            )
            for field in schema
        ]
    )

    def convert_field(field: StructField) -> Column:
        value = F.col("_object")[field.name]
        return (
            converters[field.dataType](value) if field.dataType in converters else value
        ).alias(field.name)

    parsed = with_json_struct(messages, parse_schema, "_object", text)
    return parsed.select(
        *map(quoted, messages.columns),
        F.isnotnull("_object").alias(READABLE),
        *map(convert_field, schema)
    )


def has_key(field: str) -> Column:
    """Check whether a parsed message's payload contains the key ``field``, even with a null or invalid value."""
    return F.isnotnull(field) | (
        F.col(READABLE) & F.array_contains(F.json_object_keys("payload"), field)
    )


def unreadable_cause(text: str = "payload") -> Column:
    """Return the ``UNREADABLE_CAUSES`` key for a payload that is not a strict JSON object."""
    return (
        F.when(F.isnull(text) | (F.trim(text) == ""), "empty")
        .when(strict_json.is_json(F.col(text)), "not_object")
        .otherwise("not_json")
    )


def describe_cause(cause: Column) -> Column:
    """Return the error message for a cause in ``UNREADABLE_CAUSES``, or null for any other cause."""
    return F.coalesce(
        *(
            F.when(cause == name, description)
            for name, description in UNREADABLE_CAUSES.items()
        )
    )


def to_dead_letters(
    messages: DataFrame, cause: Column, error_message: Column
) -> DataFrame:
    """Convert messages with a ``topic`` column to ``DEAD_LETTER_SCHEMA``. ``error_message`` may reference ``cause``."""
    return (
        messages.withColumn("cause", cause)
        .withColumns(
            {"error_message": error_message, "rejected_at": F.current_timestamp()}
        )
        .select(*DEAD_LETTER_SCHEMA.names)
    )


def split_readable(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the batch or streaming output of ``parse_messages`` into valid messages and dead letters."""
    is_valid = F.col(READABLE) | (
        F.isnull("payload") & F.col("topic").isin(*COMPACTED_TOPICS)
    )
    dead_letters = to_dead_letters(
        parsed.filter(~is_valid), unreadable_cause(), describe_cause(F.col("cause"))
    )
    return parsed.filter(is_valid).drop(READABLE), dead_letters
