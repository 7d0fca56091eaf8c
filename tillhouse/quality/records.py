"""Schema enforcement for topic messages. Types are not coerced, and extra fields are allowed."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tillhouse.operators.frames import union_all
from tillhouse.schemas import ORDER, WEB_EVENT
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.messages import READABLE, parse_messages, with_json_struct
from tillhouse.storage.tables import replace_table

TOPIC_SCHEMAS = {"orders": ORDER, "web_events": WEB_EVENT}

# Matches parsed strings whose original JSON value may have been an array, object, boolean or number.
NON_STRING_JSON_PATTERN = (
    r'\A(?:["\[{]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)


def validate_records(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse messages into typed fields and set ``problem`` and ``field_name`` on invalid ones.

    ``problem`` is ``unreadable``, or ``missing`` or ``wrong_type`` for the first invalid field. Only the few
    messages with ambiguous values are parsed again, as variants, to determine each value's exact JSON type.
    """

    def is_ambiguous(field: StructField) -> Column:
        value = F.col(field.name)
        return (
            value.rlike(NON_STRING_JSON_PATTERN)
            if field.dataType == StringType()
            else value.isNull()
        )

    def make_error(problem: str, field_name: str | None) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"),
            F.lit(field_name).cast("string").alias("field_name"),
        )

    def validate_field(field: StructField) -> Column:
        json_type = F.schema_of_variant(F.col("_values")[field.name])
        is_type_mismatch = (
            json_type != "STRING"
            if field.dataType == StringType()
            else F.isnull(field.name)
        )
        type_error = F.when(
            (json_type != "VOID") & is_type_mismatch,
            make_error("wrong_type", field.name),
        )
        return (
            type_error
            if field.nullable
            else type_error.when(
                F.isnull(field.name), make_error("missing", field.name)
            )
        )

    ambiguous_payload = F.when(
        reduce(Column.__or__, map(is_ambiguous, schema)), F.col("payload")
    )
    parsed = parse_messages(messages, schema, numeric_text=False).withColumn(
        "_doubtful", ambiguous_payload
    )
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    )
    first_error = F.coalesce(
        F.when(~F.col(READABLE), make_error("unreadable", None)),
        *map(validate_field, schema),
    )
    return (
        with_json_struct(parsed, variant_schema, "_values", text="_doubtful")
        .withColumn("_offence", first_error)
        .select(*messages.columns, *schema.names, "_offence.*")
    )


def enforce_schemas(
    topics: Mapping[str, DataFrame],
    records_root: str,
    dead_letters_root: str,
    schemas: Mapping[str, StructType] = TOPIC_SCHEMAS,
) -> DataFrame:
    """Write each topic's valid records as typed rows and its invalid messages as dead letters.

    Both roots get one directory per topic. Returns the dead letters of all topics.
    """

    def enforce_topic_schema(topic: str, messages: DataFrame) -> DataFrame:
        is_valid = F.isnull("problem")
        validated = validate_records(messages, schemas[topic])
        validated = validated.withColumn("payload", F.when(~is_valid, F.col("payload")))
        with cached(validated):
            records = validated.filter(is_valid).select(
                "log_offset", *schemas[topic].names
            )
            replace_table(records, f"{records_root}/{topic}")
            rejected = validated.filter(~is_valid).select(
                *messages.columns,
                "problem",
                "field_name",
                F.current_timestamp().alias("rejected_at"),
            )
            dead_letters = replace_table(rejected, f"{dead_letters_root}/topic={topic}")
        return dead_letters.select(F.lit(topic).alias("topic"), "*")

    spark = next(iter(topics.values())).sparkSession
    return union_all(
        run_concurrently(
            spark, [partial(enforce_topic_schema, *item) for item in topics.items()]
        )
    )
