"""Schema inference for raw JSON, using every record rather than a sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.sources.messages import READABLE, parse_messages

UNESCAPED = r'[^"\\\x00-\x1f]*+'
ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
STRING_CONTENT = f"{UNESCAPED}(?:{ESCAPE}{UNESCAPED})*+"

# Reduces a JSON member to its shape: the key (group 1), plus the value's quotes (2, 3) or first digit (4).
# Syntax errors are preserved, so the shape is valid JSON if and only if the original is.
JSON_SHAPE_PATTERN = (
    rf'("{STRING_CONTENT}"\s*+:?+\s*+)(?:("){STRING_CONTENT}(")|([1-9])\d++)?'
)

COLUMN_TYPES = {"long": LongType(), "double": DoubleType(), "boolean": BooleanType()}

# Column limit: Spark and Parquet slow down on wider tables. Overflow fields are preserved by ``other_fields``.
WIDEST_TABLE = 500


def infer_fields(
    messages: DataFrame, by: Sequence[str] = (), text: str = "payload"
) -> DataFrame:
    """Return the inferred type, occurrence count and null count of each top-level field in strict JSON objects.

    The type is long, double, boolean, array or struct if it fits all non-null values, and string otherwise.
    """
    # Emptying strings and truncating numbers preserves types while collapsing most messages into a few shapes.
    shape_counts = messages.groupBy(
        *by, F.regexp_replace(text, JSON_SHAPE_PATTERN, "$1$2$3$4").alias("outline")
    ).count()
    field_values = (
        parse_messages(shape_counts, StructType(), text="outline")
        .filter(READABLE)
        .select(
            *by, "count", F.from_json("outline", "map<string,string>").alias("fields")
        )
        # With an inner explode, Spark would infer a filter and push it down, re-evaluating all of the above at the scan.
        .select(
            *by,
            "count",
            F.reverse(F.map_keys("fields")).alias("last_to_first"),
            F.posexplode_outer("fields"),
        )
        .filter(
            F.col("pos")
            == F.size("last_to_first") - F.array_position("last_to_first", F.col("key"))
        )
    )
    field_types = field_values.select(
        *by,
        "count",
        F.col("key").alias("field_name"),
        _infer_json_type(F.col("value")).alias("kind"),
    )
    return field_types.groupBy(*by, "field_name").agg(
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(F.every(F.col("kind").isin("long", "double")), "double")
        .otherwise("string")
        .alias("inferred_type"),
        F.sum("count").alias("present_count"),
        F.sum(F.when(F.isnull("kind"), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
    )


def extend_schema(
    schema: StructType,
    messages: DataFrame,
    text: str = "payload",
    reserved: Sequence[str] = (),
) -> StructType:
    """Extend ``schema`` with fields inferred from the messages, taking the most frequent up to the column limit.

    Names may contain any characters. Spark column names are case-insensitive, so a field is skipped if its name
    is empty, or matches a ``reserved`` name or another column ignoring case. Arrays, objects and mixed-type fields
    become JSON string columns.
    """
    used_names = {name.casefold() for name in (*schema.names, *reserved, "")}
    fields = infer_fields(messages, text=text).filter(
        ~F.lower("field_name").isin(*used_names)
    )
    new_fields = []
    for row in fields.orderBy(F.desc("present_count"), "field_name").take(
        max(WIDEST_TABLE - len(schema), 0)
    ):
        if row.field_name.casefold() not in used_names:
            used_names.add(row.field_name.casefold())
            new_fields.append(
                StructField(
                    row.field_name, COLUMN_TYPES.get(row.inferred_type, StringType())
                )
            )
    return StructType([*schema, *sorted(new_fields, key=lambda field: field.name)])


def other_fields(schema: StructType, text: str = "payload") -> Column:
    """Return a JSON object of the top-level fields that are not in ``schema``, or null if there are none."""
    extra_fields = F.map_filter(
        F.from_json(text, "map<string,variant>"),
        lambda name, _: ~name.isin(schema.names),
    )
    return F.nullif(F.to_json(extra_fields), F.lit("{}"))


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "long")
        .when(value.isNotNull(), "double")
    )
