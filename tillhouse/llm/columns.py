"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null document join key that distinguishes rows with the same id but different content."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("version")
    )


def records_by_key(docs_df: DataFrame, key: Column) -> DataFrame:
    """Deduplicate by ``key``, returning the columns ``row`` (the key) and ``record`` (a struct of all columns)."""
    # Make the fields nullable to match a stored key, so joins need no cast and avoid a second shuffle of the texts.
    key = key.cast(docs_df.select(key).schema.toNullable()[0].dataType)
    return docs_df.select(
        key.alias("row"), F.struct("*").alias("record")
    ).dropDuplicates(["row"])
