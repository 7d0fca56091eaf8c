"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "\N{NO-BREAK SPACE}É é\x85x\x1cy 😀 \0",
    "12 34 !?",
]

# Names that collide with the operators' internal columns, plus two that are problematic in general.
CONFLICTING_COLUMN_NAMES = (
    "id row record version fingerprint component_id group node root bucket size taken target origin weight start stop "
    "spans cut count n_words kept score toxic name language draw ids a.b"
).split()


def random_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = "ba de fi go ku la me ni po ru sa te".split(),
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""
    df = make_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)
    return df.select(
        "*",
        *(
            F.create_map(F.lit("mine"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def reference_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
