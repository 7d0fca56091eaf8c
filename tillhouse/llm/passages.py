"""Deduplicate passages across documents, keeping each passage only in the document with the smallest id.

Paragraphs are matched with MinHash LSH, verified by exact Jaccard similarity and clustered by connected
components. Paragraph-level comparison misses passages that sit inside a longer paragraph or span several short
ones, so it is followed by exact matching of all sliding windows of the minimum passage length.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.minhash import cluster_similar
from tillhouse.llm.passage_sketches import (
    REMOVAL_RESULT_SCHEMA,
    SPAN_DETAIL_SCHEMA,
    SPAN_SCHEMA,
    PassageRules,
    cut_texts,
    detail_stretches,
    sketch_stretches,
)
from tillhouse.llm.staging import store, store_and_release
from tillhouse.llm.workers import flat_map_texts, map_texts

# The version is a hash of the text, which distinguishes rows that share an id.
_ROW_KEY_COLUMNS = ["id", "version"]


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages from the text, preserving all rows and columns and adding or replacing two columns.

    ``removed`` holds the ``start`` and ``stop`` of each removed span as word offsets into the original text.
    ``has_repeats`` is also true for the document that retains a passage removed from others. Words are compared
    by 64-bit hash, ignoring ASCII case and the whitespace between them.

    Texts with nothing to remove are unchanged, nulls stay null, and fully removed texts become empty. Ids must be
    integers. A passage is removed only if it also occurs under a smaller id, never because it repeats within a
    document or under the same id, so duplicate rows get the same removals. Rows with a null id are excluded from
    matching. Empty input produces an empty result.
    """
    key_columns = F.col(id_column).cast("long").alias("id"), F.hash(text_column).alias(
        "version"
    )
    texts = docs.select(*key_columns, text_or_empty(text_column).alias("text")).dropna(
        subset="id"
    )
    spans = _find_duplicate_spans(texts, rules)

    text = F.col("record")[text_column]
    has_removals = F.size("spans") > 0
    record = (
        F.col("record")
        .withField(text_column, F.when(has_removals, F.col("cut.text")).otherwise(text))
        .withField("removed", F.col("cut.removed"))
        .withField("has_repeats", F.col("spans").isNotNull())
    )
    return (
        docs.select(*key_columns, F.struct("*").alias("record"))
        .join(spans, _ROW_KEY_COLUMNS, "left")
        .withColumn(
            "cut",
            map_texts(
                cut_texts,
                REMOVAL_RESULT_SCHEMA,
                F.when(has_removals, text),
                F.col("spans"),
            ),
        )
        .select(F.inline(F.array(record)))
    )


def _find_duplicate_spans(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the key of each row that contains a duplicate passage, with the ``spans`` to remove from it."""
    spans = store(
        flat_map_texts(texts, partial(sketch_stretches, rules=rules), SPAN_SCHEMA)
    )
    collisions = _find_bucket_collisions(spans)
    candidates = _filter_candidate_spans(spans, collisions)

    # Among identical spans, compute detailed hashes only for those with the smallest id.
    requested_spans = F.collect_set(
        F.struct("start", "stop", "paragraph", "digest")
    ).alias("wanted")
    requests = store(
        candidates.filter("contested AND id = owner")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(requested_spans)
    )
    details = flat_map_texts(
        texts.join(requests, _ROW_KEY_COLUMNS),
        partial(detail_stretches, rules=rules),
        SPAN_DETAIL_SCHEMA,
    )
    details = store_and_release(details)

    node = F.col("digest").alias("node")
    shingles = details.filter("paragraph").select(
        node, F.array_distinct("hashes").alias("elements")
    )
    paragraphs = collisions.filter("paragraph").select("bucket", "crowd", node)
    clusters = cluster_similar(
        paragraphs, store(shingles.dropDuplicates(["node"])), rules.similarity
    )
    clustered_spans = candidates.join(
        clusters.withColumnRenamed("node", "digest"), "digest", "left"
    )
    clustered_spans = store(
        clustered_spans.select(
            *_ROW_KEY_COLUMNS,
            "start",
            "stop",
            F.coalesce("root", "digest").alias("passage"),
        )
    )

    windows = (
        details.filter("NOT paragraph")
        .select(
            *_ROW_KEY_COLUMNS,
            "start",
            F.posexplode("hashes").alias("offset", "passage"),
        )
        .selectExpr(
            *_ROW_KEY_COLUMNS,
            "start + offset AS start",
            f"start + offset + {rules.min_words} AS stop",
            "passage",
        )
    )
    return _collect_spans_to_remove(clustered_spans.unionByName(windows))


def _find_bucket_collisions(spans: DataFrame) -> DataFrame:
    """Return the distinct digests of each ``bucket`` that has more than one, with its span count as ``crowd``."""
    entries = spans.select(F.explode("buckets").alias("bucket"), "digest", "paragraph")
    has_multiple_digests = (F.min("digest") != F.max("digest")).alias("mixed")
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"), has_multiple_digests)
        .filter("mixed")
        .drop("mixed")
    )
    return store(
        store_and_release(
            entries.join(store_and_release(bucket_sizes), "bucket")
        ).distinct()
    )


def _filter_candidate_spans(spans: DataFrame, collisions: DataFrame) -> DataFrame:
    """Keep spans that collide in a bucket (``contested``) or occur under several ids, with the smallest as ``owner``."""
    candidate_digests = (
        spans.select("digest", "id")
        .unionByName(
            collisions.select("digest", F.lit(True).alias("contested")),
            allowMissingColumns=True,
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("owner"),
            F.max("id").alias("last"),
            F.bool_or("contested").alias("contested"),
        )
        .filter("contested OR owner < last")
    )
    return store_and_release(
        spans.drop("buckets").join(store(candidate_digests.drop("last")), "digest")
    )


def _collect_spans_to_remove(occurrences: DataFrame) -> DataFrame:
    id_bounds = F.min("id").alias("owner"), F.max("id").alias("last")
    owners = store_and_release(
        occurrences.groupBy("passage")
        .agg(*id_bounds)
        .filter("owner < last")
        .drop("last")
    )
    duplicate_span = F.when(F.col("id") > F.col("owner"), F.struct("start", "stop"))
    return store_and_release(
        occurrences.join(owners, "passage")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.collect_set(duplicate_span).alias("spans"))
    )
