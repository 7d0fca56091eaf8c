"""Corpus pipeline from raw documents to token IDs: toxicity filtering, deduplication, source mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes the full output
of the previous stage. All but the last preserve the input schema. Null and empty texts pass through the first three
stages, which treat them as duplicates of each other, and are dropped by source mixing because they have no words.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import round_trip
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.queries import (
    ENCODING_TOKENIZER,
    read_corpus_table,
    train_toxicity_with_holdout,
    plan_weighted_mix,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.staging import store_and_release
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.llm.vocabulary import read_tokenizer


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents covered by the ``labels`` table, and drop all documents it flags as toxic."""
    return drop_toxic(
        docs,
        train_toxicity_with_holdout(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and drop documents that become empty."""
    cleaned_df = remove_repeated_passages(
        _pack_original_columns(docs, "doc_id", "text")
    )
    return _restore_with_updated_text(
        cleaned_df.filter("size(removed) = 0 OR text != ''"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. An upsampled document yields one row per repetition."""
    return _restore_with_updated_text(
        plan_weighted_mix(
            _pack_original_columns(docs, "doc_id", "text", "source")
        ).documents(),
        docs,
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids``, and flag whether decoding them reproduces the text."""
    round_trip_col = round_trip("text", read_tokenizer(ENCODING_TOKENIZER)).alias(
        "coded"
    )
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).select(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == text_or_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store_and_release(stage(spark, docs, sf_dir))
    return docs


def _pack_original_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols``, and pack all columns except ``text`` into a struct so operators cannot overwrite them."""
    return docs.select(
        *required_cols, F.struct("*").dropFields("text").alias("original")
    )


def _restore_with_updated_text(updated_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, using the updated ``text`` and recomputing ``n_chars``."""
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return updated_df.select(
        *(
            updated_cols.get(name, F.col("original")[name]).alias(name)
            for name in docs.columns
        )
    )
