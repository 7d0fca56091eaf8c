"""Queries that apply each corpus operator to a whole table, all with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url, html), each as ``<name>.parquet``. Tokenizer files are read from $TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import round_trip
from tillhouse.llm.language import train_language_model
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import MixPlan, cyclic_weights, plan_mix
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from tillhouse.llm.vocabulary import read_tokenizer
from tillhouse.llm.winnowing import compute_fingerprint

SOURCE_WEIGHTS = (1, 2, 3)

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2_048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to the given fold, based on the CRC-32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 75% of the labeled documents, holding out the rest for evaluation."""
    return train_toxicity_model(docs, labels.filter(~in_fold(2, 4)))


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the same size as the corpus, with source weights cycling through 1, 2, 3."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the cleaned text and the removed spans."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    removed_words = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id", "text", removed_words.alias("removed_words"), "has_repeats", "removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    model = train_toxicity_with_holdout(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored_df = docs.select(
        "doc_id", in_fold(2, 4).alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights cycling through 1, 2, 3."""
    return plan_weighted_mix(read_corpus_table(spark, data_dir)).shares()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    texts_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed hashes and their positions."""
    return read_corpus_table(spark, data_dir).select(
        "doc_id", compute_fingerprint("text").alias("marks")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", read_tokenizer(COUNTING_TOKENIZER)).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip_result = round_trip("text", read_tokenizer(ENCODING_TOKENIZER)).alias(
        "coded"
    )
    return (
        read_corpus_table(spark, data_dir)
        .select("doc_id", round_trip_result)
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256
            ).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus, and flag the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = in_fold(0, 5)
    model = train_language_model(docs.filter(~is_holdout))
    predictions_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.predict("text").alias("best")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("best.language").alias("lang_pred"), "best.score"
    )
