"""Language identification using bit-sliced Bloom filters of character n-grams, one per language.

Slot ``s`` of all filters is stored as one bitmask, so ANDing a few lookups finds every language that contains an
n-gram. Each text is assigned the language with the most hits, after correcting for expected false positives.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import splitmix64_finalize, sums
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.staging import store
from tillhouse.llm.words import WORD_BOUNDARY, Words, encode_ngrams, remaining_lengths
from tillhouse.llm.workers import flat_map_texts, map_texts
from tillhouse.operators.frames import from_records

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
NUM_HASH_PROBES = 2
SLOT_BITS = 19

# These limits cap the model size at 32 MB and each filter's false positive rate at 3%.
MAX_LANGUAGES = 512
MAX_PROFILE_NGRAMS = 50_000

# Exclude an n-gram from a language's profile if it is over this many times as frequent in another language. This stops
# quotations and mislabeled documents from leaking one language's n-grams into all the filters.
DOMINANCE_RATIO = 4

DOCUMENTS_PER_LANGUAGE = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters. Bit ``l % 8`` of ``masks[l // 8, slot]`` stores that slot for ``languages[l]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_profiles(cls, profiles: Mapping[str, np.ndarray]) -> "LanguageModel":
        """Build the Bloom filters from each language's n-gram hashes."""
        masks = np.zeros((math.ceil(len(profiles) / 8), 2**SLOT_BITS), np.uint8)
        fp_rates = []
        for index, ngram_hashes in enumerate(profiles.values()):
            plane, bit = masks[index // 8], 1 << index % 8
            for slots in _slot_indices(ngram_hashes):
                plane[slots] |= bit
            fp_rates.append(
                (np.count_nonzero(plane & bit) / len(plane)) ** NUM_HASH_PROBES
            )
        return cls(tuple(profiles), masks, np.array(fp_rates))

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``, the fraction of the text's n-grams it matches.

        The full text is scored. The result is ``und`` with a score of 0 if the text is null or has no letters, or if
        the model has no languages. Ties go to the language listed first in the model.
        """
        return map_texts(self.classify, "language string, score double", text)

    def classify(self, texts: pa.Array) -> pa.Array:
        """Classify a batch of texts. See ``predict``."""
        words = Words.of(texts)
        ngrams = [
            (is_valid, _slot_indices(hashes))
            for is_valid, hashes in _hash_ngrams(words)
        ]

        def sum_per_text(symbol_counts: np.ndarray) -> np.ndarray:
            return sums(
                sums(symbol_counts, words.bounds)[words.index], words.text_bounds
            )

        ngram_counts = sum_per_text(
            sum(is_valid.view(np.uint8) for is_valid, _ in ngrams)
        )
        best_indices = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for index, fp_rate in enumerate(self.false_positive_rates):
            if index % 8 == 0:
                plane = self.masks[index // 8]
                hit_masks = [
                    np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                    * is_valid
                    for is_valid, slots in ngrams
                ]
            hits = sum_per_text(sum(masks >> index % 8 & 1 for masks in hit_masks))
            scores = (hits / np.maximum(ngram_counts, 1) - fp_rate) / (1 - fp_rate)
            is_better = (scores > best_scores) & (ngram_counts > 0)
            best_indices[is_better], best_scores[is_better] = index, scores[is_better]
        predictions = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            best_indices
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(best_scores.clip(0, 1))], ["language", "score"]
        )


def train_language_model(
    docs_df: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on about ``documents_per_language`` full texts per language, sampled by text hash.

    A profile holds the n-grams with a relative frequency of at least ``1 / MAX_PROFILE_NGRAMS`` in its language. Rows
    with a null language are ignored, null texts contribute nothing, and texts are deduplicated. An empty table yields
    a model with no languages. Languages are ordered by document count, so ties go to the more common one.
    """
    name = F.col(language_column).cast("string").alias("name")
    text = text_or_empty(text_column).alias("text")
    labeled_df = docs_df.select(name, text).dropna(subset="name")
    doc_counts = (
        labeled_df.groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_column} has more than {MAX_LANGUAGES} languages."
        )

    records = [
        {"name": name, "language": index, "size": count}
        for index, (name, count) in enumerate(doc_counts)
    ]
    languages_df = from_records(
        docs_df.sparkSession, records, "name string, language int, size long"
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.col("size")) < documents_per_language
    sample_df = (
        labeled_df.join(F.broadcast(languages_df), "name")
        .where(is_sampled)
        .select("language", "text")
        .distinct()
    )
    partial_counts_df = flat_map_texts(
        sample_df, _count_ngrams, "language int, gram long, uses double"
    )
    counts_df = store(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )

    totals_df = counts_df.groupBy("language").agg(F.sum("uses").alias("total"))
    rates_df = counts_df.join(F.broadcast(totals_df), "language").selectExpr(
        "language", "gram", "uses / total AS rate"
    )
    frequent_pdf = (
        rates_df.where(F.col("rate") * MAX_PROFILE_NGRAMS >= 1).toArrow().to_pandas()
    )
    profiles_pdf = frequent_pdf[
        frequent_pdf["rate"] * DOMINANCE_RATIO
        >= frequent_pdf.groupby("gram")["rate"].transform("max")
    ]
    hashes = profiles_pdf["gram"].to_numpy().view(np.uint64)
    language_ids = profiles_pdf["language"].to_numpy()
    return LanguageModel.from_profiles(
        {
            name: hashes[language_ids == index]
            for index, (name, _) in enumerate(doc_counts)
        }
    )


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a validity mask and hashes by position for each order. Valid n-grams have a letter and fit in one word."""
    remaining = remaining_lengths(words.bounds) * np.repeat(
        words.letter_counts() > 0, np.diff(words.bounds)
    )
    for order in NGRAM_ORDERS:
        yield (
            remaining >= order if order > 1 else words.symbols != WORD_BOUNDARY
        ), splitmix64_finalize(encode_ngrams(words.symbols, order))


def _slot_indices(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes >> probe * SLOT_BITS).astype(np.int32) & (2**SLOT_BITS - 1)
        for probe in range(NUM_HASH_PROBES)
    ]


def _count_ngrams(rows: pa.RecordBatch) -> pa.RecordBatch:
    def count_for_language(language: pa.Scalar) -> pa.RecordBatch:
        words = Words.of(rows["text"].filter(pc.equal(rows["language"], language)))
        counts = np.repeat(
            np.bincount(words.index, minlength=len(words.bounds) - 1),
            np.diff(words.bounds),
        )
        hashes, weights = zip(
            *(
                (hashes[is_valid], counts[is_valid])
                for is_valid, hashes in _hash_ngrams(words)
            )
        )
        codes, ngrams = pd.factorize(np.concatenate(hashes).view(np.int64))
        totals = np.bincount(codes, np.concatenate(weights)).astype(float)
        return pa.record_batch(
            {
                "language": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "uses": totals,
            }
        )

    return pa.concat_batches(
        [count_for_language(language) for language in rows["language"].unique()]
    )
