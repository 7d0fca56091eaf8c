"""Toxicity classification with a subsequence-kernel SVM trained on labelled sentences.

Each sentence is a bag of words scored by its most toxic word (multiple-instance learning, Andrews et al., 2002).
The kernel allows gaps, so toxic words are still detected when letters are inserted or deleted. Punctuation inside
a word is ignored, and runs of single letters are joined into a word.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    segment_max,
    sequence_indices,
    concat_ranges,
    run_bounds,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.staging import store
from tillhouse.llm.string_kernel import SYMBOL_BITS, KernelMachine, Strings
from tillhouse.llm.words import WORD_BOUNDARY, Words, encode_ngrams, remaining_lengths
from tillhouse.llm.workers import map_texts
from tillhouse.operators.frames import from_records

TOXICITY_THRESHOLD = 0.3

SENTENCE_END_PATTERN = r"[.!?]\s+|\n"

# The most frequent letters each get their own symbol; all other letters share the remaining symbols.
ALPHABET_SIZE = 96

# Longer words are split into chunks of this length with 50% overlap.
WORD_CHUNK_LENGTH = 24
MIN_SPELLED_LETTERS = 3

# Words beyond the SVM's negative margin are all treated as equally clean.
CLEAN_MARGIN = -1.0

# Indicator n-grams identify the toxic sentences in a document. An indicator is a character n-gram that is at least
# INDICATOR_ODDS times as frequent in toxic texts as in clean ones, at a confidence of INDICATOR_Z_SCORE standard errors.
INDICATOR_NGRAM_LENGTHS = (4, 6, 8)
INDICATOR_Z_SCORE = 3.5
INDICATOR_ODDS = 3.0

# A word's sample weight is its occurrence count, capped at this value.
MAX_OCCURRENCES = 20

# Data augmentation: add one copy of a toxic word with a random letter inserted per this many occurrences. This keeps
# the decision boundary from overfitting to the exact spelling.
OCCURRENCES_PER_OBFUSCATION = 2

SHORT_TEXT_WORDS = 100
PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Sampling limits and hyperparameters for training.

    The sample contains whole, distinct texts, up to ``max_toxic`` and ``max_clean``. Sampling for each class stops
    once it reaches ``max_bytes``. Each pass trains on the hard negatives found by the previous pass.
    """

    max_toxic: int = 1_500
    max_clean: int = 3_000
    max_bytes: int = 10 << 20
    landmarks: int = 640
    clean_words_per_pass: int = 2_000
    passes: int = 3
    cost: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM over an ``alphabet``, with a logistic ``calibration`` that converts margins to a probability."""

    alphabet: np.ndarray
    machine: KernelMachine
    calibration: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all its words. Null or wordless texts score lowest."""
        return map_texts(self.score_texts, "double", text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow batch of texts."""
        words = _encode_words(Words.of(texts), self.alphabet)
        margins = self.machine.margins(
            Strings(words.symbols, words.bounds), CLEAN_MARGIN
        )[words.index]
        return pa.array(
            _sigmoid(
                _build_calibration_features(margins, words.text_bounds)
                @ self.calibration
            )
        )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Each row is scored independently on its text alone."""
    return docs.where(model.score(text_column) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of the texts (sentences or whole documents) labelled 1 or 0 in ``labels``.

    Null labels and ids are ignored. Texts are deduplicated, and a text is toxic if any of its labels is toxic.
    If either class has no words (e.g. an empty table), every text gets the same score, roughly the fraction of toxic
    labels. The model depends on the texts and the seed, not on row order or partitioning.
    """
    text = text_or_empty(text_column)
    texts_df = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.lit(settings.seed), text).alias("draw"),
        text,
    )
    texts_df = texts_df.toDF("id", "draw", "text")
    labels_by_id = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col(label_column).cast("boolean")).alias("toxic")
    )
    candidates_df = store(
        texts_df.select("id", "draw", F.octet_length("text").alias("size"))
        .join(store(labels_by_id.dropna()), "id")
        .groupBy("draw")
        .agg(F.max("size").alias("size"), F.max("toxic").alias("toxic"))
    )

    label_by_hash = {}
    for is_toxic, max_texts in (
        (True, settings.max_toxic),
        (False, settings.max_clean),
    ):
        rows = (
            candidates_df.where(F.col("toxic") == is_toxic)
            .orderBy("draw")
            .limit(max_texts)
            .collect()
        )
        byte_offsets = accumulate((row.size for row in rows), initial=0)
        label_by_hash |= {
            row.draw: is_toxic
            for row, offset in zip(rows, byte_offsets)
            if offset < settings.max_bytes
        }
    records = [
        {"draw": text_hash, "toxic": is_toxic}
        for text_hash, is_toxic in label_by_hash.items()
    ]
    sample_keys_df = F.broadcast(
        from_records(docs.sparkSession, records, "draw long, toxic boolean")
    )
    sample = (
        texts_df.drop("id")
        .join(sample_keys_df, "draw")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return fit_toxicity_model(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def fit_toxicity_model(
    texts: pa.Array,
    labels: np.ndarray,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on in-memory texts.

    All sentences in a clean text are labelled clean. In a toxic text, sentences with an indicator n-gram are labelled
    toxic and the rest are unlabelled. The highest-scoring word in a toxic sentence is a positive example, and every
    word in a clean sentence is a negative example.
    """
    alphabet, sentences, sentence_bounds = _tokenize_sentences(texts)
    pa.default_memory_pool().release_unused()
    text_bounds = sentences.text_bounds[sentence_bounds]

    words = Strings(sentences.symbols, sentences.bounds)
    in_toxic_text = np.repeat(labels, np.diff(text_bounds))
    is_new = _is_new_context(sentences.index, in_toxic_text)

    def count_occurrences(mask: np.ndarray) -> np.ndarray:
        return np.bincount(sentences.index[mask & is_new], minlength=len(words))

    clean_counts = count_occurrences(~in_toxic_text)
    scores = _compute_indicator_scores(
        words, count_occurrences(in_toxic_text), clean_counts
    )
    toxic_counts = count_occurrences(
        in_toxic_text
        & _select_toxic_words(sentences, sentence_bounds, scores, clean_counts == 0)
    )
    svm, margins = _fit_kernel_machine(
        words, toxic_counts, clean_counts, scores, settings
    )
    return ToxicityModel(
        alphabet,
        svm,
        _calibrate(
            _build_calibration_features(margins[sentences.index], text_bounds), labels
        ),
    )


def _tokenize_sentences(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray]:
    """Return the most frequent letters, the encoded words of each sentence, and the sentence offsets of each text."""
    sentences = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
    words = Words.of(sentences.flatten())
    alphabet = np.sort(
        np.argsort(-np.bincount(words.symbols), kind="stable")[:ALPHABET_SIZE]
    )
    return (
        alphabet,
        _encode_words(words, alphabet),
        lengths_to_bounds(sentences.value_lengths().to_numpy()),
    )


def _fit_kernel_machine(
    words: Strings,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    scores: np.ndarray,
    settings: ToxicityTrainingSettings,
) -> tuple[KernelMachine, np.ndarray]:
    """Fit the SVM and return it with each word's margin. Each pass adds the top-scoring clean words as hard negatives."""
    positive_ids = np.flatnonzero(toxic_counts)
    clean_ids = np.flatnonzero(clean_counts)
    if not len(positive_ids) or not len(clean_ids):
        return KernelMachine(np.zeros(0, int), np.zeros(0), CLEAN_MARGIN), np.full(
            len(words), CLEAN_MARGIN
        )

    rng = np.random.default_rng(settings.seed)
    frequent_positive_ids = positive_ids[
        np.argsort(-toxic_counts[positive_ids], kind="stable")[
            : settings.landmarks // 2
        ]
    ]
    negative_ids = rng.permutation(clean_ids)[: settings.clean_words_per_pass]
    weights = np.minimum(toxic_counts[positive_ids], MAX_OCCURRENCES)
    obfuscated_words = _insert_random_letter(
        words.take(np.repeat(positive_ids, weights // OCCURRENCES_PER_OBFUSCATION)), rng
    )
    toxic_words = words.take(positive_ids).followed_by(obfuscated_words)
    weights = np.concatenate([weights, np.ones(len(obfuscated_words))])
    for _ in range(settings.passes):
        hard_negative_ids = clean_ids[
            np.argsort(-scores[clean_ids], kind="stable")[
                : settings.clean_words_per_pass
            ]
        ]
        landmark_ids = np.concatenate(
            [
                frequent_positive_ids,
                hard_negative_ids[: settings.landmarks // 4],
                rng.permutation(negative_ids),
            ]
        )
        negative_ids = np.union1d(negative_ids, hard_negative_ids)
        svm = KernelMachine.fit(
            toxic_words.followed_by(words.take(negative_ids)),
            np.repeat([1.0, -1.0], [len(toxic_words), len(negative_ids)]),
            settings.cost
            * np.concatenate(
                [weights, np.minimum(clean_counts[negative_ids], MAX_OCCURRENCES)]
            ),
            words.take(landmark_ids[: settings.landmarks]),
        )
        scores = svm.margins(words, CLEAN_MARGIN)
    return svm, scores


def _insert_random_letter(words: Strings, rng: np.random.Generator) -> Strings:
    positions = rng.integers(words.bounds[:-1] + 1, words.bounds[1:])
    symbols = np.insert(
        words.symbols, positions, rng.integers(2**SYMBOL_BITS, size=len(words))
    )
    return Strings(symbols, words.bounds + np.arange(len(words.bounds)))


def _encode_words(words: Words, alphabet: np.ndarray) -> Words:
    """Encode words as kernel symbols and deduplicate them. Chunk long words and drop words with no letters."""
    words = _join_spelled_letters(words)
    symbol_lookup = np.arange(
        max(words.symbols.max(initial=0), alphabet.max(initial=0)) + 1
    )
    symbol_lookup = (
        ALPHABET_SIZE + symbol_lookup % (2**SYMBOL_BITS - ALPHABET_SIZE)
    ).astype(np.uint8)
    symbol_lookup[alphabet] = np.arange(len(alphabet))

    stride = WORD_CHUNK_LENGTH // 2
    chunk_counts = np.maximum(-(-np.diff(words.bounds) // stride) - 1, 1) * (
        words.letter_counts() > 0
    )
    starts = np.repeat(words.bounds[:-1], chunk_counts) + stride * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    lengths = np.minimum(
        np.repeat(words.bounds[1:], chunk_counts) - starts, WORD_CHUNK_LENGTH
    )
    index = concat_ranges(
        lengths_to_bounds(chunk_counts)[words.index], chunk_counts[words.index]
    )
    text_bounds = lengths_to_bounds(chunk_counts[words.index])[words.text_bounds]
    return Words(
        symbol_lookup[words.symbols][concat_ranges(starts, lengths)],
        lengths_to_bounds(lengths),
        index,
        text_bounds,
    ).merged()


def _join_spelled_letters(words: Words) -> Words:
    """Replace the first word in each run of single-letter words with the word that the run spells."""
    is_single_letter = (words.letter_counts() == 1)[words.index]
    run_offsets = run_bounds(
        2 * sequence_indices(np.diff(words.text_bounds)) + is_single_letter
    )
    is_spelled_out = (np.diff(run_offsets) >= MIN_SPELLED_LETTERS) & is_single_letter[
        run_offsets[:-1]
    ]
    starts = run_offsets[:-1][is_spelled_out]
    lengths = np.diff(run_offsets)[is_spelled_out]

    bounds = lengths_to_bounds(lengths + 2)
    symbols = np.full(bounds[-1], WORD_BOUNDARY, words.symbols.dtype)
    symbols[concat_ranges(bounds[:-1] + 1, lengths)] = words.symbols[
        words.bounds[words.index[concat_ranges(starts, lengths)]] + 1
    ]
    index = words.index.copy()
    index[starts] = len(words.bounds) - 1 + np.arange(len(starts))
    bounds = np.concatenate([words.bounds, words.bounds[-1] + bounds[1:]])
    return Words(
        np.concatenate([words.symbols, symbols]), bounds, index, words.text_bounds
    )


def _is_new_context(word_ids: np.ndarray, in_toxic_text: np.ndarray) -> np.ndarray:
    """Flag each word's first occurrence per class between the same two neighbours, so duplicated text counts once."""
    contexts = encode_ngrams(np.pad(word_ids, (1, 0)).astype(np.uint32), 3)[
        : len(word_ids)
    ]
    contexts = contexts << 1 | in_toxic_text
    order = np.argsort(contexts, kind="stable")
    is_new = np.zeros(len(word_ids), bool)
    is_new[order[run_bounds(contexts[order])[:-1]]] = True
    return is_new


def _compute_indicator_scores(
    words: Strings, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Compute initial word scores before the SVM is trained. A score above 0 means the word has an indicator n-gram.

    Each n-gram is scored by the Wilson lower bound on the fraction of its occurrences that are in toxic texts.
    """
    remaining = remaining_lengths(words.bounds)
    word_ids = sequence_indices(np.diff(words.bounds))
    z = INDICATOR_Z_SCORE
    max_scores = np.zeros(len(words))
    for length in INDICATOR_NGRAM_LENGTHS:
        fits_in_word = remaining >= length
        ngram_ids, _ = pd.factorize(encode_ngrams(words.symbols, length)[fits_in_word])
        n_toxic, n_clean = (
            np.bincount(ngram_ids, counts[word_ids[fits_in_word]])
            for counts in (toxic_counts, clean_counts)
        )
        n_total = np.maximum(n_toxic + n_clean, 1)
        lower_bound = (
            n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / n_total + z**2 / 4)
        ) / (n_total + z**2)
        np.maximum.at(max_scores, word_ids[fits_in_word], lower_bound[ngram_ids])
    odds = INDICATOR_ODDS * toxic_counts.sum() / max(clean_counts.sum(), 1)
    return max_scores - odds / (1 + odds)


def _select_toxic_words(
    sentences: Words,
    sentence_bounds: np.ndarray,
    scores: np.ndarray,
    is_toxic_only: np.ndarray,
) -> np.ndarray:
    """Flag each sentence's top-scoring word if it has an indicator, and each text's if it occurs in no clean text."""
    token_scores = scores[sentences.index]

    def is_segment_max(bounds: np.ndarray) -> np.ndarray:
        return token_scores == np.repeat(
            segment_max(token_scores, bounds, -np.inf), np.diff(bounds)
        )

    is_text_max = is_segment_max(sentences.text_bounds[sentence_bounds])
    return (
        is_segment_max(sentences.text_bounds) & (token_scores > 0)
        | is_text_max & is_toxic_only[sentences.index]
    )


def _build_calibration_features(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: maximum word toxicity, log total toxicity, log toxicity density, and an intercept."""
    toxicity = (margins - CLEAN_MARGIN) / (1 - CLEAN_MARGIN)
    total = np.bincount(sequence_indices(np.diff(bounds)), toxicity**2, len(bounds) - 1)
    density = total * SHORT_TEXT_WORDS / np.maximum(np.diff(bounds), SHORT_TEXT_WORDS)
    return np.column_stack(
        [
            segment_max(toxicity, bounds, 0.0),
            np.log1p(total),
            np.log1p(density),
            np.ones(len(total)),
        ]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression regularised towards the SVM's decision: probability 0.5 at a maximum margin of 0.

    Features that would get a negative weight are dropped, so a more toxic word never lowers a text's score.
    """
    prior = np.array([8.0, 0.0, 0.0, -4.0])
    feature_mask = np.ones(features.shape[1], bool)
    while True:
        weights = _fit_logistic_regression(
            features * feature_mask, labels, prior * feature_mask
        )
        if weights[:-1].min() >= 0:
            return weights
        feature_mask[weights[:-1].argmin()] = False


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + PRIOR_WEIGHT * np.eye(len(prior))
    )
    weights, step = prior, prior
    while np.abs(step).max() > 1e-4:
        step = inv_hessian_bound @ (
            features.T @ (labels - _sigmoid(features @ weights))
            - PRIOR_WEIGHT * (weights - prior)
        )
        weights = weights + step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
