"""Executor-side helpers for passage deduplication: hashing word spans and removing them from texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    sequence_indices,
    concat_ranges,
    run_bounds,
    splitmix64_finalize,
)
from tillhouse.llm.minhash import Banding

SPAN_SCHEMA = "id long, version int, start int, stop int, paragraph boolean, digest long, buckets array<long>"
SPAN_DETAIL_SCHEMA = "id long, version int, start int, paragraph boolean, digest long, hashes array<long>"
REMOVAL_RESULT_SCHEMA = "text string, removed array<struct<start: int, stop: int>>"

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class PassageRules:
    """Matching rules: the minimum passage length ``min_words`` and the Jaccard ``similarity`` threshold for shingles.

    LSH bands are tuned to achieve ``recall`` for paragraph pairs at the threshold; more similar pairs are missed far less.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A passage must have at least the words of one shingle.")

    def banding(self) -> Banding:
        """Return the LSH banding tuned for these rules."""
        return Banding.tuned(self.similarity, self.recall, self.max_hashes)


class HashedWords:
    """Prefix hashes over the concatenated, ASCII-lowercased words of a batch, for hashing any span in constant time."""

    def __init__(self, texts: pa.Array) -> None:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        content = b"\n".join([*encoded_texts, b""]).lower()
        starts, _ = word_spans(content)
        self.text_bounds = np.searchsorted(
            starts, lengths_to_bounds([len(text) + 1 for text in encoded_texts])
        )
        line_ends = np.flatnonzero(np.frombuffer(content, np.uint8) == ord("\n"))
        self.line_bounds = np.concatenate([[0], np.searchsorted(starts, line_ends)])

        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, content.split()), np.uint64, len(starts)
        )
        powers, self._inverse_powers = (
            np.full(len(word_hashes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of each word span ``starts[i]:stops[i]``."""
        return splitmix64_finalize(
            (self._prefix_sums[stops] - self._prefix_sums[starts])
            * self._inverse_powers[starts]
        )

    def grams(
        self, starts: np.ndarray, stops: np.ndarray, ngram_size: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``ngram_size`` words in each span, and the bounds that group them by span."""
        counts = stops - starts - ngram_size + 1
        return self.hashes(
            concat_ranges(starts, counts), concat_ranges(starts + ngram_size, counts)
        ), lengths_to_bounds(counts)


def sketch_stretches(rows: pa.RecordBatch, rules: PassageRules) -> pa.RecordBatch:
    """Extract spans from each text, with a content ``digest`` and the ``buckets`` used to find candidate duplicates.

    A paragraph is a line of at least ``min_words`` words and gets one bucket per MinHash band. The other spans
    together cover every window of ``min_words`` words. Each gets one minimizer bucket, shared by all identical windows.
    """
    words = HashedWords(rows["text"])
    banding = rules.banding()
    long_enough = np.diff(words.line_bounds) >= rules.min_words
    line_starts = words.line_bounds[:-1][long_enough]
    line_stops = words.line_bounds[1:][long_enough]
    band_buckets = banding.buckets(
        *words.grams(line_starts, line_stops, rules.shingle_words)
    )
    run_starts, run_stops, minimizers = _find_minimizer_runs(words, rules.min_words)

    starts = np.concatenate([line_starts, run_starts])
    stops = np.concatenate([line_stops, run_stops])
    is_paragraph = np.arange(len(starts)) < len(line_starts)
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    buckets = np.concatenate([band_buckets.ravel(), minimizers]).view(np.int64)
    return pa.record_batch(
        {
            "id": rows["id"].take(text_indices),
            "version": rows["version"].take(text_indices),
            "start": (starts - words.text_bounds[text_indices]).astype(np.int32),
            "stop": (stops - words.text_bounds[text_indices]).astype(np.int32),
            "paragraph": is_paragraph,
            "digest": (words.hashes(starts, stops) + is_paragraph).view(np.int64),
            "buckets": to_list_array(
                buckets, lengths_to_bounds(np.where(is_paragraph, banding.bands, 1))
            ),
        }
    )


def detail_stretches(rows: pa.RecordBatch, rules: PassageRules) -> pa.RecordBatch:
    """Compute the hashes of each ``wanted`` span: shingle hashes for paragraphs, window hashes for other spans."""
    words = HashedWords(rows["text"])
    text_indices = sequence_indices(rows["wanted"].value_lengths().to_numpy())
    requested_spans = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
    starts, stops = (
        words.text_bounds[text_indices] + requested_spans[name].to_numpy()
        for name in ("start", "stop")
    )
    is_paragraph = requested_spans["paragraph"].to_numpy(zero_copy_only=False)
    hashes, bounds = words.grams(
        starts, stops, np.where(is_paragraph, rules.shingle_words, rules.min_words)
    )
    return pa.record_batch(
        {
            "id": rows["id"].take(text_indices),
            "version": rows["version"].take(text_indices),
            **{
                name: requested_spans[name] for name in ("start", "paragraph", "digest")
            },
            "hashes": to_list_array(hashes.view(np.int64), bounds),
        }
    )


def cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text. Return the text and the ``removed`` spans, with overlaps merged."""
    starts, stops = (column.to_numpy() for column in spans.flatten().flatten())
    bounds = lengths_to_bounds(spans.value_lengths().fill_null(0).to_numpy())
    results = [
        (
            _remove_spans(text, starts[first:last], stops[first:last])
            if first < last
            else {"text": text, "removed": []}
        )
        for text, first, last in zip(
            texts.cast(pa.binary()).to_pylist(), bounds, bounds[1:]
        )
    ]
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def word_spans(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE.take(np.frombuffer(content, np.uint8)),
            prepend=False,
            append=False,
        )
    )
    return boundaries[::2], boundaries[1::2]


def _find_minimizer_runs(
    words: HashedWords, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive windows that share a minimizer, the smallest n-gram hash in the window."""
    ngram_size = max(window_size // 3, 1)
    long_enough = np.diff(words.text_bounds) >= window_size
    text_starts = words.text_bounds[:-1][long_enough]
    text_stops = words.text_bounds[1:][long_enough]
    min_hashes, ngram_bounds = words.grams(text_starts, text_stops, ngram_size)
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    counts = text_stops - text_starts - window_size + 1
    minimizers = min_hashes[concat_ranges(ngram_bounds[:-1], counts)]
    window_starts = concat_ranges(text_starts, counts)
    runs = np.union1d(run_bounds(minimizers), lengths_to_bounds(counts))
    return (
        window_starts[runs[:-1]],
        window_starts[runs[1:] - 1] + window_size,
        minimizers[runs[:-1]],
    )


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> dict:
    """Remove word spans, keeping whichever adjacent whitespace has more newlines, or neither at the ends of the text."""
    word_starts, word_ends = word_spans(text)
    depth_deltas = np.bincount(starts, minlength=len(word_starts) + 1) - np.bincount(
        stops, minlength=len(word_starts) + 1
    )
    removed = (
        np.flatnonzero(np.diff(depth_deltas.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .tolist()
    )
    segments, position = [], 0
    for start, stop in removed:
        if start:
            segments.append(text[position : word_ends[start - 1]])
        position = word_starts[stop] if stop < len(word_starts) else len(text)
        if start and stop < len(word_starts):
            gaps = (
                text[word_ends[start - 1] : word_starts[start]],
                text[word_ends[stop - 1] : position],
            )
            segments.append(max(gaps, key=lambda gap: gap.count(b"\n")))
    return {
        "text": b"".join([*segments, text[position:]]),
        "removed": list(map(tuple, removed)),
    }
