"""Dictionary-encoded words for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    character_table,
    code_points,
)

WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``symbols[bounds[w]:bounds[w + 1]]``, and ``text_bounds`` holds each text's offsets into ``index``."""

    symbols: np.ndarray
    bounds: np.ndarray
    index: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on whitespace, lowercase each word, strip non-letters, and wrap it in ``WORD_BOUNDARY`` symbols."""
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        characters = code_points(
            "".join(
                [f" {word} " for word in pc.utf8_lower(encoded.dictionary).to_pylist()]
            )
        )
        symbols = characters[
            character_table("utf8_is_alpha").take(characters)
            | (characters == WORD_BOUNDARY)
        ]
        bounds = np.append(np.flatnonzero(symbols == WORD_BOUNDARY)[::2], len(symbols))
        return cls(
            symbols,
            bounds,
            encoded.indices.to_numpy(),
            lengths_to_bounds(tokens.value_lengths().to_numpy()),
        )

    def merged(self) -> "Words":
        """Return the same texts with identical dictionary entries deduplicated."""
        itemsize = self.symbols.itemsize
        encoded = to_binary_array(
            self.symbols.tobytes(), self.bounds * itemsize
        ).dictionary_encode()
        bounds = (
            lengths_to_bounds(pc.binary_length(encoded.dictionary).to_numpy())
            // itemsize
        )
        symbols = np.frombuffer(
            encoded.dictionary.buffers()[2], self.symbols.dtype, bounds[-1]
        )
        return Words(
            symbols, bounds, encoded.indices.to_numpy()[self.index], self.text_bounds
        )

    def letter_counts(self) -> np.ndarray:
        """Return the number of letters in each distinct word."""
        return np.diff(self.bounds) - 2


def remaining_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position to the end of its sequence, inclusive."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def encode_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the ``n`` symbols starting at each position."""
    hashes = symbols.astype(np.uint64)
    for offset in range(1, n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-offset] += symbols[offset:]
    return hashes
