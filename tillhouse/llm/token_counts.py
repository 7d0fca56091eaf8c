"""Exact token counting with a cascade of two deterministic transducers, without materializing token ids.

The first transducer (see ``pieces``) marks piece boundaries. The second reads a piece byte by byte, and each
transition records the number of tokens it emits. Pieces are split into chunks, all chunks advance through the
transition table in lockstep, and their state maps are composed with a parallel scan.
"""

from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.arrays import to_binary_array, lengths_to_bounds, concat_ranges, sums
from tillhouse.llm.vocabulary import WORD_END, Vocabulary
from tillhouse.llm.workers import map_texts

CHUNK_BYTES = 32

# A worker resets its transition table above this many states. Rebuilding takes time but does not affect counts.
MAX_STATES = 500_000
PAIR_CACHE_SIZE = 2**16

START_STATE = 0

# Two values are packed into one long: a state in the low bits, and a symbol, chunk or count in the high bits.
_STATE_BITS = 32
_STATE_MASK = 2**_STATE_BITS - 1
_NO_TOKEN = -1


def count_tokens(text: Column | str, tokenizer: str) -> Column:
    """Return a text's token count as a long. ``tokenizer`` is a definition returned by ``read_tokenizer``.

    Each special token in the text counts as one token, and none are added. Null or empty text has 0 tokens.
    Texts and words are never truncated.
    """
    return map_texts(
        lambda texts: _get_transducer(tokenizer).count(texts), "long", text
    )


class LazyLookupTable:
    """A vectorized int64-to-int64 lookup table that computes and caches values on demand."""

    def __init__(self) -> None:
        self._keys = np.array([np.iinfo(np.int64).max])
        self._values = np.zeros(1, np.int64)

    def look_up(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key, calling ``compute`` on the distinct keys that are not cached yet."""
        codes, unique_keys = pd.factorize(keys, sort=True)
        indices = np.searchsorted(self._keys, unique_keys)
        values = self._values[indices]
        is_missing = self._keys[indices] != unique_keys
        if is_missing.any():
            values[is_missing] = compute(unique_keys[is_missing])
            self._keys = np.insert(
                self._keys, indices[is_missing], unique_keys[is_missing]
            )
            self._values = np.insert(
                self._values, indices[is_missing], values[is_missing]
            )
        return values[codes]


class CountingTransducer:
    """A deterministic transducer that counts tokens, built lazily by weighted subset construction.

    A state holds one candidate path for each possible start of the current token. A path consists of the token
    prefix read so far, the previous token, and the count of tokens not yet emitted. Each transition emits the
    count common to all paths.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._prefixes = sorted(
            {token[:end] for token in vocabulary.usable for end in range(len(token))}
        )
        self._prefix_numbers = {
            prefix: prefix_id for prefix_id, prefix in enumerate(self._prefixes)
        }
        self._forget()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        if len(self._states) > MAX_STATES:
            self._forget()
        split = self._vocabulary.split(texts.to_pylist())
        tokens_per_piece = self._count_pieces(split.pieces.distinct)[split.pieces.index]
        return pa.array(
            sums(tokens_per_piece, split.pieces.bounds[split.bounds])
            + np.diff(split.bounds)
            - 1
        )

    def _count_pieces(self, pieces: pa.Array) -> np.ndarray:
        if not len(pieces):
            return np.zeros(0, np.int64)
        _, offsets, content = pieces.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(pieces) + 1)
        chunk_counts = -(-np.diff(bounds) // CHUNK_BYTES)
        starts = np.repeat(bounds[:-1], chunk_counts) + CHUNK_BYTES * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        chunk_bounds = np.append(starts, bounds[-1])
        first_chunks = lengths_to_bounds(chunk_counts)
        is_last_chunk = np.zeros(len(starts), bool)
        is_last_chunk[first_chunks[1:] - 1] = True

        symbols = np.frombuffer(content, np.uint8, bounds[-1]).astype(np.int64)
        symbols[bounds[1:] - 1] += WORD_END
        dedup_keys = (
            2
            * to_binary_array(content, chunk_bounds)
            .dictionary_encode()
            .indices.to_numpy()
            + is_last_chunk
        )
        canonical_chunks = np.zeros(dedup_keys.max() + 1, np.int64)
        canonical_chunks[dedup_keys] = np.arange(len(dedup_keys))
        cache = LazyLookupTable()

        def run_chunks(entries: np.ndarray) -> np.ndarray:
            cache_keys = (
                canonical_chunks[dedup_keys[entries >> _STATE_BITS]] << _STATE_BITS
                | entries & _STATE_MASK
            )
            return cache.look_up(
                cache_keys,
                lambda missing_keys: self._run(symbols, chunk_bounds, missing_keys),
            )

        return _compose(run_chunks, is_last_chunk)[first_chunks[:-1]]

    def _run(
        self, symbols: np.ndarray, chunk_bounds: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Run all packed (chunk, entry state) pairs in lockstep, returning packed (tokens emitted, exit state)."""
        chunks = entries >> _STATE_BITS
        states = entries & _STATE_MASK
        starts = chunk_bounds[chunks]
        ends = chunk_bounds[chunks + 1]
        emitted = np.zeros_like(entries)
        active = np.arange(len(entries))
        for step in range((ends - starts).max()):
            active = active[starts[active] + step < ends[active]]
            transitions = self._transitions.look_up(
                symbols[starts[active] + step] << _STATE_BITS | states[active],
                self._compile,
            )
            states[active] = transitions & _STATE_MASK
            emitted[active] += transitions >> _STATE_BITS
        return emitted << _STATE_BITS | states

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self._transition(key & _STATE_MASK, key >> _STATE_BITS)
                for key in keys.tolist()
            ]
        )

    def _transition(self, state: int, symbol: int) -> int:
        is_piece_end, byte = divmod(symbol, WORD_END)
        char = chr(byte + is_piece_end * self._vocabulary.word_end)
        paths, completed_path = [], None
        state_values = iter(array("i", self._states[state]))
        for prefix_id, prev_token, pending in zip(
            state_values, state_values, state_values
        ):
            extended_prefix = self._prefixes[prefix_id] + char
            token = (
                None if completed_path else self._vocabulary.usable.get(extended_prefix)
            )
            if token is not None and (
                prev_token == _NO_TOKEN or self._compatible(prev_token, token)
            ):
                completed_path = (self._prefix_numbers[""], token, pending + 1)
            if extended_prefix in self._prefix_numbers:
                paths.append(
                    (self._prefix_numbers[extended_prefix], prev_token, pending)
                )
        if is_piece_end:
            return completed_path[2] << _STATE_BITS | START_STATE

        paths.append(completed_path)
        emitted = min([pending for _, _, pending in paths])
        next_state = array(
            "i",
            [
                value
                for path in paths
                for value in (path[0], path[1], path[2] - emitted)
            ],
        ).tobytes()
        state_id = self._state_numbers.setdefault(next_state, len(self._states))
        if state_id == len(self._states):
            self._states.append(next_state)
        return emitted << _STATE_BITS | state_id

    def _forget(self) -> None:
        self._states = [array("i", [self._prefix_numbers[""], _NO_TOKEN, 0]).tobytes()]
        self._state_numbers = {self._states[START_STATE]: START_STATE}
        self._transitions = LazyLookupTable()


def _compose(
    run_chunks: Callable[[np.ndarray], np.ndarray], is_last_chunk: np.ndarray
) -> np.ndarray:
    """Count the tokens from the beginning of each chunk, entered in the start state, to the end of its piece.

    A chunk's state map is needed only for the possible exit states of the previous chunk. Runs from different
    states converge quickly, so evaluating the start state for every chunk and then each new exit state finds them
    all in a few passes. The maps are then composed by pointer doubling in a logarithmic number of steps.
    """
    entries = [np.arange(len(is_last_chunk)) << _STATE_BITS | START_STATE]
    results = []
    visited = set()
    while len(entries[-1]):
        results.append(run_chunks(entries[-1]))
        chunks = entries[-1] >> _STATE_BITS
        frontier = (
            set(
                ((chunks + 1) << _STATE_BITS | results[-1] & _STATE_MASK)[
                    ~is_last_chunk[chunks]
                ].tolist()
            )
            - visited
        )
        visited |= frontier
        entries.append(np.fromiter(frontier, np.int64))

    entries = np.concatenate(entries)
    results = np.concatenate(results)
    chunks = entries >> _STATE_BITS
    totals = results >> _STATE_BITS
    active = np.flatnonzero(~is_last_chunk[chunks])
    successors = np.full(len(entries), -1)
    order = np.argsort(entries, kind="stable")
    next_entries = (chunks[active] + 1) << _STATE_BITS | results[active] & _STATE_MASK
    successors[active] = order[np.searchsorted(entries, next_entries, sorter=order)]
    while len(active):
        totals[active] += totals[successors[active]]
        successors[active] = successors[successors[active]]
        active = active[successors[active] >= 0]
    return totals[: len(is_last_chunk)]


@lru_cache(maxsize=1)
def _get_transducer(tokenizer: str) -> CountingTransducer:
    return CountingTransducer(Vocabulary(tokenizer))
