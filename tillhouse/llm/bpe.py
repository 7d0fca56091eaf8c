"""Exact byte-pair encoding in linear time, using dynamic programming over the prefixes of each pre-tokenized piece.

A token sequence is a valid encoding if and only if all adjacent pairs are compatible. Of the tokens ending at a given
position, exactly one is therefore compatible with the last token of the preceding prefix, and it is the last token
of the longer prefix. An Aho-Corasick automaton finds the candidates, and backtracking recovers the token ids.
"""

from array import array
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_bounds, to_list_array, concat_ranges
from tillhouse.llm.vocabulary import WORD_END, Vocabulary
from tillhouse.llm.workers import map_texts
from tillhouse.session import ship_library

# Per-worker LRU cache sizes for encoded pieces and token-pair compatibility checks.
PIECE_CACHE_SIZE = 2**17
PAIR_CACHE_SIZE = 2**15


def encode(text: Column | str, tokenizer: str) -> Column:
    """Encode text as token ids. ``tokenizer`` is a definition returned by ``read_tokenizer``.

    Special tokens in the text are recognized, but none are added. Null or empty text produces no ids. There is no
    truncation or padding, and runtime is linear even for a single very long word.
    """
    return map_texts(
        lambda texts: _get_codec(tokenizer).encode(texts), "array<int>", text
    )


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Decode token ids to text, including special tokens. End-of-word markers become spaces.

    Invalid UTF-8 bytes become U+FFFD. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _get_codec(tokenizer).decode(id_lists)

    ship_library(SparkSession.active())
    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, tokenizer: str) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text, using one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(tokenizer).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(tokenizer).decode(ids)], ["ids", "decoded"]
        )

    return map_texts(encode_and_decode, "ids array<int>, decoded string", text)


class SuffixState(dict):
    """A state in the Aho-Corasick automaton over all tokens, mapping each symbol to the next state."""

    __slots__ = ("fallback", "matches")

    @classmethod
    def build(cls, tokens: dict[str, int]) -> "SuffixState":
        """Build the automaton and return its root state.

        Each state's ``matches`` holds the id and length of every token ending there, longest first.
        """
        root = cls()
        root.matches = ()
        states = {"": root}
        for prefix in sorted(
            {token[:end] for token in tokens for end in range(1, len(token) + 1)},
            key=len,
        ):
            state = states[prefix] = states[prefix[:-1]][prefix[-1]] = cls()
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            state.fallback = states[suffix]
            exact_matches = ((tokens[prefix], len(prefix)),) if prefix in tokens else ()
            state.matches = exact_matches + state.fallback.matches
        return root


class BpeCodec:
    """Batch encoder and decoder for a single vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._packed_ids = lru_cache(PIECE_CACHE_SIZE)(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split = self._vocabulary.split(texts.to_pylist())
        packed = list(map(self._packed_ids, split.pieces.distinct.to_pylist()))
        piece_token_ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed))
            // piece_token_ids.itemsize
        )
        ids = piece_token_ids[
            concat_ranges(
                lengths_to_bounds(lengths)[split.pieces.index],
                lengths[split.pieces.index],
            )
        ]

        segment_bounds = lengths_to_bounds(lengths[split.pieces.index])[
            split.pieces.bounds
        ]
        ids = np.insert(ids, np.delete(segment_bounds, split.bounds), split.specials)
        num_preceding_specials = split.bounds - np.arange(len(split.bounds))
        return to_list_array(ids, segment_bounds[split.bounds] + num_preceding_specials)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        token_bytes = self._token_bytes.take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes,
                lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pa.array(
            [content.decode(errors="replace") for content in joined.to_pylist()],
            pa.string(),
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        state = self._automaton
        is_compatible = self._compatible
        last_tokens = [(None, 0)]
        for symbol in self._vocabulary.with_word_end(piece.decode("latin-1")):
            while symbol not in state:
                state = state.fallback
            state = state[symbol]
            for match in state.matches:
                previous_id = last_tokens[-match[1]][0]
                if previous_id is None or is_compatible(previous_id, match[0]):
                    last_tokens.append(match)
                    break

        ids, end = array("i"), len(piece)
        while end:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        ids.reverse()
        return ids.tobytes()

    @cached_property
    def _automaton(self) -> SuffixState:
        return SuffixState.build(self._vocabulary.usable)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        word_ends = {WORD_END + byte: chr(byte) + " " for byte in range(WORD_END)}
        bytes_by_id = {
            token_id: token.translate(word_ends).encode("latin-1", "ignore")
            for token_id, token in self._vocabulary.spellings.items()
        }
        bytes_by_id |= {
            token_id: token.encode()
            for token, token_id in self._vocabulary.specials.items()
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def _get_codec(tokenizer: str) -> BpeCodec:
    return BpeCodec(Vocabulary(tokenizer))
