"""Pre-tokenize texts into the pieces that byte-pair encoding (BPE) processes independently.

A tokenizer's split pattern is compiled to a deterministic transducer whose transitions mark piece boundaries.
Each chunk of text maps an input state to an output state, and these state maps compose. A parallel prefix scan
over chunks of 1, 2, 4, ... characters therefore yields the state at every character in a few dozen array operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    character_starts,
    character_table,
    code_points,
)

# Supported split patterns. SPACED_PATTERN attaches a space to the following word and drops nothing.
# UNSPACED_PATTERN drops whitespace and makes each digit a separate piece.
SPACED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
UNSPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters that the patterns treat identically form a class, named after a representative character. Each state
# is named after the character classes in its incomplete piece.
END_OF_TEXT = "end of text"
SPACE_CLASSES = (" ", "\n")
CHAR_CLASSES = (".", "a", "0", *SPACE_CLASSES, "'", "s", "r", "e", "l", END_OF_TEXT)
STATES = ("", ".", "a", "0", *SPACE_CLASSES, "'", "'r", "'l")

_CHAR_CLASS_BY_PREDICATE = {
    "utf8_is_alpha": "a",
    "utf8_is_numeric": "0",
    "utf8_is_space": "\n",
}
_CHAR_CLASS_OVERRIDES = {
    "\x1c\x1d\x1e\x1f": ".",
    " ": " ",
    "'": "'",
    "stmd": "s",
    "rv": "r",
    "e": "e",
    "l": "l",
}


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces as UTF-8 bytes. Text ``i`` consists of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """A finite-state transducer compiled from one of the two supported split patterns."""

    def __init__(self, pattern: str) -> None:
        if pattern not in (SPACED_PATTERN, UNSPACED_PATTERN):
            raise ValueError(f"Cannot compile the split pattern {pattern!r}.")
        self._spaced = pattern == SPACED_PATTERN
        self._kept = np.array(
            [
                char_class != END_OF_TEXT
                and (self._spaced or char_class not in SPACE_CLASSES)
                for char_class in CHAR_CLASSES
            ]
        )
        self._kinds = _build_char_class_table()

        transitions = [
            [self._step(state, char_class) for state in STATES]
            for char_class in CHAR_CLASSES
        ]
        char_maps = [
            tuple(STATES.index(next_state) for next_state, _, _ in row)
            for row in transitions
        ]
        state_maps = list(dict.fromkeys(char_maps))
        for state_map in state_maps:
            state_maps.extend(
                {
                    _compose_transitions(state_map, char_map) for char_map in char_maps
                }.difference(state_maps)
            )
        self._map_of_kind = np.array(
            [state_maps.index(char_map) for char_map in char_maps], np.uint16
        )
        self._composition = np.array(
            [
                [state_maps.index(_compose_transitions(a, b)) for b in state_maps]
                for a in state_maps
            ],
            np.uint16,
        )
        # Piece boundary lookup tables, indexed by the state map of the preceding text and the current character class.
        self._cuts_here, self._cuts_earlier = (
            np.array(
                [
                    [row[prefix_map[0]][output] for row in transitions]
                    for prefix_map in state_maps
                ]
            )
            for output in (1, 2)
        )

    def split(self, texts: Sequence[str]) -> Pieces:
        """Split each text into pieces."""
        characters = code_points("\0".join([*texts, ""]))
        text_bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        char_classes = self._kinds.take(characters)
        char_classes[text_bounds[1:] - 1] = CHAR_CLASSES.index(END_OF_TEXT)

        transitions = (
            self._scan(self._map_of_kind.take(char_classes))[:-1] * len(CHAR_CLASSES)
            + char_classes[1:]
        )
        is_piece_start = np.concatenate([[True], self._cuts_here.take(transitions)])
        is_piece_start[:-1] |= self._cuts_earlier.take(transitions)

        keep_mask = self._kept.take(char_classes)
        content = characters[keep_mask].tobytes().decode("utf-32-le").encode()
        offsets = np.append(
            character_starts(content)[is_piece_start[keep_mask]], len(content)
        )
        pieces = to_binary_array(content, offsets).dictionary_encode()
        bounds = np.searchsorted(
            np.flatnonzero(is_piece_start & keep_mask), text_bounds
        )
        return Pieces(pieces.dictionary, pieces.indices.to_numpy(), bounds)

    def _scan(self, state_maps: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan of state maps: compose pairs, recurse, then fill in the even positions."""
        if len(state_maps) < 2:
            return state_maps
        prefix_maps = state_maps.copy()
        prefix_maps[1::2] = self._scan(
            self._compose(state_maps[:-1:2], state_maps[1::2])
        )
        prefix_maps[2::2] = self._compose(prefix_maps[1:-1:2], state_maps[2::2])
        return prefix_maps

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composition.take(first * len(self._composition) + second)

    def _step(self, state: str, char_class: str) -> tuple[str, bool, bool]:
        """Return the next state, whether a piece starts at this character, and whether one starts at the previous one."""
        base_class = {"'": ".", "s": "a", "r": "a", "e": "a", "l": "a"}.get(
            char_class, char_class
        )
        new_piece_state = (
            ""
            if char_class == END_OF_TEXT or (char_class == "0" and not self._spaced)
            else "'" if char_class == "'" else base_class
        )
        if state + char_class in ("'s", "'re", "'ll"):
            return "", False, False
        if state + char_class in ("'r", "'l"):
            return state + char_class, False, False
        if state in ("'r", "'l"):
            return *self._step("a", char_class)[:2], True
        if state in SPACE_CLASSES and char_class in SPACE_CLASSES:
            return char_class, False, False
        if state in SPACE_CLASSES and char_class != END_OF_TEXT and self._spaced:
            return (
                (base_class, False, True)
                if state == " "
                else (new_piece_state, True, True)
            )
        return (
            (base_class, False, False)
            if base_class == state.replace("'", ".")
            else (new_piece_state, True, False)
        )


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_char_class_table() -> np.ndarray:
    char_classes = np.zeros(len(character_table("utf8_is_alpha")), np.uint8)
    for predicate, char_class in _CHAR_CLASS_BY_PREDICATE.items():
        char_classes[character_table(predicate)] = CHAR_CLASSES.index(char_class)
    for characters, char_class in _CHAR_CLASS_OVERRIDES.items():
        char_classes[code_points(characters)] = CHAR_CLASSES.index(char_class)
    return char_classes
