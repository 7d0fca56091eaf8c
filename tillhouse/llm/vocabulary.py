"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import math
import os
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_bounds
from tillhouse.llm.pieces import SPACED_PATTERN, UNSPACED_PATTERN, Pieces, PreTokenizer

# Tokens are represented with one character per byte. If the vocabulary has an end-of-word suffix, this offset is
# added to the last byte of a word.
WORD_END = 256

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file. Only the calling process needs access to it. ``directory`` defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts split into segments at special tokens, with each segment pre-tokenized into ``pieces``.

    Text ``i`` spans segments ``bounds[i]:bounds[i + 1]``. ``specials`` holds the token ids between a text's segments.
    """

    pieces: Pieces
    bounds: np.ndarray
    specials: list[int]


class Vocabulary:
    """A tokenizer's tokens, merge rules and text preprocessing. Raises ValueError for unsupported features.

    Characters are classified and normalised using the Unicode tables in Arrow and Python. Other tokenizer
    implementations may use a different Unicode version and so differ on the few characters added between versions.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Unsupported tokenizer: {model['type']} with {unsupported}."
            )

        pattern = _get_split_pattern(
            _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._splitter = PreTokenizer(pattern)
        self._normalizers = _normalizers(
            _get_stage_steps(config["normalizer"], "normalizers"), pattern
        )
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.word_end = WORD_END if suffix else 0
        self._merges = {}
        self._made_by = {}
        reachable_ids = {
            token_id
            for token, token_id in vocab.items()
            if len(token.removesuffix(suffix)) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            merged_id = vocab[left + right]
            if reachable_ids.issuperset(pair) and self.compatible(*pair):
                reachable_ids.add(merged_id)
                self._made_by[merged_id] = (rank, *pair)
            self._merges.setdefault(pair, rank)

        char_to_byte = _build_byte_char_map()
        self.spellings = {
            token_id: (
                self.with_word_end(token[: -len(suffix)].translate(char_to_byte))
                if suffix and token.endswith(suffix)
                else token.translate(char_to_byte)
            )
            for token, token_id in vocab.items()
        }
        self.usable = {self.spellings[token_id]: token_id for token_id in reachable_ids}
        if len(reachable_ids) - len(self._made_by) != WORD_END + self.word_end:
            raise ValueError("Unsupported tokenizer: not every byte is a token.")

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields exactly those two tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, the two subtokens at
        the boundary would have merged with each other before either merged within its own token.
        """
        rank_limit, no_merge = math.inf, (-1, None, None)
        while self._merges.get((left, right), math.inf) >= rank_limit:
            left_rank, _, inner_left = self._made_by.get(left, no_merge)
            right_rank, inner_right, _ = self._made_by.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so here the cross-boundary merge wins a tie.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def with_word_end(self, token: str) -> str:
        """Return the token's end-of-word form, used at the end of a piece."""
        return token[:-1] + chr(ord(token[-1]) + self.word_end)

    def split(self, texts: Sequence[str]) -> PreTokenizedTexts:
        """Split raw texts at special tokens, then normalise and pre-tokenize the segments between them."""
        split_texts = [self._special.split(text) for text in texts]
        segments = [segment for parts in split_texts for segment in parts[::2]]
        for normalize in self._normalizers:
            segments = normalize(segments)
        special_ids = [
            self.specials[token] for parts in split_texts for token in parts[1::2]
        ]
        return PreTokenizedTexts(
            self._splitter.split(segments),
            lengths_to_bounds([len(parts) // 2 + 1 for parts in split_texts]),
            special_ids,
        )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACED_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}.")


def _normalizers(steps: list[dict], pattern: str) -> list:
    supported = {"NFC": _normalize_nfc, "Lowercase": _lower_each_character}
    required = [
        step["type"]
        for step in steps
        if (step, pattern) != (_COLLAPSE_WHITE_SPACE, UNSPACED_PATTERN)
    ]
    if not supported.keys() >= set(required):
        raise ValueError(f"Unsupported normalizer: {steps}.")
    return [supported[name] for name in required]


def _normalize_nfc(texts: list[str]) -> list[str]:
    return [unicodedata.normalize("NFC", text) for text in texts]


def _lower_each_character(texts: list[str]) -> list[str]:
    """Lowercase without the final-sigma rule of ``str.lower``. Only the dotted capital I expands to two characters."""
    expanded = [text.replace("İ", "i̇") for text in texts]
    return pc.utf8_lower(pa.array(expanded, pa.large_string())).to_pylist()


def _build_byte_char_map() -> dict[int, int]:
    """Map the placeholders in tokenizer files (U+0100 onwards) back to the bytes with no visible Latin-1 character."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(non_printable, start=256))
