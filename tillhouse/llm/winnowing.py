"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Every run of ``gram`` tokens gets a Karp-Rabin hash, and of every ``window`` consecutive hashes the smallest is
kept with its position, the rightmost on a tie. Two texts that share ``window + gram - 1`` tokens in a row are
thus certain to share a mark, and a shared run shorter than ``gram`` never counts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD_PATTERN, bind, split_words

CHARACTER_PATTERN = "(?s)."

# A prime below 2**31, so that a hash fits one long together with its position, and a primitive root of it.
HASH_MODULUS = 2**31 - 1
HASH_BASE = 48_271

_POSITION_BITS = 32
_MAX_POSITION = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class WinnowingSettings:
    """Tokens per hash, hashes per window, and the pattern of a token. ``CHARACTER`` suits text without spaces."""

    gram: int = 5
    window: int = 8
    token: str = WORD_PATTERN


def compute_fingerprint(
    text: Column | str, settings: WinnowingSettings = WinnowingSettings()
) -> Column:
    """A text's marks in text order: structs of ``hash`` and ``position``, the number of tokens before the gram.

    A text shorter than a gram is one gram, and fewer hashes than a window are one window, so only a null or
    tokenless text has no marks. Time and memory are linear in the text's length, and equal texts get equal marks.
    """

    def append(left: Column, right: Column, right_width: int) -> Column:
        return (
            left * pow(HASH_BASE, right_width, HASH_MODULUS)
            + F.coalesce(right, F.lit(0))
        ) % HASH_MODULUS

    def rank(value: Column, position: Column) -> Column:
        return F.shiftleft(value, _POSITION_BITS) + (_MAX_POSITION - position)

    def mark(ranked: Column) -> Column:
        position = _MAX_POSITION - ranked.bitwiseAND(_MAX_POSITION)
        return F.struct(
            F.shiftright(ranked, _POSITION_BITS).alias("hash"),
            position.alias("position"),
        )

    tokens = F.transform(
        split_words(text, settings.token),
        lambda token: F.xxhash64(token).bitwiseAND(HASH_MODULUS),
    )
    ranked = F.transform(_rolling_reduce(tokens, settings.gram, append), rank)
    smallest = _rolling_reduce(
        ranked, settings.window, lambda left, right, _: F.least(left, right)
    )
    return F.transform(F.array_distinct(smallest), mark)


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """The Jaccard similarity of the hashes of two fingerprints, from 0 to 1. Two empty ones are alike."""
    shared, either = (
        F.size(of(marks["hash"], other_marks["hash"]))
        for of in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def find_matching_positions(marks: Column, other_marks: Column) -> Column:
    """Where the first text has a gram of the second: structs of ``position`` and the first ``other_position``.

    Each mark is looked up by binary search, so two long texts do not cost the product of their lengths.
    """
    strides = F.lit([1 << bit for bit in reversed(range(_POSITION_BITS - 1))])

    def locate(by_hash: Column) -> Column:
        def pair(mark: Column) -> Column:
            def skip_smaller(at: Column, stride: Column) -> Column:
                return F.when(
                    F.get(by_hash, at + stride - 1)["hash"] < mark["hash"], at + stride
                ).otherwise(at)

            nearest = F.get(by_hash, F.aggregate(strides, F.lit(0), skip_smaller))
            other_position = bind(
                nearest,
                lambda other: F.when(other["hash"] == mark["hash"], other["position"]),
            )
            return F.struct(
                mark["position"].alias("position"),
                other_position.alias("other_position"),
            )

        return F.filter(
            F.transform(marks, pair), lambda found: found["other_position"].isNotNull()
        )

    return bind(F.sort_array(other_marks), locate)


def format_fingerprint(marks: Column) -> Column:
    """A fingerprint as one string of ``hash@position``, with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            marks, lambda mark: F.concat_ws("@", F.hex(mark["hash"]), mark["position"])
        ),
        " ",
    )


def compare_texts(
    rows: DataFrame,
    text_column: str,
    others: Mapping[str, str],
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Add the ``marks`` of a text and, for each name and column of ``others``, ``<name>_marks`` and ``near_<name>``.

    Each row is judged alone, so repeated rows stay repeated. Columns that already have these names are replaced.
    """
    texts = {"marks": text_column} | {
        f"{name}_marks": column for name, column in others.items()
    }
    marked = rows.withColumns(
        {name: compute_fingerprint(column, settings) for name, column in texts.items()}
    )
    return marked.withColumns(
        {
            f"near_{name}": jaccard_similarity(F.col("marks"), F.col(f"{name}_marks"))
            for name in others
        }
    )


def _rolling_reduce(
    values: Column, width: int, join: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce every ``width`` consecutive values, or all if there are fewer, with ``join(left, right, right_width)``.

    Array functions cannot carry a value from one element to the next, so neighbouring runs share their work by
    doubling instead. The results are those of the usual rolling update. Past the end, ``right`` is null.
    """

    def extend(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        following = F.slice(right, left_width + 1, F.size(right))
        return F.zip_with(
            left, following, lambda first, second: join(first, second, right_width)
        )

    def runs(single: Column, size: int) -> Column:
        if size == 1:
            return single
        if size % 2:
            return extend(runs(single, size - 1), size - 1, single, 1)
        return bind(
            runs(single, size // 2),
            lambda half: extend(half, size // 2, half, size // 2),
        )

    return bind(
        values,
        lambda all_: F.slice(
            runs(all_, width), 1, F.greatest(F.size(all_) - width + 1, F.lit(1))
        ),
    )
