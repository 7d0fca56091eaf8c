"""Quality rules: fixed limits first, then robust outliers among a document's peers. Built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD_PATTERN, bind, split_words
from tillhouse.llm.robust import RobustEstimator, chi_square_quantile
from tillhouse.llm.staging import store

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# The statistics on scales where ordinary prose is roughly normal, each with the smallest difference that matters.
QUALITY_FEATURES = {
    "log_length": ("ln(n_words)", 0.5),
    "log_word_length": ("ln(word_chars / n_words)", 0.07),
    "root_symbol_rate": ("sqrt(n_symbols / n_words)", 0.07),
    "root_dup_line_share": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "root_repeat_share": ("sqrt(n_repeat_words / n_words)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """What makes a document fail.

    It fails outright with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them in
    repeated windows. Otherwise it is held against the tightest ``support`` share of its peers, and fails if it
    lies further out than ``confidence`` of normally distributed documents would. A fit needs ``min_peers``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    confidence: float = 0.999
    min_peers: int = 25


def text_statistics(text: Column | str) -> Column:
    """A struct of longs, all 0 for a null or empty text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_lines`` that hold a word;
    ``n_dup_lines``, those equal to an earlier one; and ``n_repeat_words``, the words that lie in a window of
    eight which occurs more than once, its first occurrence included.
    """
    text = F.coalesce(text, F.lit(""))

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        split_words(text),
        lambda words: bind(filled_lines, lambda lines: measure(words, lines)),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Per row: its id, the ``STATISTICS``, ``base_failed``, ``kept`` and its robust Mahalanobis ``distance``.

    A document's peers are those of its language and source that pass the fixed limits. The sources of a language
    that have too few are pooled; if the pool has too few as well, its documents are kept and have no distance.
    A null language or source is one like any other, and ids are only passed through. Null and empty texts fail
    the fixed limits. Repeated rows count each time and get the same verdict. An empty table gives an empty
    result, and other columns are ignored.
    """
    origin = F.struct(
        F.col(language_column).alias("language"), F.col(source_column).alias("source")
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counted = store(
        docs.select(
            F.col(id_column).alias("id"),
            origin.alias("origin"),
            text_statistics(text_column).alias("counts"),
        )
        .select("id", "origin", "counts.*")
        .withColumn("base_failed", too_short | too_repetitive)
    )

    measures = {
        name: F.when(~F.col("base_failed"), F.expr(formula))
        for name, (formula, _) in QUALITY_FEATURES.items()
    }
    measured = store(
        counted.join(
            _assign_peer_groups(counted, rules.min_peers), "origin", "left"
        ).withColumns(measures)
    )
    estimator = RobustEstimator(
        {name: resolution for name, (_, resolution) in QUALITY_FEATURES.items()},
        rules.support,
    )
    fits = store(estimator.fit(measured.select("group", *QUALITY_FEATURES).dropna()))

    squared = estimator.squared_distance()
    typical = F.coalesce(
        squared <= chi_square_quantile(rules.confidence, len(QUALITY_FEATURES)),
        F.lit(True),
    )
    return measured.join(fits, "group", "left").select(
        F.col("id").alias(id_column),
        *STATISTIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & typical).alias("kept"),
        F.sqrt(squared).alias("distance"),
    )


def _assign_peer_groups(counted: DataFrame, min_peers: int) -> DataFrame:
    """The ``group`` of each ``origin`` that has enough peers, alone or in its language's pool."""
    own, pooled = (
        F.xxhash64(F.to_json(F.struct(name))) for name in ("origin", "origin.language")
    )
    sizes = counted.filter(~F.col("base_failed")).groupBy("origin").count()
    origins = store(
        sizes.withColumn(
            "group", F.when(F.col("count") >= min_peers, own).otherwise(pooled)
        )
    )
    large = store(
        origins.groupBy("group")
        .agg(F.sum("count").alias("peers"))
        .filter(F.col("peers") >= min_peers)
    )
    return origins.join(large, "group", "semi").drop("count")


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. Most texts have none, which a hash set shows more cheaply."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        following = F.slice(starts, 2, F.size(starts))
        spans = F.zip_with(
            starts,
            following,
            lambda start, after: F.least(after - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    def count(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        repeated = bind(bind(F.sort_array(entries), repeated_starts), covered)
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), repeated
        ).otherwise(0)

    firsts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return bind(
        F.transform(
            firsts, lambda first: F.concat_ws(" ", F.slice(words, first, REPEAT_WINDOW))
        ),
        count,
    )
