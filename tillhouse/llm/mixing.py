"""Mix sources to target weights with Sainte-Laguë apportionment, using only built-in Spark functions.

The mix consists of blocks with a fixed word count. Each block is allocated to the source with the highest quotient
``target / (2 * allocated blocks + 1)``. Consecutive blocks form a shard, so every shard has integer quotas that
track the weights. Each source fills its blocks from its documents in seeded random order, starting a new epoch
when they are exhausted. At most one document per source is therefore truncated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import WHITE_SPACE, records_by_key, row_key, split_words
from tillhouse.llm.staging import store
from tillhouse.operators.ordered import with_row_number, running_totals

# Quotients are generated in batches of this size so that a large source is distributed across tasks.
QUOTIENTS_PER_RUN = 4_096


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget_share`` times the corpus word count, with at most ``max_repeats`` uses per text.

    Blocks contain ``block_words`` words, or fewer if the mix would otherwise have fewer than ``min_blocks`` blocks.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1_024
    min_blocks: int = 20_000
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixColumns:
    """Names of the input columns used for mixing."""

    id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def key(self) -> Column:
        """Return the key that identifies a row."""
        return row_key(self.id, self.text, self.source)

    def origin(self) -> Column:
        """Wrap the source in a struct for use as a null-safe join key."""
        return F.struct(F.col(self.source).alias("source")).alias("origin")


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing ``docs``, created by ``plan_mix``."""

    docs: DataFrame
    columns: MixColumns
    block_words: int
    seats: DataFrame
    placed: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and source."""
        return self.seats.select(
            "shard", F.col("origin.source").alias(self.columns.source), "blocks"
        )

    def shares(self) -> DataFrame:
        """Return each input row's id, ``size``, source size, source ``target`` and sampled word count (``taken``)."""
        id_and_source = F.col("row.id").alias(self.columns.id), F.col(
            "origin.source"
        ).alias(self.columns.source)
        return self.placed.select(
            id_and_source[0], "size", "source_size", "target", "taken", id_and_source[1]
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, one row per sampled occurrence, with ``epoch`` and ``shard`` added or replaced.

        If a source's last block ends inside a document, that occurrence is truncated at the block boundary. Each
        document is assigned to the shard in which it starts.
        """
        samples = (
            self.placed.filter("taken > 0")
            .withColumn("epoch", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
            .withColumn(
                "block", F.expr(f"(epoch * source_size + start) div {self.block_words}")
            )
            .select(
                "row",
                "origin",
                "block",
                "epoch",
                "size",
                F.expr("taken - epoch * size").alias("words"),
            )
        )
        block = F.explode(
            F.expr("sequence(first_block, first_block + blocks - 1)")
        ).alias("block")
        # Force a sort-merge join: Spark would estimate the size from the unexploded quotas and broadcast the blocks.
        blocks = self.seats.select("origin", "shard", block).hint("merge")
        sharded = store(samples.join(blocks, ["origin", "block"]))

        text = F.col("record")[self.columns.text]
        word_segments = F.split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
        truncated_text = F.concat_ws(
            "", F.slice(word_segments, 1, F.col("words").cast("int"))
        )
        record = (
            F.col("record")
            .withField(
                self.columns.text,
                F.when(F.col("words") < F.col("size"), truncated_text).otherwise(text),
            )
            .withField("epoch", F.col("epoch"))
            .withField("shard", F.col("shard"))
        )
        records = records_by_key(self.docs, self.columns.key())
        return records.join(sharded, "row").select(F.inline(F.array(record)))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, ordering sources by code point with nulls last."""
    sources = store(docs.select(F.col(source_column).alias("name")).distinct())
    numbered = with_row_number(sources, [], [F.asc_nulls_last("name")], "number")
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("number") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select(F.col("name").alias(source_column), weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    columns: MixColumns = MixColumns(),
) -> MixPlan:
    """Build a mix plan for ``docs``. ``weights`` must contain the source column and ``weight``.

    The budget is split across sources by weight. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed to the other sources. Sources without a positive weight get no allocation, and
    null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Rows with null ids
    and duplicate rows are treated as regular rows. Tied quotients are broken by source sort order. Empty input
    produces an empty mix. The result depends on the rows and the seed, not on row order or partitioning.
    """
    word_count = F.size(split_words(columns.text)).cast("long").alias("size")
    # The serial number only spreads out identical rows. They are interchangeable, so the result stays deterministic.
    serial = F.monotonically_increasing_id().alias("serial")
    doc_sizes = store(
        docs.select(columns.key().alias("row"), columns.origin(), word_count, serial)
    )
    sources = _compute_source_targets(
        doc_sizes,
        weights.groupBy(columns.origin()).agg(F.sum("weight").alias("weight")),
        settings,
    )

    budget, num_sources = sources.agg(
        F.coalesce(F.sum("target"), F.lit(0.0)), F.count_if(F.col("target") > 0)
    ).first()
    block_words = max(
        1, min(settings.block_words, round(budget) // settings.min_blocks)
    )
    allocations = _allocate_blocks_to_shards(
        sources, round(budget), num_sources, block_words, settings.shard_blocks
    )

    allocated_words = allocations.groupBy("origin").agg(
        (F.sum("blocks") * block_words).alias("won")
    )
    capped_words = F.least(F.coalesce("won", F.lit(0)), "cap").alias("granted")
    source_budgets = store(
        sources.join(allocated_words, "origin", "left").select(
            "origin", "source_size", "target", capped_words
        )
    )
    with_sort_key = doc_sizes.withColumns(
        {"draw": F.xxhash64(F.lit(settings.seed), "row"), "stop": F.col("size")}
    )
    last_epoch_words = "greatest(0, least(size, granted % source_size - start))"
    placements = (
        running_totals(with_sort_key, ["origin"], ["draw", "row", "serial"], "stop")
        .withColumn("start", F.col("stop") - F.col("size"))
        .join(source_budgets, "origin")
        .withColumn(
            "taken",
            F.expr(
                f"if(size = 0, 0, size * (granted div source_size) + {last_epoch_words})"
            ),
        )
    )
    return MixPlan(docs, columns, block_words, allocations, placements)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``source_size``, ``cap`` and ``target`` (weight times a shared factor, up to the cap)."""
    sources = store(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * settings.max_repeats)
    )
    words_per_weight = _solve_words_per_weight(sources, settings.budget_share)
    return sources.withColumn(
        "target",
        F.least(F.col("cap").cast("double"), F.col("weight") * words_per_weight),
    )


def _solve_words_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the words per unit of weight that exhaust the budget or, failing that, cap every weighted source.

    Each iteration splits the budget left by capped sources among the uncapped ones. This is Newton's method on a
    concave function: it never overshoots, and at least halves either the unallocated words or the uncapped weight.
    """
    estimate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * estimate
        capped_words = F.sum(F.when(is_capped, F.col("cap")).otherwise(0))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_estimate,) = sources.agg(
            F.try_divide(
                budget_share * F.sum("source_size") - capped_words, uncapped_weight
            )
        ).first()
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _allocate_blocks_to_shards(
    sources: DataFrame,
    budget: int,
    num_sources: int,
    block_words: int,
    shard_blocks: int,
) -> DataFrame:
    """Return the number of ``blocks`` per source and ``shard``, and the ``first_block`` index within the source."""
    total_blocks = round(budget / block_words)
    # Rounding costs each source at most half a block, which bounds the number of quotients that can be selected.
    max_blocks = F.ceil(
        F.col("target") * (total_blocks + num_sources / 2) / max(budget, 1) + 0.5
    )
    quotients = (
        sources.filter("target > 0")
        .withColumn("last", F.least(max_blocks, F.ceil(F.col("cap") / block_words)) - 1)
        .withColumn("run", F.explode(F.expr(f"sequence(0, last, {QUOTIENTS_PER_RUN})")))
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "origin", "run"
        )
        .withColumn(
            "block",
            F.explode(
                F.expr(f"sequence(run, least(last, run + {QUOTIENTS_PER_RUN - 1}))")
            ),
        )
        .select("origin", "block", F.expr("target / (2 * block + 1)").alias("quotient"))
    )
    return store(
        with_row_number(quotients, [], [F.desc("quotient"), "origin"], "seat")
        .filter(F.col("seat") <= total_blocks)
        .groupBy("origin", F.expr(f"(seat - 1) div {shard_blocks}").alias("shard"))
        .agg(F.count("*").alias("blocks"), F.min("block").alias("first_block"))
    )
