"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Documents in each source are ordered by a hash of their id and size. A source is repeated for as many full epochs
as its budget allows, followed by a partial epoch that ends when the running word count reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.expressions import WHITESPACE_CHARS, word_count
from forecourt.llm.frames import stored, unwrap_rows, wrap_rows
from forecourt.operators.ordering import sort_global
from forecourt.operators.skew import SLICES_PER_PARTITION, get_shuffle_partitions

DOCUMENTS_PER_RANGE = 1_000_000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = sort_global(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit(list(map(float, cycle))), ((F.col("row_no") - 1) % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each row of ``docs`` (doc_id, source, text) contributes to the mix.

    The budget, ``share`` times the corpus word count, is split according to ``weights`` (source, weight). Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Returns doc_id,
    size, source_size, target, taken and source. Per source, ``taken`` (including repeats) sums to the rounded target.

    Null text has size 0, and a null source is treated as a separate source. Sources without a positive weight get
    no budget, and duplicate weight entries are summed. Rows with null or duplicate ids are each counted and returned.
    Other columns are ignored, and empty input returns an empty result.
    """
    doc_sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    allocations = _allocate_word_budget(
        doc_sizes, doc_sizes, weights, share, max_epochs, seed
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``, emitting each row once per ``epoch`` (1-based) that uses it.

    ``n_words`` is the word count of the output text. At most one row per source is truncated to fit the budget.
    Rows without words are dropped. Existing columns are kept unless ``epoch`` or ``n_words`` replaces them.
    """
    wrapped = wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(F.col("text")),
    )
    text = F.col("row.text")
    allocations = _allocate_word_budget(
        wrapped,
        stored(wrapped.drop("row")),
        weights,
        share,
        max_epochs,
        seed,
        F.xxhash64(text),
    )
    epochs = F.when(
        F.col("taken") > 0,
        F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")),
    )
    n_words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    output_text = F.when(
        n_words < F.col("size"), _take_first_words(text, n_words)
    ).otherwise(text)
    exploded = allocations.withColumn("epoch", F.explode(epochs)).withColumn(
        "row", F.col("row").withField("text", output_text)
    )
    return unwrap_rows(exploded, epoch=F.col("epoch"), n_words=n_words)


def _allocate_word_budget(
    docs: DataFrame,
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
    seed: int,
    *tiebreakers: Column,
) -> DataFrame:
    """Add source_size, target and taken to ``docs``. ``doc_sizes`` is a projection of it that is cheap to scan.

    Hash keys are uniformly distributed, so equal-width key ranges partition even the largest source evenly.
    Running totals are computed within each range and offset by the total of the preceding ranges.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs can't be negative")
    min_ranges = max(
        doc_sizes.count() // DOCUMENTS_PER_RANGE,
        SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "size")
    partition_cols = {
        "source_key": _source_key(),
        "range": F.shiftright(sort_key, 64 - min_ranges.bit_length()),
    }
    range_totals = stored(
        doc_sizes.withColumns(partition_cols)
        .groupBy(*partition_cols)
        .agg(F.sum("size").alias("size"))
    )
    range_window = Window.partitionBy("source_key").orderBy("range")
    range_offsets = range_totals.join(
        _compute_source_targets(range_totals, weights, share, max_epochs), "source_key"
    ).select(
        *partition_cols,
        "source_size",
        "target",
        _exclusive_running_sum(range_window).alias("range_start"),
    )
    word_offset = F.col("range_start") + _exclusive_running_sum(
        Window.partitionBy(*partition_cols).orderBy(
            sort_key, "doc_id", "size", *tiebreakers
        )
    )
    budget = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        "size", F.greatest(budget % source_size - word_offset, F.lit(0))
    )
    allocated_words = (
        F.call_function("div", budget, source_size) * F.col("size")
        + partial_epoch_words
    )
    return (
        docs.withColumns(partition_cols)
        .join(range_offsets, list(partition_cols))
        .withColumn("taken", allocated_words)
    )


def _compute_source_targets(
    range_totals: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: increase words per unit weight until the capped sources fill the budget."""
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = range_totals.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = stored(source_sizes.join(source_weights, "source_key", "left"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    max_words = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return sources.select(
                "source_key",
                "source_size",
                F.least(weight * scale, max_words).alias("target"),
            )
        scale = next_scale


def _source_key() -> Column:
    """Return a non-null join key for the source, so that the join and the window can share one shuffle."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))


def _exclusive_running_sum(window: Window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _take_first_words(text: Column, n_words: Column) -> Column:
    tokens = F.split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return F.array_join(F.slice(tokens, 1, n_words.cast("int")), "")
