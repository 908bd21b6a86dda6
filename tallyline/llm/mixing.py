"""Weighted source mixing with exact word budgets.

Each source's documents are shuffled with a seed, then sampled in that order, over multiple epochs if needed,
until the source's word budget is reached.

A document's size is its word count, splitting on ASCII whitespace. Null and blank texts have size 0 and
contribute nothing. A null source is treated as its own source. Duplicate rows are all counted, and ids may be
null. Empty input produces empty output. Results depend on the rows and the seed, not on partitioning or the
cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyline.functions.sampling import SEED
from tallyline.llm.frames import explode_range, materialize, unpack_row_struct
from tallyline.operators.encoding import with_row_index

Weights = Mapping[str | None, float] | DataFrame

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_PER_RANGE = 100_000
_MIN_RANGE_BITS = 8


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct().orderBy(asc_nulls_last("source")), "rank"
    )
    return sources.select(
        "source",
        get(lit(list(map(float, weight_cycle))), col("rank") % len(weight_cycle)).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's word budget), ``taken`` (words
    sampled) and ``source`` for every input row.

    The total budget, ``share`` times the corpus word count, is split across sources by ``weights``, a mapping or
    a DataFrame of ``source`` and ``weight``. Sources without a positive weight get no budget. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight to the other
    sources, up to their own caps. A source's ``taken`` values, including repeats, sum to its target rounded to
    a whole word.
    """
    mix_plan = _build_mix_plan(docs, weights, share, max_epochs, seed)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per epoch in which it is sampled.

    All input columns are preserved, regardless of name. At most one text per source is truncated, after the last
    word of the budget. Its ``n_chars`` is updated if that column exists.
    """
    doc_size = col("size")
    sampled_words = col("taken")
    epoch_rows = (
        _build_mix_plan(docs, weights, share, max_epochs, seed)
        .filter(sampled_words > 0)
        .withColumn("epoch", explode_range(ceil(sampled_words / doc_size)))
    )
    remaining_words = sampled_words - col("epoch") * doc_size
    truncated_text = when(
        remaining_words < doc_size,
        _truncate_to_words(col("row.text"), remaining_words.cast("int")),
    )
    overrides = {"text": coalesce(truncated_text, "row.text")}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = coalesce(
            length(truncated_text).cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
    return unpack_row_struct(epoch_rows, **overrides)


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    suffix = element_at(split(text, _WORD_PATTERN, num_words + 1), -1)
    return substring(text, 1, length(text) - length(suffix))


def _build_mix_plan(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Allocate each source's budget using a two-level prefix sum of document sizes, ordered by random key.

    The keys are uniform, so their leading bits define balanced range partitions without sampling, and large
    sources cause no skew. One window sums within each range, and a second sums over the range totals.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            f"need a share of 0 or more and at least one epoch, not {share} and {max_epochs}"
        )
    range_bits = max(
        _MIN_RANGE_BITS, math.ceil(docs.count() / _ROWS_PER_RANGE).bit_length()
    )
    keyed_docs = docs.select(
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        "doc_id",
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        struct("*").alias("row"),
    ).withColumn("range", shiftright("key", 64 - range_bits))

    range_totals = materialize(
        keyed_docs.groupBy("origin", "range").agg(F.sum("size").alias("words")),
        "mix-ranges",
    )
    source_window = Window.partitionBy("origin").orderBy("range")
    range_offsets = range_totals.select(
        "origin",
        "range",
        (F.sum("words").over(source_window) - col("words")).alias("start"),
    )
    sources = range_totals.groupBy("origin").agg(F.sum("words").alias("source_size"))
    range_offsets = materialize(
        range_offsets.join(
            _compute_source_targets(
                _with_source_weights(sources, weights), share, max_epochs
            ),
            "origin",
        ),
        "mix-starts",
    )

    range_window = Window.partitionBy("origin", "range").orderBy(
        "key", "doc_id", "size"
    )
    word_offset = (
        col("start")
        + F.sum("size").over(range_window.rowsBetween(Window.unboundedPreceding, 0))
        - col("size")
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - word_offset, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return keyed_docs.join(range_offsets, ["origin", "range"]).withColumn(
        "taken", sampled_words
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(source_weights, "origin", "left")
    else:
        weight_cases = (
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        sources = sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    return materialize(sources.withColumn("weight", weight), "mix-sources")


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    weight = col("weight")
    word_cap = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (word_cap <= weight * words_per_weight)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                least(word_cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped
