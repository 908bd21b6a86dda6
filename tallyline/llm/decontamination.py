"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

Tokens are lowercased runs of letters and digits. A mask such as ``##-###`` hashes the tokens at its ``#``
positions and ignores those at ``-``. Each mask is applied at every position of every text. When a document and a
benchmark item share a hash, the match is verified by comparing the surrounding tokens. An item too short for any
mask is matched by the hash of all its tokens.

Texts are never truncated. Null texts, empty texts and an empty benchmark produce no overlaps. Rows are keyed
by both id and text, so rows with null or duplicate ids are evaluated on their own text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.frames import materialize

BLOCK_TOKENS = 1_000_000

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Positions beyond the end of a text count as substitutions. An item too short to meet this rule must match in
    full, even if it is a single token. The masks must be lossless: for any set of substituted positions, at least
    one mask must fit in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("####-#", "##-###", "##-#----##")

    def __post_init__(self) -> None:
        if any(len(mask) > self.window or mask[0] != "#" for mask in self.masks):
            raise ValueError("masks must start with # and fit the window")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks {self.masks} miss a window with substitutions at {mismatches}"
                )

    @property
    def places(self) -> list[list[int]]:
        """The token offsets that each mask hashes."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document-item alignment, with ``doc_id``, ``item_id`` and the overlapping span.

    The span is ``tokens`` long and begins at the zero-based token offsets ``doc_start`` and ``item_start``.
    The corpus is not shuffled. The benchmark's tokens are counted and broadcast in blocks of about
    ``block_tokens``, with one corpus scan per block.
    """
    return _compute_overlaps(docs, benchmark, rule, block_tokens).select(
        "identity.doc_id", "item_id", "doc_start", "item_start", "tokens"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of overlapping items (``n_items``).

    ``item_id`` and ``overlap_tokens`` describe the longest overlap, with ties broken by the smallest item id.
    They are null and 0 for uncontaminated rows.
    """
    item_overlaps = (
        _compute_overlaps(docs, benchmark, rule, block_tokens)
        .groupBy("identity", "item_id")
        .agg(F.max("tokens").alias("tokens"))
    )
    doc_overlaps = item_overlaps.groupBy("identity").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("tokens"), "item_id")).alias("item_id"),
        F.max("tokens").alias("overlap_tokens"),
    )
    flagged = docs.select(_document_key(), "doc_id").join(
        materialize(doc_overlaps, "leaks"), "identity", "left"
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "item_id",
        "overlap_tokens",
    ).fillna(0, ["n_items", "overlap_tokens"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Duplicate rows and all columns, regardless of name, are preserved."""
    leaked_keys = materialize(
        _compute_overlaps(docs, benchmark, rule, block_tokens)
        .select("identity")
        .distinct(),
        "leaks",
    )
    return (
        docs.select(_document_key(), struct("*").alias("row"))
        .join(leaked_keys, "identity", "left_anti")
        .select("row.*")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, block_tokens: int
) -> DataFrame:
    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        _padded_token_hashes(rule, padding=1),
    )
    items = items.withColumn("length", size("tokens") - 2 * rule.window)
    items = materialize(items.filter(col("length") > 0).distinct(), "benchmark-tokens")
    short_length = when(col("length") < min(map(len, rule.masks)), col("length"))
    total_tokens, short_lengths = items.agg(
        F.sum("length"), sort_array(collect_set(short_length))
    ).first()
    num_blocks = math.ceil((total_tokens or 1) / block_tokens)

    doc_tokens = docs.select(_document_key(), _padded_token_hashes(rule, padding=0))
    blocks = (
        items.filter(pmod("item", lit(num_blocks)) == block_id)
        for block_id in range(num_blocks)
    )
    overlaps = [
        materialize(
            _verify_seed_matches(
                _find_seed_matches(doc_tokens, block, rule, short_lengths), rule
            ),
            "overlaps",
        )
        for block in blocks
    ]
    return reduce(lambda acc, df: acc.union(df), overlaps)


def _padded_token_hashes(rule: OverlapRule, padding: int) -> Column:
    """Hash the tokens and pad both ends by one window. Document and item padding differ, so they never match."""
    pad = array_repeat(lit(padding).cast("long"), rule.window)
    hashes = transform(
        regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )
    return concat(pad, hashes, pad).alias("tokens")


def _seed_hash(pattern_id: int, offsets: Sequence[int]) -> Column:
    return xxhash64(
        lit(pattern_id), *(get("tokens", col("at") + offset) for offset in offsets)
    )


def _generate_seeds(
    df: DataFrame, rule: OverlapRule, ngram_seeds: Sequence[Column]
) -> DataFrame:
    last_pos = greatest(size("tokens") - rule.window - 1, lit(rule.window))
    spaced_seeds = [
        _seed_hash(pattern_id, offsets)
        for pattern_id, offsets in enumerate(rule.places)
    ]
    positions = df.withColumn("at", explode(sequence(lit(rule.window), last_pos)))
    return positions.withColumn("seed", explode(array(*spaced_seeds, *ngram_seeds)))


def _find_seed_matches(
    doc_tokens: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    short_lengths: Sequence[int],
) -> DataFrame:
    """Join documents to items on seed hash, keeping one window of both texts' tokens on each side of the match."""
    ngram_seeds = {
        length: _seed_hash(-length, range(length)) for length in short_lengths
    }
    short_item_seeds = [
        when(col("length") == length, seed) for length, seed in ngram_seeds.items()
    ]
    doc_seeds = _generate_seeds(doc_tokens, rule, list(ngram_seeds.values()))
    item_seeds = _generate_seeds(items, rule, short_item_seeds).select(
        "seed", "item", col("at").alias("item_at")
    )
    matches = doc_seeds.join(broadcast(item_seeds), "seed").join(
        broadcast(items.withColumnRenamed("tokens", "item_tokens")), "item"
    )

    def slice_context(tokens_column: str, pos_column: str) -> Column:
        return F.slice(
            tokens_column, col(pos_column) - rule.window + 1, 2 * rule.window
        )

    # The generator blocks pushdown, so the joins stay in whole-stage codegen and never copy a full text.
    contexts = struct(
        slice_context("tokens", "at").alias("ours"),
        slice_context("item_tokens", "item_at").alias("theirs"),
    )
    return matches.select(
        "identity",
        "item",
        "item_id",
        "length",
        "at",
        "item_at",
        inline(array(contexts)),
    )


def _verify_seed_matches(matches: DataFrame, rule: OverlapRule) -> DataFrame:
    positions = sequence(lit(0), lit(2 * rule.window - 1))
    matches = matches.withColumn(
        "agreeing",
        F.filter(positions, lambda pos: get("ours", pos) == get("theirs", pos)),
    )
    index_gap = least("length", lit(rule.window - rule.substitutions)) - 1
    starts = F.filter(
        "agreeing",
        lambda pos, index: get("agreeing", index + index_gap) - pos < rule.window,
    )
    ends = F.filter(
        "agreeing",
        lambda pos, index: pos - get("agreeing", index - index_gap) < rule.window,
    )
    offset = col("at") - 2 * rule.window
    return (
        matches.filter(size(starts) > 0)
        .groupBy(
            "identity", "item", "item_id", (col("at") - col("item_at")).alias("shift")
        )
        .agg(
            F.min(offset + array_min(starts)).alias("doc_start"),
            F.max(offset + array_max(ends)).alias("last"),
        )
        .select(
            "identity",
            "item_id",
            "doc_start",
            (col("doc_start") - col("shift")).alias("item_start"),
            (col("last") - col("doc_start") + 1).alias("tokens"),
        )
    )
