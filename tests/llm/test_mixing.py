"""Tests for source mixing, checked against a sequential reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyline.functions.sampling import SEED
from tallyline.llm import mixing, queries
from tallyline.llm.tables import DOCUMENTS
from tests.comparing import assert_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    with_conflicting_columns,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_mix(docs_df):
    rows = sorted(
        docs_df.select(
            xxhash64(lit(SEED), "doc_id", "text"), "doc_id", "text", "source"
        ).collect(),
        key=lambda row: row[0],
    )
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += count_words(row.text)
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, targets, budget = (
        {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)},
        {},
        1.5 * word_counts.total(),
    )
    while capped := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * word_counts[source]
    ]:
        for source in capped:
            targets[source], budget = (
                2.0 * word_counts[source],
                budget - 2 * word_counts[source],
            )
            del weights[source]
    targets |= {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }

    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    allocated = [0] * len(rows)
    for i, row in [*enumerate(rows)] * 2:
        increment = min(count_words(row.text), remaining[row.source])
        allocated[i], remaining[row.source] = (
            allocated[i] + increment,
            remaining[row.source] - increment,
        )
    return [
        (
            row.doc_id,
            count_words(row.text),
            word_counts[row.source],
            targets[row.source],
            num_words,
            row.source,
        )
        for row, num_words in zip(rows, allocated)
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_rows(
        queries.source_mix(spark, sample_dir),
        compute_expected_mix(DOCUMENTS.load(spark, sample_dir)),
    )


def test_plan_matches_reference_with_edge_case_rows_and_skewed_source(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "Z", "\uff21", "\U0001f695"]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(40)), rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [
        *rows[:50],
        (None, "no\x0bid\u00a0here", None),
        (700, None, "blank"),
        (701, generate_text(rng, 30_000), "hot"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA))
    assert_rows(
        mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (3, 1, 2)), share=1.5),
        compute_expected_mix(docs_df),
    )


def test_mix_repeats_full_texts_and_truncates_at_budget(spark):
    rows = [
        (1, " a  b\nc d ", "x", 10),
        (2, "e f g h i j k l", None, 15),
        (3, "m n o", "unlisted", 5),
        (4, "", "x", 0),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, f"{SCHEMA}, n_chars long"))
    mixed_df = mixing.mix_sources(
        docs_df, {"x": 2, None: 1, "absent": 9}, share=1.0, max_epochs=3
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [rows[0], rows[0], (1, " a  b", "x", 5), (2, "e f g h i", None, 9)]
    assert_rows(
        mixed_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = table(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    assert_rows(
        mixing.plan_mix(docs_df, {"x": 1, "y": 5}, share=9),
        [(1, 2, 2, 4.0, 4, "x"), (2, 1, 1, 2.0, 2, "y")],
    )


def test_empty_input_produces_empty_mix_and_zero_epochs_raises(spark):
    docs_df = table(spark, [], SCHEMA)
    assert mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, [1])).isEmpty()
    with pytest.raises(ValueError, match="epoch"):
        mixing.plan_mix(docs_df, {}, max_epochs=0)
