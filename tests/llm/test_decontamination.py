"""Tests for spaced-seed overlap search, checked against a brute-force scan of every alignment."""

import random
import re

import pytest

from tallyline.llm import decontamination, queries
from tallyline.llm.decontamination import OverlapRule
from tallyline.llm.tables import BENCHMARK, DOCUMENTS
from tests.comparing import assert_rows
from tests.llm.made_up import (
    with_conflicting_columns,
    generate_text,
    table,
    append_conflicting_values,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items):
    for doc_id, text in docs:
        for item_id, passage in items:
            doc_tokens, item_tokens = (
                re.findall(r"[^\W_]+", s.lower()) for s in (text, passage)
            )
            min_matches = min(10, len(item_tokens))
            for shift in range(-len(item_tokens), len(doc_tokens)):
                matches = [
                    i
                    for i, word in enumerate(doc_tokens)
                    if 0 <= i - shift < len(item_tokens)
                    and word == item_tokens[i - shift]
                ]
                windows = [
                    (first, last)
                    for first, last in zip(matches, matches[min_matches - 1 :])
                    if last - first < 13
                ]
                if windows:
                    yield doc_id, item_id, windows[0][0], windows[0][
                        0
                    ] - shift, windows[-1][1] - windows[0][0] + 1


@pytest.mark.parametrize("block_tokens", [1_000_000, 100])
def test_overlaps_match_brute_force_with_single_or_multiple_blocks(spark, block_tokens):
    rng, docs = random.Random(1), []
    items = [
        (item_id, generate_text(rng, size))
        for item_id, size in enumerate([7, 8, 9, 10, 13, 20, 30, 40, 60])
    ]
    for doc_id in range(300):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 5]) :]
        edit_rate = rng.choice([0, 0.1, 0.3, 0.5])
        edited = [
            (
                "other"
                if rng.random() < edit_rate
                else rng.choice([word, f"{word.upper()},"])
            )
            for word in passage
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        *generate_words(rng, doc_id % 4),
                        *edited,
                        *generate_words(rng, doc_id % 3),
                    ]
                ),
            )
        )
    expected = list(brute_force_overlaps(docs, items))
    result = decontamination.find_overlaps(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), block_tokens=block_tokens
    )
    assert_rows(result, expected)
    assert 80 < len(expected) < 250


def test_short_items_match_only_when_quoted_in_full(spark):
    items = [
        (size, " ".join(f"s{size}w{i}" for i in range(size))) for size in range(1, 8)
    ]
    templates = ["{}", "before {}", "{} after", "before: {}! after"]
    contaminated = [
        (size, template.format(text.upper()))
        for size, text in items
        for template in templates
    ]
    clean = [
        (-size, text.replace(f"w{i}", "x")) for size, text in items for i in range(size)
    ]
    docs_df = table(spark, [*contaminated, *clean])
    benchmark_df = table(spark, [*items, (8, "?!")], ITEMS_SCHEMA)
    expected = [
        *((size, True, 1, size, size) for size, _ in contaminated),
        *((doc_id, False, 0, None, 0) for doc_id, _ in clean),
    ]
    assert_rows(decontamination.flag_contaminated(docs_df, benchmark_df), expected)
    assert_rows(decontamination.drop_contaminated(docs_df, benchmark_df), clean)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("#####",))


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 15)
    long_text = generate_text(rng, 50_000)
    benchmark_df = table(
        spark,
        [
            (5, passage),
            (5, passage),
            (3, passage),
            (None, "x " * 9),
            (1, None),
            (2, ""),
        ],
        ITEMS_SCHEMA,
    )
    clean = [(1, None), (2, ""), (2, ""), (3, long_text), (None, "clean"), (4, "clean")]
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *clean,
                (4, passage),
                (None, passage),
                (6, f"{long_text} {passage}"),
                (7, "X " * 9),
            ],
        )
    )
    expected_contaminated = [
        (4, True, 2, 3, 15),
        (None, True, 2, 3, 15),
        (6, True, 2, 3, 15),
        (7, True, 1, None, 9),
    ]
    flagged_df = decontamination.flag_contaminated(
        docs_df, with_conflicting_columns(benchmark_df)
    )
    assert_rows(
        flagged_df,
        [*((doc_id, False, 0, None, 0) for doc_id, _ in clean), *expected_contaminated],
    )
    assert_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        append_conflicting_values(clean),
    )


def test_empty_inputs_produce_no_overlaps(spark):
    row = (1, generate_text(random.Random(3), 20))
    assert decontamination.flag_contaminated(
        table(spark, []), table(spark, [row], ITEMS_SCHEMA)
    ).isEmpty()
    assert_rows(
        decontamination.drop_contaminated(
            table(spark, [row]), table(spark, [], ITEMS_SCHEMA)
        ),
        [row],
    )


def test_query_flags_contaminated_sample_documents(spark, sample_dir):
    def extract_ngrams(text, n):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item.text, n) for item in items)
        )
        return {
            doc.doc_id for doc in docs if extract_ngrams(doc.text, n) & benchmark_ngrams
        }

    docs, items = (
        table_def.load(spark, sample_dir).collect()
        for table_def in (DOCUMENTS, BENCHMARK)
    )
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(result) == len(docs)
    assert (
        set()
        < find_overlapping_ids(10)
        <= {row.doc_id for row in result if row.contaminated}
        <= find_overlapping_ids(5)
    )
