"""Tests for licence scanning, checked against brute-force Dice coefficients for every passage."""

import random
import re
import textwrap

import pytest

from tallyline.llm import queries
from tallyline.llm.licence_templates import TEMPLATES
from tallyline.llm.licences import scan_licences
from tallyline.llm.tables import DOCUMENTS
from tests.comparing import assert_rows
from tests.llm.made_up import (
    with_conflicting_columns,
    generate_text,
    table,
    generate_words,
)


def dice(left, right):
    left, right = (set(zip(tokens, tokens[1:])) for tokens in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


def test_pruning_keeps_all_passages_that_meet_threshold(spark):
    rng, docs, expected = random.Random(1), [], []
    templates = {
        f"made-up-{size}": generate_words(rng, size) for size in (4, 9, 20, 35)
    }
    for doc_id in range(120):
        name = rng.choice(list(templates))
        tokens = [*generate_words(rng, 3), *templates[name], *generate_words(rng, 3)]
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(3)] = generate_words(rng, rng.randrange(4))
        best_score = max(
            dice(tokens[start:end], templates[name])
            for end in range(len(tokens) + 1)
            for start in range(end)
        )
        docs.append((doc_id, " ".join(tokens)))
        expected.append(
            (doc_id, name, best_score) if best_score >= 0.8 else (doc_id, None, None)
        )
    result = scan_licences(
        table(spark, docs),
        [(name, " ".join(tokens)) for name, tokens in templates.items()],
    )
    assert_rows(result.drop("matches"), expected)


def test_identifies_each_template_inside_a_wrapped_comment(spark):
    comments = (
        textwrap.indent(textwrap.fill(text.upper(), 40), " * ") for _, text in TEMPLATES
    )
    result = scan_licences(
        table(
            spark,
            enumerate(f"int x;\n/*\n{comment}\n */\nint y;" for comment in comments),
        )
    )
    assert_rows(
        result.drop("matches"),
        [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)],
    )


def test_handles_edge_case_rows_multiple_licences_and_near_misses(spark):
    dual_licence_text = (
        "All rights reserved. \u201cReleased under the terms of the MIT licence\u201d"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, dual_licence_text),
        (None, dual_licence_text),
        (3, "Licensed under the Foo License. All rights."),
    ]
    rows.append((4, f"{generate_text(random.Random(2), 500_000)} all rights reserved"))
    matches = [("MIT", 1.0, 3, 10), ("all-rights-reserved", 1.0, 0, 2)]
    expected = [(doc_id, None, None, []) for doc_id in (1, 2, 3)] + [
        (None, "MIT", 1.0, matches)
    ] * 2
    expected.append(
        (
            4,
            "all-rights-reserved",
            1.0,
            [("all-rights-reserved", 1.0, 500_000, 500_002)],
        )
    )
    assert_rows(scan_licences(with_conflicting_columns(table(spark, rows))), expected)


def test_empty_inputs_match_nothing_and_zero_threshold_raises(spark):
    assert scan_licences(table(spark, [])).isEmpty()
    assert_rows(scan_licences(table(spark, [(1, None)]), []), [(1, None, None, [])])
    with pytest.raises(ValueError, match="threshold"):
        scan_licences(table(spark, []), threshold=0)


def test_query_flags_exactly_the_sample_documents_with_licence_text(spark, sample_dir):
    result = (
        queries.licence_scan(spark, sample_dir)
        .join(DOCUMENTS.load(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        bool(row.licence) == bool(re.search("Licen[sc]e|All rights", row.text))
        for row in result
    )
    assert {row.licence for row in result} > {"MIT", None}
