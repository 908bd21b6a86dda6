"""Tests for URL rules, and for character n-gram models against a Witten-Bell reference. All URLs are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tallyline.functions.sampling import uniform_random
from tallyline.llm import queries, url_filter
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns, table

PAGES_SCHEMA = "page_id long, url string"


def generate_urls(rng, count):
    for _ in range(count):
        blocked = rng.random() < 0.4
        keywords = (
            ["casino", "pills", "win-big", "xxx"]
            if blocked
            else ["library", "news", "school", "docs"]
        )
        host_word, path_word = rng.sample([*keywords, "best", "my"], 2)
        yield f"https://{host_word}{rng.randrange(99)}.example/{path_word}/{rng.randrange(9999)}", blocked


def extract_ngram_transitions(url, order):
    symbols = re.sub(
        r"[^a-z0./_?=&#%:~+-]",
        "*",
        re.sub("[0-9]", "0", re.sub("^[a-z]*://", "", url.lower())),
    )
    padded = "$" * order + symbols + "$"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def test_scores_match_reference_variable_order_model_and_are_calibrated(spark):
    rng = random.Random(1)
    examples = table(spark, set(generate_urls(rng, 600)), "url string, blocked boolean")
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for url, blocked in examples.where(uniform_random(key="url") >= 0.2).collect():
        for context, symbol in extract_ngram_transitions(url, 3):
            for start in range(4):
                counts[blocked][context[start:]][symbol] += 1

    def likelihood(blocked, context, symbol):
        probability = 1 / 41
        for suffix in (context[start:] for start in (3, 2, 1, 0)):
            symbol_counts = counts[blocked][suffix]
            if (
                symbol_counts
                and symbol_counts.total() + counts[not blocked][suffix].total() >= 40
            ):
                probability = (
                    symbol_counts[symbol] + len(symbol_counts) * probability
                ) / (symbol_counts.total() + len(symbol_counts))
        return probability

    test_labels = dict(generate_urls(rng, 400)) | {
        "HTTP://\u00c9\U0001f695 z": False,
        "": False,
    }
    model = url_filter.fit_url_model(examples, order=3, min_count=40)
    scored = model.score(
        table(spark, test_labels.items(), "url string, blocked boolean")
    ).collect()
    for row in scored:
        log_ratios = [
            math.log(likelihood(True, *transition) / likelihood(False, *transition))
            for transition in extract_ngram_transitions(row.url, 3)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))
    assert sum(
        (row.block_probability > 0.5) == test_labels[row.url] for row in scored
    ) > 0.93 * len(test_labels)
    assert sum(row.block_probability for row in scored) == pytest.approx(
        sum(test_labels.values()), rel=0.1
    )


@pytest.mark.parametrize("max_broadcast", [0, 40])
def test_scores_are_independent_of_broadcast_limit(spark, max_broadcast):
    rng = random.Random(2)
    examples = table(spark, set(generate_urls(rng, 300)), "url string, blocked boolean")
    test_df = table(
        spark,
        [*generate_urls(rng, 100), ("x://\u00c9 newsino", False), (None, False)],
        examples.schema.toDDL(),
    )
    default_model = url_filter.fit_url_model(examples)
    limited_model = url_filter.fit_url_model(examples, max_broadcast=max_broadcast)
    assert (
        limited_model.contexts.where(col("seen") > limited_model.rare_count).count()
        <= max_broadcast
        < limited_model.contexts.count()
    )
    assert_rows(limited_model.score(test_df), default_model.score(test_df).collect())


def test_large_model_keeps_every_context_meeting_min_count(spark):
    rng = random.Random(3)
    rows = [
        ("".join(rng.choices(string.ascii_lowercase, k=100)), i % 2 == 0)
        for i in range(300)
    ]
    examples = table(spark, rows, "url string, blocked boolean")
    train_rows = examples.where(uniform_random(key="url") >= 0.2).collect()
    expected = {
        context[start:]
        for url, _ in train_rows
        for context, _ in extract_ngram_transitions(url, 5)
        for start in range(6)
    }
    assert (
        url_filter.fit_url_model(examples, min_count=1).contexts.count()
        == len(expected)
        > 50_000
    )


def test_rules_use_longest_match_on_host_and_path(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "http://example.com/de/\n://b",
            "example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        (
            "http://a.org/fr/" + "x" * 100_000,
            "a.org",
            "/fr/" + "x" * 100_000,
            "org/fr/",
            "allow",
        ),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://\u00c9.internet/", "\u00c9.internet", "/", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = with_conflicting_columns(
        table(
            spark,
            [(page_id, url) for page_id, (url, *_) in cases_with_ids],
            PAGES_SCHEMA,
        )
    )
    classified = url_filter.classify_urls(pages, queries.URL_RULES)
    assert_rows(
        classified.where(
            col("verdict").isin("allow", "block")
            & col("block_probability").between(0, 1)
        ).select(
            "page_id",
            "host",
            "path",
            "rule",
            when(col("rule").isNotNull(), col("verdict")),
        ),
        [(page_id, *expected) for page_id, (_, *expected) in cases_with_ids],
    )


@pytest.mark.parametrize("urls", [[], ["http://a.example/"]])
def test_allows_all_urls_without_training_examples(spark, urls):
    classified = url_filter.classify_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA), []
    )
    assert_rows(
        classified.select("verdict", "block_probability"), [("allow", 0.5)] * len(urls)
    )


def test_model_agrees_with_rules_and_classifies_unmatched_urls(spark, sample_dir):
    classified = queries.url_verdicts(spark, sample_dir).toPandas()
    agrees = (classified.block_probability > 0.5) == (classified.verdict == "block")
    assert (
        agrees[classified.rule.isna()].all()
        and agrees[classified.rule.notna()].mean() > 0.85
    )
    assert set(classified.verdict[classified.rule.isna()]) == {"allow", "block"}
