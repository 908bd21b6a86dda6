"""Tests for language identification: accuracy on sample data and each signal on synthetic pages."""

import random

import pytest
from pyspark.sql.functions import col, split

from tallyline.llm import language_id, queries
from tallyline.llm.tables import DOCUMENTS, PAGES
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns, generate_text, table

LETTERS = {"de": "eichsz\u00fc", "en": "thewoay", "fr": "\u00e9uxlqre"}
PAGE_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 3000, letters), lang) for lang, letters in LETTERS.items()
    ]
    return language_id.fit_text_model(
        with_conflicting_columns(
            table(
                spark, [*rows, (None, "es"), ("", "it"), ("x", None)], LABELLED_SCHEMA
            )
        )
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    rng = random.Random(2)

    def make_page(lang, num_words=30, declared_lang=None):
        return f'<html lang="{declared_lang or lang}"><p>{generate_text(rng, num_words, LETTERS[lang])}</p></html>'

    crawled_pages = [(f"http://site{i}.com/", make_page("en")) for i in range(60)]
    crawled_pages += [
        (f"http://www.zeitung.com/{i}", make_page("de")) for i in range(20)
    ]
    crawled_pages += [(f"http://fr.zeitung.com/{i}", make_page("fr")) for i in range(8)]
    noise = generate_text(rng, 200, LETTERS["en"])
    cases = [
        ("http://www.zeitung.com/", make_page("fr", declared_lang="de"), "fr", "fr"),
        (
            "http://new.com/",
            f"<script>{noise}</script><nav>{noise}</nav><!--{noise}-->{make_page('de', 8)}",
            "de",
            "de",
        ),
        (
            "http://new.com/",
            make_page("en", 20_000) + make_page("fr", 60_000),
            "fr",
            "fr",
        ),
        ("http://other.com/", "<HTML class=x LANG=fr-CA></HTML>", "fr", None),
        (
            "http://other2.com/",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
            None,
        ),
        ("http://user@FR.zeitung.com:8080/", '<html lang="tlh">', "fr", None),
        ("http://shop.zeitung.com/", "", "de", None),
        ("http://unseen.co.at/", None, "de", None),
        ("http://unseen.org/", None, "en", None),
        (None, None, "en", None),
    ]
    rows = [
        *((page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)),
        *((None, *page) for page in crawled_pages),
    ]
    result = language_id.identify_languages(
        with_conflicting_columns(table(spark, [*rows, rows[0]], PAGE_SCHEMA)), model
    ).collect()
    assert len(result) == len(rows) + 1 and all(
        1 / 3 <= row.probability <= 1 for row in result
    )
    predictions = {
        (row.page_id, row.language, row.text_language)
        for row in result
        if row.page_id is not None
    }
    assert predictions == {(page_id, *case[2:]) for page_id, case in enumerate(cases)}


def test_extracts_text_after_custom_elements_and_unclosed_boilerplate_tags(
    spark, model
):
    rng = random.Random(3)
    text = f"<p>{generate_text(rng, 30, LETTERS['de'])}</p>"
    noise = generate_text(rng, 300, LETTERS["en"])
    pages = [
        *(
            f"<{name}-bar>the</{name}-bar>{text}"
            for name in ("nav", "aside", "footer", "script", "style")
        ),
        *(f"<{tag}>the{text}" for tag in ("nav", "aside class=x", "FOOTER", "nav/")),
        f"<nav>the{text}<nav>{noise}</nav>",
        f"<nav>{noise}<nav>{noise}</nav>{noise}</NAV >{text}",
        f"<footer>{'<a>the way</a>' * 20_000}</footer>{text}",
        "<nav>" * 50_000 + text,
        *(
            f"{text}{opening_tag}{noise}"
            for opening_tag in ("<script>", "<style media=all>", "<!--")
        ),
    ]
    rows = [(page_id, None, f"<body>they{page}") for page_id, page in enumerate(pages)]
    result = language_id.identify_languages(table(spark, rows, PAGE_SCHEMA), model)
    assert_rows(
        result.select("page_id", "text_language"),
        [(page_id, "de") for page_id in range(len(pages))],
    )


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark, model):
    result = language_id.identify_languages(
        table(spark, [(1, None, None)], PAGE_SCHEMA), model
    )
    assert_rows(result, [(1, "de", 1 / 3, None, None, "")])
    assert language_id.identify_languages(
        table(spark, [], PAGE_SCHEMA), model
    ).isEmpty()


def test_empty_model_predicts_null_and_exceeding_max_languages_raises(spark):
    empty_model = language_id.fit_text_model(table(spark, [], LABELLED_SCHEMA))
    result = language_id.identify_languages(
        table(spark, [(1, "http://a.de/", "<html lang=de>")], PAGE_SCHEMA), empty_model
    )
    assert_rows(result, [(1, None, None, None, "de", "a.de")])
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.fit_text_model(
            table(spark, [("a", "en"), ("b", "fr")], LABELLED_SCHEMA), max_languages=1
        )


def test_text_model_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = DOCUMENTS.load(spark, sample_dir)
    text_model = language_id.fit_text_model(docs_df.filter(~queries.is_held_out()))
    holdout_df = docs_df.filter(queries.is_held_out())
    scored_rows = holdout_df.select(
        "lang", text_model.log_likelihoods("text")
    ).collect()
    assert sum(
        text_model.languages[scores.index(max(scores))] == lang
        for lang, scores in scored_rows
    ) > 0.97 * len(scored_rows)


def test_sample_page_languages_match_url_path(spark, sample_dir):
    pages_df = PAGES.load(spark, sample_dir)
    predictions_df = queries.page_languages(spark, sample_dir).join(pages_df, "page_id")
    assert (
        predictions_df.filter(split("url", "/")[3] == col("language")).count()
        > 0.97 * pages_df.count()
    )
