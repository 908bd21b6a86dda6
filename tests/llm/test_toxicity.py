"""Weak supervision tests: the label model on simulated labelling functions, and held-out classifier accuracy.

The insults in these texts are synthetic test data.
"""

import os
import random

import numpy as np
import pytest

from tallyline.functions.sampling import uniform_random
from tallyline.llm import frames, queries, toxicity
from tallyline.llm.label_model import fit_label_model
from tallyline.llm.tables import LABELS
from tallyline.llm.voters import find_associated_terms
from tallyline.sources.parquet import store
from tests.comparing import assert_rows
from tests.llm.made_up import (
    with_conflicting_columns,
    generate_text,
    table,
    append_conflicting_values,
    generate_words,
)
from tests.llm.test_frames import list_shuffle_files

LABELLED_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            table(spark, enumerate(texts)).select("doc_id", model.score()).collect()
        )
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.2
    rates = [(0.8, 0.05), (0.6, 0.02), (0.5, 0.2), (0.7, 0.03), (0.6, 0.05)]
    votes = [rng.random(len(y_true)) < np.where(y_true, *rate) for rate in rates]
    votes.append(votes[2] ^ (rng.random(len(y_true)) < 0.02))
    vote_masks, counts = np.unique(
        sum(vote << bit for bit, vote in enumerate(votes)), return_counts=True
    )
    model = fit_label_model(
        vote_masks, counts, np.full(len(vote_masks), np.nan), len(votes)
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[vote].mean() for vote in votes], abs=0.03
    )
    assert model.correlations[2, 5] > 0.85 > 0.1 > abs(model.correlations[0, 1])
    correlated, independent = model.posterior(np.array([0b100100, 0b000011]))
    assert correlated < 0.05 and independent > 0.8


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    larger_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scored = (
        queries.toxicity_scores(spark, larger_dir)
        .join(LABELS.load(spark, larger_dir), "doc_id", "left")
        .toPandas()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out]
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.85
        and held_out.predicted[held_out.toxic == 0].mean() < 0.01
    )


def test_learns_unknown_insults_from_labels_despite_near_duplicates(spark):
    rng = random.Random(2)

    def generate_toxic_text():
        return " ".join(
            [
                *generate_words(rng, 30),
                *(f"zurk{suffix}" for suffix in generate_words(rng, 2)),
            ]
        )

    duplicated_text = generate_text(rng, 200)
    texts = [(generate_text(rng, 32), 0) for _ in range(200)] + [
        (generate_toxic_text(), 1) for _ in range(40)
    ]
    texts += [(f"{duplicated_text} zurka zurko {i}", 1) for i in range(120)]
    labels = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(texts)),
        (None, 1),
        (0, None),
        (1, 7),
        (200, 0),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*enumerate(text for text, _ in texts), (None, "x"), (5, None), (900, "")],
        )
    )
    model = toxicity.fit_toxicity_model(docs, table(spark, labels, LABELLED_SCHEMA))
    scores = score_texts(
        spark,
        model,
        [
            generate_toxic_text(),
            "ZURKIX, \u201czurkel\u201d!",
            generate_text(rng, 32),
            duplicated_text,
            "",
            None,
        ],
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ] and scores[-1] == scores[-2]

    long_text = generate_text(rng, 100_000)
    clean_rows = [(1, None), (None, "fine"), (2, long_text), (3, "twice"), (3, "twice")]
    df = with_conflicting_columns(
        table(
            spark,
            [
                *clean_rows,
                (
                    4,
                    f"{long_text} {' '.join(generate_toxic_text() for _ in range(100))}",
                ),
            ],
        )
    )
    assert_rows(toxicity.drop_toxic(df, model), append_conflicting_values(clean_rows))


def test_default_labelling_functions_train_classifier_without_labels(spark):
    rng = random.Random(3)
    insults = ["you idiot", "pathetic", "scum", "shut up", "stupid"]
    texts = [generate_text(rng, 30) for _ in range(300)]
    texts += [
        " ".join([generate_text(rng, 30), *rng.sample(insults, 3), "blorft"])
        for _ in range(60)
    ]
    model = toxicity.fit_toxicity_model(
        table(spark, enumerate(texts)), table(spark, [], LABELLED_SCHEMA)
    )
    toxic_score, neutral_score, learned_term_score = score_texts(
        spark,
        model,
        ["worthless moron, pathetic scum", "a plain text", "a blorft text"],
    )
    assert toxic_score > 0.5 > neutral_score and learned_term_score > neutral_score


def test_learns_rare_term_from_unlabelled_documents_that_sampling_would_miss(spark):
    rng = random.Random(4)
    insults = ["you idiot", "pathetic", "scum", "shut up", "stupid"]
    num_docs = 20_200
    sampling_order = (
        spark.range(num_docs)
        .toDF("doc_id")
        .orderBy(uniform_random(key="doc_id"), "doc_id")
        .collect()
    )
    texts = [generate_text(rng, 8) for _ in range(num_docs - 100)]
    texts += [
        " ".join([generate_text(rng, 8), *rng.sample(insults, 3), "blorft"])
        for _ in range(100)
    ]
    rows = [(row.doc_id, text) for row, text in zip(sampling_order, texts)]
    duplicates = [(num_docs, "you idiot, pathetic scum with a teapot")] * 100
    model = toxicity.fit_toxicity_model(
        table(spark, [*rows, *duplicates]), table(spark, [], LABELLED_SCHEMA)
    )
    assert "blorft" in model.features.terms and "teapot" not in model.features.terms
    neutral_score, learned_term_score = score_texts(
        spark, model, ["a plain text", "a blorft text"]
    )
    assert learned_term_score > 10 * neutral_score


def test_each_fit_step_shuffles_less_than_half_the_corpus(spark, monkeypatch):
    rng = random.Random(5)
    session = spark.newSession()
    shuffle_bytes = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def store_and_measure(df, directory):
        session.conf.set(frames._FREE_SHUFFLE_FILES, "false")
        files_before = list_shuffle_files(spark)
        stored = store(df, directory)
        shuffle_bytes.append(
            sum(map(os.path.getsize, list_shuffle_files(spark) - files_before))
        )
        return stored

    monkeypatch.setattr(frames, "store", store_and_measure)
    vocabulary = generate_words(rng, 200)
    texts = (" ".join(rng.choices(vocabulary, k=2000)) for _ in range(400))
    docs = frames.materialize(
        table(session, enumerate(texts)).repartition(4, "doc_id"), "corpus"
    )
    toxicity.fit_toxicity_model(docs, table(session, [], LABELLED_SCHEMA))
    corpus_bytes, *step_bytes = shuffle_bytes
    assert 0 < max(step_bytes) < corpus_bytes / 2


def test_file_backed_texts_skip_shuffle_and_in_memory_texts_shuffle_in_chunks(
    spark, monkeypatch
):
    rng = random.Random(7)
    session = spark.newSession()
    shuffle_bytes = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def store_and_measure(df, directory):
        session.conf.set(frames._FREE_SHUFFLE_FILES, "false")
        files_before = list_shuffle_files(spark)
        stored = store(df, directory)
        shuffle_bytes.append(
            sum(map(os.path.getsize, list_shuffle_files(spark) - files_before))
        )
        return stored

    def measure_fit_shuffles(docs):
        shuffle_bytes.clear()
        toxicity.fit_toxicity_model(docs, table(session, [], LABELLED_SCHEMA))
        return shuffle_bytes

    monkeypatch.setattr(frames, "store", store_and_measure)
    vocabulary = generate_words(rng, 200)
    in_memory_df = table(
        session,
        enumerate(" ".join(rng.choices(vocabulary, k=4000)) for _ in range(200)),
    )
    file_backed_df = frames.materialize(in_memory_df.repartition(4, "doc_id"), "corpus")
    (corpus_bytes,) = shuffle_bytes
    assert 0 < sum(measure_fit_shuffles(file_backed_df)) < corpus_bytes / 10
    assert 0 < max(measure_fit_shuffles(in_memory_df)) < corpus_bytes / 2


def test_file_backed_and_in_memory_fits_match_with_nulls_and_duplicates(spark):
    rng = random.Random(8)
    insults = ["you idiot", "pathetic", "scum", "shut up", "stupid"]
    texts = [generate_text(rng, 20) for _ in range(200)]
    texts += [
        " ".join([generate_text(rng, 20), *rng.sample(insults, 3), "blorft"])
        for _ in range(40)
    ]
    edge_cases = [
        (None, None),
        (None, "no id"),
        (3, "a second text"),
        (300, None),
        (301, ""),
        (302, texts[-1]),
    ]
    rows = [
        *enumerate(texts),
        *edge_cases,
        *edge_cases,
        *[(303, "you idiot, pathetic scum with a teapot")] * 50,
    ]
    rng.shuffle(rows)
    docs = table(spark, rows)
    labels = table(
        spark, [(0, 0), (3, 0), (200, 1), (201, None), (None, 1)], LABELLED_SCHEMA
    )
    in_memory_model = toxicity.fit_toxicity_model(docs, labels)
    file_backed_model = toxicity.fit_toxicity_model(
        frames.materialize(docs.repartition(3), "corpus"), labels
    )
    assert file_backed_model.features == in_memory_model.features
    assert (
        "blorft" in file_backed_model.features.terms
        and "teapot" not in file_backed_model.features.terms
    )
    assert [*file_backed_model.weights, file_backed_model.intercept] == pytest.approx(
        [*in_memory_model.weights, in_memory_model.intercept], abs=1e-6
    )


def test_chunked_term_associations_match_single_pass(spark):
    rng = random.Random(6)
    rows = [(generate_text(rng, 10), 0.0) for _ in range(300)] + [
        (f"{generate_text(rng, 10)} blorft", 0.75) for _ in range(6)
    ]
    dfs = [
        table(spark, chunk, "text string, toxic double")
        for chunk in (rows, rows[::3], rows[1::3], rows[2::3], [])
    ]
    single_pass, chunked = (
        find_associated_terms(chunks, 8, 1.0, 100) for chunks in (dfs[:1], dfs[1:])
    )
    assert chunked == single_pass and "blorft" in {
        association.term for association in chunked
    }
    assert not find_associated_terms(dfs[1:2], 8, 1.0, 100)


def test_model_fitted_on_empty_table_scores_zero(spark):
    model = toxicity.fit_toxicity_model(
        table(spark, []), table(spark, [], LABELLED_SCHEMA)
    )
    assert (
        score_texts(spark, model, ["anything"]) == [0.0]
        and score_texts(spark, model, []) == []
    )
