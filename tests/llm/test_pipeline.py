"""End-to-end tests for the corpus pipeline. The documents, insults and benchmark are synthetic test data."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyline.llm import frames, queries
from tallyline.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyline.sources.parquet import store
from tests.llm.made_up import generate_text
from tests.made_up import write_tables
from tests.test_lost_executor import lose_executor_data


def test_applies_all_stages_despite_repeated_executor_data_loss(
    spark, tmp_path, monkeypatch
):
    def store_after_data_loss(df, path):
        lose_executor_data(spark)
        return store(df, path)

    rng = random.Random(1)
    clean_texts = [generate_text(rng, 100) for _ in range(120)]
    passage = generate_text(rng, 20)
    texts_to_drop = [
        *(
            f"{generate_text(rng, 90)} {' '.join(rng.sample(['idiot', 'scum', 'stupid', 'loser'], 3))}"
            for _ in range(30)
        ),
        *(clean_texts[0], clean_texts[1].upper(), f"{clean_texts[2]} more"),
        *(
            f"{generate_text(rng, 80)} {passage}",
            f"{passage.replace(passage.split()[9], 'other')} {generate_text(rng, 80)}",
        ),
        *(None, ""),
    ]
    docs = [
        {"doc_id": i, "text": text, "source": ["a", "b", None][i % 3]}
        for i, text in enumerate(clean_texts + texts_to_drop)
    ]
    labels = [{"doc_id": i, "toxic": int(120 <= i < 150)} for i in range(0, 150, 2)]
    data_dir = write_tables(
        tmp_path,
        {DOCUMENTS: docs, LABELS: labels, BENCHMARK: [{"item_id": 1, "text": passage}]},
    )

    monkeypatch.setattr(frames, "store", store_after_data_loss)
    shards_df = corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path / "shards"))
    assert shards_df.columns == [*DOCUMENTS.schema.names, "shard", "slot"]
    rows, word_counts = shards_df.collect(), Counter()
    for row in rows:
        assert row.doc_id < len(clean_texts) and clean_texts[row.doc_id].startswith(
            row.text
        )
        word_counts[row.source] += len(row.text.split())
    # Each source has 4000 clean words. Splitting 18,000 words 3:1:2 caps "a" at 8000; the others share the remainder.
    assert word_counts == {"a": 8000, "b": 3333, None: 6667}
    assert {row.doc_id for row in rows} > {
        i for i in range(len(clean_texts)) if i % 3 != 1
    }
    assert (
        len({(row.shard, row.slot) for row in rows}) == len(rows)
        and len(list(tmp_path.glob("shards/shard=*"))) == 24
    )


def test_empty_inputs_produce_empty_shards(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_tables(tmp_path, {DOCUMENTS: [], LABELS: [], BENCHMARK: []})
    ).isEmpty()


def test_toxicity_stage_uses_at_most_one_python_worker_per_task(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_store(df, path):
        df.explain()
        python_node_counts.append(
            len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out))
        )
        return store(df, path)

    rng, python_node_counts = random.Random(2), []
    docs = [
        {"doc_id": i, "text": generate_text(rng, 30) + " idiot scum" * (i % 2)}
        for i in range(20)
    ]
    labels = [{"doc_id": i, "toxic": i % 2} for i in range(10)]
    data_dir = write_tables(tmp_path, {DOCUMENTS: docs, LABELS: labels})
    monkeypatch.setattr(frames, "store", explain_and_store)
    frames.materialize(
        corpus_pipeline.drop_toxic(spark, DOCUMENTS.load(spark, data_dir), data_dir),
        "kept",
    )
    assert max(python_node_counts) == 1


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.benchmark_leaks, queries.url_verdicts]
)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, sample_dir, monkeypatch, capsys, query
):
    def explain_and_store(df, path):
        df.explain()
        return store(df, path)

    monkeypatch.setattr(frames, "store", explain_and_store)
    query(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
