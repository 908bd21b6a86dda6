"""From raw documents to training shards: drop toxic, duplicate and leaked ones, mix the sources, and shuffle.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Each stage's output is materialized as Parquet and read back as the next
stage's ``docs``, so a failure loses at most one stage of work.

Null and blank texts pass the three filters but are dropped during mixing because they contain no words. Extra columns
are preserved regardless of name, except ``shard`` and ``slot``, which the final stage overwrites. Empty input produces
empty output. See each operator in ``tallyline.llm`` for how it handles ties and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from tallyline.llm.frames import materialize
from tallyline.llm.queries import (
    MAX_EPOCHS,
    MIX_SHARE,
    SHARDS,
    SOURCE_WEIGHTS,
    is_held_out,
)
from tallyline.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyline.session import open_session
from tallyline.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labeled training split and drop the documents it flags as toxic."""
    model = toxicity.fit_toxicity_model(
        docs, LABELS.load(spark, sf_dir).filter(~is_held_out())
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard_join.deduplicate_by_similarity(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents according to each source's budget."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` using a seeded random shuffle."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages, write the shards to a new ``output_dir`` (default: a scratch directory) and return them."""
    docs = DOCUMENTS.load(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return sharding.write_shards(
        final_stage(spark, docs, sf_dir),
        output_dir or files.scratch_folder(spark, "shards"),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the shards")
    arguments = parser.parse_args()
    shards = run_pipeline(
        open_session("corpus pipeline"), arguments.data_dir, arguments.target
    )
    shards.groupBy("shard").count().orderBy("shard").show(SHARDS)
