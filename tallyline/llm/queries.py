"""Queries that run the corpus operators on the tables in a data directory, using the standard corpus settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from tallyline.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licences,
    mixing,
    neighbours,
    sharding,
    toxicity,
    url_filter,
)
from tallyline.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyline.llm.urls import Rule
from tallyline.sources import files

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SHARDS = 24
QUERY_STRIDE = 100
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_ID_BYTES = 8


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices and licence texts in each document."""
    return licences.scan_licences(DOCUMENTS.load(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5 times the size of the corpus."""
    docs = DOCUMENTS.load(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_join.cluster_near_duplicates(DOCUMENTS.load(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to similarity to rule-matched URLs."""
    return url_filter.classify_urls(PAGES.load(spark, data_dir), URL_RULES)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using a text likelihood model fitted on the documents."""
    model = language_id.fit_text_model(DOCUMENTS.load(spark, data_dir))
    return language_id.identify_languages(PAGES.load(spark, data_dir), model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the held-out labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, LABELS.load(spark, data_dir).filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching benchmark item."""
    return decontamination.flag_contaminated(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards balanced by row count, write them, and return a manifest of their rows."""
    sharded = sharding.shuffle_into_shards(DOCUMENTS.load(spark, data_dir), SHARDS)
    return sharding.write_shards(sharded, files.scratch_folder(spark, "shards")).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
