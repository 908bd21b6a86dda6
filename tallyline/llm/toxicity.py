"""Toxicity scoring with weak supervision.

1. Lexicon and regex labelling functions vote on every document. Some lexicons are predefined, and others are
   learned from the available labels, which extends coverage to other languages.
2. A generative label model estimates the labelling functions' accuracies and correlations from all votes.
3. A linear classifier on words and stems is trained on that model's posteriors (soft labels) and produces the
   scores. A known label overrides the posterior.

A score depends only on the full text, so identical texts get identical scores and other columns have no effect.
Null text is treated as empty. Labels that are not 0 or 1, or have a null id, are ignored, and a document with
conflicting labels is treated as toxic. Without labels, only the predefined labelling functions contribute. Empty
input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallyline.functions.sampling import uniform_random
from tallyline.llm.frames import materialize
from tallyline.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyline.llm.scans import is_file_scan, joined_in_place
from tallyline.llm.shingles import mix64, hash_shingles
from tallyline.llm.voters import (
    ENGLISH_LEXICONS,
    PATTERNS,
    LabellingFunctions,
    is_in_lexicon,
    find_associated_terms,
    learn_lexicons,
    find_term_matches,
    extract_candidate_words,
)
from tallyline.llm.words import (
    CACHE_BYTES,
    to_list_array,
    count_pairs,
    apply_text_udf,
    iter_text_slices,
)

THRESHOLD = 0.5

_PIVOT_WORDS = 400
_REG_PARAM = 0.3
_LSH_BANDS = 4
_CORPUS_PARTS = 4
_FEATURE_SCHEMA = StructType(
    [StructField("key", LongType()), StructField("features", VectorUDT())]
)


@dataclass(frozen=True)
class Features:
    """Text features: a count for each of ``terms``, two aggregate counts of ``pooled`` terms, and text length.

    The pooled counts are the total number of matching words and the number of distinct matching words beyond the
    first. They give weight to lexicon terms that are too rare in the corpus to learn individual weights for.
    """

    terms: Sequence[str]
    pooled: Sequence[str]

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.terms) + 3

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: text indices, feature indices and values.

        Counts are normalised by the square root of the length, since long texts contain some matches by chance.
        """
        words = extract_candidate_words(texts, self.terms)
        word_indices, term_indices = find_term_matches(words, self.terms)
        pooled_indices = np.unique(
            word_indices[is_in_lexicon(self.terms, self.pooled)[term_indices]]
        )
        pair_text_ids, _, _ = count_pairs(
            words.owners[pooled_indices], words.codes[pooled_indices]
        )
        extra_text_ids = [
            words.owners[pooled_indices],
            pair_text_ids[1:][np.diff(pair_text_ids) == 0],
            np.arange(len(texts)),
        ]
        text_ids, feature_ids, counts = count_pairs(
            np.concatenate([words.owners[word_indices], *extra_text_ids]),
            np.concatenate(
                [
                    term_indices,
                    np.arange(len(self.terms), self.size).repeat(
                        list(map(len, extra_text_ids))
                    ),
                ]
            ),
        )
        norm = 1 + words.counts[text_ids] / _PIVOT_WORDS
        return (
            text_ids,
            feature_ids,
            np.where(
                feature_ids == self.size - 1, np.log(norm), np.log1p(counts / norm**0.5)
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    features: Features
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic."""
        features = self.features
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, feature_ids, values = features.of(texts)
            return pa.array(
                sigmoid(
                    intercept
                    + np.bincount(text_ids, weights[feature_ids] * values, len(texts))
                )
            )

        return apply_text_udf(score_batch, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = ENGLISH_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``) for a subset of them.

    Lexicons are learned from a seeded sample of at most ``max_labelled`` labelled documents. Votes are counted over
    all documents. The classifier's terms and weights are also learned from all documents, after removing
    near-duplicates. The lexicons and the classifier each learn at most ``max_terms`` terms.
    """
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    keyed_docs = docs.select(xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    representatives = _select_representatives(keyed_docs, valid_labels)
    gold_labels = materialize(
        _sample(representatives.where(col("toxic").isNotNull()), max_labelled),
        "toxicity-labels",
    )
    labelled_docs = keyed_docs.join(
        broadcast(gold_labels.select("key", "toxic")), "key"
    ).dropDuplicates(["key"])
    labelled_docs = labelled_docs.select(make_valid_utf8("text").alias("text"), "toxic")

    labelling_fns = LabellingFunctions(
        {**lexicons, **learn_lexicons(labelled_docs, max_terms)}, patterns
    )
    votes = materialize(
        keyed_docs.select(
            "key", apply_text_udf(labelling_fns.ballots, "int").alias("ballot")
        ),
        "toxicity-ballots",
    )
    label_model = _fit_to_votes(
        votes, gold_labels.select("key", "toxic"), labelling_fns
    )

    def compute_posteriors(vote_masks: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(vote_masks.to_numpy()))

    posterior = coalesce(
        col("toxic").cast("double"), arrow_udf(compute_posteriors, "double")("ballot")
    )
    soft_labels = representatives.join(votes.distinct(), "key").select(
        "key", posterior.alias("toxic")
    )
    soft_labels = materialize(soft_labels, "toxicity-posteriors")
    with _split_labelled_texts(keyed_docs, soft_labels) as parts:
        associations = find_associated_terms(
            parts, least_odds=8, least_evidence=0.8, limit=max_terms
        )
    features = Features(
        sorted({*labelling_fns.terms, *(assoc.term for assoc in associations)}),
        labelling_fns.terms,
    )
    return ToxicityModel(
        labelling_fns,
        label_model,
        features,
        *_fit_classifier(keyed_docs, soft_labels, features),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    return docs.where(model.score() < threshold)


def _sample(rows: DataFrame, size: int) -> DataFrame:
    return rows.orderBy(uniform_random(key="doc_id"), "doc_id", "key").limit(size)


def _select_representatives(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``toxic`` of one document per near-duplicate group, preferring labelled ones.

    Without deduplication, every word of a heavily duplicated toxic page would look toxic. Near-duplicates are
    detected with MinHash LSH.
    """
    signatures = rows.select(
        "key",
        "doc_id",
        apply_text_udf(_compute_lsh_bands, "array<long>").alias("bands"),
    )
    distinct_docs = signatures.distinct().join(labels, "doc_id", "left")
    rank = struct(col("toxic").isNull().alias("unlabelled"), "doc_id", "key", "toxic")
    # The arrays are never empty. A non-outer explode would check that by hashing every text in a second Python worker.
    banded = distinct_docs.select(
        rank.alias("rank"), posexplode_outer("bands").alias("place", "band")
    )
    bucket_minima = banded.groupBy("place", "band").agg(F.min("rank").alias("rank"))
    representatives = (
        bucket_minima.groupBy("rank").count().where(col("count") == _LSH_BANDS)
    )
    return materialize(
        representatives.select("rank.*").drop("unlabelled"), "toxicity-originals"
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    signatures = np.full((2 * _LSH_BANDS, len(texts)), np.iinfo(np.uint64).max)
    for text_slice in iter_text_slices(texts, CACHE_BYTES):
        text_ids, hashes = hash_shingles(texts[text_slice], width=5)
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1) != 0)
        for minhashes in signatures[:, text_slice]:
            hashes = mix64(hashes)
            minhashes[text_ids[starts]] = np.minimum.reduceat(hashes, starts)
    band_hashes = (mix64(signatures[::2]) + signatures[1::2]).view(np.int64)
    return to_list_array(band_hashes.T.ravel(), np.full(len(texts), _LSH_BANDS))


def _join_soft_labels(rows: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` by key and join the soft labels in ``beliefs``. Both steps share one shuffle."""
    return rows.dropDuplicates(["key"]).join(beliefs, "key")


@contextmanager
def _split_labelled_texts(
    rows: DataFrame, beliefs: DataFrame
) -> Iterator[list[DataFrame]]:
    """Yield disjoint DataFrames of ``text`` and ``toxic`` that cover all soft labels in ``beliefs``.

    Splitting avoids shuffling the whole corpus at once. Texts read directly from files are joined to their soft
    labels at scan time, so they need only one DataFrame.
    """
    texts = rows.select("key", make_valid_utf8("text").alias("text"))
    if is_file_scan(texts):
        with joined_in_place(texts, beliefs, "key") as labelled_texts:
            yield [labelled_texts]
    else:
        parts = (
            texts.where(pmod("key", _CORPUS_PARTS) == part_index)
            for part_index in range(_CORPUS_PARTS)
        )
        yield [_join_soft_labels(part, beliefs) for part in parts]


def _fit_to_votes(
    votes: DataFrame, gold_labels: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    """Fit the label model on aggregated vote counts.

    Collecting is safe: there are few labelling functions and at most three rows per vote combination.
    """
    vote_counts = (
        votes.join(broadcast(gold_labels), "key", "left")
        .groupBy("ballot", "toxic")
        .count()
    )
    rows = np.array(vote_counts.collect(), dtype=float).reshape(-1, 3)
    vote_masks, labels, counts = rows[np.lexsort(rows.T)].T
    return fit_label_model(vote_masks, counts, labels, len(labelling_fns.names))


def _fit_classifier(
    docs: DataFrame, beliefs: DataFrame, features: Features
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    Each text becomes one toxic and one clean example, weighted by its posterior. Features are extracted at scan
    time, so only sparse vectors are shuffled for the join with the posteriors.
    """
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            text_ids, feature_ids, values = features.of(chunk["text"])
            lengths = np.bincount(text_ids)
            vector_fields = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), features.size, np.int32),
                to_list_array(feature_ids.astype(np.int32), lengths),
                to_list_array(values, lengths),
            ]
            vectors = pa.StructArray.from_arrays(
                vector_fields, [field.name for field in vector_type]
            )
            yield pa.record_batch(
                {"key": chunk["key"], "features": vectors.cast(vector_type)}
            )

    doc_features = docs.select("key", make_valid_utf8("text").alias("text")).mapInArrow(
        extract_features, _FEATURE_SCHEMA
    )
    examples = (
        _join_soft_labels(doc_features, beliefs)
        .drop("key")
        .withColumn("label", explode(lit([0.0, 1.0])))
    )
    weighted = examples.withColumn("weight", 1 - F.abs(col("label") - col("toxic")))
    training = materialize(weighted.hint("rebalance"), "toxicity-features")
    num_texts = training.count() // 2
    if not num_texts:
        return np.zeros(features.size), -np.inf
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / num_texts,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(training)
    return model.coefficients.toArray(), model.intercept
