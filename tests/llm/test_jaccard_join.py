"""Tests for the grouped prefix join and connected components, checked against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tallyline.llm import jaccard_join, queries
from tallyline.llm.components import connected_components
from tallyline.llm.tables import DOCUMENTS
from tests.comparing import assert_rows
from tests.llm.made_up import (
    with_conflicting_columns,
    generate_text,
    table,
    append_conflicting_values,
    generate_words,
)


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    scored_pairs = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(jaccard)) for a, b, jaccard in scored_pairs if jaccard >= threshold
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def compute_expected_clusters(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component_ids = find_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(rng, num_groups, num_variants):
    """Generate edit chains near the similarity threshold, texts dominated by a shared passage, and exact duplicates."""
    texts = []
    shared_passage = generate_words(rng, 50)
    for _ in range(num_groups):
        variants = [generate_words(rng, rng.randrange(8, 90))]
        while len(variants) < num_variants:
            edited = list(rng.choice(variants))
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(3)] = generate_words(rng, rng.randrange(3))
            variants.append(edited)
        texts += [
            *rng.sample(variants, num_variants * 2 // 3),
            shared_passage + generate_words(rng, rng.randrange(14)),
        ]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts)))


def test_clusters_match_brute_force_with_many_probe_rounds_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_PROBES_GROWTH", 4)
    monkeypatch.setattr(jaccard_join, "_TILE_SIDE", 5)
    rows = generate_near_duplicates(random.Random(1), 12, 60)
    assert_rows(
        jaccard_join.cluster_near_duplicates(table(spark, rows)),
        compute_expected_clusters(rows),
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = DOCUMENTS.load(spark, sample_dir).select("doc_id", "text").collect()
    result = queries.near_duplicates(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_rows(result, compute_expected_clusters(rows))


def test_join_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(random.Random(2), 8, 25)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    result = jaccard_join.find_similar_texts(table(spark, rows), threshold=0.7, width=3)
    assert_rows(
        result.links,
        brute_force_similar_pairs(
            {min_id_by_text[text]: shingles(text, 3) for text in min_id_by_text},
            Fraction(7, 10),
        ),
    )
    assert_rows(
        result.members, [(doc_id, min_id_by_text[text]) for doc_id, text in rows]
    )


def test_large_near_duplicate_cluster_needs_few_verifications(spark, monkeypatch):
    def count_and_verify(index, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    rng = random.Random(3)
    pair_counts = []
    original_verify = jaccard_join._PrefixIndex.verified
    monkeypatch.setattr(jaccard_join._PrefixIndex, "verified", count_and_verify)
    base_words = generate_words(rng, 120)
    rows = [
        (i, " ".join([*base_words[: i % 120], f"edit{i}", *base_words[i % 120 + 1 :]]))
        for i in range(2000)
    ]
    result = jaccard_join.cluster_near_duplicates(table(spark, rows))
    assert_rows(result.groupBy("component_id").count(), [(0, 2000)])
    assert sum(pair_counts) < 3 * len(rows)


LONG_TEXT = generate_text(random.Random(4), 60_000)
EDGE_CASES = [
    ((1, None), 0, 1),
    ((2, None), 0, 2),
    ((3, " \t\x0b"), 0, 3),
    ((4, "Two\r\nWORDS"), 1, 4),
    ((4, "Two\r\nWORDS"), 1, 4),
    ((5, " two words "), 1, 4),
    ((None, " two words "), 1, 4),
    ((None, "nobody's"), 1, None),
    ((6, "two\u00a0words"), 1, 6),
    ((7, "\u00c9"), 1, 7),
    ((8, "\u00e9"), 1, 8),
    ((9, "a b c d e f g h"), 4, 9),
    ((10, "a b c d e f g h i"), 5, 9),
    ((12, LONG_TEXT), 59_996, 11),
    ((11, f"{LONG_TEXT} end"), 59_997, 11),
]


def test_assigns_edge_case_rows_to_expected_clusters(spark):
    result = jaccard_join.cluster_near_duplicates(
        with_conflicting_columns(table(spark, [row for row, *_ in EDGE_CASES]))
    )
    assert_rows(result, [(doc_id, *expected) for (doc_id, _), *expected in EDGE_CASES])


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    deduplicated_df = jaccard_join.deduplicate_by_similarity(
        with_conflicting_columns(table(spark, [row for row, *_ in EDGE_CASES]))
    )
    assert_rows(
        deduplicated_df,
        append_conflicting_values(
            {row for row, _, component_id in EDGE_CASES if row[0] == component_id}
        ),
    )


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(table(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.cluster_near_duplicates(table(spark, []), threshold=0)


def test_connected_components_handles_chains_stars_and_self_loops_in_small_batches(
    spark,
):
    rng = random.Random(5)
    edges = [
        *pairwise(range(150)),
        *((700, leaf) for leaf in range(600, 699)),
        (-3, -3),
        (2**62, -(2**62)),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(edges)
    result = connected_components(
        table(spark, edges, "a long, b long"), links_at_once=40
    )
    assert_rows(
        result,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
