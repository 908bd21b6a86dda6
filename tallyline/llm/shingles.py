"""Word shingle sets, each sorted by ascending document frequency across the corpus.

A corpus has about as many shingles as words, so they are not shuffled as individual rows. Instead, distinct texts
are hash-partitioned into blocks. Each block pre-aggregates its shingle counts, sends them as packed arrays to the
buckets that own their hash ranges, and receives the global counts in the same order. A shingle that appears in
every text costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, pmod, xxhash64

from tallyline.llm.frames import get_shuffle_partitions, text_fingerprint
from tallyline.llm.word_hashes import word_hashes
from tallyline.llm.words import to_list_array, count_pairs, find_word_spans

SKETCH_WORDS = 8

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BUCKET = 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every ``width``-word shingle, after ASCII lowercasing.

    A text shorter than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    word_spans = find_word_spans(pc.ascii_lower(texts))
    nonempty_indices = np.flatnonzero(word_spans.counts)
    word_counts = word_spans.counts[nonempty_indices]
    padded_lengths = np.maximum(word_counts, width)
    padded_hashes = np.insert(
        word_hashes(word_spans),
        np.cumsum(word_counts).repeat(padded_lengths - word_counts),
        0,
    )
    hashes = mix64(padded_hashes)
    for shift in range(1, width):
        hashes[:-shift] += padded_hashes[shift:]
        hashes = mix64(hashes)
    cross_boundary_indices = np.cumsum(padded_lengths)[:, None] - np.arange(1, width)
    return nonempty_indices.repeat(padded_lengths - width + 1), np.delete(
        hashes, cross_boundary_indices.ravel()
    )


def build_ordered_shingle_sets(
    docs: DataFrame, corpus_bytes: int, width: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return one row per distinct text with ``fingerprint``, ``text_id``, ``size``, ``shared`` and ``sketch``.

    ``text_id`` is the text's smallest ``doc_id`` and ``size`` is its distinct shingle count. ``shared`` lists the
    shingles that may also occur in other texts, rarest first. Shingles unique to the text sort first, but are
    omitted because they cannot match. ``shared`` is empty if it would cover less than ``min_shared_fraction`` of
    the set. Each listed shingle flips one bit of ``sketch``, so the Hamming distance between two sketches is a
    lower bound on the size of the lists' symmetric difference.
    """
    num_blocks = max(
        get_shuffle_partitions(docs), math.ceil(corpus_bytes / _BLOCK_BYTES)
    )
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)

    def group_texts_by_block() -> GroupedData:
        return _deduplicate_texts(docs, num_blocks).groupBy("block")

    def build_requests(texts: pa.Table) -> pa.Table:
        return _build_count_requests(texts, width, num_buckets)

    def sort_shingles(texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _sort_shingles_by_frequency(
            texts, global_counts, width, min_shared_fraction
        )

    count_requests = group_texts_by_block().applyInArrow(
        build_requests, "block long, bucket long, keys array<int>, counts array<int>"
    )
    global_counts = count_requests.groupBy("bucket").applyInArrow(
        _aggregate_shingle_counts, "block long, bucket long, counts array<int>"
    )
    return (
        group_texts_by_block()
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(
            sort_shingles,
            "fingerprint binary, text_id long, size long, shared array<long>, sketch array<long>",
        )
    )


def _deduplicate_texts(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Deduplicate texts within each batch before the shuffle, then across batches after it."""
    return (
        docs.select(text_fingerprint(), col("doc_id").cast("long"), "text")
        .mapInArrow(
            _deduplicate_within_batches, "fingerprint binary, doc_id long, text string"
        )
        .withColumn("block", pmod(xxhash64("fingerprint"), lit(num_blocks)))
        .repartition("block")
        .groupBy("block", "fingerprint")
        .agg(F.min("doc_id").alias("text_id"), first("text").alias("text"))
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        id_order = pc.sort_indices(batch["doc_id"]).to_numpy()
        fingerprint_codes = batch["fingerprint"].dictionary_encode().indices.to_numpy()
        yield batch.take(
            id_order[np.unique(fingerprint_codes[id_order], return_index=True)[1]]
        )


def _build_block_shingle_sets(
    texts: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted unique hashes, and its distinct (text index, hash index) pairs as two arrays."""
    text_indices, hashes = hash_shingles(texts["text"].combine_chunks(), width)
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    text_indices, hash_indices, _ = count_pairs(text_indices, hash_indices)
    return unique_hashes, text_indices, hash_indices


def _build_count_requests(texts: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Pack a block's shingle keys and local counts into one request row per bucket.

    The upper 32 bits of a hash select the bucket, and only the lower 32 bits are sent as the key. Shingles that
    collide on both bucket and key are counted together. Collisions can only inflate a count, and do so equally
    for every block, so all sets still share one global order.
    """
    unique_hashes, _, hash_indices = _build_block_shingle_sets(texts, width)
    bucket_ids, lengths = np.unique(
        (unique_hashes >> 32) * num_buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(texts["block"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
            "keys": to_list_array(unique_hashes.astype(np.int32), lengths),
            "counts": to_list_array(
                np.bincount(hash_indices).astype(np.int32), lengths
            ),
        }
    )


def _aggregate_shingle_counts(questions: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        pc.list_flatten(questions["keys"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(key_indices, pc.list_flatten(questions["counts"]).to_numpy())
    counts = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)[key_indices]
    lengths = pc.list_value_length(questions["keys"]).to_numpy()
    return questions.select(["block", "bucket"]).append_column(
        "counts", to_list_array(counts, lengths)
    )


def _sort_shingles_by_frequency(
    texts: pa.Table, global_counts: pa.Table, width: int, min_shared_fraction: Fraction
) -> pa.Table:
    unique_hashes, text_indices, hash_indices = _build_block_shingle_sets(texts, width)
    doc_freqs = (
        global_counts.sort_by("bucket")["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()[hash_indices]
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    shared_counts = np.bincount(text_indices[doc_freqs > 1], minlength=len(texts))
    meets_threshold = (
        shared_counts * min_shared_fraction.denominator
        >= set_sizes * min_shared_fraction.numerator
    )
    keep_mask = (doc_freqs > 1) & meets_threshold[text_indices]
    text_indices = text_indices[keep_mask]
    doc_freqs = doc_freqs[keep_mask]
    hashes = unique_hashes[hash_indices[keep_mask]].view(np.int64)

    sketches = np.zeros((len(texts), SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches, (text_indices, (hashes >> 6) % SKETCH_WORDS), 1 << (hashes & 63)
    )
    return pa.table(
        {
            "fingerprint": texts["fingerprint"],
            "text_id": texts["text_id"],
            "size": set_sizes,
            "shared": to_list_array(
                hashes[np.lexsort((hashes, doc_freqs, text_indices))],
                shared_counts * meets_threshold,
            ),
            "sketch": to_list_array(
                sketches[meets_threshold].ravel(), SKETCH_WORDS * meets_threshold
            ),
        }
    )
