"""Vectorised 64-bit XXH3 hashing of words.

Nearly all words are at most 16 bytes long. For those, XXH3 reduces to a few arithmetic operations, vectorised here
with NumPy. Longer words fall back to the ``xxhash`` package. All hashes match that package's output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tallyline.llm.words import WordSpans, read_uint64_le

_LOW_32_MASK = 0xFFFFFFFF


def word_hashes(words: WordSpans) -> np.ndarray:
    """Return the hash of each word, matching ``xxhash.xxh3_64_intdigest``."""
    sizes = words.sizes
    hashes = np.empty(len(sizes), np.uint64)
    for min_size, max_size, hash_fn in (
        (1, 3, _hash_len_1_to_3),
        (4, 8, _hash_len_4_to_8),
        (9, 16, _hash_len_9_to_16),
    ):
        indices = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        hashes[indices] = hash_fn(
            words.content, words.starts[indices], sizes[indices].view(np.uint64)
        )
    indices = np.flatnonzero(sizes > 16)
    long_words = (
        words.strings(indices).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes[indices] = np.fromiter(map(xxhash.xxh3_64_intdigest, long_words), np.uint64)
    return hashes


def _hash_len_1_to_3(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    word = read_uint64_le(content, starts)
    first = word & 255
    middle = word >> 8 * (sizes >> 1) & 255
    last = word >> 8 * (sizes - 1) & 255
    acc = (middle << 24 | first << 16 | sizes << 8 | last) ^ 0x87275A9B
    acc *= 0xC2B2AE3D27D4EB4F
    acc ^= acc >> 29
    acc *= 0x165667B19E3779F9
    return acc ^ acc >> 32


def _hash_len_4_to_8(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    word = read_uint64_le(content, starts)
    acc = (word << 32 | word >> 8 * (sizes - 4) & _LOW_32_MASK) ^ 0xC73AB174C5ECD5A2
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + sizes
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _hash_len_9_to_16(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    input_low = read_uint64_le(content, starts) ^ 0x6782737BEA4239B9
    input_high = (
        read_uint64_le(content, starts + sizes.view(np.int64) - 8) ^ 0xAF56BC3B0996523A
    )
    acc = (
        sizes
        + input_low.byteswap()
        + input_high
        + (input_low * input_high ^ _multiply_high_64(input_low, input_high))
    )
    acc ^= acc >> 37
    acc *= 0x165667919E3779F9
    return acc ^ acc >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each element-wise 128-bit product."""
    left_low = left & _LOW_32_MASK
    left_high = left >> 32
    right_low = right & _LOW_32_MASK
    right_high = right >> 32
    cross_term = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross_term >> 32)
        + (left_low * right_high + (cross_term & _LOW_32_MASK) >> 32)
    )
