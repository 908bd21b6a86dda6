"""Test that batched text operations match reference implementations and avoid per-word processing.

The insults and fuzzed texts are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash

from tallyline.llm import voters
from tallyline.llm.shingles import mix64, hash_shingles
from tallyline.llm.words import normalise_texts, prefilter_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "a\x0bb\x0cc\rd\x1ce\x00f\x08g\x0eh",
    "İ\u212a “ÉTÉ”\xa0x",
]


def generate_fuzz_texts(seed, count, max_word_length, alphabet="aabBÉ中\U00010400.’"):
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_word_length)))

    return [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_word() for _ in range(rng.choice([1, 4, 5, 6, 200])))
            for _ in range(count)
        ),
    ]


def normalize_text(text):
    return "".join(char.lower()[0] if char.isalnum() else " " for char in text or "")


@pytest.mark.parametrize("width", [1, 5])
@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], generate_fuzz_texts(1, 60, 20)],
    ids=["no texts", "no words", "garbled"],
)
def test_shingle_hashes_chain_xxh3_word_hashes(texts, width):
    expected = []
    for text_index, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        padded = np.array(
            [*map(xxhash.xxh3_64_intdigest, words), *[0] * width], np.uint64
        )
        for start in range(max(len(words) - width + 1, bool(words))):
            shingle_hash = np.zeros(1, np.uint64)
            for word_hash in padded[start : start + width]:
                shingle_hash = mix64(shingle_hash + word_hash)
            expected.append((text_index, shingle_hash[0]))
    assert (
        list(zip(*hash_shingles(pa.array(["left out", *texts])[1:], width))) == expected
    )


def test_only_words_over_16_bytes_are_hashed_individually(monkeypatch):
    hashed_words = []
    monkeypatch.setattr(
        xxhash, "xxh3_64_intdigest", lambda word: hashed_words.append(word) or 0
    )
    hash_shingles(pa.array([" ".join("x" * length for length in range(1, 18))]), 5)
    assert hashed_words == [b"x" * 17]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts",
    [[], [None], ["Only, ASCII"], ["É!"], generate_fuzz_texts(2, 20, 6)],
    ids=len,
)
def test_normalise_texts_lowercases_and_removes_punctuation(texts, kind):
    assert normalise_texts(pa.array(["left out", *texts], kind)[1:]).to_pylist() == [
        normalize_text(text) for text in texts
    ]


@pytest.mark.parametrize(
    "texts", [[], [None], generate_fuzz_texts(3, 2000, 9)], ids=len
)
def test_prefilter_has_no_false_negatives_on_large_batch(texts):
    exact_words = ["b", "aabaabaab", "中中中"]
    prefixes = ("abb", "ééa", "\U00010428\U00010428b")
    tokenised = [normalize_text(text).split() for text in texts]
    filtered = prefilter_words(pa.array(texts, pa.string()), exact_words, prefixes)

    def select_matches(pairs):
        return [
            (text_index, word)
            for text_index, word in pairs
            if word in exact_words or word.startswith(prefixes)
        ]

    candidates = zip(
        filtered.owners, filtered.vocabulary.take(filtered.codes).to_pylist()
    )
    assert select_matches(candidates) == select_matches(
        (text_index, word)
        for text_index, words in enumerate(tokenised)
        for word in words
    )
    assert filtered.counts.tolist() == [len(words) for words in tokenised]


def test_text_matching_no_pattern_is_scanned_once(monkeypatch):
    scan_counts = Counter()
    original_match = pc.match_substring_regex

    def match_spy(texts, pattern):
        scan_counts.update(texts.to_pylist())
        return original_match(texts, pattern)

    monkeypatch.setattr(pc, "match_substring_regex", match_spy)
    patterns = {**voters.PATTERNS, "shouting": "^[A-Z]{4}|!!$"}
    texts = [
        "kind words",
        None,
        "SHUT UP, you idiot",
        "",
        "well, sh*t!!",
        "I will hurt you",
    ]
    vote_masks = (
        voters.LabellingFunctions({}, patterns).ballots(pa.array(texts)).to_pylist()
    )
    indexed_patterns = list(enumerate(patterns.values(), start=2))
    assert vote_masks == [
        sum(
            1 << bit
            for bit, pattern in indexed_patterns
            if re.search(pattern, text or "")
        )
        for text in texts
    ]
    assert scan_counts["kind words"] == 1


@pytest.mark.parametrize("parts", [1, 2])
def test_each_text_counts_once_per_word_and_at_most_twice_per_stem(spark, parts):
    rows = [
        (text, i % 5 / 4)
        for i, text in enumerate(generate_fuzz_texts(4, 40, 10, "aaaaabÉ"))
    ]
    # Leading or trailing whitespace produces an empty term with zero counts.
    expected = {"": np.zeros(2)}
    for text, toxic in rows:
        words = set(normalize_text(text).split())
        stems = [
            f"{word[:length]}*"
            for word in words
            for length in range(3, 8)
            if len(word) >= length
        ]
        for term, count in Counter([*words, *stems]).items():
            expected[term] = expected.get(term, 0) + min(count, 2) * np.array(
                [toxic, 1 - toxic]
            )
    chunks = [
        spark.createDataFrame(rows[offset::parts], "text string, toxic double")
        for offset in range(parts)
    ]
    assert sorted(voters._count_terms(chunks).collect()) == sorted(
        (term, *counts) for term, counts in expected.items()
    )
