"""Detect licence notices and texts in documents using the Dice coefficient over word bigrams.

Documents and templates are normalised the same way: lowercased, reduced to alphanumeric tokens, stripped of stop
words and mapped to canonical synonyms. Line breaks and comment markers therefore don't affect matching. A licence
is usually a small part of a document, so each template is scored against its best-matching passage.

A Dice coefficient of t requires set sizes within a factor of (2 - t) / t of each other. This bound prunes
templates that share too few bigrams with a document and limits the passage length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tallyline.llm.licence_templates import TEMPLATES
from tallyline.llm.words import (
    count_pairs,
    apply_text_udf,
    normalise_texts,
    split_words,
)

THRESHOLD = 0.8

# Map word variants to their canonical form. Stop words map to an empty string and are dropped.
_CANONICAL_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "noderivs": "noderivatives",
    **dict.fromkeys(["a", "an", "the", "terms", "of", "version", "v"], ""),
}
_MATCHES_TYPE = (
    "array<struct<licence: string, dice: double, first_word: long, last_word: long>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "dice": pa.float64(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
        }
    )
)


class _Match(NamedTuple):
    licence: str
    dice: float
    first_word: int
    last_word: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``licence`` and its ``dice`` score, and all ``matches``.

    ``templates`` holds (licence name, text) pairs. Each match has ``licence``, ``dice``, ``first_word`` and
    ``last_word``, where positions are zero-based indices of the text's alphanumeric tokens. Matches are ranked by
    descending score, then descending length, then name. Matches that overlap a higher-ranked one are dropped.

    Texts are scanned in full, without a shuffle. Rows with no match, including null and empty texts, get nulls
    and an empty list. Duplicate rows and rows with null ids are preserved. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _match_templates(texts, templates, threshold), _MATCHES_ARROW_TYPE
        )

    scanned = docs.select(
        "doc_id", apply_text_udf(scan_batch, _MATCHES_TYPE).alias("matches")
    )
    best_match = get("matches", 0)
    return scanned.select(
        "doc_id",
        best_match.licence.alias("licence"),
        best_match.dice.alias("dice"),
        "matches",
    )


def _match_templates(
    texts: pa.Array, templates: Sequence[tuple[str, str]], threshold: float
) -> list[list[_Match]]:
    """Return the matches for each text. Templates are prepended to the batch so both share the same bigram ids."""
    template_texts = pa.array([text for _, text in templates], texts.type)
    text_indices, bigrams, spans = _extract_bigrams(
        pa.concat_arrays([template_texts, texts])
    )
    offsets = np.searchsorted(text_indices, np.arange(len(templates) + len(texts) + 1))
    template_sets = [
        set(bigrams[offsets[i] : offsets[i + 1]].tolist())
        for i in range(len(templates))
    ]
    min_overlaps = np.array(
        [
            max(1, len(template) * threshold / (2 - threshold) - 1e-9)
            for template in template_sets
        ]
    )

    template_vocab = np.unique(bigrams[: offsets[len(templates)]])
    in_vocab = np.isin(bigrams, template_vocab)
    hit_texts, hit_bigrams, _ = count_pairs(
        text_indices[in_vocab], np.searchsorted(template_vocab, bigrams[in_vocab])
    )
    in_template = np.zeros((len(template_vocab), len(templates)), bool)
    in_template[
        hit_bigrams[hit_texts < len(templates)], hit_texts[hit_texts < len(templates)]
    ] = True

    matches = [[] for _ in range(len(texts))]
    for text_index, first, count in zip(
        *np.unique(hit_texts, return_index=True, return_counts=True)
    ):
        if text_index >= len(templates):
            text_slice = slice(offsets[text_index], offsets[text_index + 1])
            candidates = np.flatnonzero(
                in_template[hit_bigrams[first : first + count]].sum(axis=0)
                >= min_overlaps
            )
            matches[text_index - len(templates)] = _drop_overlapping_matches(
                [
                    _Match(
                        templates[i][0],
                        dice,
                        spans[text_slice][start, 0],
                        spans[text_slice][end, 1],
                    )
                    for i in candidates
                    for dice, start, end in _find_matching_passages(
                        bigrams[text_slice].tolist(), template_sets[i], threshold
                    )
                ]
            )
    return matches


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bigram id and word positions for each pair of adjacent normalised words."""
    words = split_words(normalise_texts(texts))
    variant_indices = pc.index_in(
        words.vocabulary, pa.array(_CANONICAL_WORDS, texts.type)
    )
    canonical = pc.coalesce(
        pa.array(_CANONICAL_WORDS.values(), texts.type).take(variant_indices),
        words.vocabulary,
    )
    token_indices = np.flatnonzero(pc.binary_length(canonical).to_numpy()[words.codes])
    codes = (
        canonical.dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)[words.codes[token_indices]]
    )
    text_indices = words.owners[token_indices]
    positions = token_indices - (np.cumsum(words.counts) - words.counts)[text_indices]
    left = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    return (
        text_indices[left],
        codes[left] << 32 | codes[left + 1],
        np.column_stack([positions[left], positions[left + 1]]),
    )


def _find_matching_passages(
    bigrams: list[int], template: set[int], threshold: float
) -> Iterator[tuple[float, int, int]]:
    """Yield the best passage starting at each run of template bigrams, if it meets the threshold."""
    max_length = int(len(template) * (2 - threshold) / threshold + 1e-9)
    for start, bigram in enumerate(bigrams):
        if bigram not in template or (start and bigrams[start - 1] in template):
            continue
        seen = set()
        overlap = 0
        best_dice = 0.0
        end = start
        for position in range(start, min(start + max_length, len(bigrams))):
            if bigrams[position] not in seen:
                seen.add(bigrams[position])
                overlap += bigrams[position] in template
                if (dice := 2 * overlap / (len(seen) + len(template))) > best_dice:
                    best_dice, end = dice, position
        if best_dice >= threshold:
            yield best_dice, start, end


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    selected, covered = [], set()
    for match in sorted(
        matches,
        key=lambda match: (-match.dice, match.first_word - match.last_word, match),
    ):
        positions = range(match.first_word, match.last_word + 1)
        if covered.isdisjoint(positions):
            selected.append(match)
            covered.update(positions)
    return selected
