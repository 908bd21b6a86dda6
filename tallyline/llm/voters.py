"""Lexicon and regex labelling functions for toxicity, and lexicon learning from labelled examples.

A term is either a lowercase word or a stem such as ``idiot*``, which matches every word with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    try_divide,
    when,
)

from tallyline.llm.frames import materialize
from tallyline.llm.words import (
    TokenizedTexts,
    count_pairs,
    normalise_texts,
    prefilter_words,
    iter_text_slices,
    split_words,
)

# Common abusive English terms, by category.
ENGLISH_LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* dimwit* halfwit* dumbass* jackass* jerk loser losers clown".split(),
    "contempt": "stupid* pathetic worthless disgusting despicable repulsive brainless vile".split(),
    "dehumanising": "scum* trash vermin filth lowlife* subhuman subhumans degenerates".split(),
    "profanity": "fuck* motherfucker shit shitty bullshit asshole* bitch* bastard* cunt* dickhead whore* slut*".split(),
}
# RE2 patterns for abusive phrases and obfuscated spellings, matched against the raw text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:an? |such an? |so )?(?:idiot|moron|stupid|dumb|ugly|useless|fool)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
}

_STEM_LENGTHS = range(3, 8)
_MAX_LABELLING_FUNCTIONS = 20
_DENSITY_THRESHOLD = 0.005
_MAX_COUNT_PER_TEXT = 2


class TermAssociation(NamedTuple):
    """A term's association with toxic texts: its ``odds`` ratio, and ``evidence`` where 1 is just significant."""

    term: str
    odds: float
    evidence: float


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and per pattern, each of which votes "toxic" or abstains.

    Two more functions use all lexicons combined: ``repeated`` votes when at least two distinct words match, and
    ``dense`` when more than 0.5% of the words match.
    """

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > _MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"every combination of votes is counted, so {_MAX_LABELLING_FUNCTIONS} voters is the limit"
            )

    @property
    def names(self) -> list[str]:
        """The labelling function names, in bit order."""
        return [*self.lexicons, "repeated", "dense", *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms of all lexicons."""
        return sorted(set().union(*self.lexicons.values()))

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return a vote bitmask for each text, with one bit per labelling function."""
        terms = self.terms
        words = extract_candidate_words(texts, terms)
        word_indices, term_indices = find_term_matches(words, terms)

        def count_per_text(text_ids: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, minlength=len(texts))

        votes = [
            count_per_text(
                words.owners[word_indices[is_in_lexicon(terms, lexicon)[term_indices]]]
            )
            > 0
            for lexicon in self.lexicons.values()
        ]
        matches = np.unique(word_indices)
        votes.append(
            count_per_text(count_pairs(words.owners[matches], words.codes[matches])[0])
            > 1
        )
        votes.append(
            count_per_text(words.owners[matches]) > _DENSITY_THRESHOLD * words.counts
        )
        votes.extend(_match_patterns(texts, list(self.patterns.values())))
        return pa.array(
            sum(vote.astype(np.int32) << bit for bit, vote in enumerate(votes))
        )


def is_in_lexicon(terms: Sequence[str], lexicon: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the ``terms`` that are in the lexicon."""
    return pc.is_in(
        pa.array(terms, pa.string()), pa.array(lexicon, pa.string())
    ).to_numpy(zero_copy_only=False)


def extract_candidate_words(texts: pa.Array, terms: Sequence[str]) -> TokenizedTexts:
    """Return the words that may match one of ``terms``, with the total word count of each text."""
    stems = [term[:-1] for term in terms if term.endswith("*")]
    return prefilter_words(
        texts, [term for term in terms if not term.endswith("*")], stems
    )


def find_term_matches(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``words`` and into ``terms`` of every word-term match."""
    term_array = pa.array(terms, words.vocabulary.type)
    vocab_matches = np.column_stack(
        [
            pc.index_in(form, term_array).fill_null(-1).to_numpy()
            for form in _iter_word_forms(words.vocabulary)
        ]
    )
    word_indices = np.flatnonzero((vocab_matches >= 0).any(axis=1)[words.codes])
    term_indices = vocab_matches[words.codes[word_indices]]
    return (
        word_indices[np.nonzero(term_indices >= 0)[0]],
        term_indices[term_indices >= 0],
    )


def find_associated_terms(
    parts: Sequence[DataFrame], least_odds: float, least_evidence: float, limit: int
) -> list[TermAssociation]:
    """Return the top ``limit`` toxicity-associated terms by evidence, from rows of ``text`` and ``toxic`` in [0, 1].

    Evidence is the log-likelihood ratio against the overall toxic rate, divided by the log of the number of terms
    tested. Each text contributes at most two counts per term, so a single long text can't dominate a lexicon.

    The ``parts`` are counted sequentially, so local disk holds shuffle data for only one at a time. Terms are
    scored on their combined counts across all parts.
    """
    counts = _count_terms(parts)
    num_terms, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []
    toxic, clean = col("toxic"), col("clean")

    def compute_llr(count: Column, class_total: float) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    scored = counts.select(
        "term",
        coalesce(
            try_divide(toxic * total_clean, clean * total_toxic), lit(math.inf)
        ).alias("odds"),
        F.round(
            (compute_llr(toxic, total_toxic) + compute_llr(clean, total_clean))
            / math.log(num_terms + 1),
            6,
        ).alias("evidence"),
    )
    associations = scored.filter(
        (col("odds") >= least_odds) & (col("evidence") >= least_evidence)
    )
    return [
        TermAssociation(*row)
        for row in associations.orderBy(desc("evidence"), "term").take(limit)
    ]


def learn_lexicons(examples: DataFrame, limit: int) -> dict[str, list[str]]:
    """Learn ``sure`` and ``likely`` word and stem lexicons, in any language, from rows of ``text`` and ``toxic``."""
    lexicons = {
        f"{confidence}_{kind}": []
        for confidence in ("sure", "likely")
        for kind in ("words", "stems")
    }
    for term, odds, evidence in find_associated_terms(
        [examples], least_odds=40, least_evidence=0.75, limit=limit
    ):
        confidence = "sure" if odds >= 60 and evidence >= 1.2 else "likely"
        lexicons[f"{confidence}_{'stems' if term.endswith('*') else 'words'}"].append(
            term
        )
    return lexicons


def _match_patterns(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a mask of matching texts for each pattern. A single combined regex filters out most texts first."""
    matches = np.zeros((len(patterns), len(texts)), bool)
    matches_any = pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in patterns)
    )
    candidate_indices = pc.indices_nonzero(matches_any).to_numpy()
    candidates = texts.take(candidate_indices)
    for mask, pattern in zip(matches, patterns):
        mask[candidate_indices] = pc.match_substring_regex(
            candidates, pattern
        ).to_numpy(zero_copy_only=False)
    return matches


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, with null where a word is too short."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        yield _extract_stems(vocabulary, length)


def _extract_stems(vocabulary: pa.Array, length: int) -> pa.Array:
    stems = pc.utf8_rpad(
        pc.utf8_slice_codeunits(vocabulary, 0, length), length + 1, "*"
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None)


def _count_terms(parts: Sequence[DataFrame]) -> DataFrame:
    """Return ``term`` with its ``toxic`` and ``clean`` counts for every word and stem in ``parts``.

    A stem's count is the sum of its words' counts, minus any excess over the per-text cap. This lets stems be
    extracted once per distinct word in the corpus instead of once per occurrence.
    """
    weighted = (part.select("text", col("toxic").cast("double")) for part in parts)
    partial_counts = (
        part.mapInArrow(_count_words, "term string, toxic double, clean double")
        for part in weighted
    )
    totals, *other_totals = (
        materialize(_sum_counts_by_term(part), "words") for part in partial_counts
    )
    if other_totals:
        totals = materialize(
            _sum_counts_by_term(reduce(DataFrame.unionByName, other_totals, totals)),
            "words",
        )
    term = col("term")
    words = totals.filter(~term.endswith("*"))
    stem_corrections = totals.filter(term.endswith("*"))
    length = explode(lit(list(_STEM_LENGTHS)))
    prefixes = words.withColumns({"letters": F.length(term), "length": length}).filter(
        "length <= letters"
    )
    stems = prefixes.select(
        concat(left(term, "length"), lit("*")).alias("term"), "toxic", "clean"
    )
    return words.unionByName(
        materialize(_sum_counts_by_term(stems.unionByName(stem_corrections)), "stems")
    )


def _sum_counts_by_term(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts, plus negative corrections for stems that exceed the per-text cap.

    A stem can exceed the cap in a text only if its shorter prefixes do, so each length has fewer words to check.
    """
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        words = split_words(normalise_texts(chunk["text"]))
        toxic = chunk["toxic"].to_numpy()
        vocabulary = words.vocabulary
        text_ids, codes, _ = count_pairs(words.owners, words.codes)
        yield _build_term_count_batch(vocabulary, codes, toxic[text_ids], 1)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            stem_codes = stems.indices.to_numpy()
            codes = _sort_codes_by_stem(text_ids, codes, stem_codes)
            group_keys = text_ids << 32 | stem_codes[codes]
            excess_indices = np.flatnonzero(
                group_keys[_MAX_COUNT_PER_TEXT:] == group_keys[:-_MAX_COUNT_PER_TEXT]
            )
            if not len(excess_indices):
                break
            excess_stems, excess_codes = _compact_vocabulary(
                stems.dictionary, stem_codes[codes[excess_indices]]
            )
            yield _build_term_count_batch(
                _extract_stems(excess_stems, length),
                excess_codes,
                toxic[text_ids[excess_indices]],
                -1,
            )
            candidates = _distinct(
                excess_indices + np.arange(_MAX_COUNT_PER_TEXT + 1)[:, None], len(codes)
            )
            text_ids, (vocabulary, codes) = text_ids[candidates], _compact_vocabulary(
                vocabulary, codes[candidates]
            )


def _sort_codes_by_stem(
    text_ids: np.ndarray, codes: np.ndarray, stem_codes: np.ndarray
) -> np.ndarray:
    """Sort ``codes`` by stem within each text. ``text_ids`` must be in ascending order."""
    order = (
        np.sort(stem_codes.astype(np.int64) << 32 | np.arange(len(stem_codes)))
        & 0xFFFFFFFF
    )
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return order[np.sort(text_ids << 32 | ranks[codes]) & 0xFFFFFFFF]


def _compact_vocabulary(
    vocabulary: pa.Array, codes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary entries referenced by ``codes``, and the codes remapped to those entries."""
    used_codes = _distinct(codes, len(vocabulary))
    code_map = np.empty(len(vocabulary), np.int64)
    code_map[used_codes] = np.arange(len(used_codes))
    return vocabulary.take(used_codes), code_map[codes]


def _distinct(values: np.ndarray, upper_bound: int) -> np.ndarray:
    seen = np.zeros(upper_bound, bool)
    seen[values] = True
    return np.flatnonzero(seen)


def _build_term_count_batch(
    terms: pa.Array, term_indices: np.ndarray, toxic: np.ndarray, sign: int
) -> pa.RecordBatch:
    totals = {
        name: sign * np.bincount(term_indices, weights, len(terms)).astype(float)
        for name, weights in {"toxic": toxic, "clean": 1 - toxic}.items()
    }
    return pa.record_batch({"term": terms, **totals})
