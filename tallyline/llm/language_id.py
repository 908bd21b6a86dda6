"""Language identification for web pages, combining text, markup, URL and host evidence with Bayes' rule.

    P(language | page) ∝ P(text | language) · P(declared language | language) · P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards public suffix, and suffix towards the
crawl-wide distribution and the TLD's primary language. Priors and markup reliability are estimated from the page
texts with grouped sums. Each level uses leave-one-out counts, so no page contributes to its own prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyline.llm.frames import let, salted_left_join, materialize
from tallyline.llm.urls import extract_host
from tallyline.llm.words import (
    to_list_array,
    apply_text_udf,
    normalise_texts,
    iter_text_slices,
)

# Country-code TLDs, keyed by their primary language.
LANGUAGE_TLDS = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_NGRAM_BYTES = 3
_HASH_BITS = 16
_UNSEEN_PROBABILITY = 0.01
_TLD_LANGUAGE_PRIOR = 0.7
_DECLARED_LANGUAGE_PRIOR = 0.9

_DECLARED_LANGUAGE_PATTERN = (
    r"(?i)<(?:html\b[^<>]*?[\s:]lang|meta\b[^<>]*?content-language[^<>]*?\scontent)"
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_TAG_NAME_END = r"(?=[\s/>])"
_HTML_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = (
    rf"(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}[^<>]*+>|\z)"
)
# Stop searching for a closing tag at the next tag with the same name, so unclosed elements can't consume a later
# element's closing tag or each trigger a full page scan. Closed elements nested one level deep are skipped.
_ELEMENT_CONTENT = rf"[^<]++|<(?!/?\2{_TAG_NAME_END})"
_CLOSING_TAG = rf"</\2{_TAG_NAME_END}[^<>]*+>"
_BOILERPLATE_ELEMENT = rf"(nav|aside|footer){_TAG_NAME_END}(?:{_ELEMENT_CONTENT}|<\2(?:{_ELEMENT_CONTENT})*+{_CLOSING_TAG})*+{_CLOSING_TAG}"
_MARKUP_PATTERN = rf"(?is)<(?:{_HTML_COMMENT}|{_SCRIPT_OR_STYLE}|{_BOILERPLATE_ELEMENT}|[a-z/!?][^<>]*+>)|&#?\w++;"
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*+)"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams, stored as ``log_chances[language, bucket]`` with languages sorted."""

    languages: Sequence[str]
    log_chances: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return one log-likelihood per language, divided by three because each byte occurs in three trigrams."""
        log_probs = self.log_chances

        def score_batch(texts: pa.Array) -> pa.Array:
            text_indices, buckets = _hash_trigrams(texts)
            sums = np.column_stack(
                [
                    np.bincount(text_indices, table[buckets], len(texts))
                    for table in log_probs
                ]
            )
            return to_list_array(
                sums.ravel() / _NGRAM_BYTES, np.full(len(texts), len(log_probs))
            )

        return apply_text_udf(score_batch, "array<double>", text)


def fit_text_model(docs: DataFrame, max_languages: int = 200) -> TextModel:
    """Fit the trigram model on all rows with non-null ``text`` and ``lang``. Raise if ``max_languages`` is exceeded."""
    labelled = docs.select(
        make_valid_utf8("text").alias("text"), lower("lang").alias("lang")
    ).dropna()
    counts = labelled.mapInArrow(_count_trigrams, "lang string, slot long, count long")
    counts = materialize(
        counts.groupBy("lang", "slot").agg(F.sum("count").alias("count")), "trigrams"
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    freqs = np.zeros((len(languages), 1 << _HASH_BITS))
    counts_table = counts.toArrow()
    language_indices = pc.index_in(
        counts_table["lang"], pa.array(languages, counts_table["lang"].type)
    )
    freqs[language_indices.to_numpy(), counts_table["slot"].to_numpy()] = counts_table[
        "count"
    ].to_numpy()
    probs = (1 - _UNSEEN_PROBABILITY) * freqs / freqs.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_PROBABILITY / freqs.shape[1]
    return TextModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Return ``page_id``, ``language``, ``probability``, ``text_language``, ``declared`` and ``host`` for each row.

    ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of pages. Pages are scored in full
    after stripping scripts, styles, menus and footers. An unclosed menu or footer is treated as body text.

    Missing evidence is neutral: a null or wordless page has a null ``text_language`` and is classified from the
    remaining evidence, a declared language unknown to the model is ignored, and a page without a host gets the
    crawl-wide prior. Ties are broken alphabetically, and a model with no languages gives null predictions.
    Duplicate rows are all counted and preserved. Other columns are not read.
    """
    declared = nullif(
        lower(regexp_extract("html", _DECLARED_LANGUAGE_PATTERN, 1)), lit("")
    )
    host = regexp_replace(extract_host("url"), r"^.*@|\.?(:\d*)?$", "")
    parsed = pages.select(
        "page_id", declared.alias("declared"), host.alias("host"), "html"
    )
    if not model.languages:
        prediction_types = {
            "language": "string",
            "probability": "double",
            "text_language": "string",
        }
        null_columns = (
            lit(None).cast(dtype).alias(name)
            for name, dtype in prediction_types.items()
        )
        return parsed.select("page_id", *null_columns, "declared", "host")

    parsed = parsed.withColumn(
        "text", model.log_likelihoods(regexp_replace("html", _MARKUP_PATTERN, " "))
    ).drop("html")
    has_words = array_min("text") < 0
    text_probs = when(has_words, _softmax(col("text"))).otherwise(
        array_repeat(lit(0.0), len(model.languages))
    )
    evidence = materialize(parsed.withColumn("own", text_probs), "language-evidence")

    host_priors = _estimate_host_priors(evidence, model.languages, smoothing)
    markup = _estimate_markup_likelihoods(evidence, model.languages, smoothing)
    joined = salted_left_join(evidence, host_priors, "host", "page_id").join(
        broadcast(markup), "declared", "left"
    )
    prior = _smooth_counts(_subtract_counts("pages", "own"), col("prior"), smoothing)
    prior = when(col("host") == "", col("prior")).otherwise(prior)
    markup_likelihoods = coalesce(
        "by_markup", array_repeat(lit(1.0), len(model.languages))
    )
    metadata_scores = zip_with(
        prior, markup_likelihoods, lambda p_host, p_markup: log(p_host * p_markup)
    )
    posterior = let(
        zip_with("text", metadata_scores, lambda text, metadata: text + metadata),
        _softmax,
    )

    def select_top_language(scores: str) -> Column:
        return element_at(
            lit(list(model.languages)),
            array_position(scores, array_max(scores)).cast("int"),
        )

    return joined.withColumn("posterior", posterior).select(
        "page_id",
        select_top_language("posterior").alias("language"),
        array_max("posterior").alias("probability"),
        when(has_words, select_top_language("text")).alias("text_language"),
        "declared",
        "host",
    )


def _estimate_host_priors(
    evidence: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Return each ``host`` with its per-language counts (``pages``) and a ``prior`` estimated from all other hosts."""
    hosts = evidence.groupBy("host").agg(
        _elementwise_sum("own", languages).alias("pages")
    )
    hosts = hosts.withColumn(
        "domain",
        regexp_extract("host", rf"(?:^|\.)((?:[^.]*+\.)?{_PUBLIC_SUFFIX_PATTERN})$", 1),
    )
    hosts = materialize(
        hosts.withColumn(
            "suffix",
            regexp_extract("domain", rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})$", 1),
        ),
        "hosts",
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        _elementwise_sum("pages", languages).alias("pages")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _elementwise_sum("pages", languages).alias("pages")
    )

    totals = lit(hosts.agg(_elementwise_sum("pages", languages)).first()[0])
    crawl_prior = _smooth_counts(
        _subtract_counts(totals, "pages"),
        array_repeat(lit(1 / len(languages)), len(languages)),
        smoothing,
    )
    tld = substring_index("suffix", ".", -1)
    is_tld_language = array(
        *(
            tld.isin(LANGUAGE_TLDS.get(language, [])).cast("double")
            for language in languages
        )
    )
    level = suffixes.withColumn(
        "prior",
        _smooth_counts(is_tld_language, crawl_prior, 1 / _TLD_LANGUAGE_PRIOR - 1),
    )

    for children, parent_key, child_key in (
        (domains, "suffix", "domain"),
        (hosts, "domain", "host"),
    ):
        parents = level.select(parent_key, col("pages").alias("pages_above"), "prior")
        level = salted_left_join(children, parents, parent_key, child_key)
        level = level.withColumn(
            "prior",
            _smooth_counts(
                _subtract_counts("pages_above", "pages"), col("prior"), smoothing
            ),
        )
    return level.select("host", "pages", "prior")


def _estimate_markup_likelihoods(
    evidence: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Estimate P(declared | language) as the ``by_markup`` array for each known ``declared`` language."""
    declared_pages = evidence.filter(col("declared").isin(list(languages)))
    counts = materialize(
        declared_pages.groupBy("declared").agg(
            _elementwise_sum("own", languages).alias("pages")
        ),
        "declared-languages",
    )
    totals = lit(counts.agg(_elementwise_sum("pages", languages)).first()[0])

    def estimate_likelihood(language: Column, index: Column) -> Column:
        prior = (language == col("declared")).cast("int") * _DECLARED_LANGUAGE_PRIOR + (
            1 - _DECLARED_LANGUAGE_PRIOR
        ) / len(languages)
        return (get("pages", index) + smoothing * prior) / (
            get(totals, index) + smoothing
        )

    return counts.select(
        "declared",
        transform(lit(list(languages)), estimate_likelihood).alias("by_markup"),
    )


def _elementwise_sum(column: str, languages: Sequence[str]) -> Column:
    return array(
        *(coalesce(F.sum(get(column, i)), lit(0.0)) for i in range(len(languages)))
    )


def _subtract_counts(totals: Column | str, counts: str) -> Column:
    return zip_with(
        totals, counts, lambda total, count: greatest(total - count, lit(0.0))
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalise(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        ),
    )


def _smooth_counts(counts: Column, prior: Column, weight: float) -> Column:
    return _normalise(
        zip_with(counts, prior, lambda count, prob: count + weight * prob)
    )


def _softmax(scores: Column) -> Column:
    return _normalise(
        let(
            array_max(scores),
            lambda max_score: transform(scores, lambda x: exp(x - max_score)),
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centred on each byte of each word."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(
        space, normalise_texts(texts), space, pa.scalar("", texts.type)
    )
    lengths = pc.binary_length(padded).to_numpy()
    content = np.frombuffer(padded.buffers()[2], np.uint8, lengths.sum()).astype(
        np.uint32
    )
    in_word = content[1:-1] != ord(" ")
    trigrams = (content[:-2] << 16 | content[1:-1] << 8 | content[2:])[in_word]
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[1:-1][
        in_word
    ]
    return text_indices, trigrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = sum(
                np.bincount(_hash_trigrams(texts[chunk])[1], minlength=1 << _HASH_BITS)
                for chunk in iter_text_slices(texts)
            )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "slot": buckets,
                    "count": counts[buckets],
                }
            )
