"""URL filtering based on the likelihood ratio between blocked and allowed URLs.

Each class has a character-level variable-order Markov model. A character is predicted from the longest sufficiently
frequent context, interpolated with the shorter ones by Witten-Bell smoothing. A URL's score is its mean
log-likelihood ratio per character, calibrated into a probability on held-out URLs.

The full URL is used, lowercased, with the scheme removed and all digits mapped to 0. A null URL is treated as empty.
Training examples are deduplicated. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    get,
    greatest,
    instr,
    lit,
    log,
    lower,
    map_from_entries,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    var_pop,
    when,
    zip_with,
)

from tallyline.functions.sampling import uniform_random
from tallyline.llm.frames import salted_left_join, materialize
from tallyline.llm.urls import Rule, longest_matching_rule, extract_host, extract_path

# Symbol ids start at 1: these characters, then an out-of-alphabet symbol, then the URL start/end marker.
_ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%:~+"
_OTHER = len(_ALPHABET) + 1
_EDGE = len(_ALPHABET) + 2
# A context is encoded as an integer with its latest symbol as the lowest digit, so modulo gives its backoff contexts.
_BASE = _EDGE + 1
_MAX_ORDER = 11
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class UrlModel:
    """Next-symbol log-likelihood ``ratios`` for each ``context``, with the calibration slope and intercept.

    Contexts ``seen`` more than ``rare_count`` times are broadcast. Rare contexts are looked up with a shuffle join.
    """

    contexts: DataFrame
    order: int
    rare_count: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return each distinct ``url`` with its mean ``log_ratio`` and its ``block_probability``."""
        # Group transitions by digest. Grouping by the URL itself would be quadratic in its length.
        distinct_urls = (
            urls.select(_url_or_empty())
            .withColumn("digest", sha2("url", 256))
            .dropDuplicates(["digest"])
        )
        means = (
            self._rated(_explode_transitions(distinct_urls, self.order))
            .groupBy("digest")
            .agg(avg("ratio").alias("log_ratio"))
        )
        scored = distinct_urls.join(means, "digest").drop("digest")
        return scored.withColumn(
            "block_probability",
            1 / (1 + exp(-self.intercept - self.slope * scored.log_ratio)),
        )

    def _rated(self, transitions: DataFrame) -> DataFrame:
        """Return each transition's ``digest`` and the ``ratio`` from its longest context suffix in the model."""
        frequent = self.contexts.filter(col("seen") > self.rare_count).select(
            "context", "ratios"
        )
        for length in range(self.order + 1):
            lookup = broadcast(frequent.toDF(f"context_{length}", f"ratios_{length}"))
            transitions = transitions.join(
                lookup,
                col("context") % _BASE**length == col(f"context_{length}"),
                "left",
            )
        longest_match = coalesce(
            *(f"ratios_{length}" for length in range(self.order, -1, -1))
        )
        ratio = coalesce(element_at(longest_match, col("symbol")), lit(0.0)).alias(
            "ratio"
        )
        if not self.rare_count:
            return transitions.select("digest", ratio)

        # A suffix occurs at least as often as any longer one, so a rare match is always longer than a frequent match.
        is_full_match = col(f"context_{self.order}").isNotNull()
        unresolved = transitions.filter(~is_full_match).select(
            "digest", struct("context", "symbol").alias("step"), ratio
        )
        rare = self.contexts.filter(col("seen") <= self.rare_count).select(
            col("context").alias("form"), "ratios"
        )
        rare_ratios = (
            unresolved.select("step.*")
            .distinct()
            .withColumn("form", explode(_backoff_contexts(self.order)))
            .join(
                broadcast(frequent.select(col("context").alias("form"))),
                "form",
                "left_anti",
            )
            .join(rare.hint("merge"), "form")
            .groupBy(struct("context", "symbol").alias("step"))
            .agg(
                max_by(element_at("ratios", col("symbol")), "form").alias("rare_ratio")
            )
        )
        unresolved = salted_left_join(unresolved, rare_ratios, "step", "digest").select(
            "digest", coalesce("rare_ratio", "ratio")
        )
        return (
            transitions.filter(is_full_match).select("digest", ratio).union(unresolved)
        )


def fit_url_model(
    examples: DataFrame, order: int = 5, min_count: int = 4, max_broadcast: int = 50_000
) -> UrlModel:
    """Fit a model on rows of ``url`` and boolean ``blocked``, using 80% for counts and 20% for calibration.

    Contexts have up to ``order`` symbols. Those seen at least ``min_count`` times are kept, and the rest back off to
    shorter contexts. At most ``max_broadcast`` contexts are broadcast, at about 400 bytes each; this limit does not
    affect scores. Rows with a null ``blocked`` are skipped. Unless the held-out set contains both classes, scores
    are ignored and every URL gets the smoothed fraction of blocked examples, or 0.5 if there are no examples.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}, not {order}")
    examples = materialize(
        examples.select(_url_or_empty(), "blocked").dropna().distinct(), "url-examples"
    )
    is_held_out = uniform_random(key="url") < _CALIBRATION_FRACTION
    counts = _count_contexts(examples.filter(~is_held_out), order)
    contexts = materialize(
        counts.filter((col("seen") >= min_count) | (col("context") == 0)),
        "url-contexts",
    )
    rare_count = _find_broadcast_cutoff(contexts, max_broadcast)
    model = UrlModel(
        materialize(_compute_smoothed_ratios(contexts, order, rare_count), "url-model"),
        order,
        rare_count,
    )
    return _calibrate(
        model, examples.join(model.score(examples.filter(is_held_out)), "url", "left")
    )


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` per row.

    The longest matching rule determines the verdict. URLs that match a rule train the model, which blocks an
    unmatched URL only if its probability is strictly above ``threshold``. Empty input produces an empty result.
    """
    urls = pages.select(
        "page_id",
        _url_or_empty(),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    urls = materialize(
        urls.withColumn("rule", longest_matching_rule(rules, col("host"), col("path"))),
        "urls",
    )
    model = fit_url_model(
        urls.select("url", (col("rule.verdict") == "block").alias("blocked"))
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return salted_left_join(urls, model.score(urls), "url", "page_id").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def _url_or_empty() -> Column:
    return coalesce("url", lit("")).alias("url")


def _explode_transitions(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into one row per ``symbol``, including the end marker, with its preceding ``context``."""
    normalised = translate(
        regexp_replace(lower("url"), r"^[a-z]*://", ""), "123456789", "0" * 9
    )
    chars = regexp_extract_all(normalised, lit("(?s)."), 0)
    symbols = transform(chars, lambda char: instr(concat(lit(_ALPHABET), char), char))
    padded = urls.withColumn(
        "symbols", concat(array_repeat(lit(_EDGE), order), symbols, lit([_EDGE]))
    )
    transitions = padded.withColumn(
        "at", explode(sequence(lit(order), size("symbols") - 1))
    )
    shifted_symbols = (
        get("symbols", col("at") - lag - 1).cast("long") * _BASE**lag
        for lag in range(order)
    )
    context = sum(shifted_symbols, lit(0).cast("long"))
    return transitions.select(
        *urls.columns, context.alias("context"), get("symbols", "at").alias("symbol")
    )


def _count_contexts(examples: DataFrame, order: int) -> DataFrame:
    """Count the next symbols in ``allowed`` and ``blocked`` URLs for every context of up to ``order`` symbols."""
    class_filters = {"allowed": ~col("blocked"), "blocked": col("blocked")}
    grouped_transitions = _explode_transitions(examples, order).groupBy(
        "context", "symbol"
    )
    counts = (
        grouped_transitions.agg(
            *(
                count_if(condition).alias(label)
                for label, condition in class_filters.items()
            )
        )
        .withColumn("context", explode(_backoff_contexts(order)))
        .groupBy("context", "symbol")
        .agg(*(F.sum(label).alias(label) for label in class_filters))
        .groupBy("context")
        .agg(
            F.sum(col("allowed") + col("blocked")).alias("seen"),
            map_from_entries(
                collect_list(struct("symbol", struct(*class_filters)))
            ).alias("next"),
        )
    )

    def to_dense_counts(label: str) -> Column:
        symbols = sequence(lit(1), lit(_EDGE))
        return transform(
            symbols,
            lambda symbol: coalesce(try_element_at("next", symbol)[label], lit(0)),
        )

    return counts.select(
        "context",
        "seen",
        *(to_dense_counts(label).alias(label) for label in class_filters),
    )


def _backoff_contexts(order: int) -> Column:
    return array_distinct(
        array(*(col("context") % _BASE**length for length in range(order + 1)))
    )


def _find_broadcast_cutoff(contexts: DataFrame, max_broadcast: int) -> int:
    """Return the lowest frequency that at most ``max_broadcast`` contexts exceed, or 0 if all can be broadcast."""
    running_total = 0
    for frequency, num_contexts in (
        contexts.groupBy("seen").count().orderBy(desc("seen")).take(max_broadcast + 1)
    ):
        running_total += num_contexts
        if running_total > max_broadcast:
            return frequency
    return 0


def _compute_smoothed_ratios(
    contexts: DataFrame, order: int, rare_count: int
) -> DataFrame:
    """Compute each context's next-symbol log-likelihood ratios with Witten-Bell smoothing.

    The weight of the lower-order distribution grows with the number of distinct symbols that follow the context.
    """

    def summarise_counts(label: str) -> Column:
        total = aggregate(label, lit(0.0), lambda acc, count: acc + count)
        num_distinct = greatest(size(array_remove(label, lit(0).cast("long"))), lit(1))
        return struct(
            col(label).alias("counts"),
            total.alias("total"),
            num_distinct.alias("variety"),
        ).alias(label)

    def interpolate(backoff_probs: Column, stats: Column) -> Column:
        return zip_with(
            stats.counts,
            backoff_probs,
            lambda count, prob: (count + stats.variety * prob)
            / (stats.total + stats.variety),
        )

    def compute_probs(label: str) -> Column:
        return aggregate(
            col("forms")[label], array_repeat(lit(1 / _EDGE), _EDGE), interpolate
        )

    context_stats = struct(
        col("context").alias("form"),
        summarise_counts("allowed"),
        summarise_counts("blocked"),
    )
    frequent = contexts.filter(col("seen") > rare_count).select(
        col("context").alias("form"), context_stats.alias("frequent")
    )
    suffixes = contexts.select(
        "context", "seen", explode(_backoff_contexts(order)).alias("form")
    )
    if rare_count:
        # Nearly all contexts share the shortest suffixes, so keep frequent ones out of the shuffle join to avoid skew.
        rare = contexts.filter(col("seen") <= rare_count).select(
            col("context").alias("form"), context_stats.alias("rare")
        )
        frequent_keys = broadcast(frequent.select("form"))
        rare_suffixes = suffixes.join(frequent_keys, "form", "left_anti").join(
            rare.hint("merge"), "form"
        )
        suffixes = suffixes.join(frequent_keys, "form", "left_semi").unionByName(
            rare_suffixes, allowMissingColumns=True
        )
    suffix_stats = coalesce("frequent", "rare") if rare_count else col("frequent")
    backoff_chains = (
        suffixes.repartition("context")
        .join(broadcast(frequent), "form", "left")
        .groupBy("context", "seen")
        .agg(sort_array(collect_list(suffix_stats)).alias("forms"))
    )
    ratios = zip_with(
        compute_probs("blocked"),
        compute_probs("allowed"),
        lambda blocked, allowed: log(blocked / allowed),
    )
    return backoff_chains.select("context", "seen", ratios.alias("ratios"))


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit the log-odds slope and intercept to the held-out ``log_ratio``, assuming two equal-variance Gaussians."""
    ratio = col("log_ratio")
    summary = examples.groupBy("blocked").agg(
        F.count("*").alias("examples"),
        F.count(ratio).alias("scored"),
        avg(ratio).alias("mean"),
        var_pop(ratio).alias("variance"),
    )
    class_stats = {row.blocked: row for row in summary.collect()}
    class_sizes = {
        blocked: class_stats[blocked].examples if blocked in class_stats else 0
        for blocked in (True, False)
    }
    prior_log_odds = math.log((class_sizes[True] + 1) / (class_sizes[False] + 1))
    if len(class_stats) < 2 or not all(stats.scored for stats in class_stats.values()):
        return replace(model, slope=0.0, intercept=prior_log_odds)
    mean_diff = class_stats[True].mean - class_stats[False].mean
    midpoint = (class_stats[True].mean + class_stats[False].mean) / 2
    # One pseudo-observation at distance mean_diff from its mean keeps the slope finite with few or identical scores.
    sum_squares = mean_diff**2 + sum(
        stats.variance * stats.scored for stats in class_stats.values()
    )
    slope = (
        mean_diff
        * (1 + sum(stats.scored for stats in class_stats.values()))
        / sum_squares
        if mean_diff > 0
        else 0.0
    )
    return replace(model, slope=slope, intercept=prior_log_odds - slope * midpoint)
