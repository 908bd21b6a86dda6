"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

When all sets share a global ordering, two similar sets must have a common shingle in their prefixes. Texts with
the same set size and prefix form a group. The prefix, length and position filters run on pairs of groups, and
only the pairs that pass are expanded to their members and verified against the full sets.

Throughout this module, texts are split on ASCII whitespace and A-Z is lowercased. A text's shingle set holds its
distinct n-grams of ``width`` words, or a single shingle of all its words if it is shorter. Null and blank texts
have empty sets and match nothing. Shingles are compared by 64-bit hash. Only ``doc_id`` and ``text`` are read,
texts are never truncated, and empty input produces an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallyline.functions.sampling import uniform_random
from tallyline.llm.components import connected_components
from tallyline.llm.frames import (
    explode_range,
    salted_left_join,
    materialize,
    text_fingerprint,
)
from tallyline.llm.shingles import SKETCH_WORDS, build_ordered_shingle_sets

WIDTH = 5
THRESHOLD = 0.8

_ROW_BYTES = 64
_TILE_SIDE = 1024
_PROBES_GROWTH = 32


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join, with identical texts represented by their smallest ``doc_id``.

    ``links`` holds ``a`` < ``b`` and their ``jaccard`` similarity for every similar pair of representatives.
    ``members`` maps each input row's ``doc_id`` to its representative ``text_id``.
    """

    links: DataFrame
    members: DataFrame


def find_similar_texts(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> SimilarityJoinResult:
    """Find all pairs of distinct texts with a Jaccard similarity of at least ``threshold``.

    A cluster of n near-duplicates has about n² such pairs. ``cluster_near_duplicates`` avoids generating them.
    """
    index = _PrefixIndex.build(docs, threshold, width)
    members = index.members()
    links = index.verified(
        index.pairs_across_classes(members, index.contested_shingles(members))
    )
    rows = salted_left_join(
        index.rows,
        index.sets.select("fingerprint", "text_id", "size"),
        "fingerprint",
        "doc_id",
    )
    return SimilarityJoinResult(
        links.select("a", "b", "jaccard"),
        rows.select("doc_id", _representative_id(col("text_id")).alias("text_id")),
    )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The threshold is inclusive. Duplicate rows are preserved. A row with a null id takes the cluster of an
    identical text that has an id. If there is none, it matches nothing and its ``component_id`` is null.
    """
    return _assign_clusters(docs, threshold, width).drop("fingerprint")


def deduplicate_by_similarity(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns regardless of name.

    Rows with the same id and text are kept once. Blank texts are not considered duplicates of each other.
    """
    duplicate_keys = (
        _assign_clusters(docs, threshold, width)
        .filter(~col("doc_id").eqNullSafe(col("component_id")))
        .select(struct("doc_id", "fingerprint").alias("identity"))
    )
    rows = docs.select(
        struct("doc_id", text_fingerprint()).alias("identity"), struct("*").alias("row")
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(duplicate_keys, "identity", "left_anti")
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Assign rows to clusters, skipping verification of pairs already in the same cluster.

    Each text is first compared with a few likely matches, which merges most near-duplicates. The join then runs
    on the remaining cross-cluster pairs. Shingles that still have many probe texts are processed in rounds with a
    growing sample, merging clusters after each round. The final round includes all probes.
    """
    index = _PrefixIndex.build(docs, threshold, width)
    members = _merge_clusters(index.members(), index.verified(index.likely_pairs()))
    quota, complete = 1, False
    while not complete:
        shingle_stats = index.contested_shingles(members)
        max_probes = shingle_stats.agg(F.max("probes")).first()[0]
        if not max_probes:
            break
        quota *= _PROBES_GROWTH
        complete = max_probes <= quota
        members = _merge_clusters(
            members,
            index.verified(index.pairs_across_classes(members, shingle_stats, quota)),
        )

    texts = index.sets.select("fingerprint", "text_id", "size").join(
        members.select("fingerprint", "class"), "fingerprint", "left"
    )
    return salted_left_join(index.rows, texts, "fingerprint", "doc_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        _representative_id(coalesce("class", "text_id")).alias("component_id"),
        "fingerprint",
    )


def _representative_id(representative: Column) -> Column:
    return when(col("size") == 0, col("doc_id")).otherwise(representative)


def _merge_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    edges = materialize(
        links.select(col("class_a").alias("a"), col("class_b").alias("b")), "links"
    )
    if edges.isEmpty():
        return members
    merged = members.join(
        connected_components(edges).withColumnRenamed("node", "class"), "class", "left"
    )
    return materialize(
        merged.withColumn("class", coalesce("component", "class")).drop("component"),
        "classes",
    )


def _meets_threshold(threshold: Fraction, overlap: Column, size_sum: Column) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Materialized tables for one similarity join.

    ``rows`` holds each input row's ``doc_id`` and ``fingerprint``. ``sets`` holds each distinct text's ordered
    shingle set and ``group``. ``postings`` is an inverted index with one row per ``group`` and prefix ``shingle``.
    It includes the group's set ``size``, its representative text (``leader``), the number of shingles from that
    position onwards (``rest``), and the leader of the group in which the shingle appears earliest (``hub``).
    """

    threshold: Fraction
    rows: DataFrame
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, threshold: float, width: int) -> _PrefixIndex:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                f"need a threshold in (0, 1] and a width of 1 or more, not {threshold} and {width}"
            )
        ratio = Fraction(threshold).limit_denominator(10_000)
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        rows = materialize(
            docs.select("doc_id", text_fingerprint(), row_bytes.alias("bytes")),
            "fingerprints",
        )
        sets = build_ordered_shingle_sets(
            docs, rows.agg(F.sum("bytes")).first()[0] or 0, width, ratio
        )

        min_overlap = ceil(col("size") * ratio.numerator / ratio.denominator)
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        sets = sets.withColumn(
            "prefix", when((size("shared") > 0) & col("text_id").isNotNull(), prefix)
        )
        group = when(col("prefix").isNotNull(), xxhash64("size", "prefix"))
        sets = materialize(
            sets.withColumns({"group": group, "listed": size("shared").cast("long")}),
            "shingle-sets",
        )
        return cls(ratio, rows.drop("bytes"), sets, _build_postings(sets, ratio))

    def members(self) -> DataFrame:
        """Return the texts that could have a match, each in a singleton cluster."""
        return self.sets.filter(col("group").isNotNull()).select(
            "fingerprint",
            "text_id",
            "group",
            "size",
            "listed",
            "sketch",
            col("text_id").alias("class"),
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each text with its group's ``leader``, and each leader with the ``hub`` of each prefix shingle."""
        leaders = self.postings.select("group", "leader").distinct()
        intra_group_pairs = (
            self.members().join(leaders, "group").select("text_id", "leader")
        )
        inter_group_pairs = self.postings.select("leader", "hub").distinct()
        pairs = (
            intra_group_pairs.union(inter_group_pairs)
            .toDF("a", "b")
            .filter(col("a") != col("b"))
        )
        return pairs.withColumns({"class_a": col("a"), "class_b": col("b")})

    def contested_shingles(self, members: DataFrame) -> DataFrame:
        """Find the prefix shingles that could still merge two clusters, and choose the probe side for each.

        Every matching cross-cluster pair includes a text outside the shingle's ``largest`` cluster. It also
        includes an ``early`` text, which passes the position filter against a set of its own size. Probing with
        either subset finds every pair, so the smaller one is used.
        """
        by_cluster = self._postings_by_class(members).groupBy("shingle", "class")
        shingle_counts = (
            by_cluster.agg(
                F.sum("texts").alias("texts"),
                F.sum(col("texts") * col("early").cast("int")).alias("early"),
                count("*").alias("entries"),
            )
            .groupBy("shingle")
            .agg(
                max_by("class", "texts").alias("largest"),
                (F.sum("texts") - F.max("texts")).alias("outside"),
                F.sum("early").alias("early"),
                F.sum("entries").alias("entries"),
            )
        )
        shingle_stats = shingle_counts.select(
            "shingle",
            "largest",
            "entries",
            least("outside", "early").alias("probes"),
            (col("early") < col("outside")).alias("early_probe"),
        )
        return materialize(
            shingle_stats.filter(col("probes") > 0), "contested-shingles"
        )

    def pairs_across_classes(
        self, members: DataFrame, shingle_stats: DataFrame, quota: int | None = None
    ) -> DataFrame:
        """Return cross-cluster pairs ``a`` < ``b`` that pass all filters, using about ``quota`` probes per shingle."""
        sample_fraction = (
            lit(1.0) if quota is None else least(quota / col("probes"), lit(1.0))
        )
        group_pairs = self._group_pairs(
            members, shingle_stats.withColumn("share", sample_fraction)
        )

        def build_join_side(name: str) -> DataFrame:
            text = struct(
                "text_id",
                "class",
                "size",
                "listed",
                "sketch",
                uniform_random(key="text_id").alias("draw"),
            )
            return members.select(
                struct("group", "class").alias(f"{name}_part"), text.alias(name)
            )

        probe, other = col("probe"), col("other")
        hamming_distance = sum(
            bit_count(probe.sketch[i].bitwiseXOR(other.sketch[i]))
            for i in range(SKETCH_WORDS)
        )
        endpoints = [
            struct(text.text_id.alias("id"), text["class"].alias("class"))
            for text in (probe, other)
        ]
        first = least(*endpoints)
        second = greatest(*endpoints)
        return (
            group_pairs.join(build_join_side("probe"), "probe_part")
            .filter(probe.draw < col("share"))
            .join(build_join_side("other"), "other_part")
            .filter(
                _meets_threshold(
                    self.threshold,
                    probe.listed + other.listed - hamming_distance,
                    2 * (probe.size + other.size),
                )
            )
            .select(first["id"], second["id"], first["class"], second["class"])
            .toDF("a", "b", "class_a", "class_b")
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        sets = self.sets.filter(col("group").isNotNull()).select(
            "text_id", "size", "shared"
        )
        for side in "ab":
            pairs = pairs.join(sets.toDF(side, f"size_{side}", f"shared_{side}"), side)
        overlap = size(array_intersect("shared_a", "shared_b")).cast("long")
        size_sum = col("size_a") + col("size_b")
        return pairs.filter(_meets_threshold(self.threshold, overlap, size_sum)).select(
            "a",
            "b",
            (overlap / (size_sum - overlap)).alias("jaccard"),
            "class_a",
            "class_b",
        )

    def _postings_by_class(self, members: DataFrame) -> DataFrame:
        subgroups = members.groupBy("group", "class").agg(
            count("*").alias("texts"),
            F.min(uniform_random(key="text_id")).alias("draw"),
        )
        is_early = _meets_threshold(self.threshold, col("rest"), 2 * col("size"))
        return self.postings.join(subgroups, "group").withColumn("early", is_early)

    def _group_pairs(self, members: DataFrame, shingle_stats: DataFrame) -> DataFrame:
        """Join probes to the other postings of their shingle, using bounded-size tiles to spread work across tasks."""
        is_probe = when(col("early_probe"), col("early")).otherwise(
            col("class") != col("largest")
        )
        postings = (
            self._postings_by_class(members)
            .join(shingle_stats, "shingle")
            .select(
                "shingle",
                struct(
                    struct("group", "class").alias("part"), "size", "rest", "share"
                ).alias("entry"),
                (is_probe & (col("draw") < col("share"))).alias("probing"),
                ceil(least(col("probes") * col("share"), "entries") / _TILE_SIDE).alias(
                    "rows"
                ),
                ceil(col("entries") / _TILE_SIDE).alias("columns"),
            )
        )
        postings = materialize(postings, "contested-postings")
        subgroup_hash = xxhash64("entry.part")
        probes = postings.filter("probing").select(
            "shingle",
            pmod(subgroup_hash, "rows"),
            explode_range(col("columns")),
            "entry",
        )
        others = postings.select(
            "shingle",
            explode_range(col("rows")),
            pmod(subgroup_hash, "columns"),
            "entry",
        )
        join_keys = ["shingle", "row", "column"]
        probe, other = col("probe"), col("other")
        return (
            probes.toDF(*join_keys, "probe")
            .join(others.toDF(*join_keys, "other"), join_keys)
            .filter(probe.part["class"] != other.part["class"])
            .filter(
                _meets_threshold(
                    self.threshold,
                    least(probe.rest, other.rest),
                    probe.size + other.size,
                )
            )
            .groupBy(probe.part.alias("probe_part"), other.part.alias("other_part"))
            .agg(F.max(probe.share).alias("share"))
        )


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group the texts and build an inverted index of the group prefixes.

    When several shingles occur in the prefixes of exactly the same groups, only the earliest is indexed, since
    the others would produce duplicate pairs. Postings that fail the position filter against even the shingle's
    smallest set are dropped.
    """
    groups = (
        sets.filter(col("group").isNotNull())
        .groupBy("group", "size", "listed", "prefix")
        .agg(F.min("text_id").alias("leader"), count("*").alias("texts"))
    )
    postings = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    postings = postings.withColumn("rest", col("listed") - col("place"))
    shingles = (
        postings.groupBy("shingle")
        .agg(
            min_by("leader", struct(col("size") - col("rest"), "leader")).alias("hub"),
            F.min("size").alias("smallest"),
            bit_xor("group").alias("groups"),
            F.sum("rest").alias("earliness"),
            F.sum("texts").alias("texts"),
        )
        .filter(col("texts") > 1)
        .groupBy("hub", "smallest", "groups")
        .agg(max_by("shingle", "earliness").alias("shingle"))
    )
    filtered_postings = postings.join(
        materialize(shingles, "prefix-shingles"), "shingle"
    ).filter(_meets_threshold(threshold, col("rest"), col("size") + col("smallest")))
    return materialize(
        filtered_postings.select("shingle", "group", "size", "leader", "rest", "hub"),
        "postings",
    )
