"""Audit the integrity of WARC archive replicas using Merkle trees.

Each copy of an archive is read once. Its records are the leaves. Each first-level node hashes, in order, the leaves
that start in one offset range, and higher levels hash consecutive nodes up to a single root. Copies with equal roots
are identical. Otherwise, only the mismatched branches are traversed down to the records.

The fanout of every node is bounded, so each task holds only a small part of an archive's tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    get,
    lit,
    lower,
    lpad,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.frames import get_shuffle_partitions, materialize
from tallyline.llm.warc import list_archives, read_segments

_LEVELS_BELOW_ROOT = 3
_BYTES_PER_TASK = 1 << 30
_LEAVES_PER_BATCH = 10_000
_LEAF_SCHEMA = (
    "replica string, archive string, offset long, length long, digest binary, "
    "readable boolean, record_id string, target_uri string"
)


class AuditResult(NamedTuple):
    """Result of a replica audit.

    ``copies`` has one row per ``archive`` and ``replica``: the hex ``root`` hash (null if the file is missing or
    empty), counts of ``records`` and ``unreadable`` segments, and whether all replicas match (``roots_agree``).

    ``findings`` has ``archive``, ``replica``, ``finding``, ``offset``, ``length``, ``record_id``, ``target_uri``
    and ``sound_replica``, the healthy replica to repair from. A finding is one of:

    - ``unreadable``: the bytes are not a valid record. Any record originally here is also reported as missing.
    - ``missing``: the replica lacks this record. The offset refers to the healthy replica.
    - ``unexpected``: most replicas don't have this record.
    - ``altered``: the record is readable, but more replicas have a different version.
    - ``disputed``: the vote between versions is tied, so none is authoritative.
    - ``moved``: the record is intact but its offset differs from the healthy replica's.
    """

    copies: DataFrame
    findings: DataFrame


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 64 << 10,
    fanout: int = 32,
) -> AuditResult:
    """Compare archives across ``replicas``, a mapping of name to directory. Archives are matched by relative path.

    Records are matched by id, or by order of occurrence if the id is duplicated or missing. Ties between healthy
    replicas go to the first by name. Corruption shared by all replicas is not a mismatch and appears only as
    ``unreadable`` in ``copies``. Directories without archives produce empty results.
    """
    if not replicas or range_bytes < 1 or fanout < 2:
        raise ValueError(
            "an audit needs a replica, ranges of a byte or more and a fanout of two or more"
        )
    replica_names = sorted(replicas)
    leaves = _build_leaf_nodes(spark, replicas).withColumns(
        {
            "node": col("offset"),
            "records": col("readable").cast("long"),
            "unreadable": (~col("readable")).cast("long"),
        }
    )
    levels, top_level = [], leaves
    for width in [range_bytes, *[fanout] * (_LEVELS_BELOW_ROOT - 1), math.inf]:
        levels.append(top_level.withColumn("parent", floor(col("node") / width)))
        top_level = materialize(_build_parent_nodes(levels[-1]), "merkle-level")

    candidates = top_level
    for level in reversed(levels):
        mismatches = _compare_nodes(candidates, len(replica_names)).where(~col("agree"))
        branches = mismatches.select("archive", col("node").alias("parent"))
        candidates = level.join(branches, ["archive", "parent"], "left_semi")

    expected_copies = _compare_nodes(top_level, len(replica_names)).select(
        "archive", "agree", explode(lit(replica_names)).alias("replica")
    )
    copies = expected_copies.join(top_level, ["archive", "replica"], "left").select(
        "archive",
        "replica",
        lower(F.hex("digest")).alias("root"),
        "records",
        "unreadable",
        col("agree").alias("roots_agree"),
    )
    return AuditResult(
        copies.fillna(0),
        _vote_on_records(materialize(candidates, "suspect-records"), replica_names),
    )


def _build_leaf_nodes(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    listings = (
        list_archives(spark, path).withColumn("replica", lit(name))
        for name, path in replicas.items()
    )
    archives = reduce(lambda acc, df: acc.union(df), listings)
    num_archives, total_bytes = archives.agg(count("*"), F.sum("length")).first()
    num_partitions = max(
        1,
        min(
            num_archives,
            max(
                get_shuffle_partitions(archives), (total_bytes or 0) // _BYTES_PER_TASK
            ),
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(_LEAF_SCHEMA))

    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = (
            archive | segment._asdict()
            for batch in batches
            for archive in batch.to_pylist()
            for segment in read_segments(archive["path"])
        )
        while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return materialize(
        archives.repartition(num_partitions).mapInArrow(hash_records, _LEAF_SCHEMA),
        "merkle-leaves",
    )


def _build_parent_nodes(children: DataFrame) -> DataFrame:
    """Build the next tree level. Each parent hashes its children's node numbers and digests, in order."""
    entry = concat(lpad(F.hex("node"), 16, "0"), F.hex("digest"))
    digest = unhex(sha2(array_join(sort_array(collect_list(entry)), ""), 256))
    return children.groupBy("replica", "archive", col("parent").alias("node")).agg(
        digest.alias("digest"),
        F.sum("records").alias("records"),
        F.sum("unreadable").alias("unreadable"),
    )


def _compare_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    all_match = (count("*") == num_replicas) & (F.min("digest") == F.max("digest"))
    return nodes.groupBy("archive", "node").agg(all_match.alias("agree"))


def _vote_on_records(candidates: DataFrame, replica_names: list[str]) -> DataFrame:
    """Classify each record in the mismatched ranges by plurality vote across replicas."""
    occurrence = row_number().over(
        Window.partitionBy("replica", "archive", "record_id").orderBy("offset")
    )
    version_struct = struct("replica", "offset", "length", "digest", "target_uri")
    records = (
        candidates.where("readable")
        .withColumn("occurrence", occurrence)
        .groupBy("archive", "record_id", "occurrence")
        .agg(collect_list(version_struct).alias("held"))
    )

    def build_sort_key(version: Column) -> Column:
        same_digest = F.filter("held", lambda other: other.digest == version.digest)
        same_offset = F.filter(
            same_digest, lambda other: other.offset == version.offset
        )
        return struct(
            (-size(same_digest)).alias("doubt"),
            -size(same_offset),
            version.alias("version"),
        )

    ranked = records.withColumn("ranked", sort_array(transform("held", build_sort_key)))
    best = col("ranked")[0]
    expected = best.version
    is_tied = exists(
        "ranked",
        lambda other: (other.doubt == best.doubt)
        & (other.version.digest != expected.digest),
    )
    is_minority = 2 * size("held") < len(replica_names)
    actual = get(F.filter("held", lambda version: version.replica == col("replica")), 0)
    finding = (
        when(actual.isNull(), when(~is_minority, "missing"))
        .when(is_minority, "unexpected")
        .when(is_tied, "disputed")
        .when(actual.digest != expected.digest, "altered")
        .when(actual.offset != expected.offset, "moved")
    )
    classified = ranked.withColumn("replica", explode(lit(replica_names))).withColumns(
        {
            "finding": finding,
            "sound_replica": when(~is_tied & ~is_minority, expected.replica),
            **{
                field: coalesce(actual, expected)[field]
                for field in ("offset", "length", "target_uri")
            },
        }
    )
    unreadable = candidates.where(~col("readable")).withColumn(
        "finding", lit("unreadable")
    )
    return (
        classified.where(col("finding").isNotNull())
        .unionByName(unreadable, allowMissingColumns=True)
        .select(
            "archive",
            "replica",
            "finding",
            "offset",
            "length",
            "record_id",
            "target_uri",
            "sound_replica",
        )
    )
