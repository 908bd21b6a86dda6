"""Two-pass shuffle of a corpus into training shards.

The first pass uses a seeded hash to distribute records uniformly into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenated, the buckets form a uniformly random permutation of
the corpus, which is split into shards whose row counts differ by at most one.

Every row is preserved unchanged, regardless of nulls or length. Duplicate rows are shuffled independently.
``shard`` and ``slot`` overwrite input columns of the same name, and no other column names conflict. If there are
fewer rows than shards, some shards are empty. The order depends on the rows, the seed and the bucket size, not
on the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyline.functions.sampling import SEED
from tallyline.llm.frames import (
    let,
    explode_range,
    get_shuffle_partitions,
    unpack_row_struct,
)
from tallyline.sources.parquet import read_or_empty

BUCKET_BYTES = 8 << 20

_RECORD_OVERHEAD = 256
_BUCKETS_PER_TASK = 4
_BUCKETS_PER_SECTION = 4096
_COPIES_PER_RUN = 10_000


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle ``rows`` and assign each a 0-based ``shard`` and a contiguous, 0-based ``slot`` within that shard."""
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, not {num_shards}")
    serialized_row = col("row").cast("string")
    records = rows.select(struct("*").alias("row")).withColumn(
        "hash", xxhash64(serialized_row)
    )
    total_rows, total_bytes, max_copies = (
        records.groupBy("hash")
        .agg(
            F.count("*").alias("copies"),
            F.sum(octet_length(serialized_row) + _RECORD_OVERHEAD).alias("bytes"),
        )
        .agg(F.sum("copies"), F.sum("bytes"), F.max("copies"))
        .fillna(1)
        .first()
    )
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    bucketed = (
        _number_duplicates(records, max_copies)
        .withColumn("draw", xxhash64(lit(seed), "hash", "copy"))
        .select(
            pmod("draw", lit(num_buckets)).alias("bucket"),
            struct("draw", "row").alias("record"),
        )
    )

    grouped = (
        bucketed.repartition(
            max(get_shuffle_partitions(rows), num_buckets // _BUCKETS_PER_TASK),
            "bucket",
        )
        .join(_compute_bucket_offsets(bucketed), "bucket")
        .groupBy("bucket", "start")
        .agg(collect_list("record").alias("records"))
    )
    # collect_list order is nondeterministic, so sort by the seeded hash before shuffling.
    sorted_entries = sort_array(
        transform(
            "records", lambda record, index: struct(record.draw, index.alias("at"))
        )
    )
    swap_indices = transform(
        "records", lambda _, step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    shuffled = transform(
        fisher_yates(sorted_entries, swap_indices),
        lambda entry: get("records", entry.at).row,
    )
    exploded = grouped.select("start", posexplode(shuffled).alias("place", "row"))

    global_position = col("start") + col("place")
    shard = call_function("div", global_position * num_shards, lit(total_rows))
    shard_offset = call_function(
        "div", shard * total_rows + num_shards - 1, lit(num_shards)
    )
    sharded = unpack_row_struct(
        exploded, shard=shard.cast("int"), slot=global_position - shard_offset
    )
    return sharded.sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned as ``shard=<n>``, with each file in slot order, and return the written rows.

    Fails if ``folder`` already exists.
    """
    sharded.write.partitionBy("shard").parquet(folder)
    return read_or_empty(sharded.sparkSession, folder, sharded.schema)


def fisher_yates(items: Column, swap_indices: Column) -> Column:
    """Permute ``items`` by swapping positions ``i`` and ``swap_indices[i]`` <= ``i``, from the last ``i`` down to 0.

    Spark arrays are immutable and copying on every swap would take quadratic time, so the swaps are traced to
    find each element's source index instead. Step ``i`` takes the element at ``swap_indices[i]``. That is the
    original item, unless a higher step targeted the same position. In that case it is the element that the lowest
    such step found at its own position, which is resolved recursively. Pointer doubling resolves all of these
    chains at once.
    """

    def make_access(position: Column, step: Column, is_own_position: bool) -> Column:
        return struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            lit(is_own_position).alias("own"),
        )

    def build_accesses_by_position(targets: Column) -> Column:
        target_accesses = transform(
            targets,
            lambda position, step: make_access(position, step, is_own_position=False),
        )
        return sort_array(
            concat(
                target_accesses,
                transform(
                    targets,
                    lambda _, step: make_access(step, step, is_own_position=True),
                ),
            )
        )

    def build_links_by_step(accesses: Column) -> Column:
        def make_link(access: Column, index: Column) -> Column:
            next_access = get(accesses, index + 1)
            writer_step = when(next_access.place == access.place, next_access.step)
            return struct(
                access.own.alias("own"),
                access.step,
                access.place.alias("place"),
                writer_step.alias("filled_by"),
            )

        return sort_array(transform(accesses, make_link))

    def resolve_source_indices(links: Column) -> Column:
        parents = transform(
            F.filter(links, lambda link: link.own),
            lambda link: coalesce(link.filled_by, link.place),
        )
        doubling_rounds = sequence(lit(0), ceil(log2(size(links) + 1)))
        roots = aggregate(
            doubling_rounds,
            parents,
            lambda pointers, _: transform(
                pointers, lambda pointer: get(pointers, pointer)
            ),
        )
        target_links = F.filter(links, lambda link: ~link.own)
        return let(
            roots,
            lambda bound_roots: transform(
                target_links,
                lambda link: coalesce(get(bound_roots, link.filled_by), link.place),
            ),
        )

    permutation = let(
        let(let(swap_indices, build_accesses_by_position), build_links_by_step),
        resolve_source_indices,
    )
    return let(
        items,
        lambda bound_items: transform(
            permutation, lambda source_index: get(bound_items, source_index)
        ),
    )


def _number_duplicates(records: DataFrame, max_copies: int) -> DataFrame:
    """Number each row's duplicates from 0 so that they hash differently, skipping unnecessary Spark shuffles."""
    if max_copies == 1:
        return records.withColumn("copy", lit(0).cast("long"))
    num_copies = col("copies")
    run_start = col("run") * _COPIES_PER_RUN
    # Grouping by the row would normalize maps and negative zeros. Its JSON and string forms together identify it.
    digest = sha2(concat(to_json("row"), col("row").cast("string")), 256)
    deduplicated = records.groupBy("hash", digest).agg(
        first("row").alias("row"), F.count("*").alias("copies")
    )
    runs = deduplicated.withColumn(
        "run", explode_range(ceil(num_copies / _COPIES_PER_RUN))
    )
    if max_copies > _COPIES_PER_RUN:
        runs = runs.repartition("hash", "run")
    return runs.withColumn(
        "copy",
        explode(
            sequence(run_start, least(run_start + _COPIES_PER_RUN, num_copies) - 1)
        ),
    )


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset with a two-level prefix sum: within sections, then across them."""
    count = col("count")
    bucket_counts = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("section", floor(col("bucket") / _BUCKETS_PER_SECTION))
    )
    sections = bucket_counts.groupBy("section").agg(F.sum(count).alias("count"))
    sections = sections.select(
        "section",
        (F.sum(count).over(Window.orderBy("section")) - count).alias("before"),
    )
    offset_in_section = (
        F.sum(count).over(Window.partitionBy("section").orderBy("bucket")) - count
    )
    return bucket_counts.join(sections, "section").select(
        "bucket", (col("before") + offset_in_section).alias("start")
    )
