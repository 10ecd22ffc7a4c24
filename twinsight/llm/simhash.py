"""Near-duplicate detection using SimHash (Charikar, 2002) and a vantage-point tree.

Fingerprints are deduplicated first, so exact copies add only one point to the search. The top
levels of the tree, balanced on a small sample, partition the fingerprints into shards. Each
fingerprint also queries the shards that its search radius overlaps, where the lower levels prune
the search to the few leaves that can contain a neighbor. The sample only affects shard balance;
no matching pair is missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    count,
    expr,
    pmod,
    transform,
    when,
    xxhash64,
)

from twinsight.arrow import Batches, group_batches_by_key, map_batches
from twinsight.llm.columns import (
    ascii_lower,
    bind_once,
    phrase_at,
    index_range,
    split_on_whitespace,
    text_or_empty,
)
from twinsight.llm.kernels import vantage_tree
from twinsight.llm.kernels.arrays import expand_ranges, lengths_to_offsets
from twinsight.llm.rows import (
    key_field_ddl,
    join_lookup_table,
    join_and_deduplicate,
    row_key,
    unused_column_name,
    stored,
)
from twinsight.operators.components import contract_to_stars, find_component_roots
from twinsight.session import parallelism

LEAF_SIZE = 16

# Number of fingerprints sampled per shard to balance the top of the tree, and the overall cap.
SAMPLE_PER_SHARD = 256
MAX_SAMPLE = 2_000_000

# Number of pairs a task buffers before reducing them to a spanning forest.
PAIRS_PER_FOREST = 1 << 20


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is
    ``shingle`` consecutive words, ASCII-lowercased and joined by spaces; duplicates are counted.
    Shorter text forms a single shingle, and text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = index_range(F.size(words) - shingle + 1)
        shingle_hashes = transform(
            starts, lambda start: xxhash64(phrase_at(words, start, shingle))
        )
        full_text_hash = array(xxhash64(array_join(words, " ")))
        return when(F.size(words).between(1, shingle - 1), full_text_hash).otherwise(
            shingle_hashes
        )

    words = split_on_whitespace(ascii_lower(text_or_empty()))
    hashed = docs.select(
        row_key().alias("key"), bind_once(words, hash_shingles).alias("hashes")
    )
    return map_batches(
        hashed, _compute_fingerprints, f"{key_field_ddl(hashed)}, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, shard_size: int = 65_536
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its smallest id. Null and empty texts have fingerprint 0, which is linked like
    any other. Duplicate rows get the same result. Rows with null ids are linked too, but
    ``component_id`` is null only if every id in the component is null. ``shard_size`` limits the
    tree size per task and does not affect the result.

    Long text is not truncated. Empty input gives empty output. Other columns are ignored,
    regardless of their names.
    """
    members = _members(docs, shingle, max_distance, shard_size)
    return members.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, shard_size: int = 65_536
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the one with the smallest id."""
    members = _members(docs, shingle, max_distance, shard_size)
    min_id_rows = members.filter("key.doc_id <=> component_id").groupBy("root")
    temp_name = unused_column_name(docs, "kept")
    return join_and_deduplicate(
        docs, row_key(), min_id_rows.agg(F.min("key").alias("key")), temp_name
    ).drop(temp_name)


def find_similar_pairs(
    fingerprint_df: DataFrame,
    max_distance: int = 3,
    shard_size: int = 65_536,
    as_forest: bool = False,
) -> DataFrame:
    """Return each pair of fingerprints within ``max_distance`` once, as ``left_id`` < ``right_id``.

    The input must be checkpointed and have distinct ``fingerprint`` values. With ``as_forest``,
    each task reduces its pairs to a spanning forest, so a dense group yields roughly one edge
    per member.
    """
    n_fingerprints = fingerprint_df.count()
    shard_depth = _tree_depth(n_fingerprints, shard_size)
    bands = vantage_tree.make_band_masks(
        max(shard_depth, _tree_depth(n_fingerprints, LEAF_SIZE))
    )
    sample_size = min(SAMPLE_PER_SHARD * ((1 << shard_depth) - 1), MAX_SAMPLE)
    sample = fingerprint_df.filter(
        pmod(xxhash64("fingerprint"), max(n_fingerprints, 1)) < sample_size
    ).toArrow()
    levels = vantage_tree.build_tree(
        np.sort(_as_uint64(sample["fingerprint"])), bands[:shard_depth]
    )

    # Split oversized shards into partitions, and replicate incoming queries to each of them.
    home_shards = map_batches(
        fingerprint_df, partial(_assign_home_shards, levels=levels), "shard long"
    )
    parts = np.zeros(1 << shard_depth, np.int64)
    for shard, size in home_shards.groupBy("shard").count().collect():
        parts[shard] = ceil(size / (2 * shard_size))

    route = partial(_route_to_slots, levels=levels, parts=parts, radius=max_distance)
    routed = map_batches(
        fingerprint_df, route, "slot long, fingerprint long, slack byte"
    )
    partitioned = routed.repartition(
        parallelism(fingerprint_df.sparkSession), expr("slot div 2")
    )
    search = partial(
        _search, bands=bands[shard_depth:], radius=max_distance, as_forest=as_forest
    )
    return map_batches(
        partitioned.sortWithinPartitions("slot"), search, "left_id long, right_id long"
    )


def _members(
    docs: DataFrame, shingle: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and the component's ``root`` fingerprint."""
    rows = stored(fingerprints(docs, shingle))
    aggregates = F.min("key.doc_id").alias("first_id"), count("*").alias("size")
    by_fingerprint = stored(rows.groupBy("fingerprint").agg(*aggregates))
    edges = find_similar_pairs(
        by_fingerprint.select("fingerprint"), max_distance, shard_size, as_forest=True
    )
    roots = find_component_roots(stored(edges)).withColumnRenamed(
        "child", "fingerprint"
    )

    with_roots = by_fingerprint.join(roots, "fingerprint", "left")
    with_roots = stored(
        with_roots.withColumn("root", coalesce("parent", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("size").alias("size")
    )
    # Most documents are singletons and need no entry in the lookup table.
    groups = stored(groups.filter("size > 1").drop("size"))
    component_lookup = stored(
        join_lookup_table(with_roots.select("fingerprint", "root"), groups, "root")
    )
    return join_lookup_table(rows, component_lookup, "fingerprint", "left").selectExpr(
        "key",
        "fingerprint",
        "coalesce(component_id, key.doc_id) AS component_id",
        "coalesce(root, fingerprint) AS root",
    )


def _tree_depth(n_points: int, leaf_size: int) -> int:
    return max(ceil(n_points / leaf_size) - 1, 0).bit_length()


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _compute_fingerprints(batches: Batches) -> Batches:
    for batch in batches:
        counts = batch["hashes"].value_lengths().to_numpy()
        non_empty = np.flatnonzero(counts)
        hashes = _as_uint64(batch["hashes"].flatten())
        starts = lengths_to_offsets(counts)[non_empty]
        simhashes = np.zeros(len(counts), np.uint64)
        # Count two bit positions per pass, one in each 32-bit half of a uint64.
        for bit in np.arange(32, dtype=np.uint64):
            sums = np.add.reduceat(hashes >> bit & np.uint64(1 << 32 | 1), starts)
            is_majority = (
                2 * sums.view(np.uint32).reshape(-1, 2) > counts[non_empty, None]
            )
            simhashes[non_empty] |= (
                is_majority.astype(np.uint32).view(np.uint64)[:, 0] << bit
            )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": simhashes.view(np.int64)}
        )


def _assign_home_shards(
    batches: Batches, levels: Sequence[vantage_tree.TreeLevel]
) -> Batches:
    for batch in batches:
        points = _as_uint64(batch["fingerprint"])
        _, shards, _ = vantage_tree.reach(
            levels, points, np.zeros(len(points), np.int8)
        )
        yield pa.record_batch({"shard": shards})


def _route_to_slots(
    batches: Batches,
    levels: Sequence[vantage_tree.TreeLevel],
    parts: np.ndarray,
    radius: int,
) -> Batches:
    """Route partition p's own points to slot 2p, and queries from lower partitions to 2p + 1."""
    part_offsets = lengths_to_offsets(parts)
    for batch in batches:
        points = _as_uint64(batch["fingerprint"])
        point_idx, shard, slack = vantage_tree.reach(
            levels, points, np.full(len(points), radius)
        )
        home = shard[: len(points)]
        home = part_offsets[home] + _hash_fingerprints(points) % parts[home]
        query_idx, part = expand_ranges(part_offsets[shard], parts[shard])
        selected = np.flatnonzero(part >= home[point_idx[query_idx]])
        query_idx = query_idx[selected]
        part = part[selected]
        yield pa.record_batch(
            {
                "slot": 2 * part + (part != home[point_idx[query_idx]]),
                "fingerprint": points[point_idx[query_idx]].view(np.int64),
                "slack": slack[query_idx].astype(np.int8),
            }
        )


def _hash_fingerprints(points: np.ndarray) -> np.ndarray:
    """Hash fingerprints modulo a large prime, so that every bit affects the result."""
    return (points % np.uint64(1_000_000_007)).astype(np.int64)


def _search(
    batches: Batches, bands: Sequence[np.uint64], radius: int, as_forest: bool
) -> Batches:
    buffer, n_pairs = [np.empty((2, 0), np.int64)], 0
    for pairs in _find_pairs_by_slot(batches, bands, radius):
        buffer.append(pairs)
        n_pairs += pairs.shape[1]
        if n_pairs >= PAIRS_PER_FOREST:
            yield _build_edge_batch(np.hstack(buffer), as_forest)
            buffer, n_pairs = buffer[:1], 0
    yield _build_edge_batch(np.hstack(buffer), as_forest)


def _find_pairs_by_slot(
    batches: Batches, bands: Sequence[np.uint64], radius: int
) -> Iterator:
    """Index each partition's own points in memory, and stream queries against that index."""
    tree = tree_slot = None
    for slot, queries in group_batches_by_key(batches, "slot"):
        is_home_slot = slot % 2 == 0
        if is_home_slot:
            queries = [pa.concat_batches(list(queries))]
            tree = vantage_tree.Subtree(_as_uint64(queries[0]["fingerprint"]), bands)
            tree_slot = slot
        elif tree_slot != slot - 1:
            continue
        for batch in queries:
            slack = batch["slack"].to_numpy()
            for pairs in tree.pairs(_as_uint64(batch["fingerprint"]), slack, radius):
                pairs = pairs.view(np.int64)
                yield (
                    pairs[:, pairs[0] < pairs[1]]
                    if is_home_slot
                    else np.sort(pairs, axis=0)
                )


def _build_edge_batch(pairs: np.ndarray, as_forest: bool) -> pa.RecordBatch:
    left, right = contract_to_stars(pairs)[::-1] if as_forest else pairs
    return pa.record_batch({"left_id": left, "right_id": right})
