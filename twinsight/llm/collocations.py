"""Frequent phrase mining with the Partition algorithm (Savasere et al., 1995), and phrase ranking.

A phrase that occurs ``min_count`` times in the corpus must, in some shard, occur at least
``min_count`` times the shard's fraction of all words. Each shard is therefore mined at this scaled
support threshold, and the union of the locally frequent phrases forms the candidate set. Only
candidates are materialised as text and counted over the whole corpus. Mining shuffles a four-byte
hash (a "tag") per phrase; the final counts group by the phrase text, so they are exact.

The number of shards is fixed, because with more than ``min_count`` shards every phrase would be a
candidate. To scale, each shard is hash-partitioned into slices that are mined in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    split,
    struct,
    xxhash64,
)

from twinsight.arrow import Batches, group_batches_by_key, map_batches
from twinsight.llm.columns import text_or_empty
from twinsight.llm.kernels.arrays import distinct, lengths_to_run_ids
from twinsight.llm.kernels.batches import rebatch_by_size, byte_lengths
from twinsight.llm.kernels.phrases import (
    TokenBlock,
    pack_tags_by_slice,
    isin_sorted,
    pack_block,
    split_overlapping_chunks,
    cap_occurrences,
    unpack_tags,
)
from twinsight.llm.rows import join_lookup_table, stored
from twinsight.operators.joins import is_small, lookup_join
from twinsight.operators.ordering import top_n_per_group
from twinsight.session import apply_defaults, parallelism

UNKNOWN_LANG = "und"

# Per-task memory limits: bytes of text per block, and tags per shard slice.
BLOCK_BYTES = 8 << 20
SLICE_TAGS = 4_000_000

# Fan-in of the multi-stage top-N: each round merges the top rows of this many hash buckets.
HEATS_PER_TASK = 16

_TAGS_SCHEMA = "slice long, tags binary, block long"
_COUNTS_SCHEMA = "lang string, phrase string, count long"


@dataclass(frozen=True)
class _MiningConfig:
    """Settings for the mining tasks. ``supports`` maps each shard to its support threshold."""

    max_words: int
    n_slices: int
    supports: dict[int, int]


def find_frequent_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, n_shards: int = 4
) -> DataFrame:
    """Return the phrases that occur at least ``min_count`` times in a language.

    The output columns are ``lang``, ``phrase`` and the exact ``count``. Texts are lower-cased
    (ASCII only) and split into segments at line breaks and at ``.,;:!?``. A phrase is 1 to
    ``max_words`` consecutive words of a segment, joined by spaces; overlapping occurrences count.
    The empty phrase holds the language's total word count. ``n_shards`` does not affect the result.

    A null language becomes ``und``. Null and empty texts have no words, and duplicate rows are each
    counted. Very long texts are split across blocks without losing phrases at the boundaries. Empty
    input returns no rows. Only ``lang`` and ``text`` are read, so other columns may have any name.
    """
    if min(min_count, max_words, n_shards) < 1:
        raise ValueError("min_count, max_words and n_shards must be at least 1")
    apply_defaults(docs.sparkSession)
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANG))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    pack = partial(_pack_blocks, n_shards=n_shards, max_words=max_words)
    blocks = stored(
        map_batches(texts, pack, "block long, shard long, n_words long, words binary")
    )

    shard_sizes = dict(blocks.groupBy("shard").sum("n_words").collect()) or {0: 1}
    supports = {
        shard: -(-min_count * size // sum(shard_sizes.values()))
        for shard, size in shard_sizes.items()
    }
    n_slices = ceil(max(shard_sizes.values()) * max_words / SLICE_TAGS)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    mining = _MiningConfig(max_words, max(n_slices, n_cores), supports)
    counts = _candidate_counts(blocks, _candidates(blocks, mining), mining)
    totals = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return stored(totals.filter(col("count") >= min_count))


def rank_collocations(
    phrases: DataFrame, top: int = 2000, subsumed_percent: int = 80
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from ``find_frequent_phrases`` output.

    ``score`` is the minimum Dice coefficient over all two-way splits of the phrase, in integer
    millionths; ties go to the first split. ``a`` is the phrase count, ``l`` and ``r`` are the counts
    of the split's left and right parts, and ``n`` is the language's word count. A phrase is dropped
    if a longer phrase accounts for at least ``subsumed_percent`` of its occurrences. Ties in
    ``rank`` are broken by descending ``a``, then by the phrase's byte order.
    """
    multiword = phrases.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    splits = _drop_subsumed_phrases(multiword, subsumed_percent).selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "words",
        "explode(sequence(1, size(words) - 1)) AS k",
    )
    sides = {"l": "slice(words, 1, k)", "r": "slice(words, k + 1, size(words))"}
    join_keys = [
        f"struct(lang, array_join({sides[side]}, ' ') AS phrase) AS {side}"
        for side in sides
    ]
    counts = phrases.selectExpr("struct(lang, phrase) AS key", "count")
    splits = splits.selectExpr("lang", "phrase", "a", "k", *join_keys)
    splits = lookup_join(
        splits, counts, {"l": "l_", "r": "r_"}, "key", small=is_small(phrases)
    )

    score = (
        "2000000 * CAST(a AS decimal(19)) div (CAST(l_count AS decimal(19)) + r_count)"
    )
    min_score_split = F.min(
        expr(f"struct({score} AS score, k, l_count AS l, r_count AS r)")
    )
    scored = splits.groupBy("lang", "phrase", "a").agg(min_score_split.alias("cut"))
    order = [desc("cut.score"), desc("a"), "phrase"]
    n_buckets = parallelism(phrases.sparkSession)
    while n_buckets > 1:
        bucket = pmod(xxhash64("phrase"), n_buckets)
        scored = top_n_per_group(scored, ["lang", bucket], order, top, "rank")
        n_buckets = ceil(n_buckets / HEATS_PER_TASK)
    ranked = top_n_per_group(scored, ["lang"], order, top, "rank")
    word_totals = phrases.filter("phrase = ''").selectExpr("lang", "count AS n")
    return join_lookup_table(ranked, word_totals, "lang").selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least ``percent`` of the occurrences.

    Checking one-word extensions is enough, since no longer extension can be more frequent.
    """
    subphrases = (
        f"array_join(slice(words, {start}, size(words) - 1), ' ')" for start in (1, 2)
    )
    extension_counts = phrases.filter("size(words) > 2").selectExpr(
        "lang", f"explode(array({', '.join(subphrases)})) AS phrase", "count"
    )
    extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    return phrases.join(
        extension_counts.hint("merge"), ["lang", "phrase"], "left"
    ).filter(
        f"around IS NULL OR 100 * CAST(around AS decimal(19)) < {percent:d}BD * count"
    )


def _candidates(blocks: DataFrame, mining: _MiningConfig) -> DataFrame:
    """Return, for each ``slice``, the ``tags`` that are frequent in at least one shard."""

    def mine_shard(shard: int, support: int) -> DataFrame:
        tag_fn = partial(_tag_blocks, mining=mining, most=support)
        tags = map_batches(
            blocks.filter(col("shard") == shard), tag_fn, _TAGS_SCHEMA
        ).drop("block")
        mine_fn = partial(_mine_slices, support=support)
        return stored(map_batches(_dealt(tags), mine_fn, tags.schema))

    # Mine the shards sequentially, so that only one shard's tags are on disk at a time.
    local_tags = reduce(DataFrame.union, starmap(mine_shard, mining.supports.items()))
    return stored(
        map_batches(
            _dealt(local_tags), partial(_mine_slices, support=1), local_tags.schema
        )
    )


def _candidate_counts(
    blocks: DataFrame, candidates: DataFrame, mining: _MiningConfig
) -> DataFrame:
    """Count candidates per block. If they are too large to broadcast, look them up by slice."""
    if is_small(candidates):
        columns = (column.combine_chunks() for column in candidates.toArrow().columns)
        shared = blocks.sparkSession.sparkContext.broadcast(
            np.sort(unpack_tags(*columns))
        )
        return map_batches(
            blocks, partial(_count_blocks, mining=mining, shared=shared), _COUNTS_SCHEMA
        )
    block_tags = map_batches(
        blocks, partial(_tag_blocks, mining=mining, most=1), _TAGS_SCHEMA
    )
    combined = candidates.unionByName(block_tags, allowMissingColumns=True)
    matches = map_batches(
        _dealt(combined, "block"), _match_candidate_tags, combined.schema
    )
    matches = matches.groupBy("block").agg(
        collect_list(struct("slice", "tags")).alias("own")
    )
    joined = blocks.join(stored(matches).hint("merge"), "block", "left")
    return map_batches(joined, partial(_count_blocks, mining=mining), _COUNTS_SCHEMA)


def _dealt(tags: DataFrame, *sort_cols: str) -> DataFrame:
    n_partitions = parallelism(tags.sparkSession)
    partitioned = tags.repartitionById(
        n_partitions, (col("slice") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("slice", *sort_cols)


def _pack_blocks(batches: Batches, n_shards: int, max_words: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for index, (words, n_words) in enumerate(_pack_texts(batches, max_words)):
        if n_words:
            ids = {
                "block": partition_id << 32 | index,
                "shard": (partition_id + index) % n_shards,
            }
            yield pa.RecordBatch.from_pylist(
                [ids | {"n_words": n_words, "words": words}]
            )


def _pack_texts(batches: Batches, max_words: int) -> Iterator[tuple[bytes, int]]:
    """Pack short texts into shared blocks, and split oversized texts across several blocks."""
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        is_short = byte_lengths(batch["text"]) <= BLOCK_BYTES
        if is_short.any():
            yield pack_block(
                batch["lang"].filter(is_short), batch["text"].filter(is_short)
            )
        for row in np.flatnonzero(~is_short):
            lang = batch["lang"][row : row + 1]
            text = batch["text"][row].as_buffer()
            for chunk, n_overlap in split_overlapping_chunks(
                text, BLOCK_BYTES, max_words
            ):
                yield pack_block(lang, pa.array([chunk]), n_overlap)


def _tag_blocks(batches: Batches, mining: _MiningConfig, most: int) -> Batches:
    """Emit each block's phrase tags, capped at the ``most`` occurrences the threshold requires."""
    for batch in batches:
        for block, words in zip(batch["block"], batch["words"]):
            tags = TokenBlock(words.as_buffer()).tags(
                mining.max_words, mining.n_slices, most
            )
            tag_batch = _tags_to_batch(tags)
            yield tag_batch.append_column("block", pa.repeat(block, len(tag_batch)))


def _mine_slices(batches: Batches, support: int) -> Batches:
    for _, slice_batches in group_batches_by_key(batches, "slice"):
        buffer, n_new_tags = [], 0
        for batch in slice_batches:
            buffer.append(_batch_to_tags(batch))
            n_new_tags += len(buffer[-1])
            # Compact the buffer, or a phrase present in every block would grow it without bound.
            if n_new_tags > SLICE_TAGS:
                buffer = [cap_occurrences(buffer, support)]
                n_new_tags = 0
        tags, counts = distinct(np.concatenate(buffer))
        yield _tags_to_batch(tags[counts >= support])


def _match_candidate_tags(batches: Batches) -> Batches:
    """Filter each block's tags to the candidates, which sort first in a slice (null ``block``)."""
    for _, slice_batches in group_batches_by_key(batches, "slice"):
        candidates = np.empty(0, np.int64)
        for batch in slice_batches:
            if batch["block"].null_count:
                candidates = _batch_to_tags(batch[:1])
                batch = batch[1:]
            tags = _batch_to_tags(batch)
            tags_per_row = byte_lengths(batch["tags"]) // 4
            # Replace the slice id with the row index, so that tags are packed by row.
            row_tags = lengths_to_run_ids(tags_per_row) << 32 | tags & 0xFFFFFFFF
            matched_rows, matched_tags = pack_tags_by_slice(
                row_tags[isin_sorted(tags, candidates)]
            )
            yield batch.take(matched_rows).set_column(1, "tags", matched_tags)


def _count_blocks(batches: Batches, mining: _MiningConfig, shared=None) -> Batches:
    for batch in batches:
        for row, words in enumerate(batch["words"]):
            if shared is None:
                candidates = np.sort(
                    unpack_tags(*batch["own"][row : row + 1].flatten().flatten())
                )
            else:
                candidates = shared.value
            counts = TokenBlock(words.as_buffer()).count(
                candidates, mining.max_words, mining.n_slices
            )
            yield from map(pa.record_batch, counts)


def _batch_to_tags(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_tags(batch["slice"], batch["tags"])


def _tags_to_batch(tags: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(pack_tags_by_slice(tags)), ["slice", "tags"])
