"""Score texts with a probabilistic suffix tree, a variable-order n-gram language model.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The root
of the tree is the add-one smoothed unigram distribution of the training tokens. A longer context
becomes a state only if a divergence test shows that it changes the next-token distribution, and
each token is scored in the state of its longest retained suffix.

N-grams are counted over the whole training corpus, once per context length, and the tree remains a
distributed table that grows with the corpus. Each state rescales the probabilities of its suffix,
so a text's log probability is a sum over its n-grams, each looked up by its 64-bit hash (the
``run`` column). Frequent n-grams are broadcast. The rest are shuffled to their partition of the
tree, and each partition gets a number of tasks proportional to its lookups. Bounded-size Bloom
filters drop irrelevant n-grams before the shuffles. A saturated filter costs time but never loses
an n-gram: counting and scoring then run in multiple passes, each of which frees its files on disk.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from twinsight.arrow import Batches, group_batches_by_key, map_batches
from twinsight.llm.columns import text_or_empty
from twinsight.llm.kernels.arrays import (
    changes,
    distinct,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from twinsight.llm.kernels.batches import rebatch_by_size, byte_lengths, flatten_bytes
from twinsight.llm.kernels.suffix_tree import (
    BIT_SHIFTS,
    END,
    WORD_SHIFT,
    BloomFilter,
    TokenStream,
    range_partition_ids,
    lag_values,
    sum_ngram_counts,
    hash_tokens,
)
from twinsight.llm.kernels.words import split_words
from twinsight.llm.rows import scratch_table, stored
from twinsight.operators.joins import KEYS_PER_WORD, MAX_FILTER_WORDS, lookup_join
from twinsight.session import apply_defaults

BLOCK_BYTES = 4 << 20

# Target partition sizes: tokens when counting n-grams, and tree n-grams when looking them up.
TOKENS_PER_PARTITION = 2_000_000
NGRAMS_PER_PARTITION = 500_000

# Each tree partition is replicated to one task per this many lookups.
LOOKUPS_PER_TASK = 2_000_000

# Maximum number of frequent n-grams to broadcast, at 24 bytes each.
MAX_FREQUENT_RUNS = 1_000_000

# With a saturated Bloom filter, each level uses about 16 bytes of disk per token. Splitting the
# work into passes cuts that to a third.
MAX_PASSES_PER_LEVEL = 3

_PACKED_COLUMNS = ("context", "suffix", "count")
_SCORE_SUMS_SCHEMA = "number long, n_known long, log_counts double, gain double"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted probabilistic suffix tree.

    ``vocabulary`` holds every training ``token`` with its ``count``; ``n_tokens`` is their sum.
    ``tree`` holds every n-gram that affects a score: its hash (``run``), its ``count`` (also in
    ``root_count`` for unigrams) and the ``gain`` in log10 probability per occurrence. ``frequent``
    is the broadcast subset of the tree, and ``in_tree`` is a Bloom filter over the whole tree.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    max_context: int
    tree: DataFrame
    frequent: pa.Table
    in_tree: BloomFilter

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``root_score`` and ``score`` for every row.

        ``score`` is the log10 probability of the whole text, and ``root_score`` is its unigram
        equivalent. A null or empty text is scored as a single end token, and long texts are not
        truncated. Duplicate rows get the same result, and empty input gives empty output. Only
        ``doc_id`` and ``text`` are read.
        """
        apply_defaults(docs.sparkSession)
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.in_tree)
        )
        n_passes = _choose_num_passes(self.in_tree, n_levels=self.max_context)
        pass_id = pmod(xxhash64("doc_id"), n_passes)
        pass_sums = (
            self._sum_terms(texts.where(pass_id == i), model_broadcast)
            for i in range(n_passes)
        )
        scored = reduce(DataFrame.union, pass_sums)
        log_normalizer = math.log10(self.n_tokens + self.n_distinct + 1)
        root_score = col("log_counts") - col("n_tokens") * log_normalizer
        score = (root_score + col("gain")).alias("score")
        return scored.select(
            "doc_id", "n_tokens", "n_known", root_score.alias("root_score"), score
        )

    def _sum_terms(self, texts: DataFrame, held: Broadcast) -> DataFrame:
        """Sum and materialize each text's score terms, leaving no intermediate data on disk."""
        id_type = texts.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, n_tokens long, {_SCORE_SUMS_SCHEMA}, rare binary"
        score_frequent = partial(
            _score_frequent_ngrams, depth=self.max_context, held=held
        )
        # Writing to the scratch table keeps these row IDs stable across task retries.
        texts_with_ids = texts.withColumn("number", monotonically_increasing_id())
        sums = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "log_counts", "gain")
        )
        with scratch_table(
            map_batches(texts_with_ids, score_frequent, schema)
        ) as frequent_terms:
            rare_terms = self._look_up(frequent_terms.select("number", "rare"))
            terms = frequent_terms.drop("rare").unionByName(
                rare_terms, allowMissingColumns=True
            )
            return stored(
                terms.groupBy("number").agg(F.max("doc_id").alias("doc_id"), *sums)
            )

    def _look_up(self, texts: DataFrame) -> DataFrame:
        """Look up each text's ``rare`` n-grams and return its score terms from each tree partition.

        Both sides are packed into one row per block and task before the shuffle.
        """
        lookup_counts = np.zeros(
            _choose_num_partitions(texts, self.tree.count() / NGRAMS_PER_PARTITION),
            np.int64,
        )
        count_lookups = partial(_count_lookups, n_parts=len(lookup_counts))
        counts = (
            map_batches(texts, count_lookups, "part long, n long")
            .groupBy("part")
            .sum("n")
            .toArrow()
        )
        lookup_counts[counts[0].to_numpy()] = counts[1].to_numpy()
        n_replicas = -(-lookup_counts // LOOKUPS_PER_TASK)

        schema = "task int, run binary, root_count binary, gain binary"
        build_side = map_batches(
            self.tree.drop("count"),
            partial(_replicate_tree_to_tasks, lanes=n_replicas),
            schema,
        )
        schema = "task int, run binary, number binary"
        probe_side = map_batches(
            texts, partial(_route_lookups_to_tasks, lanes=n_replicas), schema
        )
        combined = build_side.unionByName(probe_side, allowMissingColumns=True)
        combined = combined.repartitionById(max(int(n_replicas.sum()), 1), "task")
        combined = combined.withColumn(
            "side", isnotnull("number").cast("int")
        ).sortWithinPartitions("side")
        return map_batches(combined, _score_rare_ngrams, _SCORE_SUMS_SCHEMA)


def fit_language_model(
    docs: DataFrame,
    max_context: int = 3,
    broadcast_frequency: float = 5e-7,
    min_count: int = 5,
    smoothing: float = 10.0,
) -> LanguageModel:
    """Fit a model on the ``text`` column, counting duplicate rows and treating nulls as empty.

    A context of up to ``max_context`` tokens lists a next token if the resulting n-gram occurs at
    least ``min_count`` times. The context is retained if its log-likelihood gain exceeds the log of
    the corpus size per listed token. ``smoothing`` is the pseudocount given to the distribution of
    the context's suffix. If ``docs`` is empty, every text scores 0.

    N-grams with a relative frequency of at least ``broadcast_frequency`` are broadcast instead of
    joined, up to ``MAX_FREQUENT_RUNS`` of them. This does not affect scores.
    """
    apply_defaults(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    tokens = map_batches(texts, _count_tokens, "token string, count long")
    tokens = tokens.groupBy("token").agg(F.sum("count").alias("count"))
    tokens = stored(
        map_batches(tokens, _add_token_hashes, "token string, count long, run long")
    )
    n_tokens, n_distinct = tokens.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    n_parts = _choose_num_partitions(docs, n_tokens / TOKENS_PER_PARTITION)

    unigram_probability = (col("count") + 1) / (n_tokens + n_distinct + 1)
    lower_order = tokens.where(col("count") >= min_count).withColumn(
        "probability", unigram_probability
    )
    terms = [tokens.selectExpr("run", "count", "count AS root_count", "0D AS gain")]
    for level in range(1, max_context + 1):
        ngrams = _find_frequent_ngrams(texts, lower_order, level, min_count, n_parts)
        if ngrams.isEmpty():
            break
        states = _prune_contexts(
            ngrams, lower_order, smoothing, penalty=math.log(n_tokens + 1)
        )
        smoothed = (col("count") + smoothing * col("expected")) / (
            col("total") + smoothing
        )
        ngrams = _salted_join(ngrams, states, "context", "left")
        lower_order = stored(
            ngrams.select(
                "run",
                "count",
                coalesce(smoothed, "expected").alias("probability"),
                (log10(smoothed / col("expected")) - col("rest_gain")).alias("gain"),
            )
        )
        # A context always adds its backoff weight (``rest_gain``), so listed n-grams subtract it.
        terms.append(states.selectExpr("context", "total", "0L", "rest_gain"))
        terms.append(
            lower_order.where("gain IS NOT NULL").selectExpr(
                "run", "count", "0L", "gain"
            )
        )

    agg_exprs = (
        "max(count) AS count",
        "max(root_count) AS root_count",
        "sum(gain) AS gain",
    )
    tree = stored(
        reduce(DataFrame.union, terms).groupBy("run").agg(*map(expr, agg_exprs))
    )
    frequent = _collect_top_ngrams(
        tree.where(col("count") >= broadcast_frequency * n_tokens)
    )
    return LanguageModel(
        tokens.drop("run"),
        n_tokens,
        n_distinct,
        max_context,
        tree,
        frequent,
        _build_bloom_filter(tree),
    )


def _choose_num_partitions(df: DataFrame, min_partitions: float) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(min_partitions)
    )


def _choose_num_passes(bloom_filter: BloomFilter, n_levels: int) -> int:
    """Return 1 while the filter is selective, and more passes as its false positive rate grows."""
    return 1 + round(
        max(MAX_PASSES_PER_LEVEL * n_levels - 1, 0) * bloom_filter.false_rate()
    )


def _salted_join(
    ngrams: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``ngrams`` to ``table``, whose ``n_listed`` column bounds the n-grams per join ``key``."""
    joined = lookup_join(
        ngrams, table, {key: ""}, key, how, counted="n_listed", scatter_by=["run"]
    )
    return joined.drop("n_listed")


def _collect_top_ngrams(ngrams: DataFrame) -> pa.Table:
    """Collect up to ``MAX_FREQUENT_RUNS`` top n-grams, in whole count buckets of width 1/8 in log2."""
    bucket = floor(8 * log2("count"))
    min_bucket = math.inf
    n_ngrams = 0
    for bucket_id, size in sorted(
        ngrams.groupBy(bucket).count().collect(), reverse=True
    ):
        n_ngrams += size
        min_bucket = bucket_id if n_ngrams <= MAX_FREQUENT_RUNS else min_bucket
    return ngrams.where(bucket >= min_bucket).drop("count").toArrow()


def _find_frequent_ngrams(
    texts: DataFrame, shorter: DataFrame, level: int, min_count: int, n_parts: int
) -> DataFrame:
    """Return n-grams occurring at least ``min_count`` times, with their lower-order ``expected`` probability."""
    bloom_filter = _build_bloom_filter(shorter)
    n_passes = _choose_num_passes(bloom_filter, n_levels=1)
    n_tasks = _choose_num_partitions(texts, n_parts / n_passes)
    filter_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    count_ngrams = partial(
        _count_ngrams, level=level, shorter=filter_broadcast, n_parts=n_passes * n_tasks
    )
    suffixes = shorter.selectExpr(
        "run AS suffix",
        "probability AS expected",
        f"count div {max(min_count, 1)} AS n_listed",
    )

    def run_pass(pass_id: int) -> DataFrame:
        packed = map_batches(
            texts,
            partial(
                count_ngrams, own=range(pass_id * n_tasks, (pass_id + 1) * n_tasks)
            ),
            "task int, context binary, suffix binary, count binary",
        )
        ngrams = map_batches(
            packed.repartitionById(n_tasks, col("task") % n_tasks),
            partial(_sum_partition_counts, min_count=min_count),
            "run long, context long, suffix long, count long",
        )
        return stored(_salted_join(ngrams, suffixes, "suffix").drop("suffix"))

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _prune_contexts(
    ngrams: DataFrame, shorter: DataFrame, smoothing: float, penalty: float
) -> DataFrame:
    """Keep each ``context`` whose next-token distribution diverges enough from that of its suffix.

    The Kullback-Leibler divergence times the context's ``total`` count must exceed ``penalty`` per
    listed next token. ``rest_gain`` is the log10 backoff weight for unlisted tokens.
    """
    context_stats = ngrams.groupBy("context").agg(
        expr("count(*) AS n_listed"),
        expr("sum(count) AS listed"),
        expr("sum(count * ln(count / expected)) AS surprise"),
        greatest(1 - F.sum("expected"), lit(math.ulp(1))).alias("rest_expected"),
    )
    totals = shorter.selectExpr("run AS context", "count AS total")
    divergence = expr(
        "surprise - listed * ln(total) + rest * ln(greatest(rest, 1) / (total * rest_expected))"
    )
    # Without smoothing the weight can be 0. Clamp it so that listed n-grams can subtract its log.
    backoff_weight = (expr("rest / rest_expected") + smoothing) / (
        col("total") + smoothing
    )
    rest_gain = log10(greatest(backoff_weight, lit(math.ulp(0))))
    return stored(
        context_stats.join(totals.hint("merge"), "context")
        .withColumn("rest", expr("total - listed"))
        .where(divergence > penalty * col("n_listed"))
        .select("context", "total", "n_listed", rest_gain.alias("rest_gain"))
    )


def _build_bloom_filter(ngrams: DataFrame) -> BloomFilter:
    words = np.zeros(
        min(ngrams.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS), np.int64
    )
    word_index = pmod(shiftright("run", WORD_SHIFT), len(words)).alias("word")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(run, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    nonzero_words = stored(
        ngrams.groupBy(word_index).agg(expr(f"bit_or({mask}) AS bits"))
    ).toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words)


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        tokens, counts = pc.value_counts(split_words(batch["text"])[0]).flatten()
        yield pa.record_batch({"token": tokens.cast(pa.string()), "count": counts})
        yield pa.record_batch({"token": [END], "count": [len(batch)]})


def _add_token_hashes(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column("run", pa.array(hash_tokens(batch["token"])))


def _pack_by_task(task_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's 8-byte values into one binary value per ``task``, preserving their order."""
    order = np.argsort(
        task_ids.astype(np.min_scalar_type(task_ids.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(changes(task_ids[order]))
    offsets = pa.py_buffer(
        (8 * np.append(group_starts, len(task_ids))).astype(np.int32)
    )
    buffers = (
        [None, offsets, pa.py_buffer(values[order])] for values in columns.values()
    )
    packed = [
        pa.Array.from_buffers(pa.binary(), len(group_starts), column_buffers)
        for column_buffers in buffers
    ]
    return pa.record_batch(
        [task_ids[order[group_starts]].astype(np.int32), *packed], ["task", *columns]
    )


def _unpack_column(
    batches: list[pa.RecordBatch], name: str, kind: type = np.int64
) -> np.ndarray:
    return np.concatenate([flatten_bytes(batch[name])[0] for batch in batches]).view(
        kind
    )


def _count_ngrams(
    batches: Batches, level: int, shorter: Broadcast, n_parts: int, own: range
) -> Batches:
    """Count each block's n-grams in the partitions ``own``. Rows are packed because most occur once."""
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        stream = TokenStream(batch["text"])
        *_, suffixes = stream.runs(level - 1)
        # Apriori pruning: an n-gram can only be frequent if both its suffix and its context are.
        maybe_frequent = shorter.value.passes(suffixes)
        positions = np.flatnonzero(
            maybe_frequent & lag_values(maybe_frequent) & (stream.place >= level)
        )
        keys, *columns = sum_ngram_counts(
            lag_values(suffixes)[positions],
            suffixes[positions],
            np.ones_like(positions),
        )
        packed = _pack_by_task(
            range_partition_ids(keys, n_parts), **dict(zip(_PACKED_COLUMNS, columns))
        )
        yield packed[slice(*np.searchsorted(packed["task"], [own.start, own.stop]))]


def _sum_partition_counts(batches: Batches, min_count: int) -> Batches:
    if batches := list(batches):
        columns = sum_ngram_counts(
            *(_unpack_column(batches, name) for name in _PACKED_COLUMNS)
        )
        yield pa.record_batch(columns, ["run", *_PACKED_COLUMNS]).filter(
            columns[-1] >= min_count
        )


def _score_frequent_ngrams(batches: Batches, depth: int, held: Broadcast) -> Batches:
    """Sum each text's score terms for broadcast n-grams, and emit the ``rare`` ones for lookup."""
    frequent, tree_filter = held.value
    index = pd.Index(frequent["run"].to_numpy())
    gains = frequent["gain"].to_numpy()
    log_counts = np.log10(frequent["root_count"].to_numpy() + 1)
    for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
        stream, n_texts = TokenStream(batch["text"]), len(batch)
        level_keys = list(stream.runs(depth))
        candidate_masks = [
            tree_filter.passes(keys) & (stream.place >= level)
            for level, keys in enumerate(level_keys)
        ]
        positions = np.flatnonzero(np.column_stack(candidate_masks))
        keys, text_ids = (
            np.column_stack(level_keys).ravel()[positions],
            stream.text[positions // len(level_keys)],
        )
        rows = index.get_indexer(keys)
        is_rare = rows < 0
        rows = rows[~is_rare]
        sum_per_text = partial(np.bincount, text_ids[~is_rare], minlength=n_texts)
        offsets = keys.itemsize * lengths_to_offsets(
            np.bincount(text_ids[is_rare], minlength=n_texts)
        )
        rare_buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(keys[is_rare]),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": stream.n_tokens,
                "number": batch["number"],
                "n_known": sum_per_text(log_counts[rows] > 0).astype(np.int64),
                "log_counts": sum_per_text(log_counts[rows]).astype(float),
                "gain": sum_per_text(gains[rows]).astype(float),
                "rare": pa.Array.from_buffers(pa.binary(), n_texts, rare_buffers),
            }
        )


def _count_lookups(batches: Batches, n_parts: int) -> Batches:
    for batch in rebatch_by_size(batches, "rare", BLOCK_BYTES):
        partition_ids, counts = distinct(
            range_partition_ids(_unpack_column([batch], "rare"), n_parts)
        )
        yield pa.record_batch({"part": partition_ids, "n": counts})


def _replicate_tree_to_tasks(batches: Batches, lanes: np.ndarray) -> Batches:
    """Replicate each n-gram to all tasks of its partition. ``lanes`` is the task count per partition."""
    task_offsets = lengths_to_offsets(lanes)
    for batch in batches:
        partition_ids = range_partition_ids(batch["run"].to_numpy(), len(lanes))
        rows, task_ids = expand_ranges(
            task_offsets[partition_ids], lanes[partition_ids]
        )
        yield _pack_by_task(
            task_ids,
            **{name: batch[name].to_numpy()[rows] for name in batch.column_names},
        )


def _route_lookups_to_tasks(batches: Batches, lanes: np.ndarray) -> Batches:
    """Route each rare n-gram to one task of its partition, salted by row ID to avoid hot keys."""
    task_offsets = lengths_to_offsets(lanes)
    for batch in rebatch_by_size(batches, "rare", BLOCK_BYTES):
        keys = _unpack_column([batch], "rare")
        row_ids = batch["number"].to_numpy()
        text_ids = lengths_to_run_ids(byte_lengths(batch["rare"]) // keys.itemsize)
        partition_ids = range_partition_ids(keys, len(lanes))
        salts = pd.util.hash_array(row_ids).view(np.int64)
        yield _pack_by_task(
            task_offsets[partition_ids] + salts[text_ids] % lanes[partition_ids],
            run=keys,
            number=row_ids[text_ids],
        )


def _score_rare_ngrams(batches: Batches) -> Batches:
    """Sum each text's score terms for rare n-grams. The tree partition (``side`` 0) must come first."""
    index = None
    for side, side_batches in group_batches_by_key(batches, "side"):
        if side == 0:
            tree_batches = list(side_batches)
            index = pd.Index(_unpack_column(tree_batches, "run"))
            # The trailing zero is for Bloom filter false positives, which ``get_indexer`` maps to -1.
            counts = np.append(_unpack_column(tree_batches, "root_count"), 0)
            gains = np.append(_unpack_column(tree_batches, "gain", np.float64), 0)
            terms = {
                "n_known": np.sign(counts),
                "log_counts": np.log10(counts + 1),
                "gain": gains,
            }
        elif index is not None:
            for batch in side_batches:
                tree_rows = index.get_indexer(_unpack_column([batch], "run"))
                row_ids = _unpack_column([batch], "number")
                group_starts = np.flatnonzero(changes(row_ids))
                sums = {
                    name: np.add.reduceat(term[tree_rows], group_starts)
                    for name, term in terms.items()
                }
                yield pa.record_batch({"number": row_ids[group_starts], **sums})
