"""Detect benchmark contamination in training documents, using suffix arrays of the corpus.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in it to find all occurrences of the suffix's
leading words. Consecutive occurrences are merged into maximal verbatim matches.

The corpus is read once and never shuffled, and each shard is sorted once. The benchmark is stored
in the shared folder as bounded-size blocks, which are matched against each shard one at a time.
"""

import pickle
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    octet_length,
    sort_array,
    when,
)

from twinsight.arrow import Batches, batch_udf, map_batches
from twinsight.llm.columns import bind_once, text_or_empty
from twinsight.llm.kernels.arrays import chunk_by_size
from twinsight.llm.kernels.batches import rebatch_by_size, byte_lengths
from twinsight.llm.kernels.overlap import BenchmarkBlock, CorpusShard
from twinsight.llm.rows import with_struct_fields
from twinsight.session import apply_defaults, get_shared_folder
from twinsight.storage import Folder, UniqueFolder

SHARD_BYTES = 4 << 20

_SUMMARY_SCHEMA = """struct<n_words: long, item_ids: array<string>, n_hit: long,
    spans: array<struct<start: long, end: long>>, longest_match: long, longest_start: long>"""
_MATCH_SCHEMA = "start long, length long, item_id string, item_start long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with their overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Words are compared ignoring ASCII case and punctuation, and positions are zero-based. A match
    requires ``window`` consecutive words of an item, or the whole item if shorter. Added columns:

    - ``n_words``: the document's word count
    - ``n_hit`` and ``spans``: the number of matched words, and their ``start`` to ``end`` ranges
    - ``longest_match`` and ``longest_start``: the word length and start of the first longest match
    - ``item_ids``: the distinct ids of the matched items, as sorted strings
    - ``contaminated``: whether there are matches covering at least ``min_share`` of the words

    Null and empty texts have no words and match nothing. Long documents and items are never
    truncated. Duplicate documents get the same result, and duplicate items count once. An item with
    a null id can match, but is omitted from ``item_ids``. Empty input returns no rows, and an empty
    benchmark matches nothing. Other columns pass through unless an added column has the same name.
    """
    return with_struct_fields(
        docs,
        _contamination_result(
            _BenchmarkIndex(benchmark, window, block_bytes), min_share
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, leaving the rest unchanged."""
    result = _contamination_result(
        _BenchmarkIndex(benchmark, window, block_bytes), min_share
    )
    return docs.filter(~result["contaminated"])


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8 << 20
) -> DataFrame:
    """Return one row for each maximal verbatim match that ``find_contamination`` summarises.

    Each row has the ``doc_id``, the match's ``start`` and ``length`` in words, and its location in
    the benchmark as ``item_id`` and ``item_start``.
    """
    index = _BenchmarkIndex(benchmark, window, block_bytes)

    def match_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", SHARD_BYTES):
            shard = CorpusShard(batch["text"], window)
            for doc_indices, columns in (
                matches for block in index for matches in shard.matches(block)
            ):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(doc_indices)} | columns
                )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_batches(
        texts, match_shards, f"doc_id {texts.dtypes[0][1]}, {_MATCH_SCHEMA}"
    )


class _BenchmarkIndex:
    """Deduplicated benchmark items, written by executors as blocks that any task can iterate over."""

    def __init__(self, benchmark: DataFrame, window: int, block_bytes: int):
        apply_defaults(benchmark.sparkSession)
        items = benchmark.select(
            col("item_id").cast("string"), text_or_empty().alias("text")
        )
        n_partitions = ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
        )
        folder = UniqueFolder(
            get_shared_folder(benchmark.sparkSession), "benchmark"
        ).location

        def write_blocks(batches: Batches) -> Batches:
            for block_id, block in enumerate(
                rebatch_by_size(batches, "text", block_bytes)
            ):
                name = f"{TaskContext.get().partitionId()}-{block_id}"
                Folder(folder).write(name, pickle.dumps(BenchmarkBlock(block, window)))
                yield pa.record_batch({"name": [name]})

        distinct_items = items.repartition(n_partitions, *items.columns).distinct()
        self._names = [
            name
            for (name,) in map_batches(
                distinct_items, write_blocks, "name string"
            ).collect()
        ]
        self.window, self._folder = window, folder

    def __iter__(self) -> Iterator[BenchmarkBlock]:
        return (_read_block(self._folder, name) for name in self._names)


@lru_cache(maxsize=1)
def _read_block(folder: str, name: str) -> BenchmarkBlock:
    return pickle.loads(Folder(folder).read(name))


def _contamination_result(index: _BenchmarkIndex, min_share: float) -> Column:
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = (
            texts[rows] for rows in chunk_by_size(byte_lengths(texts), SHARD_BYTES)
        )
        return pa.concat_arrays(
            [CorpusShard(shard, index.window).summary(index) for shard in shards]
        )

    def flag_contamination(summary: Column) -> Column:
        item_ids = sort_array(array_distinct(array_compact(summary["item_ids"])))
        meets_threshold = when(
            summary["n_hit"] > 0, summary["n_hit"] / summary["n_words"] >= min_share
        )
        return summary.withField("item_ids", item_ids).withField(
            "contaminated", meets_threshold.otherwise(False)
        )

    return bind_once(
        batch_udf(search_shards, _SUMMARY_SCHEMA)(text_or_empty()), flag_contamination
    )
