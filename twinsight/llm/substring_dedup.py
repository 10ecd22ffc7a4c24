"""Removing every long passage that the corpus has more than once (Lee et al., 2022).

Repeats are read from merged Burrows-Wheeler transforms. One transform of a whole corpus would take
a shuffle for each symbol of depth, so the work is first divided in a way that loses nothing:

1. Texts are cut into segments, such that equal windows lie in segments with the same anchor. A
   segment whose anchor stands nowhere else can hold no repeat, and is never fetched.
2. The others go to the part that their anchor's first occurrence names. The segments of a copied
   passage thus stay together, and travel as one piece.
3. A task cuts its pieces into shards, transforms each, and merges the transforms. Rows with a whole
   window in common form the repeated intervals.
4. An anchor with too many segments for one merge is divided over several parts. A window may then
   have one copy in each of two parts, so their intervals are compared as well: first by a much
   longer anchor, the core, which rules out nearly all, and then by digest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from twinsight.arrow import Batches, map_batches
from twinsight.llm.columns import bind_once, sum_over, text_or_empty
from twinsight.llm.kernels import minimizers
from twinsight.llm.kernels.batches import rebatch_by_size, flatten_bytes, rebatch_by_key
from twinsight.llm.kernels.repeats import STRIP_SCHEMA, merge_pieces
from twinsight.llm.rows import (
    attach,
    key_field_ddl,
    row_key,
    unused_column_name,
    stored,
    with_struct_fields,
)
from twinsight.operators.joins import lookup_join
from twinsight.operators.ordering import top_n_per_group
from twinsight.session import parallelism

# Bytes that a task cuts into segments, and that it merges, at a time.
SCAN_BYTES = 2 << 20
MERGE_BYTES = 256 << 10

# A part is laid out for about 2^16 windows: the more copies a passage has, the less of it.
PARTITION_BITS = 16


def remove_repeated_passages(
    docs: DataFrame, window: int = 200, segments_per_part: int = 256
) -> DataFrame:
    """``docs`` with the ``spans`` removed, ``n_bytes``, ``n_removed`` and the ``kept_bytes``.

    A UTF-8 byte goes if it lies in a string of ``window`` bytes that also starts anywhere else, in
    the same document or another. All copies go, and all are judged on the input. ``spans`` has the
    maximal removed runs as byte offsets ``start`` and ``end``. A cut may split a character, so
    ``kept_bytes`` is binary; ``make_valid_utf8`` turns it into text again.

    A null text is empty, and texts shorter than a window stay whole. Repeated rows are copies of
    each other like any others. ``segments_per_part`` bounds a merge and does not change the result.
    A very long text is searched whole, and an empty table stays empty. Other columns pass through,
    unless they have the name of a result.
    """
    data = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("key"), data.alias("data"))
    found = _find_repeated_spans(texts, window, segments_per_part)
    pieces = sort_array(collect_set(struct("start", "end")))
    by_text = found.groupBy("key").agg(
        bind_once(pieces, _merge_overlapping_spans).alias("spans")
    )

    name = unused_column_name(docs, "repeats")
    marked = attach(docs, row_key(), by_text.hint("merge"), name, "left")
    spans = coalesce(col(name)["spans"], array())
    return with_struct_fields(
        marked, bind_once(data, lambda whole: _remove_spans(whole, spans))
    ).drop(name)


def _find_repeated_spans(
    texts: DataFrame, window: int, segments_per_part: int
) -> DataFrame:
    """``key``, ``start`` and ``end`` of repeated stretches, which may overlap."""
    candidates = _find_candidate_pieces(texts, window, segments_per_part)
    dealt = candidates.repartition(parallelism(texts.sparkSession), "part")
    merge = partial(_merge_batches, window=window)
    schema = f"{key_field_ddl(texts)}, start int, end int, strip {STRIP_SCHEMA}"
    merged = stored(map_batches(dealt.sortWithinPartitions("part"), merge, schema))
    strips = merged.filter("strip IS NOT NULL").select("key", "start", "strip.*")
    return (
        merged.filter("strip IS NULL")
        .drop("strip")
        .union(_find_cross_partition_repeats(strips, window))
    )


def _find_cross_partition_repeats(strips: DataFrame, window: int) -> DataFrame:
    """The windows that stand for an interval in two parts. No group has two rows of one part."""
    n_strips = F.sum("n_strips").over(Window.partitionBy("core"))
    counted = (
        strips.filter("n_strips > 0")
        .withColumn("n_strips", n_strips)
        .filter("n_strips > 1")
    )
    windows = (
        counted.union(strips.filter("n_strips = 0"))
        .filter("NOT settled")
        .union(strips.filter("settled").dropDuplicates(["data", "places"]))
        .select("key", "start", "data", explode("places").alias("place"))
        .selectExpr(
            "key",
            "start + place AS start",
            f"unhex(md5(substring(data, place + 1, {window}))) AS digest",
        )
    )
    n_parts = count("*").over(Window.partitionBy("digest"))
    repeated = windows.withColumn("n_parts", n_parts).filter("n_parts > 1")
    return repeated.selectExpr("key", "start", f"start + {window} AS end")


def _find_candidate_pieces(
    texts: DataFrame, window: int, segments_per_part: int
) -> DataFrame:
    """The bytes of the segments whose anchor recurs, with the ``part`` that is to merge them."""
    schema = (
        f"{key_field_ddl(texts)}, start int, windows int, anchor long, echoes boolean"
    )
    segments = stored(
        map_batches(texts, partial(_segment_batches, window=window), schema)
    )
    place = expr("shiftleft(bigint(hash(key)), 31) + start")
    shared = (
        segments.groupBy("anchor")
        .agg(
            count("*").alias("n"),
            F.min(place).alias("origin"),
            expr("any(echoes) AS echoes"),
        )
        .filter("n > 1 OR echoes")
        .drop("echoes")
    )
    wanted = lookup_join(
        segments.drop("echoes"), stored(shared), {"anchor": ""}, "anchor", counted="n"
    )
    wanted = wanted.selectExpr(
        "*",
        f"n > {segments_per_part} AS divided",
        f"greatest({PARTITION_BITS} - 3 * int(ceil(log(8, n + 0.5))), 0) AS reach",
        f"""if(divided, xxhash64(anchor, pmod(xxhash64(key, start), ceil(n / {segments_per_part}))),
            xxhash64(reach, origin >> reach)) AS part""",
    )
    listed = sort_array(
        collect_set(struct("start", "windows", "origin", "part", "divided"))
    )
    # Repeated rows are fetched once, with their number: each has a segment that starts at 0.
    copies = greatest(count_if(col("start") == 0), lit(1)).alias("copies")
    by_text = stored(
        wanted.groupBy("key").agg(
            bind_once(listed, _merge_adjacent_segments).alias("pieces"), copies
        )
    )
    return (
        top_n_per_group(texts, ["key"], ["key"], 1, "copy")
        .join(by_text.hint("merge"), "key")
        .select("key", "data", "copies", inline("pieces"))
        .withColumn("data", expr(f"substring(data, start + 1, windows + {window - 1})"))
    )


def _merge_adjacent_segments(segments: Column) -> Column:
    """Join the segments of one part that follow each other, both here and at their origin."""

    def breaks(before: Column, after: Column) -> Column:
        follows = before["start"] + before["windows"] == after["start"]
        follows &= (before["part"] == after["part"]) & (
            before["origin"] < after["origin"]
        )
        return ~follows.eqNullSafe(True)

    def piece(first: Column, last: Column) -> Column:
        return first.withField(
            "windows", last["start"] + last["windows"] - first["start"]
        )

    firsts = F.filter(segments, lambda this, i: breaks(get(segments, i - 1), this))
    lasts = F.filter(segments, lambda this, i: breaks(this, get(segments, i + 1)))
    return zip_with(firsts, lasts, piece)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Join overlapping spans. A run begins where all the spans before it have ended."""

    def join(starts: Column, ends: Column) -> Column:
        firsts = F.filter(
            starts, lambda at, i: coalesce(at > get(ends, i - 1), lit(True))
        )
        lasts = F.filter(
            ends, lambda at, i: coalesce(at < get(starts, i + 1), lit(True))
        )
        return zip_with(
            firsts, lasts, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    both = array(spans["start"], sort_array(spans["end"]))
    return bind_once(both, lambda edges: join(edges[0], edges[1]))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    # Strings are joined byte by byte, whether or not each is valid UTF-8.
    kept = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return struct(
        spans.alias("spans"),
        length(data).cast("long").alias("n_bytes"),
        sum_over(spans, lambda span: span["end"] - span["start"]).alias("n_removed"),
        concat_ws("", kept).cast("binary").alias("kept_bytes"),
    )


def _segment_batches(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_size(batches, "data", SCAN_BYTES):
        found = minimizers.cut(
            *flatten_bytes(batch["data"]), window, max(1, window // 4)
        )
        if len(found.text):
            yield pa.record_batch(
                {
                    "key": batch["key"].take(found.text),
                    "start": found.start.astype(np.int32),
                    "windows": found.windows.astype(np.int32),
                    "anchor": found.anchor,
                    "echoes": found.echoes,
                }
            )


def _merge_batches(batches: Batches, window: int) -> Batches:
    for pieces in rebatch_by_key(rebatch_by_size(batches, "data", MERGE_BYTES), "part"):
        yield from filter(len, merge_pieces(pieces, window))
