"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's weight. Sorting by
finish time makes every prefix of the stream follow the weights, and an exhausted source's share is
redistributed to the others. The mix is the prefix that fills the budget.

A long document that cannot finish before the cutoff would cause head-of-line blocking. So, starting
at the first copy that exceeds its source's target, long copies are requeued behind short ones.

Only ids and sizes are sorted. Prefix sums are computed per range, so a source can be of any size,
and the sources stay in a DataFrame, so there can be any number of them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from twinsight.functions.draws import random_key
from twinsight.llm.columns import NON_WHITESPACE_PATTERN, text_or_empty
from twinsight.llm.rows import (
    join_lookup_table,
    join_and_deduplicate,
    row_key,
    unused_column_name,
    stored,
    with_struct_fields,
)
from twinsight.operators.ordering import (
    with_global_row_number,
    with_prefix_sums,
    with_random_order_prefix_sums,
)

# Adds ``weight`` to a DataFrame with one row per ``source``. ``queue`` sorts by name, nulls last.
Weighting = Callable[[DataFrame], DataFrame]

# A copy is long if its size exceeds its source's remaining target divided by this value.
LONG_DOCUMENT_DIVISOR = 20


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix, without the document texts.

    ``documents`` has ``key``, ``doc_id``, ``size``, and the ``source`` with its ``source_size``,
    ``weight`` and ``target`` in words. ``stream`` has the ``key``, ``size``, ``epoch`` and
    ``word_offset`` of every selected copy; the offsets define the read order.
    """

    documents: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of ``copies`` and words ``taken`` per document."""
        copy_counts = self.stream.groupBy("key").agg(count("*").alias("copies"))
        with_counts = self.documents.join(copy_counts, "key", "left").fillna(
            {"copies": 0}
        )
        return with_counts.withColumn("taken", col("copies") * col("size")).drop("key")

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per selected copy, with its ``epoch`` and ``word_offset``."""
        positions = collect_list(struct("epoch", "word_offset")).alias("places")
        temp_col = unused_column_name(docs, "taken")
        selected_docs = join_and_deduplicate(
            docs, _key(), self.stream.groupBy("key").agg(positions), temp_col
        )
        copies = selected_docs.withColumn(temp_col, explode(col(temp_col)["places"]))
        return with_struct_fields(copies, col(temp_col)).drop(temp_col)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. Sources with weight 0 are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        pattern_index = (col("rank") % len(pattern)).cast("int")
        ranked = with_global_row_number(sources, ["queue"], "rank")
        return ranked.withColumn(
            "weight", lit([float(w) for w in pattern])[pattern_index]
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the words in ``docs``, with at most ``max_epochs`` per source.

    Documents are never split, so a source misses its target by about one short document. The last
    document is selected if most of it fits, and a very long one only if its source has room. The
    order depends only on the rows and ``seed``, with ties in finish time broken by source.

    Null sources are grouped as one source. Null or empty text has size 0 and is never selected, and
    empty input gives an empty mix. Rows are deduplicated by id, source and text. ``MixPlan.rows``
    preserves other columns unless they share a name with an output column.
    """
    size = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _key().alias("key"), _source_sort_key().alias("queue"), size.alias("size")
    )
    doc_sizes = stored(doc_sizes.distinct())
    source_name = when(col("queue").startswith("0"), expr("substr(queue, 2)"))
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stored(weighting(stored(sources.withColumn("source", source_name))))
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    documents = join_lookup_table(
        doc_sizes, _with_targets(sources, word_budget, max_epochs), "queue"
    )

    epochs = explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch")
    copies = documents.filter("size > 0 AND weight > 0").select("*", epochs)
    shuffle_key = random_key(seed, "mix", "key", "epoch")
    queued = with_random_order_prefix_sums(
        copies, ["queue", "epoch"], shuffle_key, ["key"], {"sent": "size"}
    )
    queued = queued.withColumn("sent", expr("epoch * source_size + sent"))
    queued = _requeue_overflow_copies(stored(queued.drop("source", "source_size")))
    finish_times = queued.selectExpr(
        "key", "queue", "epoch", "size", "(sent + size) / weight AS finish"
    )
    stream = with_prefix_sums(
        finish_times, [], ["finish", "queue"], {"word_offset": "size"}
    )
    stream = stream.filter(col("word_offset") + col("size") / 2 <= word_budget)
    return MixPlan(
        documents.select(
            "key", "key.doc_id", "size", "source", "source_size", "weight", "target"
        ),
        stream.select("key", "size", "epoch", "word_offset"),
    )


def _requeue_overflow_copies(queued: DataFrame) -> DataFrame:
    """Requeue copies that end past the target: short ones in their order, then long ones by size."""
    exceeds_target = col("sent") + col("size") > col("target")
    overflow = queued.filter(exceeds_target)
    overflow = join_lookup_table(
        overflow,
        stored(overflow.groupBy("queue").agg(F.min("sent").alias("start"))),
        "queue",
    )
    overflow = overflow.withColumn(
        "bulk", expr(f"greatest(size, (target - start) / {LONG_DOCUMENT_DIVISOR})")
    )
    overflow = with_prefix_sums(
        overflow, ["queue"], ["bulk", "sent"], {"ahead": "size"}
    )
    overflow = overflow.withColumn("sent", col("start") + col("ahead"))
    return queued.filter(~exceeds_target).union(overflow.select(queued.columns))


def _source_sort_key() -> Column:
    """Encode the source as a non-null key that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _key() -> Column:
    return row_key(_source_sort_key())


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``: the words each source would contribute if documents could be split anywhere.

    Each candidate end time assumes that the first k sources to run out are exhausted and the others
    share the remaining words. The maximum over all k is the virtual time when the budget is spent.
    """
    supply = col("source_size") * max_epochs
    active_sources = sources.filter("weight > 0").withColumn("supply", supply)
    exhaustion_times = active_sources.withColumn("ends", col("supply") / col("weight"))
    cumulative = with_prefix_sums(
        exhaustion_times, [], ["ends", "queue"], {"spent": "supply", "idle": "weight"}
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    candidate_end_time = try_divide(
        word_budget - col("spent"), total_weight - col("idle")
    )
    end_time = cumulative.agg(F.max(candidate_end_time)).first()[0] or 0.0
    target = when(col("weight") > 0, least(supply, end_time * col("weight"))).otherwise(
        0.0
    )
    return sources.withColumn("target", target)
