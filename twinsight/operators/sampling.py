"""Reproducible sampling of positive (same-class) and negative (different-class) pairs.

Sampling works on the ids of any labelled table; pixels or vectors are joined afterwards.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from math import comb
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    when,
)

from twinsight.functions.draws import random_key, permute_index, random_pair
from twinsight.functions.names import SPLITS
from twinsight.operators.joins import MAX_BROADCAST_ROWS
from twinsight.operators.ordering import (
    MAX_GROUP_LIMIT,
    top_n_per_group,
    with_random_row_number,
    with_random_order_prefix_sums,
)
from twinsight.session import checkpoint

SAMPLES_PER_TASK = 250_000


class Quota(NamedTuple):
    """Number of classes to sample for positive pairs, and number of negative pairs."""

    positives: int
    negatives: int


Quotas = Mapping[str, Quota]

DEFAULT_QUOTAS = {"train": Quota(500, 700), "test": Quota(149, 223)}


class PairSampler:
    """Samples pairs per split from ``df``, which needs a ``split``, a unique id and a class.

    Rows with a null class are ignored. Classes are sampled uniformly regardless of size, and the
    result is deterministic for a given seed, independent of row order and partitioning.
    """

    def __init__(
        self,
        df: DataFrame,
        seed: int = 0,
        splits: Sequence[str] = SPLITS,
        id_column: str = "image_id",
        class_column: str = "class_key",
    ):
        self._seed, self._splits = seed, list(splits)
        self._members = df.select(
            "split",
            col(class_column).alias("class_key"),
            col(id_column).alias("member"),
        ).filter(col("split").isin(self._splits) & isnotnull("class_key"))

    def covering_quotas(self, ratio: Quota = DEFAULT_QUOTAS["train"]) -> Quotas:
        """Return quotas that cover every class, with the given positive-to-negative ratio."""
        return {
            split: Quota(count, count * ratio.negatives // ratio.positives)
            for split, count in self._class_counts.items()
        }

    def classes(self, quotas: Quotas) -> DataFrame:
        """Return the sampled classes and their sizes."""
        return self._picked(quotas).selectExpr(
            "split", "class_no draw_no", "class_key", "n_images"
        )

    def positives(self, quotas: Quotas) -> DataFrame:
        """Return two distinct members per sampled class, or null ids for a singleton class."""
        return self._picked(quotas).selectExpr(
            "split",
            "class_no AS draw_no",
            "class_key",
            "if(n_images > 1, left_id, NULL) AS left_id",
            "if(n_images > 1, right_id, NULL) AS right_id",
        )

    def class_pairs(self, quotas: Quotas) -> DataFrame:
        """Sample unordered pairs of distinct classes without replacement."""
        return (
            self._sides(quotas)
            .groupBy("split", "draw_no")
            .agg(*_pivot_by_side("class_key", "class"))
        )

    def negatives(self, quotas: Quotas) -> DataFrame:
        """Sample one member of each class in ``class_pairs``, independently for every pair."""
        sample_key = random_key(self._seed, "negative", "split", "draw_no", "side")
        sides = checkpoint(
            self._sides(quotas).withColumn("member_no", pmod(sample_key, "n_images"))
        )
        members = self._members
        class_cols = ["split", "class_key"]
        if 2 * sum(quota.negatives for quota in quotas.values()) <= MAX_BROADCAST_ROWS:
            members = members.join(
                broadcast(sides.select(class_cols)), class_cols, "left_semi"
            )
        sample_key = random_key(self._seed, "member", "member")
        numbered = with_random_row_number(
            members, class_cols, sample_key, ["member"], "member_no"
        )
        return (
            sides.join(numbered, [*class_cols, "member_no"])
            .groupBy("split", "draw_no")
            .agg(*_pivot_by_side("class_key", "class"), *_pivot_by_side("member", "id"))
        )

    def labelled(self, quotas: Quotas) -> DataFrame:
        """Return positives (label 1) and negatives (label 0), each numbered from 0 per split."""
        sampled_classes = self._shuffled_classes.filter(
            col("class_no") < _class_quota(quotas)
        )
        positives = sampled_classes.filter("n_images > 1").selectExpr(
            "split",
            "1 AS label",
            "pairable_no AS draw_no",
            "left_id",
            "right_id",
            "class_key AS left_class",
            "class_key AS right_class",
        )
        return positives.unionByName(self.negatives(quotas).withColumn("label", lit(0)))

    @cached_property
    def _all_classes(self) -> DataFrame:
        """One row per class, with its size, positive pair and random sort key (``place``)."""
        classes = self._members.groupBy("split", "class_key").agg(
            F.count("*").alias("n_images"), *random_pair(self._seed, "member")
        )
        return classes.withColumn(
            "place", random_key(self._seed, "class", "split", "class_key")
        )

    @cached_property
    def _shuffled_classes(self) -> DataFrame:
        """Classes numbered per split in ``place`` order, both overall and among non-singletons."""
        classes = checkpoint(self._all_classes)
        sort_key = col("place")
        counters = {"class_no": "1", "pairable_no": "int(n_images > 1)"}
        return checkpoint(
            with_random_order_prefix_sums(
                classes, ["split"], sort_key, ["class_key"], counters
            )
        )

    @cached_property
    def _class_counts(self) -> dict[str, int]:
        counts = dict(self._shuffled_classes.groupBy("split").count().collect())
        return {split: counts.get(split, 0) for split in self._splits}

    def _picked(self, quotas: Quotas) -> DataFrame:
        """Return the sampled classes. Small quotas use a top-N to avoid numbering every class."""
        max_quota = max(quota.positives for quota in quotas.values())
        if max_quota <= MAX_GROUP_LIMIT:
            top_n = top_n_per_group(
                self._all_classes, ["split"], ["place", "class_key"], max_quota, "rank"
            )
            classes = top_n.selectExpr("*", "rank - 1L AS class_no")
        else:
            classes = self._shuffled_classes
        return classes.filter(col("class_no") < _class_quota(quotas))

    def _sides(self, quotas: Quotas) -> DataFrame:
        """Return two rows for each sampled class pair, one per side."""
        samples = [
            self._draw_sides(split, quota.negatives) for split, quota in quotas.items()
        ]
        classes = self._shuffled_classes.select(
            "split", "class_no", "class_key", "n_images"
        )
        return reduce(DataFrame.union, samples).join(classes, ["split", "class_no"])

    def _draw_sides(self, split: str, quota: int) -> DataFrame:
        """Sample class pairs by index, so cost scales with the quota rather than with all pairs.

        With C classes, index p pairs class p mod C with class (p + p div C + 1) mod C. The first
        C(C-1)/2 indices enumerate every unordered pair exactly once.
        """
        n_classes = self._class_counts[split]
        n_samples = min(quota, comb(n_classes, 2))
        samples = self._members.sparkSession.range(
            0, n_samples, 1, n_samples // SAMPLES_PER_TASK + 1
        )
        pair_index = permute_index(
            "id", comb(n_classes, 2), self._seed, f"class pair:{split}"
        )
        samples = samples.select(lit(split).alias("split"), "id", pair_index.alias("p"))
        return samples.selectExpr(
            "split",
            "id AS draw_no",
            f"""stack(2, 'left', p % {n_classes}, 'right', (p + p div {n_classes} + 1) % {n_classes})
                AS (side, class_no)""",
        )


def shuffle(pairs: DataFrame, key_columns: Sequence[str], seed: int = 0) -> DataFrame:
    """Add ``seq_no``, a random row number per split. ``key_columns`` must be unique per split."""
    sort_key = random_key(seed, "shuffle", "split", *key_columns)
    return with_random_row_number(pairs, ["split"], sort_key, key_columns, "seq_no")


def compute_pair_capacity(
    images: DataFrame, quotas: Quotas = DEFAULT_QUOTAS
) -> DataFrame:
    """Compute the number of pairs available in each split from its class sizes."""
    members = images.filter(col("split").isin(*quotas) & isnotnull("class_key"))
    classes = members.groupBy("split", "class_key").agg(F.count("*").alias("size"))
    classes = classes.withColumn(
        "n_splits", F.count("*").over(Window.partitionBy("class_key"))
    )
    split_stats = classes.groupBy("split").agg(
        F.sum("size").alias("n_images"),
        F.count("*").alias("n_classes"),
        count_if(col("size") > 1).alias("pairable_classes"),
        F.max("size").alias("largest_class"),
        count_if(col("n_splits") > 1).alias("shared_classes"),
        _count_unordered_pairs(F.count("*")).cast("long").alias("class_pairs"),
        F.sum(_count_unordered_pairs(col("size")))
        .cast("long")
        .alias("same_class_pairs"),
    )
    n_sampled_classes = least(_class_quota(quotas), "n_classes")
    expected_positives = n_sampled_classes * col("pairable_classes") / col("n_classes")
    return split_stats.withColumn("expected_positives", expected_positives)


def _class_quota(quotas: Quotas) -> Column:
    limits = [
        when(col("split") == split, quota.positives) for split, quota in quotas.items()
    ]
    return coalesce(*limits)


def _count_unordered_pairs(count: Column) -> Column:
    return count.cast("decimal(19, 0)") * (count - 1) / 2


def _pivot_by_side(column: str, suffix: str) -> list[Column]:
    return [
        expr(f"max({column}) FILTER (WHERE side = '{side}') AS {side}_{suffix}")
        for side in ("left", "right")
    ]
