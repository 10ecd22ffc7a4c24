"""Metrics for how well embeddings separate same-class from different-class pairs."""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
)

from twinsight.functions.draws import random_key
from twinsight.functions.names import SPLITS
from twinsight.functions.scores import has_valid_label
from twinsight.functions.vectors import is_valid_embedding
from twinsight.kernels.network import Weights
from twinsight.operators.inference import (
    with_l1_distance,
    with_scores,
    with_pair_embeddings,
)
from twinsight.operators.joins import is_small, lookup_join, prefilter_by_pairs
from twinsight.operators.ordering import with_global_row_number
from twinsight.session import checkpoint
from twinsight.sources.buckets import BucketedCopy

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000

# Probability that the error of an estimated match rate exceeds its tolerance.
FAILURE_PROBABILITY = 1e-4


def distance_quantiles(
    pairs: DataFrame,
    vectors: DataFrame | BucketedCopy,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Approximate the pairs' L1 distance percentiles per split and label with a mergeable sketch."""
    valid_pairs = pairs.filter(col("split").isin(*SPLITS) & has_valid_label())
    distances = with_l1_distance(with_pair_embeddings(valid_pairs, vectors))
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = distances.groupBy("split", "label").agg(
        count("*").alias("n_pairs"),
        lit(list(percentiles)).alias("pct"),
        percentile_approx("l1", probabilities, QUANTILE_ACCURACY).alias("l1"),
    )
    exploded = summary.select(
        "split", "label", "n_pairs", inline(arrays_zip("pct", "l1"))
    )
    return exploded.select("split", "label", "pct", "n_pairs", "l1")


def estimate_match_rates(
    vectors: DataFrame, head_weights: Weights, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of all possible pairs predicted to match, per split and true label.

    ``n_pairs`` is computed exactly from the class sizes. ``match_rate`` is estimated from a uniform
    sample of pairs, sized by Hoeffding's inequality and independent of the dataset size.
    """
    n_samples = ceil(log(2 / FAILURE_PROBABILITY) / (2 * tolerance**2))
    members = vectors.filter(
        col("split").isin(*SPLITS) & isnotnull("class_key") & is_valid_embedding()
    )
    order = ["split", "class_key", "image_id"]
    positions = with_global_row_number(members.select(order), order, "place")
    sampled = checkpoint(
        _sample_pair_positions(_class_strata(positions), n_samples, seed)
    )
    prefixes = {"left_place": "left_", "right_place": "right_"}
    can_broadcast = is_small(vectors)
    ids = positions.selectExpr("place", "image_id AS id")
    ids = (
        ids
        if can_broadcast
        else prefilter_by_pairs(ids, sampled, "place", list(prefixes))
    )
    pairs = lookup_join(sampled, ids, prefixes, key="place", small=can_broadcast)
    scored = with_scores(with_pair_embeddings(checkpoint(pairs), vectors), head_weights)
    return scored.groupBy("split", "label", "n_pairs").agg(
        avg("prediction").alias("match_rate")
    )


def _class_strata(positions: DataFrame) -> DataFrame:
    """Build one sampling stratum per class and label.

    Each holds the position ranges of its class and split, and its fraction of the split's pairs
    with that label.
    """
    classes = positions.groupBy("split", "class_key").agg(
        F.min("place").alias("start"), count("*").alias("size")
    )
    classes = checkpoint(classes)
    split_stats = classes.groupBy("split").agg(
        F.min("start").alias("split_start"),
        F.sum("size").alias("split_size"),
        expr("sum(CAST(size AS decimal(19, 0)) * size) AS squares"),
    )
    strata = classes.join(broadcast(split_stats), "split").selectExpr(
        "*",
        """stack(2,
                 1, size - 1, squares - split_size,
                 0, split_size - size, CAST(split_size AS decimal(19, 0)) * split_size - squares
           ) AS (label, partners, ordered_pairs)""",
    )
    return strata.filter("partners > 0").selectExpr(
        "*",
        "ordered_pairs div 2 AS n_pairs",
        "double(size) * partners / ordered_pairs AS share",
    )


def _sample_pair_positions(strata: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Allocate samples to strata proportionally, then pick a class member and a partner for each."""
    rounding_noise = random_key(seed, "share", "start", "label") / 2.0**64 + 0.5
    quota = floor(col("share") * n_samples + rounding_noise).cast("int")
    samples = strata.select("*", posexplode(array_repeat(lit(0), quota)))
    samples = samples.withColumns(
        {
            "member": pmod(random_key(seed, "member", "start", "label", "pos"), "size"),
            "partner": pmod(
                random_key(seed, "partner", "start", "label", "pos"), "partners"
            ),
        }
    )
    return samples.selectExpr(
        "split",
        "label",
        "n_pairs",
        "pos AS draw_no",
        "start + member AS left_place",
        """if(label = 1,
              start + (member + 1 + partner) % size,
              split_start + (start - split_start + size + partner) % split_size) AS right_place""",
    ).repartition("left_place", "draw_no")
