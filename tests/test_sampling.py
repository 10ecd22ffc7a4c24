"""Test that sampling is uniform and deterministic for a given seed."""

from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import desc

from twinsight.functions.draws import permute_index
from twinsight.operators import sampling
from twinsight.operators.sampling import PairSampler, Quota, shuffle


def make_collection_df(spark, n_rows: int, class_expr: str):
    columns = [
        "id AS image_id",
        "'train' AS split",
        f"string({class_expr}) AS class_key",
    ]
    return spark.range(n_rows).selectExpr(*columns)


def assert_uniform(samples, outcomes):
    """Assert uniformity with a chi-squared test, using a tolerance of five standard deviations."""
    counts, outcomes = Counter(samples), list(outcomes)
    assert set(counts) <= set(outcomes)
    expected = counts.total() / len(outcomes)
    dof = len(outcomes) - 1
    statistic = sum(
        (counts[outcome] - expected) ** 2 / expected for outcome in outcomes
    )
    assert statistic < dof + 5 * np.sqrt(2 * dof)


@pytest.mark.parametrize("size", [1, 2, 17, 1024, 5000])
def test_permutation_is_bijective(spark, size):
    permuted = spark.range(size).select(permute_index("id", size, 0, "test")).collect()
    assert sorted(row[0] for row in permuted) == list(range(size))


def test_permutation_is_uniform_over_large_range(spark):
    permuted = (
        spark.range(5000).select(permute_index("id", 5 * 10**17, 0, "test")).collect()
    )
    assert_uniform((row[0] // 10**16 for row in permuted), range(50))


@pytest.mark.parametrize("n_classes", [1, 2, 7, 8])
def test_large_quota_returns_all_class_pairs(spark, n_classes):
    pairs_df = PairSampler(make_collection_df(spark, n_classes, "id")).class_pairs(
        {"train": Quota(0, 99)}
    )
    sampled_pairs = [tuple(sorted(map(int, row[2:]))) for row in pairs_df.collect()]
    assert sorted(sampled_pairs) == list(combinations(range(n_classes), 2))


def test_sampling_is_uniform_with_skewed_class_sizes(spark):
    images_df = make_collection_df(spark, 9000, "least(id div 3, 1999)")
    rows = PairSampler(images_df).labelled({"train": Quota(1000, 6000)}).collect()
    positives = [
        row for row in rows if row["label"] == 1 and row["left_class"] != "1999"
    ]
    negatives = [row for row in rows if row["label"] == 0]
    assert_uniform((int(row["left_class"]) // 100 for row in positives), range(20))
    member_pairs = ((row["left_id"] % 3, row["right_id"] % 3) for row in positives)
    assert_uniform(member_pairs, permutations(range(3), 2))
    class_pairs = [
        (int(row["left_class"]), int(row["right_class"])) for row in negatives
    ]
    assert_uniform((class_id for pair in class_pairs for class_id in pair), range(2000))
    assert_uniform(
        (left // 200 * 10 + right // 200 for left, right in class_pairs), range(100)
    )
    assert_uniform(
        (row["left_id"] % 3 * 3 + row["right_id"] % 3 for row in negatives), range(9)
    )


def test_sample_depends_on_seed_not_partitioning(spark, monkeypatch):
    images_df = make_collection_df(spark, 600, "id % 130")
    quotas = {"train": Quota(40, 90)}

    def sample_pairs(df, seed):
        pairs_df = PairSampler(df, seed).labelled(quotas)
        return sorted(shuffle(pairs_df, ["label", "draw_no"], seed).collect())

    baseline = sample_pairs(images_df, 0)
    assert len(set(baseline) & set(sample_pairs(images_df, 1))) < 3
    monkeypatch.setattr(sampling, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("twinsight.operators.ordering.parallelism", lambda _: 500)
    assert (
        sample_pairs(images_df.orderBy(desc("image_id")).repartition(3), 0) == baseline
    )


def test_larger_quota_extends_smaller_sample(spark):
    sampler = PairSampler(make_collection_df(spark, 4000, "id div 2"))
    small_sample, large_sample = (
        sorted(sampler.positives({"train": Quota(n, 0)}).collect()) for n in (30, 1500)
    )
    assert (len(large_sample), large_sample[:30]) == (1500, small_sample)


def test_shuffle_order_is_independent_of_ids(spark):
    rows = shuffle(make_collection_df(spark, 5000, "0"), ["image_id"]).collect()
    assert_uniform(
        (row["image_id"] // 500 * 10 + row["seq_no"] // 500 for row in rows), range(100)
    )
