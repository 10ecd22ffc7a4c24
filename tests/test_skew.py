"""Test the code paths for large or skewed data by lowering the size thresholds."""

from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force as slow
from tests.tables import assert_same_rows, collect_rows
from twinsight.operators import components, joins, neighbors
from twinsight.operators.catalog import paginate_class_members
from twinsight.operators.ordering import with_prefix_sums
from twinsight.plans.registry import JOBS
from twinsight.session import create_small_df, temporary_defaults


@pytest.fixture
def partitions_stay_apart(spark):
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, partitions_stay_apart, hot_key
):
    skewed_df = spark.range(9000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS left_id"
    )
    lookup_df = spark.range(8000).selectExpr("id AS image_id", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, {"left_id": ""}, how="left")
    rows = joined_df.select("*", spark_partition_id().alias("task")).collect()
    assert sorted(row["id"] for row in rows) == list(range(9000))
    for row in rows:
        assert row["value"] == (
            -row["left_id"] if row["left_id"] in range(8000) else None
        )
    assert np.bincount([row["task"] for row in rows]).max() < 2000


def test_salt_count_scales_with_key_frequency_at_high_parallelism(spark, monkeypatch):
    monkeypatch.setattr(joins, "parallelism", lambda _: 1000)
    counts_df = spark.range(700).selectExpr(
        "id AS key", f"id * {joins.ROWS_PER_SALT} AS count"
    )
    assert dict(joins._compute_hot_key_salts(counts_df).collect()) == {
        key: 4 * key for key in range(2, 700)
    }


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 40)",
        "binary(space(80))",
        "array_repeat(id, 10)",
        "struct(id, space(80) AS s)",
    ],
)
def test_few_wide_rows_can_exceed_broadcast_byte_limit(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 800)
    dfs = (
        spark.range(n).selectExpr(f"{value} AS `a.b`", "string(NULL) c")
        for n in (0, 10, 11)
    )
    assert list(map(joins.is_small, dfs)) == [True, True, False]


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_by_class",
        "approx_all_pairs_rates",
        "best_threshold",
        "build_pair_sets",
        "convert_new_files",
        "match_groups",
        "one_shot_classify",
        "one_shot_recognition",
        "pair_store",
        "stream_route",
        "stream_score_pairs",
        "unseen_class_accuracy",
        "validate_pair_sets",
        "verification_set_distances",
        "verify_pairs",
        "write_class_tree",
    ],
)
def test_salted_shuffles_give_the_same_result(spark, small, request, name):
    expected = collect_rows(JOBS[name](spark, small.dir))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(JOBS[name](spark, small.dir), expected)


def test_prefix_sums_span_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 2, NULL) AS kind")
    prefix_sums_df = with_prefix_sums(df, ["kind"], ["id"], {"before": "id"})
    for group in slow.group_rows(
        sorted(prefix_sums_df.collect()), lambda row: row["kind"]
    ).values():
        expected = accumulate((row["id"] for row in group[:-1]), initial=0)
        assert [row["before"] for row in group] == list(expected)


def test_pagination_respects_page_size_and_keeps_all_members(spark):
    images_df = spark.range(250).selectExpr(
        "249 - id AS image_id", "'test' split", "'7' class_key"
    )
    pages = [
        row["image_ids"]
        for row in sorted(paginate_class_members(images_df, 100).collect())
    ]
    assert pages == [list(range(100)), list(range(100, 200)), list(range(200, 250))]


def make_vectors_df(spark, vectors):
    return create_small_df(spark, enumerate(vectors), "id bigint, vector array<double>")


@pytest.mark.parametrize("weighted", [False, True])
def test_exact_search_over_many_cells(spark, monkeypatch, weighted):
    for name, size in (
        ("EXACT_CELL_POINTS", 8),
        ("BLOCK_POINTS", 6),
        ("LANE_QUERIES", 40),
    ):
        monkeypatch.setattr(neighbors, name, size)
    monkeypatch.setattr(neighbors, "CELL_POINTS_PER_ROOT", 0)
    rng = np.random.default_rng(3)
    centroids = rng.integers(0, 32, (12, 64))
    vectors = (centroids[rng.integers(0, 12, 450)] + rng.integers(0, 3, (450, 64))) / 32
    vectors[::3] = vectors[0]
    queries, points = vectors[:150], vectors[150:]
    weights = rng.integers(-2, 9, 64) / 4 if weighted else np.ones(64)
    expected = [
        {
            "id": query_id,
            "neighbor_id": neighbor,
            "distance": distance,
            "neighbor_rank": rank,
        }
        for query_id, query in enumerate(queries)
        for rank, (neighbor, distance) in enumerate(
            slow.find_nearest_neighbors(query, np.arange(300), points, 5, weights), 1
        )
    ]
    result_df = neighbors.nearest(
        make_vectors_df(spark, queries), make_vectors_df(spark, points), 5, weights
    )
    assert_same_rows(result_df, expected)


def test_approximate_search_maintains_recall_on_unclustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "APPROXIMATE_CELL_POINTS", 40)
    monkeypatch.setattr(neighbors, "CELL_POINTS_PER_ROOT", 0)
    queries, points = np.split(np.random.default_rng(4).random((2600, 64)), [600])
    dfs = make_vectors_df(spark, queries), make_vectors_df(spark, points)
    rows = neighbors.find_approx_nearest_neighbors(*dfs, 5).collect()
    kth_distances = [
        slow.find_nearest_neighbors(query, np.arange(2000), points, 5)[-1][1]
        for query in queries
    ]
    assert len(rows) == 3000
    assert (
        np.mean([row["distance"] <= kth_distances[row["id"]] + 1e-9 for row in rows])
        >= 0.9
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handle_long_chains_and_hubs(
    spark, monkeypatch, partitions_stay_apart, shuffled
):
    chain = (
        np.random.default_rng(5).permutation(2000) if shuffled else np.arange(2000)
    ).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2100, 2990)),
        (2050, 2050),
    ]
    large_star_spy = Mock(wraps=components._large_star)
    monkeypatch.setattr(components, "_large_star", large_star_spy)
    monkeypatch.setattr(components, "CHUNK_LINKS", 10)
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}
    ):
        edges_df = create_small_df(spark, edges, "left_id long, right_id long")
        components_df = components.connected_groups(
            spark.range(3000).toDF("image_id"), edges_df
        )
    assert_same_rows(components_df, slow.find_connected_components(range(3000), edges))
    assert 0 < large_star_spy.call_count <= 2 * np.log2(len(chain))


@pytest.mark.parametrize(
    "nested",
    [
        "array(text, null)",
        "array(struct(id, array(text)))",
        "map(id, text)",
        "map(text, id)",
    ],
)
def test_size_estimate_includes_nested_values(spark, monkeypatch, nested):
    text_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    nested_df = text_df.selectExpr(f"if(id > 0, {nested}, null) AS value")
    for limit, is_broadcastable in ((9000, False), (10_000, True)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        assert joins.is_small(nested_df) == is_broadcastable
