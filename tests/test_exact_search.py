"""Test that exact search shuffles each query once, regardless of how many cells it probes."""

import numpy as np
import pytest

from tests import brute_force as slow
from tests.tables import assert_same_rows
from twinsight.operators import neighbors
from twinsight.session import create_small_df


@pytest.mark.parametrize(
    ("kind", "name"), [("bigint", int), ("string", "{:04d}".format)]
)
def test_queries_are_not_replicated_per_probed_cell(spark, monkeypatch, kind, name):
    monkeypatch.setattr(neighbors, "EXACT_CELL_POINTS", 40)
    monkeypatch.setattr(neighbors, "CELL_POINTS_PER_ROOT", 0)
    monkeypatch.setattr(
        neighbors.F, "explode", lambda _: pytest.fail("a row for each visit")
    )
    # Uniform random vectors prevent cell pruning, and coarse values produce many distance ties.
    queries, points = np.split(
        np.random.default_rng(6).integers(0, 3, (700, 64)) / 2, [100]
    )
    schema = f"id {kind}, vector array<double>"
    dfs = (
        create_small_df(spark, zip(map(name, range(len(vectors))), vectors), schema)
        for vectors in (queries, points)
    )
    expected = [
        {
            "id": name(n),
            "neighbor_id": name(point),
            "distance": distance,
            "neighbor_rank": rank,
        }
        for n, query in enumerate(queries)
        for rank, (point, distance) in enumerate(
            slow.find_nearest_neighbors(query, np.arange(600), points, 5), 1
        )
    ]
    assert_same_rows(neighbors.nearest(*dfs, 5), expected)
