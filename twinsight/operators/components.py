"""Connected components of a match graph of any diameter.

Alternates the large-star and small-star steps of Kiveris et al. (2014) until each component is a
star rooted at its smallest id. The edge count never increases, and the number of iterations is
logarithmic in the path length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from twinsight.arrow import Batches, map_batches
from twinsight.operators.joins import lookup_join
from twinsight.session import checkpoint, temporary_defaults

# Number of edges that a task contracts in memory at a time.
CHUNK_LINKS = 2_000_000

# Contraction is more effective with more edges per task, so prefer full partitions to parallelism.
_SIZE_BASED_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": False
}


def connected_groups(images: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``group_id`` (the component's smallest id) and ``group_size`` for every ``image_id``.

    ``links`` must have ``left_id`` and ``right_id``. An unlinked image forms a singleton group.
    """
    edges = find_component_roots(links)
    group_sizes = edges.groupBy("parent").agg((count("*") + 1).alias("size"))
    members = lookup_join(edges, group_sizes, {"parent": ""}, key="parent").select(
        "child", "parent", "size"
    )
    members = members.union(group_sizes.select("parent", "parent", "size"))
    return images.join(members, expr("image_id = child"), "left").selectExpr(
        "image_id",
        "coalesce(parent, image_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root node (``child``) to the smallest id in its component (``parent``)."""
    edges = links.filter("left_id != right_id").selectExpr(
        "left_id AS child", "right_id AS parent"
    )
    with temporary_defaults(links.sparkSession, _SIZE_BASED_COALESCE_CONF):
        edges = _small_star(edges)
        while not _is_star_forest(edges):
            edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("above"))
    joined_df = lookup_join(edges, min_parents, {"parent": ""}, key="child", how="left")
    return joined_df.selectExpr("child", "coalesce(above, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Merge each child's parents.

    A map-side pass first reduces even a high-degree child to one edge per chunk, limiting skew.
    """
    contract = partial(_contract_chunks, size=CHUNK_LINKS)
    schema = "child bigint, parent bigint"
    edges_by_child = map_batches(edges, contract, schema).repartition("child")
    return checkpoint(
        map_batches(edges_by_child.sortWithinPartitions("child"), contract, schema)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_chunks(batches: Batches, size: int) -> Batches:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(np.stack([batch["child"], batch["parent"]]))
        n_edges += len(batch)
        if n_edges >= size:
            # The largest child id may have more edges in later batches, so carry its edge over.
            star_edges = contract_to_stars(np.hstack(chunk))
            chunk, n_edges = [star_edges[:, -1:]], 0
            yield pa.record_batch(list(star_edges[:, :-1]), names=["child", "parent"])
    if chunk:
        yield pa.record_batch(
            list(contract_to_stars(np.hstack(chunk))), names=["child", "parent"]
        )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a ``[2, n_edges]`` array into one star per component, with edges sorted by child."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes[root] != nodes]
