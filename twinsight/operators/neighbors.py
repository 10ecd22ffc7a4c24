"""Exact and approximate k-nearest-neighbour joins between two tables of vectors.

Points are partitioned into cells around k-means centres (Lu et al., 2012). Large cells are split
into blocks and queries into shards ("lanes"), which bounds task memory regardless of data skew.
Query-point row pairs are never materialized.

Approximate search routes each query to a few cells, cogroups it with their points and keeps at
most k candidates. Exact search may need most cells, so it shuffles each query only once, and each
lane reads the cells sequentially from shared storage.

The index has two levels, both fitted on the executors: the cells, whose number grows with the
square root of the point count, and the small leaves into which a task splits each block.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property, partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from twinsight.arrow import (
    Batches,
    batch_udf,
    group_batches_by_key,
    map_batches,
    list_array_to_matrix,
)
from twinsight.functions.draws import random_key
from twinsight.kernels.distances import (
    TopKNeighbors,
    distance,
    euclidean_nearest,
    assign_leaves,
    nearest_in_block,
    widen_bounds,
)
from twinsight.kernels.network import ENCODING_SIZE
from twinsight.operators.ordering import top_n_per_group
from twinsight.session import checkpoint, parallelism, create_small_df
from twinsight.sources.parts import PartitionedScratchTable, list_part_files
from twinsight.storage import Folder
from twinsight.training.sums import iter_blocks

# Target cell size as a multiple of sqrt(point count). Ten billion points need 25,000 centres,
# which take 13 MB on every executor.
CELL_POINTS_PER_ROOT = 4
SAMPLE_PER_CELL = 64
KMEANS_ITERATIONS = 3

# Minimum target cell sizes. Exact search scans most cells, so it performs better with large ones.
EXACT_CELL_POINTS = 16_384
APPROXIMATE_CELL_POINTS = 512

# Points and queries per group. Points are replicated to every lane, so lanes are made smaller only
# when cores would otherwise be idle.
BLOCK_POINTS = 32_768
LANE_QUERIES = 16_384
NARROW_LANE_QUERIES = 2048

# Range partition bounds are sampled, so target less than a full lane per task: overflowing into a
# second lane would read all cells again.
LANE_FILL = 0.8

# Number of point blocks written per task.
TASK_BLOCKS = 4

# The recall calibration sample is sized to give this many expected misses at every rank.
CALIBRATION_MISSES = 8


def nearest(
    queries: DataFrame, points: DataFrame, k: int, weights: np.ndarray | None = None
) -> DataFrame:
    """Return the exact ``k`` nearest points for each query, breaking ties by smallest id.

    Both tables must have a unique ``id`` and a valid ``vector``. The metric is L1 distance weighted
    per dimension by ``weights``, which may be negative. The result has ``id``, ``neighbor_id``,
    ``distance`` and a 1-based ``neighbor_rank``.

    Searching a query's own cell gives an upper bound on its k-th distance. Every other cell is
    then searched unless it can be pruned by the triangle inequality.
    """
    index = _CellIndex(points, k, EXACT_CELL_POINTS, weights)
    if index.is_empty:
        return _empty_neighbors(queries, points)
    if index.n_cells == 1:
        return index.search_nearest_cells(queries, 1)
    return index.search_all_cells(queries)


def find_approx_nearest_neighbors(
    queries: DataFrame, points: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Approximate ``nearest`` under L1 distance by probing only each query's closest cells.

    The number of probes is calibrated to reach ``recall`` on a sample of the queries. Every query
    still gets ``k`` neighbours with exact distances. Falls back to exact search if ``recall`` is so
    close to 1 that calibration would need more than ``LANE_QUERIES`` queries.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must lie in (0, 1]")
    if (1 - recall) * LANE_QUERIES < CALIBRATION_MISSES:
        return nearest(queries, points, k)
    index = _CellIndex(points, k, APPROXIMATE_CELL_POINTS)
    if index.is_empty:
        return _empty_neighbors(queries, points)
    return index.search_nearest_cells(queries, index.cells_for_recall(queries, recall))


class _CellIndex:
    """Inverted file (IVF) index of points by cell, with each cell's centre, size and radius."""

    def __init__(self, points: DataFrame, k: int, cell_size: int, weights=None):
        if k < 1:
            raise ValueError("k must be at least 1")
        weights = np.ones(ENCODING_SIZE) if weights is None else weights
        self._spark, self._k = points.sparkSession, k
        self._scale = np.abs(weights)
        self._signs = np.where(weights < 0, -1.0, 1.0)
        # Ties are broken by smallest id, so only the first k duplicates of a vector can match.
        points = top_n_per_group(
            points, [xxhash64("vector"), "vector"], ["id"], k, "copy_no"
        )
        points = checkpoint(points.select("id", "vector"))
        n_points = points.count()
        self.is_empty = n_points == 0
        if not self.is_empty:
            cell_size = max(cell_size, CELL_POINTS_PER_ROOT * isqrt(n_points))
            centres = self._fit_centres(points, n_points, ceil(n_points / cell_size))
            self.n_cells, self._centres = len(
                centres
            ), self._spark.sparkContext.broadcast(centres)
            self._points = checkpoint(self._assign(points))

    def search_nearest_cells(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Search each query's ``n_probes`` closest cells, or more if needed to reach k points."""
        centres = self._centres
        scale = self._scale
        sizes = self._cells["size"]
        k = self._k

        def select_cells(vectors: pa.Array) -> pa.Array:
            vectors = list_array_to_matrix(vectors) * scale
            closest = euclidean_nearest(vectors, centres.value, n_probes)
            needs_more_cells = sizes[closest].sum(axis=1) < k
            cells = list(closest)
            for query in np.flatnonzero(needs_more_cells):
                order = np.square(centres.value - vectors[query]).sum(axis=1).argsort()
                cells[query] = order[
                    : sizes[order].cumsum().searchsorted(k) + 1
                ].astype(np.int32)
            return pa.array(cells, pa.list_(pa.int32()))

        return self._search(queries, select_cells)

    def search_all_cells(self, queries: DataFrame) -> DataFrame:
        """Search each query's closest cell, then every other cell that cannot be pruned."""
        centres = self._centres
        radii = self._cells["radius"]
        k = self._k
        scale, signs = self._scale, self._signs
        schema = _empty_neighbors(queries, self._points).schema
        queries = checkpoint(self._assign(queries).drop("radius"))

        def read_blocks(cell: int) -> Iterator[tuple]:
            for file_name in list_part_files(location, cell):
                block = Folder(location).read_table(file_name).sort_by("id")
                points = list_array_to_matrix(block["vector"]) * scale
                yield block["id"].to_numpy(), points, block["leaf"].to_numpy()

        def search_partition(batches: Batches) -> Batches:
            for lane in iter_blocks(batches, LANE_QUERIES):
                vectors = list_array_to_matrix(lane["vector"]) * scale
                query_cells = lane["cell"].to_numpy()
                top_k = TopKNeighbors(vectors, k, signs)
                for cell in np.unique(query_cells):
                    top_k.search(np.flatnonzero(query_cells == cell), read_blocks(cell))
                for cell, centre in enumerate(centres.value):
                    in_range = distance(vectors, centre, signs) <= widen_bounds(
                        top_k.bounds + radii[cell]
                    )
                    top_k.search(
                        np.flatnonzero(in_range & (query_cells != cell)),
                        read_blocks(cell),
                    )
                query_idx, *neighbor_cols = top_k.result()
                table = pa.table(
                    [lane["id"].take(query_idx), *neighbor_cols], names=schema.names
                )
                yield from table.cast(to_arrow_schema(schema)).to_batches()

        with closing(self._stored_by_cell()) as scratch_table:
            location = scratch_table.location
            sorted_queries = self._in_order(
                queries, queries.count(), LANE_FILL * LANE_QUERIES
            )
            return checkpoint(map_batches(sorted_queries, search_partition, schema))

    def cells_for_recall(self, queries: DataFrame, recall: float) -> int:
        """Return the number of cells to probe to reach ``recall`` on a sample of the queries."""
        n_queries = queries.count()
        if not n_queries:
            return 1
        sample = self._sample(
            queries, n_queries, ceil(CALIBRATION_MISSES / (1 - recall))
        )
        bounds = np.full(len(sample), np.inf)
        scale = self._scale
        signs = self._signs
        k = self._k

        def scan_points(batches: Batches) -> Batches:
            for batch in batches:
                points = list_array_to_matrix(batch["vector"]) * scale
                query_idx, point_idx, distances = nearest_in_block(
                    sample, points, k, bounds, signs
                )
                cells = batch["cell"].take(point_idx)
                yield pa.record_batch(
                    {"query": query_idx, "cell": cells, "distance": distances}
                )

        candidates = map_batches(
            self._points, scan_points, "query long, cell int, distance double"
        )
        cell_ranks = []
        for row in top_n_per_group(
            candidates, ["query"], ["distance", "cell"], k, "rank"
        ).collect():
            sq_distances = np.square(self._centres.value - sample[row["query"]]).sum(
                axis=1
            )
            cell_ranks.append((sq_distances <= sq_distances[row["cell"]]).sum())
        return int(np.quantile(cell_ranks, recall, method="higher"))

    @cached_property
    def _cells(self) -> np.ndarray:
        cells = np.zeros(
            len(self._centres.value), [("size", np.int64), ("radius", np.float64)]
        )
        summary = self._points.groupBy("cell").agg(count("*"), F.max("radius"))
        for cell, size, radius in summary.collect():
            cells[cell] = size, radius
        return cells

    def _in_order(self, df: DataFrame, n_rows: int, rows_per_task: float) -> DataFrame:
        """Range-partition and sort by cell, with at most about ``rows_per_task`` rows per task.

        The partition count is a multiple of the core count, so tasks run in full waves.
        """
        cores = self._spark.sparkContext.defaultParallelism
        n_tasks = cores * max(1, ceil(n_rows / rows_per_task / cores))
        return df.repartitionByRange(n_tasks, "cell", "id").sortWithinPartitions("cell")

    def _stored_by_cell(self) -> PartitionedScratchTable:
        """Write the points and their ``leaf``, partitioned by cell, at most one block per file."""
        points = self._points.drop("radius")
        scale = self._scale

        def add_leaves(batches: Batches) -> Batches:
            for _, cell_batches in group_batches_by_key(batches, "cell"):
                for block in iter_blocks(cell_batches, BLOCK_POINTS):
                    leaves = assign_leaves(
                        list_array_to_matrix(block["vector"]) * scale
                    )
                    yield from block.append_column(
                        "leaf", pa.array(leaves)
                    ).to_batches()

        ordered = self._in_order(
            points, int(self._cells["size"].sum()), TASK_BLOCKS * BLOCK_POINTS
        )
        with_leaves = map_batches(
            ordered, add_leaves, points.withColumn("leaf", lit(0)).schema
        )
        return PartitionedScratchTable(
            with_leaves, col("cell"), maxRecordsPerFile=BLOCK_POINTS
        )

    def _sample(self, df: DataFrame, n_rows: int, size: int) -> np.ndarray:
        """Collect at most ``size`` scaled vectors, downsampling on the executors first."""
        sample = (
            _downsample(df, n_rows, 2 * size + 32).orderBy(_sampling_key()).limit(size)
        )
        return list_array_to_matrix(sample.toArrow()["vector"]) * self._scale

    def _fit_centres(
        self, points: DataFrame, n_points: int, n_cells: int
    ) -> np.ndarray:
        """Run Lloyd's algorithm on a distributed sample, collecting only the aggregates."""
        centres = self._sample(points, n_points, n_cells)
        sample = _downsample(points, n_points, SAMPLE_PER_CELL * n_cells)
        for _ in range(KMEANS_ITERATIONS if n_cells > 1 else 0):
            sum_by_cell = partial(_cell_sums, centres=centres, scale=self._scale)
            sums = map_batches(
                sample, sum_by_cell, "place long, total double, size long"
            )
            means = (
                sums.groupBy("place")
                .agg(expr("sum(total) / sum(size) AS mean"))
                .toArrow()
            )
            centres = (
                means.sort_by("place")["mean"].to_numpy().reshape(-1, centres.shape[1])
            )
        return centres

    def _assign(self, points: DataFrame) -> DataFrame:
        centres, scale = self._centres, self._scale

        def assign_cells(vectors: pa.Array) -> pa.Array:
            vectors = list_array_to_matrix(vectors) * scale
            cells = euclidean_nearest(vectors, centres.value, 1)[:, 0]
            radii = np.abs(vectors - centres.value[cells]).sum(axis=1)
            return pa.StructArray.from_arrays([cells, radii], ["cell", "radius"])

        assignment = batch_udf(assign_cells, "struct<cell: int, radius: double>")(
            "vector"
        )
        return points.withColumn("placed", assignment).select(
            "id", "vector", "placed.*"
        )

    def _search(
        self, queries: DataFrame, select_cells: Callable[..., pa.Array]
    ) -> DataFrame:
        cells = batch_udf(select_cells, "array<int>")("vector")
        routed_queries = checkpoint(
            queries.select("id", "vector", cells.alias("cells"))
        )
        probes = routed_queries.select("id", "vector", explode("cells").alias("cell"))
        probe_counts = dict(probes.groupBy("cell").count().collect())
        probes_per_task = ceil(sum(probe_counts.values()) / parallelism(self._spark))
        lane_size = min(LANE_QUERIES, max(NARROW_LANE_QUERIES, probes_per_task))
        layout, n_groups = [], 0
        for cell, n_queries in sorted(probe_counts.items()):
            n_blocks = ceil(self._cells["size"][cell] / BLOCK_POINTS)
            n_lanes = max(round(n_queries / lane_size), 1)
            layout += [(cell, n_blocks, n_lanes, n_groups)] if n_blocks else []
            n_groups += n_blocks * n_lanes
        layout_schema = "cell int, blocks long, lanes long, first_group long"
        layout_df = create_small_df(self._spark, layout, layout_schema)
        query_groups = self._grouped(probes, layout_df, own="lane", every="block")
        point_groups = self._grouped(self._points, layout_df, own="block", every="lane")
        schema = _empty_neighbors(queries, self._points).drop("neighbor_rank").schema
        scale = self._scale
        signs = self._signs
        k = self._k

        def search_group(lane: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("id")
            query_idx = point_idx = distances = np.empty(0, int)
            if len(lane) and len(block):
                vectors = (
                    list_array_to_matrix(side["vector"]) * scale
                    for side in (lane, block)
                )
                bounds = np.full(len(lane), np.inf)
                query_idx, point_idx, distances = nearest_in_block(
                    *vectors, k, bounds, signs
                )
            ids = {
                "id": lane["id"].take(query_idx),
                "neighbor_id": block["id"].take(point_idx),
            }
            return pa.table({**ids, "distance": distances}).cast(
                to_arrow_schema(schema)
            )

        candidates = query_groups.cogroup(point_groups).applyInArrow(
            search_group, schema
        )
        return top_n_per_group(
            candidates, ["id"], ["distance", "neighbor_id"], k, "neighbor_rank"
        )

    def _grouped(self, df: DataFrame, layout_df: DataFrame, own: str, every: str):
        """Group one side of the cogroup by cell, block and lane.

        Within its cell, each row is hashed on the ``own`` axis and replicated along ``every``.
        """
        n_tasks = parallelism(self._spark)
        replicated = df.join(broadcast(layout_df), "cell").selectExpr(
            "*",
            f"pmod(xxhash64(id), {own}s) AS {own}",
            f"explode(sequence(0, {every}s - 1)) AS {every}",
        )
        group_no = expr("first_group + block * lanes + lane AS group_no")
        with_group = replicated.select(*df.columns, group_no)
        with_task = with_group.withColumn(
            "task", (col("group_no") % n_tasks).cast("int")
        )
        return with_task.repartitionById(n_tasks, "task").groupBy("task", "group_no")


def _sampling_key() -> Column:
    return random_key(0, "vector sample", "id")


def _downsample(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    return df.where(pmod(_sampling_key(), lit(n_rows)) < size)


def _cell_sums(batches: Batches, centres: np.ndarray, scale: np.ndarray) -> Batches:
    """Yield the sum and count of the points assigned to each centre, one row per coordinate."""
    sums = np.zeros(centres.shape)
    counts = np.zeros(centres.shape, np.int64)
    for batch in batches:
        vectors = list_array_to_matrix(batch["vector"]) * scale
        cells = euclidean_nearest(vectors, centres, 1)[:, 0]
        np.add.at(sums, cells, vectors)
        np.add.at(counts, cells, 1)
    idx = np.flatnonzero(counts)
    yield pa.record_batch(
        {"place": idx, "total": sums.flat[idx], "size": counts.flat[idx]}
    )


def _empty_neighbors(queries: DataFrame, points: DataFrame) -> DataFrame:
    return queries.limit(0).select(
        "id",
        lit(None).cast(points.schema["id"].dataType).alias("neighbor_id"),
        lit(None).cast("double").alias("distance"),
        lit(None).cast("int").alias("neighbor_rank"),
    )
