"""Test that bucketed lookups match the source table, prune buckets and never shuffle its rows."""

from pyspark.sql.functions import lit

from tests.tables import (
    assert_same_rows,
    copy_dataset_with,
    read_files_recursively,
    collect_rows,
)
from tests.test_plans import find_executed_nodes, count_shuffled_rows
from twinsight.plans import streams
from twinsight.session import create_small_df
from twinsight.sources import buckets
from twinsight.sources.buckets import BucketedCopy


def make_bucketed_copy(
    spark, folder, n_rows: int, value_expr: str = "string(id)"
) -> BucketedCopy:
    source_df = spark.range(n_rows).selectExpr(
        "id AS image_id", f"binary({value_expr}) AS pixels"
    )
    return BucketedCopy(
        source_df, "image_id", f"file:{folder}", lit(buckets.BUCKET_BYTES // 50)
    )


def ids(spark, values):
    return create_small_df(
        spark, [(value, "mine") for value in values], "image_id long, note string"
    )


def found(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row["image_id"] for row in rows})
    return {row["image_id"]: row["pixels"].decode() for row in rows}


def test_small_batch_reads_only_matching_buckets(spark, tmp_path):
    result = make_bucketed_copy(spark, tmp_path, 1000).fetch(
        ids(spark, [3, 500, 1000, None])
    )
    assert found(result) == {3: "3", 500: "500"}
    (scan,) = find_executed_nodes(result, "FileSourceScanExec")
    assert scan.metrics().apply("numFiles").value() <= 4
    assert len(list(tmp_path.glob("layer-*/bucket=*/*.parquet"))) == 20


def test_large_batch_shuffles_only_lookup_rows(spark, tmp_path, nothing_is_small):
    bucketed = make_bucketed_copy(spark, tmp_path / "it's 100% odd", 600)
    result = bucketed.fetch(ids(spark, range(-10, 900, 2)))
    assert found(result) == {n: str(n) for n in range(0, 600, 2)}
    assert (
        count_shuffled_rows(result, "pixels"),
        count_shuffled_rows(result, "note"),
    ) == (0, 455)
    assert not find_executed_nodes(result, "BroadcastExchangeExec")
    assert spark.sql("SHOW TABLES").isEmpty()


def test_copy_tracks_source_changes_without_redundant_writes(spark, tmp_path):
    def count_stored_rows():
        return spark.read.parquet(
            *map(str, tmp_path.glob("layer-*/*/*.parquet"))
        ).count()

    assert found(make_bucketed_copy(spark, tmp_path, 0).fetch(ids(spark, [1]))) == {}
    steps = [(5, "id", 5), (5, "id", 5), (8, "id", 8), (8, "id % 7", 16), (3, "id", 19)]
    for n_rows, value_expr, n_stored in steps:
        bucketed = make_bucketed_copy(spark, tmp_path, n_rows, f"string({value_expr})")
        expected = {n: str(n if value_expr == "id" else n % 7) for n in range(n_rows)}
        assert (found(bucketed.fetch(ids(spark, range(10)))), count_stored_rows()) == (
            expected,
            n_stored,
        )
    assert found(bucketed.fetch(ids(spark, []))) == {}


def test_routing_picks_up_new_sources_without_per_source_copies(spark, small, tmp_path):
    initial_paths = {row["path"] for row in small["raw_files"][::2]}
    table_names = ("raw_files", "file_arrivals")
    tables = {
        name: [row for row in small[name] if row["path"] in initial_paths]
        for name in table_names
    }
    streams.stream_route(
        spark, copy_dataset_with(tmp_path / "data", small, **tables).dir, tmp_path
    )
    result = collect_rows(streams.stream_route(spark, small.dir, tmp_path))
    assert_same_rows(streams.stream_route(spark, small.dir, n_batches=1), result)
    contents = {row["content"] for row in small["raw_files"]} - {b""}
    copies = [
        name
        for name, content in read_files_recursively(tmp_path).items()
        if content in contents
    ]
    assert len(copies) == len(result) and all(
        name.startswith("classes/") for name in copies
    )
