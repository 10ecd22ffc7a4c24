"""Write files to directory trees: normalised copies, and one folder per class.

Several source files can map to the same output path. Collisions are resolved using paths only, and
only the selected source is written, so the result never depends on task completion order. A file
with no collision is written by the task that reads it.

A file is stored at its ``out_path``, unless that path is invalid or conflicts with a directory of
the same name. The report's ``stored_path`` column gives the actual location of each file.

Batch jobs publish their tree atomically, so it contains exactly the files marked as written in
``report``, regardless of earlier runs or where the current run fails. The ``quarantine`` and
``clashes`` tables list the remaining source files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    struct,
    when,
)

from twinsight.functions.images import normalised_png, verdict
from twinsight.functions.names import (
    HELD_OUT_COLLECTION,
    extract_class_label,
    to_png_path,
    build_split_path,
    sanitize_path,
)
from twinsight.operators.images import decode_files
from twinsight.operators.joins import sparse_join
from twinsight.session import checkpoint, run_concurrently
from twinsight.sources.batches import BatchTable
from twinsight.sources.folders import (
    list_folders,
    read_listed_files,
    link_or_copy_files,
    write_files,
)
from twinsight.sources.generations import PublishedTree
from twinsight.sources.outputs import write_and_read, write_table

NORMALISED_TREE = "normalised"
CLASS_TREES = "classes"

_CLAIM_COLUMNS = ("path", "out_path", "reason")


def convert_files(files: DataFrame, folder: str) -> DataFrame:
    """Mirror ``files`` as RGBA PNGs at the model input size, and return one report row per source.

    The report's pixel statistics are computed by reading back the written files.
    """
    converted = _convert_to_png(files)
    tree = PublishedTree(folder, NORMALISED_TREE)
    mappings = _resolve_file_directory_conflicts(
        _resolve_duplicate_paths(
            converted.select(*_CLAIM_COLUMNS, col("modified_at").alias("age"))
        )
    )
    with tree.draft() as staging_dir:
        written = decode_files(
            _write_selected_files(converted, mappings, staging_dir, tree.name)
        )
        digest = when(col("source_format") == "png", md5("pixels"))
        file_stats = written.select(
            "path", "length", "mean_level", digest.alias("pixel_md5")
        )
        tree.commit(
            f"{staging_dir}/{tree.name}",
            _write_report_tables(mappings, file_stats, folder),
        )
    return read_report(files.sparkSession, folder, tree.name)


class IncrementalTree:
    """An incremental version of the ``convert_files`` tree that converts each source only once.

    The ``sources`` table tracks every processed source and is written after the output files, so
    an interrupted update is safe to retry. An update with no new files writes nothing.
    """

    def __init__(self, folder: str):
        self._folder = folder
        sources_schema = "path string, out_path string, modified_at timestamp"
        self.sources = BatchTable(folder, "sources", sources_schema)
        self.quarantine = BatchTable(folder, "quarantine", "path string, reason string")

    def is_new(self) -> bool:
        return self.sources.last_batch() < 0

    def update(self, files: DataFrame) -> DataFrame:
        """Upsert unprocessed source files, and return the outcome for each file in the tree."""
        spark = files.sparkSession
        batch_no = self.sources.last_batch() + 1
        processed = self.sources.read(spark)
        if batch_no:
            new_paths = checkpoint(
                files.select("path").join(processed, "path", "left_anti")
            )
            files = sparse_join(files, new_paths, "path", "semi")
        converted = _convert_to_png(files)
        if not converted.isEmpty():
            new_sources = converted.withColumn("batch_no", lit(batch_no))
            sources = new_sources.unionByName(processed, allowMissingColumns=True)
            mappings = sources.select(
                *_CLAIM_COLUMNS, struct("batch_no", "modified_at").alias("age")
            )
            mappings = _resolve_file_directory_conflicts(
                _resolve_duplicate_paths(mappings)
            )
            written = _write_selected_files(
                converted, mappings, self._folder, NORMALISED_TREE
            )
            rejected = converted.filter("reason IS NOT NULL")
            run_concurrently(
                spark, written.count, lambda: self.quarantine.write(rejected, batch_no)
            )
            self.sources.write(converted, batch_no)
        outcome = f"""CASE WHEN min(batch_no) = {batch_no} THEN 'inserted'
                           WHEN max_by(batch_no, path) = {batch_no} THEN 'replaced'
                           ELSE 'kept' END AS outcome"""
        by_out_path = (
            self.sources.read(spark).filter("out_path IS NOT NULL").groupBy("out_path")
        )
        return by_out_path.agg(
            F.max("path").alias("source_path"),
            count("*").alias("n_sources"),
            expr(outcome),
        )


def route_files(
    files: DataFrame, folder: str, held_out: str = HELD_OUT_COLLECTION
) -> DataFrame:
    """Copy ``files`` unchanged to ``split/class/name``, and return one report row per source.

    Previously published trees are compared with the sources by content hash. Only new or changed
    files are written and stale files are dropped. If nothing differs, the trees are left untouched.
    """
    tree = PublishedTree(folder, CLASS_TREES)
    with tree.draft() as staging_dir:
        tree.commit(*_build_routed_tree(files, tree, staging_dir, held_out))
    return read_report(files.sparkSession, folder, tree.name)


def sync_files(
    files: DataFrame, folder: str, held_out: str = HELD_OUT_COLLECTION
) -> DataFrame:
    """Route files like ``route_files``, and write and return the ``changes`` table.

    The table has one row per file in either the old or the new tree, marked as ``added``,
    ``removed``, ``kept`` (same source and content) or ``replaced``.
    """
    spark = files.sparkSession
    tree = PublishedTree(folder, CLASS_TREES)
    with tree.draft() as staging_dir:
        tree_path, report_path = _build_routed_tree(files, tree, staging_dir, held_out)
        after = spark.read.parquet(report_path)
        before = spark.read.parquet(tree.report) if tree.report else after.limit(0)
        changes = write_and_read(_changes(before, after), folder, "changes")
        tree.commit(tree_path, report_path)
    return changes


def with_route(files: DataFrame, held_out: str = HELD_OUT_COLLECTION) -> DataFrame:
    """Drop ``content``, and add ``class_key`` and either an ``out_path`` or a rejection ``reason``.

    Routing only copies bytes, so the image size limit does not apply.
    """
    validation_error = verdict(when(isnotnull("class_key"), col("content")))["fault"]
    validated = files.withColumn("class_key", extract_class_label("path")).withColumn(
        "reason", validation_error
    )
    reason = expr("if(class_key IS NULL, 'no_class', nullif(reason, 'too_large'))")
    validated = validated.drop("content").withColumn("reason", reason)
    return validated.withColumn(
        "out_path", when(isnull("reason"), build_split_path("path", held_out))
    )


def is_published(folder: str, tree: str) -> bool:
    """Return whether a batch job has published ``tree`` in ``folder``."""
    return PublishedTree(folder, tree).location is not None


def read_report(spark: SparkSession, folder: str, tree: str) -> DataFrame:
    """Read the report for the currently published tree."""
    if not is_published(folder, tree):
        raise FileNotFoundError(f"{folder} holds no published tree {tree!r}")
    return spark.read.parquet(PublishedTree(folder, tree).report)


def read_tree(spark: SparkSession, folder: str, tree: str) -> DataFrame:
    """Read a published tree's files, using its report as a manifest instead of listing folders."""
    written = read_report(spark, folder, tree).filter("status = 'written'")
    listing = written.selectExpr("out_path AS path", "stored_path", "length")
    return read_listed_files(listing, f"{folder}/{tree}", "stored_path").drop(
        "stored_path"
    )


def _build_routed_tree(
    files: DataFrame, tree: PublishedTree, staging_dir: str, held_out: str
) -> tuple[str, str]:
    """Stage the routed tree, or reuse it if unchanged, and return the tree and report paths."""
    routes = with_route(files.withColumn("source_md5", md5("content")), held_out)
    routes = routes.select("path", "class_key", "out_path", "reason", "source_md5")
    mappings = _resolve_duplicate_paths(checkpoint(routes)).withColumn(
        "stored_path", sanitize_path("out_path")
    )
    staged_path = f"{staging_dir}/{tree.name}"
    source_files = files.select("path", "content")
    if tree.location is None:
        source_files = source_files.withColumn(
            "out_path", build_split_path("path", held_out)
        )
        file_stats = _file_fingerprints(
            _write_selected_files(source_files, mappings, staging_dir, tree.name)
        )
        return staged_path, _write_report_tables(mappings, file_stats, tree.folder)

    listing = list_folders(files.sparkSession, tree.location)
    existing = _file_fingerprints(
        read_listed_files(listing, tree.location)
    ).withColumnRenamed("path", "stored_path")
    existing = existing.withColumn("source_md5", col("content_md5")).hint("merge")
    selected = mappings.filter("status = 'written'").select(
        "path", "stored_path", "source_md5"
    )
    selected = checkpoint(
        selected.join(existing, ["stored_path", "source_md5"], "left")
    )
    unchanged = selected.filter("length IS NOT NULL")
    missing = selected.filter("length IS NULL")
    file_stats = unchanged.select("path", "length", "content_md5")
    if missing.isEmpty() and unchanged.count() == listing.count():
        return tree.location, _write_report_tables(mappings, file_stats, tree.folder)
    link_or_copy_files(unchanged, tree.location, staging_dir, tree.name)
    to_write = sparse_join(source_files, missing.select("path", "stored_path"), "path")
    file_stats = file_stats.union(
        _file_fingerprints(write_files(to_write, staging_dir, tree.name))
    )
    return staged_path, _write_report_tables(mappings, file_stats, tree.folder)


def _file_fingerprints(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "path", "bigint(length(content)) AS length", "md5(content) content_md5"
    )


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = (report.filter("status = 'written'") for report in (before, after))
    old = old.selectExpr("out_path", "path AS old_source", "content_md5 AS old_md5")
    new = new.selectExpr("out_path", "path AS new_source", "content_md5")
    outcome = """CASE WHEN old_source IS NULL THEN 'added'
                      WHEN new_source IS NULL THEN 'removed'
                      WHEN old_source = new_source AND old_md5 = content_md5 THEN 'kept'
                      ELSE 'replaced' END AS outcome"""
    joined = old.join(new, "out_path", "full")
    return joined.selectExpr(
        "out_path", "old_source", "new_source", outcome, "content_md5"
    )


def _convert_to_png(files: DataFrame) -> DataFrame:
    converted = files.select(
        "path", "modified_at", normalised_png("content").alias("png")
    )
    return checkpoint(
        converted.select(
            "path",
            "modified_at",
            when(isnull("png.fault"), to_png_path("path")).alias("out_path"),
            col("png.fault").alias("reason"),
            col("png.file_format").alias("source_format"),
            "png.content",
        )
    )


def _resolve_duplicate_paths(mappings: DataFrame) -> DataFrame:
    """Add ``status``: the maximum ``path`` per ``out_path`` is written, the rest overwritten."""
    by_out_path = mappings.filter("out_path IS NOT NULL").groupBy("out_path")
    selected = by_out_path.agg(F.max("path").alias("path"))
    joined = mappings.join(
        selected.selectExpr("path", "'written' AS status"), "path", "left"
    )
    status = coalesce("reason", "status", lit("overwritten"))
    return checkpoint(joined.withColumn("status", status))


def _resolve_file_directory_conflicts(mappings: DataFrame) -> DataFrame:
    """Add ``stored_path``. If a file and a directory share a path, the older by ``age`` keeps it.

    This ensures that incremental updates produce the same tree as a single batch write.
    """
    files = mappings.filter("out_path IS NOT NULL")
    ancestors = (
        files.filter(col("out_path").contains(".png/"))
        .selectExpr(
            "out_path",
            "age",
            "explode(sequence(1, size(split(out_path, '/')) - 1)) AS n",
        )
        .withColumn("name", expr("substring_index(out_path, '/', n)"))
    )
    folders = checkpoint(
        ancestors.groupBy("name", "n").agg(F.min("age").alias("folder_age"))
    )
    if folders.isEmpty():
        return mappings.withColumn("stored_path", sanitize_path("out_path"))
    conflicts = sparse_join(
        files.selectExpr("out_path AS name", "age"), folders, "name"
    )
    conflicts = conflicts.groupBy("name", "n").agg(
        expr("bool_or(age < folder_age) AS file_stays")
    )
    file_renames = conflicts.filter("NOT file_stays").selectExpr(
        "name AS out_path", "n"
    )
    folder_renames = ancestors.join(conflicts.filter("file_stays"), "name", "semi")
    renames = file_renames.union(folder_renames.select("out_path", "n")).groupBy(
        "out_path"
    )
    renames = checkpoint(renames.agg(expr("collect_set(n - 1) AS displaced")))
    joined = sparse_join(mappings, renames, "out_path", "left")
    stored_path = sanitize_path("out_path", col("displaced"))
    return joined.select(*mappings.columns, stored_path.alias("stored_path"))


def _write_selected_files(
    files: DataFrame, mappings: DataFrame, folder: str, tree: str
) -> DataFrame:
    """Write the selected files, joining only the overrides: skipped or renamed files."""
    overrides = mappings.filter("status != 'written' OR stored_path != out_path")
    overrides = checkpoint(overrides.select("path", "status", "stored_path"))
    joined = sparse_join(files, overrides, "path", "left")
    selected = joined.filter("status IS NULL OR status = 'written'")
    to_write = selected.withColumn("stored_path", coalesce("stored_path", "out_path"))
    return write_files(to_write, folder, tree).withColumn(
        "length", length("content").cast("long")
    )


def _write_report_tables(
    mappings: DataFrame, file_stats: DataFrame, folder: str
) -> str:
    """Materialise ``file_stats``, write all report tables, and return the path of ``report``."""
    rejected = mappings.filter("reason IS NOT NULL").select("path", "reason")
    overwritten = mappings.filter("status = 'overwritten'").select("path", "out_path")
    file_stats, *_ = run_concurrently(
        mappings.sparkSession,
        lambda: checkpoint(file_stats),
        lambda: write_table(rejected, folder, "quarantine"),
        lambda: write_table(overwritten, folder, "clashes"),
    )
    report = mappings.drop("reason", "age", "source_md5").join(
        file_stats, "path", "left"
    )
    return write_table(report, folder, "report")
