"""A streaming file source that polls for new files, regardless of their names.

Spark's file source skips empty files and names that start with ``.`` or ``_``, and lists files in
a single process. Here a periodic trigger lists the folders on the executors and appends unseen
entries to a file log. The stream's offsets point into that log, so restarts produce no duplicates.
Folders too large to list are tracked through their bucket's inventory reports.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession

from twinsight.session import resolve_job_folder
from twinsight.sources.folders import list_folders, with_content
from twinsight.sources.inventory import latest_delivery
from twinsight.streaming.replay import replay


@contextmanager
def watched_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    folder: str,
    interval: str = "1 minute",
    max_batch_files: int = 100_000,
    inventory: str | None = None,
) -> Iterator[DataFrame]:
    """Yield a stream like ``folder_stream``, polling for new and modified files every ``interval``.

    An ``inventory`` is re-read only when a newer, complete report is available. On exit, the
    context manager waits for any in-progress listing and raises any error from the polling query.
    """
    listing_lock, stop_event = Lock(), Event()

    def update_file_log() -> DataFrame:
        listing_df = list_folders(spark, root, folders, inventory=inventory)
        return replay(listing_df, folder, max_batch_files)

    def poll_for_files(*_) -> None:
        nonlocal last_logged_report
        with listing_lock:
            if stop_event.is_set():
                return
            latest_report = inventory and latest_delivery(spark, inventory)
            if not latest_report or latest_report != last_logged_report:
                update_file_log()
                last_logged_report = latest_report

    last_logged_report = inventory and latest_delivery(spark, inventory)
    files_df = with_content(update_file_log(), root)
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_df.writeStream.foreachBatch(poll_for_files).trigger(
        processingTime=interval
    )
    polling_query = writer.option(
        "checkpointLocation", resolve_job_folder(spark, None, "watch")
    ).start()
    try:
        yield files_df
    finally:
        stop_event.set()
        with listing_lock:
            error = polling_query.exception()
        polling_query.stop()
    if error:
        raise error
