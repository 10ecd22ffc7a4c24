"""SHA-256 digests of id lists that may be too large to fit in a single row."""

from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, lit, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from twinsight.arrow import Batches, map_batches

# Ids that differ only in this many low-order bits belong to the same page.
PAGE_BITS = 16

RESULT_ROWS = 10_000


def id_list_digests(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return each group's ``sha256`` of its distinct integer ids, sorted and comma-joined.

    Long lists are serialised in parallel as pages. Hashing is inherently sequential, so it streams
    the pages in order, one at a time.
    """
    ids = sort_array(collect_set(id_col)).cast("array<string>")
    pages = df.groupBy(*group_cols, shiftright(id_col, PAGE_BITS).alias("page"))
    pages = pages.agg(array_join(ids, ",").cast("binary").alias("ids"))
    sorted_pages = (
        pages.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "page")
        .drop("page")
    )
    schema = sorted_pages.select(
        *group_cols, lit(None).cast("string").alias("sha256")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(pages) -> str:
        hasher = sha256(next(pages)[-1])
        for *_, ids in pages:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    def hash_pages(batches: Batches) -> Batches:
        pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
        results = (
            (*key, compute_digest(group))
            for key, group in groupby(pages, lambda page: page[:-1])
        )
        while chunk := list(islice(results, RESULT_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return map_batches(sorted_pages, hash_pages, schema)
