"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages.

A menu or cookie notice is frequent within its site regardless of the site's size, while a sentence
quoted by a few pages of a huge site is not. Frequency is therefore relative to each site's size.

This also bounds the boilerplate per site. Each such line appears on more than ``max_ratio`` of the
pages, so a site of any size has fewer of them than its mean lines per page over ``max_ratio``.
Their hashes therefore fit in one row per site, and pages are cleaned without being exploded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from twinsight.llm.columns import BLANK_CHARS, bind_once, text_or_empty
from twinsight.llm.rows import (
    join_lookup_table,
    row_key,
    unused_column_name,
    stored,
    with_struct_fields,
)
from twinsight.operators.joins import is_small, lookup_join


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without ``www.``, or null if it has no host."""
    host = regexp_extract(lower(url), r"^\w+://(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)", 1)
    return nullif(host, lit(""))


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    copies_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    A line is dropped if it appears on more than ``max_ratio`` of the site's pages and on at least
    ``min_pages`` of them, which protects very small sites. Lines are split on ``\\n`` and trimmed
    for comparison. A line counts once per page, even if it repeats within the page.

    Duplicate rows count as separate pages, so a heavily duplicated article can be removed entirely.
    With ``copies_once``, pages of a site that have the same set of lines count as one.

    No rows are dropped; a page with only boilerplate becomes empty. Blank lines are kept. Null text
    stays null and, like empty text, has zero lines. Long texts are not truncated. Null sites are
    grouped as one site, and empty input gives empty output. Other columns are preserved unless they
    share a name with an output column.
    """
    pages_with_hashes, cleaned, temp_col = _prepare_cleaned_pages(
        pages, site, max_ratio, min_pages, copies_once
    )
    return with_struct_fields(pages_with_hashes, cleaned).drop(temp_col)


def strip_boilerplate(
    pages: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    copies_once: bool = False,
) -> DataFrame:
    """Remove boilerplate like ``drop_boilerplate_lines``, but change only the ``text`` column."""
    pages_with_hashes, cleaned, temp_col = _prepare_cleaned_pages(
        pages, site, max_ratio, min_pages, copies_once
    )
    return pages_with_hashes.withColumn("text", cleaned["text"]).drop(temp_col)


def find_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float,
    min_pages: int,
    copies_once: bool,
) -> DataFrame:
    """Return the hashed ``site``, line ``hash``, ``n_pages`` and ``ratio`` of each boilerplate line.

    Only hashes are shuffled, and map-side aggregation prevents skew from hot sites or lines.
    """
    site = xxhash64(site).alias("site")
    hashes = array_distinct(array_compact(transform(_split_lines(), _hash_line)))
    if copies_once:
        pages = stored(
            pages.select(site, sort_array(hashes).alias("hashes")).distinct()
        )
        site, hashes = pages.columns
    site_totals = pages.groupBy(site).agg(count("*").alias("site_pages"))
    frequent_lines = (
        pages.select(site, explode(hashes).alias("hash"))
        .groupBy("site", "hash")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    return (
        join_lookup_table(stored(frequent_lines), stored(site_totals), "site")
        .selectExpr("site", "hash", "n_pages", "n_pages / site_pages AS ratio")
        .filter(col("ratio") > max_ratio)
    )


def _prepare_cleaned_pages(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float,
    min_pages: int,
    copies_once: bool,
) -> tuple[DataFrame, Column, str]:
    """Return ``pages`` with a temporary hash column, the result struct, and that column's name."""
    if max_ratio <= 0:
        raise ValueError(
            "max_ratio must be positive, since it bounds a site's boilerplate"
        )
    boilerplate = find_boilerplate_lines(
        pages, site, max_ratio, min_pages, copies_once
    ).groupBy("site")
    site_hashes = stored(
        boilerplate.agg(sort_array(collect_list("hash")).alias("hashes"))
    )

    keys = xxhash64(site).alias("site"), row_key().alias("key")
    keyed_pages = pages.select(struct("*").alias("page"), *keys)
    use_broadcast = is_small(site_hashes)
    joined = lookup_join(
        keyed_pages,
        site_hashes,
        {"site": ""},
        "site",
        "left",
        use_broadcast,
        scatter_by=["key"],
    )
    temp_col = unused_column_name(pages, "dropped")
    cleaned = bind_once(
        _split_lines(), lambda lines: _remove_lines(lines, col(temp_col))
    )
    return joined.select("page.*", col("hashes").alias(temp_col)), cleaned, temp_col


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(BLANK_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _remove_lines(lines: Column, hashes: Column) -> Column:
    """Build one page's result struct, given its site's sorted boilerplate ``hashes`` or null."""

    def should_keep(line: Column) -> Column:
        return ~bind_once(
            _hash_line(line),
            lambda line_hash: _sorted_array_contains(line_hash, hashes),
        )

    def build_result(kept_lines: Column) -> Column:
        n_dropped = (size(lines) - size(kept_lines)).cast("long")
        text = when(n_dropped > 0, array_join(kept_lines, "\n")).otherwise(col("text"))
        n_lines = when(text_or_empty() != "", size(lines)).otherwise(0).cast("long")
        return struct(
            text.alias("text"), n_lines.alias("n_lines"), n_dropped.alias("n_dropped")
        )

    return bind_once(
        when(hashes.isNull(), lines).otherwise(F.filter(lines, should_keep)),
        build_result,
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, so long pages with a lot of boilerplate stay cheap."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    bits = sequence(log2(size(sorted_array)).cast("int"), lit(0), lit(-1))
    return sorted_array[aggregate(bits, lit(0), advance)].eqNullSafe(value)
