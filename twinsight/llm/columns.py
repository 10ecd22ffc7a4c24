"""Column functions for text processing, using only built-in Spark expressions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

# ASCII whitespace, excluding the newline.
BLANK_CHARS = " \t\v\f\r"

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"\S+"

# Matches a run of digits, letters and non-ASCII characters in lower-cased text.
NORMALISED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. Pure ASCII text uses ``lower``, which is much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def split_normalised_words(text: Column) -> Column:
    """Split text into lower-cased words, dropping ASCII punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(NORMALISED_WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A plain alias does not guarantee this: the optimiser may inline it into an array function's
    lambda, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return indices 0 to ``count`` - 1. Unlike ``sequence``, this is empty if ``count`` <= 0."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def phrase_at(words: Column, start: Column, width: int) -> Column:
    """Join ``width`` words from index ``start`` with spaces. All indices must be in bounds."""
    tail_parts = [
        part for offset in range(1, width) for part in (lit(" "), words[start + offset])
    ]
    return concat(words[start], *tail_parts)


def sliding_window_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements. Bind ``values`` with ``bind_once`` first.

    ``combine(left, right, n)`` merges the result for a window's first ``n`` elements with the result
    for the rest. Windows double in size at each step, which is far cheaper than slicing the array
    at every position.
    """
    if width == 1:
        return values

    def merge_windows(left: Column, right: Column, n: int) -> Column:
        n_windows = greatest(size(values) - width + 1, lit(0))
        slices = F.slice(left, 1, n_windows), F.slice(right, n + 1, n_windows)
        return zip_with(*slices, lambda x, y: combine(x, y, n))

    if width % 2:
        return merge_windows(
            sliding_window_reduce(values, width - 1, combine), values, width - 1
        )
    return bind_once(
        sliding_window_reduce(values, width // 2, combine),
        lambda half: merge_windows(half, half, width // 2),
    )


def sum_over(
    values: Column, func: Callable[[Column], Column], dtype: str = "bigint"
) -> Column:
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + func(x))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
