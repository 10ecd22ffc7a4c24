"""Heuristic quality filters based on Rae et al. (2021), implemented as one Spark projection.

Thresholds on length, symbol, stop-word and line ratios are compiled into a single expression.
It needs no shuffle and no Python UDFs, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from twinsight.llm.columns import (
    BLANK_CHARS,
    bind_once,
    phrase_at,
    share,
    sliding_window_reduce,
    split_on_whitespace,
    sum_over,
    text_or_empty,
)
from twinsight.llm.rows import with_struct_fields
from twinsight.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSES = ("...", "…")

# An n-gram's sort key packs its start index into the low bits and its hash into the rest.
_START_BITS = 31


class QualityRule(NamedTuple):
    """Require ``count``, divided by ``per`` if given, to be between ``least`` and ``most``."""

    name: str
    count: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")


DEFAULT_RULES = (
    QualityRule("length", "n_words", least=20),
    QualityRule("word_length", "word_chars", "n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    window: int = 8,
) -> DataFrame:
    """Add the counts below, the names of the ``failed_rules``, and ``kept`` (true if none failed).

    - ``n_words``: words, split on ASCII whitespace; ``word_chars``: code points in those words
    - ``n_symbols``: symbol characters; ``n_stop_words``: stop words, matched case-insensitively
    - ``n_lines``: non-blank lines, which include ``n_dup_lines`` (duplicates of an earlier line),
      ``n_bullet_lines`` and ``n_ellipsis_lines``
    - ``n_repeat_words``: words covered by an n-gram of ``window`` words that repeats in the text

    Rows are evaluated independently, so duplicate rows get the same result. Null text is treated as
    empty, with all counts and ratios 0, and long text is not truncated. Thresholds are inclusive.
    Empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = struct(split_on_whitespace(text).alias("words"), lines.alias("lines"))
    counts = bind_once(
        parts, lambda p: _counts(text, p["words"], p["lines"], stop_words, window)
    )
    return with_struct_fields(
        docs, bind_once(counts, lambda stats: _with_rule_results(stats, rules))
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str], window: int
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        "n_repeat_words": _count_repeated_words(words, window),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_rule_results(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def name_if_failed(rule: QualityRule) -> Column:
        value = (
            share(counts[rule.count], counts[rule.per])
            if rule.per
            else counts[rule.count]
        )
        return when(~value.between(rule.least, rule.most), rule.name)

    failed = array_compact(array(*map(name_if_failed, rules)).cast("array<string>"))
    return counts.withField("failed_rules", failed).withField("kept", size(failed) == 0)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(BLANK_CHARS))
    return reduce(or_, map(trimmed.endswith, ELLIPSES))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count words in repeated n-grams, comparing text only where the rolling hashes match."""

    def ngram_at(start: Column) -> Column:
        return struct(
            phrase_at(words, start, window).alias("run"), start.alias("start")
        )

    def rolling_hash(hashes: Column) -> Column:
        return sliding_window_reduce(
            hashes, window, lambda a, b, n: a.bitwiseXOR(shiftleft(b, n))
        )

    hashes = bind_once(transform(words, lambda word: xxhash64(word)), rolling_hash)
    ngrams = sort_array(transform(_duplicate_hash_starts(hashes), ngram_at))
    return bind_once(
        bind_once(ngrams, _duplicate_ngram_starts),
        lambda starts: _covered_length(starts, window),
    )


def _duplicate_hash_starts(hashes: Column) -> Column:
    """Return the indices of all duplicate hashes, with rare false positives from truncation."""

    def find_colliding_keys(keys: Column) -> Column:
        def pair_if_same_hash(left: Column, right: Column, _: int) -> Column:
            same_hash = shiftright(left.bitwiseXOR(right), _START_BITS) == 0
            return when(same_hash, array(left, right))

        return array_distinct(
            flatten(array_compact(sliding_window_reduce(keys, 2, pair_if_same_hash)))
        )

    def find_duplicate_keys(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda value, i: shiftleft(value, _START_BITS).bitwiseOR(i)
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, bind_once(sort_array(keys), find_colliding_keys)
        ).otherwise(array())

    return transform(
        bind_once(hashes, find_duplicate_keys),
        lambda key: pmod(key, 2**_START_BITS).cast("int"),
    )


def _duplicate_ngram_starts(runs: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["run"].isin(get(runs, i - 1)["run"], get(runs, i + 1)["run"])

    return sort_array(F.filter(runs, is_duplicate)["start"])


def _covered_length(starts: Column, window: int) -> Column:
    """Return the size of the union of the windows at ``starts``, which must be sorted ascending."""
    increments = transform(
        starts, lambda start, i: F.least(start - get(starts, i - 1), lit(window))
    )
    return sum_over(increments, lambda n_words: n_words)
