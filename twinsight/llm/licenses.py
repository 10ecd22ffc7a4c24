"""Licence detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of each licence word. The words with the highest
inverse document frequency (IDF) in each template become its anchors, indexed with their offsets.
The second pass looks up each file's anchors. Every hit yields a candidate template alignment, where
the other postings are intersected by relative position and the required key phrases are verified.

Only the licence vocabulary is shuffled or sent to tasks, so neither cost grows with the corpus.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    array_union,
    coalesce,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from twinsight.llm.columns import (
    NORMALISED_WORD_PATTERN,
    split_normalised_words,
    bind_once,
    index_range,
    sum_over,
    text_or_empty,
)
from twinsight.llm.license_templates import TEMPLATES, LicenseTemplate
from twinsight.llm.rows import with_struct_fields

ANCHORS_PER_TEMPLATE = 4

# Minimum IDF-weighted fraction of a template's anchors that must match before it is fully checked.
MIN_ANCHOR_SHARE = 0.25

_POSTINGS_SCHEMA = "array<struct<word: string, offset: int, weight: double>>"
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_CATALOG_SCHEMA = f"""array<struct<label: string, anchors: {_POSTINGS_SCHEMA}, postings: {_POSTINGS_SCHEMA},
    phrases: array<struct<words: array<string>, offset: int>>>>"""


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
    slop: int = 4,
) -> DataFrame:
    """Add ``n_words``, ``matches``, their distinct ``licenses`` and the top ``score`` to ``files``.

    Each match has a 0-based ``start`` word, the ``template`` index, its ``label`` and a ``score``:
    the IDF-weighted fraction of the template's words found within ``slop`` words of their expected
    position. A match must reach ``min_score`` and contain all key phrases, the first of which
    determines the alignment. Case and ASCII punctuation are ignored, so comment markers and line
    breaks do not affect matching.

    All occurrences are reported, ordered by start and template. Null or empty text yields no words,
    no matches and a score of 0. Long texts are not truncated. Duplicate rows get the same result,
    and empty input gives empty output. Other columns are preserved unless they share a name with an
    output column.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    idf = compute_idf(
        files, sorted({word for tokens in template_tokens for word in tokens})
    )
    entries = [_build_catalog_entry(template, idf) for template in templates]
    anchor_index = defaultdict(list)
    for template_id, entry in enumerate(entries):
        for anchor in entry["anchors"]:
            anchor_index[anchor["word"]].append(
                {"template": template_id, "offset": anchor["offset"]}
            )
    catalog = _constant(entries, _CATALOG_SCHEMA)

    def scan_words(words: Column) -> Column:
        def verify_alignment(alignment: Column) -> Column:
            template_id = alignment["template"]
            start = alignment["start"]
            return bind_once(
                catalog[template_id],
                lambda entry: _match_template(words, start, template_id, entry, slop),
            )

        candidates = transform(
            _candidate_alignments(words, anchor_index, len(entries)), verify_alignment
        )
        matches = sort_array(
            F.filter(candidates, lambda match: match["score"] >= min_score)
        )
        return bind_once(
            matches, lambda bound_matches: _summarize_matches(words, bound_matches)
        )

    return with_struct_fields(
        files, bind_once(split_normalised_words(text_or_empty()), scan_words)
    )


def compute_idf(files: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Return the smoothed IDF of each vocabulary word across ``files``. Values are always positive."""
    vocab_words = F.filter(
        split_normalised_words(text_or_empty()), lambda word: word.isin(*vocabulary)
    )
    # Add an empty-string sentinel to every file, so its count is the total number of files.
    file_words = files.select(
        explode(array_union(vocab_words, array(lit("")))).alias("word")
    )
    doc_freqs = dict(file_words.groupBy("word").count().collect())
    n_files = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_files) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(NORMALISED_WORD_PATTERN, text.encode().lower().decode())


def _build_catalog_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    postings = [
        {"word": word, "offset": i, "weight": idf[word]} for i, word in enumerate(words)
    ]
    phrases = []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        offsets = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not offsets:
            raise ValueError(
                f"a {template.label} template lacks its key phrase {phrase}"
            )
        phrases.append({"words": phrase, "offset": offsets[0]})

    # Take one anchor from the first key phrase, so the index finds every file with that phrase.
    by_rarity = sorted(postings, key=lambda posting: -posting["weight"])
    first_phrase_span = range(
        phrases[0]["offset"], phrases[0]["offset"] + len(phrases[0]["words"])
    )
    phrase_anchor = next(
        posting for posting in by_rarity if posting["offset"] in first_phrase_span
    )
    other_postings = [posting for posting in by_rarity if posting is not phrase_anchor]
    anchors = [phrase_anchor, *other_postings][
        : min(ANCHORS_PER_TEMPLATE, (len(words) + 1) // 2)
    ]
    return {
        "label": template.label,
        "anchors": anchors,
        "postings": postings,
        "phrases": phrases,
    }


def _constant(value, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimiser parses only once."""
    return from_json(lit(json.dumps(value)), schema)


def _candidate_alignments(
    words: Column, anchor_index: Mapping[str, list], n_templates: int
) -> Column:
    """Return the distinct ``(template, start)`` candidates implied by the file's anchor hits."""
    postings = _constant(anchor_index, _INDEX_SCHEMA)

    def encode_alignments(position: Column) -> Column:
        # Encode each alignment as a long, so deduplication uses hashing, not pairwise comparison.
        return transform(
            postings[words[position]],
            lambda posting: (position - posting["offset"]).cast("long") * n_templates
            + posting["template"],
        )

    def decode_alignment(encoded: Column) -> Column:
        return struct(
            pmod(encoded, n_templates).cast("int").alias("template"),
            floor(encoded / n_templates).cast("int").alias("start"),
        )

    hits = F.filter(
        index_range(size(words)), lambda position: words[position].isin(*anchor_index)
    )
    return transform(
        array_distinct(flatten(transform(hits, encode_alignments))), decode_alignment
    )


def _match_template(
    words: Column, start: Column, template_id: Column, entry: Column, slop: int
) -> Column:
    """Return the match for catalogue ``entry`` aligned at ``start``, or null if verification fails."""
    shifts = lit(sorted(range(-slop, slop + 1), key=abs))

    def coverage(postings: Column) -> Column:
        def matched_weight(posting: Column) -> Column:
            position = start + posting["offset"]
            found = exists(
                shifts, lambda shift: get(words, position + shift) == posting["word"]
            )
            return when(found, posting["weight"]).otherwise(0.0)

        total_weight = sum_over(postings, lambda posting: posting["weight"], "double")
        return sum_over(postings, matched_weight, "double") / total_weight

    def phrase_matches(phrase: Column, shift: Column | int) -> Column:
        position = start + phrase["offset"] + shift
        actual_words = when(
            position >= 0, F.slice(words, position + 1, size(phrase["words"]))
        )
        return actual_words.eqNullSafe(phrase["words"])

    is_verified = (
        (coverage(entry["anchors"]) >= MIN_ANCHOR_SHARE)
        & phrase_matches(entry["phrases"][0], 0)
        & forall(
            entry["phrases"],
            lambda phrase: exists(shifts, lambda shift: phrase_matches(phrase, shift)),
        )
    )
    match = struct(
        greatest(start, lit(0)).cast("long").alias("start"),
        template_id.alias("template"),
        entry["label"].alias("label"),
        coverage(entry["postings"]).alias("score"),
    )
    return when(is_verified, match)


def _summarize_matches(words: Column, matches: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        matches.alias("matches"),
        array_sort(array_distinct(matches["label"])).alias("licenses"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )
