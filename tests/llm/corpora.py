"""Small test corpora and helpers. All text is synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from twinsight.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """key result _result score count n_words words line site spans dropped repeats kept
    taken size epoch queue matches more_matches fingerprint quality a.b""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "ÉCOLE École İstanbul ΣΟΦΟΣ Kelvin non breaking 😀 x\x00y",
    "\n\nblank\r\nlines\n\n",
    "a" * 450,
    "la " * 200,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Generate random multi-line text with skewed word frequencies and about 30% stop words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        word_id = int(vocabulary ** rng.random())
        content_word = "".join(
            "ka lo mi ne su ta re vo di pu".split()[int(d)] for d in str(word_id + 9)
        )
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else content_word
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [86, 6, 6, 2])[0])
    return "".join(words).strip().capitalize()


def make_document_rows(texts, sources=("a", "b")) -> list[tuple]:
    return [(n, text, sources[n % len(sources)]) for n, text in enumerate(texts)]


def add_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add edge-case and very long texts, nulls in each column, and a duplicate row and id."""
    edge_case_rows = [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (2000, generate_text(2000, 60), "a")
    return [
        *rows,
        *edge_case_rows,
        duplicate_row,
        duplicate_row,
        (2000, generate_text(2001, 60), "a"),
        (None, generate_text(2002, 60), "b"),
        (None, None, None),
        (-3, generate_text(2003, 60), None),
        (2004, generate_text(2004, 30_000, vocabulary=50_000), "b"),
    ]


def frame(spark, rows, schema: str = DOCUMENTS_SCHEMA, clashing: bool = True):
    docs = create_small_df(spark, rows, schema).repartition(3)
    return docs.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if clashing}
    )


def assert_preserves_columns(result_df, replaced_columns=()):
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    assert len(result_df.columns) == len(set(result_df.columns))
    assert all(dict(result_df.dtypes)[name] == "string" for name in preserved_columns)


def table(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
