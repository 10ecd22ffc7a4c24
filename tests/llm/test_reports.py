"""Tests shared across reports: SQL parity, empty input, and no Python in JVM-only query plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from twinsight import arrow
from twinsight.llm import queries

TABLES = ("documents", "pages", "labels", "benchmark", "conversations")
JVM_ONLY_QUERIES = [
    queries.line_dedup,
    queries.license_scan,
    queries.quality_rules,
    queries.source_mixing,
]


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.phrase_collocations, queries.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["line_dedup", "benchmark_overlap", "phrase_collocations"],
)
def test_report_matches_reference_sql(spark, corpus_dir, report, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result_df = report(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert corpora.sort_rows(result_df.collect()) == corpora.sort_rows(
            expected.fetchall()
        )


@pytest.mark.parametrize("report", queries.REPORTS)
def test_report_handles_empty_tables_and_avoids_slow_operators(
    spark, corpus_dir, tmp_path, monkeypatch, capsys, report
):
    for table in TABLES:
        empty_table = pq.read_schema(f"{corpus_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    if report in JVM_ONLY_QUERIES:
        monkeypatch.setattr(
            arrow, "ship_package", lambda: pytest.fail("Python runs in a task")
        )
    result_df = report(spark, str(tmp_path))
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )
    assert result_df.collect() == []
