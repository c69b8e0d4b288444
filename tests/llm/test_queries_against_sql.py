"""Compare the corpus queries that have a SQL equivalent with DuckDB on generated, edge-case and empty data."""

import pytest

from tallyhouse.llm import duckdb_sql, queries
from tests.compare import assert_matches_sql

# (query, reference SQL, columns that the SQL does not compute)
CASES = [
    (queries.archived_pages, duckdb_sql.PAGE_RECORDS, []),
    (queries.url_verdicts, duckdb_sql.URL_VERDICTS, []),
    (queries.source_mix, duckdb_sql.SOURCE_TARGETS, ["taken", "source", "copies"]),
    (queries.quality_rule_verdicts, duckdb_sql.TEXT_MEASURES, ["kept"]),
]


@pytest.mark.parametrize("data", ["generated", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "statement", "open_columns"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_query_matches_sql(spark, corpus_folders, data, query, statement, open_columns):
    folder = corpus_folders[data]
    assert_matches_sql(query(spark, folder).drop(*open_columns), folder, statement)
