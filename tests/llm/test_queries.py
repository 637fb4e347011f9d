"""Test queries against their reference SQL, where available, and on empty tables."""

from __future__ import annotations

import pytest

from ledgerloom.llm import queries
from ledgerloom.statements import get_query_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.dedup_lines,
    queries.archived_pages,
    queries.benchmark_overlap,
]
QUERIES_WITHOUT_SQL = [
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.quality_scores,
    queries.license_labels,
    queries.stored_tokens,
    queries.embedding_clusters,
]


@pytest.mark.parametrize("tables", ["sample_root", "odd_root"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, root), root, get_query_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_root, query):
    assert query(spark, empty_root).collect() == []
