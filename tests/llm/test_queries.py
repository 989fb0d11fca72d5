"""Tests for the corpus queries that have an SQL equivalent, using DuckDB as the reference."""

import duckdb
import pyarrow as pa
import pytest

from cratewise.jobs import load_equivalent_sql
from cratewise.llm.queries import (
    near_duplicate_documents,
    near_duplicate_embeddings,
    rule_verdicts,
)
from tests.support import assert_same_records


@pytest.mark.parametrize(
    "query", [near_duplicate_documents, near_duplicate_embeddings, rule_verdicts]
)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(load_equivalent_sql(query)))
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_records(actual.to_pylist(), expected.to_pylist())
