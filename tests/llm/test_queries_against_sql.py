import duckdb
import pytest

from prepcast.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["exact_duplicates", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        result = conn.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, medium_dir), expected)
