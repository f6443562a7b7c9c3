"""Tests that reports expressible in SQL match their DuckDB reference queries on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from riskloom.llm import queries, queries_sql
from tests.compare import assert_tables_equal

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.best_documents_per_item: queries_sql.BEST_DOCUMENTS_PER_ITEM,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
}


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, larger_sample_dir, report):
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{larger_sample_dir}/{name}.parquet").create_view(
                name
            )
        expected = pa.table(connection.sql(REFERENCE_SQL[report]))
    assert expected.num_rows
    assert_tables_equal(report(spark, larger_sample_dir), expected)
