"""Test that corpus jobs with a SQL equivalent match their reference queries."""

import pytest

from riskloom.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.repeated_passage_report: queries_sql.SPAN_DEDUPLICATION,
    queries.backoff_scores: queries_sql.TRIGRAM_BACKOFF_SCORES,
    queries.near_duplicate_components: queries_sql.SHINGLE_COMPONENTS,
    queries.embedding_neighbors: queries_sql.TEN_NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, spark, medium_tables):
    assert_same_rows(
        job(spark, medium_tables).toArrow(), run_sql(REFERENCE_SQL[job], medium_tables)
    )
