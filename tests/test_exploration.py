"""Check the exploratory analysis reports, which share table scans, against standalone reference SQL queries."""

import pytest

from riskloom.plans import exploration_sql, profiling_sql
from riskloom.plans.exploration import explore_applications
from riskloom.sources.outputs import Output, get_published
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    "numeric_summary": profiling_sql.NUMERIC_SUMMARY,
    "histograms": profiling_sql.HISTOGRAMS,
    "rates_by_decile": exploration_sql.RATES_BY_DECILE,
    "rates_by_level": exploration_sql.RATES_BY_LEVEL,
    "rates_by_segment": exploration_sql.RATES_BY_SEGMENT,
}


@pytest.fixture(scope="module")
def study(cluster_like, awkward_tables, tmp_path_factory) -> Output:
    output_dir = str(tmp_path_factory.mktemp("study"))
    explore_applications(cluster_like, awkward_tables, output_dir)
    return get_published(cluster_like, output_dir)


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_reports_match_reference_sql(report, study, awkward_tables):
    assert_same_rows(
        study.read(report).toArrow(), run_sql(REFERENCE_SQL[report], awkward_tables)
    )


def test_shape_and_class_balance(study, awkward_tables):
    labels = run_sql("SELECT is_default FROM loan_applications", awkward_tables)[
        "is_default"
    ].to_pylist()
    assert study.read_json("class_balance") == {
        "rows": len(labels),
        "defaults": sum(labels),
    }
    assert (
        study.read_json("shape").items() >= {"rows": len(labels), "columns": 40}.items()
    )
