"""Check significance tests and approximate column profiles against reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.functions.statistics import chi_squared_sf
from riskloom.plans import exploration, preparation_sql, profiling
from riskloom.schema import CATEGORICAL_COLUMNS, MEASURE_COLUMNS
from tests.support import run_sql


@pytest.mark.parametrize(
    "statistic, freedom", [(3.84, 1), (0.2, 2), (30, 7), (1250, 1199), (2e6, 2_001_000)]
)
def test_chi_squared_sf_matches_integrated_density(statistic, freedom):
    x = np.linspace(statistic, statistic + 80 * math.sqrt(freedom), 400_001)
    shape = freedom / 2
    density = np.exp((shape - 1) * np.log(x / 2) - x / 2 - math.lgamma(shape)) / 2
    assert chi_squared_sf(statistic, freedom) == pytest.approx(
        np.trapezoid(density, x), rel=1e-6
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_category_significance_matches_contingency_table_statistics(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cleaned = run_sql(preparation_sql.CLEANED_APPLICATIONS, data_dir).to_pandas()
    actual = {
        row.feature: row[1:]
        for row in exploration.category_significance_tests(spark, data_dir).collect()
    }
    assert list(actual) == list(CATEGORICAL_COLUMNS)
    for name in CATEGORICAL_COLUMNS:
        observed = (
            pd.crosstab(cleaned[name], cleaned["is_default"])
            .reindex(columns=[0, 1], fill_value=0)
            .to_numpy()
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
            observed.sum(), 1
        )
        stats = [None] * 3
        if len(observed) > 1 and expected.all():
            chi_square = ((observed - expected) ** 2 / expected).sum()
            p_value = max(chi_squared_sf(chi_square, len(observed) - 1), 1e-9)
            stats = chi_square, p_value, math.sqrt(chi_square / observed.sum())
        assert actual[name] == pytest.approx(
            (observed.sum(), len(observed), *stats, (expected < 5).any(axis=1).sum())
        )


def test_approx_column_profile_is_within_error_bounds(spark, large_tables):
    cleaned = run_sql(preparation_sql.CLEANED_APPLICATIONS, large_tables).to_pandas()
    profile = {
        row.feature: row
        for row in profiling.approx_column_profile(spark, large_tables).collect()
    }
    assert set(profile) == set(MEASURE_COLUMNS)
    for name, stats in profile.items():
        values = np.sort(cleaned[name].dropna())
        assert (stats.present, stats.min_value, stats.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert stats.distinct_estimate == pytest.approx(
            len(np.unique(values)), rel=0.05, abs=1
        )
        for quantile, estimate in (
            (0.25, stats.q1),
            (0.5, stats.median),
            (0.75, stats.q3),
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
