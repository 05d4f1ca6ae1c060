"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from pigeonhole.quality.logs import approx_lag_quantiles
from pigeonhole.reports.sites import approx_pieces_per_site
from tests.support import get_shared_data_dir, run_sql, values

PIECES_PER_SITE_SQL = """
    SELECT scan_zipcode[:5] AS site, coalesce(month, 'ALL'), count(*), count(DISTINCT imb)
    FROM (SELECT *, strftime(scan_datetime, '%Y-%m') AS month FROM delivery_scans)
    GROUP BY GROUPING SETS ((site, month), (site))
    ORDER BY ALL
"""
LAGS_PER_DAY_SQL = """
    SELECT appended_at::DATE, list_sort(list(epoch_us(appended_at) // 1000 - scan_datetime))
    FROM ${logged_scans}
    WHERE imb IS NOT NULL AND scan_datetime IS NOT NULL
    GROUP BY ALL
    ORDER BY ALL
"""


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else get_shared_data_dir(request.param)
    )


def query_exact_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


@pytest.mark.parametrize(("precision", "error"), [(13, 0.03), (9, 0.15)])
def test_approx_distinct_pieces_are_within_relative_error(
    spark, data_dir, precision, error
):
    estimates = values(approx_pieces_per_site(spark, data_dir, precision))
    for estimate, exact in zip(
        estimates, query_exact_rows(data_dir, PIECES_PER_SITE_SQL), strict=True
    ):
        assert estimate == (*exact[:3], pytest.approx(exact[3], rel=error))


@pytest.mark.parametrize("accuracy", [10_000, 200])
def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir, accuracy):
    estimates = values(approx_lag_quantiles(spark, data_dir, accuracy))
    for row, (day, lags) in zip(
        estimates, query_exact_rows(data_dir, LAGS_PER_DAY_SQL), strict=True
    ):
        assert (row[0], row[1], row[5]) == (day, len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), row[2:5]):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = len(lags) / accuracy + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )
