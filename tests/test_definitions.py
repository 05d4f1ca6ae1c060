"""Tests that every query with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from pigeonhole.catalog import discover_queries
from pigeonhole.definitions import list_definitions
from pigeonhole.operators.skew import SLICE_ROWS_SETTING
from tests.support import assert_same_rows, run_sql_definition, get_shared_data_dir

QUERIES = discover_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in list_definitions()]

# One query for each code path that slices or salts hot keys.
SKEW_AWARE_QUERIES = [
    "migrate_backfill",
    "migrate_in_pages",
    "migrate_orders",
    "migrate_catch_up",
    "rollup_scans",
    "customer_documents",
    "load_scans",
    "mailpiece_history",
    "changelog_changes",
    "log_health_daily",
    "orphan_scans",
    "check_foreign_key",
    "transit_time_percentiles",
    "mailed_after_return",
    "resolve_forwarding_chains",
    "link_customers_by_address",
    "looping_pieces",
    "site_lanes",
    "site_quiet_gaps",
    "site_slow_handovers",
    "stream_site_sessions",
    "stream_first_scan_confirmations",
]

CASES = [
    *((name, "shared") for name in SQL_DEFINED_QUERIES),
    *((name, "awkward") for name in SQL_DEFINED_QUERIES),
    *((name, "hot") for name in SKEW_AWARE_QUERIES),
]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    shared_dir = get_shared_data_dir("sf0.01")
    return {
        "shared": shared_dir,
        "awkward": awkward_dir,
        "hot": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since queries on small tables are mostly idle."""

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        if tables == "hot":
            session.conf.set(SLICE_ROWS_SETTING, "3")
        return QUERIES[name](session, folders[tables]).toArrow()

    # Warm up first: PySpark cannot start its first streaming query from two threads at once.
    run_query("stream_watch_key", "empty")
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(results, folders, name, tables):
    expected = run_sql_definition(folders[tables], name)
    assert expected.num_rows, "the tables should give this query something to return"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(("name", "tables"), [(name, "empty") for name in QUERIES])
def test_query_handles_empty_input(results, folders, name, tables):
    result = results[name, tables].result()
    if name in SQL_DEFINED_QUERIES:
        assert_same_rows(result, run_sql_definition(folders[tables], name))
    else:
        assert result.num_rows == 0
