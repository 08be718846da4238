"""Compare every query that has reference SQL with DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from creaseline.catalog import all_queries, get_duckdb_sql
from creaseline.plans.warehouse import queries as warehouse
from tests.compare import assert_matches_reference_sql, rows_of

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if get_duckdb_sql(query)
}

# Load and streaming jobs are slow to start and have no thresholds that need realistic data volumes.
EDGE_CASE_ONLY_PACKAGES = ("warehouse", "streaming")

CASES = [(name, "awkward_dir") for name in QUERIES_WITH_REFERENCE_SQL] + [
    (name, "sample_dir")
    for name, query in QUERIES_WITH_REFERENCE_SQL.items()
    if query.__module__.split(".")[-2] not in EDGE_CASE_ONLY_PACKAGES
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    query_locks = {name: Lock() for name in QUERIES_WITH_REFERENCE_SQL}

    def compare(name: str, data_dir: str) -> None:
        with query_locks[name]:
            assert_matches_reference_sql(
                QUERIES_WITH_REFERENCE_SQL[name](spark.newSession(), data_dir),
                QUERIES_WITH_REFERENCE_SQL[name],
                data_dir,
            )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "feeds"), CASES)
def test_query_matches_reference_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()


def test_second_load_inserts_only_new_members_and_preserves_keys(spark, sample_dir):
    members = warehouse.dim_get_or_create(spark, sample_dir)
    without_keys = members.drop("member_key", "key_after_first_load")
    assert_matches_reference_sql(
        without_keys, warehouse.dim_get_or_create, sample_dir, "members_by_first_load"
    )
    key_stability = members.selectExpr(
        "first_load", "member_key = key_after_first_load"
    ).distinct()
    assert sorted(rows_of(key_stability)) == [(1, True), (2, None)]
