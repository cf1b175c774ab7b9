"""Validate each standing query against its reference SQL or a brute-force check on three datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.awkward import write_edge_case_tables
from tests.builders import append_table_file
from tests.compare import assert_matches_sql, collect_rows
from varitide.plans.catalog import standing_queries
from varitide.sources.tables import TABLE_SCHEMAS

QUERIES = standing_queries()

# Maximum allowed error for each model, as a fraction of the naive baseline's error.
ERROR_LIMITS = {
    "lineage_group_classifier": 1 / 3,
    "collection_date_estimate": 0.4,
    "spike_profile_clusters": 0.25,
    "lineage_share_forecast": 0.9,
}


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(tables, data_root, tmp_path_factory) -> str:
    if tables == "supplied":
        return f"{data_root}/sf0.01"
    dataset_dir = tmp_path_factory.mktemp(tables)
    if tables == "awkward":
        write_edge_case_tables(dataset_dir)
    else:
        for table_name in TABLE_SCHEMAS:
            append_table_file(dataset_dir, table_name, [])
    return str(dataset_dir)


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Precompute the selected queries in a thread pool and yield futures keyed by query name."""

    def run_query(name: str):
        return QUERIES[name].run(spark, data_dir).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    test_params = [item.callspec.params for item in module_items]
    query_names = [
        params["name"] for params in test_params if params["tables"] == tables
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_result(name, tables, data_dir, results):
    result = results[name].result()
    if tables == "supplied":
        assert result.num_rows > 0
    if QUERIES[name].sql:
        assert_matches_sql(result, QUERIES[name].sql, data_dir)
        return
    relative_error = getattr(brute_force, f"check_{name}")(
        collect_rows(result), data_dir
    )
    # The edge-case tables are random, so they contain no signal for a model to learn.
    if tables == "supplied" and name in ERROR_LIMITS:
        assert relative_error <= ERROR_LIMITS[name]
