"""Compare every query that has a SQL equivalent against DuckDB, on supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.stated_results import EXPECTED_SQL
from tests.support import assert_matches_sql, get_data_dir, settings, write_tables
from tillstream.operators.ordered import MIN_BUCKET_ROWS_CONF
from tillstream.streaming.replay import MICRO_BATCH_BYTES_CONF

# Force the large-input code paths on small tables: keys split into buckets, shuffle joins and more micro-batches.
LARGE_INPUT_CONF = {
    MIN_BUCKET_ROWS_CONF: 8,
    MICRO_BATCH_BYTES_CONF: 6_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def comparisons(request, spark, tmp_path_factory):
    """Run the selected comparisons on one dataset concurrently, since they mostly wait on small Spark jobs."""
    dataset = request.param
    tmp_dir = tmp_path_factory.mktemp(request.param)
    data_dir_factories = {
        "supplied": lambda: get_data_dir("sf0.01"),
        "odd": lambda: write_edge_case_tables(tmp_dir, seed=1),
        "empty": lambda: write_tables(tmp_dir),
    }
    data_dir = data_dir_factories[dataset]()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL[query])

    with settings(spark, LARGE_INPUT_CONF if dataset == "odd" else {}):
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            case["query"]: pool.submit(compare, case["query"])
            for case in selected_cases
            if case["comparisons"] == dataset
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()
