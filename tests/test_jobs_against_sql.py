"""Check that every job with an equivalent SQL query returns the same rows and types as DuckDB."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cartpulse.registry import get_all_jobs, load_equivalent_sql
from tests.shops import write_shop
from tests.sql_comparison import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]
JOBS_WITH_DIMENSIONS = [
    "activity_rollup",
    "home_page_feed",
    "run_tracking_job",
    "stream_message_health",
    "stream_sliding_trending",
    "stream_trending_products",
]


@pytest.fixture
def bare_shop(small_shop, tmp_path):
    data_dir = write_shop(tmp_path)
    for table in ("tracking_log", "tracking_messages"):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_table(f"{small_shop}/{filename}"), f"{data_dir}/{filename}"
        )
    return data_dir


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_shop, name):
    assert_matches_sql(
        JOBS[name](spark, small_shop), small_shop, load_equivalent_sql(JOBS[name])
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_shop, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_shop), awkward_shop, load_equivalent_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_shop, name):
    assert JOBS[name](spark, empty_shop).collect() == []
