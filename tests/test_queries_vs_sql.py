"""Every job with reference SQL returns what DuckDB returns on the same extracts.

Runs on the smallest extract and on the odd copy (NULLs, repeated rows and
repeated keys).
"""

import pytest

from oracle_compare import compare, duckdb_with_sources
from starloom import jobs
from starloom.sql import oracle_queries

ORACLES = oracle_queries()
# Multi-load scenarios are slower; they run on the smallest extract only.
SCENARIOS = {"daily_load_rerun", "fact_incremental_load", "customer_upsert_second_load",
             "product_upsert_second_load", "dim_customer_surrogate_keys", "dim_customer_history"}
DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {ds: duckdb_with_sources(f"{data_dir}/{ds}") for ds in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, connections, dataset, name):
    if dataset != "sf0.001" and name in SCENARIOS:
        pytest.skip("scenario checked on the smallest extract")
    df = getattr(jobs, name)(spark, f"{data_dir}/{dataset}")
    got = [tuple(r) for r in df.collect()]
    res = connections[dataset].execute(ORACLES[name])
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    problems = compare(got, res.fetchall())
    assert not problems, problems
