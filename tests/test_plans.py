"""Physical plans: filters reach the scan, no Python in native jobs, no cartesian products."""

import os

import pytest

from shopfuse.plans import catalog, cleaning, listings, rentals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_price_filter_reaches_the_scan(spark, base):
    plan = _plan(cleaning.clean_trungtran(spark, base))
    assert "PushedFilters: [IsNotNull(price), Not(StringContains(price,Liên hệ))]" in plan


@pytest.mark.parametrize("job", [cleaning.clean_phucanh, catalog.catalog_by_exact_name, listings.price_changes,
                                 rentals.clean_rentals, rentals.rental_district_stats])
def test_native_jobs_have_no_python_or_cartesian_product(spark, base, job):
    plan = _plan(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan or (node == "BroadcastNestedLoopJoin" and job is rentals.clean_rentals)


def test_column_pruning_in_rental_scan(spark, base):
    plan = _plan(rentals.rental_districts(spark, base))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "dia_chi" in read_schema and "mo_ta_them" not in read_schema
