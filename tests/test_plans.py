"""Plan shape: no cartesian or nested-loop joins, no row-at-a-time Python,
filters and column pruning reaching the scans."""

import pytest

from carepath.plans import jobs, marts
from carepath.sources.store import TableStore

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["encounters", "cost_summary", "first_visits", "readmissions",
                                  "overlapping_stays", "daily_census", "orphan_keys_report",
                                  "readmission_rate_by_month", "physician_performance",
                                  "pivot_specialty_patients", "care_episodes", "zip_utilization"])
def test_no_bad_operators(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in BAD:
        assert bad not in p, f"{name} plans {bad}"


def test_marts_read_only_the_columns_they_need(spark, data_dir, scratch):
    store = TableStore(spark, scratch)
    fact = jobs.fact_table(spark, str(data_dir / "sf0.001"))
    v, path, _ = store.write_version("medical_encounters", fact)
    store.publish("medical_encounters", v, 0)
    p = plan(marts.specialty_counts(store.read("medical_encounters")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "specialty" in scan and "admit_date" in scan and "total_cost" not in scan


def test_watermark_filter_reaches_the_scan(spark, data_dir):
    import datetime as dt

    from pyspark.sql import functions as F
    raw = jobs.raw_feed(spark, str(data_dir / "sf0.001"))
    p = plan(raw.where(F.col("updated_at") >= F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in p


def test_partial_aggregation_before_the_shuffle(spark, data_dir):
    p = plan(jobs.staged_events(spark, str(data_dir / "sf0.001")))
    assert "partial_max" in p
