"""Savable pivots, time zones of the host, and feeds without rows."""

import datetime as dt
import os
import time

from builders import event, seed, write_sources

from carepath.functions import timestamp_literal
from carepath.plans import jobs


def _events():
    return [event(1, 1001, 101, "2024-01-15", "2024-01-18"), event(2, 1001, 102, "2024-01-20", "2024-01-22"),
            event(3, 1002, 103, "2024-02-20", "2024-02-24"), event(4, 1002, None, "2024-02-21", None)]


def _physicians():
    names = ["Surgery", "surgery ", "SURGERY"]
    return [dict(physician_id=101 + i, first_name="A", last_name="B", specialty=s, is_active=True)
            for i, s in enumerate(names)]


def test_specialties_that_differ_in_case(spark, scratch):
    root = write_sources(seed(spark, _events(), _physicians()), f"{scratch}/src")
    jobs.pivot_specialty_dynamic(spark, root).write.parquet(f"{scratch}/pivot")
    saved = spark.read.parquet(f"{scratch}/pivot")
    assert set(saved.columns) == {"report_period", "SURGERY", "Surgery (2)", "surgery ", "Unknown"}
    assert sum(sum(r[1:]) for r in saved.collect()) == 4
    rows = {r["report_period"].month: r for r in jobs.specialty_counts_normalized(spark, root).collect()}
    assert (rows[1]["surgery"], rows[2]["surgery"], rows[2]["other"], rows[2]["total_encounters"]) == (2, 1, 1, 2)


def test_timestamps_ignore_the_host_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        moment = dt.datetime(2024, 7, 1)
        text = spark.range(1).select(timestamp_literal(moment).cast("string").alias("t")).first()["t"]
        assert text == "2024-07-01 00:00:00"
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_empty_feed(spark, scratch):
    root = write_sources(seed(spark, []), f"{scratch}/src")
    assert jobs.specialty_counts_load(spark, root).count() == 0
    assert jobs.full_refresh(spark, root).count() == 5
    assert jobs.encounters_partitioned_export(spark, root).count() == 0
