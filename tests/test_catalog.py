"""Published names: complete sets of tables, also when a refresh fails at any step."""

import pytest

from builders import event, seed, write_sources
from carepath.plans import jobs, loads
from carepath.sources.store import LoadRejected

NAMES = dict(source_schema="source_names", analytics_schema="analytics_names")
TABLES = [t.name for t in loads.REPORTING_TABLES]


def _sizes(spark):
    return {t: spark.table(f"analytics_names.{t}").count() for t in TABLES}


def test_names_switch_together_or_not_at_all(spark, scratch, monkeypatch):
    target = f"{scratch}/store"
    root = write_sources(seed(spark), f"{scratch}/first")
    first = jobs.reporting_catalog_publish(spark, root, target, **NAMES)
    rows = {(r.table_schema, r.table_name, r.column_name): r for r in first.collect()}
    assert len(rows) == first.count() == 37 + 15 + 11 + 8 + 13 + 12
    physician = rows["analytics_names", "medical_encounters", "physician_id"]
    assert (physician.column_position, physician.row_count, physician.null_count) == (3, 16, 1)
    assert rows["source_names", "medical_events", "event_id"].row_count == 16
    before = _sizes(spark)
    assert before["readmission_analysis"] == 2

    changed = write_sources(seed(spark, [event(1, 1001, 101, "2024-01-15", "2024-01-18", cost=1)]), f"{scratch}/second")
    for step in ("load_staging", "load_encounters", "load_cost_summary", "load_first_visits", "load_readmissions",
                 "load_specialty_counts"):
        with monkeypatch.context() as m:
            whole = getattr(loads, step)

            def fail(*args, whole=whole):
                whole(*args)
                raise OSError("made up for the test")
            m.setattr(loads, step, fail)
            with pytest.raises(OSError):
                jobs.reporting_catalog_publish(spark, changed, target, **NAMES)
        assert _sizes(spark) == before, step

    jobs.full_refresh(spark, changed, target)  # the names follow without being published again
    assert _sizes(spark) == {"medical_encounters": 1, "cost_summary": 1, "first_visits": 1, "readmission_analysis": 0,
                             "specialty_counts": 1}


def test_names_of_empty_tables(spark, scratch):
    root = write_sources(seed(spark, []), f"{scratch}/src")
    names = dict(source_schema="source_empty", analytics_schema="analytics_empty")
    for _ in range(2):
        found = jobs.reporting_catalog_publish(spark, root, f"{scratch}/store", **names)
        assert {r.row_count for r in found.collect() if r.table_schema == "analytics_empty"} == {0}


def test_a_repeated_lookup_key_stops_the_load(spark, scratch):
    tables = seed(spark)
    tables["physicians"] = tables["physicians"].union(tables["physicians"].limit(1))
    root = write_sources(tables, f"{scratch}/src")
    with pytest.raises(LoadRejected, match="primary key"):
        jobs.full_refresh(spark, root, f"{scratch}/store")
