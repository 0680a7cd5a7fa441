"""Marts kept up to date equal a full rebuild after any corrections, and only touched
parts are rewritten. All rows are made up for the test."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from builders import event, frame, seed
from carepath.operators.compare import differences
from carepath.operators.staging import stage_events
from carepath.plans import marts, upkeep
from carepath.plans.encounters import medical_encounters
from carepath.sources.store import TableStore

T0 = dt.datetime(2024, 1, 1)


def _lookups(spark):
    return {k: v for k, v in seed(spark, events=[]).items() if k != "medical_events"}


def _versions():
    """Corrections that move, lower, raise and remove earlier values."""
    rng, rows = random.Random(3), []
    for i in range(400):
        admit = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(90))
        rows.append(event(rng.randrange(60), rng.randrange(1001, 1006), rng.choice([101, 102, None]),
                          "bad" if rng.random() < .1 else admit.isoformat(),
                          (admit + dt.timedelta(days=rng.randrange(9))).isoformat(), adm=rng.choice([1, 2]),
                          cost=None if rng.random() < .1 else rng.randrange(1, 50), updated=T0 + dt.timedelta(hours=i)))
    return rows


def _rebuilt(spark, rows, lookups):
    fact = medical_encounters(stage_events(frame(spark, "medical_events", rows)), *[lookups[n] for n in (
        "physicians", "patients", "admission_types", "discharge_types")], keep=("diagnosis_code",))
    return {"cost_summary": marts.cost_summary(fact), "first_visits": marts.first_visits(fact),
            "readmission_analysis": marts.readmissions(fact), "specialty_counts": marts.specialty_counts(fact)}


def test_updates_in_any_order_equal_a_full_rebuild(spark, scratch):
    rows, lookups = _versions(), _lookups(spark)
    shuffled = random.Random(4).sample(rows, len(rows))
    state = upkeep.EncounterState(TableStore(spark, scratch), lookups, span=7)
    for start, end in ((0, 200), (200, 203), (150, 400)):
        state.apply(frame(spark, "medical_events", shuffled[start:end]), str(end))
    assert state.tag() == "400"
    for name, whole in _rebuilt(spark, rows, lookups).items():
        assert whole.count() > 0
        left = differences(state.mart(name), whole, upkeep.MARTS[name].key, ("load_timestamp",)).collect()
        assert not left, (name, left[:2])
    assert state.apply(frame(spark, "medical_events", rows), "again") == 0


def test_only_touched_parts_are_rewritten(spark, scratch):
    state = upkeep.EncounterState(TableStore(spark, scratch), _lookups(spark), (), span=10)
    state.apply(frame(spark, "medical_events", [event(i, 1001, 101, "2024-01-01", None, updated=T0) for i in range(50)]))
    before = state.store.part_paths(upkeep.ENCOUNTERS)
    files = {p: p.stat().st_mtime_ns for p in Path(scratch).glob("encounters/*/*/*.parquet")}
    later = T0 + dt.timedelta(days=1)
    assert state.apply(frame(spark, "medical_events", [event(23, 1001, 101, "bad", None, updated=later)])) == 1
    after = state.store.part_paths(upkeep.ENCOUNTERS)
    assert [part for part in before if before[part] != after[part]] == [2] and len(after) == 5
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert state.fact().count() == 49


def test_differences_of_tables(spark):
    schema = "k long, a string, b long"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 5), (3, "y", None), (4, "z", 1), (None, "n", 1)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, "5", None), (3, "y", None), (5, "z", 1), (None, "n", 2)], schema)
    for part in (None, F.col("k") % 2):
        got = sorted((str(r.k), r.change, r.changed_columns) for r in differences(old, new, ("k",), part=part).collect())
        assert got == [("2", "changed", ["a", "b"]), ("4", "removed", None), ("5", "added", None), ("None", "changed", ["b"])]


def test_the_first_state_is_written_once(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(upkeep, "materialize", lambda df, label: written.append(label) or df)
    rows = {n: frame(spark, n, []) for n in ("physicians", "patients", "admission_types", "discharge_types")}
    state = upkeep.EncounterState(TableStore(spark, scratch), rows, ())
    assert state.apply(frame(spark, "medical_events", [event(1, 1001, 101, "2024-01-01", None)])) == 1
    assert written == [] and state.fact().count() == 1


def test_changes_after_the_first_visit_leave_it_as_it_is(spark, scratch):
    """Only patients with a change up to their first visit get a new row."""
    state = upkeep.EncounterState(TableStore(spark, scratch), _lookups(spark), ("first_visits",))
    day = lambda n: dt.datetime(2024, 5, n)
    state.apply(frame(spark, "medical_events", [event(i, 1000 + i, 101, "2024-01-10", None, updated=T0) for i in (1, 2, 3)]),
                run_ts=day(1))
    state.apply(frame(spark, "medical_events", [event(4, 1001, 101, "2024-02-01", None, updated=T0),
                                                event(5, 1002, 101, "2024-01-02", None, updated=T0)]), run_ts=day(2))
    assert {r.patient_id: (r.first_visit_date.day, r.load_timestamp) for r in state.mart("first_visits").collect()} == {
        1001: (10, day(1)), 1002: (2, day(2)), 1003: (10, day(1))}


def test_several_tasks_write_a_part(spark, scratch):
    """The rows of a part need not fit in one task's memory, in the first state and later."""
    state = upkeep.EncounterState(TableStore(spark, scratch), _lookups(spark), (), span=1000)
    for day in (1, 2):
        state.apply(frame(spark, "medical_events", [event(i, 1001, 101, "2024-01-01", None, updated=T0 + dt.timedelta(days=day))
                                                    for i in range(1000)]))
        files = spark.read.parquet(state.store.part_paths(upkeep.ENCOUNTERS)[0]).groupBy(F.input_file_name()).count().collect()
        assert len(files) > 1 and sum(r["count"] for r in files) == 1000
