"""Readmissions of one very frequent patient. All rows are made up for the test."""

import datetime as dt

from carepath.operators.followup import next_admissions
from carepath.plans import reports


def stays_of_a_frequent_patient(spark, n):
    """``n`` one-day stays over 40 days, several a day."""
    first = dt.date(2024, 1, 1)
    rows = [(i, 1, first + dt.timedelta(i % 40), first + dt.timedelta(i % 40 + 1), "A00.0") for i in range(n)]
    return spark.createDataFrame(
        rows, "event_id long, patient_id long, admit_date date, discharge_date date, diagnosis_code string")


def test_next_admissions_grow_with_days_not_with_stays(spark):
    assert next_admissions(stays_of_a_frequent_patient(spark, 4000), "patient_id").count() <= 40


def test_flags_and_histogram_equal_those_of_all_pairs(spark):
    stays = stays_of_a_frequent_patient(spark, 200)
    rows = stays.collect()
    gaps = {r.event_id: [(s.admit_date - r.discharge_date).days for s in rows] for r in rows}
    for r in reports.readmission_flags(stays, stays, same_diagnosis=True).collect():
        assert r.readmitted_30 == r.same_diagnosis_readmit == any(1 <= g <= 30 for g in gaps[r.event_id])
        assert r.readmitted_7 == any(1 <= g <= 7 for g in gaps[r.event_id])
    every = [g for found in gaps.values() for g in found]
    assert {r.days_to_readmit: r.pairs for r in reports.days_to_readmit_histogram(stays).collect()} == {
        d: every.count(d) for d in range(1, 31)}
