"""Reports against rows worked out by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from builders import event, seed, write_sources
from carepath.plans import analysis, jobs


def _stays(spark, *rows):
    return spark.createDataFrame([(i, p, dt.date(2024, *a), d and dt.date(2024, *d)) for i, p, a, d in rows],
                                 "event_id long, patient_id long, admit_date date, discharge_date date")


def test_returns_under_another_registration(spark):
    persons = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "patient_id long, person_id long, records_in_person long")
    stays = _stays(spark, (10, 1, (1, 1), (1, 5)), (11, 2, (1, 10), (1, 11)), (12, 1, (1, 20), None), (13, 3, (1, 6), (1, 7)),
                   (14, 2, (3, 30), None))
    got = sorted((r.initial_event_id, r.readmit_event_id, r.days_to_readmit, r.raises_rate)
                 for r in analysis.readmissions_across_registrations(stays, persons).collect())
    # Stay 10 also returns under its own id (stay 12), so the rate knows it already.
    assert got == [(10, 11, 5, False), (11, 12, 9, True)]


def test_cost_is_spread_over_the_days_of_a_stay(spark):
    fact = _stays(spark, (1, 1, (1, 31), (2, 2)), (2, 1, (1, 5), None), (3, 1, (3, 5), (3, 1))).selectExpr(
        "*", "'Surgery' as specialty", "cast(case event_id when 1 then 100 when 2 then -7 else 1 end as decimal(12,2)) as total_cost")
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in analysis.cost_accrual_monthly(fact).collect())
    assert got == [(dt.date(2024, 1, 1), 2, 2, Decimal("26.33")), (dt.date(2024, 2, 1), 1, 2, Decimal("66.67")),
                   (dt.date(2024, 3, 1), 1, 1, Decimal("1.00"))]


def test_readmission_curve(spark):
    fact = _stays(spark, (1, 1, (1, 1), (1, 2)), (2, 1, (1, 12), (1, 12)), (3, 2, (1, 1), (1, 2)), (4, 3, (1, 20), None),
                  (5, 4, (1, 1), (1, 1)), (6, 4, (1, 6), None)).selectExpr("*", "'Emergency' as admission_type")
    got = sorted(tuple(r)[1:] for r in analysis.time_to_readmission_curve(fact).collect())
    assert got == [(5, 4, 1, 0.75), (10, 2, 1, 0.375)]


def test_history_and_completion_of_corrected_stays(spark, scratch):
    march, may = dt.datetime(2024, 3, 5), dt.datetime(2024, 5, 2)
    rows = [event(1, 1001, 101, "2024-03-01", None, cost=10, updated=march), event(1, 1001, 101, "2024-03-01", None, cost=30, updated=may),
            event(1, 1001, 101, "2024-03-01", None, cost=10, updated=march), event(2, 1001, 101, "2024-02-30", None, cost=5, updated=may)]
    root = write_sources(seed(spark, rows), f"{scratch}/src")
    history = sorted((r.event_id, r.version_no, r.valid_from, r.valid_to, r.is_current, r.is_valid)
                     for r in jobs.encounter_history_load(spark, root).collect())
    assert history == [(1, 1, march, may, False, True), (1, 2, may, None, True, True), (2, 1, may, None, True, False)]
