"""Sixteen sample encounters through the fact table and the four marts."""

from decimal import Decimal

from builders import seed
from carepath.operators.staging import stage_events
from carepath.plans import marts
from carepath.plans.encounters import medical_encounters


def fact_of(spark, **kw):
    t = seed(spark, **kw)
    return medical_encounters(stage_events(t["medical_events"]), t["physicians"], t["patients"],
                              t["admission_types"], t["discharge_types"], keep=("diagnosis_code",))


def test_encounters_golden(spark):
    got = {r.event_id: (r.physician_name, r.specialty, r.length_of_stay, r.admission_type,
                        r.is_emergency, r.discharge_type, r.patient_age, r.age_group)
           for r in fact_of(spark).collect()}
    assert len(got) == 16
    assert got[1] == ("Sarah Chen", "Cardiology", 3, "Emergency Room", True, "Discharged to Home", 69, "65+")
    assert got[5] == ("Emily Williams", "Neurology", 10, "Emergency Room", True,
                      "Skilled Nursing Facility", 79, "65+")
    assert got[9][2] == 0 and got[9][7] == "18-44"
    assert got[12][6] == 86          # counts year boundaries, not birthdays
    assert got[13][5] == "Hospice Care"
    assert got[14][6:] == (9, "0-17")
    assert got[15][:2] == ("Unassigned", "Unknown")
    assert got[16][2] is None and got[16][5] == "Not Discharged" and got[16][6:] == (64, "45-64")


def test_cost_summary_golden(spark):
    rows = marts.cost_summary(fact_of(spark)).orderBy("summary_id").collect()
    assert len(rows) == 14
    assert [r.summary_id for r in rows] == list(range(1, 15))
    first = rows[0]
    assert (str(first.summary_period), first.admission_type, first.specialty) == (
        "2024-01-01", "Emergency Room", "Cardiology")
    assert (first.encounter_count, first.total_cost, first.avg_cost, first.min_cost, first.max_cost,
            first.avg_length_of_stay) == (2, Decimal("23500.00"), Decimal("11750.00"),
                                          Decimal("8500.00"), Decimal("15000.00"), Decimal("2.5"))
    assert sum(r.encounter_count for r in rows) == 15
    assert sum(r.total_cost for r in rows) == Decimal("252200.00")
    assert rows[11].specialty == "Unknown" and rows[3].avg_length_of_stay == Decimal("0.0")


def test_first_visits_golden(spark):
    rows = {r.patient_id: r for r in marts.first_visits(fact_of(spark)).collect()}
    assert len(rows) == 10
    assert str(rows[1001].first_visit_date) == "2024-01-15" and rows[1001].first_physician == "Sarah Chen"
    assert rows[1009].first_physician_id is None and rows[1009].first_physician == "Unassigned"
    assert all(r.first_diagnosis is None for r in rows.values())


def test_readmissions_golden(spark):
    rows = marts.readmissions(fact_of(spark)).orderBy("readmission_id").collect()
    assert [(r.readmission_id, r.patient_id, r.initial_event_id, r.readmit_event_id, r.days_to_readmit,
             r.is_30_day_readmit, r.is_7_day_readmit, r.initial_diagnosis, r.readmit_diagnosis)
            for r in rows] == [(1, 1001, 1, 2, 2, True, True, "I21.0", "I21.0"),
                               (2, 1007, 12, 13, 5, True, True, "C34.9", "C34.9")]


def test_specialty_counts_golden(spark):
    rows = {str(r.report_period): r for r in marts.specialty_counts(fact_of(spark)).collect()}
    assert len(rows) == 9
    jan = rows["2024-01-01"]
    assert (jan.cardiology, jan.internal_medicine, jan.other, jan.total_encounters) == (2, 1, 0, 3)
    assert rows["2024-06-01"].other == 1
    for r in rows.values():
        parts = [r.cardiology, r.orthopedics, r.neurology, r.oncology, r.internal_medicine,
                 r.emergency_medicine, r.surgery, r.pediatrics, r.other]
        assert sum(parts) == r.total_encounters
