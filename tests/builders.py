"""Small source tables built in tests, under the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carepath.schemas import ALL_SOURCES

TS = dt.datetime(2024, 12, 1, 8, 0, 0)


def frame(spark, table: str, rows: list[dict]):
    spec = ALL_SOURCES[table]
    full = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def event(event_id, patient_id, physician_id, admit, discharge, adm=1, dis=1, cost=None,
          dx=None, dept=None, created=TS, updated=TS):
    return dict(event_id=event_id, patient_id=patient_id, physician_id=physician_id,
                admit_date=admit, discharge_date=discharge, admission_type_id=adm,
                discharge_type_id=dis, total_cost=None if cost is None else Decimal(str(cost)),
                diagnosis_code=dx, department=dept, created_at=created, updated_at=updated)


ADMISSION_TYPES = [
    dict(admission_type_id=1, admission_type_code="ER", admission_type_desc="Emergency Room",
         is_emergency=True, is_active=True),
    dict(admission_type_id=2, admission_type_code="URG", admission_type_desc="Urgent Care",
         is_emergency=True, is_active=True),
    dict(admission_type_id=3, admission_type_code="ELE", admission_type_desc="Elective/Scheduled",
         is_emergency=False, is_active=True),
    dict(admission_type_id=4, admission_type_code="OBS", admission_type_desc="Observation",
         is_emergency=False, is_active=True),
    dict(admission_type_id=5, admission_type_code="TRN",
         admission_type_desc="Transfer from Another Facility", is_emergency=False, is_active=True),
    dict(admission_type_id=6, admission_type_code="NB", admission_type_desc="Newborn",
         is_emergency=False, is_active=True),
]

DISCHARGE_TYPES = [
    dict(discharge_type_id=i, discharge_type_code=c, discharge_type_desc=d, is_active=True)
    for i, c, d in [(1, "HOME", "Discharged to Home"), (2, "SNF", "Skilled Nursing Facility"),
                    (3, "REHAB", "Rehabilitation Facility"), (4, "AMA", "Left Against Medical Advice"),
                    (5, "TRANS", "Transferred to Another Hospital"), (6, "EXP", "Expired"),
                    (7, "HOS", "Hospice Care")]
]

# Invented names for the ten seed physicians.
PHYSICIANS = [
    dict(physician_id=i, first_name=f, last_name=l, specialty=s, is_active=True)
    for i, f, l, s in [(101, "Sarah", "Chen", "Cardiology"), (102, "Michael", "Johnson", "Orthopedics"),
                       (103, "Emily", "Williams", "Neurology"), (104, "David", "Brown", "Internal Medicine"),
                       (105, "Jessica", "Davis", "Emergency Medicine"), (106, "Robert", "Miller", "Oncology"),
                       (107, "Amanda", "Wilson", "Surgery"), (108, "James", "Taylor", "Pediatrics"),
                       (109, "Lisa", "Anderson", "Cardiology"), (110, "Kevin", "Thomas", "Internal Medicine")]
]

PATIENTS = [
    dict(patient_id=i, date_of_birth=dt.date.fromisoformat(d), created_at=TS)
    for i, d in [(1001, "1955-03-15"), (1002, "1968-07-22"), (1003, "1945-11-30"), (1004, "1978-04-18"),
                 (1005, "1982-09-05"), (1006, "1990-01-12"), (1007, "1938-06-28"), (1008, "2015-08-20"),
                 (1009, "1972-12-03"), (1010, "1960-05-25")]
]

EVENTS = [
    event(1, 1001, 101, "2024-01-15", "2024-01-18", 1, 1, 15000, "I21.0"),
    event(2, 1001, 101, "2024-01-20", "2024-01-22", 1, 1, 8500, "I21.0"),
    event(3, 1001, 104, "2024-06-10", "2024-06-12", 3, 1, 4200, "J18.9"),
    event(4, 1002, 107, "2024-02-20", "2024-02-24", 3, 1, 32000, "K80.2"),
    event(5, 1003, 103, "2024-03-05", "2024-03-15", 1, 2, 45000, "I63.9"),
    event(6, 1003, 101, "2024-07-20", "2024-07-25", 3, 1, 18000, "I25.1"),
    event(7, 1004, 104, "2024-01-30", "2024-01-31", 4, 1, 2100, "R10.9"),
    event(8, 1004, 102, "2024-04-15", "2024-04-18", 3, 1, 28000, "M17.1"),
    event(9, 1005, 105, "2024-02-14", "2024-02-14", 1, 1, 3500, "S52.5"),
    event(10, 1005, 105, "2024-08-22", "2024-08-23", 1, 1, 4800, "K35.8"),
    event(11, 1006, 104, "2024-05-10", "2024-05-11", 4, 1, 1800, "J06.9"),
    event(12, 1007, 106, "2024-03-01", "2024-03-10", 3, 1, 52000, "C34.9"),
    event(13, 1007, 106, "2024-03-15", "2024-03-20", 1, 7, 28000, "C34.9"),
    event(14, 1008, 108, "2024-04-05", "2024-04-06", 1, 1, 2800, "J21.0"),
    event(15, 1009, None, "2024-06-15", "2024-06-17", 1, 1, 6500, "N39.0"),
    event(16, 1010, 103, "2024-09-01", None, 1, None, None, "G45.9"),
]


def seed(spark, events=None, physicians=None, patients=None):
    return {
        "medical_events": frame(spark, "medical_events", EVENTS if events is None else events),
        "physicians": frame(spark, "physicians", PHYSICIANS if physicians is None else physicians),
        "patients": frame(spark, "patients", PATIENTS if patients is None else patients),
        "admission_types": frame(spark, "admission_types", ADMISSION_TYPES),
        "discharge_types": frame(spark, "discharge_types", DISCHARGE_TYPES),
    }


def write_sources(tables: dict, root: str) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
