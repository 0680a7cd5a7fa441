"""Declared schemas of the source feeds and the analytics tables.

Each source table carries its Spark schema, primary key, required columns and
declared string lengths. These drive the typed scan, the load checks and the
length report, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    # Values for columns a writer leaves out; "now" means the load time.
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
COST = T.DecimalType(12, 2)

# Raw encounter feed: one row per delivered version of an encounter. Dates
# arrive as text and are parsed by the staging rule.
MEDICAL_EVENTS = TableSpec(
    "medical_events",
    _struct(
        ("event_id", L), ("patient_id", L), ("physician_id", L),
        ("admit_date", S), ("discharge_date", S),
        ("admission_type_id", I), ("discharge_type_id", I),
        ("total_cost", COST), ("diagnosis_code", S), ("department", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    key=("event_id",),
    required=("event_id", "patient_id", "admit_date"),
    lengths={"diagnosis_code": 10, "department": 50},
    defaults={"created_at": "now", "updated_at": "now"},
)

ADMISSION_TYPES = TableSpec(
    "admission_types",
    _struct(
        ("admission_type_id", I), ("admission_type_code", S),
        ("admission_type_desc", S), ("is_emergency", B), ("is_active", B),
    ),
    key=("admission_type_id",),
    required=("admission_type_id", "admission_type_code", "admission_type_desc"),
    lengths={"admission_type_code": 10, "admission_type_desc": 100},
    defaults={"is_emergency": False, "is_active": True},
)

DISCHARGE_TYPES = TableSpec(
    "discharge_types",
    _struct(
        ("discharge_type_id", I), ("discharge_type_code", S),
        ("discharge_type_desc", S), ("is_active", B),
    ),
    key=("discharge_type_id",),
    required=("discharge_type_id", "discharge_type_code", "discharge_type_desc"),
    lengths={"discharge_type_code": 10, "discharge_type_desc": 100},
    defaults={"is_active": True},
)

PHYSICIANS = TableSpec(
    "physicians",
    _struct(
        ("physician_id", L), ("npi", S), ("first_name", S), ("last_name", S),
        ("specialty", S), ("department", S), ("hire_date", D), ("is_active", B),
    ),
    key=("physician_id",),
    required=("physician_id", "first_name", "last_name"),
    lengths={"npi": 10, "first_name": 50, "last_name": 50, "specialty": 100, "department": 50},
    defaults={"is_active": True},
)

PATIENTS = TableSpec(
    "patients",
    _struct(
        ("patient_id", L), ("mrn", S), ("first_name", S), ("last_name", S),
        ("date_of_birth", D), ("gender", S), ("zip_code", S), ("created_at", TS),
    ),
    key=("patient_id",),
    required=("patient_id",),
    lengths={"mrn": 20, "first_name": 50, "last_name": 50, "gender": 1, "zip_code": 10},
    defaults={"created_at": "now"},
)

CODE_MAP = TableSpec(
    "code_map",
    _struct(("code_kind", S), ("raw_value", S), ("standard_value", S)),
    key=("code_kind", "raw_value"),
    required=("code_kind", "raw_value", "standard_value"),
)

PHYSICIAN_HISTORY = TableSpec(
    "physician_history",
    _struct(("physician_id", L), ("valid_from", D), ("valid_to", D), ("specialty", S), ("department", S)),
    key=("physician_id", "valid_from"),
    required=("physician_id", "valid_from"),
)

DIAGNOSIS_TITLES = TableSpec(
    "diagnosis_titles",
    _struct(("diagnosis_code", S), ("description", S), ("chapter", S)),
    key=("diagnosis_code",),
    required=("diagnosis_code", "description", "chapter"),
)

# The five tables the daily load reads, in the order reports list them.
SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (ADMISSION_TYPES, DISCHARGE_TYPES, PHYSICIANS, PATIENTS, MEDICAL_EVENTS)
}
ALL_SOURCES: dict[str, TableSpec] = {
    **SOURCE_TABLES, **{t.name: t for t in (CODE_MAP, PHYSICIAN_HISTORY, DIAGNOSIS_TITLES)}}

# Staged events: newest version of each encounter with typed dates.
STAGED_EVENTS = _struct(
    ("event_id", L), ("patient_id", L), ("physician_id", L),
    ("admit_date", D), ("discharge_date", D),
    ("admission_type_id", I), ("discharge_type_id", I),
    ("total_cost", COST), ("diagnosis_code", S), ("department", S),
    ("created_at", TS), ("updated_at", TS),
    ("discharge_date_invalid", B), ("version_count", L),
)

STAGED = TableSpec(
    "staged_events", STAGED_EVENTS, key=("event_id",),
    required=("event_id", "patient_id", "admit_date"),
    lengths={"diagnosis_code": 10, "department": 50},
)

MEDICAL_ENCOUNTERS = TableSpec(
    "medical_encounters",
    _struct(
        ("event_id", L), ("patient_id", L), ("physician_id", L),
        ("physician_name", S), ("specialty", S),
        ("admit_date", D), ("discharge_date", D), ("length_of_stay", I),
        ("admission_type", S), ("is_emergency", B), ("discharge_type", S),
        ("patient_age", I), ("age_group", S), ("total_cost", COST),
        ("load_timestamp", TS),
    ),
    key=("event_id",),
    required=("event_id", "patient_id", "admit_date"),
    lengths={"physician_name": 100, "specialty": 100, "admission_type": 100,
             "discharge_type": 100, "age_group": 20},
)

COST_SUMMARY = TableSpec(
    "cost_summary",
    _struct(
        ("summary_id", L), ("summary_period", D), ("admission_type", S),
        ("specialty", S), ("encounter_count", L), ("total_cost", T.DecimalType(14, 2)),
        ("avg_cost", COST), ("min_cost", COST), ("max_cost", COST),
        ("avg_length_of_stay", T.DecimalType(5, 1)), ("load_timestamp", TS),
    ),
    key=("summary_period", "admission_type", "specialty"),
    required=("summary_id", "summary_period"),
    lengths={"admission_type": 100, "specialty": 100},
)

FIRST_VISITS = TableSpec(
    "first_visits",
    _struct(
        ("patient_id", L), ("first_visit_date", D), ("first_physician_id", L),
        ("first_physician", S), ("first_specialty", S), ("first_admission_type", S),
        ("first_diagnosis", S), ("load_timestamp", TS),
    ),
    key=("patient_id",),
    required=("patient_id", "first_visit_date"),
    lengths={"first_physician": 100, "first_specialty": 100,
             "first_admission_type": 100, "first_diagnosis": 10},
)

READMISSIONS = TableSpec(
    "readmission_analysis",
    _struct(
        ("readmission_id", L), ("patient_id", L),
        ("initial_event_id", L), ("initial_admit_date", D), ("initial_discharge", D),
        ("initial_diagnosis", S), ("readmit_event_id", L), ("readmit_date", D),
        ("readmit_diagnosis", S), ("days_to_readmit", I),
        ("is_30_day_readmit", B), ("is_7_day_readmit", B), ("load_timestamp", TS),
    ),
    key=("initial_event_id", "readmit_event_id"),
    required=("readmission_id", "patient_id", "initial_event_id", "initial_admit_date",
              "initial_discharge", "readmit_event_id", "readmit_date", "days_to_readmit"),
)

# The eight specialties reported in their own column, as stored in the roster.
REPORTED_SPECIALTIES: tuple[tuple[str, str], ...] = (
    ("cardiology", "Cardiology"),
    ("orthopedics", "Orthopedics"),
    ("neurology", "Neurology"),
    ("oncology", "Oncology"),
    ("internal_medicine", "Internal Medicine"),
    ("emergency_medicine", "Emergency Medicine"),
    ("surgery", "Surgery"),
    ("pediatrics", "Pediatrics"),
)

SPECIALTY_COUNTS = TableSpec(
    "specialty_counts",
    _struct(
        ("report_period", D),
        *[(c, L) for c, _ in REPORTED_SPECIALTIES],
        ("other", L), ("total_encounters", L), ("load_timestamp", TS),
    ),
    key=("report_period",),
    required=("report_period",),
    defaults={**{c: 0 for c, _ in REPORTED_SPECIALTIES}, "other": 0, "total_encounters": 0,
              "load_timestamp": "now"},
)
