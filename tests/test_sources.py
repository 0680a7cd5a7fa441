"""Appending rows, defaults, type conformance and catalog registration."""

import datetime as dt
from decimal import Decimal

import pytest

from carepath.operators.staging import flag_invalid_dates
from carepath.schemas import ADMISSION_TYPES, MEDICAL_EVENTS
from carepath.sources import read_source
from carepath.sources.writes import append_rows, conform, register_layers, type_violations

NOW = dt.datetime(2024, 12, 1, 9, 0, 0)


def test_append_fills_omitted_columns_only(spark, scratch):
    df = spark.createDataFrame([(1, "ER", "Emergency Room", None)],
                               "admission_type_id int, admission_type_code string, admission_type_desc string, is_active boolean")
    assert append_rows(spark, df, scratch, "admission_types", NOW) == 1
    row = read_source(spark, scratch, "admission_types").collect()[0]
    assert row.is_emergency is False and row.is_active is None


def test_append_parses_iso_dates_and_stamps_rows(spark, scratch):
    # a made-up record number
    df = spark.createDataFrame([(5, "MR000000005", "1950-02-03")], "patient_id long, mrn string, date_of_birth string")
    append_rows(spark, df, scratch, "patients", NOW)
    append_rows(spark, df.withColumn("patient_id", df.patient_id + 1), scratch, "patients", NOW)
    rows = read_source(spark, scratch, "patients").orderBy("patient_id").collect()
    assert [r.patient_id for r in rows] == [5, 6]
    assert rows[0].date_of_birth == dt.date(1950, 2, 3) and rows[0].created_at == NOW


def test_conform_fails_on_overflow(spark):
    df = spark.createDataFrame([(1, 1, "2024-01-01", Decimal("12345678901.00"))],
                               "event_id long, patient_id long, admit_date string, total_cost decimal(20,2)")
    with pytest.raises(Exception):
        conform(df, MEDICAL_EVENTS, NOW).collect()
    bad = {r.column_name: r.bad_values for r in type_violations(df, MEDICAL_EVENTS).collect()}
    assert bad["total_cost"] == 1 and bad["event_id"] == 0


def test_conform_rejects_unknown_columns(spark):
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "nope int"), ADMISSION_TYPES)


def test_register_layers(spark, scratch):
    df = spark.createDataFrame([(1, "ER", "Emergency Room")],
                               "admission_type_id int, admission_type_code string, admission_type_desc string")
    append_rows(spark, df, scratch, "admission_types", NOW)
    register_layers(spark, scratch, analytics_db="analytics_test", source_db="source_test",
                    catalog_root=f"{scratch}/catalog")
    assert spark.table("source_test.admission_types").count() == 1


def test_sql_inserts_take_declared_defaults(spark, scratch):
    register_layers(spark, scratch, analytics_db="analytics_defaults", source_db="source_defaults",
                    catalog_root=f"{scratch}/catalog")
    spark.sql("INSERT INTO source_defaults.admission_types (admission_type_id, admission_type_code, admission_type_desc) "
              "VALUES (1, 'ER', 'Emergency Room')")
    spark.sql("INSERT INTO source_defaults.admission_types VALUES (2, 'URG', 'Urgent Care', NULL, NULL)")
    spark.sql("INSERT INTO source_defaults.patients (patient_id) VALUES (7)")
    rows = {r.admission_type_id: (r.is_emergency, r.is_active) for r in spark.table("source_defaults.admission_types").collect()}
    assert rows == {1: (False, True), 2: (None, None)}
    assert spark.table("source_defaults.patients").first().created_at is not None


def test_invalid_dates_take_a_default_only_when_asked(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "2024-02-30", None)],
                               "event_id long, updated_at timestamp_ntz, admit_date string, discharge_date string")
    plain = flag_invalid_dates(df).collect()[0]
    assert plain.admit_date is None and plain.admit_date_invalid and not plain.discharge_date_invalid
    filled = flag_invalid_dates(df, default_date=dt.date(1900, 1, 1)).collect()[0]
    assert filled.admit_date == dt.date(1900, 1, 1) and filled.discharge_date is None
    assert filled.admit_date_invalid
