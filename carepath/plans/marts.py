"""The four reporting tables built from the fact table: monthly cost summary,
first visits, readmission pairs and the specialty crosstab."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import exact_mean, month_start
from carepath.operators.joins import band_pairs
from carepath.operators.keys import with_dense_id
from carepath.plans.encounters import run_timestamp
from carepath.schemas import REPORTED_SPECIALTIES
from carepath.sources import materialize


COST_GROUPS_SCHEMA = ("summary_period date, admission_type string, specialty string, encounter_count long, "
                      "cost decimal(22,2), min_cost decimal(12,2), max_cost decimal(12,2), stay long, stays long")


def cost_groups(fact: DataFrame) -> DataFrame:
    """Costed encounters per (admission month, admission type, specialty): exact
    sums of their costs and stays, from which every measure follows."""
    return (fact.where(F.col("total_cost").isNotNull())
            .groupBy(month_start("admit_date").alias("summary_period"), "admission_type", "specialty")
            .agg(F.count(F.lit(1)).alias("encounter_count"), F.sum("total_cost").alias("cost"),
                 F.min("total_cost").alias("min_cost"), F.max("total_cost").alias("max_cost"),
                 F.sum("length_of_stay").alias("stay"), F.count("length_of_stay").alias("stays")))


def summarize_groups(groups: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The cost summary of ``cost_groups``: means are exact and rounded once."""
    summary = groups.select(
        "summary_period", "admission_type", "specialty", "encounter_count",
        F.col("cost").cast("decimal(14,2)").alias("total_cost"),
        exact_mean(F.col("cost"), F.col("encounter_count"), 2, 12).alias("avg_cost"),
        F.col("min_cost").cast("decimal(12,2)").alias("min_cost"),
        F.col("max_cost").cast("decimal(12,2)").alias("max_cost"),
        exact_mean(F.col("stay"), F.col("stays"), 1, 5).alias("avg_length_of_stay"),
        run_timestamp(run_ts).alias("load_timestamp"))
    return with_dense_id(summary, ["summary_period", "admission_type", "specialty"], "summary_id")


def cost_summary(fact: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Count, total, mean, extremes and mean stay of costed encounters per month,
    admission type and specialty."""
    return summarize_groups(cost_groups(fact), run_ts)


def first_visits(fact: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Each patient's earliest encounter (ties to the lowest event id).

    A min over a struct led by (admit_date, event_id) is an aggregation with
    map-side combine, so a patient with very many stays never lands whole in
    one task."""
    f = fact.groupBy("patient_id").agg(F.min(F.struct(
        "admit_date", "event_id", "physician_id", "physician_name", "specialty",
        "admission_type")).alias("_f"))
    return f.select(
        "patient_id",
        F.col("_f.admit_date").alias("first_visit_date"),
        F.col("_f.physician_id").alias("first_physician_id"),
        F.col("_f.physician_name").alias("first_physician"),
        F.col("_f.specialty").alias("first_specialty"),
        F.col("_f.admission_type").alias("first_admission_type"),
        F.lit(None).cast("string").alias("first_diagnosis"),
        run_timestamp(run_ts).alias("load_timestamp"),
    )


def with_diagnosis(fact: DataFrame, staged: DataFrame | None) -> DataFrame:
    """The stays of the fact table with the staged diagnosis code. They are written, so
    that finding pairs, which reads them several times, joins them once."""
    if "diagnosis_code" in fact.columns:
        return fact
    stays = fact.select("event_id", "patient_id", "admit_date", "discharge_date")
    return materialize(stays.join(staged.select("event_id", "diagnosis_code"), "event_id", "left"), "stays")


def readmission_pairs(fact: DataFrame, staged: DataFrame | None = None, *,
                      window_days: int = 30, flag_days: int = 7, later: DataFrame | None = None,
                      few: str = "") -> DataFrame:
    """Every ordered pair (initial, readmit) of one patient's stays whose
    admission falls 1..window_days after the initial discharge. The second stay is
    taken from ``later`` when given; ``few`` is as in ``band_pairs``."""
    f = with_diagnosis(fact, staged)
    initial = f.where(F.col("discharge_date").isNotNull()).select(
        "patient_id", F.col("event_id").alias("initial_event_id"),
        F.col("admit_date").alias("initial_admit_date"),
        F.col("discharge_date").alias("initial_discharge"),
        F.col("diagnosis_code").alias("initial_diagnosis"))
    readmit = (f if later is None else later).select(
        "patient_id", F.col("event_id").alias("readmit_event_id"),
        F.col("admit_date").alias("readmit_date"),
        F.col("diagnosis_code").alias("readmit_diagnosis"))
    p = band_pairs(initial, readmit, window_days=window_days, few=few)
    return p.select(
        "patient_id", "initial_event_id", "initial_admit_date", "initial_discharge",
        "initial_diagnosis", "readmit_event_id", "readmit_date", "readmit_diagnosis",
        F.col("days_to_readmit").cast("int").alias("days_to_readmit"),
        (F.col("days_to_readmit") <= 30).alias("is_30_day_readmit"),
        (F.col("days_to_readmit") <= flag_days).alias("is_7_day_readmit"),
    )


def readmissions(fact: DataFrame, staged: DataFrame | None = None, *,
                 window_days: int = 30, run_ts: dt.datetime | None = None) -> DataFrame:
    """The readmission table: pairs numbered by patient, initial and readmit event."""
    return number_pairs(readmission_pairs(fact, staged, window_days=window_days).withColumn(
        "load_timestamp", run_timestamp(run_ts)))


def number_pairs(pairs: DataFrame) -> DataFrame:
    return with_dense_id(pairs, ["patient_id", "initial_event_id", "readmit_event_id"], "readmission_id")


def specialty_counts(fact: DataFrame, run_ts: dt.datetime | None = None,
                     specialties=REPORTED_SPECIALTIES) -> DataFrame:
    """Encounters per admission month in one column per reported specialty
    (exact match), ``other`` for the rest and the total. One aggregation pass."""
    names = [v for _, v in specialties]
    spec = F.col("specialty")
    return (fact.groupBy(month_start("admit_date").alias("report_period"))
            .agg(*[F.count_if(spec == v).alias(c) for c, v in specialties],
                 F.count_if(~F.coalesce(spec.isin(names), F.lit(False))).alias("other"),
                 F.count(F.lit(1)).alias("total_encounters"))
            .withColumn("load_timestamp", run_timestamp(run_ts)))
