"""The encounter fact table: every staged event with physician, admission and
discharge labels, length of stay, age and age group.

Four left joins keep every event, unmatched and NULL ids included. The two
code tables are broadcast after a size check; physicians and patients go
through ``lookup_join``, which broadcasts them while they are small and
otherwise shuffles with hot keys salted (one hospitalist group can sit on a
large share of all encounters). Patients come first, since they are the lookup most
likely to need a shuffle, and rows are still narrow then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import age_group, concat_name, day_diff, timestamp_literal, year_diff
from carepath.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, lookup_join
from carepath.schemas import MEDICAL_ENCOUNTERS

FACT_COLUMNS = MEDICAL_ENCOUNTERS.columns
#: Patient columns that the fact table leaves out but reports can ask for.
PATIENT_COLUMNS = ["gender", "zip_code"]


#: Staged columns that fact columns with other names are derived from.
DERIVED_FROM = {
    "physician_name": {"physician_id"}, "specialty": {"physician_id"}, "length_of_stay": {"admit_date", "discharge_date"},
    "admission_type": {"admission_type_id"}, "is_emergency": {"admission_type_id"}, "discharge_type": {"discharge_type_id"},
    "patient_age": {"patient_id", "admit_date"}, "age_group": {"patient_id", "admit_date"},
    **{c: {"patient_id"} for c in PATIENT_COLUMNS}}


def staged_columns(columns: Iterable[str]) -> set[str]:
    """The staged columns that some fact or patient columns need."""
    return set().union(*[DERIVED_FROM.get(c, {c}) for c in columns])


def run_timestamp(run_ts: dt.datetime | None = None) -> F.Column:
    ts = run_ts or dt.datetime.now().replace(microsecond=0)
    return timestamp_literal(ts)


def bring_together(rows: DataFrame, by: F.Column, tasks: int | None = None) -> DataFrame:
    """Rows equal in ``by`` in one of ``tasks`` partitions. Without ``tasks`` Spark merges
    small partitions, by a size that does not count labels joined later."""
    return rows.repartition(by) if tasks is None else rows.repartition(tasks, by)


def medical_encounters(staged: DataFrame, physicians: DataFrame, patients: DataFrame,
                       admission_types: DataFrame, discharge_types: DataFrame,
                       run_ts: dt.datetime | None = None, keep: tuple[str, ...] = (),
                       columns: Iterable[str] = FACT_COLUMNS, together: F.Column | None = None,
                       tasks: int | None = None, **join_opts) -> DataFrame:
    """Build the fact table from staged events and the four lookups.

    ``columns`` limits it to some fact or patient columns; lookups that none of
    them needs are not joined. ``keep`` names staged columns to carry along (for
    example ``diagnosis_code`` for readmission pairs) after the fact columns. Rows
    equal in ``together`` come into one of ``tasks`` partitions, before labels make them wide."""
    columns = set(columns)
    j = staged.select(*[c for c in ("event_id", "patient_id", "physician_id", "admit_date", "discharge_date",
                                    "admission_type_id", "discharge_type_id", "total_cost") if c in staged.columns], *keep)
    if columns & {"patient_age", "age_group", *PATIENT_COLUMNS}:
        j = lookup_join(j, patients.select(
            "patient_id", F.col("date_of_birth").alias("_dob"),
            *[F.col(c).alias(f"_{c}") for c in PATIENT_COLUMNS if c in columns]),
            "patient_id", salt_by="event_id", **join_opts)
    broadcast_rows = join_opts.get("max_broadcast_rows", DEFAULT_BROADCAST_ROWS)
    late = together is not None and physicians.count() > broadcast_rows  # that join deals rows out anew
    if together is not None and not late:
        j = bring_together(j, together, tasks)
    if columns & {"physician_name", "specialty"}:
        j = lookup_join(j, physicians.select(
            "physician_id", concat_name("first_name", "last_name").alias("_physician_name"),
            F.col("specialty").alias("_specialty")), "physician_id", salt_by="event_id", **join_opts)
    if late:
        j = bring_together(j, together, tasks)
    if columns & {"admission_type", "is_emergency"}:
        j = j.join(broadcast_if_small(admission_types.select(
            "admission_type_id", F.col("admission_type_desc").alias("_adm"),
            F.col("is_emergency").alias("_emg")))[0], "admission_type_id", "left")
    if "discharge_type" in columns:
        j = j.join(broadcast_if_small(discharge_types.select(
            "discharge_type_id", F.col("discharge_type_desc").alias("_dis")))[0], "discharge_type_id", "left")

    age = year_diff("_dob", "admit_date")
    derived = {
        "physician_name": F.coalesce("_physician_name", F.lit("Unassigned")),
        "specialty": F.coalesce("_specialty", F.lit("Unknown")),
        "length_of_stay": day_diff("admit_date", "discharge_date"),
        "admission_type": F.coalesce("_adm", F.lit("Unknown")),
        "is_emergency": F.coalesce("_emg", F.lit(False)),
        "discharge_type": F.coalesce("_dis", F.lit("Not Discharged")),
        "patient_age": age,
        "age_group": age_group(age),
        "load_timestamp": run_timestamp(run_ts),
        **{c: F.col(f"_{c}") for c in PATIENT_COLUMNS},
    }
    return j.select(*[derived.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS + PATIENT_COLUMNS if c in columns],
                    *keep)
