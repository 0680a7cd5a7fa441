"""Load checks and data-quality reports on the source tables.

Each check reads a table once with a single aggregation (key checks group
on the key and combine map-side), and returns a small report. ``enforce``
turns a report into a rejected load when it finds any violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import is_iso_date
from carepath.operators.joins import broadcast_if_small
from carepath.schemas import SOURCE_TABLES, TableSpec
from carepath.sources.store import LoadRejected

def rows() -> F.Column:
    """Row count of a group."""
    return F.count(F.lit(1))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame], order=("admission_types", "discharge_types",
                                                     "physicians", "patients",
                                                     "medical_events")) -> DataFrame:
    """One labelled row count per table; a count of a table scan reads only
    file footers."""
    return _union([tables[n].agg(rows().alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in order])


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated key values with their row counts, plus one row with a NULL
    key_value counting NULL keys."""
    g = df.groupBy(key).agg(rows().alias("occurrences"))
    bad = g.where(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                      "occurrences")


def primary_key_check(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    return _union([primary_key_violations(tables[n], n, specs[n].key[0]) for n in specs])


def null_counts(df: DataFrame, spec: TableSpec, table: str | None = None,
                date_columns: tuple[str, ...] = ()) -> DataFrame:
    """NULLs per required column, zero counts included; text columns named in
    ``date_columns`` also count values that are not dates."""
    table = table or spec.name
    aggs = [F.count_if(~is_iso_date(c) if c in date_columns else F.col(c).isNull()).alias(c)
            for c in spec.required]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in spec.required)
    return wide.select(F.lit(table).alias("table_name"),
                       F.expr(f"stack({len(spec.required)}, {stack}) as (column_name, null_count)"))


def not_null_check(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    order = ("medical_events", "admission_types", "discharge_types", "physicians", "patients")
    return _union([null_counts(tables[n], specs[n],
                               date_columns=("admit_date",) if n == "medical_events" else ())
                   for n in order if n in specs])


def length_report(df: DataFrame, table: str, lengths: dict[str, int]) -> DataFrame:
    """Per declared column length: values longer than it and the longest."""
    aggs = []
    for c, n in lengths.items():
        aggs += [F.count_if(F.length(c) > n).alias(f"o_{c}"), F.max(F.length(c)).alias(f"l_{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {n}, `o_{c}`, `l_{c}`" for c, n in lengths.items())
    return wide.select(F.lit(table).alias("table_name"), F.expr(
        f"stack({len(lengths)}, {stack}) as (column_name, max_length, over_length_count, longest)"))


def length_check(tables: dict[str, DataFrame], specs=SOURCE_TABLES) -> DataFrame:
    order = ("medical_events", "physicians", "patients", "admission_types", "discharge_types")
    out = _union([length_report(tables[n], n, specs[n].lengths) for n in order])
    return out.select("table_name", "column_name", F.col("max_length").cast("int"),
                      F.col("over_length_count").cast("long"), F.col("longest").cast("int"))


def enforce(report: DataFrame, count_col: str, what: str) -> None:
    """Reject the load when the report has any positive count."""
    bad = report.where(F.col(count_col) > 0).limit(5).collect()
    if bad:
        raise LoadRejected(f"{what} check failed: {[r.asDict() for r in bad]}")


# Relations of the encounter feed to its lookups: (name, fact column, table, key).
RELATIONS = (
    ("physician", "physician_id", "physicians", "physician_id"),
    ("patient", "patient_id", "patients", "patient_id"),
    ("admission_type", "admission_type_id", "admission_types", "admission_type_id"),
    ("discharge_type", "discharge_type_id", "discharge_types", "discharge_type_id"),
)


def orphan_keys_report(staged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: events with a NULL id, events whose id matches no lookup
    row, and the distinct unmatched ids. Events are first reduced to one row
    per id (map-side combine), so the anti-join sees distinct ids only."""
    frames = []
    for name, col, table, key in RELATIONS:
        ids = staged.groupBy(F.col(col).alias("_id")).agg(rows().alias("_n"))
        keys, _ = broadcast_if_small(tables[table].select(F.col(key).alias("_id")).distinct())
        j = ids.join(keys.withColumn("_m", F.lit(True)), "_id", "left")
        orphan = F.col("_id").isNotNull() & F.col("_m").isNull()
        frames.append(j.agg(
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("unmatched_events"),
            F.count_if(orphan).alias("unmatched_values"),
        ).select(F.lit(name).alias("relation"), F.col("null_keys").cast("long"),
                 F.col("unmatched_events").cast("long"), F.col("unmatched_values").cast("long")))
    return _union(frames)


def event_corrections_summary(raw: DataFrame) -> DataFrame:
    """Encounters with two or more versions: how many, when, and which facts
    changed between the first and the newest version (NULL-safe)."""
    tracked = ["total_cost", "discharge_date", "discharge_type_id", "diagnosis_code", "physician_id"]
    per_version = raw.groupBy("event_id", "updated_at").agg(F.max(F.struct(*tracked)).alias("_r"))
    g = per_version.groupBy("event_id").agg(
        rows().alias("versions"),
        F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at"),
        F.min(F.struct("updated_at", "_r")).alias("_first"),
        F.max(F.struct("updated_at", "_r")).alias("_last"))
    changed = {
        "cost_changed": "total_cost", "discharge_changed": "discharge_date",
        "discharge_type_changed": "discharge_type_id", "diagnosis_changed": "diagnosis_code",
        "physician_changed": "physician_id",
    }
    return g.where(F.col("versions") >= 2).select(
        "event_id", "versions", "first_updated_at", "last_updated_at",
        *[(~F.col(f"_first._r.{c}").eqNullSafe(F.col(f"_last._r.{c}"))).alias(n)
          for n, c in changed.items()])


def late_arrivals_monthly(staged: DataFrame, late_days: int = 30) -> DataFrame:
    late = F.col("created_at") > F.date_add("admit_date", late_days).cast("timestamp_ntz")
    return (staged.groupBy(F.trunc("admit_date", "month").alias("admit_month"))
            .agg(rows().alias("encounters"), F.count_if(late).alias("late_encounters"),
                 F.max(F.datediff(F.to_date("created_at"), F.col("admit_date"))).cast("int")
                 .alias("max_lag_days"))
            .withColumn("late_share", (F.col("late_encounters") / F.col("encounters")).cast("double")))
