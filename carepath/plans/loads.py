"""Loads: build tables, check them, and publish them only when all checks pass.

Every load writes new versions into a ``Release`` and checks the written rows (key
uniqueness, required columns, declared string lengths). The versions are published
together at the end, so a failure at any step leaves all previous tables readable.
Row counts are observed while writing, not by a second scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import checks, staging
from carepath.plans import marts
from carepath.plans.encounters import medical_encounters
from carepath.schemas import (
    COST_SUMMARY,
    FIRST_VISITS,
    MEDICAL_ENCOUNTERS,
    READMISSIONS,
    SOURCE_TABLES,
    SPECIALTY_COUNTS,
    STAGED,
    TableSpec,
)
from carepath.sources import read_source, read_sources
from carepath.sources.store import LoadRejected, Release, TableStore, new_version

LOOKUPS = ["physicians", "patients", "admission_types", "discharge_types"]


def check_metrics(spec: TableSpec) -> list:
    """Aggregates observed during the write: NULLs in required columns and
    values longer than the declared lengths."""
    m = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in spec.required]
    m += [F.count_if(F.length(c) > n).alias(f"long:{c}") for c, n in spec.lengths.items()]
    return m


def duplicate_keys(df: DataFrame, key: tuple[str, ...]) -> list:
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).limit(5).collect())


def checked_load(release: Release, spec: TableSpec, df: DataFrame, check_key: bool = True,
                 keep: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the table of ``spec`` and check it. ``keep`` names columns to
    store after the declared ones, for later steps. Returns the rows loaded; raises LoadRejected when a check fails. ``check_key=False`` skips the
    key scan for tables whose builder groups by the key."""
    observed = release.write(spec.name, df.select(*spec.columns, *keep), metrics=check_metrics(spec))
    bad = {k: v for k, v in observed.items() if k != "rows" and v}
    if bad:
        raise LoadRejected(f"{spec.name}: {bad}")
    if spec.key and check_key:
        dups = duplicate_keys(release.read(spec.name).select(*spec.key), spec.key)
        if dups:
            raise LoadRejected(f"{spec.name}: duplicate keys {[r.asDict() for r in dups]}")
    return int(observed["rows"])


def check_lookups(lookups: dict[str, DataFrame]) -> None:
    """Reject the load when a lookup repeats or lacks a key, which would multiply
    or lose encounters, or lacks a required value."""
    specs = {name: SOURCE_TABLES[name] for name in lookups}
    checks.enforce(checks.primary_key_check(lookups, specs), "occurrences", "primary key")
    checks.enforce(checks.not_null_check(lookups, specs), "null_count", "required value")


def load_staging(release: Release, raw: DataFrame) -> tuple[int, int]:
    """Stage the feed: newest version per encounter, typed dates; versions
    that cannot meet the source schema go to ``quarantined_events`` with
    their reasons. Returns (rows staged, rows quarantined). Reading the feed for each
    table moves less data than storing all newest versions in between."""
    classified = staging.classify_newest(raw)
    staged = checked_load(release, STAGED, staging.staged_from_classified(classified), check_key=False)
    return staged, int(release.write("quarantined_events", staging.quarantined_from_classified(classified))["rows"])


def load_encounters(release: Release, lookups: dict[str, DataFrame], run_ts: dt.datetime) -> int:
    """The fact table, stored with the diagnosis code that readmission pairs show."""
    check_lookups(lookups)
    fact = medical_encounters(release.read("staged_events"), lookups["physicians"],
                              lookups["patients"], lookups["admission_types"],
                              lookups["discharge_types"], run_ts=run_ts, keep=("diagnosis_code",))
    return checked_load(release, MEDICAL_ENCOUNTERS, fact, keep=("diagnosis_code",))


def load_cost_summary(release: Release, run_ts: dt.datetime) -> int:
    return checked_load(release, COST_SUMMARY, marts.cost_summary(release.read("medical_encounters"), run_ts))


def load_first_visits(release: Release, run_ts: dt.datetime) -> int:
    return checked_load(release, FIRST_VISITS, marts.first_visits(release.read("medical_encounters"), run_ts))


def load_readmissions(release: Release, run_ts: dt.datetime, window_days: int = 30) -> int:
    pairs = marts.readmissions(release.read("medical_encounters"), window_days=window_days, run_ts=run_ts)
    return checked_load(release, READMISSIONS, pairs)


# --- period replacement ------------------------------------------------------

def replace_periods(spark: SparkSession, path: str, new_rows: DataFrame, period_col: str,
                    periods: list[dt.date] | None) -> None:
    """Replace the listed periods of the partitioned table at ``path`` with
    ``new_rows`` and keep every other period's files untouched.

    New rows of listed periods overwrite their partitions (dynamic partition
    overwrite). A listed period without new rows is overwritten with nothing
    through a static-partition INSERT OVERWRITE, so a month that became empty
    loses its old row. ``periods=None`` reloads every period present in the
    new rows or already stored."""
    cols = new_rows.columns
    listed = new_rows if periods is None else new_rows.where(F.col(period_col).isin(periods))
    (listed.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(path))
    if periods is None:
        stored = [r[0] for r in spark.read.schema(new_rows.schema).parquet(path).select(period_col).distinct().collect()]
        periods = stored
    written = {r[0] for r in listed.select(period_col).distinct().collect()}
    emptied = [p for p in periods if p not in written]
    if not emptied:
        return
    table = f"carepath_periods_{new_version().replace('-', '_')}"
    data_cols = [c for c in cols if c != period_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_rows.schema.fields
                    if f.name != period_col)
    ptype = new_rows.schema[period_col].dataType.simpleString()
    spark.sql(f"CREATE TABLE {table} ({ddl}, `{period_col}` {ptype}) USING parquet "
              f"PARTITIONED BY (`{period_col}`) LOCATION '{path}'")
    try:
        empty = new_rows.where(F.lit(False)).select(*data_cols)
        empty.createOrReplaceTempView(f"{table}_empty")
        for p in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{period_col}` = DATE'{p}') "
                      f"SELECT {', '.join('`%s`' % c for c in data_cols)} FROM {table}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _checked_counts(release: Release, fact: DataFrame, run_ts: dt.datetime, name: str,
                    periods: list[dt.date] | None = None) -> int:
    counts = marts.specialty_counts(fact, run_ts)
    if periods is not None:
        counts = counts.where(F.col("report_period").isin(periods))
    parts = sum((F.col(c) for c in SPECIALTY_COUNTS.columns[1:-2]), F.lit(0))
    observed = release.write(name, counts.select(*SPECIALTY_COUNTS.columns), partition_by=["report_period"],
                             metrics=[F.count_if(F.col("total_encounters") != parts).alias("unbalanced")])
    if observed["unbalanced"]:
        raise LoadRejected("specialty_counts: columns do not add up to the total")
    return int(observed["rows"])


def load_specialty_counts(release: Release, run_ts: dt.datetime, fact: DataFrame | None = None) -> int:
    """Rebuild all months of ``specialty_counts``, one folder per month."""
    fact = fact if fact is not None else release.read("medical_encounters")
    return _checked_counts(release, fact, run_ts, "specialty_counts")


def reload_specialty_counts(store: TableStore, run_ts: dt.datetime, fact: DataFrame,
                            periods: list[dt.date]) -> int:
    """Replace the listed months of the published ``specialty_counts``; the files
    of other months stay as they are. The new rows are written and checked apart
    before they touch the published table."""
    release = Release(store)
    rows = _checked_counts(release, fact, run_ts, "specialty_counts_reload", periods)
    replace_periods(store.spark, store.current_path("specialty_counts"),
                    _counts_at(store.spark, release.path("specialty_counts_reload")), "report_period", periods)
    return rows


def _counts_at(spark: SparkSession, path: str) -> DataFrame:
    """Columns in declared order; a table without months has no files to tell them."""
    return spark.read.schema(SPECIALTY_COUNTS.schema).parquet(path).select(*SPECIALTY_COUNTS.columns)


def read_specialty_counts(store: TableStore) -> DataFrame:
    return _counts_at(store.spark, store.current_path("specialty_counts"))


# --- the daily batch ----------------------------------------------------------

REPORTING_TABLES = (MEDICAL_ENCOUNTERS, COST_SUMMARY, FIRST_VISITS, READMISSIONS, SPECIALTY_COUNTS)


def full_refresh(spark: SparkSession, root: str, store: TableStore,
                 run_ts: dt.datetime | None = None) -> dict[str, int]:
    """Rebuild staging, the fact table and the four reporting tables in order,
    stopping at the first failure, and publish them together. Every row carries
    one run time. Returns the rows of each reporting table."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    release = Release(store)
    load_staging(release, read_source(spark, root, "medical_events"))
    load_encounters(release, read_sources(spark, root, LOOKUPS), run_ts)
    load_cost_summary(release, run_ts)
    load_first_visits(release, run_ts)
    load_readmissions(release, run_ts)
    load_specialty_counts(release, run_ts)
    rows = release.publish()
    return {t.name: rows[t.name] for t in REPORTING_TABLES}
