"""Staging the raw encounter feed.

The feed delivers every version of an encounter, sometimes more than once.
Staging keeps each encounter's newest version, parses its dates, and sends
versions that cannot meet the source schema to quarantine with a reason.

Most encounters are delivered once. Only ids are shuffled to find the others, and
only the rows of those are shuffled whole. All aggregation steps combine map-side
(partial aggregation), so even an encounter delivered millions of times never sends
more than one row per map task across the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions import is_iso_date, parse_iso_date
from carepath.operators.membership import with_likely_member
from carepath.schemas import MEDICAL_EVENTS

FEED_COLUMNS = MEDICAL_EVENTS.columns
PAYLOAD = [c for c in FEED_COLUMNS if c not in ("event_id", "updated_at")]
#: Size of the bitmap of ids delivered repeatedly: 16 MB, for some ten million of them.
REPEATED_BITMAP_ROWS = 4096


def by_deliveries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows whose encounter has no other row, and the rest, which holds all rows
    of every encounter delivered repeatedly and by chance a few others."""
    repeated = raw.groupBy("event_id").count().where("count > 1").select("event_id")
    marked = with_likely_member(raw, "event_id", repeated, REPEATED_BITMAP_ROWS)
    return marked.where("not likely_member").drop("likely_member"), marked.where("likely_member").drop("likely_member")


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per event_id: the version with the greatest updated_at, all
    twelve columns unchanged, plus delivery_count (rows delivered) and
    version_count (distinct updated_at values). Versions are counted apart, so
    that whole rows are shuffled once at most."""
    once, rest = by_deliveries(raw)
    newest = rest.groupBy("event_id").agg(F.max(F.struct("updated_at", *PAYLOAD)).alias("_n"))
    counts = rest.groupBy("event_id", "updated_at").agg(F.count(F.lit(1)).alias("_copies")).groupBy("event_id").agg(
        F.sum("_copies").alias("delivery_count"), F.count(F.lit(1)).alias("version_count"))
    one = F.lit(1).cast("long")
    return once.select(*FEED_COLUMNS, one.alias("delivery_count"), one.alias("version_count")).union(
        newest.join(counts, "event_id").select(*[F.col(c if c == "event_id" else f"_n.{c}").alias(c) for c in FEED_COLUMNS],
                                               "delivery_count", "version_count"))


def _faults() -> dict[str, F.Column]:
    """Why a version cannot meet the source schema: reason -> condition."""
    too_long = lambda c: F.coalesce(F.length(c) > MEDICAL_EVENTS.lengths[c], F.lit(False))
    return {"bad_admit_date": ~is_iso_date("admit_date"),
            "diagnosis_too_long": too_long("diagnosis_code"),
            "department_too_long": too_long("department")}


def quarantine_reasons(newest: DataFrame) -> DataFrame:
    """Add ``reasons``: why a newest version cannot be staged (empty when it can)."""
    return newest.withColumn("reasons", F.array_compact(F.array(
        *[F.when(fault, F.lit(reason)) for reason, fault in _faults().items()])))


def acceptable() -> F.Column:
    """Whether a version could be staged."""
    return ~reduce(F.Column.__or__, _faults().values())


def classify_newest(raw: DataFrame) -> DataFrame:
    """Newest version of every encounter with its quarantine reasons."""
    return quarantine_reasons(dedup_events(raw))


def staged_from_classified(classified: DataFrame) -> DataFrame:
    """The staged events: newest versions without a quarantine reason, dates typed."""
    return classified.where(F.size("reasons") == 0).select(
        "event_id", "patient_id", "physician_id",
        parse_iso_date("admit_date").alias("admit_date"),
        parse_iso_date("discharge_date").alias("discharge_date"),
        "admission_type_id", "discharge_type_id", "total_cost",
        "diagnosis_code", "department", "created_at", "updated_at",
        (F.col("discharge_date").isNotNull() & parse_iso_date("discharge_date").isNull())
        .alias("discharge_date_invalid"),
        "version_count",
    )


def quarantined_from_classified(classified: DataFrame) -> DataFrame:
    """Newest versions kept out of staging, with all raw columns and reasons."""
    return classified.where(F.size("reasons") > 0).select(
        *FEED_COLUMNS, "delivery_count", "version_count", "reasons")


def newest_typed(raw: DataFrame, columns: set[str] | None = None) -> DataFrame:
    """Each encounter's newest version with typed dates, and ``accepted``: whether it
    can be staged. A version that is shuffled travels as one value, so all parts of a
    query that use the staged events share that shuffle. ``columns`` limits what it holds."""
    once, repeated = (_typed(rows) for rows in by_deliveries(raw))
    rest = [c for c in once.columns if c not in ("event_id", "updated_at")
            and (columns is None or c in columns or c == "accepted")]
    newest = repeated.groupBy("event_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("_n"),
        F.count_distinct(F.coalesce("updated_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("version_count"))
    return once.select("event_id", "updated_at", *rest, F.lit(1).cast("long").alias("version_count")).union(
        newest.select("event_id", *[F.col(f"_n.{c}").alias(c) for c in ("updated_at", *rest)], "version_count"))


def _typed(raw: DataFrame) -> DataFrame:
    """Feed rows with typed dates, and whether they can be staged."""
    return raw.select(
        "event_id", "patient_id", "physician_id",
        parse_iso_date("admit_date").alias("admit_date"),
        parse_iso_date("discharge_date").alias("discharge_date"),
        "admission_type_id", "discharge_type_id", "total_cost",
        "diagnosis_code", "department", "created_at", "updated_at",
        (F.col("discharge_date").isNotNull() & parse_iso_date("discharge_date").isNull())
        .alias("discharge_date_invalid"),
        acceptable().alias("accepted"))


def stage_events(raw: DataFrame, columns: set[str] | None = None) -> DataFrame:
    """The staged events straight from the feed, or only ``columns`` of them."""
    return newest_typed(raw, columns).where("accepted").drop("accepted")


def flag_invalid_dates(raw: DataFrame, default_date=None) -> DataFrame:
    """Every feed row with parsed dates and flags for unparseable dates and
    discharges before admission. Bad dates stay NULL unless ``default_date``
    is given, in which case an unparseable (non-NULL) date takes it; the
    flags always describe the raw values."""
    admit = parse_iso_date("admit_date")
    discharge = parse_iso_date("discharge_date")
    if default_date is not None:
        d = F.lit(default_date).cast("date")
        admit_out = F.coalesce(admit, F.when(F.col("admit_date").isNotNull(), d))
        discharge_out = F.coalesce(discharge, F.when(F.col("discharge_date").isNotNull(), d))
    else:
        admit_out, discharge_out = admit, discharge
    return raw.select(
        "event_id", "updated_at",
        admit_out.alias("admit_date"),
        discharge_out.alias("discharge_date"),
        admit.isNull().alias("admit_date_invalid"),
        (F.col("discharge_date").isNotNull() & discharge.isNull()).alias("discharge_date_invalid"),
        F.coalesce(discharge < admit, F.lit(False)).alias("discharge_before_admit"),
    )


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Quarantined newest versions per reason and admission month (NULL month
    for a bad admission date); an event with two reasons counts under both."""
    q = classify_newest(raw).where(F.size("reasons") > 0)
    return (q.select(F.explode("reasons").alias("reason"),
                     F.trunc(parse_iso_date("admit_date"), "month").alias("admit_month"))
            .withColumn("admit_month", F.when(F.col("reason") != "bad_admit_date",
                                              F.col("admit_month")))
            .groupBy("reason", "admit_month").agg(F.count(F.lit(1)).alias("events")))
