"""Appending the feed's daily deliveries to a stored table, each exactly once.

All rows whose ``updated_at`` falls on one day are a delivery. An append publishes
the new rows together with a log entry for every delivery it took in, so rows never
appear without their entry, and a delivery that is in the log is not taken in again.
Any number of deliveries can be appended at a time; the result is as if they had
come one by one in the order of their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators import staging
from carepath.operators.membership import likely_members
from carepath.schemas import MEDICAL_EVENTS
from carepath.sources.store import Release, TableStore
from carepath.sources.writes import conform

STORED, LOG = "medical_events", "deliveries"


def _first_valid_rows(rows: DataFrame) -> DataFrame:
    """Each encounter's newest valid row of the first delivery that has one."""
    order = F.struct(-F.unix_date("delivery_date"), "updated_at")
    payload = [c for c in rows.columns if c != "event_id"]
    return rows.groupBy("event_id").agg(F.max_by(F.struct(*payload), order).alias("row")).select("event_id", "row.*")


def _not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` whose event is not stored yet. Of the stored table only the key
    column is read, and only keys that may be among the new ones are shuffled."""
    return rows.join(likely_members(stored.select("event_id"), "event_id", rows.select("event_id")), "event_id",
                     "left_anti")


def append_deliveries(store: TableStore, feed: DataFrame) -> DataFrame:
    """Append the deliveries of ``feed`` that the log does not hold, and return
    the log. Columns that the feed leaves out take their declared default. Rows
    that staging would quarantine, and events that are stored already, are counted
    but not appended. Rows without ``updated_at`` belong to no delivery."""
    arrived = conform(feed, MEDICAL_EVENTS).withColumn("delivery_date", F.to_date("updated_at")).where(
        "delivery_date is not null")
    known = store.exists(LOG)
    if known:
        arrived = arrived.join(store.read_appended(LOG).select("delivery_date"), "delivery_date", "left_anti")
    valid = _first_valid_rows(arrived.where(staging.acceptable()))
    if known:
        valid = _not_stored(valid, store.read_appended(STORED))

    release = Release(store)
    release.write(STORED, valid.select("delivery_date", *MEDICAL_EVENTS.columns))
    appended = release.read(STORED).groupBy("delivery_date").agg(F.count(F.lit(1)).alias("rows_appended"))
    counts = arrived.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows_delivered"), F.count_if(~staging.acceptable()).alias("rows_invalid"))
    none = F.lit(0).cast("long")
    release.write(LOG, counts.join(appended, "delivery_date", "left").select(
        "delivery_date", "rows_delivered", F.coalesce("rows_appended", none).alias("rows_appended"), "rows_invalid",
        (F.col("rows_delivered") - F.col("rows_invalid") - F.coalesce("rows_appended", none)).alias("rows_repeated")))
    if release.rows[LOG]:
        release.publish()
        return store.read_appended(LOG)
    return store.read_appended(LOG) if known else release.read(LOG)
