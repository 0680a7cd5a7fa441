"""Episodes of care: chain each patient's stays.

Taken in order of (admit_date, event_id), a stay continues the current
episode when an earlier stay of that episode is still open or when it is
admitted at most ``gap_days`` after the latest discharge among the
episode's earlier stays. Earlier episodes never satisfy either condition
(an episode only ends when every stay in it is closed and the next stay is
more than ``gap_days`` past all its discharges, and later stays start no
earlier), so both tests may run over all of the patient's earlier stays: a
running maximum of discharge dates and a running count of open stays.

The running values are computed as a two-level scan so that no patient is
processed whole by one task: rows are bucketed by (patient, admission
month); each bucket's totals are carried forward over the patient's earlier
buckets with a window over the small per-bucket table, and the rows then
run a window inside their own bucket, combining it with the carry. The join
on (patient, month) leaves the rows hash-partitioned by that key, so the
bucket windows and the second carry reuse the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = ["patient_id", "_mb"]


def _carry(summary: DataFrame, cols: dict[str, tuple[str, str]]) -> DataFrame:
    """Per (patient, bucket), aggregates over the patient's earlier buckets.
    ``cols`` maps output -> (input column, 'sum' | 'max')."""
    w = Window.partitionBy("patient_id").orderBy("_mb").rowsBetween(Window.unboundedPreceding, -1)
    fns = {"sum": F.sum, "max": F.max}
    return summary.select(*BUCKET, *[fns[how](c).over(w).alias(out) for out, (c, how) in cols.items()])


def prior_stay_values(stays: DataFrame) -> DataFrame:
    """Each stay with, over the patient's earlier stays in (admit_date,
    event_id) order: the count, the latest discharge and the open count."""
    s = stays.withColumn("_mb", F.year("admit_date") * 12 + F.month("admit_date"))
    summary = s.groupBy(*BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), F.max("discharge_date").alias("_d"),
        F.count_if(F.col("discharge_date").isNull()).alias("_o"))
    carry = _carry(summary, {"_cn": ("_n", "sum"), "_cd": ("_d", "max"), "_co": ("_o", "sum")})
    j = s.join(carry, BUCKET, "left")
    inside = Window.partitionBy(*BUCKET).orderBy("admit_date", "event_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return j.select(
        *[c for c in s.columns],
        (F.coalesce("_cn", F.lit(0)) + F.count(F.lit(1)).over(inside)).alias("prior_stays"),
        F.greatest("_cd", F.max("discharge_date").over(inside)).alias("prior_last_discharge"),
        (F.coalesce("_co", F.lit(0)) + F.count_if(F.col("discharge_date").isNull()).over(inside))
        .alias("prior_open"))


def care_episodes(fact: DataFrame, gap_days: int = 30) -> DataFrame:
    s = prior_stay_values(fact.select("event_id", "patient_id", "admit_date", "discharge_date"))
    starts = ((F.col("prior_stays") == 0)
              | ((F.col("prior_open") == 0)
                 & (F.datediff("admit_date", "prior_last_discharge") > gap_days)))
    s = s.withColumn("_start", starts.cast("int"))
    summary = s.groupBy(*BUCKET).agg(
        F.sum("_start").alias("_k"), F.max(F.when(F.col("_start") == 1, F.col("admit_date"))).alias("_a"))
    carry = _carry(summary, {"_ck": ("_k", "sum"), "_ca": ("_a", "max")})
    upto = Window.partitionBy(*BUCKET).orderBy("admit_date", "event_id").rowsBetween(
        Window.unboundedPreceding, 0)
    e = s.join(carry, BUCKET, "left").select(
        "event_id", "patient_id",
        (F.coalesce("_ck", F.lit(0)) + F.sum("_start").over(upto)).cast("int").alias("episode_no"),
        F.coalesce(F.last(F.when(F.col("_start") == 1, F.col("admit_date")), ignorenulls=True).over(upto),
                   F.col("_ca")).alias("episode_start"))
    sizes = e.groupBy("patient_id", "episode_no").agg(F.count(F.lit(1)).alias("stays_in_episode"))
    return e.join(sizes, ["patient_id", "episode_no"]).select(
        "event_id", "patient_id", "episode_no", "episode_start", "stays_in_episode")
