"""Exporting the fact table by month, so that readers fetch only months that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carepath.functions import month_start
from carepath.sources.store import new_version


def export_by_month(fact: DataFrame, path: str, months: list[dt.date] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Write the fact table as one folder per admission month, overwriting
    only the months written (all months present when ``months`` is None).

    Rows are range-partitioned by (month, event id) so each task writes a
    few contiguous months and a large month is split over several tasks.
    The job commit moves finished files into place, so a failed write leaves
    no partial month. The set of written months is observed during the write
    (it is bounded by the calendar, not by the data), and the returned
    (admit_month, rows_written) are read back from those folders."""
    spark = fact.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = fact.withColumn("admit_month", month_start("admit_date"))
    if months is not None:
        out = out.where(F.col("admit_month").isin(months))
    obs = Observation(f"export_{new_version().replace('-', '_')}")
    (out.repartitionByRange(n, "admit_month", "event_id")
     .observe(obs, F.collect_set("admit_month").alias("months")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("admit_month").parquet(path))
    written = obs.get["months"] or []
    back = spark.read.schema(out.schema).parquet(path).where(F.col("admit_month").isin(written))
    return back.groupBy("admit_month").agg(F.count(F.lit(1)).alias("rows_written"))
