"""The next admission after a discharge, without comparing stays with each other.

Stays are first reduced to one row per key and calendar day, so a patient with
very many stays takes no more rows than the calendar has days. A running minimum
from the last day to the first then carries each admission back to the
discharges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_admissions(stays: DataFrame, *keys: str, admission: Column | None = None) -> DataFrame:
    """For every key and discharge day with a later admission: ``next``, the
    smallest ``admission`` of the first such day. ``admission`` is the admission
    day, or a struct that starts with it."""
    admission = F.col("admit_date") if admission is None else admission
    moves = stays.select(*keys, "discharge_date", "admit_date", admission.alias("_in")).select(*keys, F.inline(F.array(
        F.struct(F.col("admit_date").alias("_day"), F.col("_in"), F.lit(False).alias("_out")),
        F.struct(F.col("discharge_date").alias("_day"), F.when(F.lit(False), F.col("_in")).alias("_in"),
                 F.lit(True).alias("_out")))))
    days = moves.where("_day is not null").groupBy(*keys, "_day").agg(
        F.min("_in").alias("_in"), F.max("_out").alias("_out"))
    later = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("next", F.min("_in").over(later)).where("_out and next is not null")
            .select(*keys, F.col("_day").alias("discharge_date"), "next"))
