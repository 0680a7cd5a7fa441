"""Reports that attribute encounters to posts, months, persons and diagnosis chapters,
and follow patients after their discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions import exact_mean, month_start
from carepath.operators.followup import next_admissions
from carepath.operators.joins import band_pairs, broadcast_if_small, lookup_join


def attribute_to_posts(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Every staged event with the specialty and department that its physician held
    on the day of admission. Of several posts that cover the day, the latest counts."""
    posts = history.groupBy("physician_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "specialty", "department")).alias("_posts"))
    covers = lambda p: (p["valid_from"] <= F.col("admit_date")) & (p["valid_to"].isNull() | (p["valid_to"] > F.col("admit_date")))
    held = lookup_join(staged.select("event_id", "physician_id", "admit_date"), posts, "physician_id", salt_by="event_id")
    post = F.array_max(F.filter("_posts", covers))
    return held.withColumn("_post", post).select(
        "event_id", "physician_id", "admit_date",
        F.coalesce("_post.specialty", F.lit("Unknown")).alias("specialty_at_admission"),
        F.coalesce("_post.department", F.lit("Unknown")).alias("department_at_admission"))


def cost_accrual_monthly(fact: DataFrame) -> DataFrame:
    """Each encounter's cost spread over the months of its stay. What has accrued by
    the end of a month is rounded, and a month gets the difference to the one before,
    so the shares add up to the cost."""
    end = F.when(F.col("discharge_date") >= F.col("admit_date"), F.col("discharge_date")).otherwise(F.col("admit_date"))
    days_until = lambda day: (F.datediff(F.least(day, "_end"), F.col("admit_date")) + 1).cast("decimal(10,0)")
    accrued = lambda day: F.round(F.col("total_cost") * days_until(day) / days_until(F.col("_end")), 2)
    day_before = F.date_sub("accrual_month", 1)
    started = day_before >= F.col("admit_date")
    months = fact.where("total_cost is not null").withColumn("_end", end).withColumn("accrual_month", F.explode(
        F.sequence(month_start("admit_date"), month_start("_end"), F.expr("interval 1 month"))))
    shares = months.select(
        "accrual_month", "specialty",
        (days_until(F.last_day("accrual_month")) - F.when(started, days_until(day_before)).otherwise(0)).cast("long").alias("days"),
        (accrued(F.last_day("accrual_month")) - F.when(started, accrued(day_before)).otherwise(0)).alias("share"))
    return shares.groupBy("accrual_month", "specialty").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("days").alias("patient_days"),
        F.sum("share").cast("decimal(22,2)").alias("accrued_cost"))


def readmissions_across_registrations(fact: DataFrame, persons: DataFrame, window_days: int = 30) -> DataFrame:
    """Readmissions of one person under another patient id. ``raises_rate`` tells
    whether the initial stay had counted as not readmitted. Only persons with
    several registrations are looked at."""
    several = persons.where("records_in_person > 1").select("patient_id", "person_id")
    stays = fact.join(several, "patient_id")
    initial = stays.select("person_id", F.col("event_id").alias("initial_event_id"),
                           F.col("patient_id").alias("initial_patient_id"), F.col("discharge_date").alias("initial_discharge"))
    readmit = stays.select("person_id", F.col("event_id").alias("readmit_event_id"),
                           F.col("patient_id").alias("readmit_patient_id"), F.col("admit_date").alias("readmit_date"))
    pairs = band_pairs(initial, readmit, window_days=window_days, key="person_id").where(
        "initial_patient_id != readmit_patient_id")
    own = next_admissions(stays, "patient_id").where(F.datediff("next", "discharge_date") <= window_days).select(
        F.col("patient_id").alias("initial_patient_id"), F.col("discharge_date").alias("initial_discharge"),
        F.lit(True).alias("_known"))
    return pairs.join(own, ["initial_patient_id", "initial_discharge"], "left").select(
        "person_id", "initial_event_id", "initial_patient_id", "initial_discharge", "readmit_event_id",
        "readmit_patient_id", "readmit_date", "days_to_readmit", F.isnull("_known").alias("raises_rate"))


def time_to_readmission_curve(fact: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of not having returned by each day after discharge.
    Stays without a return count as observed until the last admission known."""
    last = fact.agg(F.max("admit_date").alias("_last"))
    index = fact.select("patient_id", "admission_type", "discharge_date").where("discharge_date is not null")
    followed = (index.join(next_admissions(fact, "patient_id"), ["patient_id", "discharge_date"], "left")
                .withColumn("_last", last.scalar()).where("discharge_date <= _last"))
    days = followed.groupBy("admission_type", F.datediff(F.coalesce("next", "_last"), "discharge_date").alias("day")).agg(
        F.count(F.lit(1)).alias("observed"), F.count("next").alias("returned"))
    later = Window.partitionBy("admission_type").orderBy(F.desc("day"))
    so_far = Window.partitionBy("admission_type").orderBy("day")
    return (days.withColumn("at_risk", F.sum("observed").over(later)).where("returned > 0")
            .withColumn("not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
            .select("admission_type", "day", "at_risk", "returned", "not_returned"))


def diagnosis_chapter_rollup(fact: DataFrame, titles: DataFrame) -> DataFrame:
    """Encounters, patients, cost and stay per diagnosis, with a subtotal per chapter
    and a grand total. ``fact`` carries the normalised diagnosis code."""
    small, _ = broadcast_if_small(titles)
    unknown = F.lit("Unknown")
    titled = fact.join(small, "diagnosis_code", "left").select(
        F.coalesce("chapter", unknown).alias("chapter"), "diagnosis_code", F.coalesce("description", unknown).alias("description"),
        "patient_id", "total_cost", "length_of_stay")
    levels = titled.groupingSets([["chapter", "diagnosis_code", "description"], ["chapter"], []],
                                 "chapter", "diagnosis_code", "description").agg(
        (F.grouping("chapter") + F.grouping("diagnosis_code")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("patient_id").alias("patients"),
        F.sum("total_cost").cast("decimal(24,2)").alias("total_cost"),
        exact_mean(F.sum("length_of_stay"), F.count("length_of_stay"), 1, 9).alias("avg_length_of_stay"))
    return levels.where("encounters > 0").select(
        "grouping_level", "chapter", "diagnosis_code", "description", "encounters", "patients", "total_cost", "avg_length_of_stay")
