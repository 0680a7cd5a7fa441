"""Reporting builders over the staged events and the encounter fact table.

Each function takes DataFrames and returns a DataFrame. Aggregations group on
their report keys and combine map-side; joins of per-group statistics back to
rows use tables whose size is bounded by the number of groups, which adaptive
execution broadcasts once it has measured them.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions import day_diff, exact_mean, los_bucket, month_start, months_between_starts, parse_iso_date
from carepath.operators.compare import differences
from carepath.operators.followup import next_admissions
from carepath.operators.joins import band_pairs, overlap_pairs
from carepath.operators.staging import acceptable
from carepath.plans.marts import specialty_counts
from carepath.schemas import REPORTED_SPECIALTIES
from carepath.sources import materialize

def rows() -> F.Column:
    """Row count of a group."""
    return F.count(F.lit(1))


def _month_index(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c) - 1


# --- cost and volume -------------------------------------------------------

def department_monthly_cost(staged_norm: DataFrame) -> DataFrame:
    """Staged events per admission month and normalised department."""
    return (staged_norm.groupBy(month_start("admit_date").alias("admit_month"), "department")
            .agg(rows().alias("encounters"),
                 F.count("total_cost").alias("costed_encounters"),
                 F.sum("total_cost").cast("decimal(22,2)").alias("total_cost")))


def top_costly_diagnoses(fact_dx: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` normalised diagnoses with the highest total cost."""
    g = (fact_dx.where(F.col("total_cost").isNotNull() & F.col("diagnosis_code").isNotNull())
         .groupBy("diagnosis_code")
         .agg(rows().alias("encounters"), F.sum("total_cost").alias("_sum")))
    top = g.orderBy(F.desc("_sum"), F.asc("diagnosis_code")).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("_sum"), F.asc("diagnosis_code")))
        .cast("int").alias("cost_rank"),
        "diagnosis_code", "encounters",
        F.col("_sum").cast("decimal(22,2)").alias("total_cost"),
        exact_mean(F.col("_sum"), F.col("encounters"), 2, 12).alias("avg_cost"))


def length_of_stay_histogram(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("admission_type", los_bucket("length_of_stay").alias("los_bucket"))
            .agg(rows().alias("encounters")))


def _monthly_cost(fact: DataFrame, key: str) -> DataFrame:
    return (fact.where(F.col("total_cost").isNotNull())
            .groupBy(key, month_start("admit_date").alias("admit_month"))
            .agg(F.sum("total_cost").cast("decimal(22,2)").alias("month_cost"))
            .withColumn("_m", _month_index("admit_month")))


def cost_rolling_3_month(fact: DataFrame) -> DataFrame:
    """Monthly cost per specialty with the trailing three-calendar-month total.
    The window runs over the monthly aggregate, at most one row per month."""
    m = _monthly_cost(fact, "specialty")
    w = Window.partitionBy("specialty").orderBy("_m").rangeBetween(-2, 0)
    return m.select("specialty", "admit_month", "month_cost",
                    F.sum("month_cost").over(w).cast("decimal(22,2)").alias("rolling_3_month_cost"))


def cost_month_over_month(fact: DataFrame) -> DataFrame:
    m = _monthly_cost(fact, "admission_type")
    w = Window.partitionBy("admission_type").orderBy("_m").rangeBetween(-1, -1)
    prev = F.sum("month_cost").over(w).cast("decimal(22,2)")
    out = m.select("admission_type", "admit_month", "month_cost", prev.alias("prev_month_cost"))
    ratio = F.when(F.col("prev_month_cost") != 0,
                   (F.col("month_cost") - F.col("prev_month_cost")) / F.col("prev_month_cost"))
    return out.withColumn("change_ratio", ratio.cast("double"))


def cost_outliers(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """Costed encounters more than ``z`` population standard deviations above
    the mean of their admission type."""
    costed = fact.where(F.col("total_cost").isNotNull())
    x = F.col("total_cost").cast("double")
    stats = costed.groupBy("admission_type").agg(
        F.avg(x).alias("group_mean"), F.stddev_pop(x).alias("group_std"))
    j = costed.select("event_id", "admission_type", "total_cost").join(stats, "admission_type")
    score = (F.col("total_cost").cast("double") - F.col("group_mean")) / F.col("group_std")
    return (j.where(F.col("group_std") > 0).withColumn("z_score", score)
            .where(F.col("z_score") > z)
            .select("event_id", "admission_type", "total_cost", "group_mean", "group_std", "z_score"))


def nearest_rank(values: DataFrame, group: str, value: str, q: float, out: str) -> DataFrame:
    """Exact nearest-rank percentile per group: the value at position
    ceil(q * n) of the sorted group. Works on the (group, value) histogram,
    so its windows see one row per distinct value, not one per input row."""
    h = values.groupBy(group, value).agg(rows().alias("_c"))
    w_all = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = h.select(group, value, F.sum("_c").over(w_all).alias("_n"), F.sum("_c").over(w_cum).alias("_cum"))
    return (h.where(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)))
            .groupBy(group).agg(F.min(value).alias(out)))


def long_stay_outliers(fact: DataFrame, q: float = 0.99) -> DataFrame:
    stays = fact.where(F.col("length_of_stay").isNotNull())
    p = nearest_rank(stays, "specialty", "length_of_stay", q, "specialty_p99")
    return (stays.select("event_id", "patient_id", "specialty", "length_of_stay")
            .join(p, "specialty")
            .where(F.col("length_of_stay") > F.col("specialty_p99"))
            .select("event_id", "patient_id", "specialty", "length_of_stay",
                    F.col("specialty_p99").cast("int")))


def cost_rollup(fact: DataFrame) -> DataFrame:
    """Yearly cost at four levels: (year, type, specialty), (year, type),
    (year) and the grand total, from one ROLLUP."""
    r = (fact.where(F.col("total_cost").isNotNull())
         .withColumn("admit_year", F.year("admit_date"))
         .rollup("admit_year", "admission_type", "specialty")
         .agg(F.grouping_id().alias("_gid"), rows().alias("encounters"),
              F.sum("total_cost").cast("decimal(24,2)").alias("total_cost")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return r.select(level.cast("int").alias("grouping_level"), F.col("admit_year").cast("int"),
                    "admission_type", "specialty", "encounters", "total_cost")


def discharge_disposition_monthly(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("discharge_date").isNotNull())
            .groupBy(month_start("discharge_date").alias("discharge_month"), "discharge_type")
            .agg(rows().alias("stays"), F.sum("length_of_stay").alias("_s"),
                 F.count("length_of_stay").alias("_n"))
            .select("discharge_month", "discharge_type", "stays",
                    exact_mean(F.col("_s"), F.col("_n"), 1, 7).alias("avg_length_of_stay")))


def emergency_share_monthly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("admit_date").alias("admit_month"))
            .agg(rows().alias("encounters"), F.count_if("is_emergency").alias("emergency_encounters"))
            .withColumn("emergency_share",
                        (F.col("emergency_encounters") / F.col("encounters")).cast("double")))


def age_group_monthly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("admit_date").alias("admit_month"), "age_group")
            .agg(rows().alias("encounters"), F.count_distinct("patient_id").alias("patients"),
                 F.sum("total_cost").cast("decimal(22,2)").alias("total_cost")))


def iso_weekday(d) -> F.Column:
    return (F.weekday(d) + 1).cast("int")


def iso_week_key(d) -> F.Column:
    """(ISO week-based year, ISO week) as one number: the week's Thursday
    decides the year."""
    d = F.col(d) if isinstance(d, str) else d
    thursday = F.date_add(d, (F.lit(3) - F.weekday(d)).cast("int"))
    return F.year(thursday) * 100 + F.weekofyear(d)


def weekday_admissions(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("admission_type", iso_weekday("admit_date").alias("weekday"))
            .agg(rows().alias("encounters"), F.count_distinct(iso_week_key("admit_date")).alias("weeks_seen"))
            .withColumn("avg_per_week", (F.col("encounters") / F.col("weeks_seen")).cast("double")))


def open_stays_snapshot(fact: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    d = F.lit(as_of).cast("date")
    return (fact.where(F.col("discharge_date").isNull() & (F.col("admit_date") <= d))
            .select("event_id", "patient_id", "specialty", "admission_type", "admit_date",
                    F.datediff(d, F.col("admit_date")).alias("days_in_house"),
                    F.col("total_cost").isNotNull().alias("has_cost")))


def patient_utilization(fact: DataFrame) -> DataFrame:
    return fact.groupBy("patient_id").agg(
        rows().alias("encounters"), F.min("admit_date").alias("first_admit"),
        F.max("admit_date").alias("last_admit"),
        F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
        F.sum("length_of_stay").cast("long").alias("total_days"),
        F.count_if("is_emergency").alias("emergency_encounters"),
        F.count_if(F.col("discharge_date").isNull()).alias("open_stays"))


def distinct_patients_monthly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(month_start("admit_date").alias("admit_month"))
            .agg(F.count_distinct("patient_id").alias("patients"), rows().alias("encounters")))


def distinct_patients_monthly_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per month: one pass with a
    fixed-size sketch per month, no shuffle of patient ids."""
    g = (fact.groupBy(month_start("admit_date").alias("admit_month"))
         .agg(rows().alias("encounters"), F.approx_count_distinct("patient_id", rsd).alias("_a")))
    return g.select("admit_month", "encounters",
                    F.least(F.col("_a"), F.col("encounters")).alias("approx_patients"))


def los_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy)
    return (fact.where(F.col("length_of_stay").isNotNull()).groupBy("specialty")
            .agg(rows().alias("n"), q.alias("_q"))
            .select("specialty", "n", F.col("_q")[0].cast("int").alias("p50_los"),
                    F.col("_q")[1].cast("int").alias("p90_los")))


def cost_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("total_cost", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (fact.where(F.col("total_cost").isNotNull()).groupBy("admission_type")
            .agg(rows().alias("n"), q.alias("_q"))
            .select("admission_type", "n",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(f"p{p}_cost")
                      for i, p in enumerate((25, 50, 75, 95))]))


def daily_census(fact: DataFrame) -> DataFrame:
    """Patients in house per day from the first to the last admission day.

    Each stay adds +1 on its admission day and -1 on its discharge day
    (stays that occupy no day add nothing); the census is the running sum of
    the per-day totals, so the window sees one row per calendar day."""
    occupies = F.col("discharge_date").isNull() | (F.col("discharge_date") > F.col("admit_date"))
    moves = fact.select(
        F.explode(F.array(
            F.struct(F.col("admit_date").alias("d"), F.when(occupies, 1).otherwise(0).alias("delta"),
                     F.lit(1).alias("adm"), F.lit(0).alias("dis")),
            F.struct(F.col("discharge_date").alias("d"),
                     F.when(F.col("discharge_date") > F.col("admit_date"), -1).otherwise(0).alias("delta"),
                     F.lit(0).alias("adm"), F.lit(1).alias("dis")))).alias("m"))
    per_day = (moves.where(F.col("m.d").isNotNull())
               .groupBy(F.col("m.d").alias("census_date"))
               .agg(F.sum("m.delta").alias("_delta"), F.sum("m.adm").alias("admissions"),
                    F.sum("m.dis").alias("discharges")))
    span = fact.agg(F.min("admit_date").alias("lo"), F.max("admit_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("census_date"))
    # Every -1 falls on a discharge after an admission, so nothing happens
    # before the first admission day and the running sum starts at zero.
    j = days.join(per_day, "census_date", "left")
    w = Window.orderBy("census_date").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("census_date",
                    F.sum(F.coalesce("_delta", F.lit(0))).over(w).cast("long").alias("in_house"),
                    F.coalesce("admissions", F.lit(0)).cast("long").alias("admissions"),
                    F.coalesce("discharges", F.lit(0)).cast("long").alias("discharges"))


def _patient_months(fact: DataFrame) -> DataFrame:
    """Distinct (patient, admission month) with the patient's first month.
    After the distinct a patient has at most one row per month, so the
    per-patient window is small however many stays the patient has."""
    pm = fact.select("patient_id", month_start("admit_date").alias("admit_month")).distinct()
    return pm.withColumn("cohort_month", F.min("admit_month").over(Window.partitionBy("patient_id")))


def new_patients_monthly(fact: DataFrame) -> DataFrame:
    pm = _patient_months(fact)
    return pm.groupBy("admit_month").agg(
        F.count_if(F.col("cohort_month") == F.col("admit_month")).alias("new_patients"),
        F.count_if(F.col("cohort_month") < F.col("admit_month")).alias("returning_patients"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    pm = _patient_months(fact)
    g = (pm.groupBy("cohort_month",
                    months_between_starts("admit_month", "cohort_month").cast("int").alias("months_since"))
         .agg(rows().alias("active_patients")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_patients"))).over(
        Window.partitionBy("cohort_month"))
    return g.select("cohort_month", "months_since", size.alias("cohort_size"), "active_patients")


def demographic_cost_summary(fact_pat: DataFrame) -> DataFrame:
    g = fact_pat.groupBy("age_group", "gender").agg(
        rows().alias("encounters"), F.count_distinct("patient_id").alias("patients"),
        F.sum("total_cost").alias("_s"), F.count("total_cost").alias("_n"))
    return g.select("age_group", "gender", "encounters", "patients",
                    F.col("_s").cast("decimal(22,2)").alias("total_cost"),
                    exact_mean(F.col("_s"), F.col("_n"), 2, 12).alias("avg_cost"))


def zip_utilization(fact_pat: DataFrame) -> DataFrame:
    z = F.when(F.length("zip_code") >= 3, F.substring("zip_code", 1, 3))
    return (fact_pat.groupBy(z.alias("zip3"))
            .agg(F.count_distinct("patient_id").alias("patients"), rows().alias("encounters"),
                 F.sum("total_cost").cast("decimal(22,2)").alias("total_cost")))


def audit_sample_by_specialty(fact: DataFrame, per_group: int = 25, seed: int | None = None) -> DataFrame:
    """min(per_group, n) rows per specialty, chosen by a seeded hash of the
    event id, which gives every row of a group the same chance. Every call draws
    a seed of its own; pass one to draw the same sample again. The rank
    filter is planned as a group limit that also runs before the shuffle, so
    a large specialty sends at most ``per_group`` rows per map task."""
    seed = secrets.randbits(62) if seed is None else seed
    w = Window.partitionBy("specialty").orderBy(F.xxhash64("event_id", F.lit(seed)), "event_id")
    return (fact.select("event_id", "specialty", "patient_id", "admit_date", "total_cost")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_group).drop("_r"))


# --- readmission measures --------------------------------------------------

def readmission_flags(fact: DataFrame, stays: DataFrame, same_diagnosis: bool = False) -> DataFrame:
    """``fact`` with ``readmitted_30`` and ``readmitted_7``: whether the patient
    is admitted again 1 to 30 (7) days after the discharge. ``same_diagnosis``
    adds ``same_diagnosis_readmit``, which asks for an admission with the same
    code within 30 days. ``stays`` are all staged stays."""
    def days_until(*keys: str) -> DataFrame:
        found = next_admissions(stays, *keys)
        return found.select(*keys, "discharge_date", F.datediff("next", "discharge_date").alias("_days"))

    def within(days: int) -> F.Column:
        return F.coalesce(F.col("_days") <= days, F.lit(False))

    flagged = (fact.join(days_until("patient_id"), ["patient_id", "discharge_date"], "left")
               .withColumns({"readmitted_30": within(30), "readmitted_7": within(7)}).drop("_days"))
    if same_diagnosis:
        same = ["patient_id", "diagnosis_code"]
        flagged = (flagged.join(days_until(*same), [*same, "discharge_date"], "left")
                   .withColumn("same_diagnosis_readmit", within(30)).drop("_days"))
    return flagged


def _rates(flags: DataFrame, key, with_7: bool = True) -> DataFrame:
    aggs = [rows().alias("index_stays"), F.count_if("readmitted_30").alias("readmitted_30")]
    if with_7:
        aggs.append(F.count_if("readmitted_7").alias("readmitted_7"))
    keys = key if isinstance(key, list) else [key]
    g = flags.groupBy(*keys).agg(*aggs)
    g = g.withColumn("rate_30", (F.col("readmitted_30") / F.col("index_stays")).cast("double"))
    if with_7:
        g = g.withColumn("rate_7", (F.col("readmitted_7") / F.col("index_stays")).cast("double"))
    return g


def readmission_rate_by_age_group(flags: DataFrame) -> DataFrame:
    return _rates(flags, "age_group").select(
        "age_group", "index_stays", "readmitted_30", "readmitted_7", "rate_30", "rate_7")


def readmission_rate_by_month(flags: DataFrame) -> DataFrame:
    return _rates(flags, month_start("discharge_date").alias("discharge_month")).select(
        "discharge_month", "index_stays", "readmitted_30", "readmitted_7", "rate_30", "rate_7")


def readmission_rate_by_specialty(flags: DataFrame) -> DataFrame:
    return _rates(flags, "specialty").select(
        "specialty", "index_stays", "readmitted_30", "readmitted_7", "rate_30", "rate_7")


def readmission_rate_by_diagnosis(flags: DataFrame) -> DataFrame:
    g = flags.groupBy("diagnosis_code").agg(
        rows().alias("index_stays"), F.count_if("readmitted_30").alias("readmitted_30"),
        F.count_if("same_diagnosis_readmit").alias("same_diagnosis_readmits"))
    return g.select("diagnosis_code", "index_stays", "readmitted_30",
                    (F.col("readmitted_30") / F.col("index_stays")).cast("double").alias("rate_30"),
                    "same_diagnosis_readmits")


def readmission_rate_by_discharge_type(flags: DataFrame) -> DataFrame:
    return _rates(flags, "discharge_type", with_7=False).select(
        "discharge_type", "index_stays", "readmitted_30", "rate_30")


def readmission_next_admission(stays: DataFrame, window_days: int = 30) -> DataFrame:
    """Each discharge's next admission, kept when within ``window_days``. Of
    several admissions on that day, the one with the smallest event id."""
    following = next_admissions(stays, "patient_id", admission=F.struct("admit_date", "event_id", "diagnosis_code"))
    days = F.datediff("next.admit_date", "discharge_date")
    return stays.join(following, ["patient_id", "discharge_date"]).where(days <= window_days).select(
        "patient_id", F.col("event_id").alias("initial_event_id"),
        F.col("admit_date").alias("initial_admit_date"), F.col("discharge_date").alias("initial_discharge"),
        F.col("diagnosis_code").alias("initial_diagnosis"), F.col("next.event_id").alias("readmit_event_id"),
        F.col("next.admit_date").alias("readmit_date"), F.col("next.diagnosis_code").alias("readmit_diagnosis"),
        days.alias("days_to_readmit"), (days <= 30).alias("is_30_day_readmit"), (days <= 7).alias("is_7_day_readmit"))


def days_to_readmit_histogram(stays: DataFrame, window_days: int = 30) -> DataFrame:
    """Readmission pairs and their patients per day between discharge and
    readmission. Stays are counted per patient and day before days are paired,
    so a pair of days stands for all pairs of stays on them."""
    discharged = stays.where("discharge_date is not null").groupBy(
        "patient_id", F.col("discharge_date").alias("initial_discharge")).agg(rows().alias("_out"))
    admitted = stays.groupBy("patient_id", F.col("admit_date").alias("readmit_date")).agg(rows().alias("_in"))
    g = band_pairs(discharged, admitted, window_days=window_days, id_col="readmit_date").groupBy("days_to_readmit").agg(
        F.sum(F.col("_out") * F.col("_in")).alias("pairs"), F.count_distinct("patient_id").alias("patients"))
    days = stays.sparkSession.range(1, window_days + 1).select(F.col("id").cast("int").alias("days_to_readmit"))
    j = days.join(g, "days_to_readmit", "left").select(
        "days_to_readmit", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("patients", F.lit(0)).cast("long").alias("patients"))
    total = F.sum("pairs").over(Window.partitionBy(F.lit(1)))
    return j.withColumn("share", F.when(total > 0, F.col("pairs") / total).otherwise(F.lit(0.0))
                        .cast("double"))


def physician_performance(flagged: DataFrame) -> DataFrame:
    """Per-physician volume, cost, stay and readmission rate, from fact rows with
    readmission flags whose physician id is on the roster."""
    g = flagged.groupBy("physician_id", "physician_name", "specialty").agg(
        rows().alias("encounters"), F.count_distinct("patient_id").alias("patients"),
        F.sum("total_cost").alias("_s"), F.count("total_cost").alias("_n"),
        F.sum("length_of_stay").alias("_ls"), F.count("length_of_stay").alias("_ln"),
        F.count("discharge_date").alias("index_stays"), F.count_if("readmitted_30").alias("readmitted_30"))
    return g.select(
        "physician_id", "physician_name", "specialty", "encounters", "patients",
        F.col("_s").cast("decimal(18,2)").alias("total_cost"),
        exact_mean(F.col("_s"), F.col("_n"), 2, 12).alias("avg_cost"),
        exact_mean(F.col("_ls"), F.col("_ln"), 1, 7).alias("avg_length_of_stay"),
        "index_stays", "readmitted_30",
        F.when(F.col("index_stays") > 0, F.col("readmitted_30") / F.col("index_stays"))
        .cast("double").alias("readmit_rate_30"))


def physician_workload_monthly(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("physician_id", month_start("admit_date").alias("admit_month"))
            .agg(rows().alias("encounters"), F.count_distinct("patient_id").alias("patients"),
                 F.count_if("is_emergency").alias("emergency_encounters"),
                 F.count_if(F.col("discharge_date").isNull()).alias("open_stays")))


def frequent_flyers(fact: DataFrame, min_admissions: int = 4) -> DataFrame:
    return (fact.groupBy(F.year("admit_date").cast("int").alias("admit_year"), "patient_id")
            .agg(rows().alias("admissions"), F.count_if("is_emergency").alias("emergency_admissions"),
                 F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
                 F.sum("length_of_stay").cast("long").alias("total_days"))
            .where(F.col("admissions") >= min_admissions))


def overlapping_stays(fact: DataFrame) -> DataFrame:
    return overlap_pairs(fact.where(F.col("discharge_date").isNotNull())
                         .select("patient_id", "event_id", "admit_date", "discharge_date"))


def pivot_specialty_patients(fact: DataFrame, specialties=REPORTED_SPECIALTIES) -> DataFrame:
    """Distinct patients per month for each reported specialty, other and in
    total. Distinct (month, class, patient) rows first, then plain counts, so
    no multi-distinct expansion of the input is needed."""
    names = dict((v, c) for c, v in specialties)
    cls = F.lit("other")
    for v, c in reversed(list(names.items())):
        cls = F.when(F.col("specialty") == v, c).otherwise(cls)
    month = month_start("admit_date").alias("report_period")
    per_class = (fact.select(month, cls.alias("_cls"), "patient_id").distinct()
                 .groupBy("report_period")
                 .agg(*[F.count_if(F.col("_cls") == c).alias(c) for c, _ in specialties],
                      F.count_if(F.col("_cls") == "other").alias("other")))
    total = (fact.select(month, "patient_id").distinct().groupBy("report_period")
             .agg(rows().alias("total_patients")))
    return per_class.join(total, "report_period")


def pivot_specialty_dynamic(fact: DataFrame, measure: str = "encounters") -> DataFrame:
    """Encounters (or, with ``measure="patients"``, distinct patients) per
    month with one column per specialty value found in the data,
    zero-filled. The distinct values are found first; they are bounded by
    the roster's specialties, not by the data volume. Values that differ only
    in case get a number, in code-point order, since columns ignore case."""
    agg = rows() if measure == "encounters" else F.count_distinct("patient_id")
    values = sorted(r[0] for r in fact.where("specialty is not null").select("specialty").distinct().collect())
    taken, names = {"report_period"}, []
    for value in values:
        name, n = value, 1
        while name.lower() in taken:
            n += 1
            name = f"{value} ({n})"
        taken.add(name.lower())
        names.append(name)
    p = (fact.groupBy(month_start("admit_date").alias("report_period"))
         .pivot("specialty", values).agg(agg))
    return p.toDF("report_period", *names).na.fill(0)


def readmission_rate_by_admission_type(flags: DataFrame) -> DataFrame:
    """30- and 7-day readmission rates per admission type of the initial stay,
    to compare emergency and planned admissions."""
    return _rates(flags, "admission_type").select(
        "admission_type", "index_stays", "readmitted_30", "readmitted_7", "rate_30", "rate_7")


def physician_readmission_monthly(flags: DataFrame) -> DataFrame:
    """Per physician id (NULL and unknown ids kept) and discharge month: index
    stays, 30-day readmissions and their rate, to follow the physician
    measure over time."""
    return (_rates(flags, ["physician_id", month_start("discharge_date").alias("discharge_month")],
                   with_7=False)
            .select("physician_id", "discharge_month", "index_stays", "readmitted_30", "rate_30"))


def specialty_counts_normalized(fact: DataFrame) -> DataFrame:
    """Encounters per month and reported specialty, ignoring case and white
    space around the specialty's name, so roster variants count under it."""
    name = F.lower(F.regexp_replace("specialty", r"(?U)^\s+|\s+$", ""))
    return specialty_counts(fact.withColumn("specialty", name), specialties=[
        (column, value.lower()) for column, value in REPORTED_SPECIALTIES]).drop("load_timestamp")


# --- case mix ------------------------------------------------------------------

def cost_summary_by_diagnosis_monthly(stays: DataFrame) -> DataFrame:
    """Costed encounters per admission month and standard diagnosis code, with
    exact totals and means, for case-mix costing."""
    days = day_diff("admit_date", "discharge_date")
    return (stays.where("total_cost is not null")
            .groupBy(month_start("admit_date").alias("summary_period"), "diagnosis_code")
            .agg(rows().alias("encounter_count"), F.sum("total_cost").alias("_s"),
                 F.min("total_cost").alias("min_cost"), F.max("total_cost").alias("max_cost"),
                 F.sum(days).alias("_ls"), F.count(days).alias("_ln"))
            .select("summary_period", "diagnosis_code", "encounter_count",
                    F.col("_s").cast("decimal(22,2)").alias("total_cost"),
                    exact_mean(F.col("_s"), F.col("encounter_count"), 2, 12).alias("avg_cost"),
                    "min_cost", "max_cost",
                    exact_mean(F.col("_ls"), F.col("_ln"), 1, 9).alias("avg_length_of_stay")))


def cost_completion_monthly(raw: DataFrame) -> DataFrame:
    """What was known of each admission month's encounters and cost at the end of
    every month in which the feed delivered something, to judge how complete
    recent months are.

    Each encounter's newest version of a month counts from that month until the
    next one that changes it. These changes are summed per month and carried
    forward, so rows grow with versions, not with versions times months."""
    versions = raw.select(
        "event_id", "updated_at", F.trunc("updated_at", "month").alias("known_month"), acceptable().alias("_ok"),
        F.trunc(parse_iso_date("admit_date"), "month").alias("admit_month"), "total_cost").where("updated_at is not null")
    # at most one per calendar month
    known = sorted(r[0] for r in versions.select("known_month").distinct().collect())
    if not known:
        known = [dt.date(1970, 1, 1)]
    newest = versions.groupBy("event_id", "known_month").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in ("_ok", "admit_month", "total_cost")])
    until = F.lead("known_month").over(Window.partitionBy("event_id").orderBy("known_month"))
    moves = newest.withColumn("_until", until).where("_ok").select(
        "admit_month", "total_cost", F.inline(F.array(
            F.struct(F.col("known_month"), F.lit(1).alias("_sign")),
            F.struct(F.col("_until").alias("known_month"), F.lit(-1).alias("_sign")))))
    changes = moves.where("known_month is not null").groupBy("admit_month", "known_month").agg(
        F.sum("_sign").alias("_n"), F.sum(F.when(F.col("total_cost").isNotNull(), F.col("_sign"))).alias("_costed"),
        F.sum(F.col("total_cost") * F.col("_sign")).alias("_cost"))
    every = changes.select("admit_month").distinct().select(
        "admit_month", F.explode(F.array(*[F.lit(m) for m in known])).alias("known_month"))
    so_far = Window.partitionBy("admit_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    cost = F.when(F.sum("_costed").over(so_far) > 0, F.sum("_cost").over(so_far)).cast("decimal(22,2)")
    table = every.join(changes, ["admit_month", "known_month"], "left").select(
        "admit_month", "known_month", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("encounters"),
        cost.alias("known_cost"))
    final = F.max(F.when(F.col("known_month") == known[-1], F.col("known_cost"))).over(Window.partitionBy("admit_month"))
    return (table.withColumn("_final", final).where("encounters > 0")
            .withColumn("completion", F.when(F.col("_final") != 0, F.col("known_cost").cast("double")
                                             / F.col("_final").cast("double"))).drop("_final"))


def diagnosis_comorbidity_pairs(stays: DataFrame) -> DataFrame:
    """Pairs of diagnoses that patients have both of, with their lift: how much
    more often than if the two were independent. A patient counts once for a
    diagnosis, so a patient's pairs are bounded by the codes, not by the stays."""
    had = stays.where("diagnosis_code is not null").select("patient_id", "diagnosis_code").distinct()
    each = had.groupBy("diagnosis_code").agg(rows().alias("patients"))
    everyone = had.select(F.count_distinct("patient_id")).scalar()
    side = lambda df, s: df.withColumnsRenamed({"diagnosis_code": f"diagnosis_{s}", "patients": f"patients_{s}"})
    both = (side(had, "a").join(side(had, "b"), "patient_id").where("diagnosis_a < diagnosis_b")
            .groupBy("diagnosis_a", "diagnosis_b").agg(rows().alias("patients_both")))
    return both.join(side(each, "a"), "diagnosis_a").join(side(each, "b"), "diagnosis_b").select(
        "diagnosis_a", "diagnosis_b", "patients_both", "patients_a", "patients_b",
        (F.col("patients_both").cast("double") * everyone
         / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"))


def readmission_excess_by_physician(flagged: DataFrame) -> DataFrame:
    """Each physician's 30-day readmissions next to the number expected from
    the rates of their stays' risk groups: age group, admission type and the
    first character of the diagnosis."""
    risk = ["age_group", "admission_type", "_chapter"]
    counts = [F.sum("index_stays").alias("index_stays"), F.sum("readmitted_30").alias("readmitted_30")]
    mix = materialize(flagged.withColumn("_chapter", F.coalesce(F.substring("diagnosis_code", 1, 1), F.lit("")))
                      .groupBy("physician_id", "physician_name", *risk)
                      .agg(rows().alias("index_stays"), F.count_if("readmitted_30").alias("readmitted_30")), "case-mix")
    rates = mix.groupBy(*risk).agg(*counts).select(*risk, (F.col("readmitted_30") / F.col("index_stays")).alias("_rate"))
    g = mix.join(rates, risk).groupBy("physician_id", "physician_name").agg(
        *counts, F.sum(F.col("_rate") * F.col("index_stays")).alias("expected_30"))
    return g.withColumn("excess_ratio", F.when(F.col("expected_30") != 0, F.col("readmitted_30") / F.col("expected_30")))


def changed_encounters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Encounters that two versions of the fact table hold differently, with their
    costs. Only id ranges whose checksums differ are compared row by row."""
    found = differences(before, after, ("event_id",), ("load_timestamp",),
                        F.floor(F.col("event_id") / 10_000) % 1_000_000)
    return found.select("event_id", "change", "changed_columns", F.col("before.total_cost").alias("cost_before"),
                        F.col("after.total_cost").alias("cost_after"))
