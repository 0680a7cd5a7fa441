"""Runnable jobs over a folder of source tables.

Every function here takes ``(spark, root)``, where ``root`` holds the source
tables as ``<name>.parquet``, and returns a DataFrame. They compose the
builders in ``encounters``, ``marts`` and ``reports``; jobs that publish
tables write them under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions import timestamp_literal
from carepath.operators import checks, staging, suggest
from carepath.operators.codes import normalize_columns
from carepath.operators.joins import broadcast_if_small
from carepath.operators.sketches import heavy_hitters
from carepath.plans import analysis, catalog, deliveries, export, loads, marts, registers, reports, upkeep
from carepath.plans.encounters import FACT_COLUMNS, medical_encounters, staged_columns
from carepath.plans.upkeep import EncounterState
from carepath.sources import materialize, read_source, read_sources, run_dir
from carepath.sources.store import Release, TableStore
from carepath.sources.tables import source_path
from carepath.streaming import feed

LOOKUPS = ["physicians", "patients", "admission_types", "discharge_types"]


# --- shared inputs ---------------------------------------------------------

def raw_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "medical_events")


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_events(raw_feed(spark, root))


def fact_table(spark: SparkSession, root: str, *columns: str, keep: tuple[str, ...] = (),
               staged: DataFrame | None = None) -> DataFrame:
    """The encounter fact table, or only ``columns`` of it."""
    src = read_sources(spark, root, LOOKUPS)
    if staged is None:
        staged = staging.stage_events(raw_feed(spark, root), staged_columns([*(columns or FACT_COLUMNS), *keep]))
    return medical_encounters(staged, src["physicians"], src["patients"], src["admission_types"],
                              src["discharge_types"], keep=keep, columns=columns or FACT_COLUMNS)


def stays(spark: SparkSession, root: str) -> DataFrame:
    """What finding readmission pairs needs of the staged events. They are written,
    since that reads them several times."""
    columns = ["patient_id", "admit_date", "discharge_date", "diagnosis_code"]
    return materialize(staging.stage_events(raw_feed(spark, root), set(columns)).select("event_id", *columns), "stays")


def staged_with_standard_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return normalize_columns(staged_events(spark, root), read_source(spark, root, "code_map"),
                             {"diagnosis_code": "diagnosis"})


# --- staging and quality ---------------------------------------------------

def events_staging(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each encounter with typed dates, quarantine excluded."""
    return staged_events(spark, root)


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedup_events(raw_feed(spark, root))


def flag_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    return staging.flag_invalid_dates(raw_feed(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return staging.quarantine_summary(raw_feed(spark, root))


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    newest = staging.dedup_events(raw_feed(spark, root))
    return normalize_columns(newest, read_source(spark, root, "code_map")).select(
        "event_id", "diagnosis_code", "department")


def unmapped_code_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The nearest standard values for codes that the code map does not know."""
    codes, spellings = suggest.unmapped_codes(staging.dedup_events(raw_feed(spark, root)), read_source(
        spark, root, "code_map"), {"diagnosis_code": "diagnosis", "department": "department"})
    return suggest.nearest_spellings(codes, spellings)


def source_load_verification(spark: SparkSession, root: str) -> DataFrame:
    return checks.row_counts(read_sources(spark, root))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.primary_key_check(read_sources(spark, root))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.not_null_check(read_sources(spark, root))


def length_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.length_check(read_sources(spark, root))


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_keys_report(staged_events(spark, root), read_sources(spark, root, LOOKUPS))


def event_corrections_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.event_corrections_summary(raw_feed(spark, root))


def late_arrivals_monthly(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_arrivals_monthly(staged_events(spark, root))


# --- fact table and core marts ---------------------------------------------

def encounters(spark: SparkSession, root: str) -> DataFrame:
    """The encounter fact table built from the sources."""
    return fact_table(spark, root)


def cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.cost_summary(fact_table(spark, root))


def first_visits(spark: SparkSession, root: str) -> DataFrame:
    return marts.first_visits(fact_table(spark, root))


def readmissions(spark: SparkSession, root: str) -> DataFrame:
    return marts.readmissions(stays(spark, root))


def readmissions_3_day(spark: SparkSession, root: str) -> DataFrame:
    return marts.readmissions(stays(spark, root), window_days=3)


def specialty_counts(spark: SparkSession, root: str) -> DataFrame:
    return marts.specialty_counts(fact_table(spark, root, "specialty", "admit_date"))


def specialty_counts_normalized(spark: SparkSession, root: str) -> DataFrame:
    """The monthly specialty crosstab without regard to case and outer spaces."""
    return reports.specialty_counts_normalized(fact_table(spark, root, "specialty", "admit_date"))


# --- reports ---------------------------------------------------------------

def department_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    staged = normalize_columns(staged_events(spark, root), read_source(spark, root, "code_map"),
                               {"department": "department"})
    return reports.department_monthly_cost(staged)


def top_costly_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_costly_diagnoses(staged_with_standard_diagnosis(spark, root))


def top_diagnoses_approx(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(staged_with_standard_diagnosis(spark, root), "diagnosis_code").select(
        F.col("value").alias("diagnosis_code"), "estimated_count")


def length_of_stay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.length_of_stay_histogram(fact_table(
        spark, root, "admission_type", "length_of_stay"))


def cost_rolling_3_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_rolling_3_month(fact_table(
        spark, root, "specialty", "admit_date", "total_cost"))


def cost_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_month_over_month(fact_table(
        spark, root, "admission_type", "admit_date", "total_cost"))


def cost_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_outliers(fact_table(
        spark, root, "event_id", "admission_type", "total_cost"))


def long_stay_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.long_stay_outliers(fact_table(
        spark, root, "event_id", "patient_id", "specialty", "length_of_stay"))


def cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_rollup(fact_table(
        spark, root, "admit_date", "admission_type", "specialty", "total_cost"))


def discharge_disposition_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.discharge_disposition_monthly(fact_table(
        spark, root, "discharge_date", "discharge_type", "length_of_stay"))


def emergency_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.emergency_share_monthly(fact_table(spark, root, "admit_date", "is_emergency"))


def age_group_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_group_monthly(fact_table(
        spark, root, "admit_date", "age_group", "patient_id", "total_cost"))


def weekday_admissions(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_admissions(fact_table(spark, root, "admission_type", "admit_date"))


def open_stays_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_stays_snapshot(fact_table(
        spark, root, "event_id", "patient_id", "specialty", "admission_type", "admit_date", "discharge_date", "total_cost"))


def patient_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_utilization(fact_table(
        spark, root, "patient_id", "admit_date", "discharge_date", "total_cost", "length_of_stay", "is_emergency"))


def distinct_patients_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_patients_monthly(fact_table(spark, root, "patient_id", "admit_date"))


def distinct_patients_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_patients_monthly_approx(fact_table(spark, root, "patient_id", "admit_date"))


def los_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.los_quantiles_approx(fact_table(spark, root, "specialty", "length_of_stay"))


def cost_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_quantiles_approx(fact_table(spark, root, "admission_type", "total_cost"))


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_census(fact_table(spark, root, "admit_date", "discharge_date"))


def new_patients_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_patients_monthly(fact_table(spark, root, "patient_id", "admit_date"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(fact_table(spark, root, "patient_id", "admit_date"))


def demographic_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.demographic_cost_summary(fact_table(
        spark, root, "age_group", "gender", "patient_id", "total_cost"))


def zip_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.zip_utilization(fact_table(
        spark, root, "patient_id", "total_cost", "zip_code"))


def audit_sample_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.audit_sample_by_specialty(fact_table(
        spark, root, "event_id", "specialty", "patient_id", "admit_date", "total_cost"))


def pivot_specialty_patients(spark: SparkSession, root: str) -> DataFrame:
    return reports.pivot_specialty_patients(fact_table(
        spark, root, "specialty", "admit_date", "patient_id"))


def pivot_specialty_dynamic(spark: SparkSession, root: str) -> DataFrame:
    return reports.pivot_specialty_dynamic(fact_table(spark, root, "specialty", "admit_date"))


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    return reports.overlapping_stays(fact_table(
        spark, root, "patient_id", "event_id", "admit_date", "discharge_date"))


def physician_workload_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.physician_workload_monthly(fact_table(
        spark, root, "physician_id", "admit_date", "patient_id", "is_emergency", "discharge_date"))


def frequent_flyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.frequent_flyers(fact_table(
        spark, root, "admit_date", "patient_id", "is_emergency", "total_cost", "length_of_stay"))


# --- readmission measures --------------------------------------------------

def _index_stays(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Discharged stays with readmission flags and some fact columns."""
    staged = staged_events(spark, root)
    fact = fact_table(spark, root, "patient_id", "discharge_date", *columns, staged=staged)
    return reports.readmission_flags(fact.where("discharge_date is not null"), staged)


def readmission_rate_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_by_age_group(_index_stays(spark, root, "age_group"))


def readmission_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_by_month(_index_stays(spark, root))


def readmission_rate_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_by_specialty(_index_stays(spark, root, "specialty"))


def readmission_rate_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    stays = staged_with_standard_diagnosis(spark, root)
    return reports.readmission_rate_by_diagnosis(reports.readmission_flags(
        stays.where("discharge_date is not null"), stays, same_diagnosis=True))


def readmission_rate_by_discharge_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_by_discharge_type(_index_stays(spark, root, "discharge_type"))


def readmission_next_admission(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_next_admission(staged_events(spark, root))


def days_to_readmit_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_to_readmit_histogram(staged_events(spark, root))


def physician_performance(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_events(spark, root)
    fact = fact_table(spark, root, "patient_id", "physician_id", "physician_name", "specialty", "discharge_date",
                      "length_of_stay", "total_cost", staged=staged)
    roster, _ = broadcast_if_small(read_source(spark, root, "physicians").select("physician_id"))
    return reports.physician_performance(
        reports.readmission_flags(fact.join(roster, "physician_id", "left_semi"), staged))


# --- loads that publish tables ---------------------------------------------

def _store(spark: SparkSession, label: str, target: str | None = None) -> TableStore:
    return TableStore(spark, target or run_dir(spark, label))


def events_staging_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stage the feed: staged events and quarantined versions are written, checked
    and published under ``target``; returns the published staged events."""
    release = Release(_store(spark, "staging", target))
    loads.load_staging(release, raw_feed(spark, root))
    release.publish()
    return release.read("staged_events")


def _load_through_fact(spark: SparkSession, root: str, label: str, load_mart=None,
                       target: str | None = None) -> Release:
    """Publish staging, the fact table and the mart that ``load_mart`` builds."""
    release = Release(_store(spark, label, target))
    run_ts = dt.datetime.now().replace(microsecond=0)
    loads.load_staging(release, raw_feed(spark, root))
    loads.load_encounters(release, read_sources(spark, root, LOOKUPS), run_ts)
    if load_mart:
        load_mart(release, run_ts)
    release.publish()
    return release


def medical_encounters_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load_through_fact(spark, root, "encounters", target=target).read("medical_encounters").select(*FACT_COLUMNS)


def cost_summary_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load_through_fact(spark, root, "cost_summary", loads.load_cost_summary, target).read("cost_summary")


def first_visits_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load_through_fact(spark, root, "first_visits", loads.load_first_visits, target).read("first_visits")


def readmissions_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _load_through_fact(spark, root, "readmissions", loads.load_readmissions, target).read(
        "readmission_analysis")


def specialty_counts_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    release = _load_through_fact(spark, root, "specialty_counts", loads.load_specialty_counts, target)
    return loads.read_specialty_counts(release.store)


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily batch: rebuild every table in order, publish them together under
    ``target`` and report their rows. Pass the same folder every day; without one,
    the tables go to a new folder under the checkpoint folder."""
    rows = loads.full_refresh(spark, root, _store(spark, "refresh", target))
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count bigint")


def reporting_catalog_publish(spark: SparkSession, root: str, target: str | None = None,
                              source_schema: str = "source", analytics_schema: str = "analytics") -> DataFrame:
    """Refresh the reporting tables under ``target`` and publish them, with the
    sources, under names that can be queried; returns their data dictionary."""
    store = _store(spark, "catalog", target)
    loads.full_refresh(spark, root, store)
    return catalog.publish_names(store, root, source_schema, analytics_schema)


def source_deliveries_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the feed's deliveries to the source table stored under ``target``
    that are not in it yet; returns what became of every delivery."""
    return deliveries.append_deliveries(_store(spark, "deliveries", target), raw_feed(spark, root))


def specialty_counts_period_reload(spark: SparkSession, root: str, stored_before: dt.datetime | None = None,
                                   periods: list[dt.date] | None = None) -> DataFrame:
    """Store the specialty counts as built from feed versions before
    ``stored_before``, then reload ``periods`` (default 2024-01 .. 2024-06)
    from the whole feed, leaving every other stored month untouched."""
    stored_before = stored_before or dt.datetime(2024, 7, 1)
    periods = periods or [dt.date(2024, m, 1) for m in range(1, 7)]
    ts = dt.datetime.now().replace(microsecond=0)
    early = raw_feed(spark, root).where(F.col("updated_at") < timestamp_literal(stored_before))
    release = Release(_store(spark, "period_reload"))
    loads.load_specialty_counts(release, ts, fact_table(spark, root, staged=staging.stage_events(early)))
    release.publish()
    loads.reload_specialty_counts(release.store, ts, fact_table(spark, root), periods)
    return loads.read_specialty_counts(release.store)


def _since(rows: DataFrame, moment: str | dt.datetime, before: bool = False) -> DataFrame:
    """Feed rows from a moment on, or those before it."""
    moment = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    at = timestamp_literal(moment)
    return rows.where(F.col("updated_at") < at if before else F.col("updated_at") >= at)


def _merge_since_watermark(state: EncounterState, raw: DataFrame) -> None:
    """Take in feed rows from the stored watermark on, and store the new one. A
    rerun changes nothing: rows at the watermark are not newer than those held."""
    new = _since(raw, state.tag())
    newest = new.agg(F.max("updated_at")).first()[0]
    state.apply(new, newest.isoformat() if newest else state.tag())


def _state_as_of(spark: SparkSession, root: str, label: str, watermark: dt.datetime, target: str | None,
                 kept: tuple[str, ...]) -> EncounterState:
    """The state stored under ``target``, or built from the feed before ``watermark``."""
    state = EncounterState(_store(spark, label, target), read_sources(spark, root, LOOKUPS), kept)
    if state.tag() is None:
        state.apply(_since(raw_feed(spark, root), watermark, before=True), watermark.isoformat())
    return state


def encounters_incremental_merge(spark: SparkSession, root: str, watermark: dt.datetime = dt.datetime(2024, 7, 1),
                                 target: str | None = None) -> DataFrame:
    """Bring the fact table stored under ``target`` up to date with the feed
    versions since its watermark. Without a stored one, it is first built from the
    versions before ``watermark``."""
    state = _state_as_of(spark, root, "merge", watermark, target, ())
    _merge_since_watermark(state, raw_feed(spark, root))
    return state.fact().select(*FACT_COLUMNS)


def marts_incremental_refresh(spark: SparkSession, root: str, watermark: dt.datetime = dt.datetime(2024, 7, 1),
                              target: str | None = None) -> DataFrame:
    """Bring the four marts stored under ``target`` up to date in the same way, and
    report how many rows of each were added, removed and changed."""
    state = _state_as_of(spark, root, "marts", watermark, target, tuple(upkeep.MARTS))
    before = {name: state.mart(name) for name in upkeep.MARTS}
    _merge_since_watermark(state, raw_feed(spark, root))
    return upkeep.refresh_counts(before, {name: state.mart(name) for name in upkeep.MARTS})


def encounters_refresh_compare(spark: SparkSession, root: str, before: str | None = None, after: str | None = None,
                               stored_before: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Encounters that differ between two stored versions of the fact table, given
    as folders. Without them, the fact table of the feed before ``stored_before``
    is compared with that of the whole feed."""
    store = _store(spark, "compare")
    if before is None:
        early = staging.stage_events(_since(raw_feed(spark, root), stored_before, before=True))
        before = store.write_version("medical_encounters", fact_table(spark, root, staged=early))[1]
    if after is None:
        after = store.write_version("medical_encounters", fact_table(spark, root))[1]
    return reports.changed_encounters(spark.read.parquet(before), spark.read.parquet(after))


def encounters_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    return export.export_by_month(fact_table(spark, root), f"{run_dir(spark, 'export')}/encounters")


# --- streaming loads ---------------------------------------------------------

def _stream(spark: SparkSession, root: str, label: str, target: str | None, *kept: str) -> EncounterState:
    """Process what is new in the feed. State and progress are kept under
    ``target``; the next run with the same folder goes on from there."""
    store = _store(spark, label, target)
    handler = feed.EncounterStreamState(store, read_sources(spark, root, LOOKUPS), kept)
    feed.run_stream(spark, source_path(root, "medical_events"), handler, f"{store.root}/_checkpoint")
    return handler


def encounters_stream_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The fact table kept current from the feed read as a stream."""
    return _stream(spark, root, "stream_encounters", target).fact().select(*FACT_COLUMNS)


def specialty_counts_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _stream(spark, root, "stream_counts", target, "specialty_counts").mart("specialty_counts").drop("load_timestamp")


def readmissions_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return _stream(spark, root, "stream_pairs", target, "readmission_analysis").mart("readmission_analysis").drop(
        "readmission_id", "load_timestamp")


def quality_stream_monitor(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    store = _store(spark, "stream_quality", target)
    handler = feed.QualityMonitorState(spark, store)
    feed.run_stream(spark, source_path(root, "medical_events"), handler, f"{store.root}/_checkpoint")
    return handler.result()


# --- linkage, episodes and models -------------------------------------------

def patient_linkage(spark: SparkSession, root: str) -> DataFrame:
    from carepath.operators.linkage import patient_linkage as link
    return link(read_source(spark, root, "patients"))


def care_episodes(spark: SparkSession, root: str) -> DataFrame:
    from carepath.operators.episodes import care_episodes as episodes
    return episodes(fact_table(
        spark, root, "event_id", "patient_id", "admit_date", "discharge_date"))


def cost_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    from carepath.plans.models import cost_estimates
    return cost_estimates(fact_table(
        spark, root, "event_id", "admission_type", "specialty", "age_group", "total_cost", "length_of_stay", "discharge_date"))


def readmission_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from carepath.plans.models import readmission_risk
    return readmission_risk(_index_stays(
        spark, root, "event_id", "admit_date", "age_group", "specialty", "admission_type", "discharge_type",
        "length_of_stay", "is_emergency"))


def monthly_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    from carepath.plans.models import monthly_volume_forecast as forecast
    return forecast(fact_table(spark, root, "specialty", "admit_date"))


def readmission_rate_by_admission_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.readmission_rate_by_admission_type(_index_stays(spark, root, "admission_type"))


def physician_readmission_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.physician_readmission_monthly(_index_stays(spark, root, "physician_id"))


# --- case mix and registers ----------------------------------------------------

def cost_summary_by_diagnosis_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_summary_by_diagnosis_monthly(staged_with_standard_diagnosis(spark, root))


def cost_completion_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_completion_monthly(raw_feed(spark, root))


def diagnosis_comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_comorbidity_pairs(staged_with_standard_diagnosis(spark, root))


def readmission_excess_by_physician(spark: SparkSession, root: str) -> DataFrame:
    staged = staged_with_standard_diagnosis(spark, root)
    fact = fact_table(spark, root, "patient_id", "discharge_date", "physician_id", "physician_name", "age_group",
                      "admission_type", keep=("diagnosis_code",), staged=staged)
    return reports.readmission_excess_by_physician(
        reports.readmission_flags(fact.where("discharge_date is not null"), staged))


def encounter_attribution_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the specialty and department of every encounter on its admission day."""
    store = _store(spark, "attribution", target)
    registers.publish_all(store, {"encounter_attribution": analysis.attribute_to_posts(
        staged_events(spark, root), read_source(spark, root, "physician_history"))})
    return store.read("encounter_attribution")


def cost_accrual_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analysis.cost_accrual_monthly(fact_table(
        spark, root, "specialty", "admit_date", "discharge_date", "total_cost"))


def readmissions_across_registrations(spark: SparkSession, root: str) -> DataFrame:
    return analysis.readmissions_across_registrations(
        fact_table(spark, root, "event_id", "patient_id", "admit_date", "discharge_date"), patient_linkage(spark, root))


def time_to_readmission_curve(spark: SparkSession, root: str) -> DataFrame:
    return analysis.time_to_readmission_curve(fact_table(
        spark, root, "patient_id", "admission_type", "admit_date", "discharge_date"))


def diagnosis_chapter_rollup(spark: SparkSession, root: str) -> DataFrame:
    fact = fact_table(spark, root, "patient_id", "total_cost", "length_of_stay", keep=("diagnosis_code",),
                      staged=staged_with_standard_diagnosis(spark, root))
    return analysis.diagnosis_chapter_rollup(fact, read_source(spark, root, "diagnosis_titles"))


def encounter_history_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish every version of every encounter under ``target`` (default: a new
    folder under the checkpoint folder)."""
    store = _store(spark, "history", target)
    registers.publish_all(store, {"encounter_history": registers.encounter_history(raw_feed(spark, root))})
    return store.read("encounter_history")


def patient_master_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish one record per person, and the person of every patient id."""
    from carepath.sources import materialize
    store = _store(spark, "patient_master", target)
    persons = materialize(patient_linkage(spark, root).select("patient_id", "person_id"), "persons")
    registers.publish_all(store, {
        "patient_master": registers.patient_master(read_source(spark, root, "patients"), persons),
        "patient_crosswalk": persons})
    return store.read("patient_master")


def research_extract_deidentified(spark: SparkSession, root: str, secret: bytes | None = None,
                                  target: str | None = None) -> DataFrame:
    """Publish encounters for researchers. Pass the same ``secret`` again to get
    the same patient keys."""
    store = _store(spark, "research", target)
    fact = fact_table(spark, root, "event_id", "patient_id", "admit_date", "patient_age", "gender", "specialty",
                      "admission_type", "discharge_type", "length_of_stay", "total_cost", keep=("diagnosis_code",),
                      staged=staged_with_standard_diagnosis(spark, root))
    registers.publish_all(store, {"research_extract": registers.research_extract(fact, secret)})
    return store.read("research_extract")


def source_tables_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the source tables without rows that break their schema."""
    return registers.load_sources(_store(spark, "sources", target), read_sources(spark, root))


# --- building blocks as queries ------------------------------------------------

def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed under its declared schema."""
    return raw_feed(spark, root)


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Per feed column, stored values that do not fit the declared type or
    length and would fail a typed load. The file is read with its own types."""
    from carepath.schemas import MEDICAL_EVENTS
    from carepath.sources.writes import type_violations
    return type_violations(spark.read.parquet(source_path(root, "medical_events")), MEDICAL_EVENTS)


def visit_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each encounter numbered within its patient by (admit_date, event_id),
    from the bucketed prior-stay scan rather than one window per patient."""
    from pyspark.sql import functions as F

    from carepath.operators.episodes import prior_stay_values
    stays = fact_table(spark, root, "event_id", "patient_id", "admit_date", "discharge_date")
    return prior_stay_values(stays).select(
        "event_id", "patient_id", "admit_date", (F.col("prior_stays") + 1).cast("int").alias("visit_rank"))
