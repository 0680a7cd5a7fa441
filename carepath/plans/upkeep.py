"""Keeping the fact table and its marts current without a full reload.

The state holds one row per encounter seen: its newest version, with the fact row
when that version stages. Feed rows older than or equal to the held version change
nothing. The state is stored in parts, each a range of encounter ids; an update
reads and rewrites only parts with newer versions and leaves the files of the others.

Marts are updated from the fact rows that went and those that came. Counts and sums
take the difference. An extreme cost that went is looked up again for its group, and a
first visit for patients with a change up to it. Readmission pairs are derived again for
the encounters that changed. Batch
merges and streams share this code, so they agree with a full reload whatever the
batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators import staging
from carepath.operators.compare import differences
from carepath.operators.membership import likely_members, with_likely_member
from carepath.plans import marts
from carepath.plans.encounters import bring_together, medical_encounters, run_timestamp
from carepath.schemas import COST_SUMMARY, FIRST_VISITS, MEDICAL_ENCOUNTERS, READMISSIONS, SPECIALTY_COUNTS
from carepath.sources import materialize
from carepath.sources.store import Release, TableStore

ENCOUNTERS, COST_GROUPS = "encounters", "cost_groups"
MARTS = {t.name: t for t in (COST_SUMMARY, FIRST_VISITS, READMISSIONS, SPECIALTY_COUNTS)}
FACT_STATE_COLUMNS = [*MEDICAL_ENCOUNTERS.columns, "diagnosis_code"]
STATE_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in MEDICAL_ENCOUNTERS.schema.fields]
                         + ["diagnosis_code string", "updated_at timestamp_ntz", "staged boolean"])
#: Encounter ids in one part of the state.
SPAN = 1_000_000
#: Files in one part. A task sorts its rows by part before it writes them, and rows of a
#: quarter of a part fit in memory.
FILES = 4
GROUP = ["summary_period", "admission_type", "specialty"]
COUNTS = SPECIALTY_COUNTS.columns[1:-1]


def _signed(came: DataFrame, went: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """What groups gained, less what they lost."""
    less = went.select(*keys, *[(-F.col(c)).alias(c) for c in sums])
    return came.select(*keys, *sums).unionByName(less)


class EncounterState:
    """The fact table kept in ``store`` with the named ``marts``."""

    def __init__(self, store: TableStore, lookups: dict[str, DataFrame], kept: tuple[str, ...] = tuple(MARTS),
                 span: int = SPAN):
        self.store, self.lookups, self.kept, self.span = store, lookups, kept, span

    def tag(self) -> str | None:
        """The tag of the last update."""
        top = self.store.latest(ENCOUNTERS)
        return top["tag"] if top else None

    def fact(self, parts: list[int] | None = None) -> DataFrame:
        """The fact rows with their diagnosis code."""
        return self.store.read_parts(ENCOUNTERS, STATE_SCHEMA, parts).where("staged").select(*FACT_STATE_COLUMNS)

    def mart(self, name: str) -> DataFrame:
        if self.store.exists(name):
            return self.store.read(name)
        schema = marts.COST_GROUPS_SCHEMA if name == COST_GROUPS else MARTS[name].schema
        return self.store.spark.createDataFrame([], schema)

    # one update ----------------------------------------------------------
    def _newer(self, feed: DataFrame, run_ts: dt.datetime | None, parts: int | None = None) -> DataFrame:
        """State rows of the encounters that ``feed`` has newer versions of. When ``parts``
        are given, their number, those of one file are in one partition."""
        together, tasks = (None, None) if parts is None else (self._file(), parts * FILES)
        newest = staging.newest_typed(feed)
        held = self.store.read_parts(ENCOUNTERS, STATE_SCHEMA, self._parts(feed)).select("event_id", F.col("updated_at").alias("_held"))
        newer = newest.join(held, "event_id", "left").where("_held is null or updated_at > _held").drop("_held")
        fact = medical_encounters(newer.where("accepted"), self.lookups["physicians"],
                                  self.lookups["patients"], self.lookups["admission_types"],
                                  self.lookups["discharge_types"], run_ts=run_ts, keep=("diagnosis_code", "updated_at"),
                                  together=together, tasks=tasks)
        kept_out = newer.where("not accepted").select("event_id", "updated_at", F.lit(False).alias("staged"))
        if together is not None:
            kept_out = kept_out.repartition(together)  # few and narrow
        return fact.withColumn("staged", F.lit(True)).unionByName(kept_out, allowMissingColumns=True)

    def _part(self):
        return F.floor(F.col("event_id") / self.span).alias("part")

    def _file(self):
        return F.floor(F.col("event_id") / (self.span / FILES))

    def _parts(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self._part()).distinct().collect()]

    def apply(self, feed: DataFrame, tag: str | None = None, run_ts: dt.datetime | None = None) -> int:
        """Take in the rows of ``feed`` and publish the new state under ``tag``.
        Returns the number of encounters that changed."""
        release = Release(self.store)
        if self.store.exists(ENCOUNTERS):
            newer = materialize(self._newer(feed, run_ts), "newer")
            parts = self._parts(newer)
            if parts:
                held = self.store.read_parts(ENCOUNTERS, STATE_SCHEMA, parts)
                release.write_parts(ENCOUNTERS, self._merged(held, newer, len(parts)), parts)
                if self.kept:
                    went = materialize(likely_members(held.where("staged"), "event_id", newer.select("event_id")).join(
                        newer.select("event_id"), "event_id", "left_semi"), "went")
                    self._update_marts(release, went, newer.where("staged"), run_ts)
        else:  # nothing to merge with, so the new rows are written once, as parts
            parts = self._parts(feed)
            if parts:
                newer = self._newer(feed, run_ts, len(parts))
                release.write_parts(ENCOUNTERS, newer.select("*", self._part()), parts)
            newer = release.read_parts(ENCOUNTERS, STATE_SCHEMA)
            if parts and self.kept:
                self._update_marts(release, None, newer.where("staged"), run_ts)
        changed = newer.count()
        release.rows[ENCOUNTERS] = changed
        release.publish(tag)
        return changed

    def _merged(self, held: DataFrame, newer: DataFrame, parts: int) -> DataFrame:
        """``held`` with the ``newer`` rows in place of their older versions. Most held
        rows have no newer version and go from their part to the new one unshuffled."""
        marked = with_likely_member(held.select("*", self._part()), "event_id", newer.select("event_id"))
        stay = marked.where("not likely_member").drop("likely_member")
        rest = marked.where("likely_member").drop("likely_member").join(newer.select("event_id"), "event_id", "left_anti")
        return stay.unionByName(bring_together(rest.unionByName(newer.select("*", self._part())), self._file(), parts * FILES))

    def _update_marts(self, release: Release, went: DataFrame | None, came: DataFrame, run_ts: dt.datetime | None) -> None:
        """``went`` is None for the first state: then every patient is new."""
        first, went = went is None, came.where("false") if went is None else went
        now = release.read_parts(ENCOUNTERS, STATE_SCHEMA).where("staged")
        if "specialty_counts" in self.kept:
            changes = _signed(marts.specialty_counts(came), marts.specialty_counts(went), ["report_period"], COUNTS)
            release.write("specialty_counts", self._counts(changes, run_ts))
        if "cost_summary" in self.kept:
            release.write(COST_GROUPS, self._cost_groups(now, went, came))
            release.write("cost_summary", marts.summarize_groups(release.read(COST_GROUPS), run_ts))
        if "first_visits" in self.kept:
            release.write("first_visits", marts.first_visits(now, run_ts) if first else self._first_visits(now, went, came, run_ts))
        if "readmission_analysis" in self.kept:
            pairs = marts.readmission_pairs(now) if first else self._new_pairs(now, came)
            pairs = pairs.withColumn("load_timestamp", run_timestamp(run_ts))
            release.write("readmission_analysis", marts.number_pairs(pairs if first else self._pairs_without(
                went).drop("readmission_id").unionByName(pairs)))

    def _first_visits(self, now: DataFrame, went: DataFrame, came: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
        """Changes after a patient's first visit leave it as it is."""
        held, changes = self.mart("first_visits"), went.select("patient_id", "admit_date").union(
            came.select("patient_id", "admit_date")).groupBy("patient_id").agg(F.min("admit_date").alias("_first"))
        patients = materialize(changes.join(held.select("patient_id", "first_visit_date"), "patient_id", "left").where(
            "first_visit_date is null or _first <= first_visit_date").select("patient_id"), "patients")
        theirs = likely_members(now, "patient_id", patients).join(patients, "patient_id", "left_semi")
        return held.join(patients, "patient_id", "left_anti").unionByName(marts.first_visits(theirs, run_ts))

    def _pairs_without(self, went: DataFrame) -> DataFrame:
        """The stored readmission pairs of encounters that did not change."""
        pairs, gone = self.mart("readmission_analysis"), went.select("event_id")
        for side in ("initial_event_id", "readmit_event_id"):
            marked = with_likely_member(pairs, side, gone)
            pairs = marked.where("not likely_member").unionByName(marked.where("likely_member").join(
                gone.withColumnRenamed("event_id", side), side, "left_anti")).drop("likely_member")
        return pairs

    @staticmethod
    def _new_pairs(now: DataFrame, came: DataFrame) -> DataFrame:
        """Readmission pairs with an encounter that came, found once each."""
        marked = with_likely_member(now, "event_id", came.select("event_id"))
        others = marked.where("not likely_member").unionByName(marked.where("likely_member").join(
            came.select("event_id"), "event_id", "left_anti")).drop("likely_member")
        return marts.readmission_pairs(came, later=now, few="initial").unionByName(
            marts.readmission_pairs(others, later=came, few="readmit"))

    def _counts(self, changes: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
        """Months that did not change keep their load time."""
        moved = changes.groupBy("report_period").agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn(
            "load_timestamp", run_timestamp(run_ts))
        return self.mart("specialty_counts").unionByName(moved).groupBy("report_period").agg(
            *[F.sum(c).cast("long").alias(c) for c in COUNTS], F.max("load_timestamp").alias("load_timestamp")).where(
            "total_encounters > 0")

    def _cost_groups(self, now: DataFrame, went: DataFrame, came: DataFrame) -> DataFrame:
        """Sums move by what came and went. Extremes can only widen, unless a group
        lost one of them: then they are looked up among its present encounters."""
        held, lost, gained = self.mart(COST_GROUPS), marts.cost_groups(went), marts.cost_groups(came)
        sums = ["encounter_count", "cost", "stay", "stays"]
        moved = held.select(*GROUP, *sums).unionByName(_signed(gained, lost, GROUP, sums)).groupBy(*GROUP).agg(
            *[F.sum(c).cast(held.schema[c].dataType).alias(c) for c in sums]).where("encounter_count > 0")
        extremes = held.unionByName(gained).groupBy(*GROUP).agg(F.min("min_cost").alias("min_cost"),
                                                                F.max("max_cost").alias("max_cost"))
        unsure = materialize(lost.select(*GROUP, F.col("min_cost").alias("_low"), F.col("max_cost").alias("_high")).join(
            extremes, GROUP).where("_low <= min_cost or _high >= max_cost").select(*GROUP), "unsure")
        found = marts.cost_groups(now.withColumn("summary_period", F.trunc("admit_date", "month")).join(
            unsure, GROUP, "left_semi")).select(*GROUP, "min_cost", "max_cost")
        return moved.join(extremes.join(unsure, GROUP, "left_anti").unionByName(found), GROUP)


def refresh_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per mart, the rows before and after an update, and those added, removed and
    changed, without regard to row numbers and load times."""
    reports = []
    for name, spec in MARTS.items():
        ignore = ("load_timestamp", "summary_id", "readmission_id")
        changes = differences(before[name], after[name], spec.key, ignore).select("change")
        kinds = changes.unionByName(before[name].select(F.lit("before").alias("change"))).agg(*[
            F.count_if(F.col("change") == kind).alias(f"rows_{kind}") for kind in ("before", "added", "removed", "changed")])
        reports.append(kinds.select(F.lit(name).alias("table_name"), "*", (
            F.col("rows_before") + F.col("rows_added") - F.col("rows_removed")).alias("rows_after")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
