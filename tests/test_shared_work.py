"""Work that several parts of a query need is done once. Rows are made up."""

import datetime as dt
import os

import pytest
from builders import event, frame, seed
from pyspark.sql import functions as F

from carepath.operators import joins
from carepath.operators.compare import differences
from carepath.operators.joins import frequent_keys, overlap_pairs
from carepath.operators.staging import by_deliveries, stage_events
from carepath.plans import reports
from carepath.plans.encounters import medical_encounters
from carepath.plans.export import export_by_month
from carepath.plans.loads import LOOKUPS, full_refresh
from carepath.sources import scratch_root
from carepath.sources.store import TableStore


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def counted(spark):
    """A frame whose rows are counted whenever they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def rows(df):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch
        return df.mapInArrow(count, df.schema)
    return seen, rows


def test_uses_of_staged_events_share_one_shuffle(spark):
    staged = stage_events(frame(spark, "medical_events", [event(i, 1001, 101, "2024-01-01", None) for i in range(9)]))
    both = staged.select("event_id", "total_cost").join(staged.select("event_id", "patient_id"), "event_id")
    assert both.count() == 9
    both.collect()
    assert "ReusedExchange" in plan(both)



def test_frequent_keys(spark):
    rows = spark.createDataFrame([(1,)] * 5 + [(2,)] * 4 + [(None,)] * 9, "k long")
    assert [r.k for r in frequent_keys(rows, "k", 5).collect()] == [1]


def test_pairs_need_no_stored_intermediate_table(spark):
    stays = spark.createDataFrame([(1, i, dt.date(2024, 1, 1), dt.date(2024, 1, 5)) for i in range(4)],
                                  "patient_id long, event_id long, admit_date date, discharge_date date")
    folder = scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    assert overlap_pairs(stays, most_pairs=3).count() == 6
    assert set(os.listdir(folder)) == before


def test_rows_of_equal_parts_are_left_out_unshuffled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        old = spark.range(100).withColumn("v", F.lit(1))
        new = spark.range(100).withColumn("v", F.when(F.col("id") == 7, 2).otherwise(1))
        found = differences(old, new, ("id",), (), F.floor(F.col("id") / 10))
        assert "BroadcastHashJoin" in plan(found)
        assert [r.id for r in found.collect()] == [7]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def fact(spark, n):
    return spark.range(n).select(F.col("id").alias("event_id"), F.lit(dt.date(2024, 1, 5)).alias("admit_date"))


def test_export_computes_the_fact_table_once(spark, scratch, counted):
    seen, rows = counted
    out = export_by_month(rows(fact(spark, 50)).repartition(3, "event_id"), f"{scratch}/export")
    assert [r.rows_written for r in out.collect()] == [50]
    assert seen.value == 50


def test_export_without_encounters(spark, scratch):
    assert export_by_month(fact(spark, 5).where("event_id > 9"), f"{scratch}/none").count() == 0


def test_case_mix_is_counted_once(spark, counted):
    seen, rows = counted
    flagged = spark.range(20).selectExpr(
        "id % 2 as physician_id", "'A B' as physician_name", "'65+' as age_group", "'Elective' as admission_type",
        "'I10' as diagnosis_code", "id < 5 as readmitted_30")
    assert len(reports.readmission_excess_by_physician(rows(flagged)).collect()) == 2
    assert seen.value == 20


def test_encounters_delivered_once_are_not_shuffled_whole(spark):
    """Made-up feed: three of 300 encounters have a second version."""
    rows = [event(i, 1001, 101, "2024-01-01", None, updated=dt.datetime(2024, 1, 1)) for i in range(300)]
    rows += [event(i, 1002, 101, "2024-01-02", None, updated=dt.datetime(2024, 1, 2)) for i in range(3)]
    once, rest = by_deliveries(frame(spark, "medical_events", rows))
    assert {r.event_id for r in rest.collect()} >= {0, 1, 2} and rest.count() < 20
    assert once.count() + rest.count() == 303
    staged = {r.event_id: (r.patient_id, r.version_count) for r in stage_events(frame(spark, "medical_events", rows)).collect()}
    assert staged == {i: (1002, 2) if i < 3 else (1001, 1) for i in range(300)}


def test_few_discharges_are_copied_for_readmission_pairs(spark, monkeypatch):
    """Made-up stays, one a day: each discharge is joined in one bucket, rarely in two."""
    days = spark.range(1200).selectExpr("1L as patient_id", "id as readmit_event_id",
                                        "date_add(date'2020-01-01', cast(id as int)) as readmit_date")
    ends, split, copies = days.selectExpr("patient_id", "readmit_date as initial_discharge"), joins.split_by_pairs, []
    monkeypatch.setattr(joins, "split_by_pairs", lambda i, r, *rest: copies.append(i.count()) or split(i, r, *rest))
    assert joins.band_pairs(ends, days, window_days=30).count() == sum(min(30, 1199 - i) for i in range(1200))
    assert copies[0] < 1.3 * 1200


def test_refresh_stores_no_encounters_in_between(spark, scratch):
    """Made-up sources: staging, the fact table and readmission pairs come from published tables alone."""
    for name, df in seed(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    folder = scratch_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    full_refresh(spark, scratch, TableStore(spark, f"{scratch}/out"))
    assert {name.split("-")[0] for name in set(os.listdir(folder)) - before} <= {"dense"}


def test_state_rows_are_dealt_out_while_they_are_narrow(spark):
    """Made-up sources: the shuffle by part comes before the physician's name is joined."""
    t = seed(spark)
    fact = medical_encounters(stage_events(t["medical_events"]), *[t[n] for n in LOOKUPS], together=F.col("event_id") % 3)
    assert fact.select(F.spark_partition_id().alias("p"), (F.col("event_id") % 3).alias("k")).distinct().groupBy(
        "k").count().where("count > 1").count() == 0
    shuffled = next(line for line in plan(fact).splitlines() if "REPARTITION_BY_COL" in line)
    assert plan(fact).index("_physician_name") < plan(fact).index(shuffled)


def test_facts_are_not_sorted_for_a_large_lookup(spark):
    """Made-up rows: each task looks up its facts in a hash table, with keys missing on either side."""
    facts = spark.range(100).selectExpr("id", "id % 7 as k")
    found = joins.lookup_join(facts, spark.range(5).selectExpr("id as k", "id * 10 as v"), "k", salt_by="id", max_broadcast_rows=0)
    assert "SortMergeJoin" not in plan(found) and "ShuffledHashJoin" in plan(found)
    assert {r.id: r.v for r in found.collect()} == {i: i % 7 * 10 if i % 7 < 5 else None for i in range(100)}
