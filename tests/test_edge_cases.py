"""Edge cases the sample data does not reach. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import PHYSICIANS, TS, event, frame, seed
from carepath.functions import age_group, parse_iso_date
from carepath.operators.joins import lookup_join
from carepath.operators.keys import with_dense_id
from carepath.operators.staging import dedup_events, stage_events
from carepath.plans import marts
from carepath.plans.encounters import medical_encounters
from carepath.plans.loads import checked_load, load_specialty_counts, read_specialty_counts, reload_specialty_counts
from carepath.schemas import MEDICAL_ENCOUNTERS
from carepath.sources.store import LoadRejected, Release, TableStore


def build(spark, events, physicians=None, patients=None):
    t = seed(spark, events=events, physicians=physicians, patients=patients)
    return medical_encounters(stage_events(t["medical_events"]), t["physicians"], t["patients"],
                              t["admission_types"], t["discharge_types"], keep=("diagnosis_code",))


def test_age_counts_year_boundaries_and_groups(spark):
    pats = [dict(patient_id=i, date_of_birth=dt.date(2024 - a, 12, 31), created_at=TS)
            for i, a in [(1, 18), (2, 17), (3, 44), (4, 45), (5, 64), (6, 65)]]
    pats += [dict(patient_id=7, date_of_birth=None, created_at=TS),
             dict(patient_id=9, date_of_birth=dt.date(2025, 3, 1), created_at=TS)]
    evs = [event(i, i, 101, "2024-01-01", "2024-01-02") for i in (1, 2, 3, 4, 5, 6, 7, 8, 9)]
    got = {r.event_id: (r.patient_age, r.age_group) for r in build(spark, evs, patients=pats).collect()}
    assert got[1] == (18, "18-44")
    assert [got[i][1] for i in (2, 3, 4, 5, 6)] == ["0-17", "18-44", "45-64", "45-64", "65+"]
    assert got[7] == (None, "65+") and got[8] == (None, "65+")
    assert got[9] == (-1, "0-17")


def test_unknown_label_option(spark):
    df = spark.createDataFrame([(None,), (30,)], "a int")
    assert [r[0] for r in df.select(age_group("a", unknown_label="unknown")).collect()] == ["unknown", "18-44"]


def test_unmatched_and_null_lookups(spark):
    phys = PHYSICIANS + [dict(physician_id=200, first_name="Ann", last_name="Lee", specialty=None,
                              is_active=False)]
    evs = [event(1, 1001, 999, "2024-01-01", "2024-01-03", adm=None, dis=99),
           event(2, 1001, 200, "2024-02-01", "2024-02-03", adm=99, dis=None)]
    got = {r.event_id: r for r in build(spark, evs, physicians=phys).collect()}
    assert got[1].physician_id == 999 and got[1].physician_name == "Unassigned"
    assert got[1].specialty == "Unknown" and got[1].admission_type == "Unknown"
    assert got[1].is_emergency is False and got[1].discharge_type == "Not Discharged"
    assert got[1].length_of_stay == 2
    assert got[2].physician_name == "Ann Lee" and got[2].specialty == "Unknown"
    assert got[2].admission_type == "Unknown"


def test_readmission_gaps_and_bands(spark):
    base = dt.date(2024, 1, 1)
    evs = [event(1, 1001, 101, "2024-01-01", "2024-01-02")]
    for i, gap in enumerate([0, 1, 7, 8, 30, 31], start=2):
        d = (base + dt.timedelta(days=1 + gap)).isoformat()
        evs.append(event(i, 1001, 101, d, None))
    pairs = {r.readmit_event_id: (r.days_to_readmit, r.is_30_day_readmit, r.is_7_day_readmit)
             for r in marts.readmission_pairs(build(spark, evs)).where("initial_event_id = 1").collect()}
    assert pairs == {3: (1, True, True), 4: (7, True, True), 5: (8, True, False), 6: (30, True, False)}


def test_every_admission_in_window_pairs_and_open_stay_never_initial(spark):
    evs = [event(1, 1, 101, "2024-03-01", "2024-03-02"), event(2, 1, 101, "2024-03-05", "2024-03-06"),
           event(3, 1, 101, "2024-03-09", None)]
    pairs = sorted((r.initial_event_id, r.readmit_event_id)
                   for r in marts.readmission_pairs(build(spark, evs)).collect())
    assert pairs == [(1, 2), (1, 3), (2, 3)]


def test_reversed_stay_pairs_with_itself(spark):
    evs = [event(1, 1, 101, "2024-03-10", "2024-03-01")]
    fact = build(spark, evs)
    assert fact.collect()[0].length_of_stay == -9
    pairs = [(r.initial_event_id, r.readmit_event_id, r.days_to_readmit)
             for r in marts.readmission_pairs(fact).collect()]
    assert pairs == [(1, 1, 9)]


def test_exact_means_round_half_away(spark):
    evs = [event(1, 1, 101, "2024-01-01", "2024-01-01", cost="0.02"),
           event(2, 1, 101, "2024-01-02", "2024-01-02", cost="0.03")]
    row = marts.cost_summary(build(spark, evs)).collect()[0]
    assert row.avg_cost == Decimal("0.03") and row.avg_length_of_stay == Decimal("0.0")


def test_mean_stay_is_not_rounded_twice(spark):
    one = [event(i, 1, 101, "2024-01-01", "2024-01-02", cost=1) for i in range(1000)]
    zero = [event(10_000 + i, 1, 101, "2024-01-01", "2024-01-01", cost=1) for i in range(19001)]
    row = marts.cost_summary(build(spark, one + zero)).collect()[0]
    assert row.avg_length_of_stay == Decimal("0.0")


def test_open_stay_with_cost_counts_but_not_in_mean_stay(spark):
    evs = [event(1, 1, 101, "2024-01-01", None, cost=100), event(2, 1, 101, "2024-01-05", "2024-01-07", cost=300),
           event(3, 1, 101, "2024-01-09", "2024-01-10", cost=None)]
    row = marts.cost_summary(build(spark, evs)).collect()[0]
    assert (row.encounter_count, row.total_cost, row.avg_length_of_stay) == (2, Decimal("400.00"), Decimal("2.0"))


def test_tied_first_visits_go_to_lowest_event(spark):
    evs = [event(7, 1, 102, "2024-01-01", "2024-01-02"), event(5, 1, 101, "2024-01-01", "2024-01-03")]
    row = marts.first_visits(build(spark, evs)).collect()[0]
    assert row.first_physician_id == 101


def test_specialty_outside_the_eight_is_other(spark):
    phys = [dict(physician_id=1, first_name="A", last_name="B", specialty="Dermatology", is_active=True),
            dict(physician_id=2, first_name="C", last_name="D", specialty="cardiology", is_active=True)]
    evs = [event(1, 1, 1, "2024-01-01", None), event(2, 1, 2, "2024-01-02", None),
           event(3, 1, None, "2024-01-03", None)]
    row = marts.specialty_counts(build(spark, evs, physicians=phys)).collect()[0]
    assert (row.cardiology, row.other, row.total_encounters) == (0, 3, 3)


@pytest.mark.parametrize("raw,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), (" 2024-01-05  ", dt.date(2024, 1, 5)),
    ("2023-02-30", None), ("2024-1-5", None), ("N/A", None), ("", None), ("05/17/2022", None),
    ("20230815", None), ("2024-13-01", None), (None, None),
])
def test_date_rule(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d string")
    assert df.select(parse_iso_date("d")).collect()[0][0] == expected


def test_dedup_keeps_newest_and_counts_deliveries(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [event(1, 1, 101, "2024-01-01", None, cost=1, updated=t1),
            event(1, 1, 101, "2024-01-01", "2024-01-05", cost=2, updated=t2),
            event(1, 1, 101, "2024-01-01", "2024-01-05", cost=2, updated=t2)]
    r = dedup_events(frame(spark, "medical_events", rows)).collect()[0]
    assert (r.total_cost, r.discharge_date, r.delivery_count, r.version_count) == (Decimal("2.00"), "2024-01-05", 3, 2)


def test_quarantine_reasons(spark):
    rows = [event(1, 1, 101, "bad", None), event(2, 1, 101, "2024-01-01", None, dx="A00.0-PROVISIONAL"),
            event(3, 1, 101, "2024-01-01", None, dept="x" * 51), event(4, 1, 101, "2024-01-01", None, dx="A00.0")]
    staged = stage_events(frame(spark, "medical_events", rows))
    assert [r.event_id for r in staged.collect()] == [4]


def test_salted_lookup_matches_broadcast(spark):
    facts = spark.createDataFrame([(i, 7 if i % 3 else i % 11) for i in range(300)], "event_id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(10)], "k long, v string")
    plain = sorted(lookup_join(facts, dim, "k").collect())
    salted = sorted(lookup_join(facts, dim, "k", salt_by="event_id", max_broadcast_rows=0,
                                hot_key_rows=5, salt_buckets=4).collect())
    assert plain == salted and len(salted) == 300


def test_dense_ids_follow_the_order(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(997)], "a long, b long")
    got = [r.id for r in with_dense_id(df, ["a", "b"], "id", num_partitions=7).orderBy("a", "b").collect()]
    assert got == list(range(1, 998))


def test_rejected_load_keeps_previous_table(spark, scratch):
    store = TableStore(spark, scratch)
    good = build(spark, [event(1, 1, 101, "2024-01-01", None)])
    release = Release(store)
    checked_load(release, MEDICAL_ENCOUNTERS, good)
    release.publish()
    dup = good.unionByName(good)
    with pytest.raises(LoadRejected):
        checked_load(Release(store), MEDICAL_ENCOUNTERS, dup)
    assert store.read("medical_encounters").count() == 1


def test_over_long_physician_name_rejects_the_load(spark, scratch):
    phys = [dict(physician_id=1, first_name="F" * 50, last_name="L" * 50, specialty="Surgery", is_active=True)]
    fact = build(spark, [event(1, 1, 1, "2024-01-01", None)], physicians=phys)
    with pytest.raises(LoadRejected):
        checked_load(Release(TableStore(spark, scratch)), MEDICAL_ENCOUNTERS, fact)


def test_reload_of_one_month_keeps_the_others(spark, scratch):
    store = TableStore(spark, scratch)
    ts = dt.datetime(2024, 12, 1)
    old = build(spark, [event(1, 1, 101, "2024-02-01", None), event(2, 1, 101, "2024-03-01", None),
                        event(3, 1, 101, "2024-04-01", None), event(4, 1, 101, "2024-05-02", None)])
    release = Release(store)
    load_specialty_counts(release, ts, old)
    release.publish()
    new = build(spark, [event(2, 1, 101, "2024-03-01", None), event(5, 1, 101, "2024-03-02", None),
                        event(3, 1, 101, "2024-06-01", None)])
    reload_specialty_counts(store, ts, new, [dt.date(2024, 3, 1), dt.date(2024, 4, 1)])
    got = {str(r.report_period): r.total_encounters for r in read_specialty_counts(store).collect()}
    assert got == {"2024-02-01": 1, "2024-03-01": 2, "2024-05-01": 1}


def test_empty_sources_give_empty_tables(spark):
    fact = build(spark, [])
    assert fact.count() == 0 and fact.columns[:15] == MEDICAL_ENCOUNTERS.columns
    assert marts.cost_summary(fact).count() == 0
    assert marts.readmissions(fact).count() == 0
    assert marts.specialty_counts(fact).count() == 0


def test_salted_band_join_matches_plain(spark):
    from carepath.operators.joins import band_pairs
    base = dt.date(2024, 1, 1)
    evs = [event(i, 1 if i % 4 else 2, 101, (base + dt.timedelta(days=i % 40)).isoformat(),
                 (base + dt.timedelta(days=i % 40 + i % 3)).isoformat()) for i in range(1, 120)]
    fact = build(spark, evs)
    ini = fact.select("patient_id", F.col("event_id").alias("initial_event_id"),
                      F.col("discharge_date").alias("initial_discharge"))
    rea = fact.select("patient_id", F.col("event_id").alias("readmit_event_id"),
                      F.col("admit_date").alias("readmit_date"))
    plain = sorted(band_pairs(ini, rea, window_days=30).collect())
    salted = sorted(band_pairs(ini, rea, window_days=30, most_pairs=20).collect())
    assert plain == salted and len(plain) > 100
    from carepath.operators.joins import overlap_pairs
    whole, split = (sorted(overlap_pairs(fact, **most).collect()) for most in ({}, {"most_pairs": 20}))
    assert whole == split and len(whole) > 20


def test_large_keys_are_divided_by_their_pairs(spark):
    from carepath.operators.joins import split_by_pairs
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), "id")
    left, right = split_by_pairs(rows, rows, ["k"], "id", most_pairs=90_000)
    tasks = left.groupBy("k", "_split").count().join(
        right.groupBy("k", "_split").agg(F.count("*").alias("n")), ["k", "_split"]).where("k = 1").collect()
    assert len(tasks) == 9 and max(t["count"] * t["n"] for t in tasks) < 130_000
    assert sum(t["count"] * t["n"] for t in tasks) == 900 * 900
