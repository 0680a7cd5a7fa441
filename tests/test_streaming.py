"""Streaming loads: results must equal the batch jobs whatever the batch
boundaries, and a restart must neither lose nor repeat a batch. The feed is
split into several files, read one file per micro-batch."""

import datetime as dt

from builders import event, frame, seed
from carepath.operators.staging import stage_events
from carepath.plans import marts
from carepath.plans.encounters import medical_encounters
from carepath.sources.store import TableStore
from carepath.plans.upkeep import COUNTS
from carepath.schemas import READMISSIONS
from carepath.streaming.feed import EncounterStreamState, QualityMonitorState, run_stream

PAIR_COLUMNS = READMISSIONS.columns[1:-1]

T0 = dt.datetime(2024, 1, 1)


def at(days):
    return T0 + dt.timedelta(days=days)


# Versions arrive out of order across files: corrections, a late older
# version, an exact repeat and a correction that quarantines an encounter.
FILES = [
    [event(1, 1, 101, "2024-01-01", None, updated=at(1)),
     event(2, 1, 101, "2024-01-20", "2024-01-22", cost=10, updated=at(20)),
     event(3, 2, 102, "2024-02-01", "2024-02-03", updated=at(31))],
    [event(1, 1, 101, "2024-01-01", "2024-01-05", cost=50, updated=at(6)),
     event(3, 2, 102, "2024-02-01", "2024-02-03", updated=at(31)),
     event(4, 2, 103, "2024-02-20", None, updated=at(50))],
    [event(1, 1, 101, "2024-01-01", None, updated=at(2)),
     event(4, 2, 103, "bad-date", None, updated=at(60)),
     event(5, 1, None, "2024-01-25", "2024-01-26", updated=at(25))],
]


def write_feed(spark, root, files):
    for i, rows in enumerate(files):
        frame(spark, "medical_events", rows).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/feed/part={i:03d}")


def lookups(spark):
    t = seed(spark, events=[])
    return {k: v for k, v in t.items() if k != "medical_events"}


def batch_fact(spark, rows):
    t = seed(spark, events=rows)
    return medical_encounters(stage_events(t["medical_events"]), t["physicians"], t["patients"],
                              t["admission_types"], t["discharge_types"], keep=("diagnosis_code",))


def stream_all(spark, root, files, *kept):
    write_feed(spark, root, files)
    store = TableStore(spark, f"{root}/store")
    h = EncounterStreamState(store, lookups(spark), kept, span=2)
    run_stream(spark, f"{root}/feed/*", h, f"{root}/ckpt", files_per_batch=1)
    return h


def test_stream_equals_batch(spark, scratch):
    h = stream_all(spark, scratch, FILES, "specialty_counts", "readmission_analysis")
    every = [r for f in FILES for r in f]
    fact = batch_fact(spark, every)
    cols = [c for c in fact.columns if c != "load_timestamp"]
    assert sorted(h.fact().select(*cols).collect()) == sorted(fact.select(*cols).collect())
    assert h.last_batch() == len(FILES) - 1
    counts = marts.specialty_counts(fact).select("report_period", *COUNTS)
    assert sorted(h.mart("specialty_counts").drop("load_timestamp").collect()) == sorted(counts.collect())
    pairs = marts.readmission_pairs(fact).select(*PAIR_COLUMNS)
    assert sorted(h.mart("readmission_analysis").select(*PAIR_COLUMNS).collect()) == sorted(pairs.collect())
    assert 4 not in {r.event_id for r in h.fact().collect()}


def test_restart_neither_loses_nor_repeats(spark, scratch):
    write_feed(spark, scratch, FILES[:2])
    store = TableStore(spark, f"{scratch}/store")
    run_stream(spark, f"{scratch}/feed/*", EncounterStreamState(store, lookups(spark), ("specialty_counts",)),
               f"{scratch}/ckpt", files_per_batch=1)
    write_feed(spark, scratch, FILES)
    fresh = TableStore(spark, f"{scratch}/store")
    h = EncounterStreamState(fresh, lookups(spark), ("specialty_counts",))
    run_stream(spark, f"{scratch}/feed/*", h, f"{scratch}/ckpt", files_per_batch=1)
    h(frame(spark, "medical_events", FILES[0]), 0)
    fact = batch_fact(spark, [r for f in FILES for r in f])
    counts = marts.specialty_counts(fact).select("report_period", *COUNTS)
    assert sorted(h.mart("specialty_counts").drop("load_timestamp").collect()) == sorted(counts.collect())
    assert h.fact().count() == fact.count()


def test_quality_monitor_counts_repeats_across_batches(spark, scratch):
    write_feed(spark, scratch, FILES)
    store = TableStore(spark, f"{scratch}/store")
    h = QualityMonitorState(spark, store)
    run_stream(spark, f"{scratch}/feed/*", h, f"{scratch}/ckpt", files_per_batch=1)
    got = {str(r.arrival_date): (r.row_count, r.repeated_rows, r.bad_admit_date, r.null_physician)
           for r in h.result().collect()}
    assert got["2024-02-01"] == (2, 1, 0, 0)
    assert got["2024-03-01"] == (1, 0, 1, 0)
    assert got["2024-01-26"] == (1, 0, 0, 1)
    assert sum(v[0] for v in got.values()) == 9
