"""Daily deliveries are appended exactly once. All rows are made up for the test."""

import datetime as dt

import pytest

from builders import event, frame
from carepath.plans import deliveries
from carepath.sources.store import Release, TableStore


def _at(day, hour=8):
    return dt.datetime(2024, 5, day, hour)


FIRST = [event(1, 1, None, "2024-05-01", None, cost=5, updated=_at(1)), event(1, 1, None, "2024-05-01", None, cost=6, updated=_at(1, 9)),
         event(2, 1, None, "2024-02-30", None, updated=_at(1)), event(3, 1, None, "2024-05-01", None, updated=_at(1))]
SECOND = [event(1, 1, None, "2024-05-01", None, cost=7, updated=_at(2)), event(2, 1, None, "2024-05-01", None, updated=_at(2)),
          event(4, 1, None, "2024-05-02", None, dept="x" * 51, updated=_at(2))]
LOG = [(dt.date(2024, 5, 1), 4, 2, 1, 1), (dt.date(2024, 5, 2), 3, 1, 1, 1)]


def _stored(store):
    return sorted((r.event_id, str(r.total_cost), r.delivery_date.day) for r in store.read_appended("medical_events").collect())


def test_one_by_one_at_once_and_again(spark, scratch):
    frames = [frame(spark, "medical_events", rows) for rows in (FIRST, SECOND, FIRST + SECOND)]
    steps, whole = TableStore(spark, f"{scratch}/steps"), TableStore(spark, f"{scratch}/whole")
    assert sorted(map(tuple, deliveries.append_deliveries(steps, frames[0]).collect())) == LOG[:1]
    for df in (frames[1], frames[0], frames[2]):
        assert sorted(map(tuple, deliveries.append_deliveries(steps, df).collect())) == LOG
    assert sorted(map(tuple, deliveries.append_deliveries(whole, frames[2]).collect())) == LOG
    assert _stored(steps) == _stored(whole) == [(1, "6.00", 1), (2, "None", 2), (3, "None", 1)]


def test_a_failed_delivery_adds_nothing(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    deliveries.append_deliveries(store, frame(spark, "medical_events", FIRST))
    before = _stored(store)

    def fail(self, tag=None):
        raise OSError("made up for the test")
    with monkeypatch.context() as m:
        m.setattr(Release, "publish", fail)
        with pytest.raises(OSError):
            deliveries.append_deliveries(store, frame(spark, "medical_events", SECOND))
    assert _stored(store) == before
    assert sorted(map(tuple, deliveries.append_deliveries(store, frame(spark, "medical_events", SECOND)).collect())) == LOG


def test_omitted_columns_take_their_default_and_nulls_stay(spark, scratch):
    df = spark.createDataFrame([(9, 1, "2024-05-01", None, _at(3))],
                               "event_id long, patient_id long, admit_date string, department string, updated_at timestamp_ntz")
    store = TableStore(spark, scratch)
    deliveries.append_deliveries(store, df)
    row = store.read_appended("medical_events").first()
    assert row.created_at is not None and row.department is None and row.total_cost is None


def test_empty_feed(spark, scratch):
    assert deliveries.append_deliveries(TableStore(spark, scratch), frame(spark, "medical_events", [])).count() == 0
