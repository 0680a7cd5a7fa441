"""Exact duplicates against a plain grouping. All texts are made up for the test."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.llm import exact


def _expected(rows):
    groups = defaultdict(list)
    plain = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    for i, t in rows:
        groups[plain(t)].append(i)
    return sorted((i, min(groups[plain(t)]), len(groups[plain(t)]), i == min(groups[plain(t)]),
                   hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows)


ROWS = [(5, "a b"), (3, "a \n b"), (9, "a\tb"), (7, "a b"), (8, " a b"), (2, None), (4, ""), (6, "  "), (10, " "),
        (2**60, "long " * 50_000), (11, "long  " * 50_000), *[(100 + i, "the same") for i in range(500)],
        *[(1000 + i, f"text {i % 150}") for i in range(300)]]


@pytest.mark.parametrize("capacity", [exact.BUCKET_BYTES, 400])
def test_groups_of_equal_texts(spark, capacity):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], "doc_id long, text string, key int, id string")
    got = exact.find_duplicates(docs.repartition(5), capacity=capacity).collect()
    assert sorted(map(tuple, got)) == _expected(ROWS)


def test_different_texts_under_one_key_are_chained(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact.F, "xxhash64", lambda *c: F.length(F.concat(*[F.col(x).cast("string") if isinstance(
        x, str) else x for x in c])).cast("long") % 3)
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "efghi"), (5, "xy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, exact.find_duplicates(docs).collect())) == _expected(rows)


def test_later_deliveries_are_looked_up(spark, scratch):
    exact.write_index(spark.createDataFrame([(1, "one"), (2, "two"), (3, "one ")], "doc_id long, text string"), f"{scratch}/i")
    new = exact.sign(spark.createDataFrame([(8, "two"), (9, "three")], "doc_id long, text string")).drop("text")
    found = {r.id: (r.keep_id, r.group_size) for r in exact.known_texts(new, exact.read_index(spark, f"{scratch}/i")).collect()}
    assert found == {8: (2, 1), 9: (None, None)}


def test_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    got = exact.find_duplicates(spark.createDataFrame([(None, "a"), (1, "a"), (None, "b")], schema)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 2, True), ("None", "1", 2, False), ("None", "None", 1, True)]
    assert exact.find_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_directory_doubles_until_no_bucket_is_overfull():
    load = np.array([9, 0, 1, 1, 0, 0, 2, 1])
    assert exact.grow_directory(load, 100).tolist() == [0] * 8
    assert exact.grow_directory(load, 4).tolist() == [0, 1, 2, 2, 4, 4, 4, 4]
