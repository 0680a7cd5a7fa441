"""Mixing against targets shared out step by step and the sampling rules."""

import random

import pytest

from carepath.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def _targets(sizes: dict, cap=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_selection(spark):
    rng = random.Random(3)
    # the hot source "s0" holds most rows; "tiny" is far below its share
    docs = [(i, " ".join(["w"] * rng.randrange(0, 30)), "s0" if i % 2 else f"s{i % 7}", "x", "y") for i in range(3000)]
    docs += [(9001, "one two", "tiny", None, None), (9002, None, "empty", None, None), (9003, "a b c", None, None, None)]
    df = spark.createDataFrame(docs, SCHEMA)
    rows = mixing.mix_sources(df).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(d[0] for d in docs)
    sizes = {}
    for _, text, source, *_ in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _targets(sizes)
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert all(r["source_size"] == sizes[source] for r in own)
        assert own[0]["target"] == pytest.approx(want[source])
        assert abs(sum(r["copies"] * r["size"] for r in own) - want[source]) <= max(r["size"] for r in own)
        assert max(r["copies"] for r in own) <= 3
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    again = mixing.mix_sources(df.repartition(5)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}


def test_better_documents_come_earlier(spark):
    docs = [(i, "word " * 10 + ("| # " * 10 if i % 2 else "word word " * 10), "a", "", "") for i in range(2000)]
    docs += [(5000 + i, "word " * 30, "b", "", "") for i in range(500)]
    taken = mixing.mix_sources(spark.createDataFrame(docs, SCHEMA)).where("source = 'a' and copies > 0")
    good = taken.where("doc_id % 2 = 0").count()
    assert good > 1.2 * (taken.count() - good)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
