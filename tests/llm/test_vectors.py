"""Vector links against all cosines."""

import os

import numpy as np

from carepath.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, copies string"


def _expected(rows, threshold=0.98):
    sound = [(i, np.array(v, np.float64), lab) for i, v, lab, *_ in rows
             if lab is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in sound])
    labels = np.array([lab for *_, lab in sound])
    linked = (unit @ unit.T >= threshold) & (labels[:, None] == labels)
    return {i: int(n) - 1 for (i, *_), n in zip(sound, linked.sum(1))}


def _components(rows, threshold=0.98):
    """Smallest id reachable by links, by spreading it until nothing changes."""
    sound = [(i, np.array(v, np.float64), lab) for i, v, lab, *_ in rows if lab is not None]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in sound])
    labels = np.array([lab for *_, lab in sound])
    linked = (unit @ unit.T >= threshold) & (labels[:, None] == labels)
    least = np.array([i for i, *_ in sound])
    while True:
        spread = np.where(linked, least, least.max()).min(1)
        if (spread == least).all():
            return dict(zip([i for i, *_ in sound], least.tolist()))
        least = spread


def _check(rows, got):
    want = _expected(rows)
    assert len(got) == len(rows)
    found = sum(r["n_links"] for r in got)
    assert all(r["n_links"] <= want.get(r["vec_id"], 0) for r in got)
    assert found >= 0.98 * sum(want.values())
    assert all(r["component_id"] <= r["vec_id"] and r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)
    assert all((r["component_id"] == r["vec_id"]) for r in got if not want.get(r["vec_id"]))


def test_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((400, 64))
    near = base[rng.integers(0, 60, 700)] + rng.standard_normal((700, 64)) * 0.13
    data = [(i, v.astype(np.float32).tolist(), int(i % 2), "x", "y") for i, v in enumerate(np.vstack([base, near]))]
    data += [(5000 + i, data[3][1], data[3][2], "x", "y") for i in range(50)]
    nan = [float("nan")] * 64
    data += [(6000, None, 1, "", ""), (6001, [0.0] * 64, 1, "", ""), (6002, nan, 1, "", ""), (6003, data[3][1], None, "", ""),
             (6004, [None] + [1.0] * 63, 1, "", ""), (6005, [1.0, 2.0], 1, "", ""), (6006, [2.0, 4.0], 1, "", "")]
    wide = [r for r in data if r[0] < 6005]
    got = vectors.link_vectors(spark.createDataFrame(data, SCHEMA)).collect()
    _check(wide, [r for r in got if r["vec_id"] < 6005])
    assert {r["vec_id"]: r["component_id"] for r in got if r["vec_id"] >= 6005} == {6005: 6005, 6006: 6005}


def test_groups_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 20)  # so that common filters are dealt out in parts
    rng = np.random.default_rng(3)
    chain = np.cumsum(np.vstack([rng.standard_normal((1, 64)), rng.standard_normal((150, 64)) * 0.12]), axis=0)
    crowd = rng.standard_normal((1, 64)) + rng.standard_normal((150, 64)) * 0.05
    data = [(i, v.tolist(), 1, "", "") for i, v in enumerate(rng.permutation(np.vstack([chain, crowd])))]
    got = vectors.link_vectors(spark.createDataFrame(data, SCHEMA)).collect()
    want = _components([(i, np.float32(v), lab) for i, v, lab, *_ in data])
    assert sum(r["component_id"] == want[r["vec_id"]] for r in got) >= 0.98 * len(want)


def test_pairs_at_the_threshold_meet_at_any_size():
    rng = np.random.default_rng(11)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    for width, size in ((64, 1_000_000), (64, 30_000_000), (300, 1_000_000)):
        # lengths fall from place to place, as in vectors ordered by importance
        x, y = (rng.standard_normal((1000, width)) * 0.97 ** np.arange(width) for _ in range(2))
        x = unit(x)
        y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * unit(y - (x * y).sum(1, keepdims=True) * x)
        words, least, books = vectors.plan_filters(width, size, 0.98)
        met = np.zeros(len(x), bool)
        for seed in range(1, books + 1):
            met |= [len(np.intersect1d(a, b)) > 0 for a, b in
                    zip(*(vectors.cap_filters(v, words, least, seed) for v in (x, y)))]
        assert met.mean() >= 0.97


def test_repeated_and_missing_ids(spark):
    near, far = [1.0] * 8, [1.0, -1.0] * 4
    rows = [(1, near, 1, "", ""), (1, far, 1, "", ""), (None, near, 1, "", ""), (None, far, 2, "", ""), (7, far, 1, "", "")]
    got = [(r["vec_id"], r["n_links"], r["component_id"]) for r in vectors.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, 0, None), (7, 1, 1)], key=str)


def test_table(spark, data_dir):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(os.path.join(data_dir, name, "embeddings.parquet"))
        rows = [tuple(r) for r in df.select("vec_id", "embedding", "label").collect()]
        if name == "sf0.01":
            _check(rows, vectors.link_vectors(df).collect())
        else:
            assert vectors.link_vectors(df).count() == len(rows)


def test_empty(spark):
    assert vectors.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
