"""Approximate and sampling jobs checked against exact answers."""

import re
from collections import Counter, defaultdict

import pytest

from carepath.plans import jobs, reports


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def fact_rows(spark, root):
    return jobs.fact_table(spark, root).collect()


def test_distinct_patients_within_five_percent(spark, root):
    exact = {r.admit_month: r.patients for r in jobs.distinct_patients_monthly(spark, root).collect()}
    approx = jobs.distinct_patients_monthly_approx(spark, root).collect()
    assert {r.admit_month for r in approx} == set(exact)
    for r in approx:
        assert abs(r.approx_patients - exact[r.admit_month]) <= 0.05 * exact[r.admit_month]
        assert r.approx_patients <= r.encounters


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_los_quantiles(spark, root, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        if r.length_of_stay is not None:
            groups[r.specialty].append(r.length_of_stay)
    for r in jobs.los_quantiles_approx(spark, root).collect():
        vals = groups[r.specialty]
        assert r.n == len(vals) and r.p50_los <= r.p90_los
        assert _rank_ok(vals, r.p50_los, 0.5) and _rank_ok(vals, r.p90_los, 0.9)


def test_cost_quantiles(spark, root, fact_rows):
    groups = defaultdict(list)
    for r in fact_rows:
        if r.total_cost is not None:
            groups[r.admission_type].append(r.total_cost)
    for r in jobs.cost_quantiles_approx(spark, root).collect():
        vals = groups[r.admission_type]
        qs = [r.p25_cost, r.p50_cost, r.p75_cost, r.p95_cost]
        assert qs == sorted(qs) and r.n == len(vals)
        for q, v in zip((0.25, 0.5, 0.75, 0.95), qs):
            assert _rank_ok(vals, v, q)


def test_heavy_hitters_on_skewed_rows(spark):
    from carepath.operators.sketches import heavy_hitters
    vals = ["hot"] * 5000 + [f"v{i % 700}" for i in range(7000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in vals], "code string").repartition(5)
    got = {r.value: r.estimated_count for r in heavy_hitters(df, "code", k=50).collect()}
    assert abs(got["hot"] - 5000) <= 12000 / 51


def test_audit_sample(spark, root, fact_rows):
    sizes = Counter(r.specialty for r in fact_rows)
    by_id = {r.event_id: r for r in fact_rows}
    rows = jobs.audit_sample_by_specialty(spark, root).collect()
    assert len({r.event_id for r in rows}) == len(rows)
    got = Counter(r.specialty for r in rows)
    assert got == {s: min(25, n) for s, n in sizes.items()}
    for r in rows:
        f = by_id[r.event_id]
        assert (f.specialty, f.patient_id, f.admit_date, f.total_cost) == (
            r.specialty, r.patient_id, r.admit_date, r.total_cost)


def test_audit_samples_differ_unless_a_seed_is_given(spark):
    fact = spark.range(5000).selectExpr("id AS event_id", "'Surgery' AS specialty", "id AS patient_id",
                                        "DATE'2024-01-01' AS admit_date", "1.0 AS total_cost")
    drawn = lambda **seed: {r.event_id for r in reports.audit_sample_by_specialty(fact, **seed).collect()}
    assert drawn() != drawn()
    assert drawn(seed=3) == drawn(seed=3)


def test_dynamic_pivot(spark, root, fact_rows):
    p = jobs.pivot_specialty_dynamic(spark, root)
    specs = sorted({r.specialty for r in fact_rows})
    columns = [c for c in p.columns if c != "report_period"]
    assert sorted(re.sub(r" \(\d+\)$", "", c) for c in columns) == specs
    assert len({c.lower() for c in columns}) == len(specs)
    for r in p.collect():
        month_total = sum(1 for f in fact_rows if f.admit_date.replace(day=1) == r.report_period)
        assert sum(r[c] for c in columns) == month_total
