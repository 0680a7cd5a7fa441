"""Thinning before a join keeps every row that has a partner."""

from carepath.operators.membership import likely_members


def test_likely_members_keeps_all_members(spark):
    table, some = spark.range(20000), spark.range(0, 20000, 50)
    kept = {r[0] for r in likely_members(table, "id", some).collect()}
    assert kept >= set(range(0, 20000, 50)) and len(kept) < 1000
