"""Suggestions against a plain edit distance. All codes are made up for the test."""

import random

from carepath.operators import suggest


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_spellings_equal_brute_force(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("AB1É.") for _ in range(n))
    spellings = sorted({(kind, word(rng.randrange(1, 9)), f"S{rng.randrange(12)}") for kind in "xy" for _ in range(30)})
    known = {(k, s) for k, s, _ in spellings}
    codes = sorted({(kind, word(rng.randrange(1, 14))) for kind in "xyz" for _ in range(60)} - known)
    got = suggest.nearest_spellings(
        spark.createDataFrame(codes, "code_kind string, code string"),
        spark.createDataFrame(spellings, "code_kind string, spelling string, standard_value string")).collect()
    expected = set()
    for kind, code in codes:
        found = [(_distance(code, s), v) for k, s, v in spellings if k == kind]
        expected |= {(kind, code, v, d) for d, v in found if d == min(found)[0]}
    assert {(r.code_kind, r.code, r.standard_value, r.distance) for r in got} == expected
    assert len(got) == len(expected) and max(r.distance for r in got) > suggest.RADIUS
