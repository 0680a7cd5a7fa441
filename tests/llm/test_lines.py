"""Repeated lines against a comparison of all line pairs."""

import random
from collections import Counter

from carepath.llm import lines

SCHEMA = "doc_id long, text string, line string, doc string"


def _shingles(line):
    return {line[i:i + 5] for i in range(len(line) - 4)}


def _expected(docs, shortest=32):
    places = sorted((i, k, line) for i, text in docs if text for k, line in enumerate(text.split("\n")) if len(line) >= shortest)
    root = list(range(len(places)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    sets = [_shingles(line) for *_, line in places]
    for a in range(len(places)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both >= 0.75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    gone = {places[x][:2] for x in range(len(places)) if find(x) != x}
    return {i: None if text is None else "\n".join(
        line for k, line in enumerate(text.split("\n")) if (i, k) not in gone) for i, text in docs}


def test_against_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randrange(2, 8)))
    prose = lambda n: [word() for _ in range(n)]
    common = [prose(rng.randrange(10, 40)) for _ in range(12)]
    docs = [(1, None), (2, ""), (3, "\n\n"), (4, "short line\nshort line")]
    for i in range(150):
        own = [" ".join(prose(rng.randrange(1, 30))) for _ in range(rng.randrange(1, 5))]
        for _ in range(rng.randrange(3)):
            line = list(rng.choice(common))
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = word()
            own.insert(rng.randrange(len(own) + 1), " ".join(line))
        docs.append((10 + i, "\n".join(own)))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    rows = lines.remove_repeated_lines(df).collect()
    want, got = _expected(docs), {r["doc_id"]: r["text"] for r in rows}
    assert len(rows) == len(docs) and got.keys() == want.keys()
    before = dict(docs)
    split = lambda text: Counter((text or "").split("\n"))
    assert all(split(want[i]) <= split(got[i]) for i in want)  # nothing is taken that should stay
    surplus = sum((split(before[i]) - split(want[i])).total() for i in want)
    assert sum((split(got[i]) - split(want[i])).total() for i in want) <= 0.05 * surplus  # pairs near the threshold can share no band
    assert all(r["lines_removed"] == len((before[r["doc_id"]] or "").split("\n")) - len((r["text"] or "").split("\n"))
               for r in rows if r["text"])


def _left(spark, docs):
    """Lines that stay though they should go; none goes that should stay."""
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    got, want = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(df).collect()}, _expected(docs)
    assert all(got[i] == want[i] or not want[i] for i in want)
    return sum(got[i] != want[i] for i in want)


def test_many_variants_that_resemble_only_their_original(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(5))
    original = [word() for _ in range(60)]
    docs = [(0, " ".join(original))]
    for i in range(1, 400):
        variant = list(original)
        for start in range(0, 60, 10):
            variant[start + rng.randrange(10)] = word()
        docs.append((i, " ".join(variant)))
    assert _left(spark, docs) <= 8  # a few share no band with the original


def test_lines_without_spaces(spark):
    rng = random.Random(7)
    sign = lambda: chr(rng.randrange(0x4E00, 0x9FA0))  # made-up text of random Chinese characters
    docs = []
    for i in range(0, 80, 2):
        line = [sign() for _ in range(80)]
        docs.append((i, "".join(line)))
        line[rng.randrange(8)] = sign()
        docs.append((i + 1, "".join(line)))
    assert _left(spark, docs) == 0


def test_repeated_rows_and_ids(spark):
    a, b = "the very same line of more than thirty characters", "another line that stands in one document only"
    df = spark.createDataFrame([(1, f"{a}\n{b}", "", ""), (1, f"{a}\n{b}", "", ""), (2, f"x\n{a}", "", ""), (None, a, "", ""),
                                (2, f"{a}\nx", "", "")], SCHEMA)
    got = sorted((r["doc_id"] or 0, r["text"]) for r in lines.remove_repeated_lines(df).collect())
    kept_without_id = [(0, a), (1, b), (1, b), (2, "x"), (2, "x")]
    assert got == kept_without_id
    assert lines.remove_repeated_lines(df.limit(0)).count() == 0
