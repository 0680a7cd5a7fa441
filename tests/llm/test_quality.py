"""Quality measures against plain Python, and the verdict of combined votes."""

import random
import re
from collections import Counter

from carepath.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    w = WORD.findall(text or "")
    windows = list(zip(w, w[1:], w[2:]))
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), len(lines))


def test_measures(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b a b a b", "x " * 5000, "é b 😀 | <a>\n\n \nq\nq\r\nq", "a\n" * 4, "  a\x0bb\x0cc"]
    texts += ["".join(rng.choice("ab c\n|") for _ in range(rng.randrange(400))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, count string")
    got = {r["doc_id"]: tuple(r[m] for m in quality.MEASURES) for r in quality.measured(df).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}


def test_votes_separate_junk_from_prose(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    good = [(i, prose(rng.randrange(60, 400))) for i in range(300)]
    marked = [(1000 + i, prose(150).replace(" ", "%%% ")) for i in range(30)]
    repeated = [(2000 + i, prose(120) + " " + "buy it now " * 35) for i in range(30)]
    short = [(3000 + i, prose(20)) for i in range(20)] + [(3999, None)]
    df = spark.createDataFrame(good + marked + repeated + short, "doc_id long, text string")
    rows = quality.judge(quality.measured(df)).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == {i for i, _ in good}
    assert all(0 <= r["quality"] <= 1 for r in rows)
    assert {r["doc_id"] for r in rows if r["base_failed"]} == {i for i, _ in short}


def test_long_documents_may_repeat_a_few_lines(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    good = [(i, prose(rng.randrange(60, 400))) for i in range(300)]
    long = [(900, "\n".join([prose(40) for _ in range(110)] + ["* * *"] * 4))]
    repeated = [(1000 + i, "\n".join([prose(60)] + [prose(3)] * 5)) for i in range(40)]
    df = spark.createDataFrame(good + long + repeated, "doc_id long, text string")
    rows = quality.judge(quality.measured(df)).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == {i for i, _ in good + long}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge(quality.measured(df)).count() == 0
