"""The manifest against a tree built with plain loops. All documents are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from carepath.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, node int"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(leaves):
    """The top, and for each leaf the digests beside its way there."""
    level, under, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = range(0, len(level), 3)
        for r in runs:
            for i in range(r, min(r + 3, len(level))):
                for x in under[i]:
                    proofs[x] += [level[j] for j in range(r, min(r + 3, len(level))) if j != i]
        level, under = [_digest(*level[r:r + 3]) for r in runs], [sum(under[r:r + 3], []) for r in runs]
    return level[0], proofs


def _expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    built = {s: _tree([_leaf(*r) for r in trees[s]]) for s in sources}
    root, above = _tree([built[s][0] for s in sources])
    return {r[0]: (_leaf(*r), built[s][0], root, _digest(*built[s][1][i], *above[n]))
            for n, s in enumerate(sources) for i, r in enumerate(trees[s])}


def _rows(sizes):
    rng, rows = random.Random(5), []
    ids = rng.sample(range(10_000), sum(sizes.values()))
    for source, n in sizes.items():
        for _ in range(n):
            i = ids.pop()
            rows.append((i, None if i % 11 == 0 else f"text é {i}\nend" * (i % 3), None if i % 7 == 0 else "en", source, i))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 4}, {"a": 100, None: 28, "é": 3, "z": 9, "B": 2, "￿": 1, "\U0001f600": 1}])
def test_against_plain_trees(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = _rows(sizes)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    built = manifest.build_manifest(docs.repartition(4))
    got = {r[0]: tuple(r)[1:] for r in built.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest()).collect()}
    assert got == _expected(rows)


def test_changed_and_missing_documents_are_found(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in _rows({"a": 20, "b": 3})], SCHEMA)
    ids = sorted(r.doc_id for r in docs.collect())
    received = docs.where(F.col("doc_id") != ids[0]).withColumn("lang", F.when(F.col("doc_id") == ids[1], "xx").otherwise(F.col("lang")))
    found = {r.doc_id: r.verified for r in manifest.verify_documents(manifest.build_manifest(docs), received).collect()}
    assert [i for i in ids if not found[i]] == ids[:2] and len(found) == 23


def test_empty_table_and_rows_without_ids(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(None, "t", None, None, None, "x", 1)] * 2 + [(1, "t", None, "s", 1, "x", 1)] * 2
    docs = spark.createDataFrame(same, SCHEMA)
    built = manifest.build_manifest(docs)
    assert built.count() == 4 and built.select("root").distinct().count() == 1
    assert built.where(manifest.fold(F.col("leaf")) == F.col("root")).count() == 4
