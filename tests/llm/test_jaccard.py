"""Document links against all pairs of shingle sets."""

import os
import random
import re

import numpy as np

from carepath.llm import blocks, jaccard

SCHEMA = "doc_id long, text string, id string, size string"


def _expected(docs):
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    names = sorted(i for i in sets if sets[i])
    for k, a in enumerate(names):
        for b in names[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def _check(spark, docs):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_documents(df).collect()}
    assert got == _expected(docs)


def test_near_copies_of_all_sizes(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = " ".join(word() for _ in range(60))
    docs = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two three"), (7, "\tone two  three\n"), (8, "É a"), (9, "é a")]
    for _ in range(130):
        n = rng.choice([5, 6, 8, 12, 20, 45, 64, 100, 250, 500])
        base = [word() for _ in range(n)]
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + n // 25)):
                copy[rng.randrange(len(copy))] = word()
            del copy[len(copy) - rng.randrange(0, 1 + n // 6):]
            docs.append((10 + len(docs), " ".join(copy) + (" " + passage if rng.random() < 0.3 else "")))
    _check(spark, docs)


def test_large_group_of_near_copies(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(200)] = f"x{rng.random()}"
        docs.append((i, " ".join(copy)))
    _check(spark, docs)


def test_large_group_linked_only_through_its_original(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(304)]
    docs = [(700, " ".join(base))]
    for i in range(600):
        copy = list(base)
        for start in range(0, 280, 40):
            copy[start + rng.randrange(4, 36)] = f"x{rng.random()}"
        docs.append((i, " ".join(copy)))
    _check(spark, docs)


def test_blocks_connect_all_similar_sets(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_SETS", 20)
    rng = random.Random(6)
    number = lambda: rng.randrange(-2 ** 63, 2 ** 63)
    sets = []
    for _ in range(25):
        chain = [number() for _ in range(rng.randrange(8, 60))]
        for _ in range(rng.randrange(1, 12)):
            sets.append(set(chain))
            for _ in range(rng.randrange(1, 1 + len(chain) // 6 + 1)):
                chain[rng.randrange(len(chain))] = number()
            chain += [number()] * rng.randrange(2)
    rows = [(1, i, i, sorted(s, key=lambda v: v % 2 ** 64)) for i, s in enumerate(sets)]
    links = blocks.links_between_components(
        spark.createDataFrame(rows, "crowd long, component long, id long, features array<long>")).collect()

    def components(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == x) for x in root}
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    assert all(alike(a, b) for a, b in links)
    assert components(links) == components([(a, b) for a in range(len(sets)) for b in range(a) if alike(a, b)])


def test_small_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for size, more in ((3, 1), (6, 2), (12, 4), (15, 5)):
        for _ in range(2000):
            larger = rng.integers(0, 2 ** 64, size + more, np.uint64)
            sets = [np.sort(larger[:size]), np.sort(larger)]
            listed = [set(), set()]
            for content, of, _ in jaccard.signatures(np.concatenate(sets), np.array([size, size + more])):
                for signature, i in zip(content.tolist(), of.tolist()):
                    listed[i].add(signature)
            assert listed[0] & listed[1]


def test_given_tables(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    _check(spark, [tuple(r) for r in df.select("doc_id", "text").collect()])
    odd = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    assert jaccard.link_documents(odd).count() >= odd.select("doc_id").distinct().count()


def test_empty_table(spark):
    assert jaccard.link_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"other{i}" for i in range(40))
    rows = [(None, text), (None, other), (2**60, text), (2**60 + 1, text + " more"), (5, other + " end"), (5, "quite another text"), (None, None)]
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == sorted([
        ("None", 36, str(2**60)), ("None", 36, "5"), (str(2**60), 36, str(2**60)), (str(2**60 + 1), 37, str(2**60)),
        ("5", 37, "5"), ("5", 1, "5"), ("None", 0, "None")])
    assert len({r.first_key for r in got}) == 4
