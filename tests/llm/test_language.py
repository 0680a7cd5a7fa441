"""Held-out accuracy on made-up languages, and texts without letters."""

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from carepath.llm import language


def _speaker(seed):
    rng = random.Random(seed)
    syllables = ["".join(rng.choice("bcdfglmnprstvz") + rng.choice("aeiouéö")) for _ in range(25)]
    return lambda r, n: " ".join("".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_unknown(spark):
    rng = random.Random(9)
    speakers = {f"l{i}": _speaker(i) for i in range(5)}
    docs = [(i, s(rng, rng.randrange(8, 60)), name, None) for i, (name, s) in
            enumerate(list(speakers.items()) * 120)]
    df = spark.createDataFrame(docs + [(9000, None, "l1", None), (9001, "12 !", "l1", None), (9002, "ba", None, None)],
                               "doc_id long, text string, lang string, score string")
    prototypes = language.learn_prototypes(df.where("doc_id % 3 != 0"))
    rows = {r["doc_id"]: r for r in language.predict_languages(df, prototypes).collect()}
    held = [d for d in docs if d[0] % 3 == 0]
    assert sum(rows[i]["lang_pred"] == lang for i, _, lang, _ in held) > 0.97 * len(held)
    assert rows[9000]["lang_pred"] == rows[9001]["lang_pred"] == "und" and rows[9000]["score"] == 0
    assert rows[9002]["lang_pred"] in speakers and all(0 <= r["score"] <= 1 for r in rows.values())


def test_copies_of_one_text_do_not_crowd_out_the_others(spark):
    rng = random.Random(2)
    speakers = {f"l{i}": _speaker(i) for i in range(3)}
    docs = [(i, s(rng, 30), name) for i, (name, s) in enumerate(list(speakers.items()) * 40)]
    notice = [(1000 + i, "qqq www xxx", "l0") for i in range(4000)]
    schema = "doc_id long, text string, lang string"
    once = language.learn_prototypes(spark.createDataFrame(docs + notice[:1], schema), sample=50)
    often = language.learn_prototypes(spark.createDataFrame(docs + notice, schema), sample=50)
    assert all((once[name] == often[name]).all() for name in speakers)
    rows = language.predict_languages(spark.createDataFrame(docs, schema), often, "doc_id", "text", F.col("lang")).collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) > 0.97 * len(docs)


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.predict_languages(df, language.learn_prototypes(df)).first()["lang_pred"] == "und"
    assert language.predict_languages(df.limit(0), {}).count() == 0


def _plain_vector(text):
    """Every triple bound on its own: letters shifted by their place and multiplied."""
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    spaced = " " + " ".join(letters.split()) + " "
    code = lambda c: language._letter(0 if c == " " else ord(c))
    total = sum(np.roll(code(a), 2) * np.roll(code(b), 1) * code(c) for a, b, c in zip(spaced, spaced[1:], spaced[2:]) if b != " ")
    return total / np.linalg.norm(total)


def test_vectors_equal_plain_binding(monkeypatch):
    rng = random.Random(4)
    wide = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    texts = ["Élan vital, 3 times", "a", wide(40), "ab  cd\n!ab", wide(3) + " mixed " + wide(30)] * 3
    want = np.array([_plain_vector(t) for t in texts])
    assert np.allclose(language.text_vectors(texts), want, atol=1e-5)
    monkeypatch.setattr(language, "MOST_COUNTS", 10)
    monkeypatch.setattr(language, "BLOCK", 7)
    monkeypatch.setattr(language, "CHUNK_CHARS", 11)
    assert np.allclose(language.text_vectors(texts), want, atol=1e-5)


def test_memory_with_a_large_alphabet():
    rng = np.random.default_rng(5)
    wide = lambda n: rng.integers(0x4E00, 0x9000, n).astype("<u4").tobytes().decode("utf-32-le")
    for texts in ([wide(50) for _ in range(10_000)], [wide(2_000_000)]):
        tracemalloc.start()
        vectors = language.text_vectors(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
        assert peak < 600e6
