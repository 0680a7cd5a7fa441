"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of -1 and 1. Three letters in a row are
bound into one vector by shifting each letter's vector by its place and
multiplying them; a text's vector is the sum over all its letter triples. Such
vectors are nearly orthogonal unless texts share triples, so the cosine between
a text and a language's prototype, the mean of its training texts, tells how
alike their spelling is. Runs of anything that is not a letter count as one gap.

Prototypes are learned from a sample of at most about ``sample`` different texts a
language, each counted once; prediction covers every text whole. A NULL text or one without letters
is ``und`` with score 0. Training rows without a text or language are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.tokens import in_chunks

DIMENSIONS = 512
CHUNK_CHARS = 500_000
#: Largest table of texts by distinct triples, and most distinct triples bound at once;
#: beyond either, triples are bound in blocks.
MOST_COUNTS = 16_000_000
MOST_BOUND = 32_000
BLOCK = 8192
UNKNOWN = "und"
_SCALE = 2 ** 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(maxsize=20_000)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _add_triples(vectors: np.ndarray, chars: np.ndarray, owner: np.ndarray) -> None:
    """Adds the bound vectors of all letter triples of a stretch to those of their texts.
    Distinct triples are bound once if texts share them, in blocks of bounded size otherwise."""
    place, letters = pd.factorize(chars)
    place = place.astype(np.int64)
    inside = (chars[1:-1] != 0) & (owner[2:] == owner[:-2])
    if not inside.any():
        return
    triple, distinct = pd.factorize(((place[:-2] * len(letters) + place[1:-1]) * len(letters) + place[2:])[inside])
    of = np.stack([_letter(int(c)) for c in letters])

    def bound(codes: np.ndarray) -> np.ndarray:
        a, b, c = codes // len(letters) ** 2, codes // len(letters) % len(letters), codes % len(letters)
        return np.roll(of[a], 2, 1) * np.roll(of[b], 1, 1) * of[c]

    first = owner[0]
    own = owner[:-2][inside] - first
    n_texts = int(own[-1]) + 1
    if n_texts * len(distinct) <= MOST_COUNTS and len(distinct) <= MOST_BOUND:
        counts = np.bincount(own * len(distinct) + triple, minlength=n_texts * len(distinct))
        vectors[first:first + n_texts] += counts.reshape(n_texts, -1).astype(np.float32) @ bound(distinct)
        return
    pairs, counts = np.unique(own * len(distinct) + triple, return_counts=True)
    for start in range(0, len(pairs), BLOCK):
        text, code = np.divmod(pairs[start:start + BLOCK], len(distinct))
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        vectors[first + text[starts]] += np.add.reduceat(
            bound(distinct[code]) * counts[start:start + BLOCK, None].astype(np.float32), starts)


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vectors of texts, one row each; zeros for texts without a letter."""
    coded = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
    gap = np.zeros(1, np.uint32)
    chars = np.concatenate([x for c in coded for x in (gap, c, gap)])
    owner = np.repeat(np.arange(len(texts)), [len(c) + 2 for c in coded])
    chars = np.where(_is_letter()[chars], chars, 0)
    kept = np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0) | (owner[1:] != owner[:-1])])
    chars, owner = chars[kept], owner[kept]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(chars) - 2, CHUNK_CHARS):
        _add_triples(vectors, chars[start:start + CHUNK_CHARS + 2], owner[start:start + CHUNK_CHARS + 2])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(documents: DataFrame, text: str = "text", language: str = "lang",
                     sample: int = 5000) -> dict[str, np.ndarray]:
    """A unit vector for each language: the mean of its texts' vectors less the
    mean of all languages, so that what all have in common does not count."""
    rows = documents.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "text is not null and lang is not null")
    counts = dict(rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return {}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, sample / n)).otherwise(share)
    drawn = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
             .groupBy("lang", F.xxhash64("text")).agg(F.first("text").alias("text")).select("text", "lang"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for first, chunk in in_chunks(batch.column(0).to_pylist(), CHUNK_CHARS):
                vectors = np.rint(text_vectors(chunk) * _SCALE).astype(np.int64)
                own = names[first:first + len(chunk)]
                for name in set(own):
                    total[name] = total.get(name, 0) + vectors[own == name].sum(0)
        for name, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS)),
                                              pa.array(vector)], names=["lang", "place", "value"])

    added = drawn.mapInArrow(sums, "lang string, place long, value long").groupBy("lang", "place").sum("value")
    means = {name: np.zeros(DIMENSIONS) for name in sorted(counts)}
    for name, place, value in added.collect():
        means[name][place] = value
    unit = lambda v: v / max(np.linalg.norm(v), 1e-9)
    means = {name: unit(v) for name, v in means.items()}
    common = np.mean(list(means.values()), axis=0) if len(means) > 1 else 0
    return {name: unit(v - common) for name, v in means.items()}


def predict_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], doc_id: str = "doc_id",
                      text: str = "text", *keep: Column) -> DataFrame:
    """doc_id, the ``keep`` columns, ``lang_pred`` and ``score``: the cosine with
    the nearest prototype, moved from -1..1 to 0..1."""
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS).T
    rows = documents.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), *keep)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for _, chunk in in_chunks(batch.column(0).to_pylist(), CHUNK_CHARS):
                vectors = text_vectors(chunk)
                known = vectors.any(1) & (len(prototypes) > 0)
                cosine = vectors @ matrix if len(prototypes) else np.zeros((len(chunk), 1))
                best.append(np.where(known, cosine.argmax(1), len(prototypes)))
                score.append(np.where(known, (1 + cosine.max(1).clip(-1, 1)) / 2, 0))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], pa.array(names[np.concatenate(best)], pa.string()),
                     pa.array(np.concatenate(score), pa.float64())],
                    names=[*batch.schema.names[1:], "lang_pred", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double")
