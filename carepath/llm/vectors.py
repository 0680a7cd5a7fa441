"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere, and a vector belongs to every filter it
leans towards by more than a threshold. Vectors with a high cosine share filters
almost surely, others seldom do, so only vectors of a common filter are compared.
The directions are a product code: the coordinates are split in two halves with a
random codebook each, and every pair of codewords is one direction. A vector's
score for a direction is the sum of two half scores, so all directions over the
threshold are listed from two sorted lists without scoring each direction.

Codebooks are added, each after a random rotation of its own, until vectors at the
threshold share a filter in ``RECALL`` of cases. Both that share and the score that
gives a vector its number of filters are measured on random vectors for the size of
the table, so recall does not fall as the table grows.

Equal vectors are compared once, as one vector with copies. Vectors of a common
filter are compared by the signs of 128 random projections, and what is left of
them once, in double precision. Vectors that are NULL, zero or hold NULL or
non-finite numbers, and those without a label, link with nothing. Repeated rows and
ids count as vectors of their own; a group is named by the smallest id in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.components import connected_components
from carepath.sources.workspace import materialize

#: Filters of one codebook that a vector belongs to, and vectors in a filter, on average.
FILTERS_EACH = 4
VECTORS_EACH = 32
#: Share of the pairs at the threshold that are to meet in a filter.
RECALL = 0.99
MOST_BOOKS = 16
#: Vectors are filled up with zeros to this length, so that both halves of a rotated one vary.
SHORTEST = 16
#: Vectors of a filter that one task compares with the whole filter, on average.
PART = 1024
SIGNS = 128
#: Scores of half vectors held at a time.
MOST_SCORES = 4_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@lru_cache(maxsize=64)
def _book(width: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the codewords of both halves."""
    rng = np.random.default_rng((width, words, seed))
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    halves = width // 2, width - width // 2
    return rotation, *[_unit(rng.standard_normal((words, n))) * math.sqrt(n / width) for n in halves]


def _half_scores(vectors: np.ndarray, words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rotation, first, second = _book(vectors.shape[1], words, seed)
    turned = vectors @ rotation
    return turned[:, :len(first[0])] @ first.T, turned[:, len(first[0]):] @ second.T


def cap_filters(vectors: np.ndarray, words: int, least: float, seed: int) -> list[np.ndarray]:
    """For every unit vector, the numbers of the filters of a codebook whose score
    is ``least`` or more, and of its best one, ascending."""
    step = max(1, MOST_SCORES // words)
    if len(vectors) > step:
        return [f for i in range(0, len(vectors), step) for f in cap_filters(vectors[i:i + step], words, least, seed)]
    first, second = _half_scores(vectors, words, seed)
    order = np.argsort(-second, axis=1)
    falling = -np.take_along_axis(second, order, 1)
    found = []
    for a, b, places in zip(first, falling, order):
        able = np.flatnonzero(a >= least + b[0])
        counts = np.searchsorted(b, a[able] - least, "right")
        rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        listed = np.repeat(able, counts) * words + places[rank]
        found.append(np.union1d(listed, [a.argmax() * words + places[0]]))
    return found


def _least_score(vectors: np.ndarray, words: int) -> float:
    """The score that a vector reaches in ``FILTERS_EACH`` filters of a codebook on average."""
    first, second = _half_scores(vectors, words, 0)
    second.sort(axis=1)
    low, high = -1.0, 1.0
    for _ in range(30):
        middle = (low + high) / 2
        reached = sum(words * words - np.searchsorted(b, middle - a).sum() for a, b in zip(first, second))
        low, high = (middle, high) if reached > FILTERS_EACH * len(vectors) else (low, middle)
    return high


def plan_filters(width: int, size: int, threshold: float, pairs: int = 400) -> tuple[int, float, int]:
    """Codewords of a half, least score and number of codebooks for ``size``
    vectors of a length, measured on random pairs whose cosine is ``threshold``."""
    words = max(8, math.ceil(math.sqrt(size * FILTERS_EACH / VECTORS_EACH)))
    rng = np.random.default_rng(width)
    x, y = _unit(rng.standard_normal((pairs, width))), rng.standard_normal((pairs, width))
    y = threshold * x + math.sqrt(max(0.0, 1 - threshold ** 2)) * _unit(y - (x * y).sum(1, keepdims=True) * x)
    least = _least_score(x[:64], words)
    met = np.zeros(pairs, bool)
    for books in range(1, MOST_BOOKS + 1):
        met |= [len(np.intersect1d(a, b)) > 0 for a, b in
                zip(cap_filters(x, words, least, books), cap_filters(y, words, least, books))]
        if met.mean() >= RECALL:
            break
    return words, least, books


def _signs(vectors: np.ndarray) -> np.ndarray:
    """Signs of random projections of every vector, packed into two numbers."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], SIGNS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def _most_different(threshold: float) -> int:
    """Signs that differ between vectors at the threshold, all but once in a million."""
    share = math.acos(threshold) / math.pi
    return math.ceil(SIGNS * share + 5.5 * math.sqrt(SIGNS * share * (1 - share)))


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of vectors x and y of equal length that are alike enough."""
    for batch in batches:
        x, y = batch["x"], batch["y"]
        alike = np.zeros(len(batch), bool)
        widths = np.diff(x.offsets.to_numpy())
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            left, right = (side.values.to_numpy()[side.offsets.to_numpy()[own, None] + np.arange(width)] for side in (x, y))
            alike[own] = np.einsum("ij,ij->i", left, right) >= threshold
        yield batch.select(["a", "b"]).filter(pa.array(alike))


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of a common filter whose signs mostly agree. A filter with
    many vectors is dealt out in parts, and every part meets the whole filter."""
    crowded = members.groupBy("filter").count().where(F.col("count") > PART).select(
        "filter", F.ceil(F.col("count") / PART).alias("parts"))
    dealt = members.join(materialize(crowded, "filters"), "filter", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    x = dealt.withColumn("part", F.pmod(F.xxhash64("key"), "parts")).alias("x")
    y = dealt.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    differing = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("signs", "more_signs")), F.lit(0))
    return x.join(y, (F.col("x.filter") == F.col("y.filter")) & (F.col("x.part") == F.col("y.part"))
                  & (F.col("x.key") < F.col("y.key")) & (differing <= _most_different(threshold))).select(
        F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()


def link_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """One row per vector: ``n_links``, other vectors of its label at least
    ``threshold`` alike; ``component_id``, the smallest id it reaches by links;
    and ``kept``, whether that is its own."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    comparable = F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    classes = materialize(rows.where(comparable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn(
        "key", F.xxhash64("label", "vector")), "vectors")
    sizes = classes.groupBy(F.greatest(F.size("vector"), F.lit(SHORTEST)).alias("width")).count().collect()
    plans = {width: plan_filters(width, size, threshold) for width, size in sizes}

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            widths = np.diff(lists.offsets.to_numpy())
            values, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            filters, units = [None] * len(widths), [None] * len(widths)
            signs = np.zeros((len(widths), 2), np.int64)
            for width in np.unique(widths):  # vectors of different length never compare
                own = np.flatnonzero(widths == width)
                block = values[starts[own, None] + np.arange(width)]
                block = _unit(block / np.abs(block).max(1, keepdims=True))
                filled = np.pad(block, ((0, 0), (0, max(0, SHORTEST - width))))
                words, least, books = plans[filled.shape[1]]
                signs[own] = _signs(filled)
                listed = zip(*[cap_filters(filled, words, least, seed) for seed in range(1, books + 1)])
                for i, unit, found in zip(own, block, listed):
                    units[i] = unit
                    filters[i] = np.concatenate([f * (MOST_BOOKS + 1) + seed for seed, f in enumerate(found, 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("key"), pa.array(units, pa.list_(pa.float64())),
                 pa.array(signs[:, 0]), pa.array(signs[:, 1]), pa.array(filters, pa.list_(pa.int64()))],
                names=["label", "key", "unit", "signs", "more_signs", "filters"])

    listed = materialize(classes.select("label", "key", "vector").mapInArrow(
        list_filters, f"label {dict(classes.dtypes)['label']}, key long, unit array<double>, signs long, more_signs long, "
                      "filters array<long>"), "vectors")
    members = listed.select("key", "signs", "more_signs", "label", F.size("unit").alias("width"),
                            F.explode("filters").alias("filter")).select(
        F.xxhash64("label", "width", "filter").alias("filter"), "key", "signs", "more_signs")
    side = lambda key, name: listed.select(F.col("key").alias(key), F.col("unit").alias(name),
                                           F.struct("label", F.size("unit")).alias(f"{name}_kind"))
    met = _candidates(members, threshold).join(side("a", "x"), "a").join(side("b", "y"), "b").where("x_kind = y_kind")
    links = materialize(met.select("a", "b", "x", "y").mapInArrow(
        lambda batches: _verify(batches, threshold), "a long, b long"), "links")
    copies = classes.select("key", "copies")
    linked = (links.select(F.col("a").alias("key"), F.col("b").alias("other"))
              .union(links.select("b", "a")).join(copies.withColumnRenamed("key", "other"), "other")
              .groupBy("key").agg(F.sum("copies").alias("others")))
    groups = classes.select("key", "id").join(connected_components(links).withColumnRenamed("id", "key"), "key")
    named = groups.join(groups.groupBy("component").agg(F.min("id").alias("first")), "component").select("key", "first")
    per_class = classes.join(linked, "key", "left").join(named, "key", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("first", "id").alias("component_id"))
    return rows.join(per_class, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
