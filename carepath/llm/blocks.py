"""Links between sets of large groups, by comparing all with all in blocks.

Where too many sets have the same features in common to list their pairs, they are
cut into blocks, and each task compares one block with another. Sets that are known
to be connected are not compared, and of the links found in a task only those that
connect something new are returned, so the result stays small however dense a
group is. Sizes are banded so that only blocks of comparable sizes meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets in a block, and features of all its sets, on average at most.
BLOCK_SETS = 2048
BLOCK_FEATURES = 2_000_000
PROFILE = 256


def _side(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Ids, components, features, sizes, and how many features fall in each part of the domain."""
    features = [np.asarray(x.values) for x in table["features"]]
    sizes = np.array([len(x) for x in features], np.int64)
    part = (np.concatenate(features).view(np.uint64) >> np.uint64(56)).astype(np.int64)
    profile = np.bincount(np.repeat(np.arange(len(features)), sizes) * PROFILE + part, minlength=len(features) * PROFILE)
    return (table["id"].to_numpy(), table["component"].to_numpy().copy(), features, sizes,
            profile.reshape(-1, PROFILE).astype(np.int32))


def _compare(table: pa.Table) -> pa.Table:
    """Links between the two sides of a table that connect different components,
    at a Jaccard similarity of at least 0.75."""
    links = []
    left = np.asarray(table["first"].to_numpy(), bool)
    if left.any() and not left.all():
        ids, own, features, sizes, profiles = _side(table.filter(pa.array(left)))
        other_ids, other, other_features, other_sizes, other_profiles = _side(table.filter(pa.array(~left)))
        for i in range(len(ids)):
            able = np.flatnonzero((other != own[i]) & (4 * np.minimum(other_sizes, sizes[i])
                                                       >= 3 * np.maximum(other_sizes, sizes[i])))
            apart = np.abs(other_profiles[able] - profiles[i]).sum(1)
            for j in able[7 * apart <= other_sizes[able] + sizes[i]]:
                if other[j] == own[i]:
                    continue
                both = len(np.intersect1d(features[i], other_features[j], assume_unique=True))
                if 100 * both >= 75 * (sizes[i] + other_sizes[j] - both):
                    links.append((ids[i], other_ids[j]))
                    joined = other[j]
                    own[own == joined] = own[i]
                    other[other == joined] = own[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_between_components(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all similar sets of a ``crowd`` that are not in one
    ``component`` yet. ``sets`` has the columns crowd, component, id and features,
    the distinct hashes of a set."""
    # similar sets differ in size by a third at most, so their bands are the same or neighbours
    banded = sets.withColumn("band", F.floor(F.log(F.size("features").cast("double")) / F.log(F.lit(4 / 3)) + 1e-9))
    counts = banded.groupBy("crowd", "band").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum(F.size("features")) / BLOCK_FEATURES)).alias("blocks"))
    placed = banded.join(counts, ["crowd", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
    blocks = counts.select("crowd", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    x, y = blocks.alias("x"), blocks.alias("y")
    side = lambda name, first: F.struct(F.lit(first).alias("first"), F.col(f"{name}.band").alias("band"),
                                        F.col(f"{name}.block").alias("block"))
    meetings = x.join(y, (F.col("x.crowd") == F.col("y.crowd")) & (
        ((F.col("x.band") == F.col("y.band")) & (F.col("x.block") <= F.col("y.block")))
        | (F.col("x.band") + 1 == F.col("y.band")))).select(
        F.col("x.crowd").alias("crowd"), F.xxhash64("x.crowd", "x.band", "x.block", "y.band", "y.block").alias("meeting"),
        F.explode(F.array(side("x", True), side("y", False))).alias("side")).select("crowd", "meeting", "side.*")
    return (placed.join(meetings, ["crowd", "band", "block"]).select("meeting", "first", "id", "component", "features")
            .groupBy("meeting").applyInArrow(_compare, "a long, b long"))
