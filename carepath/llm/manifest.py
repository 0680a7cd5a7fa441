"""A Merkle manifest of a dataset: one root that vouches for every document.

The digest of a document's fields is a leaf. The leaves of a source, by id, are
hashed in runs of three until one digest is left, its subroot; the subroots, by
source, are hashed in the same way to the root. With the digests beside its way
to the root, a document can be checked without the others.

Each row keeps its place. On the way up, the node of a level stands at the first
leaf below it, so its neighbours stand a fixed number of rows before and after:
windows with fixed offsets read them, masked by the node's place in its run. A
window covers a block of leaves that no run crosses, not a whole source; the tops
of the blocks are then hashed in the same way, so no source is too large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.operators.joins import broadcast_if_small
from carepath.operators.keys import with_dense_id
from carepath.sources.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that are hashed together.
RUN = 3
#: Levels hashed within one block, which then holds RUN ** LEVELS nodes.
LEVELS = 7


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: str) -> Column:
    """Digest of a row: every value with its size in bytes before it, or ``-``."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return digest(*parts)


def _climb(nodes: DataFrame, levels: int) -> tuple[DataFrame, Column]:
    """Hash up to ``levels`` levels of every block. ``nodes`` has ``tree``,
    ``place``, ``size`` (nodes of its tree) and ``node``. Afterwards ``node``, at
    the first row of a block, is the block's top. Also returns the steps from each
    row to there: the digests on its ``left`` and on its ``right``."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels))
    steps = []
    for level in range(levels):
        span = RUN ** level
        slot = F.floor(F.col("place") / span) % RUN
        before = {f"_before{i}": F.lag("node", i * span).over(block) for i in range(RUN - 1, 0, -1)}
        after = {f"_after{i}": F.lead("node", i * span).over(block) for i in range(1, RUN)}
        left = F.concat_ws("", *[F.when(slot >= i, F.col(f"_before{i}")) for i in range(RUN - 1, 0, -1)])
        right = F.concat_ws("", *[F.when(slot < RUN - i, F.col(f"_after{i}")) for i in range(1, RUN)])
        is_node, is_parent = F.col("place") % span == 0, F.col("place") % (RUN * span) == 0
        nodes = nodes.withColumns(before | after).withColumns({
            f"_left{level}": F.when(is_node, left), f"_right{level}": F.when(is_node, right),
            "node": F.when(F.col("size") <= span, F.col("node")).when(is_parent, digest(F.col("node"), right)),
        }).drop(*before, *after)
        above = lambda c: F.last(f"{c}{level}", ignorenulls=True).over(block.rowsBetween(Window.unboundedPreceding, 0))
        steps.append(F.when(F.col("size") > span, F.struct(above("_left").alias("left"), above("_right").alias("right"))))
    return nodes, F.array_compact(F.array(*steps))


def add_paths(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` with ``steps`` to the top of their tree and that ``top``. No tree
    has more than ``most`` nodes."""
    levels = min(LEVELS, max(1, math.ceil(math.log(max(most, 1), RUN))))
    width = RUN ** levels
    climbed, steps = _climb(nodes, levels)
    tops = materialize(climbed.where(F.col("place") % width == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), "node"), "tops")
    if most > width:
        tops = add_paths(tops, -(-most // width))
    else:
        tops = tops.select("tree", "place", F.array().cast("array<struct<left:string,right:string>>").alias("steps"),
                           F.col("node").alias("top"))
    tops = tops.select("tree", F.col("place").alias("block"), F.col("steps").alias("_above"), "top")
    return climbed.withColumn("steps", steps).join(tops, ["tree", "block"]).select(
        *[c for c in nodes.columns if c != "node"], F.concat("steps", "_above").alias("steps"), "top")


def _largest(sizes: DataFrame) -> int:
    return sizes.agg(F.max("size")).first()[0] or 0


def build_manifest(docs: DataFrame, key: str = "doc_id", source: str = "source",
                   fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """One row per document: its ``leaf``, the ``subroot`` of its source, the
    ``root``, and the ``steps`` from its leaf to the root, each with the digests
    ``left`` and ``right`` of it. NULL is a source of its own and comes first;
    rows with one id are ordered by their leaves."""
    leaves = materialize(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                     leaf(*fields).alias("leaf")), "leaves")
    placed = with_dense_id(leaves, ["source", "id", "leaf"], "row")
    # The first row of a source names its tree, since the rows are ordered by source.
    trees = materialize(placed.groupBy("source").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    small, _ = broadcast_if_small(trees.withColumnRenamed("source", "_source"))
    nodes = placed.join(small, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "leaf", "tree", (F.col("row") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("node"))
    paths = add_paths(nodes, _largest(trees))

    sources = trees.count()
    subroots = with_dense_id(paths.where("place = 0").select(F.col("tree").alias("first"), F.col("top").alias("node")),
                             ["first"], "row")
    roots = add_paths(subroots.select("first", F.lit(0).alias("tree"), (F.col("row") - 1).alias("place"),
                                      F.lit(sources).alias("size"), "node"), sources)
    return paths.join(roots.select(F.col("first").alias("tree"), F.col("steps").alias("_above"), F.col("top").alias("root")),
                      "tree").select(F.col("id").alias(key), "leaf", F.col("top").alias("subroot"), "root",
                                     F.concat("steps", "_above").alias("steps"))


def proof_digest(steps: Column | str = "steps") -> Column:
    """Digest of all digests beside a document's way to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(start: Column, steps: Column | str = "steps") -> Column:
    """The root that a leaf and its steps lead to."""
    return F.aggregate(steps, start, lambda node, s: digest(s["left"], node, s["right"]))


def verify_documents(manifest: DataFrame, received: DataFrame, key: str = "doc_id",
                     fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``manifest`` with the ``folded_root`` of the ``received`` documents and
    whether it is the root. Documents that did not arrive, or have no id to find
    them by, are not verified; an id that arrives twice is checked twice."""
    arrived = received.select(key, leaf(*fields).alias("_received"))
    return manifest.join(arrived, key, "left").withColumn("folded_root", fold(F.col("_received"))).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_received")
