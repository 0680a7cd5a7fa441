"""Documents whose sets of five-word shingles overlap by a given Jaccard share.

PartEnum signatures find the pairs. Shingle hashes are the feature domain. For a
band of set sizes it is divided into so many equal parts that two sets that are
similar enough must agree completely on some part where neither is empty: they
differ in fewer features than either has parts with features. One signature
stands for each such part's content. A set near the upper edge of its band is
signed for the next band too, so partners of different size still meet. Sets too
small to fill enough parts have their smallest features as signatures instead: as
many as they can lack in a partner, and one more, of which similar sets share one.

Of its parts a set lists only as many as it can differ in, and one more; both
partners list the fullest parts first, so they still share one. ``RESERVE`` more
are listed so that signatures shared by more than ``COMMON`` different sets (from
lines and passages that many documents quote) can be left out: any similar pair
has another one in common. Only sets that consist mostly of common signatures,
members of large groups of near copies, are looked up there as well. First each
meets two members of every such signature: one drawn anew for each, and the one
with most common signatures, which the others usually stem from. That connects
most of a group with work proportional to its size. Members that still share a
signature without being connected are then compared all with all, in blocks.

Equal sets are one set. Candidates are thinned by size and by a coarse profile of
where in the domain their features lie, which can only rule out pairs below the
threshold, and the rest is verified on the full sets.

A NULL text or one without words has an empty set and links with nothing. Rows are
told apart by a hash of id and text, so rows without an id, and different texts under
one id, are documents of their own; rows that repeat both are one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.blocks import links_between_components
from carepath.llm.shingles import mix, shingle_sets
from carepath.llm.tokens import in_chunks
from carepath.operators.components import connected_components
from carepath.operators.membership import likely_members
from carepath.sources.workspace import materialize

COMMON = 16
RESERVE = 32
PROFILE = 256
#: The largest part of a set's own size that it can differ in at a similarity of 0.75.
_DIFFERS = 3
#: Sets of fewer features are small; their partners have up to a third more.
SMALL = 16


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and profile of every document's set."""
    for batch in batches:
        for first, chunk in in_chunks(batch.column(1).to_pylist()):
            values, sizes = shingle_sets(chunk)
            of = np.repeat(np.arange(len(chunk)), sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
            ends = _offsets(sizes)
            profile = np.bincount(of * PROFILE + (values >> np.uint64(56)).astype(np.int64),
                                  minlength=len(chunk) * PROFILE).clip(max=32767).astype(np.int16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(chunk)), pa.array(sizes.astype(np.int64)),
                 pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(chunk) + 1, dtype=np.int32) * PROFILE, pa.array(profile)),
                 batch.column(2).slice(first, len(chunk))],
                names=["row_key", "size", "fingerprint", "profile", "doc_id"])


def signatures(values: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For small sets and their partners, then for a set's own size band and the
    next one where partners may be: signatures, the set each belongs to, and how
    many of its set can be spared."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    least = (3 * sizes[of] < 4 * SMALL) & (np.arange(len(of)) - _offsets(sizes)[of] <= sizes[of] // 4)
    yield mix(~values[least]), of[least], np.zeros(least.sum(), np.int64)
    band = lambda n: np.floor(np.log2(np.maximum(n, 1)) / 2).astype(np.int64)
    own, largest_partner = band(sizes), band(sizes / 0.75)
    for bands, used in ((own, sizes >= SMALL), (own + 1, (sizes >= SMALL) & (largest_partner > own))):
        inside = used[of]
        v, o = values[inside], of[inside]
        if not len(v):
            continue
        bits = (2 * bands[o] + 1).astype(np.uint64)
        part = v >> (np.uint64(64) - bits)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (o[1:] != o[:-1])]))
        content = mix(np.add.reduceat(mix(v), starts) + bits[starts])
        filled, o = np.diff(np.append(starts, len(v))), o[starts]
        order = np.lexsort((content, -filled, o))
        content, o = content[order], o[order]
        parts = np.bincount(o, minlength=len(sizes))
        needed = sizes // _DIFFERS + 1
        listed = np.arange(len(o)) - _offsets(parts)[o] < needed[o] + RESERVE
        spare = np.minimum(parts - needed, RESERVE)
        yield content[listed], o[listed], spare[o[listed]]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        for first, chunk in in_chunks(batch.column(1).to_pylist()):
            for content, of, spare in signatures(*shingle_sets(chunk)):
                for i in range(0, len(content), 200_000):
                    cut = slice(i, i + 200_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(content[cut].view(np.int64)), pa.array(names[first + of[cut]], batch.schema[0].type),
                         pa.array(spare[cut].astype(np.int16))], names=["signature", "row_key", "spare"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, chunk in in_chunks(batch.column(1).to_pylist()):
            values, sizes = shingle_sets(chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(chunk)),
                 pa.ListArray.from_arrays(_offsets(sizes).astype(np.int32), pa.array(values.view(np.int64)))],
                names=["id", "features"])


def _candidates(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of sets to compare first, from (signature, id, spare), and
    (signature, id) of the sets that can have similar ones beyond these pairs."""
    bucket = Window.partitionBy("signature")
    counted = materialize(shared.withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1"), "signatures")
    rare = counted.where(F.col("n") <= COMMON).select("signature", "id")
    pairs = (rare.join(rare.withColumnRenamed("id", "b"), "signature").where("id < b")
             .select(F.col("id").alias("a"), "b"))
    common = counted.where(F.col("n") > COMMON).select("signature", "id", "spare")
    # a set with more common signatures than it can spare stays in their buckets
    mostly_common = common.groupBy("id").agg(
        F.count(F.lit(1)).alias("common"), F.min("spare").alias("spare")).where("common > spare").select("id", "common")
    crowded = materialize(common.select("signature", "id").join(mostly_common, "id"), "crowded")
    drawn = F.min(F.struct(F.xxhash64("signature", "id"), "id")).over(bucket)["id"]
    central = F.max(F.struct("common", "id")).over(bucket)["id"]
    met = crowded.withColumns({"drawn": drawn, "central": central}).select(
        "id", F.explode(F.array("drawn", "central")).alias("other")).where("id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    return pairs.union(met).distinct(), crowded.select("signature", "id")


def _features(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The sets of the documents in ``ids``, with its other columns."""
    return (likely_members(rows, "row_key", ids.select("id")).mapInArrow(_sets, "id long, features array<long>")
            .join(ids, "id").dropDuplicates(["id"]))


def _left_over(rows: DataFrame, crowded: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Links between sets that share a common signature but are not connected by
    ``groups``; None if there are no such sets."""
    found = crowded.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = F.min("component").over(Window.partitionBy("signature"))
    touching = materialize(found.select("component", least.alias("least")).where("component != least").distinct(), "touching")
    if touching.isEmpty():
        return None
    crowds = connected_components(touching).select(F.col("id").alias("component"), F.col("component").alias("crowd"))
    members = materialize(found.select("id", "component").distinct().join(crowds, "component"), "crowds")
    return links_between_components(materialize(_features(rows, members), "features"))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells the rows of a table of documents apart."""
    return F.xxhash64(doc_id, text)


def link_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, the size of its set, and
    ``component_id``, the smallest document id reachable over pairs with a Jaccard
    similarity of at least 0.75, itself included; NULL if none of them has an id.
    ``row_key`` and ``first_key`` are the keys of this row and of the first one of
    its group, which ``row_key()`` gives for the rows of ``documents``."""
    rows = documents.select(row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    marks = materialize(rows.mapInArrow(
        _marks, f"row_key long, size long, fingerprint long, profile array<short>, doc_id {id_type}"), "marks")
    equal = ["size", "fingerprint"]
    classes = materialize(marks.where("size > 0").groupBy(*equal).agg(
        F.min("row_key").alias("id"), F.first("profile").alias("profile")), "classes")
    member = materialize(marks.select("row_key", "doc_id", *equal).join(classes.select("id", *equal), equal, "left"), "members")

    rows = rows.select("row_key", "text")
    # Of equal sets one is enough; the join below drops the few others that pass by chance.
    signed = likely_members(rows, "row_key", classes.select("id")).mapInArrow(_signed, "signature long, row_key long, spare short")
    met = materialize(signed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("signature")))
                      .where("n > 1").drop("n"), "signatures")
    shared = met.join(classes.select("id"), F.col("row_key") == F.col("id")).groupBy("signature", "id").agg(
        F.min("spare").alias("spare"))

    side = lambda name: classes.select(F.col("id").alias(name), F.col("size").alias(f"{name}_size"),
                                       F.col("profile").alias(f"{name}_profile"))
    apart = F.aggregate(F.zip_with("a_profile", "b_profile", lambda x, y: F.abs(x.cast("int") - y.cast("int"))),
                        F.lit(0), lambda total, x: total + x)
    sizes = F.col("a_size") + F.col("b_size")
    # similar sets differ in at most a seventh of their sizes' sum
    candidates, crowded = _candidates(shared)
    near = materialize(candidates.join(side("a"), "a").join(side("b"), "b").where(
        F.when(4 * F.least("a_size", "b_size") >= 3 * F.greatest("a_size", "b_size"), 7 * apart <= sizes)
        .otherwise(False)).select("a", "b", sizes.alias("sizes")), "pairs")

    involved = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    features = materialize(_features(rows, involved), "features")
    both = F.size(F.array_intersect("x.features", "y.features"))
    links = (near.join(features.alias("x"), F.col("a") == F.col("x.id")).join(features.alias("y"), F.col("b") == F.col("y.id"))
             .where(100 * both >= 75 * (F.col("sizes") - both)).select("a", "b"))
    groups = connected_components(links)
    left_over = _left_over(rows, crowded, groups)
    if left_over is not None:
        groups = connected_components(groups.union(left_over))
    grouped = materialize(member.join(groups, "id", "left").select(
        "row_key", "doc_id", "size", F.coalesce("component", "id", "row_key").alias("component")), "grouped")
    first = grouped.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first"))
    return grouped.join(first, "component").select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("first.doc_id").alias("component_id"), "row_key",
        F.col("first.row_key").alias("first_key"))
