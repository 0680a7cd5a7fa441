"""Removing lines that a corpus repeats, word for word or nearly so.

Equal lines are one line with several places. Of every distinct line, MinHash values
over all its five-character shingles are grouped into bands, and lines that agree on a
band are compared: exactly, by the Jaccard similarity of their shingles. Lines
connected by such pairs form a group, of which the first place, by document id and
line number, stays.

Lines shorter than ``shortest`` characters are left alone: headings, list marks
and the like repeat without being copies. NULL texts stay NULL. A document given
twice with one id and text counts once and keeps or loses its lines in both rows.

Shingles are hashed and compared in Arrow batches with numpy, which takes a fraction
of the time of Spark's array functions; everything else is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.shingles import mix
from carepath.llm.tokens import in_chunks
from carepath.operators.components import connected_components
from carepath.operators.membership import likely_members
from carepath.sources.workspace import materialize

#: Lines that are 75% alike agree on a band in 99% of cases, 40% alike in 27%.
BANDS, ROWS = 12, 4
WIDTH = 5
#: Characters hashed at a time, so that the work stays in the processor's cache.
CHUNK_CHARS = 200_000
#: Lines of a band that one task compares with the whole band, on average.
PART = 256
#: Bits of two sketches that may differ. Of 2 bits for each MinHash value, 12 differ on
#: average if lines are 75% alike, and more than 25 in one case of a thousand.
MOST_DIFFERENT = 25

BITS = ("bits", "more_bits")
_seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)


def _places(documents: DataFrame, text: str, doc_id: str, shortest: int) -> DataFrame:
    """Every line long enough, with its hash ``line_id`` and its place."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text"))
    return (rows.select("doc_id", "doc", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
            .where(F.length("line") >= shortest).withColumn("line_id", F.xxhash64("line")))


def min_hashes(lines: list[str]) -> np.ndarray:
    """For every line, the smallest value of its shingles under each of ``BANDS *
    ROWS`` hash functions. A line shorter than a shingle is padded."""
    lines = [line.ljust(WIDTH, "\0") for line in lines]
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(line) for line in lines])
    ends = np.cumsum(lengths)
    value = np.zeros(len(chars) - WIDTH + 1, np.uint64)
    for i in range(WIDTH):
        value = value * np.uint64(0x100000001B3) + chars[i:len(value) + i]
    inside = np.ones(len(chars), bool)
    for i in range(1, WIDTH):
        inside[ends - i] = False
    value = mix(value[inside[:len(value)]]).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths - WIDTH + 1)[:-1]])
    found = np.empty((len(lines), len(_seeds)), np.uint32)
    for i, seed in enumerate(_seeds):
        found[:, i] = np.minimum.reduceat((value ^ seed) * (seed | np.uint32(1)), starts)
    return found


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``line`` by one key for each band, and by two words that hold one bit
    of every MinHash value each."""
    place = np.uint64(1) << np.arange(BANDS * ROWS, dtype=np.uint64)
    for batch in batches:
        for start, lines in in_chunks(batch["line"].to_pylist(), CHUNK_CHARS):
            found = min_hashes(lines).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(lines), 1), np.uint64)
            for i in range(ROWS):
                keys = mix(keys + found[:, i::ROWS] + np.uint64(1))
            words = [(found >> np.uint64(bit) & np.uint64(1)) @ place for bit in (3, 7)]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)),
                                             pa.array(keys.ravel().view(np.int64)))
            part = batch.slice(start, len(lines)).drop_columns(["line"])
            yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(w.view(np.int64)) for w in words], bands],
                                             [*part.schema.names, "bits", "more_bits", "bands"])


@lru_cache(maxsize=256)
def _shingles(line: str) -> frozenset[str]:
    return frozenset(line[i:i + WIDTH] for i in range(max(len(line) - WIDTH + 1, 1)))


def _keep_alike(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
            x, y = _shingles(x), _shingles(y)
            alike.append((1 + threshold) * len(x & y) >= threshold * (len(x) + len(y)))
        yield batch.select(["line_id", "other"]).filter(pa.array(alike, pa.bool_()))


def _alike(lines: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (line_id, other) whose lines are similar enough."""
    involved = pairs.select(F.explode(F.array("line_id", "other")).alias("id")).distinct()
    texts = materialize(
        likely_members(lines.select("line_id", "line"), "line_id", involved)
        .join(involved, F.col("line_id") == F.col("id")).select("id", "line").dropDuplicates(["id"]), "line-texts")
    both = (pairs.join(texts.select(F.col("id").alias("line_id"), F.col("line").alias("x")), "line_id")
            .join(texts.select(F.col("id").alias("other"), F.col("line").alias("y")), "other"))
    return both.select("line_id", "other", "x", "y").mapInArrow(
        lambda batches: _keep_alike(batches, threshold), "line_id long, other long")


def _common() -> Column:
    """Whether the sketches of the sides x and y agree enough to compare the lines."""
    differing = lambda c: F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")))
    return differing("bits") + differing("more_bits") <= MOST_DIFFERENT


def _left_over(met: DataFrame, distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of lines that share a band but are not connected by ``groups``. Each
    band is dealt out in parts, and every part meets the whole band."""
    band = Window.partitionBy("band")
    grouped = met.join(groups.withColumnRenamed("id", "line_id"), "line_id", "left").withColumn(
        "component", F.coalesce("component", "line_id"))
    open_bands = (grouped.withColumns({"least": F.min("component").over(band), "greatest": F.max("component").over(band)})
                  .where("least != greatest").withColumn("parts", F.ceil(F.col("size") / PART))
                  .join(distinct.select("line_id", *BITS), "line_id")
                  .select("band", "line_id", "component", *BITS, "parts"))
    members = materialize(open_bands, "line-bands")
    x = members.withColumn("part", F.pmod(F.xxhash64("line_id"), "parts")).alias("x")
    y = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    return x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") == F.col("y.part"))
                  & (F.col("x.line_id") < F.col("y.line_id")) & (F.col("x.component") != F.col("y.component"))
                  & _common()).select(
        F.col("x.line_id").alias("line_id"), F.col("y.line_id").alias("other")).distinct()


def _groups(lines: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """(id, component) of the lines that are connected by similar lines sharing a
    band. Each line is compared first with the line of its band that has most
    copies and with the one before it, then with all that it is not connected to."""
    keys = distinct.select("line_id", "n", F.explode("bands").alias("band"))
    # Similar lines mostly share several bands with the same members; one of them is enough.
    sizes = keys.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("line_id")).alias("members"))
    shared = materialize(sizes.where("size > 1").groupBy("size", "members").agg(F.min("band").alias("band")).select(
        "band", "size"), "line-bands")
    band = Window.partitionBy("band").orderBy("n", "line_id")
    met = materialize(likely_members(keys, "band", shared).join(shared, "band").select(
        "band", "line_id", "size", F.lag("line_id").over(band).alias("before"),
        F.last("line_id").over(band.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("most")),
        "line-bands")
    neighbours = met.select("line_id", F.explode(F.array("most", "before")).alias("other")).where("line_id != other")
    sketches = distinct.select("line_id", *BITS)
    candidates = neighbours.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b")).distinct()
    pairs = materialize(
        candidates.join(sketches.alias("x"), F.col("a") == F.col("x.line_id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.line_id")).where(_common())
        .select(F.col("a").alias("line_id"), F.col("b").alias("other")), "line-pairs")
    groups = connected_components(_alike(lines, pairs, threshold))
    left_over = materialize(_left_over(met, distinct, groups).join(pairs, ["line_id", "other"], "left_anti"), "line-pairs")
    if left_over.isEmpty():
        return groups
    return connected_components(groups.union(_alike(lines, left_over, threshold)))


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shortest: int = 32, threshold: float = 0.75) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and the number of
    lines removed as ``lines_removed``."""
    lines = _places(documents, text, doc_id, shortest)
    places = lines.select("doc_id", "doc", "line_no", "line_id", "line")
    signed = places.mapInArrow(_sign, f"doc_id {places.schema['doc_id'].dataType.simpleString()}, doc long, line_no int, "
                                      "line_id long, bits long, more_bits long, bands array<long>")
    distinct = materialize(signed.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "doc", "line_no")).alias("place"), F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in (*BITS, "bands")]), "lines")
    groups = _groups(lines, distinct, threshold)
    grouped = distinct.select("line_id", "place", "n").join(
        groups.withColumnRenamed("id", "line_id"), "line_id", "left").where("n > 1 or component is not null")
    grouped = materialize(grouped.withColumn("component", F.coalesce("component", "line_id")), "line-groups")
    first = grouped.groupBy("component").agg(F.min("place").alias("kept"))
    repeated = grouped.join(first, "component").select(F.col("line_id").alias("id"), "kept")
    surplus = (likely_members(lines.select("doc_id", "doc", "line_no", "line_id"), "line_id", repeated)
               .join(repeated, F.col("line_id") == F.col("id"))
               .where((F.col("doc") != F.col("kept.doc")) | (F.col("line_no") != F.col("kept.line_no")))
               .groupBy("doc").agg(F.collect_set("line_no").alias("_surplus")))
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains("_surplus", i)), "\n")
    return (documents.withColumn("_doc", F.xxhash64(doc_id, text))
            .join(surplus.withColumnRenamed("doc", "_surplus_doc"), F.col("_doc") == F.col("_surplus_doc"), "left")
            .withColumn(text, F.when(F.col("_surplus").isNull(), F.col(text)).otherwise(left))
            .withColumn("lines_removed", F.coalesce(F.array_size("_surplus"), F.lit(0)))
            .drop("_doc", "_surplus_doc", "_surplus"))
