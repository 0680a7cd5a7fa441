"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space; NULL counts as empty. The hash of a text is its key, and
the first bits of the key lead through a directory to a bucket. The directory
starts with one bucket and doubles as long as a bucket is overfull, which splits
in two. A bucket that no more bits can split, because one text is repeated very
often, gets overflow pages instead, over which its rows are dealt.

Only texts whose key occurs twice or more are shuffled. Each task owns the keys of
some buckets and compares their texts byte for byte; different texts under one
key are chained as entries of their own. The index holds one entry for every
different text, so that later deliveries can be looked up in it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.text import SPACES
from carepath.operators.membership import likely_members
from carepath.sources.workspace import materialize, run_dir

#: The directory has at most 2 ** 16 slots, which bounds what is broadcast.
MOST_BITS = 16
#: Text that a bucket holds before it splits.
BUCKET_BYTES = 2_000_000


def normalised(text: Column) -> Column:
    """The text with one space for each run of white space."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(r"[\t-\r]|\x20\x20"), F.regexp_replace(text, f"[{SPACES}]+", " ")).otherwise(text)


def grow_directory(load: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every slot, named by its first slot, for the ``load`` of the
    slots, whose number is a power of two."""
    bits = len(load).bit_length() - 1
    depth = np.zeros(len(load), int)
    for level in range(bits):
        width = len(load) >> level
        overfull = load.reshape(-1, width).sum(1) > capacity
        if not overfull.any():
            break
        depth[np.repeat(overfull, width)] = level + 1
    return np.arange(len(load)) >> bits - depth << bits - depth


def _slot() -> Column:
    return F.shiftrightunsigned("key", 64 - MOST_BITS).cast("int")


def _directory(repeated: DataFrame, capacity: int) -> DataFrame:
    """(slot, bucket, pages) for the keys that need a comparison."""
    load = np.zeros(1 << MOST_BITS, np.int64)
    for slot, size in repeated.groupBy(_slot()).agg(F.sum("bytes")).collect():
        load[slot] = size
    bucket = grow_directory(load, capacity)
    pages = np.bincount(bucket, load, len(load))[bucket] // capacity + 1
    rows = zip(range(len(load)), bucket.tolist(), pages.astype(int).tolist())
    return repeated.sparkSession.createDataFrame(list(rows), "slot int, bucket int, pages int")


def sign(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text, key, text_sha256) with the normalised text."""
    return docs.select(F.col(key).alias("id"), normalised(F.col(text)).alias("text")).select(
        "id", "text", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))


def _write_index(signed: DataFrame, texts: DataFrame, path: str, capacity: int) -> None:
    """``signed`` lists the keys of all rows; ``texts`` has their texts too."""
    by_key = signed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    repeated = materialize(by_key.where("n > 1").select("key", "bytes"), "repeated")
    directory = F.broadcast(materialize(_directory(repeated, capacity), "directory"))
    page = F.pmod(F.xxhash64("id"), "pages")
    compared = (likely_members(texts.select("id", "text", "key"), "key", repeated)
                .withColumn("slot", _slot()).join(directory, "slot").withColumn("page", page)
                .repartition("bucket", "page").groupBy("bucket", "page", "key", "text")
                .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    pages = compared.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "n")
    chained = pages.groupBy("bucket", "key", "text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    entries = materialize(chained, "entries")
    single = (signed.join(entries.select("key").distinct(), "key", "left_anti").withColumn("slot", _slot())
              .join(directory, "slot").select("bucket", "key", "text_sha256", F.col("id").alias("keep_id"),
                                              F.lit(1).cast("long").alias("group_size")))
    (entries.unionByName(single).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
     .write.parquet(path))


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                capacity: int = BUCKET_BYTES) -> DataFrame:
    """Index the texts of ``docs`` in a new folder ``path``. Returns (id, key,
    text_sha256) of every row."""
    texts = sign(docs, key, text)
    signed = materialize(texts.select("id", "key", "text_sha256", F.octet_length("text").cast("long").alias("bytes")),
                         "signed")
    _write_index(signed, texts, path, capacity)
    return signed.drop("bytes")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per different text: its bucket and key, the smallest id that has
    it and the number of rows that do."""
    return spark.read.parquet(path)


def known_texts(signed: DataFrame, index: DataFrame) -> DataFrame:
    """``signed`` rows with ``keep_id`` and ``group_size`` of their text's entry,
    NULL for texts that the index does not hold."""
    return signed.join(index.drop("bucket"), ["key", "text_sha256"], "left")


def find_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None,
                    capacity: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: the smallest id with the same text, how many
    rows have it, and whether this row is the one to keep. Rows that repeat both
    id and text cannot be told apart, so all of them are kept or none; a row
    without an id is kept only if no row with its text has one."""
    path = path or run_dir(docs.sparkSession, "texts")
    signed = write_index(docs, path, key, text, capacity)
    copies = read_index(docs.sparkSession, path).where("group_size > 1")
    found = known_texts(signed, copies)
    keep = F.when(F.isnull("group_size"), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(key), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
