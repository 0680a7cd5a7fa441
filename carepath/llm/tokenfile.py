"""Token files: the ids of a corpus as wavelet matrices.

Documents are laid out in ascending order of their id and divided into shards.
A shard stores its ids as a wavelet matrix: one plane of bits for each binary
digit of an id, most significant first, where every plane keeps the order that
sorting by the digits before it has made. Counts of ones at regular places let a
reader jump, so single tokens, counts of an id and the places where it occurs
come from the compressed planes without decoding the shard.

A shard is one row of a Parquet dataset: its place, its documents and their
lengths, the planes and their counts of ones. A NULL text has only its end token. Documents with
equal ids are ordered by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.tokens import default_tokenizer, encoder, in_chunks

SHARD_TOKENS = 1_000_000
RANK_STEP = 512
SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                   ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
SHARD_DDL = "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"


class WaveletMatrix:
    """Ids of one shard. ``planes`` are packed bits, most significant first, and
    ``ranks`` the stored counts of ones, which only lookups need."""

    def __init__(self, planes: list[bytes], size: int, ranks: list[bytes] | None = None):
        self.size = size
        self._bytes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones = [np.frombuffer(r, "<u4") for r in ranks or []]

    @staticmethod
    def planes_of(ids: np.ndarray, digits: int) -> list[bytes]:
        planes, ids = [], ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            ones = (ids >> digit & 1).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return planes

    @staticmethod
    def ranks_of(planes: list[bytes]) -> list[bytes]:
        """For every plane, the ones before each ``RANK_STEP``-th place and in all."""
        ranks = []
        for plane in planes:
            ones = np.bitwise_count(np.frombuffer(plane, np.uint8))
            sums = np.add.reduceat(ones, np.arange(0, len(ones), RANK_STEP // 8), dtype=np.int64) if len(ones) else []
            ranks.append(np.concatenate([[0], np.cumsum(sums)]).astype("<u4").tobytes())
        return ranks

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the sort of one plane after another."""
        kind = np.uint16 if len(self._bytes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for digit, packed in enumerate(reversed(self._bytes)):
            ones = np.unpackbits(packed, count=self.size).astype(bool)
            before = np.empty_like(ids)
            zeros = self.size - np.count_nonzero(ones)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | kind(1 << digit)
            ids = before
        return ids.astype(np.uint32)

    def _rank(self, plane: int, place: int) -> int:
        """Ones before ``place``."""
        if not self._ones:
            self._ones = [np.frombuffer(r, "<u4") for r in self.ranks_of([p.tobytes() for p in self._bytes])]
        block = place // RANK_STEP
        rest = self._bytes[plane][block * RANK_STEP // 8:-(-place // 8)]
        return int(self._ones[plane][block]) + int(np.count_nonzero(np.unpackbits(rest, count=place % RANK_STEP)))

    def _zeros(self, plane: int) -> int:
        return self.size - self._rank(plane, self.size)

    def access(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for plane in range(len(self._bytes)):
            bit = self._bytes[plane][place // 8] >> (7 - place % 8) & 1
            ones = self._rank(plane, place)
            place = self._zeros(plane) + ones if bit else place - ones
            found = found << 1 | int(bit)
        return found

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        if token >> len(self._bytes):  # larger than any stored id
            return 0, 0
        start = 0
        for plane in range(len(self._bytes)):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            if token >> (len(self._bytes) - 1 - plane) & 1:
                start, stop = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before ``stop``."""
        start, end = self._range(token, self.size if stop is None else stop)
        return end - start

    def select(self, token: int, k: int) -> int:
        """Place of the ``k``-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle) > k else (middle, high)
        return low

    def places(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending: its run behind the last plane, followed
        back through one plane after another."""
        start, stop = self._range(token, self.size)
        found = np.arange(start, stop)
        for plane in reversed(range(len(self._bytes) if len(found) else 0)):
            ones = np.unpackbits(self._bytes[plane], count=self.size).astype(bool)
            found = np.flatnonzero(ones)[found - self._zeros(plane)] if token >> (len(self._bytes) - 1 - plane) & 1 \
                else np.flatnonzero(~ones)[found]
        return found


def write_token_file(documents: DataFrame, path: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text",
                     tokenizer: str | None = None, shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode all documents and write their shards under ``path``. Texts are
    range-partitioned by document id before they are encoded, so that every task
    writes consecutive shards."""
    name = tokenizer or default_tokenizer()
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            digits = max(encoder(name).largest_id, end_id).bit_length()
            planes = WaveletMatrix.planes_of(ids, digits)
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": len(ids), "doc_ids": docs,
                "lengths": [len(x) // 4 for x in held], "planes": planes,
                "ranks": WaveletMatrix.ranks_of(planes)}], SHARD)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, chunk in in_chunks(batch.column(1).to_pylist()):
                for i, ids in enumerate(encoder(name).encode(chunk), first):
                    docs.append(names[i])
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        yield row()
                        shard, docs, held, size = shard + 1, [], [], 0
        if held:
            yield row()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(shards, SHARD_DDL).write.option("compression", "zstd").parquet(path)
    return path


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids_crc32``, the CRC of the decoded ids."""
    stored = spark.read.schema(SHARD_DDL).parquet(path).drop("ranks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(WaveletMatrix(row["planes"], row["n_tokens"]).decode().astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    documents = stored.mapInArrow(decode, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    sizes = stored.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    shards = sizes.withColumn("shard_start", F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).join(parts, "part")
    return documents.join(shards.drop("n_tokens"), ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of an id in a token file: its document and ``place`` among the
    document's ids. The stored counts rule out shards without it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = WaveletMatrix(row["planes"], row["n_tokens"], row["ranks"]).places(token)
                ends = np.cumsum(row["lengths"])
                document = np.searchsorted(ends, places, "right")
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()).take(pa.array(document)),
                                                  pa.array(places - starts[document])], names=["doc_id", "place"])

    if not 0 <= token < 2 ** 32:
        raise ValueError(f"{token} is not an unsigned 32-bit id")
    return spark.read.schema(SHARD_DDL).parquet(path).mapInArrow(find, "doc_id long, place long")
