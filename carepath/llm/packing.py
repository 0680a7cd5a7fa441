"""Packing documents into token sequences of a fixed length.

A document longer than a sequence is cut into full-length pieces, with what is
left over in front; shorter documents are never cut. Pieces are dealt to groups
of bounded size, and each group is packed by best-fit decreasing: the longest
piece first, into the fullest sequence that still has room. A lower bound from
dual-feasible functions certifies a group whose number of sequences cannot be
beaten. The groups that miss their bound pool the pieces of their unfilled
sequences, which are dealt and packed again as long as that saves sequences.

Only lengths are packed; token ids never leave the task that makes them. A NULL
text is empty and still has its end token. Repeated rows are packed as often.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.tokens import default_tokenizer, encoder, in_chunks
from carepath.sources.workspace import materialize

GROUP_PIECES = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                    text: str = "text", tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: place and length in its ids, and their CRC; on
    request also the ``ids`` themselves, as little-endian unsigned 32-bit numbers."""
    path = tokenizer or default_tokenizer()
    end = int(end_id).to_bytes(4, "little")

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), *[("ids", pa.binary())] * with_ids])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, chunk in in_chunks(texts):
                rows = []
                for i, ids in enumerate(encoder(path).encode(chunk), first):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        part = ids[4 * a:4 * b]
                        rows.append((names[i], k, a, b - a, zlib.crc32(part), *[part] * with_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        cut, PIECES + ", ids binary" if with_ids else PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that pieces of these lengths need. For each
    threshold k, pieces that leave less than k count as full and pieces shorter
    than k as nothing; both are dual feasible, so every bound holds."""
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(0, capacity // 2 + 1)
    longest = capacity - k
    middle = total[longest] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    return int(np.max(number[-1] - number[longest] + -(-middle // capacity))) if len(lengths) else 0


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > n:
            with_room[room - n].append(chosen)
            rooms |= 1 << (room - n)
    return bins, offsets


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal pieces to groups and pack each. ``gap``: its sequences over the bound."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        return group.assign(
            sequence_id=(turn * 1_000_000 + group["deal"]) * 2 ** 32 + bins, offset=offsets,
            full=filled[bins] == capacity, gap=len(filled) - fewest_bins(lengths, capacity)).drop(columns="deal")

    deal = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups))
    return pieces.withColumn("deal", deal).groupBy("deal").applyInPandas(
        pack, PIECES + ", sequence_id long, offset long, full boolean, gap long")


def pack_documents(documents: DataFrame, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
                   text: str = "text", tokenizer: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    pieces = materialize(document_pieces(documents, capacity, end_id, doc_id, text, tokenizer), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    packed, done, turn = materialize(_pack_groups(pieces, groups, 0, capacity), "packed"), [], 0
    while True:
        turn += 1
        open_rows = (F.col("gap") > 0) & ~F.col("full")
        pool = packed.where(open_rows)
        n, before, taken_part = pool.agg(F.count(F.lit(1)), F.count_distinct("sequence_id"), F.count_distinct(
            F.shiftright("sequence_id", 32))).first()
        if taken_part < 2:
            break
        again = materialize(_pack_groups(pool.select(*pieces.columns), -(-n // group_pieces), turn, capacity), "packed")
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        done.append(packed.where(~open_rows))
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("full", "gap")


def token_sequences(documents: DataFrame, packed: DataFrame, capacity: int = 2048, end_id: int = 0,
                    doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """The sequences that ``pack_documents`` has laid out for the same documents and
    settings, one row each: ``n_tokens`` and ``ids``, little-endian unsigned 32-bit
    numbers. Equal pieces of repeated documents are stored once and put in every place."""
    key = F.xxhash64("doc_id", "piece", "start", "length", "ids_crc32")
    pieces = document_pieces(documents, capacity, end_id, doc_id, text, tokenizer, with_ids=True)
    contents = materialize(pieces.select(key.alias("key"), "ids").dropDuplicates(["key"]), "piece-ids")
    placed = packed.select("sequence_id", "offset", "length", key.alias("key")).join(contents, "key")
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).select(
        "sequence_id", "n_tokens", F.aggregate("pieces", F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"))
