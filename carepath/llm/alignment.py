"""Which tokens of two tokenizers cover the same bytes.

A tokenizer's tokens and the bytes of a text form a 0/1 matrix A: row i has ones
where token i has its bytes. With a second tokenizer's matrix B over the same
bytes, the product A * transposed(B) is not zero exactly where a token of one
overlaps a token of the other: a link. Places where tokens of both end together
cut the text into groups; the product of the two matrices of tokens and groups
holds the pairs of tokens that share a group.

The first tokenizer is a byte-level BPE file of the ``tokenizers`` library and
reads a space and the text. The second is a ``sentencepiece`` model, which adds
that space itself. Texts that are NULL or empty, or whose tokens do not spell
exactly these bytes (a text that holds U+2581, which the second writes for a
space), have no tokens: zeros and an empty digest.

How often a pair of ids is linked is counted over the whole corpus. Texts are
aligned in blocks; a block lists each pair it holds once, so that the counts of
the pairs, not of the links, are shuffled, and come back to the block's texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.tokens import default_tokenizer, encoder, in_chunks
from carepath.sources.workspace import materialize

#: Characters whose pairs of ids are listed together.
BLOCK_CHARS = 8_000_000
#: Characters aligned at a time; each takes some 100 bytes meanwhile.
CHUNK_CHARS = 400_000
#: Words whose pieces one Python worker remembers.
REMEMBERED = 250_000
#: Longer words are encoded anew each time they appear.
LONGEST_REMEMBERED = 32


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# --- sparse matrices ---------------------------------------------------------

class Rows(NamedTuple):
    """A 0/1 matrix in compressed rows: the ones of row i stand in the columns
    ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def runs(lengths: np.ndarray) -> Rows:
    """Row i covers the next ``lengths[i]`` columns: tokens and their bytes."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(starts, np.arange(starts[-1]))


def transposed_runs(lengths: np.ndarray) -> Rows:
    """Bytes and the token that each belongs to."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return Rows(np.arange(len(owner) + 1), owner)


def row_work(a: Rows, b: Rows) -> np.ndarray:
    """For every one of ``a``, the ones in the row of ``b`` that it calls up."""
    return np.diff(b.starts)[a.columns]


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns in which ``a`` times ``b`` is not zero, found row by row:
    each one of ``a`` calls up a row of ``b``. Equal results must follow each
    other, as they do for runs."""
    work = row_work(a, b)
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), work)
    shift = np.repeat(b.starts[a.columns] - np.cumsum(work) + work, work)
    columns = b.columns[shift + np.arange(len(shift))]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[fresh], columns[fresh]


# --- the two tokenizers ------------------------------------------------------

def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and
    all other bytes, in order, as the letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """Token ids and token bytes of a byte-level BPE file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._encoder = encoder(path)
        byte = _letters_of_bytes()
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self._encoder.encode([" " + t for t in texts])]


class PieceTokens:
    """Token ids and token bytes of a sentencepiece model with spaces at the start
    of pieces only. No piece then spans the end of a word, so a text can be cut
    before its runs of spaces, and frequent words are encoded once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self._divisible = not any("▁" in p.lstrip("▁") for p in pieces)
        self._space = np.array([self._model.piece_to_id("▁")], "<u4").tobytes()
        self._known = {"": self._space}
        self._cut = re.compile("(?<! ) ").split

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self._divisible:
            return [np.frombuffer(ids, "<u4") for ids in self._whole(texts)]
        cut = [self._cut(" " + t)[1:] if "  " in t or t[:1] == " " else t.split(" ") for t in texts]
        if len(self._known) > REMEMBERED:
            self._known = {"": self._space}
        new = list(set().union(*cut).difference(self._known))
        self._known.update(zip(new, self._whole(new)))
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4") for words in cut]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self._known[word]
        return ids


class Aligner:
    """Aligns lists of texts with one pair of tokenizers."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self._length_a = np.array([len(x) for x in self.a.bytes_of])
        self._length_b = np.array([len(x) for x in self.b.bytes_of])
        # Each id as text with the mark that follows it: inside a group, and at its end.
        self._written = np.array([f"{i}{mark}".encode() for n, marks in ((len(self.a.bytes_of), ",|"),
                                                                         (len(self.b.bytes_of), ",;"))
                                  for i in range(n) for mark in marks], object)

    def _spell(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both, empty where they do not spell a space and the text."""
        none = np.empty(0, "<u4")
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            spelt = (" " + text).encode()
            if not text or any(b"".join(map(side.bytes_of.__getitem__, ids[i].tolist())) != spelt
                               for side, ids in ((self.a, ids_a), (self.b, ids_b))):
                ids_a[i] = ids_b[i] = none
        return ids_a, ids_b

    def align(self, texts: list[str]) -> Alignment:
        ids_a, ids_b = self._spell(texts)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
        length_a, length_b = self._length_a[a], self._length_b[b]
        end_a, end_b = np.cumsum(length_a), np.cumsum(length_b)
        ends = np.zeros(int(length_a.sum()) + 1, np.int8)
        ends[end_a] += 1
        ends[end_b] += 1
        last_a, last_b = ends[end_a] == 2, ends[end_b] == 2  # last tokens of their groups
        return Alignment(n_a, n_b, a, b, np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b,
                         *product(runs(length_a), transposed_runs(length_b)))

    def written_groups(self, x: Alignment) -> list[str]:
        """Hex digests of each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = np.bincount(x.group_a), np.bincount(x.group_b)
        last_a, last_b = np.cumsum(size_a), np.cumsum(size_b)
        place_a = np.arange(len(x.a)) + (last_b - size_b)[x.group_a]
        place_b = np.arange(len(x.b)) + last_a[x.group_b]
        written = np.empty(len(x.a) + len(x.b), np.int64)
        written[place_a] = 2 * x.a + (np.arange(len(x.a)) + 1 == last_a[x.group_a])
        written[place_b] = 2 * (len(self.a.bytes_of) + x.b) + (np.arange(len(x.b)) + 1 == last_b[x.group_b])
        words, found, start = self._written[written].tolist(), [], 0
        for n in (x.n_a + x.n_b).tolist():
            found.append(hashlib.sha256(b"".join(words[start:start + n])[:-1]).hexdigest() if n else "")
            start += n
        return found


class Alignment(NamedTuple):
    """Tokens of consecutive texts: numbers of tokens by text, the ids, each
    token's group, and the linked tokens by their places in ``a`` and ``b``."""

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    def text_of_a(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), self.n_a)

    def group_links(self) -> np.ndarray:
        """By text, the pairs of tokens that share a group, counted from the rows
        that their product would have."""
        size_b = np.bincount(self.group_b)
        shared = Rows(np.concatenate([[0], np.cumsum(size_b)]), np.arange(len(self.b)))
        work = row_work(Rows(np.arange(len(self.a) + 1), self.group_a), shared)
        return np.bincount(self.text_of_a(), work, len(self.n_a)).astype(np.int64)


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files, loaded once."""
    return Aligner(byte_path, piece_path)


# --- documents ---------------------------------------------------------------

_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


def _aligned_schema(key: str) -> str:
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return (f"block long, key {key}, {counts}, groups_sha256 string, links binary, "
            "a array<int>, b array<int>, linked array<long>")


def _align_batches(batches: Iterable[pa.RecordBatch], schema: pa.Schema, byte_path: str,
                   piece_path: str) -> Iterator[pa.RecordBatch]:
    """A row for every text, whose ``links`` are places in its block's list of
    pairs, and a row for every block with that list: ``a``, ``b``, ``linked``."""
    tools = aligner(byte_path, piece_path)
    block, held, chars = TaskContext.get().partitionId() << 32, [], 0
    n_b = len(tools.b.bytes_of)

    def close() -> pa.RecordBatch:
        place, pairs = pd.factorize(np.concatenate([codes for _, codes in held]))
        rows, start = [], 0
        for texts, _ in held:
            for row in texts:
                end = start + row["n_links"]
                rows.append({"block": block, **row, "links": place[start:end].astype("<u4").tobytes()})
                start = end
        rows.append({"block": block, "a": pairs // n_b, "b": pairs % n_b, "linked": np.bincount(place, minlength=len(pairs))})
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        keys = batch["key"].to_pylist()
        for start, texts in in_chunks(batch["text"].to_pylist(), CHUNK_CHARS):
            x = tools.align(texts)
            groups = np.zeros(len(texts), np.int64)
            last = np.flatnonzero(np.diff(x.group_a, append=-1))
            np.add.at(groups, x.text_of_a()[last], 1)
            counts = [x.n_a, x.n_b, groups, np.bincount(x.text_of_a()[x.link_a], minlength=len(texts)), x.group_links()]
            held.append(([dict(zip(["key", *_COUNTS, "groups_sha256"], row)) for row in zip(
                keys[start:start + len(texts)], *[c.tolist() for c in counts], tools.written_groups(x))],
                x.a[x.link_a] * n_b + x.b[x.link_b]))
            chars += sum(map(len, texts))
            if chars >= BLOCK_CHARS:
                yield close()
                block, held, chars = block + 1, [], 0
    if held:
        yield close()


def _score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up, by text, what the corpus says about the pairs of its links."""
    count, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    links = [np.frombuffer(x, "<u4") for x in texts["links"].to_pylist()]
    return (texts.select(["key", *_COUNTS, "groups_sha256"])
            .append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
            .append_column("count_sum", pa.array([int(count[x].sum()) for x in links], pa.int64())))


def align_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", byte_path: str | None = None,
                    piece_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: tokens, groups and links of its text,
    ``n_best`` links whose pair of ids is the most frequent one of its second id,
    and ``count_sum``, the links of all its pairs in the whole corpus."""
    from pyspark.sql.pandas.types import to_arrow_schema

    byte_path, piece_path = byte_path or default_tokenizer(), piece_path or default_pieces()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = _aligned_schema(rows.schema["key"].dataType.simpleString())
    empty = docs.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)
    found = materialize(rows.mapInArrow(lambda batches: _align_batches(batches, arrow, byte_path, piece_path), schema),
                        "aligned")
    pairs = found.where("a is not null").select(
        "block", F.posexplode(F.arrays_zip("a", "b", "linked")).alias("place", "pair")).select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("linked").alias("count"))
    # At most as many rows in a window as the first tokenizer has tokens.
    ranked = totals.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("long"))
    known = pairs.join(ranked, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "count", "best")
    texts = found.where("a is null").drop("a", "b", "linked")
    result = (texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        _score, f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS)
        + ", groups_sha256 string, n_best long, count_sum long"))
    return result.withColumnRenamed("key", key)
