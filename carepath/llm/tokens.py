"""Token ids of whole texts with a byte-level BPE tokenizer file.

Byte-level tokenizers split a text into stretches before they merge anything,
and always start a new stretch at a single space that stands before other text.
So a text can be cut there and every distinct piece encoded only once; the
pieces' ids joined are the ids of the text. Corpora repeat most of their words,
which makes this several times faster than encoding every text in full. Arrow finds
the distinct words of a batch, and numpy puts their ids in the order of the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words remembered by one Python worker, about 60 MB.
REMEMBERED = 250_000
#: Characters encoded at a time.
BATCH_CHARS = 2_000_000

_space_before_space = re.compile(r" (?=\s|$)").search
_cut = re.compile(r" (?=\S)").split
_STOPS = ".,;:!?"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Strings of special
    tokens inside a text are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._bytes_of = np.zeros(self.largest_id + 1, np.int64)
        for token, i in vocabulary.items():  # one character for each byte
            self._bytes_of[i] = len(token)
        self._known: dict[str, bytes] = {}
        self._stops: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _after_space(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces that follow a space, as one text whose ids are divided."""
        found = {}
        for i in range(0, len(pieces), 20_000):
            part = pieces[i:i + 20_000]
            ids = np.frombuffer(self._whole([" " + " ".join(part)])[0], "<u4")
            ends = np.cumsum([len(p.encode()) + 1 for p in part])
            stops = (4 * np.searchsorted(np.cumsum(self._bytes_of[ids]), ends) + 4).tolist()
            whole = ids.tobytes()
            found.update(zip(part, map(whole.__getitem__, map(slice, [0, *stops], stops))))
        return found

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces. Words are remembered; a word with stops behind it
        is put together from both, and what spans lines is encoded anew each time,
        since it hardly ever comes back."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, stopped, words, rare = self._known, [], set(), []
        ids = list(map(known.get, pieces))
        new = [i for i, x in enumerate(ids) if x is None]
        for piece in map(pieces.__getitem__, new):
            word = piece.rstrip(_STOPS)
            if "\n" in piece:
                rare.append(piece)
            elif len(word) < len(piece) and word[-1:].isalnum():
                stopped.append((piece, word))
                if word not in known:
                    words.add(word)
            else:
                words.add(piece)
        known.update(self._after_space(list(words)))
        found = self._after_space(rare)
        for piece, word in stopped:
            stops = piece[len(word):]
            if stops not in self._stops:
                self._stops[stops] = self._whole([stops])[0]
            found[piece] = known[word] + self._stops[stops]
        for i in new:
            ids[i] = found.get(pieces[i]) or known[pieces[i]]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        odd = {i: _cut(t) for i, t in enumerate(texts) if _space_before_space(t)}
        split = pc.split_pattern(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        codes, starts = coded.indices.to_numpy(), split.offsets.to_numpy()
        firsts = coded.dictionary.take(pa.array(codes[starts[:-1]])).to_pylist()
        first = self._whole([odd[i][0] if i in odd else piece for i, piece in enumerate(firsts)])
        later = np.ones(len(codes), bool)
        later[starts[:-1]] = False
        codes = codes[later]
        used = np.flatnonzero(np.bincount(codes, minlength=len(coded.dictionary)))
        ids = self._look_up(coded.dictionary.take(pa.array(used)).to_pylist())
        # Where the ids of each distinct piece stand when all are joined.
        sizes, begins = np.zeros((2, len(coded.dictionary)), np.int64)
        sizes[used] = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins[used] = np.cumsum(sizes[used]) - sizes[used]
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        places = np.repeat(begins[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        joined = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        stops = (4 * ends[starts - np.arange(len(starts))]).tolist()
        encoded = [start + joined[a:b] for start, a, b in zip(first, stops, stops[1:])]
        if odd:
            pieces = list(set().union(*(cut[1:] for cut in odd.values())))
            ids_of = dict(zip(pieces, self._look_up(pieces)))
            for i, cut in odd.items():
                encoded[i] = first[i] + b"".join(map(ids_of.__getitem__, cut[1:]))
        return encoded


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)


def in_chunks(texts: list[str | None], most_chars: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts, NULL as empty, with the place of the first: at most
    ``most_chars`` characters together unless one text alone is longer."""
    start, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and chars + len(text) > most_chars:
            yield start, held
            start, held, chars = i, [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield start, held
