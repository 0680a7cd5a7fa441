"""Sets of five-word shingles as sorted 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text with fewer words than a shingle has its whole word sequence as its only
shingle; a text without words has none. Arrow splits and lower-cases a batch of
texts at once and numbers its distinct words, so only those are hashed one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WIDTH = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of a 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, sorted within each text, and the
    number of them in each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    coded = split.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    vocabulary = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if "" in vocabulary:  # white space at the start or end of a text
        present = codes != vocabulary.index("")
        codes, owner = codes[present], owner[present]
    words = np.concatenate([hashes[codes], np.zeros(WIDTH, np.uint64)])
    n_words = np.bincount(owner, minlength=len(texts))
    n_shingles = np.where(n_words >= WIDTH, n_words - WIDTH + 1, np.minimum(n_words, 1))
    ends = np.cumsum(n_shingles)
    first = np.arange(ends[-1]) + np.repeat(np.cumsum(n_words) - n_words - ends + n_shingles, n_shingles)
    length = np.repeat(np.minimum(n_words, WIDTH), n_shingles)
    values = np.zeros(len(first), np.uint64)
    for i in range(WIDTH):
        values = np.where(i < length, mix(values + words[first + i] + np.uint64(i + 1)), values)
    for start, end in zip(ends - n_shingles, ends):
        values[start:end].sort()
    of = np.repeat(np.arange(len(texts)), n_shingles)
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], np.bincount(of[new], minlength=len(texts))
