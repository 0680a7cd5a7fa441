"""Alignment of two tokenizers against plain loops. All texts are made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from carepath.llm import alignment

TEXTS = ["the cat sat on the mat", "", None, "  two  spaces ", "café 日本語 \U0001f600\n\nnew line\ttab",
         "holds ▁ the mark", "<|endoftext|> and </s> are text", "the cat sat on the mat", " ", "x" * 3000,
         "word " * 2000 + "\r\n\x00end", "supercalifragilistic " * 3]


def _plain(text, tools):
    """Tokens as (id, start, end), by the tokenizers' own calls."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(alignment.default_tokenizer())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=alignment.default_pieces())
    sides = []
    for ids, bytes_of in ((first.encode(" " + (text or ""), add_special_tokens=False).ids, tools.a.bytes_of),
                          (second.encode(text or ""), tools.b.bytes_of)):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at + len(bytes_of[i])))
            at += len(bytes_of[i])
        sides.append(tokens)
        if not text or b"".join(bytes_of[i] for i in ids) != (" " + text).encode():
            return [], []
    return sides


def test_against_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "the cat", 7)],
                                 "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: r for r in alignment.align_documents(docs).collect()}
    assert len(got) == len(TEXTS) + 1
    tools = alignment.aligner(alignment.default_tokenizer(), alignment.default_pieces())
    links, texts = {}, {**dict(enumerate(TEXTS)), None: "the cat"}
    for i, text in texts.items():
        a, b = _plain(text, tools)
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(x[0]) for x in side if start < x[2] <= end] for side in (a, b)]
                  for start, end in zip([0, *ends], ends)]
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links[i])), text
        assert r.n_group_links == sum(len(x) * len(y) for x, y in groups)
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if a else "")
    count = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for i, found in links.items():
        assert got[i].count_sum == sum(count[p] for p in found)
        assert got[i].n_best == sum(count[p] == most[p[1]] for p in found)
    assert got[5].n_a == 0 and got[9].n_a > 0


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_product_of_sparse_rows(seed):
    rng = np.random.default_rng(seed)
    cut = lambda: np.diff(np.concatenate([[0], np.sort(rng.choice(np.arange(1, 40), 9, replace=False)), [40]]))
    x, y = cut(), cut()
    dense = lambda n: np.repeat(np.eye(len(n), dtype=int), n, axis=1)
    rows, columns = alignment.product(alignment.runs(x), alignment.transposed_runs(y))
    assert list(zip(rows, columns)) == list(zip(*np.nonzero(dense(x) @ dense(y).T)))


def test_model_path_comes_from_the_environment():
    assert alignment.default_pieces().startswith(os.environ["TOKENIZER_DIR"])
