"""Cut-and-remember encoding, packing and token files against plain encoding."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepath.llm import packing, tokenfile, tokens

SCHEMA = "doc_id long, text string, length string, part string"


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(tokens.default_tokenizer())
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def _texts():
    rng = random.Random(4)
    odd = [None, "", " ", "  ", "a", " a", "a  b", "a \n b", "a\n\n b  ", "x  y", "a \x1c b", "\x1cé", "it's  'll 's",
           "<|endoftext|> x <|endoftext|>", "1 +2 -- 3", "日本 語 ,", "a\t b  c ", "word " * 9000]
    pieces = [" ", "  ", "\n", "\t", "the", "a", "'s", "é", "12", "!", " ", "\u0085", "\x1d", "word", "😀", "|"]
    return odd + ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(400)]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_matches_plain_encoding(plain, monkeypatch):
    texts = [t or "" for t in _texts()]
    want = [plain(t) for t in texts]
    encoder = tokens.Encoder(tokens.default_tokenizer())
    for most in (tokens.REMEMBERED, 50):
        monkeypatch.setattr(tokens, "REMEMBERED", most)
        got = [x for _, chunk in tokens.in_chunks(texts, 5000) for x in encoder.encode(chunk)]
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == want


def test_remembered_words_stay_few():
    """Made-up words that never come back must not fill a worker's memory."""
    encoder = tokens.Encoder(tokens.default_tokenizer())
    for start in range(0, 400_000, 50_000):
        encoder.encode(["a " + " ".join(f"w{i:x}" for i in range(start, start + 50_000))])
    assert len(encoder._known) <= 300_000


@pytest.mark.parametrize("group_pieces", [100_000, 60])
def test_packing(spark, plain, group_pieces):
    rng = random.Random(6)
    docs = dict(enumerate(_texts() + ["word " * rng.randrange(1, 40) for _ in range(200)]))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in docs.items()], SCHEMA)
    rows = packing.pack_documents(df, capacity=64, group_pieces=group_pieces).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    assert pieces.keys() == docs.keys()
    for i, own in pieces.items():
        ids, own = plain(docs[i]) + [0], sorted(own, key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert len(own) == -(-len(ids) // 64) and all(r["length"] == 64 for r in own[1:])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == _crc(ids[r["start"]:r["start"] + r["length"]]) for r in own)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    bound = packing.fewest_bins(np.array([r["length"] for r in rows]), 64)
    assert bound <= len(sequences) <= bound + max(1, len(rows) // group_pieces)


def test_sequences_hold_the_texts(spark, plain):
    docs = [(i, t, "x", "y") for i, t in enumerate(_texts()[:120])]
    docs += docs[5:20] + [(None, "without an id", "", ""), (7, "another text of this id", "", "")]
    df = spark.createDataFrame(docs, SCHEMA)
    packed = packing.pack_documents(df, capacity=64).cache()
    stored = {r["sequence_id"]: r for r in packing.token_sequences(df, packed, capacity=64).collect()}
    ids = {i: np.frombuffer(r["ids"], "<u4").tolist() for i, r in stored.items()}
    assert all(len(ids[i]) == r["n_tokens"] <= 64 for i, r in stored.items())
    assert ids.keys() == {r["sequence_id"] for r in packed.collect()}
    found = {}
    for r in packed.collect():
        part = ids[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert _crc(part) == r["ids_crc32"]
        found.setdefault(r["doc_id"], {}).setdefault(r["start"], []).append(part)
    for i, text, *_ in docs:
        whole, at = plain(text) + [0], 0
        while at < len(whole):
            part = next(p for p in found[i][at] if p == whole[at:at + len(p)])
            at += len(part)
    assert sum(map(len, ids.values())) == sum(len(plain(t)) + 1 for _, t, *_ in docs)


def test_bound_beats_the_sum_of_lengths():
    assert packing.fewest_bins(np.array([6, 6, 6]), 10) == 3
    assert packing.fewest_bins(np.array([], np.int64), 10) == 0
    assert packing.fewest_bins(np.array([5, 5, 5]), 10) == 2


def test_token_file(spark, plain, scratch):
    docs = [(i * 3 % 500, t, "x", "y") for i, t in enumerate(_texts())]
    path = tokenfile.write_token_file(spark.createDataFrame(docs, SCHEMA), f"{scratch}/ids", shard_tokens=3000)
    got = {r["doc_id"]: r for r in tokenfile.read_token_file(spark, path).collect()}
    start = 0
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        ids = plain(text) + [2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), _crc(ids))
        start += len(ids)
    assert len(got) == len(docs)
    for token in (2, plain(" word")[0], plain("é")[-1], 49_999, 70_000):
        want = sorted((i, k) for i, text, *_ in docs for k, x in enumerate(plain(text) + [2]) if x == token)
        assert sorted((r["doc_id"], r["place"]) for r in tokenfile.find_token(spark, path, token).collect()) == want


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = tokenfile.WaveletMatrix(tokenfile.WaveletMatrix.planes_of(ids, 6), len(ids))
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 7, 39, 41, 71):
        places = np.flatnonzero(ids == token)
        assert (matrix.places(token) == places).all()
        assert matrix.count(token) == len(places) and matrix.count(token, 1000) == (places < 1000).sum()
        if len(places):
            assert [matrix.select(token, k) for k in (0, len(places) - 1)] == [places[0], places[-1]]


@pytest.mark.parametrize("digits", [16, 17, 20])
def test_wavelet_matrix_of_large_ids(digits):
    ids = np.random.default_rng(2).integers(0, 2 ** digits, 999).astype(np.uint32)
    decoded = tokenfile.WaveletMatrix(tokenfile.WaveletMatrix.planes_of(ids, digits), len(ids)).decode()
    assert decoded.dtype == np.uint32 and (decoded == ids).all()


def test_empty_tables(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(df).count() == 0
    assert tokenfile.read_token_file(spark, tokenfile.write_token_file(df, f"{scratch}/none")).count() == 0
