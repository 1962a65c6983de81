"""Byte-pair encoding against the public tokenizer library, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from eventflow.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(jobs.merge_ranks())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(2)
    letters = ["ab", "aest ", "thein'", "中文字ab", "éàü ñ", "0129 .", " \n\t\r", "👩‍👧é́​"]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(200))) for _ in range(600)]
    return texts + ["", " ", "I'll we've it's", "a" * 5000, " " * 3000 + "x", "<|endoftext|>", "\x00\x1f\x85  x"]


def test_ids_equal_the_library(ranks, library):
    pieces = byte_pairs.PieceIds(ranks)
    for text in made_up_texts():
        assert np.frombuffer(pieces.encode(text.encode()), "<u4").tolist() == library.encode_ordinary(text), text


def test_states_are_forgotten_without_changing_ids(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_STATES", 50)
    pieces = byte_pairs.PieceIds(ranks)
    text = "".join(made_up_texts()[:300]).replace(" ", "")
    assert np.frombuffer(pieces.encode(text.encode()), "<u4").tolist() == library.encode_ordinary(text)
    assert len(pieces.transducer.states) <= 52


def test_text_streams_in_any_portions():
    data = "aé中👩 end".encode() + b"\xff\xe4\xb8 x \xf0\x9f"
    for size in range(1, len(data) + 1):
        stream = byte_pairs.Utf8Stream()
        parts = [stream.feed(data[at:at + size]) for at in range(0, len(data), size)] + [stream.finish()]
        assert "".join(parts) == data.decode("utf-8", "replace")


def test_documents_round_trip(spark, library):
    texts = made_up_texts() + [None, "twice", "twice", "word é " * 40000]
    rows = [(i if i % 50 else None, t, b"x") for i, t in enumerate(texts)]
    ranks = jobs.merge_ranks()
    encoded = byte_pairs.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), ranks)
    out = byte_pairs.decode_texts(encoded, ranks).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), t or "") for i, t, _ in rows]
    assert sorted([(r.doc_id, bytes(r.ids), r.text) for r in out], key=key) == sorted(expected, key=key)
    assert byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_digests_of_stored_documents(spark, small, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = jobs.token_ids_job(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
