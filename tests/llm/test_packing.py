"""Packing against the tokenizer's own ids and the lower bound on sequences."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventflow.llm import packing
from eventflow.llm.jobs import tokenizer_source

# Made-up texts: white space of several kinds, marks, special strings, accents, capitals.
TEXTS = ["The cat, the hat.", "", None, "don't stop... now!!", "ÉCOLE élève été straße", "a b c\x1cd",
         "<|endoftext|> inside<|startoftext|>, end", "x" * 300, "word " * 9000, "Ünï,cödé. 12,5.", "the hat", "the hat"]


@pytest.fixture(scope="module")
def source():
    return tokenizer_source(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(source, text):
    return Tokenizer.from_str(source).encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_have_the_tokenizers_ids(spark, source):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, source, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        ids = expected_ids(source, text)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 4096))
        assert all(r.length == len(r.ids) <= 4096 for r in own)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)


def test_sequences_are_gapless_and_few(spark, source, mid):
    docs = spark.read.parquet(f"{mid}/documents.parquet")
    rows = packing.pack_documents(docs.unionByName(docs.limit(50)), source).toPandas()
    assert len(rows.drop_duplicates("doc_id")) == docs.select("doc_id").distinct().count()
    for _, g in rows.groupby("sequence_id"):
        g = g.sort_values("offset")
        assert g.offset.tolist() == [0, *g.length.cumsum().tolist()[:-1]]
        assert g.length.sum() <= 4096
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 4096) + 1


def test_no_documents(spark, source):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, source).count() == 0


def test_evolution_beats_best_fit_on_a_hard_block():
    # Triplets that fill a sequence exactly; decreasing best fit leaves gaps.
    rng = np.random.default_rng(5)
    a = rng.integers(380, 490, 40)
    b = rng.integers(250, 300, 40)
    lengths = np.r_[a, b, 1000 - a - b]
    first = packing._packed(lengths, np.argsort(-lengths, kind="stable"), 1000)
    best = first
    for seed in range(4):
        best = packing.evolve(lengths, 1000, seed, [best])
    assert best.max() <= first.max()
    assert np.bincount(best, lengths).max() <= 1000


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 900, 300)
    one, other = (packing._packed(lengths, rng.permutation(300), 1000) for _ in range(2))
    child = packing.crossover(one, other, lengths, 1000, rng)
    assert len(child) == 300 and set(child) == set(range(child.max() + 1))
    assert np.bincount(child, lengths).max() <= 1000
