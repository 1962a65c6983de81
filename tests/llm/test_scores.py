"""Toxicity and quality: the segment scan against brute force, and accuracy on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import jobs, quality, toxicity


def test_segments_match_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        hits = [(i, rng.choice([1.0, 2.5])) for i in sorted(rng.sample(range(40), rng.randrange(0, 9)))]
        scores = np.full(40, -0.6931)
        for i, s in hits:
            scores[i] = s
        totals = np.r_[0, np.cumsum(scores)]
        expected, spans = [], [(0, 40)]
        while spans:  # the best segment, then the same on both sides of it
            low, high = spans.pop()
            best = max(((totals[b] - totals[a], a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                       default=(0,))
            if best[0] > 1e-9:
                expected.append((best[3], best[4] - 1, round(best[0], 6)))
                spans += [(low, best[3]), (best[4], high)]
        found = [(a, b, round(s, 6)) for a, b, s in toxicity.maximal_segments(hits, 0.6931)]
        assert sorted(s for _, _, s in found) == sorted(s for _, _, s in expected)


@pytest.mark.parametrize("job, label, wanted", [(jobs.toxicity_job, "toxic", 0.85), (jobs.quality_job, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, wanted):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert rows.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    known = rows.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()[0][0]
    assert known >= wanted


def test_odd_texts_and_no_labels(spark):
    schema = "doc_id long, text string, toxic int, quality int, toxicity string"
    docs = spark.createDataFrame([(1, None, None, None, "a"), (None, "", None, None, "b"), (1, "x " * 50000, None, None, "c")], schema)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)).collect()
    assert [r.toxicity for r in scored] == [0.0, 0.0, 0.0] and all(r.toxic_passages == [] for r in scored)
    assert [r.quality for r in quality.score_quality(docs, quality.fit_quality(docs)).collect()] == [1.0, 1.0, 1.0]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs)).count() == 0


def test_one_passage_is_found(spark):
    # Made-up words stand for insults.
    rng = random.Random(4)
    plain = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    rows = [(i, " ".join([*plain(50), *(["zork", "blag"] if i % 3 == 0 else []), *plain(50)]), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)).collect():
        assert (r.toxicity > 0.9) == bool(r.toxic)
        assert [(p.first_word, p.last_word) for p in r.toxic_passages] == ([(50, 51)] if r.toxic else [])
