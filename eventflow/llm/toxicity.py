"""Toxic passages by maximum-scoring segment search.

Words get log-odds of standing in toxic rather than clean documents, shrunk
by a Dirichlet prior that follows their overall frequency; a word counts only
as far as the odds are certain.  Any other word costs a little, so scores sum
to a loss over ordinary text and a passage ends soon after its last toxic
word.  One linear scan finds all maximal segments of a text.  Extreme-value
statistics turn a segment's score and the text's length into the number of
such segments expected by chance, and labelled documents turn that into the
probability that a document is toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import alnum_words, arrow_batch, extended, map_batches, utf8

#: The prior counts as this share of a word's own count.
PRIOR = 0.1
#: Standard deviations by which log-odds are lowered, and what must be left of them.
CERTAINTY, LEAST_WEIGHT = 2.0, 1.0
#: What a word without a weight costs.
PLAIN_COST = 0.05
#: Segments expected by chance below which a passage is significant.
SIGNIFICANT = 0.05


def maximal_segments(hits: Sequence[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence of scores.

    ``hits`` holds the positions with positive scores in order; every position
    between them scores ``-cost``.  Each found segment can't be extended or cut
    without losing score, and none overlap.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    back: list[int] = []  # for each, the nearest earlier one with a smaller total before, or -1
    total, at = 0.0, 0
    for place, score in hits:
        total -= cost * (place - at)
        first, before = place, total
        total += score
        at = place + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = back[j]
            if j < 0 or found[j][3] >= total:
                found.append((first, place, before, total))
                back.append(j)
                break
            first, before = found[j][0], found[j][2]
            del found[j:], back[j:]
    return [(a, b, after - before) for a, b, before, after in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the extreme-value constants and the logistic calibration."""

    weights: dict[bytes, float]
    decay: float
    scale: float
    intercept: float = 0.0
    slope: float = 0.0
    constant: float | None = None  # the score of every text when nothing could be learned

    def expected_by_chance(self, score: float, n_words: int) -> float:
        return self.scale * n_words * math.exp(-self.decay * score)

    def passages(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """The strongest segment's evidence, and every significant (first, last, score)."""
        words = alnum_words(text)
        weights = self.weights
        hits = [(i, weights[w]) for i, w in enumerate(words) if w in weights]
        if not hits:
            return 0.0, []
        segments = maximal_segments(hits, PLAIN_COST)
        best = max(s for _, _, s in segments)
        evidence = max(0.0, -math.log(max(self.expected_by_chance(best, len(words)), 1e-300)))
        return evidence, [s for s in segments if self.expected_by_chance(s[2], len(words)) <= SIGNIFICANT]

    def probability(self, evidence: float) -> float:
        if self.constant is not None:
            return self.constant
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))


def chance_constants(weights: dict[bytes, float], clean_share: dict[bytes, float]) -> tuple[float, float]:
    """(decay, scale): K * n * exp(-decay * score) bounds the segments that n clean words hold by chance."""
    scores = np.array(list(weights.values()))
    shares = np.array([clean_share[w] for w in weights])
    if not len(scores):
        return 1.0, 1.0

    def excess(decay: float) -> float:
        return float((shares * np.exp(decay * scores)).sum() + (1 - shares.sum()) * math.exp(-decay * PLAIN_COST)) - 1

    low, high = 0.0, 1.0
    while excess(high) < 0 and high < 50:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    decay = max(low, 1e-3)
    return decay, float((shares * np.exp(decay * scores)).sum())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression on one feature."""
    rows, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        slope = rows.T @ (y - p) - ridge * beta
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(0.0, beta[1]))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic 0 or 1), a bounded choice such as ``training_rows`` gives.

    Rows with a null label teach nothing.  Without a toxic and a clean row every text scores
    the share of toxic rows (0 without rows).
    """
    rows = (labelled.where("toxic IS NOT NULL")
                    .select(F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("string").alias("text")).cache())
    try:
        totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if not totals.get(0) or not totals.get(1):
            return ToxicityModel({}, 1.0, 1.0, constant=1.0 if totals.get(1) else 0.0)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            seen = Counter(), Counter()
            for toxic, text in zip(batch["toxic"].to_pylist(), utf8(batch["text"])):
                seen[toxic].update(set(alnum_words(text)))
            words = list(seen[0].keys() | seen[1].keys())
            return arrow_batch(word=pa.array(words, pa.binary()),
                               clean=pa.array([seen[0][w] for w in words], pa.int64()),
                               toxic=pa.array([seen[1][w] for w in words], pa.int64()))

        counts = (map_batches(rows, count, "word binary, clean bigint, toxic bigint")
                  .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache())
        n = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect()[0]
        all_clean, all_toxic = n["clean"] or 1, n["toxic"] or 1
        prior = F.lit(PRIOR) * (F.col("clean") + F.col("toxic"))
        size = PRIOR * (all_clean + all_toxic)

        def log_odds(column: str, total: int):
            own = F.col(column) + prior
            return F.log(own / (F.lit(total + size) - own))

        weight = (log_odds("toxic", all_toxic) - log_odds("clean", all_clean)
                  - F.lit(CERTAINTY) * F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
        # At most the words of the bounded sample, of which few pass.
        kept = counts.select("word", "clean", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT).collect()
        counts.unpersist()
        weights = {bytes(r["word"]): r["weight"] for r in kept}
        decay, scale = chance_constants(weights, {bytes(r["word"]): (r["clean"] + 0.5) / all_clean for r in kept})
        model = ToxicityModel(weights, decay, scale)

        def evidence(batch: pa.RecordBatch) -> pa.RecordBatch:
            return arrow_batch(evidence=pa.array([model.passages(t)[0] for t in utf8(batch["text"])], pa.float64()),
                               toxic=batch["toxic"])

        seen = map_batches(rows, evidence, "evidence double, toxic int").toPandas()
        intercept, slope = fit_logistic(seen.evidence.to_numpy(), seen.toxic.to_numpy(float))
        return ToxicityModel(weights, decay, scale, intercept, slope)
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and its significant passages.

    Passages are word positions, with words being runs of letters, digits and
    non-ASCII characters of the whole text.  A null or empty text has none and
    scores lowest.  Repeated rows score alike; all columns of ``docs`` stay, but for
    earlier ones named toxicity or toxic_passages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "toxic_passages")
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = shared.value
        found = [own.passages(t) for t in utf8(batch["text"])]
        scores = pa.array([own.probability(e) for e, _ in found], pa.float64())
        spans = pa.array([[{"first_word": a, "last_word": b, "score": s} for a, b, s in p] for _, p in found], kind)
        return pa.RecordBatch.from_arrays([*batch.columns, scores, spans],
                                          [*batch.schema.names, "toxicity", "toxic_passages"])

    return map_batches(docs, score, extended(
        docs, "toxicity double, toxic_passages array<struct<first_word:int,last_word:int,score:double>>"))
