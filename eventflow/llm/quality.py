"""Text quality by a sparse ensemble of rules over document statistics.

Small trees grown on labelled documents propose rules: every path from a root
is a conjunction of bounds on statistics.  A logistic regression with a lasso
penalty weighs them and leaves most out.  The remaining rules are compiled
into one Spark column expression, so scoring is arithmetic on columns.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import FOLD, arrow_batch, extended, map_batches, utf8

TREES, DEPTH = 24, 3
#: Weight of the lasso penalty.
PENALTY = 0.003

#: What is measured of each text; all are shares or means, but for the word count.
STATISTICS = {
    "words": "logarithm of one plus the words",
    "word_length": "mean bytes of a word",
    "letterless_words": "share of words without a letter",
    "capital_words": "share of words in capitals",
    "marked_words": "share of words that end in a mark other than . , ; : ? ' \" )",
    "symbols": "share of bytes that are ASCII marks",
    "commonest_symbol": "share of bytes that are the commonest mark other than . and ,",
    "digits": "share of bytes that are digits",
    "short_words": "share of words of up to three bytes",
    "repeated_words": "share of words that stood before",
    "repeated_lines": "share of bytes in lines that stood before",
    "sentence_ends": "share of words that end a sentence",
}

_LETTERS = bytes(b for b in range(256) if bytes([b]).isalpha() or b >= 128)
_DIGITS = b"0123456789"
_MARKS = bytes(b for b in range(33, 127) if not bytes([b]).isalnum())
_UNMARKED = bytes(set(range(256)) - set(_MARKS))
_USUAL_ENDS = _LETTERS + _DIGITS + b".,;:?'\")"


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for one whole text; all 0 when it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    folded = text.translate(FOLD).split()
    sizes, ends = list(map(len, words)), bytes([w[-1] for w in words])
    marks = Counter(text.translate(None, delete=_UNMARKED))
    lines, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in lines:
            repeated += len(line) + 1
        lines.add(line)
    return [
        math.log1p(n),
        sum(sizes) / n,
        1 - len(text.translate(None, delete=_MARKS + _DIGITS).split()) / n,
        sum(map(bytes.isupper, words)) / n,
        len(ends.translate(None, delete=_USUAL_ENDS)) / n,
        sum(marks.values()) / size,
        max((c for m, c in marks.items() if m not in b".,"), default=0) / size,
        (size - len(text.translate(None, delete=_DIGITS))) / size,
        sum(size <= 3 for size in sizes) / n,
        1 - len(set(folded)) / n,
        repeated / (size + 1),
        sum(map(ends.count, b".!?")) / n,
    ]


def measured(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """``docs`` with one double column ``stat_<name>`` for each statistic, without its text unless it is kept."""
    names = [f"stat_{n}" for n in STATISTICS]
    rest = [c for c in docs.columns if (c != "text" or keep_text) and c not in names]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [text_statistics(t) for t in utf8(batch["text"])]
        columns = [pa.array([v[k] for v in values], pa.float64()) for k in range(len(names))]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *columns], rest + names)

    texts = docs if keep_text else docs.select(*rest, F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, extended(docs.select(*rest), ", ".join(f"{n} double" for n in names)))


@dataclass(frozen=True)
class Rule:
    """All of ``bounds`` hold: (statistic, whether above, threshold)."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        held = F.lit(True)
        for name, above, threshold in self.bounds:
            value = F.col(f"stat_{name}")
            held = held & (value > threshold if above else value <= threshold)
        return held.cast("double")


    def holds(self, known: pd.DataFrame) -> np.ndarray:
        """Where the rule holds in rows of statistics."""
        held = np.ones(len(known), bool)
        for name, above, threshold in self.bounds:
            value = known[f"stat_{name}"].to_numpy()
            held &= value > threshold if above else value <= threshold
        return held


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; their sum is the log-odds of good quality."""

    rules: tuple[Rule, ...]
    intercept: float
    constant: float | None = None  # the score of every text when nothing could be learned

    def score(self) -> Column:
        if self.constant is not None:
            return F.lit(self.constant)
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.lit(rule.weight) * rule.column()
        return 1 / (1 + F.exp(-total))


def tree_rules(root, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from the root of a fitted tree, each bound only at its tightest."""
    found = set()

    def walk(node, bounds: dict[tuple[str, bool], float]) -> None:
        if bounds:
            found.add(tuple(sorted((name, above, t) for (name, above), t in bounds.items())))
        if node.subtreeDepth() == 0:
            return
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        low, high = bounds.get((name, False), threshold), bounds.get((name, True), threshold)
        walk(node.leftChild(), bounds | {(name, False): min(low, threshold)})
        walk(node.rightChild(), bounds | {(name, True): max(high, threshold)})

    walk(root, {})
    return found


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression whose weights pay ``penalty`` each, by size.

    Accelerated proximal gradient steps; columns are scaled to unit variance while fitting.
    """
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = np.inf
    z = np.c_[np.ones(len(x)), (x - mean) / spread]
    pace = 4 * len(x) / np.linalg.norm(z.T @ z, 2)
    charge = np.r_[0.0, np.full(x.shape[1], penalty * pace)]
    weights = ahead = np.zeros(z.shape[1])
    t = 1.0
    for _ in range(steps):
        moved = ahead - pace * z.T @ (1 / (1 + np.exp(-z @ ahead)) - y) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - charge, 0)
        t, before = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - weights)
        weights = new
    scaled = weights[1:] / spread
    return float(weights[0] - scaled @ mean), scaled


def fit_quality(labelled: DataFrame) -> QualityRules:
    """Fit on ``labelled`` (text, quality 0 or 1), a bounded choice such as ``training_rows`` gives.

    Rows with a null label teach nothing.  With one kind of label, or none, every text scores
    that label (1 without rows, so that nothing is rejected).
    """
    names = list(STATISTICS)
    rows = measured(labelled.where("quality IS NOT NULL")
                            .select(F.col("quality").cast("double").alias("quality"), "text")).cache()
    try:
        # A dozen numbers for each of a bounded number of rows.
        known = rows.toPandas()
        good = known.quality.to_numpy()
        if len(set(good)) < 2:
            return QualityRules((), 0.0, constant=float(good[0]) if len(good) else 1.0)
        statistics = array_to_vector(F.array(*[f"stat_{n}" for n in names]))
        forest = RandomForestClassifier(featuresCol="x", labelCol="quality", numTrees=TREES, maxDepth=DEPTH,
                                        minInstancesPerNode=3, featureSubsetStrategy="onethird", seed=7)
        trees = forest.fit(rows.select("quality", statistics.alias("x"))).trees
    finally:
        rows.unpersist()
    rules = [Rule(b) for b in sorted(set().union(*(tree_rules(t._call_java("rootNode"), names) for t in trees)))]
    held = np.array([r.holds(known) for r in rules], np.float64).reshape(len(rules), len(known)).T
    intercept, weights = lasso_logistic(held, good, PENALTY)
    return QualityRules(tuple(Rule(r.bounds, float(w)) for r, w in zip(rules, weights) if w), intercept)


def score_quality(docs: DataFrame, rules: QualityRules, keep_text: bool = False) -> DataFrame:
    """``docs`` with statistics and quality (0 to 1, higher is better), without its text unless it is kept.

    A null or empty text has all statistics 0 and scores by them.  Repeated rows score
    alike; all other columns stay, but for an earlier one named quality.
    """
    return measured(docs.drop("quality"), keep_text).withColumn("quality", rules.score())
