"""Benchmark passages in training texts, by BM25 retrieval with block-max WAND.

The test items form the inverted index: each word's posting list holds items
and their BM25 impacts, cut into blocks that know their largest impact.  A
word's rarity is measured over all training texts, so what is common there
counts for little.  Every
passage of every training text is a query that asks for all items above the
lowest score that a leak of the item can have.  The lists' and blocks' maxima
rule out most passages without reading a posting.  A retrieved item is a leak
when the passage also holds its question and its answer.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import alnum_words, arrow_batch, extended, map_batches, utf8

K1, B = 1.2, 0.75
#: Items to a block of the index, and most items that are indexed and shipped at once.
BLOCK, INDEX_ITEMS = 8, 20_000
#: Words in a shingle, and the share of an item's shingles that a leak holds.
SHINGLE, OVERLAP = 5, 0.8


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    if len(words) < SHINGLE:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(SHINGLE))))


def _holds(passage: list[bytes], wanted: list[bytes]) -> float:
    """The share of the shingles of ``wanted`` that stand in ``passage``; 1 if it has none."""
    if not wanted:
        return 1.0
    if len(wanted) < SHINGLE:
        size = len(wanted)
        return float(any(passage[k:k + size] == wanted for k in range(len(passage) - size + 1)))
    shingles = _shingles(wanted)
    return len(shingles & _shingles(passage)) / len(shingles)


def _most_lost(words: list[bytes], weights: dict[bytes, float]) -> float:
    """The largest weight of words that a passage can lack while it holds ``OVERLAP`` of the shingles of ``words``.

    ``weights`` is by occurrence.  A word is missing only if all shingles around it are, so the best choice of
    missing words is found from left to right, by the distance to the last missing one and the shingles lost.
    """
    n = len(words) - SHINGLE + 1
    if n < 1:
        return 0.0
    seen: set[tuple[bytes, ...]] = set()
    lost = np.zeros(n + 1, int)  # distinct shingles before each place
    for k in range(n):
        seen.add(tuple(words[k:k + SHINGLE]))
        lost[k + 1] = len(seen)
    budget = len(seen) - math.ceil(OVERLAP * len(seen) - 1e-9)
    if not budget:
        return 0.0
    best = np.full((SHINGLE, budget + 1), -np.inf)  # by distance - 1, the last for all longer ones
    best[-1] = 0.0
    for at, word in enumerate(words):
        missing = np.full(budget + 1, -np.inf)
        for distance in range(1, SHINGLE + 1):
            cost = int(lost[min(at + 1, n)] - lost[min(max(at - distance + 1, 0), n)])
            if cost <= budget:
                np.maximum(missing[cost:], best[distance - 1][:budget + 1 - cost] + weights[word], out=missing[cost:])
        best[-1] = np.maximum(best[-1], best[-2])
        best[1:-1] = best[:-2].copy()
        best[0] = missing
    return float(best.max())


class ItemIndex:
    """Inverted index of test items (item_id, question, answer), searched by block-max WAND.

    ``holding`` says how many of ``n_texts`` training texts hold each word of the items.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], holding: dict[bytes, int], n_texts: int):
        texts = [(i, alnum_words((q or "").encode()), alnum_words((a or "").encode())) for i, q, a in items]
        texts = [t for t in texts if t[1] or t[2]]
        size = {id(t): len(t[1]) + len(t[2]) for t in texts}
        mean = sum(size.values()) / max(1, len(texts))
        self.ids = {w: k for k, w in enumerate(sorted({w for _, q, a in texts for w in (*q, *a)}), 1)}  # 0: any other word

        def impacts(t: tuple) -> dict[bytes, float]:
            return {w: math.log(1 + (n_texts - holding.get(w, 0) + 0.5) / (holding.get(w, 0) + 0.5)) * f * (K1 + 1)
                    / (f + K1 * (1 - B + B * size[id(t)] / mean)) for w, f in Counter(t[1] + t[2]).items()}

        def least_score(t: tuple, found: dict[bytes, float]) -> float:
            often = Counter(t[1] + t[2])
            weights = {w: impact / often[w] for w, impact in found.items()}
            least = sum(found.values()) - _most_lost(t[1], weights) - _most_lost(t[2], weights)
            return least * (1 - 1e-5)  # the blocks' maxima are rounded

        scored = [(found := impacts(t), t, least_score(t, found)) for t in texts]
        # Items that need like scores share a block, which keeps its bounds tight.
        scored.sort(key=lambda x: (x[2], x[1][0]))
        self.items = [t for _, t, _ in scored]
        self.least = np.array([least for *_, least in scored])
        self.longest = max(size.values(), default=0)
        blocks = max(1, math.ceil(len(scored) / BLOCK))
        self.block_least = np.array([self.least[b * BLOCK] if len(scored) else np.inf for b in range(blocks)])
        self.maxima = np.zeros((len(self.ids) + 1, blocks), np.float32)  # largest impact of a word in a block
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for k, (found, *_) in enumerate(scored):
            for w, impact in found.items():
                word = self.ids[w]
                self.postings[word].append((k, impact))
                self.maxima[word, k // BLOCK] = max(self.maxima[word, k // BLOCK], impact)

        # An item's commonest words can't reach its least score by themselves, so a passage without any of
        # its other words needn't be scored for it.
        self.pivots: set[bytes] = set()
        for (found, *_), least in zip(scored, self.least):
            total = 0.0
            for w, impact in sorted(found.items(), key=lambda x: x[1]):
                total += impact
                if total >= least - 1e-6:
                    self.pivots.add(w)

    def retrieve(self, words: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """All (item, score) above the items' least scores, among the blocks whose maxima allow it."""
        found = []
        for block in blocks.tolist():
            low, high = block * BLOCK, (block + 1) * BLOCK
            need = self.block_least[block]
            bounds = self.maxima[words, block]
            lists = [(float(b), self.postings[w]) for b, w in zip(bounds, words.tolist()) if b > 0]
            # The words with the smallest maxima can't reach the least score by
            # themselves, so only the items of the other words' postings are scored.
            lists.sort(key=lambda x: x[0])
            total, pivot = 0.0, 0
            while pivot < len(lists) and total + lists[pivot][0] < need:
                total += lists[pivot][0]
                pivot += 1
            scores: dict[int, float] = {}
            for _, postings in lists[pivot:]:
                for item, impact in postings:
                    if low <= item < high:
                        scores[item] = scores.get(item, 0.0) + impact
            scores = {i: s for i, s in scores.items() if s + total >= self.least[i]}
            for _, postings in lists[:pivot] if scores else ():
                for item, impact in postings:
                    if item in scores:
                        scores[item] += impact
            found += [(i, s) for i, s in scores.items() if s >= self.least[i] - 1e-6]
        return found

    def leaks(self, text: bytes) -> dict[int, tuple[float, float, int]]:
        """item_id -> (score, overlap, first word of the passage) for every item that leaked into ``text``."""
        words = alnum_words(text)
        if not words or not self.items:
            return {}
        there = self.pivots.intersection(words)
        if not there:
            return {}
        # Passages overlap by the longest item, so each item's copy lies whole in one of them.
        step = max(32, self.longest)
        halves = {i // step for i, w in enumerate(words) if w in there}
        found: dict[int, tuple[float, float, int]] = {}
        for half in sorted(halves | {h - 1 for h in halves if h}):
            first = half * step
            terms = np.array(sorted({self.ids[w] for w in words[first:first + 2 * step] if w in self.ids}))
            blocks = np.flatnonzero(self.maxima[terms].sum(axis=0) >= self.block_least - 1e-3)
            part = words[first:first + 2 * step]
            for item, score in self.retrieve(terms, blocks) if len(blocks) else ():
                item_id, question, answer = self.items[item]
                overlap = min(_holds(part, question), _holds(part, answer))
                if overlap >= OVERLAP and (item_id not in found or found[item_id][1] < overlap):
                    found[item_id] = (score, overlap, first)
        return found


def texts_holding(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many of all texts each word of ``vocabulary`` stands."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = Counter()
        for text in utf8(batch["text"]):
            seen.update(vocabulary.intersection(alnum_words(text)))
        return arrow_batch(word=pa.array(list(seen), pa.binary()), n=pa.array(list(seen.values()), pa.int64()))

    counts = map_batches(docs.select(F.col("text").cast("string").alias("text")), count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``, the test items that each whole text holds.

    ``items`` has item_id, question and, where there is one, answer.  Any number of
    items is searched, ``INDEX_ITEMS`` at a time.  Items without words, or with a null id,
    match nothing, and a null or empty text holds none; of items that repeat an id
    the best match counts.  All columns of ``docs`` stay, but for an earlier one named leaks.
    """
    if "answer" not in items.columns:
        items = items.withColumn("answer", F.lit(None).cast("string"))
    items = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "question", "answer")
    parts = max(1, math.ceil(items.count() / INDEX_ITEMS))
    kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64()), ("passage_word", pa.int64())])
    docs = docs.drop("leaks")
    schema = extended(docs, "leaks array<struct<item_id:bigint,score:double,overlap:double,passage_word:bigint>>")
    n_texts = docs.count()
    out = docs.withColumn("leaks", F.array().cast(schema["leaks"].dataType))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        # A part has about INDEX_ITEMS short texts, whatever the size of the benchmark.
        rows = [tuple(r) for r in own.collect()]
        vocabulary = {w for _, *texts in rows for t in texts for w in alnum_words((t or "").encode())}
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows, texts_holding(docs, vocabulary), n_texts))

        def search(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            found = [[*(before or []), *({"item_id": i, "score": s, "overlap": o, "passage_word": w}
                                         for i, (s, o, w) in sorted(index.value.leaks(text).items()))]
                     for text, before in zip(utf8(batch["text"]), batch["leaks"].to_pylist())]
            return batch.set_column(batch.schema.get_field_index("leaks"), "leaks", pa.array(found, pa.list_(kind)))

        out = map_batches(out, search, schema)
    return out
