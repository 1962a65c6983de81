"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents become token ids ending in an end mark; only those longer than a
sequence are cut.  The pieces are dealt into blocks of bounded size by a hash,
so that a block fits in one task whatever a single document or source holds.
A grouping genetic algorithm packs each block: a child takes over well-filled
sequences of one parent, drops the other parent's sequences that hold the
same pieces, and places the displaced pieces by best fit.  Several islands
evolve each block apart and pass their best packing round a ring between
epochs.  A packing that meets the lower bound ceil(tokens / capacity) can't
be improved, so its block is done at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import stored, utf8
from eventflow.session import ship_package

BLOCK_PIECES = 8192
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 6
POPULATION = 6
CACHED_WORDS = 1_000_000

_PIECES = ("piece_key bigint, doc_id bigint, piece int, start bigint, length bigint, "
           "ids_crc32 bigint")


# ------------------------------------------------------------------ token ids

def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids (little-endian 32-bit) by white-space separated word.

    The vocabulary never joins text across white space, so a text's ids are
    its words' ids in a row, and repeated words cost one lookup.  A plain
    lower-case word goes straight to the vocabulary's merges; a word with
    closing full stops or commas is the word, then those marks; anything else
    takes the tokenizer's full path.
    """

    def __init__(self, tokenizer_json: str):
        import unicodedata

        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = {b: c for b, c in _byte_letters().items()}
        self.normal = lambda s: unicodedata.is_normalized("NFC", s)

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only
            found = [t.id for t in self.model.tokenize(word.lower().decode())]
        else:
            bare = word.rstrip(b".,")
            text = bare.decode()
            letters = text.isalpha()
            if letters and len(bare) < len(word):
                return self._keep(word, self[bare] + self._full(word[len(bare):]))
            if letters and text.islower() and text == text.lower() and self.normal(text):
                found = [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, bare)))]
            else:
                return self._keep(word, self._full(word))
        return self._keep(word, np.array(found, "<u4").tobytes())

    def _full(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[int, WordIds] = {}  # one vocabulary for each Python worker


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit values; ``with_ids`` adds the ids themselves.  A null text is empty
    and yields the end mark alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = spark.sparkContext.broadcast(tokenizer_json)
    width, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            if len(_loaded) == 0:
                _loaded[0] = WordIds(source.value)
            words = _loaded[0]
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = words.of(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((key, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<u4").astype("i4")] if with_ids else [])))
                    key += 1
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["piece_key", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) or [()] * (6 + with_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names[:len(columns)])

    schema = _PIECES + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


# ------------------------------------------------------------------ packing a block

def best_fit(lengths: list[int], order: list[int], bin_of: list[int], space: list[int], capacity: int) -> None:
    """Put each piece of ``order`` where the least space stays free, else into a new sequence.

    ``space`` holds the free tokens by sequence (-1: none may be added) and
    ``bin_of`` the sequence by piece; both are changed in place.
    """
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit s is set when some sequence has s tokens free
    for b, s in enumerate(space):
        if s > 0:
            open_at[s].append(b)
            free |= 1 << s
    for i in order:
        size = lengths[i]
        fitting = free >> size
        if fitting:
            s = size + (fitting & -fitting).bit_length() - 1
            b = open_at[s].pop()
            if not open_at[s]:
                free &= ~(1 << s)
        else:
            s, b = capacity, len(space)
            space.append(s)
        left = s - size
        space[b], bin_of[i] = left, b
        if left:
            open_at[left].append(b)
            free |= 1 << left


def _packed(lengths: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    bin_of = [0] * len(lengths)
    best_fit(lengths.tolist(), order.tolist(), bin_of, [], capacity)
    return np.array(bin_of, np.int32)


def _fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Fewer and more unevenly filled sequences score higher; also each sequence's fill."""
    fill = np.bincount(bins, lengths) / capacity
    return float((fill * fill).sum() / len(fill)), fill


def crossover(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``one`` with some of the best-filled sequences of ``other`` injected whole."""
    fill = np.bincount(other, lengths)
    good = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    taken = np.zeros(len(fill), bool)
    taken[good[rng.random(len(good)) < 0.5]] = True
    injected = taken[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True
    kept = ~injected & ~broken[one]
    # Number the kept sequences first, the injected ones after them.
    child = np.full(len(one), -1, np.int64)
    _, child[kept] = np.unique(one[kept], return_inverse=True)
    n_kept = int(child.max(initial=-1)) + 1
    _, numbers = np.unique(other[injected], return_inverse=True)
    child[injected] = n_kept + numbers
    placed = child >= 0
    space = (capacity - np.bincount(child[placed], lengths[placed])).astype(int).tolist()
    loose = np.flatnonzero(~placed)
    bins = child.tolist()
    best_fit(lengths.tolist(), loose[np.argsort(-lengths[loose], kind="stable")].tolist(), bins, space, capacity)
    return np.unique(np.array(bins), return_inverse=True)[1].astype(np.int32)


def evolve(lengths: np.ndarray, capacity: int, seed: int, elites: list[np.ndarray]) -> np.ndarray:
    """The best packing found from ``elites`` and fresh packings in a few generations."""
    bound = math.ceil(lengths.sum() / capacity)
    rng = np.random.default_rng(seed)
    decreasing = np.argsort(-lengths, kind="stable")
    people = elites or [_packed(lengths, decreasing, capacity)]
    best = min(people, key=lambda b: b.max())
    if best.max() + 1 <= bound:
        return best
    while len(people) < POPULATION:
        noisy = lengths * rng.uniform(0.8, 1.0, len(lengths))
        people.append(_packed(lengths, np.argsort(-noisy, kind="stable"), capacity))
    for _ in range(GENERATIONS):
        people.sort(key=lambda b: -_fitness(b, lengths, capacity)[0])
        people = people[:POPULATION]
        if min(b.max() for b in people) + 1 <= bound:
            break
        half = people[:POPULATION // 2]
        people += [crossover(a, half[rng.integers(len(half))], lengths, capacity, rng) for a in half]
    return min(people, key=lambda b: (b.max(), -_fitness(b, lengths, capacity)[0]))


def _places(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each piece's offset in its sequence, gapless in piece order."""
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = ends - lengths[order]
    first = np.r_[True, np.diff(bins[order]) != 0]
    out = np.empty(len(bins), np.int64)
    out[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
    return out


def pack_pieces(pieces: DataFrame, capacity: int = 4096, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` (piece_key unique, length) with sequence_id and offset."""
    ship_package(pieces.sparkSession)
    blocks = max(1, math.ceil(pieces.count() / block_pieces))
    grouped = stored(
        pieces.select(F.pmod(F.xxhash64("piece_key"), F.lit(blocks)).alias("block"),
                      F.struct(F.col("length").cast("int").alias("length"), "piece_key").alias("item"))
              .groupBy("block").agg(F.sort_array(F.collect_list("item")).alias("items")), "packing-blocks")
    islands = grouped.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                             F.col("items.length").alias("lengths"),
                             F.lit(None).cast("array<int>").alias("own"),
                             F.lit(None).cast("array<int>").alias("guest"))

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for r in frame.itertuples(index=False):
                    lengths = np.asarray(r.lengths, np.int64)
                    elites = [np.asarray(e, np.int32) for e in (r.own, r.guest) if e is not None]
                    bins = evolve(lengths, capacity, hash((r.block, r.island, number)) % 2**32, elites)
                    rows.append((r.block, r.island, r.lengths, bins, int(bins.max()) + 1, _places(bins, lengths)))
                yield pd.DataFrame(rows, columns=["block", "island", "lengths", "own", "n_bins", "offsets"])
        return run

    schema = "block bigint, island int, lengths array<int>, own array<int>, n_bins int, offsets array<bigint>"
    ring = Window.partitionBy("block").orderBy("island")
    for number in range(EPOCHS):
        evolved = islands.mapInPandas(epoch(number), schema)
        if number < EPOCHS - 1:
            first = F.first("own").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            islands = evolved.select("block", "island", "lengths", "own",
                                     F.coalesce(F.lead("own").over(ring), first).alias("guest"))
    best = evolved.groupBy("block").agg(F.min_by(F.struct("own", "offsets"), F.struct("n_bins", "island")).alias("best"))
    placed = (grouped.join(best, "block")
                     .select("block", F.explode(F.arrays_zip(
                         F.col("items.piece_key").alias("piece_key"), F.col("best.own").alias("bin"),
                         F.col("best.offsets").alias("offset"))).alias("p"))
                     .select("p.piece_key", (F.col("block") * 2**31 + F.col("p.bin")).alias("sequence_id"), "p.offset"))
    return pieces.join(placed, "piece_key").drop("piece_key")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    with the token ids when ``with_ids`` is set.  Every row counts: repeated
    rows and rows with a null id are packed like any other, an empty or null
    text is the end mark alone, and no rows give no sequences.  Other columns
    of ``docs`` are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_id, with_ids), "packing-pieces")
    return pack_pieces(pieces, capacity)
