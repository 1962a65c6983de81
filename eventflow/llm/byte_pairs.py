"""Byte-pair encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern, and the merges
apply within each piece.  They are compiled into a finite-state transducer
that reads a piece byte by byte and never starts a merge over.  It relies on
one property of merges by rank: a row of tokens is a text's encoding exactly
if every two neighbours are the encoding of their joined bytes.  So a state
only needs, for each place where the next token may have begun, the token
before it.  Ids that all of these readings share are emitted at once; as no
reading is longer than the longest token, the delay is bounded.

States are made when a text first needs them, and forgotten together when
there are too many, so memory stays bounded and time linear whatever the text.

Ids are stored as little-endian unsigned 32-bit integers, the form in which
training data keeps them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import arrow_batch, utf8
from eventflow.session import ship_package

#: What the merges treat as one piece: contractions, letters, numbers and other marks with a space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most states, and most new and older pieces with their ids, that a task remembers; longer pieces aren't remembered.
KNOWN_STATES, KNOWN_PIECES, KNOWN_LENGTH = 180_000, 200_000, 40
#: Texts that are in memory at once, and tokens that the decoder turns into text at once.
TEXTS, DECODED_TOKENS = 256, 1 << 16

#: One reading of the bytes so far: ids not emitted yet, the last token (None at the start) and the bytes after it.
Reading = tuple[tuple[int, ...], bytes | None, bytes]


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


class MergeTransducer:
    """The merges of one vocabulary as a transducer from bytes to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:end] for token in ranks for end in range(1, len(token))}
        self.grown: dict[bytes, tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None] = {}
        self.states: list[tuple[Reading, ...]] = [(((), None, b""),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def forget(self) -> None:
        """Drop all states but the start, which keeps number 0."""
        del self.states[1:]
        self.numbers = {self.states[0]: 0}
        self.steps.clear()

    def edges(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """The first and the last part of ``token`` through its merges; None if merges never make the token.

        With each part comes the highest rank that has to merge before the part grows.
        """
        if token in self.grown:
            return self.grown[token]
        parts, never = [token[i:i + 1] for i in range(len(token))], len(self.ranks) + 256
        rank = self.ranks.get
        found = [rank(token[i:i + 2], never) for i in range(len(token) - 1)]
        first, last, first_rank, last_rank = [], [], 0, 0
        while found and (lowest := min(found)) < never:
            at = found.index(lowest)
            first_rank, last_rank = max(first_rank, lowest), max(last_rank, lowest)
            if at == 0:
                first.append((parts[0], first_rank))
                first_rank = 0
            if at == len(found) - 1:
                last.append((parts[-1], last_rank))
                last_rank = 0
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(found):
                found[at] = rank(parts[at] + parts[at + 1], never)
        whole = (token, never + 1)
        self.grown[token] = made = None if found else (first + [whole], last + [whole])
        return made

    def follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether ``token`` can stand after ``before`` (None: at the start), that is, no merge ever joins the two."""
        own = self.edges(token)
        if before is None or own is None:
            return own is not None
        lasts, firsts, never = self.edges(before)[1], own[0], len(self.ranks) + 256
        i = j = 0
        while True:
            (left, left_rank), (right, right_rank) = lasts[i], firsts[j]
            joined = self.ranks.get(left + right, never)
            if joined < left_rank and joined <= right_rank:
                return joined == never
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the ids that are certain by then."""
        readings: list[Reading] = []
        ended = None
        for held, last, rest in self.states[state]:
            rest += bytes((byte,))
            if ended is None and rest in self.ranks and self.follows(last, rest):
                ended = (held + (self.ranks[rest],), rest, b"")
            if rest in self.beginnings:
                readings.append((held, last, rest))
        readings.append(ended)  # every single byte is a token, so exactly one reading ends here
        first, sure = readings[0][0], 0
        while sure < len(first) and all(held[sure:sure + 1] == first[sure:sure + 1] for held, _, _ in readings):
            sure += 1
        after = tuple([(held[sure:], last, rest) for held, last, rest in readings] if sure else readings)
        full = len(self.states) > KNOWN_STATES
        if full:
            self.forget()
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        made = number, first[:sure]
        if not full:  # otherwise ``state`` is no longer known by its number
            self.steps[state << 8 | byte] = made
        return made

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself is never divided."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            known = steps.get(state << 8 | byte)
            state, ids = known if known is not None else self.step(state, byte)
            if ids:
                out += ids
        return out + list(self.states[state][-1][0])


class PieceIds(dict):
    """Packed ids by piece; frequent pieces cost one lookup.

    When there are too many, they become the older pieces, which come back when they are met again.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.older: dict[str, bytes] = {}
        self.transducer = MergeTransducer(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            numbers = self.transducer.encode(piece.encode())
            ids = pack(f"<{len(numbers)}I", *numbers)
        if len(piece) <= KNOWN_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > KNOWN_PIECES:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text.decode("utf-8", "replace"))))


class Utf8Stream:
    """Turns bytes that arrive in any portions into text, character by character.

    The state is the beginning of a character that is still open.  It follows from
    the last bytes alone, because no byte that continues a character can begin one.
    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self):
        self.open = b""

    def feed(self, data: bytes) -> str:
        data = self.open + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # begins a character of two, three or four bytes
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        """The text of a character that the data ended in."""
        rest, self.open = self.open, b""
        return rest.decode("utf-8", "replace")


def decode_stream(portions: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids that arrive in portions; a character may be split between tokens."""
    stream = Utf8Stream()
    for ids in portions:
        yield stream.feed(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield stream.finish()


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> PieceIds:
    """One encoder for all batches of a worker."""
    return PieceIds(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and the packed token ids (``ids binary``) of every whole text of ``docs`` (doc_id, text).

    ``vocabulary`` is the content of a rank file that holds every single byte.  Null and empty texts have empty ids.
    Rows are encoded one by one, so null and repeated doc_ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of about a megabyte, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value).encode
        for batch in _in_parts(batches):
            ids = pa.array([encode(text) for text in utf8(batch.column(1))], pa.binary())
            yield arrow_batch(doc_id=batch.column(0), ids=ids)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in _in_parts(batches):
            texts = []
            for packed in batch.column(1).to_pylist():
                ids = np.frombuffer(packed or b"", "<u4")
                portions = (ids[at:at + DECODED_TOKENS] for at in range(0, len(ids), DECODED_TOKENS))
                texts.append("".join(decode_stream(portions, tokens)))
            yield arrow_batch(doc_id=batch.column(0), ids=batch.column(1), text=pa.array(texts, pa.string()))

    ship_package(encoded.sparkSession)
    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
