"""Repair of conversations by the cheapest edits, found by a parallel Viterbi search.

A sound conversation is an optional system turn, then turns of user and
assistant by turns, the assistant's last.  Each row is kept, given another role
or deleted, and empty turns may be inserted.  The search runs on one letter per row, in
chunks of bounded length, so that one very long conversation is spread over tasks.

Costs are carried backwards, as a vector with one entry for each state that the
repaired turns so far can be in.  What stands behind a chunk isn't known at first, so the chunk
starts from every vector that is possible there.  Only differences between
states decide, so vectors that differ by a constant are the same; soon
most starts have run together.  A fix-up pass hands the vectors on from chunk to chunk
and runs each chunk again from its true one.  With the costs known behind every row, the edits are
traced forwards, always by the alphabetically first edit that is still
cheapest.  Chunks trace from each state they can start in, and are joined the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import arrow_batch, stored
from eventflow.session import ship_package

#: Costs: another role, a deletion, an insertion, and a truncated row that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A chunk has up to 2 ** CHUNK_BITS rows.
CHUNK_BITS = 13
WHITE = " \t\n\x0b\x0c\r"

#: States: nothing yet, after the system turn, after a user's, after an assistant's.  TURN leads to the next turn's state.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 40
Costs = tuple[int, int, int, int]

# A row's letter is its role's initial (o: any other), in upper case if it is truncated; DELETED replaces it if it must go.
INITIALS, DELETED = "suao", "1234"


def _with_inserts(costs: list[int]) -> list[int]:
    """The costs when up to two turns may be inserted first; more lead back to the same state."""
    once = [min(c, INSERT + costs[TURN[q]]) for q, c in enumerate(costs)]
    return [min(c, INSERT + once[TURN[q]]) for q, c in enumerate(once)]


def _kept(letter: str, state: int) -> int | None:
    """The state after keeping a row; None where its role can't stand."""
    if letter == "s":
        return SYSTEM if state == START else None
    return TURN[state] if letter == {USER: "u", ASSISTANT: "a"}[TURN[state]] else None


@lru_cache(maxsize=None)  # a few dozen vectors by twelve letters
def before(behind: Costs, letter: str) -> Costs:
    """Costs before a row, from those behind it, less the smallest."""
    costs = _with_inserts([min(cost for _, _, cost in _edits(behind, letter, q)) for q in range(4)])
    low = min(costs)
    return tuple(c - low for c in costs)


def _edits(behind: Costs, letter: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row: edit, next state and all costs from here on."""
    out = [("D", state, DELETE + behind[state])]
    if letter not in DELETED:
        extra = TRUNCATED if letter.isupper() else 0
        kept = _kept(letter.lower(), state)
        if kept is not None:
            out.append(("K", kept, extra + behind[kept]))
        turn = TURN[state]
        out.append(("R" if turn == USER else "r", turn, REROLE + extra + behind[turn]))
    return out


@lru_cache(maxsize=None)
def chosen(behind: Costs, letter: str, state: int) -> tuple[str, int, int]:
    """The first cheapest edits up to and with a row, the state behind it and what they cost.

    Lower case marks the assistant's role in ``i`` (inserted) and ``r`` (given another role).
    """
    costs = _with_inserts([min(cost for _, _, cost in _edits(behind, letter, q)) for q in range(4)])
    done, paid = "", 0
    while True:
        turn = TURN[state]
        options = [e for e in _edits(behind, letter, state) if e[2] == costs[state]]
        if INSERT + costs[turn] == costs[state]:
            options.append(("I" if turn == USER else "i", turn, -1))
        edit, after, cost = min(options, key=lambda e: e[0].upper())
        done += edit
        if cost >= 0:
            return done, after, paid + costs[state] - behind[after]
        paid, state = paid + INSERT, after


#: Costs at the end of a conversation, which must be empty or end with the assistant, and the insertions that get there.
END: Costs = tuple(_with_inserts([0, NEVER, NEVER, 0]))
ENDINGS = ("", "Ii", "i", "")


def _possible_costs() -> list[Costs]:
    """Every vector that can stand behind a row, the end's first."""
    found = [END]
    for costs in found:
        for letter in INITIALS + INITIALS.upper() + DELETED:
            if before(costs, letter) not in found:
                found.append(before(costs, letter))
    return found


POSSIBLE = _possible_costs()


def speculate(letters: str) -> list[int]:
    """For each possible vector behind a chunk, the number of the one in front of it."""
    runs = list(range(len(POSSIBLE)))  # which of the runs still apart each start belongs to
    apart = list(POSSIBLE)
    for letter in reversed(letters):
        apart = [before(costs, letter) for costs in apart]
        if len(apart) > 1 and len(set(apart)) < len(apart):
            merged = list(dict.fromkeys(apart))
            runs = [merged.index(apart[run]) for run in runs]
            apart = merged
    return [POSSIBLE.index(apart[run]) for run in runs]


def trace(letters: str, behind: Costs, states: list[int], last: bool) -> list[tuple[str, int, int]]:
    """For each state that a chunk may start in: its edits, the state behind it and their cost."""
    costs = [behind]
    for letter in reversed(letters[1:]):
        costs.append(before(costs[-1], letter))
    out = []
    for state in states:
        edits, paid = [], 0
        for letter, later in zip(letters, reversed(costs)):
            done, state, cost = chosen(later, letter, state)
            edits.append(done)
            paid += cost
        if last:
            edits.append(ENDINGS[state])
            paid += INSERT * len(ENDINGS[state])
        out.append(("".join(edits), state, paid))
    return out


# ------------------------------------------------------------------ tables

def numbered_rows(turns: DataFrame) -> DataFrame:
    """conv_id, place (rising in the order of turns, nulls first), turn, role, text; stored."""
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    # Equal turns follow in the order of their texts; the row number divides even equal rows between tasks.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 100), F.xxhash64("text"), "row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text"),
                  "conversation-rows")


def row_faults(rows: DataFrame) -> DataFrame:
    """place, conv_id, turn, initial and fault (blank, duplicate, truncated or null) of ``numbered_rows``; stored."""
    end = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    marked = rows.select("conv_id", "place", "turn", "role", F.sha2("text", 256).alias("digest"), (end == "").alias("blank"),
                         (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
                         F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
    firsts = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    found = marked.join(firsts.select("place", F.lit(True).alias("first")), "place", "left")
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated"))
    return stored(found.select("conv_id", "place", "turn", "initial", fault.alias("fault")), "conversation-faults")


def _chunks(faults: DataFrame) -> DataFrame:
    """conv_id, chunk, low (its first place), letters, and whether chunks of the conversation precede and follow it; stored."""
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate("initial", INITIALS, DELETED))
               .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    chunk = F.shiftright("place", CHUNK_BITS).alias("chunk")
    rows = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    found = faults.groupBy("conv_id", chunk).agg(F.min("place").alias("low"), F.array_join(
        F.transform(rows, lambda r: r["letter"]), "").alias("letters"))
    w = Window.partitionBy("conv_id").orderBy("chunk")  # one row for each 2 ** CHUNK_BITS rows of a conversation
    return stored(found.withColumn("previous", F.right(F.lag("letters").over(w), F.lit(1)))
                       .withColumn("last", F.lead("chunk").over(w).isNull()), "conversation-chunks")


def _passed_on(tables: DataFrame, first: int, backwards: bool) -> DataFrame:
    """conv_id, chunk and the number that reaches each chunk: ``first``, then always what the last chunk's table makes of it."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk", ascending=not backwards)
        arriving = [first]
        for table in rows["table"]:
            arriving.append(int(table[arriving[-1]]))
        return rows[["conv_id", "chunk"]].assign(arriving=arriving[:-1])

    kind = tables.schema["conv_id"].dataType.simpleString()
    return tables.groupBy("conv_id").applyInPandas(run, f"conv_id {kind}, chunk bigint, arriving int")


def _cheapest_edits(chunks: DataFrame) -> DataFrame:
    """conv_id, chunk, low, edits, cost and illegal (neighbouring roles that can't follow each other); stored."""
    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [speculate(letters) for letters in batch["letters"].to_pylist()]
            yield arrow_batch(conv_id=batch["conv_id"], chunk=batch["chunk"], table=pa.array(tables, pa.list_(pa.int32())))

    initials = str.maketrans(DELETED + INITIALS.upper(), INITIALS + INITIALS)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways, illegal = [], []
            for letters, previous, last, behind in zip(*(batch[c].to_pylist() for c in ("letters", "previous", "last", "arriving"))):
                found = trace(letters, POSSIBLE[behind or 0], [START] if previous is None else list(range(4)), last)
                ways.append([dict(zip(("edits", "state", "cost"), way)) for way in found])
                roles = ((previous or "") + letters).translate(initials)
                illegal.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
            yield arrow_batch(conv_id=batch["conv_id"], chunk=batch["chunk"], low=batch["low"], illegal=pa.array(illegal, pa.int64()),
                              ways=pa.array(ways, pa.list_(pa.struct({"edits": pa.string(), "state": pa.int32(), "cost": pa.int64()}))))

    ship_package(chunks.sparkSession)
    kind = chunks.schema["conv_id"].dataType.simpleString()
    divided = F.col("previous").isNotNull() | ~F.col("last")
    tables = chunks.where(divided).select("conv_id", "chunk", "letters").mapInArrow(fronts, f"conv_id {kind}, chunk bigint, table array<int>")
    behind = _passed_on(tables, 0, backwards=True)
    traced = stored(chunks.join(behind, ["conv_id", "chunk"], "left").mapInArrow(
        edits, f"conv_id {kind}, chunk bigint, low bigint, illegal bigint, ways array<struct<edits:string,state:int,cost:bigint>>"),
        "conversation-ways")
    # A conversation's first chunk has one way, from START; give it the others' table size.
    states = F.transform("ways", lambda way: way["state"])
    divided = chunks.where(divided).select("conv_id", "chunk")
    starts = _passed_on(traced.join(divided, ["conv_id", "chunk"], "left_semi").select("conv_id", "chunk", states.alias("table")),
                        START, backwards=False)
    way = F.get("ways", F.coalesce("arriving", F.lit(START)))
    return stored(traced.join(starts, ["conv_id", "chunk"], "left").select(
        "conv_id", "chunk", "low", way["edits"].alias("edits"), way["cost"].alias("cost"), "illegal"), "conversation-edits")


def _repaired_rows(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """conv_id, chunk, step, edit, role and text of every turn that the repaired conversations have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, chunk, low, letters in zip(batch["conv_id"], *(batch[c].to_pylist() for c in ("chunk", "low", "edits"))):
                place, steps = low, []
                for step, letter in enumerate(letters):
                    if letter != "D":
                        role = {"I": "user", "R": "user", "i": "assistant", "r": "assistant"}.get(letter)
                        steps.append((step, letter.upper(), role, None if letter in "Ii" else place))
                    place += letter not in "Ii"
                if steps:
                    step, edit, role, place = zip(*steps)
                    yield arrow_batch(conv_id=pa.array([conv.as_py()] * len(steps), batch["conv_id"].type),
                                      chunk=pa.array([chunk] * len(steps), pa.int64()), step=pa.array(step, pa.int32()), edit=pa.array(edit),
                                      new_role=pa.array(role, pa.string()), place=pa.array(place, pa.int64()))

    kind = edits.schema["conv_id"].dataType.simpleString()
    steps = edits.select("conv_id", "chunk", "low", "edits").mapInArrow(
        run, f"conv_id {kind}, chunk bigint, step int, edit string, new_role string, place bigint")
    # Inserted turns have no row; keys of their own keep them from meeting in one task.
    steps = steps.withColumn("place", F.coalesce("place", -1 - F.xxhash64("conv_id", "chunk", "step").bitwiseAND(F.lit((1 << 62) - 1))))
    return steps.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "chunk", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them at the least cost.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.  Rows are taken
    in the order of their turns, those without one first, and equal turns in the order of roles and texts.
    Null roles and texts count as one space, and rows without conv_id are left out.

    Returns a report with one row per conversation (conv_id, gaps in the turns, rows that are blank, duplicate or truncated,
    illegal neighbours, cost, audit: the edits' initials in order), and the repaired turns (conv_id, chunk and
    step, which order them, edit, role, text).
    """
    rows = numbered_rows(turns)
    faults = row_faults(rows)
    edits = _cheapest_edits(_chunks(faults))
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    found = faults.groupBy("conv_id").agg(gaps, count("blank"), count("duplicate"), count("truncated"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda p: p["edits"])
    audits = edits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                          F.upper(F.array_join(parts, "")).alias("audit"))
    return found.join(audits, "conv_id"), _repaired_rows(rows, edits)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines.

    A digest needs its lines in order, so each conversation passes through one task, but as a
    stream: only a batch of its rows is in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha = None, None
        for batch in batches:
            done: list[tuple[object, str]] = []
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if sha is None or key != conv:
                    if sha is not None:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = key, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            if done:
                yield _digests(done, batch["conv_id"].type)
        if sha is not None:
            yield _digests([(conv, sha.hexdigest())], batch["conv_id"].type)

    ship_package(repaired.sparkSession)
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.select("conv_id", "chunk", "step", "role", "text").repartition("conv_id")
                    .sortWithinPartitions("conv_id", "chunk", "step").mapInArrow(run, f"conv_id {kind}, sha256 string"))


def _digests(rows: list[tuple[object, str]], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*rows)
    return arrow_batch(conv_id=pa.array(keys, kind), sha256=pa.array(digests))
