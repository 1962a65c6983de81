"""Cheapest repairs against a search through all edits, also where a conversation is divided into chunks."""

import hashlib
import random
from functools import lru_cache

import pytest

from eventflow.llm import conversations as c


def cheapest(letters):
    """(cost, audit) by trying every edit of each row."""
    @lru_cache(None)
    def go(i, state, inserted):
        found = [(0, "")] if i == len(letters) and state in (c.START, c.ASSISTANT) else []
        def add(cost, letter, then):
            if then:
                found.append((cost + then[0], letter + then[1]))
        if inserted < 3:
            add(3, "I", go(i, c.TURN[state], inserted + 1))
        if i < len(letters):
            add(4, "D", go(i + 1, state, 0))
            letter, extra = letters[i].lower(), 3 if letters[i].isupper() else 0
            if letter not in c.DELETED:
                kept = {"s": [(c.START, c.SYSTEM)], "u": [(c.START, c.USER), (c.SYSTEM, c.USER), (c.ASSISTANT, c.USER)],
                        "a": [(c.USER, c.ASSISTANT)], "o": []}[letter]
                for state_before, after in kept:
                    if state_before == state:
                        add(extra, "K", go(i + 1, after, 0))
                add(extra + 3, "R", go(i + 1, c.TURN[state], 0))
        return min(found, default=None)
    return go(0, c.START, 0)


def test_edits_are_the_first_cheapest():
    rng = random.Random(1)
    for _ in range(1500):
        letters = "".join(rng.choice("suaoSUAO1234uauaua") for _ in range(rng.randrange(1, 13)))
        (edits, _, cost), = c.trace(letters, c.END, [c.START], True)
        assert (cost, edits.upper()) == cheapest(letters), letters


def made_up_turns(rows, conv, rng):
    """Made-up chat turns with faults of every kind."""
    texts = ["Fine.", "Why?", "cut off", " \n", "", None]
    return [(conv, rng.choice([t, t, t, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts) if rng.random() < 0.3 else f"text {t}.", 0) for t in range(rows)]


@pytest.mark.parametrize("bits", [13, 3])
def test_long_conversations_are_divided(spark, monkeypatch, bits):
    monkeypatch.setattr(c, "CHUNK_BITS", bits)
    rng = random.Random(4)
    rows = made_up_turns(300, 1, rng) + made_up_turns(9, 2, rng) + [(3, t, "user", f"same role {t}.", 0) for t in range(101)]
    rows += [(4, 1, "user", "again", 0)] * 150 + [(None, 1, "user", "no conversation", 0), (5, None, None, None, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    report, repaired = c.repair_conversations(turns)
    found = {r.conv_id: r for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in c.conversation_digests(repaired).collect()}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.chunk, r.step)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert digests == {k: hashlib.sha256("\n".join(map(":".join, v)).encode()).hexdigest() for k, v in lines.items()}
    assert set(found) == {1, 2, 3, 4, 5}
    for conv, r in found.items():
        mine = sorted(((turn is not None, turn or 0, role or " ", " " if text is None else text)
                       for k, turn, role, text, _ in rows if k == conv))
        letters, seen, illegal = "", set(), 0
        for _, _, role, text in mine:
            initial = role[0] if role[0] in "sua" else "o"
            illegal += bool(seen) and before + initial not in ("su", "ua", "au")
            gone = not text.strip() or (role, text) in seen
            letters += c.DELETED["suao".index(initial)] if gone else initial if text.strip()[-1] in ".!?" else initial.upper()
            seen.add((role, text))
            before = initial
        assert (r.cost, r.audit) == c_trace(letters)
        assert r.illegal == illegal and r.blank + r.duplicate == sum(x in c.DELETED for x in letters)
        roles = [role for role, _ in lines.get(conv, [])]
        roles = roles[1:] if roles[:1] == ["system"] else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def c_trace(letters):
    (edits, _, cost), = c.trace(letters, c.END, [c.START], True)
    return cost, edits.upper()


def test_no_turns(spark):
    report, repaired = c.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == c.conversation_digests(repaired).count() == 0
