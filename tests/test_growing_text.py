"""Text files that grow while a stream follows them."""

import io
import random

import pytest

from eventflow.sources import growing_text
from eventflow.sources.growing_text import finished_lines


@pytest.mark.parametrize("block", [1, 3, 64])
def test_ranges_cut_anywhere_give_each_line_once(monkeypatch, block):
    monkeypatch.setattr(growing_text, "BLOCK_BYTES", block)
    rng = random.Random(block)
    for _ in range(60):
        data = b"".join(rng.choice([b"a", b"bc", b"\n", b"\r", "é".encode()]) for _ in range(rng.randrange(60)))
        cuts = sorted({0, len(data), *(rng.randrange(len(data) + 1) for _ in range(4))})
        found = [line for low, high in zip(cuts, cuts[1:]) for line in finished_lines(io.BytesIO(data), low, high)]
        expected, start = [], 0
        for line in data.split(b"\n")[:-1]:
            expected.append((start, line))
            start += len(line) + 1
        assert found == expected
