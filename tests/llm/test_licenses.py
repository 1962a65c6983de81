"""License notices: every one of several neighbours, and windows against brute force."""

import itertools
import random

from eventflow.llm.licenses import NOTICES, build_templates, matching_windows, scan_licenses


def test_neighbouring_notices_keep_their_labels(spark):
    pairs = list(itertools.product(NOTICES.items(), repeat=2))
    rows = [(i, f"{a}. {b}", ",".join(sorted({x, y}))) for i, ((a, x), (b, y)) in enumerate(pairs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected string")
    assert scan_licenses(docs, names={}).where("labels <> expected").count() == 0


def test_windows_match_brute_force():
    rng = random.Random(5)
    notice = "a b c d b e f g"
    template = build_templates({}, {notice: "x"}, 0.7, {})[0]
    wanted = set(template.words)
    for _ in range(300):
        words = [rng.choice("abcdefghij").encode() for _ in range(rng.randrange(40))]
        ends = {last for last in range(len(words)) if words[last] in wanted and
                len(wanted.intersection(words[max(0, last - template.window + 1):last + 1])) >= template.least}
        found = matching_windows(template, words)
        assert {last for *_, last in found} == ends
        for shared, _, first, last in found:
            assert len(wanted.intersection(words[first:last + 1])) == shared
            assert last - first < template.window
