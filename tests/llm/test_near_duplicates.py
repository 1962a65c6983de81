"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest

from eventflow.llm import near_duplicates


def brute_force(docs, width, percent):
    """doc_id -> (set size, smallest doc_id reachable), for unique ids."""
    sets = {}
    for i, text in docs:
        w = [x.lower() for x in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_documents():
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(4000))
    docs = []
    for _ in range(60):  # groups whose members change more and more words
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy))
    crowd = [word() for _ in range(120)]  # one group too large for a node
    for _ in range(400):
        copy = list(crowd)
        for _ in range(rng.randrange(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        docs.append(" ".join(copy))
    shared = " ".join(word() for _ in range(40))  # a passage that unlike texts share
    docs += [shared + " " + " ".join(word() for _ in range(60)) for _ in range(150)]
    docs += ["", None, "  \n ", "one", "One", "two words", "A b\tc\nd", "a B c d", docs[0], docs[0].upper()]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_brute_force(spark, width):
    docs = made_up_documents()
    rows = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, set_id int"), width=width).collect()
    assert len(rows) == len(docs)
    expected = brute_force(docs, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates.near_duplicate_groups(
        spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, None)], schema)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in rows) == [
        ("4", 1, 4, True), ("4", 1, 4, True), ("9", 0, 9, True), ("None", 1, 4, False)]


def test_copies_that_only_resemble_their_original_stay_together(spark):
    rng = random.Random(5)
    original = [f"w{k}" for k in range(100)]
    docs = [" ".join(original)]
    for k in range(1500):  # made-up copies, each with two other words changed
        copy = list(original)
        for at in rng.sample(range(5, 95), 2):
            copy[at] = f"x{k}-{at}"
        docs.append(" ".join(copy))
    rng.shuffle(docs)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {r.component_id for r in rows.collect()} == {0}


def test_large_groups_without_a_common_original_match_brute_force(spark):
    rng = random.Random(9)
    template = [f"w{k}" for k in range(100)]
    docs = []
    for k in range(300):  # made-up pages of one template, most of them unlike each other, and some copies of them
        page = list(template)
        for at in rng.sample(range(100), 3):
            page[at] = f"x{k}-{at}"
        docs.append(" ".join(page))
        if k % 3 == 0:
            page[rng.randrange(100)] = f"y{k}"
            docs.append(" ".join(page))
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, 5, 80)


def test_a_likely_pair_is_compared_in_one_node_only(spark):
    """Sets 1 and 2 met in tree 0, 3 and 4 meet in three later trees, 5 and 6 are connected already; all made up."""
    members = spark.createDataFrame(
        [(t, 10 + t, k, k) for t in (0, 2) for k in (1, 2)] + [(t, 20 + t, k, k) for t in (1, 2, 3) for k in (3, 4)]
        + [(1, 30, k, 5) for k in (5, 6)], "tree int, node long, row_key long, component long")
    sketches = spark.createDataFrame([(k, bytearray([(k + 1) // 2] * 64)) for k in range(1, 7)], "row_key long, sketch binary")
    found = near_duplicates.uncompared_members(members, sketches, 0.8).collect()
    assert sorted((r.row_key, r.component) for r in found) == [(3, 3), (4, 4)]
    assert len({r.node for r in found}) == 1


def test_texts_stay_in_place_when_no_set_is_missing(spark, monkeypatch):
    plans, store = [], near_duplicates.stored

    def kept(df, name):
        if name == "full-sets":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(near_duplicates, "stored", kept)
    text = " ".join(f"w{i}" for i in range(60))
    docs = [(1, text), (1, text), (1, "another text with the same id"), (None, text), (2, text + " end"), (3, None), (None, "no id here")]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), width=4).collect()
    assert len(plans) == 2 and "SortMergeJoin" not in plans[1]
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, False), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
