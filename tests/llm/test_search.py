"""Top-k search, license scan and decontamination against brute-force versions."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import decontamination, licenses, top_k


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 100)
    monkeypatch.setattr(top_k, "QUERIES", 7)
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (400, 40)).round(1).astype("f4"))]
    bad = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 40), (1050, [float("inf")] * 40), (None, rows[0][1]), rows[50]]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(df, F.col("vec_id") % 50 == 0).collect()}
    ints = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows}
    expected = {}
    for q in range(0, 400, 50):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert found == expected
    assert top_k.top_k(df.limit(0), F.lit(True)).count() == 0


def test_license_places_match_a_pattern(spark):
    rng = random.Random(8)
    words = ["MIT", "license", "Apache", "general", "public", "mit", "License,", "the", "\n", "überall", "--"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 60))) for _ in range(300)] + [None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in rows:
        w = [x.lower() for x in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))]
        places = [(i, label) for name, label in names.items() for i in range(len(w)) if tuple(w[i:i + len(name)]) == name]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices_need_most_of_a_templates_words(spark):
    texts = ["x\nLicensed under CC BY-NC 4.0.\ny", "licensed under no terms", "Redistribution and use in source and binary "
             "forms, with or without any modification, are permitted"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(rows, key=lambda r: r.doc_id)] == ["cc-by-nc", "", "bsd"]


def test_notices_run_across_lines_but_not_across_a_text(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and"
    scattered = " and so on, as we have said before, ".join(bsd.replace("\n *", "").split())
    two = "Licensed under CC BY 4.0 Licensed under\nCC BY-SA 4.0"
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate([bsd, mit, scattered, two])), "doc_id long, text string"))
    assert [r.labels for r in sorted(rows.collect(), key=lambda r: r.doc_id)] == ["bsd", "mit", "", "cc-by,cc-by-sa"]


def test_leaks_without_their_rarest_words_are_found():
    words = [f"w{k}" for k in range(40)]
    for rare in (words[-7:], words[:7]):  # 29 of 36 shingles are left without them
        holding = {w.encode(): 1 if w in rare else 600 for w in words}
        index = decontamination.ItemIndex([(1, " ".join(words), None)], holding, 1000)
        assert list(index.leaks(" ".join(w for w in words if w not in rare).encode())) == [1]
        assert not index.leaks(" ".join(words[8:-1] if rare[0] == "w0" else words[1:-8]).encode())


def test_leaks_match_a_search_for_every_item(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 20)
    rng = random.Random(6)
    word = lambda: f"w{int(rng.paretovariate(0.4)) % 3000}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(8, 50))), " ".join(word() for _ in range(3)) if i % 2 else None)
             for i in range(60)] + [(None, "a b c d e f", None), (70, None, None), (71, "", "")]
    docs, expected = [], set()
    for d in range(300):
        text = [word() for _ in range(rng.randrange(0, 200))]
        for i in rng.sample(range(60), rng.choice([0, 0, 1, 2])):
            text += f"({items[i][1].upper()}, {items[i][2] or ''})".split() + [word() for _ in range(rng.randrange(0, 200))]
            expected.add((d, i))
        docs.append((d, " ".join(text), "x"))
    docs += [(500, None, "x"), (501, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    found = decontamination.find_leaks(df, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert found.count() == len(docs)
    rows = {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks}
    assert rows == expected
