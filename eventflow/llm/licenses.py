"""License notices by an exact set-similarity join with templates.

A window of about a template's length, wherever lines break, matches the
template when it holds at least a given share of its distinct words.  Template
words are ordered by their frequency over all documents.  A text with a match
must hold one of a template's few rarest words (prefix filter), must be long
enough (length filter), and must still be able to reach the share from where
that word stands in the order (positional filter); only then are its windows
counted.  License names
are templates whose words must all be there, in a row and anywhere in the text.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import alnum_words, arrow_batch, extended, map_batches, utf8

#: Names whose places are counted, with the label of each.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening or identifying sentences of common licenses and notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


@dataclass
class Template:
    """Distinct words, rarest first, of which ``least`` must stand within ``window`` words."""

    label: str
    words: list[bytes]
    least: int
    window: int
    phrase: list[bytes] = field(default_factory=list)  # set: all words, in a row
    pairs: set[tuple[bytes, bytes]] = field(default_factory=set)  # neighbours in the notice

    @property
    def prefix(self) -> list[bytes]:
        return self.words[:len(self.words) - self.least + 1]


def build_templates(names: dict[str, str], notices: dict[str, str], share: float,
                    frequency: dict[bytes, int]) -> list[Template]:
    def ordered(words: list[bytes]) -> list[bytes]:
        return sorted(set(words), key=lambda w: (frequency.get(w, 0), w))

    found = []
    for text, label in names.items():
        phrase = alnum_words(text.encode())
        found.append(Template(label, ordered(phrase), len(set(phrase)), len(phrase), phrase))
    for text, label in notices.items():
        every = alnum_words(text.encode())
        words = ordered(every)
        found.append(Template(label, words, math.ceil(share * len(words) - 1e-9), math.ceil(len(every) / share),
                              pairs=set(zip(every, every[1:]))))
    return found


def phrase_places(words: list[bytes], phrase: list[bytes], rarest: bytes) -> list[int]:
    """Every start of ``phrase`` in ``words``, found from its rarest word."""
    shift, size, at, places = phrase.index(rarest), len(phrase), -1, []
    for _ in range(words.count(rarest)):
        at = words.index(rarest, at + 1)
        start = at - shift
        if start >= 0 and words[start:start + size] == phrase:
            places.append(start)
    return places


def block_share(template: Template, block: set[bytes]) -> float:
    """The share of the template's words that ``block`` holds; 0 below the wanted share."""
    if len(block) < template.least:
        return 0.0
    first = next((i for i, w in enumerate(template.prefix) if w in block), None)
    if first is None or len(template.words) - first < template.least:
        return 0.0
    shared = 1 + sum(w in block for w in template.words[first + 1:])
    return shared / len(template.words) if shared >= template.least else 0.0


def matching_windows(template: Template, words: list[bytes]) -> list[tuple[int, int, int, int]]:
    """(shared words, shared neighbours, first, last) of the windows of ``words`` that hold enough of the template."""
    wanted, inside, found = set(template.words), Counter(), []
    hits = [i for i, w in enumerate(words) if w in wanted]
    low = 0
    for last in hits:
        inside[words[last]] += 1
        # Repeated words at the start add nothing, so the window ends up as short as it can be.
        while last - hits[low] >= template.window or inside[words[hits[low]]] > 1:
            first = words[hits[low]]
            inside[first] -= 1
            if not inside[first]:
                del inside[first]
            low += 1
        if len(inside) >= template.least:
            part = words[hits[low]:last + 1]
            found.append((len(inside), len(template.pairs.intersection(zip(part, part[1:]))), hits[low], last))
    return found


def best_labels(windows: list[tuple[int, int, int, int, int]], templates: list[Template]) -> set[str]:
    """Labels of ``matching_windows`` with their template's number, without those of a passage that shares more with another notice."""
    taken: dict[int, tuple[int, int]] = {}
    labels = set()
    for shared, _, first, last, t in sorted(windows, key=lambda w: (-w[0], -w[1], w[3] - w[2], w[2])):
        others = {taken[i] for i in range(first, last + 1) if i in taken}
        if not others:
            taken.update(dict.fromkeys(range(first, last + 1), (shared, t)))
        if all(n == shared and other != t for n, other in others):
            labels.add(templates[t].label)
    return labels


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all texts."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen = Counter()
        for text in utf8(batch["text"]):
            seen.update(filter(vocabulary.__contains__, alnum_words(text)))
        return arrow_batch(word=pa.array(list(seen), pa.binary()), n=pa.array(list(seen.values()), pa.int64()))

    counts = map_batches(docs.select(F.col("text").cast("string").alias("text")), count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES,
                  share: float = 0.9) -> DataFrame:
    """``docs`` without its text, with the license names and notices of each whole text.

    Adds n_words, n_base (places of names), first_word and last_word (the first and the last
    such place, words from 0; else null), base_labels (of names), labels (of names
    and notices; both distinct, sorted and comma-joined) and score, the largest share of a template found
    (0 to 1).  Words are runs of letters, digits and non-ASCII characters with A-Z in
    lower case.  A null text is empty and has none.  Repeated rows give equal results.
    """
    vocabulary = {w for text in (*names, *notices) for w in alnum_words(text.encode())}
    templates = build_templates(names, notices, share, word_frequencies(docs, vocabulary))
    rare = {w for t in templates for w in t.prefix}
    added = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    new = [c.split()[0] for c in added.split(", ")]
    rest = [c for c in docs.columns if c not in ("text", *new)]

    def scan(text: bytes) -> tuple:
        words = alnum_words(text)
        there = rare.intersection(words)
        places, base, labels, score = [], set(), set(), 0.0
        if there:
            present, windows = set(words), []
            for k, t in enumerate(templates):
                if there.isdisjoint(t.prefix):
                    continue
                if t.phrase:
                    if found := phrase_places(words, t.phrase, t.words[0]):
                        places += found
                        base.add(t.label)
                        score = 1.0
                    continue
                if block_share(t, present):
                    for window in matching_windows(t, words):
                        windows.append((*window, k))
                        score = max(score, window[0] / len(t.words))
            labels = best_labels(windows, templates)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), score)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*map(scan, utf8(batch["text"])))) or [()] * len(new)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *map(pa.array, columns, kinds)], rest + new)

    return map_batches(docs.select(*rest, F.col("text").cast("string").alias("text")), run,
                       extended(docs.select(*rest), added))
