"""Phrases of made-up and given texts against counting every run of words."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import phrases


def by_counting(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= 80 * frequent[q[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        total = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def mined(documents, least, top, shard):
    words = phrases.word_counts(documents, least)
    return sorted(tuple(r) for r in phrases.collocations(phrases.phrase_counts(documents, words, least, shard), words, top).collect())


def made_up_texts():
    rng = random.Random(9)
    words = ["the", "The", "of", "a", "New", "york", "city", "é", "en", "es", "x-y", "#1", "的"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(0, 80))), rng.choice(["en", "en", "es", None, ""])) for _ in range(300)]
    return texts + [("New York city " * 3000, "en"), (None, "en"), ("", None), (" ... ", "de"), ("rare " * 3, "de"), ("of the", "und")]


def test_equals_counting_every_run(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame([(*r, 3, "w") for r in rows], "text string, lang string, n int, phrase string")
    expected = by_counting(rows, 5, 50)
    assert {r[0] for r in expected} == {"en", "es", "und", ""}
    assert mined(documents, 5, 50, phrases.SHARD) == expected
    # With shards this small nearly all words are very frequent and suffixes travel by more of them.
    assert mined(documents.repartition(3), 5, 50, 900) == expected


def test_given_documents(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("text", "lang").collect()]
        assert sorted(tuple(r) for r in phrases.document_phrases(spark, root).collect()) == by_counting(rows, phrases.LEAST, phrases.TOP)


def test_quicksort_counts_beginnings():
    rng = np.random.default_rng(2)
    runs, n = np.unique(rng.integers(0, 6, (5000, 4)), axis=0, return_counts=True)
    found = {(size, tuple(runs[i, :size])): c for size, example, total in phrases.quicksort_counts(runs, n, 40) for i, c in zip(example, total)}
    counts = Counter((k, tuple(row[:k])) for row, c in zip(runs, n) for k in range(1, 5) for _ in range(c))
    assert found == {k: c for k, c in counts.items() if c >= 40}


def test_no_documents(spark):
    assert mined(spark.createDataFrame([], "text string, lang string"), 30, 10, 100) == []
