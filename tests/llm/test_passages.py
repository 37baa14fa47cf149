"""Repeated passages against a search through all windows, on made-up texts."""

import random

import numpy as np
import pytest

from strata.llm import passages
from strata.llm.fmindex import FMIndex


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        covered = [False] * len(words)
        for k in range(len(words) - window + 1):
            held = tuple(words[k: k + window])
            if held in seen:
                covered[k: k + window] = [True] * window
            seen.add(held)
        out[doc_id] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c))
    return out


@pytest.mark.parametrize("common", [passages.COMMON, 2])
def test_equals_search_through_all_windows(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rng = random.Random(4)
    shared = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(4)]
    rows = [(i, " ".join([*rng.choices("abcdefghijklmnop", k=rng.randint(0, 40)), rng.choice(shared), *rng.choices("xyz", k=9)])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a " * 700), (103, rows[0][1]), (104, "é\tß\n" * 30), (105, "short")]
    documents = spark.createDataFrame([(i, t, "more") for i, t in rows], "doc_id bigint, text string, spans string").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeats(documents).collect()}
    assert found == expected(rows, 20)


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("length", [1, 2, 5, 20])
def test_index_finds_words_of_foreign_texts(length):
    rng = np.random.default_rng(length)
    lengths = rng.integers(0, length + 30, 30)
    words = rng.integers(0, 3, lengths.sum()).astype(np.uint64)
    index, starts, first = FMIndex(words, lengths, length), np.cumsum(lengths) - lengths, {}
    places = [(i, k) for i in range(30) for k in range(lengths[i] - length + 1)]
    for i, k in places:
        first.setdefault(tuple(words[starts[i] + k: starts[i] + k + length]), index.starts[i] + k)
    foreign = words.copy()
    foreign[::9] = rng.integers(0, 5, len(foreign[::9]))
    wanted = {(i, k): first[w] for i, k in places if (w := tuple(foreign[starts[i] + k: starts[i] + k + length])) in first}
    assert {(i, k): at for i, k, at in zip(*(x.tolist() for x in index.matches(foreign, lengths)))} == wanted
