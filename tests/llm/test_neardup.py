"""Near-duplicate classes against all pairs, on made-up texts."""

import random

import numpy as np

from strata.llm import neardup


def runs(text):
    words = (text or "").split()
    return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))}


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.randint(60, 300))
        for _ in range(rng.randint(1, 5)):
            words = base[:]
            for _ in range(rng.randint(0, len(base) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "one two"), (904, "one three")]
    own, classes = {i: runs(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sorted(own):
        for b in sorted(own):
            if a < b and len(own[a] & own[b]) / len(own[a] | own[b]) >= 0.8:
                old, new = sorted((classes[a], classes[b]))[::-1]
                classes = {k: new if v == old else v for k, v in classes.items()}
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, class_id int")
    assert {r.doc_id: r.class_id for r in neardup.near_duplicates(documents).collect()} == classes
    kept = neardup.distinct_documents(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(classes.values())


def test_pair_among_unlike_texts_with_its_long_passage(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(190)]
    rows = [(i, " ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(36)])) for i in range(60)]
    rows.append((60, " ".join("x" if i > 190 and i % 9 == 4 else w for i, w in enumerate(rows[59][1].split()))))
    a, b = runs(rows[59][1]), runs(rows[60][1])
    assert len(a & b) >= 0.8 * len(a | b)
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: min(i, 59) for i, _ in rows}


def test_no_documents(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_alignment_counts_words_in_order():
    assert neardup.aligned(list("abcdef"), list("abxdef"), 8) == 5
    assert neardup.aligned(list("abcdef"), list("defabc"), 8) == 3
    assert neardup.aligned(list("abcdef"), list("defabc"), 1) == 0
    words = np.arange(400, dtype=np.uint64)
    assert neardup.alike(words, words) and not neardup.alike(words, np.roll(words, 200))
