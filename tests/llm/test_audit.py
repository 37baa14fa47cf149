"""Filter interactions against running every order over made-up documents."""

import os
import re
from itertools import permutations

import duckdb

from strata.llm import audit

LABELS = "doc_id bigint, quality int, toxic int"
DOCUMENTS = "doc_id bigint, text string, lang string, part int"


def every_order(documents, labels):
    """Runs the filters one after the other, in all orders."""
    first, fails = {}, {}
    for i, text, _, _ in documents:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for row, (i, text, _, _) in enumerate(documents):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[row] = {f for f, hit in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": i is not None and i > first[text]}.items() if hit}
    out, removals = [], {}
    for part in {d[2] or "" for d in documents}:
        own = [r for r, d in enumerate(documents) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                hit = [r for r in left if f in fails[r]]
                left = [r for r in left if f not in fails[r]]
                removals[part, f] = removals.get((part, f), 0) + len(hit)
                marks = [sum(labels.get(documents[r][0], (0, 0))[k] == 1 for r in hit) for k in (0, 1)]
                out.append([part, order, step, len(left), len(hit), sum(f in fails[r] for r in own) - len(hit),
                            sum(fails[r] == {f} for r in own), *marks, f])
    return sorted((*row[:-1], removals[row[0], row[-1]]) for row in out)


def made_up_documents():
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, plain + " #", "SHOUT " * 130, None, "", "short", "short", "é" * 50_000, plain + " ", "a\tb\x0bc " * 40]
    rows = [(i, texts[i % len(texts)], ["en", None, "de", ""][i % 4], 5) for i in range(60)]
    return rows + [(None, "short", "en", 5), (None, None, None, 5), (100, plain, "zz", 5)]


def test_equals_running_every_order(spark):
    documents = made_up_documents()
    labels = {i: (i % 2, None if i % 3 else 1) for i in range(0, 60, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None), (777, 1, 1), (None, 1, 1)], LABELS)
    counts = audit.failure_counts(spark.createDataFrame(documents, DOCUMENTS), marks)
    assert sorted(tuple(r) for r in audit.interactions(counts, "ABCDE").collect()) == every_order(documents, labels)


def test_equals_expected_sql(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        root, db = os.path.join(data_dir, folder), duckdb.connect()
        for name in ("documents", "labels"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
        found = sorted(tuple(r) for r in audit.filter_interactions(spark, root).collect())
        assert found and found == sorted(db.sql(audit.expected_sql()).fetchall())


def test_every_order_takes_one_edge_a_step():
    edges = audit.lattice(4)
    assert len(edges) == 32 and sum(w for *_, w in edges) == 24 * 4


def test_no_documents_give_no_rows(spark):
    counts = audit.failure_counts(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert audit.interactions(counts, "ABCDE").count() == 0
