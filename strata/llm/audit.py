"""Audit how text filters interact: what each removes in every order they could run in.

What a filter removes depends only on which filters ran before it, not on
their order. So documents are counted once by the set of filters they fail,
and the counts are read along the lattice of filter sets: an edge from a set
to the same set with one more filter is a step that many orders share. The
number of orders that reach an edge's start, times the number that lead on
from its end, weighs what the edge removes; summed over a filter's edges that
is its removals over all orders, from which its Shapley value follows.
"""

from __future__ import annotations

import os
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD
from strata.sources.tables import read_table

#: Name of the filter that drops texts with an earlier copy.
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: A short, B repetitive, C many capitals, D code or table signs."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: (part, failed, documents, good, toxic).

    `part` is the language (null: empty string); `failed` holds bit i for the
    i-th of the text filters and the highest bit for COPY. A null text is
    empty. A text is a copy unless it belongs to the smallest doc_id that has
    it; a document without id is never a copy nor an original. `good` and
    `toxic` count documents so labelled.

    Copies are recognised by a digest, and equal rows are counted before they
    meet, so a text with any number of copies stays small.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())]
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    rows = rows.join(marks, F.col("doc_id") == F.col("_id"), "left").drop("_id").fillna(False, ["good", "toxic"])
    groups = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.count("*").alias("n"), F.count("doc_id").alias("known"), F.min("doc_id").alias("first"))
    # One text has as many groups here as it has languages and labels.
    original = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    groups = groups.withColumn("copies", F.col("known") - F.when(original, 1).otherwise(0))
    split = F.explode(F.array(
        F.struct("failed", (F.col("n") - F.col("copies")).alias("n")),
        F.struct(F.col("failed").bitwiseOR(1 << len(bits)).alias("failed"), F.col("copies").alias("n"))))
    counted = groups.select("part", "good", "toxic", split.alias("_s"))
    n = F.col("_s.n")
    return counted.filter(n > 0).groupBy("part", F.col("_s.failed").alias("failed")).agg(
        F.sum(n).alias("documents"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"))


def lattice(filters: int) -> list[tuple[int, int, int]]:
    """Every edge of the lattice of filter sets: (set before, added filter's bit, orders that take it)."""
    full = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for s in range(1, full + 1):
        reach[s] = sum(reach[s ^ b] for b in bits if s & b)
    for s in range(full - 1, -1, -1):
        leave[s] = sum(leave[s | b] for b in bits if not s & b)
    return [(s, b, reach[s] * leave[s | b]) for s in range(full + 1) for b in bits if not s & b]


def interactions(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters, for each part of `counts` (see `failure_counts`).

    `names` has one letter for each filter, lowest bit first. Columns: part,
    filter_order, step (from 1), and of the step's filter: kept (documents
    left after it), removed, redundant (fail it, but were gone), unique_fails
    (fail no other), good_lost, toxic_lost, and shapley (removed, summed over
    all orders). A part without failures has zeros; no documents, no rows.
    """
    spark = counts.sparkSession
    edges = F.array(*[F.struct(F.lit(s).alias("before"), F.lit(b).alias("bit"), F.lit(w).cast("long").alias("orders"))
                      for s, b, w in lattice(len(names))])
    each = counts.select("*", F.explode(edges).alias("e")).select("*", "e.*")
    fails, alive = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(name: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(name)).otherwise(0))

    steps = each.groupBy("part", "before", "bit", "orders").agg(
        total("documents", alive & ~fails).alias("kept"), total("documents", alive & fails).alias("removed"),
        total("documents", ~alive & fails).alias("redundant"),
        total("documents", F.col("failed") == F.col("bit")).alias("unique_fails"),
        total("good", alive & fails).alias("good_lost"), total("toxic", alive & fails).alias("toxic_lost"))
    steps = steps.withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "bit")))
    taken = []
    for order in permutations(range(len(names))):
        name, before = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            taken.append((name, step, before, 1 << i))
            before |= 1 << i
    orders = spark.createDataFrame(taken, "filter_order string, step int, before int, bit int")
    return steps.join(F.broadcast(orders), ["before", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How the text filters and the removal of copies interact over all documents, by language."""
    counts = failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return interactions(counts, "".join(text_filters(F.lit(""))) + COPY)


def expected_sql() -> str:
    """SQL over the tables that states what `filter_interactions` returns."""
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), "filter_interactions.sql"), encoding="utf-8") as file:
        return file.read()
