"""Mix sources to target weights by systematic sampling.

Each document of a source is expected in the mix as often as the source's
target divided by its size. The expected copies are summed along the source,
one random offset is added, and a document is emitted once for each whole
number that the sum crosses in it. Documents stand in the order of their
sizes, so the words taken miss the target by less than the size of the
source's largest document. Of a few random offsets the nearest to the target
is used, which matters for sources of few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import numbered, size_class, staged, word_count
from strata.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
#: Random offsets tried for a source.
DRAWS = 16


def source_targets(sized: DataFrame, share: float = SHARE, most: float = MOST, weights=WEIGHTS) -> DataFrame:
    """Each source's target: (source, source_size, source_docs, target).

    `sized` has columns source and size. Sources in code point order, null
    last, take the weights in turn and split `share` of all sizes by them. A
    target stops at `most` times its source's size; what is over goes to the
    other sources by weight, until none is above. That fixes one level L with
    target = min(most x size, L x weight), found from sums over the sources
    in the order in which they fill up. One row a source is ordered here.
    """
    per = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    per = per.withColumn("_weight", weight).withColumn("_most", F.lit(float(most)) * F.col("source_size"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Were all sources before this one full, the others would share what is left at this level; it holds
    # for the first source that it leaves below its limit, and falls from there on.
    level = (F.lit(float(share)) * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("_most").over(full), F.lit(0.0))) / F.sum("_weight").over(rest)
    per = per.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(everything)
    target = F.least(F.col("_most"), F.coalesce(open_level * F.col("_weight"), F.col("_most")))
    return per.withColumn("target", target).select("source", "source_size", "source_docs", "target")


def mix(documents: DataFrame, share: float = SHARE, most: float = MOST, weights=WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, copies).

    A text's size is its number of words; a null text has none. A source
    without words has target 0 and gives no copies. Documents that repeat a
    doc_id are rows of their own. Equal input gives equal copies.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = source_targets(sized, share, most, weights).withColumnRenamed("source", "_source")
    sized = sized.withColumn("_class", -size_class(F.col("size")))
    ranked = numbered(sized, ["source"], ["_class"], "doc_id", "_place")
    placed = ranked.join(F.broadcast(targets) if _few(targets) else targets,
                         F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = staged(placed.select("doc_id", "source", "size", "source_size", "target", rate.alias("_rate"), "_place"), "mix")
    offset = _offsets(placed, seed)
    return placed.join(F.broadcast(offset) if _few(targets) else offset, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", _copies(F.col("_offset")).alias("copies"))


def _copies(offset) -> Column:
    """Whole numbers crossed in a document by the source's running sum of expected copies."""
    return (F.floor((F.col("_place") + 1) * F.col("_rate") + offset) - F.floor(F.col("_place") * F.col("_rate") + offset)).cast("long")


def _offsets(placed: DataFrame, seed: int) -> DataFrame:
    """One random offset a source: of a few drawn for it, the one whose words come nearest to the target."""
    draws = [F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30)) for k in range(DRAWS)]
    sums = placed.groupBy("source").agg(F.first("target").alias("target"), *[
        F.sum(_copies(draw) * F.col("size")).alias(f"_{k}") for k, draw in enumerate(draws)])
    tried = F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), draw.alias("offset")) for k, draw in enumerate(draws)])
    return sums.select(F.col("source").alias("_source"), F.array_min(tried)["offset"].alias("_offset"))


def _few(targets: DataFrame, bound: int = 10_000) -> bool:
    """Whether there are so few sources that every executor may hold all targets."""
    return targets.limit(bound + 1).count() <= bound


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, against its source's target."""
    mixed = mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, **how) -> DataFrame:
    """The mix itself: each document as often as `mix` takes it, with the columns of the input."""
    copies = mix(documents, **how).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copies = copies.withColumnRenamed("doc_id", "_id")
    taken = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*documents.columns)
