"""What several operators share: staged tables, word counts and gapless numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import session

#: A word: a run of anything but the space and the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_SALTS = 64


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back: lineage ends here, and a lost executor loses nothing."""
    path = session.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text) -> Column:
    """Number of words of a text as bigint; null counts as no text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def size_class(size) -> Column:
    """A size rounded down to 1/16 of its power of two: at most 16 classes for each doubling, in the order of the sizes."""
    power = F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double")))
    step = F.greatest(F.pow(F.lit(2.0), power - 4), F.lit(1.0))
    return (F.floor(size / step) * step).cast("long")


def numbered(df: DataFrame, group: list[str], order: list[str], unique: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order by `order`, as bigint column `name`.

    A group may hold most of the rows, so none is sorted in one task. Rows are
    cut into cells by `order` (columns of few distinct values) and a hash of
    `unique`, counted by cell, and numbered within their cell; only the cell
    counts, whose number doesn't grow with the rows, meet in one task a group.
    """
    keys = [f"_g{i}" for i in range(len(group))] + [f"_o{i}" for i in range(len(order))] + ["_salt"]
    parts = [*map(F.col, group), *map(F.col, order), F.pmod(F.xxhash64(F.col(unique)), F.lit(_SALTS))]
    df = df.withColumns(dict(zip(keys, parts)))
    groups, within = keys[: len(group)], keys[len(group):]
    before = Window.partitionBy(*groups).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    # Joined null-safe: a group or an order column may be null.
    cells = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    cells = cells.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cells = cells.select(*[F.col(k).alias(f"c{k}") for k in keys], "_before")
    own = Window.partitionBy(*keys).orderBy(unique)
    ranked = df.withColumn("_own", F.row_number().over(own))
    same = [F.col(k).eqNullSafe(F.col(f"c{k}")) for k in keys]
    on = same[0]
    for x in same[1:]:
        on = on & x
    joined = ranked.join(cells, on)
    return joined.withColumn(name, F.col("_before") + F.col("_own") - 1).drop(
        *keys, *[f"c{k}" for k in keys], "_own", "_before")
