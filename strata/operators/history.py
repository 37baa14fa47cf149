"""Change history and current state of keyed documents.

A version is stored when it is its key's first or is not equivalent to the
key's previous arrival (equivalence is transitive, so this equals comparing
with the latest stored version). Equivalence is equality of fingerprints.

Skew: one key may carry a large share of all arrivals, so the comparison with
the previous arrival is never a window over a whole key. Rows are cut into
(key, time bucket) segments; each segment is compared internally, and the
first row of a segment is compared with the last row of the key's previous
non-empty segment, found from a one-row-per-segment aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival time bucket used to split hot keys: one second of arrivals.
BUCKET_MICROS = 1_000_000


def time_bucket(ts: Column, micros: int = BUCKET_MICROS) -> Column:
    """Arrival bucket number; non-decreasing in `ts` (timestamp or timestamp_ntz)."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(micros)).cast("long")


def mark_changes(df: DataFrame, keys, order, fp: str = "fp", bucket: str = "_bucket") -> DataFrame:
    """Add `prev_fp` (previous arrival's fp of the key) and `stored` (first or different).

    `order` is a list of column names giving a total order within a key;
    `bucket` names a column that is non-decreasing in that order (for example
    an arrival-time bucket); the result does not depend on how it cuts rows.
    """
    keys = list(keys)
    order = list(order)
    seg = keys + [bucket]
    within = Window.partitionBy(*seg).orderBy(*order)
    rows = df.withColumn("_prev_in", F.lag(fp).over(within))
    last = rows.groupBy(*seg).agg(F.max_by(F.col(fp), F.struct(*order)).alias("_last"))
    last = last.withColumn(
        "_prev_seg", F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket))
    ).drop("_last")
    out = rows.join(last, seg, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_seg"))
    return (
        out.withColumn("prev_fp", prev)
        .withColumn("stored", prev.isNull() | (prev != F.col(fp)))
        .drop("_prev_in", "_prev_seg")
    )


def latest_per_key(df: DataFrame, keys, order, values) -> DataFrame:
    """One row per key: `values` of its last row in `order` (partial + final aggregation)."""
    keys = list(keys)
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, "_v.*")


def classify_against(incoming: DataFrame, prior: DataFrame, keys, order, fp: str = "fp",
                     bucket: str = "_bucket") -> DataFrame:
    """Label each incoming row 'new', 'changed' or 'unchanged'.

    `prior` holds one row per key (keys + fp) of the stored state before the
    load. Incoming rows are compared in `order` with the key's latest stored
    version, prior or incoming; 'new' means no prior row and no earlier
    incoming stored row.
    """
    keys = list(keys)
    order = list(order)
    seed = prior.select(*keys, F.col(fp).alias(fp)).withColumn("_seed", F.lit(True))
    for c in order:
        seed = seed.withColumn(c, F.lit(None).cast(incoming.schema[c].dataType))
    seed = seed.withColumn(bucket, F.lit(None).cast("long"))
    rows = incoming.withColumn("_seed", F.lit(False))
    extra = [c for c in rows.columns if c not in seed.columns]
    for c in extra:
        seed = seed.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    both = rows.unionByName(seed.select(*rows.columns))
    both = both.withColumn("_seed_rank", F.when(F.col("_seed"), 0).otherwise(1))
    marked = mark_changes(both, keys, ["_seed_rank"] + order, fp, bucket).filter(~F.col("_seed"))
    change = (
        F.when(F.col("prev_fp").isNull(), F.lit("new"))
        .when(F.col("prev_fp") == F.col(fp), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return marked.withColumn("change", change).drop("_seed", "_seed_rank")
