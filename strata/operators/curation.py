"""Per-consumer copies of current documents.

A policy names a consumer (service) and the slash paths it may see. Every
current document fans out to a 'full' copy plus one projected copy per
policy; copies with nothing but identity in them are dropped. Policies are
configuration, one row a consumer, so they travel to the executors inside
the UDF closure and the documents never shuffle to
meet them: there is no join and no cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import session
from strata.functions import udfs


def load_policies(policies: DataFrame, entity: str) -> list[tuple[str, list[str]]]:
    """(service, paths) of one entity's policies, in service order."""
    rows = (
        policies.filter(F.col("entity") == entity)
        .select("service", "paths").orderBy("service").collect()
    )
    return [(r["service"], list(r["paths"] or [])) for r in rows]


def _spread(df: DataFrame, keys) -> DataFrame:
    """Hash-partition by key ahead of a Python stage so it runs on every core."""
    return df.repartition(session.python_partitions(df.sparkSession), *keys)


def project_documents(df: DataFrame, doc: str, policies, keys) -> DataFrame:
    """One row per (document, policy with paths): `service` and `projected` JSON."""
    projected = udfs.project_for_policies(F.col(doc), policies)
    df = _spread(df, keys)
    return (
        df.withColumn("_p", F.explode(projected))
        .withColumn("service", F.col("_p.service"))
        .withColumn("projected", F.col("_p.doc"))
        .drop("_p")
    )


def curate(df: DataFrame, doc: str, policies, entity: str, keys, out_doc: str | None = None) -> DataFrame:
    """One row per non-empty copy: `service` plus the copy in `out_doc` (default: `doc`)."""
    copies = udfs.curated_copies(F.col(doc), policies, entity)
    out_doc = out_doc or doc
    df = _spread(df, keys)
    return (
        df.withColumn("_c", F.explode(copies))
        .withColumn("service", F.col("_c.service"))
        .withColumn(out_doc, F.col("_c.doc"))
        .drop("_c")
    )


def merge_documents(base: DataFrame, overlay: DataFrame, keys, doc: str) -> DataFrame:
    """Deep-merge two keyed document tables; the overlay wins (JSON null included).

    A full outer join on `keys` (shuffled by key, so a key's two documents
    meet in one task) followed by a per-row merge.
    """
    keys = list(keys)
    b = base.select(*keys, F.col(doc).alias("_base"))
    o = overlay.select(*keys, F.col(doc).alias("_overlay"))
    return b.join(o, keys, "full_outer").select(
        *keys, udfs.merge_json(F.col("_base"), F.col("_overlay")).alias(doc))
