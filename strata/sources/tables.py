"""Landed feed tables, read by name from a folder of Parquet files.

Each table is one Parquet dataset `<root>/<name>.parquet`. Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import session

FEED_TABLES = (
    "term_feed", "id_sources", "id_responses", "term_lookups",
    "feed_requests", "person_lines", "course_pages", "service_policies",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; also applies the session settings jobs rely on."""
    session.prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, root: str, name: str):
    """Schema of a landed table."""
    return read_table(spark, root, name).schema
