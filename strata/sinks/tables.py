"""Writing the layer tables.

Parquet has no transactions, so every write is made safe by layout:
- history is partitioned by `load_id` and written with dynamic partition
  overwrite, so a retried load replaces exactly its own rows;
- current, per-service and snapshot tables are written whole to a new
  version folder, and readers take the newest complete one, so a reader never
  sees a half-written table and a job never overwrites the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_history(df: DataFrame, path: str, load_col: str = "load_id") -> DataFrame:
    """Write history rows partitioned by load; a rerun of a load replaces its partition.

    Returns the whole history table read back (with the written schema, so a
    load that stored nothing still reads as an empty table).
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(load_col)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> str:
    """Write a whole table to a fresh folder; returns the folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def append_load(df: DataFrame, path: str, load: int) -> DataFrame:
    """Write one load's history rows as its own partition and read them back.

    A repeated load replaces its rows, also when it now stores none.
    """
    part = f"{path}/load_id={load}"
    df.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def version_path(base: str, version: int) -> str:
    """Folder of one version of a table."""
    return f"{base}/v={version:012d}"


def newest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """Number of a table's newest complete version, below `before` if given."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    complete = [
        int(entry.getPath().getName()[2:]) for entry in fs.listStatus(path)
        if entry.getPath().getName().startswith("v=") and fs.exists(hadoop.Path(entry.getPath(), "_SUCCESS"))
    ]
    return max((v for v in complete if before is None or v < before), default=None)


def publish(df: DataFrame, base: str) -> str:
    """Write a table's next version whole; readers see it once it is complete. Returns its folder."""
    newest = newest_version(df.sparkSession, base)
    path = version_path(base, 0 if newest is None else newest + 1)
    df.write.mode("overwrite").parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table, optionally with a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
