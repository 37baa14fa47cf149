"""Tables in hash buckets, and the commits that say which files hold them.

A load writes only the buckets whose keys it touches, to folders of its own,
and nothing that a reader may be reading. What counts is the commit, one small
file written last: it names the folder of every bucket of every table. So the
tables of one load, or of several jobs that run as one, change all at once or
not at all, and what a broken load left behind is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting with the number of buckets of new tables. A bucket is written by one task.
BUCKETS_CONF = "spark.strata.buckets"
BUCKETS = 16


class Commits:
    """The commits under a folder, by load number. A repeated load adds another attempt, and the last one counts.

    A state maps each table to its buckets, and each bucket to its folder and number of rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._folder = self._hadoop.Path(f"{path}/_commits")
        self._fs = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self) -> list[tuple[int, int]]:
        if not self._fs.exists(self._folder):
            return []
        names = [entry.getPath().getName() for entry in self._fs.listStatus(self._folder)]
        return [tuple(map(int, name[:-5].split("-"))) for name in names if name.endswith(".json")]

    def newest(self, before: int | None = None) -> int | None:
        """Number of the newest complete load, below `before` if given."""
        return max((load for load, _ in self._attempts() if before is None or load < before), default=None)

    def state(self, before: int | None = None) -> dict:
        """The tables after the newest load, below `before` if given."""
        found = max((a for a in self._attempts() if before is None or a[0] < before), default=None)
        if found is None:
            return {"buckets": int(self.spark.conf.get(BUCKETS_CONF, str(BUCKETS))), "tables": {}}
        stream = self._fs.open(self._hadoop.Path(self._folder, self._name(*found)))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @staticmethod
    def _name(load: int, attempt: int) -> str:
        return f"{load:012d}-{attempt:06d}.json"

    def commit(self, load: int, state: dict) -> None:
        """Make `state` the outcome of a load."""
        attempt = max((a for number, a in self._attempts() if number == load), default=-1) + 1
        draft = self._hadoop.Path(self._folder, f"{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if not self._fs.rename(draft, self._hadoop.Path(self._folder, self._name(load, attempt))):
            raise RuntimeError(f"another job has committed load {load} of {self.path}")

    def read(self, state: dict, table: str, schema, buckets=None) -> DataFrame:
        """A table in some state, or just some of its buckets."""
        held = state["tables"].get(table, {})
        folders = [folder for bucket, (folder, _) in held.items() if buckets is None or int(bucket) in buckets]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def replace(self, state: dict, table: str, rows: DataFrame, keys, buckets) -> dict:
        """The state with some buckets of a table replaced by `rows`; all other buckets keep their files."""
        folder = f"{table}/{uuid.uuid4().hex}"
        parts = rows.withColumn("_bucket", bucket_of(keys, state["buckets"]))
        parts = parts.repartition("_bucket") if keys else parts.coalesce(1)
        parts.write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema("_bucket int").parquet(f"{self.path}/{folder}").groupBy("_bucket").count().collect()
        held = {b: place for b, place in state["tables"].get(table, {}).items() if int(b) not in buckets}
        held |= {str(r["_bucket"]): [f"{folder}/_bucket={r['_bucket']}", r["count"]] for r in written}
        return {**state, "tables": {**state["tables"], table: held}}


def bucket_of(keys, buckets: int) -> Column:
    """The bucket of a row by its keys; without keys, all rows share bucket 0."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int") if keys else F.lit(0)


def count_rows(state: dict, table: str) -> int:
    """Rows of a table, known from its commit."""
    return sum(rows for _, rows in state["tables"].get(table, {}).values())


def changed_buckets(before: dict, after: dict, table: str) -> set[int]:
    """Buckets of a table whose files differ between two states; all others hold the same rows."""
    old, new = before["tables"].get(table, {}), after["tables"].get(table, {})
    return {int(b) for b in old.keys() | new.keys() if old.get(b) != new.get(b)}
