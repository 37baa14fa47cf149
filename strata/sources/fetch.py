"""Calling an upstream service from the executors.

The landed tables hold what earlier runs fetched; these operators produce
such tables. A caller-supplied `fetch` function runs inside tasks
(`mapInPandas`), so calls are spread over `parallelism` partitions and no
response passes through the driver. Spark may rerun a task, so `fetch` is
called at least once per key and must be a read without side effects.

`fetch(request) -> (http_status, body)`; an exception counts as a failed
attempt, with its text in `error`. Attempts stop at the first 200.

`fetch_by_key` and `fetch_batches` call anew whenever their result is computed.
`logged_calls` writes every answer to a log first, so that a job which broke off
goes on from there and no later use of the answers calls again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Waits in seconds before the 2nd, 3rd, ... attempt of a lookup.
LOOKUP_BACKOFF = (10, 30, 90, 270)


def _call(fetch, request, attempts: int, backoff: Sequence[float], sleep):
    """All attempts of one request: list of (attempt, status, body, error)."""
    out = []
    for attempt in range(1, attempts + 1):
        if attempt > 1 and backoff:
            sleep(backoff[min(attempt - 2, len(backoff) - 1)])
        error = None
        try:
            status, body = fetch(request)
        except Exception as exc:  # a failed call is recorded, not raised
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        out.append((attempt, status, body, error))
        if status == 200:
            break
    return out


def fetch_by_key(keys: DataFrame, key_cols: Sequence[str], fetch: Callable, attempts: int = 5,
                 parallelism: int | None = None, backoff: Sequence[float] = LOOKUP_BACKOFF,
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row per attempt: key columns, attempt, http_status, body, error.

    Keys are hash-partitioned into `parallelism` partitions, which bounds the
    number of concurrent calls. A key that keeps failing ends with its last
    failed attempt; the job goes on.
    """
    key_cols = list(key_cols)
    n = parallelism or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_fields = [keys.schema[c] for c in key_cols]
    schema = T.StructType(key_fields + [
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ])

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                request = {c: rec[c] for c in key_cols}
                for attempt, status, body, error in _call(fetch, request, attempts, backoff, sleep):
                    rows.append({**request, "attempt": attempt, "http_status": status, "body": body, "error": error})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return keys.select(*key_cols).distinct().repartition(n, *key_cols).mapInPandas(run, schema)


def fetch_batches(payloads: DataFrame, id_col: str, payload_col: str, fetch: Callable, attempts: int = 5,
                  parallelism: int | None = None, backoff: Sequence[float] = (),
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One row per returned NDJSON line of each batch's attempts.

    Output: id, attempt, http_status, line_no (1-based), line. An attempt
    that failed keeps the lines it returned (they are told apart later by
    being of a batch's earlier attempt) and one empty line when it returned
    nothing.
    """
    attempts_df = fetch_by_key(payloads.select(id_col, payload_col), [id_col, payload_col],
                               lambda r: fetch(r[payload_col]), attempts, parallelism, backoff, sleep)
    lines = F.split(F.coalesce(F.col("body"), F.lit("")), "\n")
    return attempts_df.select(
        id_col, "attempt", "http_status",
        F.posexplode(lines).alias("_pos", "line"),
    ).select(id_col, "attempt", "http_status", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def logged_calls(requests: DataFrame, keys: Sequence[str], answer: Callable[[DataFrame], DataFrame], path: str,
                 answer_schema: str = "body string, error string", attempts: int = 5, log_by: str | None = None,
                 within: Column | None = None, block: int = 1_000_000, backoff: Sequence[float] = (),
                 sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Every answer to `requests` (unique by `keys`), from the log under `path`; calls missing there are made and logged first.

    `answer(calls)` gets requests with their `attempt` and returns, for each, one
    row or more of the keys, `http_status` and the columns of `answer_schema`.
    A request is called until a 200, at most `attempts` times; all requests due
    for an attempt go together, after one wait. Answers are logged after every
    `block` calls or so: no more than these are repeated after a crash.

    `log_by` names a key that partitions the log, and `within` a condition on
    it that holds for all requests, so older parts of the log stay unread.
    """
    spark, keys = requests.sparkSession, list(keys)
    fields = [requests.schema[k] for k in keys] + [T.StructField("attempt", T.IntegerType()), T.StructField("http_status", T.IntegerType())]
    schema = T.StructType(fields + T.StructType.fromDDL(answer_schema).fields)
    by = [log_by] if log_by else []
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*by).parquet(path)

    def log() -> DataFrame:
        rows = spark.read.schema(schema).parquet(path).select(*schema.names)
        return rows if within is None else rows.filter(within)

    for attempt in range(1, attempts + 1):
        made = log().groupBy(*keys).agg(F.max("attempt").alias("_made"), F.bool_or(F.col("http_status") == 200).alias("_ok"))
        due = requests.join(made, keys, "left").filter(
            (F.coalesce("_made", F.lit(0)) == attempt - 1) & ~F.coalesce("_ok", F.lit(False))).drop("_made", "_ok")
        calls = due.count()
        if calls and attempt > 1 and backoff:
            sleep(backoff[min(attempt - 2, len(backoff) - 1)])
        blocks = -(-calls // block)
        for i in range(blocks):
            some = due.filter(F.pmod(F.xxhash64(*keys), F.lit(blocks)) == i).withColumn("attempt", F.lit(attempt))
            answer(some).withColumn("attempt", F.lit(attempt)).select(*schema.names) \
                .write.mode("append").partitionBy(*by).parquet(path)
    return log()


def calling(fetch: Callable, keys: Sequence[str], parallelism: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """An `answer` for `logged_calls` that calls `fetch(request) -> (http_status, body)` on the executors."""
    return lambda calls: fetch_by_key(calls, keys, fetch, 1, parallelism, ()).drop("attempt")
