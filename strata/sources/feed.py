"""The person feed: NDJSON lines returned per batch request.

A batch may be attempted several times; only lines of its highest attempt
count, since earlier attempts broke off mid-stream. Lines landed twice are
copies and count once. Each counted line is parsed exactly once, yielding
either a keyed person record (document as received, its redacted form and
fingerprint) or the reason it was set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions.udfs import PERSON_REDACTIONS, parse_feed_lines
from strata.operators.sizing import broadcast_if_small
from strata.sources.tables import read_table

ARRIVAL_ORDER = ["received_at", "request_id", "line_no"]


def final_attempts(requests: DataFrame) -> DataFrame:
    """feed_requests rows flagged `final` when they are their batch's highest attempt."""
    top = requests.groupBy("batch_id").agg(F.max("attempt").alias("_top"))
    return (
        requests.join(top, "batch_id")
        .withColumn("final", F.col("attempt") == F.col("_top"))
        .drop("_top")
    )


def counted_lines(lines: DataFrame, requests: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Distinct (request_id, line_no) lines with their batch, run and `final` flag.

    Lines that differ in the columns `apart` are no copies of each other.
    Lines whose request is unknown are never final. The raw lines are shuffled
    once, by request: that one partitioning serves the removal of copies, the
    join to the request's attempt and the Python parse (a request's lines are
    one batch, so no partition is hot).
    """
    n = session.python_partitions(lines.sparkSession)
    distinct = lines.repartition(n, "request_id").dropDuplicates([*apart, "request_id", "line_no"])
    req = final_attempts(requests).select("request_id", "batch_id", "run_id", "attempt", "final")
    return (
        distinct.join(broadcast_if_small(req), "request_id", "left")
        .withColumn("final", F.coalesce(F.col("final"), F.lit(False)))
    )


def parse_counted(counted: DataFrame, only_final: bool = True, rules=PERSON_REDACTIONS) -> DataFrame:
    """Counted lines with the parse result columns (reason, personid, data, redacted, fp, sensitive).

    With `only_final` lines of earlier attempts are dropped before parsing;
    otherwise every line is parsed once and keeps its `final` flag, so one
    pass serves both the records and the quarantine.
    """
    df = counted.filter(F.col("final")) if only_final else counted
    return df.withColumn("_p", parse_feed_lines(F.col("line"), rules)).select(
        "request_id", "line_no", "received_at", "batch_id", "run_id", "final", "line", "_p.*"
    )


def parsed_lines(lines: DataFrame, requests: DataFrame, rules=PERSON_REDACTIONS) -> DataFrame:
    """Final-attempt lines with the parse result columns."""
    return parse_counted(counted_lines(lines, requests), True, rules)


def all_parsed_lines(lines: DataFrame, requests: DataFrame, rules=PERSON_REDACTIONS) -> DataFrame:
    """Every distinct line, parsed once, with its `final` flag."""
    return parse_counted(counted_lines(lines, requests), False, rules)


def load_parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """parsed_lines over the landed person_lines and feed_requests tables."""
    return parsed_lines(read_table(spark, root, "person_lines"), read_table(spark, root, "feed_requests"))


def records(parsed: DataFrame) -> DataFrame:
    """Usable person records: final-attempt lines whose parse gave no reason."""
    return parsed.filter(F.col("final") & F.col("reason").isNull()).drop("reason", "final")


def quarantine(parsed_all: DataFrame) -> DataFrame:
    """Every distinct line that is not a record, with the first reason that applies.

    `parsed_all` holds every line (see `all_parsed_lines`); a line of an
    earlier attempt is 'superseded' whatever its content.
    """
    reason = F.when(~F.col("final"), F.lit("superseded")).otherwise(F.col("reason"))
    return parsed_all.select("request_id", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())
