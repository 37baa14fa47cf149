"""Emit each person's gathered term entries once all of its expected lookups are final.

Lookups stream in; the population's role flags are a static table joined to
the stream. A lookup is final at its first attempt answered with 200 or at
its last allowed attempt. The state holds, per run and person, the entries of
final lookups so far. Once the lookups of a person's roles (student, faculty)
are final the person is emitted, and of its state only a mark stays, so that
copies, further attempts and other roles landing later emit nobody twice.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from strata import session
from strata.operators import population
from strata.operators.lookups import renamed_field
from strata.sources import envelopes as env
from strata.sources.tables import read_table
from strata.streaming.changes import _run_to_completion, shared_group, table_stream

MAX_ATTEMPTS = 5
#: Groups that the persons of a run are dealt into; see `strata.streaming.changes`.
RUN_GROUPS = 512
_EMITTED = ""

GATHERED = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("buid", T.StringType()),
    T.StructField("student_terms", T.ArrayType(T.StringType())),
    T.StructField("faculty_terms", T.ArrayType(T.StringType())),
])


def _entries(role: Column, body: Column, buid: Column) -> Column:
    """Entries of a lookup body as 'career/strm' (students) or 'emplid/strm' (faculty)."""
    data = env.get(F.expr("try_parse_json(body)"), "$.data", "array<variant>")

    def text(e, path):
        return F.coalesce(env.text_at(e, path), F.lit(""))

    def renamed(e, name):
        return F.coalesce(renamed_field(e, name), F.lit(""))

    student = F.transform(data, lambda e: F.concat(renamed(e, "acad_career"), F.lit("/"), renamed(e, "strm")))
    faculty = F.transform(data, lambda e: F.concat(
        F.coalesce(env.text_at(e, "$.EMPLID"), buid), F.lit("/"), text(e, "$.STRM")))
    return F.when(role == "student", student).otherwise(faculty)


def _gather_person(rows: list, st: dict) -> bool:
    """Add a person's lookups to its entries; True once all expected ones are final."""
    rows.sort(key=lambda r: r.attempt)
    expects = [r for r, flag in (("student", rows[0].expects_student), ("faculty", rows[0].expects_faculty)) if flag]
    for row in rows:
        # Lookups of roles the person does not need still contribute their
        # entries when final, as in the batch gather.
        if row.role not in st or st[row.role] is not None:
            continue
        if row.http_status == 200:
            st[row.role] = list(row.entries) if row.entries is not None else []
        elif row.attempt >= MAX_ATTEMPTS:
            st[row.role] = []
    return bool(expects) and all(st[r] is not None for r in expects)


def _gather_fn(key, batches, state):
    held = json.loads(state.get[0]) if state.exists else {}
    persons: dict[str, list] = {}
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            if held.get(row.buid) != _EMITTED:
                persons.setdefault(row.buid, []).append(row)
    done = []
    for buid, rows in persons.items():
        st = held.setdefault(buid, {"student": None, "faculty": None})
        if _gather_person(rows, st):
            held[buid] = _EMITTED
            done.append((key[0], buid, sorted(st["student"] or []), sorted(st["faculty"] or [])))
    if persons:
        state.update((json.dumps(held),))
    if done:
        yield pd.DataFrame(done, columns=GATHERED.names)


def gather_stream(lookups_stream: DataFrame, roles: DataFrame) -> DataFrame:
    """Gathered term entries of each person, emitted once its expected lookups are final."""
    flags = population.role_flags(roles).select(
        "run_id", F.col("id").alias("buid"), F.col("student").alias("expects_student"),
        F.col("faculty").alias("expects_faculty"))
    # A landed file may be one input split; spread lookups before parsing their bodies.
    spread = lookups_stream.repartition(session.python_partitions(lookups_stream.sparkSession), "run_id", "buid")
    rows = spread.join(flags, ["run_id", "buid"])
    rows = rows.select("run_id", "buid", "role", "attempt", "http_status", "expects_student", "expects_faculty",
                       F.when(F.col("http_status") == 200, _entries(F.col("role"), F.col("body"), F.col("buid")))
                       .alias("entries"), shared_group(["buid"], RUN_GROUPS))
    return rows.groupBy("run_id", "_group").applyInPandasWithState(
        _gather_fn, GATHERED, "held string", "append", GroupStateTimeout.NoTimeout)


def streaming_lookup_gather(spark: SparkSession, root: str) -> DataFrame:
    """Stream term lookups; returns every person emitted once its expected lookups are final."""
    session.prepare(spark)
    run = session.new_run_dir(spark, "lookup_gather_stream")
    roles = population.roles(read_table(spark, root, "id_responses"), read_table(spark, root, "id_sources"))
    stream = gather_stream(table_stream(spark, root, "term_lookups"), roles)
    _run_to_completion(stream, f"{run}/gathered", f"{run}/_checkpoint")
    return spark.read.schema(GATHERED).parquet(f"{run}/gathered")
