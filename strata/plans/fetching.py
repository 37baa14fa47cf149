"""The person job with its own calls, run after run into stored tables.

For every run that its ID sources let through, people's terms are looked up,
their documents are requested in batches, and what changed is stored. Each
call's answer is logged before it is used, and each run is committed once all
of its tables are written. So a job that broke off goes on with the first run
that isn't committed, and repeats no call that the log holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.operators import lookups
from strata.operators.sizing import broadcast_if_small
from strata.plans import person, population
from strata.sinks import tables as sinks
from strata.sinks.commits import Commits
from strata.sources import feed
from strata.sources.fetch import logged_calls
from strata.sources.tables import read_table

LOOKUP = ["run_id", "buid", "role"]
BATCH = ["run_id", "route", "batch_no"]
#: What is kept of a delivered record: never its document as received.
RECORD = "buid string, request_id bigint, line_no int, received_at timestamp_ntz, redacted string, fp string"
COUNTS = ["buids", "lookup_calls", "lookup_errors", "terms", "batches", "received", "inserted", "skipped", "requeued"]
REPORT = ", ".join(f"{name} bigint" for name in ["run_id", *COUNTS])


def landed_lookups(spark: SparkSession, root: str) -> Callable[[DataFrame], DataFrame]:
    """Answers term lookups from the landed ones; a call that never landed fails. The first copy of an answer counts."""
    call = [*LOOKUP, "attempt"]
    landed = read_table(spark, root, "term_lookups").groupBy(*call).agg(F.min(F.struct("lookup_id", "http_status", "body")).alias("_a"))
    return lambda calls: calls.join(landed, call, "left").select(
        *LOOKUP, "_a.http_status", "_a.body", F.lit(None).cast("string").alias("error"))


def landed_records(spark: SparkSession, root: str, runs: list[int]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Answers person feed batches with the landed records of the persons in them.

    A person without a record comes back as one row that has no `request_id`.
    """
    counted = feed.counted_lines(read_table(spark, root, "person_lines"), read_table(spark, root, "feed_requests"))
    records = feed.records(feed.parse_counted(counted.filter(F.col("run_id").isin(runs)))).withColumnRenamed("personid", "buid")
    records = records.select("run_id", "buid", "request_id", "line_no", "received_at", "redacted", "fp")

    def answer(calls: DataFrame, members: DataFrame) -> DataFrame:
        asked = members.join(calls.select(*BATCH), BATCH, "left_semi")
        found = records.join(broadcast_if_small(asked), ["run_id", "buid"])
        found = found.select(*BATCH, F.lit(200).alias("http_status"), "buid", "request_id", "line_no", "received_at", "redacted", "fp")
        known = records.select("run_id", "buid").distinct()
        silent = asked.join(known, ["run_id", "buid"], "left_anti").withColumn("http_status", F.lit(200))
        return found.unionByName(silent, allowMissingColumns=True)

    return answer


def _by_run(rows: DataFrame, **counts) -> dict[int, dict]:
    """Some counts for each run: one small row a run."""
    found = rows.groupBy("run_id").agg(*[count.cast("long").alias(name) for name, count in counts.items()])
    return {r["run_id"]: r.asDict() for r in found.collect()}


def run_fetches(spark: SparkSession, root: str, out: str, lookup: Callable | None = None, deliver: Callable | None = None) -> DataFrame:
    """Process every run that `out` hasn't committed, in order; returns the report of all runs so far.

    `lookup(calls)` answers term lookups and `deliver(calls, members)` person
    feed batches, whose persons are in `members`; by default the landed tables do.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    commits = Commits(spark, out)
    done = commits.newest()
    cancelled = population.source_gate(spark, root).select("run_id").distinct()
    landed = read_table(spark, root, "id_responses").select("run_id").distinct().join(cancelled, "run_id", "left_anti")
    runs = sorted(r["run_id"] for r in landed.collect() if done is None or r["run_id"] > done)
    if runs:
        _process(spark, root, out, commits, runs, lookup or landed_lookups(spark, root), deliver or landed_records(spark, root, runs))
    reports = commits.state().get("reports", [])
    return spark.createDataFrame([tuple(r) for r in reports], REPORT)


def _process(spark: SparkSession, root: str, out: str, commits: Commits, runs: list[int], lookup: Callable, deliver: Callable) -> None:
    due = F.col("run_id").isin(runs)
    roles = population.population_roles(spark, root).filter(due).checkpoint()
    asked = roles.filter(F.col("role").isin("student", "faculty")).withColumnRenamed("id", "buid")
    answers = logged_calls(asked, LOOKUP, lookup, f"{out}/lookups", log_by="run_id", within=due)
    outcomes = lookups.outcomes(answers)
    terms = lookups.normalized_terms(outcomes).checkpoint()

    everyone = roles.select("run_id", "id").distinct()
    members = population.request_batches(lookups.route(lookups.gather(everyone, terms)).checkpoint()).checkpoint()
    batches = population.request_documents(members, terms)
    delivered = logged_calls(batches, BATCH, lambda calls: deliver(calls, members), f"{out}/batches", RECORD, log_by="run_id", within=due)
    received = delivered.filter("request_id IS NOT NULL")

    failed = outcomes.filter("status = 'error'").select("run_id", "buid")
    unanswered = members.select("run_id", "buid").join(received.select("run_id", "buid").distinct(), ["run_id", "buid"], "left_anti")
    requeued = sinks.append_history(failed.unionByName(unanswered).distinct(), f"{out}/requeued", "run_id")

    rows = F.count("*")
    counted = [
        _by_run(everyone, buids=rows), _by_run(answers, lookup_calls=rows), _by_run(failed, lookup_errors=rows), _by_run(terms, terms=rows),
        _by_run(delivered.select(*BATCH, "attempt").distinct(), batches=rows), _by_run(received, received=rows),
        _by_run(requeued.filter(due), requeued=rows),
    ]
    layers = person.stored_layers(spark, root, f"{out}/person", commits=commits, name="person/")
    for run in runs:
        report = dict.fromkeys(COUNTS, 0)
        for counts in counted:
            report.update(counts.get(run, {}))
        records = received.filter(F.col("run_id") == run).withColumnRenamed("buid", "personid")
        # Runs count in their order, also where an earlier run's lines arrived later.
        _, report["inserted"], state = layers.apply(person.layer_rows(records), run, commits.state(before=run), skip_late=False)
        report["skipped"] = report["received"] - report["inserted"]
        commits.commit(run, {**state, "reports": [*state.get("reports", []), [run, *[report[name] for name in COUNTS]]]})


def person_fetch_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole person job over all runs into new tables, the landed tables answering its calls; one report row a run."""
    return run_fetches(spark, root, session.new_run_dir(spark, "person_fetch"))
