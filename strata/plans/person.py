"""Person jobs: feed lines to redacted history, current state and per-service copies.

Every function taking (spark, root) reads the landed tables under `root`
and returns a DataFrame; jobs that maintain tables also write them under the
session's warehouse folder (see `strata.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions import udfs
from strata.operators import curation, history
from strata.sinks import tables as sinks
from strata.sinks.layers import Layers
from strata.sources import feed
from strata.sources.tables import read_table

DEFAULT_RUN = 20251117
HISTORY_ORDER = ["dl_insert_date", "request_id", "line_no"]


# ------------------------------------------------------------------ records

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return feed.load_parsed_lines(spark, root)


def _records(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """Usable records, parsed once.

    By default the records are checkpointed (history, current state and
    reports read them several times, and parsing is the costly Python step)
    without the raw line and unredacted document, so no sensitive field is
    ever written; `data_size` keeps the raw document's length. With
    `keep_raw` the unredacted document stays and nothing is materialised.
    """
    recs = feed.records(_parsed(spark, root)).drop("line")
    if keep_raw:
        return recs
    session.checkpoint_root(spark)
    recs = recs.withColumn("data_size", F.length("data").cast("long")).drop("data")
    return recs.checkpoint(eager=True)


def person_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Keyed person records of each batch's final attempt, document as received."""
    return _records(spark, root, keep_raw=True).select(
        "request_id", "line_no", "personid", "data", "received_at", "run_id")


def person_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line that is not a usable record, with the first reason that applies."""
    session.prepare(spark)
    lines = read_table(spark, root, "person_lines")
    requests = read_table(spark, root, "feed_requests")
    return feed.quarantine(feed.all_parsed_lines(lines, requests))


def person_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Each record's document without the sensitive personal fields."""
    return _records(spark, root).select("request_id", "line_no", "personid", F.col("redacted").alias("data"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint per redacted record, equal exactly for equivalent documents."""
    return _records(spark, root).select("request_id", "line_no", "personid", "fp")


# ------------------------------------------------------------------ history

def stored_versions(records: DataFrame) -> DataFrame:
    """History rows: records that differ from their key's previous arrival."""
    rows = records.withColumn("_bucket", history.time_bucket(F.col("received_at")))
    marked = history.mark_changes(rows, ["personid"], feed.ARRIVAL_ORDER, "fp", "_bucket")
    return marked.filter("stored").select(
        "request_id", "line_no", F.col("personid").alias("bu_uid"),
        F.col("redacted").alias("person_data"), F.col("received_at").alias("dl_insert_date"),
        "run_id", "fp",
    )


def current_from_history(hist: DataFrame) -> DataFrame:
    """Latest stored version per person, with the time it was stored."""
    latest = history.latest_per_key(hist, ["bu_uid"], HISTORY_ORDER, ["person_data", "dl_insert_date", "fp"])
    return latest.withColumnRenamed("dl_insert_date", "modified_date")


def person_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The person history a full replay of the feed leaves."""
    return stored_versions(_records(spark, root)).drop("fp")


def person_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version of every person and when it was stored."""
    return current_from_history(stored_versions(_records(spark, root))).drop("fp")


# ----------------------------------------------------------------- curation

def _person_policies(spark: SparkSession, root: str):
    return curation.load_policies(read_table(spark, root, "service_policies"), "person")


def curate_persons(current: DataFrame, policies) -> DataFrame:
    """Per-consumer copies of current persons: full plus one per person policy, empty ones dropped."""
    out = curation.curate(current, "person_data", policies, "person", ["bu_uid"])
    return out.select("service", "bu_uid", "person_data", "modified_date")


def person_curation(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's copy of each current person; empty copies dropped."""
    current = current_from_history(stored_versions(_records(spark, root)))
    return curate_persons(current, _person_policies(spark, root))


def document_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every current person document projected onto every person policy with paths."""
    current = current_from_history(stored_versions(_records(spark, root)))
    out = curation.project_documents(current, "person_data", _person_policies(spark, root), ["bu_uid"])
    return out.select("service", "bu_uid", "projected")


def nonempty_documents(spark: SparkSession, root: str) -> DataFrame:
    """Projected person documents holding some value besides the person's ID."""
    projected = document_projection(spark, root)
    return projected.filter(udfs.person_nonempty(F.col("projected")))


def service_rows(spark: SparkSession, root: str, service: str = "student_gpa") -> DataFrame:
    """One consumer's per-service person rows; only that consumer's policy is applied."""
    current = current_from_history(stored_versions(_records(spark, root)))
    policies = [p for p in _person_policies(spark, root) if p[0] == service]
    return curate_persons(current, policies).filter(F.col("service") == service).drop("service")


def field_presence_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which slash paths current person documents carry non-null scalars at, and how often."""
    current = person_current_state(spark, root)
    leaves = current.select(F.explode(udfs.leaf_path_counts(F.col("person_data"))).alias("l"))
    return leaves.groupBy(F.col("l.path").alias("path")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("l.n").alias("values")
    )


# ---------------------------------------------------------------- reporting

def redaction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Persons arriving with each sensitive field, and stored rows holding it (must be 0)."""
    recs = _records(spark, root)
    received = (
        recs.select("personid", F.explode("sensitive").alias("path"))
        .groupBy("path").agg(F.countDistinct("personid").alias("persons_received"))
    )
    stored = (
        stored_versions(recs)
        .select(F.explode(udfs.sensitive_present(F.col("person_data"))).alias("path"))
        .groupBy("path").agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    paths = spark.createDataFrame([(p,) for p in udfs.sensitive_paths()], "path string")
    return (
        paths.join(received, "path", "left").join(stored, "path", "left")
        .select("path", F.coalesce("persons_received", F.lit(0)).alias("persons_received"),
                F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
    )


def delivery_skew_top(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The persons delivered most often, with how many versions each produced."""
    recs = _records(spark, root)
    deliveries = recs.groupBy("personid").agg(F.count(F.lit(1)).alias("deliveries"))
    versions = stored_versions(recs).groupBy(F.col("bu_uid").alias("personid")).agg(
        F.count(F.lit(1)).alias("versions"))
    ranked = (
        deliveries.join(versions, "personid", "left")
        .orderBy(F.col("deliveries").desc(), F.col("personid").asc()).limit(top)
    )
    # The ranking window sees only the `top` rows kept by the distributed top-k above.
    w = F.row_number().over(Window.orderBy(F.col("deliveries").desc(), F.col("personid")))
    return ranked.select(w.alias("rank"), "personid", "deliveries",
                         F.coalesce("versions", F.lit(0)).cast("long").alias("versions"))


def document_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per run: record count, approximate p50/p90/p99 and exact maximum of document sizes."""
    sizes = _records(spark, root).select("run_id", F.col("data_size").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 10000)
    return sizes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max("size").alias("max_size")
    ).select("run_id", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"), "max_size")


def _batch_status(requests: DataFrame) -> DataFrame:
    top = feed.final_attempts(requests).filter("final")
    return top.select(
        "batch_id", "run_id",
        ((F.col("http_status") != 200) | F.col("error").isNotNull()).alias("failed"),
    )


def load_summary(parsed: DataFrame, quarantined: DataFrame, stored: DataFrame,
                 requests: DataFrame) -> DataFrame:
    """Per run: received, stored, unchanged, rejected, failed batches and status."""
    runs = requests.select("run_id").distinct()
    received = feed.records(parsed).groupBy("run_id").agg(F.count(F.lit(1)).alias("received"))
    stored_n = stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("stored"))
    req_run = requests.select("request_id", "run_id")
    rejected = (
        quarantined.filter(F.col("reason") != "superseded").join(req_run, "request_id")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected"))
    )
    failed = _batch_status(requests).groupBy("run_id").agg(
        F.sum(F.col("failed").cast("long")).alias("failed_batches"))
    z = F.lit(0).cast("long")
    out = (
        runs.join(received, "run_id", "left").join(stored_n, "run_id", "left")
        .join(rejected, "run_id", "left").join(failed, "run_id", "left")
        .select("run_id", F.coalesce("received", z).alias("received"), F.coalesce("stored", z).alias("stored"),
                F.coalesce("rejected", z).alias("rejected"), F.coalesce("failed_batches", z).alias("failed_batches"))
    )
    return out.select(
        "run_id", "received", "stored", (F.col("received") - F.col("stored")).alias("unchanged"),
        "rejected", "failed_batches",
        F.when(F.col("failed_batches") == 0, "success").otherwise("partial_success").alias("status"),
    )


def person_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """True per-run counts of the person load."""
    session.prepare(spark)
    lines = read_table(spark, root, "person_lines")
    requests = read_table(spark, root, "feed_requests")
    session.checkpoint_root(spark)
    parsed = feed.all_parsed_lines(lines, requests).drop("line", "data").checkpoint(eager=True)
    return load_summary(parsed, feed.quarantine(parsed), stored_versions(feed.records(parsed)), requests)


def batch_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per feed batch: attempts, final status, records kept and lines discarded."""
    session.prepare(spark)
    lines = read_table(spark, root, "person_lines")
    requests = read_table(spark, root, "feed_requests")
    session.checkpoint_root(spark)
    parsed = feed.all_parsed_lines(lines, requests).select(
        "request_id", "line_no", "batch_id", "final", "reason", "personid").checkpoint(eager=True)
    recs = feed.records(parsed).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("personid").alias("distinct_persons"))
    discarded = (
        parsed.filter(~F.col("final") & F.col("batch_id").isNotNull())
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("discarded_lines"))
    )
    per_batch = requests.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct("run_id", "route", "http_status", "error"), "attempt").alias("_top"),
    )
    z = F.lit(0).cast("long")
    return (
        per_batch.join(recs, "batch_id", "left").join(discarded, "batch_id", "left")
        .select(
            "batch_id", F.col("_top.run_id").alias("run_id"), F.col("_top.route").alias("route"), "attempts",
            F.col("_top.http_status").alias("final_status"),
            ((F.col("_top.http_status") == 200) & F.col("_top.error").isNull()).alias("completed"),
            F.coalesce("records", z).alias("records"), F.coalesce("distinct_persons", z).alias("distinct_persons"),
            F.coalesce("discarded_lines", z).alias("discarded_lines"),
        )
    )


def late_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose final attempt finished after the next run had started."""
    requests = read_table(spark, root, "feed_requests")
    top = requests.groupBy("batch_id").agg(
        F.max_by(F.struct("run_id", "finished_at"), "attempt").alias("_t")
    ).select("batch_id", "_t.run_id", "_t.finished_at")
    # One row per run (a handful per month), so ordering all runs in one window is cheap.
    starts = requests.groupBy("run_id").agg(F.min("sent_at").alias("start"))
    nxt = starts.select(
        "run_id",
        F.lead("run_id").over(Window.orderBy("run_id")).alias("next_run_id"),
        F.lead("start").over(Window.orderBy("run_id")).alias("next_run_start"),
    )
    return (
        top.join(nxt, "run_id")
        .filter(F.col("finished_at") > F.col("next_run_start"))
        .select("batch_id", "run_id", "finished_at", "next_run_id", "next_run_start")
    )


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: sorted persons stored from it and persons skipped as unchanged."""
    recs = _records(spark, root)
    stored = stored_versions(recs).select("request_id", "line_no").withColumn("_s", F.lit(True))
    per_person = (
        recs.join(stored, ["request_id", "line_no"], "left")
        .groupBy("batch_id", "personid")
        .agg(F.first("run_id").alias("run_id"), F.max(F.coalesce("_s", F.lit(False))).alias("inserted"))
    )
    out = per_person.groupBy("batch_id").agg(
        F.first("run_id").alias("run_id"),
        F.sort_array(F.collect_list(F.when(F.col("inserted"), F.col("personid")))).alias("inserted"),
        F.sort_array(F.collect_list(F.when(~F.col("inserted"), F.col("personid")))).alias("skipped"),
    )
    return out.select("batch_id", "run_id", "inserted", "skipped",
                      F.size("inserted").alias("inserted_count"), F.size("skipped").alias("skipped_count"))


# ------------------------------------------------------- incremental loads

def _split_at_run(spark: SparkSession, root: str, run: int):
    recs = _records(spark, root)
    prior = current_from_history(stored_versions(recs.filter(F.col("run_id") < run)))
    incoming = recs.filter(F.col("run_id") == run)
    return prior, incoming


def classify_run(prior: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label one run's records new, changed or unchanged against the prior current state."""
    rows = incoming.withColumn("_bucket", history.time_bucket(F.col("received_at")))
    return history.classify_against(
        rows, prior.select(F.col("bu_uid").alias("personid"), "fp"), ["personid"], feed.ARRIVAL_ORDER, "fp", "_bucket")


def person_change_classify(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Each record of one run labelled new, changed or unchanged against earlier runs."""
    prior, incoming = _split_at_run(spark, root, run)
    return classify_run(prior, incoming).select("request_id", "line_no", "personid", "change")


def appended_rows(prior: DataFrame, incoming: DataFrame, run: int) -> DataFrame:
    """The history rows one run's load appends: its new and changed records, keyed by load."""
    return (
        classify_run(prior, incoming).filter(F.col("change").isin("new", "changed"))
        .select("request_id", "line_no", F.lit(run).cast("long").alias("load_id"),
                F.col("personid").alias("bu_uid"), F.col("redacted").alias("person_data"),
                F.col("received_at").alias("dl_insert_date"), "fp")
    )


def load_person_run(spark: SparkSession, root: str, run: int, out: str, through: str = "curated") -> dict:
    """One run's incremental load: append history, upsert current, replace changed keys' copies.

    Writes `out`/history (partitioned by load_id; a retried load replaces its
    own rows), and `out`/current/load_id=R and `out`/curated/load_id=R built
    from the prior state; a retry overwrites only its own load's folders and
    never what it reads. `through` ('history', 'current' or 'curated') stops
    after that layer. Returns the paths and the history table.
    """
    prior, incoming = _split_at_run(spark, root, run)
    hist_path = f"{out}/history"
    rows = appended_rows(prior, incoming, run).drop("load_id")
    hist = sinks.append_load(rows, hist_path, run).withColumn("load_id", F.lit(run).cast("long"))
    paths = {"history": hist_path, "history_table": hist}
    if through == "history":
        return paths
    updates = current_from_history(hist.filter(F.col("load_id") == run))
    current = prior.join(updates.select("bu_uid"), "bu_uid", "left_anti").unionByName(updates)
    paths["current"] = f"{out}/current/load_id={run}"
    current.write.mode("overwrite").parquet(paths["current"])
    if through == "current":
        return paths
    policies = _person_policies(spark, root)
    changed = updates.select("bu_uid")
    fresh = curate_persons(spark.read.parquet(paths["current"]).join(changed, "bu_uid", "left_semi"), policies)
    curated = curate_persons(prior, policies).join(changed, "bu_uid", "left_anti").unionByName(fresh)
    paths["curated"] = f"{out}/curated/load_id={run}"
    curated.write.mode("overwrite").parquet(paths["curated"])
    return paths


def person_history_append(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Rows one run's load appends to the history (a retry replaces, never duplicates)."""
    out = session.new_run_dir(spark, "person_load")
    paths = load_person_run(spark, root, run, out, through="history")
    return (
        paths["history_table"].filter(F.col("load_id") == run)
        .select("request_id", "line_no", "load_id", "bu_uid", "person_data", "dl_insert_date")
    )


def person_current_upsert(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Person current table after one run's load: changed/new keys upserted, none deleted."""
    paths = load_person_run(spark, root, run, session.new_run_dir(spark, "person_load"), through="current")
    return spark.read.parquet(paths["current"]).select("bu_uid", "person_data", "modified_date")


def person_curated_replace(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Per-service person table after one run's load: changed keys' copies replaced."""
    paths = load_person_run(spark, root, run, session.new_run_dir(spark, "person_load"))
    return spark.read.parquet(paths["curated"]).select("service", "bu_uid", "person_data", "modified_date")


# ---------------------------------------------------------------- full jobs

def stored_layers(spark: SparkSession, root: str, out: str, **shared) -> Layers:
    """The stored person tables under `out`, curated by the policies of `root`."""
    policies = _person_policies(spark, root)
    return Layers(spark, out, ["bu_uid"], HISTORY_ORDER, "person_data",
                  "bu_uid string, dl_insert_date timestamp_ntz, request_id bigint, line_no int",
                  lambda current: curate_persons(current, policies), **shared)


def layer_rows(records: DataFrame) -> DataFrame:
    """Person records as the stored tables take them."""
    return records.select("request_id", "line_no", F.col("personid").alias("bu_uid"),
                          F.col("redacted").alias("person_data"), F.col("received_at").alias("dl_insert_date"),
                          "run_id", "fp")


def refresh_person_layers(spark: SparkSession, root: str, out: str) -> dict:
    """Person job over everything landed; brings the tables under `out` up to date.

    On an existing target only versions newer than the stored ones are added
    and only changed persons are written and curated again. Parsed lines are
    staged once (without raw text), so every later stage reads a written table.
    """
    session.prepare(spark)
    requests = read_table(spark, root, "feed_requests")
    parsed_path = sinks.publish(
        feed.all_parsed_lines(read_table(spark, root, "person_lines"), requests).drop("line", "data"), f"{out}/parsed")
    parsed = spark.read.parquet(parsed_path)
    quarantine_path = sinks.publish(feed.quarantine(parsed), f"{out}/quarantine")
    layers = stored_layers(spark, root, out)
    layers.load(layer_rows(feed.records(parsed)), layers.next_load())
    summary_path = sinks.publish(
        load_summary(parsed, spark.read.parquet(quarantine_path), layers.history(), requests), f"{out}/load_summary")
    return {"layers": layers, "quarantine": quarantine_path, "load_summary": summary_path}


def person_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Person job over all runs; returns the final current table."""
    done = refresh_person_layers(spark, root, session.new_run_dir(spark, "person_refresh"))
    return done["layers"].final("current").select("bu_uid", "person_data", "modified_date")


def person_layers_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild current and per-service tables from the stored history alone."""
    session.prepare(spark)
    out = session.new_run_dir(spark, "person_rebuild")
    hist_path = f"{out}/history"
    hist = sinks.append_history(
        stored_versions(_records(spark, root)).withColumn("load_id", F.col("run_id")), hist_path)
    cur_path = sinks.write_table(current_from_history(hist), f"{out}/current")
    curated_path = sinks.write_table(
        curate_persons(spark.read.parquet(cur_path), _person_policies(spark, root)), f"{out}/curated")
    return spark.read.parquet(curated_path).select("service", "bu_uid", "person_data", "modified_date")
