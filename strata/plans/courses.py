"""Course job: catalogue pages of active terms to course history, current state
and per-service copies; plus the cross-entity curation reports.

Every function taking (spark, root) reads the landed tables under `root`
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions import udfs
from strata.operators import courses, curation, history
from strata.operators.sizing import broadcast_if_small
from strata.plans import person, terms
from strata.sinks import tables as sinks
from strata.sinks.layers import Layers
from strata.sources.tables import read_table

DEFAULT_RUN = 20251117


def _active_strms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active term codes of the chosen term snapshot (a handful per career), checkpointed."""
    session.checkpoint_root(spark)
    return terms.active_term_selection(spark, root).select("strm").distinct().checkpoint(eager=True)


def _active_pages(spark: SparkSession, root: str, active: DataFrame | None = None) -> DataFrame:
    session.prepare(spark)
    active = active if active is not None else _active_strms(spark, root)
    return courses.restrict_to_active(read_table(spark, root, "course_pages"), active)


def active_course_restrict(spark: SparkSession, root: str) -> DataFrame:
    """Successful course pages of currently active terms."""
    return _active_pages(spark, root).select("page_id", "run_id", "term_code", "page", "fetched_at")


def course_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One document per course, with its term group's details copied in."""
    session.prepare(spark)
    return courses.flatten(read_table(spark, root, "course_pages")).select(
        "page_id", "run_id", "group_pos", "course_pos", "course_data")


def course_key_cast(spark: SparkSession, root: str) -> DataFrame:
    """Typed course keys; courses whose key cannot be typed carry a reject_reason."""
    session.prepare(spark)
    flat = courses.flatten(read_table(spark, root, "course_pages"))
    return courses.key_cast(flat).select("page_id", "group_pos", "course_pos", *courses.COURSE_KEY, "reject_reason")


def _keyed(spark: SparkSession, root: str, active: DataFrame | None = None) -> DataFrame:
    """Keyed courses of active pages (see `keyed_courses`)."""
    return keyed_courses(_active_pages(spark, root, active))


def keyed_courses(pages: DataFrame) -> DataFrame:
    """Courses of some pages with typed keys, accepted ones fingerprinted; checkpointed once
    because history, current state and load counts all read them."""
    spark = pages.sparkSession
    session.checkpoint_root(spark)
    keyed = courses.key_cast(courses.flatten(pages))
    keyed = keyed.repartition(session.python_partitions(spark), "page_id", "group_pos", "course_pos")
    fp = F.when(F.col("reject_reason").isNull(), udfs.fingerprint_json(F.col("course_data")))
    return keyed.withColumn("fp", fp).checkpoint(eager=True)


def _accepted(spark: SparkSession, root: str, keyed: DataFrame | None = None) -> DataFrame:
    keyed = keyed if keyed is not None else _keyed(spark, root)
    return keyed.filter(F.col("reject_reason").isNull())


def stored_courses(accepted: DataFrame) -> DataFrame:
    """History rows: accepted courses that differ from their key's previous arrival."""
    rows = accepted.withColumn("_bucket", history.time_bucket(F.col("fetched_at")))
    marked = history.mark_changes(rows, courses.COURSE_KEY, courses.ARRIVAL_ORDER, "fp", "_bucket")
    return marked.filter("stored").select(
        "page_id", "group_pos", "course_pos", *courses.COURSE_KEY, "course_data",
        F.col("fetched_at").alias("dl_insert_date"), "run_id", "fp")


def current_courses(hist: DataFrame) -> DataFrame:
    """Latest stored version per course key, with the time it was stored."""
    latest = history.latest_per_key(
        hist, courses.COURSE_KEY, ["dl_insert_date", "page_id", "group_pos", "course_pos"],
        ["course_data", "dl_insert_date", "fp"])
    return latest.withColumnRenamed("dl_insert_date", "modified_date")


def course_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The course history a full replay of active-term pages leaves."""
    return stored_courses(_accepted(spark, root)).drop("fp")


def course_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version of every course and when it was stored."""
    return current_courses(stored_courses(_accepted(spark, root))).drop("fp")


def course_change_classify(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Each accepted course of one run labelled new, changed or unchanged against earlier runs."""
    acc = _accepted(spark, root)
    prior = current_courses(stored_courses(acc.filter(F.col("run_id") < run)))
    incoming = acc.filter(F.col("run_id") == run).withColumn("_bucket", history.time_bucket(F.col("fetched_at")))
    out = history.classify_against(incoming, prior.select(*courses.COURSE_KEY, "fp"), courses.COURSE_KEY,
                                   courses.ARRIVAL_ORDER, "fp", "_bucket")
    return out.select("page_id", "group_pos", "course_pos", *courses.COURSE_KEY, "change")


def course_nonempty_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whether each current course carries data beyond its identity fields."""
    cur = course_current_state(spark, root)
    return cur.select(*courses.COURSE_KEY, udfs.course_nonempty(F.col("course_data")).alias("nonempty"))


def _course_policies(spark: SparkSession, root: str):
    return curation.load_policies(read_table(spark, root, "service_policies"), "course")


def curate_courses(current: DataFrame, policies) -> DataFrame:
    """Per-consumer copies of current courses: full plus one per course policy, empty ones dropped."""
    out = curation.curate(current, "course_data", policies, "course", courses.COURSE_KEY)
    return out.select("service", *courses.COURSE_KEY, "course_data", "modified_date")


def course_curation(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer's copy of each current course; empty copies dropped."""
    cur = current_courses(stored_courses(_accepted(spark, root)))
    return curate_courses(cur, _course_policies(spark, root))


def load_summary(spark: SparkSession, root: str, hist: DataFrame | None = None,
                 keyed: DataFrame | None = None, active: DataFrame | None = None) -> DataFrame:
    """Per run: received, rejected, stored, unchanged courses and failed active terms, with a status."""
    pages = read_table(spark, root, "course_pages")
    active = active if active is not None else _active_strms(spark, root)
    keyed = keyed if keyed is not None else _keyed(spark, root, active)
    active = active.select(F.col("strm").alias("term_code"))
    hist = hist if hist is not None else stored_courses(_accepted(spark, root, keyed))
    recv = keyed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("reject_reason").isNotNull()).cast("long").alias("rejected"))
    stored = hist.groupBy("run_id").agg(F.count(F.lit(1)).alias("stored"))
    failed = (
        pages.filter(F.col("http_status") != 200).join(broadcast_if_small(active), "term_code", "left_semi")
        .groupBy("run_id").agg(F.countDistinct("term_code").alias("failed_terms"))
    )
    z = F.lit(0).cast("long")
    out = (
        pages.select("run_id").distinct().join(recv, "run_id", "left").join(stored, "run_id", "left")
        .join(failed, "run_id", "left")
        .select("run_id", F.coalesce("received", z).alias("received"), F.coalesce("rejected", z).alias("rejected"),
                F.coalesce("stored", z).alias("stored"), F.coalesce("failed_terms", z).alias("failed_terms"))
    )
    return out.select(
        "run_id", "received", "rejected", "stored",
        (F.col("received") - F.col("rejected") - F.col("stored")).alias("unchanged"), "failed_terms",
        F.when((F.col("failed_terms") == 0) & (F.col("rejected") == 0), "success")
        .otherwise("partial_success").alias("status"),
    )


def course_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """True per-run counts of the course load."""
    return load_summary(spark, root)


def stored_layers(spark: SparkSession, root: str, out: str, **shared) -> Layers:
    """The stored course tables under `out`, curated by the policies of `root`."""
    policies = _course_policies(spark, root)
    return Layers(spark, out, courses.COURSE_KEY, ["dl_insert_date", "page_id", "group_pos", "course_pos"], "course_data",
                  "academic_career string, term_code int, course_id int, session_code string, "
                  "dl_insert_date timestamp_ntz, page_id bigint, group_pos int, course_pos int",
                  lambda current: curate_courses(current, policies), **shared)


def layer_rows(accepted: DataFrame) -> DataFrame:
    """Accepted courses as the stored tables take them."""
    return accepted.select("page_id", "group_pos", "course_pos", *courses.COURSE_KEY, "course_data",
                           F.col("fetched_at").alias("dl_insert_date"), "run_id", "fp")


def refresh_course_layers(spark: SparkSession, root: str, out: str) -> dict:
    """Course job over everything landed; brings the tables under `out` up to date.

    On an existing target only versions newer than the stored ones are added
    and only changed courses are written and curated again.
    """
    session.prepare(spark)
    active = _active_strms(spark, root)
    keyed = _keyed(spark, root, active)
    layers = stored_layers(spark, root, out)
    layers.load(layer_rows(_accepted(spark, root, keyed)), layers.next_load())
    summary_path = sinks.publish(load_summary(spark, root, layers.history(), keyed, active), f"{out}/load_summary")
    return {"layers": layers, "load_summary": summary_path}


def course_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Course job over all runs; returns the final current course table."""
    done = refresh_course_layers(spark, root, session.new_run_dir(spark, "course_refresh"))
    return done["layers"].final("current").select(*courses.COURSE_KEY, "course_data", "modified_date")


def load_course_run(spark: SparkSession, root: str, run: int, out: str) -> tuple[Layers, DataFrame]:
    """One run's load on top of all earlier runs; returns the tables and the history rows it added."""
    rows = layer_rows(_accepted(spark, root))
    layers = stored_layers(spark, root, out)
    if layers.next_load() == 0:
        layers.load(rows.filter(F.col("run_id") < run), 0)
    # Runs follow each other, whenever their pages were fetched.
    return layers, layers.load(rows.filter(F.col("run_id") == run), run, skip_late=False)


def course_history_append(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Rows one run's load appends to the course history (a retry replaces, never duplicates)."""
    _, added = load_course_run(spark, root, run, session.new_run_dir(spark, "course_load"))
    return added.select("page_id", "group_pos", "course_pos", F.lit(run).cast("long").alias("load_id"),
                        *courses.COURSE_KEY, "course_data", "dl_insert_date")


def course_current_upsert(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Course current table after one run's load: changed and new courses upserted, none deleted."""
    layers, _ = load_course_run(spark, root, run, session.new_run_dir(spark, "course_load"))
    return layers.final("current").select(*courses.COURSE_KEY, "course_data", "modified_date")


def course_curated_replace(spark: SparkSession, root: str, run: int = DEFAULT_RUN) -> DataFrame:
    """Per-service course table after one run's load: changed courses' copies replaced."""
    layers, _ = load_course_run(spark, root, run, session.new_run_dir(spark, "course_load"))
    return layers.final("curated").select("service", *courses.COURSE_KEY, "course_data", "modified_date")


# ------------------------------------------------------------- both entities

def policy_path_trees(spark: SparkSession, root: str) -> DataFrame:
    """Each policy's path list as its merged tree of allowed paths."""
    pol = read_table(spark, root, "service_policies").filter(F.size("paths") > 0)
    return pol.select("service", "entity", udfs.policy_tree_json(F.col("paths")).alias("tree"))


def curated_service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and freshest change per consumer, for person and course copies."""
    p = person.person_curation(spark, root).select(F.lit("person").alias("entity"), "service", "modified_date")
    c = course_curation(spark, root).select(F.lit("course").alias("entity"), "service", "modified_date")
    return p.unionByName(c).groupBy("entity", "service").agg(
        F.count(F.lit(1)).alias("rows"), F.max("modified_date").alias("latest"))




def policy_path_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many current documents each policy path reaches (looking through arrays).

    A path that reaches no document is dead configuration: a typo, a wrong
    case or a section the feed no longer sends. Paths are compared as the
    projection compares them (leading slashes dropped, case-sensitive).
    """
    def reach(current: DataFrame, doc: str, keys, entity: str) -> DataFrame:
        spread = current.repartition(session.python_partitions(spark), *keys)
        return spread.select(F.explode(udfs.present_paths(F.col(doc))).alias("path")).groupBy("path").agg(
            F.count(F.lit(1)).alias("documents")).withColumn("entity", F.lit(entity))

    persons = person.current_from_history(person.stored_versions(person._records(spark, root)))
    courses_now = current_courses(stored_courses(_accepted(spark, root)))
    reached = reach(persons, "person_data", ["bu_uid"], "person").unionByName(
        reach(courses_now, "course_data", courses.COURSE_KEY, "course"))
    paths = read_table(spark, root, "service_policies").select(
        "entity", "service", F.explode(F.array_distinct("paths")).alias("policy_path"))
    paths = paths.withColumn("path", F.regexp_replace("policy_path", "^/+", ""))
    return paths.join(reached, ["entity", "path"], "left").select(
        "entity", "service", "policy_path", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"))
