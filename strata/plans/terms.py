"""Term job: term feed snapshot to validated term table and each career's active terms.

Every function taking (spark, root) reads the landed tables under `root`
and returns a DataFrame; term_refresh and the snapshot jobs also write tables
under the session's warehouse folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.operators import periods
from strata.sinks import tables as sinks
from strata.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "term_feed")


def term_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per term element of every response, from either envelope."""
    rows = periods.feed_rows(_feed(spark, root))
    return rows.select("response_id", "fetched_at", "position", F.to_json("_e").alias("element"))


def term_key_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each term element with its key fields lifted beside it."""
    return periods.key_documents(periods.feed_rows(_feed(spark, root)))


def term_shred(spark: SparkSession, root: str) -> DataFrame:
    """Each term element shredded into typed term columns."""
    return periods.shred(periods.feed_rows(_feed(spark, root)))


def _snapshot_rows(feed: DataFrame) -> DataFrame:
    """Envelope rows of the chosen response only (the other bodies are not exploded)."""
    chosen = periods.latest_usable(feed)
    return periods.feed_rows(feed.join(chosen, "response_id", "left_semi"))


def _snapshot_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows of the chosen snapshot, checkpointed: anchors, neighbours and the
    active-term choice all read them."""
    session.checkpoint_root(spark)
    return periods.loaded(periods.shred(_snapshot_rows(_feed(spark, root)))).checkpoint(eager=True)


def term_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every NOT NULL, length and key violation in the chosen term snapshot."""
    shredded = periods.shred(_snapshot_rows(_feed(spark, root)))
    return periods.violations(shredded).drop("response_id")


def term_snapshot_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The loaded rows of the latest usable snapshot, written whole to a fresh table."""
    path = session.new_run_dir(spark, "term_current")
    sinks.write_table(_snapshot_loaded(spark, root), path)
    return spark.read.parquet(path).select("response_id", "position", *periods.TERM_COLUMNS)


def current_term_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Each career's current term in the loaded snapshot."""
    return periods.anchors(_snapshot_loaded(spark, root)).drop("response_id")


def term_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Terms one and two places before and after each career's current term."""
    rows = _snapshot_loaded(spark, root)
    return periods.neighbors(rows, periods.anchors(rows)).drop("response_id")


def active_term_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each career's active terms in the loaded snapshot."""
    return periods.active_selection(_snapshot_loaded(spark, root)).drop("response_id")


def refresh_terms(spark: SparkSession, root: str, out: str) -> dict:
    """Nightly term job writing raw snapshot, current table, quarantine and active terms.

    When no usable response exists nothing is written. Every table gets a new
    version; in the active-terms table (`out`/curated) only careers with an
    anchor are replaced and the others keep their rows.
    """
    feed = _feed(spark, root)
    if not periods.latest_usable(feed).take(1):
        return {}
    rows = _snapshot_rows(feed)
    paths = {"raw": sinks.publish(periods.key_documents(rows), f"{out}/raw")}
    shredded = periods.shred(rows)
    paths["quarantine"] = sinks.publish(periods.violations(shredded), f"{out}/quarantine")
    paths["current"] = sinks.publish(periods.loaded(shredded), f"{out}/current")
    active = periods.active_selection(spark.read.parquet(paths["current"])).drop("response_id")
    previous = sinks.newest_version(spark, f"{out}/curated")
    if previous is not None:
        kept = spark.read.parquet(sinks.version_path(f"{out}/curated", previous))
        active = active.unionByName(kept.join(active.select("acad_career").distinct(), "acad_career", "left_anti"))
    paths["curated"] = sinks.publish(active, f"{out}/curated")
    return paths


def term_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Nightly term job; returns the active-term rows of careers anchored in the snapshot."""
    paths = refresh_terms(spark, root, session.new_run_dir(spark, "term_refresh"))
    cols = ["service", *periods.TERM_COLUMNS]
    if not paths:
        return spark.createDataFrame([], _active_schema(spark, root)).select(*cols)
    anchored = periods.anchors(spark.read.parquet(paths["current"])).select("acad_career")
    return spark.read.parquet(paths["curated"]).join(anchored, "acad_career", "left_semi").select(*cols)


def _active_schema(spark: SparkSession, root: str):
    return periods.active_selection(_snapshot_loaded(spark, root)).drop("response_id").schema


def latest_active(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Active terms of every career that some response anchors, from the latest one that does.

    With columns `by` of the feed, this holds for the responses of each of their values.
    """
    session.checkpoint_root(feed.sparkSession)
    usable = periods.usable_responses(feed).select("response_id", "fetched_at", *by)
    rows = periods.feed_rows(feed.join(usable.select("response_id"), "response_id", "left_semi"))
    loaded = periods.loaded(periods.shred(rows)).checkpoint(eager=True)
    selection = periods.active_selection(loaded)
    anchored = selection.select("response_id", "acad_career").distinct().join(usable, "response_id")
    last = anchored.groupBy(*by, "acad_career").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return selection.join(last, ["acad_career", "response_id"]).drop("response_id")


def active_terms_scope_replace(spark: SparkSession, root: str) -> DataFrame:
    """Active-terms table after every usable snapshot in order: a career's slice is
    replaced by its latest snapshot that anchors it; other careers keep theirs."""
    path = session.new_run_dir(spark, "active_terms")
    sinks.write_table(latest_active(_feed(spark, root)), path)
    return spark.read.parquet(path).select("service", *periods.TERM_COLUMNS)
