"""Streaming layer maintenance: history, current and per-service tables per micro-batch.

Each micro-batch (foreachBatch) is one load of the stored layers, numbered by
its batch id. Restarting from the checkpoint replays at most the last
unfinished batch, which rebuilds exactly the same outputs. A load reads its rows
several times, so they are written to the checkpoint folder once parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.operators import courses
from strata.plans import courses as course_plan
from strata.plans import person as person_plan
from strata.plans import terms
from strata.sources.tables import read_table
from strata.streaming.changes import course_stream_accepted, person_stream_records, table_stream


def run_person_layers(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    """Run the person layer stream to completion (available data) writing under `out`."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    layers = person_plan.stored_layers(spark, root, out)
    recs = person_stream_records(spark, table_stream(spark, root, "person_lines", max_files),
                                 read_table(spark, root, "feed_requests"))
    incoming = person_plan.layer_rows(recs)
    q = (incoming.writeStream.foreachBatch(lambda df, bid: layers.load(df.checkpoint(), bid))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return layers


def person_layers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming person job; returns the final current table."""
    layers = run_person_layers(spark, root, session.new_run_dir(spark, "person_layers"))
    return layers.final("current").select("bu_uid", "person_data", "modified_date")


def run_course_layers(spark: SparkSession, root: str, out: str, max_files: int | None = None):
    """Run the course layer stream to completion (available data) writing under `out`."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    layers = course_plan.stored_layers(spark, root, out)
    active = terms.active_term_selection(spark, root).select("strm")
    incoming = course_stream_accepted(table_stream(spark, root, "course_pages", max_files), active)
    q = (incoming.writeStream.foreachBatch(lambda df, bid: layers.load(df.checkpoint(), bid))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return layers


def course_layers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming course job; returns the final current course table."""
    layers = run_course_layers(spark, root, session.new_run_dir(spark, "course_layers"))
    return layers.final("current").select(*courses.COURSE_KEY, "course_data", "modified_date")
