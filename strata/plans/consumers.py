"""What consumers of person copies need beside the copies: what a load changed, and new policies applied to everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.functions import udfs
from strata.functions.documents import path_tree
from strata.operators import curation
from strata.plans import person
from strata.sinks.layers import Layers
from strata.sources.tables import read_table

POLICIES = "policies"
_POLICY = "service string, paths array<string>"


def copy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How per-service copies differ: (service, bu_uid, change, person_data).

    change is 'added', 'removed' or 'changed'; person_data is the later copy,
    null when removed. Most copies come back letter by letter, so only those
    that don't are parsed to see whether they are equivalent.
    """
    old = before.select("service", "bu_uid", F.col("person_data").alias("_old"))
    both = after.select("service", "bu_uid", "person_data").join(old, ["service", "bu_uid"], "full_outer")
    differing = both.filter(~F.col("_old").eqNullSafe(F.col("person_data")))
    differing = differing.repartition(session.python_partitions(before.sparkSession), "service", "bu_uid")
    prints = differing.withColumns({"_was": udfs.fingerprint_json(F.col("_old")), "_is": udfs.fingerprint_json(F.col("person_data"))})
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed").when(F.col("_was") != F.col("_is"), "changed")
    return prints.select("service", "bu_uid", change.alias("change"), "person_data").filter(F.col("change").isNotNull())


def service_change_feed(spark: SparkSession, root: str, run: int = person.DEFAULT_RUN) -> DataFrame:
    """Which person copies one run's load added, changed or removed, for each consumer.

    The stored tables before and after the load are compared, and of those
    only the buckets that the load has written.
    """
    layers = person.stored_layers(spark, root, session.new_run_dir(spark, "change_feed"))
    rows = person.layer_rows(person._records(spark, root))
    layers.load(rows.filter(F.col("run_id") < run), 0)
    before = layers.commits.state()
    layers.load(rows.filter(F.col("run_id") == run), 1, skip_late=False)
    return copy_changes(*layers.differing("curated", before, layers.commits.state()))


def edited_policies(policies: DataFrame, edits: DataFrame) -> DataFrame:
    """Policies (service, paths) after edits (edit_id, edited_at, service, paths); the last edit of a service counts."""
    latest = Window.partitionBy("service").orderBy(F.desc("edited_at"), F.desc("edit_id"))
    last = edits.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").select("service", "paths")
    return policies.select("service", "paths").join(last, "service", "left_anti").unionByName(last)


def backfill_policies(layers: Layers, edits: DataFrame) -> list[str]:
    """Apply policy edits to the stored policies and to the copies of every current person; returns the services curated again.

    Services whose allowed paths stay the same keep their copies, and if that
    is all of them nothing is written. History and current state stay as they
    are.
    """
    spark, commits = layers.spark, layers.commits
    state = commits.state()
    before = commits.read(state, POLICIES, _POLICY)
    after = edited_policies(before, edits).persist()
    old, new = ({r["service"]: [p for p in r["paths"] or []] for r in table.collect()} for table in (before, after))
    services = sorted(s for s in new if path_tree(new[s]) != path_tree(old.get(s, [])))
    if services:
        own = F.col("service").isin(services)
        fresh = person.curate_persons(layers.final("current"), [(s, new[s]) for s in services]).filter(own)
        copies = layers.final("curated").filter(~own).unionByName(fresh)
        changed = commits.replace(state, layers.names["curated"], copies, layers.keys, range(state["buckets"]))
        commits.commit(layers.next_load(), commits.replace(changed, POLICIES, after, [], [0]))
    after.unpersist()
    return services


def stored_with_policies(spark: SparkSession, root: str, out: str) -> Layers:
    """The person tables of everything landed, with the policies that made their copies stored beside them."""
    layers = person.stored_layers(spark, root, out)
    layers.load(person.layer_rows(person._records(spark, root)), 0)
    policies = spark.createDataFrame(curation.load_policies(read_table(spark, root, "service_policies"), "person"), _POLICY)
    layers.commits.commit(0, layers.commits.replace(layers.commits.state(), POLICIES, policies, [], [0]))
    return layers


def person_policy_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Apply the landed policy edits to the stored copies of every current person; returns the per-service table."""
    layers = stored_with_policies(spark, root, session.new_run_dir(spark, "policy_backfill"))
    backfill_policies(layers, read_table(spark, root, "policy_edits").filter(F.col("entity") == "person"))
    return layers.final("curated").select("service", "bu_uid", "person_data", "modified_date")
