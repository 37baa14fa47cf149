"""The ID population of each run: who the person feed must be asked about.

IDs come from configured sources of three kinds; each gets a role from its
source. All of it is set algebra on (run_id, id) pairs, written as
aggregations so that partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources import envelopes


def responses_of_kind(responses: DataFrame, sources: DataFrame, kind: str) -> DataFrame:
    """Successful responses of sources of one kind."""
    names = sources.filter(F.col("kind") == kind).select("source")
    return responses.filter(F.col("http_status") == 200).join(names, "source", "left_semi")


def extracted_ids(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct (run_id, source, id) over all three source kinds: one scan, one parse per body."""
    kinds = sources.select("source", "kind")
    ok = responses.filter(F.col("http_status") == 200).join(kinds, "source")
    ids = ok.select("run_id", "source",
                    F.explode(envelopes.ids_by_kind(envelopes.parse("body"), F.col("kind"))).alias("id"))
    return ids.filter(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def source_roles(sources: DataFrame) -> DataFrame:
    """(source, role): student records -> student; directory asking for faculty -> faculty; else other."""
    role = (
        F.when(F.col("kind") == "student_records", "student")
        .when((F.col("kind") == "directory") & F.col("request").contains("faculty"), "faculty")
        .otherwise("other")
    )
    return sources.select("source", role.alias("role"))


def roles(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct (run_id, id, role)."""
    ids = extracted_ids(responses, sources)
    return ids.join(source_roles(sources), "source").select("run_id", "id", "role").distinct()


def role_flags(tagged: DataFrame) -> DataFrame:
    """(run_id, id, student, faculty): one row per ID with its role flags."""
    return tagged.groupBy("run_id", "id").agg(
        F.bool_or(F.col("role") == "student").alias("student"),
        F.bool_or(F.col("role") == "faculty").alias("faculty"),
    )


def _count_if(cond):
    return F.count_if(cond).cast("long")


def summary(flags: DataFrame) -> DataFrame:
    """Per run: distinct totals by role from per-ID role flags."""
    c = _count_if
    return flags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        c(F.col("student")).alias("students"),
        c(F.col("faculty")).alias("faculty"),
        c(F.col("student") & F.col("faculty")).alias("both"),
        c(~F.col("student") & ~F.col("faculty")).alias("other_only"),
    )


def approx_summary(tagged: DataFrame, lg_nominal_entries: int = 16) -> DataFrame:
    """Sketch-based per-run totals: one Theta sketch per run and role, no shuffle of IDs.

    Theta sketches merge across partitions (partial aggregation) and support
    set operations: both = |students AND faculty|, other_only = |all NOT
    (students OR faculty)|. A sketch is exact up to 2^lg_nominal_entries
    distinct IDs and has a relative standard error of about
    1/sqrt(2^lg_nominal_entries) beyond.
    """
    def sketch(col):
        return F.theta_sketch_agg(col, lg_nominal_entries)

    def est(col):
        return F.theta_sketch_estimate(col).cast("long")

    sk = tagged.groupBy("run_id").agg(
        sketch("id").alias("_all"),
        sketch(F.when(F.col("role") == "student", F.col("id"))).alias("_s"),
        sketch(F.when(F.col("role") == "faculty", F.col("id"))).alias("_f"),
    )
    return sk.select(
        "run_id", est("_all").alias("total"), est("_s").alias("students"), est("_f").alias("faculty"),
        est(F.theta_intersection("_s", "_f")).alias("both"),
        est(F.theta_difference("_all", F.theta_union("_s", "_f"))).alias("other_only"),
    )


def gate(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """(run_id, source, reason) for every enabled source that failed or gave no ID in a run.

    Each run's list of sources that answered is compared with the enabled
    ones, which are gathered once into one row and joined to every run.
    """
    enabled = sources.filter(F.col("enabled")).agg(F.collect_set("source").alias("sources")).withColumn("_one", F.lit(1))
    runs = responses.select("run_id").distinct().withColumn("_one", F.lit(1))
    expected = runs.join(F.broadcast(enabled), "_one").select("run_id", F.explode("sources").alias("source"))
    status = responses.groupBy("run_id", "source").agg(
        F.bool_or(F.col("http_status") != 200).alias("bad"))
    got = extracted_ids(responses, sources).groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("ids"))
    reason = (
        F.when(F.col("bad").isNull() | F.col("bad"), "failed")
        .when(F.col("ids").isNull(), "empty")
    )
    return (
        expected.join(status, ["run_id", "source"], "left").join(got, ["run_id", "source"], "left")
        .select("run_id", "source", reason.alias("reason")).filter(F.col("reason").isNotNull())
    )
