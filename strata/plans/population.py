"""Front half of the person job: ID sources, term lookups, routing and request batches.

Every function taking (spark, root) reads the landed tables under `root`
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.operators import batching, lookups, population
from strata.sources import envelopes
from strata.sources.tables import read_table

# Request document constants of the person feed: the objects asked for and the response format.
FEED_OBJECTS = ["student", "affiliate", "faculty", "employee"]
FEED_FORMAT = "ndjson"
TERMS_THRESHOLD = 600
IDS_BATCH_SIZE = 100


def _inputs(spark: SparkSession, root: str):
    session.prepare(spark)
    return read_table(spark, root, "id_responses"), read_table(spark, root, "id_sources")


def student_source_ids(spark: SparkSession, root: str) -> DataFrame:
    """Person IDs of student-records source responses."""
    responses, sources = _inputs(spark, root)
    return envelopes.student_ids(population.responses_of_kind(responses, sources, "student_records")).distinct()


def hr_active_ids(spark: SparkSession, root: str) -> DataFrame:
    """Active employee IDs of HR source responses."""
    responses, sources = _inputs(spark, root)
    return envelopes.hr_active_ids(population.responses_of_kind(responses, sources, "hr")).distinct()


def directory_ids(spark: SparkSession, root: str) -> DataFrame:
    """Person IDs of directory source responses (an object or a list of objects)."""
    responses, sources = _inputs(spark, root)
    return envelopes.directory_ids(population.responses_of_kind(responses, sources, "directory")).distinct()


def population_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every ID of each run's population with the roles its sources give it."""
    return population.roles(*_inputs(spark, root))


def population_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct IDs of each run's population across all sources."""
    return population_roles(spark, root).select("run_id", "id").distinct()


def population_overlap(spark: SparkSession, root: str) -> DataFrame:
    """IDs that are both student and faculty in a run."""
    flags = population.role_flags(population_roles(spark, root))
    return flags.filter(F.col("student") & F.col("faculty")).select("run_id", "id")


def population_remainder(spark: SparkSession, root: str) -> DataFrame:
    """IDs that are neither student nor faculty, and so need no term lookup."""
    flags = population.role_flags(population_roles(spark, root))
    return flags.filter(~F.col("student") & ~F.col("faculty")).select("run_id", "id")


def population_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, distinct totals of the population by role."""
    return population.summary(population.role_flags(population_roles(spark, root)))


def approx_population_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, sketch-based population totals by role (no shuffle of IDs)."""
    return population.approx_summary(population_roles(spark, root))


def source_gate(spark: SparkSession, root: str) -> DataFrame:
    """Sources that failed or gave no IDs, per run; any row cancels that run."""
    return population.gate(*_inputs(spark, root))


# ------------------------------------------------------------------ lookups

def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each per-person term lookup resolved across its retries to one outcome."""
    return lookups.outcomes(read_table(spark, root, "term_lookups"))


def lookup_retry_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many lookups needed retries, and how many gave up, per run and role."""
    return lookups.retry_profile(lookup_outcomes(spark, root))


def lookup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and role: lookups made, with terms, empty and failed."""
    return lookups.summary(lookup_outcomes(spark, root))


def normalized_lookup_terms(spark: SparkSession, root: str) -> DataFrame:
    """Term entries of successful lookups as a feed request carries them."""
    session.prepare(spark)
    return lookups.normalized_terms(lookup_outcomes(spark, root))


def person_detail_gather(spark: SparkSession, root: str) -> DataFrame:
    """Each person's student and faculty term entries gathered into one row."""
    return lookups.gather(population_union(spark, root), normalized_lookup_terms(spark, root))


def person_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route each person to a term-carrying or an ID-only request, with its weight."""
    return lookups.route(person_detail_gather(spark, root))


# ------------------------------------------------------------------ batches

def fixed_batches(spark: SparkSession, root: str, size: int = IDS_BATCH_SIZE) -> DataFrame:
    """Each run's ID-only persons cut into consecutive batches of `size` in ID order."""
    ids = person_routing(spark, root).filter(F.col("route") == "ids_only").select("run_id", "buid")
    return batching.fixed_batches(ids, ["run_id"], ["buid"], size).select("run_id", "buid", "batch_no")


def even_batches(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Each run's ID-only persons split into min(n, m) nearly equal chunks in ID order."""
    ids = person_routing(spark, root).filter(F.col("route") == "ids_only").select("run_id", "buid")
    return batching.even_chunks(ids, ["run_id"], ["buid"], n).select("run_id", "buid", "chunk_no")


def _terms_routed(spark: SparkSession, root: str) -> DataFrame:
    return person_routing(spark, root).filter(F.col("route") == "terms").select("run_id", "buid", "weight")


def threshold_batches(spark: SparkSession, root: str, threshold: int = TERMS_THRESHOLD) -> DataFrame:
    """Term-carrying persons packed in ID order; a batch closes once its weight reaches `threshold`."""
    out = batching.pack_batches(_terms_routed(spark, root), "run_id", ["buid"], "weight", "threshold", threshold)
    return out.select("run_id", "buid", "batch_no", "weight")


def weight_capped_batches(spark: SparkSession, root: str, cap: int = TERMS_THRESHOLD) -> DataFrame:
    """Term-carrying persons packed greedily in ID order, no batch weighing more than `cap`."""
    out = batching.pack_batches(_terms_routed(spark, root), "run_id", ["buid"], "weight", "cap", cap)
    return out.select("run_id", "buid", "batch_no", "weight")


def request_batches(routed: DataFrame, threshold: int = TERMS_THRESHOLD, size: int = IDS_BATCH_SIZE) -> DataFrame:
    """(run_id, route, batch_no, buid): the batch that asks for each routed person."""
    terms = routed.filter(F.col("route") == "terms").select("run_id", "buid", "weight")
    ids = routed.filter(F.col("route") == "ids_only").select("run_id", "buid")
    packed = batching.pack_batches(terms, "run_id", ["buid"], "weight", "threshold", threshold)
    cut = batching.fixed_batches(ids, ["run_id"], ["buid"], size)
    return packed.select("run_id", F.lit("terms").alias("route"), "batch_no", "buid").unionByName(
        cut.select("run_id", F.lit("ids_only").alias("route"), "batch_no", "buid"))


def person_request_payloads(spark: SparkSession, root: str, threshold: int = TERMS_THRESHOLD,
                            size: int = IDS_BATCH_SIZE) -> DataFrame:
    """Request document of every person feed batch of every run the source gate lets through."""
    cancelled = source_gate(spark, root).select("run_id").distinct()
    session.checkpoint_root(spark)
    # Routing feeds both batch kinds; materialise it once (one narrow row per person and run).
    routed = person_routing(spark, root).join(cancelled, "run_id", "left_anti").checkpoint(eager=True)
    return request_documents(request_batches(routed, threshold, size), normalized_lookup_terms(spark, root))


def request_documents(batches: DataFrame, terms: DataFrame) -> DataFrame:
    """Request document of each batch (see `request_batches`), with the term entries of its persons."""
    terms_b = batches.filter(F.col("route") == "terms").select("run_id", "buid", "batch_no")
    ids_b = batches.filter(F.col("route") == "ids_only").select("run_id", "buid", "batch_no")
    objects = F.array(*[F.lit(o) for o in FEED_OBJECTS])
    entries = terms.join(terms_b, ["run_id", "buid"])
    per_terms = entries.groupBy("run_id", "batch_no").agg(
        F.sort_array(F.collect_list(F.when(F.col("role") == "student", F.struct(
            "buid", "position", F.struct(F.col("buid_value").alias("buid"), "acad_career", "strm").alias("e")))))
        .alias("_s"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "faculty", F.struct(
            "buid", "position", F.struct(F.col("buid_value").alias("emplid"), "strm").alias("e")))))
        .alias("_f"),
    )
    n_ids = terms_b.groupBy("run_id", "batch_no").agg(F.count(F.lit(1)).cast("int").alias("ids"))
    s_list = F.transform("_s", lambda x: x["e"])
    f_list = F.transform("_f", lambda x: x["e"])
    t = F.size("_s") + F.size("_f")
    terms_doc = F.struct(
        objects.alias("objects"),
        F.struct(F.lit(FEED_FORMAT).alias("response_format"), (t + 1).alias("batch_size")).alias("options"),
        F.when(F.size("_s") > 0, F.struct(s_list.alias("uid_car_term"))).alias("student"),
        F.when(F.size("_f") > 0, F.struct(f_list.alias("emplid_term"))).alias("faculty"),
    )
    # Entry fields keep explicit JSON nulls; an empty student or faculty
    # section is left out of the document altogether.
    keep_nulls = {"ignoreNullFields": "false"}
    payload = F.to_json(terms_doc, keep_nulls)
    for section in ("student", "faculty"):
        payload = F.replace(payload, F.lit(f',"{section}":null'), F.lit(""))
    terms_rows = n_ids.join(per_terms, ["run_id", "batch_no"], "left").select(
        "run_id", F.lit("terms").alias("route"), "batch_no", "ids", payload.alias("payload"))

    per_ids = ids_b.groupBy("run_id", "batch_no").agg(F.sort_array(F.collect_list("buid")).alias("_b"))
    ids_doc = F.struct(F.col("_b").alias("buids"), objects.alias("objects"),
                       F.struct(F.lit(FEED_FORMAT).alias("response_format")).alias("options"))
    ids_rows = per_ids.select("run_id", F.lit("ids_only").alias("route"), "batch_no",
                              F.size("_b").cast("int").alias("ids"), F.to_json(ids_doc).alias("payload"))
    return terms_rows.unionByName(ids_rows)
