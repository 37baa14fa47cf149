"""Term snapshots: shredding, validation and the choice of active terms.

All operators work on many snapshots at once: every computation is keyed by
(response_id, acad_career), so one pass serves both "the latest snapshot"
and "replay every snapshot in order".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources import envelopes as env

# Shredded text columns and the feed field each comes from.
TERM_FIELDS = [
    ("acad_career", "ACAD_CAREER"), ("strm", "STRM"), ("descr", "DESCR"),
    ("term_begin_dt", "TERM_BEGIN_DT"), ("term_end_dt", "TERM_END_DT"), ("current_ind", "CURRENT_IND"),
    ("bu_cur_future_term", "BU_CUR_FUTURE_TERM"), ("bu_future_term_1", "BU_FUTURE_TERM_1"),
    ("bu_past_term_1", "BU_PAST_TERM_1"), ("old_term", "OLD_TERM"), ("acad_year", "ACAD_YEAR"),
]
ROWNUMBER_FIELD = "attr:rownumber"
TERM_COLUMNS = [c for c, _ in TERM_FIELDS] + ["rownumber"]

# Term table constraints: NOT NULL columns and maximum lengths in characters.
NOT_NULL = ["acad_career", "strm", "rownumber"]
MAX_LENGTH = {
    "acad_career": 4, "strm": 4, "descr": 20, "term_begin_dt": 8, "term_end_dt": 8,
    "current_ind": 1, "bu_cur_future_term": 1, "bu_future_term_1": 4, "bu_past_term_1": 4,
    "old_term": 5, "acad_year": 4,
}
TERM_KEY = ["acad_career", "strm", "rownumber"]
ACTIVE_SERVICE = "active_terms"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def feed_rows(term_feed: DataFrame) -> DataFrame:
    """(response_id, fetched_at, http_status, position, element variant) of every envelope row."""
    parsed = term_feed.withColumn("_v", env.parse("body"))
    rows = env.explode_rows(parsed, env.envelope_rows(F.col("_v")), "position", "_e")
    return rows.select("response_id", "fetched_at", "http_status", "position", "_e")


def usable_responses(term_feed: DataFrame) -> DataFrame:
    """Responses with status 200 whose body holds a data array (or data.query.rows)."""
    v = env.parse("body")
    return term_feed.filter((F.col("http_status") == 200) & env.envelope_rows(v).isNotNull())


def latest_usable(term_feed: DataFrame) -> DataFrame:
    """The usable response with the latest fetched_at, ties to the higher response_id (0 or 1 row)."""
    u = usable_responses(term_feed).select("response_id", "fetched_at")
    pick = u.agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    return pick.filter(F.col("response_id").isNotNull())


def _rownumber(e):
    x = env.get(e, f'$["{ROWNUMBER_FIELD}"]')
    k = env.kind(x)
    s = env.get(x, "$", "string")
    return (
        F.when(k.isin(*_INTEGER_KINDS), env.get(x, "$", "int"))
        .when((k == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("int"))
    )


def shred(rows: DataFrame) -> DataFrame:
    """Typed term columns of each element: strings kept exactly, missing or null -> null."""
    e = F.col("_e")
    cols = [env.text_at(e, f"$.{field}").alias(name) for name, field in TERM_FIELDS]
    return rows.select("response_id", "position", *cols, _rownumber(e).alias("rownumber"))


def key_documents(rows: DataFrame) -> DataFrame:
    """Key fields (text, or '' when not a string) beside the whole element as JSON."""
    e = F.col("_e")
    return rows.select(
        "response_id", "position",
        F.coalesce(env.string_at(e, "$.ACAD_CAREER"), F.lit("")).alias("acad_career"),
        F.coalesce(env.string_at(e, "$.STRM"), F.lit("")).alias("strm"),
        F.to_json(e).alias("term_data"),
    )


def violations(shredded: DataFrame) -> DataFrame:
    """(response_id, position, reason, acad_career, strm, rownumber) for each broken constraint."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in NOT_NULL]
    checks += [F.when(F.char_length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTH.items()]
    key_ok = F.col("acad_career").isNotNull() & F.col("strm").isNotNull() & F.col("rownumber").isNotNull()
    dup = F.count(F.lit(1)).over(Window.partitionBy("response_id", *TERM_KEY))
    checks.append(F.when(key_ok & (F.col("_dup") > 1), F.lit("duplicate_key")))
    out = shredded.withColumn("_dup", dup).select("response_id", "position", "acad_career", "strm", "rownumber",
                          F.explode(F.array(*checks)).alias("reason"))
    return out.filter(F.col("reason").isNotNull()).select(
        "response_id", "position", "reason", "acad_career", "strm", "rownumber")


def loaded(shredded: DataFrame) -> DataFrame:
    """Shredded rows without any constraint violation."""
    bad = violations(shredded).select("response_id", "position").distinct()
    return shredded.join(bad, ["response_id", "position"], "left_anti")


def anchors(rows: DataFrame) -> DataFrame:
    """Per (response_id, acad_career): the current term (current_ind 'Y') with the lowest rownumber."""
    cur = rows.filter(F.col("current_ind") == "Y")
    pick = F.min_by(F.struct("strm", "rownumber", "descr"), F.struct("rownumber", "position"))
    return cur.groupBy("response_id", "acad_career").agg(pick.alias("_a")).select(
        "response_id", "acad_career", F.col("_a.strm").alias("strm"),
        F.col("_a.rownumber").alias("rownumber"), F.col("_a.descr").alias("descr"))


def complete(df: DataFrame):
    """True when all twelve shredded columns are non-null."""
    c = F.lit(True)
    for name in TERM_COLUMNS:
        c = c & F.col(name).isNotNull()
    return c


def neighbors(rows: DataFrame, anchor: DataFrame, offsets=(-2, -1, 1, 2)) -> DataFrame:
    """Rows whose rownumber is exactly the anchor's plus an offset (an equi-join; gaps are not skipped)."""
    a = anchor.select("response_id", "acad_career", F.col("rownumber").alias("_r"),
                      F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"))
    a = a.withColumn("rownumber", F.col("_r") + F.col("offset"))
    return a.join(rows, ["response_id", "acad_career", "rownumber"]).select(
        "response_id", "acad_career", F.col("offset").cast("int").alias("offset"), "strm", "rownumber",
        "descr", complete(rows).alias("complete"))


def _summer(descr):
    return F.lower(descr).contains("summer")


def active_selection(rows: DataFrame) -> DataFrame:
    """Active terms per (response_id, career) with an anchor: service plus term columns.

    Choose the anchor, its complete neighbours at -1 and +1, and unless the
    anchor is a summer term (or has no descr) a fourth: -2 when -1 is a
    complete summer term, else +2 when +1 exists. The fourth must be complete.
    Every loaded row of the career with a chosen strm is returned.
    """
    anchor = anchors(rows)
    nb = neighbors(rows, anchor)
    ok = F.col("complete")
    flags = nb.groupBy("response_id", "acad_career").agg(
        F.bool_or((F.col("offset") == -1) & ok & _summer(F.col("descr"))).alias("m1_summer"),
        F.bool_or(F.col("offset") == 1).alias("p1_exists"),
    )
    a = anchor.join(flags, ["response_id", "acad_career"], "left")
    stop = F.col("descr").isNull() | _summer(F.col("descr"))
    fourth = (
        F.when(stop, F.lit(None))
        .when(F.coalesce("m1_summer", F.lit(False)), F.lit(-2))
        .when(F.coalesce("p1_exists", F.lit(False)), F.lit(2))
    )
    a = a.select("response_id", "acad_career", F.col("strm").alias("_anchor_strm"), fourth.alias("_fourth"))
    picked = nb.join(a, ["response_id", "acad_career"]).filter(
        ok & (F.col("offset").isin(-1, 1) | (F.col("offset") == F.col("_fourth")))
    ).select("response_id", "acad_career", "strm")
    chosen = picked.unionByName(
        a.select("response_id", "acad_career", F.col("_anchor_strm").alias("strm"))).distinct()
    return rows.join(chosen, ["response_id", "acad_career", "strm"], "left_semi").select(
        "response_id", F.lit(ACTIVE_SERVICE).alias("service"), *TERM_COLUMNS)
