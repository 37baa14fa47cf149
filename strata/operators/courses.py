"""Course catalogue responses: flattening, key typing and restriction to active terms.

Flattening is pure variant algebra on the JVM: each page body is parsed
once, term groups and their courses are exploded with their positions, and
each course object gets its group's termDetails through map functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.sizing import broadcast_if_small
from strata.sources import envelopes as env

COURSE_KEY = ["academic_career", "term_code", "course_id", "session_code"]
ARRIVAL_ORDER = ["fetched_at", "page_id", "group_pos", "course_pos"]
SESSION_CODE_MAX = 3
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def restrict_to_active(pages: DataFrame, active_strms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Successful pages whose term_code is an active term (semi-join on a size-checked term list).

    `by` names columns of both tables for whose values other terms are active.
    """
    active = active_strms.select(*by, F.col("strm").alias("term_code")).distinct()
    if not pages.isStreaming:
        active = broadcast_if_small(active)
    return pages.filter(F.col("http_status") == 200).join(active, [*by, "term_code"], "left_semi")


def flatten(pages: DataFrame) -> DataFrame:
    """(page_id, run_id, fetched_at, group_pos, course_pos, course_data) per course object.

    The course's own termDetails is replaced by its group's ({} when the group has none).
    """
    v = env.parse("body")
    groups = pages.filter(F.col("http_status") == 200).select(
        "page_id", "run_id", "fetched_at", F.posexplode(env.get(v, "$", "array<variant>")).alias("_gp", "_g"))
    groups = groups.filter(env.is_object(F.col("_g")))
    td = env.get(F.col("_g"), "$.termDetails")
    td = F.when(td.isNull(), F.expr("parse_json('{}')")).otherwise(td)
    courses = groups.select(
        "page_id", "run_id", "fetched_at", (F.col("_gp") + 1).cast("int").alias("group_pos"),
        td.alias("_td"),
        F.posexplode(env.get(F.col("_g"), "$.courses", "array<variant>")).alias("_cp", "_c"),
    )
    course_map = env.get(F.col("_c"), "$", "map<string,variant>")
    doc = F.map_concat(
        F.map_filter(course_map, lambda k, _: k != "termDetails"),
        F.create_map(F.lit("termDetails"), F.col("_td")),
    )
    return courses.filter(course_map.isNotNull()).select(
        "page_id", "run_id", "fetched_at", "group_pos", (F.col("_cp") + 1).cast("int").alias("course_pos"),
        F.to_json(doc).alias("course_data"),
    )


def _int_key(v, path):
    x = env.get(v, path)
    k = env.kind(x)
    s = env.get(x, "$", "string")
    as_int = F.when(k.isin(*_INTEGER_KINDS), env.get(x, "$", "int")) \
        .when((k == "STRING") & s.rlike(_INT_TEXT), F.trim(s).try_cast("int"))
    return as_int


def key_cast(flat: DataFrame) -> DataFrame:
    """Course keys typed from the document; reject_reason names the first key that fails."""
    v = env.parse("course_data")
    d = flat.withColumn("_v", v)
    text = {
        "academic_career": F.coalesce(env.text_at(F.col("_v"), "$.termDetails.academicCareer"), F.lit("")),
        "session_code": F.coalesce(env.text_at(F.col("_v"), "$.v2.sessionCode"), F.lit("")),
    }
    term_code = _int_key(F.col("_v"), "$.termDetails.term.code")
    course_id = _int_key(F.col("_v"), "$.v2.courseId")
    reason = (
        F.when(term_code.isNull(), "term_code")
        .when(course_id.isNull(), "course_id")
        .when(F.char_length(text["session_code"]) > SESSION_CODE_MAX, "session_code")
    )
    d = d.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return d.select(
        *[c for c in flat.columns],
        text["academic_career"].alias("academic_career"),
        F.when(ok, term_code).alias("term_code"),
        F.when(ok, course_id).alias("course_id"),
        text["session_code"].alias("session_code"),
        "reject_reason",
    )
