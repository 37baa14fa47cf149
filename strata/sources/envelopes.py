"""Unpacking JSON response bodies with Spark's variant functions (JVM side).

Feed responses wrap their rows in an envelope: `{"data": [...]}`, or the
legacy `{"data": {"query": {"rows": [...]}}}`. ID sources answer in three
shapes, one per kind. Everything here is built-in expressions: bodies are
parsed once with `try_parse_json` (invalid JSON gives null, repeated keys
keep their last value) and exploded with `posexplode`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(col: str) -> Column:
    """Variant of a JSON text column; null when the text is not valid JSON."""
    return F.expr(f"try_parse_json({col})")


def get(v: Column, path: str, type_: str | None = None) -> Column:
    """Variant value at a JSON path, or its cast to `type_` (null when the cast fails)."""
    if type_ is None:
        return F.call_function("variant_get", v, F.lit(path))
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_))


def kind(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID, ..."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    """True when a variant is a JSON object."""
    return get(v, "$", "map<string,variant>").isNotNull()


def string_at(v: Column, path: str) -> Column:
    """The value at `path` when it is a JSON string, else null."""
    x = get(v, path)
    return F.when(kind(x) == "STRING", get(x, "$", "string"))


def text_at(v: Column, path: str) -> Column:
    """The value at `path` as text (numbers in their JSON spelling); null when missing or null."""
    return get(v, path, "string")


def envelope_rows(v: Column) -> Column:
    """array<variant> of the envelope's rows: `data` when an array, else `data.query.rows`."""
    return F.coalesce(get(v, "$.data", "array<variant>"), get(v, "$.data.query.rows", "array<variant>"))


def explode_rows(df: DataFrame, rows: Column, pos: str = "position", value: str = "element") -> DataFrame:
    """One row per array element, with its 1-based position."""
    return df.select("*", F.posexplode(rows).alias("_pos", value)).withColumn(pos, (F.col("_pos") + 1).cast("int")).drop("_pos")


def non_empty_ids(df: DataFrame, id_col: Column) -> DataFrame:
    """Rows whose `id` (from `id_col`) is a non-empty string."""
    return df.withColumn("id", id_col).filter(F.col("id").isNotNull() & (F.col("id") != ""))


def student_ids(responses: DataFrame) -> DataFrame:
    """(run_id, source, id): CAMPUS_ID strings of each envelope row."""
    rows = explode_rows(responses.withColumn("_v", parse("body")), envelope_rows(F.col("_v")))
    return non_empty_ids(rows, string_at(F.col("element"), "$.CAMPUS_ID")).select("run_id", "source", "id")


# The employment status an HR row must carry exactly to count as active.
HR_ACTIVE_STATUS = "3 - Active"


def hr_active_ids(responses: DataFrame, status: str = HR_ACTIVE_STATUS) -> DataFrame:
    """(run_id, source, id): BUID of each ET_EMP_LIST row whose EMP_STATUS equals `status`."""
    rows = explode_rows(responses.withColumn("_v", parse("body")),
                        get(F.col("_v"), "$.ET_EMP_LIST", "array<variant>"))
    rows = rows.filter(string_at(F.col("element"), "$.EMP_STATUS") == status)
    return non_empty_ids(rows, string_at(F.col("element"), "$.BUID")).select("run_id", "source", "id")


def directory_ids(responses: DataFrame) -> DataFrame:
    """(run_id, source, id): entity.resources[].attributes.PersonBuid of an object or list of objects."""
    v = F.col("_v")
    objects = F.coalesce(get(v, "$", "array<variant>"), F.array(v))
    objs = responses.withColumn("_v", parse("body")).filter(F.col("_v").isNotNull()) \
        .select("run_id", "source", F.explode(objects).alias("_o"))
    res = objs.select("run_id", "source",
                      F.explode(get(F.col("_o"), "$.entity.resources", "array<variant>")).alias("_r"))
    return non_empty_ids(res, string_at(F.col("_r"), "$.attributes.PersonBuid")).select("run_id", "source", "id")


def _non_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<variant>"))


def ids_by_kind(v: Column, kind_col: Column, status: str = HR_ACTIVE_STATUS) -> Column:
    """array<string> of candidate IDs of one parsed body, by its source kind.

    One parse and one pass per response serve all three source kinds.
    """
    student = F.transform(_non_null(envelope_rows(v)), lambda e: string_at(e, "$.CAMPUS_ID"))
    hr_rows = F.filter(_non_null(get(v, "$.ET_EMP_LIST", "array<variant>")),
                       lambda e: string_at(e, "$.EMP_STATUS") == status)
    hr = F.transform(hr_rows, lambda e: string_at(e, "$.BUID"))
    objects = F.coalesce(get(v, "$", "array<variant>"), F.array(v))
    directory = F.flatten(F.transform(objects, lambda o: F.transform(
        _non_null(get(o, "$.entity.resources", "array<variant>")),
        lambda r: string_at(r, "$.attributes.PersonBuid"))))
    return (
        F.when(kind_col == "student_records", student)
        .when(kind_col == "hr", hr)
        .when(kind_col == "directory", F.when(v.isNotNull(), directory))
    )
