"""Arrow-batched pandas UDFs over the per-document helpers.

Each UDF parses a document once and returns everything later stages need, so
Python sees every document a single time per stage while Spark keeps the
joins, windows and aggregations on the JVM side.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import documents as jd

# Sensitive person fields removed before storage: parent key under the root,
# then the keys removed inside it.
PERSON_REDACTIONS = (
    ("personBasic", ("ssn", "socialSecurityNumber", "sexualOrientation")),
    ("studentInfo", ("finAid", "finAidReceived")),
)

# Course identity: root paths set aside before judging emptiness, and keys
# whose whole value is skipped at any depth while it still holds a marker.
COURSE_IDENTITY_PATHS = (
    ("termDetails", "academicCareer"),
    ("termDetails", "term", "code"),
    ("v2", "courseId"),
    ("v2", "sessionCode"),
)
COURSE_GUARDS = {
    "termDetails": (("academicCareer",), ("term", "code")),
    "v2": (("courseId",), ("sessionCode",)),
}

PERSON_KEY = "personid"

FEED_LINE_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("personid", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("redacted", T.StringType()),
    T.StructField("fp", T.StringType()),
    T.StructField("sensitive", T.ArrayType(T.StringType())),
])


#: Documents whose results are held at once. A batch may bring ten thousand, each with a copy for every consumer.
SLICE = 256


def _in_slices(batches: Iterator[pd.Series], make: Callable[[pd.Series], object]) -> Iterator:
    """What `make` gives for each few documents, handed over before the next ones are parsed."""
    for docs in batches:
        for low in range(0, len(docs), SLICE):
            yield make(docs.iloc[low: low + SLICE])


def sensitive_paths(rules=PERSON_REDACTIONS):
    """The sensitive paths as 'parent/key' names."""
    return [f"{parent}/{key}" for parent, keys in rules for key in keys]


def _parse_feed_line(line, rules):
    if line is None or line.strip() == "":
        return ("blank", None, None, None, None, None)
    try:
        members = jd.top_level_members(line)
    except (ValueError, RecursionError):
        return ("malformed", None, None, None, None, None)
    if members is None or "type" not in members or members["type"][0] != "record":
        return ("not_record", None, None, None, None, None)
    data, data_text = members.get("data", (None, None))
    if not isinstance(data, dict):
        return ("no_id", None, None, None, None, None)
    pid = data.get(PERSON_KEY)
    if not isinstance(pid, str) or pid == "":
        return ("no_id", None, None, None, None, None)
    try:
        present = [f"{parent}/{key}" for parent, keys in rules if parent in data
                   for key in keys if jd.holds_key(data[parent], key)]
        redacted, changed = jd.redact(data, rules)
        redacted_text = jd.dumps(redacted) if changed else data_text
        fp = jd.fingerprint(redacted)
    except (ValueError, RecursionError):  # nested deeper than the rules can follow
        return ("malformed", None, None, None, None, None)
    return (None, jd.storable(pid), data_text, redacted_text, fp, present)


def parse_feed_lines(line_col, rules=PERSON_REDACTIONS):
    """Struct of (reason, personid, data, redacted, fp, sensitive) for NDJSON feed lines.

    reason is null for a usable record, else 'blank', 'malformed', 'not_record'
    or 'no_id'. data is the record's document exactly as received; redacted is
    it without the sensitive keys; fp is the fingerprint of the redacted form.
    """
    rules = tuple((p, tuple(k)) for p, k in rules)

    @F.pandas_udf(FEED_LINE_TYPE)
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _in_slices(batches, lambda lines: pd.DataFrame(
            [_parse_feed_line(x, rules) for x in lines], columns=FEED_LINE_TYPE.names))

    # Marked nondeterministic so the optimizer evaluates it once per line
    # instead of copying it into pushed-down filters.
    return _udf.asNondeterministic()(line_col)


def fingerprint_json(doc_col):
    """Fingerprint of JSON text: equal exactly for equivalent documents."""

    @F.pandas_udf(T.StringType())
    def _udf(docs: pd.Series) -> pd.Series:
        return pd.Series([None if d is None else jd.fingerprint(jd.loads(d)) for d in docs])

    return _udf.asNondeterministic()(doc_col)


def _policy_trees(policies):
    out = []
    for service, paths in policies:
        if paths:
            out.append((service, jd.path_tree(paths)))
    return out


PROJECTED_TYPE = T.ArrayType(T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("doc", T.StringType()),
]))


def project_for_policies(doc_col, policies):
    """Every policy's projection of a document, as array<struct<service, doc>>.

    `policies` is a small list of (service, paths); policies with no path are
    skipped. Each document is parsed once for all policies.
    """
    trees = _policy_trees(policies)

    def copies(docs: pd.Series) -> pd.Series:
        out = []
        for text in docs:
            if text is None:
                out.append([])
                continue
            doc = jd.loads(text)
            row = []
            for service, tree in trees:
                projected = jd.project(doc, tree)
                row.append({"service": service, "doc": jd.dumps({} if projected is None else projected)})
            out.append(row)
        return pd.Series(out)

    @F.pandas_udf(PROJECTED_TYPE)
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, copies)

    return _udf(doc_col)


def _person_copies(doc, trees):
    copies = {}
    if isinstance(doc, dict) and PERSON_KEY in doc and jd.has_scalar_besides(doc, PERSON_KEY):
        copies["full"] = doc
    for service, tree in trees:
        projected = jd.project(doc, tree)
        if projected is not None and jd.has_scalar_besides(projected, PERSON_KEY):
            copies[service] = projected
    return copies


def _course_copies(doc, trees):
    copies = {}
    if jd.nonempty_beyond_identity(doc, COURSE_IDENTITY_PATHS, COURSE_GUARDS):
        copies["full"] = doc
    for service, tree in trees:
        projected = jd.project(doc, tree)
        if projected is not None and jd.nonempty_beyond_identity(projected, COURSE_IDENTITY_PATHS, COURSE_GUARDS):
            copies[service] = projected
    return copies


def curated_copies(doc_col, policies, entity: str):
    """Per-consumer copies of a document: 'full' plus one per policy, empty ones dropped.

    A policy named 'full' replaces the built-in copy when it yields one.
    entity is 'person' or 'course' and selects the emptiness rule.
    """
    trees = _policy_trees(policies)
    build = _person_copies if entity == "person" else _course_copies

    def kept(docs: pd.Series) -> pd.Series:
        out = []
        for text in docs:
            if text is None:
                out.append([])
                continue
            doc = jd.loads(text)
            copies = build(doc, trees)
            out.append([{"service": s, "doc": text if d is doc else jd.dumps(d)} for s, d in copies.items()])
        return pd.Series(out)

    @F.pandas_udf(PROJECTED_TYPE)
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, kept)

    return _udf(doc_col)


def person_nonempty(doc_col):
    """True when a person document has a non-null scalar outside its personid."""

    @F.pandas_udf(T.BooleanType())
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, lambda docs: pd.Series(
            [None if d is None else jd.has_scalar_besides(jd.loads(d), PERSON_KEY) for d in docs]))

    return _udf(doc_col)


def course_nonempty(doc_col):
    """True when a course document carries data beyond its identity fields."""

    @F.pandas_udf(T.BooleanType())
    def _udf(docs: pd.Series) -> pd.Series:
        return pd.Series([
            None if d is None else jd.nonempty_beyond_identity(jd.loads(d), COURSE_IDENTITY_PATHS, COURSE_GUARDS)
            for d in docs
        ])

    return _udf(doc_col)


LEAF_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("n", T.LongType()),
]))


def leaf_path_counts(doc_col):
    """array<struct<path, n>>: non-null scalar leaves per slash path of a document."""

    @F.pandas_udf(LEAF_TYPE)
    def _udf(docs: pd.Series) -> pd.Series:
        return pd.Series([
            [] if d is None else [{"path": jd.storable(p), "n": n} for p, n in jd.leaf_paths(jd.loads(d)).items()]
            for d in docs
        ])

    return _udf(doc_col)


def sensitive_present(doc_col, rules=PERSON_REDACTIONS):
    """Sensitive paths ('parent/key') that a document holds, null values included."""
    rules = tuple((p, tuple(k)) for p, k in rules)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _udf(docs: pd.Series) -> pd.Series:
        out = []
        for text in docs:
            if text is None:
                out.append([])
                continue
            doc = jd.loads(text)
            out.append([f"{p}/{k}" for p, keys in rules if isinstance(doc, dict) and p in doc
                        for k in keys if jd.holds_key(doc[p], k)])
        return pd.Series(out)

    return _udf(doc_col)


def policy_tree_json(paths_col):
    """Merged path tree of a policy's path list, as JSON text."""

    @F.pandas_udf(T.StringType())
    def _udf(paths: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else jd.dumps(jd.path_tree(list(p))) for p in paths])

    return _udf(paths_col)


def merge_json(base_col, overlay_col):
    """Deep merge of two JSON documents: objects merge key by key, otherwise the overlay wins."""

    @F.pandas_udf(T.StringType())
    def _udf(base: pd.Series, overlay: pd.Series) -> pd.Series:
        out = []
        for b, o in zip(base, overlay):
            if b is None or o is None:
                out.append(o if b is None else b)
            else:
                out.append(jd.dumps(jd.deep_merge(jd.loads(b), jd.loads(o))))
        return pd.Series(out)

    return _udf(base_col, overlay_col)


def present_paths(doc_col):
    """array<string>: slash paths of object keys holding a non-null value in a document."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, lambda docs: pd.Series(
            [[] if d is None else sorted({jd.storable(p) for p in jd.node_paths(jd.loads(d))}) for d in docs]))

    return _udf(doc_col)
