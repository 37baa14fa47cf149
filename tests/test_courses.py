"""Course flattening, key typing and history against a plain Python replay of the pages."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from strata.plans import courses

from conftest import as_multiset, sf_root

_INT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")


def _flatten(root):
    pages = pd.read_parquet(f"{root}/course_pages.parquet")
    out = []
    for p in pages.itertuples(index=False):
        if p.http_status != 200:
            continue
        try:
            groups = json.loads(p.body)
        except (ValueError, TypeError):
            continue
        if not isinstance(groups, list):
            continue
        for gi, g in enumerate(groups, 1):
            if not isinstance(g, dict) or not isinstance(g.get("courses"), list):
                continue
            td = g["termDetails"] if "termDetails" in g else {}
            for ci, c in enumerate(g["courses"], 1):
                if isinstance(c, dict):
                    doc = dict(c)
                    doc["termDetails"] = td
                    out.append((p.page_id, p.run_id, p.fetched_at.to_pydatetime(), gi, ci, doc))
    return out


def _pos(row):
    return row[0], row[1], row[2]


def _pos3(row):
    return row[0], row[2], row[3]


def _int_key(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and _INT.fullmatch(v):
        n = int(v.strip())
        return n if -2**31 <= n < 2**31 else None
    return None


def _text(v):
    if v is None:
        return ""
    return v if isinstance(v, str) else json.dumps(v)


def _get(doc, *path):
    for k in path:
        if not isinstance(doc, dict) or k not in doc:
            return None
        doc = doc[k]
    return doc


def _key(doc):
    tc = _int_key(_get(doc, "termDetails", "term", "code"))
    cid = _int_key(_get(doc, "v2", "courseId"))
    sc = _text(_get(doc, "v2", "sessionCode"))
    reason = "term_code" if tc is None else "course_id" if cid is None else "session_code" if len(sc) > 3 else None
    ok = reason is None
    return (_text(_get(doc, "termDetails", "academicCareer")), tc if ok else None, cid if ok else None, sc, reason)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_flatten_and_key_cast(spark, data_dir, sf):
    root = sf_root(data_dir, sf)
    flat = _flatten(root)
    got = [(r.page_id, r.run_id, r.group_pos, r.course_pos, json.loads(r.course_data))
           for r in courses.course_flatten(spark, root).collect()]
    want = [(p, run, g, c, d) for p, run, _, g, c, d in flat]
    assert sorted(got, key=_pos3) == sorted(want, key=_pos3)
    got_keys = as_multiset(courses.course_key_cast(spark, root).collect())
    want_keys = as_multiset((p, g, c, *_key(d)) for p, _, _, g, c, d in flat)
    assert got_keys == want_keys
