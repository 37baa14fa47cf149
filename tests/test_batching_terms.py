"""Batching rules and active-term choice on small rows built by the test."""

from __future__ import annotations

import random

import pytest

from strata.operators import periods


def _greedy(ws, limit, kind):
    out, b, cur = [], 0, None
    for w in ws:
        if kind == "cap":
            if cur is None or cur + w > limit:
                b, cur = b + 1, w
            else:
                cur += w
            out.append(b)
        else:
            if cur is None:
                b, cur = b + 1, 0
            out.append(b)
            cur += w
            if cur >= limit:
                cur = None
    return out


SEASONS = ["Fall", "Summer", "Spring", "Fall", "Summer", "Spring", "Fall"]


def _terms(spark, anchor, null_rows=(), missing=(), anchor_descr=None, summer_row=None):
    rows = []
    for r in range(1, 8):
        if r in missing:
            continue
        descr = SEASONS[r - 1]
        if r == summer_row:
            descr = "Summer"
        if r == anchor and anchor_descr is not None:
            descr = anchor_descr if anchor_descr != "NULL" else None
        row = dict(response_id=1, position=r, acad_career="UGRD", strm=f"22{r:02d}", descr=descr,
                   term_begin_dt="20250101", term_end_dt="20250501", current_ind="Y" if r == anchor else "N",
                   bu_cur_future_term="Y", bu_future_term_1="2299", bu_past_term_1="2298", old_term="20251",
                   acad_year="2025", rownumber=r)
        if r in null_rows:
            row["old_term"] = None
        rows.append(row)
    schema = ("response_id long, position int, acad_career string, strm string, descr string, term_begin_dt string, "
              "term_end_dt string, current_ind string, bu_cur_future_term string, bu_future_term_1 string, "
              "bu_past_term_1 string, old_term string, acad_year string, rownumber int")
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)


@pytest.mark.parametrize("kw,chosen", [
    (dict(anchor=5), [4, 5, 6]),
    (dict(anchor=3, summer_row=2), [1, 2, 3, 4]),
    (dict(anchor=4), [3, 4, 5, 6]),
    (dict(anchor=1), [1, 2, 3]),
    (dict(anchor=4, missing=(5,)), [3, 4]),
    (dict(anchor=4, null_rows=(5,)), [3, 4, 6]),
    (dict(anchor=3, null_rows=(2,)), [3, 4, 5]),
    (dict(anchor=4, anchor_descr="NULL"), [3, 4, 5]),
])
def test_active_term_cases(spark, kw, chosen):
    got = periods.active_selection(_terms(spark, **kw)).collect()
    assert sorted(r.rownumber for r in got) == chosen


def test_batches_do_not_depend_on_partition_count(spark, data_dir):
    from conftest import as_multiset, sf_root
    from strata.plans import population

    root = sf_root(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((as_multiset(population.fixed_batches(spark, root).collect()),
                            as_multiset(population.threshold_batches(spark, root, 40).collect()),
                            as_multiset(population.weight_capped_batches(spark, root, 40).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
