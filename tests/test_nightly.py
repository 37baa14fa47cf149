"""Nightly jobs that run again and again into the same stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from strata.operators import courses as course_ops
from strata.plans import courses, person, terms

from conftest import as_multiset, sf_root


def _landing(src, dst, cut, table, time_col):
    """The tables of `src` with only the rows of `table` that landed before the quantile `cut`."""
    os.makedirs(dst)
    for name in ("feed_requests", "service_policies", "term_feed", "person_lines", "course_pages"):
        rows = pd.read_parquet(f"{src}/{name}.parquet")
        if name == table:
            rows = rows[rows[time_col] <= rows[time_col].quantile(cut)]
        rows.to_parquet(f"{dst}/{name}.parquet")
    return dst


def test_person_nights_equal_one_replay(spark, data_dir, tmp_path):
    src, out = sf_root(data_dir, "odd"), str(tmp_path / "out")
    first = _landing(src, str(tmp_path / "first"), 0.5, "person_lines", "received_at")
    for root in (first, src, src):
        layers = person.refresh_person_layers(spark, root, out)["layers"]
    cols = ["request_id", "line_no", "bu_uid", "person_data", "dl_insert_date", "run_id"]
    assert as_multiset(layers.history().select(cols).collect()) == \
        as_multiset(person.person_change_history(spark, src).select(cols).collect())
    assert as_multiset(layers.final("current").select("bu_uid", "person_data", "modified_date").collect()) == \
        as_multiset(person.person_current_state(spark, src).select("bu_uid", "person_data", "modified_date").collect())
    assert as_multiset(layers.final("curated").collect()) == as_multiset(person.person_curation(spark, src).collect())


def test_course_nights_equal_one_replay(spark, data_dir, tmp_path):
    src, out = sf_root(data_dir, "odd"), str(tmp_path / "out")
    first = _landing(src, str(tmp_path / "first"), 0.5, "course_pages", "fetched_at")
    for root in (first, src):
        layers = courses.refresh_course_layers(spark, root, out)["layers"]
    assert as_multiset(layers.final("curated").collect()) == as_multiset(courses.course_curation(spark, src).collect())
    assert layers.history().count() == courses.course_change_history(spark, src).count()


def test_repeated_course_load(spark, data_dir, tmp_path):
    src, out, run = sf_root(data_dir, "odd"), str(tmp_path / "out"), courses.DEFAULT_RUN
    for _ in range(2):
        layers, added = courses.load_course_run(spark, src, run, out)
    place = ["page_id", "group_pos", "course_pos"]
    want = courses.course_change_classify(spark, src, run).filter("change != 'unchanged'").select(place).collect()
    assert as_multiset(added.select(place).collect()) == as_multiset(want)
    assert as_multiset(layers.history().filter(f"load_id = {run}").select(place).collect()) == as_multiset(want)
    layers.load(courses.layer_rows(courses._accepted(spark, src)).limit(0), run)
    assert layers.history().filter(f"load_id = {run}").count() == 0
    assert set(course_ops.COURSE_KEY) < set(layers.final("current").columns)


def _term(career, strm, row, current):
    """A made-up term element with every required field."""
    return {"ACAD_CAREER": career, "STRM": strm, "DESCR": "Fall", "TERM_BEGIN_DT": "20250901", "TERM_END_DT": "20251220",
            "CURRENT_IND": current, "BU_CUR_FUTURE_TERM": "Y", "BU_FUTURE_TERM_1": "N", "BU_PAST_TERM_1": "N",
            "OLD_TERM": "N", "ACAD_YEAR": "2026", "attr:rownumber": row}


def test_term_nights_keep_careers_without_an_anchor(spark, tmp_path):
    nights = [
        [_term("", "2251", 1, "Y"), _term("LAW", "2251", 1, "Y"), _term("UGRD", "2251", 1, "Y")],
        [_term("", "2258", 1, "Y"), _term("LAW", "2258", 1, "N")],
    ]
    out = str(tmp_path / "out")
    for i, rows in enumerate(nights):
        root = str(tmp_path / f"night{i}")
        feed = [(i, dt.datetime(2025, 9, 1 + i), 200, json.dumps({"data": rows}))]
        spark.createDataFrame(feed, "response_id long, fetched_at timestamp_ntz, http_status int, body string") \
            .write.parquet(f"{root}/term_feed.parquet")
        paths = terms.refresh_terms(spark, root, out)
    got = spark.read.parquet(paths["curated"]).select("acad_career", "strm").collect()
    assert {(r.acad_career, str(r.strm)) for r in got} == {("", "2258"), ("LAW", "2251"), ("UGRD", "2251")}
