"""Bucketed tables under commits, and the nightly cycle that all three jobs share."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from strata.plans import courses
from strata.sinks import commits
from strata.sources import feed

from conftest import as_multiset, sf_root

VERSION = "k bigint, at timestamp_ntz, n bigint, doc string, fp string"


def _versions(spark, day, docs):
    return spark.createDataFrame([(k, dt.datetime(2025, 9, day), k, d, d) for k, d in docs.items()], VERSION)


def _docs(table):
    return {r.k: r.doc for r in table.collect()}


def test_repeated_course_load_without_rows_leaves_earlier_courses(spark, data_dir, tmp_path):
    src, out, run = sf_root(data_dir, "odd"), str(tmp_path / "out"), courses.DEFAULT_RUN
    stored, _ = courses.load_course_run(spark, src, run, out)
    rows = courses.layer_rows(courses._accepted(spark, src))
    stored.load(rows.limit(0), run)
    earlier = courses.current_courses(courses.stored_courses(courses._accepted(spark, src).filter(f"run_id < {run}")))
    cols = [*courses.courses.COURSE_KEY, "course_data", "modified_date"]
    assert as_multiset(stored.final("current").select(cols).collect()) == as_multiset(earlier.select(cols).collect())
    want = courses.curate_courses(earlier, courses._course_policies(spark, src))
    assert as_multiset(stored.final("curated").collect()) == as_multiset(want.collect())
