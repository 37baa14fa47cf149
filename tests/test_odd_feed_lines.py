"""Valid but unusual feed lines: none may stop a job or change a value."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans import person
from strata.sources import feed

DEPTH = 1500

# Made-up documents; each value is legal JSON that Python or UTF-8 cannot hold as it is.
ODD_VALUES = {
    "U1": "12345678901234567.89",
    "U2": "1e400",
    "U3": '"\\ud800"',
    "U4": "[" * DEPTH + "1.50" + "]" * DEPTH,
    "U5": "-0",
    "U6": '"plain"',
}


def test_odd_lines_reach_every_copy_unchanged(spark):
    at = dt.datetime(2025, 9, 1)
    lines = [(1, i, at, '{"type":"record","data":{"personid":"%s","personBasic":{"ssn":"1","a":%s}}}' % (p, v))
             for i, (p, v) in enumerate(ODD_VALUES.items(), 1)]
    lines = spark.createDataFrame(lines, "request_id long, line_no int, received_at timestamp_ntz, line string")
    requests = spark.createDataFrame([(1, 1, 20250901, 1)], "request_id long, batch_id long, run_id long, attempt int")
    stored = person.stored_versions(feed.records(feed.parsed_lines(lines, requests)))
    copies = person.curate_persons(person.current_from_history(stored), [("basic", ["/personBasic/a"])]).collect()
    got = {(r.service, r.bu_uid): r.person_data for r in copies}
    want = {("full", p): '{"personid":"%s","personBasic":{"a":%s}}' % (p, v) for p, v in ODD_VALUES.items()}
    want |= {("basic", p): '{"personBasic":{"a":%s}}' % v for p, v in ODD_VALUES.items()}
    assert got == want
