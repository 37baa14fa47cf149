"""The person job with its own calls: what it reports, and how it goes on after a crash."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest

from strata.plans import person
from strata.plans import sql as expected_sql
from strata.sources import fetch

from conftest import duck


def _expected_counts(spark, root):
    """Each run's counts but for terms and batches, from plain loops over the landed tables."""
    con, sql = duck(root), expected_sql.all_sql()
    cancelled = {r[0] for r in con.execute(f"SELECT run_id FROM ({sql['source_gate'].rstrip().rstrip(';')})").fetchall()}
    people, asked = defaultdict(set), defaultdict(set)
    for run, buid, role in con.execute(f"SELECT run_id, id, role FROM ({sql['population_roles'].rstrip().rstrip(';')})").fetchall():
        if run not in cancelled:
            people[run].add(buid)
            if role != "other":
                asked[run].add((buid, role))
    landed = {}
    for r in pd.read_parquet(f"{root}/term_lookups.parquet").sort_values("lookup_id").itertuples():
        landed.setdefault((r.run_id, r.buid, r.role, r.attempt), r.http_status)
    records = sorted(person.person_feed_records(spark, root).select("run_id", "received_at", "request_id", "line_no", "personid").collect())
    prints = {(r.request_id, r.line_no): r.fp for r in person.document_fingerprints(spark, root).collect()}
    out, newest = {}, {}
    for run in sorted(people):
        calls, lost = 0, []
        for buid, role in asked[run]:
            for attempt in range(1, 6):
                calls += 1
                if landed.get((run, buid, role, attempt)) == 200:
                    break
            else:
                lost.append(buid)
        got = [r for r in records if r.run_id == run and r.personid in people[run]]
        inserted = 0
        for r in got:
            fp = prints[r.request_id, r.line_no]
            inserted += newest.get(r.personid) != fp
            newest[r.personid] = fp
        requeued = set(lost) | (people[run] - {r.personid for r in got})
        out[run] = (len(people[run]), calls, len(lost), len(got), inserted, len(got) - inserted, len(requeued))
    return out


def test_logged_calls_retry_and_log_errors(spark, tmp_path):
    # Made-up service: 'bad' never answers, 'late' does at the second call.
    marks = tmp_path / "marks"
    marks.mkdir()

    def service(request):
        key = request["id"]
        n = len(list(marks.glob(f"{key}-*")))
        (marks / f"{key}-{n}").touch()
        if key == "bad":
            raise TimeoutError("no answer")
        return (429, None) if key == "late" and n == 0 else (200, key)

    ids = spark.createDataFrame([("good",), ("late",), ("bad",)], "id string")
    for _ in range(2):
        log = fetch.logged_calls(ids, ["id"], fetch.calling(service, ["id"], 2), str(tmp_path / "log"), attempts=3, block=1)
        got = sorted((r.id, r.attempt, r.http_status, r.body, r.error) for r in log.collect())
        error = "TimeoutError: no answer"
        assert got == [("bad", 1, None, None, error), ("bad", 2, None, None, error), ("bad", 3, None, None, error),
                       ("good", 1, 200, "good", None), ("late", 1, 429, None, None), ("late", 2, 200, "late", None)]
    assert len(list(marks.iterdir())) == 6
