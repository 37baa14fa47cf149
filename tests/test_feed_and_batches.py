"""Feed line parsing and request batching against plain Python versions."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from strata.plans import person, population

from conftest import as_multiset, sf_root


def _strict(text):
    def reject(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=reject)


def _feed(root):
    lines = pd.read_parquet(f"{root}/person_lines.parquet").drop_duplicates(["request_id", "line_no"])
    req = pd.read_parquet(f"{root}/feed_requests.parquet")
    req["top"] = req.groupby("batch_id")["attempt"].transform("max")
    final = dict(zip(req.request_id, req.attempt == req.top))
    run = dict(zip(req.request_id, req.run_id))
    records, reasons = [], []
    for r in lines.itertuples(index=False):
        key = (r.request_id, r.line_no)
        if not final.get(r.request_id, False):
            reasons.append((*key, "superseded"))
            continue
        if re.fullmatch(r"\s*", r.line):
            reasons.append((*key, "blank"))
            continue
        try:
            obj = _strict(r.line)
        except ValueError:
            reasons.append((*key, "malformed"))
            continue
        if not isinstance(obj, dict) or obj.get("type") != "record" or not isinstance(obj.get("type"), str):
            reasons.append((*key, "not_record"))
            continue
        data = obj.get("data")
        if not isinstance(data, dict) or not isinstance(data.get("personid"), str) or data["personid"] == "":
            reasons.append((*key, "no_id"))
            continue
        records.append((*key, data["personid"], json.dumps(data, sort_keys=True),
                        r.received_at.to_pydatetime(), run[r.request_id]))
    return records, reasons


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_records_and_quarantine(spark, data_dir, sf):
    root = sf_root(data_dir, sf)
    records, reasons = _feed(root)
    got = [(r.request_id, r.line_no, r.personid, json.dumps(json.loads(r.data), sort_keys=True), r.received_at, r.run_id)
           for r in person.person_feed_records(spark, root).collect()]
    assert as_multiset(got) == as_multiset(records)
    assert as_multiset(person.person_line_quarantine(spark, root).collect()) == as_multiset(reasons)


def _sequential(ws, limit, kind):
    out, b, cur = [], 0, None
    for w in ws:
        if kind == "cap":
            if cur is None or cur + w > limit:
                b, cur = b + 1, w
            else:
                cur += w
        else:
            if cur is None:
                b, cur = b + 1, 0
            cur += w
        out.append(b)
        if kind == "threshold" and cur >= limit:
            cur = None
    return out


@pytest.mark.parametrize("kind", ["threshold", "cap"])
@pytest.mark.parametrize("limit", [600, 7])
def test_packing_on_routed_persons(spark, data_dir, kind, limit):
    root = sf_root(data_dir, "sf0.01")
    routed = [r for r in population.person_routing(spark, root).collect() if r.route == "terms"]
    fn = population.threshold_batches if kind == "threshold" else population.weight_capped_batches
    got = {(r.run_id, r.buid): r.batch_no for r in fn(spark, root, limit).collect()}
    for run in {r.run_id for r in routed}:
        ids = sorted((r.buid, r.weight) for r in routed if r.run_id == run)
        want = _sequential([w for _, w in ids], limit, kind)
        assert [got[(run, b)] for b, _ in ids] == want


def test_payloads_cover_every_routed_person_once(spark, data_dir):
    root = sf_root(data_dir, "sf0.01")
    cancelled = {r.run_id for r in population.source_gate(spark, root).collect()}
    routed = [r for r in population.person_routing(spark, root).collect() if r.run_id not in cancelled]
    payloads = population.person_request_payloads(spark, root).collect()
    seen = []
    for p in payloads:
        doc = json.loads(p.payload)
        assert doc["objects"] == ["student", "affiliate", "faculty", "employee"]
        if p.route == "ids_only":
            assert doc["buids"] == sorted(doc["buids"]) and len(doc["buids"]) == p.ids <= 100
            seen += [(p.run_id, b) for b in doc["buids"]]
        else:
            entries = doc.get("student", {}).get("uid_car_term", []) + doc.get("faculty", {}).get("emplid_term", [])
            assert doc["options"]["batch_size"] == len(entries) + 1
            assert "student" not in doc or doc["student"]["uid_car_term"]
    assert len(seen) == len(set(seen))
    ids_only = {(r.run_id, r.buid) for r in routed if r.route == "ids_only"}
    assert set(seen) == ids_only
    terms_count = sum(p.ids for p in payloads if p.route == "terms")
    assert terms_count == sum(1 for r in routed if r.route == "terms")


def _replay_history(records):
    last, stored = {}, set()
    for r in sorted(records, key=lambda x: (x[4], x[0], x[1])):
        fp = r[3]
        if last.get(r[2]) != fp:
            last[r[2]] = fp
            stored.add((r[0], r[1]))
    return stored


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_batch_reports(spark, data_dir, sf):
    from strata.functions.udfs import PERSON_REDACTIONS, _parse_feed_line

    root = sf_root(data_dir, sf)
    records, reasons = _feed(root)
    req = pd.read_parquet(f"{root}/feed_requests.parquet")
    batch_of = dict(zip(req.request_id, req.batch_id))
    run_of = dict(zip(req.request_id, req.run_id))
    lines = pd.read_parquet(f"{root}/person_lines.parquet").drop_duplicates(["request_id", "line_no"])
    fps = {(r.request_id, r.line_no): _parse_feed_line(r.line, PERSON_REDACTIONS)[4] for r in lines.itertuples()}
    recs = [(q, n, pid, fps[(q, n)], ts) for q, n, pid, _, ts, _ in records]
    stored = _replay_history(recs)

    top = req.sort_values("attempt").groupby("batch_id").tail(1).set_index("batch_id")
    want_outcomes = []
    for b, grp in req.groupby("batch_id"):
        t = top.loc[b]
        mine = [r for r in recs if batch_of[r[0]] == b]
        discarded = sum(1 for q, n, reason in reasons if reason == "superseded" and batch_of.get(q) == b)
        want_outcomes.append((b, t.run_id, t.route, len(grp), t.http_status,
                              bool(t.http_status == 200 and pd.isna(t.error)), len(mine),
                              len({r[2] for r in mine}), discarded))
    got = person.batch_fetch_outcomes(spark, root).collect()
    assert as_multiset(got) == as_multiset(want_outcomes)

    want_summary = []
    for run in sorted(req.run_id.unique()):
        received = sum(1 for r in recs if run_of[r[0]] == run)
        st = sum(1 for k in stored if run_of[k[0]] == run)
        rejected = sum(1 for q, n, reason in reasons if reason != "superseded" and run_of.get(q) == run)
        failed = sum(1 for b, t in top.iterrows() if t.run_id == run and (t.http_status != 200 or not pd.isna(t.error)))
        want_summary.append((run, received, st, received - st, rejected, failed,
                             "success" if failed == 0 else "partial_success"))
    assert as_multiset(person.person_load_summary(spark, root).collect()) == as_multiset(want_summary)

    want_rec = {}
    for q, n, pid, _, _ in recs:
        entry = want_rec.setdefault(batch_of[q], {"run": run_of[q], "in": set(), "all": set()})
        entry["all"].add(pid)
        if (q, n) in stored:
            entry["in"].add(pid)
    want = [(b, e["run"], sorted(e["in"]), sorted(e["all"] - e["in"]), len(e["in"]), len(e["all"] - e["in"]))
            for b, e in want_rec.items()]
    assert as_multiset(person.load_reconciliation(spark, root).collect()) == as_multiset(want)


def test_size_quantiles_within_rank_tolerance(spark, data_dir):
    import bisect

    root = sf_root(data_dir, "sf0.01")
    records, _ = _feed(root)
    lines = pd.read_parquet(f"{root}/person_lines.parquet").drop_duplicates(["request_id", "line_no"])
    raw = {(r.request_id, r.line_no): r.line for r in lines.itertuples()}
    sizes = {}
    for q, n, _, _, _, run in records:
        sizes.setdefault(run, []).append(len(_data_text(raw[(q, n)])))
    got = {r.run_id: r for r in person.document_size_quantiles(spark, root).collect()}
    assert set(got) == set(sizes)
    for run, values in sizes.items():
        values.sort()
        n = len(values)
        r = got[run]
        assert r.records == n and r.max_size == values[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (run, q, v)


def _data_text(line):
    """Raw text of the top-level "data" value (last occurrence), found by decoding each member."""
    decoder = json.JSONDecoder()
    i = line.index("{") + 1
    found = None
    while True:
        while line[i] in " \t\r\n,":
            i += 1
        if line[i] == "}":
            return found
        key, i = json.decoder.scanstring(line, i + 1)
        i = line.index(":", i) + 1
        while line[i] in " \t\r\n":
            i += 1
        _, end = decoder.raw_decode(line, i)
        if key == "data":
            found = line[i:end]
        i = end
