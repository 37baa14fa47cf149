"""Lookup normalisation, gathering, change classification and feed reports against plain Python."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from strata.functions.udfs import PERSON_REDACTIONS, _parse_feed_line
from strata.plans import person, population

from conftest import as_multiset, sf_root


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return json.dumps(v)


def _normalized(root):
    lk = pd.read_parquet(f"{root}/term_lookups.parquet").drop_duplicates()
    out = []
    for (run, buid, role), grp in lk.groupby(["run_id", "buid", "role"]):
        ok = grp[grp.http_status == 200].sort_values("attempt")
        if ok.empty:
            continue
        try:
            data = json.loads(ok.iloc[0].body).get("data")
        except (ValueError, TypeError, AttributeError):
            continue
        if not isinstance(data, list):
            continue
        for pos, e in enumerate(data, 1):
            if not isinstance(e, dict):
                e = {}
            if role == "student":
                renamed = {}
                for k, v in e.items():
                    if k == "CAMPUS_ID":
                        renamed["buid"] = v
                    elif k != "attr:rownumber":
                        renamed[k.lower()] = v
                out.append((run, buid, role, pos, _text(renamed.get("buid")), _text(renamed.get("acad_career")),
                            _text(renamed.get("strm"))))
            else:
                emplid = e.get("EMPLID")
                strm = e.get("STRM")
                out.append((run, buid, role, pos, buid if emplid is None else _text(emplid), None,
                            "" if strm is None else _text(strm)))
    return out


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_normalized_terms_and_gather(spark, data_dir, sf):
    root = sf_root(data_dir, sf)
    want = _normalized(root)
    assert as_multiset(population.normalized_lookup_terms(spark, root).collect()) == as_multiset(want)
    union = {(r.run_id, r.id) for r in population.population_union(spark, root).collect()}
    gathered = {k: ([], []) for k in union}
    for run, buid, role, _, value, career, strm in want:
        if (run, buid) in gathered:
            if role == "student":
                gathered[(run, buid)][0].append(f"{career or ''}/{strm or ''}")
            else:
                gathered[(run, buid)][1].append(f"{value or ''}/{strm or ''}")
    expected = [(run, buid, sorted(s), sorted(f)) for (run, buid), (s, f) in gathered.items()]
    assert as_multiset(population.person_detail_gather(spark, root).collect()) == as_multiset(expected)


def _records(root):
    lines = pd.read_parquet(f"{root}/person_lines.parquet").drop_duplicates(["request_id", "line_no"])
    req = pd.read_parquet(f"{root}/feed_requests.parquet")
    top = req.groupby("batch_id")["attempt"].transform("max")
    final = req[req.attempt == top][["request_id", "run_id"]]
    recs = lines.merge(final, on="request_id")
    out = []
    for r in recs.itertuples(index=False):
        p = _parse_feed_line(r.line, PERSON_REDACTIONS)
        if p[0] is None:
            out.append((r.received_at, r.request_id, r.line_no, p[1], p[2], p[3], p[4], p[5], r.run_id))
    return sorted(out, key=lambda x: x[:3])


def test_classify_default_run(spark, data_dir):
    root = sf_root(data_dir, "sf0.01")
    recs = _records(root)
    run = person.DEFAULT_RUN
    last = {}
    for r in recs:
        if r[8] < run:
            if last.get(r[3]) != r[6]:
                last[r[3]] = r[6]
    want = []
    for r in recs:
        if r[8] != run:
            continue
        prev = last.get(r[3])
        change = "new" if prev is None else "unchanged" if prev == r[6] else "changed"
        if change != "unchanged":
            last[r[3]] = r[6]
        want.append((r[1], r[2], r[3], change))
    assert as_multiset(person.person_change_classify(spark, root).collect()) == as_multiset(want)


def _leaves(node, prefix, acc):
    if isinstance(node, dict):
        for k, v in node.items():
            _leaves(v, f"{prefix}/{k}" if prefix else k, acc)
    elif isinstance(node, list):
        for v in node:
            _leaves(v, prefix, acc)
    elif node is not None:
        acc[prefix] = acc.get(prefix, 0) + 1


def test_reports(spark, data_dir):
    root = sf_root(data_dir, "odd")
    recs = _records(root)
    last, stored = {}, []
    for r in recs:
        if last.get(r[3]) != r[6]:
            last[r[3]] = r[6]
            stored.append(r)
    current = {}
    for r in stored:
        current[r[3]] = r
    docs, values = {}, {}
    for r in current.values():
        acc = {}
        _leaves(json.loads(r[5]), "", acc)
        for path, n in acc.items():
            docs[path] = docs.get(path, 0) + 1
            values[path] = values.get(path, 0) + n
    want = [(p, docs[p], values[p]) for p in docs]
    assert as_multiset(person.field_presence_profile(spark, root).collect()) == as_multiset(want)

    deliveries, versions = {}, {}
    for r in recs:
        deliveries[r[3]] = deliveries.get(r[3], 0) + 1
    for r in stored:
        versions[r[3]] = versions.get(r[3], 0) + 1
    ranked = sorted(deliveries.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    want_top = [(i + 1, pid, n, versions.get(pid, 0)) for i, (pid, n) in enumerate(ranked)]
    assert [tuple(r) for r in person.delivery_skew_top(spark, root).orderBy("rank").collect()] == want_top

    audit = {r.path: (r.persons_received, r.stored_rows) for r in person.redaction_audit(spark, root).collect()}
    for path in audit:
        persons = {r[3] for r in recs if path in r[7]}
        assert audit[path] == (len(persons), 0)


def _reaches(node, segments):
    if not segments:
        return node is not None
    if isinstance(node, list):
        return any(_reaches(e, segments) for e in node)
    if isinstance(node, dict) and segments[0] in node and node[segments[0]] is not None:
        return _reaches(node[segments[0]], segments[1:])
    return False


def test_policy_path_coverage_for_persons(spark, data_dir):
    from strata.plans import courses

    root = sf_root(data_dir, "odd")
    recs = _records(root)
    last, current = {}, {}
    for r in recs:
        if last.get(r[3]) != r[6]:
            last[r[3]] = r[6]
            current[r[3]] = json.loads(r[5])
    policies = pd.read_parquet(f"{root}/service_policies.parquet")
    want = []
    for p in policies[policies.entity == "person"].itertuples():
        for path in dict.fromkeys(p.paths):
            segs = path.lstrip("/").split("/")
            want.append(("person", p.service, path, sum(1 for d in current.values() if _reaches(d, segs))))
    got = [r for r in courses.policy_path_coverage(spark, root).collect() if r.entity == "person"]
    assert as_multiset(got) == as_multiset(want)


def test_payload_documents_exact(spark, data_dir):
    root = sf_root(data_dir, "sf0.01")
    cancelled = {r.run_id for r in population.source_gate(spark, root).collect()}
    terms_b = {(r.run_id, r.buid): r.batch_no for r in population.threshold_batches(spark, root).collect()
               if r.run_id not in cancelled}
    ids_b = {(r.run_id, r.buid): r.batch_no for r in population.fixed_batches(spark, root).collect()
             if r.run_id not in cancelled}
    entries = sorted(_normalized(root), key=lambda e: (e[0], e[1], e[3]))
    objects = ["student", "affiliate", "faculty", "employee"]
    want = {}
    for (run, buid), b in terms_b.items():
        doc = want.setdefault((run, "terms", b), {"ids": 0, "s": [], "f": []})
        doc["ids"] += 1
    for run, buid, role, pos, value, career, strm in entries:
        b = terms_b.get((run, buid))
        if b is None:
            continue
        doc = want[(run, "terms", b)]
        if role == "student":
            doc["s"].append({"buid": value, "acad_career": career, "strm": strm})
        else:
            doc["f"].append({"emplid": value, "strm": strm})
    expected = {}
    for key, d in want.items():
        payload = {"objects": objects, "options": {"response_format": "ndjson", "batch_size": len(d["s"]) + len(d["f"]) + 1}}
        if d["s"]:
            payload["student"] = {"uid_car_term": d["s"]}
        if d["f"]:
            payload["faculty"] = {"emplid_term": d["f"]}
        expected[key] = (d["ids"], payload)
    ids_docs = {}
    for (run, buid), b in sorted(ids_b.items()):
        ids_docs.setdefault((run, "ids_only", b), []).append(buid)
    for key, buids in ids_docs.items():
        expected[key] = (len(buids), {"buids": buids, "objects": objects, "options": {"response_format": "ndjson"}})
    got = {(r.run_id, r.route, r.batch_no): (r.ids, json.loads(r.payload))
           for r in population.person_request_payloads(spark, root).collect()}
    assert got == expected
