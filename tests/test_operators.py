"""Library operators without a landed-table query: fetching and document merging."""

from __future__ import annotations

import json

from strata.operators import curation
from strata.sources import fetch


def _fake_lookup():
    calls = {}

    def lookup(request):
        # Made-up upstream answers for the test: key 'bad' always fails, keys
        # ending in '1' fail once before answering.
        key = request["buid"]
        if key == "bad":
            raise TimeoutError("no answer")
        calls[key] = calls.get(key, 0) + 1
        if key.endswith("1") and calls[key] == 1:
            return 429, None
        return 200, json.dumps({"data": [{"STRM": key}]})

    return lookup


def test_fetch_by_key_retries_and_records_failures(spark):
    keys = spark.createDataFrame([("u0",), ("u1",), ("bad",), ("u0",)], "buid string")
    rows = fetch.fetch_by_key(keys, ["buid"], _fake_lookup(), attempts=3, parallelism=2,
                              sleep=lambda s: None).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.buid, []).append((r.attempt, r.http_status))
    assert sorted(by_key["u0"]) == [(1, 200)]
    assert sorted(by_key["u1"]) == [(1, 429), (2, 200)]
    assert sorted(by_key["bad"]) == [(1, None), (2, None), (3, None)]


def test_fetch_batches_returns_numbered_lines(spark):
    payloads = spark.createDataFrame([(1, '{"buids":["a","b"]}'), (2, '{"buids":[]}')], "batch_id long, payload string")

    def feed(payload):
        ids = json.loads(payload)["buids"]
        return 200, "\n".join(json.dumps({"type": "record", "data": {"personid": i}}) for i in ids)

    rows = fetch.fetch_batches(payloads, "batch_id", "payload", feed, parallelism=2).collect()
    got = sorted((r.batch_id, r.line_no, r.line) for r in rows)
    assert got[0][:2] == (1, 1) and json.loads(got[1][2])["data"]["personid"] == "b"
    assert (2, 1, "") in got


def test_merge_documents(spark):
    base = spark.createDataFrame([("k1", '{"a":{"x":1},"b":1}'), ("k2", '{"a":[1,2]}'), ("k3", '{"z":1}')],
                                 "key string, doc string")
    overlay = spark.createDataFrame([("k1", '{"a":{"y":2}}'), ("k2", '{"a":null}'), ("k4", '{"n":1}')],
                                    "key string, doc string")
    got = {r.key: json.loads(r.doc) for r in curation.merge_documents(base, overlay, ["key"], "doc").collect()}
    assert got == {"k1": {"a": {"x": 1, "y": 2}, "b": 1}, "k2": {"a": None}, "k3": {"z": 1}, "k4": {"n": 1}}


def test_fetched_batches_parse_like_landed_lines(spark):
    from pyspark.sql import functions as F

    from strata.sources import feed

    payloads = spark.createDataFrame([(7, '{"buids":["U1","U2"]}')], "batch_id long, payload string")

    def feed_call(payload):
        # Made-up person feed answer for the test: one record per ID, then a summary line.
        ids = json.loads(payload)["buids"]
        lines = [json.dumps({"type": "record", "data": {"personid": i, "personBasic": {"ssn": "x"}}}) for i in ids]
        return 200, "\n".join(lines + ['{"type":"summary"}'])

    fetched = fetch.fetch_batches(payloads, "batch_id", "payload", feed_call, parallelism=1)
    lines = fetched.select(F.col("batch_id").alias("request_id"), "line_no",
                           F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"), "line")
    requests = spark.createDataFrame([(7, 7, 1, 1)], "request_id long, batch_id long, run_id long, attempt int")
    parsed = feed.all_parsed_lines(lines, requests)
    recs = sorted((r.personid, json.loads(r.redacted)) for r in feed.records(parsed).collect())
    assert recs == [("U1", {"personid": "U1", "personBasic": {}}), ("U2", {"personid": "U2", "personBasic": {}})]
    assert [r.reason for r in feed.quarantine(parsed).collect()] == ["not_record"]
