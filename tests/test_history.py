"""Change history, current state and load classification against a plain sequential replay."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.udfs import PERSON_REDACTIONS, _parse_feed_line
from strata.operators import history
from strata.plans import person
from strata.streaming import layers

from conftest import as_multiset, sf_root


def _replay(root):
    """Sequential replay in plain pandas/Python: final attempts, copies once, arrival order."""
    lines = pd.read_parquet(f"{root}/person_lines.parquet").drop_duplicates(["request_id", "line_no"])
    req = pd.read_parquet(f"{root}/feed_requests.parquet")
    top = req.groupby("batch_id")["attempt"].transform("max")
    final = req[req["attempt"] == top][["request_id", "run_id"]]
    recs = lines.merge(final, on="request_id")
    parsed = [_parse_feed_line(x, PERSON_REDACTIONS) for x in recs["line"]]
    recs = recs.assign(reason=[p[0] for p in parsed], pid=[p[1] for p in parsed],
                       red=[p[3] for p in parsed], fp=[p[4] for p in parsed])
    recs = recs[recs["reason"].isna()].sort_values(["received_at", "request_id", "line_no"])
    last, hist = {}, []
    for r in recs.itertuples(index=False):
        if last.get(r.pid) != r.fp:
            last[r.pid] = r.fp
            hist.append((r.request_id, r.line_no, r.pid, r.red, r.received_at.to_pydatetime(), r.run_id))
    current = {}
    for h in hist:
        current[h[2]] = (h[2], h[3], h[4])
    return recs, hist, list(current.values())


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_history_and_current_match_replay(spark, data_dir, sf):
    root = sf_root(data_dir, sf)
    _, hist, current = _replay(root)
    got_hist = person.person_change_history(spark, root).collect()
    assert as_multiset(got_hist) == as_multiset(hist)
    got_cur = person.person_current_state(spark, root).collect()
    assert as_multiset(got_cur) == as_multiset(current)


def test_time_buckets_do_not_change_the_result(spark):
    rows = [("k", i, f"fp{v}") for i, v in enumerate([1, 1, 2, 2, 1, 3, 3, 3, 1])]
    rows += [("j", i, "same") for i in range(5)]
    df = spark.createDataFrame(rows, "key string, t long, fp string")
    results = []
    for width in (1, 2, 3, 100):
        marked = history.mark_changes(df.withColumn("_bucket", F.floor(F.col("t") / width)), ["key"], ["t"])
        results.append(sorted((r.key, r.t) for r in marked.filter("stored").collect()))
    assert all(r == results[0] for r in results)
    assert results[0] == [("j", 0), ("k", 0), ("k", 2), ("k", 4), ("k", 5), ("k", 8)]


@pytest.mark.parametrize("arrivals,stored", [
    (["A", "A", "A"], [1]),
    (["A", "B", "A"], [1, 2, 3]),
    (["A", "B", "B", "A"], [1, 2, 4]),
])
def test_history_cases(spark, arrivals, stored):
    df = spark.createDataFrame([("k", i + 1, a, 0) for i, a in enumerate(arrivals)],
                               "key string, t long, fp string, _bucket long")
    got = history.mark_changes(df, ["key"], ["t"]).filter("stored").select("t").collect()
    assert sorted(r.t for r in got) == stored


def test_classification_against_prior(spark):
    prior = spark.createDataFrame([("a", "X"), ("b", "Y")], "key string, fp string")
    incoming = spark.createDataFrame(
        [("a", 1, "X", 0), ("a", 2, "Z", 0), ("b", 3, "Y", 0), ("c", 4, "W", 0), ("c", 5, "W", 0), ("c", 6, "V", 0)],
        "key string, t long, fp string, _bucket long")
    got = {(r.key, r.t): r.change for r in history.classify_against(incoming, prior, ["key"], ["t"]).collect()}
    assert got == {("a", 1): "unchanged", ("a", 2): "changed", ("b", 3): "unchanged",
                   ("c", 4): "new", ("c", 5): "unchanged", ("c", 6): "changed"}


def test_layers_stream_equals_refresh(spark, data_dir):
    root = sf_root(data_dir, "odd")
    assert as_multiset(layers.person_layers_stream(spark, root).collect()) == \
        as_multiset(person.person_refresh(spark, root).collect())


def test_history_append_retry_replaces(spark, data_dir, tmp_path):
    root = sf_root(data_dir, "odd")
    out = str(tmp_path / "load")
    run = int(pd.read_parquet(f"{root}/feed_requests.parquet")["run_id"].max())
    person.load_person_run(spark, root, run, out)
    first = sorted(spark.read.parquet(f"{out}/history").collect())
    person.load_person_run(spark, root, run, out)
    assert sorted(spark.read.parquet(f"{out}/history").collect()) == first
    want = person.person_change_classify(spark, root, run).filter("change != 'unchanged'").count()
    assert len(first) == want


def test_no_sensitive_field_is_written(spark, data_dir, tmp_path):
    import os

    root = sf_root(data_dir, "odd")
    out = str(tmp_path / "refresh")
    paths = person.refresh_person_layers(spark, root, out)
    person.person_change_history(spark, root).count()  # also materialises its checkpoint
    keys = ['"ssn"', '"socialSecurityNumber"', '"sexualOrientation"', '"finAid"', '"finAidReceived"']
    folders = [os.path.join(out, d) for d in os.listdir(out)]
    ckpt = spark.sparkContext.getCheckpointDir()
    assert set(paths) == {"layers", "quarantine", "load_summary"}
    for folder in folders:
        # Commits are JSON, all other folders are tables.
        df = spark.read.text(folder) if folder.endswith("_commits") else spark.read.parquet(folder)
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for c in text_cols:
            for k in keys:
                assert df.filter(F.col(c).contains(k)).count() == 0, (folder, c, k)
    # checkpoints hold only redacted documents too
    for dirpath, _, files in os.walk(ckpt.replace("file:", "")):
        for name in files:
            if name.endswith(".crc") or "rdd-" not in dirpath:
                continue
            with open(os.path.join(dirpath, name), "rb") as fh:
                blob = fh.read()
            for k in keys:
                assert k.encode() not in blob, (dirpath, k)


def test_rebuild_equals_curation_and_repeats(spark, data_dir):
    root = sf_root(data_dir, "odd")
    first = as_multiset(person.person_layers_rebuild(spark, root).collect())
    assert first == as_multiset(person.person_curation(spark, root).collect())
    assert as_multiset(person.person_layers_rebuild(spark, root).collect()) == first


def test_current_upsert_and_curated_replace(spark, data_dir):
    root = sf_root(data_dir, "odd")
    run = person.DEFAULT_RUN
    upsert = {r.bu_uid: r for r in person.person_current_upsert(spark, root, run).collect()}
    full = {r.bu_uid: r for r in person.person_current_state(spark, root).collect()}
    # one run's upsert over the earlier runs' state equals the full replay whenever no
    # record of run R arrives after a later run's record (true of the landed data)
    assert set(upsert) == set(full)
    assert all(upsert[k].person_data == full[k].person_data for k in full)
    replaced = as_multiset(person.person_curated_replace(spark, root, run).collect())
    assert replaced == as_multiset(person.person_curation(spark, root).collect())


def test_segmented_comparison_matches_sequential_on_random_arrivals(spark):
    import random

    rng = random.Random(7)
    rows, want = [], set()
    for key in ("a", "b", "hot"):
        n = 200 if key == "hot" else rng.randint(1, 30)
        last = None
        for t in range(n):
            fp = rng.choice("xyz")
            bucket = t // rng.choice((1, 3, 50))
            rows.append((key, t, fp, bucket))
            if fp != last:
                want.add((key, t))
                last = fp
    # buckets must not decrease along the order; make them cumulative maxima per key
    fixed, seen = [], {}
    for key, t, fp, bucket in rows:
        seen[key] = max(seen.get(key, bucket), bucket)
        fixed.append((key, t, fp, seen[key]))
    df = spark.createDataFrame(fixed, "key string, t long, fp string, _bucket long")
    got = {(r.key, r.t) for r in history.mark_changes(df, ["key"], ["t"]).filter("stored").collect()}
    assert got == want
