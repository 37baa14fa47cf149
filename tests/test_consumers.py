"""Change feed and policy backfill against tables built the long way."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from strata.plans import consumers, person

from conftest import as_multiset, sf_root


def _plain(value):
    """A parsed document in a form where equivalent ones are equal."""
    if isinstance(value, dict):
        return ("o", tuple(sorted((k, _plain(v) if v not in ({}, []) else None) for k, v in value.items())))
    if isinstance(value, list):
        return ("a", tuple(sorted((_plain(v) if v not in ({}, []) else None for v in value), key=repr)))
    return value if isinstance(value, (str, bool, type(None))) else float(value)


def _copies(table):
    return {(r.service, r.bu_uid): _plain(json.loads(r.person_data)) for r in table.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_leads_from_the_earlier_copies_to_the_later(spark, data_dir, tmp_path, folder):
    root, run = sf_root(data_dir, folder), person.DEFAULT_RUN
    prior, _ = person._split_at_run(spark, root, run)
    before = _copies(person.curate_persons(prior, person._person_policies(spark, root)))
    after = _copies(person.person_curated_replace(spark, root))
    want = {k: "added" if k not in before else "removed" if k not in after else "changed"
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    feed = consumers.service_change_feed(spark, root).collect()
    assert {(r.service, r.bu_uid): r.change for r in feed} == want and len(feed) == len(want) > 0
    for r in feed:
        assert (None if r.person_data is None else _plain(json.loads(r.person_data))) == after.get((r.service, r.bu_uid))


def test_backfill_equals_curation_under_the_new_policies(spark, data_dir, tmp_path):
    root = sf_root(data_dir, "sf0.001")
    edits = pd.read_parquet(f"{root}/policy_edits.parquet")
    last = edits[edits.entity == "person"].sort_values(["edited_at", "edit_id"]).drop_duplicates("service", keep="last")
    policies = pd.read_parquet(f"{root}/service_policies.parquet")
    replaced = (policies.entity == "person") & policies.service.isin(last.service)
    edited = tmp_path / "edited"
    edited.mkdir()
    pd.concat([policies[~replaced], last.rename(columns={"edited_at": "updated_at"})[policies.columns]]).to_parquet(edited / "service_policies.parquet")
    for name in ("person_lines", "feed_requests"):
        os.symlink(f"{root}/{name}.parquet", edited / f"{name}.parquet")
    want = as_multiset(person.person_curation(spark, str(edited)).collect())
    assert as_multiset(consumers.person_policy_backfill(spark, root).collect()) == want


def test_an_edit_that_changes_nothing_rewrites_nothing(spark, data_dir, tmp_path):
    layers = consumers.stored_with_policies(spark, sf_root(data_dir, "sf0.001"), str(tmp_path / "out"))
    # Made-up edits: one service is new, one repeats its paths in another order and with a slash, one loses all paths.
    held = {r["service"]: r["paths"] for r in layers.commits.read(layers.commits.state(), consumers.POLICIES, consumers._POLICY).collect()}
    same, gone = [s for s in sorted(held) if len(held[s]) > 1][:2]
    edits = spark.createDataFrame([(1, "new one", ["personid", "/email"]), (2, same, ["/" + p.lstrip("/") for p in reversed(held[same])]), (3, gone, [])],
                                  "edit_id bigint, service string, paths array<string>").selectExpr("*", "TIMESTAMP_NTZ'2025-12-01' AS edited_at")
    before = layers.commits.state()
    assert consumers.backfill_policies(layers, edits) == sorted(["new one", gone])
    after = layers.commits.state()
    assert after["tables"]["current"] == before["tables"]["current"] and layers.history().count() > 0
    services = {r[0] for r in layers.final("curated").select("service").distinct().collect()}
    assert "new one" in services and gone not in services
    assert consumers.backfill_policies(layers, edits) == [] and layers.commits.state() == after
