"""Streaming jobs equal their batch counterparts."""

from __future__ import annotations

import pandas as pd

from strata.plans import courses, population
from strata.streaming import gather, layers

from conftest import as_multiset, sf_root


def test_course_layers_stream_equals_refresh(spark, data_dir):
    root = sf_root(data_dir, "odd")
    assert as_multiset(layers.course_layers_stream(spark, root).collect()) == \
        as_multiset(courses.course_refresh(spark, root).collect())


def test_lookup_gather_stream(spark, data_dir):
    root = sf_root(data_dir, "odd")
    streamed = {(r.run_id, r.buid): (list(r.student_terms), list(r.faculty_terms))
                for r in gather.streaming_lookup_gather(spark, root).collect()}
    batch = {(r.run_id, r.buid): (list(r.student_terms), list(r.faculty_terms))
             for r in population.person_detail_gather(spark, root).collect()}
    roles = {}
    for r in population.population_roles(spark, root).collect():
        roles.setdefault((r.run_id, r.id), set()).add(r.role)
    lookups = pd.read_parquet(f"{root}/term_lookups.parquet")
    final = lookups[(lookups.http_status == 200) | (lookups.attempt >= 5)]
    final_roles = {}
    for r in final.itertuples(index=False):
        final_roles.setdefault((r.run_id, r.buid), set()).add(r.role)
    want = set()
    for key, rs in roles.items():
        expected = rs & {"student", "faculty"}
        if expected and expected <= final_roles.get(key, set()):
            want.add(key)
    assert set(streamed) == want
    for key, value in streamed.items():
        assert value == batch[key]


def _land_in_parts(src_root, dst, parts):
    """Copy the odd tables, with person_lines cut into `parts` files in arrival order."""
    import os

    os.makedirs(dst, exist_ok=True)
    for name in ("feed_requests", "service_policies"):
        pd.read_parquet(f"{src_root}/{name}.parquet").to_parquet(f"{dst}/{name}.parquet")
    lines = pd.read_parquet(f"{src_root}/person_lines.parquet").sort_values(["received_at", "request_id", "line_no"])
    size = -(-len(lines) // parts)
    return [lines.iloc[i * size:(i + 1) * size] for i in range(parts)]


def test_person_layers_resume_after_stop(spark, data_dir, tmp_path):
    from strata.plans import person

    src = sf_root(data_dir, "odd")
    land = str(tmp_path / "landing")
    chunks = _land_in_parts(src, land, 3)
    out = str(tmp_path / "layers")
    # first run sees two files, then stops; the third file lands and the job resumes
    (tmp_path / "landing" / "person_lines.parquet").mkdir()
    chunks[0].to_parquet(f"{land}/person_lines.parquet/part-0000.parquet")
    chunks[1].to_parquet(f"{land}/person_lines.parquet/part-0001.parquet")
    layers.run_person_layers(spark, land, out)
    # with it land copies of older lines, which must change nothing
    pd.concat([chunks[0].iloc[::3], chunks[2]]).to_parquet(f"{land}/person_lines.parquet/part-0002.parquet")
    resumed = layers.run_person_layers(spark, land, out)
    assert as_multiset(resumed.final("current").select("bu_uid", "person_data", "modified_date").collect()) == \
        as_multiset(person.person_refresh(spark, src).collect())
    history = spark.read.parquet(f"{out}/history").drop("load_id", "fp").collect()
    assert as_multiset(history) == as_multiset(person.person_change_history(spark, src).collect())
    curated = resumed.final("curated").collect()
    assert as_multiset(curated) == as_multiset(person.person_curation(spark, src).collect())
