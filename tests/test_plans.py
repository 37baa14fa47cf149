"""Plan shape: no single-partition stage over entity data, filters reach the scans."""

from __future__ import annotations

import pytest

from strata.plans import courses, person, population

from conftest import sf_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    person.person_change_history, person.person_current_state, person.person_curation,
    courses.course_change_history, population.population_summary, population.person_detail_gather,
])
def test_no_single_partition_exchange(spark, data_dir, fn):
    plan = _plan(fn(spark, sf_root(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan


def test_status_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(population.population_summary(spark, sf_root(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan


def test_history_reads_parsed_lines_once(spark, data_dir):
    plan = _plan(person.person_change_history(spark, sf_root(data_dir, "sf0.001")))
    assert "ArrowEvalPython" not in plan
