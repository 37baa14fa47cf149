"""Sketch-based population totals stay within the promised error of the exact ones."""

from __future__ import annotations

import pytest

from strata.plans import population

from conftest import sf_root


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approx_summary_within_tolerance(spark, data_dir, sf):
    root = sf_root(data_dir, sf)
    exact = {r.run_id: r for r in population.population_summary(spark, root).collect()}
    approx = {r.run_id: r for r in population.approx_population_summary(spark, root).collect()}
    assert set(exact) == set(approx)
    for run, e in exact.items():
        for col in ("total", "students", "faculty", "both", "other_only"):
            x, y = getattr(e, col), getattr(approx[run], col)
            assert y >= 0
            assert abs(x - y) <= (3 if x < 100 else 0.03 * x), (run, col, x, y)
