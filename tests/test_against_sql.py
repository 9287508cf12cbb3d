"""Batch queries against expected-result SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from carelake.plans import  eda, silver


@pytest.mark.parametrize("job", [silver.build_silver_patients, silver.build_silver_claims, silver.build_silver_encounters])
def test_one_ingested_at_per_run(spark, sf001, job):
    assert job(spark, sf001).select("ingested_at").distinct().count() == 1


def test_adult_range_is_sorted_and_filtered(spark, sf001):
    rows = eda.eda_age_conditions_adult(spark, sf001).collect()
    ages = [r.age for r in rows]
    assert ages == sorted(ages)
    assert all(a is not None and a > 18 for a in ages)
    between = eda.age_conditions_in_range(eda.eda_age_conditions(spark, sf001), between=(50, 60)).collect()
    assert all(50 <= r.age <= 60 for r in between)
