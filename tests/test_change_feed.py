"""The feed of changed costs: batches, repeats and copies that follow it. All rows are made up."""

from __future__ import annotations

import pytest

from carelake.plans.change_feed import FIGURES, apply_changes, costs_after, patient_costs, publish_changes, read_changes

STATES = [
    {"a": (1, 10.0), "b": (2, None), "c": (3, 0.3)},
    {"a": (1, 10.0), "b": (2, 0.0), "d": (1, 5.0)},
    {"a": (1, 10.0), "b": (2, 0.0), "d": (1, 5.0)},
    {"c": (3, 0.3), "d": (1, None)},
]


def figures(spark, state):
    return spark.createDataFrame([(patient, *values) for patient, values in state.items()], FIGURES)


def as_state(df):
    return {r.patient_id: (r["count"], r.cost) for r in df.collect()}


def test_copies_follow_the_feed(spark, scratch_dir):
    copy = figures(spark, {})
    for number, state in enumerate(STATES, 1):
        changes = publish_changes(figures(spark, state), scratch_dir, number)
        expected = changes.sort("patient_id").collect()
        assert publish_changes(figures(spark, state), scratch_dir, number).sort("patient_id").collect() == expected
        copy = apply_changes(copy, changes)
        assert as_state(copy) == as_state(costs_after(spark, scratch_dir)) == state
    kinds = [{r.patient_id: r.change for r in read_changes(spark, scratch_dir, n).collect()} for n in range(1, len(STATES) + 1)]
    assert kinds == [dict.fromkeys("abc", "insert"), {"b": "update", "c": "delete", "d": "insert"}, {}, {"a": "delete", "b": "delete", "c": "insert", "d": "update"}]
    assert as_state(costs_after(spark, scratch_dir, 2)) == STATES[1]
    with pytest.raises(ValueError, match="comes before 4"):
        publish_changes(figures(spark, {}), scratch_dir, 0)


def test_cents_are_exact_in_any_order(spark):
    rows = [("p", c) for c in [0.1] * 10 + [1e9, 0.005, None]] + [("q", None)]
    table = spark.createDataFrame(rows, "patient_id string, total_claim_cost double")
    assert as_state(patient_costs(table)) == as_state(patient_costs(table.sort("total_claim_cost"))) == {"p": (13, 1_000_000_001.01), "q": (1, None)}
