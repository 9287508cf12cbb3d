"""Physical plans: no cartesian products, Python only where a model is called, filters pushed into scans."""

from __future__ import annotations

import pytest

from carelake.plans import analytics, care, checks, eda, gold, silver
from carelake.sources.raw import read_raw

BATCH_QUERIES = [
    ("patient_summary", lambda s, d: gold.patient_summary(silver.silver_patients(read_raw(s, d, "patients")), read_raw(s, d, "conditions"), read_raw(s, d, "allergies"), read_raw(s, d, "observations"))),
    ("clinical_view", lambda s, d: gold.clinical_view(silver.silver_encounters(read_raw(s, d, "encounters")), read_raw(s, d, "conditions"), read_raw(s, d, "imaging_studies"))),
    ("financial_view", lambda s, d: gold.financial_view(silver.silver_claims(read_raw(s, d, "claims")), silver.silver_encounters(read_raw(s, d, "encounters")), read_raw(s, d, "claims_transactions"))),
    ("age_conditions", eda.eda_age_conditions),
    ("top_medications", eda.eda_top_medications),
    ("rule_metrics", checks.check_bronze_rule_metrics),
    ("source_checks", lambda s, d: checks.source_checks({t.table: read_raw(s, d, t.table) for t in checks.SOURCE_TESTS})),
    ("peak_medications", care.report_peak_medications),
    ("payer_history", care.report_payer_history),
    ("condition_pairs", care.report_condition_pairs),
    ("duplicate_keys", checks.check_duplicate_keys),
    ("top_by_gender", analytics.report_top_conditions_by_gender),
    ("onset_age", analytics.report_condition_age_at_onset),
    ("timeline_gaps", analytics.report_patient_timeline_gaps),
    ("readmissions", analytics.report_inpatient_readmissions),
    ("frequent_codes", analytics.report_frequent_observation_codes),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,build", BATCH_QUERIES, ids=[q[0] for q in BATCH_QUERIES])
def test_no_cartesian_product_and_no_python(spark, sf001, name, build):
    plan = _plan(build(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, f"{name}: {bad}"


def test_silver_filters_reach_the_scan(spark, sf001):
    plan = _plan(silver.silver_encounters(read_raw(spark, sf001, "encounters")))
    assert "PushedFilters: [IsNotNull(Id), IsNotNull(PATIENT), IsNotNull(START)]" in plan
    plan = _plan(silver.silver_patients(read_raw(spark, sf001, "patients")))
    assert "In(GENDER, [F,M,O,U])" in plan


def test_child_counts_read_only_the_key(spark, sf001):
    plan = _plan(gold.patient_summary(silver.silver_patients(read_raw(spark, sf001, "patients")), read_raw(spark, sf001, "conditions"), read_raw(spark, sf001, "allergies"), read_raw(spark, sf001, "observations")))
    assert plan.count("ReadSchema: struct<PATIENT:string>") == 3


def test_latest_rows_use_one_aggregate_shuffle_not_a_window(spark, sf001):
    plan = _plan(gold.latest_clinical_per_patient(read_raw(spark, sf001, "conditions"), read_raw(spark, sf001, "imaging_studies")))
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_source_checks_scan_each_table_once(spark, sf001):
    plan = _plan(checks.source_checks({t.table: read_raw(spark, sf001, t.table) for t in checks.SOURCE_TESTS}))
    assert plan.count("FileScan parquet") == 7
