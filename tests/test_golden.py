"""Hand-worked results on the golden case."""

from __future__ import annotations

from decimal import Decimal

import pytest

from carelake.functions.masking import PATIENT_MASKS, apply_column_masks, reader_in_group
from carelake.functions.scalar import Clock
from carelake.operators.quality import rule_counts
from carelake.plans import analytics, checks, eda, gold, silver
from carelake.plans.bronze import BRONZE
from tests.golden import AS_OF, tables


@pytest.fixture(scope="module")
def raw(spark):
    return tables(spark)


def _violations(df, entity):
    rows = rule_counts(df, BRONZE[entity].rules, Clock.at(AS_OF), entity).collect()
    return {r.rule: r.failed_rows for r in rows if r.failed_rows}


def test_silver_filters(raw):
    assert sorted(r.patient_id for r in silver.silver_patients(raw["patients"]).collect()) == ["p1", "p2", "p4"]
    assert sorted(r.claim_id for r in silver.silver_claims(raw["claims"]).collect()) == ["c1", "c2"]
    assert sorted(r.encounter_id for r in silver.silver_encounters(raw["encounters"]).collect()) == ["e1", "e2", "e3", "e5"]


def test_silver_claims_code_is_null_when_absent(raw):
    out = silver.silver_claims(raw["claims"])
    assert len(out.columns) == 33 and dict(out.dtypes)["code"] == "bigint"
    assert out.where("code IS NOT NULL").count() == 0


def test_patient_rules_count_null_as_violation(raw):
    assert _violations(raw["patients"], "patients") == {
        "birth_date_not_null": 1,
        "valid_birth_date": 2,
        "non_negative_age": 2,
        "valid_gender": 2,
    }


def test_encounter_rules_guard_nulls(raw):
    assert _violations(raw["encounters"], "encounters") == {
        "start_not_null": 1,
        "valid_start": 1,
        "start_before_stop": 1,
        "non_negative_total_cost": 1,
    }


def test_passed_plus_failed_is_rows(raw):
    for r in rule_counts(raw["encounters"], BRONZE["encounters"].rules, Clock.at(AS_OF), "encounters").collect():
        assert r.failed_rows + r.passed_rows == 5


def test_source_checks(raw):
    tbl = dict(raw)
    failures = {(r.table_name, r.column_name, r.test): r.failures for r in checks.source_checks(tbl).collect() if r.failures}
    assert failures == {
        ("patients", "BIRTHDATE", "not_null"): 1,
        ("encounters", "START", "not_null"): 1,
        ("encounters", "STOP", "not_null"): 2,
        ("claims", "PATIENTID", "not_null"): 1,
        ("allergies", "PATIENT", "not_null"): 1,
    }


def test_patient_summary_counts(raw):
    out = gold.patient_summary(silver.silver_patients(raw["patients"]), raw["conditions"], raw["allergies"], raw["observations"])
    got = {r.patient_id: (r.condition_count, r.allergy_count, r.observation_count) for r in out.collect()}
    assert got == {"p1": (3, 0, 2), "p2": (2, 1, 0), "p4": (0, 0, 0)}


def test_clinical_view_latest(raw):
    out = gold.clinical_view(silver.silver_encounters(raw["encounters"]), raw["conditions"], raw["imaging_studies"])
    got = {r.encounter_id: (r.latest_condition, r.latest_imaging) for r in out.collect()}
    assert got == {"e1": ("Diabetes", None), "e2": ("Diabetes", None), "e3": ("Asthma", "X-ray"), "e5": (None, None)}
    assert out.columns[0] == "patient_id" and out.columns[-2:] == ["latest_condition", "latest_imaging"]


def test_financial_view_takes_latest_row(raw):
    enc = silver.silver_encounters(raw["encounters"])
    out = gold.financial_view(silver.silver_claims(raw["claims"]), enc, raw["claims_transactions"])
    got = {r.claim_id: (r.latest_transaction_amount, r.transaction_outstanding, r.encounter_class) for r in out.collect()}
    assert got == {"c1": (None, 20.0, "emergency"), "c2": (None, None, "inpatient")}


def test_financial_view_without_ledger(raw):
    enc = silver.silver_encounters(raw["encounters"])
    out = gold.financial_view(silver.silver_claims(raw["claims"]), enc, None)
    assert len(out.columns) == 9
    assert dict(out.dtypes)["transaction_date"] == "timestamp"
    assert out.where("transaction_outstanding IS NOT NULL").count() == 0
    assert {r.claim_id: r.encounter_class for r in out.collect()} == {"c1": "emergency", "c2": "inpatient"}


def test_kpi_summary(raw):
    out = gold.kpi_summary(silver.silver_encounters(raw["encounters"]))
    got = {r.patient_id: (r.encounter_count, r.avg_cost, r.total_cost) for r in out.collect()}
    assert got == {"p1": (2, 100.0, 100.0), "p2": (1, -50.0, -50.0), "p4": (1, None, None)}


def test_age_conditions_and_adult_range(raw):
    rows = eda.age_conditions(raw["patients"], raw["conditions"])
    got = {r.id: (r.age, r.num_conditions) for r in rows.collect()}
    assert got == {"p1": (Decimal(71), 3), "p2": (None, 1), "p3": (Decimal(10), 1)}
    assert dict(rows.dtypes)["age"] == "decimal(13,0)"
    assert [r.id for r in eda.age_conditions_in_range(rows).collect()] == ["p1"]


def test_top_medications_tie_at_cut(raw):
    rows = eda.top_medications(raw["medications"], k=2).collect()
    assert [(r.description, r.total_prescriptions) for r in rows] == [("Insulin", 2), ("Aspirin", 1)]


def test_masks_for_non_admin(spark, raw):
    members = spark.createDataFrame([("boss", "admin")], "user_name string, group_name string")
    clean = silver.silver_patients(raw["patients"])
    masked = apply_column_masks(clean, PATIENT_MASKS, reader_in_group(members, "someone")).collect()
    assert {r.first_name for r in masked} == {"REDACTED"} and {r.last_name for r in masked} == {"REDACTED"}
    assert {r.birth_date for r in masked} == {None}
    shown = apply_column_masks(clean, PATIENT_MASKS, reader_in_group(members, "boss")).collect()
    assert {r.first_name for r in shown} == {"Ada", "Ben", None}


def test_claim_balance(raw):
    enc = silver.silver_encounters(raw["encounters"])
    fin = gold.financial_view(silver.silver_claims(raw["claims"]), enc, raw["claims_transactions"])
    got = {r.patient_id: (r.claim_count, r.claims_without_lines, r.outstanding_total) for r in analytics.claim_balance_by_patient(fin).collect()}
    assert got == {"p1": (1, 0, 20.0), "p2": (1, 1, None)}
