"""Properties over generated rows: row counts kept, counts add up, partitioning does not matter.

All rows are generated (made up) by hypothesis for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.functions.columns import snake_case
from carelake.functions.scalar import Clock
from carelake.operators.quality import rule_counts
from carelake.operators.relational import Sort, latest_per_key, latest_per_key_window
from carelake.plans import gold, silver
from carelake.plans.bronze import BRONZE

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.sampled_from(["p1", "p2", "p3", " p1", "P1", None])
genders = st.sampled_from(["M", "F", "O", "U", "m", " M", "", None])
days = st.one_of(st.none(), st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)))
texts = st.sampled_from(["Asthma", "asthma", "Gout ", "", None])
costs = st.one_of(st.none(), st.floats(-100, 100, allow_nan=False).map(lambda x: round(x, 2)))


def _patients(spark, rows):
    return spark.createDataFrame(
        [(i, g, b, "F", "L", None, None) for i, g, b in rows],
        "Id string, GENDER string, BIRTHDATE date, FIRST string, LAST string, RACE string, ETHNICITY string",
    )


def _children(spark, rows):
    return spark.createDataFrame(rows, "PATIENT string, START date, DESCRIPTION string")


@SETTINGS
@given(st.lists(st.tuples(ids, genders, days), max_size=8), st.lists(st.tuples(ids, days, texts), max_size=12))
def test_patient_summary_keeps_one_row_per_clean_patient(spark, patients, children):
    clean = silver.silver_patients(_patients(spark, patients))
    kids = _children(spark, children)
    out = gold.patient_summary(clean, kids, kids.limit(0), kids)
    assert out.count() == clean.count()
    total = sum(r.condition_count for r in out.collect())
    ids_clean = [r.patient_id for r in clean.collect()]
    assert total == sum(ids_clean.count(c[0]) for c in children if c[0] is not None)


@SETTINGS
@given(st.lists(st.tuples(ids, genders, days), max_size=10))
def test_rule_counts_add_up_to_rows(spark, patients):
    df = _patients(spark, patients).selectExpr("*", "CAST(NULL AS DATE) AS DEATHDATE")
    for r in rule_counts(df, BRONZE["patients"].rules, Clock.at(dt.datetime(2025, 1, 1)), "patients").collect():
        assert r.failed_rows + r.passed_rows == len(patients)


@SETTINGS
@given(st.lists(st.tuples(ids, days, texts), max_size=12), st.integers(1, 5))
def test_latest_per_key_ignores_partitioning_and_matches_window(spark, rows, parts):
    df = _children(spark, rows).repartition(parts)
    sorts = [Sort("START", descending=True), Sort("DESCRIPTION")]
    agg = sorted((r.PATIENT, r.DESCRIPTION) for r in latest_per_key(df, "PATIENT", sorts, ["DESCRIPTION"]).collect() if r.PATIENT is not None)
    win = sorted((r.PATIENT, r.DESCRIPTION) for r in latest_per_key_window(df, "PATIENT", sorts).collect() if r.PATIENT is not None)
    assert agg == win


@SETTINGS
@given(st.lists(st.tuples(ids, st.sampled_from(["wellness", "Wellness", None]), costs), max_size=10), st.integers(1, 4))
def test_kpi_summary_ignores_partitioning(spark, rows, parts):
    enc = spark.createDataFrame(
        [(f"e{i}", dt.datetime(2020, 1, 1), p, c, cost) for i, (p, c, cost) in enumerate(rows)],
        "Id string, START timestamp, PATIENT string, ENCOUNTERCLASS string, TOTAL_CLAIM_COST double",
    )
    for col, t in [("STOP", "timestamp"), ("ORGANIZATION", "string"), ("PROVIDER", "string"), ("PAYER", "string"), ("CODE", "string"),
                   ("DESCRIPTION", "string"), ("BASE_ENCOUNTER_COST", "double"), ("PAYER_COVERAGE", "double"),
                   ("REASONCODE", "bigint"), ("REASONDESCRIPTION", "string")]:
        enc = enc.selectExpr("*", f"CAST(NULL AS {t}) AS {col}")
    one = sorted(map(tuple, gold.kpi_summary(silver.silver_encounters(enc.coalesce(1))).collect()))
    many = sorted(map(tuple, gold.kpi_summary(silver.silver_encounters(enc.repartition(parts))).collect()))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:2] == b[:2]
        assert (a[2] is None) == (b[2] is None) and (a[2] is None or abs(a[2] - b[2]) < 1e-9)


@given(st.text(alphabet="aAbBzZ09_- ", min_size=1, max_size=12))
def test_snake_case_is_lower_and_never_doubles_a_separator(name):
    out = snake_case(name)
    assert out == out.lower()
    if "__" not in name and "  " not in name and "--" not in name and "_ " not in name and " _" not in name and "-_" not in name and "_-" not in name:
        assert "__" not in out
