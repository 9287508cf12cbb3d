"""Approximate reports within their stated error, and the schema-level reports."""

from __future__ import annotations

import math

import pytest

from carelake.plans import analytics, checks
from carelake.plans.silver import silver_encounters
from tests.compare import duck_rows


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_patients_per_condition_within_5_percent(spark, source):
    got = {r.description: r.approx_patients for r in analytics.report_approx_distinct_patients_per_condition(spark, source).collect()}
    _, exact = duck_rows(source, "SELECT DESCRIPTION, COUNT(DISTINCT PATIENT) FROM conditions GROUP BY 1")
    assert len(got) == len(exact)
    for desc, n in exact:
        assert abs(got[desc] - n) <= 0.05 * n


def test_patients_per_payer_within_5_percent(spark, source):
    got = {r.payer_id: r.approx_patients for r in analytics.report_approx_patients_per_payer(spark, source).collect()}
    _, exact = duck_rows(
        source,
        "SELECT PAYER, COUNT(DISTINCT PATIENT) FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for payer, n in exact:
        assert abs(got[payer] - n) <= 0.05 * n


def test_cost_quantiles_within_rank_error(spark, source):
    enc = silver_encounters(spark.read.parquet(f"{source}/encounters.parquet"))
    values: dict = {}
    for r in enc.select("encounter_class", "total_claim_cost").collect():
        if r.total_claim_cost is not None:
            values.setdefault(r.encounter_class, []).append(r.total_claim_cost)
    for r in analytics.report_approx_cost_quantiles_by_class(spark, source).collect():
        vals = sorted(values.get(r.encounter_class, []))
        assert r.n == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None and r.p99 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9


def test_frequent_codes_bounds(spark, source):
    got = {r.code: r.approx_rows for r in analytics.report_frequent_observation_codes(spark, source).collect()}
    _, counts = duck_rows(source, "SELECT CODE, COUNT(*) FROM observations GROUP BY 1")
    total = sum(n for _, n in counts)
    for code, n in counts:
        if n >= 0.012 * total:
            assert code in got and abs(got[code] - n) <= 0.01 * n
        if n < 0.008 * total:
            assert code not in got


def test_null_profile_counts_every_column(spark, source):
    rows = checks.check_column_null_profile(spark, source).collect()
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in rows}
    for table in ("patients", "group_members", "observations"):
        cols, _ = duck_rows(source, f"SELECT * FROM {table} LIMIT 0")
        for c in cols:
            _, ((n, nulls),) = duck_rows(source, f'SELECT COUNT(*), COUNT(*) FILTER (WHERE "{c}" IS NULL) FROM {table}')
            assert got[(table, c)] == (n, nulls)
    assert len({t for t, _ in got}) == 10


def test_snake_case_report(spark, sf001):
    rows = {(r.table_name, r.source_name): r.target_name for r in checks.check_snake_case_columns(spark, sf001).collect()}
    assert rows[("patients", "HEALTHCARE_EXPENSES")] == "healthcare_expenses"
    assert rows[("claims", "LASTBILLEDDATE1")] == "lastbilleddate1"
    assert rows[("patients", "Id")] == "id"
    assert len({t for t, _ in rows}) == 9
