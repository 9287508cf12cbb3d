"""Entry-point jobs over the golden case written as CSV files (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from carelake.functions.scalar import Clock
from carelake.plans.bronze import BRONZE
from carelake.plans.governance import register_raw_tables
from carelake.plans.jobs import governance_batch_job, incremental_refresh, sql_models_run
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import write_csv
from tests.files import write_single_csv
from tests.golden import AS_OF, tables


def _upper_model(prompts: pd.Series) -> pd.Series:
    return "reply to " + prompts.str.len().astype(str)


def test_incremental_refresh_counts_and_rerun(spark, scratch_dir):
    raw = tables(spark)
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    sources = {}
    for entity in BRONZE:
        folder = os.path.join(scratch_dir, "landing", entity)
        write_csv(raw[entity].coalesce(1), os.path.join(scratch_dir, "stage", entity))
        os.makedirs(folder)
        for name in os.listdir(os.path.join(scratch_dir, "stage", entity)):
            if name.endswith(".csv"):
                os.rename(os.path.join(scratch_dir, "stage", entity, name), os.path.join(folder, name))
        sources[entity] = folder
    schemas = {e: raw[e].schema for e in BRONZE}
    streams = os.path.join(scratch_dir, "streams")
    first = {(r.layer, r.table_name): r.rows for r in incremental_refresh(lake, sources, streams, Clock.at(AS_OF), schemas).collect()}
    expected = {("bronze", BRONZE[e].table): raw[e].count() for e in BRONZE}
    expected.update(
        {
            ("silver", "patients_silver"): 3,
            ("silver", "claims_silver"): 2,
            ("silver", "encounters_silver"): 4,
            ("gold", "patient_summary"): 3,
            ("gold", "clinical_view"): 4,
            ("gold", "financial_view"): 2,
            ("gold", "kpi_summary"): 3,
        }
    )
    assert first == expected
    stamps = lake.read("gold", "clinical_view").select("ingested_at").distinct().collect()
    later = Clock.at(AS_OF + dt.timedelta(days=1))
    again = {(r.layer, r.table_name): r.rows for r in incremental_refresh(lake, sources, streams, later, schemas).collect()}
    assert again == expected
    assert lake.read("gold", "clinical_view").select("ingested_at").distinct().collect() == stamps
    spark.sql("DROP TABLE gold.patient_summary")
    incremental_refresh(lake, sources, streams, later, schemas)
    assert lake.read("gold", "clinical_view").select("ingested_at").distinct().collect() != stamps
    summary = {r.patient_id: (r.condition_count, r.allergy_count, r.observation_count) for r in lake.read("gold", "patient_summary").collect()}
    assert summary == {"p1": (3, 0, 2), "p2": (2, 1, 0), "p4": (0, 0, 0)}


def test_sql_models_run_reports_views_tables_and_tests(spark, scratch_dir):
    raw = tables(spark)
    folder = os.path.join(scratch_dir, "raw")
    for name in ("patients", "encounters", "claims"):
        raw[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    register_raw_tables(lake, folder, ("patients", "encounters", "claims"))
    out = {(r.name, r.kind): r.rows for r in sql_models_run(lake, raw, _upper_model).collect()}
    assert out[("patients", "view")] == 5 and out[("encounters", "view")] == 5 and out[("claims", "view")] == 3
    assert out[("medications", "table")] == 4 and out[("conditions", "table")] == 7
    assert out[("encounters.STOP.not_null", "test")] == 2
    assert out[("patients.Id.unique", "test")] == 0
    assert sum(1 for _, kind in out if kind == "test") == 14
    meds = lake.read("gold", "medications").collect()
    assert {r.description: r.medication_meaning for r in meds}["Insulin"].startswith("reply to ")


def test_governance_run(spark, scratch_dir):
    raw = tables(spark)
    folder = os.path.join(scratch_dir, "raw_csv")
    os.makedirs(folder)
    for name in ("patients", "encounters", "claims", "conditions"):
        write_single_csv(spark, raw[name], os.path.join(folder, f"{name}.csv"))
    members = spark.createDataFrame([("boss", "admin")], "user_name string, group_name string")
    write_single_csv(spark, members, os.path.join(folder, "group_members.csv"))
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    rows = governance_batch_job(lake, folder, _upper_model).collect()
    loaded = {r.object: r.rows for r in rows if r.step == "load"}
    assert loaded == {"patients": 5, "encounters": 5, "claims": 3, "conditions": 7, "group_members": 1}
    validate = {(r.object, r.detail): r.rows for r in rows if r.step == "validate"}
    assert validate[("patients", "key_not_null")] == 0
    assert {r.object: r.rows for r in rows if r.step == "silver"} == {"patients_silver": 3, "claims_silver": 2, "encounters_silver": 4}
    assert {r.detail for r in rows if r.step == "document"} == {"ok"}
    masked = lake.read("silver", "patients_silver_masked")
    assert masked.where(F.col("first_name") != "REDACTED").count() == 0
