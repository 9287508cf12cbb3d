"""Masks, views, layer publishing, CSV loads and safe table replacement.

Apart from the given tables, rows and file contents here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import governance
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import csv_folder_load, csv_scan, write_csv
from tests.compare import assert_matches_sql


def test_masked_patients_for_non_admin_and_admin(spark, sf001):
    # 'user003' is in 'Admin' (wrong case) and 'admin'; 'user011' only in 'admin ' (padded)
    masked = governance.masked_patients(spark, sf001, reader="user011@example.org")
    assert_matches_sql(masked, sf001, governance.MASKED_PATIENTS_SQL, drop=("ingested_at",))
    admin = governance.masked_patients(spark, sf001, reader="user002@example.org")
    raw = Lakehouse.for_session(spark).read("silver", "patients_silver")
    assert sorted(map(tuple, admin.collect())) == sorted(map(tuple, raw.collect()))
    # the stored table keeps real values
    assert raw.where(F.col("first_name") == "REDACTED").count() == 0


def test_masked_view_uses_current_user(spark, sf001):
    view = governance.masked_patients(spark, sf001)
    assert view.columns == ["patient_id", "first_name", "last_name", "gender", "birth_date", "race", "ethnicity", "ingested_at"]
    assert view.where(F.col("first_name") != "REDACTED").count() == 0
    assert view.where(F.col("birth_date").isNotNull()).count() == 0


def test_masked_patient_summary(spark, sf001):
    out = governance.masked_patient_summary(spark, sf001, reader="nobody")
    assert_matches_sql(out, sf001, governance.MASKED_PATIENT_SUMMARY_SQL)


def test_passthrough_views_follow_raw_table(spark, sf001):
    out = governance.passthrough_views(spark, sf001)
    assert_matches_sql(out, sf001, governance.PASSTHROUGH_PATIENTS_SQL)
    lake = Lakehouse.for_session(spark)
    assert lake.read("gold", "encounters").count() == spark.read.parquet(f"{sf001}/encounters.parquet").count()


def test_layer_publish_report(spark, sf001):
    rows = {(r.layer, r.table_name): r for r in governance.publish_patient_layers(spark, sf001).collect()}
    silver = rows[("silver", "patients_silver")]
    gold = rows[("gold", "patient_summary")]
    assert silver.comment == "Cleaned patients - Silver layer" and silver.quality == "silver"
    assert gold.quality is None and gold.comment.startswith("Gold: unified patient health profile")
    assert silver.rows == gold.rows
    again = {(r.layer, r.table_name): r.rows for r in governance.publish_patient_layers(spark, sf001).collect()}
    assert again[("silver", "patients_silver")] == silver.rows


def test_csv_round_trip_keeps_text(spark, sf001, scratch_dir):
    src = spark.read.parquet(f"{sf001}/patients.parquet")
    path = os.path.join(scratch_dir, "patients_csv")
    write_csv(src, path)
    back = csv_scan(spark, path, schema=src.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes)["BIRTHDATE"] == "date"
    assert inferred.where(F.col("GENDER") == "").count() == src.where(F.col("GENDER") == "").count()


def test_failed_overwrite_keeps_old_table(spark, sf001):
    lake = Lakehouse.for_session(spark)
    cond = spark.read.parquet(f"{sf001}/conditions.parquet")
    lake.overwrite(cond, "gold", "conditions_copy")
    lake.set_comment("gold", "conditions_copy", "conditions copy")
    lake.set_properties("gold", "conditions_copy", {"quality": "gold"})
    lake.set_column_comment("gold", "conditions_copy", "CODE", "the condition's code")
    lake.overwrite(cond, "gold", "conditions_copy")
    assert lake.column_comments("gold", "conditions_copy") == {"CODE": "the condition's code"}
    broken = cond.withColumn("CODE", F.when(F.col("CODE") > 0, F.assert_true(F.lit(False), "boom")).otherwise(F.col("CODE")))
    with pytest.raises(Exception):
        lake.overwrite(broken, "gold", "conditions_copy")
    kept = lake.read("gold", "conditions_copy")
    assert kept.count() == cond.count()
    assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in cond.schema]
    assert lake.comment("gold", "conditions_copy") == "conditions copy"
    assert lake.properties("gold", "conditions_copy") == {"quality": "gold"}


def test_csv_folder_load_skips_other_files(spark, sf001, scratch_dir):
    from tests.files import write_single_csv

    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    write_single_csv(spark, spark.read.parquet(f"{sf001}/patients.parquet"), os.path.join(folder, "Patients.csv"))
    write_single_csv(spark, spark.read.parquet(f"{sf001}/allergies.parquet"), os.path.join(folder, "X.CSV"))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    lake = Lakehouse.for_session(spark)
    rows = {r.table_name: r.rows for r in csv_folder_load(spark, folder, lake).collect()}
    assert rows == {"patients": spark.read.parquet(f"{sf001}/patients.parquet").count()}
    rows2 = {r.table_name: r.rows for r in csv_folder_load(spark, folder, lake).collect()}
    assert rows2 == rows


def test_validation_reports_missing_file_and_checks_the_rest(spark, sf001, scratch_dir):
    from carelake.operators.quality import validation_report
    from tests.files import write_single_csv

    paths = {}
    for name in ("patients", "claims"):
        paths[name] = os.path.join(scratch_dir, f"{name}.csv")
        write_single_csv(spark, spark.read.parquet(f"{sf001}/{name}.parquet"), paths[name])
    paths["encounters"] = os.path.join(scratch_dir, "encounters.csv")
    expected = {"patients": spark.read.parquet(f"{sf001}/patients.parquet").columns + ["EXTRA"]}
    rows = {(r.table_name, r.rule): r for r in validation_report(spark, paths, expected, lambda s, p: csv_scan(s, p)).collect()}
    assert rows[("encounters", "error")].success is False and rows[("encounters", "error")].failed is None
    assert rows[("encounters", "error")].column_name == "Table"
    assert rows[("patients", "columns_match_set")].failed == 1 and rows[("patients", "columns_match_set")].success is False
    assert rows[("patients", "key_not_null")].success is True and rows[("patients", "key_not_null")].column_name == "Id"
    assert rows[("claims", "key_not_null")].failed == 0


def test_bucketed_tables_join_without_shuffle(spark, sf001):
    lake = Lakehouse.for_session(spark)
    enc = spark.read.parquet(f"{sf001}/encounters.parquet").selectExpr("PATIENT AS patient_id", "TOTAL_CLAIM_COST AS cost")
    pat = spark.read.parquet(f"{sf001}/patients.parquet").selectExpr("Id AS patient_id", "GENDER AS gender")
    a = lake.overwrite(enc, "gold", "enc_bucketed", bucket_by=(4, ["patient_id"]))
    b = lake.overwrite(pat, "gold", "pat_bucketed", bucket_by=(4, ["patient_id"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "patient_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == enc.join(pat, "patient_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_csv_scan_infers_narrowest_types(spark, sf001, scratch_dir):
    from tests.files import write_single_csv

    path = os.path.join(scratch_dir, "encounters.csv")
    src = spark.read.parquet(f"{sf001}/encounters.parquet")
    write_single_csv(spark, src, path)
    types = dict(csv_scan(spark, path).dtypes)
    assert types["START"] == "timestamp" and types["STOP"] == "timestamp"
    assert types["TOTAL_CLAIM_COST"] == "double" and types["REASONCODE"] == "int"
    assert types["CODE"] == "string" and types["Id"] == "string"
    assert csv_scan(spark, path).count() == src.count()


def test_in_memory_catalog_tables_live_under_the_application(spark):
    lake = Lakehouse.for_session(spark)
    assert lake.root.endswith(f"/lakehouse/{spark.sparkContext.applicationId}")
    assert lake.root.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
