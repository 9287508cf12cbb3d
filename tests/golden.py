"""A small hand-built case with NULLs, ties, orphans and bad values (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc) if s else None


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    patients = spark.createDataFrame(
        [
            ("p1", _d("1950-01-01"), _d("2020-09-01"), "Ada", "Stone", "F", None, None),
            ("p2", _d("1990-06-15"), None, "Ben", "O'Neil", "M", None, None),
            ("p3", _d("2010-03-01"), _d("2020-03-01"), "Cy", "Vale", "X", None, None),
            ("p4", _d("2030-01-01"), None, None, "Wren", "U", None, None),
            ("p5", None, None, "Eli", "Moss", None, None, None),
        ],
        "Id string, BIRTHDATE date, DEATHDATE date, FIRST string, LAST string, GENDER string, RACE string, ETHNICITY string",
    )
    encounters = spark.createDataFrame(
        [
            ("e1", _t("2005-01-01T08:00:00"), _t("2005-01-01T09:00:00"), "p1", "wellness", 100.0),
            ("e2", _t("2019-01-01T08:00:00"), None, "p1", "emergency", None),
            ("e3", _t("2020-01-02T08:00:00"), _t("2020-01-01T08:00:00"), "p2", "inpatient", -50.0),
            ("e4", None, None, "p2", "wellness", 10.0),
            ("e5", _t("2024-01-01T08:00:00"), _t("2024-01-01T09:00:00"), "p4", "wellness", None),
        ],
        "Id string, START timestamp, STOP timestamp, PATIENT string, ENCOUNTERCLASS string, TOTAL_CLAIM_COST double",
    )
    for c, t in [
        ("ORGANIZATION", "string"),
        ("PROVIDER", "string"),
        ("PAYER", "string"),
        ("CODE", "string"),
        ("DESCRIPTION", "string"),
        ("BASE_ENCOUNTER_COST", "double"),
        ("PAYER_COVERAGE", "double"),
        ("REASONCODE", "bigint"),
        ("REASONDESCRIPTION", "string"),
    ]:
        encounters = encounters.selectExpr("*", f"CAST(NULL AS {t}) AS {c}")
    claims = spark.createDataFrame(
        [
            ("c1", "p1", "d1", "e1", _t("2005-01-01T08:00:00")),
            ("c2", "p2", "d1", "e3", _t("2020-01-02T08:00:00")),
            ("c3", None, "d2", None, _t("2020-01-02T08:00:00")),
        ],
        "Id string, PATIENTID string, PROVIDERID string, APPOINTMENTID string, SERVICEDATE timestamp",
    )
    from carelake.plans.silver import CLAIM_FIELDS

    for f in CLAIM_FIELDS:
        if f.source not in claims.columns and f.source != "CODE":
            claims = claims.selectExpr("*", f"CAST(NULL AS {f.data_type}) AS {f.source}")
    ledger = spark.createDataFrame(
        [
            ("t1", "c1", _t("2005-01-01T08:00:00"), 100.0, 0.0, 0.0, 100.0),
            ("t2", "c1", _t("2005-02-01T08:00:00"), None, 80.0, 0.0, 20.0),
        ],
        "Id string, CLAIMID string, FROMDATE timestamp, AMOUNT double, PAYMENTS double, ADJUSTMENTS double, OUTSTANDING double",
    )
    conditions = spark.createDataFrame(
        [
            (_d("2001-01-01"), "p1", 100, "Asthma"),
            (_d("2010-01-01"), "p1", 200, "Diabetes"),
            (None, "p1", 300, "Gout"),
            (_d("2015-05-05"), "p2", 400, None),
            (_d("2015-05-05"), "p2", 100, "Asthma"),
            (_d("2012-01-01"), "p3", 100, "Asthma"),
            (_d("2012-01-01"), "p9", 200, "Diabetes"),
        ],
        "START date, PATIENT string, CODE bigint, DESCRIPTION string",
    )
    allergies = spark.createDataFrame(
        [(_d("2000-01-01"), "p2", 500, "Peanut"), (_d("2001-01-01"), None, 500, "Peanut")],
        "START date, PATIENT string, CODE bigint, DESCRIPTION string",
    )
    observations = spark.createDataFrame(
        [(_t("2005-01-01T08:00:00"), "p1", "10-1", "Height"), (_t("2005-01-01T08:00:00"), "p1", "10-1", "Height")],
        "DATE timestamp, PATIENT string, CODE string, DESCRIPTION string",
    )
    imaging = spark.createDataFrame(
        [(None, "p2", "1.2.3", "X-ray")],
        "DATE timestamp, PATIENT string, SOP_CODE string, SOP_DESCRIPTION string",
    )
    medications = spark.createDataFrame(
        [("p1", "Insulin"), ("p2", "Insulin"), ("p1", "Statin"), ("p2", "Aspirin")],
        "PATIENT string, DESCRIPTION string",
    )
    return {
        "patients": patients,
        "encounters": encounters,
        "claims": claims,
        "claims_transactions": ledger,
        "conditions": conditions,
        "allergies": allergies,
        "observations": observations,
        "imaging_studies": imaging,
        "medications": medications,
    }
