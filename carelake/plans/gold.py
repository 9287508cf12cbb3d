"""Gold layer: per-patient, per-encounter and per-claim views.

Shapes at scale
---------------
* ``patient_summary``: the three child tables are reduced to ``(PATIENT, kind)``,
  unioned and counted in one aggregate (map-side combined), then joined once
  to the cleaned patients. Child counts never multiply each other.
* ``clinical_view``: the latest condition and the latest imaging study per
  patient come from one ``min(struct)`` aggregate over the union of both
  tables - no window sorts a hot patient's rows in one task - then one join.
* ``financial_view``: latest ledger line per claim and latest encounter class
  per patient, both as ``min(struct)`` aggregates, then two left joins.
* ``kpi_summary``: one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.functions.scalar import Clock
from carelake.operators.relational import Child, Sort, add_child_counts, best_row_struct, latest_per_key, null_struct_like
from carelake.plans.silver import SILVER_ENCOUNTERS_SQL, silver_claims, silver_encounters, silver_patients
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import read_many, read_raw, read_raw_optional

# Table names and comments of the published gold tables.
GOLD_TABLES = {
    "patient_summary": "Gold: unified patient health profile (clinical + risk context)",
    "clinical_view": "Gold: encounters with the patient's latest condition and imaging study",
    "financial_view": "Gold: claims with their latest ledger line and the patient's latest encounter class",
    "kpi_summary": "Gold: encounter count and claim cost per patient",
}

PATIENT_COLUMNS = ("patient_id", "first_name", "last_name", "gender", "birth_date", "race", "ethnicity")

# Order of the ledger columns for "latest line": newest FROMDATE, then the smallest values.
LEDGER_ORDER = (
    Sort("FROMDATE", descending=True),
    Sort("AMOUNT"),
    Sort("OUTSTANDING"),
    Sort("PAYMENTS"),
    Sort("ADJUSTMENTS"),
)
LEDGER_OUTPUT = (
    ("FROMDATE", "transaction_date", "timestamp"),
    ("AMOUNT", "latest_transaction_amount", "double"),
    ("OUTSTANDING", "transaction_outstanding", "double"),
    ("PAYMENTS", "transaction_payments", "double"),
    ("ADJUSTMENTS", "transaction_adjustments", "double"),
)


def patient_summary(patients_clean: DataFrame, conditions: DataFrame, allergies: DataFrame, observations: DataFrame) -> DataFrame:
    """Cleaned patient demographics with condition, allergy and observation row counts.

    One row per cleaned patient row. Counts match PATIENT exactly and are 0 when
    there is no child row; orphans and NULL references count nowhere.
    """
    base = patients_clean.select(*PATIENT_COLUMNS)
    return add_child_counts(
        base,
        "patient_id",
        {
            "condition_count": Child(conditions, "PATIENT"),
            "allergy_count": Child(allergies, "PATIENT"),
            "observation_count": Child(observations, "PATIENT"),
        },
    )


def latest_clinical_per_patient(conditions: DataFrame, imaging: DataFrame) -> DataFrame:
    """``(_key, latest_condition, latest_imaging)`` per patient from one aggregate.

    Latest condition: the DESCRIPTION of the row with the greatest START, NULL
    START below every date, ties to the smallest DESCRIPTION (NULL last). Latest
    imaging: the same with SOP_DESCRIPTION by DATE.
    """
    cond_best = best_row_struct(conditions, [Sort("START", descending=True), Sort("DESCRIPTION")], ["DESCRIPTION"])
    img_best = best_row_struct(imaging, [Sort("DATE", descending=True), Sort("SOP_DESCRIPTION")], ["SOP_DESCRIPTION"])
    cond_null = null_struct_like(conditions, cond_best)
    img_null = null_struct_like(imaging, img_best)
    c_key = col_ci(conditions, "PATIENT").cast("string")
    i_key = col_ci(imaging, "PATIENT").cast("string")
    both = conditions.where(c_key.isNotNull()).select(
        c_key.alias("_key"), cond_best.alias("_c"), img_null.alias("_i")
    ).unionByName(
        imaging.where(i_key.isNotNull()).select(i_key.alias("_key"), cond_null.alias("_c"), img_best.alias("_i"))
    )
    best = both.groupBy("_key").agg(F.min("_c").alias("_c"), F.min("_i").alias("_i"))
    return best.select(
        "_key",
        F.col("_c._p0").alias("latest_condition"),
        F.col("_i._p0").alias("latest_imaging"),
    )


def clinical_view(encounters_clean: DataFrame, conditions: DataFrame, imaging: DataFrame) -> DataFrame:
    """Each cleaned encounter with its patient's latest condition and imaging study (over all time)."""
    latest = latest_clinical_per_patient(conditions, imaging)
    rest = [c for c in encounters_clean.columns if c != "patient_id"]
    joined = encounters_clean.join(latest, encounters_clean["patient_id"] == latest["_key"], "left")
    return joined.select(
        encounters_clean["patient_id"],
        *[encounters_clean[c] for c in rest],
        latest["latest_condition"],
        latest["latest_imaging"],
    )


def latest_ledger_line(ledger: DataFrame) -> DataFrame:
    """Per CLAIMID, the values of its latest line (see ``LEDGER_ORDER``)."""
    best = latest_per_key(ledger, "CLAIMID", LEDGER_ORDER, [src for src, _, _ in LEDGER_OUTPUT], key_alias="_claim")
    return best.select("_claim", *[F.col(src).cast(t).alias(out) for src, out, t in LEDGER_OUTPUT])


def latest_encounter_class(encounters_clean: DataFrame) -> DataFrame:
    """Per patient, the class of the latest cleaned encounter by start time (ties: smallest class)."""
    return latest_per_key(
        encounters_clean,
        "patient_id",
        [Sort("start_time", descending=True), Sort("encounter_class")],
        ["encounter_class"],
        key_alias="_patient",
    )


def financial_view(claims_clean: DataFrame, encounters_clean: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Each cleaned claim with its latest ledger line and the patient's latest encounter class.

    ``ledger=None`` means the ledger table does not exist: the five ledger
    columns are then typed NULLs. Nothing is summed.
    """
    claims = claims_clean.select("claim_id", "patient_id", "provider_id")
    if ledger is None:
        with_ledger = claims.select("*", *[F.lit(None).cast(t).alias(out) for _, out, t in LEDGER_OUTPUT])
    else:
        lines = latest_ledger_line(ledger)
        with_ledger = claims.join(lines, claims["claim_id"] == lines["_claim"], "left").drop("_claim")
    classes = latest_encounter_class(encounters_clean)
    joined = with_ledger.join(classes, with_ledger["patient_id"] == classes["_patient"], "left")
    return joined.select(
        *[with_ledger[c] for c in ("claim_id", "patient_id", "provider_id")],
        *[with_ledger[out] for _, out, _ in LEDGER_OUTPUT],
        classes["encounter_class"],
    )


def kpi_summary(encounters_clean: DataFrame) -> DataFrame:
    """Per patient: encounter rows, and the mean and sum of non-NULL claim costs."""
    return encounters_clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.avg("total_claim_cost").alias("avg_cost"),
        F.sum("total_claim_cost").alias("total_cost"),
    )


# -- jobs over a folder of raw tables ------------------------------------------

def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Lakehouse.for_session(spark).publish(df, "gold", name, comment=GOLD_TABLES[name])


def build_patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.patient_summary from the raw tables in ``source_dir``."""
    raw = read_many(spark, source_dir, ["patients", "conditions", "allergies", "observations"])
    df = patient_summary(silver_patients(raw["patients"]), raw["conditions"], raw["allergies"], raw["observations"])
    return _publish(spark, df, "patient_summary")


def build_clinical_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.clinical_view from the raw tables in ``source_dir``."""
    raw = read_many(spark, source_dir, ["encounters", "conditions", "imaging_studies"])
    df = clinical_view(silver_encounters(raw["encounters"], Clock.at()), raw["conditions"], raw["imaging_studies"])
    return _publish(spark, df, "clinical_view")


def build_financial_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.financial_view; a missing ledger table gives typed NULL ledger columns."""
    raw = read_many(spark, source_dir, ["claims", "encounters"])
    claims = silver_claims(raw["claims"])
    encounters = silver_encounters(raw["encounters"])
    ledger = read_raw_optional(spark, source_dir, "claims_transactions")
    return _publish(spark, financial_view(claims, encounters, ledger), "financial_view")


def build_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold.kpi_summary from the raw encounters in ``source_dir``."""
    df = kpi_summary(silver_encounters(read_raw(spark, source_dir, "encounters")))
    return _publish(spark, df, "kpi_summary")


# -- expected-result SQL (DuckDB dialect) over the raw tables ----------------------------

PATIENT_SUMMARY_SQL = """
SELECT p.Id AS patient_id, p.FIRST AS first_name, p.LAST AS last_name, p.GENDER AS gender,
       p.BIRTHDATE AS birth_date, p.RACE AS race, p.ETHNICITY AS ethnicity,
       (SELECT COUNT(*) FROM conditions WHERE PATIENT = p.Id) AS condition_count,
       (SELECT COUNT(*) FROM allergies WHERE PATIENT = p.Id) AS allergy_count,
       (SELECT COUNT(*) FROM observations WHERE PATIENT = p.Id) AS observation_count
FROM patients p WHERE p.Id IS NOT NULL AND p.GENDER IN ('M', 'F', 'O', 'U')
"""

CLINICAL_VIEW_SQL = f"""
SELECT patient_id, visit.* EXCLUDE (patient_id),
       (SELECT DESCRIPTION FROM conditions AS c WHERE c.PATIENT = visit.patient_id
        ORDER BY c.START DESC NULLS LAST, DESCRIPTION NULLS LAST LIMIT 1) AS latest_condition,
       (SELECT SOP_DESCRIPTION FROM imaging_studies AS i WHERE i.PATIENT = visit.patient_id
        ORDER BY i.DATE DESC NULLS LAST, SOP_DESCRIPTION NULLS LAST LIMIT 1) AS latest_imaging
FROM ({SILVER_ENCOUNTERS_SQL}) AS visit
"""

FINANCIAL_VIEW_SQL = """
WITH sc AS (
  SELECT Id AS claim_id, PATIENTID AS patient_id, PROVIDERID AS provider_id
  FROM claims WHERE Id IS NOT NULL AND PATIENTID IS NOT NULL AND SERVICEDATE IS NOT NULL),
lt AS (SELECT * FROM (
  SELECT CLAIMID, FROMDATE, AMOUNT, OUTSTANDING, PAYMENTS, ADJUSTMENTS,
         ROW_NUMBER() OVER (PARTITION BY CLAIMID ORDER BY FROMDATE DESC NULLS LAST, AMOUNT ASC NULLS LAST,
           OUTSTANDING ASC NULLS LAST, PAYMENTS ASC NULLS LAST, ADJUSTMENTS ASC NULLS LAST) AS rn
  FROM claims_transactions) WHERE rn = 1),
lc AS (SELECT * FROM (
  SELECT PATIENT, ENCOUNTERCLASS, ROW_NUMBER() OVER (PARTITION BY PATIENT
         ORDER BY START DESC NULLS LAST, ENCOUNTERCLASS ASC NULLS LAST) AS rn
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL) WHERE rn = 1)
SELECT sc.claim_id, sc.patient_id, sc.provider_id,
       lt.FROMDATE AS transaction_date, lt.AMOUNT AS latest_transaction_amount,
       lt.OUTSTANDING AS transaction_outstanding, lt.PAYMENTS AS transaction_payments,
       lt.ADJUSTMENTS AS transaction_adjustments, lc.ENCOUNTERCLASS AS encounter_class
FROM sc LEFT JOIN lt ON lt.CLAIMID = sc.claim_id LEFT JOIN lc ON lc.PATIENT = sc.patient_id
"""

FINANCIAL_VIEW_WITHOUT_LEDGER_SQL = """
WITH sc AS (
  SELECT Id AS claim_id, PATIENTID AS patient_id, PROVIDERID AS provider_id
  FROM claims WHERE Id IS NOT NULL AND PATIENTID IS NOT NULL AND SERVICEDATE IS NOT NULL),
lc AS (SELECT * FROM (
  SELECT PATIENT, ENCOUNTERCLASS, ROW_NUMBER() OVER (PARTITION BY PATIENT
         ORDER BY START DESC NULLS LAST, ENCOUNTERCLASS ASC NULLS LAST) AS rn
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL) WHERE rn = 1)
SELECT sc.claim_id, sc.patient_id, sc.provider_id,
       CAST(NULL AS TIMESTAMPTZ) AS transaction_date, CAST(NULL AS DOUBLE) AS latest_transaction_amount,
       CAST(NULL AS DOUBLE) AS transaction_outstanding, CAST(NULL AS DOUBLE) AS transaction_payments,
       CAST(NULL AS DOUBLE) AS transaction_adjustments, lc.ENCOUNTERCLASS AS encounter_class
FROM sc LEFT JOIN lc ON lc.PATIENT = sc.patient_id
"""

KPI_SUMMARY_SQL = """
SELECT PATIENT AS patient_id, CAST(COUNT(*) AS BIGINT) AS encounter_count,
       AVG(TOTAL_CLAIM_COST) AS avg_cost, SUM(TOTAL_CLAIM_COST) AS total_cost
FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL
GROUP BY PATIENT
"""
