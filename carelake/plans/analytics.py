"""Operational reports over the cleaned and raw health tables.

Every report is a grouped aggregate with map-side combining. Distinct counts
per group are planned by Spark as a two-level aggregate whose first shuffle is
on ``(group, patient)``, so one huge group is spread over many tasks. Where a
report needs a per-row value from another table (a patient's gender or birth
date), the big table is first reduced per ``(patient, group)`` and only then
joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from pyspark.sql.window import Window

from carelake.functions.scalar import utc_date, utc_year
from carelake.operators.relational import Child, add_child_counts, top_k_per_group
from carelake.plans.gold import FINANCIAL_VIEW_SQL, financial_view
from carelake.plans.silver import silver_claims, silver_encounters, silver_patients
from carelake.sources.raw import read_raw, read_raw_optional

# Relative standard deviation asked of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000
# Share of all rows from which an observation code counts as frequent.
FREQUENT_SHARE = 0.01


def encounter_cost_by_class(encounters_clean: DataFrame) -> DataFrame:
    return encounters_clean.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.avg("total_claim_cost").alias("avg_cost"),
        F.sum("total_claim_cost").alias("total_cost"),
    )


def encounter_cost_by_payer(encounters_clean: DataFrame) -> DataFrame:
    return encounters_clean.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.countDistinct("patient_id").alias("patient_count"),
        F.sum("total_claim_cost").alias("total_cost"),
        F.sum("payer_coverage").alias("total_coverage"),
    )


def patient_activity_counts(patients_clean: DataFrame, encounters: DataFrame, claims: DataFrame, medications: DataFrame, imaging: DataFrame) -> DataFrame:
    """Per cleaned patient row: encounters, claims, prescriptions and imaging studies on file."""
    return add_child_counts(
        patients_clean.select("patient_id"),
        "patient_id",
        {
            "encounter_count": Child(encounters, "PATIENT"),
            "claim_count": Child(claims, "PATIENTID"),
            "medication_count": Child(medications, "PATIENT"),
            "imaging_count": Child(imaging, "PATIENT"),
        },
    )


def claim_balance_by_patient(financial: DataFrame) -> DataFrame:
    """Per patient: claims, claims without any ledger line, and latest outstanding and payment totals."""
    no_line = (
        F.col("transaction_date").isNull()
        & F.col("latest_transaction_amount").isNull()
        & F.col("transaction_outstanding").isNull()
        & F.col("transaction_payments").isNull()
        & F.col("transaction_adjustments").isNull()
    )
    return financial.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count_if(no_line).alias("claims_without_lines"),
        F.sum("transaction_outstanding").alias("outstanding_total"),
        F.sum("transaction_payments").alias("payments_total"),
    )


def top_conditions_by_gender(patients_clean: DataFrame, conditions: DataFrame, k: int = 5) -> DataFrame:
    """Per gender code, the k most frequent condition descriptions of its patients."""
    pairs = patients_clean.select("patient_id", "gender").distinct()
    key = col_ci(conditions, "PATIENT")
    per_patient = conditions.where(key.isNotNull()).groupBy(
        key.alias("_pid"), col_ci(conditions, "DESCRIPTION").alias("description")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_patient.join(pairs, per_patient["_pid"] == pairs["patient_id"], "inner")
    counts = joined.groupBy("gender", "description").agg(F.sum("_n").cast("bigint").alias("condition_rows"))
    ranked = top_k_per_group(counts, "gender", "description", "condition_rows", k)
    return ranked.select("gender", F.col("rank").cast("int").alias("rank"), "description", "condition_rows")


def top_observation_codes(observations: DataFrame, k: int = 10) -> DataFrame:
    """The k codes with most rows, with their distinct patients."""
    counts = observations.groupBy(col_ci(observations, "CODE").alias("code")).agg(
        F.count(F.lit(1)).alias("observation_rows"),
        F.countDistinct(col_ci(observations, "PATIENT")).alias("patient_count"),
    )
    return counts.orderBy(F.col("observation_rows").desc(), F.col("code").asc_nulls_last()).limit(k)


def provider_claim_counts(claims_clean: DataFrame) -> DataFrame:
    return claims_clean.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.countDistinct("patient_id").alias("patient_count"),
        F.sum("outstanding1").alias("outstanding_total"),
    )


def encounters_per_year(encounters_clean: DataFrame) -> DataFrame:
    """Cleaned encounters per UTC calendar year of their start and class."""
    return encounters_clean.groupBy(utc_year(F.col("start_time")).alias("year"), "encounter_class").agg(
        F.count(F.lit(1)).alias("encounter_count")
    )


def medication_cost_by_description(medications: DataFrame) -> DataFrame:
    return medications.groupBy(col_ci(medications, "DESCRIPTION").alias("description")).agg(
        F.count(F.lit(1)).alias("prescriptions"),
        F.sum(col_ci(medications, "DISPENSES")).cast("bigint").alias("total_dispenses"),
        F.sum(col_ci(medications, "TOTALCOST")).alias("total_cost"),
        F.avg(col_ci(medications, "BASE_COST")).alias("avg_base_cost"),
    )


def condition_age_at_onset(patients_clean: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per condition description, the mean patient age (days / 365.25) when it started.

    Conditions are first counted per ``(patient, description, start)``, then
    paired with each cleaned row of the patient; day counts are summed as
    integers so the mean does not depend on summation order.
    """
    key = col_ci(conditions, "PATIENT")
    reduced = conditions.where(key.isNotNull()).groupBy(
        key.alias("_pid"),
        col_ci(conditions, "DESCRIPTION").alias("description"),
        col_ci(conditions, "START").alias("_start"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    births = patients_clean.select("patient_id", "birth_date")
    pairs = reduced.join(births, reduced["_pid"] == births["patient_id"], "inner")
    days = F.datediff(F.col("_start"), F.col("birth_date"))
    grouped = pairs.groupBy("description").agg(
        F.sum("_n").cast("bigint").alias("pairs"),
        F.sum(F.when(days.isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("aged_pairs"),
        F.sum(days.cast("bigint") * F.col("_n")).alias("_days"),
    )
    return grouped.select(
        "description",
        "pairs",
        "aged_pairs",
        (F.try_divide(F.col("_days").cast("double"), F.col("aged_pairs")) / F.lit(365.25)).alias("avg_onset_age"),
    )


def imaging_by_modality(imaging: DataFrame) -> DataFrame:
    return imaging.groupBy(
        col_ci(imaging, "MODALITY_CODE").alias("modality_code"),
        col_ci(imaging, "BODYSITE_DESCRIPTION").alias("bodysite_description"),
    ).agg(
        F.count(F.lit(1)).alias("studies"),
        F.countDistinct(col_ci(imaging, "PATIENT")).alias("patient_count"),
        F.count_if(col_ci(imaging, "SOP_CODE").isNull()).alias("sop_missing"),
    )


def totals_per_claim(ledger: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    """Per ``CLAIMID``, as ``_claim``: its ``ledger_lines`` and the sum of each amount.

    Lines that share an Id are resent copies of one line and count once. Lines
    without an Id are lines of their own; they are added up per claim in the
    first aggregate, so they never gather in one group.
    """
    rows = ledger.select(
        col_ci(ledger, "Id").alias("_line"), col_ci(ledger, "CLAIMID").alias("_of"), *[a.alias(name) for name, a in amounts.items()]
    )
    unnamed = F.col("_line").isNull()
    lines = rows.groupBy("_line", F.when(unnamed, F.col("_of")).alias("_unnamed_of")).agg(
        F.min("_of").alias("_claim"),
        F.when(unnamed, F.count(F.lit(1))).otherwise(F.lit(1)).alias("_lines"),
        *[F.when(unnamed, F.sum(name)).otherwise(F.min(name)).alias(name) for name in amounts],
    )
    return lines.groupBy("_claim").agg(F.sum("_lines").alias("ledger_lines"), *[F.sum(name).alias(name) for name in amounts])


def charge_amount(ledger: DataFrame) -> Column:
    """AMOUNT of a charge, NULL on other lines."""
    return F.when(col_ci(ledger, "TYPE") == F.lit("CHARGE"), col_ci(ledger, "AMOUNT"))


def claim_ledger_totals(claims_clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per cleaned claim: its ledger lines and their charge, payment, adjustment and transfer totals.

    Resent copies of a line count once. Claims without lines get 0 lines and NULL totals.
    """
    amounts = {
        "charge_total": charge_amount(ledger),
        "payment_total": col_ci(ledger, "PAYMENTS"),
        "adjustment_total": col_ci(ledger, "ADJUSTMENTS"),
        "transfer_total": col_ci(ledger, "TRANSFERS"),
    }
    totals = totals_per_claim(ledger, amounts)
    claims = claims_clean.select("claim_id", "patient_id")
    joined = claims.join(totals, claims["claim_id"] == totals["_claim"], "left")
    return joined.select(
        "claim_id",
        "patient_id",
        F.coalesce(F.col("ledger_lines"), F.lit(0)).cast("bigint").alias("ledger_lines"),
        "charge_total",
        "payment_total",
        "adjustment_total",
        "transfer_total",
    )


def claim_ledger_reconciliation(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each claim's open balance against its ledger, with ledger lines whose claim is missing.

    The ledger's balance is charges less payments and adjustments; transfers only
    move it between payers. Amounts are added as exact cents, NULL as 0. ``status``
    is ``balanced``, ``differs``, ``no_ledger`` or ``no_claim``.
    """

    def cents(amount: Column) -> Column:
        return F.coalesce(amount.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    amounts = {
        "charges": cents(charge_amount(ledger)),
        "payments": cents(col_ci(ledger, "PAYMENTS")),
        "adjustments": cents(col_ci(ledger, "ADJUSTMENTS")),
    }
    totals = totals_per_claim(ledger, amounts).where(F.col("_claim").isNotNull())
    open_parts = [cents(col_ci(claims, name)) for name in ("OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP")]
    balances = claims.select(col_ci(claims, "Id").alias("_id"), sum(open_parts[1:], open_parts[0]).alias("claim_balance"))
    both = balances.join(totals, F.col("_id") == F.col("_claim"), "full").withColumn(
        "ledger_balance", F.col("charges") - F.col("payments") - F.col("adjustments")
    )
    both = both.withColumn("difference", F.col("ledger_balance") - F.col("claim_balance"))
    status = (
        F.when(F.col("ledger_balance").isNull(), "no_ledger")
        .when(F.col("claim_balance").isNull(), "no_claim")
        .when(F.col("difference") == 0, "balanced")
        .otherwise("differs")
    )
    numbers = ("charges", "payments", "adjustments", "ledger_balance", "claim_balance", "difference")
    return both.select(
        F.coalesce("_id", "_claim").alias("claim_id"), *[F.col(n).cast("double").alias(n) for n in numbers], status.alias("status")
    )


#: A finite decimal number between blanks.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def number_in_text(text: Column) -> Column:
    """The finite number that a text states; NULL for other text, such as ``5d``, ``NaN`` or ``1,000``."""
    value = F.regexp_extract(text, NUMBER_TEXT, 1).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def observation_value_quartiles(observations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per observation code and unit: how many values are numbers, and their quartiles from a sketch.

    A quartile is one of the values; its rank is off by at most about ``1 / accuracy`` of their number.
    """
    values = observations.select(
        col_ci(observations, "CODE").alias("code"),
        col_ci(observations, "UNITS").alias("unit"),
        number_in_text(col_ci(observations, "VALUE")).alias("_value"),
    )
    found = values.groupBy("code", "unit").agg(
        F.count("_value").alias("n"), F.percentile_approx("_value", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return found.select("code", "unit", "n", *[F.col("_q")[k].alias(name) for k, name in enumerate(("p25", "p50", "p75"))])


def observation_value_stats(observations: DataFrame) -> DataFrame:
    """Per observation code and unit: rows, values that read as finite numbers, and their mean, minimum and maximum.

    VALUE is text; surrounding spaces are allowed in a number. Codes and units
    group exactly as stored, NULL included.
    """
    value = number_in_text(col_ci(observations, "VALUE"))
    return observations.groupBy(
        col_ci(observations, "CODE").alias("code"), col_ci(observations, "UNITS").alias("units")
    ).agg(
        F.count(F.lit(1)).alias("observation_rows"),
        F.count(value).alias("numeric_rows"),
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def payer_coverage_by_year(encounters_clean: DataFrame) -> DataFrame:
    """Per payer and UTC start year: encounters, claim cost, payer coverage and the covered share of cost."""
    agg = encounters_clean.groupBy("payer_id", utc_year(F.col("start_time")).alias("year")).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("total_cost"),
        F.sum("payer_coverage").alias("total_coverage"),
    )
    ratio = F.when(F.col("total_cost") != 0, F.col("total_coverage") / F.col("total_cost"))
    return agg.select("payer_id", "year", "encounter_count", "total_cost", "total_coverage", ratio.alias("coverage_ratio"))


def patient_timeline_gaps(encounters_clean: DataFrame) -> DataFrame:
    """Per patient: visit days, first and last visit day, and the longest gap between consecutive visit days.

    Visits are reduced to distinct ``(patient, UTC day)`` pairs first (map-side
    combined), so the per-patient window that finds consecutive days holds at
    most one row per calendar day - bounded by the calendar, not by how many
    encounters a heavily monitored patient has.
    """
    days = encounters_clean.groupBy("patient_id", utc_date(F.col("start_time")).alias("visit_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("patient_id").orderBy("visit_day")
    gaps = days.select("patient_id", "visit_day", "_n", F.datediff("visit_day", F.lag("visit_day").over(w)).alias("_gap"))
    return gaps.groupBy("patient_id").agg(
        F.sum("_n").cast("bigint").alias("encounter_count"),
        F.count(F.lit(1)).alias("visit_days"),
        F.min("visit_day").alias("first_visit"),
        F.max("visit_day").alias("last_visit"),
        F.max("_gap").alias("longest_gap_days"),
    )


# Encounter class of a hospital stay, compared exactly, and the readmission window in days.
INPATIENT_CLASS = "inpatient"
READMISSION_DAYS = 30


def inpatient_readmissions(encounters_clean: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Per UTC year: inpatient stay days and those that follow the patient's previous stay day closely.

    A stay day is a distinct (patient, UTC start day) of an encounter whose class
    is exactly ``inpatient``. It is a readmission when the same patient's
    previous stay day is at most ``within_days`` days earlier. Rows are reduced
    to stay days before the per-patient window, so a window partition is
    bounded by the calendar.
    """
    stays = (
        encounters_clean.where(F.col("encounter_class") == F.lit(INPATIENT_CLASS))
        .select("patient_id", utc_date(F.col("start_time")).alias("stay_day"))
        .distinct()
    )
    w = Window.partitionBy("patient_id").orderBy("stay_day")
    gaps = stays.select("stay_day", F.datediff("stay_day", F.lag("stay_day").over(w)).alias("_gap"))
    per_year = gaps.groupBy(F.year("stay_day").alias("year")).agg(
        F.count(F.lit(1)).alias("stay_days"),
        F.count_if(F.col("_gap") <= within_days).alias("readmissions"),
    )
    return per_year.select("year", "stay_days", "readmissions", (F.col("readmissions") / F.col("stay_days")).alias("readmission_rate"))


# -- approximate reports ----------------------------------------------------------

def approx_distinct_patients_per_condition(conditions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per condition description."""
    return conditions.groupBy(col_ci(conditions, "DESCRIPTION").alias("description")).agg(
        F.approx_count_distinct(col_ci(conditions, "PATIENT"), rsd).cast("double").alias("approx_patients")
    )


def approx_patients_per_payer(encounters_clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return encounters_clean.groupBy("payer_id").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients")
    )


def approx_cost_quantiles_by_class(encounters_clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of claim cost per class from a quantile sketch; n is exact."""
    q = F.percentile_approx("total_claim_cost", [0.5, 0.9, 0.99], accuracy)
    agg = encounters_clean.groupBy("encounter_class").agg(
        F.count("total_claim_cost").alias("n"), q.alias("_q")
    )
    return agg.select(
        "encounter_class",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def frequent_observation_codes(observations: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Codes holding at least ``share`` of all observation rows, with their row counts.

    The total is a scalar subquery that Spark runs once, over a scan that reads
    no column; the per-code counts are combined map-side, so only distinct codes
    per task are shuffled. The counts are exact, which is within any stated error.
    """
    total = observations.agg(F.count(F.lit(1))).scalar()
    counts = observations.groupBy(col_ci(observations, "CODE").alias("code")).agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows")
    )
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


# -- jobs ------------------------------------------------------------------------

def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def report_encounter_cost_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounter_cost_by_class(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_encounter_cost_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounter_cost_by_payer(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_patient_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_activity_counts(
        silver_patients(_raw(spark, source_dir, "patients")),
        _raw(spark, source_dir, "encounters"),
        _raw(spark, source_dir, "claims"),
        _raw(spark, source_dir, "medications"),
        _raw(spark, source_dir, "imaging_studies"),
    )


def report_claim_balance_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    financial = financial_view(
        silver_claims(_raw(spark, source_dir, "claims")),
        silver_encounters(_raw(spark, source_dir, "encounters")),
        read_raw_optional(spark, source_dir, "claims_transactions"),
    )
    return claim_balance_by_patient(financial)


def report_top_conditions_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_conditions_by_gender(silver_patients(_raw(spark, source_dir, "patients")), _raw(spark, source_dir, "conditions"))


def report_top_observation_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_observation_codes(_raw(spark, source_dir, "observations"))


def report_provider_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return provider_claim_counts(silver_claims(_raw(spark, source_dir, "claims")))


def report_encounters_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return encounters_per_year(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_medication_cost_by_description(spark: SparkSession, source_dir: str) -> DataFrame:
    return medication_cost_by_description(_raw(spark, source_dir, "medications"))


def report_condition_age_at_onset(spark: SparkSession, source_dir: str) -> DataFrame:
    return condition_age_at_onset(silver_patients(_raw(spark, source_dir, "patients")), _raw(spark, source_dir, "conditions"))


def report_imaging_by_modality(spark: SparkSession, source_dir: str) -> DataFrame:
    return imaging_by_modality(_raw(spark, source_dir, "imaging_studies"))


def report_approx_distinct_patients_per_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_patients_per_condition(_raw(spark, source_dir, "conditions"))


def report_approx_patients_per_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_patients_per_payer(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_approx_cost_quantiles_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_cost_quantiles_by_class(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_frequent_observation_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_observation_codes(_raw(spark, source_dir, "observations"))


def report_claim_ledger_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_ledger_totals(silver_claims(_raw(spark, source_dir, "claims")), _raw(spark, source_dir, "claims_transactions"))


def report_claim_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_ledger_reconciliation(_raw(spark, source_dir, "claims"), _raw(spark, source_dir, "claims_transactions"))


def report_observation_value_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return observation_value_quartiles(_raw(spark, source_dir, "observations"))


def report_observation_value_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return observation_value_stats(_raw(spark, source_dir, "observations"))


def report_payer_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return payer_coverage_by_year(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_patient_timeline_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return patient_timeline_gaps(silver_encounters(_raw(spark, source_dir, "encounters")))


def report_inpatient_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return inpatient_readmissions(silver_encounters(_raw(spark, source_dir, "encounters")))


# -- expected-result SQL (DuckDB dialect) over the raw tables ----------------------------

_SILVER_ENCOUNTERS = """(SELECT Id AS encounter_id, PATIENT AS patient_id, PAYER AS payer_id,
  ENCOUNTERCLASS AS encounter_class, START AS start_time, TOTAL_CLAIM_COST AS total_claim_cost,
  PAYER_COVERAGE AS payer_coverage
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL)"""

_SILVER_PATIENTS = """(SELECT Id AS patient_id, GENDER AS gender, BIRTHDATE AS birth_date
  FROM patients WHERE Id IS NOT NULL AND GENDER IN ('M', 'F', 'O', 'U'))"""

_SILVER_CLAIMS = """(SELECT Id AS claim_id, PATIENTID AS patient_id, PROVIDERID AS provider_id,
  OUTSTANDING1 AS outstanding1
  FROM claims WHERE Id IS NOT NULL AND PATIENTID IS NOT NULL AND SERVICEDATE IS NOT NULL)"""

ENCOUNTER_COST_BY_CLASS_SQL = f"""
SELECT encounter_class, CAST(COUNT(*) AS BIGINT) AS encounter_count,
       AVG(total_claim_cost) AS avg_cost, SUM(total_claim_cost) AS total_cost
FROM {_SILVER_ENCOUNTERS} GROUP BY encounter_class
"""

ENCOUNTER_COST_BY_PAYER_SQL = f"""
SELECT payer_id, CAST(COUNT(*) AS BIGINT) AS encounter_count,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patient_count,
       SUM(total_claim_cost) AS total_cost, SUM(payer_coverage) AS total_coverage
FROM {_SILVER_ENCOUNTERS} GROUP BY payer_id
"""

PATIENT_ACTIVITY_COUNTS_SQL = f"""
SELECT p.patient_id,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS encounter_count,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS claim_count,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS medication_count,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS imaging_count
FROM {_SILVER_PATIENTS} p
LEFT JOIN (SELECT PATIENT AS k, COUNT(*) AS n FROM encounters GROUP BY PATIENT) e ON e.k = p.patient_id
LEFT JOIN (SELECT PATIENTID AS k, COUNT(*) AS n FROM claims GROUP BY PATIENTID) c ON c.k = p.patient_id
LEFT JOIN (SELECT PATIENT AS k, COUNT(*) AS n FROM medications GROUP BY PATIENT) m ON m.k = p.patient_id
LEFT JOIN (SELECT PATIENT AS k, COUNT(*) AS n FROM imaging_studies GROUP BY PATIENT) i ON i.k = p.patient_id
"""

TOP_CONDITIONS_BY_GENDER_SQL = f"""
WITH pairs AS (SELECT DISTINCT patient_id, gender FROM {_SILVER_PATIENTS}),
counts AS (
  SELECT p.gender, c.DESCRIPTION AS description, COUNT(*) AS condition_rows
  FROM conditions c JOIN pairs p ON c.PATIENT = p.patient_id
  GROUP BY p.gender, c.DESCRIPTION),
ranked AS (
  SELECT gender, description, condition_rows,
         ROW_NUMBER() OVER (PARTITION BY gender ORDER BY condition_rows DESC, description ASC NULLS LAST) AS rank
  FROM counts)
SELECT gender, CAST(rank AS INTEGER) AS rank, description, CAST(condition_rows AS BIGINT) AS condition_rows
FROM ranked WHERE rank <= 5
"""

TOP_OBSERVATION_CODES_SQL = """
SELECT CODE AS code, CAST(COUNT(*) AS BIGINT) AS observation_rows,
       CAST(COUNT(DISTINCT PATIENT) AS BIGINT) AS patient_count
FROM observations GROUP BY CODE
ORDER BY observation_rows DESC, code ASC NULLS LAST LIMIT 10
"""

PROVIDER_CLAIM_COUNTS_SQL = f"""
SELECT provider_id, CAST(COUNT(*) AS BIGINT) AS claim_count,
       CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patient_count,
       SUM(outstanding1) AS outstanding_total
FROM {_SILVER_CLAIMS} GROUP BY provider_id
"""

ENCOUNTERS_PER_YEAR_SQL = f"""
SELECT CAST(EXTRACT(year FROM timezone('UTC', start_time)) AS INTEGER) AS year, encounter_class,
       CAST(COUNT(*) AS BIGINT) AS encounter_count
FROM {_SILVER_ENCOUNTERS} GROUP BY 1, 2
"""

MEDICATION_COST_BY_DESCRIPTION_SQL = """
SELECT DESCRIPTION AS description, CAST(COUNT(*) AS BIGINT) AS prescriptions,
       CAST(SUM(DISPENSES) AS BIGINT) AS total_dispenses, SUM(TOTALCOST) AS total_cost,
       AVG(BASE_COST) AS avg_base_cost
FROM medications GROUP BY DESCRIPTION
"""

CONDITION_AGE_AT_ONSET_SQL = f"""
SELECT c.DESCRIPTION AS description, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(COUNT(datediff('day', p.birth_date, c.START)) AS BIGINT) AS aged_pairs,
       AVG(datediff('day', p.birth_date, c.START) / 365.25) AS avg_onset_age
FROM conditions c JOIN {_SILVER_PATIENTS} p ON c.PATIENT = p.patient_id
GROUP BY c.DESCRIPTION
"""

IMAGING_BY_MODALITY_SQL = """
SELECT MODALITY_CODE AS modality_code, BODYSITE_DESCRIPTION AS bodysite_description,
       CAST(COUNT(*) AS BIGINT) AS studies, CAST(COUNT(DISTINCT PATIENT) AS BIGINT) AS patient_count,
       CAST(COUNT(*) FILTER (WHERE SOP_CODE IS NULL) AS BIGINT) AS sop_missing
FROM imaging_studies GROUP BY 1, 2
"""

CLAIM_BALANCE_BY_PATIENT_SQL = """
WITH f AS ({financial})
SELECT patient_id, CAST(COUNT(*) AS BIGINT) AS claim_count,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL AND latest_transaction_amount IS NULL
            AND transaction_outstanding IS NULL AND transaction_payments IS NULL
            AND transaction_adjustments IS NULL) AS BIGINT) AS claims_without_lines,
       SUM(transaction_outstanding) AS outstanding_total, SUM(transaction_payments) AS payments_total
FROM f GROUP BY patient_id
""".format(financial=FINANCIAL_VIEW_SQL)

CLAIM_LEDGER_TOTALS_SQL = f"""
WITH lines AS (
  SELECT Id, any_value(CLAIMID) AS claim, any_value(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT END) AS charge,
         any_value(PAYMENTS) AS payments, any_value(ADJUSTMENTS) AS adjustments, any_value(TRANSFERS) AS transfers
  FROM claims_transactions WHERE Id IS NOT NULL GROUP BY Id
  UNION ALL
  SELECT Id, CLAIMID, CASE WHEN TYPE = 'CHARGE' THEN AMOUNT END, PAYMENTS, ADJUSTMENTS, TRANSFERS
  FROM claims_transactions WHERE Id IS NULL),
totals AS (
  SELECT claim, COUNT(*) AS n, SUM(charge) AS charge_total, SUM(payments) AS payment_total,
         SUM(adjustments) AS adjustment_total, SUM(transfers) AS transfer_total
  FROM lines GROUP BY claim)
SELECT c.claim_id, c.patient_id, CAST(COALESCE(t.n, 0) AS BIGINT) AS ledger_lines,
       t.charge_total, t.payment_total, t.adjustment_total, t.transfer_total
FROM {_SILVER_CLAIMS} c LEFT JOIN totals t ON t.claim = c.claim_id
"""

CLAIM_LEDGER_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (coalesce(Id, 'row ' || rowid)) CLAIMID AS claim,
         CASE WHEN TYPE = 'CHARGE' THEN CAST(AMOUNT AS DECIMAL(18, 2)) END AS charge,
         CAST(PAYMENTS AS DECIMAL(18, 2)) AS payment, CAST(ADJUSTMENTS AS DECIMAL(18, 2)) AS adjustment
  FROM (SELECT *, row_number() OVER () AS rowid FROM claims_transactions)),
ledger AS (
  SELECT claim, coalesce(SUM(charge), 0) AS charges, coalesce(SUM(payment), 0) AS payments,
         coalesce(SUM(adjustment), 0) AS adjustments, charges - payments - adjustments AS balance
  FROM lines WHERE claim IS NOT NULL GROUP BY claim),
open AS (
  SELECT Id, CAST(coalesce(OUTSTANDING1, 0) AS DECIMAL(18, 2)) + CAST(coalesce(OUTSTANDING2, 0) AS DECIMAL(18, 2))
         + CAST(coalesce(OUTSTANDINGP, 0) AS DECIMAL(18, 2)) AS balance
  FROM claims)
SELECT coalesce(o.Id, l.claim) AS claim_id, CAST(l.charges AS DOUBLE) AS charges, CAST(l.payments AS DOUBLE) AS payments,
       CAST(l.adjustments AS DOUBLE) AS adjustments, CAST(l.balance AS DOUBLE) AS ledger_balance,
       CAST(o.balance AS DOUBLE) AS claim_balance, CAST(l.balance - o.balance AS DOUBLE) AS difference,
       CASE WHEN l.claim IS NULL THEN 'no_ledger' WHEN o.balance IS NULL THEN 'no_claim'
            WHEN l.balance = o.balance THEN 'balanced' ELSE 'differs' END AS status
FROM open o FULL JOIN ledger l ON o.Id = l.claim
"""

_NUMBERS = """(
  SELECT CODE AS code, UNITS AS unit,
         CASE WHEN regexp_full_match(trim(VALUE), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS number
  FROM observations)"""

OBSERVATION_VALUE_STATS_SQL = f"""
SELECT code, unit AS units, CAST(COUNT(*) AS BIGINT) AS observation_rows, CAST(COUNT(number) AS BIGINT) AS numeric_rows,
       AVG(number) AS avg_value, MIN(number) AS min_value, MAX(number) AS max_value
FROM {_NUMBERS} GROUP BY 1, 2
"""

# Exact quartiles; the sketch gives the same ones for groups that it need not compress.
OBSERVATION_VALUE_QUARTILES_SQL = f"""
SELECT code, unit, CAST(COUNT(number) AS BIGINT) AS n, quantile_disc(number, 0.25) AS p25,
       quantile_disc(number, 0.5) AS p50, quantile_disc(number, 0.75) AS p75
FROM {_NUMBERS} GROUP BY 1, 2
"""

PAYER_COVERAGE_BY_YEAR_SQL = f"""
SELECT payer_id, year, encounter_count, total_cost, total_coverage,
       CASE WHEN total_cost <> 0 THEN total_coverage / total_cost END AS coverage_ratio
FROM (
  SELECT payer_id, CAST(EXTRACT(year FROM timezone('UTC', start_time)) AS INTEGER) AS year,
         CAST(COUNT(*) AS BIGINT) AS encounter_count, SUM(total_claim_cost) AS total_cost,
         SUM(payer_coverage) AS total_coverage
  FROM {_SILVER_ENCOUNTERS} GROUP BY 1, 2)
"""

PATIENT_TIMELINE_GAPS_SQL = f"""
WITH days AS (
  SELECT patient_id, CAST(timezone('UTC', start_time) AS DATE) AS visit_day, COUNT(*) AS n
  FROM {_SILVER_ENCOUNTERS} GROUP BY 1, 2),
gaps AS (
  SELECT *, datediff('day', LAG(visit_day) OVER (PARTITION BY patient_id ORDER BY visit_day), visit_day) AS gap
  FROM days)
SELECT patient_id, CAST(SUM(n) AS BIGINT) AS encounter_count, CAST(COUNT(*) AS BIGINT) AS visit_days,
       MIN(visit_day) AS first_visit, MAX(visit_day) AS last_visit, CAST(MAX(gap) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY patient_id
"""

INPATIENT_READMISSIONS_SQL = f"""
WITH stays AS (
  SELECT DISTINCT patient_id, CAST(timezone('UTC', start_time) AS DATE) AS stay_day
  FROM {_SILVER_ENCOUNTERS} WHERE encounter_class = 'inpatient'),
gaps AS (
  SELECT stay_day, datediff('day', LAG(stay_day) OVER (PARTITION BY patient_id ORDER BY stay_day), stay_day) AS gap
  FROM stays)
SELECT CAST(year(stay_day) AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS stay_days,
       CAST(COUNT(*) FILTER (WHERE gap <= 30) AS BIGINT) AS readmissions,
       COUNT(*) FILTER (WHERE gap <= 30) / COUNT(*) AS readmission_rate
FROM gaps GROUP BY 1
"""
