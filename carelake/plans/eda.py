"""Exploratory reports: age against condition count, top medications and conditions,
and the length of generated summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.functions.scalar import age_years_rounded
from carelake.operators.relational import top_k_by_count
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import read_raw

TOP_K = 15


def age_conditions(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Raw patients joined to their raw conditions: rounded age at death and described conditions.

    One row per distinct ``(Id, BIRTHDATE, DEATHDATE)`` that has a condition.
    Conditions are counted per patient before the join, so a monitored patient
    with a huge history is one row on the join's probe side; a patient row
    present k times counts its conditions k times, as the pairwise join would.
    """
    key = col_ci(conditions, "PATIENT")
    per_patient = conditions.where(key.isNotNull()).groupBy(key.alias("_pid")).agg(
        F.count(col_ci(conditions, "DESCRIPTION")).alias("_described")
    )
    p = patients.select(
        col_ci(patients, "Id").alias("id"),
        col_ci(patients, "BIRTHDATE").alias("_birth"),
        col_ci(patients, "DEATHDATE").alias("_death"),
    )
    joined = p.join(per_patient, p["id"] == per_patient["_pid"], "inner")
    grouped = joined.groupBy("id", "_birth", "_death").agg(F.sum("_described").cast("bigint").alias("num_conditions"))
    return grouped.select("id", age_years_rounded(F.col("_death"), F.col("_birth")).alias("age"), "num_conditions")


def age_conditions_in_range(rows: DataFrame, above: int = 18, between: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose rounded age is above ``above`` or, when given, within ``between`` inclusive; sorted by age."""
    if between is not None:
        kept = rows.where(F.col("age").between(between[0], between[1]))
    else:
        kept = rows.where(F.col("age") > above)
    return kept.orderBy(F.col("age").asc())


def top_medications(medications: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most prescribed medication descriptions."""
    return top_k_by_count(medications, "DESCRIPTION", k, "total_prescriptions", out_name="description")


def top_conditions(conditions: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent condition descriptions."""
    return top_k_by_count(conditions, "DESCRIPTION", k, "total_conditions", out_name="description")


# Stored view over the generated allergy summaries.
SUMMARY_LENGTH_VIEW = """
SELECT
  CAST(AVG(LENGTH(ai_summary)) AS DOUBLE) AS avg_len,
  MIN(LENGTH(ai_summary)) AS min_len,
  MAX(LENGTH(ai_summary)) AS max_len
FROM {table}
"""


def summary_length(summaries: DataFrame, column: str = "ai_summary") -> DataFrame:
    """One row: mean, shortest and longest character length of the summaries (NULLs skipped)."""
    n = F.length(F.col(column))
    return summaries.agg(F.avg(n).alias("avg_len"), F.min(n).alias("min_len"), F.max(n).alias("max_len"))


def publish_summary_length_view(lake: Lakehouse, source_table: str = "gold.allergies") -> DataFrame:
    """Publish view gold.eda_ai_summary_length over the stored allergy summaries."""
    return lake.publish_view("gold", "eda_ai_summary_length", SUMMARY_LENGTH_VIEW.format(table=source_table))


# -- jobs ------------------------------------------------------------------------

def eda_age_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_conditions(read_raw(spark, source_dir, "patients"), read_raw(spark, source_dir, "conditions"))


def eda_age_conditions_adult(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_conditions_in_range(eda_age_conditions(spark, source_dir))


def eda_top_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_medications(read_raw(spark, source_dir, "medications"))


def eda_top_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_conditions(read_raw(spark, source_dir, "conditions"))


# -- expected-result SQL (DuckDB dialect) over the raw tables ----------------------------

AGE_CONDITIONS_SQL = """
WITH persons AS (SELECT Id, BIRTHDATE, DEATHDATE, COUNT(*) AS copies FROM patients GROUP BY ALL),
     diagnoses AS (SELECT PATIENT, COUNT(DESCRIPTION) AS named FROM conditions GROUP BY PATIENT)
SELECT Id AS id,
       CAST(ROUND((DEATHDATE - BIRTHDATE) / 365.25, 0) AS DECIMAL(13,0)) AS age,
       CAST(copies * named AS BIGINT) AS num_conditions
FROM persons JOIN diagnoses ON PATIENT = Id
"""

AGE_CONDITIONS_ADULT_SQL = f"""
SELECT * FROM ({AGE_CONDITIONS_SQL}) WHERE age > 18 ORDER BY age
"""

TOP_MEDICATIONS_SQL = """
SELECT DESCRIPTION AS description, CAST(COUNT(*) AS BIGINT) AS total_prescriptions
FROM medications GROUP BY DESCRIPTION
ORDER BY total_prescriptions DESC, description ASC NULLS LAST LIMIT 15
"""

TOP_CONDITIONS_SQL = """
SELECT DESCRIPTION AS description, CAST(COUNT(*) AS BIGINT) AS total_conditions
FROM conditions GROUP BY DESCRIPTION
ORDER BY total_conditions DESC, description ASC NULLS LAST LIMIT 15
"""
