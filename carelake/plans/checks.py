"""Whole-table checks over the raw tables: rule metrics, column tests, duplicates and profiles."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci, snake_case_mapping
from carelake.functions.scalar import Clock
from carelake.operators.quality import ColumnTest, duplicate_keys, null_counts, rule_counts, run_column_tests
from carelake.plans.bronze import BRONZE
from carelake.sources.raw import GROUP_MEMBERS, HEALTH_TABLES, read_many

# The fourteen column tests on the raw source tables.
SOURCE_TESTS = (
    ColumnTest("patients", "Id", "not_null"),
    ColumnTest("patients", "Id", "unique"),
    ColumnTest("patients", "BIRTHDATE", "not_null"),
    ColumnTest("encounters", "Id", "not_null"),
    ColumnTest("encounters", "Id", "unique"),
    ColumnTest("encounters", "START", "not_null"),
    ColumnTest("encounters", "STOP", "not_null"),
    ColumnTest("claims", "Id", "not_null"),
    ColumnTest("claims", "PATIENTID", "not_null"),
    ColumnTest("claims", "PROVIDERID", "not_null"),
    ColumnTest("allergies", "PATIENT", "not_null"),
    ColumnTest("conditions", "PATIENT", "not_null"),
    ColumnTest("medications", "PATIENT", "not_null"),
    ColumnTest("observations", "PATIENT", "not_null"),
)

LOG = logging.getLogger(__name__)

# Tables whose Id should identify a row.
KEYED_TABLES = ("patients", "encounters", "claims", "claims_transactions", "imaging_studies")


class SourceTestFailure(AssertionError):
    """Raised by :func:`assert_source_tests` when any column test fails."""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_metrics(tables: dict[str, DataFrame], clock: Clock) -> DataFrame:
    """Failed and passed rows for every bronze rule; one aggregate per table."""
    parts = [rule_counts(tables[name], spec.rules, clock, name) for name, spec in BRONZE.items() if name in tables]
    return _union(parts)


def fail_rule_violations(tables: dict[str, DataFrame], clock: Clock) -> DataFrame:
    """Rows that would abort each table's ingest, per fail rule."""
    parts = [
        rule_counts(tables[name], spec.fail_rules, clock, name)
        for name, spec in BRONZE.items()
        if spec.fail_rules and name in tables
    ]
    return _union(parts).select("table_name", "rule", F.col("failed_rows").alias("violations"))


def source_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return run_column_tests(tables, SOURCE_TESTS).select("table_name", "column_name", "test", "failures", "passed")


def failed_tests(results: Iterable[Row]) -> list[str]:
    """``table.column.test=failures`` for each failed test."""
    return [f"{r.table_name}.{r.column_name}.{r.test}={r.failures}" for r in results if not r.passed]


def run_source_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`source_checks`, evaluated once: at most one row per test reaches the driver. Failed tests are logged as an error."""
    results = source_checks(tables)
    rows = results.collect()
    if failed := failed_tests(rows):
        LOG.error("source tests failed: %s", ", ".join(failed))
    return results.sparkSession.createDataFrame(rows, results.schema)


def assert_source_tests(results: DataFrame) -> None:
    """Fail the run when any column test failed."""
    failed = failed_tests(results.collect())
    if failed:
        raise SourceTestFailure("source tests failed: " + ", ".join(failed))


# Columns that hold Ids of another table: child table, column, parent table.
REFERENCES = (
    *((child, "PATIENT", "patients") for child in ("encounters", "conditions", "allergies", "observations", "imaging_studies", "medications")),
    *((child, "PATIENTID", "patients") for child in ("claims", "claims_transactions")),
    ("claims", "APPOINTMENTID", "encounters"),
    *((child, "ENCOUNTER", "encounters") for child in ("conditions", "allergies", "observations", "imaging_studies", "medications")),
    ("claims_transactions", "CLAIMID", "claims"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between tables: rows without one, and rows and distinct values that no parent row has as Id.

    Each child table is read once for all its references. Equal values are
    counted together before they meet the parents' Ids, so a frequent one costs
    one row.
    """
    spark = next(iter(tables.values())).sparkSession
    labels = ["table_name", "column_name", "parent_table"]
    used, ids = [], []
    for child in dict.fromkeys(table for table, _, _ in REFERENCES):
        entries = [
            F.struct(F.lit(child), F.lit(column), F.lit(parent), col_ci(tables[child], column).cast("string"))
            for table, column, parent in REFERENCES
            if table == child
        ]
        used.append(tables[child].select(F.inline(F.array(*entries)).alias(*labels, "_value")))
    for parent in dict.fromkeys(parent for _, _, parent in REFERENCES):
        ids.append(tables[parent].select(F.lit(parent).alias("parent_table"), col_ci(tables[parent], "Id").alias("_value")))
    values = _union(used).groupBy(*labels, "_value").agg(F.count(F.lit(1)).alias("_rows"))
    known = _union(ids).distinct().withColumn("_known", F.lit(True))
    missing, orphan = F.col("_value").isNull(), F.col("_value").isNotNull() & F.col("_known").isNull()
    counts = values.join(known, ["parent_table", "_value"], "left").groupBy(*labels).agg(
        F.sum(F.when(missing, F.col("_rows"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )
    every = spark.createDataFrame(REFERENCES, labels)
    return every.join(counts, labels, "left").select(
        *labels, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("null_rows", "orphan_rows", "orphan_values")]
    )


def all_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(tables[t], "Id", t) for t in KEYED_TABLES if t in tables])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table; one aggregate per table."""
    return _union(
        [null_counts(df, df.columns).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    )


def snake_case_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, source_name, target_name)`` for every column; NULL targets mark a collision.

    Only the schemas are inspected; no data is read.
    """
    rows = []
    for name, df in tables.items():
        mapping = snake_case_mapping(df.columns)
        if any(t is None for t in mapping.values()):
            LOG.error("snake_case names of table %s collide; its columns cannot be renamed", name)
        rows += [(name, src, tgt) for src, tgt in mapping.items()]
    return spark.createDataFrame(rows, "table_name string, source_name string, target_name string")


# -- jobs ------------------------------------------------------------------------

def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return read_many(spark, source_dir, names)


def check_bronze_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rule_metrics(_tables(spark, source_dir, BRONZE), Clock.at())


def check_fail_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    names = [n for n, spec in BRONZE.items() if spec.fail_rules]
    return fail_rule_violations(_tables(spark, source_dir, names), Clock.at())


def check_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of the column tests on the raw tables; an error naming every failed test is logged."""
    return run_source_tests(_tables(spark, source_dir, {t.table for t in SOURCE_TESTS}))


def check_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references(_tables(spark, source_dir, {table for reference in REFERENCES for table in reference[::2]}))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_duplicate_keys(_tables(spark, source_dir, KEYED_TABLES))


def check_column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_profile(_tables(spark, source_dir, (*HEALTH_TABLES, GROUP_MEMBERS)))


def check_snake_case_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return snake_case_report(spark, _tables(spark, source_dir, HEALTH_TABLES))


# -- expected-result SQL (DuckDB dialect) --------------------------------------------------

def _nn(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS test, "
        f"CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {table}"
    )


def _uq(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS test, "
        f"CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT {column} FROM {table} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1)"
    )


SOURCE_CHECKS_SQL = (
    "SELECT *, failures = 0 AS passed FROM (\n"
    + "\nUNION ALL\n".join(_nn(t.table, t.column) if t.test == "not_null" else _uq(t.table, t.column) for t in SOURCE_TESTS)
    + "\n)"
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, "
    f"COUNT(*) FILTER (WHERE {column} IS NULL) AS null_rows, COUNT(*) FILTER (WHERE {column} IS NOT NULL AND NOT held) AS orphan_rows, "
    f"COUNT(DISTINCT {column}) FILTER (WHERE NOT held) AS orphan_values "
    f"FROM (SELECT {column}, {column} IN (SELECT Id FROM {parent} WHERE Id IS NOT NULL) AS held FROM {child})"
    for child, column, parent in REFERENCES
)

FAIL_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{rule}' AS rule, "
    f"CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS violations FROM {name}"
    for name, rule, column in (
        ("allergies", "id_not_null", "CODE"),
        ("claims_transactions", "id_not_null", "Id"),
        ("claims_transactions", "claim_id_not_null", "CLAIMID"),
        ("claims", "id_not_null", "Id"),
        ("claims", "providerid_not_null", "PROVIDERID"),
        ("conditions", "code_not_null", "CODE"),
        ("encounters", "id_not_null", "Id"),
        ("observations", "code_not_null", "CODE"),
        ("patients", "id_not_null", "Id"),
    )
)

# Predicates of the 33 bronze rules in SQL; NULL results count as violations.
RULE_SQL = {
    "allergies": [("id_not_null", "fail", "CODE IS NOT NULL"), ("patient_not_null", "warn", "PATIENT IS NOT NULL"), ("start_not_null", "warn", "START IS NOT NULL")],
    "claims_transactions": [("id_not_null", "fail", "Id IS NOT NULL"), ("claim_id_not_null", "fail", "CLAIMID IS NOT NULL")],
    "claims": [
        ("id_not_null", "fail", "Id IS NOT NULL"),
        ("providerid_not_null", "fail", "PROVIDERID IS NOT NULL"),
        ("current_illness_date", "warn", "CURRENTILLNESSDATE <= CAST(CAST(timezone('UTC', now()) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'"),
        ("patient_not_null", "warn", "PATIENTID IS NOT NULL"),
        ("provider_not_null", "warn", "PROVIDERID IS NOT NULL"),
        ("service_date_not_null", "warn", "SERVICEDATE IS NOT NULL"),
    ],
    "conditions": [("code_not_null", "fail", "CODE IS NOT NULL"), ("patient_not_null", "warn", "PATIENT IS NOT NULL"), ("start_not_null", "warn", "START IS NOT NULL")],
    "encounters": [
        ("id_not_null", "fail", "Id IS NOT NULL"),
        ("start_not_null", "warn", "START IS NOT NULL"),
        ("valid_start", "warn", "START <= now()"),
        ("valid_stop", "warn", "STOP IS NULL OR STOP <= now()"),
        ("start_before_stop", "warn", "STOP IS NULL OR START <= STOP"),
        ("non_negative_total_cost", "warn", "TOTAL_CLAIM_COST IS NULL OR TOTAL_CLAIM_COST >= 0"),
        ("non_negative_base_cost", "warn", "BASE_ENCOUNTER_COST IS NULL OR BASE_ENCOUNTER_COST >= 0"),
        ("non_negative_coverage", "warn", "PAYER_COVERAGE IS NULL OR PAYER_COVERAGE >= 0"),
    ],
    "imaging_studies": [("sop_code_not_null", "warn", "SOP_CODE IS NOT NULL"), ("valid_patient", "warn", "PATIENT IS NOT NULL")],
    "observations": [("code_not_null", "fail", "CODE IS NOT NULL"), ("patient_not_null", "warn", "PATIENT IS NOT NULL"), ("date_not_null", "warn", "DATE IS NOT NULL")],
    "patients": [
        ("id_not_null", "fail", "Id IS NOT NULL"),
        ("birth_date_not_null", "warn", "BIRTHDATE IS NOT NULL"),
        ("valid_birth_date", "warn", "BIRTHDATE <= CAST(timezone('UTC', now()) AS DATE)"),
        ("non_negative_age", "warn", "datediff('day', BIRTHDATE, CAST(timezone('UTC', now()) AS DATE)) / 365 >= 0"),
        ("valid_gender", "warn", "GENDER IN ('M', 'F', 'O', 'U')"),
        ("no_future_death", "warn", "DEATHDATE IS NULL OR DEATHDATE <= CAST(timezone('UTC', now()) AS DATE)"),
    ],
}

BRONZE_RULE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{action}' AS action, "
    f"CAST(COUNT(*) FILTER (WHERE NOT COALESCE({pred}, FALSE)) AS BIGINT) AS failed_rows, "
    f"CAST(COUNT(*) FILTER (WHERE COALESCE({pred}, FALSE)) AS BIGINT) AS passed_rows FROM {table}"
    for table, rules in RULE_SQL.items()
    for rule, action, pred in rules
)

COLUMN_NULL_PROFILE_TABLES = (*HEALTH_TABLES, GROUP_MEMBERS)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, Id AS id, CAST(COUNT(*) AS BIGINT) AS n, COUNT(DISTINCT r) = 1 AS exact "
    f"FROM {t} r WHERE Id IS NOT NULL GROUP BY Id HAVING COUNT(*) > 1"
    for t in KEYED_TABLES
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, column_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST(nulls AS BIGINT) AS nulls "
    f"FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"
    for t in COLUMN_NULL_PROFILE_TABLES
)
