"""Bronze rows apart by quality: clean tables for reports, and quarantine tables that say what is wrong with each row."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.predicates import violated
from carelake.functions.scalar import Clock
from carelake.plans.bronze import BRONZE, BronzeTable
from carelake.plans.checks import RULE_SQL
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import read_many

BROKEN = "broken_rules"


def broken_rules(df: DataFrame, spec: BronzeTable, clock: Clock) -> Column:
    """Names of the warn rules that a row breaks, in order and joined by commas; "" if it breaks none."""
    rules = sorted(spec.warn_rules, key=lambda rule: rule.name)
    return F.concat_ws(",", *(F.when(violated(rule.column(df, clock)), rule.name) for rule in rules))


def quarantine_table(lake: Lakehouse, df: DataFrame, spec: BronzeTable, clock: Clock, layer: str = "bronze") -> DataFrame:
    """Split a bronze table into ``<table>_clean`` and ``<table>_quarantine``, replacing those of an earlier run.

    A row is clean if it breaks no warn rule. Quarantined rows also have ``broken_rules``. Rules without a clear answer,
    because a value is NULL, count as broken. Returns ``(table_name, broken_rules, row_count)`` of the written rows.
    """
    judged = df.withColumn(BROKEN, broken_rules(df, spec, clock))
    clean = lake.overwrite(judged.where(f"{BROKEN} = ''").drop(BROKEN), layer, f"{spec.source}_clean")
    held = lake.overwrite(judged.where(f"{BROKEN} != ''"), layer, f"{spec.source}_quarantine")
    found = clean.select(F.lit("").alias(BROKEN)).union(held.select(BROKEN))
    return found.groupBy(BROKEN).agg(F.count("*").alias("row_count")).select(F.lit(spec.source).alias("table_name"), BROKEN, "row_count")


def quarantine_tables(lake: Lakehouse, tables: dict[str, DataFrame], clock: Clock, layer: str = "bronze", parallel: int = 4) -> DataFrame:
    """:func:`quarantine_table` for several tables at one moment."""
    with ThreadPoolExecutor(parallel) as pool:
        return reduce(DataFrame.union, list(pool.map(lambda name: quarantine_table(lake, tables[name], BRONZE[name], clock, layer), tables)))


def quarantine_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the eight tables of a folder by their bronze rules, as of now."""
    return quarantine_tables(Lakehouse.for_session(spark), read_many(spark, source_dir, BRONZE), Clock.at())


# -- expected-result SQL (DuckDB dialect) -----------------------------------------------------


def _broken_sql(table: str) -> str:
    tests = sorted((name, test) for name, action, test in RULE_SQL[table] if action == "warn")
    return "concat_ws(',', NULL" + "".join(f", CASE WHEN ({test}) THEN NULL ELSE '{name}' END" for name, test in tests) + ")"


QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {_broken_sql(table)} AS broken_rules, COUNT(*) AS row_count FROM {table} GROUP BY ALL" for table in BRONZE
)
