"""Data-quality rules and column tests, computed as Spark aggregates.

All rules of one table are evaluated in a single aggregate over one scan, and
the counts are turned into rows with ``explode`` - the table is never read once
per rule. A rule's predicate failing or giving NULL is a violation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci, ident, resolve
from carelake.functions.predicates import violated
from carelake.functions.scalar import Clock

WARN = "warn"
FAIL = "fail"

# A predicate is built against a table and the run's clock.
Predicate = Callable[[DataFrame, Clock], Column]


@dataclass(frozen=True)
class Rule:
    """A named predicate and what a violation does: ``warn`` counts, ``fail`` aborts."""

    name: str
    predicate: Predicate
    action: str = WARN

    def column(self, df: DataFrame, clock: Clock) -> Column:
        return self.predicate(df, clock)


def sql_text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RuleViolation(RuntimeError):
    """Raised when a fail rule is violated; the message names the table and rules."""


def required(column: str) -> Predicate:
    """Predicate: the column is not NULL."""
    return lambda df, clock: col_ci(df, column).isNotNull()


def rule_aggregates(df: DataFrame, rules: Sequence[Rule], clock: Clock) -> list[Column]:
    """Aggregate columns: ``_rows`` and one violation count ``_r{i}`` per rule."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(violated(r.column(df, clock))).alias(f"_r{i}") for i, r in enumerate(rules)]
    return aggs


def counts_to_rows(counts: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """Turn one row of ``rule_aggregates`` into one row per rule."""
    items = ", ".join(
        f"named_struct('rule', {sql_text(r.name)}, 'action', {sql_text(r.action)}, 'failed_rows', CAST(_r{i} AS BIGINT))"
        for i, r in enumerate(rules)
    )
    return counts.selectExpr("CAST(_rows AS BIGINT) AS _rows", f"explode(array({items})) AS _x").selectExpr(
        f"{sql_text(table_name)} AS table_name",
        "_x.rule AS rule",
        "_x.action AS action",
        "_x.failed_rows AS failed_rows",
        "_rows - _x.failed_rows AS passed_rows",
    )


def rule_counts(df: DataFrame, rules: Sequence[Rule], clock: Clock, table_name: str) -> DataFrame:
    """``(table_name, rule, action, failed_rows, passed_rows)`` for every rule, from one scan."""
    return counts_to_rows(df.agg(*rule_aggregates(df, rules, clock)), rules, table_name)


def enforce_fail_rules(df: DataFrame, rules: Sequence[Rule], clock: Clock, table_name: str) -> DataFrame:
    """Pass rows through, raising inside the job as soon as a fail rule is violated.

    The check sits in a filter, so it runs on every row that reaches the sink
    and cannot be pruned away like an unused column.
    """
    checks = None
    for r in rules:
        if r.action != FAIL:
            continue
        msg = f"fail rule {r.name} violated in {table_name}"
        ok = F.assert_true(F.coalesce(r.column(df, clock), F.lit(False)), msg).isNull()
        checks = ok if checks is None else (checks & ok)
    return df if checks is None else df.where(checks)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, rows, nulls)`` for each column, from one aggregate."""
    stored = [resolve(df, c) or c for c in columns]
    aggs = ["count(1) AS _rows"] + [f"count_if({ident(c)} IS NULL) AS _c{i}" for i, c in enumerate(stored)]
    items = ", ".join(f"named_struct('column_name', {sql_text(c)}, 'nulls', _c{i})" for i, c in enumerate(columns))
    return df.agg(*[F.expr(a) for a in aggs]).selectExpr(
        "_rows", f"explode(array({items})) AS _x"
    ).selectExpr("_x.column_name AS column_name", "CAST(_rows AS BIGINT) AS rows", "CAST(_x.nulls AS BIGINT) AS nulls")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, n)`` for every non-NULL value held by more than one row."""
    c = col_ci(df, column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-NULL values that occur more than once."""
    return repeated_values(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def _row_fingerprint(df: DataFrame, salt: str) -> Column:
    """A 64-bit hash of a whole row in which NULL and a value never hash alike."""
    parts = ", ".join(f"{ident(c)} IS NULL, {ident(c)}" for c in df.columns)
    return F.expr(f"xxhash64({sql_text(salt)}, {parts})")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, and whether those rows are exact copies.

    ``exact`` compares two independent 64-bit row fingerprints per key (min equals
    max), so only the key and two longs are shuffled instead of whole rows.
    Two different rows are taken as equal only if both hashes collide.
    """
    k = col_ci(df, key)
    h1 = _row_fingerprint(df, "a")
    h2 = _row_fingerprint(df, "b")
    grouped = (
        df.where(k.isNotNull())
        .select(k.alias("id"), h1.alias("_h1"), h2.alias("_h2"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_h1").alias("_a1"),
            F.max("_h1").alias("_b1"),
            F.min("_h2").alias("_a2"),
            F.max("_h2").alias("_b2"),
        )
        .where(F.col("n") > 1)
    )
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        F.col("id").cast("string").alias("id"),
        F.col("n").cast("bigint").alias("n"),
        ((F.col("_a1") == F.col("_b1")) & (F.col("_a2") == F.col("_b2"))).alias("exact"),
    )


@dataclass(frozen=True)
class ColumnTest:
    """A column test on a raw table: ``not_null`` or ``unique``."""

    table: str
    column: str
    test: str


def _tests_in_one_scan(df: DataFrame, key: str, not_null: Sequence[str]) -> DataFrame:
    """A unique test on ``key`` and not-null tests on ``not_null`` from one scan.

    Rows are grouped by the key (map-side combined, the same shuffle the unique
    test needs anyway) with each column's NULL count carried along; a second,
    tiny aggregate adds them up. NULL keys form one group, whose row count is the
    key's own NULL count.
    """
    k = resolve(df, key) or key
    stored = [resolve(df, c) or c for c in not_null]
    per_key = df.groupBy(F.col(ident(k)).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.expr(f"count_if({ident(c)} IS NULL)").alias(f"_c{i}") for i, c in enumerate(stored)]
    )
    sums = []
    for i, (c, original) in enumerate(zip(stored, not_null)):
        nulls = "sum(CASE WHEN _k IS NULL THEN _n ELSE 0 END)" if c == k else f"sum(_c{i})"
        sums.append(f"named_struct('column_name', {sql_text(original)}, 'test', 'not_null', 'failures', CAST(coalesce({nulls}, 0) AS BIGINT))")
    sums.append(
        f"named_struct('column_name', {sql_text(key)}, 'test', 'unique', 'failures', CAST(count_if(_k IS NOT NULL AND _n > 1) AS BIGINT))"
    )
    return per_key.agg(F.expr(f"array({', '.join(sums)})").alias("_x")).selectExpr("explode(_x) AS _t").selectExpr(
        "_t.column_name AS column_name", "_t.test AS test", "_t.failures AS failures"
    )


def run_column_tests(tables: dict[str, DataFrame], tests: Sequence[ColumnTest]) -> DataFrame:
    """``(table_name, column_name, test, failures, passed)`` per test.

    A table with one unique test gets all its tests from one scan (see
    ``_tests_in_one_scan``); otherwise its not-null tests share one aggregate and
    each unique test is a grouped count of its column.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[ColumnTest]] = {}
    for t in tests:
        by_table.setdefault(t.table, []).append(t)
    for table, ts in by_table.items():
        df = tables[table]
        nn = [t.column for t in ts if t.test == "not_null"]
        uq = [t.column for t in ts if t.test == "unique"]
        if len(uq) == 1:
            parts.append(_tests_in_one_scan(df, uq[0], nn).select(F.lit(table).alias("table_name"), "*"))
            continue
        if nn:
            counts = null_counts(df, nn)
            parts.append(
                counts.select(
                    F.lit(table).alias("table_name"),
                    F.col("column_name"),
                    F.lit("not_null").alias("test"),
                    F.col("nulls").alias("failures"),
                )
            )
        for column in uq:
            parts.append(
                unique_failures(df, column).select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.lit("unique").alias("test"),
                    F.col("failures"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def column_set_difference(actual: Iterable[str], expected: Iterable[str]) -> int:
    """Missing plus unexpected names, ignoring order."""
    a, e = set(actual), set(expected)
    return len(e - a) + len(a - e)


def key_column(columns: Sequence[str]) -> str:
    """``Id`` spelled exactly so when present, else the first column."""
    return "Id" if "Id" in columns else columns[0]


def validation_report(
    spark: SparkSession,
    files: dict[str, str],
    expected_columns: dict[str, Iterable[str]],
    reader: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Check raw files against an expected column set and a non-empty key column.

    One row per table and rule: ``columns_match_set`` (column ``Table``) and
    ``key_not_null``. A file that cannot be read gives one ``error`` row and the
    other files are still checked. The key counts come from one aggregate per
    file; only the header is inspected on the driver.
    """
    schema = "table_name string, rule string, column_name string, success boolean, failed bigint"
    parts: list[DataFrame] = []
    for table, path in files.items():
        try:
            df = reader(spark, path)
            cols = df.columns
            key = key_column(cols)  # an empty file has no columns
        except Exception:
            parts.append(spark.createDataFrame([(table, "error", "Table", False, None)], schema))
            continue
        diff = column_set_difference(cols, expected_columns.get(table, cols))
        k = df[key]
        bad = df.agg(F.count_if(k.isNull() | (k.cast("string") == F.lit(""))).cast("bigint").alias("failed"))
        parts.append(
            bad.select(
                F.explode(
                    F.array(
                        F.struct(
                            F.lit("columns_match_set").alias("rule"),
                            F.lit("Table").alias("column_name"),
                            F.lit(diff).cast("bigint").alias("failed"),
                        ),
                        F.struct(F.lit("key_not_null").alias("rule"), F.lit(key).alias("column_name"), F.col("failed")),
                    )
                ).alias("_x")
            ).select(
                F.lit(table).alias("table_name"),
                F.col("_x.rule").alias("rule"),
                F.col("_x.column_name").alias("column_name"),
                (F.col("_x.failed") == 0).alias("success"),
                F.col("_x.failed").alias("failed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
