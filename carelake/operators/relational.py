"""Relational operators shared by the silver, gold and report jobs.

Scale notes
-----------
* Per-key counts and "latest row per key" are plain hash aggregates, so Spark
  combines rows map-side before the shuffle. A key that holds a third of a
  table (a monitored patient, a busy claim) collapses to one partial row per
  task instead of landing in one task, as a ``row_number`` window would.
* Several child tables keyed the same way are unioned and aggregated in one
  shuffle, then joined to the parent once.
* No join is forced to broadcast: the per-key sides grow with the data. AQE
  broadcasts a side at run time when its measured size is small and splits
  skewed partitions of sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.functions.columns import col_ci, ident, resolve
from carelake.functions.predicates import all_not_null


def filter_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with NULL in any listed column (names match case-insensitively)."""
    return df.where(all_not_null(col_ci(df, c) for c in columns))


@dataclass(frozen=True)
class Field:
    """One output column of a projection: source name, target name and target type."""

    source: str
    target: str
    data_type: str = "string"


def project_rename(df: DataFrame, fields: Sequence[Field], strict: bool = False, missing_as_null: Iterable[str] = ()) -> DataFrame:
    """Select, cast and rename; every other column is dropped.

    Casts are safe by default: a value that does not convert becomes NULL.
    Sources listed in ``missing_as_null`` may be absent and then give a typed NULL.
    """
    optional = {m.lower() for m in missing_as_null}
    cast = "CAST" if strict else "try_cast"
    exprs = []
    for f in fields:
        stored = resolve(df, f.source)
        if stored is None:
            if f.source.lower() not in optional:
                raise KeyError(f"column {f.source!r} not found among {df.columns}")
            exprs.append(f"CAST(NULL AS {f.data_type}) AS {ident(f.target)}")
        else:
            exprs.append(f"{cast}({ident(stored)} AS {f.data_type}) AS {ident(f.target)}")
    return df.selectExpr(*exprs)


@dataclass(frozen=True)
class Child:
    """A child table counted per parent key: the frame and its key column."""

    df: DataFrame
    key: str


def count_per_key(children: dict[str, Child], key_name: str = "_key") -> DataFrame:
    """Row counts of several child tables per key, in one shuffle.

    The children are reduced to ``(key, kind)``, unioned and counted with one
    aggregate, so Spark combines map-side and no child multiplies another.
    Rows with a NULL key are dropped before the shuffle.
    """
    parts = []
    for i, child in enumerate(children.values()):
        k = col_ci(child.df, child.key)
        parts.append(child.df.where(k.isNotNull()).select(k.cast("string").alias(key_name), F.lit(i).alias("_kind")))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    aggs = [F.count_if(F.col("_kind") == i).alias(name) for i, name in enumerate(children)]
    return unioned.groupBy(key_name).agg(*aggs)


def add_child_counts(parent: DataFrame, parent_key: str, children: dict[str, Child]) -> DataFrame:
    """Append a row count per child table to every parent row, 0 when there is none.

    Keys compare exactly. Parent rows are kept one for one, repeats included.
    """
    counts = count_per_key(children)
    joined = parent.join(counts, parent[parent_key] == counts["_key"], "left")
    return joined.select(
        *[parent[c] for c in parent.columns],
        *[F.coalesce(counts[name], F.lit(0)).cast("bigint").alias(name) for name in children],
    )


@dataclass(frozen=True)
class Sort:
    """One sort key: a column, its direction and where NULLs go."""

    col: str
    descending: bool = False
    nulls_last: bool = True


def _order_fields(df: DataFrame, sorts: Sequence[Sort]) -> list[Column]:
    """Struct fields whose ascending order is the requested order."""
    fields: list[Column] = []
    for i, s in enumerate(sorts):
        c = col_ci(df, s.col)
        flag = c.isNull() if s.nulls_last else c.isNotNull()
        fields.append(flag.alias(f"_n{i}"))
        if s.descending:
            dtype = df.select(c).schema.fields[0].dataType
            if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
                value = -F.unix_micros(c.cast("timestamp"))
            elif isinstance(dtype, T.DateType):
                value = -F.unix_date(c)
            elif isinstance(dtype, T.NumericType):
                value = -c
            else:
                raise TypeError(f"descending order on {dtype.simpleString()} is not supported: {s.col}")
            fields.append(value.alias(f"_v{i}"))
        else:
            fields.append(c.alias(f"_v{i}"))
    return fields


def best_row_struct(df: DataFrame, sorts: Sequence[Sort], payload: Sequence[str]) -> Column:
    """A struct whose minimum over a group is the group's first row in ``sorts`` order.

    The payload columns follow the sort fields, so full ties resolve the same
    way on every run.
    """
    fields = _order_fields(df, sorts)
    fields += [col_ci(df, p).alias(f"_p{j}") for j, p in enumerate(payload)]
    return F.struct(*fields)


def latest_per_key(df: DataFrame, key: str, sorts: Sequence[Sort], payload: Sequence[str], key_alias: str | None = None) -> DataFrame:
    """The first row per key in ``sorts`` order, as ``(key, payload...)``.

    Implemented as ``min(struct(order..., payload...))``: a hash aggregate with
    map-side combining, so a hot key never gathers in one task. Every key with
    at least one row gets a row, even when all its sort values are NULL.
    """
    k = col_ci(df, key)
    best = df.groupBy(k.alias(key_alias or key)).agg(F.min(best_row_struct(df, sorts, payload)).alias("_best"))
    return best.select(key_alias or key, *[F.col(f"_best._p{j}").alias(p) for j, p in enumerate(payload)])


def latest_per_key_window(df: DataFrame, key: str, sorts: Sequence[Sort]) -> DataFrame:
    """The window form of :func:`latest_per_key`, keeping whole rows.

    Spark plans ``row_number() ... = 1`` with a group limit on both sides of the
    shuffle. Prefer :func:`latest_per_key` when one key may be very large.
    """
    order = []
    for s in sorts:
        c = col_ci(df, s.col)
        if s.descending:
            order.append(c.desc_nulls_last() if s.nulls_last else c.desc_nulls_first())
        else:
            order.append(c.asc_nulls_last() if s.nulls_last else c.asc_nulls_first())
    w = Window.partitionBy(col_ci(df, key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_by_count(df: DataFrame, column: str, k: int, count_name: str, out_name: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of a column with their row counts.

    Values group exactly as stored and NULL is a group. Order: count descending,
    then value ascending with NULL last, which also settles ties at the cut.
    Spark plans the sort and limit as one top-k step.
    """
    c = col_ci(df, column)
    name = out_name or column
    counts = df.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_last()).limit(k)


def top_k_per_group(df: DataFrame, group: str, value: str, count: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Per group, the ``k`` values with the largest counts, ranked from 1.

    Ties order by value ascending with NULL last.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(value).asc_nulls_last())
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= k)


def null_struct_like(df: DataFrame, expr: Column) -> Column:
    """A NULL literal with the type that ``expr`` has over ``df``."""
    dtype = df.select(expr.alias("_x")).schema.fields[0].dataType
    return F.lit(None).cast(dtype)
