"""A feed of changed patient costs: what each refresh added, changed or removed, so that copies elsewhere can follow.

The feed is a folder with one sub-folder of Parquet files per refresh. Refreshes are numbered by whoever runs them. Once
written, their changes stay as they are. A refresh that was stopped while writing has no ``_SUCCESS`` file; it is not read,
and a repeated run writes it anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import files

FIGURES = "patient_id string, count long, cost double"
CHANGES = "patient_id string, change string, old_count long, old_cost double, new_count long, new_cost double"


def patient_costs(encounters: DataFrame) -> DataFrame:
    """``count`` and ``cost`` of each patient's cleaned visits. Costs are added in exact cents, in any order the same."""
    cents = F.round("total_claim_cost", 2).try_cast("decimal(20,2)")
    return encounters.groupBy("patient_id").agg(F.count("*").alias("count"), F.sum(cents).cast("double").alias("cost"))


def changed_costs(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per patient whose figures differ, with ``change``: insert, update or delete."""
    old, new = (df.select("patient_id", F.col("count").alias(f"{age}_count"), F.col("cost").alias(f"{age}_cost")) for age, df in (("old", old), ("new", new)))
    both = old.join(new, "patient_id", "full")
    change = F.when(F.col("old_count").isNull(), "insert").when(F.col("new_count").isNull(), "delete").otherwise("update")
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_cost").eqNullSafe(F.col("new_cost"))
    return both.where(~same).select("patient_id", change.alias("change"), "old_count", "old_cost", "new_count", "new_cost")


def apply_changes(figures: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the figures, brought up to date with the changes of one refresh."""
    present = changes.where("change != 'delete'").select("patient_id", F.col("new_count").alias("count"), F.col("new_cost").alias("cost"))
    return figures.join(changes, "patient_id", "left_anti").union(present)


def _refreshes(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the refreshes that were written to the end."""
    names = [name for name in files.list_names(spark, folder) if name.startswith("refresh-")]
    return sorted(int(name.removeprefix("refresh-")) for name in names if files.exists(spark, f"{folder}/{name}/_SUCCESS"))


def _path(folder: str, refresh: int) -> str:
    return f"{folder}/refresh-{refresh:012d}"


def read_changes(spark: SparkSession, folder: str, refresh: int) -> DataFrame:
    """The changes that one refresh brought."""
    return spark.read.schema(CHANGES).parquet(_path(folder, refresh))


def costs_after(spark: SparkSession, folder: str, refresh: int | None = None) -> DataFrame:
    """All figures after a refresh, or after the last one, from the feed alone."""
    parts = [read_changes(spark, folder, n).withColumn("refresh", F.lit(n)) for n in _refreshes(spark, folder) if refresh is None or n <= refresh]
    if not parts:
        return spark.createDataFrame([], FIGURES)
    latest = reduce(DataFrame.union, parts).groupBy("patient_id").agg(F.max_by(F.struct("change", "new_count", "new_cost"), "refresh").alias("last"))
    return latest.where("last.change != 'delete'").select("patient_id", F.col("last.new_count").alias("count"), F.col("last.new_cost").alias("cost"))


def publish_changes(figures: DataFrame, folder: str, refresh: int) -> DataFrame:
    """Store how ``figures`` differ from those after the refresh before, as the changes of ``refresh``.

    A refresh that is complete is not written again. A new one must come after all others, as their changes build on it.
    """
    spark, known = figures.sparkSession, _refreshes(figures.sparkSession, folder)
    if refresh not in known:
        if known and known[-1] > refresh:
            raise ValueError(f"refresh {refresh} comes before {known[-1]}, the last one of {folder}")
        changed_costs(costs_after(spark, folder, refresh - 1), figures).write.mode("overwrite").parquet(_path(folder, refresh))
    return read_changes(spark, folder, refresh)
