"""Expected claim costs of patients in the coming year, learned from how past years followed from the years before."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.silver import silver_encounters
from carelake.sources.raw import read_raw

#: When the forecast is made.
FORECAST_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
#: Years before the forecast that count. What is learned from one year then holds for the next.
YEARS = 10
#: What is known of a patient at some time.
KNOWN = ("visits", "cost", "recent_visits", "recent_cost")


def _between(at: datetime, first: int, last: int) -> Column:
    """Whether a visit starts in the years from ``first`` to before ``last``, counted from ``at``."""
    start, end = (F.lit((pd.Timestamp(at) + pd.DateOffset(years=n)).to_pydatetime()) for n in (first, last))
    return (F.col("start_time") >= start) & (F.col("start_time") < end)


def _histories(encounters: DataFrame, at: datetime) -> DataFrame:
    """Each patient's visits and costs before ``at``, and the ``actual`` cost in the year from then on."""
    cost = F.coalesce("total_claim_cost", F.lit(0.0))

    def total(value: Column, first: int, last: int) -> Column:
        return F.sum(F.when(_between(at, first, last), value).otherwise(F.lit(0.0)))

    one = F.lit(1.0)
    figures = total(one, -YEARS, 0), total(cost, -YEARS, 0), total(one, -1, 0), total(cost, -1, 0), total(cost, 0, 1)
    found = encounters.groupBy("patient_id").agg(F.min("start_time").alias("first"), *(f.alias(n) for f, n in zip(figures, (*KNOWN, "actual"), strict=True)))
    return VectorAssembler(inputCols=list(KNOWN), outputCol="known").transform(found.where(F.col("first") < F.lit(at)))


def forecast_patient_costs(encounters: DataFrame, at: datetime = FORECAST_AT) -> DataFrame:
    """Per patient with a cleaned visit before ``at``: ``predicted_cost`` and ``actual_cost`` in the year from then on.

    A linear model learns from the year before ``at`` how a year's cost follows from the visits and costs before it.
    Nothing from ``at`` on has a part in the prediction. Predictions are whole cents and never negative. Without a patient
    to learn from, everybody is expected to cost nothing.
    """
    past = _histories(encounters, (pd.Timestamp(at) - pd.DateOffset(years=1)).to_pydatetime())
    now = _histories(encounters, at)
    if past.isEmpty():
        expected = F.lit(0.0)
    else:
        model = LinearRegression(featuresCol="known", labelCol="actual", predictionCol="expected", solver="normal", regParam=1e-3).fit(past)
        now, expected = model.transform(now), F.greatest(F.round("expected", 2), F.lit(0.0))
    return now.select("patient_id", expected.alias("predicted_cost"), F.col("actual").alias("actual_cost"))


def forecast_raw_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_patient_costs(silver_encounters(read_raw(spark, source_dir, "encounters")))
