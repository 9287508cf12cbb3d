"""Forecasts of patients' costs: better than one figure for all, and blind to what comes later."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelake.plans.forecast import FORECAST_AT, forecast_patient_costs, forecast_raw_patients
from carelake.plans.silver import silver_encounters


def test_better_than_the_mean_of_the_year_before(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    found = forecast_raw_patients(spark, source).toPandas()
    visits = silver_encounters(spark.read.parquet(f"{source}/encounters.parquet"))
    before = visits.where((F.col("start_time") < F.lit(FORECAST_AT)) & (F.col("start_time") >= F.lit(FORECAST_AT.replace(year=2023))))
    mean = before.agg(F.sum("total_claim_cost")).first()[0] / len(found)
    assert len(found) > 1000 and found.notna().all().all()
    error, plain = ((found.actual_cost - guess).pow(2).mean() for guess in (found.predicted_cost, mean))
    assert error < 0.98 * plain


def test_later_visits_change_no_forecast(spark, sf001):
    visits = silver_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    earlier = visits.where(F.col("start_time") < F.lit(FORECAST_AT))
    whole, blind = ({r.patient_id: r.predicted_cost for r in forecast_patient_costs(df.repartition(n)).collect()} for n, df in ((3, visits), (5, earlier)))
    assert whole == blind and len(set(whole.values())) > 50
    assert forecast_patient_costs(visits.limit(0)).count() == 0
