"""carelake: health-record lakehouse jobs on Apache Spark.

Raw extracts (patients, encounters, claims, ledger lines, conditions, allergies,
observations, imaging studies, medications) flow through three layers:

* bronze - raw rows, ingested from CSV files by Structured Streaming with
  quality rules and a rescued-data column (``carelake.streaming``);
* silver - typed, renamed, filtered rows (``carelake.plans.silver``);
* gold   - per-patient, per-encounter and per-claim summaries and the
  exploratory reports (``carelake.plans.gold``, ``carelake.plans.eda``,
  ``carelake.plans.analytics``).

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes columns, pushes filters into the scans and
plans the shuffles. Jobs that read a folder of raw tables take
``(spark, source_dir)``.
"""

__version__ = "0.1.0"
