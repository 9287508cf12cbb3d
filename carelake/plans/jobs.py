"""Entry points that run whole flows: the incremental refresh, the SQL models and the batch governance run."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import snake_case_columns
from carelake.functions.scalar import Clock
from carelake.operators.enrich import (
    ALLERGY_SUMMARY_PROMPT,
    CONDITION_MEANING_PROMPT,
    MEDICATION_MEANING_PROMPT,
    OBSERVATION_MEANING_PROMPT,
    TextModel,
    apply_column_comments,
    column_descriptions,
    column_inventory,
    enrich_descriptions,
    reply_store,
)
from carelake.operators.quality import validation_report
from carelake.plans.bronze import BRONZE
from carelake.plans.checks import SOURCE_TESTS, run_source_tests
from carelake.plans.gold import GOLD_TABLES, clinical_view, financial_view, kpi_summary, patient_summary
from carelake.plans.governance import (
    PASSTHROUGH,
    masked_view_sql,
    publish_passthrough_views,
    store_group_members,
)
from carelake.plans.silver import SILVER_TABLES, silver_claims, silver_encounters, silver_patients
from carelake.sources import files
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import csv_folder_load, csv_scan, list_files
from carelake.streaming.ingest import StreamLayout, ingest_all

# What a refresh rebuilds, in order. The last table's property tells which bronze rows all of them hold.
REFRESHED = (
    *(("silver", SILVER_TABLES[entity][0]) for entity in ("patients", "claims", "encounters")),
    *(("gold", name) for name in ("patient_summary", "clinical_view", "financial_view", "kpi_summary")),
)
REBUILT_FROM = "rebuilt_from"

# Model-enriched gold tables: source table, output column and prompt prefix.
MODEL_TABLES = {
    "allergies": ("ai_summary", ALLERGY_SUMMARY_PROMPT),
    "conditions": ("condition_meaning", CONDITION_MEANING_PROMPT),
    "medications": ("medication_meaning", MEDICATION_MEANING_PROMPT),
    "observations": ("observation_meaning", OBSERVATION_MEANING_PROMPT),
}


def _count_rows(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- incremental refresh ----------------------------------------------------------------

def _publish_side_by_side(lake: Lakehouse, items: list[tuple[str, str, DataFrame, str, str | None]]) -> None:
    """Publish independent tables as concurrent Spark jobs; the first failure is raised after all finish."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(lake.publish, df, layer, name, comment, quality) for layer, name, df, comment, quality in items
        ]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def bronze_state(lake: Lakehouse, stream_root: str) -> str:
    """A digest that changes whenever a bronze table gets another batch."""
    folders = [StreamLayout(stream_root, spec.table).data for spec in BRONZE.values()]
    newest = [f"{folder}/{max(files.list_names(lake.spark, folder), default='')}" for folder in folders]
    return hashlib.sha256("\n".join(newest).encode("utf-8")).hexdigest()


def is_up_to_date(lake: Lakehouse, state: str) -> bool:
    """Whether the last complete rebuild already covered this bronze state and its tables are still there."""
    return all(lake.exists(*table) for table in REFRESHED) and lake.properties(*REFRESHED[-1]).get(REBUILT_FROM) == state


def refresh_layers(lake: Lakehouse, clock: Clock) -> None:
    """Rebuild silver and gold from all bronze rows so far.

    Gold reads the conditions, allergies, observations, imaging and ledger
    bronze tables directly, without a silver form. The three silver tables are
    written side by side, then the four gold tables.
    """
    bronze = {e: lake.read("bronze", spec.table) for e, spec in BRONZE.items()}
    silver_items = []
    for entity, builder in (("patients", silver_patients), ("claims", silver_claims), ("encounters", silver_encounters)):
        table, comment = SILVER_TABLES[entity]
        silver_items.append(("silver", table, builder(bronze[entity], clock), comment, "silver"))
    _publish_side_by_side(lake, silver_items)
    sp = lake.read("silver", SILVER_TABLES["patients"][0])
    sc = lake.read("silver", SILVER_TABLES["claims"][0])
    se = lake.read("silver", SILVER_TABLES["encounters"][0])
    gold = {
        "patient_summary": patient_summary(sp, bronze["conditions"], bronze["allergies"], bronze["observations"]),
        "clinical_view": clinical_view(se, bronze["conditions"], bronze["imaging_studies"]),
        "financial_view": financial_view(sc, se, bronze["claims_transactions"]),
        "kpi_summary": kpi_summary(se),
    }
    _publish_side_by_side(lake, [("gold", name, df, GOLD_TABLES[name], None) for name, df in gold.items()])


def incremental_refresh(
    lake: Lakehouse,
    sources: dict[str, str],
    stream_root: str,
    clock: Clock | None = None,
    schemas: dict[str, T.StructType] | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """One refresh: ingest new files into the eight bronze tables, then rebuild silver and gold.

    A run that finds nothing new leaves every table as it is. A rebuild that was cut short is made up for by the next run.
    ``sources`` maps each bronze entity to its folder of arriving CSV files; each
    has its own checkpoint under ``stream_root``, so a stopped run restarts
    without duplicates. The eight streams run side by side. Returns ``(layer, table_name, rows)`` for all 15 tables.
    """
    clock = clock or Clock.at()
    ingest_all(lake, {e: sources[e] for e in BRONZE}, stream_root, schemas, clock, max_files_per_batch)
    state = bronze_state(lake, stream_root)
    if not is_up_to_date(lake, state):
        refresh_layers(lake, clock)
        lake.set_properties(*REFRESHED[-1], {REBUILT_FROM: state})
    parts = [_count_rows(lake.read("bronze", spec.table), layer="bronze", table_name=spec.table) for spec in BRONZE.values()]
    parts += [_count_rows(lake.read(layer, name), layer=layer, table_name=name) for layer, name in REFRESHED]
    return _union(parts)


# -- SQL models -------------------------------------------------------------------------

def build_model_table(lake: Lakehouse, source: DataFrame, name: str, model: TextModel) -> DataFrame:
    """Publish ``gold.<name>``: ``(description, <reply column>)`` for every source row."""
    out, prompt = MODEL_TABLES[name]
    enriched = enrich_descriptions(source, prompt, model, out, reply_store(lake.spark, lake, name))
    return lake.overwrite(enriched, "gold", name)


def sql_models_run(lake: Lakehouse, raw: dict[str, DataFrame], model: TextModel, raw_layer: str = "bronze") -> DataFrame:
    """Pass-through views, then the four model-enriched tables, then the 14 source tests.

    ``raw`` holds the raw tables; patients, encounters and claims must already be
    catalog tables in ``raw_layer`` for the views. Returns ``(name, kind, rows)``;
    a test's rows are its failures. Failed tests are logged as an error; use
    :func:`carelake.plans.checks.assert_source_tests` to stop a run on them.
    """
    publish_passthrough_views(lake, PASSTHROUGH, raw_layer)
    parts = [_count_rows(lake.read("gold", v), name=v, kind="view") for v in PASSTHROUGH]
    for name in MODEL_TABLES:
        build_model_table(lake, raw[name], name, model)
        parts.append(_count_rows(lake.read("gold", name), name=name, kind="table"))
    results = run_source_tests({t.table: raw[t.table] for t in SOURCE_TESTS})
    tests = results.select(
        F.concat_ws(".", "table_name", "column_name", "test").alias("name"),
        F.lit("test").alias("kind"),
        F.col("failures").alias("rows"),
    )
    return _union(parts + [tests])


# -- batch governance run -----------------------------------------------------------------

def governance_batch_job(
    lake: Lakehouse,
    raw_folder: str,
    model: TextModel,
    expected_columns: dict[str, list[str]] | None = None,
    validate: tuple[str, ...] = ("patients", "encounters", "claims"),
) -> DataFrame:
    """Load raw CSV files, validate three of them, build silver, mask personal fields, document columns.

    A raw table is a file ``<table>.csv`` or a folder of that name with several CSV files.
    Returns ``(step, object, detail, rows)``: rows loaded per raw table, failed
    counts per validation rule, rows per silver table, rows of the masked view
    and one row per column comment status.
    """
    spark = lake.spark
    loaded = csv_folder_load(spark, raw_folder, lake, "bronze", folders=True)
    files = {name[: -len(".csv")].lower(): path for name, path in list_files(spark, raw_folder, folders=True) if name.endswith(".csv")}
    checks = validation_report(
        spark,
        {t: files.get(t, f"{raw_folder}/{t}.csv") for t in validate},
        expected_columns or {},
        lambda s, p: csv_scan(s, p),
    )
    silver_parts = []
    for entity, builder in (("patients", silver_patients), ("claims", silver_claims), ("encounters", silver_encounters)):
        table, comment = SILVER_TABLES[entity]
        raw = snake_case_columns(lake.read("bronze", entity))
        lake.publish(builder(raw), "silver", table, comment=comment, quality="silver")
        silver_parts.append(_count_rows(lake.read("silver", table), step="silver", object=table, detail="rows"))
    if not lake.exists("bronze", "group_members"):
        store_group_members(lake, spark.createDataFrame([], "user_name string, group_name string"))
    members = "bronze.group_members"
    table = SILVER_TABLES["patients"][0]
    cols = lake.read("silver", table).columns
    lake.publish_view("silver", f"{table}_masked", masked_view_sql(cols, f"silver.{table}", members))
    inventory = column_inventory(lake, "silver", [t for t, _ in SILVER_TABLES.values()])
    described = column_descriptions(inventory, model, reply_store(spark, lake, "column_descriptions"))
    statuses = apply_column_comments(lake, described, "silver")
    parts = [
        loaded.select(F.lit("load").alias("step"), F.col("table_name").alias("object"), F.lit("rows").alias("detail"), "rows"),
        checks.select(
            F.lit("validate").alias("step"),
            F.col("table_name").alias("object"),
            F.col("rule").alias("detail"),
            F.col("failed").alias("rows"),
        ),
        *silver_parts,
        _count_rows(lake.read("silver", f"{table}_masked"), step="mask", object=f"{table}_masked", detail="rows"),
        statuses.select(
            F.lit("document").alias("step"),
            F.concat_ws(".", "table_name", "column_name").alias("object"),
            F.col("status").alias("detail"),
            F.lit(1).cast("bigint").alias("rows"),
        ),
    ]
    return _union(parts)

