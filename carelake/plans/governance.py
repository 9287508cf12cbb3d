"""Batch governance: raw loads, views for gold readers, masked reading of personal fields, publishing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.masking import ADMIN_GROUP, MASK_DATE_SQL, MASK_NAME_SQL, PATIENT_MASKS, apply_column_masks, reader_in_group
from carelake.functions.scalar import Clock
from carelake.plans.gold import GOLD_TABLES, PATIENT_SUMMARY_SQL, patient_summary
from carelake.operators.enrich import column_inventory
from carelake.plans.silver import CLAIM_FIELDS, ENCOUNTER_FIELDS, PATIENT_FIELDS, SILVER_TABLES, publish_silver, silver_patients
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import GROUP_MEMBERS, read_raw, raw_path

PASSTHROUGH = ("patients", "encounters", "claims")


def register_raw_tables(lake: Lakehouse, source_dir: str, names, layer: str = "bronze") -> None:
    """Expose raw Parquet extracts as catalog tables ``layer.<name>`` without copying them."""
    for name in names:
        lake.register_external(layer, name, raw_path(source_dir, name))


def publish_passthrough_views(lake: Lakehouse, names=PASSTHROUGH, source_layer: str = "bronze") -> None:
    """Views ``gold.<name>`` selecting every row and column of the raw table, evaluated on read."""
    for name in names:
        lake.publish_view("gold", name, f"SELECT * FROM {source_layer}.{name}")


def store_group_members(lake: Lakehouse, members: DataFrame, layer: str = "bronze") -> None:
    """Keep the reader-group table in the catalog, where masked views look readers up."""
    lake.overwrite(members.select("user_name", "group_name"), layer, GROUP_MEMBERS)


def masked_view_sql(columns: list[str], source: str, members: str, group: str = ADMIN_GROUP) -> str:
    """A view body masking the patient fields for readers outside ``group`` (checked by ``current_user()``)."""
    allowed = f"EXISTS (SELECT 1 FROM {members} g WHERE g.user_name = current_user() AND g.group_name = '{group}')"
    exprs = []
    for c in columns:
        mask = PATIENT_MASKS.get(c)
        if mask is None:
            exprs.append(f"`{c}`")
        else:
            body = MASK_NAME_SQL if c != "birth_date" else MASK_DATE_SQL
            exprs.append(body.format(allowed=allowed, col=f"`{c}`") + f" AS `{c}`")
    return f"SELECT {', '.join(exprs)} FROM {source}"


def publish_masked_view(lake: Lakehouse, layer: str, table: str, view: str, members_table: str) -> DataFrame:
    """Publish ``layer.view``: the stored table with names and birth date masked by the current user's group."""
    columns = lake.read(layer, table).columns
    return lake.publish_view(layer, view, masked_view_sql(columns, f"{layer}.{table}", members_table))


def masked_for_reader(df: DataFrame, members: DataFrame, reader: str | None) -> DataFrame:
    """``df`` as ``reader`` sees it: masked unless the reader is in the admin group (exact match)."""
    return apply_column_masks(df, PATIENT_MASKS, reader_in_group(members, reader))


def published_report(lake: Lakehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """``(layer, table_name, comment, quality, rows)`` for published tables; counts run in Spark."""
    parts = []
    for layer, name in tables:
        comment = lake.comment(layer, name)
        quality = lake.properties(layer, name).get("quality")
        parts.append(
            lake.read(layer, name)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.lit(comment).cast("string").alias("comment"),
                F.lit(quality).cast("string").alias("quality"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs ------------------------------------------------------------------------

def publish_patient_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver.patients_silver and gold.patient_summary and report their metadata and rows."""
    lake = Lakehouse.for_session(spark)
    clock = Clock.at()
    table, comment = SILVER_TABLES["patients"]
    clean = lake.publish(silver_patients(read_raw(spark, source_dir, "patients"), clock), "silver", table, comment=comment, quality="silver")
    summary = patient_summary(
        clean,
        read_raw(spark, source_dir, "conditions"),
        read_raw(spark, source_dir, "allergies"),
        read_raw(spark, source_dir, "observations"),
    )
    lake.publish(summary, "gold", "patient_summary", comment=GOLD_TABLES["patient_summary"])
    return published_report(lake, [("silver", table), ("gold", "patient_summary")])


def masked_patients(spark: SparkSession, source_dir: str, reader: str | None = None) -> DataFrame:
    """Silver patients as ``reader`` sees them (default: the session's current user).

    Publishes the stored silver table with real values, the group table, and a
    view ``silver.patients_silver_masked`` that masks by ``current_user()``.
    """
    lake = Lakehouse.for_session(spark)
    table, comment = SILVER_TABLES["patients"]
    lake.publish(silver_patients(read_raw(spark, source_dir, "patients")), "silver", table, comment=comment, quality="silver")
    store_group_members(lake, read_raw(spark, source_dir, GROUP_MEMBERS))
    view = publish_masked_view(lake, "silver", table, "patients_silver_masked", f"bronze.{GROUP_MEMBERS}")
    if reader is None:
        return view
    return masked_for_reader(lake.read("silver", table), lake.read("bronze", GROUP_MEMBERS), reader)


def masked_patient_summary(spark: SparkSession, source_dir: str, reader: str | None = None) -> DataFrame:
    """The gold patient summary as ``reader`` sees it, through view ``gold.patient_summary_masked``."""
    lake = Lakehouse.for_session(spark)

    def raw(name: str) -> DataFrame:
        return read_raw(spark, source_dir, name)

    summary = patient_summary(silver_patients(raw("patients")), raw("conditions"), raw("allergies"), raw("observations"))
    lake.publish(summary, "gold", "patient_summary", comment=GOLD_TABLES["patient_summary"])
    store_group_members(lake, raw(GROUP_MEMBERS))
    view = publish_masked_view(lake, "gold", "patient_summary", "patient_summary_masked", f"bronze.{GROUP_MEMBERS}")
    if reader is None:
        return view
    return masked_for_reader(lake.read("gold", "patient_summary"), lake.read("bronze", GROUP_MEMBERS), reader)


def silver_column_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three silver tables from ``source_dir`` and list their columns from the catalog."""
    lake = Lakehouse.for_session(spark)
    clock = Clock.at()
    for entity in SILVER_TABLES:
        publish_silver(lake, read_raw(spark, source_dir, entity), entity, clock)
    return column_inventory(lake, "silver", [t for t, _ in SILVER_TABLES.values()])


def passthrough_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the raw tables and publish gold views over patients, encounters and claims; returns gold.patients."""
    lake = Lakehouse.for_session(spark)
    register_raw_tables(lake, source_dir, PASSTHROUGH)
    publish_passthrough_views(lake)
    return lake.read("gold", "patients")


# -- expected-result SQL (DuckDB dialect); DuckDB's current user is never in the group table --

MASKED_PATIENTS_SQL = """
SELECT Id AS patient_id, 'REDACTED' AS first_name, 'REDACTED' AS last_name, GENDER AS gender,
       CAST(NULL AS DATE) AS birth_date, RACE AS race, ETHNICITY AS ethnicity
FROM patients WHERE Id IS NOT NULL AND GENDER IN ('M', 'F', 'O', 'U')
"""

PASSTHROUGH_PATIENTS_SQL = "SELECT * FROM patients"

MASKED_PATIENT_SUMMARY_SQL = """
SELECT patient_id, 'REDACTED' AS first_name, 'REDACTED' AS last_name, gender,
       CAST(NULL AS DATE) AS birth_date, race, ethnicity, condition_count, allergy_count, observation_count
FROM ({summary})
""".format(summary=PATIENT_SUMMARY_SQL)

LAYER_PUBLISH_SQL = """
SELECT 'silver' AS layer, 'patients_silver' AS table_name, 'Cleaned patients - Silver layer' AS comment,
       'silver' AS quality, CAST(COUNT(*) AS BIGINT) AS rows
FROM patients WHERE Id IS NOT NULL AND GENDER IN ('M', 'F', 'O', 'U')
UNION ALL
SELECT 'gold', 'patient_summary', 'Gold: unified patient health profile (clinical + risk context)',
       CAST(NULL AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM patients WHERE Id IS NOT NULL AND GENDER IN ('M', 'F', 'O', 'U')
"""


def _silver_inventory_rows() -> list[tuple[str, str, str]]:
    rows = []
    for table, fields in (("patients_silver", PATIENT_FIELDS), ("claims_silver", CLAIM_FIELDS), ("encounters_silver", ENCOUNTER_FIELDS)):
        rows += [(table, f.target, f.data_type) for f in fields] + [(table, "ingested_at", "timestamp")]
    return rows


COLUMN_INVENTORY_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"('{t}', '{c}', '{d}')" for t, c, d in _silver_inventory_rows())
    + ") AS inventory(table_name, column_name, data_type)"
)
