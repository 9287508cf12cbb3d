"""Patients' privacy: erasing patients from all raw tables, and copies of the tables that name nobody."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci, resolve
from carelake.functions.masking import REDACTED
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import HEALTH_TABLES

#: Columns that hold a patient's id where it is not PATIENT.
PATIENT_IDS = {"patients": "Id", "claims": "PATIENTID", "claims_transactions": "PATIENTID"}
#: What a row without a patient belongs to: its column and the table whose Id that column holds.
BELONGS_TO = {
    "claims_transactions": ("CLAIMID", "claims"),
    "claims": ("APPOINTMENTID", "encounters"),
    **{name: ("ENCOUNTER", "encounters") for name in ("conditions", "allergies", "observations", "imaging_studies", "medications")},
}
#: Steps of an erasure: whatever refers to a table comes in an earlier step.
ERASURE_STEPS = (tuple(name for name in BELONGS_TO if name != "claims"), ("claims",), ("encounters",), ("patients",))

#: The personal columns of patients and what stands in their place.
ANONYMOUS = {"FIRST": REDACTED, "LAST": REDACTED, "BIRTHDATE": None, "SSN": None}
#: Names of the export's row counts.
EXPORT_COUNTS = {
    "patients": "patient_rows",
    "encounters": "encounter_rows",
    "claims": "claim_rows",
    "claims_transactions": "transaction_rows",
    "conditions": "condition_rows",
    "allergies": "allergy_rows",
    "observations": "observation_rows",
    "imaging_studies": "imaging_rows",
    "medications": "medication_rows",
}


def patient_of(df: DataFrame, table: str) -> Column:
    return col_ci(df, PATIENT_IDS.get(table, "PATIENT"))


# -- erasure ------------------------------------------------------------------------------------


def _owner(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the patient it belongs to as ``_owner`` or, for rows without one, the row of another table."""
    patient, reference = patient_of(df, table), BELONGS_TO.get(table)
    kind = F.when(patient.isNotNull(), "patient").otherwise("row").alias("_kind")
    return df.select("*", kind, F.coalesce(patient, col_ci(df, reference[0])) if reference else patient).toDF(*df.columns, "_kind", "_owner")


def _owned(rows: DataFrame, owners: DataFrame, how: str) -> DataFrame:
    """``rows`` with (``left_semi``) or without (``left_anti``) those of ``owners``. Tasks hold owners only, never sort the table."""
    return rows.join(owners.hint("shuffle_hash"), ["_kind", "_owner"], how)


def _erased_rows(df: DataFrame, table: str, owners: DataFrame) -> DataFrame:
    """Ids of the rows that go with ``owners``, as owners of the rows that refer to them."""
    gone = _owned(_owner(df, table), owners, "left_semi")
    return gone.select(F.lit("row").alias("_kind"), F.col(resolve(df, "Id")).alias("_owner")).dropna().distinct().checkpoint()


def _erase_from(lake: Lakehouse, layer: str, name: str, copies: list[str], owners: DataFrame) -> tuple[str, int, int]:
    """Replace a table, and copies of it, by the rows that do not go with ``owners``."""
    for stored in (*copies, name):
        table = lake.read(layer, stored)
        rows, total = _owner(table, name), table.count()
        removed = _owned(rows, owners, "left_semi").count()
        if removed:
            lake.overwrite(_owned(rows, owners, "left_anti").select(table.columns), layer, stored)
    return name, removed, total - removed


def erase_patients(lake: Lakehouse, patient_ids: DataFrame, layer: str = "bronze") -> DataFrame:
    """Erase all records of patients from the nine raw tables of a layer: ``(table_name, rows_removed, rows_kept)``.

    ``patient_ids`` has a column ``patient_id``; NULL names nobody. A row goes if its patient does. A row without a patient
    goes if the visit or claim it refers to does. Tables without such rows are not written again.

    Each table is replaced as a whole, and only after every table that refers to it. So when a run stops midway, all that
    is needed to find the remaining rows is still there, and a repeated run erases them. It also erases the patients
    from copies that a killed replacement left in the layer.
    """
    copies = {name: lake.recover(layer, name) for name in HEALTH_TABLES}
    patients = patient_ids.select(F.lit("patient").alias("_kind"), F.col("patient_id").alias("_owner")).dropna().distinct().checkpoint()
    visits = patients.union(_erased_rows(lake.read(layer, "encounters"), "encounters", patients))
    claims = patients.union(_erased_rows(lake.read(layer, "claims"), "claims", visits))
    owners = {"encounters": visits, "claims": claims}

    def erase(name: str) -> tuple[str, int, int]:
        return _erase_from(lake, layer, name, copies[name], owners[BELONGS_TO[name][1]] if name in BELONGS_TO else patients)

    report = []
    for step in ERASURE_STEPS:
        with ThreadPoolExecutor(len(step)) as pool:
            report += pool.map(erase, step)
    return lake.spark.createDataFrame(report, "table_name string, rows_removed long, rows_kept long")


# -- export -------------------------------------------------------------------------------------


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text column as hex digits; NULL stays NULL. Without the secret nobody can compute it.

    The query's plan holds two blocks that stand for the secret. Keep plans and event logs as safe as the secret itself.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    block = F.lit(secret) if len(secret) <= 64 else F.unhex(F.sha2(F.lit(secret), 256))
    padded = F.rpad(block, 64, F.lit(b"\0"))

    def masked(byte: int) -> Column:
        pairs = F.regexp_extract_all(F.hex(padded), F.lit("(..)"))
        mixed = F.transform(pairs, lambda pair: F.lpad(F.hex(F.conv(pair, 16, 10).cast("int").bitwiseXOR(F.lit(byte))), 2, "0"))
        return F.unhex(F.array_join(mixed, ""))

    inner = F.sha2(F.concat(masked(0x36), value.cast("binary")), 256)
    return F.sha2(F.concat(masked(0x5C), F.unhex(inner)), 256)


def pseudonymise(df: DataFrame, table: str, secret: bytes) -> DataFrame:
    """A raw table with keys in place of patient ids and, for patients, without personal values. All else is unchanged."""
    key = resolve(df, PATIENT_IDS.get(table, "PATIENT"))
    changed = {key: keyed_hash(F.col(key), secret)}
    if table == "patients":
        changed |= {c: F.lit(value).cast(df.schema[c].dataType) for name, value in ANONYMOUS.items() if (c := resolve(df, name))}
    return df.withColumns(changed)


def export_pseudonymised(lake: Lakehouse, tables: dict[str, DataFrame], secret: bytes, layer: str = "export", parallel: int = 4) -> DataFrame:
    """Write a copy of each raw table for readers who may not know the patients, replacing earlier copies.

    Patients keep one ``patient_key`` in all tables and in all exports with the same ``secret``, so their records still
    link. Returns one row per key with the number of its rows in each copy.
    """
    with ThreadPoolExecutor(parallel) as pool:
        written = list(pool.map(lambda name: lake.overwrite(pseudonymise(tables[name], name, secret), layer, name), tables))
    keys = [patient_of(df, name).alias("patient_key") for name, df in zip(tables, written, strict=True)]
    found = reduce(DataFrame.union, [df.select(key, F.lit(name).alias("copy")) for name, df, key in zip(tables, written, keys, strict=True)])
    counts = [F.count_if(F.col("copy") == name).alias(EXPORT_COUNTS[name]) for name in tables]
    return found.where("patient_key IS NOT NULL").groupBy("patient_key").agg(*counts)
