"""Erasing patients from all tables, also after a stopped run, and copies that name nobody. All rows are made up."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans.privacy import EXPORT_COUNTS, PATIENT_IDS, erase_patients, export_pseudonymised, keyed_hash
from carelake.sources.catalog import Lakehouse
from carelake.sources.raw import HEALTH_TABLES, read_many

ROWS = {
    "patients": ("Id string, FIRST string", [("p1", "A"), ("p1", "B"), ("p2", "C")]),
    "encounters": ("Id string, PATIENT string", [("e1", "p1"), ("e2", "p2"), ("e3", None), (None, "p1")]),
    "claims": (
        "Id string, PATIENTID string, APPOINTMENTID string",
        [("c1", "p1", "e2"), ("c2", None, "e1"), ("c3", None, "e2"), ("c4", "p2", "e1"), ("c5", None, None)],
    ),
    "claims_transactions": (
        "Id string, PATIENTID string, CLAIMID string",
        [("t1", None, "c2"), ("t2", None, "c3"), ("t3", "p2", "c1"), ("t4", "p1", "c9"), ("t5", None, None)],
    ),
    **{
        name: ("PATIENT string, ENCOUNTER string", [("p1", "e9"), (None, "e1"), ("p2", "e1"), (None, None), (None, "e3"), (None, "e1")])
        for name in ("conditions", "allergies", "observations", "imaging_studies", "medications")
    },
}
KEPT = {
    "patients": {("p2", "C")},
    "encounters": {("e2", "p2"), ("e3", None)},
    "claims": {("c3", None, "e2"), ("c4", "p2", "e1"), ("c5", None, None)},
    "claims_transactions": {("t2", None, "c3"), ("t3", "p2", "c1"), ("t5", None, None)},
}


@pytest.fixture
def lake(spark, scratch_dir):
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    for name, (kinds, rows) in ROWS.items():
        lake.overwrite(spark.createDataFrame(rows, kinds), "erasure_test", name)
    return lake


def stored(lake, name):
    return {tuple(r) for r in lake.read("erasure_test", name).collect()}


def assert_erased(lake):
    for name in ROWS:
        assert stored(lake, name) == KEPT.get(name, {("p2", "e1"), (None, None), (None, "e3")})


def test_erasure_sorts_no_table(spark, lake, monkeypatch, capsys):
    joined, erase = [], Lakehouse.overwrite
    monkeypatch.setattr(Lakehouse, "overwrite", lambda self, df, *args, **named: joined.append(df) or erase(self, df, *args, **named))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for owners too many to be sent to every task
    try:
        erase_patients(lake, spark.createDataFrame([("p1",)], "patient_id string"), "erasure_test")
        for df in joined:
            df.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plans = capsys.readouterr().out
    assert plans.count("ShuffledHashJoin") == len(HEALTH_TABLES)
    assert "Sort" not in plans


def test_erasure_follows_references(spark, lake):
    gone = spark.createDataFrame([("p1",), ("p1",), (None,), ("p7",)], "patient_id string")
    report = {r.table_name: (r.rows_removed, r.rows_kept) for r in erase_patients(lake, gone, "erasure_test").collect()}
    assert report == {"patients": (2, 1), "encounters": (2, 2), "claims": (2, 3), "claims_transactions": (2, 3)} | {
        name: (3, 3) for name in ROWS if name not in KEPT
    }
    assert_erased(lake)
    assert {r.rows_removed for r in erase_patients(lake, gone, "erasure_test").collect()} == {0}


@pytest.mark.parametrize("stop_after", [0, 3, 6, 8])
def test_a_stopped_erasure_can_be_repeated(spark, lake, monkeypatch, stop_after):
    gone = spark.createDataFrame([("p1",)], "patient_id string")
    replace, done = Lakehouse.overwrite, []

    def stopping(self, df, layer, name, *args, **kwargs):
        if len(done) == stop_after:
            raise KeyboardInterrupt
        done.append(name)
        return replace(self, df, layer, name, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(Lakehouse, "overwrite", stopping)
        with pytest.raises(KeyboardInterrupt):
            erase_patients(lake, gone, "erasure_test")
    erase_patients(lake, gone, "erasure_test")
    assert_erased(lake)


def test_copies_of_a_killed_replacement_are_erased_too(spark, lake):
    """One table lost its name between two renames; another left the copy that it replaced."""
    spark.sql("ALTER TABLE erasure_test.claims RENAME TO erasure_test.claims__replaced_0a")
    lake.overwrite(lake.read("erasure_test", "patients"), "erasure_test", "patients__replaced_0b")
    erase_patients(lake, spark.createDataFrame([("p1",)], "patient_id string"), "erasure_test")
    assert_erased(lake)
    assert stored(lake, "patients__replaced_0b") == KEPT["patients"]
    spark.sql("DROP TABLE erasure_test.patients__replaced_0b")


@pytest.mark.parametrize("secret", [b"k", b"made up secret", bytes(range(64)), b"long" * 40])
def test_keyed_hash_is_the_standard_one(spark, secret):
    texts = ["", "p1", "é" * 100, None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", keyed_hash(F.col("t"), secret)).collect()
    assert {r[0]: r[1] for r in found} == {t: t if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts}


def test_export_links_records_and_names_nobody(spark, odd_dir, scratch_dir):
    raw = read_many(spark, odd_dir, HEALTH_TABLES)
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    counts = {r.patient_key: r.asDict() for r in export_pseudonymised(lake, raw, b"made up secret", "export_test").collect()}
    key_of = {}
    for name, column in EXPORT_COUNTS.items():
        patient = PATIENT_IDS.get(name, "PATIENT")
        for patient_id, n in raw[name].where(f"{patient} IS NOT NULL").groupBy(patient).count().collect():
            key_of.setdefault(patient_id, hmac.new(b"made up secret", patient_id.encode(), hashlib.sha256).hexdigest())
            assert counts[key_of[patient_id]][column] == n
    assert len(counts) == len(key_of)
    patients, copy = raw["patients"], lake.read("export_test", "patients")
    assert copy.schema.simpleString() == patients.schema.simpleString()
    assert copy.where("FIRST != 'REDACTED' OR LAST != 'REDACTED' OR BIRTHDATE IS NOT NULL OR SSN IS NOT NULL").count() == 0
    open_columns = ["DEATHDATE", "GENDER", "CITY", "ZIP", "HEALTHCARE_EXPENSES"]
    assert copy.select(open_columns).exceptAll(patients.select(open_columns)).count() == 0
    with pytest.raises(ValueError, match="secret"):
        export_pseudonymised(lake, raw, b"", "export_test")
