"""Bronze ingest and live summaries on small hand-written CSV files (all rows made up for the tests)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from carelake.functions.scalar import Clock
from carelake.operators.quality import RuleViolation
from carelake.plans.bronze import BronzeTable
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import csv_folder_load, write_csv
from carelake.streaming import live
from carelake.streaming.headers import ChangedHeader, NewColumns
from carelake.streaming.ingest import accept_new_columns, accumulated_rule_metrics, ingest_bronze, rescued_fields
from tests.golden import AS_OF

ALLERGY_HEADER = "START,STOP,PATIENT,ENCOUNTER,CODE,SYSTEM,DESCRIPTION,TYPE,CATEGORY,REACTION1,DESCRIPTION1,SEVERITY1"
ALLERGY_SCHEMA = T.StructType(
    [
        T.StructField("START", T.DateType()),
        T.StructField("STOP", T.DateType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("ENCOUNTER", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("SYSTEM", T.StringType()),
        T.StructField("DESCRIPTION", T.StringType()),
        T.StructField("TYPE", T.StringType()),
        T.StructField("CATEGORY", T.StringType()),
        T.StructField("REACTION1", T.LongType()),
        T.StructField("DESCRIPTION1", T.StringType()),
        T.StructField("SEVERITY1", T.StringType()),
    ]
)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture
def lake(spark, scratch_dir):
    return Lakehouse(spark, os.path.join(scratch_dir, "lake"))


def test_rescue_keeps_bad_fields_and_extra_fields(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "allergies")
    _write(
        src,
        "a.csv",
        ALLERGY_HEADER
        + "\n2020-01-01,,p1,e1,500,SNOMED,Peanut ,allergy,food,zz,Hives,MILD"
        + "\n2020-01-02,,p2,e2,501,SNOMED,\"\",allergy,food, 42 ,Rash,MODERATE"
        + "\n2020-01-03,,p3,e3,502,SNOMED,\"Milk, whole\",allergy,food,7,Rash,MILD,surplus,,\"a \"\"b\"\", c\"\n",
    )
    ingest_bronze(lake, src, "allergies", os.path.join(scratch_dir, "streams"), ALLERGY_SCHEMA, Clock.at(AS_OF))
    rows = {r.PATIENT: r for r in lake.read("bronze", "allergies_bronze").collect()}
    assert rows["p1"].REACTION1 is None and json.loads(rows["p1"]._rescued_data) == {"REACTION1": "zz"}
    assert rows["p1"].DESCRIPTION == "Peanut "
    assert rows["p2"].REACTION1 == 42 and rows["p2"]._rescued_data is None and rows["p2"].DESCRIPTION == ""
    assert rows["p3"].SEVERITY1 == "MILD"
    assert json.loads(rows["p3"]._rescued_data) == {
        "_record": '2020-01-03,,p3,e3,502,SNOMED,"Milk, whole",allergy,food,7,Rash,MILD,surplus,,"a ""b"", c"',
        "_c12": "surplus",
        "_c13": "",
        "_c14": 'a "b", c',
    }
    fields = {(r.id, r.column_name, r.raw_text) for r in rescued_fields(lake.read("bronze", "allergies_bronze"), "PATIENT").collect()}
    assert ("p1", "REACTION1", "zz") in fields


def test_fail_rule_aborts_batch(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "patients")
    header = "Id,BIRTHDATE,DEATHDATE,SSN,FIRST,LAST,RACE,ETHNICITY,GENDER,CITY,ZIP,HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE"
    _write(src, "a.csv", header + "\np1,1990-01-01,,999-1,A,B,x,y,M,c,1,1.0,2.0\n")
    streams = os.path.join(scratch_dir, "streams")
    ingest_bronze(lake, src, "patients", streams, None, Clock.at(AS_OF))
    _write(src, "b.csv", header + "\n,1991-01-01,,999-2,C,D,x,y,F,c,1,1.0,2.0\np3,1992-01-01,,999-3,E,F,x,y,F,c,1,1.0,2.0\n")
    with pytest.raises(RuleViolation, match="id_not_null"):
        ingest_bronze(lake, src, "patients", streams, None, Clock.at(AS_OF))
    assert [r.Id for r in lake.read("bronze", "patients_bronze").collect()] == ["p1"]


def test_changed_header_is_an_error_not_shifted_values(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "conditions")
    _write(src, "a.csv", "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n2020-01-01,,p1,e1,100,Asthma\n")
    streams = os.path.join(scratch_dir, "streams")
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF))
    _write(src, "b.csv", "START,STOP,ENCOUNTER,PATIENT,CODE,DESCRIPTION\n2020-01-01,,e2,p2,100,Asthma\n")
    with pytest.raises(ChangedHeader, match="b.csv"):
        ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF))
    assert [r.PATIENT for r in lake.read("bronze", "conditions_bronze").collect()] == ["p1"]


def test_new_columns_stop_the_run_until_accepted(spark, lake, scratch_dir):
    src, streams = os.path.join(scratch_dir, "conditions"), os.path.join(scratch_dir, "streams")
    old, wide = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION", "START,STOP,PATIENT,SEVERITY,ENCOUNTER,CODE,DESCRIPTION,NOTE"
    bronze = lake, src, "conditions", streams, None, Clock.at(AS_OF)

    def rows():
        table = lake.read("bronze", "conditions_bronze")
        return table.columns[6:], sorted((r.PATIENT, r.CODE, *r[6:]) for r in table.collect())

    _write(src, "a.csv", old + "\n2020-01-01,,p1,e1,100,Asthma\n")
    ingest_bronze(*bronze)
    _write(src, "b.csv", old + "\n2020-01-02,,p2,e2,101,Gout\n")
    _write(src, "c.csv", wide + "\n2020-01-01,,p3,3,e3,102,Asthma,x\n,,p4,severe,e4,103,Gout,\n")
    for _ in range(2):
        with pytest.raises(NewColumns, match="c.csv has new columns SEVERITY, NOTE") as stopped:
            ingest_bronze(*bronze)
        assert rows() == (["_rescued_data"], [("p1", 100, None)])
    types = T.StructType([T.StructField("SEVERITY", T.IntegerType())])
    accepted = accept_new_columns(lake, stopped.value.path, "conditions", streams, types)
    assert accepted.names == [*old.split(","), "SEVERITY", "NOTE"]
    assert rows() == (["SEVERITY", "NOTE", "_rescued_data"], [("p1", 100, None, None, None)])
    _write(src, "d.csv", old + "\n,,p5,e5,104,Asthma\n")
    ingest_bronze(*bronze)
    ingest_bronze(*bronze)
    assert rows()[1] == [
        ("p1", 100, None, None, None),
        ("p2", 101, None, None, None),
        ("p3", 102, 3, "x", None),
        ("p4", 103, None, None, '{"SEVERITY":"severe"}'),
        ("p5", 104, None, None, None),
    ]
    assert accept_new_columns(lake, os.path.join(src, "c.csv"), "conditions", streams) == accepted
    _write(src, "e.csv", "START,PATIENT,CODE,SEVERITY,NOTE\n,p6,105,1,y\n")
    with pytest.raises(ChangedHeader, match="e.csv"):
        ingest_bronze(*bronze)


def test_values_with_line_breaks(spark, lake, scratch_dir):
    """A stream and a folder load read the same values, in files that arrive before and after a restart."""
    odd = ["a\nb", "a\r\nb\r", '"', 'x,"y"\n,', "\\", "\\\"", "", None, " b\t", "é\u2028😀", "\n", "#", "long \n" * 30_000]
    rows = [(k, text, text and text[::-1]) for k, text in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, text string, back string")
    notes = BronzeTable("notes", "notes_bronze", "Free text", ())
    src, streams = os.path.join(scratch_dir, "notes"), os.path.join(scratch_dir, "streams")
    for part in range(2):
        write_csv(table.where(f"id % 2 = {part}").repartition(3), os.path.join(scratch_dir, f"out-{part}"))
    os.makedirs(src)
    for part in range(2):
        for k, name in enumerate(n for n in sorted(os.listdir(os.path.join(scratch_dir, f"out-{part}"))) if n.endswith(".csv")):
            os.rename(os.path.join(scratch_dir, f"out-{part}", name), os.path.join(src, f"notes_{part}{k}.csv"))
        ingest_bronze(lake, src, notes, streams, table.schema, max_files_per_batch=1, stop_after_batches=1, multi_line=True)
    ingest_bronze(lake, src, notes, streams, table.schema, multi_line=True)
    found = lake.read("bronze", "notes_bronze")
    assert sorted(map(tuple, found.collect())) == [(*row, None) for row in rows]
    loaded = [r.table_name for r in csv_folder_load(spark, src, lake, "silver", multi_line=True).collect()]
    again = [tuple(r) for name in loaded for r in lake.read("silver", name).collect()]
    assert sorted((int(k), *values) for k, *values in again) == rows


def test_rerun_and_new_file_add_no_duplicates(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "conditions")
    header = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n"
    _write(src, "a.csv", header + "2020-01-01,,p1,e1,100,Asthma\n2020-01-01,,p1,e1,100,Asthma\n")
    streams = os.path.join(scratch_dir, "streams")
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF))
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF))
    assert lake.read("bronze", "conditions_bronze").count() == 2
    _write(src, "b.csv", header + ",,p2,e2,200,Gout\n")
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF))
    assert lake.read("bronze", "conditions_bronze").count() == 3
    metrics = {r.rule: (r.failed_rows, r.passed_rows) for r in accumulated_rule_metrics(spark, streams, ["conditions"]).collect()}
    assert metrics == {"code_not_null": (0, 3), "patient_not_null": (0, 3), "start_not_null": (1, 2)}


def test_restart_after_stop_resumes(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "conditions")
    header = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION\n"
    for i in range(4):
        _write(src, f"f{i}.csv", header + f"2020-01-0{i + 1},,p{i},e{i},{100 + i},C{i}\n")
    streams = os.path.join(scratch_dir, "streams")
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF), max_files_per_batch=1, stop_after_batches=1)
    ingest_bronze(lake, src, "conditions", streams, None, Clock.at(AS_OF), max_files_per_batch=1)
    got = sorted(r.PATIENT for r in lake.read("bronze", "conditions_bronze").collect())
    assert got == ["p0", "p1", "p2", "p3"]
    metrics = {r.rule: (r.failed_rows, r.passed_rows) for r in accumulated_rule_metrics(spark, streams, ["conditions"]).collect()}
    assert metrics["code_not_null"] == (0, 4)


def test_live_latest_transaction_takes_late_line_only_if_newer(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "ledger")
    header = "Id,CLAIMID,FROMDATE,AMOUNT,PAYMENTS,ADJUSTMENTS,OUTSTANDING\n"
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in ("Id", "CLAIMID")]
        + [T.StructField("FROMDATE", T.TimestampType())]
        + [T.StructField(n, T.DoubleType()) for n in ("AMOUNT", "PAYMENTS", "ADJUSTMENTS", "OUTSTANDING")]
    )
    streams = os.path.join(scratch_dir, "streams")
    _write(src, "a.csv", header + "t1,c1,2020-03-01T00:00:00Z,10,0,0,10\n")
    live.maintain_latest_transaction(lake, src, streams, schema)
    _write(src, "b.csv", header + "t0,c1,2020-01-01T00:00:00Z,99,0,0,99\nt2,c2,,5,0,0,5\n")
    out = {r.claim_id: (r.amount, r.outstanding) for r in live.maintain_latest_transaction(lake, src, streams, schema).collect()}
    assert out == {"c1": (10.0, 10.0), "c2": (5.0, 5.0)}
    _write(src, "c.csv", header + "t3,c1,2020-06-01T00:00:00Z,,1,0,3\n")
    out = {r.claim_id: (r.amount, r.outstanding) for r in live.maintain_latest_transaction(lake, src, streams, schema).collect()}
    assert out["c1"] == (None, 3.0)


def test_live_top_keeps_full_counts(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "meds")
    streams = os.path.join(scratch_dir, "streams")
    _write(src, "a.csv", "PATIENT,DESCRIPTION\np1,A\np1,A\np2,B\n")
    live.maintain_top_descriptions(lake, src, streams, "top_meds_test", "total_prescriptions", k=1)
    _write(src, "b.csv", "PATIENT,DESCRIPTION\np1,B\np3,B\n")
    rows = live.maintain_top_descriptions(lake, src, streams, "top_meds_test", "total_prescriptions", k=1).collect()
    assert [(r.description, r.total_prescriptions) for r in rows] == [("B", 3)]


def test_live_patient_counts_when_children_arrive_first(spark, lake, scratch_dir):
    streams = os.path.join(scratch_dir, "streams")
    cond, obs, pats = (os.path.join(scratch_dir, n) for n in ("conditions", "observations", "patients"))
    _write(cond, "a.csv", "PATIENT,START,DESCRIPTION\np1,2020-01-01,Asthma\np1,2020-01-01,Asthma\np2,2020-02-01,Gout\n,2020-03-01,Gout\n")
    _write(obs, "a.csv", "PATIENT,DATE,CODE\np2,2020-01-01T00:00:00Z,1-1\n")
    header = "Id,BIRTHDATE,DEATHDATE,SSN,FIRST,LAST,RACE,ETHNICITY,GENDER,CITY,ZIP,HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE\n"
    _write(pats, "a.csv", header + "p1,1990-01-01,,999-1,A,B,x,y,M,c,1,1.0,2.0\n")
    sources = {"condition_count": cond, "observation_count": obs}

    def run():
        ingest_bronze(lake, pats, "patients", streams, None, Clock.at(AS_OF))
        counts = live.maintain_child_counts(lake, sources, streams)
        summary = live.summary_from_counts(lake.read("bronze", "patients_bronze"), counts, list(sources))
        return {r.patient_id: (r.condition_count, r.observation_count) for r in summary.collect()}

    assert run() == {"p1": (2, 0)}
    _write(pats, "b.csv", header + "p2,1991-01-01,,999-2,C,D,x,y,F,c,1,1.0,2.0\np3,1992-01-01,,999-3,E,F,x,y,f,c,1,1.0,2.0\n")
    _write(obs, "b.csv", "PATIENT,DATE,CODE\np2,2020-01-02T00:00:00Z,1-1\np1,2020-01-02T00:00:00Z,1-2\n")
    assert run() == {"p1": (2, 1), "p2": (1, 2)}


def test_live_kpi_summary_updates_across_runs(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "encounters")
    streams = os.path.join(scratch_dir, "streams")
    header = "Id,START,PATIENT,TOTAL_CLAIM_COST\n"
    _write(src, "a.csv", header + "e1,2020-01-01T00:00:00Z,p1,10\ne2,2020-01-02T00:00:00Z,p1,\ne3,,p2,5\n")
    out = {r.patient_id: (r.encounter_count, r.avg_cost, r.total_cost) for r in live.maintain_kpi_summary(lake, src, streams).collect()}
    assert out == {"p1": (2, 10.0, 10.0)}
    _write(src, "b.csv", header + "e4,2019-01-01T00:00:00Z,p1,-4\ne5,2020-01-01T00:00:00Z,p2,\n")
    out = {r.patient_id: (r.encounter_count, r.avg_cost, r.total_cost) for r in live.maintain_kpi_summary(lake, src, streams).collect()}
    assert out == {"p1": (3, 3.0, 6.0), "p2": (1, None, None)}


def test_live_summary_merges_once_per_run(spark, lake, scratch_dir):
    src = os.path.join(scratch_dir, "encounters")
    streams = os.path.join(scratch_dir, "streams")
    header = "Id,START,PATIENT,TOTAL_CLAIM_COST\n"
    for i in range(3):
        _write(src, f"f{i}.csv", header + f"e{i},2020-01-0{i + 1}T00:00:00Z,p{i % 2},{i + 1}\n")
    out = live.maintain_kpi_summary(lake, src, streams, max_files=1)
    assert {r.patient_id: (r.encounter_count, r.total_cost) for r in out.collect()} == {"p0": (2, 4.0), "p1": (1, 2.0)}
    state = os.path.join(streams, "state", "kpi_summary_live")

    def visible(folder):
        return sorted(n for n in os.listdir(os.path.join(state, folder)) if not n.startswith("."))

    assert visible("changes") == [f"batch-{i:012d}" for i in range(3)]
    assert visible("snapshots") == ["through-000000000002"]
    again = live.maintain_kpi_summary(lake, src, streams, max_files=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    assert visible("snapshots") == ["through-000000000002"]


def test_live_summary_ignores_a_same_named_table_of_another_stream(spark, lake, scratch_dir):
    header = "Id,START,PATIENT,TOTAL_CLAIM_COST\n"
    first, second = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    _write(first, "f.csv", header + "e1,2020-01-01T00:00:00Z,pa,1\n")
    _write(second, "f.csv", header + "e2,2020-01-01T00:00:00Z,pb,2\n")
    live.maintain_kpi_summary(lake, first, os.path.join(scratch_dir, "streams-a"))
    out = live.maintain_kpi_summary(lake, second, os.path.join(scratch_dir, "streams-b"))
    assert [r.patient_id for r in out.collect()] == ["pb"]
