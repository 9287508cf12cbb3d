"""Operators: snake_case names, column tests, duplicate keys, latest row per key, enrichment and column docs.

Rows, model replies and model errors here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark import TaskContext

from carelake.functions.columns import snake_case, snake_case_columns, snake_case_mapping
from carelake.operators.enrich import (
    PROMPTS_PER_CALL,
    apply_column_comments,
    column_descriptions,
    column_inventory,
    reply_batches,
    text_enrich,
)
from carelake.operators.quality import duplicate_keys, repeated_values
from carelake.operators.relational import Sort, latest_per_key, latest_per_key_window
from carelake.sources.catalog import Lakehouse


@pytest.mark.parametrize(
    "name,expected",
    [
        ("FIRST_NAME", "first_name"),
        ("birthDate", "birth_date"),
        ("HTTPCode", "http_code"),
        ("zip-code", "zip_code"),
        ("PATIENTID", "patientid"),
        ("First Name", "first_name"),
        ("BASE_ENCOUNTER_COST", "base_encounter_cost"),
        ("LASTBILLEDDATE1", "lastbilleddate1"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_snake_case_collision(spark):
    assert snake_case_mapping(["birthDate", "birth_date", "Id"]) == {"birthDate": None, "birth_date": None, "Id": None}
    df = spark.createDataFrame([(1, 2)], "birthDate int, birth_date int")
    with pytest.raises(ValueError):
        snake_case_columns(df)


def test_unique_check_reports_repeats_only(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "Id string")
    assert [(r.value, r.n) for r in repeated_values(df, "Id").collect()] == [("a", 2)]


def test_duplicate_keys_exact_and_corrected(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 1, None), ("b", 1, "x"), ("b", 1, None), ("c", 2, "y"), (None, 3, "z"), (None, 3, "z")],
        "Id string, v int, w string",
    )
    got = {r.id: (r.n, r.exact) for r in duplicate_keys(df, "Id", "t").collect()}
    assert got == {"a": (2, True), "b": (2, False)}


def test_null_and_value_do_not_hash_alike(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", "x", None)], "Id string, a string, b string")
    assert [r.exact for r in duplicate_keys(df, "Id", "t").collect()] == [False]


def test_latest_per_key_matches_window_form(spark):
    rows = [("k1", 3, "b"), ("k1", 3, "a"), ("k1", None, "z"), ("k2", None, "q"), ("k2", None, None), ("k3", 1, None), ("k3", 1, "c")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    sorts = [Sort("t", descending=True), Sort("v")]
    agg = {r.k: r.v for r in latest_per_key(df, "k", sorts, ["v"]).collect()}
    win = {r.k: r.v for r in latest_per_key_window(df, "k", sorts).collect()}
    assert agg == win == {"k1": "a", "k2": "q", "k3": "c"}


def _recording_model(folder: str):
    def model(prompts: pd.Series) -> pd.Series:
        with open(os.path.join(folder, f"calls-{os.getpid()}.txt"), "a", encoding="utf-8") as fh:
            for p in prompts:
                fh.write(p.replace("\n", " ") + "\n")
        return prompts.str.upper()

    return model


def test_text_enrich_calls_once_per_distinct_value(spark, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    os.makedirs(calls)
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), ("b ",), ("a",)], "DESCRIPTION string").repartition(3)
    out = text_enrich(df, "DESCRIPTION", "say: ", _recording_model(calls), "reply", os.path.join(scratch_dir, "replies"))
    got = sorted((r.DESCRIPTION or "", r.reply) for r in out.collect())
    assert got == [("", None), ("A", "SAY: A"), ("a", "SAY: A"), ("a", "SAY: A"), ("a", "SAY: A"), ("b ", "SAY: B ")]
    out.count()
    prompts = []
    for f in glob.glob(os.path.join(calls, "*.txt")):
        prompts += open(f, encoding="utf-8").read().splitlines()
    assert sorted(prompts) == ["say: A", "say: a", "say: b "]


def test_a_retry_reads_saved_replies_and_asks_for_the_rest(scratch_dir):
    asked = []

    def model(prompts: pd.Series) -> pd.Series:
        if len(asked) == PROMPTS_PER_CALL:
            asked.append("lost")
            raise RuntimeError("made-up loss of the executor")
        asked.extend(prompts)
        return prompts.str.upper()

    values = [f"v{k}" for k in range(PROMPTS_PER_CALL + 5)]
    rows = pd.DataFrame({"_value": values, "_prompt": values, "_part": 3})
    call = reply_batches(model, os.path.join(scratch_dir, "calls"))
    with pytest.raises(RuntimeError):
        list(call(iter([rows])))
    assert list(pd.concat(call(iter([rows])))["_reply"]) == [v.upper() for v in values]
    assert sorted(asked) == sorted([*values, "lost"])


def test_model_calls_are_spread_over_tasks(spark, scratch_dir):
    df = spark.range(200).selectExpr("CAST(id AS string) AS DESCRIPTION")
    tasks = text_enrich(df, "DESCRIPTION", "", lambda p: pd.Series([str(TaskContext.get().partitionId())] * len(p)), "task", f"{scratch_dir}/replies")
    assert tasks.select("task").distinct().count() > 8


def test_column_docs_fallback_quotes_and_skipped_columns(spark, scratch_dir):
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    lake.overwrite(spark.createDataFrame([(1, "x", "r")], "patient_id int, first_name string, _rescued_data string"), "silver", "doc_test")
    inventory = column_inventory(lake, "silver", ["doc_test"])
    assert [r.column_name for r in inventory.collect()] == ["patient_id", "first_name"]

    def model(prompts: pd.Series) -> pd.Series:
        if "first_name" in prompts.iloc[0]:
            raise RuntimeError("service unavailable: the model endpoint returned an error page")
        return pd.Series(["The patient's \"id\" \\ key é"])

    described = {r.column_name: r for r in column_descriptions(inventory, model, os.path.join(scratch_dir, "docs")).collect()}
    assert described["patient_id"].is_fallback is False
    assert described["first_name"].is_fallback is True
    assert described["first_name"].comment == (
        "Healthcare attribute first_name (Auto-fallback due to: service unavailable: the model endpoint returned a)"
    )
    statuses = {r.column_name: r.status for r in apply_column_comments(lake, column_descriptions(inventory, model, os.path.join(scratch_dir, "docs2"))).collect()}
    assert statuses == {"patient_id": "ok", "first_name": "ok"}
    stored = {c.name: c.description for c in spark.catalog.listColumns("silver.doc_test")}
    assert stored["patient_id"] == "The patient's \"id\" \\ key é"
    bad = spark.createDataFrame([("no_such_table", "x", "c")], "table_name string, column_name string, comment string")
    assert [r.status for r in apply_column_comments(lake, bad).collect()] == ["error"]


def test_model_timeout_falls_back(spark, scratch_dir):
    import time

    inventory = spark.createDataFrame([("t", "slow_col", "string")], "table_name string, column_name string, data_type string")

    def slow(prompts: pd.Series) -> pd.Series:
        time.sleep(3)
        return prompts

    out = column_descriptions(inventory, slow, os.path.join(scratch_dir, "slow"), timeout=0.5).collect()
    assert out[0].is_fallback and "timed out" in out[0].comment


def test_sql_over_frames_leaves_no_view_behind(spark):
    from carelake.sources.catalog import sql_over_frames

    a = spark.createDataFrame([("p1", 1), ("p2", 2)], "k string, v int")
    out = sql_over_frames(spark, "SELECT k, v * 10 AS w FROM {t} WHERE v > 1", t=a).collect()
    assert [(r.k, r.w) for r in out] == [("p2", 20)]
    assert not any(t.name == "t" for t in spark.catalog.listTables())


def test_prompt_is_null_for_null_value(spark):
    from carelake.operators.enrich import prompt_column

    df = spark.createDataFrame([("x",), (None,)], "v string")
    assert [r.p for r in df.select(prompt_column("Define: ", df["v"]).alias("p")).collect()] == ["Define: x", None]
