"""The dictionary of meanings: what is asked again, and what never is. Descriptions and replies are made up."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from carelake.operators.enrich import SavedReplies, column_descriptions
from carelake.plans.meanings import PROMPTS, refresh_meanings
from carelake.sources.catalog import Lakehouse


@pytest.fixture
def model_calls(scratch_dir):
    """A model that notes every prompt in a file, fails on some and can be told to answer otherwise or to break a run."""
    log, mood = os.path.join(scratch_dir, "calls"), os.path.join(scratch_dir, "mood")

    def model(prompts: pd.Series) -> pd.Series:
        mode = open(mood, encoding="utf-8").read() if os.path.exists(mood) else ""
        if mode == "stop" and os.path.exists(log) and len(open(log, encoding="utf-8").readlines()) >= 2:
            os._exit(1)
        with open(log, "a", encoding="utf-8") as out:
            out.writelines(p.split(": ")[-1] + "\n" for p in prompts)
        if prompts.iloc[0].endswith("fails") and not mode:
            raise RuntimeError("no reply")
        return mode + prompts.str.upper()

    def asked() -> list[str]:
        lines = open(log, encoding="utf-8").read().splitlines() if os.path.exists(log) else []
        open(log, "w", encoding="utf-8").close()
        return sorted(lines)

    def be(mode: str) -> None:
        with open(mood, "w", encoding="utf-8") as out:
            out.write(mode)

    return model, asked, be


def test_known_meanings_are_never_asked_for_again(spark, scratch_dir, model_calls):
    model, asked, be = model_calls
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))

    def refresh(*descriptions, pause=0.0):
        tables = {"allergies": spark.createDataFrame([(d,) for d in descriptions], "DESCRIPTION string")}
        found = refresh_meanings(lake, tables, model, pause, "dictionary_test")
        return {r.description: (r.meaning, r.first_run) for r in found.collect()}

    def reply(text, mode=""):
        return mode + (PROMPTS["allergies"] + text).upper()

    assert refresh("a", "a", "A", "fails", None) == {"a": (reply("a"), 1), "A": (reply("A"), 1), "fails": (None, 1)}
    assert asked() == ["A", "a", "fails"]
    assert refresh("a")["fails"] == (None, 1) and asked() == []
    be("now ")
    found = refresh("a", "fails", "b ", "b", pause=0.01)
    assert found == {"a": (reply("a"), 1), "A": (reply("A"), 1), "fails": (reply("fails", "now "), 1), "b ": (reply("b ", "now "), 3), "b": (reply("b", "now "), 3)}
    assert asked() == ["b", "b ", "fails"]


def test_a_stopped_run_keeps_its_replies(spark, scratch_dir, model_calls):
    """The model's process dies after two replies; the repeated run asks only for the rest."""
    model, asked, be = model_calls
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    tables = {"conditions": spark.createDataFrame([(f"c{k}",) for k in range(5)], "DESCRIPTION string")}
    be("stop")
    with pytest.raises(Exception, match="exited|crashed|EOF"):
        refresh_meanings(lake, tables, model, 0.001, "stopped_test")
    first = asked()
    be("")
    found = refresh_meanings(lake, tables, model, 0.001, "stopped_test")
    assert len(first) == 2 and sorted(first + asked()) == [f"c{k}" for k in range(5)]
    assert found.where("meaning IS NULL OR first_run != 1").count() == 0


def test_a_lost_call_about_a_column_is_not_repeated(spark, scratch_dir, model_calls):
    """An earlier attempt of the task asked about one column and was lost before it saved the reply."""
    model, asked, _ = model_calls
    store = os.path.join(scratch_dir, "comments")
    assert SavedReplies(f"file://{store}_calls", 0).claim("t\nlost")
    inventory = spark.createDataFrame([("t", "lost"), ("t", "kept")], "table_name string, column_name string")
    found = {r.column_name: (r.comment, r.is_fallback) for r in column_descriptions(inventory, model, f"file://{store}", callers=1).collect()}
    assert found["lost"] == ("Healthcare attribute lost (Auto-fallback due to: the reply was lost)", True)
    assert found["kept"][1] is False and len(asked()) == 1
