"""CSV text: quotes, line breaks and what counts as a value of a type. The files are made up for these tests."""

from __future__ import annotations

from carelake.functions.columns import snake_case
from carelake.operators.quality import validation_report
from carelake.sources import csv
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import csv_folder_load, csv_scan, write_csv


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_quotes_and_line_breaks_stay_in_their_column(spark, scratch_dir):
    text = 'id,note,cost\n1,"a ""b"", c",2.5\n2,back\\slash,3\n3,"two\nlines",4\n'
    rows = csv_scan(spark, _write(f"{scratch_dir}/a.csv", text), multi_line=True).collect()
    assert [tuple(r) for r in rows] == [(1, 'a "b", c', 2.5), (2, "back\\slash", 3.0), (3, "two\nlines", 4.0)]
    write_csv(spark.createDataFrame(rows), f"{scratch_dir}/copy")
    assert sorted(csv_scan(spark, f"{scratch_dir}/copy", multi_line=True).collect()) == rows


def test_inferred_types(spark, scratch_dir):
    text = (
        "i,l,d,big,day,time,flag,code,clock,none\n"
        " 12 ,3000000000,1.5,123456789012345678901,2020-01-02,2020-01-02,true,12D,10:30,\n"
        ",4,2,5,2021-1-2,2020-01-02T03:04:05Z,false,5F,11:30,\n"
    )
    types = dict(csv_scan(spark, _write(f"{scratch_dir}/b.csv", text)).dtypes)
    assert types == {
        "i": "int", "l": "bigint", "d": "double", "big": "double", "day": "date", "time": "timestamp",
        "flag": "string", "code": "string", "clock": "string", "none": "string",
    }


def test_late_values_widen_types_and_settled_columns_are_not_tried_again(spark, scratch_dir, monkeypatch):
    lines = ["text,n,mixed,day,late", *["abc,1,1,2020-01-02,"] * 1500, "5,3000000000,x,2020-01-02T03:04:05Z,7"]
    tried, misfits = [], csv._misfits
    monkeypatch.setattr(csv, "_misfits", lambda rows, kinds: tried.append(kinds) or misfits(rows, kinds))
    types = dict(csv_scan(spark, _write(f"{scratch_dir}/late.csv", "\n".join(lines) + "\n")).dtypes)
    assert types == {"text": "string", "n": "bigint", "mixed": "string", "day": "timestamp", "late": "int"}
    numbers = ["int", "bigint", "double"]
    assert tried[1] == {"n": numbers, "mixed": numbers, "day": ["date", "timestamp"], "late": list(csv.TEXT_FORMS)}


def test_an_empty_file_does_not_stop_the_validation(spark, scratch_dir):
    paths = {"empty": _write(f"{scratch_dir}/empty.csv", ""), "good": _write(f"{scratch_dir}/good.csv", "Id\n1\n")}
    rows = validation_report(spark, paths, {"good": ["Id"]}, csv_scan).collect()
    assert sorted((r.table_name, r.rule, r.success) for r in rows) == [
        ("empty", "error", False), ("good", "columns_match_set", True), ("good", "key_not_null", True)
    ]


def test_a_folder_of_csv_files_is_one_table_if_asked_for(spark, scratch_dir):
    lake = Lakehouse(spark, f"{scratch_dir}/lake")
    for name in ("Parts.csv", "_hidden.csv", "other.txt"):
        write_csv(spark.range(0, 600, 1, 6), f"{scratch_dir}/raw/{name}")
    _write(f"{scratch_dir}/raw/single.csv", "id\n1\n")
    load = lambda **how: {tuple(row) for row in csv_folder_load(spark, f"{scratch_dir}/raw", lake, "folders_of_files", **how).collect()}
    assert load() == {("single", 1)}
    assert load(folders=True) == {("single", 1), ("parts", 600)}
    assert lake.read("folders_of_files", "parts").distinct().count() == 600


def test_snake_case_names():
    names = {"HTTPCode": "http_code", "birthDate": "birth_date", "First  Name": "first_name", "PATIENTID": "patientid", "a-B": "a_b", "_Id": "_id", "X1Y": "x1_y", "": ""}
    assert {name: snake_case(name) for name in names} == names
