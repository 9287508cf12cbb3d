"""Patients under several ids, compared with all pairs of rows."""

from __future__ import annotations

import re
from datetime import date
from itertools import combinations

import pytest

from carelake.plans.identity import patient_identity_groups, report_identity_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_all_pairs(rows) -> set:
    """``rows``: id, birth date, SSN, first and last name."""
    def clean(name):
        return re.sub(r"[\s'-]", "", (name or "").lower())

    known = [(i, born, re.sub("[^0-9]", "", ssn or ""), clean(first), clean(last)) for i, born, ssn, first, last in rows]
    person = {i: i for i, *_ in known}
    for a, b in combinations(sorted(set(known), key=str), 2):
        names = a[3] and a[3] == b[3] and a[4] and b[4] and one_edit(a[4], b[4])
        if a[1] is not None and a[1] == b[1] and ((a[2] and a[2] == b[2]) or names):
            old, new = sorted((person[a[0]], person[b[0]]), reverse=True)
            person = {i: new if p == old else p for i, p in person.items()}
    return {(i, p, sum(other == p for other in person.values())) for i, p in person.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_patients(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{source}/patients.parquet").select("Id", "BIRTHDATE", "SSN", "FIRST", "LAST").collect()
    assert set(map(tuple, report_identity_groups(spark, source).collect())) == by_all_pairs(rows)


def test_names_that_differ_a_little(spark):
    """Made-up patients. No two ids share more than one trait by chance."""
    day, other = date(1980, 1, 2), date(1981, 1, 2)
    names = ["Garcia", "Garca", "Garc", "Gracia", "O'Neil", "oneill", "ONEAL ", "Łuk", "Luk", "Lu-k", "x", "", None, "ab", "ba", "b", "Garcia" * 700]
    rows = [(f"n{k}", day, None, "Ana", last) for k, last in enumerate(names)]
    rows += [("s1", other, "999-12-3456", "A", "B"), ("s2", other, "999123456", None, None), ("s3", None, "999123456", "A", "B"), ("s4", other, "none", "a", "c")]
    rows += [("s4", day, "x", "Bo", "Li"), ("s0", day, None, "BO", "Lim"), ("s5", day, "", "B", "oLi")]
    table = spark.createDataFrame(rows, "Id string, BIRTHDATE date, SSN string, FIRST string, LAST string")
    found = set(map(tuple, patient_identity_groups(table.union(table)).collect()))
    assert found == by_all_pairs(rows)
    assert ("s2", "s0", 4) in found and ("s3", "s3", 1) in found
    assert patient_identity_groups(table.limit(0)).count() == 0
