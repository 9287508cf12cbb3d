"""Histories of single patients with very many rows. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations, groupby

from carelake.plans.care import condition_pairs, patient_payer_history, peak_concurrent_medications

START = datetime(2020, 1, 1)


def test_peak_of_a_patient_with_overlapping_prescriptions(spark):
    pick = random.Random(4)
    rows = [("p", START + timedelta(days=(day := pick.randrange(900))), START + timedelta(days=day + pick.randrange(-2, 90)), pick.randrange(12)) for _ in range(600)]
    rows += [("p", START + timedelta(days=850), None, 99), ("q", START, START + timedelta(1), 1), ("q", START + timedelta(1), None, 2), (None, START, None, 1)]
    counted = [r for r in rows if r[0] == "p" and (r[2] is None or r[2] > r[1])]
    at = {r[1]: len({o[3] for o in counted if o[1] <= r[1] and (o[2] is None or o[2] > r[1])}) for r in counted}
    first = min(t for t, n in at.items() if n == max(at.values()))
    table = spark.createDataFrame(rows, "PATIENT string, START timestamp, STOP timestamp, CODE long").repartition(5)
    found = {r.patient_id: (r.peak_count, r.peak_from) for r in peak_concurrent_medications(table).collect()}
    assert found == {"p": (max(at.values()), first), "q": (1, START)}


def test_payer_periods_across_years(spark):
    pick = random.Random(5)
    visits = [("p", START + timedelta(days=pick.randrange(1500) // 40 * 40), pick.choice(["a", "a", "b", None])) for _ in range(400)]
    ordered = sorted(visits, key=lambda v: (v[1], v[2] is None, v[2] or ""))
    runs = [list(run) for _, run in groupby(ordered, key=lambda v: v[2])]
    starts = [run[0][1] for run in runs] + [None]
    expected = [("p", k + 1, run[0][2], starts[k], starts[k + 1], len(run)) for k, run in enumerate(runs)]
    table = spark.createDataFrame(visits, "patient_id string, start_time timestamp, payer_id string").repartition(5)
    assert sorted(map(tuple, patient_payer_history(table).collect())) == expected


def test_pairs_of_a_patient_with_very_many_conditions(spark):
    held = {"p": range(150), "q": range(140, 145), "r": [7]}
    rows = [(patient, code) for patient, codes in held.items() for code in codes] * 2 + [(None, 3)]
    both = {pair: sum(set(pair) <= set(codes) for codes in held.values()) for codes in held.values() for pair in combinations(codes, 2)}
    having = {code: sum(code in codes for codes in held.values()) for code in range(150)}
    found = condition_pairs(spark.createDataFrame(rows, "PATIENT string, CODE long")).collect()
    assert {(r.code_a, r.code_b): r.patients_both for r in found} == both and len(found) == len(both)
    assert all((r.patients_a, r.patients_b) == (having[r.code_a], having[r.code_b]) for r in found)
    assert all(abs(r.lift - 3 * r.patients_both / (r.patients_a * r.patients_b)) < 1e-12 for r in found)
