from __future__ import annotations

import os
from itertools import combinations
from math import prod

import pytest

from clinstar.functions.workspace import new_path
from clinstar.operators import patient_groups
from clinstar.plans import jobs


def test_estimated_patients_are_close_to_the_true_number(spark, small_dir):
    wh = jobs.star(spark, small_dir)
    seen = wh["fact_encounter"].join(wh["dim_provider"], "provider_key").join(wh["dim_department"], "department_key")
    exact = {}
    for r in seen.select("department_name", "date_key", "patient_key").collect():
        exact.setdefault((r.department_name, r.date_key // 10000), set()).add(r.patient_key)
    found = {(r.department_name, r.year): r.patients for r in jobs.distinct_patients_by_period(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k] == pytest.approx(len(exact[k]), rel=0.05) for k in exact)


def test_one_month_is_replaced_alone(spark):
    fact = spark.createDataFrame([(1, 1, 20200105), (1, 2, 20200207), (1, 3, 20200208), (1, 2, 20200309)], "provider_key long, patient_key long, date_key int")
    wh = {
        "fact_encounter": fact,
        "dim_provider": spark.createDataFrame([(1, 1)], "provider_key long, department_key long"),
        "dim_department": spark.createDataFrame([(1, "Heart")], "department_key long, department_name string"),
    }
    path = new_path(spark, "months")
    stored = patient_groups.store_months(patient_groups.monthly_patients(wh), path)
    assert patient_groups.patients_by_year(stored).collect() == [("Heart", 2020, 3.0)]
    files = {m: os.listdir(f"{path}/month={m}") for m in (202001, 202003)}
    fewer = {**wh, "fact_encounter": fact.where("patient_key <> 3 and date_key < 20200300")}
    stored = patient_groups.store_months(patient_groups.monthly_patients(fewer), path, [202002])
    assert patient_groups.patients_by_year(stored).collect() == [("Heart", 2020, 2.0)]
    assert files == {m: os.listdir(f"{path}/month={m}") for m in files}
    stored = patient_groups.store_months(patient_groups.monthly_patients(fewer), path, [202003])
    assert {r.month for r in stored.collect()} == {202001, 202002}


def test_common_sets_of_diagnoses(spark):
    carried = {p: {c for c in range(1, 6) if (p * 7 + c * c) % (c + 1) < 2} for p in range(1, 41)}
    encounters = [(p * 2 + half, p) for p in carried for half in (0, 1)] + [(999, None), (2, 1)]
    links = [(p * 2 + c % 2, c) for p, codes in carried.items() for c in codes] * 2 + [(999, 1), (12345, 2), (2, None), (2, 77)]
    names = {1: "B", 2: "A", 3: "é", 4: "a", 5: "Z"}
    found = patient_groups.comorbidity_sets(
        spark,
        spark.createDataFrame(encounters, "encounter_id long, patient_id long"),
        spark.createDataFrame(links, "encounter_id long, diagnosis_id long"),
        spark.createDataFrame(list(names.items()), "diagnosis_id long, icd10_code string"),
        min_share=5,
    )
    groups = [{names[c] for c in codes} for codes in carried.values() if codes]

    def count(codes):
        return sum(set(codes) <= g for g in groups)

    expected = {}
    for size in range(2, 6):
        for codes in combinations(sorted(names.values()), size):
            if count(codes) * 5 >= len(groups):
                expected[codes] = (count(codes), count(codes) / len(groups) / prod(count([c]) / len(groups) for c in codes))
    got = {tuple(r.codes): (r.patients, r.lift) for r in found.collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[c] == pytest.approx(expected[c]) for c in got)


def test_no_patients(spark):
    tables = ("encounter_id long, patient_id long", "encounter_id long, diagnosis_id long", "diagnosis_id long, icd10_code string")
    assert patient_groups.comorbidity_sets(spark, *(spark.createDataFrame([], t) for t in tables)).count() == 0
