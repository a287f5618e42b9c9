from __future__ import annotations

import math
import re
from collections import defaultdict
from statistics import mean

import pytest

from clinstar.functions.workspace import new_path
from clinstar.operators import expected_revenue
from clinstar.operators.research_extract import research_extract
from clinstar.plans import cohorts, jobs


def test_follow_up_opens_few_parts_and_finds_what_a_full_search_finds(spark, small_dir):
    wh = jobs.star(spark, small_dir)
    diagnoses, facts = cohorts.store_for_cohorts(spark, wh, new_path(spark, "copies"), part_rows=200)
    all_facts = {r.encounter_id: r for r in wh["fact_encounter"].join(wh["dim_patient"], "patient_key").collect()}
    links = wh["bridge_encounter_diagnosis"].join(wh["dim_diagnosis"], "diagnosis_key").join(wh["fact_encounter"], "encounter_key")
    carriers = defaultdict(set)
    for r in links.select("diagnosis_id", "encounter_id").collect():
        carriers[r.diagnosis_id].add(r.encounter_id)
    rare = min(carriers, key=lambda d: (len(carriers[d]), d))
    for diagnosis in (rare, max(carriers, key=lambda d: (len(carriers[d]), d)), -1):
        starts = {}
        for e in carriers.get(diagnosis, ()):
            f = all_facts[e]
            starts[f.patient_id] = min(starts.get(f.patient_id, (99999999, 0)), (f.date_key, e))
        expected = {e: e in carriers[diagnosis] for e, f in all_facts.items() if (f.date_key, e) >= starts.get(f.patient_id, (99999999, 0))}
        found = cohorts.follow_up(wh, diagnoses, facts, diagnosis).collect()
        assert {r.encounter_id: r.has_diagnosis for r in found} == expected and len(found) == len(expected)
    key = wh["dim_diagnosis"].where(f"diagnosis_id = {rare}").select("diagnosis_key")
    opened = diagnoses.of(key)
    assert re.search(r"PartitionFilters: \[[^\]]*_part", opened._jdf.queryExecution().executedPlan().toString())
    assert 0 < opened.count() < spark.read.parquet(f"{diagnoses.path}/rows").count() / 4


def test_follow_up_without_facts(spark, small_dir):
    wh = jobs.star(spark, small_dir)
    empty = {**wh, **{n: wh[n].limit(0) for n in ("fact_encounter", "bridge_encounter_diagnosis")}}
    copies = cohorts.store_for_cohorts(spark, empty, new_path(spark, "copies"))
    assert cohorts.follow_up(empty, *copies, jobs.COHORT_DIAGNOSIS_ID).count() == 0


def test_research_extract(spark, small_dir):
    wh = jobs.star(spark, small_dir)
    rows = research_extract(wh, b"made up for this test").collect()
    groups, visits = defaultdict(set), defaultdict(list)
    for r in rows:
        groups[r.gender, r.age_group, r.entry_year].add(r.patient_code)
        visits[r.patient_code].append((r.visit_no, r.day_no))
    assert groups and all(len(codes) >= 11 for codes in groups.values())
    for numbered in visits.values():
        numbered.sort()
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
        assert numbered[0][1] == 0 and [d for _, d in numbered] == sorted(d for _, d in numbered)
    facts = defaultdict(list)
    for r in wh["fact_encounter"].join(wh["dim_patient"], "patient_key").collect():
        facts[r.patient_id, r.gender, r.age_group].append(r.date_key)
    sizes = defaultdict(int)
    for (_, gender, age), dates in facts.items():
        sizes[gender, age, min(dates) // 10000] += 1
    assert len(rows) == sum(len(d) for (_, g, a), d in facts.items() if sizes[g, a, min(d) // 10000] >= 11)
    again, other = (research_extract(wh, secret) for secret in (b"made up for this test", b"another one"))
    assert {r.patient_code for r in again.select("patient_code").collect()} == set(visits)
    assert not {r.patient_code for r in other.select("patient_code").collect()} & set(visits)
    with pytest.raises(ValueError):
        research_extract(wh, b"")


def test_research_extract_copies_no_patients_to_every_task(spark, small_dir):
    plan = research_extract(jobs.star(spark, small_dir), b"made up for this test")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [patient_key" in plan
    assert "BroadcastHashJoin [patient_key" not in plan


def test_expected_amounts_beat_the_common_mean(spark, data_dir):
    directory = f"{data_dir}/sf0.01"
    rows = jobs.unbilled_revenue(spark, directory).collect()
    facts = jobs.star(spark, directory)["fact_encounter"].select("encounter_id", "date_key", "total_allowed_amount").collect()
    assert sorted(r.encounter_id for r in rows) == sorted(f.encounter_id for f in facts if f.date_key >= 20240101)
    assert all(r.expected_amount > 0 for r in rows)
    common = mean(math.log(f.total_allowed_amount) for f in facts if f.date_key < 20240101 and f.total_allowed_amount > 0)
    billed = [(math.log(r.expected_amount), math.log(r.total_allowed_amount)) for r in rows if r.total_allowed_amount > 0]
    assert mean((e - a) ** 2 for e, a in billed) <= 0.4 * mean((common - a) ** 2 for _, a in billed)


def test_amounts_of_unknown_and_rare_groups(spark):
    columns = "encounter_id long, date_key int, total_allowed_amount long, type string, specialty long, provider_key long"
    facts = spark.createDataFrame([(i, 20200101, 100, "a", 1, 1) for i in range(200)] + [(900, 20200101, 0, "b", None, None)], columns)
    path = new_path(spark, "amounts")
    expected_revenue.learn_amounts(facts, path)
    new = spark.createDataFrame([(1, 20240101, 5, "a", 1, 1), (2, 20240101, None, None, None, None), (3, 20240101, 0, "a", None, 7)], columns)
    found = {r.encounter_id: r.expected_amount for r in expected_revenue.expect_amounts(new, path).collect()}
    assert found == {i: pytest.approx(100) for i in (1, 2, 3)}
    with pytest.raises(ValueError):
        expected_revenue.learn_amounts(facts.where("total_allowed_amount = 0"), new_path(spark, "amounts"))
