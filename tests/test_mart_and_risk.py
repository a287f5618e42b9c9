"""Flat mart, build comparison, late members, episodes and readmission risk, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.operators import mart, operations, readmission_risk
from clinstar.plans.late_members import add_late_members, load_with_unknown_members
from clinstar.plans.warehouse import PublishBlocked, full_refresh, read_published
from clinstar.sources.schemas import SOURCE_SCHEMAS, ddl
from tests.test_loads_and_reports import day, encounters, facts, src  # the small hospital

HOUR = dt.timedelta(hours=1)


def test_mart_reads_the_last_published_build(spark, src):
    root = new_path(spark, "wh")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    shared_code = spark.createDataFrame([(102, "I10", "again")], ddl(SOURCE_SCHEMAS["diagnosis_codes"]))
    links = spark.createDataFrame([(2, 102), (2, 101)], ddl(SOURCE_SCHEMAS["encounter_diagnoses"]))
    first = {
        **src,
        "diagnosis_codes": src["diagnosis_codes"].unionByName(shared_code),
        "encounter_diagnoses": src["encounter_diagnoses"].where("encounter_id <> 3").unionByName(links),
    }
    full_refresh(spark, first, root)
    # A provider without a name blocks the next build.
    nameless = src["providers"].withColumn("first_name", F.lit(None).cast("string"))
    with pytest.raises(PublishBlocked):
        full_refresh(spark, {**first, "providers": nameless}, root)
    rows = {r.encounter_id: r for r in mart.encounter_mart(read_published(spark, root)).collect()}
    assert len(rows) == 4
    assert rows[2].icd10_codes == ["E11", "I10"] and rows[3].icd10_codes == []
    assert (rows[1].full_name, rows[1].specialty_name, rows[1].department_name) == ("Cy Poe", "Cardiology", "North")
    assert rows[4].full_date == dt.date(2022, 1, 1) and rows[4].cpt_codes == ["99213"]


def test_differences_between_builds(spark, src):
    _, before, _ = full_refresh(spark, src, new_path(spark, "wh"))
    assert mart.compare_builds(before, before).count() == 0
    later = [
        (0, 2, 2, "Outpatient", day(2019), None),
        (1, 1, 1, "Inpatient", day(2020), day(2020, 6, 18)),
        (2, 2, 1, "Urgent", day(2020, 7, 1), None),
        (3, 2, 2, "Outpatient", day(2021), None),
    ]
    _, after, _ = full_refresh(spark, {**src, "encounters": encounters(spark, later)}, new_path(spark, "wh"))
    found = {r.encounter_id: tuple(r)[1:] for r in mart.compare_builds(before, after).collect()}
    assert found == {
        0: ("added", [], None, Decimal("0.00")),
        2: ("changed", ["patient_id", "encounter_type_name"], Decimal("2.00"), Decimal("2.00")),
        4: ("removed", [], Decimal("4.00"), None),
    }


def test_facts_move_to_members_that_arrive_late(spark, src):
    orphan = encounters(spark, [(5, 77, 2, None, day(2021, 3), None)])
    all_rows = {**src, "encounters": src["encounters"].unionByName(orphan)}
    first = {**all_rows, "patients": src["patients"].where("patient_id = 2"), "providers": src["providers"].where("provider_id = 1")}
    path = new_path(spark, "wh")
    loaded = load_with_unknown_members(spark, first, path)
    keys = ("encounter_key", "patient_key", "provider_key")
    assert facts(loaded, *keys) == {1: (1, -1, 1), 2: (2, -1, 1), 3: (3, 1, -1), 4: (4, 1, -1), 5: (5, -1, -1)}
    for _ in range(2):
        fact = add_late_members(spark, all_rows, path)
        assert facts(fact, *keys) == {1: (1, 2, 1), 2: (2, 2, 1), 3: (3, 1, 2), 4: (4, 1, 2), 5: (5, -1, 2)}
        assert fact.count() == 5
        assert spark.read.parquet(f"{path}/dim_patient").where("patient_key = -1").count() == 1


def test_episodes_end_after_thirty_days(spark, src):
    start, end = day(2020, 1, 1), day(2020, 1, 20)
    limit = end + dt.timedelta(days=30)
    rows = [
        (1, 1, 1, "Inpatient", start, end),
        (1, 1, 1, "Inpatient", start, end),
        (2, 1, 1, None, start + 2 * HOUR, start),
        (3, 1, 1, "inpatient", limit, None),
        (4, 1, 1, "Inpatient", limit + dt.timedelta(days=30, microseconds=1), None),
        (5, None, 1, "Inpatient", start, end),
        (6, 2, 1, "Inpatient", day(2009), end),
        (7, 99, 1, "Outpatient", start, None),
    ]
    found = operations.care_episodes({**src, "encounters": encounters(spark, rows)}).collect()
    assert {tuple(r) for r in found} == {
        (1, start, limit, 3, 1, Decimal("6.00")),
        (1, rows[4][4], rows[4][4], 1, 1, Decimal("4.00")),
        (99, start, start, 1, 0, Decimal("0.00")),
    }


def test_outcomes_of_stays(spark, src):
    rows = [
        (1, 1, 1, "Inpatient", day(2020, 1, 1), day(2020, 1, 5)),
        (2, 1, 1, "Outpatient", day(2020, 2, 4), None),
        (3, 2, 1, "Inpatient", day(2020, 1, 9), day(2020, 1, 5)),
        (4, 99, 1, "Inpatient", day(2020, 1, 9), day(2020, 1, 10)),
        (5, 2, 1, "Inpatient", day(2020, 1, 9), None),
        (6, None, 1, "Inpatient", day(2020, 1, 9), day(2020, 1, 10)),
    ]
    stays = readmission_risk.inpatient_stays(encounters(spark, rows[:4] + rows[5:]), src["patients"], src["encounter_diagnoses"])
    assert {(r.encounter_id, r.readmitted, r.age, r.diagnoses) for r in stays.collect()} == {
        (1, True, 40.0, 1.0),
        (3, False, 30.0, 1.0),
        (4, False, -1.0, 1.0),
    }
    with_another = readmission_risk.inpatient_stays(encounters(spark, rows), src["patients"], src["encounter_diagnoses"])
    assert with_another.where("encounter_id = 3").first().readmitted


def test_stays_are_joined_in_all_shuffle_partitions(spark, src):
    rows = [(i, 1, 1, "Inpatient", day(2020, 1, 1), day(2020, 1, 5)) for i in range(50)]
    stays = readmission_risk.inpatient_stays(encounters(spark, rows), src["patients"], src["encounter_diagnoses"])
    assert stays.count() == 50
    # A number of partitions that is fixed keeps Spark from merging them.
    assert "REPARTITION_BY_NUM" in stays._jdf.queryExecution().executedPlan().toString()


def test_risk_finds_a_threshold_and_ignores_chance(spark):
    number = F.col("id")
    stays = spark.range(4000).select(
        number.alias("encounter_id"),
        (number * 7919 % 90).cast("double").alias("age"),
        (number * 104729 % 1000 / 50).alias("days"),
        F.lit(1.0).alias("diagnoses"),
        F.lit(0.0).alias("earlier_encounters"),
        (F.pmod(F.xxhash64("id"), F.lit(10)) == 0).alias("by_chance"),
    )
    for name, outcome in (("old", F.col("age") > 71), ("long", F.col("days") > 13.3)):
        path = new_path(spark, f"model-{name}")
        known = stays.withColumn("readmitted", outcome)
        readmission_risk.fit_risk(known, path)
        scored = readmission_risk.score_risk(known, path).groupBy("readmitted").agg(F.avg("risk").alias("risk")).collect()
        risks = {r.readmitted: r.risk for r in scored}
        assert risks[True] > 0.95 and risks[False] < 0.05
    path = new_path(spark, "model-chance")
    known = stays.withColumn("readmitted", F.col("by_chance"))
    readmission_risk.fit_risk(known, path)
    assert readmission_risk.score_risk(known, path).select("risk").distinct().count() == 1
    with pytest.raises(ValueError):
        readmission_risk.fit_risk(known.limit(0), new_path(spark, "model-none"))
