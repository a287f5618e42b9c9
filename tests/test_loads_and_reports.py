"""Loads that stop, years that empty, totals that do not fit, and operational reports, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.operators import analytics, operations
from clinstar.operators import facts as fact_ops
from clinstar.plans import loading
from clinstar.plans.warehouse import (
    PublishBlocked,
    RejectedRows,
    full_refresh,
    gated_refresh,
    published_build,
    read_star,
    write_star,
)
from clinstar.sources.reader import SourceSchemaError, read_table
from clinstar.sources.schemas import SOURCE_SCHEMAS, STAR_INPUTS, ddl


def day(year: int, month: int = 6, date: int = 15, hour: int = 0) -> dt.datetime:
    return dt.datetime(year, month, date, hour)


ENCOUNTERS = [
    (1, 1, 1, "Inpatient", day(2020), day(2020, 6, 18)),
    (2, 1, 1, "Outpatient", day(2020, 7, 1), None),
    (3, 2, 2, "Outpatient", day(2021), None),
    (4, 2, 2, "Inpatient", day(2022, 1, 1), day(2022, 1, 4)),
]


@pytest.fixture
def src(spark):
    rows = {
        "specialties": [(10, "Cardiology"), (20, "Neurology")],
        "departments": [(1, "North"), (2, "South")],
        "diagnosis_codes": [(100, "I10", "a"), (101, "E11", None)],
        "procedure_codes": [(200, "99213", "a"), (201, "99214", None)],
        "patients": [(1, "Ada", "Lee", "F", dt.date(1980, 1, 1)), (2, "Bo", "Ray", "M", dt.date(1990, 1, 1))],
        "providers": [(1, "Cy", "Poe", 10, 1), (2, "Di", "Fox", 20, 2)],
        "encounters": ENCOUNTERS,
        "encounter_diagnoses": [(i, 100 + i % 2) for i in (1, 2, 3, 4, 5, 6)],
        "encounter_procedures": [(i, 200 + i % 2) for i in (1, 2, 3, 4, 5, 6)],
        "billing": [(i, i, Decimal(i)) for i in (1, 2, 3, 4, 5, 6)],
    }
    return {t: spark.createDataFrame(rows[t], ddl(SOURCE_SCHEMAS[t])) for t in STAR_INPUTS}


def encounters(spark, rows):
    return spark.createDataFrame(rows, ddl(SOURCE_SCHEMAS["encounters"]))


def facts(fact, *columns):
    return {r.encounter_id: tuple(r[c] for c in columns) for r in fact.collect()}


def test_years_that_lose_their_encounters(spark, src):
    wh = write_star(spark, src, new_path(spark, "wh"))
    path, types_path = new_path(spark, "by-year"), new_path(spark, "types")
    loading.fact_partitioned_write(spark, wh["fact_encounter"], path)
    wh["dim_encounter_type"].write.parquet(types_path)
    at = day(2025)
    changes = [
        (1, "D", 3, None, None, None, None, None, at),
        (2, "U", 4, 2, 2, "Inpatient", day(2020, 2, 1), day(2020, 2, 2), at),
        (3, "I", 5, 1, 1, "Virtual", day(2023), None, at),
    ]
    feed = spark.createDataFrame(changes, ddl(SOURCE_SCHEMAS["encounter_changes"]))
    expected = {1: (1, 2020), 2: (2, 2020), 4: (4, 2020), 5: (5, 2023)}
    for _ in range(2):
        fact = loading.rebuild_changed_years(spark, path, types_path, wh, src["encounters"], feed, src)
        assert facts(fact, "encounter_key", "year") == expected
    assert [r.encounter_type_name for r in spark.read.parquet(types_path).orderBy("encounter_type_key").collect()] == [
        "Inpatient",
        "Outpatient",
        "Virtual",
    ]


def test_pairs_of_one_year(spark, src):
    wh = write_star(spark, src, new_path(spark, "wh"))
    path = new_path(spark, "pairs")
    all_years = set(map(tuple, loading.pair_summary(spark, wh, path).collect()))
    assert {r[0] for r in all_years} == {2020, 2021, 2022}
    fewer = {**wh, "fact_encounter": wh["fact_encounter"].where("encounter_id <> 3")}
    again = set(map(tuple, loading.pair_summary(spark, fewer, path, years=[2021, 2020]).collect()))
    assert again == {r for r in all_years if r[0] != 2021}


def test_a_stopped_load_is_finished_by_the_next(spark, src, monkeypatch):
    build, _, _ = full_refresh(spark, src, new_path(spark, "wh"))
    late = encounters(spark, [(6, 1, 1, "Urgent", day(2023), None)])
    store = loading.insert_if_absent

    def stop_before_facts(target, rows, keys):
        if list(keys) == ["encounter_key"]:
            raise RuntimeError("stopped")
        return store(target, rows, keys)

    monkeypatch.setattr(loading, "insert_if_absent", stop_before_facts)
    with pytest.raises(RuntimeError):
        loading.incremental_load(spark, build, late, src)
    monkeypatch.undo()
    more = late.unionByName(encounters(spark, [(5, 2, 2, "Outpatient", day(2024), None)]))
    for _ in range(2):
        fact = loading.incremental_load(spark, build, more, src)
        assert facts(fact, "encounter_key") == {1: (1,), 2: (2,), 3: (3,), 4: (4,), 6: (5,), 5: (6,)}
        wh = read_star(spark, build)
        links = wh["bridge_encounter_diagnosis"].join(wh["dim_diagnosis"], "diagnosis_key").join(fact, "encounter_key")
        assert sorted((r.encounter_id, r.diagnosis_id) for r in links.collect()) == [(i, 100 + i % 2) for i in range(1, 7)]


def test_incremental_refresh_adds_members_before_facts(spark, src):
    first = {
        **src,
        "encounters": src["encounters"].where("patient_id = 2"),
        "patients": src["patients"].where("patient_id = 2"),
        "providers": src["providers"].where("provider_id = 2"),
        "diagnosis_codes": src["diagnosis_codes"].where("diagnosis_id = 101"),
    }
    build, _, _ = full_refresh(spark, first, new_path(spark, "wh"))
    for _ in range(2):
        fact = loading.refresh_incrementally(spark, build, src)
        assert facts(fact, "encounter_key", "patient_key", "provider_key") == {3: (1, 1, 1), 4: (2, 1, 1), 1: (3, 2, 2), 2: (4, 2, 2)}
        assert spark.read.parquet(f"{build}/bridge_encounter_diagnosis").count() == 3


def test_a_total_that_does_not_fit_blocks_publishing(spark, src):
    root = new_path(spark, "wh")
    good, _, _ = full_refresh(spark, src, root)
    large = [(90 + i, 1, Decimal("9999999999.99")) for i in range(2)]
    bills = src["billing"].unionByName(spark.createDataFrame(large, ddl(SOURCE_SCHEMAS["billing"])))
    with pytest.raises(PublishBlocked):
        full_refresh(spark, {**src, "billing": bills}, root)
    assert published_build(spark, root) == good
    _, _, report = full_refresh(spark, {**src, "billing": bills}, root, allow_violations=True)
    found = report.where("check = 'check_type_bounds' and rule = 'total_allowed_amount'").collect()
    assert [r.violations for r in found] == [1]


def test_refresh_from_accepted_encounters(spark, src):
    root = new_path(spark, "wh")
    good, _, _ = full_refresh(spark, src, root)
    bad = encounters(spark, [(7, 99, 1, "Outpatient", day(2020), None), (8, 1, 1, "Old", day(2031), None)])
    mixed = {**src, "encounters": src["encounters"].unionByName(bad)}
    with pytest.raises(RejectedRows):
        gated_refresh(spark, mixed, root)
    assert published_build(spark, root) == good
    build, wh, _ = gated_refresh(spark, mixed, root, allow_rejects=True)
    assert published_build(spark, root) == build
    assert set(facts(wh["fact_encounter"])) == {1, 2, 3, 4}
    assert wh["dim_encounter_type"].count() == 2


def test_a_type_named_unknown_is_loaded_once(spark, src):
    named = encounters(spark, [(9, 1, 1, "Unknown", day(2020), None), (10, None, 1, None, day(2020), None)])
    mixed = {**src, "encounters": src["encounters"].unionByName(named)}
    wh = fact_ops.with_unknown_members(write_star(spark, mixed, new_path(spark, "wh")))
    rows = fact_ops.late_dimension_unknown_key(mixed, wh).where("encounter_id >= 9").collect()
    assert {(r.encounter_id, r.encounter_type_key) for r in rows} == {(9, 3), (10, -1)} and len(rows) == 2


def test_months_do_not_depend_on_the_time_zone(spark, src):
    october = {**src, "encounters": encounters(spark, [(1, 1, 1, "Outpatient", day(2017, 10, 5), None)])}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        months = [r.month for r in analytics.oltp_revenue_by_specialty_month(october).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert months == [day(2017, 10, 1)]


@pytest.mark.parametrize("column", ["cast(null as int) other", "cast(1 as int) department_id"])
def test_every_file_needs_the_declared_columns(spark, tmp_path, column):
    folder = f"{tmp_path}/departments.parquet"
    spark.sql("select 1L department_id, 'North' department_name").write.parquet(folder)
    assert read_table(spark, str(tmp_path), "departments").count() == 1
    spark.sql(f"select {column}, 'South' department_name").write.mode("append").parquet(folder)
    with pytest.raises(SourceSchemaError):
        read_table(spark, str(tmp_path), "departments")


def test_payer_mix(spark, src):
    extra = [(20, 1, Decimal("-3.50")), (21, 1, None), (22, 77, Decimal(5)), (23, 3, Decimal(0))]
    bills = src["billing"].unionByName(spark.createDataFrame(extra, ddl(SOURCE_SCHEMAS["billing"])))
    found = {tuple(r) for r in operations.payer_mix_by_department({**src, "billing": bills}).collect()}
    assert found == {
        ("North", dt.date(2020, 6, 1), Decimal("1.00"), Decimal("-3.50"), Decimal("-2.50")),
        ("North", dt.date(2020, 7, 1), Decimal("2.00"), Decimal("0.00"), Decimal("2.00")),
        ("South", dt.date(2021, 6, 1), Decimal("3.00"), Decimal("0.00"), Decimal("3.00")),
        ("South", dt.date(2022, 1, 1), Decimal("4.00"), Decimal("0.00"), Decimal("4.00")),
    }


def test_double_posted_bills(spark):
    rows = [(5, 1, 10), (3, 1, 10), (9, 1, 10), (4, 2, 10), (6, 2, 0), (7, 2, 0), (8, 3, None), (1, 3, None), (10, 4, -2), (11, 4, -2)]
    bills = spark.createDataFrame([(b, e, a if a is None else Decimal(a)) for b, e, a in rows], ddl(SOURCE_SCHEMAS["billing"]))
    found = {(r.bill_id, r.original_bill_id) for r in operations.double_posted_bills(bills).collect()}
    assert found == {(5, 3), (9, 3), (11, 10)}


def test_duplicate_patients(spark):
    born = dt.date(1970, 2, 3)
    rows = [
        (7, "Zoë", "Ng", None, born),
        (3, " ZOË\t", "ng", "F", born),
        (9, "zoë", "NG\n", "F", born),
        (1, "Zoe", "Ng", "F", born),
        (4, None, "Ng", "F", born),
        (5, None, "Ng", "F", born),
        (6, " ", "Ng", "F", born),
        (8, " ", "Ng", "F", born),
        (10, "Al", "Ng", "F", None),
        (11, "Al", "Ng", "F", None),
    ]
    patients = spark.createDataFrame(rows, ddl(SOURCE_SCHEMAS["patients"]))
    assert {tuple(r) for r in operations.duplicate_patient_candidates(patients).collect()} == {(i, 3, 3) for i in (3, 7, 9)}


def test_census_equals_a_count_of_every_day(spark, src):
    stays = [
        (1, None, 1, "Inpatient", day(2020, 1, 1, 23), day(2020, 1, 4, 1)),
        (1, None, 1, "Inpatient", day(2020, 1, 1, 23), day(2020, 1, 4, 1)),
        (2, 1, 1, "Inpatient", day(2020, 1, 3), day(2020, 1, 3, 5)),
        (3, 1, 2, "Inpatient", day(2030, 12, 30), day(2031, 1, 5)),
        (4, 1, 2, "Inpatient", day(2020, 1, 3), day(2020, 1, 2)),
        (5, 1, 2, "Inpatient", day(2020, 1, 8), None),
        (6, 1, 2, "Outpatient", day(2020, 1, 8), day(2020, 1, 9)),
    ]
    census = operations.daily_inpatient_census({**src, "encounters": encounters(spark, stays)})
    assert {(r.department_name, str(r.full_date), r.in_house, r.admissions, r.discharges) for r in census.collect()} == {
        ("North", "2020-01-01", 1, 1, 0),
        ("North", "2020-01-02", 1, 0, 0),
        ("North", "2020-01-03", 1, 1, 1),
        ("North", "2020-01-04", 0, 0, 1),
        ("South", "2030-12-30", 1, 1, 0),
        ("South", "2030-12-31", 1, 0, 0),
    }


def test_caseload_of_a_provider(spark, src):
    wh = write_star(spark, src, new_path(spark, "wh"))
    stored = loading.provider_layout(wh["fact_encounter"], new_path(spark, "by-provider"))
    found = operations.provider_caseload(wh, stored, 1, dt.date(2020, 6, 15), dt.date(2020, 6, 30)).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2020, 6, 15), 1, "Inpatient", Decimal("1.00"))]
    assert operations.provider_caseload(wh, stored, 5, dt.date(2020, 1, 1), dt.date(2030, 1, 1)).count() == 0
    assert stored.where(F.col("encounter_id").isNotNull()).count() == 4
