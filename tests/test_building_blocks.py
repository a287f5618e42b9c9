"""Hand-made cases for the ranking primitives, date rules and fact measures."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from clinstar.functions.copies import gathered
from clinstar.functions.dates import age_group, completed_years, date_key, date_of_key
from clinstar.functions.ranking import events_in_ranges, with_positions
from clinstar.operators import dimensions as dims_ops
from clinstar.operators import facts as fact_ops


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i * 7919 % 1000, f"n{i % 3}") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, name string")
    a = with_positions(df.repartition(1), ["id"], "k", partitions=1)
    b = with_positions(df.repartition(13), ["id"], "k", partitions=5)
    got_a = sorted((r.id, r.k) for r in a.collect())
    got_b = sorted((r.id, r.k) for r in b.collect())
    assert got_a == got_b
    assert [k for _, k in got_a] == list(range(1, 1001))


def test_positions_start_and_hot_key_spread(spark):
    # One group value holds most rows; numbering still covers every row once.
    rows = [(0 if i % 3 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, t long")
    out = with_positions(df, ["g", "t"], "p", start=10, partitions=6).collect()
    assert sorted(r.p for r in out) == list(range(10, 3010))
    ordered = sorted(out, key=lambda r: (r.g, r.t))
    assert [r.p for r in ordered] == list(range(10, 3010))


def test_few_rows_are_numbered_in_one_file(spark):
    rows = spark.range(100).repartition(5)
    numbered = with_positions(rows, ["id"], "k")
    assert len(numbered.inputFiles()) == 1
    assert sorted((r.id, r.k) for r in numbered.collect()) == [(i, i + 1) for i in range(100)]


def test_events_in_ranges_equals_brute_force(spark):
    rnd = random.Random(7)
    # A hot group (0) with many events, small groups, ties on equal times and
    # ranges whose bounds coincide with event times.
    events = [(rnd.choice([0, 0, 0, 1, 2, None]), rnd.randint(0, 60)) for _ in range(600)]
    ranges = []
    for rid in range(150):
        g = rnd.choice([0, 1, 2, 3, None])
        low = rnd.choice([rnd.randint(0, 60), None]) if rid % 17 == 0 else rnd.randint(0, 60)
        ranges.append((rid, g, low, None if low is None else low + rnd.randint(0, 20)))
    ev = spark.createDataFrame(events, "g long, t long")
    rg = spark.createDataFrame(ranges, "rid long, g long, lo long, hi long")
    got = {r.rid: r.events for r in events_in_ranges(ev, rg, "g", "t", "rid", "lo", "hi").collect()}
    for rid, g, lo, hi in ranges:
        if g is None or lo is None:
            assert rid not in got
            continue
        want = sum(1 for eg, t in events if eg == g and lo < t <= hi)
        assert got[rid] == want, rid


def test_ranges_far_from_any_event(spark):
    """Partitions that hold bounds but no event count from the events before them."""
    ev = spark.createDataFrame([(1, 5), (1, 500)], "g long, t long")
    rg = spark.createDataFrame([(i, 1, 0, 10 + i) for i in range(200)], "rid long, g long, lo long, hi long")
    got = events_in_ranges(ev, rg, "g", "t", "rid", "lo", "hi").collect()
    assert len(got) == 200 and {r.events for r in got} == {1}


def test_age_bands_and_leap_day(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2000, 2, 29),),
            (dt.date(2007, 1, 2),),
            (dt.date(2007, 1, 1),),
            (dt.date(1960, 1, 1),),
            (dt.date(2030, 5, 5),),
            (None,),
        ],
        "dob date",
    )
    rows = df.select(
        completed_years(F.col("dob"), dt.date(2018, 2, 28)).alias("on_28th"),
        completed_years(F.col("dob"), dt.date(2018, 3, 1)).alias("on_1st"),
        age_group(F.col("dob"), dt.date(2025, 1, 1)).alias("band"),
    ).collect()
    assert rows[0].on_28th == 17 and rows[0].on_1st == 18
    assert [r.band for r in rows] == ["Adult", "Child", "Adult", "Senior", "Child", "Senior"]


def test_calendar_conventions(spark):
    cal = {r.full_date: r for r in dims_ops.dim_date(spark, dt.date(2020, 12, 27), dt.date(2021, 1, 4)).collect()}
    assert len(cal) == 9
    sunday = cal[dt.date(2021, 1, 3)]
    assert sunday.day_of_week == 0 and sunday.is_weekend
    assert sunday.week_of_year == 53 and sunday.year == 2021
    assert sunday.month_name == "January" and sunday.quarter_name == "Q1"
    assert sunday.date_key == 20210103
    assert cal[dt.date(2021, 1, 2)].day_of_week == 6


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1900, 1, 1, 0, 0),), (dt.datetime(2024, 2, 29, 23, 59, 59),)], "ts timestamp_ntz"
    )
    rows = df.select(date_key(F.col("ts")).alias("k")).select(
        "k", date_of_key(F.col("k")).alias("d")
    ).collect()
    assert [(r.k, r.d) for r in rows] == [
        (19000101, dt.date(1900, 1, 1)),
        (20240229, dt.date(2024, 2, 29)),
    ]


def test_full_name_keeps_null_and_padding(spark):
    providers = spark.createDataFrame(
        [(1, " Ann", "Lee ", 10, 1), (2, None, "Roe", 10, 1), (3, "Bo", "Ng", 999, 1), (4, "Cy", "Oh", 10, None)],
        "provider_id long, first_name string, last_name string, specialty_id long, department_id long",
    )
    spec = dims_ops.dim_specialty(spark.createDataFrame([(10, "Cardiology")], "specialty_id long, specialty_name string"))
    dept = dims_ops.dim_department(spark.createDataFrame([(1, "North")], "department_id long, department_name string"))
    rows = {r.provider_id: r for r in dims_ops.dim_provider(providers, spec, dept).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].full_name == " Ann Lee " and rows[2].full_name is None
    assert rows[1].provider_key == 1 and rows[1].is_current and rows[1].end_date is None


def test_fact_measures_count_each_bill_once(spark):
    enc_schema = (
        "encounter_id long, patient_id long, provider_id long, encounter_type string, "
        "encounter_date timestamp_ntz, discharge_date timestamp_ntz"
    )
    day = dt.datetime(2020, 5, 1, 13, 30)
    encounters = spark.createDataFrame(
        [
            (1, 100, 7, "Inpatient", day, None),
            (1, 100, 7, "Inpatient", day, None),
            (2, 100, 7, "Outpatient", day, None),
            (3, None, 7, "Outpatient", day, None),
        ],
        enc_schema,
    )
    billing = spark.createDataFrame(
        [(1, 1, Decimal("10.00")), (2, 1, Decimal("10.00")), (3, 1, None), (4, 2, Decimal("-5.00"))],
        "bill_id long, encounter_id long, allowed_amount decimal(12,2)",
    )
    dx = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (1, None)], "encounter_id long, diagnosis_id long")
    px = spark.createDataFrame([(1, 8), (1, 9)], "encounter_id long, procedure_id long")
    patients = dims_ops.dim_patient(
        spark.createDataFrame([(100, "A", "B", "F", None)], "patient_id long, first_name string, last_name string, gender string, date_of_birth date")
    )
    provider_keys = spark.createDataFrame([(7, 3)], "provider_id long, provider_key long")
    types = dims_ops.dim_encounter_type(encounters)
    src = {"encounters": encounters, "billing": billing, "encounter_diagnoses": dx, "encounter_procedures": px}
    fact = {
        r.encounter_id: r
        for r in fact_ops.build_fact(
            src["encounters"], patients, provider_keys, types, billing, dx, px
        ).collect()
    }
    assert set(fact) == {1, 2}
    assert fact[1].total_allowed_amount == Decimal("20.00")
    assert (fact[1].diagnosis_count, fact[1].procedure_count) == (2, 2)
    assert fact[2].total_allowed_amount == Decimal("-5.00") and fact[2].diagnosis_count == 0
    assert (fact[1].encounter_key, fact[2].encounter_key) == (1, 2)
    assert fact[1].date_key == 20200501
    inflated = {
        r.encounter_id: r.total_allowed_amount
        for r in fact_ops.build_fact(
            encounters, patients, provider_keys, types, billing, dx, px, total=fact_ops.inflated_total()
        ).collect()
    }
    # Four diagnosis link rows by two procedure link rows.
    assert inflated[1] == Decimal("160.00") and inflated[2] == Decimal("-5.00")


def test_star_aggregate_slices_match_direct_grouping(spark, small_dir):
    from clinstar.operators.analytics import star_aggregate
    from clinstar.plans import jobs

    wh = jobs.star(spark, small_dir)
    sliced = star_aggregate(
        wh, by=("specialty_name", "quarter"), where=F.col("gender") == "F", where_uses=("gender",)
    )
    direct = (
        wh["fact_encounter"]
        .join(wh["dim_patient"].where(F.col("gender") == "F"), "patient_key")
        .join(wh["dim_provider"], "provider_key")
        .join(wh["dim_specialty"], "specialty_key")
        .join(wh["dim_date"], "date_key")
        .groupBy("specialty_name", "quarter")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_allowed_amount").alias("amt"))
    )
    got = sorted((r.specialty_name, r.quarter, r.encounters, r.total_revenue) for r in sliced.collect())
    want = sorted((r.specialty_name, r.quarter, r.n, r.amt) for r in direct.collect())
    assert got == want and got


def test_measures_are_joined_in_all_shuffle_partitions(spark):
    encounters = spark.range(100).withColumnRenamed("id", "encounter_id")
    bills = encounters.withColumn("allowed_amount", F.lit(1).cast("decimal(12,2)"))
    links = encounters.selectExpr("encounter_id", "1L diagnosis_id", "1L procedure_id")
    measured = fact_ops._with_measures(encounters, bills, links, links)
    assert measured.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert measured.where("billed = 1 and dx_distinct = 1 and px_rows = 1").count() == 100


def test_the_joins_of_a_fact_run_once(spark):
    """A total that counts its calls is worked out once for each encounter."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("decimal(12,2)")
    def counted_total(billed):
        calls.add(1)
        return billed

    encounters = spark.range(50).selectExpr(
        "id encounter_id", "1L patient_id", "2L provider_id", "'Inpatient' encounter_type", "date'2020-05-01' encounter_date"
    )
    bills = encounters.selectExpr("encounter_id", "cast(3 as decimal(12,2)) allowed_amount")
    links = encounters.selectExpr("encounter_id", "1L diagnosis_id", "1L procedure_id")
    patients = spark.range(1).selectExpr("1L patient_id", "10L patient_key")
    providers = spark.range(1).selectExpr("2L provider_id", "20L provider_key")
    types = spark.range(1).selectExpr("30L encounter_type_key", "'Inpatient' encounter_type_name")
    total = counted_total("billed")
    fact = fact_ops.build_fact(encounters, patients, providers, types, bills, links, links, total=total)
    assert fact.where("total_allowed_amount = 3").count() == 50
    assert calls.value == 50


def test_copies_are_combined_before_the_shuffle(spark):
    rows = spark.range(0, 60_000, 1, 2).selectExpr("if(id < 50000, 7L, id) encounter_id", "if(id < 50000, null, 'x') name")
    dealt = gathered(rows, "encounter_id", "n")
    assert dealt.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert dealt.where("encounter_id = 7").count() == 2
    counts = dealt.groupBy("encounter_id", "name").agg(F.sum("n").alias("n"))
    assert counts.where("n = 50000 and name is null").count() == 1
    assert counts.agg(F.count("*"), F.sum("n")).first()[:] == (10_001, 60_000)


def test_links_are_shuffled_once(spark):
    links = spark.range(100).selectExpr("id % 10 encounter_id", "id % 20 diagnosis_id")
    counted = fact_ops.link_counts(links, "diagnosis_id", "dx")
    assert {r[:] for r in counted.collect()} == {(i, 2, 10) for i in range(10)}
    assert counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_measures_are_brought_together_without_a_join(spark):
    rows = spark.range(20).selectExpr("id encounter_id", "cast(id as decimal(12,2)) allowed_amount", "id diagnosis_id", "id procedure_id")
    measures = fact_ops.encounter_measures(rows.where("encounter_id < 10"), rows, rows.where("encounter_id > 5"))
    found = {r[0]: r[1:] for r in measures.collect()}
    assert len(found) == 20 and found[3] == (3, 1, 1, None, None) and found[15] == (None, 1, 1, 1, 1)
    plan = measures._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Join" not in plan and plan.count("Exchange ") == 3
