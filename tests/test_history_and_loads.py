"""Provider history, change feeds and incremental loads against simple restatements."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.operators import dimensions as dims_ops
from clinstar.operators.history import apply_snapshots, cdc_apply, scd2_point_in_time
from clinstar.plans import loading
from clinstar.plans.warehouse import full_refresh, read_star_sources, write_star
from clinstar.sources.reader import read_sources
from clinstar.streaming.cdc_stream import initialize_table, stream_cdc_apply

PROVIDERS = "provider_id long, first_name string, last_name string, specialty_id long, department_id long"
SNAPSHOTS = PROVIDERS + ", snapshot_date date"


def _dims(spark):
    spec = dims_ops.dim_specialty(
        spark.createDataFrame([(10, "Cardio"), (20, "Neuro")], "specialty_id long, specialty_name string")
    )
    dept = dims_ops.dim_department(
        spark.createDataFrame([(1, "North"), (2, "South")], "department_id long, department_name string")
    )
    providers = spark.createDataFrame(
        [(1, "Al", "A", 10, 1), (2, "Bo", "B", 10, 1), (3, "Cy", "C", 20, 2)], PROVIDERS
    )
    return spec, dept, dims_ops.dim_provider(providers, spec, dept)


def _snapshots(spark):
    d1, d2, d3 = dt.date(2016, 3, 31), dt.date(2016, 6, 30), dt.date(2016, 9, 30)
    return spark.createDataFrame(
        [
            (1, "Al", "A", 20, 1, d1),  # specialty change
            (1, "Al", "A", 20, 1, d1),  # repeated row
            (2, "Bo", "B", 10, 1, d1),  # unchanged
            (4, "Di", "D", 10, 2, d1),  # new hire
            (1, "Al", "A", 20, 1, d2),  # unchanged since d1
            (3, "Cy", "C", 999, 2, d2),  # unresolvable, ignored
            (1, "Al", "Z", 10, 2, d3),  # changes again, new name
            (2, "Bo", "B", 10, None, d3),  # department unknown, ignored
        ],
        SNAPSHOTS,
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_in_one_pass_equals_date_by_date(spark):
    spec, dept, dim = _dims(spark)
    snaps = _snapshots(spark)
    at_once = apply_snapshots(dim, snaps, spec, dept)
    stepwise = dim
    for d in sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect()):
        stepwise = apply_snapshots(stepwise, snaps.where(F.col("snapshot_date") == d), spec, dept)
    assert _rows(at_once) == _rows(stepwise)
    # Replaying all snapshots changes nothing.
    assert _rows(apply_snapshots(at_once, snaps, spec, dept)) == _rows(at_once)
    rows = [r for r in at_once.collect() if r.provider_id == 1]
    rows.sort(key=lambda r: r.effective_date)
    assert [(r.effective_date, r.end_date, r.is_current) for r in rows] == [
        (dt.date(2010, 1, 1), dt.date(2016, 3, 31), False),
        (dt.date(2016, 3, 31), dt.date(2016, 9, 30), False),
        (dt.date(2016, 9, 30), None, True),
    ]
    assert rows[-1].full_name == "Al Z"
    keys = {r.provider_id: r.provider_key for r in at_once.collect() if r.effective_date == dt.date(2016, 3, 31)}
    # New versions are keyed above the existing maximum, in (date, provider_id) order.
    assert keys == {1: 4, 4: 5}
    assert sum(1 for r in at_once.collect() if r.provider_id == 4 and r.is_current) == 1


def test_point_in_time_picks_the_valid_version(spark):
    spec, dept, dim = _dims(spark)
    history = apply_snapshots(dim, _snapshots(spark), spec, dept)
    enc = spark.createDataFrame(
        [
            (1, 9, 1, "Outpatient", dt.datetime(2016, 3, 30, 23, 0), None),
            (2, 9, 1, "Outpatient", dt.datetime(2016, 3, 31, 1, 0), None),
            (3, 9, 1, "Outpatient", dt.datetime(2009, 5, 1), None),
            (4, 9, 77, "Outpatient", dt.datetime(2016, 5, 1), None),
        ],
        "encounter_id long, patient_id long, provider_id long, encounter_type string, "
        "encounter_date timestamp_ntz, discharge_date timestamp_ntz",
    )
    got = {r.encounter_id: r.provider_key for r in scd2_point_in_time(enc, history).collect()}
    assert got == {1: 1, 2: 4}


def test_change_feed_last_change_wins(spark):
    schema = (
        "encounter_id long, patient_id long, provider_id long, encounter_type string, "
        "encounter_date timestamp_ntz, discharge_date timestamp_ntz"
    )
    day = dt.datetime(2024, 1, 1)
    start = spark.createDataFrame(
        [(1, 1, 1, "Outpatient", day, None), (1, 1, 1, "Outpatient", day, None), (2, 2, 2, "Inpatient", day, day)],
        schema,
    )
    change_schema = "change_seq long, op string, " + schema + ", changed_at timestamp_ntz"
    later = dt.datetime(2025, 2, 1)
    changes = spark.createDataFrame(
        [
            (5, "U", 1, 1, 1, "Emergency", day, None, later),
            (3, "D", 1, None, None, None, None, None, later),
            (4, "D", 2, None, None, None, None, None, later),
            (6, "I", 3, 3, 3, "Telehealth", later, None, day),
            (6, "I", 3, 3, 3, "Telehealth", later, None, day),
            (7, "D", 99, None, None, None, None, None, later),
        ],
        change_schema,
    )
    got = {r.encounter_id: r.encounter_type for r in cdc_apply(start, changes).collect()}
    assert got == {1: "Emergency", 3: "Telehealth"}


def test_streamed_change_feed_equals_batch(spark, small_dir):
    src = read_sources(spark, small_dir, ("encounters", "encounter_changes"))
    table = new_path(spark, "cdc-table")
    initialize_table(spark, src["encounters"], table)
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = new_path(spark, "cdc-checkpoint")
    changes = src["encounter_changes"]
    # Higher sequence numbers arrive first; the whole feed then arrives again.
    changes.where(F.col("change_seq") > 100).write.mode("append").parquet(landing)
    stream_cdc_apply(spark, landing, table, checkpoint)
    changes.write.mode("append").parquet(landing)
    streamed = stream_cdc_apply(spark, landing, table, checkpoint)
    assert _rows(streamed) == _rows(cdc_apply(src["encounters"], changes))
    from clinstar.streaming.cdc_stream import compact

    assert _rows(compact(spark, table, new_path(spark, "cdc-compacted"))) == _rows(streamed)


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "OLD"), (3, "OLD")], "id long, name string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d")], "id long, name string")
    added = loading.insert_if_absent(target, new, ["id"])
    assert _rows(added) == [(2, "b"), (4, "d")]
    merged = target.unionByName(added)
    assert _rows(loading.insert_if_absent(merged, new, ["id"])) == []


def test_incremental_load_equals_full_build(spark, small_dir):
    src = read_star_sources(spark, small_dir)
    cut = dt.datetime(2024, 1, 1)
    enc = src["encounters"]
    first = dict(src, encounters=enc.where(F.col("encounter_date") < F.lit(cut)))
    build, _, _ = full_refresh(spark, first, new_path(spark, "wh"), allow_violations=True)
    later = enc.where(F.col("encounter_date") >= F.lit(cut))
    loading.incremental_load(spark, build, later.unionByName(later), src)
    fact = loading.incremental_load(spark, build, later, src)
    full = write_star(spark, src, new_path(spark, "wh-full"))["fact_encounter"]
    assert _rows(fact.drop("encounter_key")) == _rows(full.drop("encounter_key"))
    keys = [r.encounter_key for r in fact.collect()]
    assert len(keys) == len(set(keys))


def test_partitioned_fact_replaces_one_year(spark, small_dir):
    from clinstar.plans import jobs

    fact = jobs.star(spark, small_dir)["fact_encounter"]
    path = new_path(spark, "by-year")
    stored = loading.fact_partitioned_write(spark, fact, path)
    before = _rows(stored)
    one_year = loading.with_year(fact).where(F.col("year") == 2020)
    loading.write_years(one_year.withColumn("diagnosis_count", F.lit(-1)), path)
    after = spark.read.parquet(path)
    assert after.where((F.col("year") == 2020) & (F.col("diagnosis_count") != -1)).count() == 0
    assert _rows(after.where(F.col("year") != 2020)) == [r for r in before if r[-1] != 2020]
    loading.write_years(loading.with_year(fact), path)
    assert _rows(spark.read.parquet(path)) == before


def test_replay_writes_per_snapshot_and_resumes(spark):
    spec, dept, dim = _dims(spark)
    snaps = _snapshots(spark)
    root = new_path(spark, "history")
    first = snaps.where(F.col("snapshot_date") <= dt.date(2016, 3, 31))
    loading.replay_provider_history(spark, dim, first, spec, dept, root, dates_per_write=1)
    # A later run sees all snapshots but applies only the ones after the stop.
    resumed = loading.replay_provider_history(spark, dim, snaps, spec, dept, root, dates_per_write=1)
    assert _rows(resumed) == _rows(apply_snapshots(dim, snaps, spec, dept))
    again = loading.replay_provider_history(spark, dim, snaps, spec, dept, root)
    assert _rows(again) == _rows(resumed)


def test_load_gate_quarantines_rejects(spark, small_dir):
    import pytest

    from clinstar.plans.warehouse import RejectedRows, gate_encounters

    src = read_sources(spark, small_dir, ("encounters", "patients"))
    from clinstar.plans import jobs

    dim_provider = jobs.star(spark, small_dir)["dim_provider"]
    with pytest.raises(RejectedRows):
        gate_encounters(spark, src["encounters"], src["patients"], dim_provider, new_path(spark, "q"))
    root = new_path(spark, "q")
    accepted, labelled = gate_encounters(
        spark, src["encounters"], src["patients"], dim_provider, root, allow_rejects=True
    )
    rejected = spark.read.parquet(f"{root}/rejected")
    assert accepted.count() + rejected.count() == labelled.count()
    assert rejected.where(F.size("broken_rules") == 0).count() == 0


def test_typed_load_fills_defaults_and_profile_counts_nulls(spark):
    from clinstar.plans.warehouse import column_profile, create_warehouse, load_typed

    path = new_path(spark, "typed-test")
    wh = create_warehouse(spark, path)
    # Provider rows without is_current, with an int key and an extra column.
    rows = spark.createDataFrame(
        [(1, 7, "A B", 1, 1, dt.date(2020, 1, 1), "x"), (2, 8, None, 1, 2, dt.date(2020, 1, 1), "y")],
        "provider_key int, provider_id int, full_name string, specialty_key int,"
        " department_key int, effective_date date, extra string",
    )
    wh["dim_provider"] = load_typed(spark, path, "dim_provider", rows)
    stored = wh["dim_provider"]
    assert "extra" not in stored.columns
    assert dict(stored.dtypes)["provider_key"] == "bigint"
    assert sorted(r.is_current for r in stored.collect()) == [True, True]
    profile = {
        (r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count)
        for r in column_profile(wh).collect()
    }
    assert profile[("dim_provider", "full_name")] == ("string", 2, 1)
    assert profile[("dim_provider", "end_date")] == ("date", 2, 2)
    assert profile[("dim_provider", "is_current")] == ("boolean", 2, 0)
    assert profile[("fact_encounter", "total_allowed_amount")] == ("decimal(12,2)", 0, 0)
    assert len(profile) == sum(len(wh[n].columns) for n in wh)
