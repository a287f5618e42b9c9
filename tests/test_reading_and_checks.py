"""What reads and checks cost: jobs for each table, files for each batch, rows for each key."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.operators import quality
from clinstar.plans import jobs
from clinstar.plans.clustering import LAYOUTS, ClusteredTable, clustered_layout
from clinstar.plans.loading import incremental_load
from clinstar.plans.warehouse import read_star_sources
from clinstar.sources.reader import SourceSchemaError, read_table
from clinstar.sources.schemas import FOREIGN_KEYS


def jobs_started(spark, run) -> int:
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def departments(spark, folder, files: int) -> str:
    rows = spark.range(files).selectExpr("id as department_id", "'North' as department_name")
    rows.repartitionByRange(files, "department_id").write.parquet(f"{folder}/departments.parquet")
    return str(folder)


def test_reading_starts_as_many_jobs_for_many_files_as_for_few(spark, tmp_path):
    few, many = (departments(spark, tmp_path / str(n), n) for n in (3, 40))
    needed = jobs_started(spark, lambda: read_table(spark, few, "departments"))
    assert jobs_started(spark, lambda: read_table(spark, many, "departments")) == needed < 6
    # Files that were read before are not opened again.
    assert jobs_started(spark, lambda: read_table(spark, many, "departments")) < needed


@pytest.mark.parametrize("arrow", [True, False])
def test_one_bad_file_among_many_fails_the_read(spark, tmp_path, monkeypatch, arrow):
    monkeypatch.setattr("clinstar.sources.reader._arrow_opens", lambda file: arrow)
    folder = departments(spark, tmp_path, 20)
    assert read_table(spark, folder, "departments").count() == 20
    spark.sql("select 99L department_id, 7 department_name").write.mode("append").parquet(f"{folder}/departments.parquet")
    with pytest.raises(SourceSchemaError):
        read_table(spark, folder, "departments")


def test_orphans_of_every_foreign_key(spark, small_dir):
    """Each key gets its own number of references to values that do not exist, most of them to one value."""
    wh = dict(jobs.star(spark, small_dir))
    before = {(r.table_name, r.rule): r.violations for r in quality.check_foreign_keys(wh).collect()}
    assert list(before) == [(table, column) for table, column, _, _ in FOREIGN_KEYS]
    added = {}
    for n, (table, column, _, _) in enumerate(FOREIGN_KEYS, 1):
        row = wh[table].limit(1)
        nulls = {c: F.lit(None).cast(row.schema[c].dataType) for _, c, _, _ in FOREIGN_KEYS if c in row.columns and c != column}
        times = F.explode(F.array(*[F.lit(i) for i in range(50 * n)]))
        bad = F.when(F.col("time") == 0, -8).otherwise(-9)
        rows = row.select("*", times.alias("time")).withColumns({**nulls, column: bad.cast(row.schema[column].dataType)}).drop("time")
        wh[table] = wh[table].unionByName(rows)
        added[table, column] = 50 * n
    after = {(r.table_name, r.rule): r.violations for r in quality.check_foreign_keys(wh).collect()}
    assert after == {key: before[key] + added[key] for key in before}


def test_encounter_keys_are_compared_in_one_shuffle(spark):
    """Made-up keys: fact 1 twice and fact 2; links of both, of no fact and without a key or code."""
    links = [(1, 5), (1, 5), (1, 6), (2, None), (2, None), (3, 5), (3, None), (None, 5)]
    wh = {
        "fact_encounter": spark.createDataFrame([(1,), (1,), (2,), (None,)], "encounter_key long"),
        "bridge_encounter_diagnosis": spark.createDataFrame(links, "encounter_key long, diagnosis_key long"),
        "bridge_encounter_procedure": spark.createDataFrame(links[:3], "encounter_key long, procedure_key long"),
    }
    counts = quality._encounter_key_counts(wh)
    assert counts.first().asDict() == {
        "_repeats_fact_encounter": 1,
        "_repeats_bridge_encounter_diagnosis": 1,
        "_repeats_bridge_encounter_procedure": 1,
        "_orphans_bridge_encounter_diagnosis_encounter_key": 2,
        "_orphans_bridge_encounter_procedure_encounter_key": None,
    }
    assert counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("hashpartitioning") == 1


def test_source_rows_are_counted_without_keeping_a_whole_file_in_memory(spark, small_dir):
    """Links are spread by encounter before different ones are sought, not collected in each reading task."""
    report = quality.dq_reconcile_counts(read_star_sources(spark, small_dir), jobs.star(spark, small_dir))
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "hashpartitioning(encounter_id" in plan and plan.count("REPARTITION_BY_NUM") == 3


def test_only_the_copies_asked_for_are_stored(spark):
    links = spark.range(10).selectExpr("id encounter_key", "id % 3 diagnosis_key")
    stored = clustered_layout(spark, {"bridge_encounter_diagnosis": links}, new_path(spark, "clustered"))
    assert list(stored) == ["bridge_encounter_diagnosis"]
    assert stored["bridge_encounter_diagnosis"].where(diagnosis_key=[0]).count() == 4


def test_repeated_encounters_are_listed_with_their_number(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,), (None,), (None,)], "encounter_id long")
    found = {(r.encounter_id, r["count"]) for r in quality.dq_duplicate_encounters(fact).collect()}
    assert {(2, 2), (3, 3)} <= found and not any(i == 1 for i, _ in found)


def test_lookups_by_any_clustered_column_open_fewer_files(spark):
    """Made-up facts: one patient and one provider have a third of them, dates are dense."""
    n = 20_000
    mixed = lambda seed, size: f"pmod(xxhash64(id, {seed}), {size})"
    fact = spark.range(n).selectExpr(
        "id + 1 as encounter_key",
        f"20200101 + {mixed(1, 28)} + 100 * {mixed(2, 12)} as date_key",
        f"if(id % 3 = 0, 1, 1 + {mixed(3, 200)}) as provider_key",
        f"if(id % 3 = 1, 7, 1 + {mixed(4, 5000)}) as patient_key",
    )
    table = ClusteredTable(spark, new_path(spark, "clustered"), LAYOUTS["fact_encounter"])
    table.store(fact, files=64)
    assert sorted(map(tuple, table.all().collect())) == sorted(map(tuple, fact.collect()))
    for wanted, condition in (
        ({"patient_key": [4321]}, "patient_key = 4321"),
        ({"provider_key": [150, 151]}, "provider_key in (150, 151)"),
        ({"date_key": range(20200601, 20200608)}, "date_key between 20200601 and 20200607"),
        ({"provider_key": [1], "date_key": range(20201201, 20201229)}, "provider_key = 1 and date_key between 20201201 and 20201228"),
    ):
        found = table.where(**wanted)
        assert len(found.inputFiles()) <= 32, wanted
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, fact.where(condition).collect()))
    assert table.where(patient_key=[]).count() == table.where(patient_key=[10**6]).count() == 0
