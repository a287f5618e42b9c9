"""Loads that add to or rewrite stored tables without a full rebuild.

Stored tables are Parquet folders. Appends only ever add new files, and
period rewrites use dynamic partition overwrite, so a year that is not
written keeps its files untouched. Every load is safe to rerun: rows whose
business key is already stored are skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.ranking import with_positions
from clinstar.functions.workspace import new_path
from clinstar.operators import dimensions as dims_ops
from clinstar.operators import facts as fact_ops
from clinstar.operators.history import apply_snapshots, cdc_apply
from clinstar.plans.encounter_ranges import EncounterRanges, rows_of
from clinstar.plans.warehouse import publish, published_build
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings


def insert_if_absent(target: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key is not in ``target``, one per key.

    Existing rows win: nothing in ``target`` is updated or removed.
    """
    keys = list(keys)
    return new_rows.dropDuplicates(keys).join(target.select(*keys).distinct(), keys, "left_anti")


def append_if_absent(
    spark: SparkSession, path: str, new_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append to the table at ``path`` the rows whose key it lacks; return the table read back."""
    target = spark.read.parquet(path)
    added = insert_if_absent(target, new_rows.select(*target.columns), keys)
    added.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def extend_dimension(
    dim: DataFrame, candidates: DataFrame, business_keys: Sequence[str], key_col: str
) -> DataFrame:
    """Rows to add to a dimension: unseen business keys, keyed above the highest key.

    ``candidates`` has the dimension's columns except the surrogate key.
    New keys follow business-key order, so loading the same candidates again
    adds nothing.
    """
    added = insert_if_absent(dim, candidates, business_keys)
    top = dim.agg(F.max(key_col)).first()[0] or 0
    keyed = with_positions(added, list(business_keys), key_col, start=top + 1)
    return keyed.select(*dim.columns)


def append_dimension_rows(
    spark: SparkSession, path: str, candidates: DataFrame, business_keys: Sequence[str], key_col: str
) -> DataFrame:
    """Append unseen members to the stored dimension at ``path``; return it read back."""
    dim = spark.read.parquet(path)
    extend_dimension(dim, candidates, business_keys, key_col).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _store_batch(
    spark: SparkSession, build: str, batch: DataFrame, src: dict[str, DataFrame | EncounterRanges]
) -> None:
    """Store the bridge rows and then the facts of a keyed batch, leaving out what is stored.

    Only links of the batch's encounters and only stored rows with keys as
    high as the batch's are read, so the cost follows the batch.
    """
    first = batch.agg(F.min("encounter_key")).first()[0]
    if first is None:
        return
    ids = batch.select("encounter_id")
    for kind, bridge_rows in (
        ("diagnosis", fact_ops.bridge_encounter_diagnosis),
        ("procedure", fact_ops.bridge_encounter_procedure),
    ):
        table = "encounter_diagnoses" if kind == "diagnosis" else "encounter_procedures"
        links = rows_of(src[table], ids)
        path = f"{build}/bridge_encounter_{kind}"
        stored = spark.read.parquet(path).where(F.col("encounter_key") >= first)
        rows = bridge_rows(links, batch, spark.read.parquet(f"{build}/dim_{kind}"))
        insert_if_absent(stored, rows, stored.columns).write.mode("append").parquet(path)
    stored = spark.read.parquet(f"{build}/fact_encounter").where(F.col("encounter_key") >= first)
    insert_if_absent(stored, batch, ["encounter_key"]).select(*stored.columns).write.mode("append").parquet(
        f"{build}/fact_encounter"
    )


def incremental_load(
    spark: SparkSession,
    build: str,
    encounters: DataFrame,
    src: dict[str, DataFrame | EncounterRanges],
) -> DataFrame:
    """Append facts and bridge rows for delivered encounters not yet in the stored fact.

    ``build`` is a written warehouse folder; ``encounters`` the delivered
    rows (repeats and already loaded encounters allowed); ``src`` supplies
    bills and links, as plain tables or stored by encounter (see
    ``encounter_ranges``), where a load reads only the files that can hold its
    encounters. New facts get keys above the stored maximum in
    encounter_id order; stored rows keep theirs. Returns the fact read back.

    A batch is written with its keys and logged before any of it is stored. A
    load that stopped part-way is therefore finished by the next one, whatever
    that delivers, before new keys are given out.
    """
    batches = f"{build}/_batches"
    if last := published_build(spark, batches):
        _store_batch(spark, build, spark.read.parquet(last), src)
    stored = spark.read.parquet(f"{build}/fact_encounter")
    fresh_path = new_path(spark, "new-encounters")
    # Facts are stored in order of encounter, so the range of the delivered ids skips most of them.
    low, high = encounters.agg(F.min("encounter_id"), F.max("encounter_id")).first()
    loaded = stored.where(F.col("encounter_id").between(F.lit(low), F.lit(high)))
    encounters.join(loaded.select("encounter_id"), "encounter_id", "left_anti").write.parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)
    append_dimension_rows(spark, f"{build}/dim_encounter_type", _type_names(fresh), ["encounter_type_name"], "encounter_type_key")
    ids = fresh.select("encounter_id").distinct()
    added = fact_ops.build_fact(
        fresh,
        spark.read.parquet(f"{build}/dim_patient"),
        fact_ops.current_provider_keys(spark.read.parquet(f"{build}/dim_provider")),
        spark.read.parquet(f"{build}/dim_encounter_type"),
        rows_of(src["billing"], ids),
        rows_of(src["encounter_diagnoses"], ids),
        rows_of(src["encounter_procedures"], ids),
        key_start=(stored.agg(F.max("encounter_key")).first()[0] or 0) + 1,
    )
    batch_path = f"{batches}/{uuid.uuid4().hex[:12]}"
    added.write.parquet(batch_path)
    publish(spark, batches, batch_path)
    _store_batch(spark, build, spark.read.parquet(batch_path), src)
    return spark.read.parquet(f"{build}/fact_encounter")


def _type_names(encounters: DataFrame) -> DataFrame:
    names = encounters.select(F.col("encounter_type").alias("encounter_type_name"))
    return names.where(F.col("encounter_type_name").isNotNull()).distinct()


def append_members(
    spark: SparkSession, build: str, src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> None:
    """Append the members that each dimension stored in ``build`` lacks; stored rows stay as they are."""

    def append(name: str, rows: DataFrame) -> DataFrame:
        key = f"{name}_key"
        return append_dimension_rows(spark, f"{build}/dim_{name}", rows.drop(key), [f"{name}_id"], key)

    specialty = append("specialty", dims_ops.dim_specialty(src["specialties"]))
    department = append("department", dims_ops.dim_department(src["departments"]))
    append("patient", dims_ops.dim_patient(src["patients"], settings.as_of))
    append("provider", dims_ops.dim_provider(src["providers"], specialty, department, settings.load_date))
    append("diagnosis", dims_ops.dim_diagnosis(src["diagnosis_codes"]))
    append("procedure", dims_ops.dim_procedure(src["procedure_codes"]))


def refresh_incrementally(
    spark: SparkSession,
    build: str,
    src: dict[str, DataFrame | EncounterRanges],
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bring the warehouse at ``build`` up to date with ``src``; return the fact.

    Unseen members of every dimension are appended first, then the encounters
    that can be loaded now and are not yet in the fact. Stored rows stay as
    they are, and the same sources again add nothing.
    """
    append_members(spark, build, src, settings)
    return incremental_load(spark, build, src["encounters"], src)


def with_year(fact: DataFrame) -> DataFrame:
    """The fact with ``year`` = date_key divided by 10000, rounded down."""
    return fact.withColumn("year", F.floor(F.col("date_key") / 10000).cast("int"))


def write_years(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by year, replacing only the years present in ``rows``.

    Rows are range-partitioned on the year and a hash of the whole row, so a
    large year is spread over many tasks in proportion to its size while each
    task writes to only one or two year folders.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartitionByRange(n, "year", F.xxhash64(*rows.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def fact_partitioned_write(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by year and return it read back."""
    write_years(with_year(fact), path)
    return spark.read.parquet(path)


def provider_layout(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact ordered by provider, then date, so that reads of one provider skip files."""
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["provider_key", "date_key", "encounter_key"]
    fact.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(path)
    return fact.sparkSession.read.parquet(path)


def pair_counts_by_year(wh: dict[str, DataFrame], years: Sequence[int] | None = None) -> DataFrame:
    """Diagnosis by procedure bridge pairs per (year, icd10_code, cpt_code), for some or all years."""
    from clinstar.operators.analytics import bridge_code_counts

    dated = with_year(wh["fact_encounter"]).select("encounter_key", "year")
    if years is not None:
        dated = dated.where(F.col("year").isin(list(years)))
        bridges = ("bridge_encounter_diagnosis", "bridge_encounter_procedure")
        wh = {**wh, **{b: wh[b].join(dated.select("encounter_key"), "encounter_key", "left_semi") for b in bridges}}
    dx, px = bridge_code_counts(wh)
    return (
        dx.join(px, "encounter_key")
        .join(dated, "encounter_key")
        .groupBy("year", "icd10_code", "cpt_code")
        .agg(F.sum(F.col("_icd10_code_n") * F.col("_cpt_code_n")).cast("bigint").alias("frequency"))
    )


def replace_years(rows: DataFrame, path: str, years: Sequence[int]) -> None:
    """Make ``rows``, a stored table, all that the table at ``path`` holds of ``years``.

    Years with rows are overwritten by them. A year without any gets an empty
    file in place of its old ones.
    """
    write_years(rows, path)
    found = {r.year for r in rows.select("year").distinct().collect()}
    present = {r.year for r in rows.sparkSession.read.parquet(path).select("year").distinct().collect()}
    for year in sorted(set(years) & present - found):
        rows.drop("year").limit(0).write.mode("overwrite").parquet(f"{path}/year={year}")


def pair_summary(
    spark: SparkSession, wh: dict[str, DataFrame], path: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Store pair counts per year; with ``years`` only those years are rebuilt."""
    if years is None:
        write_years(pair_counts_by_year(wh), path)
    else:
        staged = new_path(spark, "pair-years")
        pair_counts_by_year(wh, years).write.parquet(staged)
        replace_years(spark.read.parquet(staged), path, years)
    return spark.read.parquet(path).select("year", "icd10_code", "cpt_code", "frequency")


def rebuild_changed_years(
    spark: SparkSession,
    fact_path: str,
    types_path: str,
    dims: dict[str, DataFrame],
    encounters: DataFrame,
    changes: DataFrame,
    src: dict[str, DataFrame],
) -> DataFrame:
    """Apply a change feed to ``encounters`` and rewrite only the fact years it touches.

    Touched years hold the old or the new date of a changed encounter. Their
    facts are rebuilt from the changed encounters; encounters already in the
    fact keep their keys and new ones get keys above the stored maximum.
    Encounter types not yet in the dimension at ``types_path`` are appended to
    it. The rebuilt rows are staged first, so the rewrite never reads the
    folder it replaces. Returns the partitioned fact read back.
    """
    changed_path = new_path(spark, "changed-encounters")
    cdc_apply(encounters, changes).write.parquet(changed_path)
    changed = spark.read.parquet(changed_path)
    types = append_dimension_rows(spark, types_path, _type_names(changed), ["encounter_type_name"], "encounter_type_key")
    changed_ids = changes.select("encounter_id").distinct()
    dates = [e.join(changed_ids, "encounter_id", "left_semi").select("encounter_date") for e in (encounters, changed)]
    touched = dates[0].unionByName(dates[1]).select(F.year("encounter_date").alias("year")).distinct()
    years = sorted(r.year for r in touched.collect() if r.year is not None)
    stored = spark.read.parquet(fact_path)
    in_years = changed.where(F.year("encounter_date").isin(years))
    ids = in_years.select("encounter_id")
    rebuilt = fact_ops.build_fact(
        in_years,
        dims["dim_patient"],
        fact_ops.current_provider_keys(dims["dim_provider"]),
        types,
        src["billing"].join(ids, "encounter_id", "left_semi"),
        src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi"),
        src["encounter_procedures"].join(ids, "encounter_id", "left_semi"),
    )
    old_keys = stored.select("encounter_id", F.col("encounter_key").alias("_old_key"))
    top = stored.agg(F.max("encounter_key")).first()[0] or 0
    matched = rebuilt.join(old_keys, "encounter_id", "left")
    fresh = with_positions(
        matched.where(F.col("_old_key").isNull()).drop("_old_key", "encounter_key"),
        ["encounter_id"],
        "encounter_key",
        start=top + 1,
    )
    kept = matched.where(F.col("_old_key").isNotNull()).withColumn("encounter_key", F.col("_old_key"))
    columns = list(fact_ops.FACT_COLUMNS)
    staged = new_path(spark, "changed-years")
    with_year(kept.select(*columns).unionByName(fresh.select(*columns))).write.parquet(staged)
    replace_years(spark.read.parquet(staged), fact_path, years)
    return spark.read.parquet(fact_path)


def replay_provider_history(
    spark: SparkSession,
    dim_provider: DataFrame,
    provider_snapshots: DataFrame,
    dim_specialty: DataFrame,
    dim_department: DataFrame,
    root: str,
    dates_per_write: int | None = None,
) -> DataFrame:
    """Apply every snapshot date not yet applied, storing the dimension as it goes.

    Pending snapshot dates are applied in ascending order, ``dates_per_write``
    at a time (all at once by default; 1 writes the dimension after every
    snapshot). Each write goes to a new folder under ``root`` together with
    the last snapshot date it reflects and is then published. A rerun after a
    stop starts from the published history and applies only later snapshots,
    so replaying changes nothing.
    """
    current = published_build(spark, root)
    if current is None:
        history, done = dim_provider, None
    else:
        stored = spark.read.parquet(current)
        history = stored.drop("applied_through")
        done = stored.agg(F.max("applied_through")).first()[0]
    pending = provider_snapshots
    if done is not None:
        pending = pending.where(F.col("snapshot_date") > F.lit(done))
    # One value per snapshot date: a short list, bounded by the extract schedule.
    dates = sorted(r[0] for r in pending.select("snapshot_date").distinct().collect())
    step = dates_per_write or max(1, len(dates))
    for i in range(0, len(dates), step):
        chunk = dates[i : i + step]
        rows = pending.where(F.col("snapshot_date").between(chunk[0], chunk[-1]))
        applied = apply_snapshots(history, rows, dim_specialty, dim_department)
        folder = f"{root}/history-{uuid.uuid4().hex[:12]}"
        applied.withColumn("applied_through", F.lit(chunk[-1])).write.parquet(folder)
        publish(spark, root, folder)
        history = spark.read.parquet(folder).drop("applied_through")
    return history
