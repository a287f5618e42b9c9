"""Building, validating and publishing the star schema.

A build writes the eleven warehouse tables into a new folder in dependency
order (dimensions, then the fact, then the bridges), reads them back, runs the
validation report and only then publishes the folder. Publication appends one
row to a small log table of published builds; readers take the latest row, so
they see either the previous build or the new one, never a mix. A build that
stops part-way is never published, and a rerun writes a fresh folder with the
same contents.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import append_log, folders_for, read_log
from clinstar.operators import dimensions as dims_ops
from clinstar.operators import facts as fact_ops
from clinstar.operators.quality import (
    blocking_violations,
    dq_load_gate,
    warehouse_validation_report,
)
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings
from clinstar.sources.reader import read_sources
from clinstar.sources.schemas import (
    SOURCE_SCHEMAS,
    STAR_INPUTS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
    ddl,
    names,
)

DIMENSION_TABLES = WAREHOUSE_TABLES[:8]


class PublishBlocked(RuntimeError):
    """The validation report of a build found violations that forbid publishing it."""


class RejectedRows(RuntimeError):
    """The load gate quarantined rows and the load does not allow rejects."""


def gate_encounters(
    spark: SparkSession,
    encounters: DataFrame,
    patients: DataFrame,
    dim_provider: DataFrame,
    quarantine: str,
    allow_rejects: bool = False,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Split raw encounters into accepted rows and a written quarantine table.

    Every encounter is labelled with the rules it breaks; rejected rows are
    written with their rules to ``quarantine``. Any reject raises
    :class:`RejectedRows` unless ``allow_rejects``. Returns ``(accepted
    encounters, labelled rows)``; the accepted rows carry the source columns
    and can be passed on to the fact load.
    """
    labelled_path = f"{quarantine}/_labelled"
    dq_load_gate(encounters, patients, dim_provider, settings).write.parquet(labelled_path)
    labelled = spark.read.parquet(labelled_path)
    labelled.where(~F.col("accepted")).write.parquet(f"{quarantine}/rejected")
    rejected = spark.read.parquet(f"{quarantine}/rejected")
    if not allow_rejects and rejected.limit(1).count() > 0:
        raise RejectedRows(f"encounters were quarantined in {quarantine}/rejected")
    accepted = labelled.where(F.col("accepted")).select(*names(SOURCE_SCHEMAS["encounters"]))
    return accepted, labelled


def _write_table(df: DataFrame, path: str, name: str) -> DataFrame:
    df.select(*names(WAREHOUSE_SCHEMAS[name])).write.mode("overwrite").parquet(f"{path}/{name}")
    return df.sparkSession.read.parquet(f"{path}/{name}")


def _write_all(jobs: dict[str, Callable[[], DataFrame]], path: str) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        # Each thread works in a copy of this context, which knows the build that is being written.
        futures = {
            name: pool.submit(copy_context().run, lambda n=name: _write_table(jobs[n](), path, n)) for name in jobs
        }
        return {name: f.result() for name, f in futures.items()}


def write_dimensions(
    spark: SparkSession,
    src: dict[str, DataFrame],
    path: str,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Write the eight dimensions under ``path`` and read them back."""
    wh = _write_all(
        {
            "dim_date": lambda: dims_ops.dim_date(
                spark, settings.calendar_start, settings.calendar_end
            ),
            "dim_specialty": lambda: dims_ops.dim_specialty(src["specialties"]),
            "dim_department": lambda: dims_ops.dim_department(src["departments"]),
            "dim_patient": lambda: dims_ops.dim_patient(src["patients"], settings.as_of),
            "dim_encounter_type": lambda: dims_ops.dim_encounter_type(src["encounters"]),
            "dim_diagnosis": lambda: dims_ops.dim_diagnosis(src["diagnosis_codes"]),
            "dim_procedure": lambda: dims_ops.dim_procedure(src["procedure_codes"]),
        },
        path,
    )
    wh["dim_provider"] = _write_table(
        dims_ops.dim_provider(
            src["providers"], wh["dim_specialty"], wh["dim_department"], settings.load_date
        ),
        path,
        "dim_provider",
    )
    return wh


def write_star(
    spark: SparkSession,
    src: dict[str, DataFrame],
    path: str,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Write all eleven tables under ``path`` in dependency order and read them back.

    Tables that do not depend on one another are written concurrently. Each
    table is read back before the next one is built from it, so the fact and
    the bridges join stored dimensions instead of recomputing them.
    """
    wh = write_dimensions(spark, src, path, settings)
    wh["fact_encounter"] = _write_table(fact_ops.fact_encounter(src, wh), path, "fact_encounter")
    wh.update(
        _write_all(
            {
                "bridge_encounter_diagnosis": lambda: fact_ops.bridge_encounter_diagnosis(
                    src["encounter_diagnoses"], wh["fact_encounter"], wh["dim_diagnosis"]
                ),
                "bridge_encounter_procedure": lambda: fact_ops.bridge_encounter_procedure(
                    src["encounter_procedures"], wh["fact_encounter"], wh["dim_procedure"]
                ),
            },
            path,
        )
    )
    return {name: wh[name] for name in WAREHOUSE_TABLES}


def create_warehouse(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Create the eleven warehouse tables empty, with their declared column types."""
    for name, columns in WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame([], ddl(columns)).write.parquet(f"{path}/{name}")
    return read_star(spark, path)


# Column defaults declared by the warehouse tables: a provider version is
# current unless the load says otherwise.
COLUMN_DEFAULTS: dict[tuple[str, str], object] = {("dim_provider", "is_current"): True}


def load_typed(spark: SparkSession, path: str, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the typed table ``name`` under ``path``; return the table read back.

    Columns are matched by name and cast to the declared types. A declared
    column that ``rows`` lacks takes its default (see ``COLUMN_DEFAULTS``),
    else NULL; columns ``rows`` has beyond the declared ones are not stored.
    """
    present = set(rows.columns)
    columns = []
    for col, type_ in WAREHOUSE_SCHEMAS[name]:
        if col in present:
            value = F.col(col)
        else:
            value = F.lit(COLUMN_DEFAULTS.get((name, col)))
        columns.append(value.cast(type_).alias(col))
    rows.select(*columns).write.mode("append").parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/{name}")


def column_profile(wh: dict[str, DataFrame]) -> DataFrame:
    """One row per stored warehouse column, in build and declaration order.

    Columns: table_name, position (from 1), column_name, data_type (as
    stored), row_count and null_count. Each table is scanned once: its row
    count and every column's NULL count come from one aggregate.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        fields = wh[name].schema.fields
        counts = wh[name].agg(
            F.count(F.lit(1)).cast("bigint").alias("_rows"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls{i}") for i, f in enumerate(fields)],
        )
        per_column = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_nulls{i}").cast("bigint").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), "_rows", F.inline(per_column)).select(
                "table_name",
                "position",
                "column_name",
                "data_type",
                F.col("_rows").alias("row_count"),
                "null_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The eleven tables of a written build."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in WAREHOUSE_TABLES}


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the build last published under ``root``, in any session.

    A build that is still being written or was blocked is not seen.
    """
    build = published_build(spark, root)
    if build is None:
        raise FileNotFoundError(f"no build has been published under {root}")
    return read_star(spark, build)


def _publication_log(root: str) -> str:
    return f"{root}/_published"


_LOG_COLUMNS = "published_at timestamp_ntz, build string"


def published_builds(spark: SparkSession, root: str) -> list[str]:
    """Folders of all builds published under ``root``, in order of publication."""
    return [r.build for r in sorted(read_log(spark, _publication_log(root), _LOG_COLUMNS))]


def published_build(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published build under ``root``, or None."""
    builds = published_builds(spark, root)
    return builds[-1] if builds else None


def publish(spark: SparkSession, root: str, build: str) -> None:
    """Make ``build`` the current build with one appended log row."""
    append_log(spark, _publication_log(root), _LOG_COLUMNS, dt.datetime.now(), build)


def full_refresh(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
    allow_violations: bool = False,
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """Rebuild the star into a new folder under ``root``, validate it and publish it.

    Returns ``(build folder, tables, validation report)``. The report is
    stored with the build. Violations of the not-null, unique or
    foreign-key checks raise :class:`PublishBlocked` and leave the previous
    build published, unless ``allow_violations`` accepts them.
    """
    build = f"{root}/build-{uuid.uuid4().hex[:12]}"
    with folders_for(build):
        wh = write_star(spark, src, build, settings)
        return build, wh, _publish_checked(spark, root, build, wh, allow_violations)


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    allow_violations: bool = False,
    summaries: dict[str, DataFrame] | None = None,
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """Write all eleven tables as a new build, validate it and publish it, like :func:`full_refresh`.

    The tables may be derived from the build that is published now: readers
    keep seeing that one until the new one is complete. ``summaries`` are
    further tables that are stored in the build's folder under their names.
    """
    build = f"{root}/build-{uuid.uuid4().hex[:12]}"
    with folders_for(build):
        wh = _write_all({name: lambda table=tables[name]: table for name in WAREHOUSE_TABLES}, build)
        for name, table in (summaries or {}).items():
            table.write.parquet(f"{build}/{name}")
        return build, wh, _publish_checked(spark, root, build, wh, allow_violations)


def _publish_checked(
    spark: SparkSession, root: str, build: str, wh: dict[str, DataFrame], allow_violations: bool
) -> DataFrame:
    """Store the validation report of a written build and publish the build unless it forbids that."""
    report_path = f"{build}/_validation_report"
    warehouse_validation_report(wh).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    if not allow_violations and blocking_violations(report).limit(1).count() > 0:
        raise PublishBlocked(f"build {build} has blocking violations; see {report_path}")
    publish(spark, root, build)
    return report


def gated_refresh(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
    allow_rejects: bool = False,
    allow_violations: bool = False,
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """Rebuild the star from the encounters that break no load rule.

    Rejected encounters go with their rules to a new quarantine table under
    ``root``. Any reject raises :class:`RejectedRows` before anything is built,
    so the previous build stays published, unless ``allow_rejects``. Returns
    what :func:`full_refresh` returns.
    """
    providers = dims_ops.dim_provider(
        src["providers"],
        dims_ops.dim_specialty(src["specialties"]),
        dims_ops.dim_department(src["departments"]),
        settings.load_date,
    )
    quarantine = f"{root}/quarantine-{uuid.uuid4().hex[:12]}"
    accepted, _ = gate_encounters(
        spark, src["encounters"], src["patients"], providers, quarantine, allow_rejects, settings
    )
    return full_refresh(spark, {**src, "encounters": accepted}, root, settings, allow_violations)


def table_row_counts(wh: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each warehouse table, in build order."""
    parts = [
        wh[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star_sources(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """The ten source tables a star build reads."""
    return read_sources(spark, directory, STAR_INPUTS)
