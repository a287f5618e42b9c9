"""A warehouse over persons: patients registered under several ids are merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators.operations import duplicate_patient_candidates
from clinstar.plans.warehouse import full_refresh
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings


def store_persons(patients: DataFrame, path: str) -> DataFrame:
    """Write ``patient_id`` and ``person_id``, the lowest id of the same person, for every patient; read it back."""
    groups = duplicate_patient_candidates(patients).select("patient_id", "group_id")
    persons = patients.select("patient_id").join(groups, "patient_id", "left")
    persons.select("patient_id", F.coalesce("group_id", "patient_id").alias("person_id")).write.parquet(path)
    return patients.sparkSession.read.parquet(path)


def merged_sources(src: dict[str, DataFrame], persons: DataFrame) -> dict[str, DataFrame]:
    """The source tables with one patient per person, whom all encounters of the person name.

    Only ids that change are looked up, so encounters of the many patients with
    a single registration pass through, as do those of unknown patients.
    """
    others = persons.where("patient_id <> person_id")
    encounters = src["encounters"].join(others, "patient_id", "left")
    encounters = encounters.withColumn("patient_id", F.coalesce("person_id", "patient_id"))
    return {
        **src,
        "patients": src["patients"].join(others, "patient_id", "left_anti"),
        "encounters": encounters.select(*src["encounters"].columns),
    }


def refresh_by_person(
    spark: SparkSession,
    src: dict[str, DataFrame],
    root: str,
    persons_path: str,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
    allow_violations: bool = False,
) -> tuple[str, dict[str, DataFrame], DataFrame]:
    """Rebuild and publish the star under ``root`` with one patient per person.

    The source tables stay as they are; ``persons_path`` receives the table of
    persons. Returns what ``full_refresh`` returns.
    """
    merged = merged_sources(src, store_persons(src["patients"], persons_path))
    return full_refresh(spark, merged, root, settings, allow_violations)
