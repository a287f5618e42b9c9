"""The warehouse as one flat reporting table, and what changed between two builds of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = (
    "patient_id",
    "provider_id",
    "encounter_type_name",
    "date_key",
    "total_allowed_amount",
    "diagnosis_count",
    "procedure_count",
)
"""Attributes of a fact that are compared between builds, in the order in which changes are listed."""


def code_list(bridge: DataFrame, dim: DataFrame, key: str, code: str, name: str) -> DataFrame:
    """Distinct codes per encounter in code-point order; bounded by one encounter's links."""
    codes = bridge.join(dim.select(key, code), key).select("encounter_key", code)
    return codes.groupBy("encounter_key").agg(F.sort_array(F.collect_set(code)).alias(name))


def encounter_mart(wh: dict[str, DataFrame]) -> DataFrame:
    """One row per fact with the attributes of its dimensions and its lists of codes.

    Attributes are copied as stored. A date outside the calendar is NULL, and
    an encounter without diagnoses or procedures has an empty list.
    """
    providers = (
        wh["dim_provider"]
        .join(wh["dim_specialty"].select("specialty_key", "specialty_name"), "specialty_key", "left")
        .join(wh["dim_department"].select("department_key", "department_name"), "department_key", "left")
        .select("provider_key", "provider_id", "full_name", "specialty_name", "department_name")
    )
    diagnoses = code_list(wh["bridge_encounter_diagnosis"], wh["dim_diagnosis"], "diagnosis_key", "icd10_code", "icd10_codes")
    procedures = code_list(wh["bridge_encounter_procedure"], wh["dim_procedure"], "procedure_key", "cpt_code", "cpt_codes")
    none = F.array().cast("array<string>")
    return (
        wh["fact_encounter"]
        .join(diagnoses, "encounter_key", "left")
        .join(procedures, "encounter_key", "left")
        .join(F.broadcast(wh["dim_date"].select("date_key", "full_date")), "date_key", "left")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .join(wh["dim_patient"].select("patient_key", "patient_id", "gender", "age_group"), "patient_key", "left")
        .join(providers, "provider_key", "left")
        .select(
            "encounter_id",
            "full_date",
            "encounter_type_name",
            "patient_id",
            "gender",
            "age_group",
            "provider_id",
            "full_name",
            "specialty_name",
            "department_name",
            "total_allowed_amount",
            F.coalesce("icd10_codes", none).alias("icd10_codes"),
            F.coalesce("cpt_codes", none).alias("cpt_codes"),
        )
    )


def _named_facts(wh: dict[str, DataFrame], side: str) -> DataFrame:
    """``encounter_id`` and, as one column ``side``, the compared attributes of its fact."""
    return (
        wh["fact_encounter"]
        .join(wh["dim_patient"].select("patient_key", "patient_id"), "patient_key", "left")
        .join(wh["dim_provider"].select("provider_key", "provider_id"), "provider_key", "left")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .select("encounter_id", F.struct(*COMPARED).alias(side))
    )


def compare_builds(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Encounters whose fact was added, removed or changed between two stored builds.

    Warehouse keys may be renumbered by a rebuild, so the ids and names that
    they stand for are compared. ``changed_columns`` lists what differs and is
    empty for added and removed facts; the totals are NULL where the fact is
    absent. Equal facts give no row.
    """

    def differs(name: str) -> Column:
        return ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))

    changed = F.array_compact(F.array(*(F.when(differs(name), F.lit(name)) for name in COMPARED)))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    return (
        _named_facts(before, "old")
        .join(_named_facts(after, "new"), "encounter_id", "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "encounter_id",
            F.when(added, "added").when(removed, "removed").otherwise("changed").alias("change"),
            F.when(added | removed, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
            F.col("old.total_allowed_amount").alias("old_total"),
            F.col("new.total_allowed_amount").alias("new_total"),
        )
    )
