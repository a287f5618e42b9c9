"""The eight dimensions of the encounter star schema.

Every dimension gets a dense surrogate key running 1..n in business-key
order, assigned by :func:`clinstar.functions.ranking.with_positions`, so a
rebuild over the same input gives the same keys on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.dates import age_group, date_key
from clinstar.functions.ranking import with_positions
from clinstar.settings import DEFAULT_SETTINGS


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_SETTINGS.calendar_start,
    end: dt.date = DEFAULT_SETTINGS.calendar_end,
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Weekdays run from Sunday 0 to Saturday 6, weeks are ISO weeks while the
    year is the calendar year, month names are spelled out in English and
    quarters are named ``Q1`` to ``Q4``. The rows come from a distributed
    ``range``; their number is fixed by the two parameters.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days)
        .select(d.alias("full_date"))
        .select(
            date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.dayofmonth("full_date").alias("day"),
            F.month("full_date").alias("month"),
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.weekofyear("full_date").alias("week_of_year"),
            (F.dayofweek("full_date") - 1).alias("day_of_week"),
            F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_name"),
        )
    )


def dim_specialty(specialties: DataFrame) -> DataFrame:
    """Distinct (specialty_id, specialty_name), names kept exactly, keyed by id then name."""
    rows = specialties.select("specialty_id", "specialty_name").distinct()
    keyed = with_positions(rows, ["specialty_id", "specialty_name"], "specialty_key")
    return keyed.select("specialty_key", "specialty_id", "specialty_name")


def dim_department(departments: DataFrame) -> DataFrame:
    """Distinct (department_id, department_name), keyed by id then name."""
    rows = departments.select("department_id", "department_name").distinct()
    keyed = with_positions(rows, ["department_id", "department_name"], "department_key")
    return keyed.select("department_key", "department_id", "department_name")


def dim_patient(patients: DataFrame, as_of: dt.date = DEFAULT_SETTINGS.as_of) -> DataFrame:
    """One row per patient with names and gender as stored and an age band on ``as_of``.

    Persons registered twice stay two rows; the band of an unknown birth
    date is ``Senior``.
    """
    rows = patients.select(
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        age_group(F.col("date_of_birth"), as_of).alias("age_group"),
    )
    keyed = with_positions(rows, ["patient_id"], "patient_key")
    return keyed.select(
        "patient_key", "patient_id", "first_name", "last_name", "gender", "age_group"
    )


def provider_full_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """First name, one space, last name, padding kept; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def resolve_provider_keys(
    rows: DataFrame, dim_specialty_df: DataFrame, dim_department_df: DataFrame
) -> DataFrame:
    """Replace specialty_id and department_id by warehouse keys; unmatched rows drop out."""
    spec = dim_specialty_df.select("specialty_id", "specialty_key")
    dept = dim_department_df.select("department_id", "department_key")
    return rows.join(spec, "specialty_id").join(dept, "department_id")


def dim_provider(
    providers: DataFrame,
    dim_specialty_df: DataFrame,
    dim_department_df: DataFrame,
    load_date: dt.date = DEFAULT_SETTINGS.load_date,
) -> DataFrame:
    """One current version per provider whose specialty and department resolve.

    Providers with a NULL or unknown specialty or department are left out.
    The version opens on ``load_date`` and has no end.
    """
    resolved = resolve_provider_keys(providers, dim_specialty_df, dim_department_df)
    rows = resolved.select(
        "provider_id",
        provider_full_name().alias("full_name"),
        "specialty_key",
        "department_key",
        F.lit(load_date).alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = with_positions(rows, ["provider_id"], "provider_key")
    return keyed.select(
        "provider_key",
        "provider_id",
        "full_name",
        "specialty_key",
        "department_key",
        "effective_date",
        "end_date",
        "is_current",
    )


def dim_encounter_type(encounters: DataFrame) -> DataFrame:
    """Distinct non-NULL encounter types exactly as stored, keyed in code-point order."""
    rows = (
        encounters.select(F.col("encounter_type").alias("encounter_type_name"))
        .where(F.col("encounter_type_name").isNotNull())
        .distinct()
    )
    keyed = with_positions(rows, ["encounter_type_name"], "encounter_type_key")
    return keyed.select("encounter_type_key", "encounter_type_name")


def dim_diagnosis(diagnosis_codes: DataFrame) -> DataFrame:
    """Distinct (diagnosis_id, icd10_code, description), values copied exactly."""
    rows = diagnosis_codes.select(
        "diagnosis_id", "icd10_code", F.col("icd10_description").alias("description")
    ).distinct()
    keyed = with_positions(rows, ["diagnosis_id", "icd10_code", "description"], "diagnosis_key")
    return keyed.select("diagnosis_key", "diagnosis_id", "icd10_code", "description")


def dim_procedure(procedure_codes: DataFrame) -> DataFrame:
    """Distinct (procedure_id, cpt_code, description), values copied exactly."""
    rows = procedure_codes.select(
        "procedure_id", "cpt_code", F.col("cpt_description").alias("description")
    ).distinct()
    keyed = with_positions(rows, ["procedure_id", "cpt_code", "description"], "procedure_key")
    return keyed.select("procedure_key", "procedure_id", "cpt_code", "description")
