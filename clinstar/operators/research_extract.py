"""Encounters for research: no names, ids or dates, and no patient who stands out."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.dates import date_of_key
from clinstar.functions.ranking import with_positions
from clinstar.operators.mart import code_list

MIN_PATIENTS = 11
"""Fewest patients who must share gender, age group and entry year."""

GROUP = ("gender", "age_group", "entry_year")


def patient_code(secret: bytes) -> Column:
    """A code that only those who know the secret can find from the column ``patient_id``.

    The secret goes to the tasks inside the function, so that query plans and
    event logs do not show it.
    """

    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest())

    return F.pandas_udf(code, "string")("patient_id")


def research_extract(wh: dict[str, DataFrame], secret: bytes, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """One row per fact of every patient whose gender, age group and entry year are common enough.

    ``visit_no`` numbers a patient's facts by date and encounter, ``day_no``
    counts the days since the first one and ``entry_year`` is its year. An
    unknown gender is a value like any other.

    Patients are merged with their facts, never copied to every task: stored
    they look small, but in memory they take many times that, and their number
    grows with the data.
    """
    if not secret:
        raise ValueError("patient codes need a secret")
    # Numbered over all patients at once: a patient with very many facts is spread over many tasks.
    facts = with_positions(wh["fact_encounter"], ["patient_key", "date_key", "encounter_id"], "_place")
    first = facts.groupBy("patient_key").agg(F.min("_place").alias("_first"), F.min("date_key").alias("_start"))
    described = wh["dim_patient"].select("patient_key", "patient_id", "gender", "age_group")
    patients = first.join(described.hint("merge"), "patient_key")
    patients = patients.withColumn("entry_year", F.floor(F.col("_start") / 10000).cast("int"))
    common = patients.groupBy(*(F.col(c).alias(f"_{c}") for c in GROUP)).agg(F.count("*").alias("_patients"))
    common = common.where(F.col("_patients") >= min_patients)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    kept = patients.join(common, same, "left_semi").withColumn("patient_code", patient_code(secret)).drop("patient_id")
    specialties = wh["dim_provider"].join(wh["dim_specialty"], "specialty_key", "left").select("provider_key", "specialty_name")
    codes = code_list(wh["bridge_encounter_diagnosis"], wh["dim_diagnosis"], "diagnosis_key", "icd10_code", "icd10_codes")
    return (
        facts.join(codes, "encounter_key", "left")
        .join(kept.hint("merge"), "patient_key")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .join(specialties, "provider_key", "left")
        .select(
            "patient_code",
            (F.col("_place") - F.col("_first") + 1).cast("int").alias("visit_no"),
            F.date_diff(date_of_key(F.col("date_key")), date_of_key(F.col("_start"))).alias("day_no"),
            "entry_year",
            "gender",
            "age_group",
            "encounter_type_name",
            "specialty_name",
            "total_allowed_amount",
            F.coalesce("icd10_codes", F.array().cast("array<string>")).alias("icd10_codes"),
        )
        # In the order of the codes, the place of a row says nothing about the warehouse's keys.
        .repartitionByRange("patient_code", "visit_no")
        .sortWithinPartitions("patient_code", "visit_no")
    )
