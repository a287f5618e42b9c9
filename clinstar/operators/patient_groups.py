"""How many patients were seen, from small monthly summaries, and which diagnoses they carry together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path

SKETCH_BITS = 14
"""Binary logarithm of a summary's counters: a standard error below 1% in at most some 16 kB."""

MIN_SHARE = 50
"""A set of diagnoses is common if one patient in this many carries all of it."""


def monthly_patients(wh: dict[str, DataFrame]) -> DataFrame:
    """One summary of the patients seen per ``department_name`` and ``month`` (yyyymm).

    Summaries can be combined in any order, and a patient in several of them
    counts once. Facts of providers without a department are left out.
    """
    departments = wh["dim_provider"].join(wh["dim_department"], "department_key").select("provider_key", "department_name")
    seen = wh["fact_encounter"].select("provider_key", "patient_key", F.floor(F.col("date_key") / 100).cast("int").alias("month"))
    return seen.join(departments, "provider_key").groupBy("department_name", "month").agg(
        F.hll_sketch_agg("patient_key", SKETCH_BITS).alias("patients")
    )


def store_months(summaries: DataFrame, path: str, months: Sequence[int] | None = None) -> DataFrame:
    """Store summaries by month, all or only ``months``; return the table read back.

    The files of other months stay as they are. A month that no longer has any
    summary becomes empty.
    """
    rows = summaries if months is None else summaries.where(F.col("month").isin(list(months)))
    written = rows.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy("month").parquet(path)
    if months is not None:
        found = {r.month for r in rows.select("month").distinct().collect()}
        for month in set(months) - found:
            summaries.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={month}")
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


def patients_by_year(stored: DataFrame) -> DataFrame:
    """Estimated number of different patients per department and year, read from stored summaries alone."""
    year = F.floor(F.col("month") / 100).cast("int").alias("year")
    return stored.groupBy("department_name", year).agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patients"))


def comorbidity_sets(
    spark: SparkSession, encounters: DataFrame, links: DataFrame, diagnosis_codes: DataFrame, min_share: int = MIN_SHARE
) -> DataFrame:
    """Every set of two or more diagnosis codes that at least one patient in ``min_share`` carries entirely.

    ``patients`` is how many carry the set, out of all who carry any code, and
    ``lift`` how much more often that is than if codes were independent. A
    patient's list of codes is never longer than the code table.
    """
    visits = encounters.where("patient_id is not null").select("encounter_id", "patient_id").distinct()
    given = links.where("diagnosis_id is not null").select("encounter_id", "diagnosis_id").distinct()
    codes = diagnosis_codes.select("diagnosis_id", "icd10_code")
    carried = given.join(visits, "encounter_id").join(codes, "diagnosis_id").select("patient_id", "icd10_code").distinct()
    path = new_path(spark, "codes-by-patient")
    carried.groupBy("patient_id").agg(F.collect_list("icd10_code").alias("items")).write.parquet(path)
    patients = spark.read.parquet(path)
    total = patients.count()
    # Half a patient below the smallest whole number that suffices, so that rounding cannot move it.
    least = (-(-total // min_share) - 0.5) / max(total, 1)
    found = FPGrowth(minSupport=max(least, 0.0)).fit(patients).freqItemsets
    sets = found.select(F.array_sort("items").alias("codes"), F.col("freq").alias("patients"))
    path = new_path(spark, "common-codes")
    sets.write.parquet(path)
    sets = spark.read.parquet(path)
    alone = sets.where(F.size("codes") == 1).select(F.col("codes")[0].alias("code"), (F.col("patients") / total).alias("share"))
    several = sets.where(F.size("codes") > 1)
    by_chance = several.select("codes", "patients", F.explode("codes").alias("code")).join(alone, "code").groupBy("codes", "patients")
    return by_chance.agg(F.product("share").alias("chance")).select(
        "codes", "patients", (F.col("patients") / total / F.col("chance")).alias("lift")
    )
