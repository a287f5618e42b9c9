"""Facts that are loaded before their patients and providers arrive, and their repair.

Such facts point at the stored unknown member, key -1. Once the missing
patients and providers have joined their dimensions, the facts that waited for
them get the real keys. The fact is stored by year, and only years with
repaired facts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path
from clinstar.operators import dimensions as dims_ops
from clinstar.operators import facts as fact_ops
from clinstar.plans.loading import append_dimension_rows, fact_partitioned_write, write_years
from clinstar.plans.warehouse import write_dimensions
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings


def load_with_unknown_members(
    spark: SparkSession, src: dict[str, DataFrame], path: str, settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the dimensions, their unknown members and every encounter's fact under ``path``."""
    wh = write_dimensions(spark, src, path, settings)
    for name, row in fact_ops.unknown_members(wh).items():
        row.write.mode("append").parquet(f"{path}/{name}")
    wh = {name: spark.read.parquet(f"{path}/{name}") for name in wh}
    return fact_partitioned_write(spark, fact_ops.late_dimension_unknown_key(src, wh), f"{path}/fact_encounter")


def add_late_members(
    spark: SparkSession, src: dict[str, DataFrame], path: str, settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append unseen patients and providers, then repair the facts that waited for them.

    Stored members keep their rows and keys. A repeated delivery changes
    nothing, and one that stopped is completed by the next.
    """
    specialties, departments = (spark.read.parquet(f"{path}/dim_{name}") for name in ("specialty", "department"))
    patients = dims_ops.dim_patient(src["patients"], settings.as_of)
    providers = dims_ops.dim_provider(src["providers"], specialties, departments, settings.load_date)
    for name, rows in (("patient", patients), ("provider", providers)):
        append_dimension_rows(spark, f"{path}/dim_{name}", rows.drop(f"{name}_key"), [f"{name}_id"], f"{name}_key")
    return repair_facts(spark, path, src["encounters"])


def repair_facts(spark: SparkSession, path: str, encounters: DataFrame) -> DataFrame:
    """Give facts at the unknown member the key of their patient or provider if it exists by now.

    ``encounters`` supplies the ids that the waiting facts stand for. A fact
    stays in its year, so each year is right before and after its rewrite.
    """
    fact_path = f"{path}/fact_encounter"
    fact = spark.read.parquet(fact_path)
    lacks = {name: F.col(f"{name}_key") == fact_ops.UNKNOWN_KEY for name in ("patient", "provider")}
    waiting = fact.where(lacks["patient"] | lacks["provider"]).select("encounter_id", "year", "patient_key", "provider_key")
    named = encounters.select("encounter_id", "patient_id", "provider_id").join(waiting, "encounter_id").distinct()
    patients = spark.read.parquet(f"{path}/dim_patient").select("patient_id", F.col("patient_key").alias("new_patient"))
    providers = fact_ops.current_provider_keys(spark.read.parquet(f"{path}/dim_provider"))
    found = (
        named.join(patients, "patient_id", "left")
        .join(providers.withColumnRenamed("provider_key", "new_provider"), "provider_id", "left")
        .where((lacks["patient"] & F.col("new_patient").isNotNull()) | (lacks["provider"] & F.col("new_provider").isNotNull()))
        .select("encounter_id", "year", "new_patient", "new_provider")
    )
    found_path = new_path(spark, "found-members")
    found.write.parquet(found_path)
    found = spark.read.parquet(found_path)
    # At most one value per calendar year.
    years = [r.year for r in found.select("year").distinct().collect()]
    if years:
        repaired = fact.where(F.col("year").isin(years)).join(found.drop("year"), "encounter_id", "left")
        for name, missing in lacks.items():
            key = F.when(missing, F.coalesce(f"new_{name}", f"{name}_key")).otherwise(F.col(f"{name}_key"))
            repaired = repaired.withColumn(f"{name}_key", key)
        staged = new_path(spark, "repaired-years")
        repaired.select(*fact.columns).write.parquet(staged)
        write_years(spark.read.parquet(staged), fact_path)
    return spark.read.parquet(fact_path).select(*fact_ops.FACT_COLUMNS)
