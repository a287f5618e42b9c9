"""Patients with a given diagnosis, followed from its first appearance in stored copies of the star.

Diagnoses are stored in parts by diagnosis and facts in parts by patient. A
follow-up reads one part of the diagnoses, which names the cohort and each
patient's start, and then only the parts of the facts that hold such patients.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinstar.functions.dates import date_of_key
from clinstar.functions.workspace import new_path

PART_ROWS = 100_000
"""Rows that a part of a stored copy should hold, while there are few parts."""

MAX_PARTS = 4096
"""Most parts of a copy; larger tables get larger parts of several files each."""


class PartedTable:
    """A table stored in parts, so that rows of a few keys are read without the other parts."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def store(self, rows: DataFrame, part_rows: int = PART_ROWS) -> None:
        """Write ``rows``; a key with very many of them is spread over several files of its part."""
        parts = min(MAX_PARTS, -(-rows.count() // part_rows) or 1)
        placed = rows.withColumn("_part", self._part(parts))
        # An empty table leaves no file that could tell its columns.
        layout = self.spark.createDataFrame([(parts, placed.schema.json())], "parts int, columns string")
        layout.coalesce(1).write.parquet(f"{self.path}/layout")
        order = ("_part", self.key, "encounter_id")
        placed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("_part").parquet(f"{self.path}/rows")

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("long")), F.lit(parts)).cast("int")

    def of(self, keys: DataFrame) -> DataFrame:
        """The parts that can hold a row with a key of ``keys``: at most their numbers reach the driver."""
        layout = self.spark.read.parquet(f"{self.path}/layout").first()
        wanted = [r[0] for r in keys.select(self._part(layout.parts)).distinct().collect()]
        stored = self.spark.read.schema(StructType.fromJson(json.loads(layout.columns))).parquet(f"{self.path}/rows")
        return stored.where(F.col("_part").isin(wanted)).drop("_part")


def store_for_cohorts(spark: SparkSession, wh: dict[str, DataFrame], path: str, part_rows: int = PART_ROWS) -> tuple[PartedTable, PartedTable]:
    """The diagnoses of all facts stored by diagnosis, and the facts stored by patient."""
    diagnoses, facts = PartedTable(spark, f"{path}/diagnoses", "diagnosis_key"), PartedTable(spark, f"{path}/facts", "patient_key")
    dated = wh["fact_encounter"].select("encounter_key", "encounter_id", "patient_key", "date_key")
    diagnoses.store(wh["bridge_encounter_diagnosis"].join(dated, "encounter_key").drop("encounter_key"), part_rows)
    facts.store(wh["fact_encounter"], part_rows)
    return diagnoses, facts


def follow_up(wh: dict[str, DataFrame], diagnoses: PartedTable, facts: PartedTable, diagnosis_id: int) -> DataFrame:
    """Every fact of each patient who has the diagnosis, from the first one that carries it on.

    Facts are ordered by date and then by encounter. ``days_since_start`` counts
    calendar days, ``has_diagnosis`` tells whether the fact itself carries the
    diagnosis. Other ids with the same code do not count, and an unknown id
    gives no rows.
    """
    spark = facts.spark
    key = wh["dim_diagnosis"].where(F.col("diagnosis_id") == diagnosis_id).select("diagnosis_key")
    path = new_path(spark, "cohort")
    diagnoses.of(key).join(key, "diagnosis_key", "left_semi").write.parquet(f"{path}/carriers")
    carriers = spark.read.parquet(f"{path}/carriers")
    starts = carriers.groupBy("patient_key").agg(F.min(F.struct("date_key", "encounter_id")).alias("start"))
    starts.write.parquet(f"{path}/starts")
    starts = spark.read.parquet(f"{path}/starts")
    followed = facts.of(starts).join(starts, "patient_key").where(F.struct("date_key", "encounter_id") >= F.col("start"))
    marked = carriers.select("encounter_id", F.lit(True).alias("_carries"))
    return (
        followed.join(marked, "encounter_id", "left")
        .join(wh["dim_patient"].select("patient_key", "patient_id"), "patient_key")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .select(
            "patient_id",
            "encounter_id",
            F.date_diff(date_of_key(F.col("date_key")), date_of_key(F.col("start.date_key"))).alias("days_since_start"),
            F.coalesce("_carries", F.lit(False)).alias("has_diagnosis"),
            "encounter_type_name",
            "total_allowed_amount",
        )
    )
