"""Risk that an inpatient stay is followed by another encounter soon after discharge.

A regression tree is learned from past stays and stored; later stays are scored
with the stored tree. Only what was known at discharge is used: the patient's
age, the length of the stay, its diagnoses and the patient's earlier encounters.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.copies import dealt
from clinstar.functions.ranking import events_in_ranges
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings

FEATURES = ("age", "days", "diagnoses", "earlier_encounters")

MAX_DEPTH = 5
MAX_SPLITS = 128
"""Values per attribute that the tree considers; enough for every year of age."""

MIN_STAYS = 20
MIN_GAIN = 0.005
"""Least fall in variance that justifies a split; chance alone seldom reaches it."""


def _days_between(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 86400e6


def inpatient_stays(
    encounters: DataFrame,
    patients: DataFrame,
    encounter_diagnoses: DataFrame,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Every inpatient stay with a patient and a discharge, its attributes and its outcome.

    ``readmitted`` says whether the patient has another encounter after the
    discharge and within the readmission window. Unknown attributes are -1, so
    no stay is left out for them. Encounters are counted through their sorted
    order, so a patient with very many is spread over many tasks.
    """
    visits = encounters.select("encounter_id", "patient_id", "encounter_date").distinct().withColumnRenamed("encounter_id", "visit")
    window = F.expr(f"INTERVAL {settings.readmission_days} DAYS")
    stays = (
        encounters.where(F.col("encounter_type") == settings.inpatient_type)
        .where("patient_id is not null and discharge_date is not null")
        .select("encounter_id", "patient_id", "encounter_date", "discharge_date")
        .distinct()
        .withColumn("window_end", F.col("discharge_date") + window)
        .withColumn("year_before", F.col("encounter_date") - F.expr("INTERVAL 365 DAYS"))
    )

    def visits_between(low: str, high: str, name: str) -> DataFrame:
        counted = events_in_ranges(visits, stays, "patient_id", "encounter_date", "encounter_id", low, high, event_id="visit")
        return counted.withColumnRenamed("events", name)

    # A discharge noted before the admission puts the stay itself into the window.
    itself = (F.col("encounter_date") > F.col("discharge_date")) & (F.col("encounter_date") <= F.col("window_end"))
    diagnoses = (
        encounter_diagnoses.where("diagnosis_id is not null")
        .join(stays.select("encounter_id"), "encounter_id", "left_semi")
        .distinct()
        .groupBy("encounter_id")
        .agg(F.count("*").alias("diagnoses"))
    )
    born = patients.select("patient_id", F.col("date_of_birth").cast("timestamp_ntz").alias("born"))
    return (
        dealt(stays, "encounter_id")
        .join(visits_between("discharge_date", "window_end", "returns"), "encounter_id")
        .join(visits_between("year_before", "encounter_date", "seen"), "encounter_id")
        .join(diagnoses, "encounter_id", "left")
        .join(born, "patient_id", "left")
        .select(
            "encounter_id",
            "discharge_date",
            (F.col("returns") - itself.cast("int") > 0).alias("readmitted"),
            F.coalesce(F.floor(_days_between("born", "discharge_date") / 365.25), F.lit(-1)).cast("double").alias("age"),
            _days_between("encounter_date", "discharge_date").alias("days"),
            F.coalesce("diagnoses", F.lit(0)).cast("double").alias("diagnoses"),
            (F.col("seen") - 1).cast("double").alias("earlier_encounters"),
        )
    )


def _with_features(stays: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(stays)


def fit_risk(stays: DataFrame, path: str) -> None:
    """Learn the risk from ``stays`` and store the model at ``path``.

    Without any stay there is nothing to learn from, which is an error.
    """
    if stays.isEmpty():
        raise ValueError("no past inpatient stays to learn the readmission risk from")
    tree = DecisionTreeRegressor(
        labelCol="outcome",
        maxDepth=MAX_DEPTH,
        maxBins=MAX_SPLITS,
        minInstancesPerNode=MIN_STAYS,
        minInfoGain=MIN_GAIN,
        seed=1,
    )
    outcome = F.col("readmitted").cast("double")
    tree.fit(_with_features(stays.withColumn("outcome", outcome))).save(path)


def score_risk(stays: DataFrame, path: str) -> DataFrame:
    """``encounter_id``, ``readmitted`` and ``risk`` (0 to 1) of ``stays`` under the model stored at ``path``."""
    model = DecisionTreeRegressionModel.load(path).setPredictionCol("risk")
    return model.transform(_with_features(stays)).select("encounter_id", "readmitted", "risk")
