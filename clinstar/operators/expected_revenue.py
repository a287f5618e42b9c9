"""What an encounter should bring in, learned from billed ones, to find care that was never billed.

Amounts differ by factors rather than by sums, so their logarithms are
averaged. The averages are taken over ever smaller groups of encounters. That
of a small group is drawn towards the one of the larger group around it, which
also stands in for groups that were never billed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("type", "specialty", "provider_key")
"""Attributes that split the groups, one after the other."""

WEIGHT = 50
"""Encounters of its own that a group needs to count as much as the larger group around it."""


def described(wh: dict[str, DataFrame]) -> DataFrame:
    """All facts with their attributes; spellings of a type that differ in case or outer spaces are one."""
    types = wh["dim_encounter_type"].select("encounter_type_key", F.lower(F.trim("encounter_type_name")).alias("type"))
    specialties = wh["dim_provider"].select("provider_key", F.col("specialty_key").alias("specialty"))
    return (
        wh["fact_encounter"]
        .join(types, "encounter_type_key", "left")
        .join(specialties, "provider_key", "left")
        .select("encounter_id", "date_key", "total_allowed_amount", *LEVELS)
    )


def learn_amounts(facts: DataFrame, path: str) -> None:
    """Store the mean logarithm of the billed facts among ``facts``, one table per level, under ``path``.

    Without any billed fact there is nothing to learn from, which is an error.
    """
    spark = facts.sparkSession
    billed = facts.where("total_allowed_amount > 0").withColumn("_log", F.log(F.col("total_allowed_amount").cast("double")))
    sums = (F.sum("_log").alias("_sum"), F.count("*").alias("_n"))
    # Larger groups are summed up from the smallest ones, so the facts are read once.
    billed.groupBy(*LEVELS).agg(*sums).write.parquet(f"{path}/sums")
    smallest = spark.read.parquet(f"{path}/sums")
    total = smallest.agg(F.sum("_sum").alias("s"), F.sum("_n").alias("n")).first()
    if not total.n:
        raise ValueError("no billed encounters to learn amounts from")
    overall = total.s / total.n
    spark.createDataFrame([(overall,)], "mean_0 double").write.parquet(f"{path}/level-0")
    for level in range(1, len(LEVELS) + 1):
        groups = smallest.groupBy(*LEVELS[:level]).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        if level == 1:
            groups = groups.withColumn("mean_0", F.lit(overall))
        else:
            groups = _looked_up(groups, spark.read.parquet(f"{path}/level-{level - 1}"), level - 1)
        mean = (F.col("_sum") + WEIGHT * F.col(f"mean_{level - 1}")) / (F.col("_n") + WEIGHT)
        groups.select(*LEVELS[:level], mean.alias(f"mean_{level}")).write.parquet(f"{path}/level-{level}")


def _looked_up(rows: DataFrame, means: DataFrame, level: int) -> DataFrame:
    """``rows`` with the mean of their group; unknown attributes form groups of their own."""
    named = means.select(*(F.col(c).alias(f"_{c}") for c in LEVELS[:level]), f"mean_{level}")
    same = F.lit(True)
    for c in LEVELS[:level]:
        same &= rows[c].eqNullSafe(named[f"_{c}"])
    return rows.join(named, same, "left").drop(*(f"_{c}" for c in LEVELS[:level]))


def expect_amounts(facts: DataFrame, path: str) -> DataFrame:
    """``encounter_id``, ``total_allowed_amount`` and ``expected_amount`` of ``facts`` by the means stored at ``path``.

    The amount itself is not used for the estimate.
    """
    spark = facts.sparkSession
    found = facts
    for level in range(len(LEVELS), 0, -1):
        found = _looked_up(found, spark.read.parquet(f"{path}/level-{level}"), level)
    overall = F.lit(spark.read.parquet(f"{path}/level-0").first()[0])
    mean = F.coalesce(*(f"mean_{level}" for level in range(len(LEVELS), 0, -1)), overall)
    return found.select("encounter_id", "total_allowed_amount", F.exp(mean).alias("expected_amount"))
