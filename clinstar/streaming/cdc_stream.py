"""Applying the encounter change feed as a restartable stream.

The encounters table is stored merge-on-read: a ``base`` folder with the
starting rows and an append-only ``changes`` folder. Each micro-batch appends
the last change per encounter it carries; the current table is the base with
the log applied by :func:`clinstar.operators.history.cdc_apply`, where the
highest sequence number per encounter wins. A batch's cost therefore grows
with the batch, not with the table. Changes arriving out of order, a batch
replayed after a restart, or one that stopped half-way all resolve to the
same table, because resolution keeps only the highest sequence number.
:func:`compact` folds the log into a new base when it has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.operators.history import ENCOUNTER_COLUMNS, cdc_apply, latest_changes
from clinstar.sources.schemas import SOURCE_SCHEMAS, ddl, names

CHANGE_COLUMNS = names(SOURCE_SCHEMAS["encounter_changes"])


def initialize_table(spark: SparkSession, encounters: DataFrame, table: str) -> None:
    """Store the starting encounters, repeated rows once, with an empty change log."""
    encounters.distinct().select(*ENCOUNTER_COLUMNS).write.parquet(f"{table}/base")
    spark.createDataFrame([], ddl(SOURCE_SCHEMAS["encounter_changes"])).write.parquet(
        f"{table}/changes"
    )


def apply_change_batch(spark: SparkSession, changes: DataFrame, table: str) -> None:
    """Append a batch's last change per encounter to the table's change log."""
    latest_changes(changes.distinct()).select(*CHANGE_COLUMNS).write.mode("append").parquet(
        f"{table}/changes"
    )


def current_encounters(spark: SparkSession, table: str) -> DataFrame:
    """The encounters as they stand: the base with every logged change applied."""
    base = spark.read.parquet(f"{table}/base")
    log = spark.read.parquet(f"{table}/changes")
    return cdc_apply(base, log)


def compact(spark: SparkSession, table: str, new_table: str) -> DataFrame:
    """Write the current encounters as the base of ``new_table`` with an empty log."""
    initialize_table(spark, current_encounters(spark, table), new_table)
    return current_encounters(spark, new_table)


def stream_cdc_apply(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Apply every change file in ``landing`` to the table at ``table``; return the encounters.

    The table must have been created with :func:`initialize_table`.
    """
    feed = spark.readStream.schema(ddl(SOURCE_SCHEMAS["encounter_changes"])).parquet(landing)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        apply_change_batch(batch.sparkSession, batch, table)

    query = (
        feed.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_encounters(spark, table)
