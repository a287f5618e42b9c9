"""The scheduled incremental fact load as a restartable stream.

New encounter files arriving in a landing folder are read with
``readStream``; each micro-batch is loaded with
:func:`clinstar.plans.loading.incremental_load`, which skips encounters
already in the stored fact. A batch replayed after a restart, or an
encounter delivered twice, therefore adds nothing, and late encounters are
simply loaded when they arrive: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinstar.plans.encounter_ranges import EncounterRanges
from clinstar.plans.loading import incremental_load
from clinstar.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS, ddl


def empty_fact_build(spark: SparkSession, dims: dict[str, DataFrame], build: str) -> str:
    """A warehouse folder holding ``dims`` and an empty fact and bridges to stream into."""
    for name, columns in WAREHOUSE_SCHEMAS.items():
        if name.startswith("dim_"):
            dims[name].write.parquet(f"{build}/{name}")
        else:
            spark.createDataFrame([], ddl(columns)).write.parquet(f"{build}/{name}")
    return build


def stream_fact_load(
    spark: SparkSession,
    landing: str,
    build: str,
    src: dict[str, DataFrame | EncounterRanges],
    checkpoint: str,
) -> DataFrame:
    """Load every encounter file in ``landing`` into the fact at ``build``; return the fact.

    Runs until the files present at start are processed
    (``availableNow``); a later run with the same ``checkpoint`` picks up
    only files that arrived since.
    """
    encounters = spark.readStream.schema(ddl(SOURCE_SCHEMAS["encounters"])).parquet(landing)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        incremental_load(batch.sparkSession, build, batch, src)

    query = (
        encounters.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{build}/fact_encounter")
