"""Tables that a job writes between its steps, and joins with tables of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path

BROADCAST_ROWS = 100_000
"""Most rows of a table that ``join_by_size`` copies to every executor."""


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the stored rows, so a lost executor costs a reread and
    not the work that made them.
    """
    spark = df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_by_size(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` with a stored table of short rows, broadcast only if it is small.

    ``right`` is counted first; beyond ``max_rows`` both sides are shuffled on
    the key and Spark splits keys that hold very many rows.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
