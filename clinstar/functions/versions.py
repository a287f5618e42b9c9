"""How many distinct versions each key has.

A key whose rows are all identical copies has one version; a key with rows
that disagree in any column has more. Both aggregates below combine rows in
each task before they shuffle: the distinct step spreads rows by all their
columns, and the per-key count sends one partial row per task, so a key that
holds a large share of the table never has all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def versions_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: its number of distinct rows and the columns of one of them.

    Columns: ``key``, ``_versions`` (distinct row count) and the other columns
    of ``df``. When a key has several versions, the one shown is the smallest
    by column order, so reruns give the same row.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.distinct()
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.min(F.struct(*others)).alias("_row"),
        )
        .select(key, "_versions", *[F.col(f"_row.{c}").alias(c) for c in others])
    )
