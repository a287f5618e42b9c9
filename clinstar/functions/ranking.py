"""Global positions in a sort order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned on the sort columns instead (Spark
samples the boundaries, so one hot key value cannot fill a partition on its
own), sorted within each partition, and numbered by partition index and
position. The per-partition row counts form a table with one row per
partition; its running total gives each partition's offset and is broadcast
back. The staged rows are written to the shared folder first, so the counts
and the numbered rows come from the same materialized data even after an
executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.functions.workspace import new_path

_LOW_BITS = (1 << 33) - 1


def _as_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _staged(
    df: DataFrame, order_by: Sequence[str | Column], label: str, partitions: int | None
) -> DataFrame:
    """Rows range-partitioned and sorted on ``order_by``, written once and read back.

    Unless ``partitions`` fixes their number, Spark merges small neighbouring
    ranges, so a small table costs a few tasks and files instead of hundreds.
    Adds ``_pos_part`` (range partition index, in sort order) and
    ``_pos_in_part`` (0-based position within the partition).
    """
    spark = df.sparkSession
    cols = _as_columns(order_by)
    staged_path = new_path(spark, f"positions-{label}")
    ranges = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    (
        ranges.sortWithinPartitions(*cols)
        .withColumn("_pos_id", F.monotonically_increasing_id())
        .write.parquet(staged_path)
    )
    return (
        spark.read.parquet(staged_path)
        .withColumn("_pos_part", F.shiftright("_pos_id", 33))
        .withColumn("_pos_in_part", F.col("_pos_id").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_pos_id")
    )


def _partition_offsets(rows: DataFrame, name: str, counted: Column | None = None) -> DataFrame:
    """``(_pos_part, name)``: the number of ``rows`` in all earlier partitions.

    With ``counted`` only rows that meet it count, but every partition gets its
    offset, also one without such rows. One row per partition: bounded by the
    partition count, safe to broadcast and to total in a single task.
    """
    counts = rows.groupBy("_pos_part").agg(
        F.count_if(F.lit(True) if counted is None else counted).alias("_pos_rows")
    )
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_pos_part", F.coalesce(F.sum("_pos_rows").over(before), F.lit(0)).alias(name)
    )


def with_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    Rows that tie on every ordering column receive distinct consecutive
    numbers in an unspecified order, so callers order by a unique key when
    the numbers must be reproducible. The result does not depend on file
    order, partitioning or cluster size.
    """
    staged = _staged(df, order_by, name, partitions)
    offsets = _partition_offsets(staged, "_pos_offset")
    numbered = staged.join(F.broadcast(offsets), "_pos_part").withColumn(
        name, (F.lit(start) + F.col("_pos_offset") + F.col("_pos_in_part")).cast("bigint")
    )
    return numbered.drop("_pos_part", "_pos_in_part", "_pos_offset")


def events_in_ranges(
    events: DataFrame,
    ranges: DataFrame,
    group_col: str,
    time_col: str,
    range_id: str,
    low_col: str,
    high_col: str,
    event_id: str | None = None,
    carry: str | None = None,
) -> DataFrame:
    """Count, for every range, the events of its group with ``low < time <= high``.

    ``events`` has ``group_col`` and ``time_col``; ``ranges`` has ``range_id``
    (unique), ``group_col``, ``low_col`` and ``high_col`` of the same type as
    the event time. ``event_id``, when given, is a unique event column used
    to break ties, so many events of one group at one instant still spread
    over several partitions. Returns ``(range_id, events)`` for every range
    with non-NULL group and bounds, and the string column ``carry`` of
    ``ranges`` if named.

    Instead of pairing each range with the events of its group, which is
    quadratic in the size of a group and puts a hot group in one task, both
    bounds are placed into the sorted event list: the number of events up to
    a bound is the bound's position among events and bounds together minus its
    position among bounds alone. The difference between the two bounds is the
    count. The sort is staged once, as in :func:`with_positions`.
    """
    ev = events.where(F.col(group_col).isNotNull() & F.col(time_col).isNotNull()).select(
        F.col(group_col).alias("_g"),
        F.col(time_col).alias("_t"),
        F.lit(0).alias("_kind"),
        (F.col(event_id) if event_id else F.lit(None)).cast("bigint").alias("_rid"),
        F.lit(None).cast("int").alias("_side"),
        F.lit(None).cast("string").alias("_carry"),
    )
    valid = ranges.where(
        F.col(group_col).isNotNull() & F.col(low_col).isNotNull() & F.col(high_col).isNotNull()
    )
    bounds = valid.select(
        F.col(group_col).alias("_g"),
        F.posexplode(F.array(low_col, high_col)).alias("_side", "_t"),
        F.lit(1).alias("_kind"),
        F.col(range_id).cast("bigint").alias("_rid"),
        (F.col(carry) if carry else F.lit(None).cast("string")).alias("_carry"),
    )
    # Events sort before bounds at an equal time, so the events counted before
    # a bound are those at or before its time.
    order = ["_g", "_t", "_kind", "_rid", "_side"]
    staged = _staged(ev.unionByName(bounds), order, "ranges", None)
    event_offsets = _partition_offsets(staged, "_events_before", F.col("_kind") == 0)
    # Within a partition, events before a bound = its position minus the
    # bounds before it. The window groups one range partition's bounds, which
    # the range partitioning keeps to a bounded size.
    in_part = Window.partitionBy("_pos_part").orderBy("_pos_in_part")
    placed = (
        staged.where(F.col("_kind") == 1)
        .withColumn("_bounds_before", F.row_number().over(in_part) - 1)
        .join(F.broadcast(event_offsets), "_pos_part")
    )
    up_to = F.col("_events_before") + F.col("_pos_in_part") - F.col("_bounds_before")
    carried = [F.first("_carry").alias(carry)] if carry else []
    return placed.groupBy(F.col("_rid").alias(range_id)).agg(
        F.sum(F.when(F.col("_side") == 1, up_to).otherwise(-up_to)).alias("events"), *carried
    )
