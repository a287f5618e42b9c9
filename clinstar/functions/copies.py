"""Bringing rows together by one column without sorting or hashing a whole task's rows first.

Spark's own aggregates keep every different row of a task in memory before the
shuffle. Where nearly all rows differ that saves nothing, and a large file does
not fit into the memory of a task and spills. Here copies are combined in blocks
of a fixed number of rows, so the memory of a task does not grow with the table,
and a row with very many copies still reaches the shuffle only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_ROWS = 400_000


def dealt(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` spread by ``by`` over all shuffle partitions.

    With a fixed number of partitions Spark does not merge many of them into one
    task, where several joins in a row would need more memory than it gets.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)


def gathered(rows: DataFrame, by: str, copies: str | None = None) -> DataFrame:
    """``rows`` spread as by :func:`dealt`, most copies of a row combined before.

    Copies from different blocks remain, so callers still group the rows; that
    needs no further shuffle if ``by`` is among the grouping columns. ``copies``
    names a column for the number of rows that each one stands for.
    """
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    if copies:
        fields.append(f"`{copies}` bigint")
    return dealt(rows.mapInArrow(_combine(rows.columns, copies, BLOCK_ROWS), ", ".join(fields)), by)


def _combine(columns: list[str], copies: str | None, block_rows: int):
    """A task function that combines equal rows of each block.

    It carries all it needs, so the executors need not have this package.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        def combined(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = pa.Table.from_batches(block).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            found = [groups[name] for name in columns] + ([groups["count_all"]] if copies else [])
            names = columns + ([copies] if copies else [])
            yield from pa.table(found, names=names).to_batches(max_chunksize=50_000)

        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += batch.num_rows
            if size >= block_rows:
                yield from combined(block)
                block, size = [], 0
        if size:
            yield from combined(block)

    return combine
