"""Stored copies of the fact and bridges that lookups by several keys can read in part.

The fact is ordered along a space-filling curve over date, provider and
patient: rows that are close in all three lie in the same file, so each file
spans a short range of every one of them. A small table lists these ranges,
and a lookup by any of the three opens only the files that can hold its rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURVE_BITS = 6
"""Each column is cut into 2**6 parts of about equal size, which make the steps of the curve."""

LAYOUTS = {
    "fact_encounter": ("date_key", "provider_key", "patient_key"),
    "bridge_encounter_diagnosis": ("diagnosis_key",),
    "bridge_encounter_procedure": ("procedure_key",),
}


class ClusteredTable:
    """A stored table with the lowest and highest value of its lookup columns in each file."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.path, self.columns = spark, path, tuple(columns)

    def store(self, rows: DataFrame, files: int | None = None) -> None:
        """Write ``rows`` in curve order, to ``files`` files or as many as their size asks for."""
        placed = rows.withColumn("_position", _curve_position(rows, self.columns))
        # The encounter key splits rows that agree in all lookup columns.
        dealt = placed.repartitionByRange(*([files] if files else []), "_position", "encounter_key")
        dealt.sortWithinPartitions("_position", *self.columns, "encounter_key").drop("_position").write.parquet(f"{self.path}/rows")
        ends = [end(c).alias(f"{end.__name__}_{c}") for c in self.columns for end in (F.min, F.max)]
        stored = self.all().select(*self.columns, "_metadata.file_path")
        stored.groupBy("file_path").agg(*ends).coalesce(1).write.parquet(f"{self.path}/ranges")

    def all(self) -> DataFrame:
        """Every stored row."""
        return self.spark.read.parquet(f"{self.path}/rows")

    def where(self, **wanted: Collection[int] | range) -> DataFrame:
        """Rows whose columns have one of the wanted values, from the files that can hold them.

        A ``range`` stands for all its numbers; other collections are short
        lists of keys.
        """
        files, rows = F.lit(True), F.lit(True)
        for column, values in wanted.items():
            low, high, value = F.col(f"min_{column}"), F.col(f"max_{column}"), F.col(column)
            if isinstance(values, range):
                files &= (low < values.stop) & (high >= values.start)
                rows &= (value >= values.start) & (value < values.stop)
            else:
                keys = F.array(*map(F.lit, values)).cast("array<long>")
                files &= F.exists(keys, lambda key: key.between(low, high))
                rows &= value.isin(list(values))
        ranges = self.spark.read.parquet(f"{self.path}/ranges")
        found = [r.file_path for r in ranges.where(files).select("file_path").collect()]
        stored = self.all()
        return (self.spark.read.schema(stored.schema).parquet(*found) if found else stored.limit(0)).where(rows)


def _curve_position(rows: DataFrame, columns: Sequence[str]) -> Column:
    """The position of a row on the curve: the bits of its columns' parts in turn, highest first."""
    parts = 1 << CURVE_BITS
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.agg(*(F.percentile_approx(c, shares).alias(c) for c in columns)).first()
    position = F.lit(0)
    for place, column in enumerate(reversed(columns)):
        part = _cuts_below(cuts[column] or [0], F.col(column))
        for bit in range(CURVE_BITS):
            position += F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(columns) + place)
    return position


def _cuts_below(cuts: list[int], value: Column) -> Column:
    """How many different cuts are lower than the value."""
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < value))


def clustered_layout(
    spark: SparkSession, wh: dict[str, DataFrame], path: str, files: int | None = None
) -> dict[str, ClusteredTable]:
    """Store the fact clustered by date, provider and patient, and each bridge by its dimension key.

    ``wh`` may hold only some of the three tables; the others get no copy.
    """
    stored = {name: ClusteredTable(spark, f"{path}/{name}", LAYOUTS[name]) for name in LAYOUTS if name in wh}
    for name, table in stored.items():
        table.store(wh[name], files)
    return stored
