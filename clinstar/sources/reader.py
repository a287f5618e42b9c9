"""Typed reads of the raw source tables.

Every table is read with its declared schema. A file whose columns are
missing or of another type makes the read fail instead of being coerced.
Spark takes a table's schema from one of its files, so the footers of all
others are read as well: inside tasks, in one job however many files there are,
and once per file and session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.sources.schemas import LATER_SCHEMAS, SOURCE_SCHEMAS

_DECLARED = {**SOURCE_SCHEMAS, **LATER_SCHEMAS}
_CHECKED_FILES: dict[str, set[str]] = {}


class SourceSchemaError(ValueError):
    """A source file does not carry the declared columns and types."""


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one source table from ``directory/name.parquet`` under its declared schema."""
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    _check_schema(name, df)
    files = df.inputFiles()
    checked = _CHECKED_FILES.setdefault(spark.sparkContext.applicationId, set())
    new = sorted(set(files) - checked)
    if len(files) > 1 and new:
        _check_files(spark, path, name, new)
        checked.update(new)
    return df.select([F.col(column) for column, _ in _DECLARED[name]])


def _check_files(spark: SparkSession, path: str, name: str, files: list[str]) -> None:
    """Raise unless every file has the declared columns and types.

    Tasks read the footers with Arrow. Where Arrow cannot open the storage
    that Spark reads, Spark merges the schemas of all files instead; that finds
    columns of another type, but not one that only some files lack.
    """
    if _arrow_opens(files[0]):
        listed = spark.createDataFrame([(f,) for f in files], "file string")
        tasks = min(len(files), spark.sparkContext.defaultParallelism * 4)
        faults = listed.repartition(tasks).mapInArrow(_footer_faults(dict(_DECLARED[name])), "fault string")
        if fault := faults.agg(F.min("fault")).first()[0]:
            raise SourceSchemaError(f"{name}: {fault}")
        return
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except PySparkException as error:
        raise SourceSchemaError(f"{name}: the files have different types") from error
    _check_schema(name, merged)


def _arrow_opens(file: str) -> bool:
    try:
        source, path = fs.FileSystem.from_uri(file)
        return source.get_file_info(path).type == fs.FileType.File
    except (pa.ArrowException, OSError):
        return False


def _footer_faults(declared: dict[str, str]):
    """A task function from file names to what is wrong with their columns.

    It carries all it needs, so the executors need Arrow but not this package.
    """

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyarrow import fs, parquet, types

        def spark_type(kind: pa.DataType) -> str:
            if types.is_timestamp(kind):
                return "timestamp" if kind.tz else "timestamp_ntz"
            if types.is_decimal(kind):
                return f"decimal({kind.precision},{kind.scale})"
            names = {"int64": "bigint", "int32": "int", "large_string": "string", "date32[day]": "date", "bool": "boolean"}
            return names.get(str(kind), str(kind))

        for batch in batches:
            found = []
            for file in batch["file"].to_pylist():
                source, path = fs.FileSystem.from_uri(file)
                schema = parquet.read_schema(path, filesystem=source)
                present = {field.name: spark_type(field.type) for field in schema}
                for column, kind in declared.items():
                    if present.get(column) != kind:
                        found.append(f"column {column} is {present.get(column, 'missing')} in {file}, declared {kind}")
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["fault"])

    return faults


def _check_schema(name: str, df: DataFrame) -> None:
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for column, type_ in _DECLARED[name]:
        if column not in found:
            raise SourceSchemaError(f"{name}: column {column} is missing")
        if found[column] != type_:
            raise SourceSchemaError(
                f"{name}: column {column} is {found[column]}, declared {type_}"
            )


def read_sources(
    spark: SparkSession, directory: str, names: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """Read several source tables (all twelve by default) as a name-to-DataFrame map."""
    return {n: read_table(spark, directory, n) for n in (names or tuple(SOURCE_SCHEMAS))}


def source_extract(spark: SparkSession, directory: str) -> DataFrame:
    """Read all twelve source tables and report rows read and NULL first columns.

    One row per table: ``table_name``, ``row_count`` (stored rows, repeats
    included) and ``null_first`` (rows whose first declared column is NULL).
    Each table is scanned once; the twelve one-row aggregates are unioned.
    """
    parts = []
    for name, df in read_sources(spark, directory).items():
        first = SOURCE_SCHEMAS[name][0][0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(first).isNull()).alias("null_first"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("null_first").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
