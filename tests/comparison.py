"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "specialties",
    "departments",
    "diagnosis_codes",
    "procedure_codes",
    "patients",
    "providers",
    "encounters",
    "encounter_diagnoses",
    "encounter_procedures",
    "billing",
    "provider_snapshots",
    "encounter_changes",
    "late_bills",
    "clinic_encounters",
)


def duckdb_rows(sql: str, directory: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in RAW_TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{directory}/{name}.parquet')"
            )
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.quantize(decimal.Decimal("0.01"))) if value == value else "nan")
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else round(value, 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return ("val", value)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, directory: str) -> str | None:
    """None when the Spark result equals the statement's result as a multiset of rows."""
    cols, expected = duckdb_rows(sql, directory)
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} != {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return None
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return (
        f"rows differ: spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"missing {missing}; unexpected {extra}"
    )
