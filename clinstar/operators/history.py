"""Type-2 provider history and change-feed application.

Provider history: a snapshot row changes a provider only when its resolved
(specialty_key, department_key) differs from the provider's current version,
NULL equal to NULL. A change closes the current version on the snapshot date
and opens a new one. Because a provider appears at most once per snapshot
date, a provider's snapshot rows form a group bounded by the number of
snapshot dates, so a window per provider is safe. Several snapshot dates are
applied in one pass: a row opens a version exactly when its attributes differ
from those of the provider's previous row (or of the current version).

Change feed: for every key only the change with the highest sequence number
counts; it is found with a ``max_by`` aggregate, which combines map-side, so
a key changed very often is not gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.functions.ranking import with_positions
from clinstar.operators.dimensions import provider_full_name, resolve_provider_keys

PROVIDER_COLUMNS = (
    "provider_key",
    "provider_id",
    "full_name",
    "specialty_key",
    "department_key",
    "effective_date",
    "end_date",
    "is_current",
)

ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "provider_id",
    "encounter_type",
    "encounter_date",
    "discharge_date",
)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def resolved_snapshots(
    snapshots: DataFrame, dim_specialty: DataFrame, dim_department: DataFrame
) -> DataFrame:
    """Snapshot rows once each, with specialty and department keys; unresolved rows drop out."""
    rows = snapshots.distinct()
    return resolve_provider_keys(rows, dim_specialty, dim_department).select(
        "provider_id",
        provider_full_name().alias("full_name"),
        "specialty_key",
        "department_key",
        "snapshot_date",
    )


def apply_snapshots(
    dim_provider: DataFrame,
    snapshots: DataFrame,
    dim_specialty: DataFrame,
    dim_department: DataFrame,
) -> DataFrame:
    """Apply snapshot rows of one or more dates, in date order, to the provider dimension.

    Snapshot rows dated on or before a provider's current version are
    already reflected in it and are skipped, so applying the same snapshots
    again changes nothing. New versions get keys above the highest existing
    key, in (snapshot date, provider_id) order.
    """
    current = dim_provider.where(F.col("is_current")).select(
        "provider_id",
        F.col("specialty_key").alias("_cur_spec"),
        F.col("department_key").alias("_cur_dept"),
        F.col("effective_date").alias("_cur_from"),
    )
    pending = (
        resolved_snapshots(snapshots, dim_specialty, dim_department)
        .join(current, "provider_id", "left")
        .where(F.col("_cur_from").isNull() | (F.col("snapshot_date") > F.col("_cur_from")))
    )
    by_provider = Window.partitionBy("provider_id").orderBy("snapshot_date")
    prev_spec = F.lag("specialty_key").over(by_provider)
    prev_dept = F.lag("department_key").over(by_provider)
    first = F.row_number().over(by_provider) == 1
    flagged = pending.select(
        "*",
        F.when(first, F.col("_cur_spec")).otherwise(prev_spec).alias("_prev_spec"),
        F.when(first, F.col("_cur_dept")).otherwise(prev_dept).alias("_prev_dept"),
        (first & F.col("_cur_from").isNull()).alias("_no_version"),
    )
    changes = flagged.where(
        F.col("_no_version")
        | ~(_same("specialty_key", "_prev_spec") & _same("department_key", "_prev_dept"))
    )
    next_start = F.lead("snapshot_date").over(Window.partitionBy("provider_id").orderBy("snapshot_date"))
    opened = changes.select(
        "provider_id",
        "full_name",
        "specialty_key",
        "department_key",
        F.col("snapshot_date").alias("effective_date"),
        next_start.alias("end_date"),
    ).withColumn("is_current", F.col("end_date").isNull())

    first_change = changes.groupBy("provider_id").agg(F.min("snapshot_date").alias("_closed_on"))
    existing = dim_provider.join(first_change, "provider_id", "left")
    closing = F.col("is_current") & F.col("_closed_on").isNotNull()
    kept = existing.select(
        "provider_key",
        "provider_id",
        "full_name",
        "specialty_key",
        "department_key",
        "effective_date",
        F.when(closing, F.col("_closed_on")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    top = dim_provider.agg(F.max("provider_key")).first()[0] or 0
    keyed = with_positions(opened, ["effective_date", "provider_id"], "provider_key", start=top + 1)
    return kept.unionByName(keyed.select(*PROVIDER_COLUMNS))


def scd2_apply(
    dim_provider: DataFrame,
    provider_snapshots: DataFrame,
    dim_specialty: DataFrame,
    dim_department: DataFrame,
) -> DataFrame:
    """Apply the latest snapshot date of ``provider_snapshots`` to the provider dimension."""
    latest = provider_snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    snapshot = provider_snapshots.join(latest, "snapshot_date", "left_semi")
    return apply_snapshots(dim_provider, snapshot, dim_specialty, dim_department)


def provider_versions_on_date(
    rows: DataFrame, history: DataFrame, date_col: str = "encounter_date"
) -> DataFrame:
    """Match each row to the version of its provider valid on the row's date (time ignored).

    Valid means ``effective_date <= date < end_date``, a NULL end being open.
    Versions do not overlap, so at most one matches. The versions of a provider
    travel as one list, which grows with the number of snapshot dates and not
    with the data: each row meets one row of the history and never several.
    """
    keys = ("provider_key", "specialty_key", "department_key")
    versions = history.groupBy("provider_id").agg(
        F.collect_list(F.struct("effective_date", "end_date", *keys)).alias("_versions")
    )
    day = F.to_date(F.col(date_col))

    def valid(version: Column) -> Column:
        ends = version["end_date"]
        return (version["effective_date"] <= day) & (ends.isNull() | (day < ends))

    matched = rows.join(versions, "provider_id").withColumn("_version", F.get(F.filter("_versions", valid), F.lit(0)))
    return matched.where("_version is not null").select(*rows.columns, *(F.col(f"_version.{key}") for key in keys))


def scd2_point_in_time(encounters: DataFrame, history: DataFrame) -> DataFrame:
    """encounter_id with the provider, specialty and department keys valid on its date."""
    # Copies of an encounter are whole-row equal: project first so the scan
    # reads three columns.
    enc = (
        encounters.select("encounter_id", "provider_id", "encounter_date")
        .distinct()
        .where(F.col("provider_id").isNotNull())
    )
    return provider_versions_on_date(enc, history).select(
        "encounter_id", "provider_key", "specialty_key", "department_key"
    )


def latest_changes(changes: DataFrame, key: str = "encounter_id", seq: str = "change_seq") -> DataFrame:
    """The change with the highest sequence number per key, repeated rows counted once."""
    payload = [c for c in changes.columns if c != key]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(seq)).alias("_last")
    )
    return latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in payload])


def cdc_apply(encounters: DataFrame, encounter_changes: DataFrame) -> DataFrame:
    """Encounters after applying inserts, updates and deletes; the last change per id wins."""
    start = encounters.distinct()
    last = latest_changes(encounter_changes)
    upserts = last.where(F.col("op").isin("I", "U")).select(*ENCOUNTER_COLUMNS)
    untouched = start.join(last.select("encounter_id"), "encounter_id", "left_anti")
    return untouched.select(*ENCOUNTER_COLUMNS).unionByName(upserts)
