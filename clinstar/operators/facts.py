"""The encounter fact and the diagnosis and procedure bridges.

The fact holds one row per loadable encounter with three measures that are
aggregated per encounter *before* any join: billed total, distinct diagnosis
count and distinct procedure count. Aggregating the child tables first keeps
each bill counted once and keeps the join one-to-one on ``encounter_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.copies import gathered
from clinstar.functions.dates import date_key
from clinstar.functions.ranking import with_positions
from clinstar.functions.workspace import new_path

FACT_COLUMNS = (
    "encounter_key",
    "encounter_id",
    "patient_key",
    "provider_key",
    "encounter_type_key",
    "date_key",
    "total_allowed_amount",
    "diagnosis_count",
    "procedure_count",
)

UNKNOWN_KEY = -1


def distinct_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters with repeated identical rows once, spread by encounter over all shuffle partitions.

    Copies are combined before the shuffle, so those of a hot encounter_id do
    not all land in one task.
    """
    return gathered(encounters, "encounter_id").distinct()


def link_counts(links: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Per encounter: distinct non-NULL ids (``{prefix}_distinct``) and link rows (``{prefix}_rows``).

    The links are shuffled once, by encounter. Copies are combined before that,
    so an encounter with very many links sends few rows for each different id.
    """
    rows = gathered(links.select("encounter_id", id_col), "encounter_id", "_copies")
    per_value = rows.groupBy("encounter_id", id_col).agg(F.sum("_copies").alias("_link_rows"))
    return per_value.groupBy("encounter_id").agg(
        F.count(id_col).alias(f"{prefix}_distinct"),
        F.sum("_link_rows").alias(f"{prefix}_rows"),
    )


def encounter_measures(
    billing: DataFrame, encounter_diagnoses: DataFrame, encounter_procedures: DataFrame
) -> DataFrame:
    """One row for each encounter with bills or links: its billed total and link counts.

    ``billed`` is the sum of non-NULL amounts, NULL when there are none; for the
    links see :func:`link_counts`, NULL when there are none. All three are spread
    by encounter alike, so bringing them together costs no join.
    """
    bills = billing.groupBy("encounter_id").agg(F.sum("allowed_amount").alias("billed"))
    dx = link_counts(encounter_diagnoses, "diagnosis_id", "dx")
    px = link_counts(encounter_procedures, "procedure_id", "px")
    parts = bills.unionByName(dx, allowMissingColumns=True).unionByName(px, allowMissingColumns=True)
    measures = [c for c in parts.columns if c != "encounter_id"]
    return parts.groupBy("encounter_id").agg(*(F.max(c).alias(c) for c in measures))


def _with_measures(
    encounters: DataFrame,
    billing: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
) -> DataFrame:
    """Distinct encounters with their measures, spread over all shuffle partitions.

    A task here brings four tables together. With a fixed number of partitions
    Spark does not put many of them into one task, which would need more memory
    than it gets and spill.
    """
    measures = encounter_measures(billing, encounter_diagnoses, encounter_procedures)
    return distinct_encounters(encounters).join(measures, "encounter_id", "left")


def _lookup_keys(
    rows: DataFrame,
    dim_patient: DataFrame,
    provider_keys: DataFrame,
    dim_encounter_type: DataFrame,
    unknown_members: bool,
) -> DataFrame:
    how = "left" if unknown_members else "inner"
    # The unknown member stands for no type; a type may itself be named like it.
    types = dim_encounter_type.where(F.col("encounter_type_key") != UNKNOWN_KEY).select(
        F.col("encounter_type_name").alias("encounter_type"), "encounter_type_key"
    )
    # Point-in-time provider versions arrive already matched per encounter.
    provider_on = "encounter_id" if "encounter_id" in provider_keys.columns else "provider_id"
    out = (
        rows.join(dim_patient.select("patient_id", "patient_key"), "patient_id", how)
        .join(provider_keys, provider_on, how)
        .join(types, "encounter_type", how)
    )
    if unknown_members:
        for key in ("patient_key", "provider_key", "encounter_type_key"):
            out = out.withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY).cast("bigint")))
    return out


def _fact_columns(rows: DataFrame, total: Column) -> DataFrame:
    return rows.select(
        "encounter_id",
        "patient_key",
        "provider_key",
        "encounter_type_key",
        date_key(F.col("encounter_date")).alias("date_key"),
        total.alias("total_allowed_amount"),
        F.coalesce(F.col("dx_distinct"), F.lit(0)).cast("int").alias("diagnosis_count"),
        F.coalesce(F.col("px_distinct"), F.lit(0)).cast("int").alias("procedure_count"),
    )


def true_total() -> Column:
    """Each bill once; NULL amounts ignored; 0.00 with no amount.

    A total too large for decimal(12,2) becomes NULL, which no other total is,
    so the type-bound check reports it and blocks publishing.
    """
    return F.coalesce(F.col("billed"), F.lit(0).cast("decimal(22,2)")).try_cast("decimal(12,2)")


def inflated_total() -> Column:
    """The billed total multiplied by the diagnosis and procedure link rows (at least one each)."""
    billed = F.coalesce(F.col("billed"), F.lit(0).cast("decimal(22,2)"))
    dx_rows = F.greatest(F.coalesce(F.col("dx_rows"), F.lit(0)), F.lit(1))
    px_rows = F.greatest(F.coalesce(F.col("px_rows"), F.lit(0)), F.lit(1))
    return (billed * dx_rows * px_rows).cast("decimal(22,2)")


def build_fact(
    encounters: DataFrame,
    dim_patient: DataFrame,
    provider_keys: DataFrame,
    dim_encounter_type: DataFrame,
    billing: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    total: Column | None = None,
    unknown_members: bool = False,
    key_start: int = 1,
) -> DataFrame:
    """Fact rows for ``encounters`` with dense encounter keys from ``key_start``.

    ``provider_keys`` maps ``provider_id`` (or, for point-in-time loads,
    ``encounter_id``) to ``provider_key``. With ``unknown_members`` failed
    lookups give key -1 instead of dropping the encounter.

    The joined rows are stored before they are numbered: finding the ranges of
    their ids would otherwise run all the joins a second time.
    """
    measured = _with_measures(encounters, billing, encounter_diagnoses, encounter_procedures)
    keyed = _lookup_keys(measured, dim_patient, provider_keys, dim_encounter_type, unknown_members)
    rows_path = new_path(encounters.sparkSession, "fact-rows")
    _fact_columns(keyed, true_total() if total is None else total).write.parquet(rows_path)
    rows = encounters.sparkSession.read.parquet(rows_path)
    numbered = with_positions(rows, ["encounter_id"], "encounter_key", start=key_start)
    return numbered.select(*FACT_COLUMNS)


def current_provider_keys(dim_provider: DataFrame) -> DataFrame:
    """provider_id to provider_key over the current versions."""
    return dim_provider.where(F.col("is_current")).select("provider_id", "provider_key")


def fact_encounter(src: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per encounter whose patient, provider and type resolve to dimension rows."""
    return build_fact(
        src["encounters"],
        dims["dim_patient"],
        current_provider_keys(dims["dim_provider"]),
        dims["dim_encounter_type"],
        src["billing"],
        src["encounter_diagnoses"],
        src["encounter_procedures"],
    )


def fact_encounter_as_written(src: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with the billed total inflated by the diagnosis and procedure link rows.

    This is what summing bills after joining them to both link tables
    produces; it is kept only to compare with the corrected fact.
    """
    return build_fact(
        src["encounters"],
        dims["dim_patient"],
        current_provider_keys(dims["dim_provider"]),
        dims["dim_encounter_type"],
        src["billing"],
        src["encounter_diagnoses"],
        src["encounter_procedures"],
        total=inflated_total(),
    )


def late_dimension_unknown_key(
    src: dict[str, DataFrame], dims: dict[str, DataFrame]
) -> DataFrame:
    """Every distinct encounter in the fact; failed lookups point at the unknown member -1."""
    return build_fact(
        src["encounters"],
        dims["dim_patient"],
        current_provider_keys(dims["dim_provider"]),
        dims["dim_encounter_type"],
        src["billing"],
        src["encounter_diagnoses"],
        src["encounter_procedures"],
        unknown_members=True,
    )


def unknown_members(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The 'Unknown' row under key -1 of dim_patient, dim_provider and dim_encounter_type."""
    spark = dims["dim_patient"].sparkSession
    rows = {
        "dim_patient": (UNKNOWN_KEY, None, "Unknown", "Unknown", None, "Unknown"),
        "dim_provider": (UNKNOWN_KEY, None, "Unknown", None, None, None, None, True),
        "dim_encounter_type": (UNKNOWN_KEY, "Unknown"),
    }
    return {name: spark.createDataFrame([row], dims[name].schema) for name, row in rows.items()}


def with_unknown_members(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with their unknown members added."""
    return {**dims, **{name: dims[name].unionByName(row) for name, row in unknown_members(dims).items()}}


def _bridge(
    links: DataFrame,
    id_col: str,
    fact: DataFrame,
    dim: DataFrame,
    key_col: str,
) -> DataFrame:
    # Removing repeated links first makes the joins one-to-one: one fact row
    # per encounter_id and one dimension row per id, so no distinct is needed
    # after them.
    loadable = links.where(F.col(id_col).isNotNull()).select("encounter_id", id_col)
    distinct_links = gathered(loadable, "encounter_id").distinct()
    return (
        distinct_links.join(fact.select("encounter_id", "encounter_key"), "encounter_id")
        .join(dim.select(id_col, key_col), id_col)
        .select("encounter_key", key_col)
    )


def bridge_encounter_diagnosis(
    encounter_diagnoses: DataFrame, fact: DataFrame, dim_diagnosis: DataFrame
) -> DataFrame:
    """Distinct (encounter_key, diagnosis_key) over links whose encounter and diagnosis loaded."""
    return _bridge(encounter_diagnoses, "diagnosis_id", fact, dim_diagnosis, "diagnosis_key")


def bridge_encounter_procedure(
    encounter_procedures: DataFrame, fact: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """Distinct (encounter_key, procedure_key) over links whose encounter and procedure loaded."""
    return _bridge(encounter_procedures, "procedure_id", fact, dim_procedure, "procedure_key")
