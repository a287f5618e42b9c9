"""One night's deliveries taken into the published warehouse, without rebuilding it.

Everything delivered is first stored by encounter. The update then finds the
encounters whose facts may differ now, builds only these again from all that
was ever delivered about them, and publishes the changed tables together as the
next build. Nothing depends on what a stopped run did: it is simply run again
with the same deliveries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.operators import facts as fact_ops
from clinstar.operators.history import apply_snapshots, cdc_apply, scd2_point_in_time
from clinstar.operators.operations import bills_after_load
from clinstar.plans.encounter_ranges import EncounterRanges, store_children
from clinstar.plans.loading import extend_dimension, pair_counts_by_year
from clinstar.plans.published_updates import BRIDGES, in_key_order, stored
from clinstar.plans.warehouse import publish_tables, published_build, read_star
from clinstar.sources.schemas import SOURCE_SCHEMAS, ddl

PAIR_COUNTS = "pair_counts"
"""Table of diagnosis and procedure pairs per year that is stored with each updated build."""


def store_deliveries(spark: SparkSession, src: dict[str, DataFrame], path: str) -> dict[str, EncounterRanges]:
    """The encounters, bills and links of a first load stored by encounter, and an empty change feed."""
    deliveries = {n: t for n, t in store_children(spark, src, path).items() if isinstance(t, EncounterRanges)}
    for name in ("encounters", "encounter_changes"):
        deliveries[name] = EncounterRanges(spark, f"{path}/{name}", ddl(SOURCE_SCHEMAS[name]))
    deliveries["encounters"].add(src["encounters"])
    return deliveries


def _take_in(deliveries: dict[str, EncounterRanges], changes: DataFrame, late_bills: DataFrame) -> None:
    """Store the changes and bills that no earlier delivery held."""
    feed, bills = deliveries["encounter_changes"], deliveries["billing"]
    new_changes = changes.distinct().join(feed.of(changes.select("encounter_id").distinct()).select("change_seq"), "change_seq", "left_anti")
    feed.add(stored(new_changes.select(*changes.columns), "new-changes"))
    late = late_bills.select(*(name for name, _ in SOURCE_SCHEMAS["billing"]))
    bills.add(stored(bills_after_load(bills.all(), late).select(*late.columns), "new-bills"))


def _encounters_of_new_providers(
    deliveries: dict[str, EncounterRanges], before: DataFrame, providers: DataFrame
) -> DataFrame | None:
    """Encounters that ever named a provider without any version before; None if there is no such provider."""
    new = stored(providers.select("provider_id").distinct().join(before, "provider_id", "left_anti"), "new-providers")
    if new.isEmpty():
        return None
    named = [deliveries[n].all().select("encounter_id", "provider_id") for n in ("encounters", "encounter_changes")]
    return named[0].unionByName(named[1]).join(new, "provider_id", "left_semi").select("encounter_id")


def _outdated_facts(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters whose fact names a provider version that ended on or before their date."""
    ended = providers.where("end_date is not null").select("provider_key", "end_date")
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return fact.join(ended, "provider_key").where(day >= F.col("end_date")).select("encounter_id")


def read_pair_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The pair counts stored with the build published under ``root``; None if it has none."""
    try:
        return spark.read.parquet(f"{published_build(spark, root)}/{PAIR_COUNTS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def updated_pair_counts(counts: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``counts`` without the pairs of the facts in ``before`` and with those of the facts in ``after``.

    Both hold the changed facts and their bridge rows only, so the other
    encounters are not read.
    """
    removed = pair_counts_by_year(before).withColumn("frequency", -F.col("frequency"))
    parts = counts.unionByName(removed).unionByName(pair_counts_by_year(after))
    return parts.groupBy("year", "icd10_code", "cpt_code").agg(F.sum("frequency").alias("frequency")).where("frequency <> 0")


def update_warehouse(
    spark: SparkSession,
    root: str,
    deliveries: dict[str, EncounterRanges],
    changes: DataFrame,
    late_bills: DataFrame,
    snapshots: DataFrame,
    allow_violations: bool = False,
) -> dict[str, DataFrame]:
    """Take encounter changes, late bills and provider snapshots into the build published under ``root``.

    ``deliveries`` is what ``store_deliveries`` gave for the first load and
    takes in the new rows. Any of the three may be empty. Of the changes of an
    encounter the one with the highest sequence number counts, whenever it
    came; of bills with one id the first one delivered. Snapshots are expected
    in order of date; older ones are ignored. The facts of the published build
    name the provider version valid on their date, as ``refresh_provider_history``
    leaves them.

    Facts of encounters that stay keep their keys, new ones get keys above the
    highest, and facts of encounters that are gone or can no longer be loaded
    disappear with their bridge rows. Returns the new build's tables. If the
    validation report forbids publishing, the previous build stays current.
    """
    build = published_build(spark, root)
    if build is None:
        raise FileNotFoundError(f"no build has been published under {root}")
    wh = read_star(spark, build)
    _take_in(deliveries, changes, late_bills)
    providers = stored(apply_snapshots(wh["dim_provider"], snapshots, wh["dim_specialty"], wh["dim_department"]), "providers")

    ids = changes.select("encounter_id").unionByName(late_bills.select("encounter_id"))
    ids = ids.unionByName(_outdated_facts(wh["fact_encounter"], providers))
    found = _encounters_of_new_providers(deliveries, wh["dim_provider"].select("provider_id"), providers)
    ids = stored((ids.unionByName(found) if found else ids).distinct(), "changed-ids")

    encounters = stored(cdc_apply(deliveries["encounters"].of(ids), deliveries["encounter_changes"].of(ids)), "changed-encounters")
    names = encounters.select(F.col("encounter_type").alias("encounter_type_name")).where("encounter_type_name is not null").distinct()
    types = wh["dim_encounter_type"]
    types = stored(types.unionByName(extend_dimension(types, names, ["encounter_type_name"], "encounter_type_key")), "encounter-types")

    old = stored(wh["fact_encounter"].join(ids, "encounter_id", "left_semi"), "facts-before")
    new = fact_ops.build_fact(
        encounters,
        wh["dim_patient"],
        scd2_point_in_time(encounters, providers).select("encounter_id", "provider_key"),
        types,
        *(deliveries[n].of(ids) for n in ("billing", "encounter_diagnoses", "encounter_procedures")),
        key_start=(wh["fact_encounter"].agg(F.max("encounter_key")).first()[0] or 0) + 1,
    )
    kept_keys = old.select("encounter_id", F.col("encounter_key").alias("_kept"))
    new = new.join(kept_keys, "encounter_id", "left").withColumn("encounter_key", F.coalesce("_kept", "encounter_key"))
    new = stored(new.select(*fact_ops.FACT_COLUMNS), "facts-after")

    tables = {**wh, "dim_provider": providers, "dim_encounter_type": types}
    tables["fact_encounter"] = in_key_order(wh["fact_encounter"].join(ids, "encounter_id", "left_anti").unionByName(new))
    before, after = {**wh, "fact_encounter": old}, {**wh, "fact_encounter": new}
    for name, (links, dim, bridge_rows) in BRIDGES.items():
        before[name] = wh[name].join(old, "encounter_key", "left_semi")
        after[name] = stored(bridge_rows(deliveries[links].of(new), new, wh[dim]), f"{name}-after")
        tables[name] = wh[name].join(old, "encounter_key", "left_anti").unionByName(after[name])
    counts = read_pair_counts(spark, root)
    counts = updated_pair_counts(pair_counts_by_year(wh) if counts is None else counts, before, after)
    return publish_tables(spark, root, tables, allow_violations, {PAIR_COUNTS: counts})[1]
