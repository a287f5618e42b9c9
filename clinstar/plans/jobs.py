"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Jobs over the star share one published build per session and input folder:
the first job that needs the warehouse runs :func:`full_refresh` into the
session's shared folder, and later jobs read the stored tables back instead
of rebuilding them.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.workspace import folders_for, new_path
from clinstar.operators import analytics, expected_revenue, mart, operations, patient_groups, quality, readmission_risk as risk
from clinstar.operators import dimensions as dims_ops
from clinstar.operators import facts as fact_ops
from clinstar.operators.research_extract import research_extract as research_rows
from clinstar.plans import cohorts
from clinstar.plans.clustering import ClusteredTable
from clinstar.plans.clustering import clustered_layout as clustered_layout_of
from clinstar.plans.persons import refresh_by_person
from clinstar.plans.warehouse import (
    column_profile,
    create_warehouse,
    full_refresh,
    gated_refresh,
    load_typed,
    read_published,
    read_star,
    read_star_sources,
    table_row_counts,
)
from clinstar.settings import DEFAULT_SETTINGS
from clinstar.sources.reader import read_sources, read_table, source_extract as _source_extract

# The test patient referred to by encounters everywhere, and the most
# frequent diagnosis; the lookup reports are run for these two ids.
TEST_PATIENT_ID = 990000000001
FREQUENT_DIAGNOSIS_ID = 10007
# The diagnosis whose patients are followed up.
COHORT_DIAGNOSIS_ID = 10700
# The group attending provider and the year of the caseload report.
ATTENDING_PROVIDER_ID = 1999000001
CASELOAD_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
# The readmission risk is learned from stays discharged before the first date,
# whose outcome was known by the second; stays from the second on are scored.
RISK_LEARNED_BEFORE, RISK_SCORED_FROM = dt.datetime(2022, 12, 1), dt.datetime(2023, 1, 1)
# Expected amounts are learned from the encounters before this day and estimated from it on.
AMOUNTS_EXPECTED_FROM = 20240101
# Session setting with the secret behind the patient codes of research extracts.
SECRET_SETTING = "spark.clinstar.research.secret"

_BUILDS: dict[tuple[str, str], str] = {}
_CLUSTERED: dict[tuple[str, str], ClusteredTable] = {}


def star(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The warehouse over ``sf_dir``, built and published once per session."""
    key = (spark.sparkContext.applicationId, sf_dir)
    if key not in _BUILDS:
        root = new_path(spark, "warehouse")
        # The raw tables are known to be dirty (orphan ids, dates outside the
        # calendar, NULL name parts); the build is published with its report.
        build, _, _ = full_refresh(
            spark, read_star_sources(spark, sf_dir), root, allow_violations=True
        )
        _BUILDS[key] = build
    return read_star(spark, _BUILDS[key])


def sources(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, sf_dir)


# --- sources and dimensions ---------------------------------------------------


def source_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _source_extract(spark, sf_dir)


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_date(spark)


def dim_specialty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_specialty(read_table(spark, sf_dir, "specialties"))


def dim_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_department(read_table(spark, sf_dir, "departments"))


def dim_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_patient(read_table(spark, sf_dir, "patients"))


def dim_provider(spark: SparkSession, sf_dir: str) -> DataFrame:
    providers = read_table(spark, sf_dir, "providers")
    return dims_ops.dim_provider(providers, dim_specialty(spark, sf_dir), dim_department(spark, sf_dir))


def dim_encounter_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_encounter_type(read_table(spark, sf_dir, "encounters"))


def dim_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_diagnosis(read_table(spark, sf_dir, "diagnosis_codes"))


def dim_procedure(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dims_ops.dim_procedure(read_table(spark, sf_dir, "procedure_codes"))


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense encounter keys over every distinct encounter_id."""
    from clinstar.functions.ranking import with_positions

    ids = read_sources(spark, sf_dir, ("encounters",))["encounters"].select("encounter_id").distinct()
    return with_positions(ids, ["encounter_id"], "encounter_key").select(
        "encounter_id", "encounter_key"
    )


# --- fact and bridges -----------------------------------------------------------


def fact_encounter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star(spark, sf_dir)["fact_encounter"]


def bridge_encounter_diagnosis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star(spark, sf_dir)["bridge_encounter_diagnosis"]


def bridge_encounter_procedure(spark: SparkSession, sf_dir: str) -> DataFrame:
    return star(spark, sf_dir)["bridge_encounter_procedure"]


def fact_encounter_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fact_ops.fact_encounter_as_written(read_star_sources(spark, sf_dir), star(spark, sf_dir))


def late_dimension_unknown_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = fact_ops.with_unknown_members(star(spark, sf_dir))
    return fact_ops.late_dimension_unknown_key(read_star_sources(spark, sf_dir), wh)


def full_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and publish the star into a fresh folder; report each table's rows."""
    root = new_path(spark, "warehouse")
    _, wh, _ = full_refresh(spark, read_star_sources(spark, sf_dir), root, allow_violations=True)
    return table_row_counts(wh)


def gated_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and publish the star from accepted encounters only; the published fact."""
    root = new_path(spark, "warehouse")
    src = read_star_sources(spark, sf_dir)
    _, wh, _ = gated_refresh(spark, src, root, allow_rejects=True, allow_violations=True)
    return wh["fact_encounter"]


def warehouse_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the eleven typed tables empty, load the built star into them, profile the columns."""
    path = new_path(spark, "typed-warehouse")
    create_warehouse(spark, path)
    built = star(spark, sf_dir)
    typed = {name: load_typed(spark, path, name, built[name]) for name in built}
    return column_profile(typed)


# --- reports on the normalized tables --------------------------------------------


def oltp_encounters_by_specialty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.oltp_encounters_by_specialty(read_star_sources(spark, sf_dir))


def oltp_diagnosis_procedure_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.oltp_diagnosis_procedure_pairs(read_star_sources(spark, sf_dir))


def oltp_readmissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.oltp_readmissions(read_star_sources(spark, sf_dir))


def oltp_revenue_by_specialty_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.oltp_revenue_by_specialty_month(read_star_sources(spark, sf_dir))


def readmissions_next_visit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.readmissions_next_visit(read_star_sources(spark, sf_dir))


def readmission_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.readmission_rate(read_star_sources(spark, sf_dir))


def length_of_stay_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.length_of_stay_by_type(read_star_sources(spark, sf_dir))


def join_fanout_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.join_fanout_profile(read_star_sources(spark, sf_dir))


def payer_mix_by_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    return operations.payer_mix_by_department(read_star_sources(spark, sf_dir))


def double_posted_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    return operations.double_posted_bills(read_table(spark, sf_dir, "billing"))


def late_bills_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late bills of loaded encounters, against the warehouse built before they came."""
    bills = (read_table(spark, sf_dir, name) for name in ("billing", "late_bills"))
    return operations.late_bills_report(star(spark, sf_dir)["fact_encounter"], *bills)


def no_show_rebooking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outpatient encounters repeated within a week, over the hospital's and the clinics' bookings."""
    return operations.rebooked_encounters(*(read_table(spark, sf_dir, n) for n in ("encounters", "clinic_encounters")))


def duplicate_patient_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return operations.duplicate_patient_candidates(read_table(spark, sf_dir, "patients"))


def daily_inpatient_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    return operations.daily_inpatient_census(read_star_sources(spark, sf_dir))


def care_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return operations.care_episodes(read_sources(spark, sf_dir, ("encounters", "billing")))


def readmission_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn the readmission risk from past stays, store the model, score later stays with it."""
    src = read_sources(spark, sf_dir, ("encounters", "patients", "encounter_diagnoses"))
    path = new_path(spark, "inpatient-stays")
    risk.inpatient_stays(src["encounters"], src["patients"], src["encounter_diagnoses"]).write.parquet(path)
    stays = spark.read.parquet(path)
    model = new_path(spark, "readmission-model")
    risk.fit_risk(stays.where(F.col("discharge_date") < F.lit(RISK_LEARNED_BEFORE)), model)
    return risk.score_risk(stays.where(F.col("discharge_date") >= F.lit(RISK_SCORED_FROM)), model)


# --- reports on the star -----------------------------------------------------------


def star_encounters_by_specialty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_encounters_by_specialty(star(spark, sf_dir))


def star_diagnosis_procedure_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_diagnosis_procedure_pairs(star(spark, sf_dir))


def star_readmissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_readmissions(star(spark, sf_dir))


def star_readmissions_as_written(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_readmissions_as_written(star(spark, sf_dir))


def star_revenue_by_specialty_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_revenue_by_specialty_month(star(spark, sf_dir))


def star_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.star_aggregate(star(spark, sf_dir))


def revenue_by_department_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.revenue_by_department_quarter(star(spark, sf_dir))


def provider_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analytics.provider_daily_activity(star(spark, sf_dir))


def _clustered(spark: SparkSession, sf_dir: str, name: str) -> ClusteredTable:
    """The clustered copy of one table, stored once per session when a lookup first reads it."""
    wh = star(spark, sf_dir)
    build = _BUILDS[spark.sparkContext.applicationId, sf_dir]
    if (build, name) not in _CLUSTERED:
        with folders_for(build):
            copies = clustered_layout_of(spark, {name: wh[name]}, new_path(spark, "clustered"))
        _CLUSTERED[build, name] = copies[name]
    return _CLUSTERED[build, name]


def _keys(dim: DataFrame, condition: Column) -> list[int]:
    """The surrogate keys of the few members of a dimension that meet a condition."""
    return [r[0] for r in dim.where(condition).select(dim.columns[0]).collect()]


def patient_encounter_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = star(spark, sf_dir)
    keys = _keys(wh["dim_patient"], F.col("patient_id") == TEST_PATIENT_ID)
    fact = _clustered(spark, sf_dir, "fact_encounter").where(patient_key=keys)
    return analytics.patient_encounter_history({**wh, "fact_encounter": fact}, TEST_PATIENT_ID)


def provider_caseload_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A year of the group attending provider's encounters, from a copy of the fact stored by provider."""
    from clinstar.plans.loading import provider_layout

    wh = star(spark, sf_dir)
    by_provider = provider_layout(wh["fact_encounter"], new_path(spark, "fact-by-provider"))
    return operations.provider_caseload(wh, by_provider, ATTENDING_PROVIDER_ID, *CASELOAD_PERIOD)


def diagnosis_encounter_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = star(spark, sf_dir)
    keys = _keys(wh["dim_diagnosis"], F.col("diagnosis_id") == FREQUENT_DIAGNOSIS_ID)
    links = _clustered(spark, sf_dir, "bridge_encounter_diagnosis").where(diagnosis_key=keys)
    return analytics.diagnosis_encounter_lookup({**wh, "bridge_encounter_diagnosis": links}, FREQUENT_DIAGNOSIS_ID)


def procedure_encounter_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = star(spark, sf_dir)
    codes = analytics.most_shared_procedure_code(wh)
    keys = _keys(wh["dim_procedure"], F.col("cpt_code").isin([r.cpt_code for r in codes.collect()]))
    links = _clustered(spark, sf_dir, "bridge_encounter_procedure").where(procedure_key=keys)
    return analytics.procedure_encounter_lookup({**wh, "bridge_encounter_procedure": links}, codes)


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_star_sources(spark, sf_dir)
    wh = star(spark, sf_dir)
    return analytics.model_comparison(
        analytics.oltp_encounters_by_specialty(src),
        analytics.star_encounters_by_specialty(wh),
        analytics.oltp_readmissions(src),
        analytics.star_readmissions(wh),
        analytics.star_readmissions_as_written(wh),
    )


def published_encounter_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published build as one flat table, written for reporting tools."""
    star(spark, sf_dir)
    root = _BUILDS[spark.sparkContext.applicationId, sf_dir].rpartition("/")[0]
    path = new_path(spark, "encounter-mart")
    mart.encounter_mart(read_published(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def build_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the encounter change feed alters in the fact: the build with it against the one without."""
    changed = {**read_star_sources(spark, sf_dir), "encounters": cdc_apply(spark, sf_dir)}
    _, after, _ = full_refresh(spark, changed, new_path(spark, "warehouse"), allow_violations=True)
    path = new_path(spark, "build-difference")
    mart.compare_builds(star(spark, sf_dir), after).write.parquet(path)
    return spark.read.parquet(path)


# --- quality -------------------------------------------------------------------------


def dq_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dq_row_counts(star(spark, sf_dir))


def dq_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dq_null_keys(star(spark, sf_dir)["fact_encounter"])


def dq_negative_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dq_negative_revenue(star(spark, sf_dir)["fact_encounter"])


def dq_reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.dq_reconcile_counts(read_star_sources(spark, sf_dir), star(spark, sf_dir))


def dq_load_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every encounter, write the rejected ones to a quarantine table, report all labels."""
    from clinstar.plans.warehouse import gate_encounters

    src = read_star_sources(spark, sf_dir)
    # The raw tables are known to hold rejects; the report is the point here.
    _, labelled = gate_encounters(
        spark,
        src["encounters"],
        src["patients"],
        star(spark, sf_dir)["dim_provider"],
        new_path(spark, "quarantine"),
        allow_rejects=True,
    )
    return labelled.select("encounter_id", "accepted", "broken_rules")


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_not_null(star(spark, sf_dir))


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_unique(star(spark, sf_dir))


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_foreign_keys(star(spark, sf_dir))


def check_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_domains(star(spark, sf_dir))


def check_type_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.check_type_bounds(star(spark, sf_dir))


def warehouse_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.warehouse_validation_report(star(spark, sf_dir))


# --- history, change feeds and storage layouts ------------------------------------------

_HISTORIES: dict[tuple[str, str], str] = {}


def provider_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Provider dimension with every snapshot applied, built once per session."""
    from clinstar.plans.loading import replay_provider_history

    key = (spark.sparkContext.applicationId, sf_dir)
    wh = star(spark, sf_dir)
    if key not in _HISTORIES:
        root = new_path(spark, "provider-history")
        replay_provider_history(
            spark,
            wh["dim_provider"],
            read_sources(spark, sf_dir, ("provider_snapshots",))["provider_snapshots"],
            wh["dim_specialty"],
            wh["dim_department"],
            root,
            dates_per_write=1,
        )
        _HISTORIES[key] = root
    from clinstar.plans.warehouse import published_build

    return spark.read.parquet(published_build(spark, _HISTORIES[key])).drop("applied_through")


def provider_history_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    return provider_history(spark, sf_dir)


def scd2_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the latest provider snapshot to the stored provider dimension."""
    from clinstar.operators.history import scd2_apply as apply_latest

    wh = star(spark, sf_dir)
    snapshots = read_sources(spark, sf_dir, ("provider_snapshots",))["provider_snapshots"]
    updated = apply_latest(wh["dim_provider"], snapshots, wh["dim_specialty"], wh["dim_department"])
    path = new_path(spark, "dim_provider")
    updated.write.parquet(path)
    return spark.read.parquet(path)


def scd2_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    from clinstar.operators.history import scd2_point_in_time as versions_on_date

    encounters = read_sources(spark, sf_dir, ("encounters",))["encounters"]
    return versions_on_date(encounters, provider_history(spark, sf_dir))


def fact_encounter_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact with each encounter linked to the provider version valid on its date."""
    from clinstar.operators.history import scd2_point_in_time as versions_on_date

    src = read_star_sources(spark, sf_dir)
    wh = star(spark, sf_dir)
    versions = versions_on_date(src["encounters"], provider_history(spark, sf_dir))
    return fact_ops.build_fact(
        src["encounters"],
        wh["dim_patient"],
        versions.select("encounter_id", "provider_key"),
        wh["dim_encounter_type"],
        src["billing"],
        src["encounter_diagnoses"],
        src["encounter_procedures"],
    )


def cdc_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the encounter change feed and store the changed encounters table."""
    from clinstar.operators.history import cdc_apply as apply_changes

    src = read_sources(spark, sf_dir, ("encounters", "encounter_changes"))
    path = new_path(spark, "encounters")
    apply_changes(src["encounters"], src["encounter_changes"]).write.parquet(path)
    return spark.read.parquet(path)


def fact_partitioned_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    from clinstar.plans.loading import fact_partitioned_write as write_by_year

    return write_by_year(spark, star(spark, sf_dir)["fact_encounter"], new_path(spark, "fact-by-year"))


def clustered_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact read back from its copy clustered by date, provider and patient."""
    return clustered_layout_of(spark, star(spark, sf_dir), new_path(spark, "clustered"))["fact_encounter"].all()


def pair_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    from clinstar.plans.loading import pair_summary as store_pairs

    return store_pairs(spark, star(spark, sf_dir), new_path(spark, "pair-summary"))


def late_change_period_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change feed, then rewrite only the fact years it touches."""
    from clinstar.plans.loading import fact_partitioned_write as write_by_year
    from clinstar.plans.loading import rebuild_changed_years

    src = read_sources(spark, sf_dir)
    wh = star(spark, sf_dir)
    fact_path = new_path(spark, "fact-by-year")
    write_by_year(spark, wh["fact_encounter"], fact_path)
    types_path = new_path(spark, "dim-encounter-type")
    wh["dim_encounter_type"].write.parquet(types_path)
    return rebuild_changed_years(
        spark, fact_path, types_path, wh, src["encounters"], src["encounter_changes"], src
    )


# --- groups of patients -----------------------------------------------------------------


def distinct_patients_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Different patients per department and year, estimated from stored monthly summaries."""
    stored = patient_groups.store_months(patient_groups.monthly_patients(star(spark, sf_dir)), new_path(spark, "monthly-patients"))
    return patient_groups.patients_by_year(stored)


def comorbidity_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sets of diagnoses that many patients carry together."""
    src = read_sources(spark, sf_dir, ("encounters", "encounter_diagnoses", "diagnosis_codes"))
    return patient_groups.comorbidity_sets(spark, *src.values())


def cohort_follow_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All that happened to patients with a diagnosis since it was first noted."""
    wh = star(spark, sf_dir)
    copies = cohorts.store_for_cohorts(spark, wh, new_path(spark, "cohort-copies"))
    return cohorts.follow_up(wh, *copies, COHORT_DIAGNOSIS_ID)


def research_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The research extract, written as a table of its own.

    Patient codes agree between runs that set the same secret; without one,
    each run makes its own and forgets it.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    path = new_path(spark, "research-extract")
    research_rows(star(spark, sf_dir), secret.encode()).write.parquet(path)
    return spark.read.parquet(path)


def person_merge_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The published fact with patients registered under several ids merged into one person."""
    src = read_star_sources(spark, sf_dir)
    root, persons = new_path(spark, "warehouse"), new_path(spark, "persons")
    refresh_by_person(spark, src, root, persons, allow_violations=True)
    return read_published(spark, root)["fact_encounter"]


def unbilled_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every recent encounter should bring in, by the amounts billed for earlier ones."""
    facts = expected_revenue.described(star(spark, sf_dir))
    path = new_path(spark, "expected-amounts")
    expected_revenue.learn_amounts(facts.where(F.col("date_key") < AMOUNTS_EXPECTED_FROM), path)
    return expected_revenue.expect_amounts(facts.where(F.col("date_key") >= AMOUNTS_EXPECTED_FROM), path)
