"""Reporting questions on the normalized tables and on the star.

The normalized (``oltp_*``) queries read the raw tables; the ``star_*``
queries read the warehouse. Every query aggregates as early as possible:
measures are summed per encounter, provider or encounter key before a
dimension join, so the joins after the first aggregate see one row per key
rather than one row per encounter or link.

Readmissions are counted without pairing each stay with the patient's other
encounters: :func:`clinstar.functions.ranking.events_in_ranges` places the
window bounds into the sorted encounter list, so a patient with a very large
number of encounters is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.dates import date_of_key
from clinstar.functions.ranking import events_in_ranges, with_positions
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings


def _desc(col: str) -> Column:
    # Descending with NULLs first, as the reports have always been sorted.
    return F.col(col).desc_nulls_first()


# --- normalized model -------------------------------------------------------


def _encounters(
    src: dict[str, DataFrame], *columns: str, where: Column | None = None
) -> DataFrame:
    """Raw encounters once each, reduced to encounter_id and ``columns``.

    Copies of an encounter are whole-row equal, so removing repeats after the
    projection gives the same rows and lets the scan read only these columns.
    ``where`` is a row condition, applied before the repeats are removed so
    it reaches the scan.
    """
    projected = src["encounters"]
    if where is not None:
        projected = projected.where(where)
    return projected.select("encounter_id", *columns).distinct()


def provider_specialty_names(providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """provider_id to specialty_name for providers whose specialty exists."""
    return providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", "specialty_name"), "specialty_id"
    ).select("provider_id", "specialty_name")


def oltp_encounters_by_specialty(src: dict[str, DataFrame]) -> DataFrame:
    """Encounters per provider specialty name, on the raw tables."""
    per_provider = (
        _encounters(src, "provider_id").groupBy("provider_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    names = provider_specialty_names(src["providers"], src["specialties"])
    return (
        per_provider.join(names, "provider_id")
        .groupBy("specialty_name")
        .agg(F.sum("_n").cast("bigint").alias("total_encounters"))
        .orderBy(_desc("total_encounters"))
    )


def _code_counts(links: DataFrame, codes: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """(encounter_id, code, link rows) with links resolved to codes; repeats count each time."""
    return (
        links.join(codes.select(id_col, code_col), id_col)
        .groupBy("encounter_id", code_col)
        .agg(F.count(F.lit(1)).alias(f"_{code_col}_n"))
    )


def _pair_counts(dx: DataFrame, px: DataFrame, on: str) -> DataFrame:
    return (
        dx.join(px, on)
        .groupBy("icd10_code", "cpt_code")
        .agg(F.sum(F.col("_icd10_code_n") * F.col("_cpt_code_n")).cast("bigint").alias("frequency"))
    )


def oltp_diagnosis_procedure_pairs(src: dict[str, DataFrame]) -> DataFrame:
    """Diagnosis link by procedure link pairs within encounters, counted per code pair.

    Links are first reduced to (encounter, code, rows); joining those and
    multiplying the row counts gives the same total as joining every link
    with every link, without producing each pair.
    """
    dx = _code_counts(src["encounter_diagnoses"], src["diagnosis_codes"], "diagnosis_id", "icd10_code")
    px = _code_counts(src["encounter_procedures"], src["procedure_codes"], "procedure_id", "cpt_code")
    return _pair_counts(dx, px, "encounter_id").orderBy(_desc("frequency"))


def oltp_revenue_by_specialty_month(src: dict[str, DataFrame]) -> DataFrame:
    """Billed amounts per provider specialty and calendar month of the encounter."""
    billed = src["billing"].groupBy("encounter_id").agg(F.sum("allowed_amount").alias("_amt"))
    enc = _encounters(src, "provider_id", "encounter_date").select(
        "encounter_id",
        "provider_id",
        F.trunc(F.to_date("encounter_date"), "month").cast("timestamp_ntz").alias("month"),
    )
    per_provider = (
        billed.join(enc, "encounter_id")
        .groupBy("provider_id", "month")
        .agg(F.sum("_amt").alias("_amt"))
    )
    names = provider_specialty_names(src["providers"], src["specialties"])
    return (
        per_provider.join(names, "provider_id")
        .groupBy("specialty_name", "month")
        .agg(F.sum("_amt").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(_desc("total_revenue"))
    )


def _stays(src: dict[str, DataFrame], settings: WarehouseSettings) -> DataFrame:
    """Inpatient stays with a resolvable specialty and the window in which a return counts."""
    names = provider_specialty_names(src["providers"], src["specialties"])
    inpatient = F.col("encounter_type") == settings.inpatient_type
    end = F.col("discharge_date") + F.expr(f"INTERVAL {settings.readmission_days} DAYS")
    return (
        _encounters(src, "patient_id", "provider_id", "discharge_date", where=inpatient)
        .join(names, "provider_id")
        .select("encounter_id", "patient_id", "specialty_name", F.col("discharge_date").alias("_low"), end.alias("_high"))
    )


def _returns(src: dict[str, DataFrame], stays: DataFrame) -> DataFrame:
    """Specialty and number of returns of every stay with a patient and a discharge.

    A return is any encounter of the same patient dated after the discharge
    and at most the readmission window after it.
    """
    visits = _encounters(src, "patient_id", "encounter_date").withColumnRenamed("encounter_id", "_event")
    return events_in_ranges(
        visits, stays, "patient_id", "encounter_date", "encounter_id", "_low", "_high", event_id="_event", carry="specialty_name"
    )


def oltp_readmissions(
    src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pairs of an inpatient stay and a return within the window after discharge, per specialty."""
    return (
        _returns(src, _stays(src, settings))
        .groupBy("specialty_name")
        .agg(F.sum("events").cast("bigint").alias("readmissions"))
        .where(F.col("readmissions") > 0)
        .orderBy(_desc("readmissions"))
    )


def readmission_rate(
    src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inpatient stays, readmitted stays and their ratio, per specialty."""
    stays = _stays(src, settings)
    unmatched = stays.where(F.col("patient_id").isNull() | F.col("_low").isNull())
    counted = _returns(src, stays).select("specialty_name", "events")
    return (
        counted.unionByName(unmatched.select("specialty_name", F.lit(0).alias("events")))
        .groupBy("specialty_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("stays"),
            F.count_if(F.col("events") > 0).cast("bigint").alias("readmitted_stays"),
        )
        .withColumn("rate", F.col("readmitted_stays").cast("double") / F.col("stays"))
    )


def readmissions_next_visit(
    src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inpatient stays whose very next encounter of the patient is a readmission.

    Encounters are numbered in (patient, date, id) order with
    :func:`with_positions`; an encounter's next one is the row numbered one
    higher for the same patient. That equi-join on a unique number has no
    hot key, unlike a window partitioned by patient.
    """
    enc = src["encounters"].distinct().where(F.col("patient_id").isNotNull())
    numbered = with_positions(
        enc.select(
            "encounter_id",
            "patient_id",
            "provider_id",
            "encounter_type",
            "encounter_date",
            "discharge_date",
        ),
        ["patient_id", "encounter_date", "encounter_id"],
        "_pos",
    )
    names = provider_specialty_names(src["providers"], src["specialties"])
    stays = (
        numbered.where(F.col("encounter_type") == settings.inpatient_type)
        .where(F.col("discharge_date").isNotNull())
        .join(names, "provider_id")
        .select("_pos", "patient_id", "discharge_date", "specialty_name")
    )
    following = numbered.select(
        (F.col("_pos") - 1).alias("_pos"),
        F.col("patient_id").alias("_next_patient"),
        F.col("encounter_date").alias("_next_date"),
    )
    window_end = F.col("discharge_date") + F.expr(f"INTERVAL {settings.readmission_days} DAYS")
    return (
        stays.join(following, "_pos")
        .where(
            (F.col("_next_patient") == F.col("patient_id"))
            & (F.col("_next_date") > F.col("discharge_date"))
            & (F.col("_next_date") <= window_end)
        )
        .groupBy("specialty_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("readmissions"))
        .orderBy(_desc("readmissions"))
    )


def length_of_stay_by_type(src: dict[str, DataFrame]) -> DataFrame:
    """Length of stay per encounter type and admission year, on the raw encounters.

    Encounters once each, with a type and a discharge no earlier than the
    admission (discharges before admission are data errors and are left
    out). ``stays`` counts them; ``avg_days`` and ``max_days`` are the mean
    and longest stay in days, from the full timestamps, rounded to four
    decimals.
    """
    stays = _encounters(
        src,
        "encounter_type",
        "encounter_date",
        "discharge_date",
        where=F.col("encounter_type").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("encounter_date")),
    )
    days = F.timestamp_diff("MICROSECOND", F.col("encounter_date"), F.col("discharge_date")) / 86400e6
    return (
        stays.groupBy("encounter_type", F.year("encounter_date").alias("year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("stays"),
            F.round(F.avg(days), 4).alias("avg_days"),
            F.round(F.max(days), 4).alias("max_days"),
        )
    )


def join_fanout_profile(src: dict[str, DataFrame]) -> DataFrame:
    """How many pair rows joining diagnosis links to procedure links produces, by links per encounter."""
    dx = src["encounter_diagnoses"].groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("diagnosis_rows")
    )
    px = src["encounter_procedures"].groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("procedure_rows")
    )
    ids = (
        src["encounters"].select("encounter_id")
        .unionByName(dx.select("encounter_id"))
        .unionByName(px.select("encounter_id"))
        .distinct()
    )
    per_encounter = ids.join(dx, "encounter_id", "left").join(px, "encounter_id", "left").select(
        F.coalesce("diagnosis_rows", F.lit(0)).cast("bigint").alias("diagnosis_rows"),
        F.coalesce("procedure_rows", F.lit(0)).cast("bigint").alias("procedure_rows"),
    )
    return (
        per_encounter.groupBy("diagnosis_rows", "procedure_rows")
        .agg(F.count(F.lit(1)).cast("bigint").alias("encounters"))
        .withColumn(
            "pair_rows", F.col("diagnosis_rows") * F.col("procedure_rows") * F.col("encounters")
        )
    )


# --- star model -------------------------------------------------------------


def provider_specialty(wh: dict[str, DataFrame]) -> DataFrame:
    """provider_key to specialty_name through the provider and specialty dimensions."""
    return wh["dim_provider"].select("provider_key", "specialty_key").join(
        wh["dim_specialty"].select("specialty_key", "specialty_name"), "specialty_key"
    ).select("provider_key", "specialty_name")


def star_encounters_by_specialty(wh: dict[str, DataFrame]) -> DataFrame:
    """Encounter facts per specialty name."""
    per_provider = wh["fact_encounter"].groupBy("provider_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_provider.join(provider_specialty(wh), "provider_key")
        .groupBy("specialty_name")
        .agg(F.sum("_n").cast("bigint").alias("total_encounters"))
        .orderBy(_desc("total_encounters"))
    )


def bridge_code_counts(wh: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(encounter_key, code, bridge rows) for both bridges."""
    dx = (
        wh["bridge_encounter_diagnosis"]
        .join(wh["dim_diagnosis"].select("diagnosis_key", "icd10_code"), "diagnosis_key")
        .groupBy("encounter_key", "icd10_code")
        .agg(F.count(F.lit(1)).alias("_icd10_code_n"))
    )
    px = (
        wh["bridge_encounter_procedure"]
        .join(wh["dim_procedure"].select("procedure_key", "cpt_code"), "procedure_key")
        .groupBy("encounter_key", "cpt_code")
        .agg(F.count(F.lit(1)).alias("_cpt_code_n"))
    )
    return dx, px


def star_diagnosis_procedure_pairs(wh: dict[str, DataFrame]) -> DataFrame:
    """Diagnosis by procedure bridge pairs within encounter keys, per code pair."""
    dx, px = bridge_code_counts(wh)
    return _pair_counts(dx, px, "encounter_key").orderBy(_desc("frequency"))


def _star_stay_returns(wh: dict[str, DataFrame], settings: WarehouseSettings, by_key: bool) -> DataFrame:
    fact = wh["fact_encounter"]
    inpatient = wh["dim_encounter_type"].where(
        F.col("encounter_type_name") == settings.inpatient_type
    ).select("encounter_type_key")
    if by_key:
        when = F.col("date_key")
        high = F.col("date_key") + settings.readmission_days
    else:
        when = F.unix_date(date_of_key(F.col("date_key")))
        high = when + settings.readmission_days
    stays = (
        fact.join(inpatient, "encounter_type_key", "left_semi")
        .join(provider_specialty(wh), "provider_key")
        .select(
            "encounter_key",
            "patient_key",
            "specialty_name",
            when.alias("_low"),
            high.alias("_high"),
        )
    )
    events = fact.select("patient_key", when.alias("_when"), F.col("encounter_key").alias("_event"))
    return events_in_ranges(
        events, stays, "patient_key", "_when", "encounter_key", "_low", "_high", event_id="_event", carry="specialty_name"
    )


def star_readmissions(
    wh: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inpatient facts followed 1 to 30 calendar days later by a fact of the same patient."""
    return (
        _star_stay_returns(wh, settings, by_key=False)
        .groupBy("specialty_name")
        .agg(F.sum("events").cast("bigint").alias("readmissions"))
        .where(F.col("readmissions") > 0)
        .orderBy(_desc("readmissions"))
    )


def star_readmissions_as_written(
    wh: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The readmission count with the window added to the integer yyyymmdd key.

    ``date_key + 30`` stays inside the month, so this counts returns on a
    later day of the same calendar month; it is kept for comparison only.
    """
    return (
        _star_stay_returns(wh, settings, by_key=True)
        .groupBy("specialty_name")
        .agg(F.sum("events").cast("bigint").alias("readmissions"))
        .where(F.col("readmissions") > 0)
        .orderBy(_desc("readmissions"))
    )


def _calendar(wh: dict[str, DataFrame], *cols: str) -> DataFrame:
    # The calendar's size is fixed by its two parameters, so it is always
    # safe to broadcast.
    return F.broadcast(wh["dim_date"].select("date_key", *cols))


def star_revenue_by_specialty_month(wh: dict[str, DataFrame]) -> DataFrame:
    """Stored billed totals per specialty, year and month of the calendar."""
    per_provider = (
        wh["fact_encounter"]
        .join(_calendar(wh, "year", "month"), "date_key")
        .groupBy("provider_key", "year", "month")
        .agg(F.sum("total_allowed_amount").alias("_amt"))
    )
    return (
        per_provider.join(provider_specialty(wh), "provider_key")
        .groupBy("specialty_name", "year", "month")
        .agg(F.sum("_amt").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(_desc("total_revenue"))
    )


# Dimension attributes the star can be sliced by: attribute -> (fact key, lookup
# builder). Each lookup maps one fact key to the attribute.
def _attribute_lookups(wh: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    provider = wh["dim_provider"].select("provider_key", "specialty_key", "department_key")
    return {
        "age_group": ("patient_key", wh["dim_patient"].select("patient_key", "age_group")),
        "gender": ("patient_key", wh["dim_patient"].select("patient_key", "gender")),
        "department_name": (
            "provider_key",
            provider.join(wh["dim_department"], "department_key").select(
                "provider_key", "department_name"
            ),
        ),
        "specialty_name": (
            "provider_key",
            provider.join(wh["dim_specialty"], "specialty_key").select(
                "provider_key", "specialty_name"
            ),
        ),
        "encounter_type_name": (
            "encounter_type_key",
            wh["dim_encounter_type"].select("encounter_type_key", "encounter_type_name"),
        ),
        **{
            col: ("date_key", F.broadcast(wh["dim_date"].select("date_key", col)))
            for col in ("year", "quarter", "month", "quarter_name", "month_name", "is_weekend")
        },
    }


def star_aggregate(
    wh: dict[str, DataFrame],
    by: tuple[str, ...] = ("age_group", "department_name", "year"),
    where: Column | None = None,
    where_uses: tuple[str, ...] = (),
) -> DataFrame:
    """Encounters, revenue and link counts grouped by dimension attributes.

    ``by`` names attributes of the patient, provider (department, specialty),
    encounter type and calendar dimensions; ``where`` filters on attributes,
    and ``where_uses`` names those it uses that are not in ``by``. Facts whose lookup fails (for calendar attributes: dated
    outside the calendar) are left out. The dimension attributes are joined
    to the fact first and the fact is grouped by them once: a patient or a
    provider has few encounters a day, so grouping by keys would not reduce it.
    """
    lookups = _attribute_lookups(wh)
    sliced = wh["fact_encounter"]
    for attribute in [*by, *(c for c in where_uses if c not in by)]:
        key, lookup = lookups[attribute]
        sliced = sliced.join(lookup, key)
    if where is not None:
        sliced = sliced.where(where)
    return sliced.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("diagnosis_count").cast("bigint").alias("diagnosis_links"),
        F.sum("procedure_count").cast("bigint").alias("procedure_links"),
    )


def revenue_by_department_quarter(wh: dict[str, DataFrame]) -> DataFrame:
    """Encounters, billed total and average per department and calendar quarter."""
    per_provider = (
        wh["fact_encounter"]
        .join(_calendar(wh, "year", "quarter_name"), "date_key")
        .groupBy("provider_key", "year", "quarter_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_allowed_amount").alias("_amt"))
    )
    departments = wh["dim_provider"].select("provider_key", "department_key").join(
        wh["dim_department"].select("department_key", "department_name"), "department_key"
    )
    return (
        per_provider.join(departments, "provider_key")
        .groupBy("department_name", "year", "quarter_name")
        .agg(
            F.sum("_n").cast("bigint").alias("encounters"),
            F.sum("_amt").cast("decimal(22,2)").alias("total_revenue"),
        )
        .withColumn("avg_revenue", F.col("total_revenue").cast("double") / F.col("encounters"))
    )


def provider_daily_activity(
    wh: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Facts, inpatient facts and billed total per provider and day."""
    types = wh["dim_encounter_type"].select(
        "encounter_type_key",
        (F.col("encounter_type_name") == settings.inpatient_type).alias("_inpatient"),
    )
    daily = (
        wh["fact_encounter"]
        .join(types, "encounter_type_key", "left")
        .groupBy("provider_key", "date_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("encounters"),
            F.count_if(F.coalesce("_inpatient", F.lit(False))).cast("bigint").alias(
                "inpatient_encounters"
            ),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
        )
    )
    ids = wh["dim_provider"].select("provider_key", "provider_id")
    return daily.join(ids, "provider_key", "left").select(
        "provider_key",
        "provider_id",
        "date_key",
        "encounters",
        "inpatient_encounters",
        "total_allowed_amount",
    )


def patient_encounter_history(wh: dict[str, DataFrame], patient_id: int) -> DataFrame:
    """All facts of one patient id with date, type, provider name and measures."""
    patient = wh["dim_patient"].where(F.col("patient_id") == F.lit(patient_id)).select(
        "patient_key"
    )
    return (
        wh["fact_encounter"]
        .join(patient, "patient_key", "left_semi")
        .join(_calendar(wh, "full_date"), "date_key", "left")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .join(wh["dim_provider"].select("provider_key", "full_name"), "provider_key", "left")
        .select(
            "encounter_id",
            "full_date",
            "encounter_type_name",
            "full_name",
            "total_allowed_amount",
            "diagnosis_count",
            "procedure_count",
        )
    )


def diagnosis_encounter_lookup(wh: dict[str, DataFrame], diagnosis_id: int) -> DataFrame:
    """Facts carrying one diagnosis id (not other ids sharing its code)."""
    keys = wh["dim_diagnosis"].where(F.col("diagnosis_id") == F.lit(diagnosis_id)).select(
        "diagnosis_key"
    )
    encounters = wh["bridge_encounter_diagnosis"].join(keys, "diagnosis_key", "left_semi").select(
        "encounter_key"
    )
    return wh["fact_encounter"].join(encounters, "encounter_key").select(
        "encounter_id", "date_key", "total_allowed_amount", "procedure_count"
    )


def most_shared_procedure_code(wh: dict[str, DataFrame]) -> DataFrame:
    """One row: the cpt_code with the most dim_procedure rows, ties to the smallest code."""
    return (
        wh["dim_procedure"]
        .groupBy("cpt_code")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.col("_rows").desc(), F.col("cpt_code").asc())
        .limit(1)
        .select("cpt_code")
    )


def procedure_encounter_lookup(wh: dict[str, DataFrame], cpt_codes: DataFrame) -> DataFrame:
    """Facts carrying any procedure id with one of the given codes, and how many such rows."""
    keys = wh["dim_procedure"].join(cpt_codes, "cpt_code", "left_semi").select("procedure_key")
    matches = (
        wh["bridge_encounter_procedure"]
        .join(keys, "procedure_key", "left_semi")
        .groupBy("encounter_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("matches"))
    )
    return wh["fact_encounter"].join(matches, "encounter_key").select(
        "encounter_id", "date_key", "total_allowed_amount", "matches"
    )


def model_comparison(
    oltp_encounters: DataFrame,
    star_encounters: DataFrame,
    oltp_readmits: DataFrame,
    star_readmits: DataFrame,
    star_readmits_as_written: DataFrame,
) -> DataFrame:
    """The encounter and readmission answers of both models side by side per specialty."""
    names = (
        oltp_encounters.select("specialty_name")
        .unionByName(star_encounters.select("specialty_name"))
        .distinct()
    )

    def counts(df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.select("specialty_name", F.col(value).alias(alias))

    out = (
        names.join(counts(oltp_encounters, "total_encounters", "oltp_encounters"), "specialty_name", "left")
        .join(counts(star_encounters, "total_encounters", "star_encounters"), "specialty_name", "left")
        .join(counts(oltp_readmits, "readmissions", "oltp_readmissions"), "specialty_name", "left")
        .join(counts(star_readmits, "readmissions", "star_readmissions"), "specialty_name", "left")
        .join(
            counts(star_readmits_as_written, "readmissions", "star_readmissions_as_written"),
            "specialty_name",
            "left",
        )
        .na.fill(0)
    )
    return out.select(
        "specialty_name",
        "oltp_encounters",
        "star_encounters",
        (F.col("oltp_encounters") - F.col("star_encounters")).alias("encounter_loss"),
        "oltp_readmissions",
        "star_readmissions",
        "star_readmissions_as_written",
    )
