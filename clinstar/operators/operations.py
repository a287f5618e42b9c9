"""Reports for running a hospital: bills, beds and patient registration, on the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstar.functions.ranking import with_positions
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings


def _departments(src: dict[str, DataFrame]) -> DataFrame:
    """provider_id to department_name for providers whose department exists."""
    providers = src["providers"].select("provider_id", "department_id")
    return providers.join(src["departments"], "department_id").select("provider_id", "department_name")


def payer_mix_by_department(src: dict[str, DataFrame]) -> DataFrame:
    """Positive charges, negative adjustments and their sum per department and month.

    A bill counts if it has an amount, its encounter exists and the
    encounter's provider has a known department. ``month`` is the first day of
    the encounter's month.
    """
    amount, zero = F.col("allowed_amount"), F.lit(0).cast("decimal(12,2)")
    bills = (
        src["billing"]
        .where(amount.isNotNull())
        .groupBy("encounter_id")
        .agg(F.sum(F.greatest(amount, zero)).alias("charges"), F.sum(F.least(amount, zero)).alias("adjustments"))
    )
    month = F.trunc(F.to_date("encounter_date"), "month")
    visits = src["encounters"].select("encounter_id", "provider_id", month.alias("month")).distinct()
    per_provider = bills.join(visits, "encounter_id").groupBy("provider_id", "month").agg(
        F.sum("charges").alias("charges"), F.sum("adjustments").alias("adjustments")
    )
    total = [F.sum(c).cast("decimal(22,2)").alias(c) for c in ("charges", "adjustments")]
    return (
        per_provider.join(_departments(src), "provider_id")
        .groupBy("department_name", "month")
        .agg(*total)
        .withColumn("net_total", (F.col("charges") + F.col("adjustments")).cast("decimal(22,2)"))
    )


def double_posted_bills(billing: DataFrame) -> DataFrame:
    """Bills that repeat the encounter and the non-zero amount of a bill with a lower id."""
    posted = billing.select("bill_id", "encounter_id", "allowed_amount").where("allowed_amount <> 0").distinct()
    repeated = (
        posted.groupBy("encounter_id", "allowed_amount")
        .agg(F.min("bill_id").alias("original_bill_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        posted.join(repeated, ["encounter_id", "allowed_amount"])
        .where("bill_id > original_bill_id")
        .select("bill_id", "original_bill_id", "encounter_id", "allowed_amount")
    )


def bills_after_load(billing: DataFrame, late_bills: DataFrame) -> DataFrame:
    """Late bills once each, without those that ``billing`` already holds under the same id."""
    return late_bills.distinct().join(billing.select("bill_id"), "bill_id", "left_anti")


def late_bills_report(fact: DataFrame, billing: DataFrame, late_bills: DataFrame) -> DataFrame:
    """Late bills of loaded encounters, with the loaded total and the amount it is short of."""
    late = bills_after_load(billing, late_bills)
    missing = late.groupBy("encounter_id").agg(
        F.coalesce(F.sum("allowed_amount"), F.lit(0)).cast("decimal(22,2)").alias("missing_amount")
    )
    totals = fact.select("encounter_id", F.col("total_allowed_amount").alias("loaded_total")).join(missing, "encounter_id")
    return late.join(totals, "encounter_id").select(
        "bill_id", "encounter_id", "allowed_amount", "received_at", "loaded_total", "missing_amount"
    )


def rebooked_encounters(encounters: DataFrame, clinic_encounters: DataFrame, days: int = 7) -> DataFrame:
    """Outpatient encounters whose patient sees the same provider again within ``days`` days.

    Clinic bookings that the encounters hold too count once. Encounters are
    numbered in order of patient, provider and time and joined with the next
    number, so one patient's many encounters never gather in one task.
    """
    columns = ["encounter_id", "patient_id", "provider_id", "encounter_type", "encounter_date"]
    extra = clinic_encounters.join(encounters.select("encounter_id"), "encounter_id", "left_anti")
    visits = (
        encounters.select(*columns)
        .unionByName(extra.select(*columns))
        .where("encounter_type = 'Outpatient' and patient_id is not null and provider_id is not null")
        .drop("encounter_type")
        .distinct()
    )
    numbered = with_positions(visits, ["patient_id", "provider_id", "encounter_date", "encounter_id"], "place")
    following = numbered.select(
        (F.col("place") - 1).alias("place"),
        F.col("patient_id").alias("next_patient"),
        F.col("provider_id").alias("next_provider"),
        F.col("encounter_id").alias("next_encounter_id"),
        F.col("encounter_date").alias("next_encounter_date"),
    )
    same = (F.col("patient_id") == F.col("next_patient")) & (F.col("provider_id") == F.col("next_provider"))
    soon = F.col("next_encounter_date") <= F.col("encounter_date") + F.expr(f"INTERVAL {days} DAYS")
    return (
        numbered.join(following, "place")
        .where(same & soon)
        .select("encounter_id", "patient_id", "provider_id", "encounter_date", "next_encounter_id", "next_encounter_date")
    )


def duplicate_patient_candidates(patients: DataFrame) -> DataFrame:
    """Patients whose names and birth date agree with those of another patient id.

    Names are compared in lower case without outer white space. Each patient
    gets the group's lowest id and its size, so pairs need not be listed.
    Patients with an unknown birth date or a missing or blank name match nobody.
    """

    def plain(name: str) -> F.Column:
        return F.lower(F.btrim(name, F.lit(" \t\n\r")))

    named = patients.select(
        "patient_id", plain("first_name").alias("first"), plain("last_name").alias("last"), "date_of_birth"
    ).where("first <> '' and last <> '' and date_of_birth is not null")
    named, person = named.distinct(), ["first", "last", "date_of_birth"]
    groups = named.groupBy(*person).agg(F.min("patient_id").alias("group_id"), F.count("*").alias("group_size"))
    return named.join(groups.where("group_size > 1"), person).select("patient_id", "group_id", "group_size")


def daily_inpatient_census(
    src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inpatients in house, admitted and discharged per department and day.

    Stays count from the day of admission to the day before discharge. They
    are first reduced to admissions and discharges per department and day, a
    table bounded by the calendar; the running total is taken over that.
    """
    first, last = F.lit(settings.calendar_start), F.lit(settings.calendar_end)
    admitted, discharged = F.to_date("encounter_date"), F.to_date("discharge_date")
    stays = (
        src["encounters"]
        .where((F.col("encounter_type") == settings.inpatient_type) & admitted.between(first, last))
        .where("discharge_date >= encounter_date")
        .select("encounter_id", "provider_id", admitted.alias("admitted"), discharged.alias("discharged"))
        .distinct()
    )
    moves = F.array(
        F.struct(F.col("admitted").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.col("discharged").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")),
    )
    daily = (
        stays.join(_departments(src), "provider_id")
        .select("department_name", F.inline(moves))
        .groupBy("department_name", "day")
        .agg(F.sum("came").alias("admissions"), F.sum("went").alias("discharges"))
    )
    in_order = Window.partitionBy("department_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last)
    counted = daily.select(
        "*", F.sum(F.col("admissions") - F.col("discharges")).over(in_order).alias("in_house"), F.least(until, last).alias("until")
    ).where(F.col("day") <= last)
    # Days without a move repeat the number in house.
    days = F.when(F.col("in_house") > 0, F.sequence("day", "until")).otherwise(F.array("day"))
    moved = F.col("full_date") == F.col("day")
    return counted.select("*", F.explode(days).alias("full_date")).select(
        "department_name",
        "full_date",
        "in_house",
        F.when(moved, F.col("admissions")).otherwise(0).alias("admissions"),
        F.when(moved, F.col("discharges")).otherwise(0).alias("discharges"),
    )


def provider_caseload(
    wh: dict[str, DataFrame], fact_by_provider: DataFrame, provider_id: int, start: dt.date, end: dt.date
) -> DataFrame:
    """One provider's facts dated from ``start`` to ``end``.

    ``fact_by_provider`` is the fact stored by provider and date. The
    provider's few keys are looked up first and filter the scan, so files of
    other providers or periods are skipped.
    """
    keys = [r[0] for r in wh["dim_provider"].where(F.col("provider_id") == provider_id).select("provider_key").collect()]
    low, high = (int(d.strftime("%Y%m%d")) for d in (start, end))
    found = fact_by_provider.where(F.col("provider_key").isin(keys) & F.col("date_key").between(low, high))
    return (
        found.join(F.broadcast(wh["dim_date"].select("date_key", "full_date")), "date_key", "left")
        .join(wh["dim_patient"].select("patient_key", "patient_id"), "patient_key", "left")
        .join(wh["dim_encounter_type"], "encounter_type_key", "left")
        .select("encounter_id", "full_date", "patient_id", "encounter_type_name", "total_allowed_amount")
    )


def care_episodes(src: dict[str, DataFrame], settings: WarehouseSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each patient's encounters chained into episodes that end after a gap without any.

    An encounter belongs to the episode if it starts no later than the
    readmission window after the end of an earlier one. An encounter without a
    discharge, or with one before its start, ends as it starts. Encounters
    that start on one day always belong together, so they are first reduced to
    one row per patient and day: however many encounters a patient has, the
    chaining handles no more rows of theirs than the calendar has days.
    """
    started = F.to_date("encounter_date")
    visits = (
        src["encounters"]
        .where(F.col("patient_id").isNotNull())
        .where(started.between(F.lit(settings.calendar_start), F.lit(settings.calendar_end)))
        .select("encounter_id", "patient_id", "encounter_type", "encounter_date", "discharge_date")
        .distinct()
    )
    bills = src["billing"].groupBy("encounter_id").agg(F.sum("allowed_amount").alias("billed"))

    def totals(count: Column, stays: Column, amount: str) -> list[Column]:
        return [
            count.cast("bigint").alias("encounters"),
            stays.cast("bigint").alias("inpatient_stays"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("total_allowed_amount"),
        ]

    daily = (
        visits.join(bills, "encounter_id", "left")
        .groupBy("patient_id", started.alias("day"))
        .agg(
            F.min("encounter_date").alias("first_start"),
            F.max(F.greatest("encounter_date", "discharge_date")).alias("last_end"),
            *totals(F.count("*"), F.count_if(F.col("encounter_type").eqNullSafe(settings.inpatient_type)), "billed"),
        )
    )
    in_order = Window.partitionBy("patient_id").orderBy("day")
    reach = F.max("last_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reach.isNull() | (F.col("first_start") > reach + F.expr(f"INTERVAL {settings.readmission_days} DAYS"))
    numbered = daily.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return (
        numbered.groupBy("patient_id", "episode")
        .agg(
            F.min("first_start").alias("episode_start"),
            F.max("last_end").alias("episode_end"),
            *totals(F.sum("encounters"), F.sum("inpatient_stays"), "total_allowed_amount"),
        )
        .drop("episode")
    )
