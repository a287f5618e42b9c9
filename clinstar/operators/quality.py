"""Data-quality checks over the warehouse and its load.

Parquet tables enforce no primary key, unique, foreign key or CHECK rule, so
each declared constraint becomes a table-wide check. Every schema check
returns a report ``(table_name, rule, violations)`` with one row per rule,
zeros included. Each table is scanned once per check: all rules of a table are
computed in one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.functions.copies import dealt, gathered
from clinstar.functions.versions import versions_per_key
from clinstar.settings import DEFAULT_SETTINGS, WarehouseSettings
from clinstar.sources.schemas import (
    AMOUNT_LIMIT,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    STRING_BOUNDS,
    UNIQUE_KEYS,
    VALID_GENDERS,
)

REPORT_COLUMNS = ("table_name", "rule", "violations")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# A count rule: (check, table, rule name, condition marking a failing row).
CountRule = tuple[str, str, str, Column]
# A key rule: (check, table, rule name, key columns); it counts repeated key values.
KeyRule = tuple[str, str, str, tuple[str, ...]]

# Tables with about as many rows as there are patients, encounters or links.
LARGE_TABLES = ("dim_patient", "fact_encounter", "bridge_encounter_diagnosis", "bridge_encounter_procedure")


def _violations(rule: CountRule | KeyRule) -> Column:
    _, _, _, body = rule
    if isinstance(body, tuple):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in body])
        # Rows with every key column set, minus their distinct key values;
        # a multi-column distinct count skips rows with any NULL key column.
        return F.count_if(present) - F.count_distinct(*[F.col(c) for c in body])
    return F.count_if(body)


def _count_report(wh: dict[str, DataFrame], rules: list[CountRule | KeyRule]) -> DataFrame:
    """Failing-row counts for count and key rules, as ``(check, table_name, rule, violations)``.

    All rules of one table are computed in a single aggregate, so each table
    is scanned once however many rules and checks refer to it. Only the keys of
    large tables are counted apart: a shared aggregate would hold the counts of
    all rules once for every key value. Those of encounter keys are left to
    ``_encounter_key_counts``.
    """
    by_table: dict[str, list[CountRule | KeyRule]] = {}
    large_keys: list[KeyRule] = []
    for rule in rules:
        if isinstance(rule[3], tuple) and rule[3][0] == "encounter_key":
            continue
        apart = isinstance(rule[3], tuple) and rule[1] in LARGE_TABLES
        (large_keys if apart else by_table.setdefault(rule[1], [])).append(rule)
    parts = [_key_report(wh, large_keys)] if large_keys else []
    for table, table_rules in by_table.items():
        counts = wh[table].agg(
            *[_violations(rule).alias(f"_r{i}") for i, rule in enumerate(table_rules)]
        )
        stack = F.stack(
            F.lit(len(table_rules)),
            *[
                x
                for i, (check, _, name, _) in enumerate(table_rules)
                for x in (F.lit(check), F.lit(name), F.col(f"_r{i}").cast("bigint"))
            ],
        )
        parts.append(
            counts.select(stack.alias("check", "rule", "violations")).select(
                "check", F.lit(table).alias("table_name"), "rule", "violations"
            )
        )
    return _union(parts)


def _key_report(wh: dict[str, DataFrame], rules: list[KeyRule]) -> DataFrame:
    """What ``_count_report`` gives for key rules of large tables, whose values nearly all differ.

    Each key is counted on its own from its columns alone, so a task holds one
    part of the key values and nothing else.
    """
    parts = []
    for check, table, name, key in rules:
        repeated = _rows_per_value(wh[table], *key).agg(F.sum(F.col("count") - 1).alias("_all"))
        violations = F.coalesce("_all", F.lit(0)).cast("bigint").alias("violations")
        parts.append(repeated.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(name).alias("rule"), violations))
    return _union(parts)


def _rows_per_value(table: DataFrame, *key: str) -> DataFrame:
    """Every value of a key without NULLs and, as ``count``, its number of rows."""
    return dealt(table.select(*key).dropna(), key[0]).groupBy(*key).agg(F.count(F.lit(1)).alias("count"))


# The tables with an encounter key, the fact first, and what makes their rows unique.
_BY_ENCOUNTER = {
    table: next(key for key in UNIQUE_KEYS[table] if key[0] == "encounter_key")
    for table in ("fact_encounter", "bridge_encounter_diagnosis", "bridge_encounter_procedure")
}

# Counts that a report shows: (check, table, rule name, column with the count).
_REPEATS = [("check_unique", table, ",".join(key), f"_repeats_{table}") for table, key in _BY_ENCOUNTER.items()]
_ORPHANS = [("check_foreign_keys", table, column, f"_orphans_{table}_{column}") for table, column, _, _ in FOREIGN_KEYS]


def _encounter_key_counts(wh: dict[str, DataFrame]) -> DataFrame:
    """One row: repeated keys of the fact and bridges, and bridge rows without a fact.

    All of these compare rows with one encounter key, so the three tables are
    brought together once.
    """
    rows = [
        wh[table].select("encounter_key", F.lit(i).alias("_table"), F.col(key[-1]).cast("bigint").alias("_member"))
        for i, (table, key) in enumerate(_BY_ENCOUNTER.items())
    ]
    present = dealt(_union(rows).where(F.col("encounter_key").isNotNull()), "encounter_key")
    per_member = present.groupBy("encounter_key", "_table", "_member").agg(F.count(F.lit(1)).alias("_n"))
    repeats = F.when(F.col("_member").isNotNull(), F.col("_n") - 1)
    per_key = per_member.groupBy("encounter_key").agg(
        *(
            F.sum(F.when(F.col("_table") == i, value)).alias(f"{name}{i}")
            for i in range(len(_BY_ENCOUNTER))
            for name, value in (("_rows", F.col("_n")), ("_repeats", repeats))
        )
    )
    counts = {f"_repeats_{table}": F.col(f"_repeats{i}") for i, table in enumerate(_BY_ENCOUNTER)}
    for i, table in list(enumerate(_BY_ENCOUNTER))[1:]:
        counts[f"_orphans_{table}_encounter_key"] = F.when(F.col("_rows0").isNull(), F.col(f"_rows{i}"))
    return per_key.agg(*(F.sum(value).alias(name) for name, value in counts.items()))


def _shown(counts: DataFrame, rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """The columns of one row of counts as rows of a report, labelled by check."""
    rows = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias("violations"),
        )
        for check, table, rule, count in rules
    ]
    return counts.select(F.inline(F.array(*rows)))


def _without_check(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_COLUMNS)


def not_null_rules() -> list[CountRule]:
    return [
        ("check_not_null", t, c, F.col(c).isNull())
        for t, cols in REQUIRED_COLUMNS.items()
        for c in cols
    ]


def check_not_null(wh: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in the required columns of all eleven warehouse tables."""
    return _without_check(_count_report(wh, not_null_rules()))


def key_rules() -> list[KeyRule]:
    return [
        ("check_unique", table, ",".join(key), key)
        for table, keys in UNIQUE_KEYS.items()
        for key in keys
    ]


def check_unique(wh: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values: non-NULL rows minus their distinct key values, per key."""
    by_encounter = _shown(_encounter_key_counts(wh), _REPEATS)
    return _without_check(_count_report(wh, key_rules()).unionByName(by_encounter))


# References to dimensions; those to facts are in ``_encounter_key_counts``.
_MEMBER_KEYS = [found for found in FOREIGN_KEYS if found[3] != "encounter_key"]

_TARGETS = sorted({(parent, key) for _, _, parent, key in _MEMBER_KEYS})

# The place of each foreign key among those that refer to the same column.
_PLACES = [sum(other[2:] == found[2:] for other in _MEMBER_KEYS[:i]) for i, found in enumerate(_MEMBER_KEYS)]


def _references(wh: dict[str, DataFrame]) -> DataFrame:
    """``(target, value, place)``: every reference made to a dimension and, with a NULL ``place``, every value that exists.

    A row gives one entry for each of its references and for its own key, so
    each table is scanned once. ``target`` is the number of the referenced column.
    """
    entries: dict[str, list[Column]] = {}

    def entry(table: str, column: str, target: tuple[str, str], place: int | None) -> None:
        fields = (F.lit(_TARGETS.index(target)).alias("target"), F.col(column).cast("bigint").alias("value"))
        entries.setdefault(table, []).append(F.struct(*fields, F.lit(place).cast("int").alias("place")))

    for (table, column, *target), place in zip(_MEMBER_KEYS, _PLACES):
        entry(table, column, tuple(target), place)
    for parent, key in _TARGETS:
        entry(parent, key, (parent, key), None)
    stacked = [wh[table].select(F.inline(F.array(*found))) for table, found in entries.items()]
    return _union(stacked).where(F.col("value").isNotNull())


def check_foreign_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference has no row in the referenced table, per foreign key."""
    return _without_check(_shown(_encounter_key_counts(wh).crossJoin(_member_orphans(wh)), _ORPHANS))


def _member_orphans(wh: dict[str, DataFrame]) -> DataFrame:
    """One row: for each reference to a dimension the rows that refer to no member.

    References to one value are counted in each task before they are brought
    together, so a value that very many rows refer to costs one row a task.
    A value has one count for each foreign key that can refer to it.
    """
    counts = [F.count_if(F.col("place") == i).alias(f"_n{i}") for i in range(max(_PLACES) + 1)]
    per_value = _references(wh).groupBy("target", "value").agg(F.bool_or(F.col("place").isNull()).alias("exists"), *counts)
    return per_value.where(~F.col("exists")).agg(
        *(
            F.sum(F.when(F.col("target") == _TARGETS.index(tuple(target)), F.col(f"_n{place}"))).alias(f"_orphans_{table}_{column}")
            for (table, column, *target), place in zip(_MEMBER_KEYS, _PLACES)
        )
    )


def domain_rules() -> list[CountRule]:
    """The ten value rules; a NULL value passes every rule."""

    def outside(col: str, low: int, high: int | None = None) -> Column:
        c = F.col(col)
        bad = c < low if high is None else ~c.between(low, high)
        return F.coalesce(bad, F.lit(False))

    rules = [
        ("dim_date", "day", outside("day", 1, 31)),
        ("dim_date", "month", outside("month", 1, 12)),
        ("dim_date", "year", outside("year", 1900)),
        ("dim_date", "quarter", outside("quarter", 1, 4)),
        ("dim_date", "week_of_year", outside("week_of_year", 1, 53)),
        ("dim_date", "day_of_week", outside("day_of_week", 0, 6)),
        ("dim_patient", "gender", F.coalesce(~F.col("gender").isin(*VALID_GENDERS), F.lit(False))),
        ("fact_encounter", "total_allowed_amount", outside("total_allowed_amount", 0)),
        ("fact_encounter", "diagnosis_count", outside("diagnosis_count", 0)),
        ("fact_encounter", "procedure_count", outside("procedure_count", 0)),
    ]
    return [("check_domains", t, c, bad) for t, c, bad in rules]


def check_domains(wh: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the ten value rules, per rule."""
    return _without_check(_count_report(wh, domain_rules()))


def type_bound_rules() -> list[CountRule]:
    """Values longer or larger than their warehouse column type, before any narrowing.

    Lengths count Unicode characters. An amount breaks decimal(12,2) when its
    magnitude reaches ten billion; the fact holds NULL for such a total.
    """
    rules: list[CountRule] = [
        (
            "check_type_bounds",
            table,
            col,
            F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False)),
        )
        for table, col, limit in STRING_BOUNDS
    ]
    rules.append(
        (
            "check_type_bounds",
            "fact_encounter",
            "total_allowed_amount",
            F.coalesce(
                F.abs(F.col("total_allowed_amount")) >= F.lit(AMOUNT_LIMIT).cast("decimal(22,2)"),
                F.lit(True),
            ),
        )
    )
    return rules


def check_type_bounds(wh: dict[str, DataFrame]) -> DataFrame:
    """Over-long strings and over-large amounts, per bounded column."""
    return _without_check(_count_report(wh, type_bound_rules()))


def _counts_in_one_row(tables: dict[str, DataFrame]) -> DataFrame:
    """The row count of each table as a column of one row, named by its key in ``tables``.

    Each table is counted on its own; the counts are tagged, stacked and
    spread into columns by one aggregate over those few rows.
    """
    tagged = _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("_rows")).select(
                F.lit(alias).alias("_of"), "_rows"
            )
            for alias, df in tables.items()
        ]
    )
    return tagged.agg(
        *[F.max(F.when(F.col("_of") == alias, F.col("_rows"))).alias(alias) for alias in tables]
    )


def dq_row_counts(wh: dict[str, DataFrame]) -> DataFrame:
    """Rows of the fact and of both bridges, in one row."""
    return _counts_in_one_row(
        {
            "fact_rows": wh["fact_encounter"],
            "diagnosis_bridge_rows": wh["bridge_encounter_diagnosis"],
            "procedure_bridge_rows": wh["bridge_encounter_procedure"],
        }
    )


def dq_null_keys(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a patient key and lacking a provider key, in one scan."""
    return fact.agg(
        F.count_if(F.col("patient_key").isNull()).cast("bigint").alias("null_patient_keys"),
        F.count_if(F.col("provider_key").isNull()).cast("bigint").alias("null_provider_keys"),
    )


def dq_negative_revenue(fact: DataFrame) -> DataFrame:
    """Fact rows whose billed total is below zero."""
    return fact.agg(
        F.count_if(F.col("total_allowed_amount") < 0).cast("bigint").alias("negative_revenue")
    )


def dq_duplicate_encounters(fact: DataFrame) -> DataFrame:
    """encounter_ids occurring in more than one fact row, with their row count."""
    return _rows_per_value(fact, "encounter_id").where(F.col("count") > 1)


def dq_reconcile_counts(src: dict[str, DataFrame], wh: dict[str, DataFrame]) -> DataFrame:
    """Expected rows from the sources against actual warehouse rows, per loaded table.

    Nearly all source rows differ, so they are brought together by encounter
    before the different ones are counted.
    """

    def distinct_pairs(links: DataFrame, id_col: str) -> DataFrame:
        return gathered(links.select("encounter_id", id_col).dropna(), "encounter_id").distinct()

    pairs = [
        (
            "fact_encounter",
            gathered(src["encounters"].select("encounter_id"), "encounter_id").distinct(),
            wh["fact_encounter"],
        ),
        (
            "bridge_encounter_diagnosis",
            distinct_pairs(src["encounter_diagnoses"], "diagnosis_id"),
            wh["bridge_encounter_diagnosis"],
        ),
        (
            "bridge_encounter_procedure",
            distinct_pairs(src["encounter_procedures"], "procedure_id"),
            wh["bridge_encounter_procedure"],
        ),
    ]
    parts = [
        _counts_in_one_row({"expected": expected, "actual": actual}).select(
            F.lit(name).alias("table_name"),
            "expected",
            "actual",
            (F.col("expected") - F.col("actual")).alias("difference"),
        )
        for name, expected, actual in pairs
    ]
    return _union(parts)


# Checks whose violations stop a build from being published.
BLOCKING_CHECKS = ("check_not_null", "check_unique", "check_foreign_keys")


def load_rules() -> list[CountRule]:
    """The fact's missing-key and negative-total counts."""
    return [
        ("dq_null_keys", "fact_encounter", "null_patient_key", F.col("patient_key").isNull()),
        ("dq_null_keys", "fact_encounter", "null_provider_key", F.col("provider_key").isNull()),
        (
            "dq_negative_revenue",
            "fact_encounter",
            "negative_revenue",
            F.coalesce(F.col("total_allowed_amount") < 0, F.lit(False)),
        ),
    ]


def warehouse_validation_report(wh: dict[str, DataFrame]) -> DataFrame:
    """All schema checks plus the load checks of one build, labelled by check.

    Every rule of a table that is a count (not-null, uniqueness, domain, type
    bound, missing keys, negative totals) comes from one aggregate over that
    table; encounter keys, references to dimensions and repeated encounter ids
    add one aggregate each.
    """
    counted = _count_report(
        wh, not_null_rules() + key_rules() + domain_rules() + type_bound_rules() + load_rules()
    )

    duplicates = dq_duplicate_encounters(wh["fact_encounter"]).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    ).select(
        F.lit("dq_duplicate_encounters").alias("check"),
        F.lit("fact_encounter").alias("table_name"),
        F.lit("duplicate_encounter_id").alias("rule"),
        "violations",
    )
    return _union(
        [
            counted,
            _shown(_encounter_key_counts(wh).crossJoin(_member_orphans(wh)), _REPEATS + _ORPHANS),
            duplicates,
        ]
    )


def blocking_violations(report: DataFrame) -> DataFrame:
    """Rows of a validation report that forbid publishing the build.

    Besides the blocking checks these are billed totals that did not fit their
    column: the stored fact has lost them.
    """
    lost_totals = (F.col("check") == "check_type_bounds") & (F.col("rule") == "total_allowed_amount")
    return report.where((F.col("check").isin(*BLOCKING_CHECKS) | lost_totals) & (F.col("violations") > 0))


def dq_load_gate(
    encounters: DataFrame,
    patients: DataFrame,
    dim_provider: DataFrame,
    settings: WarehouseSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label each encounter with the warehouse rules it breaks.

    Returns ``(encounter_id, accepted, broken_rules)`` plus the encounter's
    columns, one row per encounter_id. Rules, in order: repeated_id,
    null_patient, unknown_patient, null_provider, unknown_provider,
    null_type, date_outside_calendar. ``patients`` has one row per patient, and
    only the current version of each provider is looked up. Both are joined as
    they are stored, so Spark can split the encounters of a patient or
    provider who has very many.
    """
    per_id = versions_per_key(encounters, "encounter_id")
    known_patients = patients.select("patient_id", F.lit(True).alias("_pat"))
    known_providers = dim_provider.where("is_current").select("provider_id", F.lit(True).alias("_prov"))
    flagged = per_id.join(known_patients, "patient_id", "left").join(
        known_providers, "provider_id", "left"
    )
    day = F.to_date("encounter_date")
    rules = [
        ("repeated_id", F.col("_versions") > 1),
        ("null_patient", F.col("patient_id").isNull()),
        ("unknown_patient", F.col("patient_id").isNotNull() & F.col("_pat").isNull()),
        ("null_provider", F.col("provider_id").isNull()),
        ("unknown_provider", F.col("provider_id").isNotNull() & F.col("_prov").isNull()),
        ("null_type", F.col("encounter_type").isNull()),
        (
            "date_outside_calendar",
            (day < F.lit(settings.calendar_start)) | (day > F.lit(settings.calendar_end)),
        ),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(
        "encounter_id",
        (F.size(broken) == 0).alias("accepted"),
        broken.alias("broken_rules"),
        "patient_id",
        "provider_id",
        "encounter_type",
        "encounter_date",
        "discharge_date",
    )
