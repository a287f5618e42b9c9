"""Declared column names and types of the raw sources and the warehouse tables.

Raw ids are 64-bit integers, timestamps carry no time zone, money is
decimal(12,2). Warehouse surrogate keys are 64-bit; date keys and stored
counts are 32-bit integers.
"""

from __future__ import annotations

SOURCE_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "specialties": (
        ("specialty_id", "bigint"),
        ("specialty_name", "string"),
    ),
    "departments": (
        ("department_id", "bigint"),
        ("department_name", "string"),
    ),
    "diagnosis_codes": (
        ("diagnosis_id", "bigint"),
        ("icd10_code", "string"),
        ("icd10_description", "string"),
    ),
    "procedure_codes": (
        ("procedure_id", "bigint"),
        ("cpt_code", "string"),
        ("cpt_description", "string"),
    ),
    "patients": (
        ("patient_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("gender", "string"),
        ("date_of_birth", "date"),
    ),
    "providers": (
        ("provider_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("specialty_id", "bigint"),
        ("department_id", "bigint"),
    ),
    "encounters": (
        ("encounter_id", "bigint"),
        ("patient_id", "bigint"),
        ("provider_id", "bigint"),
        ("encounter_type", "string"),
        ("encounter_date", "timestamp_ntz"),
        ("discharge_date", "timestamp_ntz"),
    ),
    "encounter_diagnoses": (
        ("encounter_id", "bigint"),
        ("diagnosis_id", "bigint"),
    ),
    "encounter_procedures": (
        ("encounter_id", "bigint"),
        ("procedure_id", "bigint"),
    ),
    "billing": (
        ("bill_id", "bigint"),
        ("encounter_id", "bigint"),
        ("allowed_amount", "decimal(12,2)"),
    ),
    "provider_snapshots": (
        ("provider_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("specialty_id", "bigint"),
        ("department_id", "bigint"),
        ("snapshot_date", "date"),
    ),
    "encounter_changes": (
        ("change_seq", "bigint"),
        ("op", "string"),
        ("encounter_id", "bigint"),
        ("patient_id", "bigint"),
        ("provider_id", "bigint"),
        ("encounter_type", "string"),
        ("encounter_date", "timestamp_ntz"),
        ("discharge_date", "timestamp_ntz"),
        ("changed_at", "timestamp_ntz"),
    ),
}

# Tables that other systems or later deliveries add to the sources.
LATER_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "late_bills": (*SOURCE_SCHEMAS["billing"], ("received_at", "timestamp_ntz")),
    "clinic_encounters": SOURCE_SCHEMAS["encounters"],
}

# The ten tables the star schema is built from.
STAR_INPUTS = (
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
)

WAREHOUSE_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_date": (
        ("date_key", "int"),
        ("full_date", "date"),
        ("day", "int"),
        ("month", "int"),
        ("year", "int"),
        ("quarter", "int"),
        ("week_of_year", "int"),
        ("day_of_week", "int"),
        ("is_weekend", "boolean"),
        ("month_name", "string"),
        ("quarter_name", "string"),
    ),
    "dim_patient": (
        ("patient_key", "bigint"),
        ("patient_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("gender", "string"),
        ("age_group", "string"),
    ),
    "dim_specialty": (
        ("specialty_key", "bigint"),
        ("specialty_id", "bigint"),
        ("specialty_name", "string"),
    ),
    "dim_department": (
        ("department_key", "bigint"),
        ("department_id", "bigint"),
        ("department_name", "string"),
    ),
    "dim_provider": (
        ("provider_key", "bigint"),
        ("provider_id", "bigint"),
        ("full_name", "string"),
        ("specialty_key", "bigint"),
        ("department_key", "bigint"),
        ("effective_date", "date"),
        ("end_date", "date"),
        ("is_current", "boolean"),
    ),
    "dim_encounter_type": (
        ("encounter_type_key", "bigint"),
        ("encounter_type_name", "string"),
    ),
    "dim_diagnosis": (
        ("diagnosis_key", "bigint"),
        ("diagnosis_id", "bigint"),
        ("icd10_code", "string"),
        ("description", "string"),
    ),
    "dim_procedure": (
        ("procedure_key", "bigint"),
        ("procedure_id", "bigint"),
        ("cpt_code", "string"),
        ("description", "string"),
    ),
    "fact_encounter": (
        ("encounter_key", "bigint"),
        ("encounter_id", "bigint"),
        ("patient_key", "bigint"),
        ("provider_key", "bigint"),
        ("encounter_type_key", "bigint"),
        ("date_key", "int"),
        ("total_allowed_amount", "decimal(12,2)"),
        ("diagnosis_count", "int"),
        ("procedure_count", "int"),
    ),
    "bridge_encounter_diagnosis": (
        ("encounter_key", "bigint"),
        ("diagnosis_key", "bigint"),
    ),
    "bridge_encounter_procedure": (
        ("encounter_key", "bigint"),
        ("procedure_key", "bigint"),
    ),
}



def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """The columns as a Spark DDL schema string, e.g. ``"id bigint, name string"``."""
    return ", ".join(f"{name} {type_}" for name, type_ in columns)


def names(columns: tuple[tuple[str, str], ...]) -> list[str]:
    """The column names, in order."""
    return [name for name, _ in columns]


# Dependency order of a build: dimensions, then the fact, then the bridges.
WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

# Required (NOT NULL) columns per warehouse table, primary keys included.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key", "full_date", "day", "month", "year"),
    "dim_patient": ("patient_key", "patient_id"),
    "dim_specialty": ("specialty_key", "specialty_id", "specialty_name"),
    "dim_department": ("department_key", "department_id", "department_name"),
    "dim_provider": (
        "provider_key",
        "provider_id",
        "full_name",
        "specialty_key",
        "department_key",
        "effective_date",
        "is_current",
    ),
    "dim_encounter_type": ("encounter_type_key", "encounter_type_name"),
    "dim_diagnosis": ("diagnosis_key", "diagnosis_id", "icd10_code"),
    "dim_procedure": ("procedure_key", "procedure_id", "cpt_code"),
    "fact_encounter": (
        "encounter_key",
        "patient_key",
        "provider_key",
        "encounter_type_key",
        "date_key",
    ),
    "bridge_encounter_diagnosis": ("encounter_key", "diagnosis_key"),
    "bridge_encounter_procedure": ("encounter_key", "procedure_key"),
}

# Primary and unique keys per warehouse table, single or composite.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "dim_date": (("date_key",), ("full_date",)),
    "dim_patient": (("patient_key",), ("patient_id",)),
    "dim_specialty": (("specialty_key",), ("specialty_id",), ("specialty_name",)),
    "dim_department": (("department_key",), ("department_id",)),
    "dim_provider": (("provider_key",),),
    "dim_encounter_type": (("encounter_type_key",), ("encounter_type_name",)),
    "dim_diagnosis": (("diagnosis_key",), ("diagnosis_id",)),
    "dim_procedure": (("procedure_key",), ("procedure_id",)),
    "fact_encounter": (("encounter_key",), ("encounter_id",)),
    "bridge_encounter_diagnosis": (("encounter_key", "diagnosis_key"),),
    "bridge_encounter_procedure": (("encounter_key", "procedure_key"),),
}

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_provider", "specialty_key", "dim_specialty", "specialty_key"),
    ("dim_provider", "department_key", "dim_department", "department_key"),
    ("fact_encounter", "patient_key", "dim_patient", "patient_key"),
    ("fact_encounter", "provider_key", "dim_provider", "provider_key"),
    ("fact_encounter", "encounter_type_key", "dim_encounter_type", "encounter_type_key"),
    ("fact_encounter", "date_key", "dim_date", "date_key"),
    ("bridge_encounter_diagnosis", "encounter_key", "fact_encounter", "encounter_key"),
    ("bridge_encounter_diagnosis", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_procedure", "encounter_key", "fact_encounter", "encounter_key"),
    ("bridge_encounter_procedure", "procedure_key", "dim_procedure", "procedure_key"),
)

# Longest allowed string per bounded warehouse column, in characters.
STRING_BOUNDS: tuple[tuple[str, str, int], ...] = (
    ("dim_patient", "first_name", 100),
    ("dim_patient", "last_name", 100),
    ("dim_patient", "gender", 1),
    ("dim_specialty", "specialty_name", 100),
    ("dim_department", "department_name", 100),
    ("dim_provider", "full_name", 150),
    ("dim_encounter_type", "encounter_type_name", 50),
    ("dim_diagnosis", "icd10_code", 10),
    ("dim_diagnosis", "description", 200),
    ("dim_procedure", "cpt_code", 10),
    ("dim_procedure", "description", 200),
    ("dim_date", "month_name", 20),
    ("dim_date", "quarter_name", 10),
)

# Largest magnitude a decimal(12,2) amount can hold is below this value.
AMOUNT_LIMIT = "10000000000.00"

# Patient genders the warehouse accepts, compared exactly.
VALID_GENDERS = ("M", "F", "O")
