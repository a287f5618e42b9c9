"""Plain SQL statements of what the warehouse queries return, for testing.

Each ``.sql`` file beside this module states one query's result over the raw
tables (registered as views under their names) in standard SQL that DuckDB
runs. Queries over the star refer to the warehouse tables by name; their
definitions are prefixed as common table expressions, so every statement
reads only the raw tables.
"""

from __future__ import annotations

from importlib.resources import files

# Warehouse tables and shared results, in the order their definitions may
# refer to one another.
DEFINITIONS = (
    "dim_date",
    "dim_specialty",
    "dim_department",
    "dim_patient",
    "dim_provider",
    "dim_encounter_type",
    "dim_diagnosis",
    "dim_procedure",
    "provider_history",
    "provider_version_on_date",
    "fact_encounter",
    "bridge_encounter_diagnosis",
    "bridge_encounter_procedure",
    "oltp_encounters_by_specialty",
    "star_encounters_by_specialty",
    "oltp_readmissions",
    "star_readmissions",
    "star_readmissions_integer_key",
    "check_not_null",
    "check_unique",
    "check_foreign_keys",
    "check_domains",
    "check_type_bounds",
    "dq_null_keys",
    "dq_negative_revenue",
)


# Packages whose folders hold statements, searched in this order.
_PACKAGES = ("clinstar.operators", "clinstar.plans", "clinstar.sources")


def sql_text(name: str) -> str:
    """The statement in ``name.sql`` as written."""
    for package in _PACKAGES:
        path = files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text().strip().rstrip(";")
    raise FileNotFoundError(f"no statement named {name}")


def with_definitions(main: str, upto: int | None = None) -> str:
    """``main`` prefixed with the warehouse definitions (the first ``upto`` of them)."""
    chosen = DEFINITIONS if upto is None else DEFINITIONS[:upto]
    if not chosen:
        return main
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in chosen)
    if main[:5].upper() == "WITH ":
        # The statement's own definitions follow the warehouse ones.
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"


def reference_sql(name: str) -> str:
    """The statement in ``name.sql`` with the warehouse definitions it may use."""
    upto = DEFINITIONS.index(name) if name in DEFINITIONS else None
    return with_definitions(sql_text(name), upto)
