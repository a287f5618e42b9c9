"""Dimensional warehouse for clinical encounter data, built on Spark DataFrames.

The package turns normalized hospital tables (patients, providers, encounters,
diagnosis and procedure links, bills) into a star schema: eight dimensions, an
encounter fact and two many-to-many bridges. It validates the load, keeps
provider history, loads in full, incrementally or as a stream, and answers
reporting questions on both the normalized tables and the star.

Subpackages:
    sources    -- declared table schemas and typed readers
    functions  -- reusable column expressions, dense keys and distributed ranks
    operators  -- dimensions, facts, bridges, analytics, quality checks, history
    plans      -- whole jobs: refresh, incremental loads, storage layouts
    streaming  -- restartable Structured Streaming loads
"""

from clinstar.settings import WarehouseSettings

__all__ = ["WarehouseSettings"]
