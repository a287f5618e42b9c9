"""Fixed business parameters of the warehouse load.

Results must not depend on the session time zone or on today's date, so every
date the load uses is an explicit parameter with a fixed default.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class WarehouseSettings:
    # First and last day of the calendar dimension, both included.
    calendar_start: dt.date = dt.date(2010, 1, 1)
    calendar_end: dt.date = dt.date(2030, 12, 31)
    # Day on which patient ages are measured for the age band.
    as_of: dt.date = dt.date(2025, 1, 1)
    # Effective date of the first version of every provider.
    load_date: dt.date = dt.date(2010, 1, 1)
    # The encounter type that marks an inpatient stay, compared exactly.
    inpatient_type: str = "Inpatient"
    # Window after discharge within which a return counts as a readmission.
    readmission_days: int = 30


DEFAULT_SETTINGS = WarehouseSettings()
