"""Clinical thresholds and plausibility ranges used by the silver and gold builds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive plausible range of each vital-sign measure; values outside are
# treated as recording errors and nulled by the silver build.
VITAL_RANGES = {
    "blood_pressure_systolic": (70, 250),
    "blood_pressure_diastolic": (40, 150),
    "heart_rate": (30, 200),
    "temperature": (32.0, 43.0),
    "respiratory_rate": (8, 40),
    "oxygen_saturation": (70, 100),
}

# Dose statuses the silver build accepts, exactly as spelled by the source.
DOSE_STATUSES = ("Given", "Missed", "Refused", "Held")

# Minutes either way within which a given dose counts as on time in silver.
SILVER_ON_TIME_MINUTES = 60
# Minutes either way of the gold timeliness category "On Time".
GOLD_ON_TIME_MINUTES = 30
# Days after a discharge within which a new stay is a readmission.
READMISSION_DAYS = 30


def plausible(measure: str) -> Column:
    """The measure, or null when it lies outside its plausible range."""
    lo, hi = VITAL_RANGES[measure]
    c = F.col(measure)
    return F.when(c.between(lo, hi), c)
