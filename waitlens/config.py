"""Fixed values of the emergency-department wait-time model.

Everything that is specific to the wait-time data (indicator codes and their
targets, the wide mart layout, the legacy record layout, check thresholds)
lives here so that the operators stay generic.
"""

from __future__ import annotations

# The nine text columns of a landed extract, in file order.
RAW_COLUMNS = (
    "Hospital_Name",
    "OH_Region",
    "Peer_Group",
    "Reporting_Period",
    "Indicator_Code",
    "Avg_Hours",
    "Patient_Volume",
    "Pct_Within_Target",
    "Target_Hours",
)


# Legacy fixed-width record: (field, zero-based start, end), 133 characters.
FIXED_WIDTH_LAYOUT = (
    ("Hospital_Name", 0, 45),
    ("OH_Region", 45, 57),
    ("Peer_Group", 57, 75),
    ("Reporting_Period", 75, 85),
    ("Indicator_Code", 85, 103),
    ("Avg_Hours", 103, 111),
    ("Patient_Volume", 111, 119),
    ("Pct_Within_Target", 119, 127),
    ("Target_Hours", 127, 133),
)
RECORD_WIDTH = 133

# Indicator codes and their targets in hours.
WAIT_CODE = "WT_PHYS_ASSESS"
LOW_CODE = "LOS_LOW_URGENCY"
HIGH_CODE = "LOS_HIGH_URGENCY"
ADMITTED_CODE = "LOS_ADMITTED"
INDICATOR_CODES = (WAIT_CODE, LOW_CODE, HIGH_CODE, ADMITTED_CODE)

# Wide mart layout: (output column, indicator code, fact column), in column order.
MART_MEASURES = (
    ("avg_wait_physician_hrs", WAIT_CODE, "avg_hours"),
    ("avg_los_low_urgency_hrs", LOW_CODE, "avg_hours"),
    ("avg_los_high_urgency_hrs", HIGH_CODE, "avg_hours"),
    ("avg_los_admitted_hrs", ADMITTED_CODE, "avg_hours"),
    ("volume_physician_assess", WAIT_CODE, "patient_volume"),
    ("volume_low_urgency", LOW_CODE, "patient_volume"),
    ("volume_high_urgency", HIGH_CODE, "patient_volume"),
    ("volume_admitted", ADMITTED_CODE, "patient_volume"),
    ("pct_within_target_low", LOW_CODE, "pct_within_target"),
    ("pct_within_target_high", HIGH_CODE, "pct_within_target"),
    ("pct_within_target_admitted", ADMITTED_CODE, "pct_within_target"),
)

# Column lists of the model tables.
STAGING_COLUMNS = (
    "hospital_key",
    "hospital_name",
    "oh_region",
    "peer_group",
    "reporting_period",
    "period_date",
    "indicator_code",
    "indicator_label",
    "avg_hours",
    "patient_volume",
    "pct_within_target",
    "target_hours",
)
FACT_COLUMNS = STAGING_COLUMNS + ("over_target_flag",)
FACT_KEY = ("hospital_key", "reporting_period", "indicator_code")
MART_GROUP = ("hospital_key", "hospital_name", "oh_region", "peer_group", "reporting_period", "period_date")
MART_COLUMNS = MART_GROUP + tuple(m[0] for m in MART_MEASURES)

# Plausible ranges; values outside become missing during cleaning.
HOURS_RANGE = (0.0, 72.0)
PERCENT_RANGE = (0.0, 100.0)

# Dashboard constants: the low-urgency threshold (hours) and admitted target (hours).
LOW_URGENCY_THRESHOLD = 4.0
ADMITTED_TARGET = 8.0

# Data-quality thresholds.
MIN_FACT_ROWS = 100
MIN_MART_ROWS = 50
MAX_NULL_HOURS_PCT = 5.0

# Submissions are due this many days after the first day of the following month.
REPORTING_DEADLINE_DAYS = 60

# The dashboard's "no region filter" choice.
ALL_REGIONS = "All regions"
