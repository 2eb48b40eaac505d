"""Test SQL (DuckDB dialect) stating what each job returns, over the landed tables; the tests compare the jobs with it."""

from __future__ import annotations

from waitlens.config import MART_GROUP, MART_MEASURES
from waitlens.plans.model_sql import MART_HOSPITAL_MONTH_SQL, STAGING_COLS, fact_from, mart_from, number, staging_all, utrim

# Legacy record layout: (field, zero-based start, end).
_LAYOUT = (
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
_BODY = "CASE WHEN ends_with(coalesce(line, ''), chr(13)) THEN left(line, length(line) - 1) ELSE coalesce(line, '') END"
_FIELDS = ", ".join(f"{utrim(f'substr(rpad({_BODY}, 133, chr(32)), {s + 1}, {e - s})')} AS {n}" for n, s, e in _LAYOUT)

FIXED_WIDTH_SCAN_SQL = f"SELECT source_file, line_no, {_FIELDS} FROM legacy_extract_lines WHERE {utrim(_BODY)} <> ''"

FIXED_WIDTH_TO_CSV_SQL = f"SELECT count(*) AS rows_written FROM legacy_extract_lines WHERE {utrim(_BODY)} <> ''"

FIXED_WIDTH_EXPORT_SQL = "SELECT source_file, line_no, " + " || ".join(
    f"rpad(coalesce({n}, ''), {e - s}, ' ')" for n, s, e in _LAYOUT
) + " AS line FROM ed_wait_extract"


def _legacy_number(name: str) -> str:
    return f"CASE WHEN NOT contains({name}, '%') THEN {number(name)} END"


LEGACY_FLAGGED_EXTRACT_SQL = f"""
WITH r AS (SELECT {_FIELDS} FROM legacy_extract_lines),
v AS (SELECT Hospital_Name AS hospital_name, OH_Region AS oh_region, Peer_Group AS peer_group,
             Reporting_Period AS reporting_period, Indicator_Code AS indicator_code,
             {_legacy_number('Avg_Hours')} AS avg_hours, {_legacy_number('Patient_Volume')} AS patient_volume,
             {_legacy_number('Pct_Within_Target')} AS pct_within_target, {_legacy_number('Target_Hours')} AS target_hours FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY hospital_name, reporting_period, indicator_code
        ORDER BY patient_volume DESC NULLS LAST, avg_hours NULLS LAST, pct_within_target NULLS LAST, target_hours NULLS LAST,
                 oh_region NULLS LAST, peer_group NULLS LAST) AS rn FROM v)
SELECT hospital_name, oh_region, peer_group, reporting_period, indicator_code, avg_hours, patient_volume, pct_within_target,
       target_hours,
       CAST(CASE WHEN avg_hours IS NOT NULL AND (target_hours IS NULL OR avg_hours > target_hours) THEN 1 ELSE 0 END AS INTEGER) AS over_target_flag
FROM b WHERE rn = 1"""

REPORT_EXPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY period_date NULLS FIRST, hospital_name NULLS FIRST, hospital_key NULLS FIRST,
                                      oh_region NULLS FIRST, peer_group NULLS FIRST, reporting_period NULLS FIRST) AS export_position
FROM ({MART_HOSPITAL_MONTH_SQL})"""

MART_RELOAD_TYPED_SQL = f"""
SELECT NULLIF(hospital_key, '') AS hospital_key, NULLIF(hospital_name, '') AS hospital_name, NULLIF(oh_region, '') AS oh_region,
       NULLIF(peer_group, '') AS peer_group, NULLIF(reporting_period, '') AS reporting_period, period_date,
       avg_wait_physician_hrs, avg_los_low_urgency_hrs, avg_los_high_urgency_hrs, avg_los_admitted_hrs, volume_physician_assess,
       volume_low_urgency, volume_high_urgency, volume_admitted, pct_within_target_low, pct_within_target_high,
       pct_within_target_admitted
FROM ({MART_HOSPITAL_MONTH_SQL})"""


def _mart_before(moment: str) -> str:
    landed = f"(SELECT * FROM ed_wait_extract WHERE received_at < TIMESTAMP '{moment}')"
    return mart_from(fact_from(f"SELECT {STAGING_COLS} FROM ({staging_all(landed)}) WHERE hospital_key <> ''"))


_MEASURES = [m[0] for m in MART_MEASURES]
REPORT_DELTA_EXPORT_SQL = f"""
WITH o AS (SELECT *, true AS present FROM ({_mart_before('2024-07-01 00:00:00')})),
n AS (SELECT *, true AS present FROM ({_mart_before('2024-08-01 00:00:00')}))
SELECT {', '.join(MART_GROUP)}, {', '.join(f'CASE WHEN n.present THEN n.{m} ELSE o.{m} END AS {m}' for m in _MEASURES)},
       CASE WHEN o.present IS NULL THEN 'insert' WHEN n.present IS NULL THEN 'delete' ELSE 'update' END AS change
FROM o FULL OUTER JOIN n USING ({', '.join(MART_GROUP)})
WHERE o.present IS NULL OR n.present IS NULL OR {' OR '.join(f'o.{m} IS DISTINCT FROM n.{m}' for m in _MEASURES)}"""
