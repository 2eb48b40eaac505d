"""Test SQL (DuckDB dialect) stating what each job returns, over the landed tables; the tests compare the jobs with it."""

from __future__ import annotations

from waitlens.plans.model_sql import FACT_ED_WAIT_SQL

_F = f"({FACT_ED_WAIT_SQL})"
_PHYS = f"(SELECT *, CAST(substr(reporting_period, 1, 4) AS INTEGER) * 12 + CAST(substr(reporting_period, 5, 2) AS INTEGER) - 1 AS m FROM {_F} WHERE indicator_code = 'WT_PHYS_ASSESS')"
_BOTH = "avg_hours IS NOT NULL AND patient_volume IS NOT NULL"
_PAIRED = (
    f"sum(CASE WHEN {_BOTH} THEN avg_hours * patient_volume END) / NULLIF(sum(CASE WHEN {_BOTH} THEN patient_volume END), 0)"
)


def _period_of(m: str) -> str:
    return f"lpad(CAST({m} // 12 AS VARCHAR), 4, '0') || lpad(CAST({m} % 12 + 1 AS VARCHAR), 2, '0')"


HOSPITAL_RANK_WITHIN_REGION_MONTH_SQL = f"""
SELECT hospital_key, reporting_period, oh_region, avg_hours,
       CAST(rank() OVER (PARTITION BY oh_region, reporting_period ORDER BY avg_hours) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY oh_region, reporting_period) AS peers
FROM {_PHYS} WHERE avg_hours IS NOT NULL"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
SELECT a.hospital_key, a.reporting_period, a.avg_hours, b.avg_hours AS prev_hours, a.avg_hours - b.avg_hours AS change
FROM {_PHYS} a LEFT JOIN {_PHYS} b ON b.hospital_key = a.hospital_key AND b.m = a.m - 1"""

ROLLING_12_MONTH_WAIT_SQL = f"""
SELECT a.hospital_key, a.reporting_period,
       sum(CASE WHEN b.avg_hours IS NOT NULL AND b.patient_volume IS NOT NULL THEN b.avg_hours * b.patient_volume END)
         / NULLIF(sum(CASE WHEN b.avg_hours IS NOT NULL AND b.patient_volume IS NOT NULL THEN b.patient_volume END), 0) AS rolling_wait,
       CAST(count(*) FILTER (WHERE b.avg_hours IS NOT NULL AND b.patient_volume IS NOT NULL) AS INTEGER) AS months_used
FROM {_PHYS} a JOIN {_PHYS} b ON b.hospital_key = a.hospital_key AND b.m BETWEEN a.m - 11 AND a.m
GROUP BY a.hospital_key, a.reporting_period"""

YEAR_OVER_YEAR_REGION_SQL = f"""
WITH y AS (SELECT oh_region, CAST(substr(reporting_period, 1, 4) AS INTEGER) AS year, {_PAIRED} AS avg_wait
           FROM {_PHYS} GROUP BY 1, 2)
SELECT a.oh_region, a.year, a.avg_wait, b.avg_wait AS prev_wait, a.avg_wait - b.avg_wait AS change
FROM y a LEFT JOIN y b ON b.oh_region = a.oh_region AND b.year = a.year - 1"""

TOP_IMPROVERS_SQL = f"""
WITH y AS (SELECT hospital_key, substr(reporting_period, 1, 4) AS yr, {_PAIRED} AS w
           FROM {_PHYS} WHERE substr(reporting_period, 1, 4) IN ('2024', '2025') GROUP BY 1, 2),
wide AS (SELECT hospital_key, max(CASE WHEN yr = '2024' THEN w END) AS w2024, max(CASE WHEN yr = '2025' THEN w END) AS w2025
         FROM y GROUP BY 1)
SELECT hospital_key, w2024, w2025, w2024 - w2025 AS improvement,
       CAST(row_number() OVER (ORDER BY w2024 - w2025 DESC, hospital_key) AS INTEGER) AS position
FROM wide WHERE w2024 IS NOT NULL AND w2025 IS NOT NULL
ORDER BY improvement DESC, hospital_key LIMIT 10"""

CONSECUTIVE_MONTHS_OVER_TARGET_SQL = f"""
WITH low AS (SELECT hospital_key, CAST(substr(reporting_period, 1, 4) AS INTEGER) * 12 + CAST(substr(reporting_period, 5, 2) AS INTEGER) - 1 AS m, avg_hours
             FROM {_F} WHERE indicator_code = 'LOS_LOW_URGENCY'),
runs AS (SELECT hospital_key, grp, count(*) AS len, min(m) AS start FROM (
           SELECT hospital_key, m, m - row_number() OVER (PARTITION BY hospital_key ORDER BY m) AS grp FROM low WHERE avg_hours > 4)
         GROUP BY 1, 2),
best AS (SELECT hospital_key, len, start FROM (
           SELECT *, row_number() OVER (PARTITION BY hospital_key ORDER BY len DESC, start) AS rn FROM runs) WHERE rn = 1)
SELECT h.hospital_key, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_run,
       CASE WHEN b.start IS NOT NULL THEN {_period_of('b.start')} END AS run_start
FROM (SELECT DISTINCT hospital_key FROM low) h LEFT JOIN best b USING (hospital_key)"""

HOSPITAL_ATTRIBUTE_HISTORY_SQL = f"""
WITH mth AS (SELECT hospital_key, reporting_period, min({{'r': oh_region, 'p': peer_group}}) AS pair FROM {_F} GROUP BY 1, 2),
isl AS (SELECT *, row_number() OVER (PARTITION BY hospital_key ORDER BY reporting_period)
                 - row_number() OVER (PARTITION BY hospital_key, pair ORDER BY reporting_period) AS grp FROM mth)
SELECT hospital_key, min(reporting_period) AS valid_from, max(reporting_period) AS valid_to,
       pair.r AS oh_region, pair.p AS peer_group, CAST(count(*) AS INTEGER) AS months
FROM isl GROUP BY hospital_key, pair, grp"""

VOLUME_SHARE_BY_HOSPITAL_SQL = f"""
SELECT hospital_key, reporting_period, oh_region, patient_volume,
       sum(patient_volume) OVER (PARTITION BY oh_region, reporting_period) AS region_volume,
       patient_volume / NULLIF(sum(patient_volume) OVER (PARTITION BY oh_region, reporting_period), 0) AS share
FROM {_PHYS} WHERE patient_volume IS NOT NULL"""

MISSING_MONTH_GAPS_SQL = f"""
WITH mm AS (SELECT DISTINCT hospital_key, CAST(substr(reporting_period, 1, 4) AS INTEGER) * 12 + CAST(substr(reporting_period, 5, 2) AS INTEGER) - 1 AS m FROM {_F}),
span AS (SELECT hospital_key, min(m) AS lo, max(m) AS hi FROM mm GROUP BY 1),
cand AS (SELECT hospital_key, unnest(range(lo + 1, hi)) AS m FROM span WHERE hi - lo > 1)
SELECT c.hospital_key, {_period_of('c.m')} AS missing_period
FROM cand c WHERE NOT EXISTS (SELECT 1 FROM mm WHERE mm.hospital_key = c.hospital_key AND mm.m = c.m)"""

HOSPITAL_MONTH_COMPLETENESS_SQL = f"""
SELECT hospital_key, reporting_period,
       CAST(count(DISTINCT CASE WHEN indicator_code IN ('WT_PHYS_ASSESS','LOS_LOW_URGENCY','LOS_HIGH_URGENCY','LOS_ADMITTED') THEN indicator_code END) AS INTEGER) AS codes_reported,
       CAST(count(DISTINCT CASE WHEN indicator_code IN ('WT_PHYS_ASSESS','LOS_LOW_URGENCY','LOS_HIGH_URGENCY','LOS_ADMITTED') AND avg_hours IS NOT NULL THEN indicator_code END) AS INTEGER) AS codes_with_hours,
       count(DISTINCT CASE WHEN indicator_code IN ('WT_PHYS_ASSESS','LOS_LOW_URGENCY','LOS_HIGH_URGENCY','LOS_ADMITTED') AND avg_hours IS NOT NULL THEN indicator_code END) = 4 AS complete
FROM {_F} GROUP BY hospital_key, reporting_period"""

OVER_TARGET_RATE_BY_INDICATOR_MONTH_SQL = f"""
SELECT indicator_code, reporting_period, count(*) AS rows, count(*) FILTER (WHERE over_target_flag = 1) AS over_rows,
       count(*) FILTER (WHERE over_target_flag = 1) / count(*) AS rate
FROM {_F} GROUP BY indicator_code, reporting_period"""

PEER_GROUP_BENCHMARK_SQL = f"""
SELECT peer_group, reporting_period, {_PAIRED} AS avg_wait,
       count(DISTINCT CASE WHEN {_BOTH} THEN hospital_key END) AS hospitals
FROM {_PHYS} GROUP BY peer_group, reporting_period"""

EXACT_WAIT_PERCENTILES_SQL = f"""
WITH v AS (SELECT indicator_code, reporting_period, avg_hours,
                  row_number() OVER (PARTITION BY indicator_code, reporting_period ORDER BY avg_hours) AS i,
                  count(*) OVER (PARTITION BY indicator_code, reporting_period) AS n
           FROM {_F} WHERE avg_hours IS NOT NULL
             AND indicator_code IN ('WT_PHYS_ASSESS','LOS_LOW_URGENCY','LOS_HIGH_URGENCY','LOS_ADMITTED'))
SELECT indicator_code, reporting_period, max(n) AS n,
       max(CASE WHEN i = (n + 1) // 2 THEN avg_hours END) AS p50,
       max(CASE WHEN i = (9 * n + 9) // 10 THEN avg_hours END) AS p90
FROM v GROUP BY indicator_code, reporting_period"""

WAIT_ANOMALY_FLAGS_SQL = f"""
WITH p AS (SELECT hospital_key, reporting_period, avg_hours FROM {_PHYS} WHERE avg_hours IS NOT NULL),
md AS (SELECT hospital_key, quantile_cont(avg_hours, 0.5) AS med FROM p GROUP BY 1),
ma AS (SELECT p.hospital_key, quantile_cont(abs(p.avg_hours - md.med), 0.5) AS mad FROM p JOIN md USING (hospital_key) GROUP BY 1)
SELECT p.hospital_key, p.reporting_period, p.avg_hours, md.med, ma.mad, (p.avg_hours - md.med) / (1.4826 * ma.mad) AS z
FROM p JOIN md USING (hospital_key) JOIN ma USING (hospital_key)
WHERE ma.mad > 0 AND abs((p.avg_hours - md.med) / (1.4826 * ma.mad)) > 3.5"""
