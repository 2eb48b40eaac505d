"""Test SQL (DuckDB dialect) stating what each job returns, over the landed tables; the tests compare the jobs with it."""

from __future__ import annotations

from waitlens.plans.model_sql import FACT_ED_WAIT_SQL, MART_HOSPITAL_MONTH_SQL, utrim

_M = f"({MART_HOSPITAL_MONTH_SQL})"
_F = f"({FACT_ED_WAIT_SQL})"
_BOTH = "avg_wait_physician_hrs IS NOT NULL AND volume_physician_assess IS NOT NULL"
_PAIRED = (
    f"sum(CASE WHEN {_BOTH} THEN avg_wait_physician_hrs * volume_physician_assess END) / "
    f"NULLIF(sum(CASE WHEN {_BOTH} THEN volume_physician_assess END), 0)"
)
_ALL_WEIGHTS = "sum(avg_wait_physician_hrs * volume_physician_assess) / NULLIF(sum(volume_physician_assess), 0)"
_SNAPSHOT = f"(SELECT * FROM {_M} WHERE period_date = (SELECT max(period_date) FROM {_M}))"

WEIGHTED_WAIT_PAIRED_SQL = f"SELECT {_PAIRED} AS avg_wait, count(*) FILTER (WHERE {_BOTH}) AS rows_used FROM {_M}"
WEIGHTED_WAIT_ALL_WEIGHTS_SQL = f"SELECT {_ALL_WEIGHTS} AS avg_wait FROM {_M}"
MEAN_PCT_WITHIN_TARGET_LOW_SQL = f"SELECT avg(pct_within_target_low) AS pct_within, count(pct_within_target_low) AS rows_used FROM {_M}"
OVER_TARGET_SHARE_ALL_SQL = f"""
SELECT count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) / NULLIF(count(*), 0) AS share,
       count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) AS over_rows, count(*) AS total_rows FROM {_M}"""
OVER_TARGET_SHARE_REPORTED_SQL = f"""
SELECT NULLIF(count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4), 0) / NULLIF(count(avg_los_low_urgency_hrs), 0) AS share,
       count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) AS over_rows, count(avg_los_low_urgency_hrs) AS reported_rows FROM {_M}"""
ADMITTED_GAP_TO_TARGET_SQL = f"SELECT avg(coalesce(avg_los_admitted_hrs, 0) - 8) AS gap, avg(avg_los_admitted_hrs - 8) AS gap_skip_null FROM {_M}"
SNAPSHOT_COUNT_SQL = f"SELECT max(period_date) AS latest, count(*) AS rows FROM {_SNAPSHOT}"
WAIT_TREND_SQL = f"""
SELECT period_date, coalesce(sum(avg_wait_physician_hrs * volume_physician_assess), 0) AS w,
       coalesce(sum(volume_physician_assess), 0) AS v,
       coalesce(sum(avg_wait_physician_hrs * volume_physician_assess), 0) / NULLIF(coalesce(sum(volume_physician_assess), 0), 0) AS avg_wait
FROM {_M} GROUP BY period_date"""
WAIT_TREND_BY_REGION_SQL = f"SELECT period_date, oh_region, {_ALL_WEIGHTS} AS avg_wait FROM {_M} GROUP BY period_date, oh_region"
WAIT_BY_HOSPITAL_SQL = f"""
SELECT hospital_name, avg_wait, CAST(row_number() OVER (ORDER BY avg_wait DESC NULLS LAST, hospital_name) AS INTEGER) AS position
FROM (SELECT hospital_name, {_ALL_WEIGHTS} AS avg_wait FROM {_M} GROUP BY hospital_name)"""
LATEST_SNAPSHOT_SQL = f"SELECT * FROM {_SNAPSHOT}"
SLICE_REGION_MONTH_SQL = f"SELECT * FROM {_M} WHERE period_date = DATE '2023-03-01' AND oh_region = 'Central Lakes'"
REGION_BREAKDOWN_SQL = f"""
SELECT oh_region, wait, within, CAST(row_number() OVER (ORDER BY wait ASC NULLS LAST, oh_region) AS INTEGER) AS position
FROM (SELECT oh_region, avg(avg_wait_physician_hrs) AS wait, avg(pct_within_target_low) AS within
      FROM {_SNAPSHOT} WHERE oh_region IS NOT NULL AND oh_region <> '' GROUP BY oh_region)"""
ADMITTED_MATRIX_SQL = f"""
SELECT hospital_name, avg(avg_los_admitted_hrs) AS admitted_hrs, avg(coalesce(avg_los_admitted_hrs, 0) - 8) AS gap
FROM {_SNAPSHOT} GROUP BY hospital_name"""
KPI_SUMMARY_SQL = f"""
SELECT {_PAIRED} AS avg_wait, avg(pct_within_target_low) AS pct_within,
       count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) / count(*) AS over_share, count(*) AS rows
FROM {_M} WHERE period_date = DATE '2024-01-01' AND oh_region = 'Central Lakes' HAVING count(*) > 0"""
KPI_LATEST_SQL = f"""
SELECT max(period_date) AS latest,
       coalesce(sum(avg_wait_physician_hrs * volume_physician_assess), 0) / NULLIF(sum(volume_physician_assess), 0) AS trend_wait,
       avg(pct_within_target_low) AS pct_within,
       count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) / NULLIF(count(*), 0) AS over_share, count(*) AS rows
FROM {_SNAPSHOT}"""
DRILL_THROUGH_SQL = f"""
SELECT * FROM {_F} f WHERE EXISTS (SELECT 1 FROM {_M} m WHERE m.avg_wait_physician_hrs > 4
  AND m.hospital_key = f.hospital_key AND m.reporting_period = f.reporting_period)"""
SLICER_DOMAINS_SQL = f"""
SELECT 'region' AS kind, oh_region AS value, oh_region AS label,
       CAST(row_number() OVER (ORDER BY oh_region) AS INTEGER) AS position
FROM (SELECT DISTINCT oh_region FROM {_M} WHERE oh_region IS NOT NULL AND oh_region <> '')
UNION ALL
SELECT 'month', strftime(period_date, '%Y-%m-%d'), strftime(period_date, '%b %Y'),
       CAST(row_number() OVER (ORDER BY period_date) AS INTEGER)
FROM (SELECT DISTINCT period_date FROM {_M} WHERE period_date IS NOT NULL)"""
HOSPITAL_RANKING_SQL = f"""
SELECT hospital_key, hospital_name, oh_region, peer_group, reporting_period, avg_wait_physician_hrs,
       CAST(row_number() OVER (ORDER BY avg_wait_physician_hrs, hospital_key, oh_region, peer_group, reporting_period) AS INTEGER) AS position
FROM {_SNAPSHOT} WHERE avg_wait_physician_hrs IS NOT NULL"""
TOP_K_WAITS_SQL = f"""
SELECT hospital_key, hospital_name, oh_region, peer_group, avg_wait_physician_hrs,
       CAST(row_number() OVER (ORDER BY avg_wait_physician_hrs, hospital_key, oh_region, peer_group) AS INTEGER) AS position
FROM (SELECT * FROM {_SNAPSHOT} WHERE avg_wait_physician_hrs IS NOT NULL
      ORDER BY avg_wait_physician_hrs DESC, hospital_key, oh_region, peer_group LIMIT 12)"""
KPI_BY_REGION_MONTH_SQL = f"""
SELECT oh_region, reporting_period, {_PAIRED} AS avg_wait, avg(pct_within_target_low) AS pct_within,
       count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4) / count(*) AS over_share_all,
       NULLIF(count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4), 0) / NULLIF(count(avg_los_low_urgency_hrs), 0) AS over_share_reported,
       avg(coalesce(avg_los_admitted_hrs, 0) - 8) AS admitted_gap, count(*) AS rows
FROM {_M} GROUP BY oh_region, reporting_period"""
TARGET_ATTAINMENT_BY_PEER_GROUP_SQL = f"""
SELECT peer_group, reporting_period, avg(pct_within_target_low) AS pct_within,
       NULLIF(count(*) FILTER (WHERE avg_los_low_urgency_hrs > 4), 0) / NULLIF(count(avg_los_low_urgency_hrs), 0) AS over_share
FROM {_M} GROUP BY peer_group, reporting_period"""
REGION_PEER_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(oh_region, peer_group, reporting_period) WHEN 0 THEN 'region_peer_month' WHEN 2 THEN 'region_month'
            WHEN 6 THEN 'month' ELSE 'all' END AS level,
       oh_region, peer_group, reporting_period, {_PAIRED} AS avg_wait, count(*) AS rows
FROM {_M} GROUP BY GROUPING SETS ((oh_region, peer_group, reporting_period), (oh_region, reporting_period), (reporting_period), ())"""
MART_GRAIN_SPLIT_SQL = f"""
SELECT hospital_key, reporting_period, count(*) AS mart_rows FROM {_M} GROUP BY hospital_key, reporting_period HAVING count(*) > 1"""
DASHBOARD_REQUEST_KPIS_SQL = f"""
WITH m AS {_M},
req AS (
  SELECT request_id, {utrim('region')} AS r, month_label,
         ({utrim('region')} = '' OR lower({utrim('region')}) = 'all regions') AS all_r
  FROM dashboard_requests),
regions AS (SELECT DISTINCT oh_region FROM m),
labels AS (SELECT strftime(period_date, '%b %Y') AS label, min(period_date) AS d FROM m WHERE period_date IS NOT NULL GROUP BY 1),
resolved AS (
  SELECT q.request_id, q.all_r,
         CASE WHEN q.all_r THEN NULL ELSE coalesce((SELECT min(oh_region) FROM regions g WHERE lower(g.oh_region) = lower(q.r)), q.r) END AS region_used,
         CASE WHEN q.month_label IS NULL THEN (SELECT max(period_date) FROM m) ELSE (SELECT d FROM labels l WHERE l.label = q.month_label) END AS month_used
  FROM req q)
SELECT r.request_id, r.region_used, r.month_used,
  CASE WHEN count(m.period_date) > 0 THEN
    sum(CASE WHEN m.avg_wait_physician_hrs IS NOT NULL AND m.volume_physician_assess IS NOT NULL THEN m.avg_wait_physician_hrs * m.volume_physician_assess END)
    / NULLIF(sum(CASE WHEN m.avg_wait_physician_hrs IS NOT NULL AND m.volume_physician_assess IS NOT NULL THEN m.volume_physician_assess END), 0) END AS avg_wait,
  CASE WHEN count(m.period_date) > 0 THEN avg(m.pct_within_target_low) END AS pct_within,
  CASE WHEN count(m.period_date) > 0 THEN count(*) FILTER (WHERE m.avg_los_low_urgency_hrs > 4) / count(m.period_date) END AS over_share,
  count(m.period_date) AS rows
FROM resolved r LEFT JOIN m ON m.period_date = r.month_used AND (r.all_r OR lower(m.oh_region) = lower(r.region_used))
GROUP BY r.request_id, r.region_used, r.month_used"""
