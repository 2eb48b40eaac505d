"""Test SQL (DuckDB dialect) stating what each job returns, over the landed tables; the tests compare the jobs with it."""

from __future__ import annotations

from waitlens.plans.files_sql import FIXED_WIDTH_SCAN_SQL
from waitlens.plans.model_sql import (
    CLEAN_STAGING_SQL,
    FACT_ED_WAIT_SQL,
    FACT_ORDER_SQL,
    STAGING_ALL_SQL,
    STAGING_COLS,
    display,
    fact_from,
    name_key,
    number,
    period,
    staging_all,
    staging_core,
    title,
    utrim,
)

_STG = f"(SELECT * FROM ({STAGING_ALL_SQL}) WHERE hospital_key <> '')"
_CORE = f"(SELECT * FROM ({staging_core()}) WHERE hospital_key <> '')"
_DUE = "(CAST(try_strptime(reporting_period || '01', '%Y%m%d') AS DATE) + INTERVAL 1 MONTH + INTERVAL 60 DAY)"

HOSPITAL_NAME_RESOLUTION_SQL = f"""
SELECT s.raw_name, coalesce(a.canonical, s.k) AS hospital_key, {display('coalesce(a.canonical, s.k)')} AS hospital_name,
       a.canonical IS NOT NULL AS via_alias, coalesce(a.canonical, s.k) = '' AS dropped, s.rows
FROM (SELECT raw_name, {name_key('raw_name')} AS k, rows
      FROM (SELECT coalesce(Hospital_Name, '') AS raw_name, count(*) AS rows FROM ed_wait_extract GROUP BY 1)) s
LEFT JOIN hospital_aliases a ON a.alias = s.k"""

PERIOD_PARSE_AUDIT_SQL = f"""
SELECT raw_period, d AS period_date, coalesce(strftime(d, '%Y%m'), {utrim('raw_period')}) AS reporting_period,
       d IS NOT NULL AS parsed, rows
FROM (SELECT raw_period, {period('raw_period')} AS d, rows
      FROM (SELECT coalesce(Reporting_Period, '') AS raw_period, count(*) AS rows FROM ed_wait_extract GROUP BY 1))"""


def _numeric_audit(column: str, text: str, lo: float | None, hi: float | None) -> str:
    v = number(text)
    out = f"({v} IS NOT NULL AND NOT ({v} BETWEEN {lo} AND {hi}))" if lo is not None else "false"
    blank = f"({utrim(text)} = '')"
    return f"""
SELECT '{column}' AS column_name,
       count(*) FILTER (WHERE {blank}) AS blank,
       count(*) FILTER (WHERE NOT {blank} AND {v} IS NULL) AS unreadable,
       count(*) FILTER (WHERE {out}) AS out_of_range,
       count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {out}) AS usable
FROM {_CORE}"""


NUMERIC_COERCION_AUDIT_SQL = " UNION ALL ".join(
    [
        _numeric_audit("Avg_Hours", "Avg_Hours", 0, 72),
        _numeric_audit("Patient_Volume", "Patient_Volume", None, None),
        _numeric_audit("Pct_Within_Target", "replace(coalesce(Pct_Within_Target, ''), '%', '')", 0, 100),
        _numeric_audit("Target_Hours", "Target_Hours", None, None),
    ]
)

_REJECTED = f"""
SELECT source_file, line_no, received_at, 'blank_hospital' AS reason FROM ({STAGING_ALL_SQL}) WHERE hospital_key = ''
UNION ALL
SELECT source_file, line_no, received_at, 'unparsed_period' FROM {_STG} WHERE period_date IS NULL
UNION ALL
SELECT source_file, line_no, received_at, 'superseded' FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_key, reporting_period, indicator_code
    ORDER BY {FACT_ORDER_SQL}, received_at, source_file, line_no) AS rn
  FROM {_STG} WHERE period_date IS NOT NULL) WHERE rn > 1"""

REJECTED_ROWS_QUARANTINE_SQL = f"SELECT source_file, line_no, reason FROM ({_REJECTED})"

QUARANTINE_SUMMARY_SQL = f"""
SELECT q.*, l.landed_rows
FROM (SELECT strftime(received_at, '%Y%m') AS arrival_month, source_file, reason, count(*) AS quarantined_rows
      FROM ({_REJECTED}) GROUP BY ALL) q
JOIN (SELECT strftime(received_at, '%Y%m') AS arrival_month, source_file, count(*) AS landed_rows
      FROM ed_wait_extract GROUP BY ALL) l USING (arrival_month, source_file)"""

ALIAS_COVERAGE_SQL = f"""
SELECT *, alias_rows / rows AS alias_row_share, alias_hospitals / hospitals AS alias_hospital_share
FROM (SELECT strftime(received_at, '%Y%m') AS arrival_month, count(*) AS rows, count(*) FILTER (WHERE via_alias) AS alias_rows,
             count(*) FILTER (WHERE unknown) AS unknown_rows, count(DISTINCT hospital_key) AS hospitals,
             count(DISTINCT hospital_key) FILTER (WHERE via_alias) AS alias_hospitals,
             count(DISTINCT hospital_key) FILTER (WHERE unknown) AS unknown_hospitals
      FROM (SELECT *, hospital_key NOT IN (SELECT canonical FROM hospital_aliases) AS unknown FROM {_STG}) GROUP BY 1)"""

UNKNOWN_INDICATOR_ROWS_SQL = f"""
SELECT s.indicator_code, s.rows, s.hospitals, coalesce(f.in_fact, 0) AS in_fact
FROM (SELECT indicator_code, count(*) AS rows, count(DISTINCT hospital_key) AS hospitals FROM {_STG}
      WHERE indicator_code NOT IN (SELECT indicator_code FROM indicator_labels) GROUP BY 1) s
LEFT JOIN (SELECT indicator_code, count(*) AS in_fact FROM ({FACT_ED_WAIT_SQL}) GROUP BY 1) f USING (indicator_code)"""

ALIAS_TABLE_VALIDATION_SQL = f"""
SELECT alias, 'not_normalized' AS issue, canonical FROM hospital_aliases WHERE alias <> {name_key('alias')}
UNION ALL
SELECT alias, 'chained', canonical FROM hospital_aliases WHERE canonical IN (SELECT alias FROM hospital_aliases)
UNION ALL
SELECT alias, 'self', canonical FROM hospital_aliases WHERE alias = canonical"""

ALIAS_CHAIN_CLOSURE_SQL = """
WITH RECURSIVE walk(alias, cur, hops, path) AS (
  SELECT alias, canonical, 1, [canonical] FROM hospital_aliases
  UNION ALL
  SELECT w.alias, a.canonical, w.hops + 1, list_append(w.path, a.canonical)
  FROM walk w JOIN hospital_aliases a ON a.alias = w.cur
  WHERE NOT list_contains(w.path, a.canonical)
),
last AS (SELECT alias, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY alias)
SELECT alias,
       CASE WHEN cur IN (SELECT alias FROM hospital_aliases) THEN NULL ELSE cur END AS final_canonical,
       CAST(CASE WHEN cur IN (SELECT alias FROM hospital_aliases) THEN NULL ELSE hops END AS INTEGER) AS hops,
       cur IN (SELECT alias FROM hospital_aliases) AS cycle
FROM last"""

DUPLICATE_SUBMISSION_REPORT_SQL = f"""
WITH v AS (SELECT * FROM {_STG} WHERE period_date IS NOT NULL),
k AS (SELECT hospital_key, reporting_period, indicator_code, count(*) AS rows,
             count(DISTINCT {{'h': avg_hours, 'v': patient_volume, 'p': pct_within_target}}) AS variants
      FROM v GROUP BY 1, 2, 3 HAVING count(*) > 1),
r AS (SELECT hospital_key, reporting_period, indicator_code, coalesce(patient_volume, 0) AS vol, avg_hours,
             row_number() OVER (PARTITION BY hospital_key, reporting_period, indicator_code
               ORDER BY coalesce(patient_volume, 0) DESC, avg_hours DESC NULLS LAST) AS rn FROM v)
SELECT k.hospital_key, k.reporting_period, k.indicator_code, k.rows, k.variants,
       (r1.vol IS NOT DISTINCT FROM r2.vol AND r1.avg_hours IS NOT DISTINCT FROM r2.avg_hours) AS best_tie
FROM k
JOIN r r1 ON r1.rn = 1 AND r1.hospital_key = k.hospital_key AND r1.reporting_period = k.reporting_period AND r1.indicator_code = k.indicator_code
JOIN r r2 ON r2.rn = 2 AND r2.hospital_key = k.hospital_key AND r2.reporting_period = k.reporting_period AND r2.indicator_code = k.indicator_code"""

CONFLICTING_HOSPITAL_ATTRIBUTES_SQL = f"""
SELECT hospital_key, count(DISTINCT oh_region) AS regions, count(DISTINCT peer_group) AS peer_groups, count(*) AS rows
FROM {_STG} GROUP BY hospital_key HAVING count(DISTINCT oh_region) > 1 OR count(DISTINCT peer_group) > 1"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT source_file, line_no, count(*) AS copies FROM ed_wait_extract
GROUP BY Hospital_Name, OH_Region, Peer_Group, Reporting_Period, Indicator_Code, Avg_Hours, Patient_Volume,
         Pct_Within_Target, Target_Hours, source_file, line_no, received_at
HAVING count(*) > 1"""

SUBMISSION_FILE_MANIFEST_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines, min(received_at) AS received_from,
       max(received_at) AS received_to, count(DISTINCT CASE WHEN hospital_key <> '' THEN hospital_key END) AS hospitals,
       count(*) FILTER (WHERE hospital_key = '') AS blank_hospital,
       count(*) FILTER (WHERE hospital_key <> '' AND period_date IS NULL) AS unparsed_period
FROM ({STAGING_ALL_SQL}) GROUP BY source_file"""

CATEGORY_SPELLING_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM {_CORE}),
v AS (
  SELECT 'OH_Region' AS column_name, coalesce(OH_Region, '') AS raw_value, {title(utrim('OH_Region'))} AS cleaned FROM s
  UNION ALL SELECT 'Peer_Group', coalesce(Peer_Group, ''), {utrim('Peer_Group')} FROM s
  UNION ALL SELECT 'Indicator_Code', coalesce(Indicator_Code, ''), upper({utrim('Indicator_Code')}) FROM s)
SELECT column_name, raw_value, cleaned,
       CASE WHEN column_name = 'Indicator_Code' THEN cleaned IN (SELECT indicator_code FROM indicator_labels) END AS known,
       count(*) AS rows
FROM v GROUP BY column_name, raw_value, cleaned"""

LEGACY_RECORD_AUDIT_SQL = f"""
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE {utrim('line')} = '') AS blank,
       count(*) FILTER (WHERE {utrim('line')} <> '' AND length(body) < 133) AS short,
       count(*) FILTER (WHERE length(body) > 133) AS long,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS with_cr
FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
      FROM legacy_extract_lines)
GROUP BY source_file"""

SUBMISSION_LATENCY_SQL = f"""
SELECT reporting_period, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE received_at > {_DUE}) AS late_rows
FROM {_STG} WHERE period_date IS NOT NULL GROUP BY reporting_period"""

_EARLY_STAGING = f"SELECT {STAGING_COLS} FROM {_STG} WHERE period_date IS NOT NULL AND received_at <= {_DUE}"
LATE_RESUBMISSION_CHANGES_SQL = f"""
SELECT f.hospital_key, f.reporting_period, f.indicator_code,
       CASE WHEN e.hospital_key IS NULL THEN 'late_only' ELSE 'changed' END AS status,
       e.avg_hours AS early_hours, f.avg_hours AS final_hours
FROM ({FACT_ED_WAIT_SQL}) f
LEFT JOIN ({fact_from(_EARLY_STAGING)}) e
  ON e.hospital_key = f.hospital_key AND e.reporting_period = f.reporting_period AND e.indicator_code = f.indicator_code
WHERE e.hospital_key IS NULL
   OR e.avg_hours IS DISTINCT FROM f.avg_hours OR e.patient_volume IS DISTINCT FROM f.patient_volume
   OR e.pct_within_target IS DISTINCT FROM f.pct_within_target"""

LATE_ARRIVAL_TREND_SQL = f"""
SELECT *, (late_only_rows + changed_rows) / rows AS late_share
FROM (SELECT f.oh_region, f.reporting_period, count(*) AS rows, count(*) FILTER (WHERE l.status = 'late_only') AS late_only_rows,
             count(*) FILTER (WHERE l.status = 'changed') AS changed_rows
      FROM ({FACT_ED_WAIT_SQL}) f LEFT JOIN ({LATE_RESUBMISSION_CHANGES_SQL}) l USING (hospital_key, reporting_period, indicator_code)
      GROUP BY 1, 2)"""

_AS_OF_SOURCE = "(SELECT * FROM ed_wait_extract WHERE received_at <= TIMESTAMP '2023-06-30 23:59:59')"
AS_OF_FACT_SNAPSHOT_SQL = fact_from(f"SELECT {STAGING_COLS} FROM ({staging_all(_AS_OF_SOURCE)}) WHERE hospital_key <> ''")

LEGACY_RAW = (
    "(SELECT NULL AS source_file, NULL AS line_no, NULL AS received_at, * EXCLUDE (source_file, line_no) "
    f"FROM ({FIXED_WIDTH_SCAN_SQL}))"
)
_LEGACY_FACT = fact_from(f"SELECT {STAGING_COLS} FROM ({staging_all(LEGACY_RAW)}) WHERE hospital_key <> ''")
FEED_RECONCILIATION_SQL = f"""
WITH l AS (SELECT * FROM ({_LEGACY_FACT}) WHERE reporting_period BETWEEN '201801' AND '202112'),
x AS (SELECT * FROM ({FACT_ED_WAIT_SQL}) WHERE reporting_period BETWEEN '201801' AND '202112')
SELECT coalesce(l.hospital_key, x.hospital_key) AS hospital_key, coalesce(l.reporting_period, x.reporting_period) AS reporting_period,
       coalesce(l.indicator_code, x.indicator_code) AS indicator_code,
       CASE WHEN x.hospital_key IS NULL THEN 'legacy_only' WHEN l.hospital_key IS NULL THEN 'extract_only'
            WHEN l.avg_hours IS NOT DISTINCT FROM x.avg_hours AND l.patient_volume IS NOT DISTINCT FROM x.patient_volume
             AND l.pct_within_target IS NOT DISTINCT FROM x.pct_within_target AND l.target_hours IS NOT DISTINCT FROM x.target_hours
            THEN 'equal' ELSE 'differ' END AS status,
       l.avg_hours AS legacy_hours, x.avg_hours AS extract_hours
FROM l FULL OUTER JOIN x ON l.hospital_key = x.hospital_key AND l.reporting_period = x.reporting_period AND l.indicator_code = x.indicator_code"""


def _grams(text: str) -> str:
    return f"list_distinct(list_transform(range(1, length({text}) - 1), lambda i: substr({text}, i, 3)))"


ALIAS_SUGGESTIONS_SQL = f"""
WITH k AS (SELECT hospital_key, count(*) AS rows, {_grams('hospital_key')} AS kg FROM ({CLEAN_STAGING_SQL}) s
           WHERE NOT EXISTS (SELECT 1 FROM hospital_aliases a WHERE a.canonical = s.hospital_key) GROUP BY hospital_key),
t AS (SELECT DISTINCT canonical, {_grams('canonical')} AS tg FROM hospital_aliases a
      WHERE canonical IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospital_aliases b WHERE b.alias = a.canonical AND b.canonical <> b.alias)),
p AS (SELECT hospital_key, canonical, len(list_intersect(kg, tg)) / least(len(kg), len(tg)) AS score,
             abs(length(hospital_key) - length(canonical)) AS apart
      FROM k, t WHERE len(kg) > 0 AND len(tg) > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY hospital_key ORDER BY score DESC, apart, canonical) AS rn FROM p WHERE score >= 0.8)
SELECT k.hospital_key, b.canonical AS suggested_key, b.score, k.rows
FROM k LEFT JOIN b ON b.hospital_key = k.hospital_key AND b.rn = 1"""


_KEY = "hospital_key, reporting_period, indicator_code"
_LANDED = f"SELECT source_file, line_no, received_at, {STAGING_COLS} FROM ({STAGING_ALL_SQL}) WHERE hospital_key <> '' AND period_date IS NOT NULL"
_WHOLE = "concat_ws('|', " + ", ".join(f"coalesce(CAST({name} AS VARCHAR), '-')" for name in STAGING_COLS.split(", ")) + ")"
REVIEWED_VALUE_AS_OF_SQL = f"""
WITH s AS (SELECT *, {_WHOLE} AS whole FROM ({_LANDED})),
line AS (SELECT DISTINCT source_file, line_no, {_KEY}, avg_hours AS line_hours, whole AS line_whole FROM s),
asked AS (SELECT review_id, reviewed_at, {_KEY}, line_hours, line_whole FROM submission_reviews JOIN line USING (source_file, line_no)),
stood AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {FACT_ORDER_SQL}) AS rn
  FROM asked JOIN s USING ({_KEY}) WHERE received_at <= reviewed_at) WHERE rn = 1)
SELECT r.review_id, r.verdict, r.reviewed_at, a.hospital_key, a.reporting_period, a.indicator_code, a.line_hours,
       f.avg_hours AS fact_hours, f.patient_volume AS fact_volume,
       CASE WHEN a.review_id IS NOT NULL THEN coalesce(f.whole = a.line_whole, false) END AS line_stood
FROM submission_reviews r LEFT JOIN asked a USING (review_id) LEFT JOIN stood f USING (review_id)"""

FILE_WITHDRAWAL_IMPACT_SQL = f"""
WITH s AS (SELECT *, {_WHOLE} AS whole FROM ({_LANDED})),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {FACT_ORDER_SQL}) AS rn FROM s) WHERE rn = 1),
only_file AS (SELECT {_KEY}, any_value(s.source_file) AS source_file FROM f JOIN s USING ({_KEY}, whole) GROUP BY ALL HAVING count(DISTINCT s.source_file) = 1),
impact AS (SELECT o.source_file, o.hospital_key, NOT EXISTS (
    SELECT 1 FROM s WHERE s.hospital_key = o.hospital_key AND s.reporting_period = o.reporting_period
      AND s.indicator_code = o.indicator_code AND s.source_file <> o.source_file) AS lost FROM only_file o)
SELECT e.source_file, count(*) FILTER (WHERE lost) AS lost_rows, count(*) FILTER (WHERE NOT lost) AS changed_rows, count(DISTINCT hospital_key) AS hospitals
FROM (SELECT DISTINCT source_file FROM ed_wait_extract) e LEFT JOIN impact i ON i.source_file = e.source_file GROUP BY e.source_file"""

COLUMN_DRIFT_SQL = f"""
WITH s AS (SELECT received_at, {STAGING_COLS} FROM ({STAGING_ALL_SQL}) WHERE hospital_key <> ''),
v AS ({" UNION ALL ".join(f"SELECT '{name}' AS column_name, indicator_code, strftime(received_at, '%Y%m') AS month, {name} AS x FROM s WHERE {name} IS NOT NULL"
      for name in ("avg_hours", "patient_volume", "pct_within_target", "target_hours"))}),
m AS (SELECT *, lag(month) OVER k AS previous_month, lag(n) OVER k AS previous_n FROM (
  SELECT column_name, indicator_code, month, count(*) AS n FROM v GROUP BY ALL) WINDOW k AS (PARTITION BY column_name, indicator_code ORDER BY month)),
both_months AS (
  SELECT m.column_name, m.indicator_code, m.month AS arrival_month, x, CAST(v.month = m.month AS INTEGER) AS later
  FROM m JOIN v ON v.column_name = m.column_name AND v.indicator_code = m.indicator_code AND v.month IN (m.month, m.previous_month)
  WHERE m.previous_month IS NOT NULL),
cumulative AS (SELECT DISTINCT column_name, indicator_code, arrival_month, x, sum(later) OVER w AS a, sum(1 - later) OVER w AS b FROM both_months
  WINDOW w AS (PARTITION BY column_name, indicator_code, arrival_month ORDER BY x RANGE UNBOUNDED PRECEDING))
SELECT c.column_name, c.indicator_code, c.arrival_month, any_value(m.previous_month) AS previous_month, any_value(m.n) AS n, any_value(m.previous_n) AS previous_n,
       max(abs(a / m.n - b / m.previous_n)) AS distance
FROM cumulative c JOIN m ON m.column_name = c.column_name AND m.indicator_code = c.indicator_code AND m.month = c.arrival_month
GROUP BY c.column_name, c.indicator_code, c.arrival_month"""

CONTRADICTORY_TARGET_SHARES_SQL = f"""
SELECT * FROM (SELECT hospital_key, reporting_period, indicator_code, avg_hours, target_hours, pct_within_target,
                      greatest(0, 100 * (1 - avg_hours / target_hours)) AS least_pct, least(100, 100 * (72 - avg_hours) / (72 - target_hours)) AS greatest_pct
               FROM ({FACT_ED_WAIT_SQL}) WHERE target_hours > 0 AND target_hours < 72 AND avg_hours IS NOT NULL)
WHERE pct_within_target < least_pct - 0.5 OR pct_within_target > greatest_pct + 0.5"""
