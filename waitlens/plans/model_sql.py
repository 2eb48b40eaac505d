"""Test SQL (DuckDB dialect) for the model tables, stating what each job returns; the tests compare the jobs with it.

Each constant is a complete SELECT over the landed tables registered as views
under their own names (ed_wait_extract, hospital_aliases, indicator_labels).
The SQL states the same rules as the Spark operators, written independently.
"""

from __future__ import annotations

# Unicode White_Space characters, as an RE2 character class and as a trim set.
_WS_CLASS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WS_CHARS = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)"
    "||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
    "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)


def utrim(expr: str) -> str:
    return f"trim(coalesce({expr}, ''), {_WS_CHARS})"


def title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: CASE WHEN i = 1 "
        f"OR NOT regexp_full_match(substr({expr}, i - 1, 1), '\\p{{L}}') THEN upper(substr({expr}, i, 1)) "
        f"ELSE lower(substr({expr}, i, 1)) END), '')"
    )


def number(expr: str) -> str:
    t = utrim(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def period(expr: str) -> str:
    p = utrim(expr)
    cases = [
        ("[0-9]{6}", f"{p} || '01'", "%Y%m%d"),
        ("[0-9]{4}-[0-9]{2}", f"{p} || '-01'", "%Y-%m-%d"),
        ("[0-9]{1,2}/[0-9]{4}", f"'1/' || {p}", "%d/%m/%Y"),
        ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", p, "%Y-%m-%d"),
        ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", p, "%Y/%m/%d"),
        ("[0-9]{8}", p, "%Y%m%d"),
        ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", p, "%m/%d/%Y"),
        ("[A-Za-z]{3} [0-9]{4}", p, "%b %Y"),
        ("[A-Za-z]{4,9} [0-9]{4}", p, "%B %Y"),
    ]
    whens = " ".join(f"WHEN regexp_full_match({p}, '{rx}') THEN CAST(try_strptime({txt}, '{fmt}') AS DATE)" for rx, txt, fmt in cases)
    return f"CASE {whens} END"


def name_key(expr: str) -> str:
    return f"regexp_replace(lower({utrim(expr)}), '{_WS_CLASS}+', ' ', 'g')"


def display(expr: str) -> str:
    joined = f"replace(replace({title(expr)}, 'Of ', 'of '), 'And ', 'and ')"
    return f"replace(replace({joined}, 'St. Michael''S', 'St. Michael''s'), 'St Michaels', 'St. Michael''s')"


def staging_core(source: str = "ed_wait_extract") -> str:
    """Raw rows with their match key, canonical key, alias flag and parsed period."""
    return f"""
SELECT r.*, coalesce(a.canonical, r.name_key) AS hospital_key, a.canonical IS NOT NULL AS via_alias
FROM (
  SELECT e.*, {name_key('Hospital_Name')} AS name_key,
         {period('Reporting_Period')} AS period_date_p
  FROM {source} e
) r LEFT JOIN hospital_aliases a ON a.alias = r.name_key
"""


def staging_all(source: str = "ed_wait_extract") -> str:
    """Staging plus the landing columns, before the blank-key filter."""
    return f"""
SELECT s.source_file, s.line_no, s.received_at,
       s.hospital_key,
       {display('s.hospital_key')} AS hospital_name,
       {title(utrim('s.OH_Region'))} AS oh_region,
       {utrim('s.Peer_Group')} AS peer_group,
       coalesce(strftime(s.period_date_p, '%Y%m'), {utrim('s.Reporting_Period')}) AS reporting_period,
       s.period_date_p AS period_date,
       upper({utrim('s.Indicator_Code')}) AS indicator_code,
       l.indicator_label,
       CASE WHEN {number('s.Avg_Hours')} BETWEEN 0 AND 72 THEN {number('s.Avg_Hours')} END AS avg_hours,
       {number('s.Patient_Volume')} AS patient_volume,
       CASE WHEN {number("replace(coalesce(s.Pct_Within_Target, ''), '%', '')")} BETWEEN 0 AND 100
            THEN {number("replace(coalesce(s.Pct_Within_Target, ''), '%', '')")} END AS pct_within_target,
       {number('s.Target_Hours')} AS target_hours,
       s.via_alias
FROM ({staging_core(source)}) s
LEFT JOIN indicator_labels l ON l.indicator_code = upper({utrim('s.Indicator_Code')})
"""


STAGING_ALL_SQL = staging_all()

STAGING_COLS = (
    "hospital_key, hospital_name, oh_region, peer_group, reporting_period, period_date, indicator_code, "
    "indicator_label, avg_hours, patient_volume, pct_within_target, target_hours"
)

CLEAN_STAGING_SQL = f"SELECT {STAGING_COLS} FROM ({STAGING_ALL_SQL}) WHERE hospital_key <> ''"

FACT_ORDER_SQL = (
    "coalesce(patient_volume, 0) DESC NULLS LAST, avg_hours DESC NULLS LAST, pct_within_target DESC NULLS LAST, "
    "patient_volume DESC NULLS LAST, target_hours ASC NULLS LAST, oh_region ASC NULLS LAST, "
    "peer_group ASC NULLS LAST, period_date ASC NULLS LAST"
)


def fact_from(staging_sql: str) -> str:
    return f"""
SELECT {STAGING_COLS},
       CAST(CASE WHEN avg_hours IS NOT NULL AND target_hours IS NOT NULL AND avg_hours > target_hours THEN 1 ELSE 0 END AS INTEGER)
         AS over_target_flag
FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_key, reporting_period, indicator_code ORDER BY {FACT_ORDER_SQL}) AS rn
  FROM ({staging_sql}) WHERE period_date IS NOT NULL AND indicator_code IS NOT NULL AND hospital_key IS NOT NULL
) WHERE rn = 1
"""


FACT_ED_WAIT_SQL = fact_from(CLEAN_STAGING_SQL)


def mart_from(fact_sql: str) -> str:
    return f"""
SELECT hospital_key, hospital_name, oh_region, peer_group, reporting_period, period_date,
  max(CASE WHEN indicator_code = 'WT_PHYS_ASSESS' THEN avg_hours END) AS avg_wait_physician_hrs,
  max(CASE WHEN indicator_code = 'LOS_LOW_URGENCY' THEN avg_hours END) AS avg_los_low_urgency_hrs,
  max(CASE WHEN indicator_code = 'LOS_HIGH_URGENCY' THEN avg_hours END) AS avg_los_high_urgency_hrs,
  max(CASE WHEN indicator_code = 'LOS_ADMITTED' THEN avg_hours END) AS avg_los_admitted_hrs,
  max(CASE WHEN indicator_code = 'WT_PHYS_ASSESS' THEN patient_volume END) AS volume_physician_assess,
  max(CASE WHEN indicator_code = 'LOS_LOW_URGENCY' THEN patient_volume END) AS volume_low_urgency,
  max(CASE WHEN indicator_code = 'LOS_HIGH_URGENCY' THEN patient_volume END) AS volume_high_urgency,
  max(CASE WHEN indicator_code = 'LOS_ADMITTED' THEN patient_volume END) AS volume_admitted,
  max(CASE WHEN indicator_code = 'LOS_LOW_URGENCY' THEN pct_within_target END) AS pct_within_target_low,
  max(CASE WHEN indicator_code = 'LOS_HIGH_URGENCY' THEN pct_within_target END) AS pct_within_target_high,
  max(CASE WHEN indicator_code = 'LOS_ADMITTED' THEN pct_within_target END) AS pct_within_target_admitted
FROM ({fact_sql})
GROUP BY hospital_key, hospital_name, oh_region, peer_group, reporting_period, period_date
"""


MART_HOSPITAL_MONTH_SQL = mart_from(FACT_ED_WAIT_SQL)

DIM_HOSPITAL_SQL = f"""
SELECT hospital_key, hospital_name, oh_region, peer_group FROM (
  SELECT *, row_number() OVER (PARTITION BY hospital_key
    ORDER BY hospital_name ASC NULLS LAST, oh_region ASC NULLS LAST, peer_group ASC NULLS LAST) AS rn
  FROM ({CLEAN_STAGING_SQL})
) WHERE rn = 1
"""

DIM_PERIOD_SQL = f"""
SELECT DISTINCT reporting_period, period_date, CAST(year(period_date) AS INTEGER) AS report_year,
       CAST(month(period_date) AS INTEGER) AS report_month, strftime(period_date, '%Y-%m') AS year_month
FROM ({CLEAN_STAGING_SQL}) WHERE period_date IS NOT NULL
"""

DIM_INDICATOR_SQL = f"SELECT DISTINCT indicator_code, indicator_label, target_hours FROM ({CLEAN_STAGING_SQL})"


def quality_report_from(staging_sql: str, fact_sql: str, mart_sql: str) -> str:
    """The nine check rows over the given staging, fact and mart relations."""
    return f"""
WITH f AS ({fact_sql}), m AS ({mart_sql}), s AS ({staging_sql}),
c AS (SELECT (SELECT count(*) FROM f) AS n_fact, (SELECT count(*) FROM m) AS n_mart, (SELECT count(*) FROM s) AS n_stg,
             (SELECT count(*) FROM f WHERE avg_hours IS NULL) AS n_null,
             (SELECT count(*) FROM f WHERE avg_hours IS NOT NULL AND (avg_hours < 0 OR avg_hours > 72)) AS n_hours_out,
             (SELECT count(*) FROM (SELECT 1 FROM f GROUP BY hospital_key, reporting_period, indicator_code HAVING count(*) > 1)) AS n_dup,
             (SELECT count(*) FROM f WHERE pct_within_target IS NOT NULL AND (pct_within_target < 0 OR pct_within_target > 100)) AS n_pct_out,
             (SELECT count(*) FROM f WHERE period_date IS NULL) AS n_null_date),
checks AS (
  SELECT 1 AS check_order, 'row_count_fact' AS check_name, CASE WHEN n_fact >= 100 THEN 'PASS' ELSE 'FAIL' END AS status,
         'fact_ed_wait rows=' || n_fact AS detail FROM c
  UNION ALL SELECT 2, 'row_count_mart', CASE WHEN n_mart >= 50 THEN 'PASS' ELSE 'FAIL' END, 'mart_hospital_month rows=' || n_mart FROM c
  UNION ALL SELECT 3, 'null_avg_hours_threshold',
         CASE WHEN n_fact > 0 AND 100 * n_null <= 5 * n_fact THEN 'PASS' ELSE 'FAIL' END,
         CASE WHEN n_fact > 0 THEN 'null avg_hours pct=' || CAST(((20000 * n_null + n_fact) // (2 * n_fact)) / 100.0 AS DOUBLE) END FROM c
  UNION ALL SELECT 4, 'avg_hours_in_range', CASE WHEN n_hours_out = 0 THEN 'PASS' ELSE 'FAIL' END,
         'out_of_range rows (not between 0 and 72)=' || n_hours_out FROM c
  UNION ALL SELECT 5, 'no_duplicate_keys', CASE WHEN n_dup = 0 THEN 'PASS' ELSE 'FAIL' END, 'duplicate natural keys=' || n_dup FROM c
  UNION ALL SELECT 6, 'pct_within_target_range', CASE WHEN n_pct_out = 0 THEN 'PASS' ELSE 'FAIL' END,
         'pct_within_target outside 0-100=' || n_pct_out FROM c
  UNION ALL SELECT 7, 'period_date_coverage', CASE WHEN n_null_date = 0 THEN 'PASS' ELSE 'FAIL' END, 'null period_date rows=' || n_null_date FROM c
  UNION ALL SELECT 8, 'staging_to_fact_dedupe', CASE WHEN n_stg >= n_fact AND n_fact > 0 THEN 'PASS' ELSE 'FAIL' END,
         'stg=' || n_stg || ' fact=' || n_fact || ' removed=' || (n_stg - n_fact) FROM c)
SELECT CAST(check_order AS INTEGER) AS check_order, check_name, status, detail FROM checks
UNION ALL
SELECT 9, 'overall', CASE WHEN bool_and(status = 'PASS') THEN 'PASS' ELSE 'FAIL' END, NULL FROM checks
"""


QUALITY_REPORT_SQL = quality_report_from(CLEAN_STAGING_SQL, FACT_ED_WAIT_SQL, MART_HOSPITAL_MONTH_SQL)

INCREMENTAL_FACT_UPSERT_SQL = FACT_ED_WAIT_SQL

INCREMENTAL_FILE_INGEST_SQL = f"""
SELECT source_file, count(*) AS rows_loaded, count(*) FILTER (WHERE hospital_key <> '') AS staged_rows
FROM ({STAGING_ALL_SQL}) GROUP BY source_file"""

_NOT_REJECTED = """(SELECT e.* FROM ed_wait_extract e WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT source_file, line_no, verdict,
                        row_number() OVER (PARTITION BY source_file, line_no ORDER BY reviewed_at DESC, review_id DESC) AS rn
                 FROM submission_reviews) r
  WHERE r.rn = 1 AND r.verdict = 'reject' AND r.source_file = e.source_file AND r.line_no = e.line_no))"""
REVIEWED_FACT_REFRESH_SQL = fact_from(f"SELECT {STAGING_COLS} FROM ({staging_all(_NOT_REJECTED)}) WHERE hospital_key <> ''")

_LANDED = f"SELECT source_file, line_no, received_at, {STAGING_COLS} FROM ({STAGING_ALL_SQL}) WHERE hospital_key <> '' AND period_date IS NOT NULL"
_FLAG = "CAST(CASE WHEN avg_hours > target_hours THEN 1 ELSE 0 END AS INTEGER)"
FACT_VERSION_HISTORY_SQL = f"""
WITH s AS ({_LANDED}),
moments AS (SELECT DISTINCT hospital_key, reporting_period, indicator_code, received_at AS t FROM s),
states AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_key, reporting_period, indicator_code, t ORDER BY {FACT_ORDER_SQL}) AS rn
  FROM moments JOIN s USING (hospital_key, reporting_period, indicator_code) WHERE received_at <= t),
rows AS (SELECT t, {STAGING_COLS}, concat_ws('|', {', '.join(f"coalesce(CAST({name} AS VARCHAR), '-')" for name in STAGING_COLS.split(', '))}) AS whole
         FROM states WHERE rn = 1),
changes AS (SELECT *, lag(whole) OVER (PARTITION BY hospital_key, reporting_period, indicator_code ORDER BY t) AS before FROM rows)
SELECT {STAGING_COLS}, {_FLAG} AS over_target_flag,
       CAST(row_number() OVER k AS INTEGER) AS version, t AS valid_from, lead(t) OVER k AS valid_to
FROM changes WHERE before IS DISTINCT FROM whole
WINDOW k AS (PARTITION BY hospital_key, reporting_period, indicator_code ORDER BY t)"""

_REPAIRED = f"""
WITH RECURSIVE named AS (SELECT {name_key('alias')} AS alias, min({name_key('canonical')}) AS canonical FROM hospital_aliases
  WHERE {name_key('alias')} <> '' AND {name_key('canonical')} <> '' GROUP BY 1),
walk(alias, cur, path) AS (
  SELECT alias, canonical, [canonical] FROM named
  UNION ALL
  SELECT w.alias, n.canonical, list_append(w.path, n.canonical) FROM walk w JOIN named n ON n.alias = w.cur WHERE NOT list_contains(w.path, n.canonical))
SELECT alias, cur AS canonical FROM walk WHERE cur NOT IN (SELECT alias FROM named)"""
REPAIRED_ALIAS_REFRESH_SQL = FACT_ED_WAIT_SQL.replace("LEFT JOIN hospital_aliases a", f"LEFT JOIN ({_REPAIRED}) a")


def _present(name: str) -> str:
    return f"""SELECT hospital_key, {name} FROM (
  SELECT hospital_key, {name}, row_number() OVER (PARTITION BY hospital_key ORDER BY {name} = '', count(*) DESC, {name}) AS rn
  FROM f WHERE (hospital_key, reporting_period) IN (SELECT hospital_key, max(reporting_period) FROM f GROUP BY 1)
  GROUP BY hospital_key, {name}) WHERE rn = 1"""


_MEASURES = MART_HOSPITAL_MONTH_SQL[MART_HOSPITAL_MONTH_SQL.index("max(CASE") : MART_HOSPITAL_MONTH_SQL.index("FROM (")]
RESTATED_MART_SQL = f"""
WITH f AS ({FACT_ED_WAIT_SQL}), m AS (SELECT hospital_key, any_value(hospital_name) AS hospital_name, reporting_period, {_MEASURES} FROM f GROUP BY hospital_key, reporting_period)
SELECT hospital_key, hospital_name, oh_region, peer_group, reporting_period, CAST(strptime(reporting_period || '01', '%Y%m%d') AS DATE) AS period_date,
       m.* EXCLUDE (hospital_key, hospital_name, reporting_period)
FROM m JOIN ({_present('oh_region')}) USING (hospital_key) JOIN ({_present('peer_group')}) USING (hospital_key)"""
