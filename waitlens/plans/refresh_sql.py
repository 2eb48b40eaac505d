"""Test SQL (DuckDB dialect) for the refresh jobs, stating what each returns; the tests compare the jobs with it."""

from __future__ import annotations

from waitlens.plans.audits_sql import LEGACY_RAW
from waitlens.plans.model_sql import CLEAN_STAGING_SQL, STAGING_COLS, fact_from, staging_all

_LEGACY_STAGING = f"SELECT {STAGING_COLS} FROM ({staging_all(LEGACY_RAW)}) WHERE hospital_key <> ''"
_SAME = " AND ".join(f"s.{name} IS NOT DISTINCT FROM f.{name}" for name in STAGING_COLS.split(", "))

COMBINED_FEED_REFRESH_SQL = f"""
WITH e AS ({CLEAN_STAGING_SQL}), l AS ({_LEGACY_STAGING}), f AS ({fact_from("SELECT * FROM e UNION ALL SELECT * FROM l")}),
s AS (SELECT {STAGING_COLS}, bool_or(feed = 'extract') AS x, bool_or(feed = 'legacy') AS y
      FROM (SELECT *, 'extract' AS feed FROM e UNION ALL SELECT *, 'legacy' FROM l) GROUP BY ALL)
SELECT f.*, CASE WHEN x AND y THEN 'both' WHEN x THEN 'extract' ELSE 'legacy' END AS feed FROM f JOIN s ON {_SAME}"""
