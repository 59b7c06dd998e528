"""Reference SQL (DuckDB dialect) for the delivery jobs, used by the tests only."""

from tessera.plans.feeds_sql import _iso, _norm

BASE_ROW_CHECKS = f"""
WITH v AS (
  SELECT record_id, {_norm('region')} AS region_norm, {_iso('month')} AS month_date, released_at, nights_spent
  FROM base_panel
),
r AS (
  SELECT v.*,
         EXISTS (SELECT 1 FROM v w WHERE w.region_norm = v.region_norm AND w.month_date = v.month_date
                 AND (w.released_at > v.released_at OR (w.released_at = v.released_at AND w.record_id > v.record_id))) AS sup,
         v.region_norm IN (SELECT code2 FROM area_codes) AS known
  FROM v
)
SELECT record_id, region_norm, month_date,
       CASE WHEN month_date IS NULL OR day(month_date) <> 1 THEN 'bad_month'
            WHEN NOT known THEN 'unknown_region'
            WHEN sup THEN 'superseded'
            WHEN nights_spent IS NULL OR nights_spent <= 0 THEN 'bad_target' END AS reason
FROM r"""

LATEST_RELEASES = f"""
WITH v AS (
  SELECT {_norm('region')} AS region, {_iso('month')} AS month, record_id, released_at,
         nights_spent, gdp, unemployment_rate, turnover_index, hicp_index
  FROM base_panel
)
SELECT region, month, record_id, released_at, nights_spent, gdp, unemployment_rate, turnover_index, hicp_index
FROM (SELECT v.*, row_number() OVER (PARTITION BY region, month ORDER BY released_at DESC, record_id DESC) AS rn
      FROM v WHERE month IS NOT NULL)
WHERE rn = 1"""
