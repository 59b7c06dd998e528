"""Reference SQL (DuckDB dialect) for the release jobs, used by the tests only."""

from tessera.plans.feeds_sql import _iso, _norm

_ROWS = f"""
v AS (
  SELECT {_norm('region')} AS region, {_iso('month')} AS month, record_id, released_at,
         nights_spent, gdp, unemployment_rate, turnover_index, hicp_index
  FROM base_panel WHERE {_iso('month')} IS NOT NULL
)"""

REVISIONS = f"""
WITH {_ROWS},
l AS (SELECT * FROM v UNPIVOT (figure FOR measure IN (nights_spent, gdp, unemployment_rate, turnover_index, hicp_index))),
e AS (
  SELECT DISTINCT region, month, measure, first_value(figure) OVER w AS a, last_value(figure) OVER w AS b
  FROM l WINDOW w AS (PARTITION BY region, month, measure ORDER BY released_at, record_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
c AS (SELECT *, CASE WHEN a <> b AND a <> 0 THEN 100 * (b - a) / abs(a) END AS change FROM e)
SELECT region, measure, count(*) AS n_months, count(*) FILTER (a <> b) AS n_revised,
       avg(change) AS mean_change, avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM c GROUP BY region, measure"""

# Every figure known at a month's start is looked up anew for every month.
REALTIME_BACKTEST = f"""
WITH {_ROWS},
t AS (SELECT region, month, arg_max({{'n': nights_spent}}, (released_at, record_id)).n AS actual FROM v WHERE year(month) = 2024 GROUP BY region, month),
k AS (
  SELECT t.region, t.month, v.month AS m, arg_max({{'n': nights_spent}}, (released_at, record_id)).n AS figure
  FROM t JOIN v ON v.region = t.region AND v.month < t.month AND v.released_at < t.month::TIMESTAMP
  GROUP BY ALL
),
b AS (SELECT region, month, max(m) AS known_month, arg_max(figure, m) AS forecast FROM k WHERE figure > 0 GROUP BY region, month)
SELECT t.region, t.month, actual, known_month, forecast,
       ((year(t.month) - year(known_month)) * 12 + month(t.month) - month(known_month))::INT AS months_behind,
       CASE WHEN actual > 0 THEN ln(actual) - ln(forecast) END AS log_error
FROM t LEFT JOIN b USING (region, month)"""

RECOVERY = f"""
WITH {_ROWS},
d AS (SELECT region, month, arg_max({{'n': nights_spent}}, (released_at, record_id)).n AS n FROM v WHERE day(month) = 1 GROUP BY region, month),
c AS (
  SELECT d.region, d.month, d.n, b.n AS base
  FROM d JOIN d b ON b.region = d.region AND year(b.month) = 2019 AND month(b.month) = month(d.month)
  WHERE d.month >= DATE '2020-01-01' AND d.n > 0 AND b.n > 0
),
l AS (
  SELECT c.region, c.month, (SELECT sum(p.n) / sum(p.base) FROM c p WHERE p.region = c.region
                             AND p.month BETWEEN c.month - INTERVAL 11 MONTH AND c.month) AS level
  FROM c WHERE c.month >= DATE '2020-12-01'
),
w AS (SELECT region, min(level) AS low_level, max(month) AS last_month FROM l GROUP BY region),
m AS (SELECT w.*, (SELECT min(l.month) FROM l WHERE l.region = w.region AND l.level = low_level) AS low_month FROM w),
r AS (
  SELECT m.*, CASE WHEN low_level < 1 THEN (SELECT min(l.month) FROM l WHERE l.region = m.region AND l.month > low_month AND l.level >= 1) END AS recovered_month
  FROM m
)
SELECT region, low_month, low_level, recovered_month,
       (SELECT sum(base - n) FROM c WHERE c.region = r.region AND (recovered_month IS NULL OR c.month < recovered_month)) AS nights_lost,
       (SELECT level FROM l WHERE l.region = r.region AND l.month = last_month) AS latest_level
FROM r"""
