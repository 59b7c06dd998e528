"""Reference SQL (DuckDB dialect) for the reports and single-step panel operators.

Each constant is a complete query over the landed feeds registered as views
under their own names; tests compare the Spark jobs with them.
"""

from tessera.plans.feeds_sql import BASE_CTE, MERGED_CTE

MEASURES = ["nights_spent", "gdp", "unemployment_rate", "turnover_index", "hicp_index"]
MERGED_MEASURES = [*MEASURES, "covid_cases", "eurusd", "eurgbp", "policy_stringency"]
MERGED_COLUMNS = ["region", "month", *MERGED_MEASURES]

DUPLICATE_KEYS = f"""WITH {BASE_CTE}
SELECT region, month, count(*) AS n_rows, count(*) - 1 AS extra_rows, count(DISTINCT released_at) AS n_releases
FROM base_parsed WHERE month IS NOT NULL GROUP BY region, month HAVING count(*) > 1"""

MONTH_ORDER = f"""WITH {BASE_CTE},
ordered AS (
  SELECT region, month, lag(month) OVER (PARTITION BY region ORDER BY record_id) AS prev FROM base_parsed WHERE month IS NOT NULL
)
SELECT region, count(*) AS n_rows, count(*) FILTER (WHERE month < prev) AS n_decreases,
       count(*) FILTER (WHERE month < prev) = 0 AS monotonic
FROM ordered GROUP BY region"""

COVERAGE = f"""WITH {BASE_CTE},
per AS (SELECT region, count(DISTINCT month) AS n_months, min(month) AS first_month, max(month) AS last_month FROM base_dedup GROUP BY region)
SELECT region, n_months, first_month, last_month,
       CAST(date_diff('month', date_trunc('month', first_month), date_trunc('month', last_month)) + 1 AS INTEGER) AS span_months,
       CAST(date_diff('month', date_trunc('month', first_month), date_trunc('month', last_month)) + 1 - n_months AS INTEGER) AS gaps,
       (SELECT min(n_months) = max(n_months) FROM per) AS even
FROM per"""

COMPLETENESS_BY_YEAR = f"WITH {MERGED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST(year(month) AS INTEGER) AS year, '{c}' AS column_name, round_even(count({c}) / count(*), 2) AS share FROM merged GROUP BY 1"
    for c in MERGED_MEASURES
)

MISSING_SUMMARY = f"""WITH {MERGED_CTE},
counts AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n FROM merged" for c in MERGED_COLUMNS
) + """
)
SELECT column_name, null_count, 100.0 * null_count / n AS null_pct,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM counts"""

DESCRIBE_NUMERIC = f"WITH {BASE_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max
FROM base_dedup"""
    for c in MEASURES
)

PANEL_SUMMARY = f"""WITH {MERGED_CTE}
SELECT count(*) AS n_rows, count(DISTINCT region) AS n_regions, min(month) AS first_month, max(month) AS last_month,
       CAST(min(year(month)) AS INTEGER) AS first_year, CAST(max(year(month)) AS INTEGER) AS last_year,
       count(*) FILTER (WHERE nights_spent IS NULL) / count(*) AS nights_null_share, avg(nights_spent) AS mean_nights,
       count(*) FILTER (WHERE gdp IS NULL) / count(*) AS gdp_null_share,
       count(*) FILTER (WHERE turnover_index IS NULL) / count(*) AS turnover_null_share
FROM merged"""

MEASURE_HISTOGRAM = f"""WITH {BASE_CTE},
long AS (
""" + "\nUNION ALL\n".join(f"  SELECT '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM base_dedup WHERE {c} IS NOT NULL" for c in MEASURES) + """
),
bounds AS (
  SELECT measure, min(v) AS lo, max(v) AS hi FROM long GROUP BY measure HAVING count(DISTINCT v) > 3
),
binned AS (
  SELECT l.measure, least(CAST(floor((l.v - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1, 30) AS bin
  FROM long l JOIN bounds b USING (measure)
),
grid AS (SELECT b.measure, b.lo, b.hi, CAST(g.bin AS INTEGER) AS bin FROM bounds b, range(1, 31) g(bin))
SELECT g.measure, g.bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 AS lower,
       g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 + (g.hi - g.lo) / 30 AS upper,
       (SELECT count(*) FROM binned x WHERE x.measure = g.measure AND x.bin = g.bin) AS count
FROM grid g"""

TOP_REGIONS = f"""WITH {BASE_CTE},
means AS (SELECT region, avg(nights_spent) AS mean_nights FROM base_dedup GROUP BY region HAVING count(nights_spent) > 0)
SELECT region, mean_nights, CAST(row_number() OVER (ORDER BY mean_nights DESC, region) AS INTEGER) AS rank
FROM means ORDER BY mean_nights DESC, region LIMIT 5"""

TOP_REGION_TRENDS = f"""WITH {BASE_CTE},
yearly AS (
  SELECT region, CAST(year(month) AS INTEGER) AS year, avg(nights_spent) AS mean_nights FROM base_dedup
  WHERE year(month) BETWEEN 2015 AND 2025 GROUP BY 1, 2 HAVING count(nights_spent) > 0
),
scores AS (SELECT region, avg(mean_nights) AS score FROM yearly GROUP BY region ORDER BY score DESC, region LIMIT 5)
SELECT y.region, y.year, y.mean_nights, s.score FROM yearly y JOIN scores s USING (region)"""

CROSS_SECTION_MEAN = f"""WITH {BASE_CTE},
means AS (SELECT region, avg(nights_spent) AS m FROM base_dedup GROUP BY region HAVING count(nights_spent) > 0),
top AS (SELECT region FROM means ORDER BY m DESC, region LIMIT 5)
SELECT month, avg(nights_spent) AS mean_all,
       avg(CASE WHEN region IN (SELECT region FROM top) THEN nights_spent END) AS mean_top
FROM base_dedup GROUP BY month"""

YEARLY_PIVOT = f"""WITH {BASE_CTE}
SELECT region, """ + ", ".join(
    f"avg(CASE WHEN year(month) = {y} THEN nights_spent END) AS y{y}" for y in range(2015, 2026)
) + " FROM base_dedup GROUP BY region"

RECOVERY_RATIO = f"""WITH {BASE_CTE},
yearly AS (SELECT region, CAST(year(month) AS INTEGER) AS year, avg(nights_spent) AS m FROM base_dedup WHERE year(month) >= 2019 GROUP BY 1, 2)
SELECT y.region, y.year, y.m / nullif(b.m, 0) AS ratio
FROM yearly y LEFT JOIN yearly b ON b.region = y.region AND b.year = 2019"""

LATEST_ROWS = f"""WITH {MERGED_CTE}
SELECT region, month, nights_spent, position FROM (
  SELECT region, month, nights_spent, CAST(row_number() OVER (PARTITION BY region ORDER BY month DESC) AS INTEGER) AS position FROM merged
) WHERE position <= 3"""


def _interpolated(c: str) -> str:
    prev_pos = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    prev_val = f"last_value({c} IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    next_pos = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    next_val = f"first_value({c} IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
            WHEN {prev_val} IS NULL THEN {next_val}
            WHEN {next_val} IS NULL THEN {prev_val}
            ELSE {prev_val} + ({next_val} - {prev_val}) * (pos - {prev_pos}) / ({next_pos} - {prev_pos}) END"""


INTERPOLATED_GAPS = f"""WITH {BASE_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY month) AS pos FROM base_dedup)
SELECT region, month, {_interpolated('gdp')} AS gdp, {_interpolated('turnover_index')} AS turnover_index FROM numbered"""


def _ffill_bfill(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    )


FORWARD_BACKWARD_FILL = f"""WITH {BASE_CTE}
SELECT region, month, {_ffill_bfill('unemployment_rate')}, {_ffill_bfill('turnover_index')}, {_ffill_bfill('hicp_index')} FROM base_dedup"""

NONPOSITIVE_FILL = f"""WITH {BASE_CTE}
SELECT region, month,
  CASE WHEN nights_spent > 0 THEN nights_spent ELSE median(CASE WHEN nights_spent > 0 THEN nights_spent END) OVER (PARTITION BY region, year(month)) END AS nights_spent,
  CASE WHEN gdp > 0 THEN gdp ELSE median(CASE WHEN gdp > 0 THEN gdp END) OVER (PARTITION BY region, year(month)) END AS gdp
FROM base_dedup"""

SEASONAL_WEIGHTS = f"""WITH {BASE_CTE},
per AS (SELECT region, CAST(month(month) AS INTEGER) AS month_num, sum(coalesce(nights_spent, 0)) AS m FROM base_dedup WHERE year(month) = 2019 GROUP BY 1, 2)
SELECT region, month_num, m / nullif(sum(m) OVER (PARTITION BY region), 0) AS weight FROM per"""

LAG_FEATURES = f"""WITH {BASE_CTE}
SELECT region, month, """ + ", ".join(
    f"lag({c}, {k}) OVER (PARTITION BY region ORDER BY month) AS {c}_lag{k}"
    for c in ["gdp", "unemployment_rate", "turnover_index"]
    for k in (1, 2, 3)
) + " FROM base_dedup"

PCT_CHANGE_FEATURES = f"""WITH {BASE_CTE},
filled AS (
  SELECT region, month,
    last_value(gdp IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g,
    last_value(turnover_index IGNORE NULLS) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t
  FROM base_dedup
)
SELECT region, month,
  100 * (g / nullif(lag(g) OVER (PARTITION BY region ORDER BY month), 0) - 1) AS gdp_mom,
  100 * (t / nullif(lag(t) OVER (PARTITION BY region ORDER BY month), 0) - 1) AS turnover_index_mom
FROM filled"""

DEMEANED_MEASURES = f"""WITH {BASE_CTE}
SELECT region, month, """ + ", ".join(
    f"{c} - avg({c}) OVER (PARTITION BY region) AS {c}_dm" for c in ["nights_spent", "unemployment_rate", "turnover_index", "hicp_index"]
) + " FROM base_dedup"

LOG_TRANSFORM = f"""WITH {BASE_CTE}
SELECT region, month, ln(nights_spent) AS log_nights_spent, ln(gdp) AS log_gdp FROM base_dedup
WHERE (nights_spent IS NULL OR nights_spent > 0) AND (gdp IS NULL OR gdp > 0)"""

CALENDAR_FEATURES = f"""WITH {BASE_CTE}
SELECT region, month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num,
       CAST(quarter(month) AS INTEGER) AS quarter, CAST(year(month) AS VARCHAR) || 'Q' || CAST(quarter(month) AS VARCHAR) AS quarter_label
FROM base_dedup"""
