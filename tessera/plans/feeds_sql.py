"""Reference SQL (DuckDB dialect) for the feed roll-ups and the merged panel.

Each constant is a complete query over the landed feeds registered as views
under their own names.  Tests run the constant in DuckDB and compare it with
the Spark job; the Spark jobs do not use them.
"""

# Outer white space of any kind removed, then upper case.
def _norm(col: str) -> str:
    return f"upper(regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


def _iso(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({col}, '%Y-%m-%d')::DATE END"


def _compact_text(col: str) -> str:
    return f"CASE WHEN length(CAST({col} AS VARCHAR)) < 8 THEN lpad(CAST({col} AS VARCHAR), 8, '0') ELSE CAST({col} AS VARCHAR) END"


def _compact(col: str) -> str:
    text = _compact_text(col)
    return f"CASE WHEN regexp_matches({text}, '^[1-9][0-9]{{7}}$') THEN try_strptime({text}, '%Y%m%d')::DATE END"


CASE_RATES_CTE = f"""
cases_kept AS (
  SELECT {_norm('c.iso_code')} AS code, {_iso('c.date')} AS day, c.new_cases, c.population, c.loaded_at
  FROM case_reports c
),
cases_latest AS (
  SELECT k.*, a.code2 AS region,
         row_number() OVER (PARTITION BY k.code, k.day ORDER BY k.loaded_at DESC, k.new_cases DESC NULLS LAST, k.population DESC) AS rn
  FROM cases_kept k JOIN area_codes a ON a.code3 = k.code AND a.in_scope
  WHERE k.day IS NOT NULL AND k.population IS NOT NULL
),
case_monthly AS (
  SELECT region, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(sum(new_cases / population * 100000), 0) AS cases_per_100k
  FROM cases_latest WHERE rn = 1 GROUP BY 1, 2
)"""

CASE_FEED_MONTHLY = f"WITH {CASE_RATES_CTE}\nSELECT region, month, cases_per_100k FROM case_monthly"

POLICY_MEANS_CTE = f"""
code_map AS (
  SELECT code3 AS code, code2 AS region, in_scope FROM area_codes
  UNION ALL
  SELECT code2, code2, in_scope FROM area_codes WHERE code2 NOT IN (SELECT code3 FROM area_codes)
),
policy_rows AS (
  SELECT m.region, CAST(date_trunc('month', {_compact('p.Date')}) AS DATE) AS month, p.StringencyIndex_Average AS idx
  FROM policy_daily p JOIN code_map m ON m.code = {_norm('p.CountryCode')} AND m.in_scope
  WHERE {_compact('p.Date')} IS NOT NULL
),
policy_monthly AS (
  SELECT region, month, avg(idx) AS policy_stringency FROM policy_rows
  WHERE month BETWEEN DATE '2015-01-01' AND DATE '2025-08-01' GROUP BY 1, 2
)"""

POLICY_FEED_MONTHLY = f"WITH {POLICY_MEANS_CTE}\nSELECT region, month, policy_stringency FROM policy_monthly"

FX_RATES_CTE = """
fx_latest AS (
  SELECT symbol, CAST(date_trunc('month', timezone('UTC', quote_ts)) AS DATE) AS month, close,
         row_number() OVER (PARTITION BY symbol, date_trunc('month', timezone('UTC', quote_ts))
                            ORDER BY quote_ts DESC, close DESC) AS rn
  FROM fx_quotes WHERE close IS NOT NULL AND symbol IN ('EURUSD', 'EURGBP')
),
fx_monthly AS (
  SELECT month, max(CASE WHEN symbol = 'EURUSD' THEN close END) AS eurusd,
         max(CASE WHEN symbol = 'EURGBP' THEN close END) AS eurgbp
  FROM fx_latest WHERE rn = 1 AND month BETWEEN DATE '2015-01-01' AND DATE '2025-08-01' GROUP BY month
)"""

FX_MONTHLY_RATES = f"WITH {FX_RATES_CTE}\nSELECT month, eurusd, eurgbp FROM fx_monthly"

BASE_CTE = f"""
base_parsed AS (
  SELECT record_id, {_norm('region')} AS region, {_iso('month')} AS month, nights_spent, gdp,
         unemployment_rate, turnover_index, hicp_index, released_at
  FROM base_panel
),
base_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY released_at DESC, record_id DESC) AS rn
    FROM base_parsed WHERE month IS NOT NULL
  ) WHERE rn = 1
)"""

MERGED_CTE = f"""{BASE_CTE},
{CASE_RATES_CTE},
{POLICY_MEANS_CTE},
{FX_RATES_CTE},
merged AS (
  SELECT b.region, b.month, b.nights_spent, b.gdp, b.unemployment_rate, b.turnover_index, b.hicp_index,
         c.cases_per_100k AS covid_cases, f.eurusd, f.eurgbp, p.policy_stringency
  FROM base_dedup b
  LEFT JOIN case_monthly c ON c.region = b.region AND c.month = b.month
  LEFT JOIN policy_monthly p ON p.region = b.region AND p.month = b.month
  LEFT JOIN fx_monthly f ON f.month = b.month
)"""

MERGED_PANEL = f"WITH {MERGED_CTE}\nSELECT * FROM merged"

STACKED_FEEDS = f"""WITH {CASE_RATES_CTE}, {POLICY_MEANS_CTE}, {FX_RATES_CTE}
SELECT 'cases' AS source, region, month, cases_per_100k, NULL::DOUBLE AS policy_stringency, NULL::DOUBLE AS eurusd, NULL::DOUBLE AS eurgbp FROM case_monthly
UNION ALL SELECT 'policy', region, month, NULL, policy_stringency, NULL, NULL FROM policy_monthly
UNION ALL SELECT 'fx', NULL, month, NULL, NULL, eurusd, eurgbp FROM fx_monthly"""

REGION_CODE_MAP = f"""
WITH raw AS (
  SELECT DISTINCT 'case_reports' AS source, iso_code AS code FROM case_reports
  UNION ALL SELECT DISTINCT 'policy_daily', CountryCode FROM policy_daily
)
SELECT r.source, r.code,
       coalesce((SELECT min(a.code2) FROM area_codes a WHERE a.code3 = {_norm('r.code')}),
                (SELECT min(a.code2) FROM area_codes a WHERE a.code2 = {_norm('r.code')})) AS region
FROM raw r"""

COMPACT_DATES = f"""
SELECT Date AS raw, {_compact_text('Date')} AS text, {_compact('Date')} AS day, count(*) AS n_rows
FROM policy_daily GROUP BY Date"""

OUT_OF_SCOPE_CODES = f"""
SELECT {_norm('region')} AS region, count(*) AS n_rows FROM base_panel
WHERE {_norm('region')} NOT IN (SELECT code2 FROM area_codes WHERE in_scope)
GROUP BY 1"""

POLICY_PROFILE = f"""
SELECT {_norm('CountryCode')} AS code, count(*) AS n_rows,
       count(*) FILTER (WHERE Jurisdiction = 'NAT_TOTAL') AS n_national,
       count(DISTINCT RegionCode) AS n_units,
       min({_compact('Date')}) AS first_day, max({_compact('Date')}) AS last_day,
       count(StringencyIndex_Average) / count(*) AS index_share
FROM policy_daily GROUP BY 1"""
