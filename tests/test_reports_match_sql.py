"""Feed roll-ups, panel checks, gap filling and features against their reference SQL.

Each query is run on Spark and its stated SQL on DuckDB over the same Parquet
files, on the smallest scale and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import compare
from tessera.plans import feeds, feeds_sql, panel, reports, reports_sql
from tessera.streaming import feeds as streams

CASES = [
    (feeds.case_feed_monthly, feeds_sql.CASE_FEED_MONTHLY),
    (feeds.policy_feed_monthly, feeds_sql.POLICY_FEED_MONTHLY),
    (feeds.fx_monthly_rates, feeds_sql.FX_MONTHLY_RATES),
    (feeds.merge_feeds, feeds_sql.MERGED_PANEL),
    (feeds.stack_feeds, feeds_sql.STACKED_FEEDS),
    (feeds.map_region_codes, feeds_sql.REGION_CODE_MAP),
    (feeds.parse_compact_dates, feeds_sql.COMPACT_DATES),
    (feeds.invalid_codes, feeds_sql.OUT_OF_SCOPE_CODES),
    (feeds.policy_jurisdiction_profile, feeds_sql.POLICY_PROFILE),
    (reports.duplicate_key_counts, reports_sql.DUPLICATE_KEYS),
    (reports.month_order_check, reports_sql.MONTH_ORDER),
    (reports.coverage_check, reports_sql.COVERAGE),
    (reports.completeness_by_year, reports_sql.COMPLETENESS_BY_YEAR),
    (reports.missing_summary, reports_sql.MISSING_SUMMARY),
    (reports.describe_numeric, reports_sql.DESCRIBE_NUMERIC),
    (reports.panel_summary, reports_sql.PANEL_SUMMARY),
    (reports.measure_histogram, reports_sql.MEASURE_HISTOGRAM),
    (reports.top_regions, reports_sql.TOP_REGIONS),
    (reports.top_region_trends, reports_sql.TOP_REGION_TRENDS),
    (reports.cross_section_mean, reports_sql.CROSS_SECTION_MEAN),
    (reports.yearly_pivot, reports_sql.YEARLY_PIVOT),
    (reports.recovery_ratio, reports_sql.RECOVERY_RATIO),
    (reports.latest_rows, reports_sql.LATEST_ROWS),
    (panel.interpolate_gaps, reports_sql.INTERPOLATED_GAPS),
    (panel.fill_forward_backward, reports_sql.FORWARD_BACKWARD_FILL),
    (panel.fill_nonpositive, reports_sql.NONPOSITIVE_FILL),
    (panel.seasonal_weights, reports_sql.SEASONAL_WEIGHTS),
    (panel.lag_features, reports_sql.LAG_FEATURES),
    (panel.pct_change_features, reports_sql.PCT_CHANGE_FEATURES),
    (panel.demean_measures, reports_sql.DEMEANED_MEASURES),
    (panel.log_transform, reports_sql.LOG_TRANSFORM),
    (panel.calendar_features, reports_sql.CALENDAR_FEATURES),
    (streams.stream_case_rates, feeds_sql.CASE_FEED_MONTHLY),
    (streams.stream_policy_means, feeds_sql.POLICY_FEED_MONTHLY),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    problems = compare(query(spark, data_dir), sql, data_dir, rel=1e-6, abs_tol=1e-7)
    assert not problems, "\n".join(problems)
