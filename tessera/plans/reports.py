"""Reports on the delivered base extract, the merged panel and the clean panel.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The base-extract
checks run on the raw delivery (normalised codes, strictly parsed months); the
profiles run on the deduplicated base or the merged panel; the correlation
tables run on the clean panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import explore, quality
from tessera.plans import feeds, panel
from tessera.spec import PANEL

# Variables of the clean panel that the correlation tables compare.
CORRELATION_VARIABLES = [
    "log_nights_spent",
    "log_gdp",
    "unemployment_rate",
    "turnover_index",
    "weighted_stringency_index",
    "eurusd",
    "eurgbp",
]
PANEL_YEARS = (2015, 2025)
TOP_K = 5


def _parsed_base(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return feeds.base_rows(feeds.read_feed(spark, data_dir, "base_panel", columns))


# ---------------------------------------------------------------- the delivered extract


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _parsed_base(spark, data_dir, ["region", "month", "released_at"])
    out = quality.duplicate_keys(base, ["region", "month"], "released_at")
    return out.select("region", "month", "n_rows", "extra_rows", "n_releases")


def month_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _parsed_base(spark, data_dir, ["record_id", "region", "month"])
    return quality.monotonic_check(base, ["region"], "month", "record_id").select("region", "n_rows", "n_decreases", "monotonic")


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage_check(feeds.deduplicated_base(spark, data_dir), ["region"], "month")


# ---------------------------------------------------------------- profiles


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_by_year(feeds.merged_panel(spark, data_dir), feeds.MERGED_MEASURES, "month")


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_summary(feeds.merged_panel(spark, data_dir), feeds.MERGED_COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(feeds.deduplicated_base(spark, data_dir), feeds.BASE_MEASURES, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(feeds.deduplicated_base(spark, data_dir), feeds.BASE_MEASURES, exact=False)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = feeds.merged_panel(spark, data_dir)
    return quality.panel_summary(
        merged,
        ["region"],
        "month",
        "nights_spent",
        {"gdp": "gdp_null_share", "turnover_index": "turnover_null_share"},
    )


def measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(feeds.deduplicated_base(spark, data_dir), feeds.BASE_MEASURES, bins=30)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.density_curve(feeds.deduplicated_base(spark, data_dir), feeds.BASE_MEASURES, points=200)


# ---------------------------------------------------------------- demand tables


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return explore.top_entities(base, "nights_spent", TOP_K, PANEL).select("region", "mean_nights", "rank")


def top_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return explore.top_entity_trends(base, "nights_spent", PANEL_YEARS, TOP_K, PANEL)


def cross_section_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    top = explore.top_entities(base, "nights_spent", TOP_K, PANEL)
    return explore.cross_section_mean(base, "nights_spent", top, PANEL)


def yearly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return explore.yearly_pivot(base, "nights_spent", range(PANEL_YEARS[0], PANEL_YEARS[1] + 1), PANEL)


def recovery_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return explore.recovery_ratio(base, "nights_spent", panel.BASE_YEAR, PANEL)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = feeds.merged_panel(spark, data_dir)
    return explore.latest_rows(merged, 3, ["nights_spent"], PANEL)


# ---------------------------------------------------------------- correlation on the clean panel


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.pearson_matrix(panel.clean_table(spark, data_dir), CORRELATION_VARIABLES)


def within_region_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.within_correlation(panel.clean_table(spark, data_dir), CORRELATION_VARIABLES, PANEL)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.spearman_matrix(panel.clean_table(spark, data_dir), CORRELATION_VARIABLES, ["region", "month"])


def rank_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    within = explore.within_correlation(panel.clean_table(spark, data_dir), CORRELATION_VARIABLES, PANEL)
    return explore.rank_correlates(within, "log_nights_spent")
