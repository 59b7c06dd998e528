"""Merged panel to clean table and feature table, and the jobs that report on them.

The clean table is the merged panel with its gaps filled, demand repaired,
logs taken and the policy exposure index attached; the feature table adds lags
and month-on-month changes.  Each is one plan whose window stages all
partition by region, so it shuffles the panel once for the series work, and is
stored for the jobs that build on it.
Jobs that must persist a table write it under the session's output root and
return the stored copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import impute
from tessera.operators.quality import missing_summary
from tessera.plans import feeds
from tessera.sources.derived import derived_table
from tessera.sources.sinks import write_table
from tessera.spec import PANEL
from tessera.workspace import cut_lineage, data_key, table_path

# Calendar roles of the panel.
BASE_YEAR = 2019
EVENT_YEAR = 2020
VALID_FROM = dt.date(2024, 1, 1)
FUTURE_FROM = dt.date(2025, 1, 1)

CLEAN_COLUMNS = [
    "region",
    "month",
    "year",
    "log_nights_spent",
    "log_gdp",
    "unemployment_rate",
    "turnover_index",
    "weighted_stringency_index",
    "eurusd",
    "eurgbp",
]
# Drivers of demand, in feature-table order.
DRIVERS = ["log_gdp", "unemployment_rate", "turnover_index", "weighted_stringency_index", "eurusd", "eurgbp"]
LAGS = (1, 2, 3)
CHANGE_COLUMNS = ["log_gdp", "turnover_index"]
FEATURE_COLUMNS = [
    "region",
    "month",
    "year",
    "log_nights_spent",
    *[f"{c}_lag{k}" for c in DRIVERS for k in LAGS],
    *[f"{c}_mom" for c in CHANGE_COLUMNS],
    *DRIVERS,
]


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, data_key(data_dir), name)


def _turnover_median(interpolated: DataFrame) -> float | None:
    return impute.global_median(interpolated, "turnover_index")


def filled_panel(merged: DataFrame, turnover_median: Callable[[DataFrame], float | None] = _turnover_median) -> DataFrame:
    """Steps 1 to 5 of cleaning: interpolation, onset fill, global-median fill, positive repair.

    ``turnover_median`` finds the median from the interpolated panel; a caller
    that holds only some regions gives the one of all regions instead.
    """
    # Materialised once: the median below and every later step read it.
    step1 = cut_lineage(impute.interpolate_linear(merged, ["gdp", "turnover_index", "nights_spent"], PANEL))
    step2 = impute.fill_from_onset(step1, ["covid_cases", "policy_stringency"], EVENT_YEAR, PANEL)
    median = turnover_median(step1)
    step4 = step2.withColumn("turnover_index", F.coalesce("turnover_index", F.lit(median).cast("double")))
    return impute.fill_nonpositive(step4, ["nights_spent", "gdp"], PANEL)


def clean_frame(merged: DataFrame, turnover_median: Callable[[DataFrame], float | None] = _turnover_median) -> DataFrame:
    """The ten-column clean table from the merged panel."""
    filled = filled_panel(merged, turnover_median)
    logged = feat.log_transform(filled, ["nights_spent", "gdp"])
    weights = feat.seasonal_weights(logged, "nights_spent", BASE_YEAR, PANEL)
    exposure = feat.exposure_index(logged, "policy_stringency", weights, EVENT_YEAR, PANEL)
    joined = logged.join(exposure, "region", "left").withColumn("year", F.year("month").cast("int"))
    return joined.select(*CLEAN_COLUMNS)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of the landed feeds, as stored."""
    return derived_table(spark, data_dir, "clean", lambda: clean_frame(feeds.merged_panel(spark, data_dir)))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the clean table and a before/after null report; return the stored table."""
    merged = feeds.merged_panel(spark, data_dir)
    clean = write_table(clean_table(spark, data_dir), _out(spark, data_dir, "clean"), sort_within=["region", "month"])
    before = missing_summary(merged).select("column_name", F.lit("before").alias("stage"), "null_count", "null_pct")
    after = missing_summary(clean).select("column_name", F.lit("after").alias("stage"), "null_count", "null_pct")
    write_table(before.unionByName(after), _out(spark, data_dir, "reports/clean_null_shares"))
    return clean


def feature_frame(clean: DataFrame) -> DataFrame:
    """The thirty-column feature table from the clean table."""
    lagged = feat.add_lags(clean, DRIVERS, LAGS, PANEL)
    changed = feat.add_pct_change(lagged, CHANGE_COLUMNS, PANEL)
    numeric = [c for c in FEATURE_COLUMNS if c not in ("region", "month", "year")]
    return feat.sanitize_numeric(changed, numeric).select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the landed feeds, as stored."""
    return derived_table(spark, data_dir, "features", lambda: feature_frame(clean_table(spark, data_dir)))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the feature table and return the stored table."""
    return write_table(feature_table(spark, data_dir), _out(spark, data_dir, "features"), sort_within=["region", "month"])


# ---------------------------------------------------------------- single steps on the deduplicated base


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return impute.interpolate_linear(base, ["gdp", "turnover_index"], PANEL).select("region", "month", "gdp", "turnover_index")


def fill_from_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = feeds.merged_panel(spark, data_dir)
    out = impute.fill_from_onset(merged, ["covid_cases", "policy_stringency"], EVENT_YEAR, PANEL)
    return out.select("region", "month", "covid_cases", "policy_stringency")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    cols = ["unemployment_rate", "turnover_index", "hicp_index"]
    return impute.fill_forward_backward(base, cols, PANEL).select("region", "month", *cols)


def fill_with_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return impute.fill_with_global_median(base, "turnover_index", PANEL).select("region", "month", "turnover_index")


def fill_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return impute.fill_nonpositive(base, ["nights_spent", "gdp"], PANEL).select("region", "month", "nights_spent", "gdp")


def seasonal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return feat.seasonal_weights(base, "nights_spent", BASE_YEAR, PANEL)


def exposure_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure of each region to event-year policy, weighted by its base-year season."""
    base = feeds.deduplicated_base(spark, data_dir)
    codes = feeds.read_feed(spark, data_dir, "area_codes")
    policy = feeds.policy_means_monthly(feeds.read_feed_as_found(spark, data_dir, "policy_daily"), codes)
    rows = base.join(policy, ["region", "month"], "left")
    weights = feat.seasonal_weights(base, "nights_spent", BASE_YEAR, PANEL)
    return feat.exposure_index(rows, "policy_stringency", weights, EVENT_YEAR, PANEL)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    cols = ["gdp", "unemployment_rate", "turnover_index"]
    out = feat.add_lags(base, cols, LAGS, PANEL)
    return out.select("region", "month", *[f"{c}_lag{k}" for c in cols for k in LAGS])


def pct_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return feat.add_pct_change(base, ["gdp", "turnover_index"], PANEL).select("region", "month", "gdp_mom", "turnover_index_mom")


def demean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    cols = ["nights_spent", "unemployment_rate", "turnover_index", "hicp_index"]
    return feat.demean(base, cols, PANEL).select("region", "month", *[f"{c}_dm" for c in cols])


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return feat.log_transform(base, ["nights_spent", "gdp"]).select("region", "month", "log_nights_spent", "log_gdp")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    base = feeds.deduplicated_base(spark, data_dir)
    return feat.calendar_features(base).select("region", "month", "year", "month_num", "quarter", "quarter_label")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(spark, data_dir)
    out = feat.time_split(features, VALID_FROM, FUTURE_FROM)
    return out.select("region", "month", "split", F.col("log_nights_spent").isNotNull().alias("target_present"))
