"""Daily and intraday feeds rolled up to the monthly panel grain, and the merge.

Plan shape: every roll-up is scan -> filter -> lookup join -> partial
aggregate -> final aggregate.  The code lookup (one row per region) carries
no broadcast hint: Spark broadcasts it while it is under the broadcast
threshold and switches to a shuffle join beyond it.  The hot region of the policy feed is combined
map-side by the partial aggregate, so it never lands in one task as raw rows.
The merge joins the monthly tables on ``(region, month)``, the key the base is
already grouped by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codes import normalize_code
from tessera.functions.dates import compact_date_text, month_start, parse_compact_date, parse_iso_date, utc_date
from tessera.operators import prepare
from tessera.operators.quality import completeness_by_year, monotonic_check
from tessera.sources.derived import derived_table
from tessera.sources.feeds import FEED_SCHEMAS, load_source, read_feed, read_feed_as_found, resolve_column, feed_path
from tessera.sources.sinks import write_table
from tessera.workspace import data_key, table_path

PANEL_START = dt.date(2015, 1, 1)
PANEL_END = dt.date(2025, 8, 1)
BASE_MEASURES = ["nights_spent", "gdp", "unemployment_rate", "turnover_index", "hicp_index"]
MERGED_MEASURES = [*BASE_MEASURES, "covid_cases", "eurusd", "eurgbp", "policy_stringency"]
MERGED_COLUMNS = [
    "region",
    "month",
    "nights_spent",
    "gdp",
    "unemployment_rate",
    "turnover_index",
    "hicp_index",
    "covid_cases",
    "eurusd",
    "eurgbp",
    "policy_stringency",
]
# Names the policy index has been published under, in order of preference.
POLICY_INDEX_NAMES = [
    "StringencyIndex",
    "StringencyIndex_Average",
    "StringencyIndex_ForDisplay",
    "StringencyIndex_Average_ForDisplay",
]
# Currency pairs kept from the quote feed and their output columns.
FX_SYMBOLS = {"EURUSD": "eurusd", "EURGBP": "eurgbp"}


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, data_key(data_dir), name)


# ---------------------------------------------------------------- case feed


def case_rates_monthly(cases: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Daily case reports to monthly cases per 100,000 per in-scope region.

    Only the latest-loaded report per (code, day) counts (ties: greatest count,
    nulls lowest), so re-sent revisions replace earlier counts and identical
    repeats count once.
    """
    # No broadcast hint: Spark broadcasts the lookup while its size is under the
    # broadcast threshold and shuffles both sides beyond it.
    scope = area_codes.where("in_scope").select(F.col("code3").alias("code"), F.col("code2").alias("region"))
    rows = (
        cases.select(
            normalize_code("iso_code").alias("code"),
            parse_iso_date("date").alias("day"),
            "new_cases",
            "population",
            "loaded_at",
        )
        .where(F.col("day").isNotNull() & F.col("population").isNotNull())
        .join(scope, "code")
    )
    latest = prepare.dedupe_latest(
        rows,
        keys=["code", "day"],
        order_by=["loaded_at", "new_cases", "population"],
        values=["region", "new_cases", "population"],
    )
    monthly = prepare.resample_rate(
        latest.withColumn("month", month_start("day")),
        keys=["region", "month"],
        count="new_cases",
        base="population",
        out="cases_per_100k",
    )
    return monthly.select("region", "month", "cases_per_100k")


def case_feed_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly case table from the daily feed, written and returned."""
    cases = read_feed(spark, data_dir, "case_reports")
    codes = read_feed(spark, data_dir, "area_codes")
    return write_table(case_rates_monthly(cases, codes), _out(spark, data_dir, "case_feed_monthly"))


# ---------------------------------------------------------------- policy feed


def policy_rows(policy: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Daily policy rows keyed by short region code and month, in scope only.

    The index column is resolved under its known names (the job fails if none
    is present); undated rows and unknown codes are dropped.
    """
    resolved = resolve_column(policy, POLICY_INDEX_NAMES, "_index")
    lookup = prepare.code_lookup(area_codes).where("in_scope").select("code", "region")
    # Looking a date up among the panel's few thousand days is cheaper than parsing it for every row.
    days = policy.sparkSession.range(1).select(F.explode(F.sequence(F.lit(PANEL_START), F.last_day(F.lit(PANEL_END)))).alias("day"))
    calendar = days.select(F.date_format("day", "yyyyMMdd").alias("_date"), "day", month_start("day").alias("month"))
    return (
        resolved.select(
            normalize_code("CountryCode").alias("code"),
            compact_date_text("Date").alias("_date"),
            F.col("_index").cast("double").alias("index"),
        )
        .join(F.broadcast(calendar), "_date")
        .join(lookup, "code")
        .select("code", "day", "index", "region", "month")
    )


def policy_means_monthly(policy: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Monthly mean policy index per in-scope region (national and sub-national rows alike)."""
    return prepare.resample_mean(
        policy_rows(policy, area_codes), ["region", "month"], {"index": "policy_stringency"}
    )


def policy_feed_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly policy table from the daily feed, written and returned."""
    policy = read_feed_as_found(spark, data_dir, "policy_daily")
    codes = read_feed(spark, data_dir, "area_codes")
    return write_table(policy_means_monthly(policy, codes), _out(spark, data_dir, "policy_feed_monthly"))


# ---------------------------------------------------------------- exchange rates


def fx_rates_monthly(quotes: DataFrame) -> DataFrame:
    """Monthly closing rate per currency pair: the latest quote of each UTC month."""
    q = quotes.where(F.col("close").isNotNull()).withColumn("month", month_start(utc_date("quote_ts")))
    q = q.where(F.col("month").between(F.lit(PANEL_START), F.lit(PANEL_END)))
    return prepare.quotes_to_wide(q, "month", "symbol", "quote_ts", "close", FX_SYMBOLS)


def fx_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: monthly exchange-rate table, written and returned."""
    quotes = read_feed(spark, data_dir, "fx_quotes")
    return write_table(fx_rates_monthly(quotes), _out(spark, data_dir, "fx_monthly_rates"))


# ---------------------------------------------------------------- base panel


def base_rows(base: DataFrame) -> DataFrame:
    """Base rows with normalised region and strictly parsed month (unparsable months dropped)."""
    return base.withColumns({"region": normalize_code("region"), "month": parse_iso_date("month")}).where(
        F.col("month").isNotNull()
    )


def base_latest(base: DataFrame) -> DataFrame:
    """One row per (region, month): the latest release, ties to the greatest record id."""
    return prepare.dedupe_latest(
        base_rows(base),
        keys=["region", "month"],
        order_by=["released_at", "record_id"],
        values=[*BASE_MEASURES, "record_id", "released_at"],
    )


def deduplicated_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated base panel: ``region, month`` and the five measures."""
    base = read_feed(spark, data_dir, "base_panel")
    return base_latest(base).select("region", "month", *BASE_MEASURES)


# ---------------------------------------------------------------- merge


def merge_frames(
    latest: DataFrame, cases: DataFrame | None, policy: DataFrame | None, fx: DataFrame | None
) -> DataFrame:
    """Deduplicated base panel enriched with the monthly feeds; absent feeds give null columns."""
    keyed = [
        cases.withColumnRenamed("cases_per_100k", "covid_cases") if cases is not None else None,
        policy,
    ]
    merged = prepare.merge_panel(latest, keyed, [fx], keys=["region"], period="month")
    return merged.select(*[F.col(c) if c in merged.columns else F.lit(None).cast("double").alias(c) for c in MERGED_COLUMNS])


def monthly_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame | None, DataFrame | None, DataFrame | None]:
    """Monthly case, policy and exchange-rate tables from the landed feeds; None for a feed that is absent."""
    codes = load_source(spark, feed_path(data_dir, "area_codes"), required=False, schema=FEED_SCHEMAS["area_codes"])
    cases_raw = load_source(spark, feed_path(data_dir, "case_reports"), required=False, schema=FEED_SCHEMAS["case_reports"])
    policy_raw = load_source(spark, feed_path(data_dir, "policy_daily"), required=False)
    quotes = load_source(spark, feed_path(data_dir, "fx_quotes"), required=False, schema=FEED_SCHEMAS["fx_quotes"])
    cases = case_rates_monthly(cases_raw, codes) if cases_raw is not None and codes is not None else None
    policy = policy_means_monthly(policy_raw, codes) if policy_raw is not None and codes is not None else None
    fx = fx_rates_monthly(quotes) if quotes is not None else None
    return cases, policy, fx


def merged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged panel of the landed feeds, as stored (optional feeds may be absent)."""

    def build() -> DataFrame:
        base = load_source(spark, feed_path(data_dir, "base_panel"), required=True, schema=FEED_SCHEMAS["base_panel"])
        return merge_frames(base_latest(base), *monthly_feeds(spark, data_dir))

    return derived_table(spark, data_dir, "merged", build)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: merged panel, written; completeness and month-order reports written beside it."""
    merged = write_table(merged_panel(spark, data_dir), _out(spark, data_dir, "merged"), sort_within=["region", "month"])
    write_table(completeness_by_year(merged, MERGED_MEASURES), _out(spark, data_dir, "reports/completeness_by_year"))
    base = read_feed(spark, data_dir, "base_panel", ["record_id", "region", "month"])
    order = monotonic_check(base_rows(base), ["region"], "month", "record_id")
    write_table(order.where(~F.col("monotonic")), _out(spark, data_dir, "reports/month_order_violations"))
    return merged


def stack_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three monthly feed tables stacked by column name with a source tag."""
    codes = read_feed(spark, data_dir, "area_codes")
    frames = {
        "cases": case_rates_monthly(read_feed(spark, data_dir, "case_reports"), codes),
        "policy": policy_means_monthly(read_feed_as_found(spark, data_dir, "policy_daily"), codes),
        "fx": fx_rates_monthly(read_feed(spark, data_dir, "fx_quotes")),
    }
    stacked = prepare.stack_results(frames, "source")
    return stacked.select(
        "source",
        "region",
        "month",
        "cases_per_100k",
        "policy_stringency",
        "eurusd",
        "eurgbp",
    )


# ---------------------------------------------------------------- codes and dates


def map_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw code seen in the daily feeds mapped to its short panel code (unknown: null)."""
    cases = read_feed(spark, data_dir, "case_reports", ["iso_code"])
    policy = read_feed(spark, data_dir, "policy_daily", ["CountryCode"])
    raw = (
        cases.select(F.lit("case_reports").alias("source"), F.col("iso_code").alias("code"))
        .distinct()
        .unionByName(policy.select(F.lit("policy_daily").alias("source"), F.col("CountryCode").alias("code")).distinct())
    )
    lookup = prepare.code_lookup(read_feed(spark, data_dir, "area_codes"))
    mapped = prepare.map_codes(raw.withColumn("_norm", normalize_code("code")), "_norm", lookup)
    return mapped.select("source", "code", "region")


def parse_compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct compact integer dates of the policy feed with their parsed day and row count."""
    dates = read_feed(spark, data_dir, "policy_daily", ["Date"])
    counted = dates.groupBy(F.col("Date").alias("raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "raw",
        compact_date_text("raw").alias("text"),
        parse_compact_date("raw").alias("day"),
        "n_rows",
    )


def invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised base-panel region codes that are not on the in-scope allow-list."""
    base = read_feed(spark, data_dir, "base_panel", ["region"])
    allowed = read_feed(spark, data_dir, "area_codes").where("in_scope").select(F.col("code2").alias("region"))
    counted = base.groupBy(normalize_code("region").alias("region")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(allowed.distinct(), "region", "left_anti")


def policy_jurisdiction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised policy code: national and sub-national row counts, day span, index completeness.

    ``n_units`` is an exact distinct count of sub-national units; it is computed
    as a two-level aggregate (code, unit) then (code) so the hot country's many
    units are spread over tasks instead of one task's distinct set.
    """
    policy = read_feed(spark, data_dir, "policy_daily")
    rows = policy.select(
        normalize_code("CountryCode").alias("code"),
        "Jurisdiction",
        "RegionCode",
        parse_compact_date("Date").alias("day"),
        "StringencyIndex_Average",
    )
    per_code = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Jurisdiction") == "NAT_TOTAL").alias("n_national"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("StringencyIndex_Average").alias("_index_rows"),
    )
    units = (
        rows.where(F.col("RegionCode").isNotNull())
        .select("code", "RegionCode")
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    out = per_code.join(units, "code", "left")
    return out.select(
        "code",
        "n_rows",
        "n_national",
        F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
        "first_day",
        "last_day",
        (F.col("_index_rows") / F.col("n_rows")).alias("index_share"),
    )
