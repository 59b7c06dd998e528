"""Forecast, evaluation, regression, attribution and scenario jobs on the feature table.

The feature table is stored once for the feeds as they are, because every job
reads it several times: to fit, to score and to report.  Linear models are fitted from one aggregate of centred
moments; the coefficients (a handful of numbers) are the only thing that
reaches the driver, and scoring is a column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import evaluate, explore, prepare, regression
from tessera.operators import features as feat
from tessera.operators import scenarios as scen
from tessera.operators.ranks import interpolated_quantiles
from tessera.plans import panel
from tessera.sources import prediction_store
from tessera.sources.feeds import read_feed
from tessera.sources.sinks import write_table
from tessera.spec import PANEL
from tessera.workspace import cut_lineage, data_key, table_path

TARGET = "log_nights_spent"
# The five economic drivers of the stand-in linear model and the driver regressions.
LINEAR_DRIVERS = [
    "log_gdp_mom",
    "turnover_index_mom",
    "log_gdp_lag1",
    "unemployment_rate_lag1",
    "weighted_stringency_index_lag1",
]
VALID_YEAR = 2024
SCENARIO_PRESET = "central"
KEYS = ["region", "month"]


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return table_path(spark, data_key(data_dir), name)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as stored for the landed feeds."""
    return panel.feature_table(spark, data_dir)


def _validation(df: DataFrame) -> DataFrame:
    return df.where(F.year("month") == VALID_YEAR)


def stand_in_model(feats: DataFrame) -> regression.LinearFit:
    """Least squares of log demand on the five drivers over training rows (before the validation year)."""
    train = feats.where(F.col("month") < F.lit(panel.VALID_FROM))
    return regression.ols(train, TARGET, LINEAR_DRIVERS)


def _linear_prediction(fit: regression.LinearFit) -> F.Column:
    """The model's prediction where every driver is present, else null."""
    return F.when(_complete_expr(LINEAR_DRIVERS), fit.prediction())


def _complete_expr(cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- naive forecast and scores


def naive_frame(feats: DataFrame) -> DataFrame:
    return evaluate.forecast_naive(feats, TARGET, "yhat_naive", PANEL)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-row forecast of log demand; the column is added to the prediction table."""
    feats = features(spark, data_dir)
    out = naive_frame(feats).select(*KEYS, TARGET, "yhat_naive")
    prediction_store.add_columns(spark, _out(spark, data_dir, "predictions"), feats.select(*KEYS), out, ["yhat_naive"], KEYS)
    return out


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    rows = _validation(naive_frame(feats))
    long = evaluate.long_predictions(rows, TARGET, {"naive": "yhat_naive"}, ["region"])
    return evaluate.forecast_metrics(long, ["region", "model"]).select("region", "model", "n", "rmse", "mae", "mape")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and linear models scored per region on the same validation rows, averaged per model."""
    feats = features(spark, data_dir)
    fit = stand_in_model(feats)
    scored = naive_frame(feats).withColumn("yhat_linear", _linear_prediction(fit))
    rows = evaluate.common_rows(_validation(scored), TARGET, ["yhat_naive", "yhat_linear"])
    long = evaluate.long_predictions(rows, TARGET, {"naive": "yhat_naive", "linear": "yhat_linear"}, ["region"])
    metrics = evaluate.forecast_metrics(long, ["region", "model"])
    return evaluate.model_leaderboard(metrics).select("model", "rmse", "mae", "mape", "n_regions", "best")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and naive log demand over time for the five regions with the highest mean log demand."""
    feats = features(spark, data_dir)
    preds = naive_frame(feats)
    top = explore.top_entities(preds, TARGET, 5, PANEL, out="_mean")
    chosen = preds.join(F.broadcast(top.select("region")), "region")
    long = chosen.select(
        *KEYS,
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("series"), F.col(TARGET).alias("value")),
                F.struct(F.lit("naive").alias("series"), F.col("yhat_naive").alias("value")),
            )
        ).alias("_s"),
    ).select(*KEYS, "_s.*")
    return long.where(F.col("value").isNotNull())


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace whole prediction columns from a global and a per-region run, then combine them."""
    feats = features(spark, data_dir)
    fit = stand_in_model(feats)
    start = feats.select(*KEYS, F.lit(0.0).alias("yhat_global"), F.lit(0.0).alias("yhat_region"))
    run_global = feats.where(_complete_expr(LINEAR_DRIVERS)).select(*KEYS, fit.prediction().alias("yhat_global"))
    run_region = _validation(naive_frame(feats)).select(*KEYS, F.col("yhat_naive").alias("yhat_region"))
    table = evaluate.upsert_predictions(start, run_global, ["yhat_global"], KEYS)
    table = evaluate.upsert_predictions(table, run_region, ["yhat_region"], KEYS)
    table = evaluate.coalesce_predictions(table, "yhat_region", "yhat_global", "yhat_best")
    return prediction_store.write_version(spark, _out(spark, data_dir, "prediction_upserts"), table)


# ---------------------------------------------------------------- regressions


def pooled_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.coefficient_table(features(spark, data_dir), TARGET, LINEAR_DRIVERS)


def fixed_effects_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.fixed_effects_table(features(spark, data_dir), TARGET, LINEAR_DRIVERS, "region")


def driver_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's validation-year predictions regressed on the five drivers; written as a report."""
    feats = features(spark, data_dir)
    rows = _validation(naive_frame(feats))
    tables = []
    for model, col in {"naive": "yhat_naive"}.items():
        coef = regression.coefficient_table(rows, col, LINEAR_DRIVERS)
        tables.append(
            coef.select(F.lit(model).alias("model"), F.col("term").alias("variable"), "coef", "ci_lower", "ci_upper", "p")
        )
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return write_table(out, _out(spark, data_dir, "reports/driver_regressions"))


# ---------------------------------------------------------------- linear attributions


def linear_attribution_frame(feats: DataFrame, fit: regression.LinearFit) -> DataFrame:
    """Shapley values of a linear model against its training rows: ``b * (x - background mean)``."""
    coefs = [0.0 if b is None else b for b in fit.coefs]
    base_value = fit.intercept + sum(b * m for b, m in zip(coefs, fit.means))
    rows = _validation(feats).where(_complete_expr(LINEAR_DRIVERS))
    items = [
        F.struct(
            F.lit(x).alias("feature"),
            F.col(x).alias("value"),
            (F.lit(b) * (F.col(x) - F.lit(m))).alias("shap"),
        )
        for x, b, m in zip(fit.xs, coefs, fit.means)
    ]
    return rows.select(*KEYS, F.explode(F.array(*items)).alias("_a")).select(
        *KEYS, "_a.*", F.lit(base_value).alias("base_value")
    )


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    return linear_attribution_frame(feats, stand_in_model(feats))


def _importance(attr: DataFrame, k: int) -> DataFrame:
    mean_abs = attr.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    top = mean_abs.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))).cast("int"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importance(linear_attributions(spark, data_dir), 10).select("feature", "mean_abs_shap", "rank")


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of attributions and feature values for the most important features."""
    attr = cut_lineage(linear_attributions(spark, data_dir))
    top = _importance(attr, 15).select("feature", "rank")
    rows = attr.join(F.broadcast(top), "feature")
    probs = [0.25, 0.5, 0.75]
    shap_q = interpolated_quantiles(rows.select("feature", F.col("shap").alias("v")), ["feature"], "v", probs)
    value_q = interpolated_quantiles(
        rows.where(F.col("value").isNotNull()).select("feature", F.col("value").alias("v")), ["feature"], "v", probs
    )
    stats = rows.groupBy("feature", "rank").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("shap", "value").alias("_sxy"),
        F.regr_sxx("shap", "value").alias("_sxx"),
        F.regr_syy("shap", "value").alias("_syy"),
        explore.both_vary("shap", "value").alias("_varies"),
    )
    out = stats.join(shap_q, "feature", "left").join(
        value_q.select("feature", *[F.col(c).alias(f"v_{c}") for c in ("q25", "q50", "q75")]), "feature", "left"
    )
    corr = F.when(F.col("_varies") & (F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return out.select(
        "feature",
        "rank",
        F.col("n").cast("bigint").alias("n"),
        F.col("q25").alias("shap_q25"),
        F.col("q50").alias("shap_q50"),
        F.col("q75").alias("shap_q75"),
        F.col("v_q25").alias("value_q25"),
        F.col("v_q50").alias("value_q50"),
        F.col("v_q75").alias("value_q75"),
        corr.alias("corr"),
    )


def shap_dependence(spark: SparkSession, data_dir: str, feature: str = "log_gdp_lag1", bins: int = 10) -> DataFrame:
    """One feature's value against its attribution in equal-width value bins (non-empty bins only)."""
    attr = linear_attributions(spark, data_dir).where(F.col("feature") == feature)
    b = attr.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = attr.withColumns({"lo": F.lit(b["lo"]).cast("double"), "hi": F.lit(b["hi"]).cast("double")}).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
        ),
    )
    out = binned.groupBy("bin", "lo", "hi").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"), F.avg("shap").alias("mean_shap")
    )
    lower = F.col("lo") + (F.col("bin") - 1) * width
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        (lower + width).alias("upper"),
        F.col("n").cast("bigint").alias("n"),
        "mean_value",
        "mean_shap",
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of at most ``n`` validation rows: the ``n`` smallest seeded key hashes."""
    feats = panel.feature_table(spark, data_dir)
    return sample_keys(_validation(feats), n, seed)


def sample_keys(rows: DataFrame, n: int, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS])
    return rows.select(*KEYS, h.alias("_h")).orderBy("_h", *KEYS).limit(n).select(*KEYS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric feature has moved since the training rows, in the validation and the future rows."""
    feats = features(spark, data_dir)
    split = feat.time_split(feats, panel.VALID_FROM, panel.FUTURE_FROM)
    return explore.drift(split, prepare.matching_columns(feats, exclude="log_nights.*", numeric=True), "split", "train", ["valid", "future"])


# ---------------------------------------------------------------- scenarios


def future_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("month") >= F.lit(panel.FUTURE_FROM))


def scenario_table(spark: SparkSession, data_dir: str, preset: str = SCENARIO_PRESET) -> DataFrame:
    return read_feed(spark, data_dir, "scenario_set").where(F.col("preset") == preset)


def expanded(spark: SparkSession, data_dir: str, feats: DataFrame) -> DataFrame:
    return scen.expand_scenarios(future_rows(feats), scenario_table(spark, data_dir))


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    return expanded(spark, data_dir, feats).select(*KEYS, "scenario", "shock_type", "shock")


def shocked(spark: SparkSession, data_dir: str, feats: DataFrame) -> DataFrame:
    feature_cols = [c for c in panel.FEATURE_COLUMNS if c not in ("region", "month", "year", TARGET)]
    return scen.apply_shock(expanded(spark, data_dir, feats), feature_cols)


def apply_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    shown = [
        "log_gdp",
        "log_gdp_lag1",
        "log_gdp_mom",
        "turnover_index",
        "turnover_index_mom",
        "weighted_stringency_index",
        "weighted_stringency_index_lag1",
        "eurusd",
    ]
    return shocked(spark, data_dir, feats).select(*KEYS, "scenario", *shown)


def _linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    fit = stand_in_model(feats)
    rows = shocked(spark, data_dir, feats)
    return rows.select(*KEYS, "scenario", _linear_prediction(fit).alias("yhat"))


def scenario_scoring_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shocked future rows scored by the linear stand-in model; written as the scenario results table."""
    return write_table(_linear_scores(spark, data_dir), _out(spark, data_dir, "reports/scenario_results_linear"))


def scenario_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights gained or lost per region under every scenario of every preset, output shocked at its real level."""
    feats = features(spark, data_dir)
    fit = stand_in_model(feats)
    rows = future_rows(feats).where(_complete_expr(LINEAR_DRIVERS)).withColumn("_before", fit.prediction())
    scenarios = read_feed(spark, data_dir, "scenario_set")
    expanded_rows = scen.expand_scenarios(rows, scenarios, ("preset", "scenario", "shock_type", "shock"))
    levels = prepare.matching_columns(feats, "log_gdp(_lag[0-9]+)?")
    others = prepare.matching_columns(feats, exclude="region|month|year|log_nights_spent")
    scored = scen.apply_level_shock(expanded_rows, levels, others).withColumn("_after", fit.prediction())
    out = scen.scenario_demand(scored, ["region", "preset", "scenario"], "_before", "_after")
    return write_table(out, _out(spark, data_dir, "reports/scenario_nights"))


GDP_SCENARIOS = ["baseline", "optimistic_gdp", "pessimistic_gdp"]


def _compared(scored: DataFrame) -> DataFrame:
    return scen.compare_scenarios(scored, KEYS, GDP_SCENARIOS, "yhat")


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compared(_linear_scores(spark, data_dir))


def _impact(compared: DataFrame) -> DataFrame:
    return scen.scenario_impact(
        compared,
        "region",
        "yhat_baseline",
        {"optimistic_gdp_pct_diff": "yhat_optimistic_gdp", "pessimistic_gdp_pct_diff": "yhat_pessimistic_gdp"},
    )


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impact(_compared(_linear_scores(spark, data_dir)))


def gdp_span(spark: SparkSession, data_dir: str, preset: str = SCENARIO_PRESET) -> float:
    """Distance between the optimistic and pessimistic GDP shocks of the preset."""
    rows = {r["scenario"]: r["shock"] for r in scenario_table(spark, data_dir, preset).collect()}
    return float(rows["optimistic_gdp"] - rows["pessimistic_gdp"])


def gdp_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity of demand to GDP per region; writes results, comparison and elasticity reports."""
    scored = scenario_scoring_linear(spark, data_dir)
    compared = write_table(_compared(scored), _out(spark, data_dir, "reports/scenario_comparison"))
    impact = _impact(compared)
    out = scen.gdp_elasticity(impact, "region", gdp_span(spark, data_dir))
    cols = ["region", "optimistic_gdp_pct_diff", "pessimistic_gdp_pct_diff", "gdp_elasticity", "band", "rank"]
    return write_table(out.select(*cols), _out(spark, data_dir, "reports/gdp_elasticity"))
