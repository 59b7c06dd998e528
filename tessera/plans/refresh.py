"""The whole refresh, from landed feeds to scenario reports, resumable after a stop.

Stages run in dependency order.  Each stage's result is stored under the
refresh folder and then recorded in a stage log; a later run with the same
run name skips recorded stages and resumes with the first unrecorded one.  A
stage that stopped half-way is simply run again (its output folder is
replaced).  Fitted boosted models are kept in the model store keyed by their
training data, so stages that need the same model reuse it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.plans import boosted, feeds, models, panel, series
from tessera.sources.feeds import input_version
from tessera.sources.sinks import write_table
from tessera.workspace import data_key, table_path

STAGES: list[tuple[str, Callable[[SparkSession, str], DataFrame]]] = [
    ("case_feed_monthly", feeds.case_feed_monthly),
    ("policy_feed_monthly", feeds.policy_feed_monthly),
    ("fx_monthly_rates", feeds.fx_monthly_rates),
    ("merge_feeds", feeds.merge_feeds),
    ("clean_panel", panel.clean_panel),
    ("build_features", panel.build_features),
    ("naive_forecast", models.naive_forecast),
    ("series_model_fits", series.series_model_fits),
    ("boosted_forecast", boosted.boosted_forecast),
    ("boosted_deep_forecast", boosted.boosted_deep_forecast),
    ("model_leaderboard", models.model_leaderboard),
    ("driver_regressions", models.driver_regressions),
    ("shap_tree_attributions", boosted.shap_tree_attributions),
    ("shap_importance", models.shap_importance),
    ("scenario_scoring_boosted", boosted.scenario_scoring_boosted),
    ("scenario_impact", models.scenario_impact),
    ("gdp_elasticity", models.gdp_elasticity),
]
LOG_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("output", T.StringType()),
    ]
)


def run_refresh(spark: SparkSession, data_dir: str, run: str = "current", stages=STAGES) -> DataFrame:
    """Runs every stage not yet recorded for ``run``; returns the stage log."""
    root = table_path(spark, data_key(data_dir), "refresh", run)
    log_path = f"{root}/_stages"
    try:
        done = {r["stage"] for r in spark.read.schema(LOG_SCHEMA).parquet(log_path).collect()}
    except AnalysisException:
        done = set()
    for position, (name, job) in enumerate(stages):
        if name in done:
            continue
        start = time.time()
        output = f"{root}/{name}"
        write_table(job(spark, data_dir), output)
        entry = [(position, name, round(time.time() - start, 3), output)]
        spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).orderBy("position")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the whole refresh for the feeds in ``data_dir``.

    A stopped run resumes; once files have landed or changed, a new run starts.
    """
    return run_refresh(spark, data_dir, input_version(spark, data_dir))
