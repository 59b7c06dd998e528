"""The streamed roll-ups equal the batch roll-ups, whatever the batching, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import feeds
from tessera.sources.feeds import read_feed
from tessera.streaming import feeds as streams


def _rows(df):
    return sorted((r[0], r[1], None if r[2] is None else round(r[2], 9)) for r in df.collect())


def _land(spark, data_dir, name, order_col, n_files, landing):
    """Writes the feed in arrival order as ``n_files`` files, one folder per delivery; returns the folders."""
    feed = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    rows = feed.withColumn("_order", feed[order_col].cast("double"))
    cuts = rows.approxQuantile("_order", [i / n_files for i in range(1, n_files)], 0.0)
    bounds = [None, *cuts, None]
    folders = []
    for i in range(n_files):
        part = rows
        if bounds[i] is not None:
            part = part.where(rows["_order"] > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(rows["_order"] <= bounds[i + 1])
        folder = f"{landing}/delivery_{i:03d}"
        part.drop("_order").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _copy_into(spark, folder, landed):
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(landed)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_case_stream_equals_batch_across_restart(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    codes = read_feed(spark, data_dir, "area_codes")
    deliveries = _land(spark, data_dir, "case_reports", "loaded_at", 5, f"{scratch}/prepared")
    landed, root = f"{scratch}/landed", f"{scratch}/job"
    for d in deliveries[:2]:
        _copy_into(spark, d, landed)
    streams.case_rates_stream(spark, landed, codes, root, max_files=1)
    for d in deliveries[2:]:
        _copy_into(spark, d, landed)
    got = streams.case_rates_stream(spark, landed, codes, root, max_files=1)
    assert _rows(got) == _rows(feeds.case_feed_monthly(spark, data_dir))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_policy_stream_equals_batch_across_restart(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    codes = read_feed(spark, data_dir, "area_codes")
    deliveries = _land(spark, data_dir, "policy_daily", "Date", 4, f"{scratch}/prepared")
    landed, root = f"{scratch}/landed", f"{scratch}/job"
    # The last delivery lands first: rows of a month may arrive after later months.
    order = [deliveries[-1], *deliveries[:-1]]
    _copy_into(spark, order[0], landed)
    streams.policy_means_stream(spark, landed, codes, root, max_files=1)
    for d in order[1:]:
        _copy_into(spark, d, landed)
    got = streams.policy_means_stream(spark, landed, codes, root, max_files=1)
    assert _rows(got) == _rows(feeds.policy_feed_monthly(spark, data_dir))


def test_restart_without_new_files_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    codes = read_feed(spark, data_dir, "area_codes")
    landed = f"{scratch}/landed"
    _copy_into(spark, os.path.join(data_dir, "case_reports.parquet"), landed)
    first = _rows(streams.case_rates_stream(spark, landed, codes, f"{scratch}/job"))
    assert _rows(streams.case_rates_stream(spark, landed, codes, f"{scratch}/job")) == first


def test_a_late_revision_rewrites_only_its_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    codes, reports = read_feed(spark, data_dir, "area_codes"), read_feed(spark, data_dir, "case_reports")
    landed, root = f"{scratch}/landed", f"{scratch}/job"
    reports.coalesce(1).write.parquet(landed)
    before = {r[:2]: r[2] for r in map(tuple, streams.case_rates_stream(spark, landed, codes, root).collect())}
    scope = codes.where("in_scope").select(F.col("code3").alias("iso_code"), F.col("code2").alias("region"))
    known = reports.where("date like '2021-03-%' and population > 0").join(scope, "iso_code").orderBy("iso_code", "date", F.desc("loaded_at")).first()
    revised = reports.where((F.col("iso_code") == known["iso_code"]) & (F.col("date") == known["date"])).limit(1)
    revised = revised.withColumns({"new_cases": F.lit(1e6), "population": F.lit(1e6), "loaded_at": F.lit("2035-01-01").cast("timestamp")})
    revised.coalesce(1).write.mode("append").parquet(landed)
    after = {r[:2]: r[2] for r in map(tuple, streams.case_rates_stream(spark, landed, codes, root).collect())}
    changed = {key for key in after if after[key] != before[key]}
    assert after.keys() == before.keys() and changed == {(known["region"], dt.date(2021, 3, 1))}
    assert [r["month"] for r in spark.read.parquet(f"{root}/daily/groups/_batch=1").collect()] == [dt.date(2021, 3, 1)]
