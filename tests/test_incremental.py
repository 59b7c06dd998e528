"""Features and the base table kept current by deliveries equal those built from all rows at once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import _close
from tessera.plans import delivery, feeds, incremental, panel
from tessera.sources.feeds import read_feed
from tessera.streaming.feeds import base_stream
from tessera.workspace import cut_lineage


def _rows(df) -> dict:
    return {(r["region"], r["month"]): tuple(r) for r in df.collect()}


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert _close(got[key], row, 1e-9, 1e-12), key


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    """Figures of a few regions, one of them without turnover, and the monthly feeds."""
    data_dir = os.path.join(data_root, "sf0.001")
    base = read_feed(spark, data_dir, "base_panel").withColumn("region", F.upper(F.trim("region")))
    names = sorted(r[0] for r in base.select("region").distinct().collect())
    silent = F.when(F.col("region") != names[0], F.col("turnover_index"))
    base = cut_lineage(base.where(F.col("region").isin(names[:5])).withColumn("turnover_index", silent))
    return base, tuple(map(cut_lineage, feeds.monthly_feeds(spark, data_dir))), names


def _whole(base, monthly) -> dict:
    return _rows(panel.feature_frame(panel.clean_frame(feeds.merge_frames(feeds.base_latest(base), *monthly))))


def test_features_equal_a_full_build_after_every_delivery(spark, inputs):
    base, monthly, _ = inputs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kept"
    (low, high), = delivery.batch_bounds(base, 1)
    for share, batches in ((0.35, 2), (0.9, 1), (1.0, 3)):
        landed = base.where(F.col("record_id") <= low + int(share * (high - low)))
        got = _rows(incremental.apply_deliveries(spark, landed, monthly, root, batches))
        _same(got, _whole(landed, monthly))
    assert _rows(incremental.apply_deliveries(spark, base, monthly, root)) == got


def test_only_affected_regions_are_rewritten(spark, inputs):
    base, monthly, names = inputs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kept"
    incremental.apply_deliveries(spark, base, monthly, root, 1)
    top = base.agg(F.max("record_id")).first()[0]
    newest = base.where((F.col("region") == names[2]) & (F.col("month") == "2019-05-01")).limit(1)
    late = newest.withColumns({"record_id": F.lit(top + 1), "released_at": F.lit("2030-01-01").cast("timestamp"), "nights_spent": F.lit(123.0)})
    raised = late.withColumns({"record_id": F.lit(top + 2), "turnover_index": F.lit(1e6)})
    for k, (more, regions) in enumerate(((late, {names[2]}), (late.unionByName(raised), {names[0], names[2]})), 1):
        all_rows = base.unionByName(more)
        _same(_rows(incremental.apply_deliveries(spark, all_rows, monthly, root, 1)), _whole(all_rows, monthly))
        written = spark.read.parquet(f"{root}/features/rows/_batch={k}")
        assert {r[0] for r in written.select("region").distinct().collect()} == regions


def test_streamed_base_table_equals_the_batch_one_and_keeps_other_months(spark, inputs):
    base, _, _ = inputs
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = delivery.batch_bounds(base, 4)
    landed = f"{scratch}/landed"
    for k, (first, last) in enumerate(bounds):
        base.where(F.col("record_id").between(first, last)).coalesce(1).write.mode("append").parquet(landed)
        if k in (1, 3):  # stops after two deliveries, then resumes
            got = _rows(base_stream(spark, landed, f"{scratch}/table", max_files=1))
    assert got == _rows(delivery.merge_release(None, base))
    base.where("month = '2018-02-01'").coalesce(1).write.mode("append").parquet(landed)
    assert _rows(base_stream(spark, landed, f"{scratch}/table")) == got
    last = spark.read.parquet(f"{scratch}/table/groups/_batch=4")
    assert [str(r["month"]) for r in last.collect()] == ["2018-02-01"]
