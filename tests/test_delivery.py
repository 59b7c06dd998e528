"""Validation of delivered base rows and the kept-current release table."""

from __future__ import annotations

import os
import tempfile

import pytest

from oracle import compare
from tessera.plans import delivery, delivery_sql
from tessera.sources.feeds import read_feed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    problems = compare(delivery.validate_base_panel(spark, data_dir), delivery_sql.BASE_ROW_CHECKS, data_dir)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_matches_latest_release(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    problems = compare(delivery.base_release_upsert(spark, data_dir), delivery_sql.LATEST_RELEASES, data_dir)
    assert not problems, "\n".join(problems)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_same_for_any_batching_and_rerun(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    base = read_feed(spark, data_dir, "base_panel")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = _rows(delivery.apply_deliveries(spark, base, f"{scratch}/one", n_batches=1))
    many_path = f"{scratch}/many"
    many = _rows(delivery.apply_deliveries(spark, base, many_path, n_batches=7))
    assert one == many
    again = _rows(delivery.apply_deliveries(spark, base, many_path, n_batches=7))
    assert again == many


def test_upsert_resumes_after_stop(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    base = read_feed(spark, data_dir, "base_panel")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full = _rows(delivery.apply_deliveries(spark, base, f"{scratch}/full", n_batches=5))
    # A stopped run: only the deliveries of the first two batches had landed.
    bounds = delivery.batch_bounds(base, 5)
    landed = base.where(base.record_id <= bounds[1][1])
    target = f"{scratch}/resumed"
    delivery.apply_deliveries(spark, landed, target, n_batches=5)
    resumed = _rows(delivery.apply_deliveries(spark, base, target, n_batches=5))
    assert resumed == full


def test_reapplied_delivery_changes_nothing(spark, data_root):
    base = read_feed(spark, os.path.join(data_root, "odd"), "base_panel")
    once = delivery.merge_release(None, base)
    assert _rows(delivery.merge_release(once, base)) == _rows(once)
