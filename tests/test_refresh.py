"""The refresh runs its stages in order and resumes after a stop."""

from __future__ import annotations

import os

from tessera.plans import feeds, panel, refresh

SHORT = [
    ("case_feed_monthly", feeds.case_feed_monthly),
    ("merge_feeds", feeds.merge_feeds),
    ("clean_panel", panel.clean_panel),
]


def test_refresh_resumes_after_stop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    calls = []

    def failing(spark, data_dir):
        raise RuntimeError("stopped")

    def counted(name, job):
        def run(spark, data_dir):
            calls.append(name)
            return job(spark, data_dir)

        return run

    stages = [(n, counted(n, j)) for n, j in SHORT]
    stopped = [*stages[:2], ("clean_panel", failing)]
    try:
        refresh.run_refresh(spark, data_dir, run="resume-test", stages=stopped)
    except RuntimeError:
        pass
    log = refresh.run_refresh(spark, data_dir, run="resume-test", stages=stages)
    assert [r["stage"] for r in log.collect()] == [n for n, _ in SHORT]
    assert calls == ["case_feed_monthly", "merge_feeds", "clean_panel"]
    again = refresh.run_refresh(spark, data_dir, run="resume-test", stages=stages)
    assert again.count() == len(SHORT) and len(calls) == 3
