"""Release jobs against SQL over the same tables and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import compare
from tessera.plans import vintages, vintages_sql
from tessera.sources.feeds import FEED_SCHEMAS

JOBS = {
    vintages.revision_report: vintages_sql.REVISIONS,
    vintages.realtime_backtest: vintages_sql.REALTIME_BACKTEST,
    vintages.pandemic_recovery: vintages_sql.RECOVERY,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_matches_sql(spark, data_root, job, folder):
    data_dir = os.path.join(data_root, folder)
    keys = ["region", "measure" if job is vintages.revision_report else "region"]
    keys = ["region", "month"] if job is vintages.realtime_backtest else keys
    problems = compare(job(spark, data_dir), JOBS[job], data_dir, sort_on=keys)
    assert not problems, "\n".join(problems)


def _base(spark, rows):
    """Rows of record id, month, nights and release time; made up for the test."""
    full = [(i, " aa1 ", month, nights, None, None, None, None, dt.datetime.fromisoformat(at + "+00:00")) for i, month, nights, at in rows]
    return spark.createDataFrame(full, FEED_SCHEMAS["base_panel"])


def test_change_between_first_and_latest_release(spark):
    base = _base(spark, [(1, "2020-01-01", 100.0, "2020-02-01"), (2, "2020-01-01", None, "2020-03-01"), (3, "2020-01-01", 90.0, "2020-04-01"), (4, "2020-01-01", 104.0, "2020-05-01")])
    (row,) = vintages.revisions(base).collect()
    assert tuple(row) == ("AA1", "nights_spent", 1, 1, 4.0, 4.0, 4.0)


def test_figures_released_at_or_after_the_month_are_unknown(spark):
    base = _base(
        spark,
        [
            (1, "2023-10-01", 80.0, "2023-11-20"),
            (2, "2023-11-01", 90.0, "2023-12-31T23:59:59"),
            (3, "2023-12-01", 95.0, "2024-01-01"),  # at midnight: too late for January
            (4, "2023-11-01", 0.0, "2024-01-15"),  # withdrawn before February
            (5, "2024-01-01", 70.0, "2024-03-01"),
            (6, "2024-02-01", None, "2024-03-01"),
        ],
    )
    got = {r["month"].month: (str(r["known"][0]), r["known"][1], r["actual"]) for r in vintages.known_at_the_time(base, 2024).collect()}
    assert got == {1: ("2023-11-01", 90.0, 70.0), 2: ("2023-12-01", 95.0, None)}
