"""What a second run, a second folder or an odd value must not break."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.dates import compact_date_text, parse_compact_date, parse_iso_date
from tessera.operators.prepare import dedupe_latest, resample_rate
from tessera.sources import prediction_store
from tessera.workspace import data_key, fresh_path


def test_short_compact_dates_are_invalid(spark):
    rows = spark.createDataFrame([(2021031,), (20210310,), (20211399,), (None,)], "d int")
    got = [tuple(r) for r in rows.select(compact_date_text("d"), parse_compact_date("d")).collect()]
    assert got == [("02021031", None), ("20210310", dt.date(2021, 3, 10)), ("20211399", None), (None, None)]


def test_only_whole_iso_dates_are_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "0000-01-01", "2024-02-29\n", " 2024-02-9", "2024-2-29", "2024-02-29T00", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string").coalesce(1).select(parse_iso_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 8


def test_latest_versions_are_found_after_the_shuffle(spark, capsys):
    """A sort before it would have to hold a whole input file."""
    rows = spark.createDataFrame([("A", 1, "old"), ("A", 2, "new"), ("B", None, "only")], "k string, at int, v string")
    latest = dedupe_latest(rows, ["k"], ["at"], ["v"])
    assert sorted(map(tuple, latest.collect())) == [("A", "new"), ("B", "only")]
    latest.explain()
    before = capsys.readouterr().out.split("Exchange")[-1]
    assert "Aggregate" not in before and "Sort" not in before


def test_folders_of_one_name_have_their_own_outputs():
    assert data_key("/a/landed") != data_key("/b/landed")
    assert data_key("/a/landed") == data_key("/a/landed/")


def test_prediction_table_gains_keys(spark):
    root = fresh_path(spark, "prediction-test")
    keys = ["region", "month"]
    first = spark.createDataFrame([("A", 1, 1.0)], "region string, month int, m double")
    second = spark.createDataFrame([("A", 1, 2.0), ("A", 2, 3.0)], "region string, month int, n double")
    prediction_store.add_columns(spark, root, first, first, ["m"], keys)
    table = prediction_store.add_columns(spark, root, second, second, ["n"], keys)
    assert sorted(map(tuple, table.select("region", "month", "m", "n").collect())) == [("A", 1, 1.0, 2.0), ("A", 2, None, 3.0)]


def test_zero_population_adds_nothing(spark):
    rows = spark.createDataFrame([("A", 5.0, 0.0), ("A", 1.0, 100.0)], "k string, n double, base double")
    assert resample_rate(rows, ["k"], "n", "base", per=100.0).select(F.round("rate", 6)).first()[0] == 1.0
