"""CSV feeds taken in by name: column orders, odd texts and missing columns.  The files are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tessera.sources.csv_feeds import read_csv_feed

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("cases", T.DoubleType()), T.StructField("place", T.StringType())])


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code,place,cases\nAA,"  Ünder, the ""hill""\nline two ",1.5\nbb,,\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('cases,extra,code,place\n0.1234567890123456,9,"", x\n', encoding="utf-8")
    (tmp_path / "none.csv").write_text("place,cases,code\np,,c\n", encoding="utf-8")
    got = read_csv_feed(spark, str(tmp_path), SCHEMA)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in SCHEMA]
    want = [("AA", 1.5, '  Ünder, the "hill"\nline two '), ("bb", None, ""), ("", 0.1234567890123456, " x"), ("c", None, "p")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_missing_column_and_wrong_type_are_errors(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,place,cases\nAA,x,1\n")
    (tmp_path / "b.csv").write_text("code,cases\nAA,1\n")
    with pytest.raises(ValueError, match="place"):
        read_csv_feed(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception):
        (tmp_path / "c.csv").write_text("code,place,cases\nAA,x,many\n")
        read_csv_feed(spark, str(tmp_path / "c.csv"), SCHEMA).collect()


def test_large_files_are_shared_between_tasks(spark, tmp_path):
    """Only the file with a line break inside quotes has to be read by one task."""
    rows = [(f"c{i}", float(i), f'say "{i}", twice') for i in range(3000)]
    quoted = ['"{}","{}","{}"\n'.format(code, cases, place.replace('"', '""')) for code, cases, place in rows]
    (tmp_path / "plain.csv").write_text("code,cases,place\n" + "".join(quoted))
    (tmp_path / "broken.csv").write_text("code,cases,place\n" + "".join(quoted) + '"x","1","two\nlines"\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        plain = read_csv_feed(spark, str(tmp_path / "plain.csv"), SCHEMA)
        sizes = [n for n in plain.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
        assert len(sizes) > 3 and max(sizes) < 1500
        assert sorted(map(tuple, plain.collect())) == sorted(rows)
        broken = read_csv_feed(spark, str(tmp_path / "broken.csv"), SCHEMA)
        assert sorted(map(tuple, broken.collect())) == sorted([*rows, ("x", 1.0, "two\nlines")])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
