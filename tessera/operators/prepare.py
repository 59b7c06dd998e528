"""Preparing landed feeds: keys, filters, deduplication, roll-ups and joins.

All operators are plain DataFrame transformations.  Deduplication and roll-ups
use grouped aggregates (``max_by`` over an explicit ordering, ``sum``, ``avg``)
rather than ranking windows.  Roll-ups combine rows map-side before the shuffle,
so a hot key never reaches a single task as raw rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.codes import normalize_code
from tessera.functions.maths import safe_div
from tessera.workspace import cut_lineage


def normalize_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Upper-cases and strips entity code columns in place."""
    return df.withColumns({c: normalize_code(c) for c in cols})


def filter_period(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keeps rows with ``start <= col <= end`` (both inclusive)."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def matching_columns(df: DataFrame, include: str = ".*", exclude: str | None = None, numeric: bool = False) -> list[str]:
    """Columns whose whole name matches the pattern ``include`` and not ``exclude``, in table order.

    Patterns are regular expressions in any case; ``numeric`` keeps number columns only.
    """
    wanted, unwanted = re.compile(include, re.I), re.compile(exclude, re.I) if exclude else None
    return [
        f.name
        for f in df.schema.fields
        if wanted.fullmatch(f.name) and not (unwanted and unwanted.fullmatch(f.name)) and (not numeric or isinstance(f.dataType, T.NumericType))
    ]


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a null in any listed column."""
    return df.dropna(subset=list(cols))


def dedupe_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], values: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    ``order_by`` is compared as a struct, nulls lowest, so put tie-breakers
    after the main ordering column.  Rows are shuffled by key first: Spark has to
    sort them for this ``max_by``, and a sort of one key range after the shuffle
    fits in memory where one of a whole input file does not.  A key has few
    versions, so merging them before the shuffle would save little.
    """
    value_cols = [c for c in (values if values is not None else df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    picked = F.max_by(F.struct(*value_cols), ordering).alias("_row")
    return df.repartition(*keys).groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def code_lookup(area_codes: DataFrame) -> DataFrame:
    """Every accepted spelling of a region code mapped to its short code.

    Rows ``(code, region, in_scope)``: each long code maps to its short code and
    each short code maps to itself.
    """
    longs = area_codes.select(F.col("code3").alias("code"), F.col("code2").alias("region"), "in_scope")
    shorts = area_codes.select(F.col("code2").alias("code"), F.col("code2").alias("region"), "in_scope")
    return (
        longs.unionByName(shorts)
        .groupBy("code")
        .agg(F.min("region").alias("region"), F.max("in_scope").alias("in_scope"))
    )


def map_codes(df: DataFrame, col: str, lookup: DataFrame, out: str = "region", drop_unknown: bool = False) -> DataFrame:
    """Maps codes in ``col`` (already normalised) to short codes through ``lookup``.

    Unknown codes become null, or are dropped with ``drop_unknown``.
    """
    small = lookup.select(F.col("code").alias("_code"), F.col("region").alias(out))
    joined = df.join(small, F.col(col) == F.col("_code"), "inner" if drop_unknown else "left")
    return joined.drop("_code")


def resample_rate(
    df: DataFrame, keys: Sequence[str], count: str, base: str, per: float = 100_000.0, out: str = "rate"
) -> DataFrame:
    """Sums daily ``count / base * per`` by ``keys``; null counts and zero bases add nothing."""
    rate = safe_div(count, base) * F.lit(per)
    return df.groupBy(*keys).agg(F.coalesce(F.sum(rate), F.lit(0.0)).alias(out))


def resample_mean(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str]) -> DataFrame:
    """Mean of each daily column by ``keys``, ignoring nulls (``{source: output}``)."""
    return df.groupBy(*keys).agg(*[F.avg(src).alias(dst) for src, dst in cols.items()])


def quotes_to_wide(
    df: DataFrame, period: str, symbol: str, ts: str, value: str, symbols: Mapping[str, str]
) -> DataFrame:
    """One column per symbol and period: the value of the latest quote (ties: greatest value)."""
    wide = (
        df.where(F.col(symbol).isin(list(symbols)))
        .groupBy(period)
        .pivot(symbol, list(symbols))
        .agg(F.max_by(F.col(value), F.struct(F.col(ts), F.col(value))))
    )
    return wide.select(period, *[F.col(s).alias(dst) for s, dst in symbols.items()])


def stack_results(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union-all by column name with a source tag; absent columns are null."""
    out = None
    for name, frame in frames.items():
        tagged = frame.select(F.lit(name).alias(tag), *frame.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to stack")
    return out


def merge_panel(
    base: DataFrame, keyed: Sequence[DataFrame | None], by_period: Sequence[DataFrame | None], keys: Sequence[str], period: str
) -> DataFrame:
    """Left-joins entity-period feeds and period-only feeds onto the base.

    Absent (None) feeds are skipped.  Each feed must hold one row per join key,
    so the base keeps one row per key.  Period-only feeds hold one row per
    period of a bounded calendar range, so they are broadcast; entity feeds
    join on the same keys the base is grouped by, so the base side is not
    shuffled again.
    """
    out = base
    for feed in keyed:
        if feed is not None:
            out = out.join(feed, [*keys, period], "left")
    for feed in by_period:
        if feed is not None:
            out = out.join(F.broadcast(feed), [period], "left")
    return out


def ordered_rank(df: DataFrame, order_by: Sequence[Column], out: str = "rank") -> DataFrame:
    """Adds a 1-based position in the given total order, computed without a single-partition window.

    Spark range-partitions and sorts the rows and numbers them within each
    partition; the stored rows are then counted by partition, and the counts of
    earlier partitions, one number each, are added.
    """
    # The upper bits of the generated id are the partition, the lower 33 the row's place in it.
    placed = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    stored = cut_lineage(placed.withColumns({"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND((1 << 33) - 1)}))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col("_place") + 1).cast("int")
    return stored.join(F.broadcast(parts), "_part").select(*df.columns, position.alias(out))


def spread_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Hash-partitions ``df`` by ``cols`` into a fixed number of partitions for CPU-heavy grouped work.

    Adaptive execution merges small shuffle partitions by their byte size,
    which suits SQL but can put every group of a model-fitting job into one
    task.  An explicit partition count (at least twice the default
    parallelism, or the shuffle partition setting if larger) keeps the groups
    spread; a following ``groupBy`` on the same columns adds no shuffle.
    """
    spark = df.sparkSession
    n = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *cols) if cols else df.repartition(n)
