"""Exact quantiles, ranks and distribution distances of large columns.

All rest on running counts over the distinct values of a group.  The values are
range-partitioned by Spark, counted within each range, and the totals of
earlier ranges, a few numbers a partition, are added.  No task holds a fixed
share of a column, and nothing is shuffled by the group's name alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage


def running_counts(values: DataFrame, groups: Sequence[str], value: str, counts: Mapping[str, Column]) -> DataFrame:
    """One row per group and distinct value with running and overall counts.

    ``counts`` gives aggregates over the rows of a value, such as
    ``count("*")``.  For each name the result has the aggregate itself, its sum
    over values up to this one as ``<name>_upto``, and over the group as
    ``<name>_all``.
    """
    g, names = list(groups), list(counts)
    distinct = values.groupBy(*g, value).agg(*[column.alias(name) for name, column in counts.items()])
    placed = cut_lineage(cut_lineage(distinct).repartitionByRange(*g, value).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*g)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*g, "_part").agg(*[F.sum(name).alias(name) for name in names])
    parts = parts.select(
        *g,
        "_part",
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_before_{name}") for name in names],
        *[F.sum(name).over(group).alias(f"{name}_all") for name in names],
    )
    within = Window.partitionBy(*g, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.select("*", *[F.sum(name).over(within).alias(f"_in_{name}") for name in names]).join(parts, [*g, "_part"])
    upto = [(F.col(f"_before_{name}") + F.col(f"_in_{name}")).alias(f"{name}_upto") for name in names]
    return running.select(*g, value, *names, *upto, *[f"{name}_all" for name in names])


def interpolated_quantiles(values: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles of non-null values, interpolated linearly between order statistics at ``p * (n - 1)``.

    Returns one row per group with columns ``q25``-style names ``q<100 p>``.
    """
    spots = running_counts(values, groups, value, {"n": F.count(F.lit(1))})
    found = []
    for p in probs:
        place = F.lit(p) * (F.col("n_all") - 1)
        at = [(F.col("n_upto") > r) & (F.col("n_upto") - F.col("n") <= r) for r in (F.floor(place), F.ceil(place))]
        low, high = (F.max(F.when(hit, F.col(value))) for hit in at)
        found.append((low + F.max(place - F.floor(place)) * (high - low)).alias(f"q{int(round(p * 100))}"))
    return spots.groupBy(*groups).agg(*found)


def average_ranks(values: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``(groups..., value, rank)``: the rank of each distinct value, ties sharing the mean of their positions from 1."""
    counted = running_counts(values, groups, value, {"n": F.count(F.lit(1))})
    return counted.select(*groups, value, (F.col("n_upto") - (F.col("n") - 1) / 2.0).alias("rank"))


def largest_gaps(values: DataFrame, groups: Sequence[str], value: str, side: str, base: str, others: Sequence[str]) -> DataFrame:
    """Kolmogorov-Smirnov distances per group: the most by which two sides' shares of values up to any point differ.

    ``side`` names each row's side.  One column ``ks_<other>`` compares each of
    ``others`` with ``base``; null where either has no value.
    """
    counts = {name: F.count_if(F.col(side) == name) for name in (base, *others)}
    share = {name: F.try_divide(F.col(f"{name}_upto"), F.col(f"{name}_all")) for name in counts}
    gaps = [F.max(F.abs(share[name] - share[base])).alias(f"ks_{name}") for name in others]
    return running_counts(values, groups, value, counts).groupBy(*groups).agg(*gaps)
