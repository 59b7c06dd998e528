"""Exploration tables: top entities, cross-section means, pivots, recovery
ratios, distributions and correlation matrices.

Everything is a grouped aggregate.  Distribution bounds and the top-k list are
small results (a row per column, k rows) broadcast back into the plan; the
correlation matrices are one aggregate over all pairs at once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.maths import safe_div
from tessera.operators.ranks import average_ranks, largest_gaps
from tessera.spec import PANEL, PanelSpec
from tessera.workspace import cut_lineage


# ---------------------------------------------------------------- top entities and cross-sections


def top_entities(df: DataFrame, col: str, k: int = 5, spec: PanelSpec = PANEL, out: str = "mean_nights") -> DataFrame:
    """The ``k`` entities with the highest mean of non-null ``col``; ties to the lower key; ``rank`` 1..k."""
    means = df.groupBy(*spec.keys).agg(F.avg(col).alias(out)).where(F.col(out).isNotNull())
    ordering = [F.col(out).desc(), *[F.col(c) for c in spec.keys]]
    top = means.orderBy(*ordering).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def top_entity_trends(
    df: DataFrame, col: str, years: tuple[int, int], k: int = 5, spec: PanelSpec = PANEL
) -> DataFrame:
    """Yearly means of the ``k`` entities whose mean of yearly means is highest."""
    yearly = (
        df.where(F.year(spec.period).between(years[0], years[1]))
        .groupBy(*spec.keys, F.year(spec.period).cast("int").alias("year"))
        .agg(F.avg(col).alias("mean_nights"))
        .where(F.col("mean_nights").isNotNull())
    )
    scores = yearly.groupBy(*spec.keys).agg(F.avg("mean_nights").alias("score"))
    top = scores.orderBy(F.col("score").desc(), *[F.col(c) for c in spec.keys]).limit(k)
    return yearly.join(F.broadcast(top), list(spec.keys)).select(*spec.keys, "year", "mean_nights", "score")


def cross_section_mean(df: DataFrame, col: str, top: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Per period: the unweighted mean over all entities and over the entities in ``top``."""
    flagged = df.join(F.broadcast(top.select(*spec.keys, F.lit(True).alias("_top"))), list(spec.keys), "left")
    return flagged.groupBy(spec.period).agg(
        F.avg(col).alias("mean_all"),
        F.avg(F.when(F.col("_top"), F.col(col))).alias("mean_top"),
    )


def yearly_pivot(df: DataFrame, col: str, years: Sequence[int], spec: PanelSpec = PANEL) -> DataFrame:
    """Entity-by-year table of means, one ``y<year>`` column per listed year."""
    years = list(years)
    pivoted = (
        df.withColumn("_year", F.year(spec.period))
        .groupBy(*spec.keys)
        .pivot("_year", years)
        .agg(F.avg(col))
    )
    return pivoted.select(*spec.keys, *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def recovery_ratio(df: DataFrame, col: str, base_year: int, spec: PanelSpec = PANEL) -> DataFrame:
    """Each yearly mean over the entity's base-year mean, from the base year on."""
    yearly = (
        df.where(F.year(spec.period) >= base_year)
        .groupBy(*spec.keys, F.year(spec.period).cast("int").alias("year"))
        .agg(F.avg(col).alias("_m"))
    )
    base = F.max(F.when(F.col("year") == base_year, F.col("_m"))).over(spec.entity())
    return yearly.select(*spec.keys, "year", safe_div(F.col("_m"), base).alias("ratio"))


def latest_rows(df: DataFrame, n: int, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """The ``n`` latest periods of each entity with ``position`` 1 for the latest."""
    pos = F.row_number().over(spec.reversed())
    return df.select(*spec.keys, spec.period, *cols, pos.cast("int").alias("position")).where(F.col("position") <= n)


# ---------------------------------------------------------------- distributions


def _long_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.*").where(F.col("v").isNotNull())


def _bounds(long: DataFrame, min_distinct: int) -> DataFrame:
    """Per measure: n, min, max, sample deviation; only measures with more than ``min_distinct`` values.

    The distinct count is taken on a per-measure distinct set, a two-level
    aggregate, so no task holds one measure's distinct values.
    """
    distinct = long.select("measure", "v").distinct().groupBy("measure").agg(F.count(F.lit(1)).alias("_d"))
    stats = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.stddev_samp("v").alias("sd")
    )
    return stats.join(distinct, "measure").where(F.col("_d") > min_distinct).drop("_d")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30, min_distinct: int = 3) -> DataFrame:
    """Equal-width bin counts per measure, empty bins included; the maximum lands in the last bin."""
    long = _long_measures(df, cols)
    bounds = _bounds(long, min_distinct)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = long.join(F.broadcast(bounds), "measure").select(
        "measure",
        F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)).alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("measure", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["measure", "bin"], "left")
    lower = F.col("lo") + (F.col("bin") - 1) * width
    return out.select(
        "measure",
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        (lower + width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200, min_distinct: int = 3, bins: int = 4096) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth ``h = sd * n^(-1/5)``.

    Values are first binned to equal-width cells per measure (weight = count,
    position = cell mean), so the grid meets cells and not values.  There are
    ``bins`` cells, or more where the tails are so long that a cell would be
    wider than an eighth of the bandwidth; that keeps the binning error far
    below 1% of the peak density.
    """
    long = _long_measures(df, cols)
    bounds = _bounds(long, min_distinct).withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    bounds = bounds.withColumn("_bins", F.greatest(F.lit(bins), F.ceil(8 * (F.col("hi") - F.col("lo")) / F.col("h"))))
    width = (F.col("hi") - F.col("lo")) / F.col("_bins")
    cells = (
        long.join(F.broadcast(bounds), "measure")
        .withColumn("_cell", F.least(F.floor((F.col("v") - F.col("lo")) / width), F.col("_bins") - 1))
        .groupBy("measure", "_cell")
        .agg(F.count(F.lit(1)).alias("_w"), F.avg("v").alias("_c"))
    )
    grid = bounds.select(
        "measure",
        "n",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo",
        "hi",
    ).withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    pairs = grid.join(cells, "measure")
    z = (F.col("x") - F.col("_c")) / F.col("h")
    kernel = F.col("_w") * F.exp(-z * z / 2.0) / math.sqrt(2.0 * math.pi)
    dens = pairs.groupBy("measure", "point", "x", "n", "h").agg(F.sum(kernel).alias("_s"))
    return dens.select(
        "measure", F.col("point").cast("int").alias("point"), "x", (F.col("_s") / (F.col("n") * F.col("h"))).alias("density")
    )


def drift(df: DataFrame, cols: Sequence[str], split: str, base: str, others: Sequence[str]) -> DataFrame:
    """How each column's values in the splits ``others`` differ from those in ``base``.

    ``shift`` is the difference of means in sample deviations of ``base``, ``ks``
    the largest difference between the shares of values up to any point.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]))
    long = cut_lineage(df.select(F.col(split).alias("side"), values.alias("r")).select("side", "r.*"))

    def of(name: str) -> Column:
        return F.when(F.col("side") == name, F.col("v"))

    known = F.max(of(base)) > F.min(of(base))
    rows = [
        F.struct(
            F.lit(name).alias("split"),
            F.count(of(base)).alias("n_train"),
            F.count(of(name)).alias("n_split"),
            (100 * F.try_divide(F.count_if((F.col("side") == name) & F.col("v").isNull()), F.count_if(F.col("side") == name))).alias("null_pct"),
            F.when(known, (F.avg(of(name)) - F.avg(of(base))) / F.stddev_samp(of(base))).alias("shift"),
        ).alias(name)
        for name in others
    ]
    stats = long.groupBy("feature").agg(*rows)
    gaps = largest_gaps(long.where("v is not null"), ["feature"], "v", "side", base, others)
    found = F.explode(F.array(*[F.struct(f"{name}.*", F.col(f"ks_{name}").alias("ks")) for name in others])).alias("r")
    return stats.join(gaps, "feature", "left").select("feature", found).select("feature", "r.*")


# ---------------------------------------------------------------- correlation


def _pair_list(cols: Sequence[str]) -> list[tuple[str, str]]:
    """Unordered pairs with the diagonal: ``(a, b)`` with ``a <= b`` by position."""
    return [(a, b) for a, b in itertools.combinations_with_replacement(list(cols), 2)]


def _mirror(half: DataFrame) -> DataFrame:
    """Turns rows for pairs ``(a, b)`` into both orders (diagonal once)."""
    swapped = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr", "n"
    )
    return half.unionByName(swapped)


def _pearson(sxy: Column, sxx: Column, syy: Column, varies: Column) -> Column:
    """Pearson from centred sums; null unless both sides vary, which the sums of a constant cannot tell for rounding."""
    return F.when(varies & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def both_vary(a: str, b: str) -> Column:
    """Whether both columns take more than one value over the rows where both are known (an aggregate)."""
    known = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(known, F.col(a)), F.when(known, F.col(b))
    return F.coalesce((F.max(x) > F.min(x)) & (F.max(y) > F.min(y)), F.lit(False))


def _pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Pearson correlation in both orders for each ``(name, other name, column, other column)`` over its complete rows.

    Pairs become rows of their own: one aggregate over a column for each pair is too long for Spark to compile well.
    """
    rows = [F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) for i, (_, _, x, y) in enumerate(pairs)]
    long = df.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("pair").agg(
        _pearson(F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x"), both_vary("x", "y")).alias("corr"),
        F.count(F.lit(1)).alias("n"),
    )
    names = F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for i, (a, b, _, _) in enumerate(pairs)])
    labels = df.sparkSession.range(1).select(F.explode(names).alias("l")).select("l.*")
    return _mirror(labels.join(stats, "pair", "left").select("col_a", "col_b", "corr", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over the pair's complete rows (one aggregate)."""
    return _pair_correlations(df, [(a, b, a, b) for a, b in _pair_list(cols)])


def within_correlation(df: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Pearson correlation after removing each entity's mean from each variable.

    A pair is null when either variable is constant within every entity over
    the pair's complete rows (checked as ``min == max`` per entity, because
    demeaning leaves rounding noise), or when it has fewer than two rows.
    """
    w = spec.entity()
    dm = df.select(*spec.keys, *[(F.col(c) - F.avg(c).over(w)).alias(c) for c in cols], *[F.col(c).alias(f"_raw_{c}") for c in cols])
    pairs = _pair_list(cols)
    per_entity = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        for side, c in (("a", a), ("b", b)):
            raw = F.when(both, F.col(f"_raw_{c}"))
            per_entity.append((F.max(raw) > F.min(raw)).alias(f"_v{i}{side}"))
    varies = dm.groupBy(*spec.keys).agg(*per_entity)
    flags = varies.agg(
        *[F.max(F.coalesce(F.col(f"_v{i}{s}"), F.lit(False))).alias(f"_v{i}{s}") for i in range(len(pairs)) for s in "ab"]
    ).first()
    aggs = []
    for i, (a, b) in enumerate(pairs):
        n = F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.lit(1)))
        aggs.append(
            F.struct(
                F.regr_sxy(b, a).alias("sxy"), F.regr_sxx(b, a).alias("sxx"), F.regr_syy(b, a).alias("syy"), n.alias("n")
            ).alias(f"_s{i}")
        )
    sums = dm.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        ok = bool(flags[f"_v{i}a"]) and bool(flags[f"_v{i}b"])
        s = F.col(f"_s{i}")
        corr = _pearson(s["sxy"], s["sxx"], s["syy"], s["n"] >= 2) if ok else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr"), s["n"].cast("bigint").alias("n")))
    half = sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return _mirror(half)


def spearman_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Spearman correlation per ordered pair: ranks taken within each pair's complete rows.

    Where a column is known only together with the other one, its ranks within
    the pair are those within the column, which all such pairs share.
    """
    pairs = _pair_list(cols)
    rows = cut_lineage(df.select(F.monotonically_increasing_id().alias("_id"), *[F.col(c).cast("double").alias(c) for c in cols]))
    known = rows.agg(*[F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"{a}|{b}") for a, b in pairs]).first()
    ranked: dict[tuple[str, str], str] = {}

    def ranks(col: str, other: str) -> str:
        """Name of the column with the ranks of ``col`` over the rows where ``other`` is known too."""
        both = known[f"{col}|{other}" if (col, other) in pairs else f"{other}|{col}"]
        return ranked.setdefault((col, col if both == known[f"{col}|{col}"] else other), f"_rank{len(ranked)}")

    wanted = [(a, b, ranks(a, b), ranks(b, a)) for a, b in pairs]
    values = [F.struct(F.lit(name).alias("ranks"), F.when(F.col(other).isNotNull(), F.col(c)).alias("v")) for (c, other), name in ranked.items()]
    long = rows.select("_id", F.explode(F.array(*values)).alias("_r")).select("_id", "_r.*").where(F.col("v").isNotNull())
    found = long.join(average_ranks(long.select("ranks", "v"), ["ranks"], "v"), ["ranks", "v"])
    wide = found.groupBy("_id").agg(*[F.max(F.when(F.col("ranks") == name, F.col("rank"))).alias(name) for name in ranked.values()])
    return _pair_correlations(wide, wanted)


def rank_correlates(corr: DataFrame, target: str) -> DataFrame:
    """Correlations with ``target`` ranked by signed value descending, nulls last, ties by name."""
    rows = corr.where(F.col("col_a") == target).select(F.col("col_b").alias("variable"), "corr")
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("variable"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))
