"""Least-squares regression with classical inference, pooled or with entity effects.

The data never leaves the executors: one aggregate returns the means and the
centred cross-products of the regressors and the response (numerically
stable, merged across partitions), and the small ``k x k`` system is solved
on the driver.  Fixed effects use the within transformation: per-entity
moments are aggregated by entity and then summed, so no dummy column is ever
built; the entity effects are then computed per entity on the executors.
Terms collinear with earlier ones are reported with null values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.stats import t_quantile, t_two_sided_p
from tessera.workspace import ship_package

COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("ci_lower", T.DoubleType()),
        T.StructField("ci_upper", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("df", T.LongType()),
    ]
)


@dataclass
class LinearFit:
    """A fitted linear model: intercept, one coefficient per regressor (None when dropped)."""

    y: str
    xs: list[str]
    intercept: float
    coefs: list[float | None]
    std_errs: list[float | None]
    intercept_se: float | None
    n: int
    df: int
    sigma2: float
    means: list[float]

    def prediction(self, prefix: str = "") -> F.Column:
        """Column expression ``intercept + sum(b * x)``; null if any used regressor is null."""
        expr = F.lit(self.intercept)
        for x, b in zip(self.xs, self.coefs):
            if b is not None:
                expr = expr + F.lit(b) * F.col(f"{prefix}{x}")
        return expr


def _complete(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    cond = F.col(y).isNotNull()
    for x in xs:
        cond = cond & F.col(x).isNotNull()
    return df.where(cond)


def _moment_aggs(y: str, xs: Sequence[str]) -> list:
    cols = [*xs, y]
    constant = [F.min(c) == F.max(c) for c in cols]  # merged sums leave a constant a trace of variance
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.when(constant[i] | constant[j], 0.0).otherwise(F.covar_pop(a, cols[j])).alias(f"c_{i}_{j}"))
    return aggs


def _unpack(row, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = int(row["n"])
    means = np.array([row[f"m_{i}"] or 0.0 for i in range(k + 1)], dtype=float)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v) * n
    return n, means, cov


def _select_terms(sxx: np.ndarray, tol: float = 1e-10) -> list[int]:
    """Indices of regressors kept in order; a term is dropped when earlier kept terms explain it."""
    kept: list[int] = []
    for j in range(sxx.shape[0]):
        total = sxx[j, j]
        if total <= 0:
            continue
        if kept:
            a = sxx[np.ix_(kept, kept)]
            b = sxx[kept, j]
            resid = total - b @ np.linalg.solve(a, b)
        else:
            resid = total
        if resid > tol * total:
            kept.append(j)
    return kept


def _solve(sxx: np.ndarray, sxy: np.ndarray, syy: float, kept: list[int]):
    k = sxx.shape[0]
    beta = np.full(k, np.nan)
    cov_inv = np.zeros((k, k))
    if kept:
        a = sxx[np.ix_(kept, kept)]
        inv = np.linalg.inv(a)
        b = inv @ sxy[kept]
        beta[kept] = b
        cov_inv[np.ix_(kept, kept)] = inv
        sse = syy - b @ sxy[kept]
    else:
        sse = syy
    return beta, cov_inv, max(float(sse), 0.0)


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> LinearFit:
    """Pooled least squares with an intercept on rows where ``y`` and all ``xs`` are non-null."""
    xs = list(xs)
    k = len(xs)
    row = _complete(df, y, xs).agg(*_moment_aggs(y, xs)).first()
    n, means, cov = _unpack(row, k)
    kept = _select_terms(cov[:k, :k])
    beta, inv, sse = _solve(cov[:k, :k], cov[:k, k], cov[k, k], kept)
    dof = n - 1 - len(kept)
    sigma2 = sse / dof if dof > 0 else float("nan")
    mx = means[:k]
    b0 = np.where(np.isnan(beta), 0.0, beta)
    intercept = float(means[k] - b0 @ mx) if n > 0 else float("nan")
    se = [float(np.sqrt(sigma2 * inv[j, j])) if j in kept else None for j in range(k)]
    se0 = float(np.sqrt(sigma2 * (1.0 / n + mx @ inv @ mx))) if n > 0 else None
    return LinearFit(
        y=y,
        xs=xs,
        intercept=intercept,
        coefs=[float(beta[j]) if j in kept else None for j in range(k)],
        std_errs=se,
        intercept_se=se0,
        n=n,
        df=dof,
        sigma2=sigma2,
        means=[float(v) for v in mx],
    )


def _inference_rows(terms: list[tuple[str, float | None, float | None]], n: int, dof: int) -> list[tuple]:
    q = t_quantile(0.975, dof) if dof > 0 else float("nan")
    rows = []
    for name, coef, se in terms:
        if coef is None or se is None or not np.isfinite(se):
            rows.append((name, None if coef is None else float(coef), None, None, None, None, None, n, dof))
            continue
        t = coef / se if se > 0 else float("nan")
        p = float(t_two_sided_p(t, dof)) if dof > 0 and np.isfinite(t) else None
        rows.append((name, float(coef), float(se), float(t) if np.isfinite(t) else None, p, coef - q * se, coef + q * se, n, dof))
    return rows


def coefficient_table(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Pooled regression as a table: ``const`` first, then one row per regressor."""
    fit = ols(df, y, xs)
    terms = [("const", fit.intercept, fit.intercept_se)] + list(zip(fit.xs, fit.coefs, fit.std_errs))
    rows = _inference_rows(terms, fit.n, fit.df)
    return df.sparkSession.createDataFrame(rows, COEF_SCHEMA)


def fixed_effects_table(df: DataFrame, y: str, xs: Sequence[str], entity: str, prefix: str = "region_") -> DataFrame:
    """Least squares with one dummy per entity, the lowest entity absorbed in ``const``.

    Slopes come from the within (entity-demeaned) moments; each entity's
    effect relative to the lowest entity, with its classical standard error
    ``sqrt(s2/n_g + s2/n_0 + d' V d)`` (``d`` the difference of the two
    entities' regressor means, ``V`` the slope covariance), is computed per
    entity on the executors.
    """
    xs = list(xs)
    k = len(xs)
    rows = _complete(df, y, xs)
    per_entity = rows.groupBy(entity).agg(*_moment_aggs(y, xs))
    # Within cross-products: sum over entities of n_g * covariance_g.
    sums = [F.sum(F.col("n")).alias("n"), F.count(F.lit(1)).alias("groups")]
    for i in range(k + 1):
        for j in range(i, k + 1):
            sums.append(F.sum(F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) * F.col("n")).alias(f"c_{i}_{j}"))
    total = per_entity.agg(*sums).first()
    n, groups = int(total["n"] or 0), int(total["groups"] or 0)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = float(total[f"c_{i}_{j}"] or 0.0)
    kept = _select_terms(cov[:k, :k])
    beta, inv, sse = _solve(cov[:k, :k], cov[:k, k], cov[k, k], kept)
    dof = n - len(kept) - groups
    sigma2 = sse / dof if dof > 0 else float("nan")
    b0 = np.where(np.isnan(beta), 0.0, beta)
    vb = sigma2 * inv

    first = per_entity.orderBy(entity).limit(1).first()
    if first is None:
        return df.sparkSession.createDataFrame([], COEF_SCHEMA)
    n0 = int(first["n"])
    m0 = np.array([first[f"m_{i}"] for i in range(k + 1)], dtype=float)
    const = float(m0[k] - b0 @ m0[:k])
    se_const = float(np.sqrt(sigma2 / n0 + m0[:k] @ vb @ m0[:k]))
    head = [("const", const, se_const)] + [
        (x, float(beta[j]) if j in kept else None, float(np.sqrt(vb[j, j])) if j in kept else None) for j, x in enumerate(xs)
    ]
    head_rows = _inference_rows(head, n, dof)
    q = t_quantile(0.975, dof) if dof > 0 else float("nan")
    first_key = first[entity]

    b_list = [float(v) for v in b0]
    vb_list = vb.tolist()
    m0_list = m0[:k].tolist()

    def effects(batch: pd.DataFrame) -> pd.DataFrame:
        means = batch[[f"m_{i}" for i in range(k)]].to_numpy(dtype=float)
        d = means - np.array(m0_list)
        alpha = batch[f"m_{k}"].to_numpy(dtype=float) - means @ np.array(b_list)
        coef = alpha - const
        var = sigma2 / batch["n"].to_numpy(dtype=float) + sigma2 / n0 + np.einsum("ij,jk,ik->i", d, np.array(vb_list), d)
        se = np.sqrt(var)
        t = coef / se
        p = t_two_sided_p(t, dof)
        return pd.DataFrame(
            {
                "term": prefix + batch[entity].astype(str),
                "coef": coef,
                "std_err": se,
                "t": t,
                "p": p,
                "ci_lower": coef - q * se,
                "ci_upper": coef + q * se,
                "n": np.int64(n),
                "df": np.int64(dof),
            }
        )

    def run(batches):
        for batch in batches:
            yield effects(batch)

    others = per_entity.where(F.col(entity) != F.lit(first_key)).select(entity, "n", *[f"m_{i}" for i in range(k + 1)])
    ship_package(others.sparkSession)
    effect_rows = others.mapInPandas(run, COEF_SCHEMA)
    head_df = df.sparkSession.createDataFrame(head_rows, COEF_SCHEMA)
    return head_df.unionByName(effect_rows)
