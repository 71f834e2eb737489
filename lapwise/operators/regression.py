"""Many small least-squares fits in one Spark job, with standard errors.

Each group (a race, or a race and compound) is one regression. Spark sums what a fit needs
with its built-in aggregates: first per driver (means and covariances, numerically stable),
then per group. Both steps aggregate partially before they shuffle, and a group ends up as
one row of a few small matrices however many drivers and laps it has. A solve in
`mapInPandas` turns each row into coefficients.

Driver effects (one 0/1 column per driver) never appear as columns. The slopes come from the
variation within drivers. Where that leaves a direction open, the minimum-norm solution of the
full design is the one that keeps slopes and driver effects smallest together, which takes only
sums of the drivers' means.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The per-group solve runs in executor Python workers; ship this module's code with
# the task so workers need only NumPy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative cutoff on the cross-product matrix for rank and pseudo-inverse.
RCOND = 1e-10

COEF_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("rank_deficient", T.BooleanType()),
    T.StructField("covariance", T.ArrayType(T.DoubleType())),
]


def group_sums(
    df: DataFrame, keys: list[str], y: str, features: dict[str, Column], unit: str | None = None
) -> DataFrame:
    """One row per group with the sums that `solve_groups` needs.

    With `unit`, every value of that column (a driver) gets an effect of its own in the fit.
    """
    k = range(len(features))
    base = df.select(
        *keys,
        *([unit] if unit else []),
        F.col(y).cast("double").alias("_y"),
        *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(features.values())],
    )
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_my"), F.var_pop("_y").alias("_vy")]
    for i in k:
        aggs += [F.avg(f"_x{i}").alias(f"_m{i}"), F.min(f"_x{i}").alias(f"_lo{i}"), F.max(f"_x{i}").alias(f"_hi{i}")]
        aggs.append(F.covar_pop(f"_x{i}", "_y").alias(f"_cy{i}"))
        aggs += [F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}_{j}") for j in k if j >= i]
    per_unit = base.groupBy(*keys, *([unit] if unit else [])).agg(*aggs)

    n = F.col("_n")
    mean = [F.col(f"_m{i}") for i in k]
    pairs = [(min(i, j), max(i, j)) for i in k for j in k]
    return per_unit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(n).alias("n"),
        F.array(*[F.max(f"_hi{i}") > F.min(f"_lo{i}") for i in k]).alias("varies"),
        F.sum(n * F.col("_vy")).alias("within_yy"),
        F.array(*[F.sum(n * F.col(f"_cy{i}")) for i in k]).alias("within_y"),
        F.array(*[F.sum(n * F.col(f"_c{i}_{j}")) for i, j in pairs]).alias("within"),
        F.sum("_my").alias("mean_y"),
        F.array(*[F.sum(mean[i]) for i in k]).alias("mean"),
        F.array(*[F.sum(mean[i] * F.col("_my")) for i in k]).alias("means_y"),
        F.array(*[F.sum(mean[i] * mean[j]) for i, j in pairs]).alias("means"),
        F.array(*[F.sum(mean[i] * mean[j] / n) for i, j in pairs]).alias("means_by_n"),
    )


def _with_effects(
    within: np.ndarray, within_y: np.ndarray, means: np.ndarray, means_y: np.ndarray, means_by_n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Slopes next to unit effects, their covariance over the error variance, and their rank."""
    values, vectors = np.linalg.eigh(within)
    known = values > RCOND * max(values.max(), 0.0)
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T
    beta = inverse @ within_y
    if known.all():
        return beta, inverse, len(beta)
    # Along the open directions, minimise the squares of slopes and unit effects together.
    still_open = vectors[:, ~known]
    weight = means + np.eye(len(beta))
    pull = still_open @ np.linalg.inv(still_open.T @ weight @ still_open) @ still_open.T
    rest = np.eye(len(beta)) - pull @ weight
    return rest @ beta + pull @ means_y, rest @ inverse @ rest.T + pull @ means_by_n @ pull.T, int(known.sum())


def _solve_row(row: pd.Series, names: list[str], drop_constant: bool, active: np.ndarray) -> list[tuple]:
    """The rows of COEF_FIELDS of one group."""
    k, n, units = len(names), int(row["n"]), int(row["units"])
    kept = np.flatnonzero(active & (np.asarray(row["varies"], bool) | (not drop_constant)))
    if not len(kept):
        return []
    vector = lambda column: np.asarray(row[column], float)[kept]
    matrix = lambda column: np.asarray(row[column], float).reshape(k, k)[np.ix_(kept, kept)]
    within, within_y = matrix("within"), vector("within_y")
    if units > 1:
        beta, spread, rank = _with_effects(within, within_y, matrix("means"), vector("means_y"), matrix("means_by_n"))
        parameters, between = units + rank, 0.0
    else:
        # A single unit: its effect would be a constant column, so the fit has none.
        mean, mean_y = vector("mean"), float(row["mean_y"])
        total = within + n * np.outer(mean, mean)
        spread = np.linalg.pinv(total, rcond=RCOND, hermitian=True)
        beta = spread @ (within_y + n * mean * mean_y)
        parameters = rank = int(np.linalg.matrix_rank(total, tol=RCOND * np.linalg.norm(total, 2), hermitian=True))
        between = n * (mean_y - float(mean @ beta)) ** 2
    rss = max(float(row["within_yy"]) - 2 * float(beta @ within_y) + float(beta @ within @ beta) + between, 0.0)
    free = n - parameters
    out = []
    for at, i in enumerate(kept):
        se, covariance = None, None
        if free > 0:
            se = float(np.sqrt(max(spread[at, at], 0.0) * rss / free))
            covariance = np.full(k, np.nan)
            covariance[kept] = spread[at] * rss / free
        out.append((names[i], float(beta[at]), se, n, rank < len(kept), covariance))
    return out


def solve_groups(
    sums: DataFrame,
    keys: list[str],
    names: list[str],
    drop_constant: bool = True,
    active_cols: list[str] | None = None,
) -> DataFrame:
    """Least-squares coefficients per row of `group_sums`; one output row per kept term.

    `covariance` holds a term's covariances with all terms in the order of `names`, NaN for
    dropped ones. `active_cols`, when given, are boolean columns (one per feature) that switch
    features on or off per group before constant columns are dropped.
    """
    schema = T.StructType([sums.schema[k] for k in keys] + COEF_FIELDS)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for _, row in pdf.iterrows():
                active = np.array([bool(row[c]) for c in active_cols] if active_cols else [True] * len(names))
                for term in _solve_row(row, names, drop_constant, active):
                    rows.append(tuple(row[k] for k in keys) + term)
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return sums.mapInPandas(solve, schema)
