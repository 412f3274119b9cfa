"""What goes with a figure when the rest is held constant: least squares with an intercept per group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import shared_dir

EFFECTS = "driver string, effect double, std_error double, t_value double, n long"
_ZERO = 1e-20  # a driver's variation within groups, against its sum of squares, that is rounding only
_DEPENDENT = 1e-11  # an eigenvalue of the drivers' correlations that is rounding only


def group_effects(rows: DataFrame, drivers: list[str], label: str, group: str) -> DataFrame:
    """Effect, standard error and t value of each driver on ``label``, with an intercept for each ``group``.

    Rows with a null driver, label or group are left out.  Each column is taken
    as its distance from its group's mean, which stands for the intercepts, so
    the driver program only solves a system as large as the list of drivers.
    An effect that the data don't determine is null.
    """
    spark, columns = rows.sparkSession, [*drivers, label]
    shared_dir(spark)
    used = rows.select(group, *[F.col(c).cast("double").alias(c) for c in columns]).dropna().checkpoint(eager=True)
    means = used.groupBy(group).agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    apart = used.join(means, group).select(*columns, *[(F.col(c) - F.col(f"mean_{c}")).alias(f"own_{c}") for c in columns])
    size, pairs = len(columns), [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = apart.agg(F.count(F.lit(1)), *[F.sum(F.col(c) * F.col(c)) for c in columns],
                     *[F.sum(F.col(f"own_{columns[i]}") * F.col(f"own_{columns[j]}")) for i, j in pairs]).first()
    n, squares = sums[0], np.array([x or 0.0 for x in sums[1:size + 1]])
    products = np.zeros((size, size))
    for (i, j), x in zip(pairs, sums[size + 1:]):
        products[i, j] = products[j, i] = x or 0.0
    return spark.createDataFrame(_solve(products, squares, n, means.count(), drivers), EFFECTS)


def _solve(products: np.ndarray, squares: np.ndarray, n: int, groups: int, drivers: list[str]) -> list[tuple]:
    """Effects from the columns' products within groups; the label is the last column."""
    varied = np.flatnonzero(np.diag(products)[:-1] > _ZERO * squares[:-1])
    scale = np.sqrt(np.diag(products)[varied])
    values, vectors = np.linalg.eigh(products[np.ix_(varied, varied)] / np.outer(scale, scale))
    sure = values > _DEPENDENT
    inverse = (vectors[:, sure] / values[sure]) @ vectors[:, sure].T
    with_label = products[varied, -1] / scale
    scaled = inverse @ with_label
    left = products[-1, -1] - scaled @ with_label
    free = n - groups - int(sure.sum())
    known = (vectors[:, ~sure] ** 2).sum(1) < 1e-8
    found = {}
    for k, at in enumerate(varied):
        if known[k]:
            error = float(np.sqrt(max(left, 0.0) / free * inverse[k, k]) / scale[k]) if free > 0 else None
            effect = float(scaled[k] / scale[k])
            found[drivers[at]] = effect, error, effect / error if error else None
    return [(name, *found.get(name, (None, None, None)), n) for name in drivers]
