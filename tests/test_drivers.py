"""Effects with an intercept per group, against a plain fit with one indicator column per group."""

import numpy as np
import pytest

from reelflow.operators.drivers import group_effects
from reelflow.plans import backtest


def plain_fit(rows, drivers, label, group):
    """Effects and standard errors by least squares on drivers and group indicators; a driver that others explain has none."""
    rows = rows.dropna()
    x = np.column_stack([rows[drivers].to_numpy(float), *[(rows[group] == g).to_numpy(float) for g in sorted(set(rows[group]))]])
    y, rank = rows[label].to_numpy(float), np.linalg.matrix_rank(x)
    solved = np.linalg.lstsq(x, y, rcond=None)[0]
    free, inverse, out = len(y) - rank, np.linalg.pinv(x.T @ x), {}
    for k, name in enumerate(drivers):
        if np.linalg.matrix_rank(np.delete(x, k, 1)) == rank:
            out[name] = None, None
        else:
            out[name] = solved[k], np.sqrt(((y - x @ solved) ** 2).sum() / free * inverse[k, k]) if free else None
    return out, len(y)


def near(x, rel=1e-6):
    return None if x is None else pytest.approx(float(x), rel=rel)


def check(got, want, n):
    assert {r["driver"] for r in got} == set(want) and {r["n"] for r in got} == {n}
    for r in got:
        effect, error = want[r["driver"]]
        assert (r["effect"], r["std_error"], r["t_value"]) == (near(effect), near(error), near(effect / error if error else None)), r["driver"]


def test_effects_with_dependent_and_constant_drivers(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(200):
        a, b, c = map(float, draw.normal(size=3))
        g = "alone" if i == 7 else f"g{i % 4}"
        rows.append((g, a, b, a - 2 * b if i else None, c, 0.1, 3 * c + a + i % 4 + float(draw.normal())))
    names = ["a", "b", "a_and_b", "c", "same"]
    df = spark.createDataFrame(rows, ", ".join(["g string", *[f"{x} double" for x in names], "y double"]))
    for drivers in (names, ["a", "b", "c"]):
        used = df.select("g", "y", *drivers)
        check(group_effects(used, drivers, "y", "g").collect(), *plain_fit(used.toPandas(), drivers, "y", "g"))
    without = group_effects(df.where("g != 'alone'"), names, "y", "g").collect()
    for r, s in zip(group_effects(df, names, "y", "g").collect(), without):
        assert r["n"] == s["n"] + 1 and r["t_value"] == near(s["t_value"], 1e-9)
    assert [tuple(r) for r in group_effects(df.limit(0), ["a", "b"], "y", "g").collect()] == [("a", None, None, None, 0), ("b", None, None, None, 0)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_revenue_drivers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = backtest.film_drivers(spark, data_dir).drop("movie_id").toPandas()
    check(backtest.revenue_drivers_job(spark, data_dir).collect(), *plain_fit(rows, backtest.DRIVERS, "log_revenue", "genre"))
