"""The distributed forecast fit against a direct NumPy solve of the same model.

Each test builds its own small hourly series, including a null value, a single
spike and a series with one row, then compares the Spark fit and scores with the closed-form answer.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators.forecast import HOURLY, fit_models, future_grid, predict
from tarmac.session import checkpoint_dir

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def make_series(n_hours: int, level: float, seed: int) -> list[tuple[datetime, float | None]]:
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_hours):
        ts = START + timedelta(hours=i)
        day = 2 * math.pi * (i % 24) / 24
        week = 2 * math.pi * (i % 168) / 168
        y = level + 0.02 * i + 0.3 * level * math.sin(day) + 0.1 * level * math.cos(week) + rng.normal(0, 2)
        rows.append((ts, float(y)))
    return rows


@pytest.fixture(scope="module")
def history(spark):
    rows = []
    for counter, n, level, seed in [("A", 24 * 35, 200.0, 1), ("B", 24 * 50, 80.0, 2)]:
        rows += [(counter, ts, y) for ts, y in make_series(n, level, seed)]
    # A null reading, a one-off glitch far above the level, and a series with a single row.
    rows.append(("A", START + timedelta(hours=24 * 35), None))
    rows[100] = (rows[100][0], rows[100][1], 50_000.0)
    rows.append(("C", START, 5.0))
    pdf = pd.DataFrame(rows, columns=["counter_id", "ds", "y"])
    return spark.createDataFrame(pdf, "counter_id string, ds timestamp, y double")


def design_matrix(ds: pd.Series, first: pd.Timestamp, last: pd.Timestamp, yearly_on: bool) -> np.ndarray:
    """The model's design rows in NumPy: intercept, time, hinges, then Fourier pairs."""
    span = (last - first).total_seconds()
    t = (np.asarray([(x - first).total_seconds() for x in ds]) / span) if span > 0 else np.zeros(len(ds))
    d = np.asarray([x.timestamp() for x in ds]) / 86_400.0
    cols = [np.ones(len(ds)), t]
    cols += [np.maximum(t - 0.8 * j / 25, 0.0) for j in range(1, 26)]
    for period, order, active in [(1.0, 4, True), (7.0, 3, True), (365.25, 10, yearly_on)]:
        for k in range(1, order + 1):
            angle = 2 * math.pi * k * d / period
            cols += [np.sin(angle) * active, np.cos(angle) * active]
    return np.column_stack(cols)


def huber_fit(x: np.ndarray, y: np.ndarray, passes: int) -> tuple[np.ndarray, float]:
    """Ridge solves with Huber weights from the median on, and the deviation that covers 95% of all rows."""
    precision = 1.0 / HOURLY.prior_scales() ** 2
    k, normal = 1.345, np.random.default_rng(0).normal(size=4_000_000)
    share = np.mean(np.minimum(np.abs(normal), k) ** 2)
    beta, s = np.append(np.median(y), np.zeros(x.shape[1] - 1)), 1.0
    for _ in range(passes):
        r = np.abs(y - x @ beta)
        w = np.minimum(1.0, k * s / np.maximum(r, 1e-300))
        s = math.sqrt(np.mean(np.minimum(r, k * s) ** 2) / share)
        beta = np.linalg.solve(x.T @ (x * w[:, None]) + s * s * np.diag(precision), x.T @ (w * y))
    return beta, (np.quantile(np.abs(y - x @ beta), 0.95) / 1.959963984540054) ** 2


def brute_force(pdf: pd.DataFrame, passes: int) -> dict[str, tuple[np.ndarray, float, float]]:
    out = {}
    for counter, g in pdf.groupby("counter_id"):
        g = g[g["y"].notna()].sort_values("ds")
        first, last = g["ds"].min(), g["ds"].max()
        if first == last:
            continue
        scale = float(g["y"].abs().median())
        out[counter] = (*huber_fit(design_matrix(g["ds"], first, last, False), g["y"].to_numpy() / scale, passes), scale)
    return out


def local(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    pdf["ds"] = pd.to_datetime(pdf["ds"], utc=True)
    return pdf


@pytest.mark.parametrize("passes", [1, 6])
def test_fit_matches_numpy(spark, history, passes):
    models = fit_models(history, "counter_id", passes=passes).toPandas()
    expected = brute_force(local(history.toPandas()), passes)
    by_key = models.set_index("counter_id")
    assert by_key.loc["C", "status"] == "failed"
    assert by_key.loc["A", "n_rows"] == 24 * 35
    for counter, (beta, s2, scale) in expected.items():
        row = by_key.loc[counter]
        assert row["status"] == "ok"
        np.testing.assert_allclose(np.asarray(row["coefficients"]), beta, rtol=1e-3, atol=1e-4)
        assert row["sigma2_scaled"] == pytest.approx(s2, rel=0.02)
        assert row["y_scale"] == pytest.approx(scale)


def test_order_and_partitions_of_the_rows_do_not_change_the_fit(spark, history):
    one = fit_models(history.coalesce(1), "counter_id").orderBy("counter_id").toPandas()
    many = fit_models(history.repartition(13, "ds").orderBy(F.rand(3)), "counter_id").orderBy("counter_id").toPandas()
    for a, b in zip(one.itertuples(), many.itertuples(), strict=True):
        assert a.status == b.status
        if a.status == "ok":
            np.testing.assert_array_equal(a.coefficients, b.coefficients)


def test_weights_limit_the_glitch(spark, history):
    models = fit_models(history, "counter_id").where("counter_id = 'A'")
    grid = future_grid(history.where("counter_id = 'A'"), "counter_id", 0)
    pred = predict(grid, models, "counter_id").where(F.col("ds") == START + timedelta(hours=101)).first()
    # The level near the glitch stays in the hundreds, not pulled towards 50,000.
    assert 50 < pred["yhat"] < 400
    assert pred["yhat_upper"] - pred["yhat_lower"] < 200


def test_predict_matches_numpy(spark, history):
    checkpoint_dir(spark)
    models = fit_models(history, "counter_id").checkpoint()
    fitted = {m.counter_id: m for m in models.where("status = 'ok'").collect()}
    grid = future_grid(history, "counter_id", 24)
    pred = predict(grid, models, "counter_id").toPandas()
    assert set(pred["counter_id"]) == {"A", "B"}
    hist = local(history.toPandas())
    for counter, model in fitted.items():
        beta, s2, scale = np.asarray(model.coefficients), model.sigma2_scaled, model.y_scale
        g = local(pred[pred["counter_id"] == counter]).sort_values("ds")
        h = hist[(hist["counter_id"] == counter) & hist["y"].notna()]
        first, last = h["ds"].min(), h["ds"].max()
        x = design_matrix(g["ds"], first, last, False)
        np.testing.assert_allclose(g["yhat"].to_numpy(), x @ beta * scale, rtol=1e-6, atol=1e-6)
        t = np.asarray([(v - first).total_seconds() for v in g["ds"]]) / (last - first).total_seconds()
        knot_rate = float(np.mean(np.abs(beta[2:27])))
        half = 1.959963984540054 * np.sqrt(s2 + 2 * 25 / 3 * knot_rate**2 * np.maximum(t - 1, 0) ** 3) * scale
        np.testing.assert_allclose(g["yhat_upper"].to_numpy() - g["yhat"].to_numpy(), half, rtol=1e-6)
        np.testing.assert_allclose(g["yhat"].to_numpy() - g["yhat_lower"].to_numpy(), half, rtol=1e-6)
        # History rows plus 24 future hours after the last reading, including the null one's hour.
        assert len(g) == len(hist[hist["counter_id"] == counter]) + 24
