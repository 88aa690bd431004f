"""Daily-revenue forecasting: one ARIMA model per series, fitted in parallel per key.

Spark builds the daily series (summing revenue per key and day) and groups them by key;
``applyInPandas`` then fits each series in its own task with a small NumPy routine. A
series has one value per day, so a group never grows with the number of sessions.

A series, or its differences, is an ARMA process around a mean. A Kalman filter gives its
exact likelihood, also for the first days, which have few or no days before them (Harvey 1989).
All orders p <= 2, d <= 1, q <= 2 are fitted and the one with the lowest AIC is kept; a constant
or short series falls back to its mean. Forecast variances come from the psi weights of the
fitted model, integrated when the series was differenced, so intervals never narrow with the
horizon.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import materialize

# Two-sided 80% interval: the 0.9 quantile of the standard normal distribution.
Z80 = 1.2815515655446004
MIN_POINTS = 12


def _coefficients(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """AR and MA coefficients of the free numbers ``x``, four in each row.

    Their hyperbolic tangents are partial autocorrelations, so every row gives a stationary and
    invertible process, and a zero leaves out its coefficient.
    """
    r = np.tanh(x)
    pair = lambda a, b: np.stack([a * (1 - b), b], 1)
    return pair(r[:, 0], r[:, 1]), -pair(r[:, 2], r[:, 3])


def _filter(w: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> dict[str, np.ndarray]:
    """Prediction errors of ``w`` under several ARMA processes at once, one in each row.

    Returns the best ``mean`` of each process, ``errors`` and their variances ``scale`` as
    multiples of the noise variance, for every day, and the ``state`` behind the last day. The
    filter runs over ``w`` and over a series of ones; as it is linear, the errors for any mean
    follow from both.
    """
    k, n = len(phi), len(w)
    move, noise = np.zeros((k, 3, 3)), np.ones((k, 3))
    move[:, :2, 0], move[:, 0, 1], move[:, 1, 2], noise[:, 1:] = phi, 1, 1, theta
    fresh = noise[:, :, None] * noise[:, None, :]
    # The state's variance before the first day solves P = move P move' + fresh.
    twice = np.einsum("kab,kcd->kacbd", move, move).reshape(k, 9, 9)
    spread = np.linalg.solve(np.eye(9) - twice, fresh.reshape(k, 9, 1)).reshape(k, 3, 3)
    state, seen = np.zeros((k, 3, 2)), np.stack([w, np.ones(n)], 1)
    errors, scale = np.empty((n, k, 2)), np.empty((n, k))
    back = move.transpose(0, 2, 1)
    for t in range(n):
        scale[t], errors[t] = spread[:, 0, 0], seen[t] - state[:, 0]
        gain = (move @ spread[:, :, :1]) / scale[t][:, None, None]
        state = move @ state + gain * errors[t][:, None]
        spread = move @ spread @ back + fresh - gain * gain.transpose(0, 2, 1) * scale[t][:, None, None]
    of_w, of_one = errors[..., 0], errors[..., 1]
    mean = (of_w * of_one / scale).sum(0) / (of_one ** 2 / scale).sum(0)
    return {"mean": mean, "errors": (of_w - mean * of_one).T, "scale": scale.T,
            "state": state[..., 0] - mean[:, None] * state[..., 1]}


def fit_orders(w: np.ndarray) -> list[dict]:
    """The most likely ARMA(p, q) process for each p, q <= 2, as plain numbers.

    With the noise variance put in, the likelihood falls with the sum of squared errors, each
    divided by its scale and multiplied by the geometric mean of all scales. That is a least
    squares problem, which Levenberg-Marquardt steps solve for all orders together, from two
    starting points each.
    """
    orders = [(p, q) for p in range(3) for q in range(3)]
    free = np.array([[p > 0, p > 1, q > 0, q > 1] for p, q in orders * 2])
    nudge = 1e-5 * np.vstack([np.zeros(4), np.eye(4)])

    def errors_and_slopes(x, free):
        f = _filter(w, *_coefficients((x[:, None] + nudge).reshape(-1, 4)))
        r = f["errors"] / np.sqrt(f["scale"]) * np.exp(np.log(f["scale"]).mean(1) / 2)[:, None]
        r = r.reshape(len(x), 5, -1)
        return r[:, 0], (r[:, 1:] - r[:, :1]) / 1e-5 * free[:, :, None]

    x = free * np.repeat([[0.6, 0.1, 0.3, 0.1], [-0.4, 0.1, -0.6, 0.1]], len(orders), 0)
    r, slopes = errors_and_slopes(x, free)
    damping = np.full(len(x), 0.01)
    moving = np.flatnonzero(free.any(1))
    for _ in range(60):
        if not len(moving):
            break
        j = slopes[moving]
        square = j @ j.transpose(0, 2, 1)
        size = np.einsum("kii->ki", square)
        square = square + np.eye(4) * (damping[moving, None] * size + (size == 0) + 1e-12 * size.max())[:, None]
        step = np.linalg.solve(square, -(j @ r[moving][:, :, None]))[..., 0]
        then = np.clip(x[moving] + step, -3, 3)
        new, new_slopes = errors_and_slopes(then, free[moving])
        gain = 1 - (new ** 2).sum(1) / (r[moving] ** 2).sum(1)
        better = gain > 0
        good = moving[better]
        x[good], r[good], slopes[good] = then[better], new[better], new_slopes[better]
        damping[moving] *= np.where(better, 0.2, 5)
        moving = moving[np.abs(gain) > 1e-7]
    half = len(orders)
    second = (r[half:] ** 2).sum(1) < (r[:half] ** 2).sum(1)
    phi, theta = _coefficients(np.where(second[:, None], x[half:], x[:half]))
    f = _filter(w, phi, theta)
    fits = []
    for i, (p, q) in enumerate(orders):
        e, scale = f["errors"][i], f["scale"][i]
        sigma2 = float(np.mean(e ** 2 / scale))
        by_day = -0.5 * (np.log(2 * math.pi * sigma2 * scale) + e ** 2 / (sigma2 * scale))
        fits.append({"p": p, "q": q, "mean": float(f["mean"][i]), "phi": phi[i, :p].tolist(), "theta": theta[i, :q].tolist(),
                     "state": f["state"][i].tolist(), "sigma2": sigma2, "loglik": float(by_day.sum()),
                     "aic": float(2 * (p + q + 2) - 2 * by_day.sum()), "first_day": float(by_day[0]),
                     "mae": float(np.mean(np.abs(e))), "rmse": math.sqrt(np.mean(e ** 2))})
    return fits


def _psi(phi, theta, h: int) -> np.ndarray:
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        v = theta[j - 1] if j - 1 < len(theta) else 0.0
        v += sum(phi[i] * psi[j - i - 1] for i in range(len(phi)) if j - i - 1 >= 0)
        psi[j] = v
    return psi


def _largest_root(fit: dict) -> float:
    roots = [*np.roots([1, *(-c for c in fit["phi"])]), *np.roots([1, *fit["theta"]])]
    return max(map(abs, roots), default=0.0)


def fit_series(y: np.ndarray) -> dict:
    """Choose and fit the order; returns the model as plain numbers.

    A process with an inverse root above 0.99 is left out, as Hyndman and Khandakar (2008) do:
    it is nearly non-stationary, or fits chance waves of noise.
    Differences have no value for the first day. The AIC is therefore compared without that
    day's share in the likelihood, and reported with it.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    found = []
    if n >= MIN_POINTS:
        for d in (0, 1):
            w = np.diff(y, d)
            if np.ptp(w) > 0:
                found += [{**fit, "d": d, "compared": fit["aic"] + (0 if d else 2 * fit["first_day"])}
                          for fit in fit_orders(w) if _largest_root(fit) <= 0.99]
    if found:
        return min(found, key=lambda fit: fit["compared"])
    mean = float(np.mean(y)) if n else 0.0
    errors = y - mean
    sigma2 = float(np.mean(errors ** 2)) if n else 0.0
    loglik = -0.5 * n * (math.log(2 * math.pi * sigma2) + 1) if sigma2 > 0 else None
    return {"p": 0, "d": 0, "q": 0, "mean": mean, "phi": [], "theta": [], "state": [0.0] * 3, "sigma2": sigma2,
            "loglik": loglik, "aic": None if loglik is None else 4 - 2 * loglik,
            "mae": float(np.mean(np.abs(errors))) if n else 0.0, "rmse": math.sqrt(sigma2)}


def forecast_series(y: np.ndarray, model: dict, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and standard errors for ``h`` steps after the end of ``y``."""
    phi = np.zeros(3)
    phi[: len(model["phi"])] = model["phi"]
    state, values = np.array(model["state"]), np.empty(h)
    for i in range(h):
        values[i] = model["mean"] + state[0]
        state = phi * state[0] + np.append(state[1:], 0.0)
    psi = _psi(model["phi"], model["theta"], h)
    if model["d"]:
        values, psi = y[-1] + np.cumsum(values), np.cumsum(psi)
    return values, np.sqrt(model["sigma2"] * np.cumsum(psi ** 2))


def _series_frame(pdf: pd.DataFrame, start, end) -> np.ndarray:
    days = pd.date_range(start, end, freq="D")
    s = pd.Series(pdf["value"].to_numpy(dtype=float), index=pd.to_datetime(pdf["day"]))
    return s.groupby(level=0).sum().reindex(days, fill_value=0.0).to_numpy()


def forecast_by_key(series: DataFrame, keys: list[str], start: str, end: str, horizon: int = 30,
                    level: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Per key: (forecast rows, fit report). ``series`` has ``keys``, ``day`` (date) and ``value``.

    Missing days between ``start`` and ``end`` count as 0.
    """
    if abs(level - 0.8) > 1e-12:
        raise ValueError("only the 80% interval is supported")
    from pyspark import cloudpickle

    # Ship this module's fitting code with the tasks, so workers need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    key_schema = ", ".join(f"{k} string" for k in keys)
    fc_schema = (key_schema + ", " if keys else "") + (
        "forecast_timestamp date, forecast_value double, standard_error double, confidence_level double, "
        "prediction_interval_lower_bound double, prediction_interval_upper_bound double")
    rep_schema = "p bigint, d bigint, q bigint, log_likelihood double, aic double, variance double, mae double, rmse double"
    last = pd.Timestamp(end)
    measures = {"p": "p", "d": "d", "q": "q", "log_likelihood": "loglik", "aic": "aic", "variance": "sigma2", "mae": "mae", "rmse": "rmse"}

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series_frame(pdf, start, end)
        model = fit_series(y)
        values, se = forecast_series(y, model, horizon)
        return pd.DataFrame({
            **{k: pdf[k].iloc[0] for k in keys},
            "forecast_timestamp": [(last + pd.Timedelta(days=i + 1)).date() for i in range(horizon)],
            "forecast_value": values, "standard_error": se, "confidence_level": level,
            "prediction_interval_lower_bound": values - Z80 * se,
            "prediction_interval_upper_bound": values + Z80 * se,
            **{name: model[m] for name, m in measures.items()},
        })

    data = series.select(*keys, "day", "value") if keys else series.select(F.lit(0).alias("_all"), "day", "value")
    g = data.groupBy(*(keys or ["_all"]))
    fitted = materialize(g.applyInPandas(forecast, f"{fc_schema}, {rep_schema}"))  # fitted once for both tables
    first = F.col("forecast_timestamp") == F.date_add(F.to_date(F.lit(str(last.date()))), 1)
    return fitted.drop(*measures), fitted.where(first).select(*keys, *measures)


def backtest(series: DataFrame, start: str, origins: list[str], horizon: int = 30) -> DataFrame:
    """Forecasts made at each of the days ``origins``, against the ``horizon`` days from it on.

    ``series`` has ``day`` (date) and ``value``; days without a row count as 0. Order and
    parameters are fitted anew from the days before the origin. The baseline forecasts the
    mean of those days. Origins are compared in separate tasks, each with one value per day.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        origin = pdf["origin"].iloc[0]
        y = _series_frame(pdf, start, pd.Timestamp(origin) + pd.Timedelta(days=horizon - 1))
        past, actual = y[:-horizon], y[-horizon:]
        values, se = forecast_series(past, fit_series(past), horizon)
        inside = (actual >= values - Z80 * se) & (actual <= values + Z80 * se)
        return pd.DataFrame([{
            "origin": origin, "actual_total": actual.sum(), "forecast_total": values.sum(),
            "mean_absolute_error": np.abs(actual - values).mean(), "interval_coverage": inside.mean(),
            "baseline_absolute_error": np.abs(actual - past.mean()).mean()}])

    days = series.groupBy("day").agg(F.sum("value").alias("value"))
    every = F.array(*[F.to_date(F.lit(o)) for o in origins])
    first = series.sparkSession.range(1).select(F.to_date(F.lit(start), "yyyyMMdd").alias("day"), F.lit(0.0).alias("value"))
    rows = days.union(first).select("day", "value", F.explode(every).alias("origin"))  # an empty series has rows too
    # Fitting takes seconds and the rows are few: without a number of partitions they would share one task.
    spread = rows.where(F.col("day") < F.date_add("origin", horizon)).repartition(2 * len(origins), "origin")
    return spread.groupBy("origin").applyInPandas(
        compare, "origin date, actual_total double, forecast_total double, mean_absolute_error double, "
                 "interval_coverage double, baseline_absolute_error double")
