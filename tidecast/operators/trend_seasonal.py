"""Per-series trend times (1 + weekly + yearly seasonality), fitted in parallel.

The model follows the shape of Taylor and Letham, "Forecasting at Scale"
(2018): ``y = g(t) * (1 + s(t))`` with a piecewise-linear trend ``g`` whose
slope may change at up to 25 changepoints placed over the first 80% of the
history, and a seasonality ``s`` made of Fourier terms of order 3 for the
week and order 10 for the year. There is no daily term. Time is measured in
years from the median day and values are scaled by their largest magnitude. Trend and seasonality are
linear given each other, so they are fitted by alternating ridge-penalized
least squares. The interval is ``yhat -/+ z * sd`` of the residuals.

Fitting is the only step that needs Python: series are hash-partitioned by
key and each group (one series, at most one row per day) becomes a NumPy
problem inside ``applyInPandas`` that returns one row of coefficients. The
forecast is then evaluated from that model table with Spark expressions, so
a stored model table forecasts any day without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.calendar import days_since_epoch

# Two-sided 95% normal quantile, the width of a nominal 95% interval.
Z95 = 1.959963984540054

SETTINGS = {
    "weekly_order": 3, "weekly_period": 7.0,
    "yearly_order": 10, "yearly_period": 365.25,
    "n_changepoints": 25, "changepoint_range": 0.8,
    "changepoint_ridge": 100.0, "weekly_ridge": 1e-3, "yearly_ridge": 1.0,
    "tolerance": 1e-5,
}
DAYS_PER_YEAR = 365.25

MODEL_FIELDS = ("n_rows long, first_date date, last_date date, centre_date date, y_scale double, "
                "changepoints array<double>, trend array<double>, weekly array<double>, "
                "yearly array<double>, resid_sd double")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    if order <= 0:
        return np.zeros((len(days), 0))
    k = np.arange(1, order + 1)
    ang = 2.0 * np.pi * days[:, None] * k[None, :] / period
    return np.hstack([np.sin(ang), np.cos(ang)])


def _ridge(a: np.ndarray, b: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    lhs = a.T @ a + np.diag(penalty)
    rhs = a.T @ b
    try:
        return np.linalg.solve(lhs, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(lhs, rhs, rcond=None)[0]


def _season_terms(days: np.ndarray, settings: dict) -> np.ndarray:
    """One row per seasonal term, one column per day."""
    return np.hstack([_fourier(days, settings["weekly_period"], settings["weekly_order"]),
                      _fourier(days, settings["yearly_period"], settings["yearly_order"])]).T.copy()


def fit_arrays(days: np.ndarray, y: np.ndarray, settings: dict = SETTINGS,
               seasons: np.ndarray | None = None) -> dict | None:
    """Fits one series given days since the epoch and values; None below two rows.

    Every row counts and both seasonalities are always fitted; the yearly one is held back by a fixed
    penalty, so that short histories do not overfit it. Trend and seasonality are fitted in turn until the
    fitted values settle. Time runs in years from the median day, so one misdated record cannot flatten
    the trend. ``seasons`` are the seasonal terms of ``days``, if they are known from another fit.
    """
    order = np.argsort(days, kind="stable")
    days, y = days[order].astype(float), y[order].astype(float)
    n = len(y)
    if n < 2:
        return None
    centre = float(np.floor(np.median(days)))
    tau = (days - centre) / DAYS_PER_YEAR
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    hist = int(np.floor(n * settings["changepoint_range"]))
    n_cp = min(settings["n_changepoints"], max(hist - 1, 0))
    cps = np.unique(tau[np.linspace(0, max(hist - 1, 0), n_cp + 1).round().astype(int)[1:]])
    cps = cps[(cps > tau[0]) & (cps < tau[-1])]
    g_terms = np.vstack([np.ones(n), tau, np.maximum(tau - cps[:, None], 0.0)])
    weekly, yearly = 2 * settings["weekly_order"], 2 * settings["yearly_order"]
    s_terms = _season_terms(days, settings) if seasons is None else np.take(seasons, order, axis=1)
    pen_g = np.concatenate([[1e-9, 1e-9], np.full(len(cps), settings["changepoint_ridge"])])
    pen_s = np.concatenate([np.full(weekly, settings["weekly_ridge"]), np.full(yearly, settings["yearly_ridge"])])
    s, fitted = np.zeros(n), np.full(n, np.inf)
    # The same memory for every turn: weighting the terms then costs little beside the fit.
    weighted_g, weighted_s = np.empty_like(g_terms), np.empty_like(s_terms)
    while True:
        beta = _ridge(np.multiply(g_terms, 1.0 + s, out=weighted_g).T, ys, pen_g)
        g = beta @ g_terms
        gamma = _ridge(np.multiply(s_terms, g, out=weighted_s).T, ys - g, pen_s)
        s = gamma @ s_terms
        before, fitted = fitted, g * (1.0 + s)
        if not np.max(np.abs(fitted - before)) > settings["tolerance"]:
            break
    return {"n_rows": n, "first_day": int(days[0]), "last_day": int(days[-1]), "centre_day": int(centre),
            "y_scale": scale, "changepoints": cps.tolist(), "trend": beta.tolist(),
            "weekly": gamma[:weekly].tolist(), "yearly": gamma[weekly:].tolist(),
            "resid_sd": float(np.std(ys - fitted)) * scale}


def fit_prefixes(days: np.ndarray, y: np.ndarray, cuts: Sequence[int], settings: dict = SETTINGS) -> list[dict | None]:
    """``fit_arrays`` of the rows up to each of the ascending days ``cuts``; a cut without new rows keeps the last fit."""
    seasons = _season_terms(days.astype(float), settings)
    fits, fit, n_fitted = [], None, 0
    for cut in cuts:
        seen = days <= cut
        if (n_seen := np.count_nonzero(seen)) > n_fitted:
            fit, n_fitted = fit_arrays(days[seen], y[seen], settings, seasons[:, seen]), n_seen
        fits.append(fit)
    return fits


def _model_row(keys: tuple, fit: dict, extra: dict | None = None) -> dict:
    epoch = date(1970, 1, 1).toordinal()
    row = dict(zip(fit.keys(), fit.values()))
    row["first_date"] = date.fromordinal(epoch + row.pop("first_day"))
    row["last_date"] = date.fromordinal(epoch + row.pop("last_day"))
    row["centre_date"] = date.fromordinal(epoch + row.pop("centre_day"))
    out = dict(keys)
    if extra:
        out.update(extra)
    out.update(row)
    return out


def _schema(df: DataFrame, keys: Sequence[str], extra: str = "") -> str:
    fields = [f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
    return ", ".join(fields + ([extra] if extra else []) + [MODEL_FIELDS])


def _prepare(df: DataFrame, keys: Sequence[str], time: str, value: str,
             num_partitions: int | None, prepartitioned: bool) -> DataFrame:
    rows = df.filter(F.col(value).isNotNull() & F.col(time).isNotNull()).select(
        *keys, days_since_epoch(time).alias("_day"), F.col(value).cast("double").alias("_y"))
    if prepartitioned:
        return rows
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, *keys)


def fit_trend_seasonal(df: DataFrame, keys: Sequence[str], time: str, value: str,
                       settings: dict = SETTINGS, num_partitions: int | None = None,
                       prepartitioned: bool = False) -> DataFrame:
    """Model table: one row of coefficients per series with at least two rows.

    Rows are hash-partitioned by key with an explicit partition count (adaptive
    execution would otherwise merge the small input into one task although
    the fitting is CPU-bound); pass ``prepartitioned=True`` when ``df`` is
    already partitioned by ``keys``.
    """
    keys = list(keys)
    rows = _prepare(df, keys, time, value, num_partitions, prepartitioned)

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        fit = fit_arrays(pdf["_day"].to_numpy(), pdf["_y"].to_numpy(), settings)
        if fit is None:
            return pd.DataFrame([], columns=keys + [f.split()[0] for f in MODEL_FIELDS.split(", ")])
        return pd.DataFrame([_model_row(tuple(zip(keys, key)), fit)])

    return rows.groupBy(*keys).applyInPandas(fit_group, _schema(df, keys))


def fit_trend_seasonal_origins(df: DataFrame, keys: Sequence[str], time: str, value: str,
                               origins: Sequence[str], origin_col: str = "training_date",
                               settings: dict = SETTINGS, num_partitions: int | None = None,
                               prepartitioned: bool = False) -> DataFrame:
    """One model per origin and series, each fitted on the series' rows up to the origin.

    A series' rows travel once; its group refits on each prefix, so no row is
    copied per origin. Later rows never reach an earlier origin's fit. An origin
    without new rows keeps the fit of the one before.
    """
    keys = list(keys)
    rows = _prepare(df, keys, time, value, num_partitions, prepartitioned)
    epoch = date(1970, 1, 1).toordinal()
    cuts = sorted((date.fromisoformat(str(o)), date.fromisoformat(str(o)).toordinal() - epoch) for o in origins)
    cols = [origin_col] + keys + [f.split()[0] for f in MODEL_FIELDS.split(", ")]

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        fits = fit_prefixes(pdf["_day"].to_numpy(), pdf["_y"].to_numpy(), [cut for _, cut in cuts], settings)
        out = [_model_row(tuple(zip(keys, key)), fit, {origin_col: origin})
               for (origin, _), fit in zip(cuts, fits) if fit is not None]
        return pd.DataFrame(out, columns=cols)

    return rows.groupBy(*keys).applyInPandas(fit_group, f"{origin_col} date, " + _schema(df, keys))


def trend_seasonal_value(ds: Column, settings: dict = SETTINGS) -> Column:
    """``y_scale * g * (1 + s)`` at day ``ds`` from the model columns in scope."""
    day = days_since_epoch(ds).cast("double")
    tau = (day - days_since_epoch("centre_date").cast("double")) / F.lit(DAYS_PER_YEAR)
    trend = F.col("trend")
    hinge = F.aggregate(
        F.sequence(F.lit(0), F.size("changepoints") - 1), F.lit(0.0),
        lambda acc, j: acc + F.element_at(trend, j + 3) * F.greatest(tau - F.element_at("changepoints", j + 1),
                                                                     F.lit(0.0)))
    hinge = F.when(F.size("changepoints") > 0, hinge).otherwise(F.lit(0.0))
    g = F.element_at(trend, 1) + F.element_at(trend, 2) * tau + hinge

    def fourier(name: str, period: float) -> Column:
        arr = F.col(name)
        order = (F.size(arr) / 2).cast("int")
        total = F.aggregate(
            F.sequence(F.lit(1), F.greatest(order, F.lit(1))), F.lit(0.0),
            lambda acc, k: acc
            + F.element_at(arr, k) * F.sin(F.lit(2 * np.pi) * day * k / F.lit(period))
            + F.element_at(arr, k + order) * F.cos(F.lit(2 * np.pi) * day * k / F.lit(period)))
        return F.when(order > 0, total).otherwise(F.lit(0.0))

    s = fourier("weekly", settings["weekly_period"]) + fourier("yearly", settings["yearly_period"])
    return F.col("y_scale") * g * (F.lit(1.0) + s)


def forecast_from_trend_model(model: DataFrame, keys: Sequence[str], horizon: int = 30,
                              start: Column | None = None, z: float = Z95, extra: Sequence[str] = (),
                              settings: dict = SETTINGS) -> DataFrame:
    """``horizon`` days per model row from ``start`` (default: the day after its last row)."""
    first = start if start is not None else F.date_add(F.col("last_date"), 1)
    days = F.sequence(first, F.date_add(first, horizon - 1))
    fc = model.select(*extra, *keys, *[c for c in model.columns if c not in set(keys) | set(extra)],
                      F.explode(days).alias("ds"))
    yhat = trend_seasonal_value(F.col("ds"), settings)
    half = F.lit(z) * F.col("resid_sd")
    out = fc.select(*extra, *keys, "ds", yhat.alias("yhat"), half.alias("_half"))
    return out.select(*extra, *keys, "ds", "yhat", (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
                      (F.col("yhat") + F.col("_half")).alias("yhat_upper"))


def forecast_trend_seasonal(df: DataFrame, keys: Sequence[str], time: str, value: str, horizon: int = 30,
                            z: float = Z95, settings: dict = SETTINGS, num_partitions: int | None = None,
                            prepartitioned: bool = False) -> DataFrame:
    """Fits every series and forecasts ``horizon`` days after its last row."""
    model = fit_trend_seasonal(df, keys, time, value, settings, num_partitions, prepartitioned)
    return forecast_from_trend_model(model, keys, horizon, z=z, settings=settings)
