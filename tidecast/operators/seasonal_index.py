"""Seasonal-index forecaster: a least-squares trend times weekday and month indices.

For a series with fit rows (t, y), t being days since 1970-01-01:

* ``g = a + b*t`` is the least-squares line of y on t;
* the weekday index is ``w = sum(y) / sum(g)`` per weekday;
* the month index is ``m = sum(y) / sum(g*w)`` per month of the year;
* a missing or undefined index is 1, and ``yhat = g * w * m``;
* the interval is ``yhat -/+ z * sd`` with ``sd`` the population standard
  deviation of the residuals ``y - g*w*m``.

Every quantity is a function of a few statistics of each (series, weekday,
month) cell: n and the means, variances and covariance of t and y. Centred
moments keep their precision where sums of squares of raw days would cancel.
The rows are therefore reduced to at most 84 cells per series by a partially
aggregated ``groupBy`` before anything is shuffled, and the fit works on the
cells only. Cells are additive, which makes a rolling-origin backtest cheap:
rows are bucketed by the first origin that sees them, and each origin sums
the buckets up to it, so the history is read once for any number of origins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.calendar import days_since_epoch, weekday_mon0
from tidecast.session import shuffle_partitions

# Two-sided 95% normal quantile, the width of a nominal 95% interval.
Z95 = 1.959963984540054

ROUNDING = 1e-13

_STATS = ("n", "mt", "my", "vt", "vy", "cty")


def _date_array(days: Sequence[date | str]) -> Column:
    return F.array(*[F.lit(str(d)).cast("date") for d in sorted({str(d) for d in days})])


def seasonal_cells(df: DataFrame, keys: Sequence[str], time: str, value: str,
                   origins: Sequence[date | str] | None = None,
                   origin_col: str = "training_date", version: str | None = None) -> DataFrame:
    """Sufficient statistics per (keys, weekday, month) over rows with a value, and
    as ``data_as_of`` the latest ``version`` (load number or arrival time) among them.

    With ``origins``, each origin gets the cells of the rows dated on or before
    it, keyed by ``origin_col`` in front of ``keys``.
    """
    rows = df.filter(F.col(value).isNotNull() & F.col(time).isNotNull()).select(
        *keys, F.col(time).alias("_d"), F.col(value).alias("_y"), *([F.col(version).alias("data_as_of")] if version else []))
    latest = [F.max("data_as_of").alias("data_as_of")] if version else []
    group = list(keys)
    if origins:
        arr = _date_array(origins)
        # Dealt by series once: the cells, their sums for each origin and the fit then stay where they are. A task
        # holds few rows of a cell before that, and the cell's statistics are wider than these rows.
        rows = rows.filter(F.col("_d") <= F.array_max(arr)).repartition(shuffle_partitions(df.sparkSession), *keys) \
                   .withColumn("_bucket", F.array_min(F.filter(arr, lambda o: o >= F.col("_d"))))
        group.append("_bucket")
    cells = rows.withColumns({
        "_t": days_since_epoch("_d").cast("double"), "_y": F.col("_y").cast("double"),
        "_wd": weekday_mon0("_d"), "_mo": F.month("_d"),
    }).groupBy(*group, "_wd", "_mo").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("_t").alias("mt"), F.avg("_y").alias("my"),
        F.var_pop("_t").alias("vt"), F.var_pop("_y").alias("vy"), F.covar_pop("_t", "_y").alias("cty"),
        F.max("_d").alias("last_date"), *latest)
    if not origins:
        return cells
    # The buckets of a cell meet before they are repeated for each origin that sees them.
    newest = ["last_date", *(["data_as_of"] if version else [])]
    met = cells.groupBy(*keys, "_wd", "_mo").agg(
        F.sort_array(F.collect_list(F.struct(*_STATS, "_bucket", *newest))).alias("_all"))
    same = [origin_col, *keys, "_wd", "_mo"]
    parts = met.withColumn(origin_col, F.explode(F.filter(arr, lambda o: o >= F.array_min("_all._bucket")))).withColumn(
        "_p", F.filter("_all", lambda x: x["_bucket"] <= F.col(origin_col)))
    parts = parts.select(*same, "_p", *[F.array_max(f"_p.{c}").alias(c) for c in newest])

    def total(part) -> Column:
        return F.aggregate("_p", F.lit(0.0), lambda acc, x: acc + x["n"] * part(x))

    parts = parts.withColumn("n", total(lambda x: F.lit(1.0)))
    parts = parts.withColumn("mt", total(lambda x: x["mt"]) / F.col("n")).withColumn(
        "my", total(lambda x: x["my"]) / F.col("n"))
    mt, my = F.col("mt"), F.col("my")
    return parts.select(
        *same, *newest, "n", "mt", "my",
        (total(lambda x: x["vt"] + (x["mt"] - mt) * (x["mt"] - mt)) / F.col("n")).alias("vt"),
        (total(lambda x: x["vy"] + (x["my"] - my) * (x["my"] - my)) / F.col("n")).alias("vy"),
        (total(lambda x: x["cty"] + (x["mt"] - mt) * (x["my"] - my)) / F.col("n")).alias("cty"))


def fit_seasonal_index(cells: DataFrame, keys: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Model table from cells: one row per series with at least ``min_rows`` fit rows.

    Columns: keys, n_rows, last_date, intercept, slope, resid_sd, weekday_index
    (Monday to Sunday), month_index (January to December) and, if the cells have
    it, data_as_of.
    """
    series = Window.partitionBy(*keys)
    # Sums over whole series; their order lets the sums of each weekday use the same sort.
    ws = series.orderBy("_wd").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wd = Window.partitionBy(*keys, "_wd")
    wm = Window.partitionBy(*keys, "_mo")
    n, mt, my, vt, vy, cty = (F.col(s) for s in _STATS)
    c = cells.withColumn("_N", F.sum("n").over(ws))
    c = c.withColumn("_MT", F.sum(n * mt).over(ws) / F.col("_N")).withColumn(
        "_MY", F.sum(n * my).over(ws) / F.col("_N"))
    dt, dy = mt - F.col("_MT"), my - F.col("_MY")
    c = c.withColumn("_b", F.try_divide(F.sum(n * (cty + dt * dy)).over(ws), F.sum(n * (vt + dt * dt)).over(ws)))
    b = F.col("_b")
    c = c.withColumn("_a", F.col("_MY") - b * F.col("_MT")).withColumn("_g", F.col("_MY") + b * dt)
    g = F.col("_g")
    c = c.withColumn("_w", F.coalesce(F.try_divide(F.sum(n * my).over(wd), F.sum(n * g).over(wd)), F.lit(1.0)))
    c = c.withColumn("_m", F.coalesce(F.try_divide(F.sum(n * my).over(wm), F.sum(n * g * F.col("_w")).over(wm)),
                                      F.lit(1.0)))
    k = F.col("_w") * F.col("_m")
    c = c.withColumn("_r", my - k * g)
    c = c.withColumn("_mean_r", F.sum(n * F.col("_r")).over(series) / F.col("_N"))
    within = vy - F.lit(2.0) * k * b * cty + k * k * b * b * vt
    # What is left of an exact fit is rounding error of the variance.
    within = F.when(within <= ROUNDING * vy, F.lit(0.0)).otherwise(within)
    c = c.withColumn("_rr", n * within
                     + n * (F.col("_r") - F.col("_mean_r")) * (F.col("_r") - F.col("_mean_r")))
    nn = F.first("_N")
    var = F.sum("_rr") / nn
    model = c.groupBy(*keys).agg(
        nn.cast("bigint").alias("n_rows"), F.max("last_date").alias("last_date"),
        F.first("_a").alias("intercept"), F.first("_b").alias("slope"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("resid_sd"),
        F.array(*[F.coalesce(F.max(F.when(F.col("_wd") == i, F.col("_w"))), F.lit(1.0)) for i in range(7)])
        .alias("weekday_index"),
        F.array(*[F.coalesce(F.max(F.when(F.col("_mo") == i, F.col("_m"))), F.lit(1.0)) for i in range(1, 13)])
        .alias("month_index"),
        *([F.max("data_as_of").alias("data_as_of")] if "data_as_of" in cells.columns else []))
    return model.filter(F.col("n_rows") >= min_rows)


def seasonal_value(model_cols: dict[str, Column] | None, ds: Column) -> Column:
    """``g * w * m`` at day ``ds`` using the model columns in scope."""
    g = F.col("intercept") + F.col("slope") * days_since_epoch(ds).cast("double")
    w = F.element_at(F.col("weekday_index"), weekday_mon0(ds) + 1)
    m = F.element_at(F.col("month_index"), F.month(ds))
    return g * w * m


def forecast_from_model(model: DataFrame, keys: Sequence[str], horizon: int = 30,
                        start: Column | None = None, z: float = Z95,
                        extra: Sequence[str] = ()) -> DataFrame:
    """``horizon`` days per series from ``start`` (default: the day after its last fit day)."""
    first = start if start is not None else F.date_add(F.col("last_date"), 1)
    days = F.sequence(first, F.date_add(first, horizon - 1))
    fc = model.select(*extra, *keys, "intercept", "slope", "resid_sd", "weekday_index", "month_index",
                      F.explode(days).alias("ds"))
    yhat = seasonal_value(None, F.col("ds"))
    half = F.lit(z) * F.col("resid_sd")
    return fc.select(*extra, *keys, "ds", yhat.alias("yhat"),
                     (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"))


def forecast_seasonal_index(df: DataFrame, keys: Sequence[str], time: str, value: str,
                            horizon: int = 30, z: float = Z95) -> DataFrame:
    """Fits every series and forecasts ``horizon`` days after its last fit day."""
    model = fit_seasonal_index(seasonal_cells(df, keys, time, value), keys)
    return forecast_from_model(model, keys, horizon, z=z)


def seasonal_index_backtest(df: DataFrame, keys: Sequence[str], time: str, value: str,
                            origins: Sequence[date | str], horizon: int = 1, z: float = Z95,
                            origin_col: str = "training_date") -> DataFrame:
    """For each origin T, refits on rows dated <= T and forecasts T+1 .. T+horizon."""
    cells = seasonal_cells(df, keys, time, value, origins, origin_col)
    model = fit_seasonal_index(cells, [origin_col, *keys])
    return forecast_from_model(model, keys, horizon, start=F.date_add(F.col(origin_col), 1), z=z,
                               extra=[origin_col])
