"""Value at risk and return distributions, per key and per portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One-sided 5% standard normal quantile, used for 95% value at risk.
Z05 = -1.6448536269514722


def distribution_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, mean, min, max and population standard deviation per key."""
    v = F.col(value)
    return df.filter(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.stddev_pop(v).alias("sd"))


def density_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max per key (last bin closed), empty bins included.

    Counts are a partial aggregate per (key, bin); only the per-key bounds are
    joined back, so no key's values are gathered in one place.
    """
    v = F.col(value)
    vals = df.filter(v.isNotNull()).select(*keys, value)
    bounds = vals.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                     F.count(F.lit(1)).alias("_total")) \
        .filter(F.col("_lo") < F.col("_hi")) \
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    binned = vals.join(bounds, list(keys), "inner").select(
        *keys, F.least(F.floor((v - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "_lo", "_w", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return out.select(*keys, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                      F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / (F.col("_total") * F.col("_w"))).alias("density"))


def normal_density(summary: DataFrame, keys: Sequence[str], points: int = 100, z: float = Z05) -> DataFrame:
    """Fitted normal density on ``points + 1`` grid points from min to max per key,
    with points below the VaR quantile ``mean + z*sd`` flagged."""
    s = summary.filter((F.col("n") >= 2) & (F.col("sd") > 0))
    grid = s.select(*keys, "mean", "sd", "min", "max",
                    F.explode(F.sequence(F.lit(0), F.lit(points))).alias("k"))
    x = F.col("min") + F.col("k") * (F.col("max") - F.col("min")) / F.lit(points)
    dens = F.exp(-F.pow(F.col("x") - F.col("mean"), 2) / (2 * F.pow(F.col("sd"), 2))) / \
        (F.col("sd") * F.sqrt(F.lit(2 * 3.141592653589793)))
    return grid.withColumn("x", x).select(*keys, F.col("k").cast("int").alias("k"), "x", dens.alias("density"),
                                          (F.col("x") < F.col("mean") + F.lit(z) * F.col("sd")).alias("below_var"))


def historical_var(returns: DataFrame, keys: Sequence[str], value: str, confidence: float = 0.95,
                   approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Loss at the ``1 - confidence`` quantile of each key's returns.

    The exact quantile interpolates between order statistics; ``approximate``
    uses a bounded-memory sketch that returns one of the values, for keys with
    very long histories.
    """
    p = 1.0 - confidence
    v = F.col(value)
    q = F.percentile_approx(v, p, accuracy) if approximate else F.percentile(v, F.lit(p))
    return returns.filter(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_returns"), (-q).alias("loss"))


def parametric_var(returns: DataFrame, keys: Sequence[str], value: str, z: float = Z05,
                   horizon: int = 1) -> DataFrame:
    """Variance-covariance VaR under normal returns: ``-(mean*h + z*sd*sqrt(h))``."""
    v = F.col(value)
    agg = returns.filter(v.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_returns"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"))
    loss = -(F.col("mean") * F.lit(float(horizon)) + F.lit(z) * F.col("sd") * F.lit(float(horizon) ** 0.5))
    return agg.withColumn("loss", loss)


def used_holdings(returns: DataFrame, holdings: DataFrame, portfolio: str = "portfolio_id", key: str = "ticker",
                  weight: str = "weight") -> DataFrame:
    """The holdings that have returns: portfolio, key, ``n_holdings`` of the portfolio and the weight ``w``.

    Weights are rescaled to sum to 1 over the used holdings, equal ones if any of them is NULL.
    """
    held = holdings.select(portfolio, key, weight).dropDuplicates()
    used = held.join(returns.select(key).distinct(), key, "left_semi")
    sizes = used.groupBy(portfolio).agg(
        F.count(F.lit(1)).alias("n_holdings"), F.sum(weight).alias("_sum_w"),
        F.max(F.col(weight).isNull().cast("int")).alias("_any_null"))
    return used.join(sizes, portfolio).select(
        portfolio, key, "n_holdings", F.when(F.col("_any_null") == 1, 1.0 / F.col("n_holdings"))
        .otherwise(F.try_divide(F.col(weight), F.col("_sum_w"))).alias("w"))


def portfolio_returns(returns: DataFrame, holdings: DataFrame, portfolio: str = "portfolio_id",
                      key: str = "ticker", time: str = "date", value: str = "r",
                      weight: str = "weight") -> DataFrame:
    """Weighted simple return per portfolio and date: ``sum(w * (exp(r) - 1))``.

    Holdings without any return are left out and the weights rescaled (see ``used_holdings``). Only dates
    on which every used holding has a return are kept.
    """
    weighted = used_holdings(returns, holdings, portfolio, key, weight)
    per_date = (weighted.join(returns.select(key, time, value), key)
                .groupBy(portfolio, time, "n_holdings")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("w") * F.expm1(value)).alias("port_r")))
    return per_date.filter(F.col("_n") == F.col("n_holdings")).drop("_n")


def portfolio_var(port: DataFrame, portfolio: str = "portfolio_id", confidence: float = 0.95,
                  z: float = Z05) -> DataFrame:
    """Historical and parametric VaR of each portfolio's return series."""
    r = F.col("port_r")
    return port.groupBy(portfolio).agg(
        F.first("n_holdings").cast("bigint").alias("n_holdings"), F.count(F.lit(1)).alias("n_dates"),
        (-F.percentile(r, F.lit(1.0 - confidence))).alias("hist_loss"),
        (-(F.avg(r) + F.lit(z) * F.stddev_pop(r))).alias("param_loss"))


def var_backtest(port: DataFrame, portfolio: str = "portfolio_id", time: str = "date", value: str = "port_r",
                 window: int = 250, confidence: float = 0.95) -> DataFrame:
    """How the historical VaR of the ``window`` latest returns held up on the day after them.

    Per portfolio: tested days (those with at least ``window`` earlier returns), breaches (returns below minus
    the forecast loss), their share, the mean forecast loss and the latest breach. Days without a return
    do not count. A day's forecast reads earlier returns only.
    """
    r = F.col(value)
    days = Window.partitionBy(portfolio).orderBy(time)
    earlier = days.rowsBetween(-window, -1)
    tested = (port.filter(r.isNotNull())
              .withColumn("_loss", -F.percentile(r, F.lit(1.0 - confidence)).over(earlier))
              .withColumn("_place", F.row_number().over(days)).filter(F.col("_place") > window))
    breach = r < -F.col("_loss")
    return tested.groupBy(portfolio).agg(
        F.count(F.lit(1)).alias("n_tested"), F.count_if(breach).alias("n_breaches"),
        (F.count_if(breach) / F.count(F.lit(1))).alias("breach_rate"), F.avg("_loss").alias("mean_loss"),
        F.max(F.when(breach, F.col(time))).alias("last_breach"))
