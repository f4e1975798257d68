"""Monte Carlo value at risk of holdings whose prices move together.

The daily returns of a portfolio's holdings are drawn jointly normal, with their observed means and covariances.
The covariance matrix is never inverted or decomposed by Cholesky: the singular value decomposition of the
centred returns gives a factor of it that also exists for constant or perfectly correlated holdings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.montecarlo import final_summary
from tidecast.operators.risk import used_holdings
from tidecast.session import shuffle_partitions, stored

TRIALS = 10_000
STEPS = 30
#: Trials that one row simulates.
CHUNK_TRIALS = 500
#: Directions whose spread is below this share of the largest are rounding error.
NO_SPREAD = 1e-12


def joint_moments(returns: DataFrame, holdings: DataFrame, portfolio: str = "portfolio_id", key: str = "ticker",
                  time: str = "date", value: str = "r") -> DataFrame:
    """Per portfolio with two shared dates: n_holdings, n_dates, weights, means and a covariance factor.

    ``factor`` lists the rows of a matrix A with A'A the population covariance of the holdings' simple returns
    on the dates that all of them share. A portfolio's returns, bounded by the calendar, meet in one task.
    """
    used = used_holdings(returns, holdings, portfolio, key)
    days = (used.join(returns.select(key, time, value), key).groupBy(portfolio, time, "n_holdings")
            .agg(F.array_sort(F.collect_list(F.struct(key, "w", F.expm1(value).alias("s")))).alias("_held"))
            .filter(F.size("_held") == F.col("n_holdings")))
    days = days.select(F.col(portfolio).alias("portfolio"), F.col(time).alias("day"), F.col("_held.w").alias("weights"),
                       F.col("_held.s").alias("s"))

    def moments(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        moves = np.array(group["s"].tolist(), dtype=float)
        if len(moves) < 2:
            return pd.DataFrame()
        means = moves.mean(axis=0)
        centred = np.where(np.ptp(moves, axis=0) == 0, 0.0, moves - means)
        _, spread, directions = np.linalg.svd(centred / np.sqrt(len(moves)), full_matrices=False)
        kept = spread > NO_SPREAD * max(spread[0], 1e-300)
        factor = (spread[kept, None] * directions[kept]).ravel()
        return pd.DataFrame([{"portfolio": group["portfolio"].iloc[0], "n_holdings": moves.shape[1], "n_dates": len(moves),
                              "weights": group["weights"].iloc[0], "means": means, "factor": factor}])

    kind = holdings.schema[portfolio].dataType.simpleString()
    return days.groupBy("portfolio").applyInPandas(
        moments, f"portfolio {kind}, n_holdings bigint, n_dates bigint, weights array<double>, means array<double>, "
                 "factor array<double>").withColumnRenamed("portfolio", portfolio)


def _simulated(seed: int, steps: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                draw = np.random.Generator(np.random.Philox(key=[seed, row.stream & (2 ** 64 - 1)], counter=[0, 0, 0, row.first]))
                weights = np.array(row.weights, dtype=float)
                factor = np.asarray(row.factor, dtype=float).reshape(-1, len(weights))
                worth = np.tile(weights, (row.n, 1))
                for _ in range(steps):
                    moves = row.means + draw.standard_normal((row.n, len(factor))) @ factor
                    worth *= np.maximum(0.0, 1.0 + moves)
                yield pd.DataFrame({"portfolio": row.portfolio, "trial": row.first + np.arange(row.n),
                                    "final_price": worth.sum(axis=1)})
    return run


def portfolio_monte_carlo_var(returns: DataFrame, holdings: DataFrame, portfolio: str = "portfolio_id",
                              confidence: float = 0.95, trials: int = TRIALS, steps: int = STEPS,
                              seed: int = 42) -> DataFrame:
    """Per portfolio: n_holdings, n_dates, the mean final value of 1 invested and the loss at ``confidence``.

    Each trial takes ``steps`` daily steps. In each, every holding is multiplied by 1 plus its return, at least 0,
    without rebalancing. Draws depend on the seed, the portfolio and the trial only, so the result repeats for any
    partitioning. Portfolios whose weights sum to 0 have no values.
    """
    moments = stored(joint_moments(returns, holdings, portfolio))
    chunks = moments.filter(~F.exists("weights", lambda w: w.isNull())).select(
        F.col(portfolio).alias("portfolio"), "weights", "means", "factor", F.xxhash64(portfolio).alias("stream"),
        F.explode(F.sequence(F.lit(0), F.lit(trials - 1), F.lit(CHUNK_TRIALS))).alias("first"))
    chunks = chunks.withColumn("n", F.least(F.lit(CHUNK_TRIALS), F.lit(trials) - F.col("first")))
    # An explicit count: adaptive execution would merge these few small rows, each of them much work.
    spread = chunks.repartition(shuffle_partitions(returns.sparkSession), "portfolio", "first")
    kind = moments.schema[portfolio].dataType.simpleString()
    finals = stored(spread.mapInPandas(_simulated(seed, steps), f"portfolio {kind}, trial bigint, final_price double"))
    values = final_summary(finals, "portfolio", 1.0 - confidence).withColumnRenamed("portfolio", portfolio)
    return moments.join(values, portfolio, "left").select(
        portfolio, "n_holdings", "n_dates", "mean_final", (1.0 - F.col("price_quantile")).alias("loss"))
