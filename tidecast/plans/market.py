"""Market-risk jobs: quotes, returns, return distributions and value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import joint_risk, market, montecarlo, risk
from tidecast.session import output_path
from tidecast.sources import sinks
from tidecast.sources.fetch import FetchFn, keyed_fetch
from tidecast.sources.tables import read_table

QUOTE_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with repeated identical rows counted once."""
    return read_table(spark, data_dir, "quotes").dropDuplicates()


def held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of the holdings, exactly as written."""
    return read_table(spark, data_dir, "holdings").select("ticker").distinct()


def held_filled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    q = quotes(spark, data_dir).join(held_tickers(spark, data_dir), "ticker", "left_semi")
    return market.business_day_fill(q)


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defined daily log returns (ticker, date, r) of the quotes."""
    return market.observed_returns(quotes(spark, data_dir))


# ------------------------------------------------------------------- quotes


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's quotes on Monday-Friday days, carrying the last quote forward."""
    return market.business_day_fill(quotes(spark, data_dir))


def quotes_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None, fetch: FetchFn | None = None,
               start: str | None = None, end: str | None = None) -> DataFrame:
    """Saves the portfolio, takes each held ticker's quotes, reports held tickers
    without quotes, fills business days and saves the filled quotes table.

    Quotes come from the quotes table or, if given, from ``fetch(ticker, start, end)``,
    called once for each ticker on the executors; its failures are reported too."""
    holdings = read_table(spark, data_dir, "holdings")
    sinks.table_sink(holdings.dropDuplicates(), "portfolio", output_path(spark, "portfolio", out_dir, data_dir))
    held = holdings.select("ticker").distinct()
    if fetch:
        answers = output_path(spark, "quotes_fetched", out_dir, data_dir)
        sinks.parquet_export(keyed_fetch(held, "ticker", fetch, QUOTE_SCHEMA, start, end, on_error="report"), answers)
        q = spark.read.parquet(answers)
        errors = q.filter(F.col("fetch_error").isNotNull()).select("ticker", "fetch_error")
        q = q.filter(F.col("fetch_error").isNull()).drop("fetch_error")
    else:
        q = quotes(spark, data_dir)
        errors = spark.createDataFrame([], "ticker string, fetch_error string")
    fetched = q.join(held, "ticker", "left_semi")
    missing = held.join(q.select("ticker").distinct(), "ticker", "left_anti").join(errors, "ticker", "left")
    sinks.parquet_export(missing.select("ticker", F.coalesce("fetch_error", F.lit("no quotes")).alias("reason")),
                         output_path(spark, "quotes_missing_tickers", out_dir, data_dir))
    path = output_path(spark, "quotes_filled", out_dir, data_dir)
    sinks.table_sink(market.business_day_fill(fetched), "quotes_filled", path)
    return spark.read.parquet(path).select("ticker", "date", "open", "high", "low", "close", "volume")


def factor_returns(spark: SparkSession, data_dir: str, inverted: bool = False) -> DataFrame:
    """Log returns of every held ticker on the shared business-day calendar."""
    return market.factor_returns(held_filled_quotes(spark, data_dir), inverted=inverted)


def factor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned closes, one row per calendar day and one column per held quoted ticker."""
    filled = held_filled_quotes(spark, data_dir)
    names = [r["ticker"] for r in filled.select("ticker").distinct().orderBy("ticker").collect()]
    return market.factor_matrix(filled, names)


def ticker_returns_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log returns of held tickers on their filled quotes, restricted to the factor
    calendar and saved as the long returns table."""
    filled = held_filled_quotes(spark, data_dir)
    rets = market.log_returns(filled.select("ticker", "date", "close"), ["ticker"], "date", "close")
    rets = market.restrict_to_calendar(rets, filled.select("date"))
    path = output_path(spark, "ticker_returns", out_dir, data_dir)
    sinks.table_sink(rets.select("date", "ticker", "return"), "ticker_returns", path)
    return spark.read.parquet(path).select("date", "ticker", "return")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return per ticker and quote day, 0.0 on each ticker's first row."""
    q = quotes(spark, data_dir).select("ticker", "date", "close")
    return market.log_returns(q, ["ticker"], "date", "close").select("ticker", "date", "return")


# --------------------------------------------------------------- distributions


def return_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum, maximum and population deviation of each ticker's daily log returns."""
    return risk.distribution_summary(returns(spark, data_dir), ["ticker"], "r")


def return_density_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty-bin density histogram of each ticker's daily log returns, empty bins included."""
    return risk.density_histogram(returns(spark, data_dir), ["ticker"], "r", bins)


def normal_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's fitted normal density of daily log returns on 101 points from
    min to max, flagging points below the 95% VaR quantile."""
    summary = risk.distribution_summary(returns(spark, data_dir), ["ticker"], "r")
    return risk.normal_density(summary, ["ticker"])


# ------------------------------------------------------------------------- VaR


def historical_var(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """One-day historical VaR per ticker: the loss at the 5% quantile (interpolated) of its daily log returns."""
    return risk.historical_var(returns(spark, data_dir), ["ticker"], "r", confidence)


def approx_historical_var(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """One-day historical VaR per ticker from a bounded-memory quantile sketch, for tickers with very long histories."""
    return risk.historical_var(returns(spark, data_dir), ["ticker"], "r", confidence, approximate=True)


def parametric_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day variance-covariance VaR per ticker under normal log returns, with the
    mean and population deviation used."""
    return risk.parametric_var(returns(spark, data_dir), ["ticker"], "r").select(
        "ticker", "n_returns", "mean", "sd", "loss")


def portfolio_var(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Historical and parametric one-day VaR of each portfolio's weighted daily simple return."""
    holdings = read_table(spark, data_dir, "holdings")
    port = risk.portfolio_returns(returns(spark, data_dir), holdings)
    return risk.portfolio_var(port, confidence=confidence)


def portfolio_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted simple return of each portfolio on every date all its priced holdings
    have a return: the series behind the portfolio value at risk."""
    holdings = read_table(spark, data_dir, "holdings")
    return risk.portfolio_returns(returns(spark, data_dir), holdings).select(
        "portfolio_id", "date", F.col("n_holdings").cast("bigint").alias("n_holdings"), "port_r")


def portfolio_monte_carlo_var(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Loss of each portfolio over 30 days at 95% confidence, its holdings' prices simulated jointly."""
    holdings = read_table(spark, data_dir, "holdings")
    return joint_risk.portfolio_monte_carlo_var(returns(spark, data_dir), holdings, seed=seed)


def portfolio_var_backtest(spark: SparkSession, data_dir: str, window: int = 250) -> DataFrame:
    """How often each portfolio lost more than its one-day 95% VaR, forecast from the 250 returns before."""
    holdings = read_table(spark, data_dir, "holdings")
    return risk.var_backtest(risk.portfolio_returns(returns(spark, data_dir), holdings), window=window)


def monte_carlo_var(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Simulated final-price quantile, loss and mean per instrument of the risk parameters."""
    params = read_table(spark, data_dir, "risk_params")
    return montecarlo.monte_carlo_var(params, "instrument_id", seed=seed)


def price_scenarios(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Simulated daily price paths: one row per valid instrument, trial and step."""
    params = read_table(spark, data_dir, "risk_params")
    return montecarlo.price_scenarios(params, "instrument_id", seed=seed)


def monte_carlo_var_from_quotes(spark: SparkSession, data_dir: str, days: int = 365, trials: int = 10_000,
                                seed: int = 42) -> DataFrame:
    """Drift and volatility estimated from each ticker's simple returns, then a
    simulated year of prices from its last close."""
    from pyspark.sql import Window
    q = quotes(spark, data_dir).filter(F.col("close") > 0).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date")
    simple = q.withColumn("s", F.col("close") / F.lag("close").over(w) - 1).withColumn(
        "_last", F.last("close").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    est = simple.filter(F.col("s").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_n"), (F.avg("s") * F.lit(float(days))).alias("mu"),
        (F.stddev_pop("s") * F.lit(float(days) ** 0.5)).alias("sigma"), F.first("_last").alias("start_price"))
    params = est.filter(F.col("_n") >= 2).select(
        "ticker", "start_price", "mu", "sigma", F.lit(days).alias("days"), F.lit(trials).alias("trials"))
    out = montecarlo.monte_carlo_var(params, "ticker", seed=seed, extra=["start_price", "mu", "sigma"])
    return out.select("ticker", "start_price", "mu", "sigma", "price_quantile", "loss")


# ------------------------------------------------------------------ DuckDB SQL

_Q = "q AS (SELECT DISTINCT * FROM quotes)"
_OBS = _Q + """,
lr AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
       FROM q WHERE close IS NOT NULL),
obs AS (SELECT ticker, date, ln(close / prev) AS r FROM lr WHERE prev IS NOT NULL AND prev <> 0 AND close / prev > 0)"""
_FILL = _Q + """,
b AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM q GROUP BY ticker),
d AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
filled AS (SELECT d.ticker, d.day AS date, q.open, q.high, q.low, q.close, q.volume
           FROM d ASOF JOIN q ON d.ticker = q.ticker AND d.day >= q.date WHERE isodow(d.day) <= 5)"""
_HELD = _FILL + """,
fh AS (SELECT * FROM filled WHERE ticker IN (SELECT ticker FROM holdings))"""

BUSINESS_DAY_FILL_SQL = "WITH " + _FILL + """
SELECT ticker, date, open, high, low, close, volume FROM filled"""

QUOTES_ETL_SQL = "WITH " + _HELD + """
SELECT ticker, date, open, high, low, close, volume FROM fh"""

FACTOR_RETURNS_SQL = "WITH " + _HELD + """,
cal AS (SELECT date, lag(date) OVER (ORDER BY date) AS pd FROM (SELECT DISTINCT date FROM fh)),
t AS (SELECT DISTINCT ticker FROM fh),
g AS (SELECT t.ticker, cal.date, cal.pd FROM t CROSS JOIN cal)
SELECT g.date, g.ticker,
       CASE WHEN b.close <> 0 AND a.close / b.close > 0 THEN ln(a.close / b.close) END AS return
FROM g LEFT JOIN fh a ON a.ticker = g.ticker AND a.date = g.date
       LEFT JOIN fh b ON b.ticker = g.ticker AND b.date = g.pd"""

TICKER_RETURNS_TABLE_SQL = "WITH " + _HELD + """,
lr AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
       FROM fh WHERE close IS NOT NULL)
SELECT date, ticker, CASE WHEN prev IS NULL THEN 0.0
                          WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS return
FROM lr"""

LOG_RETURNS_SQL = "WITH " + _Q + """,
lr AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev
       FROM q WHERE close IS NOT NULL)
SELECT ticker, date, CASE WHEN prev IS NULL THEN 0.0
                          WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS return
FROM lr"""

RETURN_DISTRIBUTION_SUMMARY_SQL = "WITH " + _OBS + """
SELECT ticker, count(*) AS n, avg(r) AS mean, min(r) AS min, max(r) AS max, stddev_pop(r) AS sd
FROM obs GROUP BY ticker"""

RETURN_DENSITY_HISTOGRAM_SQL = "WITH " + _OBS + """,
b AS (SELECT ticker, min(r) AS lo, max(r) AS hi, count(*) AS total, (max(r) - min(r)) / 50 AS w
      FROM obs GROUP BY ticker HAVING min(r) < max(r)),
x AS (SELECT o.ticker, LEAST(CAST(floor((o.r - b.lo) / b.w) AS INTEGER) + 1, 50) AS bin FROM obs o JOIN b USING (ticker)),
c AS (SELECT ticker, bin, count(*) AS n FROM x GROUP BY ticker, bin),
g AS (SELECT ticker, lo, w, total, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM b)
SELECT g.ticker, g.bin, g.lo + (g.bin - 1) * g.w AS lower, COALESCE(c.n, 0) AS n,
       COALESCE(c.n, 0) / (g.total * g.w) AS density
FROM g LEFT JOIN c USING (ticker, bin)"""

NORMAL_DENSITY_GRID_SQL = "WITH " + _OBS + """,
s AS (SELECT ticker, avg(r) AS mean, stddev_pop(r) AS sd, min(r) AS lo, max(r) AS hi FROM obs GROUP BY ticker
      HAVING count(*) >= 2 AND stddev_pop(r) > 0),
g AS (SELECT *, CAST(unnest(range(0, 101)) AS INTEGER) AS k FROM s),
x AS (SELECT *, lo + k * (hi - lo) / 100 AS x FROM g)
SELECT ticker, k, x, exp(-(x - mean) * (x - mean) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS density,
       x < mean - 1.6448536269514722 * sd AS below_var
FROM x"""

HISTORICAL_VAR_SQL = "WITH " + _OBS + """
SELECT ticker, count(*) AS n_returns, -quantile_cont(r, 0.05) AS loss FROM obs GROUP BY ticker"""

PARAMETRIC_VAR_SQL = "WITH " + _OBS + """
SELECT ticker, count(*) AS n_returns, avg(r) AS mean, stddev_pop(r) AS sd,
       -(avg(r) - 1.6448536269514722 * stddev_pop(r)) AS loss
FROM obs GROUP BY ticker"""

_PORTFOLIO_DATES_SQL = """,
h AS (SELECT DISTINCT portfolio_id, ticker, weight FROM holdings),
u AS (SELECT * FROM h WHERE ticker IN (SELECT ticker FROM obs)),
sz AS (SELECT portfolio_id, count(*) AS n_holdings, sum(weight) AS sw, bool_or(weight IS NULL) AS any_null
       FROM u GROUP BY portfolio_id),
uw AS (SELECT u.portfolio_id, u.ticker, sz.n_holdings,
              CASE WHEN sz.any_null THEN 1.0 / sz.n_holdings ELSE u.weight / sz.sw END AS w
       FROM u JOIN sz USING (portfolio_id)),
pd AS (SELECT uw.portfolio_id, o.date, any_value(uw.n_holdings) AS nh, count(*) AS n,
              sum(uw.w * (exp(o.r) - 1)) AS pr
       FROM uw JOIN obs o USING (ticker) GROUP BY uw.portfolio_id, o.date)"""

PORTFOLIO_VAR_SQL = "WITH " + _OBS + _PORTFOLIO_DATES_SQL + """
SELECT portfolio_id, CAST(any_value(nh) AS BIGINT) AS n_holdings, count(*) AS n_dates,
       -quantile_cont(pr, 0.05) AS hist_loss, -(avg(pr) - 1.6448536269514722 * stddev_pop(pr)) AS param_loss
FROM pd WHERE n = nh GROUP BY portfolio_id"""

PORTFOLIO_DAILY_RETURNS_SQL = "WITH " + _OBS + _PORTFOLIO_DATES_SQL + """
SELECT portfolio_id, date, CAST(nh AS BIGINT) AS n_holdings, pr AS port_r FROM pd WHERE n = nh"""

PORTFOLIO_VAR_BACKTEST_SQL = "WITH " + _OBS + _PORTFOLIO_DATES_SQL + """,
p AS (SELECT portfolio_id, date, pr, row_number() OVER w AS place,
             -quantile_cont(pr, 0.05) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
               AS loss
      FROM pd WHERE n = nh AND pr IS NOT NULL WINDOW w AS (PARTITION BY portfolio_id ORDER BY date))
SELECT portfolio_id, count(*) AS n_tested, count(*) FILTER (WHERE pr < -loss) AS n_breaches,
       count(*) FILTER (WHERE pr < -loss) / count(*) AS breach_rate, avg(loss) AS mean_loss,
       max(date) FILTER (WHERE pr < -loss) AS last_breach
FROM p WHERE place > 250 GROUP BY portfolio_id"""
