"""Seasonal-index forecasting jobs: forecast, model table, backtest, top-down."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import forecasting as fc_ops
from tidecast.operators import metrics, series
from tidecast.operators import seasonal_index as si
from tidecast.operators.hierarchy import aggregate_series
from tidecast.plans.common import CUTOFF, SERIES, TRAINING_DAYS, raw_sales, sales_now, with_views
from tidecast.plans.evaluation import training_shares
from tidecast.session import bounded_tasks, output_path, stored
from tidecast.sources import sinks
from tidecast.streaming.runner import path_exists

MODEL_VERSION = "seasonal_index-1"


def _fit_rows(spark: SparkSession, data_dir: str, cutoff: str | None = CUTOFF) -> DataFrame:
    current = sales_now(spark, data_dir)
    rows = current.filter(F.col("sales").isNotNull())
    return series.train_rows(rows, "date", cutoff) if cutoff else rows


def _fitted(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return si.fit_seasonal_index(si.seasonal_cells(_fit_rows(spark, data_dir, cutoff), SERIES, "date", "sales"), SERIES)


def forecast_seasonal_index(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                            horizon: int = 30) -> DataFrame:
    """Every store-item series forecast ``horizon`` days after its last training day."""
    with bounded_tasks(spark, raw_sales(spark, data_dir).count()):
        model = stored(_fitted(spark, data_dir, cutoff))
    return si.forecast_from_model(model, SERIES, horizon)


def seasonal_index_model_table(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                               out_dir: str | None = None) -> DataFrame:
    """Stores one row of fitted coefficients per series for later scoring."""
    path = output_path(spark, "seasonal_index_model", out_dir, data_dir)
    with bounded_tasks(spark, raw_sales(spark, data_dir).count()):
        sinks.parquet_export(_fitted(spark, data_dir, cutoff), path)
    return spark.read.parquet(path).select("store", "item", "n_rows", "last_date", "intercept", "slope",
                                           "resid_sd", "weekday_index", "month_index")


def seasonal_index_backtest(spark: SparkSession, data_dir: str,
                            training_days: Sequence[str] = TRAINING_DAYS,
                            out_dir: str | None = None) -> DataFrame:
    """Refits every series for each training day on rows up to it and stores the
    next-day forecasts partitioned by training day (a rerun replaces its days)."""
    fc = si.seasonal_index_backtest(_fit_rows(spark, data_dir, None), SERIES, "date", "sales", training_days)
    path = output_path(spark, "seasonal_index_history", out_dir, data_dir)
    sinks.forecast_history_sink(fc, path, "training_date", training_days)
    return (sinks.stored_history(spark, path, training_days)
            .select("training_date", "store", "item", "ds", "yhat", "yhat_lower", "yhat_upper"))


MODEL_COLUMNS = ("training_date", "store", "item", "n_rows", "data_as_of", "intercept", "slope", "resid_sd",
                 "weekday_index", "month_index")


def _keep_models(spark: SparkSession, data_dir: str, training_days: Sequence[str], path: str) -> None:
    """Fits every series for each training day, all days from one reading of the sales, and stores the models by day."""
    cells = si.seasonal_cells(_fit_rows(spark, data_dir, None), SERIES, "date", "sales", training_days, version="arrived_at")
    models = si.fit_seasonal_index(cells, ["training_date", *SERIES])
    sinks.forecast_history_sink(models.select(*MODEL_COLUMNS), path, "training_date", training_days)


def training_day_models(spark: SparkSession, data_dir: str, training_days: Sequence[str] = TRAINING_DAYS,
                        out_dir: str | None = None) -> DataFrame:
    """Fits every series for each training day and keeps the models, with the arrival time of the newest
    record each one saw, so that past forecasts can be made again. A rerun replaces its training days."""
    path = output_path(spark, "training_day_models", out_dir, data_dir)
    _keep_models(spark, data_dir, training_days, path)
    return sinks.stored_history(spark, path, training_days, "n_rows").select(*MODEL_COLUMNS)


def forecasts_from_kept_models(spark: SparkSession, data_dir: str, training_days: Sequence[str] = TRAINING_DAYS,
                               horizon: int = 1, out_dir: str | None = None) -> DataFrame:
    """The forecasts that each training day's kept models gave, whatever has arrived since.

    Only training days without kept models are fitted, and their models kept."""
    path = output_path(spark, "training_day_models", out_dir, data_dir)
    kept = set()
    if path_exists(spark, path):
        kept = {r[0].isoformat() for r in spark.read.parquet(path).select("training_date").distinct().collect()}
    if missing := [day for day in training_days if str(day) not in kept]:
        _keep_models(spark, data_dir, missing, path)
    models = sinks.stored_history(spark, path, training_days, "n_rows")
    return si.forecast_from_model(models, SERIES, horizon, F.date_add("training_date", 1), extra=["training_date"])


def seasonal_index_coverage_report(spark: SparkSession, data_dir: str,
                                   training_days: Sequence[str] = TRAINING_DAYS) -> DataFrame:
    """Per training day, the share of next-day actuals inside the refitted interval."""
    current = sales_now(spark, data_dir)
    rows = current.filter(F.col("sales").isNotNull())
    fc = si.seasonal_index_backtest(rows, SERIES, "date", "sales", training_days)
    next_days = [F.date_add(F.lit(str(day)).cast("date"), 1) for day in training_days]
    pairs = metrics.attach_actuals(fc, current.filter(F.col("date").isin(next_days)), SERIES)
    return metrics.coverage(pairs, ["training_date"], with_mae=True).select(
        "training_date", "n", "accuracy", "stocked", "mae")


def seasonal_index_top_down(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                            horizon: int = 30) -> DataFrame:
    """Item totals forecast with the seasonal-index model, split to stores by training share."""
    train = _fit_rows(spark, data_dir, cutoff)
    items = aggregate_series(train, ["item"], "date", "sales", count_as=None)
    item_fc = si.forecast_seasonal_index(items, ["item"], "date", "sales", horizon)
    shares = training_shares(train, cutoff).select("item", "store", "ratio")
    return (item_fc.join(shares, "item", "inner")
            .select("store", "item", "ds", (F.col("yhat") * F.col("ratio")).alias("yhat")))


def holdout_forecast_accuracy(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Seasonal-index forecast for the holdout month scored against the actuals per series."""
    current = sales_now(spark, data_dir)
    fit = series.train_rows(current.filter(F.col("sales").isNotNull()), "date", cutoff)
    fc = si.forecast_seasonal_index(fit, SERIES, "date", "sales", 30)
    actuals = series.test_rows(current, "date", cutoff).filter(F.col("sales").isNotNull())
    pairs = metrics.attach_actuals(fc, actuals, SERIES)
    return metrics.interval_metrics(pairs, SERIES, count_as="n").select(
        "store", "item", "n", "mse", "rmse", "mae", "accuracy", "stocked")


def training_lineage(spark: SparkSession, data_dir: str, training_days: Sequence[str] = TRAINING_DAYS,
                     out_dir: str | None = None) -> DataFrame:
    """What each daily refit saw: rows, series and the latest arrival among them,
    stored beside the forecast history with the model version."""
    rows = _fit_rows(spark, data_dir, None)
    lineage = fc_ops.training_lineage(rows, SERIES, "date", training_days)
    path = output_path(spark, "seasonal_index_lineage", out_dir, data_dir)
    sinks.parquet_export(lineage.withColumn("model_version", F.lit(MODEL_VERSION)), path)
    return spark.read.parquet(path).select("training_date", "n_rows", "n_series", "data_as_of")


# ------------------------------------------------------------------ DuckDB SQL


def seasonal_index_sql(fit: str, keys: Sequence[str], days: str) -> str:
    """DuckDB statement of the seasonal-index forecast.

    ``fit`` selects the fit rows (keys, date, y); ``days`` selects the
    forecast days of each fitted series from ``coef`` (keys, ds).
    """
    k = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} = {b}.{c}" for c in keys)

    return f"""
fit AS ({fit}),
rows AS (SELECT {k}, date, CAST(y AS DOUBLE) AS y, CAST(date - DATE '1970-01-01' AS DOUBLE) AS t,
                (dayofweek(date) + 6) % 7 AS wd, month(date) AS mo FROM fit WHERE y IS NOT NULL),
coef AS (SELECT {k}, count(*) AS n, max(date) AS last_date, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
         FROM rows GROUP BY {k} HAVING count(*) >= 2),
g AS (SELECT r.*, c.a + c.b * r.t AS g FROM rows r JOIN coef c ON {on('r', 'c')}),
w AS (SELECT {k}, wd, COALESCE(sum(y) / NULLIF(sum(g), 0), 1.0) AS w FROM g GROUP BY {k}, wd),
gw AS (SELECT g.*, w.w FROM g JOIN w ON {on('g', 'w')} AND g.wd = w.wd),
m AS (SELECT {k}, mo, COALESCE(sum(y) / NULLIF(sum(g * w), 0), 1.0) AS m FROM gw GROUP BY {k}, mo),
res AS (SELECT gw.{keys[0]}{''.join(f', gw.{c}' for c in keys[1:])}, stddev_pop(y - g * w * m.m) AS sd
        FROM gw JOIN m ON {on('gw', 'm')} AND gw.mo = m.mo GROUP BY {', '.join('gw.' + c for c in keys)}),
days AS ({days}),
out AS (SELECT d.*, c.a, c.b, r.sd FROM days d JOIN coef c ON {on('d', 'c')} JOIN res r ON {on('d', 'r')}),
fcst AS (SELECT o.*, (o.a + o.b * CAST(o.ds - DATE '1970-01-01' AS DOUBLE)) * COALESCE(w.w, 1.0)
                  * COALESCE(m.m, 1.0) AS yhat
         FROM out o LEFT JOIN w ON {on('o', 'w')} AND w.wd = (dayofweek(o.ds) + 6) % 7
                    LEFT JOIN m ON {on('o', 'm')} AND m.mo = month(o.ds))"""


_THIRTY_DAYS = ("SELECT {k}, CAST(unnest(generate_series(last_date + 1, last_date + 30, INTERVAL 1 DAY)) AS DATE)"
                " AS ds FROM coef")
_TRAIN_FIT = "SELECT store, item, date, sales AS y FROM cur WHERE date < DATE '2025-12-01' AND sales IS NOT NULL"
_Z = "1.959963984540054"

FORECAST_SEASONAL_INDEX_SQL = with_views("WITH {cur}," + seasonal_index_sql(
    _TRAIN_FIT, SERIES, _THIRTY_DAYS.replace("{k}", "store, item")) + f"""
SELECT store, item, ds, yhat, yhat - {_Z} * sd AS yhat_lower, yhat + {_Z} * sd AS yhat_upper FROM fcst""")

HOLDOUT_FORECAST_ACCURACY_SQL = with_views("WITH {cur}," + seasonal_index_sql(
    _TRAIN_FIT, SERIES, _THIRTY_DAYS.replace("{k}", "store, item")) + f""",
p AS (SELECT f.*, f.yhat - {_Z} * f.sd AS lo, f.yhat + {_Z} * f.sd AS hi, c.sales AS y FROM fcst f
      JOIN cur c ON f.store = c.store AND f.item = c.item AND f.ds = c.date
      WHERE c.date >= DATE '2025-12-01' AND c.sales IS NOT NULL)
SELECT store, item, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(abs(y - yhat)) AS mae, avg(CASE WHEN lo < y AND y < hi THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN y < hi THEN 1.0 ELSE 0.0 END) AS stocked
FROM p GROUP BY store, item""")

_ORIGINS = ("SELECT CAST(unnest(generate_series(DATE '2025-11-30', DATE '2025-12-06', INTERVAL 1 DAY)) AS DATE)"
            " AS training_date")
_BACKTEST_FIT = ("SELECT o.training_date, c.store, c.item, c.date, c.sales AS y FROM cur c JOIN (" + _ORIGINS +
                 ") o ON c.date <= o.training_date WHERE c.sales IS NOT NULL")
_BACKTEST_DAYS = "SELECT training_date, store, item, training_date + 1 AS ds FROM coef"

SEASONAL_INDEX_BACKTEST_SQL = with_views("WITH {cur}," + seasonal_index_sql(
    _BACKTEST_FIT, ["training_date", "store", "item"], _BACKTEST_DAYS) + f"""
SELECT training_date, store, item, ds, yhat, yhat - {_Z} * sd AS yhat_lower, yhat + {_Z} * sd AS yhat_upper
FROM fcst""")

_MODEL_KEYS = "training_date, store, item"

TRAINING_DAY_MODELS_SQL = with_views("WITH {cur}," + seasonal_index_sql(
    _BACKTEST_FIT, ["training_date", "store", "item"], _BACKTEST_DAYS) + f""",
seen AS (SELECT o.training_date, c.store, c.item, max(c.arrived_at) AS data_as_of
         FROM cur c JOIN ({_ORIGINS}) o ON c.date <= o.training_date WHERE c.sales IS NOT NULL GROUP BY ALL),
weekdays AS (SELECT {_MODEL_KEYS}, list(COALESCE(w, 1.0) ORDER BY wd) AS weekday_index
             FROM (SELECT {_MODEL_KEYS}, unnest(range(7)) AS wd FROM coef) LEFT JOIN w USING ({_MODEL_KEYS}, wd) GROUP BY ALL),
months AS (SELECT {_MODEL_KEYS}, list(COALESCE(m, 1.0) ORDER BY mo) AS month_index
           FROM (SELECT {_MODEL_KEYS}, unnest(range(1, 13)) AS mo FROM coef) LEFT JOIN m USING ({_MODEL_KEYS}, mo) GROUP BY ALL)
SELECT {_MODEL_KEYS}, n AS n_rows, data_as_of, a AS intercept, b AS slope, sd AS resid_sd, weekday_index, month_index
FROM coef JOIN res USING ({_MODEL_KEYS}) JOIN seen USING ({_MODEL_KEYS}) JOIN weekdays USING ({_MODEL_KEYS})
          JOIN months USING ({_MODEL_KEYS})""")

SEASONAL_INDEX_COVERAGE_REPORT_SQL = with_views("WITH {cur}," + seasonal_index_sql(
    _BACKTEST_FIT, ["training_date", "store", "item"], _BACKTEST_DAYS) + f""",
p AS (SELECT f.*, f.yhat - {_Z} * f.sd AS lo, f.yhat + {_Z} * f.sd AS hi, c.sales AS y FROM fcst f
      JOIN cur c ON f.store = c.store AND f.item = c.item AND f.ds = c.date WHERE c.sales IS NOT NULL)
SELECT training_date, count(*) AS n,
       avg(CASE WHEN lo < y AND y < hi THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN y < hi THEN 1.0 ELSE 0.0 END) AS stocked, avg(abs(y - yhat)) AS mae
FROM p GROUP BY training_date""")

_ITEM_FIT = ("SELECT item, date, sum(sales) AS y FROM cur WHERE date < DATE '2025-12-01' AND sales IS NOT NULL"
             " GROUP BY item, date")

SEASONAL_INDEX_TOP_DOWN_SQL = with_views("WITH {cur}, {shares}," + seasonal_index_sql(
    _ITEM_FIT, ["item"], _THIRTY_DAYS.replace("{k}", "item")) + """
SELECT s.store, f.item, f.ds, f.yhat * s.ratio AS yhat FROM fcst f JOIN shares s ON f.item = s.item""")

TRAINING_LINEAGE_SQL = with_views("WITH {cur}, o AS (" + _ORIGINS + """)
SELECT o.training_date, count(*) AS n_rows, count(DISTINCT (c.store, c.item)) AS n_series,
       max(c.arrived_at) AS data_as_of
FROM o JOIN cur c ON c.date <= o.training_date WHERE c.sales IS NOT NULL GROUP BY o.training_date""")
