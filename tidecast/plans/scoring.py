"""Classifier jobs: training, batch scoring of contacts and of JSON requests."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import drift, scoring
from tidecast.session import output_path, stored
from tidecast.sources import sinks
from tidecast.sources.tables import read_table
from tidecast.streaming.runner import path_exists

MODEL_VERSION = "contact_classifier-1"


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled contacts, one row per contact (repeated rows are identical)."""
    return read_table(spark, data_dir, "marketing_contacts").dropDuplicates(["contact_id"])


def _model_dir(spark: SparkSession, out_dir: str | None) -> str:
    return output_path(spark, "contact_classifier", out_dir)


def _train(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[PipelineModel, dict]:
    rows = contacts(spark, data_dir)
    model, auc = scoring.train_classifier(rows)
    fitted = ~scoring.holdout_flag("contact_id", scoring.HOLDOUT_PERCENT)
    counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y") == "yes").alias("n_yes"),
                      F.count_if(fitted).alias("n_fitted")).first()
    meta = {"model_version": MODEL_VERSION, "trained_on": data_dir.rstrip("/"),
            "n_rows": int(counts["n_rows"]), "n_yes": int(counts["n_yes"]),
            "n_fitted": int(counts["n_fitted"]), "holdout_auc": float(auc),
            "input_schema": ", ".join(f"{c} {t}" for c, t in scoring.FEATURES)}
    base = _model_dir(spark, out_dir)
    model.write().overwrite().save(base + "/model")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(base + "/meta")
    return model, meta


def load_or_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> PipelineModel:
    """The saved classifier, whatever data it was trained on; trained on ``data_dir`` only if none is saved."""
    base = _model_dir(spark, out_dir)
    if path_exists(spark, base + "/meta"):
        return PipelineModel.load(base + "/model")
    return _train(spark, data_dir, out_dir)[0]


def train_contact_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the call-outcome classifier, saves it with its input schema, version and training counts, and
    reports the labelled contacts and the AUC on the fifth of them that was held out."""
    _, meta = _train(spark, data_dir, out_dir)
    return spark.createDataFrame([(meta["n_rows"], meta["n_yes"], meta["holdout_auc"])],
                                 "n_rows bigint, n_yes bigint, holdout_auc double")


def score_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted outcome label per contact from the saved classifier (loaded once)."""
    model = load_or_train(spark, data_dir, out_dir)
    return scoring.score_labels(contacts(spark, data_dir), model)


def score_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of each outcome class per contact."""
    model = load_or_train(spark, data_dir, out_dir)
    return scoring.score_probabilities(contacts(spark, data_dir), model)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with client retries (identical rows) counted once."""
    return read_table(spark, data_dir, "scoring_requests").dropDuplicates()


def scoring_request_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed feature rows of every request record; unusable ones are also written to a quarantine table
    with their problem."""
    parsed = stored(scoring.parse_requests(requests(spark, data_dir)))
    sinks.parquet_export(parsed.filter(F.col("problem").isNotNull()),
                         output_path(spark, "scoring_request_quarantine", out_dir, data_dir))
    return parsed


def scoring_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feature values sent for scoring differ from those of the training contacts."""
    sent = scoring.parse_requests(requests(spark, data_dir)).filter(~F.col("problem").eqNullSafe("bad_json"))
    trained = read_table(spark, data_dir, "marketing_contacts").dropDuplicates()
    return drift.feature_drift(trained, sent, scoring.FEATURES)


def scoring_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers every request in batch and writes the scoring log table."""
    model = load_or_train(spark, data_dir, out_dir)
    log = scoring.scoring_log(requests(spark, data_dir), model)
    path = output_path(spark, "scoring_log", out_dir, data_dir)
    sinks.table_sink(log, "scoring_log", path)
    return spark.read.parquet(path).select("request_id", "received_at", "method", "ok", "result", "error")


def _request_parse_sql() -> str:
    """DuckDB statement of the parsed request records, built from the declared schema."""
    cols, typed, bad, missing = [], [], [], []
    for name, kind in scoring.FEATURES:
        key = scoring.CLIENT_KEYS.get(name, name)
        path = f"'$.\"{key}\"'"
        jt = f"json_type(x, {path})"
        if kind == "bigint":
            ok = f"{jt} IN ('BIGINT', 'UBIGINT')"
            val = f"TRY_CAST(json_extract(x, {path}) AS BIGINT)"
        elif kind == "double":
            ok = f"{jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
            val = f"CAST(json_extract(x, {path}) AS DOUBLE)"
        else:
            ok = f"{jt} = 'VARCHAR'"
            val = f"json_extract_string(x, {path})"
        present = f"({jt} IS NOT NULL AND {jt} <> 'NULL')"
        typed.append(f"CASE WHEN {ok} THEN {val} END AS {name}")
        bad.append(f"({present} AND NOT ({ok}))")
        missing.append(f"NOT {present}")
        cols.append(name)
    feature_cols = ", ".join(cols)
    nulls = ", ".join(f"CAST(NULL AS {kind.upper() if kind != 'string' else 'VARCHAR'}) AS {name}"
                      for name, kind in scoring.FEATURES)
    return f"""
WITH r AS (SELECT DISTINCT request_id, payload FROM scoring_requests),
v AS (SELECT request_id, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM r),
good AS (SELECT request_id, j FROM v WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'),
recs AS (SELECT request_id, CAST(unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS INTEGER) AS pos, j
         FROM good),
rec AS (SELECT request_id, pos, json_extract(j, '$.data[' || pos || ']') AS x FROM recs),
obj AS (SELECT request_id, pos, {", ".join(typed)},
               {" OR ".join(bad)} AS any_bad, {" OR ".join(missing)} AS any_missing
        FROM rec WHERE json_type(x) = 'OBJECT')
SELECT request_id, pos, {feature_cols},
       CASE WHEN any_bad THEN 'bad_type' WHEN any_missing THEN 'missing_field' END AS problem FROM obj
UNION ALL
SELECT request_id, pos, {nulls}, 'bad_type' FROM rec WHERE json_type(x) <> 'OBJECT'
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), {nulls}, 'bad_json' FROM v
WHERE request_id NOT IN (SELECT request_id FROM good)"""


SCORING_REQUEST_PARSE_SQL = _request_parse_sql()


def _drift_sql() -> str:
    """DuckDB statement of the distances, built from the declared schema."""
    parts = []
    for name, kind in scoring.FEATURES:
        value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
        distance = ("sum(abs(ct / nt - cs / ns)) / 2" if kind == "string" else "max(abs(ut / nt - us / ns))")
        parts.append(f"""
SELECT '{name}' AS feature, CAST(any_value(nt) AS BIGINT) AS n_train, CAST(any_value(ns) AS BIGINT) AS n_scored,
       CAST(any_value(zt) AS BIGINT) AS train_nulls, CAST(any_value(zs) AS BIGINT) AS scored_nulls,
       CASE WHEN any_value(nt) > 0 AND any_value(ns) > 0 THEN {distance} END AS distance
FROM (SELECT *, sum(ct) OVER (ORDER BY v) AS ut, sum(cs) OVER (ORDER BY v) AS us
      FROM (SELECT v, count(*) FILTER (side = 't') AS ct, count(*) FILTER (side = 's') AS cs
            FROM (SELECT {value} AS v, 't' AS side FROM trained UNION ALL SELECT {value}, 's' FROM sent)
            WHERE v IS NOT NULL GROUP BY v)),
     (SELECT count(v) FILTER (side = 't') AS nt, count(v) FILTER (side = 's') AS ns,
             count(*) FILTER (side = 't' AND v IS NULL) AS zt, count(*) FILTER (side = 's' AND v IS NULL) AS zs
      FROM (SELECT {value} AS v, 't' AS side FROM trained UNION ALL SELECT {value}, 's' FROM sent))""")
    return (f"WITH parsed AS ({SCORING_REQUEST_PARSE_SQL}),\nsent AS (SELECT * FROM parsed WHERE problem IS DISTINCT FROM 'bad_json'),\n"
            "trained AS (SELECT DISTINCT * FROM marketing_contacts)" + "\nUNION ALL".join(parts))


SCORING_FEATURE_DRIFT_SQL = _drift_sql()
