"""Batch scoring with a saved classifier: training, conforming inputs, labels,
probabilities and JSON request handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared input schema of the classifier: (column, type), in request order.
FEATURES = (
    ("age", "bigint"), ("job", "string"), ("marital", "string"), ("education", "string"),
    ("credit_default", "string"), ("housing", "string"), ("loan", "string"), ("contact", "string"),
    ("month", "string"), ("day_of_week", "string"), ("duration", "bigint"), ("campaign", "bigint"),
    ("pdays", "bigint"), ("previous", "bigint"), ("poutcome", "string"), ("emp_var_rate", "double"),
    ("cons_price_idx", "double"), ("cons_conf_idx", "double"), ("euribor3m", "double"),
    ("nr_employed", "double"),
)
# JSON keys that clients send for the columns whose names differ.
CLIENT_KEYS = {
    "credit_default": "default",
    "emp_var_rate": "emp.var.rate",
    "cons_price_idx": "cons.price.idx",
    "cons_conf_idx": "cons.conf.idx",
    "nr_employed": "nr.employed",
}
CLASSES = ("no", "yes")
NULL_CATEGORY = "__null__"
INVALID_METHOD = "Invalid predict method argument received ({})"
METHODS = ("predict", "predict_proba")

CATEGORICAL = [c for c, t in FEATURES if t == "string"]
NUMERIC = [c for c, t in FEATURES if t != "string"]


def conform(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The declared 20 feature columns, cast to their types, plus ``keep``."""
    return df.select(*keep, *[F.col(c).cast(t).alias(c) for c, t in FEATURES])


def _model_input(df: DataFrame) -> DataFrame:
    """Categorical NULLs become their own category, so a NULL never fails the model."""
    return df.select("*", *[F.coalesce(F.col(c), F.lit(NULL_CATEGORY)).alias(f"_c_{c}") for c in CATEGORICAL],
                     *[F.col(c).cast("double").alias(f"_n_{c}") for c in NUMERIC])


def classifier_pipeline(label: str = "y") -> Pipeline:
    cats = [f"_c_{c}" for c in CATEGORICAL]
    nums = [f"_n_{c}" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                      handleInvalid="keep"),
        Imputer(inputCols=nums, outputCols=[c + "_f" for c in nums], strategy="mean"),
        VectorAssembler(inputCols=[c + "_v" for c in cats] + [c + "_f" for c in nums], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=30, regParam=0.001,
                           standardization=True),
    ])


# Share of the contacts kept out of training to measure the classifier.
HOLDOUT_PERCENT = 20


def holdout_flag(key: str, percent: int = HOLDOUT_PERCENT) -> F.Column:
    """A stable holdout assignment from a hash of the key, independent of partitioning."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(100)) < percent


def train_classifier(contacts: DataFrame, key: str = "contact_id", label: str = "y",
                     holdout_percent: int = HOLDOUT_PERCENT) -> tuple[PipelineModel, float]:
    """Fits on the rows outside the hash holdout and returns the model and holdout AUC."""
    rows = _model_input(conform(contacts, [key, label]))
    flag = holdout_flag(key, holdout_percent)
    model = classifier_pipeline(label).fit(rows.filter(~flag))
    scored = model.transform(rows.filter(flag))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="_label",
                                        metricName="areaUnderROC").evaluate(scored)
    return model, auc


def _scored(df: DataFrame, model: PipelineModel, keep: Sequence[str]) -> DataFrame:
    rows = _model_input(conform(df, keep)).withColumn("y", F.lit(CLASSES[0]))
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("probability").alias("_p"), F.col("prediction"))


def score_labels(df: DataFrame, model: PipelineModel, keep: Sequence[str] = ("contact_id",)) -> DataFrame:
    """One predicted class label per row, the class of highest probability."""
    out = _scored(df, model, keep)
    labels = F.array(*[F.lit(c) for c in CLASSES])
    return out.select(*keep, F.element_at(labels, F.col("prediction").cast("int") + 1).alias("prediction"))


def score_probabilities(df: DataFrame, model: PipelineModel, keep: Sequence[str] = ("contact_id",)) -> DataFrame:
    """One row per input row and class with its probability."""
    out = _scored(df, model, keep)
    labels = F.array(*[F.lit(c) for c in CLASSES])
    exploded = out.select(*keep, F.posexplode("_p").alias("_i", "probability"))
    return exploded.select(*keep, F.element_at(labels, F.col("_i") + 1).alias("class"), "probability")


# ------------------------------------------------------------ request parsing

# JSON types, as VARIANT names them, that each declared type accepts.
ACCEPTED = {"bigint": r"^BIGINT$", "double": r"^(BIGINT|DOUBLE|DECIMAL.*)$", "string": r"^STRING$"}
# VARIANT holds no larger value.
MAX_BODY_BYTES = 128 * 1024 * 1024


def _records(body: Column) -> Column:
    """The array ``data`` of a JSON object as variants; NULL if the body is not valid JSON or has no such array.

    The parser ignores what follows a complete value, so the body is parsed as the first of two array
    elements, the second being its length: text behind the body breaks the array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.length(body).cast("string"), F.lit("]")))
    whole = ((F.try_variant_get(wrapped, "$[1]", "bigint") == F.length(body))
             & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(wrapped, "$[0].data", "array<variant>"))


def parse_requests(requests: DataFrame, key: str = "request_id", body: str = "payload") -> DataFrame:
    """One row per record of each request body, typed to the declared schema, with
    the record's problem ('bad_json', 'bad_type', 'missing_field' or NULL).

    A number too large for its column has the wrong type. Where a body repeats a key within one object, the
    last value counts; valid JSON may do so, hence the session is told to accept it. A body of more than
    ``MAX_BODY_BYTES`` is 'bad_json'.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    nothing = F.array(F.lit(None).cast("variant"))
    records = (requests.select(F.col(key).cast("bigint").alias(key), _records(F.col(body)).alias("_data"))
               .select(key, F.col("_data").isNull().alias("_unread"),
                       F.posexplode(F.coalesce("_data", nothing)).alias("_pos", "_record")))
    values, bad, missing = [], F.lit(False), F.lit(False)
    for name, kind in FEATURES:
        path = f'$["{CLIENT_KEYS.get(name, name)}"]'
        sent = F.schema_of_variant(F.try_variant_get("_record", path, "variant"))
        value = F.when(sent.rlike(ACCEPTED[kind]), F.try_variant_get("_record", path, kind))
        if kind == "double":
            value = F.when(F.abs(value) < float("inf"), value)
        absent = F.coalesce(sent == "VOID", F.lit(True))
        values.append(value.alias(name))
        bad, missing = bad | (~absent & value.isNull()), missing | absent
    is_object = F.coalesce(F.schema_of_variant("_record").startswith("OBJECT<"), F.lit(False))
    problem = (F.when(F.col("_unread"), "bad_json").when(~is_object | bad, "bad_type")
               .when(missing, "missing_field"))
    return records.select(key, F.when(~F.col("_unread"), F.col("_pos")).alias("pos"), *values,
                          problem.alias("problem"))


def scoring_log(requests: DataFrame, model: PipelineModel, key: str = "request_id") -> DataFrame:
    """Answers each request as the online endpoint would: ``ok`` with a JSON result
    (a label per record for 'predict', [p_no, p_yes] per record for
    'predict_proba'), or an error text. A bad request never fails the job."""
    reqs = requests.select(key, "received_at", "method", "payload")
    parsed = parse_requests(reqs)
    status = parsed.groupBy(key).agg(
        F.max(F.when(F.col("problem") == "bad_json", 1).otherwise(0)).alias("_bad_json"),
        F.count_if(F.col("problem").isNotNull()).alias("_bad_records"),
        F.count_if(F.col("pos").isNotNull()).alias("_records"),
        F.first(F.when(F.col("problem").isNotNull(), F.col("problem")), ignorenulls=True).alias("_problem"))
    judged = reqs.join(status, key, "left").withColumn(
        "ok", F.coalesce(F.col("method").isin(*METHODS) & (F.coalesce(F.col("_bad_records"), F.lit(0)) == 0)
                         & (F.coalesce(F.col("_bad_json"), F.lit(0)) == 0), F.lit(False)))
    clean = parsed.join(judged.filter("ok").select(key, "method"), key, "inner")
    scored = _scored(clean, model, [key, "pos", "method"])
    labels = F.array(*[F.lit(c) for c in CLASSES])
    label = F.element_at(labels, F.col("prediction").cast("int") + 1)
    entry = F.when(F.col("method") == "predict", F.concat(F.lit('"'), label, F.lit('"')))\
        .otherwise(F.to_json(F.col("_p")))
    per_record = scored.select(key, F.struct("pos", entry.alias("v")).alias("_e"))
    results = per_record.groupBy(key).agg(F.array_sort(F.collect_list("_e")).alias("_es")).select(
        key, F.concat(F.lit('{"result":['), F.array_join(F.transform("_es", lambda e: e["v"]), ","),
                      F.lit("]}")).alias("_result"))
    empty = F.lit('{"result":[]}')
    out = judged.join(results, key, "left")
    error = (F.when(F.col("method").isNull(), F.lit("Missing predict method argument"))
             .when(~F.col("method").isin(*METHODS), F.format_string(INVALID_METHOD.replace("{}", "%s"),
                                                                       F.col("method")))
             .when(F.octet_length("payload") > MAX_BODY_BYTES, F.lit("Request body too large"))
             .when(F.col("_bad_json") == 1, F.lit("Invalid request body: bad_json"))
             .otherwise(F.concat(F.lit("Invalid request record: "), F.coalesce(F.col("_problem"), F.lit("unknown")))))
    return out.select(key, "received_at", "method", "ok",
                      F.when(F.col("ok"), F.coalesce(F.col("_result"), empty)).alias("result"),
                      F.when(~F.col("ok"), error).alias("error"))
