"""Document quality by co-training: two classifiers with separate views teach each other.

One view is the text, the other what is known about the page: language, source and length. In each turn,
each classifier labels the unlabelled documents on which it is sure, and the other learns from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored, written
from tidecast.llm.text import whole

VIEWS = ("content", "page")
FEATURES = {"content": 1 << 14, "page": 1 << 10}
#: Most labelled documents that the classifiers are fitted on, drawn by a hash of their ids.
SAMPLE = 10_000
TURNS = 3
SURE = 0.95
TOKEN = r"\p{L}+|[^\p{L}\s]+"


def _views(docs: DataFrame) -> DataFrame:
    """Add a feature vector for each view. Missing values count as empty."""
    text = whole(F.col("text"))
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))
    docs = docs.select("doc_id", tokens.alias("tokens"), whole(F.col("lang")).alias("lang"),
                       whole(F.col("source")).alias("source"), F.log1p(F.char_length(text)).alias("length"))
    docs = HashingTF(numFeatures=FEATURES["content"], binary=True, inputCol="tokens", outputCol="content").transform(docs)
    return FeatureHasher(numFeatures=FEATURES["page"], inputCols=["lang", "source", "length"],
                         outputCol="page").transform(docs).select("doc_id", *VIEWS)


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="good", regParam=0.01, maxIter=25, probabilityCol=f"{view}_p",
                              rawPredictionCol=f"{view}_raw", predictionCol=f"{view}_label").fit(rows)


def _chance(view: str) -> Column:
    return vector_to_array(F.col(f"{view}_p"))[1]


def _log_odds(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Add ``odds``, a vector of what each view says."""
    for view in VIEWS:
        rows = models[view].transform(rows)
    return rows.withColumn("odds", array_to_vector(F.array(
        *[F.greatest(F.least(vector_to_array(F.col(f"{v}_raw"))[1], F.lit(30.0)), F.lit(-30.0)) for v in VIEWS])))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``score``, the chance that it is good text, and ``kept``, whether that is at least half.

    ``labels`` has doc_id and a 0/1 column ``good``. The views are fitted on at most ``SAMPLE`` labelled
    documents and on all unlabelled ones; a fifth of the labelled ones is held back to calibrate and combine
    the views. All documents are scored. Unless there are labels of both kinds, every document is kept
    and its score is missing. Repeated rows are scored one by one.
    """
    labels = labels.filter("good is not null and doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    # Labels are joined once: every fit then reads its rows without a shuffle.
    views = written(_views(docs).join(labels, "doc_id", "left"))
    drawn = (views.filter("good is not null").select("doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # The sample's size is bounded, so it can go to every task.
    sample = stored(views.join(F.broadcast(drawn), "doc_id")
                    .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(5)) == 0))
    taught, held = sample.filter("not held"), sample.filter("held")
    if any(part.select("good").distinct().count() < 2 for part in (taught, held)):
        return docs.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    pool = views.filter("good is null")
    lessons = {view: [taught.select("good", *VIEWS)] for view in VIEWS}
    for turn in range(TURNS):
        models = {view: _fit(reduce(DataFrame.unionByName, lessons[view]), view) for view in VIEWS}
        if turn == TURNS - 1:
            break
        for view, other in (VIEWS, VIEWS[::-1]):
            sure = models[view].transform(pool).withColumn("good", (_chance(view) >= 0.5).cast("int"))
            sure = sure.filter(F.greatest(_chance(view), 1 - _chance(view)) >= SURE)
            lessons[other] = [lessons[other][0], sure.select("good", *VIEWS)]
    combined = LogisticRegression(featuresCol="odds", labelCol="good", regParam=0.001, probabilityCol="both").fit(
        _log_odds(held, models).select("good", "odds"))
    scored = combined.transform(_log_odds(views, models).select("doc_id", "odds"))
    return (scored.select("doc_id", vector_to_array(F.col("both"))[1].alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))
