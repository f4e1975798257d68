"""Jobs over the corpus tables ``documents``, ``pages`` and ``labels`` of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.licenses import license_scan
from tidecast.llm.line_dedup import without_common_lines
from tidecast.llm.main_text import page_texts
from tidecast.llm.manifest import proofs
from tidecast.llm.mixing import mix_plan
from tidecast.llm.near_dedup import near_duplicates
from tidecast.llm.packing import packed
from tidecast.llm.passages import without_repeats
from tidecast.llm.phrases import collocations
from tidecast.llm.quality_classifier import quality_scores
from tidecast.llm.quality_rules import rule_verdicts
from tidecast.llm.toxicity import toxicity_scores


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies: groups linked by 85% common three-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights for the sources takes."""
    return mix_plan(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tokenised document lies in training sequences of 4,096 tokens."""
    return packed(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, their source's record considered."""
    return rule_verdicts(table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return license_scan(table(spark, data_dir, "documents"))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good text: labelled as of quality and not toxic."""
    labels = table(spark, data_dir, "labels")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    return quality_scores(table(spark, data_dir, "documents"), labels.select("doc_id", good.alias("good")))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur again."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that at least three documents share."""
    return without_common_lines(table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out to judge the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in a Merkle manifest, and whether copies that lost their line ends are detected.

    The copies to check are those with an even CRC-32 of their id; the other documents are checked as they are.
    """
    delivered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    return proofs(table(spark, data_dir, "documents"), delivered.otherwise(F.col("text")))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance explains."""
    return collocations(table(spark, data_dir, "documents"))
