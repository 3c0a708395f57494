"""Preprocess raw documents into token IDs for model training.

Each stage consumes the output of the previous stage. All but the last only filter `documents`,
preserving its values and any extra columns. Every stage supports empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import round_trip
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import fit_language_model, filter_by_language_score
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import read
from tillhouse.sources.scratch import materialize_scoped

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels and drop null or low-scoring texts."""
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows; keep the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs (empty for null text) and the SHA-256 of the decoded text."""
    decoded_sha256 = F.sha2("decoded", 256).alias("decoded_sha256")
    return round_trip(docs).select("doc_id", "n_tokens", "ids", decoded_sha256)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `PIPELINE_STAGES` to the documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs
