"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns the documents it
keeps; ``sf_dir`` holds the tables it needs besides (``labels``, ``benchmark``).  What a
stage returns is written before the next one begins, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import contamination, mixing, near_duplicates, personal_data, toxicity
from vigil.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` finds toxic go; those without text stay."""
    return toxicity.without_toxic(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with four fifths of their five-word runs in common, one stays."""
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a ``benchmark`` item go."""
    return contamination.without_benchmark_passages(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts gives way to its kind in brackets."""
    return personal_data.redacted(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources' shares of words follow their weights; documents may be repeated."""
    return mixing.mixed(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; the last one's result is returned unwritten."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
