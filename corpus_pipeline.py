"""From raw documents to token files: good, distinct, uncontaminated texts, mixed to target weights.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
it kept and ``folder`` holds the tables ``labels`` and ``benchmark``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysight.llm.decontamination import without_benchmark
from paysight.llm.mixing import mix
from paysight.llm.near_duplicates import without_near_duplicates
from paysight.llm.quality import good_documents
from paysight.llm.storage import WorkFolder
from paysight.llm.token_files import read_token_files, vocabulary_path, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files; returns a row for every document in them, as read back."""
    return read_token_files(write_token_files(docs, vocabulary_path()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``; every stage's result is written and read again."""
    work = WorkFolder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder), name)
    return docs
