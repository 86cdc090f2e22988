"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one
before it kept.  Its result is written as Parquet and read again for the next,
so a lost executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import contamination, jobs, mixing, near_duplicates, toxicity
from tidewater.operators.common import store
from tidewater.operators.ordering import stored_order
from tidewater.session import work_path
from tidewater.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold of their language."""
    return toxicity.drop_toxic(docs, load(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return contamination.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the training mix takes them, in training order."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and checksums of the documents, read back from the token files.

    The files keep the order in which the documents come, which is that of training.
    """
    return jobs.written_tokens(docs, stored_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), work_path(spark, name.replace(" ", "-")))
    return docs
