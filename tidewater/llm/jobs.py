"""Ready-made jobs over the document tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator of this package, with its usual settings, to a whole
table and returns one row for each document (or conversation), with digests in
place of texts where the full output is large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..tables import load
from . import (chat, contamination, language_model, licenses, lines, mixing, near_duplicates, quality, search, tokens,
               toxicity, vector_duplicates, whitening)


def _fold_number(folds: int) -> Column:
    """A fixed fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document and where their notices stand."""
    return licenses.license_scan(load(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document, in order of first use."""
    positions = mixing.training_positions(load(spark, data_dir, "documents"))
    first = F.get("positions", F.lit(0)).asc_nulls_last()
    return positions.orderBy(first, "doc_id").select("doc_id", "size", "source_size", "target", "taken", "positions")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, base rules and compression verdict of every document."""
    return quality.quality_report(load(spark, data_dir, "documents"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = lines.drop_common_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Turns, loss mask and length of every conversation, read back from its formatted text."""
    return chat.read_chats(chat.format_chats(chat.as_records(conversations)))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return language_model.score_texts(load(spark, data_dir, "documents"), _fold_number(10) == 0)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document, read back from binary shard files."""
    return written_tokens(load(spark, data_dir, "documents"))


def written_tokens(docs: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Write ``docs`` as token shards below the shared folder and read them back.

    The files follow ``order``, else the ids of the documents.
    The tokenizer file is the byte-level one in the folder ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = tokens.write_tokens(docs, tokenizer, work_path(spark, "tokens"), order=order)
    return tokens.read_tokens(spark, shards, docs.schema["doc_id"].dataType)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, load(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that has not seen the labels of the held-out quarter."""
    docs, fold = load(spark, data_dir, "documents"), _fold_number(4)
    fitted = toxicity.fit(docs, load(spark, data_dir, "labels"), fold != 2)
    scored = toxicity.score_documents(docs, fitted)
    is_toxic = F.col("toxicity") >= toxicity.limit(toxicity.choose_thresholds(fitted, scored))
    return scored.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), is_toxic.alias("is_toxic"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whitening.whiten(load(spark, data_dir, "embeddings"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return search.rank_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to others of its label, and the smallest id of its group."""
    return vector_duplicates.near_duplicate_vectors(load(spark, data_dir, "embeddings"))
