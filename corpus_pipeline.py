"""Prepares the documents table for training a language model.

Five stages, each on all that the stage before kept: texts of low quality go,
one document of each group of near duplicates stays, documents with benchmark
passages go, personal data is masked, and the texts are encoded as tokens. Every
stage's result is written as Parquet below the shared checkpoint folder and
read again by the next, so a lost executor costs at most its part of one stage.

    spark-submit corpus_pipeline.py <folder of the tables>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import bpe, decontamination, near_duplicates, personal_data, quality
from starkeep.llm.common import open_table, ship_library, stored, temporary_name
from starkeep.session import build_session

#: A document goes if it is likelier to be labelled bad than good.
LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects; empty texts are judged like others.

    Where the labels are too few to train it, all documents stay.
    """
    model = quality.train_quality(docs, open_table(spark, sf_dir, "labels"))
    if not model.good:
        return docs
    score = temporary_name(docs, "quality_score")
    return docs.withColumn(score, quality.quality_score(F.col("text"), model)).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group, and of repeated rows one; documents without words or without an id all stay.

    Rows that share an id but not their text all stay where one of them does.
    """
    ship_library(spark)
    groups = near_duplicates.find_near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    digest = temporary_name(docs, "text_digest")
    kept = docs.join(first, "doc_id", "left_semi").withColumn(digest, F.sha2("text", 256)).dropDuplicates(["doc_id", digest]).drop(digest)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, open_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null texts stay null."""
    ship_library(spark)
    announced = temporary_name(docs, "announced")
    found = personal_data.with_announced(docs, personal_data.learn_patterns(docs), announced)
    masked = found.withColumn("text", personal_data.masked(F.col("text"), F.col(announced))).drop(announced)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, and keep the text that they decode to; null texts have no tokens and stay null."""
    ship_library(spark)
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = temporary_name(docs, "token_ids")
    tokens = temporary_name(docs, "tokens")
    encoded = docs.withColumn(tokens, bpe.round_trip(spark, F.col("text"), rank_file))
    decoded = F.when(F.col("text").isNotNull(), F.decode(F.col(tokens)["decoded"], "UTF-8"))
    return encoded.withColumn("text", decoded).withColumn(ids, F.col(tokens)["ids"]).drop(tokens)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).groupBy("source").count().show()
