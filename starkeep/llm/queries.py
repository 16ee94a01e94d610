"""Jobs over the tables of a data folder, one per text operator.

Each takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole and
returns one row per document, page, query or file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import (
    bpe,
    decontamination,
    divergence,
    language_model,
    main_text,
    near_duplicates,
    passages,
    personal_data,
    pivot_index,
    quality,
    resampling,
    toxicity,
)
from starkeep.llm.common import fold_of, open_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
TRAINING_PAGES = 600


def sha256_of_list(values: Column, separator: str) -> Column:
    """Hex SHA-256 of the values as text, joined."""
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from labels of three quarters of the ids."""
    documents = open_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = quality.train_quality(documents, open_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item's windows."""
    found = decontamination.find_contamination(
        open_table(spark, data_dir, "documents").select("doc_id", "text"), open_table(spark, data_dir, "benchmark")
    )
    n_hit = decontamination.covered_words(F.col("hits")).cast("long")
    return found.select(
        "document.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        sha256_of_list(F.col("items"), ",").alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: fixed formats, and identifiers found by context."""
    documents = open_table(spark, data_dir, "documents").select("doc_id", "text")
    announced = personal_data.with_announced(documents, personal_data.learn_patterns(documents), "announced")
    found = announced.select("doc_id", personal_data.personal_spans(F.col("text"), F.col("announced")).alias("spans"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = [count_of_kind(fixed, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(spans_as_text(fixed), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans")
    )


def encode_and_decode(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = open_table(spark, data_dir, "documents")
    encoded = documents.select("doc_id", bpe.round_trip(spark, F.col("text"), rank_file).alias("tokens")).select("doc_id", "tokens.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_list(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the smallest id stays."""
    groups = near_duplicates.find_near_duplicates(open_table(spark, data_dir, "documents"), shingle_words=4)
    return groups.select(
        "doc_id",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word windows that a document with a smaller id has too."""
    documents = open_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = passages.duplicate_spans(documents).select("doc_id", passages.without_spans(F.col("text"), F.col("spans")).alias("rest"))
    return kept.select("doc_id", "rest.n_words", "rest.n_removed", F.sha2("rest.kept", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without the page's furniture."""
    field = main_text.train_field(main_text.labelled_pages(TRAINING_PAGES))
    texts = open_table(spark, data_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html"), field).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a hidden Markov model of six sevenths of the ids."""
    return language_model.score_texts(open_table(spark, data_dir, "documents"), fold_of(F.col("doc_id"), 7) == 2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners, by integer inner product, of every fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = open_table(spark, data_dir, "embeddings").select("vec_id", F.when(sound, whole).alias("vector"))
    return pivot_index.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of four fifths of the ids."""
    documents = open_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.train_toxicity(documents, open_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words resemble the benchmark's with greater chance."""
    return resampling.resample(open_table(spark, data_dir, "documents"), open_table(spark, data_dir, "benchmark"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms stand out in each."""
    return divergence.source_divergence(open_table(spark, data_dir, "documents"))
