"""Factors of texts relative to earlier ones, also among many different windows that share words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starkeep.llm import passages
from starkeep.llm.word_hashes import hash_runs, hash_words


def test_different_windows_with_a_common_anchor_stay(spark):
    """Made-up documents of one window each: four common words, then nine that no other document has."""
    words = [f"w{i}" for i in range(100_000)]
    least = int(np.argmin(hash_runs(hash_words(" ".join(words).encode()), passages.ANCHOR_WORDS)))
    common = " ".join(words[least : least + passages.ANCHOR_WORDS])
    own = [F.concat(F.lit(f"{place}-"), F.col("id")) for place in range(passages.WINDOW_WORDS - passages.ANCHOR_WORDS)]
    documents = spark.range(0, 500_000, 1, 4).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit(common), *own).alias("text"))
    assert passages.factor_documents(documents).count() == 0


def test_spans_copy_their_sources_word_for_word(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    found = passages.duplicate_spans(documents).collect()
    words = {row.doc_id: (row.text or "").split() for row in found}
    spans = [(row.doc_id, span) for row in found for span in row.spans or []]
    assert spans
    for doc_id, span in spans:
        length = span.end - span.start
        assert span.source_doc < doc_id and length >= passages.WINDOW_WORDS
        assert words[doc_id][span.start : span.end] == words[span.source_doc][span.source_start : span.source_start + length]


def test_a_copied_stretch_is_one_span(spark):
    """Made-up texts: the last is made of a stretch of the first and one of the second."""
    first, second = ([f"{name}{i}" for i in range(400)] for name in "ab")
    rows = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(first[100:300] + second[50:90]))]
    found = passages.duplicate_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 3").first()
    assert [tuple(span) for span in found.spans] == [(0, 200, 1, 100), (200, 240, 2, 50)]
