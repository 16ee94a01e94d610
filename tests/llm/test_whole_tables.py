"""Each text job over whole tables, against a plain version of the same work."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken

from starkeep.llm import bpe, queries
from tests.llm import brute_force


def texts_in(spark, folder):
    return [(row.doc_id, row.text) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_benchmark_passages(spark, medium_dir):
    items = [tuple(row) for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").select("item_id", "text").collect()]
    expected = brute_force.benchmark_hits(texts_in(spark, medium_dir), items)
    assert any(row[-1] for row in expected)
    assert rows_of(queries.find_benchmark_passages(spark, medium_dir)) == Counter(expected)


def test_personal_data_keeps_the_fixed_formats(spark, medium_dir):
    found = {row.doc_id: row for row in queries.find_personal_data(spark, medium_dir).collect()}
    for doc_id, text in texts_in(spark, medium_dir):
        spans = brute_force.personal_formats(text)
        row = found[doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(kind == wanted for _, _, kind, _ in spans) for wanted in ("email", "ip", "card", "phone")
        )
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row.base_sha256 == brute_force.sha(",".join(written))
        assert set(written) <= set(row.spans.split(","))


def test_tokens_equal_the_common_encoder(spark, medium_dir, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text in texts_in(spark, medium_dir):
        ids = plain.encode_ordinary(text or "")
        expected[doc_id, len(ids), brute_force.sha(" ".join(map(str, ids))), brute_force.sha(text or "")] += 1
    assert rows_of(queries.encode_and_decode(spark, medium_dir, rank_file)) == expected


def test_near_duplicate_groups(spark, medium_dir):
    expected = brute_force.near_duplicate_groups(texts_in(spark, medium_dir), 4)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in queries.group_near_duplicates(spark, medium_dir).collect()}
    assert any(doc_id != group for doc_id, (_, group) in expected.items())
    assert found == expected


def test_repeated_passages(spark, medium_dir):
    expected = brute_force.without_repeats(texts_in(spark, medium_dir))
    assert any(removed for _, _, removed, _ in expected)
    assert rows_of(queries.remove_repeated_passages(spark, medium_dir)) == Counter(expected)


def test_nearest_vectors(spark, medium_dir):
    table = spark.read.parquet(f"{medium_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    sound = [row for row in table if row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)]
    ids = np.array([row.vec_id for row in sound])
    vectors = np.floor(np.array([row.embedding for row in sound], float) * 256).astype(np.int64)
    expected = set()
    for query in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[query]
        others = np.delete(np.arange(len(ids)), query)
        best = others[np.lexsort((ids[others], -scores[others]))[:5]]
        expected |= {(int(ids[query]), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(best)}
    assert set(rows_of(queries.nearest_vectors(spark, medium_dir))) == expected


def test_language_model(spark, medium_dir):
    documents = texts_in(spark, medium_dir)
    tokens = {doc_id: [*brute_force.words_of(brute_force.lower(text)), ""] for doc_id, text in documents}
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id])
    total, new = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    gain = length = 0
    for row in queries.score_language_model(spark, medium_dir).collect():
        words = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(words), total)
        assert row.n_known == sum(counts[word] > 0 for word in words)
        assert row.base_score == pytest.approx(sum(math.log10(counts[word] + 1) - new for word in words))
        if row.held_out:
            gain, length = gain + row.score - row.base_score, length + row.n_tokens
    assert gain / length > 0.1  # log10 per unseen token


def test_quality_on_held_out_labels(spark, medium_dir):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    judged = [
        (row.predicted, labels[row.doc_id])
        for row in queries.score_quality(spark, medium_dir).collect()
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(predicted == label for predicted, label in judged) / len(judged) > 0.9


def test_toxicity_on_held_out_labels(spark, medium_dir):
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    judged = [
        (row.predicted, labels[row.doc_id])
        for row in queries.score_toxicity(spark, medium_dir).collect()
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(predicted == label for predicted, label in judged) / len(judged) > 0.9
    assert any(predicted for predicted, _ in judged)


def test_draw_like_benchmark(spark, medium_dir):
    items = [row.text for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()]
    found = queries.draw_like_benchmark(spark, medium_dir).collect()
    assert set(map(tuple, found)) == brute_force.drawn_like(texts_in(spark, medium_dir), items)


def test_source_differences(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").select("lang", "source", "text").collect()
    found = rows_of(queries.compare_sources(spark, medium_dir))
    assert found == Counter(brute_force.compared_sources(rows))
    assert {part for _, _, part, _, _, _ in found} == {"pair", "term"}


def test_main_text_of_pages(spark, medium_dir):
    pages = {row.page_id: row.html for row in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    found = queries.extract_main_text(spark, medium_dir).collect()
    assert len(found) == len(pages)
    for row in found:
        assert row.n_chars == len(row.text)
        assert not re.search(r"<(p|div|script|nav)\b|[ \t]{2}", row.text)
    assert sum(bool(row.text) for row in found) > 0.9 * len(found)
