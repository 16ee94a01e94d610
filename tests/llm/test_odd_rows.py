"""Null, empty, repeated and very long texts, columns with clashing names, and empty tables."""

from __future__ import annotations

from collections import Counter

from starkeep.llm import queries
from tests.llm import brute_force

BENCHMARK = "item_id string, text string"


def test_odd_texts(table_dir, spark, odd_documents, rank_file):
    rows, _ = odd_documents
    items = [("a", "gamma delta epsilon zeta eta theta iota kappa lambda mu nu"), ("b", "one"), ("c", None), ("d", "")]
    folder = table_dir(documents=odd_documents, benchmark=(items, BENCHMARK))
    texts = [row[:2] for row in rows]
    assert Counter(map(tuple, queries.find_benchmark_passages(spark, folder).collect())) == Counter(brute_force.benchmark_hits(texts, items))
    decoded = {(row.doc_id, row.decoded_sha256) for row in queries.encode_and_decode(spark, folder, rank_file).collect()}
    assert decoded == {(doc_id, brute_force.sha(text or "")) for doc_id, text in texts}
    removed = {tuple(row) for row in queries.remove_repeated_passages(spark, folder).collect() if row.doc_id is not None}
    assert removed == set(brute_force.without_repeats([row for row in texts if row[0] is not None]))


def test_empty_benchmark(table_dir, spark, odd_documents):
    folder = table_dir(documents=odd_documents, benchmark=([], BENCHMARK))
    found = queries.find_benchmark_passages(spark, folder).collect()
    assert len(found) == len(odd_documents[0]) and not any(row.contaminated for row in found)


CLASHING = "score string, rank int, words string, block int, term string, eligible boolean"


def test_new_columns_and_odd_texts_in_scores_draws_and_comparisons(table_dir, spark, odd_documents):
    """Extra columns named like the jobs' own do no harm, and odd texts get the results of the plain versions."""
    rows, schema = odd_documents
    wide = [(*row, None, 1, "w", 2, "t", False) for row in rows]
    labels = [(3, 1, 1), (4, 0, 0), (5, None, None)]
    folder = table_dir(
        documents=(wide, f"{schema}, {CLASHING}"), benchmark=([("a", "one two three")], BENCHMARK), labels=(labels, "doc_id bigint, quality int, toxic int")
    )
    drawn = {tuple(row) for row in queries.draw_like_benchmark(spark, folder).collect() if row.doc_id is not None}
    # the text without an id counts among the documents' words, but is not drawn
    expected = brute_force.drawn_like([row[:2] for row in rows], ["one two three"], percent=10)
    assert drawn == {row for row in expected if row[0] is not None}
    compared = Counter(map(tuple, queries.compare_sources(spark, folder).collect()))
    assert compared == Counter(brute_force.compared_sources([(row[2], row[3], row[1]) for row in rows]))
    assert all(0 <= row.score <= 1 for row in queries.score_toxicity(spark, folder).collect())


def test_empty_tables_in_scores_draws_and_comparisons(table_dir, spark, odd_documents):
    folder = table_dir(documents=([], odd_documents[1]), benchmark=([], BENCHMARK), labels=([], "doc_id bigint, quality int, toxic int"))
    for job in (queries.draw_like_benchmark, queries.compare_sources, queries.score_toxicity):
        assert job(spark, folder).count() == 0


OWN_NAMES = "spans string, hits string, component_id int, tokens string, row int, word string, announced string, vector string, items string"


def test_new_columns_and_odd_texts_in_all_document_jobs(table_dir, spark, odd_documents, rank_file):
    """Columns named like the jobs' own do no harm; every row gets a result, and equal texts equal ones."""
    rows, schema = odd_documents
    wide = [(*row, "s", "h", 1, "t", 2, "w", "a", "v", "i") for row in rows]
    labels = [(i, i % 2, 0) for i in range(8)]
    folder = table_dir(
        documents=(wide, f"{schema}, {OWN_NAMES}"),
        benchmark=([("a", "one two three", "h")], f"{BENCHMARK}, hits string"),
        labels=(labels, "doc_id bigint, quality int, toxic int"),
    )
    ids = Counter(row[0] for row in rows)
    for job in (queries.score_quality, queries.score_language_model):
        found = job(spark, folder).collect()
        assert Counter(row.doc_id for row in found) == ids
        scores = {row.doc_id: row.score for row in found}
        assert scores[0] == scores[1] and scores[5] == scores[6]
    found = {row.doc_id: row for row in queries.find_personal_data(spark, folder).collect()}
    assert found.keys() == ids.keys() and not any(row.spans for row in found.values())
    groups = {row.doc_id: (row.n_shingles, row.component_id) for row in queries.group_near_duplicates(spark, folder).collect() if row.doc_id is not None}
    assert groups == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 4), 5: (12, 5), 6: (12, 5), 7: (1, 7), 8: (1, 8), 9: (3, 9)}
    assert queries.find_benchmark_passages(spark, folder).count() == len(rows)
    assert queries.encode_and_decode(spark, folder, rank_file).count() == len(rows)
    assert queries.remove_repeated_passages(spark, folder).count() == len(rows)


def test_empty_tables_in_all_document_jobs(table_dir, spark, odd_documents, rank_file):
    folder = table_dir(
        documents=([], odd_documents[1]),
        benchmark=([], BENCHMARK),
        labels=([], "doc_id bigint, quality int, toxic int"),
        embeddings=([], "vec_id bigint, embedding array<float>"),
        pages=([], "page_id bigint, url string, html string"),
    )
    assert queries.encode_and_decode(spark, folder, rank_file).count() == 0
    for job in (
        queries.score_quality,
        queries.find_benchmark_passages,
        queries.find_personal_data,
        queries.group_near_duplicates,
        queries.score_language_model,
        queries.nearest_vectors,
        queries.remove_repeated_passages,
        queries.extract_main_text,
    ):
        assert job(spark, folder).count() == 0, job.__name__


def test_odd_vectors_and_pages(table_dir, spark):
    """Vectors without sound numbers take no part, repeated and all-zero ones do; odd pages have no text."""
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], None, [nan, 1.0], [1.0, None], [-inf, 0.0], [0.0, 0.0], [1.0, 0.0], [2.0, 0.0]]
    pages = [None, "", " \n ", "<", "<p", "</div></div>", "&#xFFFFFFFF; &amp", "\x00"]
    folder = table_dir(
        embeddings=([(i, vector, 1, 2) for i, vector in enumerate(vectors)], "vec_id bigint, embedding array<double>, rank int, score int"),
        pages=([(i, None, html, "t") for i, html in enumerate(pages)], "page_id bigint, url string, html string, text string"),
    )
    found = sorted(tuple(row) for row in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect())
    assert found == [(0, 1, 7, 131072), (0, 2, 6, 65536), (0, 3, 5, 0)]
    texts = {row.page_id: (row.text, row.n_chars) for row in queries.extract_main_text(spark, folder).collect()}
    assert texts.keys() == set(range(len(pages)))
    assert all(texts[i] == ("", 0) for i in range(6))
