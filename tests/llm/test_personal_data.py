"""Identifiers that only their context gives away."""

from __future__ import annotations

from starkeep.llm import queries


def test_rare_contexts_count_beside_many_common_ones(spark, table_dir):
    """Made-up addresses and a member number: 10,500 contexts with four seeds, and one with three."""
    texts = [f"write k{i % 10_500}: u{i}@example.org" for i in range(42_000)]
    texts += [f"reach member: {who}" for who in ("a@example.org", "b@example.org", "c@example.org", "QX-4471-88")]
    folder = table_dir(documents=(list(enumerate(texts)), "doc_id bigint, text string"))
    found = queries.find_personal_data(spark, folder).where(f"doc_id = {len(texts) - 1}").collect()
    assert [row.spans for row in found] == ["email:14:24"]
