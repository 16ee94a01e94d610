"""The corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline

PASSAGE = "gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
COPIED = "the quick brown fox jumps over the lazy dog near the old stone bridge"


def test_stages_take_effect(table_dir, spark, odd_documents):
    rows, schema = odd_documents
    made_up = [(100, COPIED, "en", "a"), (101, COPIED, "en", "b"), (102, f"before {PASSAGE} after", "en", "a"), (103, "write to jo@example.org soon", "en", "a")]
    made_up += [(104, "first text under a repeated id", "en", "a"), (104, "another text under the same id, which is no copy", "en", "a")]
    folder = table_dir(
        documents=([*rows, *made_up], schema),
        benchmark=([("item", PASSAGE)], "item_id string, text string"),
        labels=([], "doc_id bigint, quality int, toxic int"),  # without labels every text stays
    )
    result = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id: row for row in result}
    assert kept[100].text == COPIED and 101 not in kept
    assert 102 not in kept
    assert kept[103].text == "write to <email> soon"
    assert kept[0].text is None and list(kept[0].token_ids) == []
    assert kept[1].text == "" and None in kept
    assert sum(row.doc_id == 104 for row in result) == 2
