"""Near copies in numbers that no list compares pair by pair, and texts just below the limit."""

from __future__ import annotations

import random

from starkeep.llm import near_duplicates
from tests.llm import brute_force


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Made-up texts: copies of one text with ever more words changed, so that only some pairs are similar enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 40)  # several parts that must meet
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    rows = []
    for family in range(2):
        original = [word() for _ in range(120)]
        for copy in range(130):
            changed = list(original)
            for place in draw.sample(range(120), copy % 9):
                changed[place] = word()
            rows.append((len(rows), " ".join(changed)))
    draw.shuffle(rows)
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle_words=4).collect()
    expected = brute_force.near_duplicate_groups(rows, 4)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
    assert len({group for _, group in expected.values()}) > 2
