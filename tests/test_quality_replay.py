"""Column jobs, data-quality checks and the replay of loads."""

import pytest

from starkeep.plans import columns
from tests.oracle import normalize


def test_sort_order_is_kept(spark, odd_dir):
    rows = columns.multi_key_sort(spark, odd_dir).select("Year", "Revenue").collect()
    keys = [(r.Year is not None, r.Year or 0, r.Revenue is None, -(r.Revenue or 0)) for r in rows]
    assert keys == sorted(keys)


def _bag(df):
    return sorted(normalize(df.collect()), key=repr)
