"""Similar names, segments, periods, sets of models and unusual sales."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.operators import similar_names
from starkeep.operators.ordered import running_total_before
from starkeep.plans import dealers, models
from starkeep.sources.tables import read_sales
from tests.oracle import assert_same_rows

CASES = [(dealers.similar_dealer_names, dealers.SIMILAR_DEALER_NAMES_SQL), (models.unusual_sales, models.UNUSUAL_SALES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_job_matches_sql(spark, odd_dir, medium_dir, which, job, sql):
    data_dir = odd_dir if which == "odd" else medium_dir
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def test_running_totals_do_not_depend_on_partitions(spark):
    rows = [(i % 3, i, i * i) for i in range(500)]
    found = running_total_before(spark.createDataFrame(rows, "a int, b int, n bigint").repartition(7), ["a", "b"], "n", "before")
    total = 0
    for row in sorted(found.collect()):
        assert row.before == total
        total += row.n


def test_periods_count_each_dealer_once(spark, medium_dir):
    sold = defaultdict(set)
    for row in read_sales(spark, medium_dir).select("Dealer_ID", "Year", "Month").dropna().distinct().collect():
        sold[row.Year * 100 + row.Month].add(row.Dealer_ID)
    found = {(r.first_month, r.last_month): r.dealers for r in dealers.approx_dealers_any_period(spark, medium_dir).collect()}
    months = sorted(sold)
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        seen: set[str] = set()
        for last in months[i:]:
            seen |= sold[last]
            assert found[first, last] == pytest.approx(len(seen), rel=0.05)


def test_later_sales_are_added_to_stored_sketches(spark, medium_dir):
    sales = read_sales(spark, medium_dir)
    early, late = sales.where("Year < 2021 OR line_no % 2 = 0"), sales.where("NOT (Year < 2021 OR line_no % 2 = 0)")
    estimates = lambda sketches: {r.month: r.n for r in sketches.selectExpr("month", "hll_sketch_estimate(dealers) AS n").collect()}
    assert estimates(dealers.add_sketches(dealers.monthly_sketches(early), late)) == pytest.approx(estimates(dealers.monthly_sketches(sales)), rel=0.02)


def test_segments_are_near_their_means(spark, medium_dir):
    rows = dealers.dealer_segments(spark, medium_dir).collect()
    raw = np.array([(r.recency, np.log1p(r.frequency), np.log1p(r.monetary)) for r in rows])
    spread = raw.std(0)
    points = (raw - raw.mean(0)) / np.where(spread, spread, 1)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    means = np.array([points[segment == s].mean(0) for s in range(1, 6)])
    nearest = ((points[:, None] - means) ** 2).sum(2).argmin(1) + 1
    assert (nearest != segment).mean() <= 0.01
    money = [np.mean([r.monetary for r in rows if r.segment == s]) for s in range(1, 6)]
    assert money == sorted(money, reverse=True)


def test_frequent_sets_of_any_size(spark):
    baskets = [["a", "b", "c"]] * 3 + [["a", "b"]] * 2 + [["c"]] * 4 + [["d", "e"]]
    found = {tuple(r.models): (r.baskets, r.lift) for r in models.frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 4).collect()}
    expected = {}
    for size in (2, 3, 4, 5):
        for items in combinations("abcde", size):
            n = sum(set(items) <= set(b) for b in baskets)
            if 4 * n >= len(baskets):
                share = np.prod([sum(i in b for b in baskets) / len(baskets) for i in items])
                expected[items] = n, pytest.approx(n / (len(baskets) * share))
    assert found == expected and ("a", "b", "c") in found


def test_sets_in_the_sales(spark, medium_dir):
    sold = defaultdict(set)
    for r in read_sales(spark, medium_dir).select("Dealer_ID", "Year", "Month", "Model_ID").dropna().distinct().collect():
        sold[r.Dealer_ID, r.Year, r.Month].add(r.Model_ID)
    single, pairs = defaultdict(int), defaultdict(int)
    for basket in sold.values():
        for item in basket:
            single[item] += 1
        for pair in combinations(sorted(basket), 2):
            pairs[pair] += 1
    found = {tuple(r.models): r.baskets for r in models.models_sold_together(spark, medium_dir).collect()}
    assert {s: n for s, n in found.items() if len(s) == 2} == {p: n for p, n in pairs.items() if 200 * n >= len(sold)}


def test_sketches_never_part_similar_names(spark):
    """Two names' sketches differ in no more bits than the names differ in groups, and tell unlike names apart."""
    names = [f"{a} {b} motors" for a in ("north", "norths", "easterly", "westerly") for b in ("hall", "halls", "yard")]
    groups = spark.createDataFrame([(n,) for n in names], "name string").select("name", similar_names.character_groups(F.col("name")).alias("groups"))
    words = [similar_names.sketch_word(F.col("groups"), word) for word in range(similar_names.SKETCH_WORDS)]
    rows = groups.select("name", "groups", F.array(*words).alias("bits")).collect()
    for one, other in combinations(rows, 2):
        apart = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(one.bits, other.bits))
        assert len(set(one.groups) ^ set(other.groups)) / 2 < apart <= len(set(one.groups) ^ set(other.groups))


def test_sets_grow_only_from_frequent_parts():
    found = np.array([(0, 1), (0, 2), (1, 2), (1, 3)], np.int32)
    assert models.larger_sets(found).tolist() == [[0, 1, 2]]
    assert models.larger_sets(np.array([(0, 1, 2)], np.int32)).shape == (0, 4)
