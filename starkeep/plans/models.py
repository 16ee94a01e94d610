"""Jobs about models: sets that dealers sell together, and sales far from a model's usual price."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.sales import revenue_per_unit
from starkeep.operators.ordered import running_total_before
from starkeep.schema import LINEAGE_COLUMNS
from starkeep.session import materialize
from starkeep.sources.tables import read_sales

#: A set of models is frequent from one basket in so many.
BASKETS_PER_SET = 200
#: Sets whose baskets a task compares at once.
SETS_AT_ONCE = 4096


def monthly_baskets(sales: DataFrame) -> DataFrame:
    """The distinct models that a dealer sold in a month, as one array each."""
    keys = ["Dealer_ID", "Year", "Month"]
    return sales.select(*keys, "Model_ID").dropna().groupBy(*keys).agg(F.collect_set("Model_ID").alias("items")).select("items")


def sets_in_baskets(baskets: DataFrame, items: list[str], sets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``sets`` (rows of places in ``items``) that ``least`` baskets or more contain, and in how many each is."""
    shared = baskets.sparkSession.sparkContext.broadcast((pa.array(items, pa.string()), sets))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, sets = shared.value
        found = np.zeros(len(sets), np.int64)
        for batch in batches:
            column = batch.column(0)
            places = pc.index_in(column.flatten(), value_set=items).fill_null(-1).to_numpy()
            basket = np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy())
            has = np.zeros((len(items), len(column)), bool)
            has[places[places >= 0], basket[places >= 0]] = True
            bits = np.packbits(has, axis=1)
            for first in range(0, len(sets), SETS_AT_ONCE):
                part = sets[first : first + SETS_AT_ONCE]
                both = bits[part[:, 0]]
                for column_of_items in part.T[1:]:
                    both &= bits[column_of_items]
                found[first : first + SETS_AT_ONCE] += np.bitwise_count(both).sum(1, dtype=np.int64)
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used])], ["number", "baskets"])

    counted = baskets.select("items").mapInArrow(count, "number bigint, baskets bigint")
    rows = counted.groupBy("number").agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") >= least).orderBy("number").collect()
    shared.unpersist()
    return sets[[row.number for row in rows]], np.array([row.baskets for row in rows], np.int64)


def larger_sets(found: np.ndarray) -> np.ndarray:
    """Sets of one item more, all of whose parts are among the ``found`` ones (sorted rows)."""
    known = set(map(tuple, found.tolist()))
    larger = []
    for _, group in groupby(sorted(known), key=lambda one: one[:-1]):
        for one, other in combinations(group, 2):
            joined = (*one, other[-1])
            if all(part in known for part in combinations(joined, len(one))):
                larger.append(joined)
    return np.array(larger, np.int32).reshape(len(larger), found.shape[1] + 1)


def frequent_sets(baskets: DataFrame, baskets_per_set: int = BASKETS_PER_SET) -> DataFrame:
    """(models, baskets, lift) of every set of two or more items in at least one of ``baskets_per_set`` baskets.

    Sets grow by one item a pass over the baskets, which every task holds as bits, an
    item a row. A frequent set's parts are all frequent, so only few sets are counted;
    they and their counts are all that reaches the driver.
    """
    spark = baskets.sparkSession
    total = baskets.count()
    least = -(-total // baskets_per_set)
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least).collect()
    uses = {row["item"]: row["count"] for row in single}
    items = sorted(uses)
    share = np.array([uses[item] / total for item in items])
    rows = []
    sets = larger_sets(np.arange(len(items), dtype=np.int32)[:, None])
    while len(sets):
        sets, found = sets_in_baskets(baskets, items, sets, least)
        # shares are multiplied in ascending order, so that equal sets get equal lifts
        expected = np.multiply.reduce(np.c_[np.full(len(sets), float(total)), np.sort(share[sets], axis=1)], axis=1)
        rows += [([items[i] for i in one], n, lift) for one, n, lift in zip(sets.tolist(), found.tolist(), (found / expected).tolist())]
        sets = larger_sets(sets)
    return spark.createDataFrame(rows, "models array<string>, baskets bigint, lift double")


def models_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of models that dealers often sell in the same month."""
    return frequent_sets(materialize(monthly_baskets(read_sales(spark, data_dir))))


def quartile_limits(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, lower_limit, upper_limit): one and a half interquartile ranges beyond the exact quartiles.

    Values are counted first and then given running totals over the whole
    table, so a group with a large share of the rows is spread over tasks too.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    placed = materialize(running_total_before(counts, [group, value], "n", "before"))
    groups = placed.groupBy(group).agg(F.min("before").alias("first"), F.sum("n").alias("total"))

    def value_at(quarters: int) -> F.Column:
        place = F.col("first") + F.floor((F.col("total") * quarters + 3) / 4)
        return F.max(F.when((F.col("before") < place) & (place <= F.col("before") + F.col("n")), F.col(value)))

    quartiles = placed.join(groups, group).groupBy(group).agg(value_at(1).alias("q1"), value_at(3).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    return quartiles.select(group, (F.col("q1") - reach).alias("lower_limit"), (F.col("q3") + reach).alias("upper_limit"))


def unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose revenue per unit is far from what the same model usually brings."""
    columns = [*LINEAGE_COLUMNS, "Model_ID", "Revenue", "Units_Sold", "Revenue_Per_Unit"]
    rows = read_sales(spark, data_dir).withColumn("Revenue_Per_Unit", revenue_per_unit("Revenue", "Units_Sold"))
    rows = rows.select(*columns).where("Model_ID IS NOT NULL AND Revenue_Per_Unit IS NOT NULL")
    limits = quartile_limits(rows, "Model_ID", "Revenue_Per_Unit")
    return rows.join(limits, "Model_ID").where("Revenue_Per_Unit < lower_limit OR Revenue_Per_Unit > upper_limit").select(*columns, "lower_limit", "upper_limit")


UNUSUAL_SALES_SQL = """WITH sold AS (
  SELECT source_file, line_no, loaded_at, Model_ID, Revenue, Units_Sold, CAST(Revenue AS DOUBLE) / Units_Sold AS Revenue_Per_Unit
  FROM car_sales WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold <> 0),
placed AS (SELECT Model_ID, Revenue_Per_Unit AS v, row_number() OVER (PARTITION BY Model_ID ORDER BY Revenue_Per_Unit) AS i,
                  count(*) OVER (PARTITION BY Model_ID) AS n FROM sold),
quartiles AS (SELECT Model_ID, max(v) FILTER (WHERE i = (n + 3) // 4) AS q1, max(v) FILTER (WHERE i = (3 * n + 3) // 4) AS q3
              FROM placed GROUP BY Model_ID),
limits AS (SELECT Model_ID, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_limit, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_limit FROM quartiles)
SELECT s.*, lower_limit, upper_limit FROM sold s JOIN limits USING (Model_ID)
WHERE Revenue_Per_Unit < lower_limit OR Revenue_Per_Unit > upper_limit"""
