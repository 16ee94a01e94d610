"""Jobs about dealers: double entries, segments, and how many were active in any period."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.operators.ordered import number_rows
from starkeep.operators.similar_names import similar_pairs
from starkeep.plans.warehouse import Warehouse
from starkeep.session import materialize
from starkeep.sources.tables import read_sales

#: Share of character groups, in percent, from which two names may be one dealer.
SIMILAR_PERCENT = 75
#: Sketches of 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
SEGMENTS = 5


def similar_dealer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of dealer names so alike that they may be one dealer written in two ways."""
    name = F.lower(F.trim("DealerName")).alias("name")
    names = materialize(
        read_sales(spark, data_dir).select(name, "Dealer_ID").where("name <> ''").groupBy("name").agg(F.countDistinct("Dealer_ID").alias("dealers"))
    )
    side = lambda end: names.select(F.col("name").alias(f"name_{end}"), F.col("dealers").alias(f"dealers_{end}"))
    pairs = similar_pairs(names, "name", SIMILAR_PERCENT)
    return pairs.join(side("a"), "name_a").join(side("b"), "name_b").select("name_a", "name_b", "similarity", "dealers_a", "dealers_b")


SIMILAR_DEALER_NAMES_SQL = """WITH names AS (
  SELECT lower(trim(DealerName)) AS name, count(DISTINCT Dealer_ID) AS dealers FROM car_sales GROUP BY 1 HAVING name <> ''),
groups AS (
  SELECT name, dealers, unnest(CASE WHEN length(name) < 3 THEN [name]
    ELSE list_distinct(list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3))) END) AS part FROM names),
sizes AS (SELECT name, count(*) AS n FROM groups GROUP BY name),
common AS (SELECT a.name AS name_a, b.name AS name_b, any_value(a.dealers) AS dealers_a, any_value(b.dealers) AS dealers_b, count(*) AS c
           FROM groups a JOIN groups b ON a.part = b.part AND a.name < b.name GROUP BY 1, 2)
SELECT name_a, name_b, c / (x.n + y.n - c) AS similarity, dealers_a, dealers_b
FROM common JOIN sizes x ON x.name = name_a JOIN sizes y ON y.name = name_b WHERE 4 * c >= 3 * (x.n + y.n - c)"""


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """(month, dealers): a sketch of each month's distinct dealers, which other months' can be merged with."""
    dated = sales.where("Dealer_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL")
    month = (F.col("Year").cast("int") * 100 + F.col("Month")).alias("month")
    return dated.groupBy(month).agg(F.hll_sketch_agg("Dealer_ID", F.lit(SKETCH_BITS)).alias("dealers"))


def add_sketches(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """``stored`` sketches after further ``sales``, without the sales that they already cover."""
    return stored.unionByName(monthly_sketches(sales)).groupBy("month").agg(F.hll_union_agg("dealers").alias("dealers"))


def dealers_in_periods(sketches: DataFrame) -> DataFrame:
    """(first_month, last_month, dealers) for every period of months, from the sketches alone.

    The number of periods grows with the square of the months, not with the sales.
    """
    months = materialize(number_rows(sketches, ["month"], "place"))
    count = months.count()
    covered = months.select(F.col("month").alias("first_month"), F.explode(F.sequence("place", F.lit(count))).alias("place")).join(months, "place")
    so_far = F.expr("hll_union_agg(dealers) OVER (PARTITION BY first_month ORDER BY month)")
    return covered.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(so_far).cast("double").alias("dealers"))


def approx_dealers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct dealers of every period of months, answered from one stored sketch a month."""
    wh = Warehouse.scratch(spark, "dealer-sketches")
    wh.publish(monthly_sketches(read_sales(spark, data_dir)), "monthly_dealers")
    return dealers_in_periods(spark.table(wh.table("monthly_dealers")))


def dealer_features(sales: DataFrame) -> DataFrame:
    """Per dealer: months since its latest sale, number of sale lines, and revenue (not below 0)."""
    dated = sales.where("Dealer_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL")
    month = F.col("Year").cast("int") * 12 + F.col("Month")
    dealers = dated.groupBy("Dealer_ID").agg(
        F.max(month).alias("latest"), F.count(F.lit(1)).alias("frequency"), F.greatest(F.coalesce(F.sum("Revenue"), F.lit(0)), F.lit(0)).alias("monetary")
    )
    newest = F.lit(dated.agg(F.max(month)).first()[0])
    return dealers.select("Dealer_ID", (newest - F.col("latest")).cast("int").alias("recency"), "frequency", "monetary")


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment 1 has the dealers with the greatest revenue on average; segments come from k-means."""
    dealers = materialize(dealer_features(read_sales(spark, data_dir)))
    logged = dealers.select("*", F.log1p("frequency").alias("_f"), F.log1p("monetary").alias("_m"), F.col("recency").cast("double").alias("_r"))
    vectors = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(logged)
    distinct = dealers.select("recency", "frequency", "monetary").distinct().limit(SEGMENTS).count()
    if distinct < 2:
        return dealers.withColumn("segment", F.lit(1))
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    scaled = materialize(scaled.select(*dealers.columns, "features"))
    # the best of a few starts, each run until the centres rest
    models = [KMeans(k=distinct, seed=seed, maxIter=100, tol=1e-6).fit(scaled) for seed in range(3)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    found = materialize(best.transform(scaled).select(*dealers.columns, "prediction"))
    ranks = number_rows(found.groupBy("prediction").agg(F.avg("monetary").alias("mean")), [F.desc("mean"), F.asc("prediction")], "segment")
    return found.join(F.broadcast(ranks.select("prediction", F.col("segment").cast("int"))), "prediction").select(*dealers.columns, "segment")
