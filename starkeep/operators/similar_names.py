"""Pairs of names that share most of their character groups.

A name's groups are its runs of three characters; a shorter name is its own only
group. Two sets that are similar enough must share one of their rarest groups, so
names are joined on those alone (a prefix filter), after names of too different
size are ruled out. A sketch of 256 bits for each name bounds how many groups two
names can share, which rules out nearly all pairs that merely have a rare group in
common before they are moved anywhere. The rest are compared whole. No pair is
missed, and widespread groups such as common endings join nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.session import materialize

GROUP_CHARS = 3
#: Words of 64 bits in a name's sketch.
SKETCH_WORDS = 4


def character_groups(name: Column) -> Column:
    """The distinct runs of three characters in ``name``, or the name itself if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(name) - (GROUP_CHARS - 1))
    runs = F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(GROUP_CHARS))))
    return F.when(F.length(name) < GROUP_CHARS, F.array(name)).otherwise(runs)


def sketch_word(groups: Column, word: int) -> Column:
    """One word of a name's sketch, in which every group sets one bit."""

    def bit(group: Column) -> Column:
        place = F.pmod(F.xxhash64(group), F.lit(64 * SKETCH_WORDS)).cast("int")
        return F.when(F.floor(place / 64) == word, F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(groups, F.lit(0).cast("bigint"), lambda bits, group: bits.bitwiseOR(bit(group)))


def similar_pairs(names: DataFrame, column: str, percent: int) -> DataFrame:
    """(name_a, name_b, similarity) of all pairs that share at least ``percent`` of their groups.

    ``column`` of ``names`` must be unique and without NULLs. The similarity is the number of
    groups in both names divided by the number in either; name_a sorts first.
    """
    grouped = names.select(F.col(column).alias("name"), character_groups(F.col(column)).alias("groups"))
    postings = grouped.select("name", F.explode("groups").alias("group"))
    uses = postings.groupBy("group").agg(F.count(F.lit(1)).alias("uses"))
    ranked = materialize(
        postings.join(uses, "group").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("uses", "group"))).alias("ranked"))
        .select(F.monotonically_increasing_id().alias("id"), "name", F.col("ranked.group").alias("groups"), F.size("ranked").alias("size"))
    )
    sketched = ranked.select("id", "size", "groups", *[sketch_word(F.col("groups"), word).alias(f"bits_{word}") for word in range(SKETCH_WORDS)])
    tasks = 4 * names.sparkSession.sparkContext.defaultParallelism

    def rarest(end: str, needed: Column) -> DataFrame:
        """The first groups of each name, of which a pair with ``needed`` common groups shares one."""
        first = F.slice("groups", F.lit(1), F.col("size") - F.ceil(needed).cast("int") + 1)
        kept = [F.col(c).alias(f"{c}_{end}") for c in sketched.columns if c != "groups"]
        # few bytes can make many pairs, so the number of tasks does not follow the bytes
        return sketched.select(F.explode(first).alias("group"), *kept).repartition(tasks, "group")

    # the name with fewer groups needs more of them to be common: 2p / (1 + p) of its own instead of p
    fewer = rarest("a", F.col("size") * (2 * percent) / (100 + percent))
    more = rarest("b", F.col("size") * percent / 100)
    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("id_a") < F.col("id_b")))
    total = F.col("size_a") + F.col("size_b")
    # each bit that differs stands for at least one group that only one of the names has
    apart = sum((F.bit_count(F.col(f"bits_{word}_a").bitwiseXOR(F.col(f"bits_{word}_b"))) for word in range(SKETCH_WORDS)), F.lit(0))
    fitting = (F.col("size_a") * 100 >= F.col("size_b") * percent) & ((total - apart) * (100 + percent) >= total * (2 * percent))
    candidates = fewer.join(more, "group").where(ordered & fitting).select("id_a", "id_b").distinct()
    whole = lambda end: ranked.select(F.col("id").alias(f"id_{end}"), F.col("name").alias(f"name_{end}"), F.col("groups").alias(f"groups_{end}"))
    common = F.size(F.array_intersect("groups_a", "groups_b"))
    either = F.size("groups_a") + F.size("groups_b") - F.col("common")
    return (
        candidates.join(whole("a"), "id_a").join(whole("b"), "id_b")
        .withColumn("common", common)
        .withColumn("either", either)
        .where(F.col("common") * 100 >= F.col("either") * percent)
        .select(
            F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), (F.col("common") / F.col("either")).alias("similarity")
        )
    )
