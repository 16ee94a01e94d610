"""Near-duplicate groups: documents whose sets of word shingles overlap.

Each text becomes a set of hashed shingles and a MinHash signature; two sets
with Jaccard similarity s agree in a coordinate with probability s. Documents
are posted under every coordinate-value pair, and pairs that agree in enough
coordinates are confirmed on their full sets. What keeps the posting lists
short:

* Equal sets are one class from the start, however many copies there are.
* Prefixes: of the pairs a class shares with others, two similar classes must
  have one in common among all but the last ``threshold - 1``. Each class
  therefore posts only under its rarest pairs, and the long lists of
  widespread passages are skipped.
* Links, not all pairs: a list first compares its members with its first one.
  Only lists whose members are still in different groups are looked at again:
  short ones pair by pair, long ones in blocks. A block counts the common
  shingles of all its members at once by a matrix product, and returns one link
  for each member of a group, never the pairs.

A null or wordless text has an empty set and is a group by itself; a text
shorter than a shingle is one shingle. Rows that repeat an id with other text
are grouped by their own text. At the default threshold a pair of similarity
0.8 is missed about once in 30,000 times, one above 0.85 practically never; a
group is only split if all links between its parts are missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored
from starkeep.llm.components import connected_components
from starkeep.llm.word_hashes import hash_runs, hash_words, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
COORDINATES = 64
#: Members of a list that are compared pair by pair; longer lists go to blocks of about so many classes.
SHORT_LIST, BLOCK_CLASSES = 20, 1500
#: Coordinates by which classes of long lists meet: a pair of similarity 0.8 differs in all of them once in 400,000 times.
BLOCK_COORDINATES = 8
#: Shingles of a block that are counted together.
SHINGLES_AT_ONCE = 4096

_FACTORS = np.random.default_rng(64).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_threshold(percent: int) -> int:
    """Coordinates in which a similar pair agrees, less 4.1 standard deviations."""
    share = percent / 100
    return max(1, math.floor(COORDINATES * share - 4.1 * math.sqrt(COORDINATES * share * (1 - share))))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z lower-cased."""
    words = hash_words((text or "").encode().lower())
    return np.unique(hash_runs(words, min(width, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's permutation, with the coordinate's number in the lowest bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(0), out=least)
    return (mix(least) & ~np.uint64(COORDINATES - 1)) | np.arange(COORDINATES, dtype=np.uint64)


def signed_sets(documents: DataFrame, width: int) -> DataFrame:
    """Per document: its id, the size and digest of its set, and its signature."""
    kind = "struct<n_shingles:int,digest:binary,keys:array<bigint>>"

    @F.arrow_udf(kind)
    def sign(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(text, width) for text in texts.to_pylist()]
        keys = np.concatenate([np.empty(0, np.int64), *(signature(s).view(np.int64) for s in sets)])
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int32()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
            ],
            ["n_shingles", "digest", "keys"],
        )

    return documents.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Linked are documents with ``100 * intersection >= percent * union``; a group
    holds everything that links reach.
    """
    signed = stored(signed_sets(documents, shingle_words), "signatures")
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class"))
    keyed = signed.join(classes, [signed.digest == classes.digest, signed.doc_id == F.col("class")]).select("class", "keys").dropDuplicates(["class"])
    threshold = match_threshold(percent)
    keyed = with_possible_partners(stored(keyed, "class-signatures"), threshold)
    lists = stored(posting_lists(keyed, threshold), "posting-lists")
    sets = stored(shingle_sets(documents, lists.select("class").distinct(), shingle_words), "shingle-sets")

    groups = None
    for compare in (with_heads, between_groups):
        members = lists.withColumn("group", F.col("class"))
        if groups is not None:
            members = lists.join(groups, F.col("class") == F.col("node"), "left").select("key", "class", F.coalesce("component", "class").alias("group"))
        found = stored(compare(members, keyed, sets, threshold, percent), "links")
        if not found.isEmpty():
            # earlier groups stand for all links that made them
            links = found if groups is None else found.union(groups)
            groups = stored(connected_components(links), "groups")
    linked = classes if groups is None else classes.join(groups, F.col("class") == F.col("node"), "left")
    component = F.col("class") if groups is None else F.coalesce("component", "class")
    return signed.select("doc_id", "n_shingles", "digest").join(
        linked.select("digest", component.alias("component")), "digest", "left"
    ).select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def with_possible_partners(keyed: DataFrame, threshold: int) -> DataFrame:
    """Keep classes that share a value with another in one of the first coordinates.

    Agreeing in ``threshold`` coordinates leaves no room to differ in all of the
    first ``COORDINATES - threshold + 1``.
    """
    first = keyed.select("class", F.explode(F.slice("keys", 1, COORDINATES - threshold + 1)).alias("key"))
    shared = first.groupBy("key").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    partners = first.join(shared.select("key"), "key", "left_semi").select("class").distinct()
    return stored(keyed.join(partners, "class", "left_semi"), "possible-partners")


def posting_lists(keyed: DataFrame, threshold: int) -> DataFrame:
    """(key, class) rows: each class under the rarest of the keys that it shares."""
    postings = keyed.select("class", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    return (
        postings.join(shared, "key")
        .groupBy("class")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("ranked"))
        .where(F.size("ranked") >= threshold)
        .select("class", F.explode(F.slice("ranked", F.lit(1), F.size("ranked") - threshold + 1)).alias("posted"))
        .select("posted.key", "class")
    )


def shingle_sets(documents: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The full sets of the documents that stand for ``classes``, as (class, shingles)."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, width).tobytes() for text in texts.to_pylist()], pa.binary())

    chosen = documents.select(F.col("doc_id").alias("class"), "text").join(classes, "class", "left_semi")
    return chosen.select("class", pack("text").alias("shingles")).dropDuplicates(["class"])


def with_heads(members: DataFrame, keyed: DataFrame, sets: DataFrame, threshold: int, percent: int) -> DataFrame:
    """Links of each list's first class with its other members."""
    heads = members.groupBy("key").agg(F.min("class").alias("a"))
    pairs = members.join(heads, "key").where("class <> a").select("a", F.col("class").alias("b")).distinct()
    return confirmed(pairs, keyed, sets, threshold, percent)


def between_groups(members: DataFrame, keyed: DataFrame, sets: DataFrame, threshold: int, percent: int) -> DataFrame:
    """Links between members of a list that are in different groups."""
    mixed = stored(mixed_lists(members), "mixed-lists")
    short = members.join(mixed.where(F.col("members") <= SHORT_LIST).select("key"), "key", "left_semi")
    other = short.select("key", F.col("class").alias("b"), F.col("group").alias("other"))
    pairs = short.join(other, "key").where("class < b AND group <> other").select(F.col("class").alias("a"), "b").distinct()
    long = members.join(mixed.where(F.col("members") > SHORT_LIST).select("key"), "key", "left_semi")
    return confirmed(pairs, keyed, sets, threshold, percent).union(block_links(long.select("class", "group").distinct(), keyed, sets, percent))


def mixed_lists(members: DataFrame) -> DataFrame:
    """(key, members) of the lists whose members are in more than one group."""
    groups = (F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("members"))
    return members.groupBy("key").agg(*groups).where("least <> most").select("key", "members")


def block_links(classes: DataFrame, keyed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among ``classes`` (class, group) that agree in one of the first coordinates.

    A list of more than ``BLOCK_CLASSES`` is divided, and every two parts meet once.
    """
    posted = classes.join(keyed, "class").select("class", "group", F.explode(F.slice("keys", 1, BLOCK_COORDINATES)).alias("key"))
    parts = F.ceil(F.col("members") / BLOCK_CLASSES).cast("int")
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("own", other).alias("one"), F.greatest("own", other).alias("two")))
    routed = (
        posted.join(mixed_lists(posted), "key").withColumn("parts", parts).withColumn("own", own)
        .select("key", "class", F.explode(meetings).alias("at"))
        .join(sets, "class")
    )

    def link(rows: pa.Table) -> pa.Table:
        return links_within(rows["class"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]], percent)

    return routed.select("key", "at.one", "at.two", "class", "shingles").groupBy("key", "one", "two").applyInArrow(link, "a bigint, b bigint").distinct()


def links_within(classes: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.Table:
    """Of the groups that links form among ``sets``, each member with the group's first one."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(uses > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(shingle, [first, first + SHINGLES_AT_ONCE]))
        holds = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        holds[owner[part], shingle[part] - first] = 1
        common += holds @ holds.T
    new = np.ones(len(sets), bool)
    found: list[tuple[int, int]] = []
    for start in range(len(sets)):
        waiting = [start] if new[start] else []
        new[start] = False
        while waiting:
            one = waiting.pop()
            both = common[one].astype(np.int64)
            linked = np.flatnonzero(new & (100 * both >= percent * (sizes + sizes[one] - both)))
            new[linked] = False
            waiting += linked.tolist()
            found += [(start, other) for other in linked.tolist()]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": classes[a], "b": classes[b]})


def confirmed(pairs: DataFrame, keyed: DataFrame, sets: DataFrame, threshold: int, percent: int) -> DataFrame:
    """The pairs that agree in ``threshold`` coordinates and whose full sets are similar."""
    side = lambda table, column, name: table.select(F.col("class").alias(name), F.col(column).alias(f"{column}_{name}"))
    agreeing = (
        pairs.join(side(keyed, "keys", "a"), "a")
        .join(side(keyed, "keys", "b"), "b")
        .where(F.size(F.array_intersect("keys_a", "keys_b")) >= threshold)
        .select("a", "b")
    )

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    return (
        agreeing.join(side(sets, "shingles", "a"), "a")
        .join(side(sets, "shingles", "b"), "b")
        .where(similar("shingles_a", "shingles_b"))
        .select("a", "b")
    )
