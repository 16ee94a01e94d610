"""Benchmark decontamination: which words of a document also stand in a benchmark.

A benchmark item is cut into windows of consecutive words; a document word is
hit if it lies in an occurrence of any window. The join is a prefix-filtered
containment join: a window can only occur where all of its shingles (word
pairs) occur, so one shingle is enough to find candidates, and the rarest in
the documents is taken. Shingles that no document has rule their windows out.
A candidate must leave room for the whole window before and after the shingle,
and is then compared word by word.

Everything is built-in DataFrame functions. Documents are scanned twice: once
for the positions of benchmark shingles, once for the comparison. Null and
empty texts have no words and are never hit. Documents that share an
id, or have none, are each compared with their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import lower_ascii, stored

WINDOW_WORDS = 10
#: What stands between words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null.

    Splitting a text between its words takes about a fifth of the time that
    extracting every word by a pattern takes.
    """
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), SEPARATORS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows as ``words``, with the ``items`` that hold them.

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("all_words")).where(F.size("all_words") > 0)
    last = F.greatest(F.size("all_words") - window_words + 1, F.lit(1))
    return (
        items.select("item_id", "all_words", F.explode(F.sequence(F.lit(1), last)).alias("start"))
        .select("item_id", F.slice("all_words", F.col("start"), window_words).alias("words"))
        .groupBy("words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def shingles(rows: DataFrame, words: str, width: int, *keep: str) -> DataFrame:
    """One row per shingle of ``width`` (1 or 2) words: its hash, its position from 1, and ``keep``.

    Shingles are hashed within the array, so that exploded rows do not carry the
    text's words along.
    """
    if width == 1:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
    else:  # the last word has no successor and gives null
        following = F.slice(words, F.lit(2), F.size(words))
        hashes = F.zip_with(words, following, lambda word, after: F.when(after.isNotNull(), F.xxhash64(word, after)))
    exploded = rows.select(*keep, F.posexplode(hashes).alias("at", "shingle"))
    return exploded.where("shingle IS NOT NULL").select(*keep, (F.col("at") + 1).alias("pos"), "shingle")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: the whole row as struct ``document``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the (start, end) word ranges, from 1 and end included, of all
    window occurrences; ``items`` the ids, as text, of items whose windows occur.
    """
    windows = stored(benchmark_windows(benchmark, window_words), "benchmark-windows").withColumn("window", F.xxhash64("words"))
    tokenised = documents.select(F.struct("*").alias("document"), "doc_id", words_of(F.col("text")).alias("words"))
    candidates = None
    # pairs of words, and single words for items of one word
    for width, group in ((2, windows.where(F.size("words") > 1)), (1, windows.where(F.size("words") == 1))):
        in_windows = shingles(group, "words", width, "window")
        positions = stored(
            shingles(tokenised.withColumn("n_words", F.size("words")), "words", width, "doc_id", "n_words").join(
                in_windows.select("shingle").distinct(), "shingle"
            ),
            "benchmark-shingle-positions",
        )
        rarity = positions.groupBy("shingle").agg(F.count("*").alias("uses"))
        rarest = (
            in_windows.join(rarity, "shingle", "left")
            .groupBy("window")
            .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "pos")).alias("least"))
            .where("least.uses > 0")
            .select("window", "least.shingle", F.col("least.pos").alias("offset"))
            .join(group, "window")
        )
        start = F.col("pos") - F.col("offset") + 1
        found = (
            positions.join(rarest, "shingle")
            .where((start >= 1) & (start + F.size("words") - 1 <= F.col("n_words")))
            .select("doc_id", F.struct(start.alias("start"), "words", "items").alias("candidate"))
        )
        candidates = found if candidates is None else candidates.union(found)
    by_document = candidates.groupBy(F.col("doc_id").alias("candidate_id")).agg(F.collect_list("candidate").alias("candidates"))
    matched = F.filter(
        "candidates", lambda c: F.slice("words", c["start"], F.size(c["words"])) == c["words"]
    )
    return (
        tokenised.join(by_document, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
        .select("document", F.size("words").alias("n_words"), F.when(F.col("candidates").isNotNull(), matched).alias("matched"))
        .select(
            "document",
            "n_words",
            F.coalesce(
                F.array_sort(
                    F.transform(
                        "matched",
                        lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["words"]) - 1).alias("end")),
                    )
                ),
                F.array().cast("array<struct<start:int,end:int>>"),
            ).alias("hits"),
            F.coalesce(
                F.array_sort(F.array_distinct(F.flatten(F.transform("matched", lambda c: c["items"])))),
                F.array().cast("array<string>"),
            ).alias("items"),
        )
    )


def covered_words(hits: Column) -> Column:
    """How many words the ranges cover together; ``hits`` must be sorted."""
    return F.aggregate(
        hits,
        F.struct(F.lit(0).alias("covered"), F.lit(0).alias("last")),
        lambda done, hit: F.struct(
            (done["covered"] + F.greatest(hit["end"] - F.greatest(done["last"], hit["start"] - 1), F.lit(0))).alias("covered"),
            F.greatest(done["last"], hit["end"]).alias("last"),
        ),
        lambda done: done["covered"],
    )
