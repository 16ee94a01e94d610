"""How the sources of a language differ in their words.

Every (language, source) group gives each kept term a smoothed share of its
words, in billionths. Two groups are compared by the summed difference of their
shares over all kept terms, and a group's own terms are those with a greater
share than in the whole language. All arithmetic is on whole numbers.

The terms of a language are dealt to blocks, so that a block never holds more
than a bounded number of counts. In a block every group's counts are the leaves of a
segment tree. The trees are hash-consed: subtrees with the same counts are one
node, whatever group or place they come from, and subtrees without any count
are not stored at all. Two trees are compared from their roots down, and a pair
of nodes that turns up in several places is followed and priced once.

Null texts, languages and sources count as empty strings. A group without terms
takes part like any other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.common import stored

LEAST_DOCUMENTS = 30
TERMS_PER_SOURCE = 50
SMOOTHING = 5
#: Shares are in billionths, found in three steps so that no product leaves 64 bits.
SHARE_STEPS, STEP = 3, 1000
#: Counts that a block of terms holds on average.
COUNTS_PER_BLOCK = 100_000
#: Distinct (group, term) counts that a task gathers before it passes them on.
COUNTED_TERMS = 500_000
#: Runs of ASCII letters and of everything beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")

COUNT_TYPE = "lang string, source string, term binary, documents bigint, uses bigint"
FOUND_TYPE = "lang string, source string, part string, item string, value bigint"
FOUND_SCHEMA = pa.schema([*((name, pa.string()) for name in ("lang", "source", "part", "item")), ("value", pa.int64())])


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, documents, uses) of every term; each task counts before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        holders: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                terms, size = list(counts), len(counts)
                found = map(holders[lang, source].__getitem__, terms)
                columns = [pa.array([lang] * size), pa.array([source] * size), pa.array(terms, pa.binary())]
                yield pa.record_batch([*columns, pa.array(found, pa.int64()), pa.array(counts.values(), pa.int64())], names)
            uses.clear()
            holders.clear()

        names = ["lang", "source", "term", "documents", "uses"]
        gathered = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = TERM.findall(text.encode().lower())
                if terms:
                    counts = uses[lang, source]
                    gathered -= len(counts)
                    counts.update(terms)
                    gathered += len(counts)
                    holders[lang, source].update(set(terms))
                if gathered > COUNTED_TERMS:
                    yield from rows()
                    gathered = 0
        yield from rows()

    counted = documents.select("lang", "source", "text").mapInArrow(count, COUNT_TYPE)
    return counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 plus the smoothed share of each count in billionths, rounded down."""
    whole = total + SMOOTHING * terms
    rest = counts + SMOOTHING
    out = np.zeros_like(rest)
    for _ in range(SHARE_STEPS):
        more, rest = np.divmod(rest * STEP, whole)
        out = out * STEP + more
    return out + 1


@dataclass
class Forest:
    """Segment trees over the same leaves, one root a group.

    Node 0 of every level is the subtree without counts. ``counts[node]`` is a
    leaf's count; ``children[level][node]`` are the two nodes one level down.
    """

    counts: np.ndarray
    children: list[np.ndarray]
    roots: np.ndarray


def plant(groups: int, group: np.ndarray, leaf: np.ndarray, count: np.ndarray) -> Forest:
    """Build the trees from the leaves that have counts; equal subtrees become one node."""
    found, node = np.unique(count, return_inverse=True)
    counts, node, place = np.r_[0, found], node + 1, leaf
    children = []
    while place.any():
        parent = np.unique(group * (place.max() // 2 + 1) + place // 2, return_inverse=True)[1]
        pair = np.zeros((parent.max() + 1, 2), np.int64)
        pair[parent, place % 2] = node
        upper_group, upper_place = np.empty(len(pair), np.int64), np.empty(len(pair), np.int64)
        upper_group[parent], upper_place[parent] = group, place // 2
        size = node.max() + 1
        codes, node = np.unique(pair[:, 0] * size + pair[:, 1], return_inverse=True)
        children.append(np.r_[np.zeros((1, 2), np.int64), np.c_[codes // size, codes % size]])
        node, group, place = node + 1, upper_group, upper_place
    roots = np.zeros(groups, np.int64)
    roots[group] = node
    return Forest(counts, children, roots)


def distances(forest: Forest, leaves: int, group: int, others: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Summed differences of the shares of ``group`` and of each of the ``others`` over all leaves."""
    own, their = shares(forest.counts, totals[group], terms), totals[others]
    empty = np.abs(own[0] - shares(np.zeros(len(others), np.int64), their, terms))
    out = np.zeros(len(others), np.int64)
    # node pairs still to follow: whose tree, both nodes, and how many places they stand for
    whose = np.arange(len(others))
    left, right = np.full(len(others), forest.roots[group]), forest.roots[others]
    places = np.ones(len(others), np.int64)
    for level in range(len(forest.children), -1, -1):
        blank = (left == 0) & (right == 0)
        np.add.at(out, whose[blank], places[blank] * empty[whose[blank]] << level)
        whose, left, right, places = (x[~blank] for x in (whose, left, right, places))
        if not level:
            break
        below = forest.children[level - 1]
        size = max(below.max(), 1) + 1
        codes = ((whose * size)[:, None] + below[left]) * size + below[right]
        codes, same = np.unique(codes.ravel(), return_inverse=True)
        places = np.bincount(same, np.repeat(places, 2), len(codes)).astype(np.int64)
        whose, left, right = codes // size // size, codes // size % size, codes % size
    np.add.at(out, whose, places * np.abs(own[left] - shares(forest.counts[right], their[whose], terms)))
    # leaves beyond the last term have no counts in any tree
    return out - ((1 << len(forest.children)) - leaves) * empty


def compare_block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Differences between all groups of a language over one block of terms, and each group's own terms there."""
    is_group = rows["term"].is_null()
    groups, counts = rows.filter(is_group), rows.filter(pc.invert(is_group))
    lang, kept, lang_total = (groups[name][0].as_py() for name in ("lang", "kept_terms", "lang_total"))
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()

    def found(source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        same = lambda text: pa.array([text] * len(value), pa.string())
        return pa.record_batch([same(lang), source, same(part), item, pa.array(value, pa.int64())], schema=FOUND_SCHEMA)

    group = pc.index_in(counts["source"].combine_chunks(), sources).to_numpy().astype(np.int64)
    # frequent terms first, so that the rare ones, whose counts are alike, are neighbours
    names, term = np.unique(np.array(counts["term"].to_pylist(), object), return_inverse=True)
    overall = np.zeros(len(names), np.int64)
    uses, overall[term] = counts["uses"].to_numpy(), counts["term_total"].to_numpy()
    leaf = np.argsort(np.lexsort((np.arange(len(names)), -overall)))[term]

    forest = plant(len(sources), group, leaf, uses) if len(uses) else Forest(np.zeros(1, np.int64), [], np.zeros(len(sources), np.int64))
    everyone = np.arange(len(sources))
    for one in range(len(sources) - 1):
        others = everyone[one + 1 :]
        value = distances(forest, len(names), one, others, totals, kept) if kept else np.zeros(len(others), np.int64)
        this, that = sources.take(pa.array(np.full(len(others), one))), sources.take(pa.array(others))
        yield found(this, "pair", that, value)
        yield found(that, "pair", this, value)
    if len(uses):
        gain = shares(uses, totals[group], kept) - shares(overall, lang_total, kept)[term]
        order = np.lexsort((term, -gain, group))
        order = order[gain[order] > 0]
        opens = np.searchsorted(group[order], group[order])  # where each row's group starts
        best = order[np.arange(len(order)) - opens < TERMS_PER_SOURCE]
        items = pa.array([name.decode() for name in names[term[best]]], pa.string())
        yield found(sources.take(pa.array(group[best])), "term", items, gain[best])


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources within each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, by falling value, then ``item``). Part ``pair`` has every other
    source of the language and the summed difference of shares in billionths;
    part ``term`` the terms that stand out most in the source, and by how much.
    A language keeps the terms of at least ``least_documents`` of its documents.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    documents = documents.select(*map(text_of, ("lang", "source", "text")))
    counts = stored(term_counts(documents), "term-counts")
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("term_total"), F.count("*").alias("holders"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    kept = stored(kept, "kept-terms")
    kept_counts = stored(counts.drop("documents").join(kept.drop("holders"), ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(
        F.count("*").alias("kept_terms"),
        F.sum("term_total").alias("lang_total"),
        F.ceil(F.sum("holders") / COUNTS_PER_BLOCK).cast("int").alias("blocks"),
    )
    totals = kept_counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    none = lambda name, otherwise=0: F.coalesce(name, F.lit(otherwise)).alias(name)
    groups = (
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", none("total"), none("kept_terms"), none("lang_total"), none("blocks", 1))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .drop("blocks")
    )
    block: Column = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    rows = kept_counts.join(langs.select("lang", "blocks"), "lang").withColumn("block", block).drop("blocks")
    together = groups.unionByName(rows, allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compare_block(pa.Table.from_batches(batches))

    found = stored(together.groupBy("lang", "block").applyInArrow(compare, FOUND_TYPE), "block-differences")
    key = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'")
    return pairs.withColumn("rank", F.row_number().over(key)).unionByName(
        terms.withColumn("rank", F.row_number().over(key)).where(F.col("rank") <= TERMS_PER_SOURCE)
    )
