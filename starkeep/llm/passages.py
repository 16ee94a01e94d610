"""Passages that repeat across documents, by factoring each text against earlier ones.

Every text is factored relative to the documents with smaller ids: a factor is
a stretch of words copied from one place of one such document, and ends where
the copy does. Factors of at least ``window_words`` words are duplicate spans.
Where one factor ends and another begins, the windows of words that lie across
the boundary are looked up too, so spans cover every window that a smaller
document has, wherever it starts.

How it is spread out: the reference is indexed in blocks. Every window of words
has an anchor, the least hash of the four-word runs inside it, and anchors are
dealt to blocks by their hash. Equal windows have equal anchors and so meet in
one block, and neighbouring windows mostly share an anchor, so their document
and place are sent once with 72 bits of hash for each window: a block holds some
ten million windows, so that even among a million blocks no two different
windows are expected to be taken for equal. A first pass finds the
anchors that hold a notable share of all windows; their windows are dealt one by
one, so that no block grows with a common phrase. What is repeated within one
batch of documents is factored there; a passage that a third of all documents
hold reaches its block once per batch. Factors that the blocks cut are joined
per document.

Null and short texts have no windows and lose nothing. Rows without an id are
neither reference nor shortened. Ids must be unique; exact repetitions of a row
are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.word_hashes import hash_runs, hash_words, mix

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
#: Words of a document batch that are looked at together.
BATCH_WORDS = 1_000_000
#: An anchor is common if it holds one of so many windows; there are at most so many common anchors.
COMMON_SHARE = 4_000

FACTOR_FIELDS = (("docs", np.int64), ("starts", np.int32), ("lengths", np.int32), ("source_docs", np.int64), ("source_starts", np.int32))
INDEX_SCHEMA = pa.schema([("block", pa.int32()), *((name, pa.binary()) for name, _ in FACTOR_FIELDS), ("prints", pa.binary()), ("checks", pa.binary())])
INDEX_TYPE = "block int, docs binary, starts binary, lengths binary, source_docs binary, source_starts binary, prints binary, checks binary"
FACTOR_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())])
FACTOR_TYPE = "doc_id bigint, start int, length int, source_doc bigint, source_start int"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())])
SPAN_TYPE = "struct<start:int,end:int,source_doc:bigint,source_start:int>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    count, done = len(values) - width + 1, 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values[:count]


def first_places(prints: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, a print and a check, the number of the equal one with the smallest document."""
    order = np.lexsort((docs, checks, prints))
    prints, checks = prints[order], checks[order]
    opens = np.r_[True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]
    first = np.empty(len(order), np.int64)
    first[order] = order[opens][np.cumsum(opens) - 1]
    return first


def runs_of(*changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run in which no neighbours differ."""
    opens = np.flatnonzero(np.r_[True, np.logical_or.reduce(changes)])
    return opens, np.diff(np.r_[opens, len(changes[0]) + 1])


def factors_of(docs: np.ndarray, places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """``FACTOR_FIELDS`` of the windows that a smaller document has: each factor goes on while its source does."""
    copied = np.flatnonzero(docs > docs[first])
    source = first[copied]
    d, p, source_docs, source_places = docs[copied], places[copied], docs[source], places[source]
    if not len(copied):
        return d, p, p, source_docs, source_places
    opens, sizes = runs_of(
        d[1:] != d[:-1], p[1:] != p[:-1] + 1, source_docs[1:] != source_docs[:-1], source_places[1:] != source_places[:-1] + 1
    )
    return d[opens], p[opens], sizes.astype(np.int32), source_docs[opens], source_places[opens]


def windows_of(ids: np.ndarray, words: list[np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Word hashes of some documents joined, and of each window its number there, document, place and anchor."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.concatenate(words)
    place = (np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    room = np.repeat(lengths, lengths) - place >= width
    at = np.flatnonzero(room[: max(len(hashes) - width + 1, 0)])
    anchor_words = min(ANCHOR_WORDS, width)
    anchors = sliding_min(hash_runs(hashes, anchor_words), width - anchor_words + 1)[at] if len(at) else np.empty(0, np.uint64)
    return hashes, at, np.repeat(ids, lengths)[at], place[at], anchors


def index_batch(ids: np.ndarray, words: list[np.ndarray], width: int, blocks: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of some documents, and rows without prints for the factors among them."""
    hashes, at, doc, place, anchors = windows_of(ids, words, width)
    if not len(at):
        return
    prints = hash_runs(hashes, width)[at]
    checks = hash_runs(mix(hashes), width)[at].astype(np.uint8)
    first = first_places(prints, checks, doc)

    columns = []
    factors = factors_of(doc, place, first)
    if len(factors[0]):
        columns.append((int(factors[0][0] % blocks), *(column.tobytes() for column in factors), None, None))
    new = doc == doc[first]
    d, p, a, prints, checks = (x[new] for x in (doc, place, anchors, prints, checks))
    # the windows of a common anchor are dealt by their own hashes
    a = np.where(np.isin(a, common), prints, a) if len(common) else a
    opens, sizes = runs_of(d[1:] != d[:-1], p[1:] != p[:-1] + 1, a[1:] != a[:-1])
    block = (mix(a[opens]) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    opens, sizes, block = opens[order], sizes[order], block[order]
    window_ends = np.cumsum(sizes)
    by_block = np.repeat(opens - window_ends + sizes, sizes) + np.arange(len(d))
    prints, checks = prints[by_block], checks[by_block]
    cuts, counts = runs_of(block[1:] != block[:-1])
    d, p, sizes = d[opens], p[opens], sizes.astype(np.int32)
    for cut, count in zip(cuts.tolist(), counts.tolist()):
        part = slice(cut, cut + count)
        windows = slice(window_ends[cut] - sizes[cut], window_ends[cut + count - 1])
        places = (x[part].tobytes() for x in (d, p, sizes))
        columns.append((int(block[cut]), *places, None, None, prints[windows].tobytes(), checks[windows].tobytes()))
    yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*columns), INDEX_SCHEMA)], schema=INDEX_SCHEMA)


def factor_block(index: pa.Table) -> pa.Table:
    """Factors of the texts in one block relative to its smaller documents."""
    joined = lambda rows, name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    settled = index.filter(index["prints"].is_null())
    index = index.filter(index["prints"].is_valid())
    found = [tuple(joined(settled, name, kind) for name, kind in FACTOR_FIELDS)]
    if index.num_rows:
        sizes = joined(index, "lengths", np.int32)
        doc = np.repeat(joined(index, "docs", np.int64), sizes)
        within = (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        place = np.repeat(joined(index, "starts", np.int32), sizes) + within
        found.append(factors_of(doc, place, first_places(joined(index, "prints", np.uint64), joined(index, "checks", np.uint8), doc)))
    return pa.table([np.concatenate(column) for column in zip(*found)], schema=FACTOR_SCHEMA)


def hashed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and word hashes of the documents, by id, about ``BATCH_WORDS`` words at a time."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        texts = batch.column("text")
        chosen: list[np.ndarray] = []
        size = first = 0
        order = np.argsort(ids, kind="stable")
        for i, row in enumerate(order.tolist()):
            chosen.append(hash_words(texts[row].as_py().encode()))
            size += len(chosen[-1])
            if size >= BATCH_WORDS or i + 1 == len(order):
                yield ids[order[first : i + 1]], chosen
                chosen, size, first = [], 0, i + 1


def common_anchors(texts: DataFrame, window_words: int) -> np.ndarray:
    """Anchors that hold at least one of ``COMMON_SHARE`` windows, counted in the batches where they do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in hashed_texts(batches):
            anchors = windows_of(ids, words, window_words)[-1]
            values, uses = np.unique(anchors, return_counts=True)
            often = uses * COMMON_SHARE >= len(anchors)
            # the row without an anchor counts all windows
            columns = [pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()), pa.array([len(anchors), *uses[often].tolist()], pa.int64())]
            yield pa.record_batch(columns, ["anchor", "uses"])

    counts = texts.mapInArrow(count, "anchor bigint, uses bigint").groupBy("anchor").agg(F.sum("uses").alias("uses"))
    most = counts.orderBy(F.desc("uses"), F.asc_nulls_first("anchor")).limit(COMMON_SHARE + 1).collect()
    return np.array([row.anchor for row in most if row.anchor is not None and row.uses * COMMON_SHARE >= most[0].uses], np.int64).view(np.uint64)


def factor_documents(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Factors copied from smaller documents: ``length`` windows from word ``start`` on, and where they come from."""
    # a block gets about as many windows as one input partition has
    blocks = 2 * documents.rdd.getNumPartitions()
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    common = common_anchors(texts, window_words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in hashed_texts(batches):
            yield from index_batch(ids, words, window_words, blocks, common)

    return texts.mapInArrow(index, INDEX_TYPE).groupBy("block").applyInArrow(factor_block, FACTOR_TYPE)


def joined_factors(spans: pa.Array) -> pa.Array:
    """Join the factors of each document that go on from one source place to the next."""
    ends = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum()
    row = np.repeat(np.arange(len(spans)), np.diff(np.r_[0, ends]))
    start, end, source_doc, source_start = (column.to_numpy(zero_copy_only=False) for column in spans.flatten().flatten())
    shift = source_start.astype(np.int64) - start
    order = np.lexsort((start, shift, source_doc, row))
    row, start, end, source_doc, source_start, shift = (x[order] for x in (row, start, end, source_doc, source_start, shift))
    counts = np.zeros(len(spans), np.int64)
    if len(row):
        opens, _ = runs_of(row[1:] != row[:-1], source_doc[1:] != source_doc[:-1], shift[1:] != shift[:-1], start[1:] > end[:-1])
        counts = np.bincount(row[opens], minlength=len(spans))
        end = np.maximum.reduceat(end, opens)
        start, source_doc, source_start = start[opens], source_doc[opens], source_start[opens]
    values = pa.StructArray.from_arrays([pa.array(x, field.type) for x, field in zip((start, end, source_doc, source_start), SPAN)], fields=list(SPAN))
    offsets = pa.array(np.r_[0, counts.cumsum()], pa.int32(), mask=np.r_[counts == 0, False])
    return pa.ListArray.from_arrays(offsets, values)


def duplicate_spans(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``spans``: the stretches of at least ``window_words`` words copied from smaller documents.

    Each has ``start`` and ``end`` (words, end exclusive) and the place it
    copies, ``source_start`` in ``source_doc``. Spans may touch or overlap; null
    where a document repeats nothing.
    """
    factors = factor_documents(documents, window_words)
    end = F.col("start") + F.col("length") + (window_words - 1)
    spans = factors.groupBy(F.col("doc_id").alias("repeating")).agg(
        F.collect_list(F.struct("start", end.alias("end"), "source_doc", "source_start")).alias("factors")
    )
    found = documents.drop("spans").join(spans, F.col("doc_id") == F.col("repeating"), "left")
    join_factors = F.arrow_udf(joined_factors, f"array<{SPAN_TYPE}>")
    return found.withColumn("spans", join_factors("factors")).drop("repeating", "factors")


def without_spans(text: Column, spans: Column) -> Column:
    """A struct of ``n_words``, ``n_removed`` and ``kept``, the words outside ``spans`` joined by one space."""
    fields = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if found.is_valid:
                ranges = found.values
                bounds = np.zeros(total + 1, np.int64)
                np.add.at(bounds, ranges.field("start").to_numpy(), 1)
                np.add.at(bounds, ranges.field("end").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(bounds)[:-1] == 0).tolist()]
            out.append({"n_words": total, "n_removed": total - len(words), "kept": b" ".join(words).decode()})
        return pa.array(out, pa.struct(fields))

    return remove(text, spans)
