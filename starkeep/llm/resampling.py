"""Importance resampling: draw documents that resemble a target collection.

Features are runs of consecutive words, hashed into a fixed number of buckets
by their CRC-32. How much likelier a bucket is among the targets than among the
documents is its gain, and a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement in proportion to the weights; the noise comes from a
hash of the id, so a draw can be repeated.

Each task sums its feature counts before they are shuffled, and only one number
a bucket reaches the driver. Scores are ranked by range partitioning, never in
one task.

Null and empty texts have no features and weight 0. Rows without an id get no
score and are not drawn; repeated rows are drawn one by one. Without targets
all buckets are about equally likely there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored
from starkeep.llm.span_crc import crc_of_spans
from starkeep.operators.ordered import number_rows

BUCKETS = 10_000
#: Texts are looked at together up to this many bytes; a longer text is looked at by itself.
BYTES_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Digits, lower-case letters and everything beyond ASCII belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("0") : ord("9") + 1] = _IN_WORD[ord("a") : ord("z") + 1] = _IN_WORD[128:] = True


def word_spans(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never reaches over one of ``offsets``, where texts begin."""
    inside = _IN_WORD[codes]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(codes))]
    opens[borders] |= inside[borders]
    closes[borders - 1] |= inside[borders - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def joined_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with a single space after each, and their new starts and ends."""
    sizes = ends - starts + 1
    new_starts = np.cumsum(sizes) - sizes
    out = np.full(int(sizes.sum()), ord(" "), np.uint8)
    inside = np.ones(len(out), bool)
    inside[new_starts + sizes - 1] = False
    covered = np.zeros(len(codes) + 1, np.int8)
    np.add.at(covered, starts, 1)
    np.add.at(covered, ends, -1)
    out[inside] = codes[np.cumsum(covered[:-1], dtype=np.int8) > 0]
    return out, new_starts, new_starts + sizes - 1


def buckets_of(texts: pa.Array, max_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of texts: the first text's number, the words of each, and (text, bucket) of all features by length."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    codes = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        part, begins = _LOWER[codes[offsets[first] : offsets[last]]], offsets[first:last] - offsets[first]
        starts, ends = word_spans(part, begins)
        text = np.searchsorted(begins, starts, "right") - 1
        if max_words > 1:
            part, starts, ends = joined_words(part, starts, ends)
        features = []
        for length in range(1, max_words + 1):
            initial, final = slice(max(0, len(text) - length + 1)), slice(length - 1, None)
            whole = text[initial] == text[final]
            begin, end = starts[initial][whole], ends[final][whole]
            features.append((text[final][whole], crc_of_spans(part, begin, end) % np.uint32(buckets)))
        yield first, np.bincount(text, minlength=last - first), features
        first = last


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, features in buckets_of(batch.column(0), max_words, buckets):
                for _, found in features:
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "uses"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, uses bigint").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket at most
        out[row.bucket] = row.uses
    return out


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is among the targets, rounded down."""
    s, t, buckets = int(documents.sum()), int(targets.sum()), len(documents)
    pairs = zip(documents.tolist(), targets.tolist())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in pairs], np.int64)


def text_weights(text: Column, gains: np.ndarray, max_words: int = 1) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of the text's features, rounded down."""

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, counts, sums = (np.zeros(len(texts), np.int64) for _ in range(3))
        for first, n_words, features in buckets_of(texts, max_words, len(gains)):
            last = first + len(n_words)
            words[first:last] = n_words
            for owner, found in features:
                ends = np.cumsum(np.bincount(owner, minlength=len(n_words)))
                totals = np.r_[0, np.cumsum(gains[found])][np.r_[0, ends]]
                counts[first:last] += np.diff(np.r_[0, ends])
                sums[first:last] += np.diff(totals)
        columns = [pa.array(words), pa.array(counts), pa.array(sums // np.maximum(counts, 1))]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down, from a hash of the seed and the key; null for a null key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    documents: DataFrame,
    targets: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    max_words: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words.

    Returns for every document ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1 for the highest score drawn, ties by the smaller
    id, null for documents that are not drawn.
    """
    gains = bucket_gains(bucket_counts(documents, max_words, buckets), bucket_counts(targets, max_words, buckets))
    weighed = documents.select("doc_id", text_weights(F.col("text"), gains, max_words).alias("w")).select("doc_id", "w.*")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    can_be_drawn = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    scored = stored(scored.withColumn("eligible", can_be_drawn), "scored-texts")
    drawn = percent * scored.where("eligible").count() // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    place = F.col("place")
    return number_rows(scored, order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")
    )
