"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed whole with each, in independent blocks
so that every part of a long text meets the dictionary afresh. The normalised
difference of the two compressed sizes tells which kind the text resembles;
logistic calibration on other labelled rows turns it, together with how well
the text compresses at all (endless repetition does), into a probability.

Null and empty texts are scored like any text that compresses to nothing. With
labels of one class only, every text gets that class's share; without labels, 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.common import labelled_sample

BLOCK_BYTES = 1000
DICTIONARY_BYTES = 112_640
#: Labelled rows per class that the dictionaries and the calibration are fitted on, half each.
SAMPLE_PER_CLASS = 4000
#: Dictionaries are built from pieces of this many characters, up to so many per class, taken from all over the texts.
PIECE_CHARS, PIECES_PER_CLASS = 1000, 20_000


@dataclass
class QualityModel:
    """Both dictionaries and the calibration; without dictionaries, ``weights[0]`` is the constant score."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray


def build_dictionary(pieces: list[str]) -> bytes:
    """Train a dictionary, or join the pieces where they are too few to train on."""
    samples = [piece.encode() for piece in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)


def sample_pieces(texts: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` pieces of the texts of each ``quality``; ``texts`` has doc_id, quality and text.

    Texts take turns, each with its pieces in random but fixed order. So every
    part of a text can be chosen, and long texts do not crowd out short ones.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = texts.select("doc_id", "quality", F.explode(F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring("text", at, F.lit(PIECE_CHARS)).alias("piece")))).alias("p"))
    turn = F.xxhash64("doc_id", "p.at")
    pieces = pieces.withColumn("round", F.row_number().over(Window.partitionBy("doc_id").orderBy(turn)))
    chosen = F.row_number().over(Window.partitionBy("quality").orderBy("round", turn))
    return pieces.withColumn("chosen", chosen).where((F.col("chosen") <= most) & (F.col("p.piece") != "")).select("quality", "p.piece")


class Compressors:
    """Measures texts with a pair of dictionaries."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content)) for content in (good, bad)
        )
        self.frame = len(self.good.compress(b""))

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Size difference per compressed and per raw byte, compression rate, and weight of short texts."""
        raw = (text or "").encode()
        good = bad = 0
        for start in range(0, len(raw), BLOCK_BYTES):
            block = raw[start : start + BLOCK_BYTES]
            good += len(self.good.compress(block)) - self.frame
            bad += len(self.bad.compress(block)) - self.frame
        # 20 bytes on every side keep the ratios of very short texts near zero
        both = max(0, good + bad) + 20
        return (bad - good) / both, (bad - good) / (len(raw) + 20), np.log(both / (len(raw) + 20)), min(1.0, len(raw) / 200)


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge logistic regression by Newton steps: weights, means and scales."""
    means, scales = features.mean(0), features.std(0) + 1e-9
    design = np.c_[np.ones(len(features)), (features - means) / scales]
    weights = np.zeros(design.shape[1])
    ridge = 1e-3 * len(features) + 1e-3
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(weights))
        weights += np.linalg.solve(hessian, design.T @ (labels - p) - ridge * weights)
    return weights, means, scales


def train_quality(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the model on a bounded sample of labelled documents.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad, null ignored). The sample is fixed by a hash of
    the id, so it does not change from run to run.
    """
    picked = labelled_sample(labels, "quality", sample_per_class)
    # at most 2 * sample_per_class ids
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    for_dictionary = F.abs(F.col("turn")) % 2 == 0
    rows = sample_pieces(sample.where(for_dictionary), PIECES_PER_CLASS).collect()
    texts = {q: [row.piece for row in rows if row.quality == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        share = picked.agg(F.avg("quality")).first()[0]
        return QualityModel(b"", b"", np.array([0.5 if share is None else share]), np.empty(0), np.empty(0))
    good, bad = build_dictionary(texts[1]), build_dictionary(texts[0])

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(good, bad)
        for batch in batches:
            yield pa.array([compressors.features(text) for text in batch.to_pylist()], pa.list_(pa.float64()))

    measured = sample.where(~for_dictionary).select("quality", measure("text").alias("features")).collect()
    if len({row.quality for row in measured}) < 2:  # too few rows to hold some back
        compressors = Compressors(good, bad)
        pairs = [(compressors.features(text), q) for q in (0, 1) for text in texts[q]]
    else:
        pairs = [(row.features, row.quality) for row in measured]
    return QualityModel(good, bad, *fit_logistic(np.array([x for x, _ in pairs], float), np.array([y for _, y in pairs], float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that ``text`` would be labelled good."""
    if not model.good:
        return F.lit(float(model.weights[0]))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = Compressors(model.good, model.bad)
        for batch in batches:
            features = np.array([compressors.features(text) for text in batch.to_pylist()], float).reshape(-1, 4)
            design = np.c_[np.ones(len(features)), (features - model.means) / model.scales]
            yield pa.array(1 / (1 + np.exp(-np.clip(design @ model.weights, -30, 30))), pa.float64())

    return score(text)
