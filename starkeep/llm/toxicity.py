"""Toxicity scores of texts, whose insults may be disguised.

Every text is first read by ``disguised_words``, which restores words written
with look-alike signs, spacing or repetition. Labelled texts then show which
words toxic texts have more often than chance allows, and logistic regression
weighs those words together.

Null and empty texts have no such words. Where labels have one class only, every
text gets that class's share; without labels every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import labelled_sample, stored
from starkeep.llm.disguised_words import Reader, character_model
from starkeep.llm.quality import fit_logistic

#: Labelled rows per class that the word weights are fitted on.
SAMPLE_PER_CLASS = 4000
#: Telling words that the model keeps at most, those with the strongest evidence first.
TELLING_WORDS = 1000


@dataclass
class ToxicityModel:
    """The character model, the weight of each telling word, and the score's logit without any."""

    characters: list[float]
    weights: dict[str, float]
    bias: float


def restored_text(text: Column, characters: list[float]) -> Column:
    """The words of ``text`` in order, lower-cased and undisguised; null stays null."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(characters)
        for batch in batches:
            yield pa.array([None if text is None else reader.restored(text) for text in batch.to_pylist()], pa.string())

    return restore(text)


def telling_words(rows: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words that more toxic texts have than chance would give any of the words.

    ``rows`` has ``toxic`` (0 or 1) and the distinct ``words`` of each text. The
    evidence is the likelihood ratio against equal shares in both classes.
    """
    held = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    held = stored(held, "word-classes")
    share = toxic / (toxic + clean)
    a, b = F.col("a"), F.col("n") - F.col("a")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (part(a, F.col("n") * share) + part(b, F.col("n") * (1 - share)))
    # one word of all is expected to reach this by chance
    chance = NormalDist().inv_cdf(1 - 1 / max(held.count(), 2)) ** 2
    chosen = held.where(a * clean > b * toxic).withColumn("evidence", evidence).where(F.col("evidence") > chance)
    return [row.word for row in chosen.orderBy(F.desc("evidence"), "word").limit(TELLING_WORDS).collect()]


def train_toxicity(documents: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn the character model from all ``documents``, and word weights from a bounded sample of labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean, null ignored).
    """
    characters = character_model(documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, "toxic", sample_per_class)), "doc_id")

    @F.arrow_udf("array<string>")
    def words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(characters)
        for batch in batches:
            yield pa.array([list(reader.words(text or "")) for text in batch.to_pylist()], pa.list_(pa.string()))

    rows = stored(sample.select("toxic", words("text").alias("words")), "labelled-words")
    counts = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    telling = telling_words(rows, toxic, clean) if toxic and clean else []
    if not telling:
        share = min(max(toxic / max(toxic + clean, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(characters, {}, math.log(share / (1 - share)))
    place = {word: i for i, word in enumerate(telling)}
    held = rows.select("toxic", F.array_intersect("words", F.lit(telling)).alias("words")).collect()  # at most 2 * sample_per_class
    features = np.zeros((len(held), len(telling)))
    for i, row in enumerate(held):
        features[i, [place[word] for word in row.words]] = 1
    weights, means, scales = fit_logistic(features, np.array([row.toxic for row in held], float))
    slopes = weights[1:] / scales
    return ToxicityModel(characters, dict(zip(telling, slopes.tolist())), float(weights[0] - slopes @ means))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` would be labelled toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader, telling = Reader(model.characters), model.weights.keys()
        for batch in batches:
            logits = [model.bias + sum(model.weights[word] for word in telling & reader.words(text or "")) for text in batch.to_pylist()]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))), pa.float64())

    return score(text)
