"""Restoring words from look-alike signs, spacing and repetition, and scoring restored texts."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from starkeep.llm import toxicity
from starkeep.llm.disguised_words import Reader, character_model

#: Made up for the tests: plain sentences, some with an insult.
CLEAN = ["the weather is fine today and the train was on time", "we bought bread and cheese at the market", "she reads a book in the garden"]
TOXIC = ["you are an idiot and the train was late", "what an idiot this driver is", "only an idiot buys bread here"]


@pytest.fixture(scope="module")
def characters(spark):
    return character_model(spark.createDataFrame([(text,) for text in (CLEAN + TOXIC) * 20], "text string"))


@pytest.mark.parametrize(
    "written,meant",
    [
        ("you 1d10t!", "you idiot"),
        ("an i d i o t here", "an idiot here"),
        ("iiidiiiot", "idiot"),
        ("i.d.i.o.t", "idiot"),
        ("Bread, and cheese.", "bread and cheese"),
        ("the train", "the train"),
        ("", ""),
    ],
)
def test_disguises(characters, written, meant):
    assert Reader(characters).restored(written) == meant


def test_disguised_insults_are_scored_like_plain_ones(spark, characters):
    texts = [(i, text, int(text in TOXIC)) for i, text in enumerate((CLEAN + TOXIC) * 20)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(rows, rows)
    asked = spark.createDataFrame([("such an 1d10t",), ("such an idiot",), ("such a garden",), (None,), ("",)], "text string")
    disguised, plain, clean, null, empty = (row[0] for row in asked.select(toxicity.toxicity_score(F.col("text"), model)).collect())
    assert disguised == plain > 0.5 > clean
    assert null == empty < 0.5


def test_without_labels_nothing_is_toxic(spark):
    rows = spark.createDataFrame([(1, "a text", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(rows, rows)
    assert rows.select(toxicity.toxicity_score(F.col("text"), model)).first()[0] < 0.001


def test_restored_column(spark, characters):
    rows = spark.createDataFrame([("an 1d10t",), (None,)], "text string")
    assert [row[0] for row in rows.select(toxicity.restored_text(F.col("text"), characters)).collect()] == ["an idiot", None]
