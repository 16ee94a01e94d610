"""Words of texts: the same as a pattern extracts, in much less time."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from starkeep.llm.common import lower_ascii
from starkeep.llm.decontamination import words_of

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extracted_words(text):
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def test_words_equal_the_matches_of_their_pattern(spark):
    texts = [None, "", " ", "a", "--a B,c--\n\td ", "Straße ÄÖ 漢字 \U0001f600 naïve\x00x\x7fy{z}", "A1 b2_c3"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = rows.select(words_of(F.col("text")).alias("words"), extracted_words(F.col("text")).alias("expected")).collect()
    assert [row.words for row in found] == [row.expected for row in found]
    assert found[4].words == ["a", "b", "c", "d"]


def test_words_take_less_than_half_the_time_of_extraction(spark):
    """Made-up texts of 300,000 words each."""
    text = F.repeat(F.concat(F.lit("Some words "), F.col("id").cast("string"), F.lit(" ")), 100_000)
    rows = spark.range(0, 8, 1, 4).select(text.alias("text"))

    def seconds(words) -> float:
        began = time.perf_counter()
        assert rows.select(F.sum(F.size(words(F.col("text"))))).first()[0] == 8 * 300_000
        return time.perf_counter() - began

    split, extracted = (min(seconds(words) for _ in range(4)) for words in (words_of, extracted_words))
    assert split < extracted / 2
