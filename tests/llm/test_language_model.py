"""The language model: how its word counts reach the driver, and its steps against plain versions."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from starkeep.llm import language_model


def test_frequent_words_are_chosen_outside_the_driver(spark, monkeypatch):
    texts = spark.createDataFrame([(i, f"the word{i % 7} the end{i}") for i in range(40)], "doc_id bigint, text string").repartition(4)
    counts = language_model.stored(language_model.word_counts(texts), "word-counts")
    monkeypatch.setattr(language_model, "SHARE_ROUNDS", 1)
    monkeypatch.setattr(language_model, "COUNTED_WORDS", 5)
    plans = []
    frame = type(texts)
    for name in ("collect", "toArrow", "toPandas"):

        def fetch(df, *args, _fetch=getattr(frame, name), **kwargs):
            plans.append(df._jdf.queryExecution().toString())
            return _fetch(df, *args, **kwargs)

        monkeypatch.setattr(frame, name, fetch)
    model = language_model.train(texts, counts, rounds=1)

    # a top-k that is collected directly gathers the best rows of every partition in the driver
    assert plans and not any("TakeOrderedAndProject" in plan for plan in plans)
    # the texts are made up: "the" twice and the end mark once in each, word0 to word4 six times
    assert model.counts == {b"the": 80, b"": 40, b"word0": 6, b"word1": 6, b"word2": 6}
    assert list(model.symbols) == [b"the", b"", b"word0", b"word1", b"word2"]


def small_model() -> language_model.Model:
    """Three frequent words of which two are symbols; all probabilities are made up."""
    draw = np.random.default_rng(3)
    states, symbols = language_model.STATES, 2 + language_model.ENDINGS
    start, moves, emit = draw.random(states), draw.random((states, states)), draw.random((states, symbols))
    return language_model.Model(
        {b"": 0, b"the": 1}, {b"": 9, b"the": 7, b"word": 2}, np.zeros(language_model.ENDINGS), 18, 3,
        start / start.sum(), moves / moves.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True),
    )


def test_words_are_taken_by_column():
    texts = ["The word", None, " \t", "", "a\x0bÉ x\x1cTHE \n", "the"]
    starts, tokens = language_model.tokens_of(pa.array(texts))
    plain = [[*(text or "").encode().lower().split(), b""] for text in texts]
    assert [part.tolist() for part in np.split(np.array(tokens.to_pylist(), object), starts[1:])] == plain
    symbols, uses = small_model().encode(tokens)
    assert uses.tolist() == [{b"": 9, b"the": 7, b"word": 2}.get(word, 0) for words in plain for word in words]
    groups = [2 + (word[-1] * 31 + word[-2:][0] * 7) % language_model.ENDINGS if word else 0 for words in plain for word in words]
    assert symbols.tolist() == [1 if word == b"the" else group for word, group in zip(tokens.to_pylist(), groups)]

    def calls(text: str) -> int:
        counted = []
        sys.setprofile(lambda frame, event, arg: counted.append(event))
        try:
            small_model().encode(language_model.tokens_of(pa.array([text]))[1])
        finally:
            sys.setprofile(None)
        return len(counted)

    # calls for each word would take most of the time of training and scoring
    assert calls("the new word " * 1000) == calls("the new word")


def test_parts_of_a_batch_keep_their_words(monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 50)
    texts = [f"Text {n} " + "é word" * (n % 4) if n % 5 else None for n in range(60)]
    parts = [language_model.tokens_of(part)[1].to_pylist() for part in language_model.in_parts(pa.array(texts))]
    assert len(parts) > 5
    assert sum(parts, []) == [word for text in texts for word in [*(text or "").encode().lower().split(), b""]]
    whole = [text or "" for text in texts]
    parts = [language_model.tokens_of(part)[1].to_pylist() for part in language_model.in_parts(pa.array(whole))]
    assert sum(parts, []) == [word for text in whole for word in [*text.encode().lower().split(), b""]]


def test_recursions_agree_with_single_steps(monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 9)  # several groups of sequences
    model = small_model()
    sequences = [np.random.default_rng(n).integers(0, 258, n) for n in (3, 1, 6, 6, 2, 4)]
    starts, moves, emit = (np.zeros_like(part) for part in (model.start, model.moves, model.emit))
    likelihoods = []
    for symbols in sequences:
        ahead, back = [model.start * model.emit[:, symbols[0]]], [np.ones(language_model.STATES)]
        for symbol in symbols[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emit[:, symbol])
        for symbol in symbols[:0:-1]:
            back.insert(0, model.moves @ (model.emit[:, symbol] * back[0]))
        total = ahead[-1].sum()
        likelihoods.append(np.log(total))
        starts += ahead[0] * back[0] / total
        for step, symbol in enumerate(symbols):
            emit[:, symbol] += ahead[step] * back[step] / total
            if step:
                moves += np.outer(ahead[step - 1], model.emit[:, symbol] * back[step]) * model.moves / total
    found = np.zeros(len(sequences))
    for numbers, begins, symbols in language_model.by_length(sequences):
        found[numbers] = language_model.forward(model, begins, symbols, keep=False)[0]
    np.testing.assert_allclose(found, likelihoods)
    for part, wanted in zip(language_model.expected_counts(model, sequences), (starts, moves, emit)):
        np.testing.assert_allclose(part, wanted, atol=1e-12)
