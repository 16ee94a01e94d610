"""A hidden Markov language model over the words of a corpus.

Hidden states (topics, languages, kinds of text) follow each other and emit
words. Word counts cover every training text. The most frequent words are
symbols of their own; all others are grouped by their last letters, and a
group's probability is shared among its words by their counts. Baum-Welch
training sums expected counts across partitions. Its first rounds each take
another share of the training texts, so that the states part early, and add to
what the shares before have counted; its full rounds run over all training
texts. Scores are exact: the scaled forward recursion over the whole text, not
an approximation or a part of it.

Only bounded tables reach the driver and the executors (``SYMBOLS`` emission
rows, ``COUNTED_WORDS`` counts); the counts of all rarer words are joined.

A text is its words, A-Z lower-cased, and one end mark; null and empty texts
are the end mark alone. Without training texts every word is equally new.
Training takes very long texts in pieces of ``TOKENS_AT_ONCE`` tokens, each like
a text of its own, so that its memory is bounded; scoring does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored

STATES = 8
SYMBOLS = 40_000
COUNTED_WORDS = 200_000
ENDINGS = 256
ROUNDS = 2
#: The first rounds take one of so many shares of the training texts each, and weigh earlier shares by ``KEPT``.
SHARES, SHARE_ROUNDS, KEPT = 32, 8, 0.7
#: Tokens whose forward and backward values are held at once.
TOKENS_AT_ONCE = 400_000
#: Bytes of text whose tokens are held at once, but for a longer text.
BYTES_AT_ONCE = 4_000_000


def in_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``BYTES_AT_ONCE``."""
    parts = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    return (texts.slice(first, last - first) for first, last in zip(bounds, bounds[1:]) if last > first)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's tokens begin, and the tokens of all texts: words, A-Z lower-cased, and end marks.

    No word is empty, so the empty string marks the end of a text.
    """
    # a slice is copied first, because Arrow mixes up texts when it lower-cases one
    texts = texts.take(pa.array(np.arange(len(texts)))).cast(pa.large_string())
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # splitting leaves an empty string after a last space, and in an empty text
    nothing, space = (pa.scalar(mark, pa.large_string()) for mark in ("", " "))
    ended = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(texts, nothing, space))
    tokens = pc.ascii_split_whitespace(ended)
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    return np.cumsum(lengths) - lengths, tokens.flatten().cast(pa.large_binary())


def endings_of(words: pa.Array) -> np.ndarray:
    """The group of each word when it is rare, from its last two bytes."""
    _, offsets, letters = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    lengths, ends = np.diff(bounds), bounds[1:]
    letters = np.frombuffer(letters or b"\0", np.uint8)
    last, before = (letters[ends - np.clip(lengths, 1, back)].astype(np.int32) for back in (1, 2))
    return np.where(lengths > 0, (last * 31 + before * 7) % ENDINGS, 0)


@dataclass
class Model:
    """``symbols`` and ``counts`` by word, both from the most frequent word on; start, transition and emission
    probabilities (a row of emissions for each state); totals."""

    symbols: dict[bytes, int]
    counts: dict[bytes, int]
    log_shares: np.ndarray
    total: int
    distinct: int
    start: np.ndarray
    moves: np.ndarray
    emit: np.ndarray

    def __post_init__(self) -> None:
        # emissions are picked from whole rows; from any other layout each pick would copy the table
        self.emit = np.ascontiguousarray(self.emit)

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbol numbers, frequent words first, then the groups of the others; and the tokens' ``counts``."""
        uses = np.array([*self.counts.values(), 0])
        places = pc.index_in(tokens, value_set=pa.array(list(self.counts), pa.large_binary())).fill_null(len(self.counts)).to_numpy()
        symbols = places.copy()
        others = np.flatnonzero(places >= len(self.symbols))
        symbols[others] = len(self.symbols) + endings_of(tokens.take(pa.array(others)))
        return symbols, uses[places]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, uses) over all texts; each task counts before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in in_parts(batch.column(0))):
            words, uses = pc.value_counts(tokens_of(texts)[1]).flatten()
            yield pa.record_batch([words.cast(pa.binary()), pa.array(endings_of(words), pa.int32()), uses], ["word", "ending", "uses"])

    counted = texts.select("text").mapInArrow(count, "word binary, ending int, uses bigint")
    return counted.groupBy("word", "ending").agg(F.sum("uses").alias("uses"))


def by_length(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of sequences of similar length, longest first: their numbers, where each step begins, and the symbols.

    The symbols stand step by step: the first of every sequence, then the
    second of every sequence that has one, and so on.
    """
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    first = size = 0
    for i, number in enumerate(order):
        size += len(sequences[number])
        if size >= TOKENS_AT_ONCE or i + 1 == len(order):
            numbers = order[first : i + 1]
            lengths = np.array([len(sequences[n]) for n in numbers])
            steps = np.arange(size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            begins = np.r_[0, np.cumsum(np.bincount(steps))]
            symbols = np.empty(size, np.int64)
            symbols[begins[steps] + np.repeat(np.arange(len(lengths)), lengths)] = np.concatenate([sequences[n] for n in numbers])
            yield numbers, begins, symbols
            first, size = i + 1, 0


def forward(model: Model, begins: np.ndarray, symbols: np.ndarray, keep: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Natural log-likelihood of each sequence; with ``keep``, also all scaled values and scales."""
    likelihood = np.zeros(begins[1])
    values = np.empty((STATES, len(symbols))) if keep else None
    scales = np.empty(len(symbols)) if keep else None
    now = np.broadcast_to(model.start[:, None], (STATES, begins[1]))
    for step, (first, last) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
        active = last - first
        now = (model.moves.T @ now[:, :active] if step else now) * model.emit.take(symbols[first:last], 1)
        scale = now.sum(0)
        now /= scale
        likelihood[:active] += np.log(scale)
        if keep:
            values[:, first:last], scales[first:last] = now, scale
    return likelihood, values, scales


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences (the E step)."""
    start, moves, emit = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.emit)
    for _, begins, symbols in by_length(sequences):
        _, values, scales = forward(model, begins, symbols, keep=True)
        later = np.ones((STATES, begins[1]))
        bounds = begins.tolist()
        for step in range(len(bounds) - 2, -1, -1):
            first, last = bounds[step : step + 2]
            active = last - first
            if step:
                ahead = model.emit.take(symbols[first:last], 1) * later[:, :active] / scales[first:last]
                moves += values[:, bounds[step - 1] : bounds[step - 1] + active] @ ahead.T
            values[:, first:last] *= later[:, :active]
            if step:
                later[:, :active] = model.moves @ ahead
        start += values[:, : begins[1]].sum(1)
        for state in range(STATES):
            emit[state] += np.bincount(symbols, values[state], emit.shape[1])
    return start, moves * model.moves, emit


def updated(model: Model, start: np.ndarray, moves: np.ndarray, emit: np.ndarray, usual: np.ndarray) -> Model:
    """The M step; ``usual``, the corpus-wide symbol shares, smooths every state's emissions."""
    weight = 0.002 * emit.sum() / STATES + 1
    emit = (emit + weight * usual) / (emit.sum(1, keepdims=True) + weight)
    moves = (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True)
    start = (start + 0.1) / (start + 0.1).sum()
    return Model(model.symbols, model.counts, model.log_shares, model.total, model.distinct, start, moves, emit)


def counted_by_state(model: Model, texts: DataFrame) -> np.ndarray:
    """Expected counts of all ``texts``, one column a state: a row of starts, rows of moves, rows of symbols."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"state_{i}" for i in range(STATES)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums = None
        for batch in batches:
            sequences = []
            for part in in_parts(batch.column(0)):
                starts, tokens = tokens_of(part)
                sequences += np.split(model.encode(tokens)[0], starts)[1:]
            pieces = [sequence[i : i + TOKENS_AT_ONCE] for sequence in sequences for i in range(0, len(sequence), TOKENS_AT_ONCE)]
            found = expected_counts(model, pieces)
            sums = found if sums is None else tuple(a + b for a, b in zip(sums, found))
        if sums is not None:
            rows = np.concatenate([sums[0][None], sums[1], sums[2].T])
            used = np.flatnonzero(rows.any(1))
            yield pa.record_batch([pa.array(used), *(pa.array(column) for column in rows[used].T)], ["row", *names])

    expected = texts.select("text").mapInArrow(count, ", ".join(["row bigint", *(f"{name} double" for name in names)]))
    rows = expected.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    sums = np.zeros((1 + STATES + model.emit.shape[1], STATES))
    for state, name in enumerate(names):
        sums[rows["row"].to_numpy(), state] = rows[name].to_numpy()
    shared.destroy()
    return sums


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The ``limit`` rows of ``counts`` with most uses, ties by word.

    They are chosen and stored by the executors: collected directly, the best
    rows of every partition would meet in the driver's memory.
    """
    order = (F.desc("uses"), "word")
    return stored(counts.orderBy(*order).limit(limit), "frequent-words").toArrow().sort_by([("uses", "descending"), ("word", "ascending")])


def train(texts: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Train on all ``texts`` (columns doc_id and text), whose ``word_counts`` are ``counts``."""
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, COUNTED_WORDS)
    words = frequent["word"].to_pylist()
    symbols = {word: i for i, word in enumerate(words[:SYMBOLS])}
    uses, endings = (frequent[name].to_numpy()[:SYMBOLS] for name in ("uses", "ending"))
    usual = np.zeros(len(symbols) + ENDINGS)
    usual[: len(symbols)] = uses
    shares = np.ones(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).collect():
        usual[len(symbols) + row.ending] = row.uses
        shares[row.ending] += row.uses + row.words
    np.subtract.at(usual, len(symbols) + endings, uses)
    np.subtract.at(shares, endings, uses + 1)
    usual[len(symbols) :] += 1
    usual /= usual.sum()

    draw = np.random.default_rng(11)
    # every state starts from the corpus-wide shares, each word a little likelier in some states than in others
    emit = usual * (draw.random((len(usual), STATES)).T + 0.5)
    model = Model(
        symbols, dict(zip(words, frequent["uses"].to_pylist())), np.log10(shares), total, distinct,
        np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.01 / (STATES - 1)) + np.eye(STATES) * (0.99 - 0.01 / (STATES - 1)),
        emit / emit.sum(1, keepdims=True),
    )
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(SHARES))
    sums = np.zeros((1 + STATES + len(usual), STATES))
    for number in range(SHARE_ROUNDS):
        sums = KEPT * sums + counted_by_state(model, texts.where(share == number))
        if sums.any():
            model = updated(model, sums[0], sums[1 : 1 + STATES], sums[1 + STATES :].T, usual)
    for _ in range(rounds):
        sums = counted_by_state(model, texts)
        if sums.any():
            model = updated(model, sums[0], sums[1 : 1 + STATES], sums[1 + STATES :].T, usual)
    return model


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by word counts with one added) and ``score`` (by the model).
    """
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where("NOT coalesce(held_out, false)")
    counts = stored(word_counts(training), "word-counts")
    model = train(training, counts)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = "struct<n_tokens:bigint,n_known:bigint,base:double,score:double,rare:array<binary>>"
    names = ["n_tokens", "n_known", "base", "score", "rare"]

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        model = shared.value
        new = np.log10(model.total + model.distinct + 1)
        sequences, rows = [], []
        for part in in_parts(texts):
            starts, tokens = tokens_of(part)
            symbols, uses = model.encode(tokens)
            sequences += np.split(symbols, starts)[1:]
            found = np.log10(uses + 1)
            # a word of a group has its share of the group's probability
            groups = symbols - len(model.symbols)
            within = np.where(groups >= 0, found - model.log_shares[np.maximum(groups, 0)], 0)
            n_tokens, n_rare = np.diff(starts, append=len(tokens)), np.add.reduceat(uses == 0, starts, dtype=np.int64)
            rare = tokens.filter(pa.array(uses == 0)).cast(pa.binary())
            rows.append(
                pa.record_batch(
                    [
                        pa.array(n_tokens),
                        pa.array(n_tokens - n_rare),
                        pa.array(np.add.reduceat(found, starts) - n_tokens * new),
                        pa.array(np.add.reduceat(within, starts)),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_rare)], pa.int32()), rare),
                    ],
                    names,
                )
            )
        if not rows:
            return pa.array([], pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))))))
        columns = pa.Table.from_batches(rows).combine_chunks()
        score = columns["score"].to_numpy().copy()
        for numbers, begins, symbols in by_length(sequences):
            score[numbers] += forward(model, begins, symbols, keep=False)[0] / np.log(10)
        columns = columns.set_column(names.index("score"), "score", pa.array(score))
        return columns.to_struct_array().combine_chunks()

    measured = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", measure("text").alias("m"))
    measured = stored(measured.select("row", "doc_id", "held_out", "m.*"), "measured-texts")
    # words beyond the broadcast counts get theirs by a join; those that training lacks add log10(1) = 0
    rare = (
        measured.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy(F.col("row").alias("rare_row"))
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("uses") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return measured.drop("rare").join(rare, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
