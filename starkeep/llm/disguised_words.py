"""Reading words that are disguised by look-alike signs, spacing or repetition.

A disguised word is taken for a common word sent over a noisy channel: a letter
may arrive as a digit or sign that looks like it, several times over, or with
something between it and the next. All readings form a lattice of characters,
and Viterbi decoding takes the one that a character model of the corpus finds
most likely. Words without such marks stay as they are.

The character model counts runs of three characters over all texts; its size is
fixed by the alphabet. Signs after a word count as punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols of the character model: 0 between words, 1 to 26 for a to z, 27 for all other letters.
SYMBOLS = 28
#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: What a reading costs, in natural logarithms: a look-alike read as a letter or as a gap, two equal letters read as one, a separator left out.
AS_LETTER, AS_GAP, AS_ONE, LEFT_OUT = 1.0, 8.0, 4.0, 0.5

LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(
    r"[^\W\d_][0-9@$!|+(€]+[^\W\d_]"  # signs between letters
    r"|^[0-9@$€]+[^\W\d_]{2}"  # or before them
    r"|([^\W\d_])\1\1"  # repetition
    r"|(?:(?<![^\W_])[^\W\d_][._*~-]){2}[^\W\d_](?![^\W_])"  # spacing within a token
)
EDGES = ".,;:!?\"'()[]{}<>*%&#|+=-_~/\\$"
#: So many tokens of one character in a row may spell a word.
SPELLED = 3
#: Distinct tokens that a task remembers.
CACHED_TOKENS = 200_000
BYTES_AT_ONCE = 1 << 20

_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[0xC3:] = SYMBOLS - 1


def count_triples(data: np.ndarray) -> np.ndarray:
    """How often each run of three symbols occurs in UTF-8 text; two gaps stand before and after every word."""
    symbols = np.r_[0, _SYMBOL[data[(data & 0xC0) != 0x80]], 0].astype(np.int64)
    symbols = symbols[np.r_[True, (symbols[1:] > 0) | (symbols[:-1] > 0)]]
    symbols = np.repeat(symbols, np.where(symbols, 1, 2))
    return np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], minlength=SYMBOLS**3)


def character_model(texts: DataFrame) -> list[float]:
    """Log-probabilities of a symbol after two others, learned from all ``texts`` (column text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).drop_null():
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for first in range(0, len(data), BYTES_AT_ONCE):
                    counts += count_triples(data[first : first + BYTES_AT_ONCE])
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["triple", "uses"])

    counts = np.zeros(SYMBOLS**3)
    counted = texts.select("text").mapInArrow(count, "triple bigint, uses bigint").groupBy("triple").agg(F.sum("uses").alias("uses"))
    for row in counted.collect():  # at most one row for each possible triple
        counts[row.triple] = row.uses
    triples = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = triples.sum(0)
    after_one = (pairs + 1) / (pairs + 1).sum(1, keepdims=True)
    return np.log((triples + 20 * after_one) / (triples.sum(2, keepdims=True) + 20)).ravel().tolist()


def symbol_of(letter: str) -> int:
    """A letter's number in the character model."""
    return ord(letter) - 96 if "a" <= letter <= "z" else SYMBOLS - 1


def readings(sign: str, count: int) -> list[tuple[str, float]]:
    """What ``count`` equal characters in a row may stand for, and the cost of each reading."""
    if sign.isalpha():
        if count == 1:
            return [(sign, 0.0)]
        return [(sign * 2, 0.0), (sign, AS_ONE if count == 2 else 0.0)]
    if sign in LOOKALIKES:
        letters = [(letter * n, AS_LETTER * n) for letter in LOOKALIKES[sign] for n in range(1, min(count, 2) + 1)]
        return [*letters, (" ", AS_GAP)]
    return [("", LEFT_OUT), (" ", 0.0)]


def most_likely(disguised: str, model: list[float]) -> str:
    """The best reading of a disguised stretch of lower-case text."""
    # for the last two symbols: the best score so far, and its reading as a linked list
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for sign, run in groupby(disguised):
        options = readings(sign, len(list(run)))
        ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (one, two), (score, path) in best.items():
            for letters, cost in options:
                a, b, total = one, two, score - cost
                for letter in letters:
                    if letter == " ":
                        total += model[(a * SYMBOLS + b) * SYMBOLS] if b else 0.0
                        a = b = 0
                    else:
                        symbol = symbol_of(letter)
                        total += model[(a * SYMBOLS + b) * SYMBOLS + symbol]
                        a, b = b, symbol
                if (a, b) not in ahead or total > ahead[a, b][0]:
                    ahead[a, b] = total, (path, letters)
        best = ahead
    path = max((score + (model[(a * SYMBOLS + b) * SYMBOLS] if b else 0.0), path) for (a, b), (score, path) in best.items() if path)[1] if disguised else None
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts))


class Reader:
    """Reads texts within one task and remembers the tokens that it has seen."""

    def __init__(self, model: list[float]) -> None:
        self.model = model
        self.known: dict[str, tuple[str, ...]] = {}

    def words(self, text: str) -> set[str]:
        """The distinct words of a text, lower-cased and undisguised."""
        tokens = text.lower().split()
        distinct = set(tokens)
        if len(self.known) > CACHED_TOKENS:
            self.known.clear()
        for token in distinct.difference(self.known):
            self.known[token] = self.read(token)
        found = set(chain.from_iterable(map(self.known.__getitem__, distinct)))
        return found.union(*(word.split() for _, _, word in self.spelled(tokens)))

    def restored(self, text: str) -> str:
        """The words of a text in order, undisguised."""
        tokens = text.lower().split()
        words: list[str] = []
        done = 0
        for start, end, word in self.spelled(tokens):
            words += [*chain.from_iterable(map(self.read, tokens[done:start])), *word.split()]
            done = end
        return " ".join([*words, *chain.from_iterable(map(self.read, tokens[done:]))])

    def read(self, token: str) -> tuple[str, ...]:
        """The words that a token stands for."""
        if not DISGUISED.search(token):
            return tuple(LETTERS.findall(token))
        return tuple(most_likely(token.rstrip(EDGES).lstrip(EDGES.replace("$", "")), self.model).split())

    def spelled(self, tokens: list[str]) -> Iterator[tuple[int, int, str]]:
        """(start, end, reading) of each row of single characters that spells something."""
        single = np.fromiter(map(len, tokens), np.int64, len(tokens)) == 1
        if single.sum() < SPELLED:
            return
        edges = np.flatnonzero(np.diff(np.r_[False, single, False].astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            stretch = " ".join(tokens[start:end]).strip(EDGES + " ")
            if end - start >= SPELLED and LETTERS.search(stretch):
                yield start, end, most_likely(stretch, self.model)
