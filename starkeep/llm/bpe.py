"""Byte-level byte-pair encoding and decoding with recursive queries.

A rank file maps byte strings to token ids. Encoding splits a text by a
pattern, and each piece that is not a token itself starts as one row per byte.
A recursive DuckDB query joins every adjacent pair of a piece with the merge
table and contracts the leftmost pair of least rank, until no pair merges.
Decoding looks up each id's bytes and joins them in token order.

Spark partitions the texts; inside a task the query runs once for the distinct
new pieces of a slice, and words seen before come from a bounded cache. Null
and empty texts give no tokens. Pieces longer than ``LONG_PIECE`` bytes contract
one pair after another too, but from a heap: a recursive query would touch the
whole piece once for each of its merges.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 256
#: Words and pieces whose tokens a Python worker remembers, about 200 bytes each.
CACHED_WORDS = 400_000
PIECES_PER_QUERY = 20_000
#: What is looked at together.
BYTES_AT_ONCE, TOKENS_AT_ONCE = 4_000_000, 2_000_000

ENCODE_SQL = """
WITH RECURSIVE parse(piece, tokens) USING KEY (piece) AS (
  SELECT piece, list(token ORDER BY pos) FROM start_rows GROUP BY piece
  UNION ALL
  SELECT p.piece, p.tokens[:least % 65536 - 1] || [least // 65536] || p.tokens[least % 65536 + 2:]
  FROM parse p JOIN (
    SELECT piece, min(merged * 65536 + pos) AS least
    FROM (
      SELECT piece, unnest(range(1, len(tokens))) AS pos,
             unnest(tokens[:-2]) * 4294967296 + unnest(tokens[2:]) AS pair
      FROM parse
    ) JOIN merges USING (pair)
    GROUP BY piece
  ) USING (piece)
)
SELECT piece, tokens FROM parse
"""

DECODE_SQL = """
SELECT run, list(chars ORDER BY pos) AS chars
FROM token_rows JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token, with that token's rank."""
    pairs, merged = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            first, second = ranks.get(token[:cut]), ranks.get(token[cut:])
            if first is not None and second is not None:
                pairs.append((first << 32) + second)
                merged.append(rank)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int64())})


def connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """An in-memory, single-threaded database that holds ``tables`` and never writes to disk."""
    con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
    for name, table in tables.items():
        con.register("incoming", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        con.unregister("incoming")
    return con


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Contract the leftmost pair of least rank until none merges, for one long piece."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < len(parts):
            joined = parts[at] + parts[after[at]]
            if joined in ranks:
                heapq.heappush(heap, (ranks[joined], at, joined))

    for at in range(len(parts)):
        offer(at)
    while heap:
        _, at, joined = heapq.heappop(heap)
        if parts[at] is None or after[at] >= len(parts) or parts[at] + parts[after[at]] != joined:
            continue
        gone = after[at]
        parts[at], parts[gone], after[at] = joined, None, after[gone]
        if after[at] < len(parts):
            before[after[at]] = at
        offer(before[at])
        offer(at)
    return [ranks[part] for part in parts if part is not None]


def slices(offsets: np.ndarray, most: int) -> Iterator[slice]:
    """Divide rows, whose values start at ``offsets``, into runs of at most ``most`` values, or of one row."""
    first = 0
    while first + 1 < len(offsets):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield slice(first, last)
        first = last


def joined(rows: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the values of neighbouring ``rows``, given where each group of rows starts and ends."""
    ends = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset :]
    offsets = pa.array(ends[offsets], pa.int32())
    if pa.types.is_list(rows.type):
        return pa.ListArray.from_arrays(offsets, rows.values)
    return pa.Array.from_buffers(rows.type, len(offsets) - 1, [None, offsets.buffers()[1], rows.buffers()[2]])


def list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """A list array of int from the length of each list and all values."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(values, pa.int32()))


class Encoder:
    """Encodes texts within one Python worker and remembers the words it has seen.

    Where every space of a text stands between two other characters, a piece
    never reaches over the start of a spaced word. Such texts are cut at their
    spaces, and each distinct word is divided by the split pattern once.
    """

    #: A space beside other white space, or at the end: only the split pattern can divide such a text.
    _blank = r"\t-\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    _loose_space = rf" [ {_blank}]|[{_blank}] | \z"

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.con = connect(merges=merge_table(ranks))
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Start with the empty word only."""
        self.known = {"": 0}  # each word's place in the array of their tokens
        self.runs = pa.array([[]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The token ids of each text, as list arrays for runs of texts; null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for part in slices(np.r_[0, np.cumsum(sizes, dtype=np.int64)], BYTES_AT_ONCE):
            yield self._encode_slice(texts[part])

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        if len(self.known) > CACHED_WORDS:
            self._forget()
        loose = pc.match_substring_regex(texts, self._loose_space).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(loose), "", texts), " ")
        offsets = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        spaced = [f" {word}" for word in words.dictionary.to_pylist()]
        first = [texts[i].as_py().partition(" ")[0] if not loose[i] else "" for i in range(len(texts))]
        divided = {i: self.split(texts[i].as_py()) for i in np.flatnonzero(loose).tolist()}
        self._learn({*spaced, *first, *chain.from_iterable(divided.values())})

        number = self.known.__getitem__
        numbers = np.fromiter(map(number, spaced), np.int32, len(spaced))[words.indices.to_numpy()]
        numbers[offsets[:-1]] = np.fromiter(map(number, first), np.int32, len(first))
        if divided:  # put the pieces of each loose text in the place of its only, empty word
            rows = np.split(numbers, offsets[1:-1])
            for i, pieces in divided.items():
                rows[i] = np.fromiter(map(number, pieces), np.int32, len(pieces))
            numbers, offsets = np.concatenate(rows), np.r_[0, np.cumsum([len(row) for row in rows])]
        return joined(self.runs.take(pa.array(numbers)), offsets)

    def _learn(self, words: set[str]) -> None:
        """Find the tokens of all new words."""
        new = words.difference(self.known)
        # letters, with or without a space before them, are one piece
        several = {word: self.split(word) for word in new if not (word[1:] if word[0] == " " else word).isalpha()}
        pieces = new.difference(several).union(*several.values()).difference(self.known)
        tokens, merging = {}, []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                tokens[piece] = [self.ranks[raw]]
            elif len(raw) > LONG_PIECE:
                tokens[piece] = merge_long_piece(raw, self.ranks)
            else:
                merging.append((piece, raw))
        self._remember(tokens, pa.array(tokens.values(), pa.list_(pa.int32())))
        for start in range(0, len(merging), PIECES_PER_QUERY):
            self._merge(*zip(*merging[start : start + PIECES_PER_QUERY]))
        several = {word: parts for word, parts in several.items() if word not in self.known}
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(several.values())), np.int32)
        lengths = np.fromiter(map(len, several.values()), np.int64, len(several))
        self._remember(several, joined(self.runs.take(pa.array(numbers)), np.r_[0, np.cumsum(lengths)]))

    def _remember(self, words: Iterable[str], tokens: pa.ListArray) -> None:
        self.known.update(zip(words, range(len(self.runs), len(self.runs) + len(tokens))))
        self.runs = pa.concat_arrays([self.runs, tokens])

    def _merge(self, pieces: tuple[str, ...], raw: tuple[bytes, ...]) -> None:
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.con.register(
            "start_rows",
            pa.table({
                "piece": np.repeat(np.arange(len(raw)), lengths),
                "pos": np.arange(lengths.sum()) - starts,
                "token": self.byte_tokens[np.frombuffer(b"".join(raw), np.uint8)],
            }),
        )
        parsed = self.con.sql(ENCODE_SQL).to_arrow_table().combine_chunks()
        tokens = parsed["tokens"].chunk(0)
        found = list_array(pc.list_value_length(tokens).to_numpy(), tokens.flatten().to_numpy())
        self._remember(map(pieces.__getitem__, parsed["piece"].to_pylist()), found)


def from_latin1(texts: pa.Array) -> pa.Array:
    """The bytes that strings of the characters U+0000 to U+00FF stand for."""
    codes = np.frombuffer(texts.buffers()[2], np.uint8)
    starts = (codes & 0xC0) != 0x80
    out = codes.copy()
    wide = np.flatnonzero(codes >= 0xC2)  # UTF-8 takes two bytes for these
    out[wide] = (codes[wide] & 3) << 6 | codes[wide + 1] & 0x3F
    before = np.r_[0, np.cumsum(starts, dtype=np.int32)]
    offsets = before[np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]]
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out[starts])])


class Decoder:
    """Decodes token ids within one Python worker; an unknown id is an error.

    Ids are divided before every token that starts with a space. The query
    decodes each distinct run of tokens once, and a text joins its runs.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self.opens = np.zeros(self.size, bool)
        self.opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        tokens = pa.array(ranks.values(), pa.int32())
        chars = pa.array([token.decode("latin-1") for token in ranks], pa.string())
        self.con = connect(vocabulary=pa.table({"token": tokens, "chars": chars}))

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """The bytes of each list of ids, as arrays for runs of lists; a null list has none."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        tokens = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        if len(tokens) and (tokens.min() < 0 or tokens.max() >= self.size):
            raise ValueError("a token id is not in the vocabulary")
        for part in slices(offsets, TOKENS_AT_ONCE):
            first, last = offsets[part.start], offsets[part.stop]
            yield self._decode_slice(tokens[first:last], offsets[part.start : part.stop + 1] - first)

    def _decode_slice(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not len(tokens):
            return pa.array([b""] * (len(offsets) - 1), pa.binary())
        opens = self.opens[tokens]
        opens[offsets[:-1][offsets[:-1] < len(tokens)]] = True
        starts = np.flatnonzero(opens)
        bounds = pa.array(np.r_[starts, len(tokens)] * 4, pa.int32())
        runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds.buffers()[1], pa.py_buffer(tokens)]).dictionary_encode()
        ends = np.frombuffer(runs.dictionary.buffers()[1], np.int32)[: len(runs.dictionary) + 1] // 4
        flat = np.frombuffer(runs.dictionary.buffers()[2], np.int32)[: ends[-1]]
        run = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        self.con.register("token_rows", pa.table({"run": run, "pos": np.arange(len(flat)), "token": flat}))
        chars = self.con.sql(DECODE_SQL).to_arrow_table()["chars"].combine_chunks()
        if len(chars.flatten()) != len(flat):
            raise ValueError("a token id is not in the vocabulary")
        decoded = from_latin1(joined(chars.flatten(), chars.offsets.to_numpy()))
        return joined(decoded.take(runs.indices), np.searchsorted(starts, offsets))


_coders: dict[tuple[type, str], Encoder | Decoder] = {}


def coder(kind: type, ranks: Broadcast) -> Encoder | Decoder:
    """This Python worker's coder for a rank table; Spark reuses workers, so later tasks find known words."""
    digest, table = ranks.value
    if (kind, digest) not in _coders:
        if len(_coders) > 1:
            _coders.clear()
        _coders[kind, digest] = kind(table)
    return _coders[kind, digest]


def broadcast_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """The rank table and its digest, sent to every executor; its size is that of the vocabulary."""
    ranks = read_ranks(rank_file)
    return spark.sparkContext.broadcast((hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest(), ranks))


def encode_text(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """The token ids of ``text`` as an array of int, by the ranks in ``rank_file``."""
    ranks = broadcast_ranks(spark, rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from coder(Encoder, ranks).encode(batch)

    return encode(text)


def decode_tokens(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for; a null array has none."""
    ranks = broadcast_ranks(spark, rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from coder(Decoder, ranks).decode(batch)

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """A struct of the token ids of ``text`` and of the bytes that these ``ids`` decode to.

    The same as ``encode_text`` and ``decode_tokens`` one after the other, but
    in one Python worker instead of two.
    """
    ranks = broadcast_ranks(spark, rank_file)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in coder(Encoder, ranks).encode(batch):
                decoded = pa.concat_arrays(coder(Decoder, ranks).decode(ids))
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encode_and_decode(text)
