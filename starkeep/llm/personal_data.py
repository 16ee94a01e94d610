"""Personal data: fixed formats, and identifiers that share their context.

E-mail addresses, IP addresses, payment cards and telephone numbers are found
by their formats. They are also seeds of a bootstrap that finds identifiers in
other formats: the words around seeds become lexical patterns, patterns vote
for the unknown identifier-like tokens that they surround, tokens vote for
their patterns in turn, and what trusted patterns surround is reported too.

The votes run in Spark over a graph of patterns and instances, both aggregated
before every shuffle, so a pattern that holds a third of all tokens is one row
per task. Patterns stay in tables, so their number has no limit. Null and empty
texts have no personal data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import stored, temporary_name

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,fixed:boolean>>"

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match always begins with a whole run of digits; the look-behind keeps long runs from being tried digit by digit.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each @ takes the characters before it that an address allows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_formats(text: str) -> list[tuple[int, int, str]]:
    """All matches of the four formats as (start, kind number, end), in order."""
    spans = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        for match in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                spans.append((match.start(), 1, match.end()))
        for match in CARD.finditer(text):
            digits = NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((match.start(), 2, match.end()))
        if "+" in text:
            for match in PHONE.finditer(text):
                if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
                    spans.append((match.start(), 3, match.end()))
    return sorted(spans)


#: Words of context, and what an identifier of unknown format looks like.
CONTEXT_WORDS = 2
TOKEN = re.compile(r"[^\s=:]+[=:]?")
PUNCTUATION = ".,;!?()[]{}<>\"'*=:|"
SHORTEST, LONGEST, FEWEST_DIGITS = 6, 64, 4

#: The distinct seeds that a pattern needs to be scored.
PATTERN_SEEDS = 3
#: Bits of the sieve for word pairs, in bitmaps of the size that Spark builds.
SIEVE_BITS = 1 << 24
BITMAP_BITS = 1 << 15
#: Distinct word pairs that a task counts before it passes them on.
COUNTED_PAIRS = 500_000
ROUNDS = 3
TRUSTED = 0.5


def identifiers(text: str) -> Iterator[tuple[str, int, int, str | None]]:
    """(pattern, start, end, kind) of each identifier-like token; kind is None for unknown formats.

    The pattern is the lower-cased words just before the token; a key such as
    ``id=`` counts as a word.
    """
    if not (DIGIT.search(text) or "@" in text):
        return
    spans = fixed_formats(text)
    kinds = {start: (end, KINDS[kind]) for start, kind, end in spans}
    before: list[str] = []
    covered = 0
    for token in TOKEN.finditer(text):
        word, start = token[0], token.start()
        start += len(word) - len(word.lstrip(PUNCTUATION))
        core = word.strip(PUNCTUATION)
        if start in kinds:
            covered, kind = kinds[start]
            yield " ".join(before), start, covered, kind
        elif start >= covered and SHORTEST <= len(core) <= LONGEST and len(NOT_DIGIT.sub("", core)) >= FEWEST_DIGITS:
            if not any(a < start + len(core) and start < b for a, _, b in spans):
                yield " ".join(before), start, start + len(core), None
        before = [*before, word.lower()][-CONTEXT_WORDS:]


def contexts(texts: pa.Array) -> pa.Array:
    """The pattern, text and kind of each identifier-like token that has words before it."""
    return pa.array(
        [
            [{"pattern": p, "instance": text[a:b], "kind": kind} for p, a, b, kind in identifiers(text) if p]
            for text in (text or "" for text in texts.to_pylist())
        ],
        pa.list_(pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("kind", pa.string())])),
    )


def sieve_of(patterns: DataFrame) -> bytes:
    """A bit for the hash of each pattern: other words mostly meet a zero. Its size does not grow."""
    bit = F.crc32(F.encode("pattern", "UTF-8")) % SIEVE_BITS + 1  # Spark's bitmaps count from 1
    maps = patterns.groupBy(F.bitmap_bucket_number(bit).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    sieve = bytearray(SIEVE_BITS // 8)
    for row in maps.collect():
        end = row.number * BITMAP_BITS // 8
        sieve[end - BITMAP_BITS // 8 : end] = row.bits
    return bytes(sieve)


def count_patterns(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``patterns`` with ``uses``: how often each pattern's words occur anywhere, whatever follows them."""
    sieve = documents.sparkSession.sparkContext.broadcast(sieve_of(patterns))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, counts = sieve.value, Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["pattern", "uses"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = TOKEN.findall((text or "").lower())
                pairs = map(" ".join, zip(*(words[i:] for i in range(CONTEXT_WORDS))))
                counts.update([pair for pair in pairs if bits[(at := crc32(pair.encode()) % SIEVE_BITS) >> 3] >> (at & 7) & 1])
                if len(counts) > COUNTED_PAIRS:
                    yield rows()
                    counts.clear()
        yield rows()

    # each task sends a pair once, however often it occurs
    counted = documents.select("text").mapInArrow(occurrences, "pattern string, uses bigint")
    uses = counted.groupBy("pattern").agg(F.sum("uses").alias("uses"))
    return patterns.join(uses, "pattern")


def learn_patterns(documents: DataFrame) -> DataFrame:
    """(pattern, announces): trusted patterns and the kind of data that they announce.

    Edges of the graph are (pattern, instance) pairs over the whole corpus. A
    pattern's trust is the summed score of its instances over all uses of its
    words; an instance's score is the chance that any of its patterns is right.
    Seeds always score 1.
    """
    contexts_of = F.arrow_udf(contexts, "array<struct<pattern:string,instance:string,kind:string>>")
    edges = stored(
        documents.select(F.explode(contexts_of("text")).alias("e"))
        .select("e.*")
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind"), F.count("*").alias("n")),
        "identifier-contexts",
    )
    seeded = (
        edges.where("kind IS NOT NULL")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("seeds"))
        .groupBy("pattern")
        .agg(F.max_by("kind", F.struct("seeds", "kind")).alias("announces"), F.sum("seeds").alias("seeds"))
        .where(F.col("seeds") >= PATTERN_SEEDS)
        .select("pattern", "announces")
    )
    known = stored(count_patterns(documents, stored(seeded, "seeded-patterns")), "pattern-uses")
    graph = edges.join(known.select("pattern", "uses"), "pattern")
    score = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    scored = graph.withColumn("score", score)
    for _ in range(ROUNDS):
        trust = scored.groupBy("pattern").agg(F.least(F.lit(1.0), F.sum(F.col("score") * F.col("n")) / F.max("uses")).alias("trust"))
        trust = stored(trust, "pattern-trust")
        votes = graph.join(trust, "pattern").groupBy("instance").agg(
            (1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999)))))).alias("vote")
        )
        scored = graph.join(votes, "instance").withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("vote")))
    return stored(known.join(trust.where(F.col("trust") >= TRUSTED), "pattern").select("pattern", "announces"), "trusted-patterns")


def with_announced(documents: DataFrame, patterns: DataFrame, name: str) -> DataFrame:
    """``documents`` with the column ``name``: spans of the identifiers of unknown format that ``patterns`` announce.

    Spans are matched to texts by the texts' digest, so rows need no unique id;
    null where nothing is announced.
    """

    @F.arrow_udf("array<struct<pattern:string,start:int,end:int>>")
    def unknown(texts: pa.Array) -> pa.Array:
        found = [
            [{"pattern": p, "start": a, "end": b} for p, a, b, kind in identifiers(text or "") if p and kind is None]
            for text in texts.to_pylist()
        ]
        return pa.array(found, pa.list_(pa.struct([("pattern", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    digest = temporary_name(documents, "text_digest")
    of_text = F.unhex(F.sha2("text", 256))
    spans = (
        documents.select(of_text.alias(digest), unknown("text").alias("found"))
        .select(digest, F.explode("found").alias("found"))
        .select(digest, "found.*")
        .join(patterns, "pattern")
        .groupBy(digest)
        .agg(F.collect_set(F.struct("start", "end", F.col("announces").alias("kind"))).alias(name))
    )
    # stored, so that few spans are broadcast and the texts stay where they are
    return documents.withColumn(digest, of_text).join(stored(spans, "announced-spans"), digest, "left").drop(digest)


def all_spans(text: str, announced: list[dict] | None) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, fixed) of the fixed formats and of the ``announced`` spans, in text order."""
    spans = [(*span, True) for span in fixed_formats(text)]
    return sorted(spans + [(span["start"], KINDS.index(span["kind"]), span["end"], False) for span in announced or ()])


def personal_spans(text: Column, announced: Column) -> Column:
    """Spans in text order: the fixed formats (``fixed`` is true), and those of ``with_announced``."""
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())]

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array, announced: pa.Array) -> pa.Array:
        found = [
            [{"kind": KINDS[kind], "start": a, "end": b, "fixed": fixed} for a, kind, b, fixed in all_spans(text or "", more)]
            for text, more in zip(texts.to_pylist(), announced.to_pylist())
        ]
        return pa.array(found, pa.list_(pa.struct(fields)))

    return find(text, announced)


def masked(text: Column, announced: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, announced: pa.Array) -> pa.Array:
        out = []
        for text, more in zip(texts.to_pylist(), announced.to_pylist()):
            parts, done = [], 0
            for start, kind, end, _ in all_spans(text, more) if text else ():
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(text, announced)
