"""Plain, slow versions of the text jobs over lists of rows, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def benchmark_hits(documents: list, benchmark: list, width: int = 10) -> list[tuple]:
    """(doc_id, n_words, n_hit, n_items, digest of the items, contaminated) of every document."""
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in benchmark:
        words = tuple(re.findall(word, lower(text)))
        for i in range(max(1, len(words) - width + 1)) if words else ():
            windows[words[i : i + width]].add(str(item))
    sizes = {len(window) for window in windows}
    out = []
    for doc_id, text in documents:
        words = tuple(re.findall(word, lower(text)))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(words[i : i + size]):
                    hit.update(range(i, i + size))
                    items |= found
        out.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    return out


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def personal_formats(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, kind number, kind, end) by the plain patterns."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return sorted(
        (m.start(), number, kind, m.end())
        for number, (kind, (pattern, holds)) in enumerate(patterns.items())
        for m in re.finditer(pattern, text or "")
        if holds(m[0])
    )


def near_duplicate_groups(documents: list, width: int, percent: int = 80) -> dict:
    """doc_id: (set size, smallest id of the group)."""
    sets = {}
    for doc_id, text in documents:
        words = words_of(lower(text))
        size = min(width, len(words))
        sets[doc_id] = frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()
    parent = {doc_id: doc_id for doc_id in sets}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    first, second = sorted((root(a), root(b)))
                    parent[second] = first
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


def without_repeats(documents: list, width: int = 13) -> list[tuple]:
    """(doc_id, n_words, n_removed, digest of the kept words)."""
    first = {}
    for doc_id, text in documents:
        words = words_of(text)
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in documents:
        words = words_of(text)
        gone = {
            place
            for i in range(len(words) - width + 1)
            if first[tuple(words[i : i + width])] < doc_id
            for place in range(i, i + width)
        }
        kept = [word for i, word in enumerate(words) if i not in gone]
        out.append((doc_id, len(words), len(gone), sha(" ".join(kept))))
    return out


def drawn_like(documents: list, targets: list[str | None], percent: int = 10, least_words: int = 20, buckets: int = 10_000) -> set[tuple]:
    """(doc_id, n_features, weight, score, rank) of every document."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    bucket = lambda word: crc32(word.encode()) % buckets
    features = {doc_id: [bucket(word) for word in words(text)] for doc_id, text in documents}
    s, t = Counter(b for found in features.values() for b in found), Counter(bucket(word) for text in targets for word in words(text))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    rows = {}
    for doc_id, found in features.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha(f"2024:{doc_id}")[:8], 16)
        rows[doc_id] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((doc_id for doc_id in rows if rows[doc_id][0] >= least_words), key=lambda doc_id: (-rows[doc_id][2], doc_id))
    rank = {doc_id: i + 1 for i, doc_id in enumerate(able[: percent * len(able) // 100])}
    return {(doc_id, *row, rank.get(doc_id)) for doc_id, row in rows.items()}


def compared_sources(documents: list, least_documents: int = 30) -> set[tuple]:
    """(lang, source, part, item, value, rank) for rows of (lang, source, text)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= least_documents]
        groups = {source: [counts[lang, source][term] for term in kept] for of, source in counts if of == lang}

        def shares(found: list[int]) -> list[int]:
            whole = sum(found) + 5 * len(kept)
            return [1 + 1_000_000_000 * (n + 5) // whole for n in found]

        p = {source: shares(found) for source, found in groups.items()}
        q = shares([sum(column) for column in zip(*groups.values())])
        for source in groups:
            pairs = [(-sum(abs(a - b) for a, b in zip(p[source], p[other])), other) for other in groups if other != source]
            terms = [(b - a, term) for term, n, a, b in zip(kept, groups[source], p[source], q) if n and a > b]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:50]):
                out |= {(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return out
