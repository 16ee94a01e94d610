"""Main text of web pages, by a linear-chain conditional random field.

A page is cut into its leaf blocks: runs of text between block-level tags. Each
block is described by its ancestors (tags, and words of class and id names) and
by its text; the field, trained on labelled pages, scores the labels "main" and
"other" for a block and for neighbouring blocks, and Viterbi decoding takes the
best labelling of the whole page. The main blocks are joined by line feeds.

``labelled_pages`` makes the training pages: layouts in which every block's
label is known because the generator placed it. A null or empty page, and one
without main blocks, gives an empty text. Unclosed and stray tags are accepted.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_WORD = re.compile(r"[a-z]{2,}")

#: Elements whose text is never shown as text. What a head may hold is hidden by itself, so a head needs no end tag.
HIDDEN = {"script", "style", "title", "template", "noscript", "iframe", "svg", "textarea", "select", "button", "object"}
#: Hidden elements that hold code, and those that end where the next of their kind starts.
CODE, NOT_NESTED = {"script", "style"}, {"button", "select", "noscript"}
#: Elements that hold nothing.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that flow within a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img input".split())
#: A start tag that ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Ancestors that say nothing about what a block is.
PLAIN = {"html", "body", "div", "p", "section", "span", "table", "tbody", "tr", "td", "center", "container", "wrapper", "row", "col", "page", "en", "de"}
#: Ancestors that say less than those around them.
MINOR = {"ul", "ol", "li", "h1", "h2", "h3"}


@dataclass
class Block:
    """One leaf block: its text, how much of it is links, the names of all its ancestors, and of the nearest telling one.

    Blocks share the sets of names, so deeply nested pages take no more room than flat ones.
    """

    text: str
    linked: int
    inside: frozenset[str]
    near: frozenset[str]


def leaf_blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of a page, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], frozenset[str]]] = []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = in_link = 0
    never_closed: set[str] = set()

    def after_hidden(name: str, at: int) -> int:
        """Where a hidden element ends; without an end tag only its start tag is hidden, or code up to its parent's end."""
        if name not in never_closed:
            end = re.compile(rf"<(/{'?' if name in NOT_NESTED else ''}){re.escape(name)}(?:\s[^>]*)?>", re.I).search(page, at)
            if end:
                return end.end() if end[1] else at
            never_closed.add(name)
        if name not in CODE:
            return at
        parent = re.escape(stack[-1][0]) if stack else "html"
        end = re.compile(rf"</(?:{parent}|head)\s*>|<body\b", re.I).search(page, at)
        return end.start() if end else len(page)

    def around() -> tuple[frozenset[str], frozenset[str]]:
        return stack[-1][1:] if stack else (frozenset(), frozenset(["none"]))

    def enter(name: str, words: list[str]) -> None:
        own = {name, *words} - PLAIN
        inside, near = around()
        stack.append((name, inside if own <= inside else inside | own, frozenset(own) if own - MINOR else near))
        open_tags[name] += 1

    def leave() -> str:
        name = stack.pop()[0]
        open_tags[name] -= 1
        return name

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, *around()))
        parts.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in HIDDEN and not closing:
            at = after_hidden(name, at)
            continue
        if name == "a":
            in_link = 0 if closing else 1
        if name in INLINE:
            continue
        flush()
        if name == "head":
            continue
        if closing:
            if open_tags[name]:
                while leave() != name:
                    pass
        elif name not in VOID:
            if name in CLOSES:
                while stack and stack[-1][0] in CLOSES[name]:
                    leave()
            found = NAMES.findall(tag[3]) if tag[3] else []
            enter(name, NAME_WORD.findall(" ".join(map("".join, found)).lower()))
    flush()
    return blocks


def block_features(block: Block, at: int, count: int) -> list[str]:
    """Names of a block's features: its ancestors, nearest telling ancestor, and text."""
    size = len(block.text)
    return [
        "bias",
        *(f"in {name}" for name in block.inside),
        *(f"near {name}" for name in block.near),
        f"length {min(size.bit_length(), 10)}",
        f"links {4 * min(block.linked, size) // size}",
        f"ends {block.text[-1] in '.!?:;\"'}",
        f"place {4 * at // count}",
    ]


class LinearChain:
    """A two-label linear-chain field; label 1 is main text."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.moves = np.zeros((2, 2))

    def scores(self, features: list[list[str]]) -> np.ndarray:
        """Label scores of each block; features never seen in training count nothing."""
        out = np.zeros((len(features), 2))
        for i, names in enumerate(features):
            out[i] = self.weights[[self.known[name] for name in names if name in self.known]].sum(0)
        return out

    def train(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Stochastic gradient ascent on the likelihood of the labels, with adaptive steps."""
        for features, _ in pages:
            for name in (name for names in features for name in names):
                self.known.setdefault(name, len(self.known))
        self.weights = np.zeros((len(self.known), 2))
        seen, seen_moves = np.full_like(self.weights, 1e-6), np.full((2, 2), 1e-6)
        rows = [([[self.known[name] for name in names] for names in features], labels) for features, labels in pages]
        for _ in range(rounds):
            for indexes, labels in rows:
                scores = np.array([self.weights[index].sum(0) for index in indexes])
                single, double = self.marginals(scores)
                single = np.eye(2)[labels] - single
                double = -double
                np.add.at(double, (labels[:-1], labels[1:]), 1)
                seen_moves += double**2
                self.moves += rate * double / np.sqrt(seen_moves)
                for index, gradient in zip(indexes, single):
                    step = gradient - decay * self.weights[index]
                    seen[index] += step**2
                    self.weights[index] += rate * step / np.sqrt(seen[index])

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each block, and summed probabilities of neighbouring labels."""
        moves, emit = np.exp(self.moves), np.exp(scores - scores.max(1, keepdims=True))
        forward, backward = emit.copy(), np.ones_like(emit)
        forward[0] /= forward[0].sum()
        for i in range(1, len(emit)):
            forward[i] *= forward[i - 1] @ moves
            forward[i] /= forward[i].sum()
        for i in range(len(emit) - 2, -1, -1):
            backward[i] = moves @ (emit[i + 1] * backward[i + 1])
            backward[i] /= backward[i].sum()
        single = forward * backward
        double = np.zeros((2, 2))
        for i in range(len(emit) - 1):
            pair = forward[i][:, None] * moves * (emit[i + 1] * backward[i + 1])
            double += pair / pair.sum()
        return single / single.sum(1, keepdims=True), double

    def decode(self, scores: np.ndarray) -> list[int]:
        """The best labelling of all blocks together."""
        (a, b), (c, d) = self.moves.tolist()
        other = main = 0.0
        origins = []
        for to_other, to_main in scores.tolist():
            from_main = (main + c > other + a, main + d > other + b)
            other, main = max(other + a, main + c) + to_other, max(other + b, main + d) + to_main
            origins.append(from_main)
        labels = [int(main > other)]
        for from_main in reversed(origins[1:]):
            labels.append(int(from_main[labels[-1]]))
        return labels[::-1]


#: Opening tags of containers, by what they hold. Made up for training.
MAIN_CONTAINERS = (
    "article", "article", "article", "main", 'div class="content"', 'div id="content"', 'div class="post"', 'div class="entry-content"',
    'div class="article-body"', 'section class="story"', 'div class="main-text"', 'div itemprop="articleBody" class="text"', 'div role="main"', 'td class="body"',
)
OTHER_CONTAINERS = (
    "nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="sponsored"',
    'div class="sidebar"', 'div id="sidebar"', 'div class="menu"', 'ul class="menu"', 'div class="cookie-notice"', 'div class="cookie consent"',
    'div class="notice"', 'div class="comments"', 'div id="comments"', 'section class="comments"', 'div class="comment"', 'div class="related"', 'div class="share social"',
    'div class="newsletter subscribe"', 'div class="breadcrumbs"', 'div class="footer"', 'div class="header"', 'div class="promo"',
    'div class="login"', 'div class="widget"', 'div class="popup"', 'div class="copyright"', 'ol class="comment-list"', 'div role="navigation"', 'div class="nav"',
)


def labelled_pages(count: int, seed: int = 7) -> Iterator[tuple[str, list[int]]]:
    """Made-up pages with a label for each leaf block."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiourstlnmdkpbvg") for _ in range(draw.randint(2, 9)))

    def text(most: int) -> str:
        words = " ".join(word() for _ in range(draw.randint(1, most)))
        return words.capitalize() + draw.choice((".", ".", ".", "", "!", "?", " |"))

    def wrap(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def other(opening: str) -> tuple[str, list[int]]:
        if draw.random() < 0.4:
            items = [f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(draw.randint(1, 8))]
            return wrap(opening, "<ul>" + "".join(items) + "</ul>"), [0] * len(items)
        rows = [draw.choice(("<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>")).format(text(40)) for _ in range(draw.randint(1, 4))]
        return (wrap(opening, text(25)), [0]) if draw.random() < 0.5 else (wrap(opening, "".join(rows)), [0] * len(rows))

    for _ in range(count):
        plain = draw.random() < 0.12  # nothing but the text tells what is what
        before, after = ([other("div" if plain else draw.choice(OTHER_CONTAINERS)) for _ in range(draw.randint(0, 4))] for _ in "ab")
        inner, labels = [], []
        if draw.random() < 0.8:
            title = f"<h1>{text(12)}</h1>"
            inner.append(title)
            labels.append(1)
        for _ in range(draw.randint(1, 12)):
            if not plain and draw.random() < 0.08:
                part, part_labels = other(draw.choice(OTHER_CONTAINERS))
            else:
                kind = draw.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>"))
                part, part_labels = kind.format(text(120 if plain or draw.random() < 0.7 else 4)), [1]
            inner.append(part)
            labels += part_labels
        body = [*before, (wrap("div" if plain else draw.choice(MAIN_CONTAINERS), "".join(inner)), labels), *after]
        yield "<html><body>" + "".join(part for part, _ in body) + "</body></html>", [label for _, part in body for label in part]


def train_field(pages: Iterator[tuple[str, list[int]]]) -> LinearChain:
    """Train on (page, labels of its leaf blocks)."""
    rows = []
    for page, labels in pages:
        blocks = leaf_blocks(page)
        if blocks and len(blocks) == len(labels):
            rows.append(([block_features(block, i, len(blocks)) for i, block in enumerate(blocks)], labels))
    field = LinearChain()
    field.train(rows)
    return field


def extract(page: str | None, field: LinearChain) -> str:
    """The main text of one page."""
    blocks = leaf_blocks(page or "")
    if not blocks:
        return ""
    labels = field.decode(field.scores([block_features(block, i, len(blocks)) for i, block in enumerate(blocks)]))
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def main_text(page: Column, field: LinearChain) -> Column:
    """The main text of each page; never null."""

    @F.arrow_udf("string")
    def find(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py(), field) for page in pages], pa.string())

    return find(page)
