"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks: the runs of text between the ends of block
elements.  Features of a block are the tags above it, hints in their classes,
and the length, link share and punctuation of its text.  The field weighs these
features for "main text" and "other" together with the change from one block
to the next, and Viterbi finds the best labels of the whole page.

``TRAINING_PAGES`` are small labelled pages made up for the purpose; blocks
inside an element marked ``data-main`` are main text.  The marks are not read
as features.

A null or empty page has an empty text.  Character references are decoded,
white space inside a block becomes one space, and the blocks are joined by one
space in page order.
"""

from __future__ import annotations

import functools
import re
import zlib
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailcover.llm.samples import schema_with
from trailcover.llm.words import text_slices

# Elements whose content is never shown as text.
HIDDEN_TAGS = {"head", "script", "style", "template", "noscript", "svg", "iframe", "textarea", "select", "object"}
RAW_TAGS = {"script", "style", "textarea", "title"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
               "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
# What an opening tag ends, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
CLASS_WORDS = ("ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "cookie", "footer", "header", "menu", "nav",
               "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
               "article", "content", "body", "entry", "main", "post", "story", "text")
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
FEATURE_BINS = 1 << 12


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_share: float
    main: bool


@functools.lru_cache(maxsize=1 << 12)
def _marks(attributes: str) -> tuple[list[str], bool]:
    """Known words in an element's class, id and role; whether it is marked as main text."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    words = re.split(r"[^a-z]+", " ".join(v for k, v in found.items() if k != "data-main").lower())
    return ["." + w for w in words if w in CLASS_WORDS], "data-main" in found


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of visible text with the tags and class hints above them."""
    blocks: list[Block] = []
    # Each open element: tag, names for the path, whether main text is inside, whether a link is.
    stack: list[tuple[str, tuple[str, ...], bool, bool]] = [("", (), False, False)]
    parts: list[str] = []
    linked = 0
    at, hidden, size = 0, 0, len(html)

    def end_block() -> None:
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            blocks.append(Block(text, stack[-1][1], min(1.0, linked / len(text)), stack[-1][2]))
        parts.clear()

    while at < size:
        token = TOKEN.search(html, at)
        start = token.start() if token else size
        if start > at and not hidden:
            parts.append(html[at:start])
            if stack[-1][3]:
                linked += start - at
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE_TAGS:
            if parts:
                end_block()
            linked = 0
        if closing:
            if any(tag == x[0] for x in stack):
                while (top := stack.pop()[0]) != tag:
                    hidden -= top in HIDDEN_TAGS
                hidden -= tag in HIDDEN_TAGS
        elif tag not in VOID_TAGS:
            if tag in CLOSES:
                ends, within = CLOSES[tag]
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in within:
                        break
                    if stack[i][0] in ends:
                        del stack[i:]
                        break
            elif tag == "p" and stack[-1][0] == "p":
                stack.pop()
            elif tag == "body":
                # A body ends a head that was left open.
                hidden = 0
                del stack[1:]
            _, path, main, link = stack[-1]
            marks, marked = _marks(attributes) if attributes else ((), False)
            stack.append((tag, path if tag in INLINE_TAGS else (*path, tag, *marks), main or marked, link or tag == "a"))
            hidden += tag in HIDDEN_TAGS
            if tag in RAW_TAGS:
                end = re.compile(rf"</{tag}", re.I).search(html, at)
                at = end.start() if end else size
    if parts:
        end_block()
    return blocks


def block_features(block: Block) -> tuple[int, ...]:
    """Feature numbers of a block: its ancestors and coarse measures of its text."""
    words = block.text.count(" ") + 1
    return _feature_numbers(block.path, min(words.bit_length(), 6), int(block.link_share * 3), block.text[-1] in ".!?")


@functools.lru_cache(maxsize=1 << 16)
def _feature_numbers(path: tuple[str, ...], words: int, links: int, stop: bool) -> tuple[int, ...]:
    names = {*path, "last:" + (path[-1] if path else ""), f"words:{words}", f"links:{links}", f"stop:{stop}", "any"}
    return tuple(sorted({zlib.crc32(n.encode()) % FEATURE_BINS for n in names}))


class Field(NamedTuple):
    """Feature weights for both labels and the scores of label changes."""

    weight: np.ndarray
    change: np.ndarray


def _levels(field: Field, page: list[tuple[int, ...]]) -> np.ndarray:
    return np.array([field.weight[list(f)].sum(0) for f in page])


def decode_labels(field: Field, page: list[tuple[int, ...]], known: dict | None = None) -> list[int]:
    """The best sequence of labels by Viterbi; label 1 is main text.

    ``known`` keeps the sums of features met before.
    """
    if not page:
        return []
    known = {} if known is None else known
    levels = []
    for features in page:
        if features not in known:
            known[features] = field.weight[list(features)].sum(0).tolist()
        levels.append(known[features])
    (aa, ab), (ba, bb) = field.change.tolist()
    a, b = levels[0]
    back = []
    for x, y in levels[1:]:
        back.append((int(b + ba > a + aa), int(b + bb > a + ab)))
        a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
    labels = [int(b > a)]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def fit_field(pages: list[tuple[list[tuple[int, ...]], list[int]]], rounds: int = 150, rate: float = 0.3, ridge: float = 0.003) -> Field:
    """Maximise the likelihood of the labels by gradient ascent with forward-backward sums."""
    field = Field(np.zeros((FEATURE_BINS, 2)), np.zeros((2, 2)))
    for _ in range(rounds):
        d_weight, d_change = -ridge * field.weight, -ridge * field.change
        for page, labels in pages:
            levels, n = _levels(field, page), len(page)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = levels[0]
            for t in range(1, n):
                ahead[t] = levels[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + field.change, axis=0)
                behind[n - 1 - t] = np.logaddexp.reduce(field.change + levels[n - t] + behind[n - t], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            share = np.exp(ahead + behind - total)
            for t in range(n):
                d_weight[list(page[t])] += np.eye(2)[labels[t]] - share[t]
                if t:
                    d_change[labels[t - 1], labels[t]] += 1
                    d_change -= np.exp(ahead[t - 1][:, None] + field.change + levels[t] + behind[t] - total)
        field = Field(field.weight + rate * d_weight / len(pages) ** 0.5, field.change + rate * d_change / len(pages) ** 0.5)
    return field


# Labelled pages, made up: two common skeletons of each kind of site part, with text of various lengths.
_LONG = "The old mill by the river was rebuilt last spring, and the first visitors came in May. They walked along the bank for hours."
_SHORT = "It opened in May."
_MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News of the day.</a></li><li><a href="/c">Contact us</a></li></ul>'
TRAINING_PAGES = [page.replace("LONG", _LONG).replace("SHORT", _SHORT).replace("MENU", _MENU) for page in (
    "<body><nav>MENU</nav><div class='ad'>LONG</div><article data-main><h1>The mill</h1><p>LONG</p><p>SHORT</p><p>Yes</p>"
    "<ul><li>LONG</li><li>One</li></ul></article><footer>LONG</footer></body>",
    "<body><header><div>The paper</div>MENU</header><div class='cookie notice'>LONG</div><main data-main><h1>SHORT</h1><p>LONG"
    "<p>LONG<blockquote>SHORT</blockquote></main><aside><h2>More</h2><p>LONG</p></aside><footer><p>SHORT</p></footer></body>",
    "<body><div class='menu'>MENU</div><div class='content' data-main><h2>Mill</h2><p>SHORT</p><p>LONG</p><table><tr><td>Day<td>May"
    "</table></div><div class='sidebar'><p>LONG</p></div><div class='comments'><p>LONG</p><p>SHORT</p></div></body>",
    "<body><p>SHORT</p><nav>MENU</nav><article><header>MENU</header><div data-main><h1>LONG</h1><p>SHORT</p><p>LONG</p><pre>x = 1</pre></div>"
    "<form><p>SHORT</p><button>Send</button></form><section class='comments'><p>LONG</p></section></article>"
    "<div class='footer'>LONG</div></body>",
    "<body><div class='banner ad'><p>SHORT</p></div><div class='post' data-main><p>LONG</p><h3>Then</h3><p>SHORT</p><p>LONG</p></div>"
    "<div class='related'>MENU</div><div class='newsletter subscribe'><p>LONG</p></div><footer>SHORT</footer></body>",
    "<body><article data-main>LONG<p>SHORT</p>SHORT</article><aside class='ad'>SHORT</aside><footer>LONG</footer></body>",
    "<body data-main><h1>Mill</h1><p>LONG</p><p>SHORT</p></body>",
    "<body data-main>LONG</body>",
)]


def train_field(pages: list[str] = TRAINING_PAGES) -> Field:
    """Fit on pages whose main text is marked by ``data-main``."""
    cut = [leaf_blocks(p) for p in pages]
    return fit_field([([block_features(b) for b in blocks], [int(b.main) for b in blocks]) for blocks in cut])


def main_text(html: str | None, field: Field, known: dict | None = None) -> str:
    """The blocks of main text of one page."""
    blocks = leaf_blocks(html or "")
    labels = decode_labels(field, [block_features(b) for b in blocks], known)
    return " ".join(b.text for b, label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, column: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` in the new column ``out``."""
    field = train_field()

    def extract(batches):
        known: dict = {}
        for batch in text_slices(batches, column):
            texts = [main_text(html, field, known) for html in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    pages = pages.drop(out)
    return pages.mapInArrow(extract, schema_with(pages, f"`{out}` string"))
