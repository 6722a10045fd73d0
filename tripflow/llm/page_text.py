"""The main text of web pages: flat blocks of text, kept or left out by a decision tree.

A page is read once, as a browser reads its markup, into blocks. The tree sees each block's word
count and share of linked words, those of the blocks before and after it, and what the elements
around it call themselves. It is trained on the labelled blocks of ``page_examples``.
"""

from __future__ import annotations

import html
import re
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.page_examples import PAGES

#: A comment, a tag with its name and attributes, or other markup. An open one runs to the end.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=(?:\s*"[^"]*"|\s*'[^']*')?)*+)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.S | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content isn't markup and isn't shown as text.
RAW = "script style title textarea iframe noembed noframes xmp".split()
#: Elements whose content is markup that isn't shown as text.
HIDDEN = set("head noscript template object select svg math canvas audio video datalist".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3"}
VOID = {"hr"}
#: An element that ends an open one of the second kind, unless one of the third is in between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: What stands beside an article wherever it is.
BESIDE_TAGS = {"nav", "aside", "footer", "dialog", "menu"}
BESIDE_WORDS = set(
    "ad ads advert advertisement sponsor sponsored comment comments respond replies disqus footer "
    "nav navbar navigation menu breadcrumb breadcrumbs".split()
)
#: What stands beside an article, but can also enclose it.
AROUND_TAGS = {"form", "button", "label", "fieldset"}
AROUND_WORDS = set(
    "sidebar banner promo widget related recommended share sharing social cookie cookies consent "
    "gdpr notice alert popup modal overlay newsletter subscribe signup login search pagination "
    "pager toolbar copyright masthead topbar complementary contentinfo dialog form".split()
)
MAIN_TAGS = {"article", "main"}
MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}

BESIDE, AROUND, HEAD, MAIN, NAMED_MAIN, PLAIN = range(6)
#: The tree's depth, and the labelled blocks that a part of the tree must hold.
DEPTH, LEAST_BLOCKS = 6, 2


@lru_cache(4096)
def called(tag: str, names: str) -> int:
    """What an element says of its content."""
    words = set(re.findall("[a-z]+", names.lower()))
    if tag in BESIDE_TAGS or words & BESIDE_WORDS:
        return BESIDE
    if tag in MAIN_TAGS:
        return MAIN
    if tag in AROUND_TAGS or words & AROUND_WORDS:
        return AROUND
    if tag == "header" or "header" in words:
        return HEAD
    return NAMED_MAIN if words & MAIN_WORDS else PLAIN


def inside(state: tuple[int, bool], kind: int) -> tuple[int, bool]:
    """How far beside the article (0 to 2) and whether in it, within one more element."""
    beside, main = state
    if kind == BESIDE:
        return 2, main
    if kind == AROUND or kind == HEAD and not main:
        return max(beside, 1), main
    if kind == MAIN and beside < 2:
        return 0, True
    return beside, main or kind == NAMED_MAIN and not beside


class Blocks:
    """The blocks of one page: texts and, for each, its words, linked words and surroundings."""

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.facts: list[tuple[int, float, bool, bool, bool]] = []
        self.runs: list[str] = []
        self.linked: list[str] = []
        self.open: list[tuple[str, tuple[int, bool]]] = []
        self.count: dict[str, int] = {}
        self.hidden = 0
        self.in_link = self.heading = False
        self.read(page)
        self.end_block()

    def read(self, page: str) -> None:
        at, end = 0, len(page)
        while at < end:
            found = MARKUP.search(page, at)
            stop = found.start() if found else end
            if stop > at:
                self.add(page[at:stop])
            if not found:
                break
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self.close(tag)
                elif tag in END_OF:
                    close = END_OF[tag].search(page, at)
                    at = close.start() if close else end
                else:
                    self.start(tag, found[3])

    def add(self, run: str) -> None:
        if not self.hidden:
            run = html.unescape(run) if "&" in run else run
            self.runs.append(run)
            if self.in_link:
                self.linked.append(run)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.add(" ")
        elif tag in BLOCKS or tag in HIDDEN:
            if tag == "body":
                self.pop("head")  # its end tag can be left out
            if tag in BLOCKS:
                self.end_block()
                if self.open and self.open[-1][0] == "p":
                    self.pop("p")
                if tag in ENDS:
                    self.end_sibling(*ENDS[tag])
            if tag in VOID:
                return
            names = "" if tag == "body" else " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
            state = self.open[-1][1] if self.open else (0, False)
            self.open.append((tag, inside(state, called(tag, names[:500]))))
            self.count[tag] = self.count.get(tag, 0) + 1
            self.hidden += tag in HIDDEN
            self.heading = tag in HEADINGS

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in HIDDEN:
            if tag in BLOCKS:
                self.end_block()
            self.pop(tag)

    def pop(self, tag: str) -> None:
        """Close the innermost open element of this name with all in it, if there is one."""
        while self.count.get(tag):
            name = self.open.pop()[0]
            self.count[name] -= 1
            self.hidden -= name in HIDDEN
            if name == tag:
                break

    def end_sibling(self, kinds: set[str], within: set[str]) -> None:
        if any(self.count.get(kind) for kind in kinds):
            for name, _ in reversed(self.open):
                if name in within:
                    break
                if name in kinds:
                    self.pop(name)
                    break

    def end_block(self) -> None:
        if self.runs:
            words = "".join(self.runs).split()
            if words:
                linked = len("".join(self.linked).split())
                beside, main = self.open[-1][1] if self.open else (0, False)
                self.texts.append(" ".join(words))
                self.facts.append((len(words), min(1.0, linked / len(words)), beside > 0, main, self.heading))
            self.runs, self.linked = [], []
        self.heading = False

    def features(self) -> np.ndarray:
        """One row per block: its own facts, then words and linked share before and after it."""
        own = np.array(self.facts, float).reshape(-1, 5)
        near = np.pad(own[:, :2], ((1, 1), (0, 0)))
        return np.hstack([own, near[:-2], near[2:]])


END_OF = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in RAW}

#: A leaf is its answer; a branch is a feature, a limit, and the trees up to and above it.
Tree = bool | tuple


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = DEPTH) -> Tree:
    """A decision tree by the least mixed halves (Gini); ties go to the first feature and limit."""
    best = None
    if depth and 0 < labels.sum() < len(labels):
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for limit in (values[:-1] + values[1:]) / 2:
                low = rows[:, feature] <= limit
                if LEAST_BLOCKS <= low.sum() <= len(low) - LEAST_BLOCKS:
                    mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                    if best is None or mixed < best[0] - 1e-9:
                        best = mixed, feature, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    low, high = [grow(rows[part], labels[part], depth - 1) for part in (low, ~low)]
    return low if low == high else (feature, limit, low, high)


def answer(tree: Tree, row: list[float]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


@cache
def trained_tree() -> Tree:
    """The tree for the labelled blocks of ``page_examples``: one line each, '+' if main text."""
    rows, labels = [], []
    for page in PAGES:
        lines = [line.strip() for line in page.strip().split("\n")]
        filled = [re.sub(r"\{(\d+)\}", lambda n: "word " * int(n[1]), line[1:]) for line in lines]
        blocks = Blocks("".join(filled))
        known = [line[0] == "+" for line in lines if line[0] in "+-"]
        if len(known) != len(blocks.texts):
            raise ValueError(f"{len(known)} labels for {len(blocks.texts)} blocks")
        rows.append(blocks.features())
        labels += known
    return grow(np.vstack(rows), np.array(labels))


def main_text(page: str | None, tree: Tree) -> str:
    blocks = Blocks(page or "")
    rows = blocks.features().tolist()
    return "\n".join(t for t, row in zip(blocks.texts, rows, strict=True) if answer(tree, row))


def extract_text(pages: DataFrame, markup: str = "html", into: str = "text", tree: Tree | None = None) -> DataFrame:
    """``pages`` with the column ``into``: the main text of each page, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out.
    Character references are decoded and white space in a block is one space. A null or empty page,
    and one without main text, gives an empty string. Rows are independent: repeated ones give the
    same text. A column named ``into`` is replaced; all others stay.
    """
    model = trained_tree() if tree is None else tree

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in column], pa.string())

    return pages.withColumn(into, extract(F.col(markup)))
